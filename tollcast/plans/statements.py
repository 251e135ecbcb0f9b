"""Load the DuckDB reference SQL that defines the expected query results. The SQL is not optimized for scale."""

from importlib import resources
from string import Template


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(_read_sql_files("sql"))


def get_query_sql(query_name: str) -> str:
    """Return a query's reference SQL, which expects views named after the source tables."""
    return expand_fragments(_read_sql_files("sql")[query_name])


def expand_fragments(sql: str) -> str:
    """Recursively replace each `$name` placeholder with the shared SQL fragment in `sql/fragments/<name>.sql`."""
    fragments = _read_sql_files("sql/fragments")
    while (expanded := Template(sql).safe_substitute(fragments)) != sql:
        sql = expanded
    return sql


def _read_sql_files(directory: str) -> dict[str, str]:
    files = (
        file
        for file in (resources.files(__package__) / directory).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8").strip()
        for file in files
    }

"""Helpers for building small tables and comparing results."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tollcast.plans.statements import get_query_sql, expand_fragments
from tollcast.sources.tables import TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2024, 3, 4)
CSV_HEADER = "Entity,Code,Year,Reported cholera deaths"

# Forces the large-scale code paths on small inputs: disables broadcasts and uses salted keys and multiple partitions.
LARGE_SCALE_CONF = {
    "spark.tollcast.lookup.broadcastBytes": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def timestamp_at(seconds: float = 0, days: int = 0) -> datetime:
    """Return a timestamp at the given offset from `BASE_TIMESTAMP` (Monday, 4 March 2024)."""
    return BASE_TIMESTAMP + timedelta(days=days, seconds=seconds)


def make_payload(
    entity="Aland", year=2000, deaths=5, code="ALA", timestamp="2024-03-04T00:00:00"
) -> bytes:
    fields = {
        "Entity": entity,
        "Code": code,
        "Year": year,
        "Reported cholera deaths": deaths,
        "timestamp": timestamp,
    }
    return json.dumps(fields).encode()


def to_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order. Floats may differ by `tolerance`, relative or absolute; NaN equals NaN."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:10]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} != {expected_row}"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "**" / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}', hive_partitioning = false)"
                )
        return conn.sql(expand_fragments(statement)).to_arrow_table()


def assert_matches_sql(
    result_df: DataFrame, query_name: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match the result of running the query's SQL in DuckDB."""
    actual = result_df.toArrow()
    expected = run_sql(get_query_sql(query_name), data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected, tolerance)


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with rounded floats ahead of exact ones, so rounding errors do not affect row pairing."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        (True, 0.0) if math.isnan(value) else (False, value)
        for value in row
        if isinstance(value, float)
    ]
    return (
        non_floats,
        [(is_nan, float(f"{value:.6g}")) for is_nan, value in floats],
        floats,
    )


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance
        )
    return a == b

"""JDBC access to a relational database using the caller's connection settings.

Data is always read and written through Spark's JDBC source. Direct connections are used only for statements
that Spark cannot issue, such as creating a table with constraints.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from tollcast.session import is_local_mode, get_settings_by_prefix
from tollcast.sources.folders import Folder

SETTINGS_PREFIX = "spark.tollcast.jdbc."

_DEFAULT_CONNECTIONS = 8
_JDBC_BATCH_SIZE = "10000"

# Matches java.sql.ResultSetMetaData.columnNoNulls.
_COLUMN_NO_NULLS = 0


class Database:
    """A database at a JDBC `url`. Connection properties default to the session's `spark.tollcast.jdbc.*` settings.

    As in Spark's JDBC source, the `numPartitions` property limits the number of concurrent `connections`.
    """

    def __init__(
        self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(
            get_settings_by_prefix(spark, SETTINGS_PREFIX)
            if properties is None
            else properties
        )
        self.properties.pop("url", None)
        self.connections = int(
            self.properties.pop("numPartitions", _DEFAULT_CONNECTIONS)
        )

    @property
    def product(self) -> str:
        """The database type from the JDBC URL, such as 'postgresql'."""
        return self.url.split(":")[1]

    def read(self, table: str, **partition_options) -> DataFrame:
        properties = {
            "fetchsize": _JDBC_BATCH_SIZE,
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, table, properties=properties, **partition_options
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append `df` to `table`, using one connection and one transaction per task."""
        df.write.jdbc(
            self.url,
            table,
            "append",
            {"batchsize": _JDBC_BATCH_SIZE, **self.properties},
        )

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Open a transaction that commits on success and rolls back on error."""
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _connect(self):
        jvm = self.spark._jvm
        if driver_class := self.properties.get("driver"):
            # DriverManager cannot find a driver from `--jars` or `--packages` until Spark has registered it.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver_class
            )
        properties = jvm.java.util.Properties()
        properties.putAll(self.properties)
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)


class Transaction:
    """Runs prepared statements on a single connection, binding `params` to the `?` placeholders in order."""

    def __init__(self, connection):
        self._connection = connection

    def execute(self, statement: str, *params: str) -> int:
        """Run a statement and return the number of affected rows."""
        return self._prepare(statement, params).executeUpdate()

    def number(self, query: str, *params: str) -> int:
        """Run a scalar query and return its integer result, or 0 if it is null."""
        result_set = self._prepare(query, params).executeQuery()
        result_set.next()
        return result_set.getLong(1)

    def texts(self, query: str, *params: str) -> list[tuple[str, ...]]:
        """Run a query and return its rows as tuples of strings. Intended for small result sets."""
        result_set = self._prepare(query, params).executeQuery()
        rows = []
        column_count = result_set.getMetaData().getColumnCount()
        while result_set.next():
            rows.append(
                tuple(result_set.getString(index + 1) for index in range(column_count))
            )
        return rows

    def refuses_null(self, table: str, column: str) -> bool:
        metadata = (
            self._prepare(f'SELECT "{column}" FROM {table} WHERE 1 = 0', ())
            .executeQuery()
            .getMetaData()
        )
        return metadata.isNullable(1) == _COLUMN_NO_NULLS

    def has_table(self, name: str) -> bool:
        metadata = self._connection.getMetaData()
        schema, _, table = (
            name.upper() if metadata.storesUpperCaseIdentifiers() else name.lower()
        ).rpartition(".")
        result_set = metadata.getTables(
            None, schema or self._connection.getSchema(), table, None
        )
        while result_set.next():
            if result_set.getString("TABLE_NAME") == table:
                return True
        return False

    def _prepare(self, statement: str, params: tuple[str, ...]):
        prepared = self._connection.prepareStatement(statement)
        for position, value in enumerate(params, start=1):
            prepared.setString(position, value)
        return prepared


def get_session_database(spark: SparkSession) -> Database | None:
    """Return the database configured by `spark.tollcast.jdbc.url`, or None if it is unset."""
    url = spark.conf.get(f"{SETTINGS_PREFIX}url", None)
    return Database(spark, url) if url else None


def open_embedded_database(spark: SparkSession, directory: str) -> Database:
    """Open an embedded Derby database in a local `directory` for trial runs. Derby ships with Spark and opens no port.

    It runs in the driver process, so separate executors cannot connect to it.
    """
    db_dir = Folder(spark, directory)
    parsed_uri = urlsplit(db_dir.uri)
    if not is_local_mode(spark) or parsed_uri.scheme != "file":
        raise ValueError(
            f"Set {SETTINGS_PREFIX}url to a database that all executors can reach."
        )
    db_dir.create()
    path = unquote(parsed_uri.path)
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{path}/derby.log"
    )
    # More connections only add contention between Derby's inserts.
    return Database(
        spark, f"jdbc:derby:{path}/database;create=true", {"numPartitions": "2"}
    )

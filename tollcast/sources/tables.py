"""Readers for the input tables in a data directory, each a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tollcast import schemas
from tollcast.sources.arrivals import stream_parquet

TABLE_SCHEMAS = {
    "uploads": schemas.UPLOADS_SCHEMA,
    "topic_messages": schemas.TOPIC_MESSAGES_SCHEMA,
    "observations": schemas.OBSERVATIONS_SCHEMA,
    "drifting_observations": schemas.OBSERVATIONS_SCHEMA,
    "stored_predictions": schemas.STORED_PREDICTIONS_SCHEMA,
    "legacy_predictions": schemas.LEGACY_PREDICTIONS_SCHEMA,
    "selections": schemas.SELECTIONS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, starting with its existing rows."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])

"""Readers for the corpus tables in a data directory, each a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tollcast.sources.folders import Folder
from tollcast.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and any additional columns."""
    path = table_path(data_dir, "documents")
    docs = spark.read.parquet(path)
    # A single file often has only one row group, so repartition to avoid processing all texts on one core.
    return (
        docs.repartition(spark.sparkContext.defaultParallelism)
        if Folder(spark, path).is_single_file()
        else docs
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `doc_id` and the 0/1 labels `quality` and `toxic`, available for a subset of the documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `item_id` and `text` of the benchmark items that training data must not contain."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))

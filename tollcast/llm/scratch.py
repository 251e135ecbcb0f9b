"""Intermediate tables written to shared storage to truncate lineage and survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tollcast.session import default_settings, new_run_dir
from tollcast.sources.folders import Folder

# Upstream shuffle files are not needed once a table is written. By default Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Disable dictionary encoding: for texts and hashes, Parquet would build a dictionary only to discard it.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


class Scratch:
    """A new directory for one operator run's intermediate tables. As a context manager, it deletes them on exit."""

    def __init__(self, spark: SparkSession, run_name: str):
        self._spark = spark
        self._folder = Folder(spark, new_run_dir(spark, run_name))
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        for name in self._folder.names():
            self._folder.discard_own(name)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as Parquet. Unlike a checkpoint, it is compressed and gives the planner its true size."""
        name = f"table-{next(self._numbers)}"
        with default_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            self._folder.commit(
                name, rows.write.options(**_PARQUET_WRITE_OPTIONS).parquet
            )
        return self._spark.read.schema(rows.schema).parquet(self._folder / name)


def materialize_result(rows: DataFrame, run_name: str) -> DataFrame:
    """Materialize `rows` in shared storage. The files are not cleaned up, because the returned DataFrame reads them."""
    return Scratch(rows.sparkSession, run_name).store(rows)


@contextmanager
def persisted(rows: DataFrame, level: StorageLevel) -> Iterator[DataFrame]:
    """Persist `rows` for a few passes when Parquet encoding would be slow. Lost partitions are recomputed."""
    with default_settings(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        rows.persist(level)
        try:
            yield rows
        finally:
            rows.unpersist(blocking=True)

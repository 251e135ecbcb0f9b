"""Streaming file sources with size-limited micro-batches."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollcast.sources.folders import Folder

MICRO_BATCH_BYTES_SETTING = "spark.tollcast.stream.microBatchBytes"

_MICRO_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

# By default Spark ignores files over a week older than the newest, which could skip copied or restored files.
_READ_ALL_FILES_OPTIONS = {"maxFileAge": "365000d", "recursiveFileLookup": "true"}


def get_micro_batch_bytes(spark: SparkSession) -> int:
    """Return the configured input byte limit per micro-batch. The default scales with cluster parallelism."""
    default_bytes = _MICRO_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(MICRO_BATCH_BYTES_SETTING, str(default_bytes)))


def stream_parquet(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Stream a Parquet file or directory in size-limited micro-batches of whole files, regardless of backlog size."""
    if Folder(spark, path).is_single_file():
        # The file source rejects a single-file path, but accepts a glob that matches only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).options(
        **_READ_ALL_FILES_OPTIONS, maxBytesPerTrigger=get_micro_batch_bytes(spark)
    )
    return reader.parquet(path)


@dataclass(frozen=True)
class FolderFeed:
    """A stream for consumers that need a whole subdirectory in one batch, such as all messages for a day.

    Spark limits triggers only at file granularity, which could split a subdirectory across batches. Instead, `files`
    streams only file metadata and `batches` groups it by subdirectory. Each subdirectory must be committed atomically.
    """

    files: DataFrame
    read: Callable[[Sequence[str]], DataFrame]

    @classmethod
    def under(
        cls, spark: SparkSession, path: str, read: Callable[[Sequence[str]], DataFrame]
    ) -> "FolderFeed":
        schema = "path string, modificationTime timestamp, length long, content binary"
        return cls(
            spark.readStream.load(
                path, "binaryFile", schema, **_READ_ALL_FILES_OPTIONS
            ).select("path", "length"),
            read,
        )

    def batches(
        self, new_files_df: DataFrame, max_batch_bytes: int
    ) -> Iterator[DataFrame]:
        """Read new subdirectories in batches of up to `max_batch_bytes`. An oversized one gets its own batch."""
        dir_sizes_df = new_files_df.groupBy(
            F.regexp_replace("path", "/[^/]*$", "").alias("folder")
        ).sum("length")
        batch_dirs, batch_bytes = [], 0
        for directory, size in sorted(dir_sizes_df.collect()):
            if batch_dirs and batch_bytes + size > max_batch_bytes:
                yield self.read(batch_dirs)
                batch_dirs, batch_bytes = [], 0
            batch_dirs.append(directory)
            batch_bytes += size
        if batch_dirs:
            yield self.read(batch_dirs)


StreamSource = DataFrame | FolderFeed

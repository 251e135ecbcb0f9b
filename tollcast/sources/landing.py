"""Landing zone that stores uploaded files under their original names, in one directory per day (YYYY-MM-DD).

Executors write the files with PyArrow, because Spark's writers generate their own file names. Files are read back
with Spark's text source, except for those whose names it would skip or misinterpret.
"""

import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timezone
from functools import partial
from urllib.parse import quote

import pandas as pd
from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.operators.csv_files import FILE_KEY, is_csv, get_latest_uploads
from tollcast.operators.ordering import get_latest_records
from tollcast.session import literal_frame, materialize
from tollcast.sources.folders import Folder

_CHUNK_BYTES = 4 * 1024 * 1024

# File names that Spark treats as hidden, in-progress or compressed, or that Hadoop cannot open.
_SPARK_UNREADABLE_NAME_PATTERN = r"(?i)\A[_.]|:|\.(_COPYING_|gz|gzip|bz2|deflate|lz4|lzo|snappy|zst|zstd|passthrough)\z"

_FILE_KEY_SCHEMA = "ingest_date date, file_name string"
_LISTING_SCHEMA = (
    "location string, file_name string, size_bytes bigint, modified bigint"
)
_RECEIPTS_SCHEMA = f"{_FILE_KEY_SCHEMA}, upload_id bigint, size_bytes bigint, content_md5 string, replaced bigint"
_LINES_SCHEMA = f"{_FILE_KEY_SCHEMA}, split_start bigint, line string"


class LandingZone:
    """Raw uploaded files under `root`, partitioned by ingest date."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = Folder(spark, root)

    def land(self, uploads_df: DataFrame) -> DataFrame:
        """Write the latest upload for each day and file name, byte for byte, and return one receipt per file.

        An existing file with the same name is overwritten. Other files and days are left unchanged.
        """
        content = F.col("content").cast("binary")
        files_df = get_latest_uploads(uploads_df).withColumns(
            {
                "content": content,
                "size_bytes": F.length(content).cast("bigint"),
                "content_md5": F.md5(content),
            }
        )
        return materialize(
            files_df.mapInPandas(
                partial(_write_files, self._root.uri), _RECEIPTS_SCHEMA
            )
        )

    def land_files(self, paths: Sequence[str], day: date | None = None) -> DataFrame:
        """Like `land`, but ingest the files, directories and globs in `paths` under `day` (default: today in UTC).

        Every file is copied as a stream, regardless of name or size. Files are deduplicated by name, keeping the most
        recently modified; its `upload_id` is the modification time in microseconds.
        """
        uris_by_path = {path: Folder(self._spark, path).matches() for path in paths}
        if missing := [path for path, uris in uris_by_path.items() if not uris]:
            raise FileNotFoundError(f"Nothing matches {', '.join(missing)}.")
        sources_df = self._listing(
            {uri for uris in uris_by_path.values() for uri in uris}
        )
        latest_df = get_latest_records(
            sources_df,
            ["file_name"],
            ["modified", "location"],
            (F.count("*") - 1).alias("replaced"),
        )
        files_df = latest_df.withColumn(
            "ingest_date", F.lit(day or datetime.now(timezone.utc).date())
        )
        repartitioned_df = files_df.withColumnRenamed(
            "modified", "upload_id"
        ).repartition(self._cores, "file_name")
        return materialize(
            repartitioned_df.mapInPandas(
                partial(_copy_files, self._root.uri), _RECEIPTS_SCHEMA
            )
        )

    def days(self) -> list[date]:
        """Return the ingest dates that have a directory, in ascending order."""
        return [
            date.fromisoformat(name)
            for name in self._root.names()
            if re.fullmatch(r"\d{4}-\d\d-\d\d", name)
        ]

    def csv_lines(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the non-empty CSV lines for `days` (default: all), stripping byte order marks and line endings.

        Spark reads large files in splits. Lines are ordered within each split, whose byte offset is `split_start`.
        """
        selected_days = (
            self.days() if days is None else sorted(set(days) & set(self.days()))
        )
        if not selected_days:
            return literal_frame(self._spark, [], _LINES_SCHEMA)
        is_spark_readable = ~F.col("file_name").rlike(_SPARK_UNREADABLE_NAME_PATTERN)
        path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
        text = F.col("value")
        lines_df = (
            self._spark.read.text(
                [self._root / str(day) for day in selected_days], lineSep="\n"
            )
            .select(
                F.split_part(path, F.lit("/"), F.lit(-2))
                .cast("date")
                .alias("ingest_date"),
                F.substring_index(path, "/", -1).alias("file_name"),
                F.col("_metadata.file_block_start").alias("split_start"),
                F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
                .otherwise(text)
                .alias("line"),
            )
            .where(is_csv() & is_spark_readable)
        )
        fallback_files_df = materialize(
            self._listing(f"{self._root.uri}/{day}" for day in selected_days).where(
                is_csv() & ~is_spark_readable
            )
        )
        if not fallback_files_df.isEmpty():
            lines_df = lines_df.union(
                fallback_files_df.repartition(self._cores, "location").mapInPandas(
                    _read_lines, _LINES_SCHEMA
                )
            )
        return lines_df.where(F.col("line") != "")

    @property
    def _cores(self) -> int:
        return self._spark.sparkContext.defaultParallelism

    def _listing(self, uris: Iterable[str]) -> DataFrame:
        """List the files at or directly under `uris`, including hidden files. The listing runs on executors."""
        uris_df = literal_frame(
            self._spark, [(uri,) for uri in uris], "location string"
        )
        return uris_df.mapInPandas(_list_files, _LISTING_SCHEMA)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))


@contextmanager
def _open_landing_file(
    store: fs.FileSystem, root: str, day: date, name: str
) -> Iterator[NativeFile]:
    # Local and mounted file systems expose partial writes, so stage the file there and then move it into place.
    target_path = f"{root}/{day}/{name}"
    needs_staging = isinstance(store, fs.LocalFileSystem)
    write_path = f"{root}/_draft-{uuid.uuid4().hex}" if needs_staging else target_path
    with store.open_output_stream(write_path, compression=None) as output:
        yield output
    if needs_staging:
        store.move(write_path, target_path)


def _write_files(uri: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    store, root = _resolve_filesystem(uri)
    for batch in batches:
        for day in batch["ingest_date"].unique():
            store.create_dir(f"{root}/{day}")
        for file in batch.itertuples():
            with _open_landing_file(
                store, root, file.ingest_date, file.file_name
            ) as output:
                output.write(file.content)
        yield batch.drop(columns="content")


def _copy_files(uri: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    store, root = _resolve_filesystem(uri)

    def copy_and_hash(source_uri: str, day: date, name: str) -> str:
        (source_store, path), digest = _resolve_filesystem(source_uri), hashlib.md5(
            usedforsecurity=False
        )
        store.create_dir(f"{root}/{day}")
        with source_store.open_input_stream(path, None) as source, _open_landing_file(
            store, root, day, name
        ) as output:
            while chunk := source.read(_CHUNK_BYTES):
                output.write(chunk)
                digest.update(chunk)
        return digest.hexdigest()

    for batch in batches:
        digests = list(
            map(
                copy_and_hash,
                batch["location"],
                batch["ingest_date"],
                batch["file_name"],
            )
        )
        yield batch.drop(columns="location").assign(content_md5=digests)


def _list_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for location in batch["location"]:
            store, path = _resolve_filesystem(location)
            if (file_info := store.get_file_info(path)).is_file:
                files_by_uri = {location: file_info}
            else:
                entries = store.get_file_info(fs.FileSelector(path))
                files_by_uri = {
                    f"{location}/{quote(entry.base_name)}": entry
                    for entry in entries
                    if entry.is_file
                }
            rows = [
                (uri, entry.base_name, entry.size, entry.mtime_ns // 1000)
                for uri, entry in files_by_uri.items()
            ]
            yield pd.DataFrame(
                rows, columns=["location", "file_name", "size_bytes", "modified"]
            )


def _read_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for file in batch.itertuples():
            store, path = _resolve_filesystem(file.location)
            file_key = dict(
                zip(
                    FILE_KEY,
                    (date.fromisoformat(path.split("/")[-2]), file.file_name),
                    strict=True,
                )
            )
            with io.TextIOWrapper(
                store.open_input_stream(path, None), "utf-8-sig", "replace", "\n"
            ) as reader:
                while lines := reader.readlines(_CHUNK_BYTES):
                    stripped_lines = [
                        line.removesuffix("\n").removesuffix("\r") for line in lines
                    ]
                    yield pd.DataFrame(
                        {**file_key, "split_start": 0, "line": stripped_lines}
                    )

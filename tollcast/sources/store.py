"""Parquet output tables with idempotent writes.

A table is a directory with one subdirectory per write. Each subdirectory is named after its load or version and
becomes visible only when complete, so a retried job or micro-batch skips committed writes and readers never see
partial output. Methods that may skip a repeated write return whether they wrote.
Versioned and published tables do not support concurrent writers.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollcast.operators.ordering import get_latest_records
from tollcast.session import literal_frame
from tollcast.sources.arrivals import FolderFeed, stream_parquet
from tollcast.sources.folders import Folder


class _FolderTable:
    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.folder.create()

    def _commit(self, df: DataFrame, name: str) -> bool:
        return self.folder.commit(
            name, lambda staging_path: self._write(self._conformed(df), staging_path)
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(self.columns).to(self.schema)

    def _scan(self, names: Sequence[str]) -> DataFrame:
        if not names:
            return literal_frame(self.spark, [], self.schema)
        return self._load([self.folder / name for name in names])

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _load(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _numbers(self, prefix: str) -> list[int]:
        return sorted(int(suffix) for suffix in self.folder.names(prefix))


class AppendTable(_FolderTable):
    """An append-only table partitioned by load ID (the `load` column). Any Parquet reader can open it."""

    def loads(self) -> list[str]:
        return self.folder.names("load=")

    def holds(self, load_id: str) -> bool:
        return self.folder.contains(f"load={load_id}")

    def append(self, df: DataFrame, load_id: str) -> bool:
        """Append `df`, unless `load_id` is already committed."""
        return self._commit(df, _load_partition_name(load_id))

    def append_units(self, df: DataFrame, load_id: str, unit_col: Column) -> bool:
        """Like `append`, but subpartition by `unit_col` so that `feed` can split the load across batches."""
        # Rebalancing writes a small partition as one file, while still splitting a large one across tasks.
        rebalanced_df = (
            self._conformed(df).withColumn("unit", unit_col).hint("rebalance", "unit")
        )
        return self.folder.commit(
            _load_partition_name(load_id),
            rebalanced_df.write.partitionBy("unit").parquet,
        )

    def read(self, load_ids: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given loads."""
        if load_ids is None and self.folder.exists():
            return self._load([self.folder.path])
        return self._scan([f"load={load_id}" for load_id in load_ids or ()])

    def stream(self) -> DataFrame:
        """Read the table as a stream. A load may be split across micro-batches."""
        self.create()
        return stream_parquet(self.spark, self.folder.path, self.schema)

    def feed(self) -> FolderFeed:
        """Return a feed that keeps each `unit` partition, or each unpartitioned load, in a single batch."""
        self.create()
        return FolderFeed.under(self.spark, self.folder.path, self._load)


class PublishedTable(_FolderTable):
    """A table for external readers. Its directory contains only the current rows; see `Folder.replace`."""

    _CURRENT = "edition=current"

    def replace(self, df: DataFrame) -> None:
        self.folder.replace(
            self._CURRENT,
            lambda staging_path: self._write(self._conformed(df), staging_path),
        )

    def read(self) -> DataFrame:
        return self._scan(
            [self._CURRENT] if self.folder.contains(self._CURRENT) else []
        )


class SnapshotTable(_FolderTable):
    """A versioned table where each write is a full snapshot. A new snapshot may be derived from the previous one."""

    def versions(self) -> list[int]:
        return self._numbers("version=")

    def replace(self, df: DataFrame, version: int | None = None) -> bool:
        """Write `df` as snapshot `version` (default: the next version), unless it is already committed."""
        existing_versions = self.versions()
        latest_version = max(existing_versions, default=-1)
        if version is not None:
            _validate_version_order(self.folder, version, latest_version)
        committed = self._commit(
            df, f"version={latest_version + 1 if version is None else version}"
        )
        if committed:
            # Retain the previous version for readers that are still using it.
            for stale_version in existing_versions[:-1]:
                self.folder.discard_own(f"version={stale_version}")
        return committed

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one older than version `before`."""
        versions = [
            version for version in self.versions() if before is None or version < before
        ]
        return self._scan([f"version={version}" for version in versions[-1:]])


class KeyedTable(_FolderTable):
    """A merge-on-read table with one row per key, for frequent small upserts.

    Each upsert writes a delta containing only the changed rows. Reads return the latest row for each key, and
    the writes are compacted into one every `fold_every` upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        fold_every: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.keys = keys
        self.fold_every = fold_every

    def newest_version(self) -> int:
        """Return the version of the latest upsert, or -1 if there is none."""
        return max(self._numbers("changes="), default=-1)

    def changes(self, version: int) -> DataFrame:
        """Read the delta written by a recent upsert."""
        return self._scan([f"changes={version}"])

    def upsert(self, changes_df: DataFrame, version: int) -> bool:
        """Upsert `changes_df`, which must have unique keys, unless `version` is already committed."""
        _validate_version_order(self.folder, version, self.newest_version())
        committed = self._commit(changes_df, f"changes={version}")
        active_dirs = self._writes_in_use()
        if len(active_dirs) >= self.fold_every:
            stale_dirs = set(self.folder.names()) - set(active_dirs)
            if self._commit(self.read(), f"folded={version}"):
                for name in stale_dirs:
                    self.folder.discard_own(name)
        return committed

    def read(self) -> DataFrame:
        """Return the latest row for each key. The large base is not shuffled as long as the deltas are small."""
        base_df, *delta_dfs = [
            self._scan([name]) for name in self._writes_in_use()
        ] or [self._scan([])]
        if not delta_dfs:
            return base_df
        numbered_dfs = (
            df.withColumn("write_no", F.lit(write_no))
            for write_no, df in enumerate(delta_dfs)
        )
        changes_df = get_latest_records(
            reduce(DataFrame.union, numbered_dfs), self.keys, ["write_no"]
        ).select(self.columns)
        join_condition = [base_df[key].eqNullSafe(changes_df[key]) for key in self.keys]
        return base_df.join(changes_df, join_condition, "left_anti").union(changes_df)

    def _writes_in_use(self) -> list[str]:
        compacted_versions = self._numbers("folded=")[-1:]
        delta_versions = [
            version
            for version in self._numbers("changes=")
            if version > max(compacted_versions, default=-1)
        ]
        return [f"folded={version}" for version in compacted_versions] + [
            f"changes={version}" for version in delta_versions
        ]


class ModelStore:
    """Versioned storage for an MLlib model of class `kind`. Saving a new version does not affect concurrent loads."""

    def __init__(self, spark: SparkSession, path: str, kind: type[MLReadable]):
        self._folder = Folder(spark, path)
        self._kind = kind

    def save(self, model: MLWritable) -> None:
        self._folder.commit(f"version={self._newest() + 1}", model.save)

    def load(self) -> MLReadable:
        return self._kind.load(self._folder / f"version={self._newest()}")

    def _newest(self) -> int:
        return max(map(int, self._folder.names("version=")), default=-1)


def _load_partition_name(load_id: str) -> str:
    if not load_id or set(load_id) & set("/:*?[]{}\\"):
        raise ValueError(f"The load label {load_id!r} cannot name a folder.")
    return f"load={load_id}"


def _validate_version_order(folder: Folder, version: int, latest_version: int) -> None:
    if version < latest_version:
        raise ValueError(
            f"{folder.path} is at version {latest_version} and cannot take version {version}. "
            "A stream must keep the progress folder that it built the table with."
        )

"""Helpers for starting streaming queries with exactly-once micro-batch writes.

Spark checkpoints a micro-batch's offsets before running it and replays the last one after a crash. Writes to
the tables in `sources.store` are idempotent. Together, these make every stream in this package safe to restart.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tollcast.session import default_settings, is_local_mode
from tollcast.sources.arrivals import StreamSource, FolderFeed, get_micro_batch_bytes
from tollcast.sources.folders import Folder

# Defaults, applied only if not already set on the session.
_STATE_STORE_CONFIG = {
    # State grows with the number of entities, so store it off-heap and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge session windows within each partition before shuffling by key.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# The state partition count is fixed when a query first starts, but the cluster may scale up later.
_MIN_STATE_PARTITIONS_ON_CLUSTER = 200

_IDS_PER_TRIGGER = 10**9


@dataclass(frozen=True)
class Progress:
    """Checkpoint directory and trigger settings for a streaming query.

    With an `interval` such as "30 seconds", the query runs until stopped. Without one, it processes
    the input available at startup and then terminates.
    """

    folder: str
    interval: str | None = None


@dataclass(frozen=True)
class MicroBatch:
    number: int
    stream_id: str

    @property
    def load(self) -> str:
        """The load ID: an idempotency key that is stable on replay and unique across streams writing to a table."""
        return f"{self.stream_id}-{self.number:010d}"


def for_each_batch(
    source: StreamSource,
    progress: Progress,
    write_fn: Callable[[DataFrame, MicroBatch], object],
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `write_fn` on each micro-batch."""
    stream_df = source.files if isinstance(source, FolderFeed) else source
    folder = Folder(stream_df.sparkSession, progress.folder)
    stream_id = _get_or_create_stream_metadata(folder, "stream", uuid.uuid4().hex[:12])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_fn(batch_df, MicroBatch(batch_id, stream_id))

    def write_feed_batches(files_df: DataFrame, trigger_id: int) -> None:
        # A replayed trigger must be split into the same batches, even if the cluster has been resized.
        batch_bytes = int(
            _get_or_create_stream_metadata(
                folder, "batch_bytes", get_micro_batch_bytes(stream_df.sparkSession)
            )
        )
        for index, batch_df in enumerate(source.batches(files_df, batch_bytes)):
            write_batch(batch_df, trigger_id * _IDS_PER_TRIGGER + index)

    trigger = (
        {"processingTime": progress.interval}
        if progress.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(write_batch if stream_df is source else write_feed_batches)
        .option("checkpointLocation", folder / "checkpoint")
        .trigger(**trigger)
        .start()
    )


def for_each_update(
    aggregates: DataFrame,
    progress: Progress,
    write_fn: Callable[[DataFrame, MicroBatch], bool],
    mode: str = "update",
) -> StreamingQuery:
    """Start a streaming aggregation and pass updated groups to `write_fn`, which returns whether it wrote them."""

    def write_or_noop(batch_df: DataFrame, batch: MicroBatch) -> None:
        if not write_fn(batch_df, batch):
            # Spark commits state while computing the rows, so evaluate a replayed batch even if its write is skipped.
            batch_df.write.format("noop").mode("append").save()

    spark = aggregates.sparkSession
    cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        cores if is_local_mode(spark) else max(cores, _MIN_STATE_PARTITIONS_ON_CLUSTER)
    )
    with default_settings(
        spark,
        _STATE_STORE_CONFIG | {"spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        return for_each_batch(aggregates, progress, write_or_noop, mode)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse across actions. Lost partitions are recomputed from the source."""
    # Let AQE coalesce partitions. Otherwise, each write of a small batch creates one tiny file per shuffle partition.
    with default_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_or_create_stream_metadata(
    folder: Folder, key: str, initial_value: object
) -> str:
    """Return the stream's stored value for `key`, persisting `initial_value` on first use."""
    if not folder.names(f"{key}="):
        folder.create(f"{key}={initial_value}")
    return folder.names(f"{key}=")[0]

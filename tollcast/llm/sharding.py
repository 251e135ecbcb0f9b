"""Range-partition records into shards of near-equal byte size, using splitters sampled from their keys.

A record's key is the hash of its group (its text by default) followed by the hash of the record itself. Sorting by
key therefore shuffles the corpus while keeping each group's records adjacent.

1. Sample keys with probability proportional to record size, so that the sample quantiles split the key space into
   ranges of roughly equal byte size.
2. Compute the exact size of each range. Resample and split oversized ranges: at group boundaries if they contain
   several groups, or within the group if it is oversized on its own.
3. Pack consecutive ranges into shards, and sort each shard in partitions small enough for one task.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollcast.llm import corpus
from tollcast.llm.scratch import Scratch, materialize_result

_RECORD_MASK = (1 << 24) - 1
_SAMPLES_PER_RANGE = 24
_RANGES_PER_LIMIT = 3


@dataclass(frozen=True)
class _KeyRanges:
    """Key ranges with exact statistics. Range `i` is the half-open interval `[splitters[i - 1], splitters[i])`."""

    splitters: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


def assign_shards(
    docs: DataFrame,
    shards: int,
    group: Column | None = None,
    tolerance: float = 0.02,
    part_bytes: int = 1 << 30,
) -> DataFrame:
    """Add `size` (text bytes plus 1), `shard` (zero-based) and `slot` (contiguous zero-based index within the shard).

    A shard's size deviates from the mean by at most `tolerance` times the mean or the size of the largest record,
    whichever is greater. A group stays in one shard unless it exceeds that deviation or `part_bytes`. Null text has
    size 1, and each duplicate row gets its own slot. With fewer records than shards, some shards are empty.

    The driver holds one sample of about 72 keys per allowed deviation's worth of bytes, regardless of record count.
    """
    if shards < 1 or tolerance <= 0:
        raise ValueError("Sharding needs at least one shard and a tolerance above 0.")
    spark = docs.sparkSession
    key_col = corpus.unique_column_name(docs, "key")
    partition_col = corpus.unique_column_name(docs, "part")
    group_bits = F.xxhash64(corpus.text_bytes() if group is None else group).bitwiseAND(
        ~_RECORD_MASK
    )
    records = docs.withColumns(
        {
            key_col: group_bits
            + F.xxhash64(*corpus.doc_key()).bitwiseAND(_RECORD_MASK),
            "size": F.octet_length(corpus.text_bytes()).cast("long") + 1,
        }
    )
    ranges, max_bytes = _compute_ranges(
        records, key_col, tolerance / shards, part_bytes
    )
    if np.any((ranges.sizes > max_bytes) & (ranges.counts > 1)):
        # Duplicate rows have identical keys. Salt the keys with row ids and materialize so that the salt is stable.
        salt = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(_RECORD_MASK)
        records = materialize_result(
            records.withColumn(key_col, F.col(key_col).bitwiseXOR(salt)),
            "numbered-records",
        )
        ranges, max_bytes = _compute_ranges(
            records, key_col, tolerance / shards, part_bytes
        )

    task_bytes = min(
        part_bytes,
        ranges.sizes.sum() / int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    range_assignments = _assign_ranges_to_shards(ranges, shards, task_bytes)
    assignment = _range_lookup(ranges.splitters, range_assignments, F.col(key_col))
    assigned_df = records.withColumns(
        {
            "shard": assignment["shard"].cast("int"),
            "slot": assignment["slot"],
            partition_col: assignment["part"].cast("int"),
        }
    )
    window = Window.partitionBy("shard", partition_col).orderBy(key_col, "doc_id")
    return (
        assigned_df.repartitionById(
            int(range_assignments["part"][-1]) + 1, partition_col
        )
        .withColumn("slot", F.col("slot") + F.row_number().over(window) - 1)
        .drop(key_col, partition_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of `assign_shards` to a new directory as `shard=N/*.parquet` and read it back.

    Reading a shard's files in filename order yields its records in slot order.
    """
    sharded_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _compute_ranges(
    records: DataFrame, key_col: str, max_fraction: float, part_bytes: int
) -> tuple[_KeyRanges, float]:
    """Split ranges until each has a single key or fits a byte limit. Return the ranges and that limit."""
    with Scratch(records.sparkSession, "shard-keys") as scratch:
        key_sizes = scratch.store(records.select(F.col(key_col).alias("key"), "size"))
        ranges = _measure_ranges(key_sizes, np.zeros(0, np.int64))
        max_bytes = min(max_fraction * ranges.sizes.sum(), part_bytes)
        while (
            oversized := (ranges.sizes > max_bytes) & (ranges.lowest < ranges.highest)
        ).any():
            ranges = _measure_ranges(
                key_sizes,
                np.union1d(
                    ranges.splitters,
                    _sample_splitters(key_sizes, ranges, oversized, max_bytes),
                ),
            )
    return ranges, max_bytes


def _measure_ranges(key_sizes: DataFrame, splitters: np.ndarray) -> _KeyRanges:
    range_info = _range_lookup(
        splitters, {"number": np.arange(len(splitters) + 1)}, F.col("key")
    )
    stats_df = key_sizes.groupBy(range_info["number"]).agg(
        F.sum("size"), F.count("*"), F.min("key"), F.max("key")
    )
    range_idx, *aggregates = (
        column.to_numpy() for column in stats_df.toArrow().columns
    )
    stats = np.zeros((len(aggregates), len(splitters) + 1), np.int64)
    stats[:, range_idx] = aggregates
    return _KeyRanges(splitters, *stats)


def _sample_splitters(
    key_sizes: DataFrame, ranges: _KeyRanges, oversized: np.ndarray, max_bytes: float
) -> np.ndarray:
    """Pick splitters at the quantiles of a size-weighted sample of the oversized ranges, at least one per range."""
    range_info = _range_lookup(ranges.splitters, {"overfull": oversized}, F.col("key"))
    # Hash-based sampling is deterministic, so a retried task samples the same keys.
    uniform = F.pmod(
        F.xxhash64("key", F.lit(len(ranges.splitters))), F.lit(1 << 40)
    ) / (1 << 40)
    draws = F.floor(
        F.col("size") * float(_SAMPLES_PER_RANGE * _RANGES_PER_LIMIT / max_bytes)
        + uniform
    )
    sample_df = (
        key_sizes.select("key", draws.alias("draws"))
        .filter(F.col("draws") > 0)
        .filter(range_info["overfull"] == 1)
    )
    sample = np.sort(
        np.repeat(*(column.to_numpy() for column in sample_df.toArrow().columns))
    )

    candidates = np.concatenate(
        [sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE], ranges.highest[oversized]]
    )
    is_single_group = (ranges.lowest & ~_RECORD_MASK) == (
        ranges.highest & ~_RECORD_MASK
    )
    inside_group = is_single_group[
        np.searchsorted(ranges.splitters, candidates, "right")
    ]
    group_starts, counts = np.unique(
        candidates[~inside_group] & ~_RECORD_MASK, return_counts=True
    )
    # A group that spans several quantiles gets its own range.
    return np.concatenate(
        [
            candidates[inside_group],
            group_starts,
            group_starts[counts > 1] + (_RECORD_MASK + 1),
        ]
    )


def _assign_ranges_to_shards(
    ranges: _KeyRanges, shards: int, task_bytes: float
) -> dict[str, np.ndarray]:
    """Return each range's `shard`, its sort partition (`part`) and that partition's first `slot`."""
    midpoints = np.cumsum(ranges.sizes) - ranges.sizes / 2
    shard = np.minimum(midpoints * shards // max(ranges.sizes.sum(), 1), shards - 1)
    partition = (
        np.cumsum(
            (np.diff(shard, prepend=-1) > 0)
            | (np.diff(midpoints // max(task_bytes, 1), prepend=-1) > 0)
        )
        - 1
    )
    row_offsets = np.cumsum(ranges.counts) - ranges.counts
    first_slot = (
        row_offsets[np.searchsorted(partition, partition)]
        - row_offsets[np.searchsorted(shard, shard)]
    )
    return {"shard": shard, "part": partition, "slot": first_slot}


def _range_lookup(
    splitters: np.ndarray, values: dict[str, np.ndarray], key: Column
) -> Column:
    """Look up the range containing `key` and return its entries from the per-range `values` arrays as a struct."""

    def lookup_batch(keys: pa.Array) -> pa.Array:
        range_idx = np.searchsorted(splitters, keys.to_numpy(), "right")
        return pa.StructArray.from_arrays(
            [value[range_idx].astype(np.int64) for value in values.values()],
            list(values),
        )

    return F.arrow_udf(lookup_batch, ", ".join(f"{name} long" for name in values))(key)

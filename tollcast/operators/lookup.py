"""Skew-aware joins between a large DataFrame and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollcast.session import materialize

BROADCAST_BYTES_SETTING = "spark.tollcast.lookup.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# A key is hot if its rows exceed a quarter of the average shuffle partition size.
_SHARES_PER_PARTITION = 4


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Find skewed keys by row count or total `weight`, with the number of salt buckets for each in `ways`.

    A key is hot if it needs more than one bucket. There are four buckets per shuffle partition, which bounds
    the number of hot keys regardless of input size, so the result is always small enough to broadcast.
    """
    total_buckets = _SHARES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_sizes = df.groupBy(*keys).agg(F.sum(weight or F.lit(1)).alias("size"))
    salt_buckets = F.ceil(
        total_buckets * F.col("size") / key_sizes.agg(F.sum("size")).scalar()
    )
    return materialize(
        key_sizes.select(*keys, salt_buckets.alias("ways")).filter(F.col("ways") > 1)
    )


class LookupTable:
    """A lookup table, such as one model per entity, whose size is measured once to choose a join strategy.

    Small tables are broadcast, which avoids shuffling the input. Larger tables use a shuffle join, with each
    hot key salted in proportion to its row count. The table is read once on construction and once per join,
    so pass a stored or materialized DataFrame.

    Detecting hot keys requires a scan of the input. If the table was aggregated from that same input, set
    `counted_in` to its row count column to skip the scan.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], counted_in: str | None = None
    ):
        self._table = table
        self._keys = list(keys)
        self._counted_in = counted_in
        broadcast_threshold = int(
            table.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
            )
        )
        estimated_bytes = (
            table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
        )
        self._fits_broadcast = estimated_bytes <= broadcast_threshold

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join `df` to the lookup table. Supports left and inner joins."""
        if self._fits_broadcast:
            return df.join(F.broadcast(self._table), self._keys, how)

        hot_keys = F.broadcast(
            find_hot_keys(
                self._table if self._counted_in else df, self._keys, self._counted_in
            )
        )
        salt_buckets = F.coalesce("ways", F.lit(1))
        # Salting by input partition ID also spreads exact duplicates, and is deterministic across task retries.
        salted = (
            df.withColumn("salt", F.spark_partition_id())
            .join(hot_keys, self._keys, "left")
            .withColumn("salt", F.col("salt") % salt_buckets)
        )
        replicated_table = self._table.join(hot_keys, self._keys, "left").withColumn(
            "salt", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
        )
        return (
            salted.drop("ways")
            .join(replicated_table.drop("ways"), [*self._keys, "salt"], how)
            .drop("salt")
        )

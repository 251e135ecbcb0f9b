"""Order-based operators that avoid moving an entire group or table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollcast.operators.lookup import LookupTable
from tollcast.session import materialize

SLICE_COLUMN = "slice_no"


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest record per key according to `order_by` (nulls sort lowest), with any extra `aggregates`.

    Uses an aggregation instead of a window, so each task shuffles at most one row per key.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_columns)).alias("winner"), *aggregates
    )
    columns = [name if name in keys else f"winner.{name}" for name in df.columns]
    return latest.select(*columns, *latest.columns[len(keys) + 1 :])


def get_top_n(
    df: DataFrame, n: int, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`, per group or overall, with a 1-based rank in `place`.

    Spark applies the limit within each task before the shuffle (for up to 1,000 rows per group, by default).
    """
    candidates = df if by else df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates.withColumn("place", row_number).filter(F.col("place") <= n)


def assign_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows by `order_by` into slices of similar size, with the partition ID in `SLICE_COLUMN`.

    A group that is too large for one task spans several slices. The result is materialized because the range
    boundaries are sampled and must be the same for all downstream consumers.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a global 1-based row number: sort by `order_by`, count each partition, and offset its row IDs.

    The result is materialized in that order, so it can be written or read again without another sort.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                SLICE_COLUMN: F.spark_partition_id(),
                output_column: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy(SLICE_COLUMN)
        .agg(F.min(output_column), F.count("*"))
        .collect()
    )
    offsets = [0] * (partition_stats[-1][SLICE_COLUMN] + 1 if partition_stats else 1)
    next_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_number - first_id
        next_number += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        F.col(SLICE_COLUMN)
    ]
    return sorted_df.withColumn(output_column, F.col(output_column) + offset).drop(
        SLICE_COLUMN
    )


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
    numbered_in: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group of non-null `keys`. Unlike a window, this lets a group span many tasks.

    To skip the sort, set `numbered_in` to an existing global row number column ordered by `keys`, then `order_by`.
    """
    numbered = (
        df.withColumn(output_column, F.col(numbered_in))
        if numbered_in
        else with_global_row_number(df, [*keys, *order_by], output_column)
    )
    group_stats = materialize(
        numbered.groupBy(*keys).agg(
            F.min(output_column).alias("first_no"), F.count("*").alias("group_rows")
        )
    )
    joined = LookupTable(group_stats, keys, counted_in="group_rows").join(numbered)
    return joined.withColumn(
        output_column, F.col(output_column) - F.col("first_no") + 1
    ).select(*df.columns, output_column)


def compute_exact_median(
    counts: DataFrame, key: str, value_column: str, weight_column: str
) -> DataFrame:
    """Compute the exact `median` of the non-null `value_column` per `key`, with frequencies in `weight_column`.

    Spark's built-in `median` holds all of a group's values in one task. This uses cumulative weights to find
    the range partitions that contain each group's median, and searches only those.
    """
    # Wrap the key in a struct to make the join null-safe.
    partitioned = assign_range_slices(
        counts.select(F.struct(key).alias("group"), value_column, weight_column),
        ["group", value_column],
    )
    group_window = Window.partitionBy("group")
    weight = F.col(weight_column)
    total_weight = F.col("total")
    preceding_weight = F.col("before")
    contains_median = (2 * preceding_weight <= total_weight) & (
        2 * (preceding_weight + weight) >= total_weight
    )
    median_partitions = (
        partitioned.groupBy("group", SLICE_COLUMN)
        .agg(F.sum(weight_column).alias(weight_column))
        .withColumns(
            {
                "total": F.sum(weight).over(group_window),
                "before": F.sum(weight).over(group_window.orderBy(SLICE_COLUMN))
                - weight,
            }
        )
        .filter(contains_median)
        .drop(weight_column)
    )
    cumulative_window = (
        Window.partitionBy("group", SLICE_COLUMN)
        .orderBy(value_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        LookupTable(materialize(median_partitions), ["group", SLICE_COLUMN])
        .join(partitioned, "inner")
        .withColumn(
            "before", preceding_weight + F.sum(weight).over(cumulative_window) - weight
        )
        .filter(contains_median)
        .groupBy(F.col("group")[key].alias(key))
        .agg((F.min(value_column) / 2 + F.max(value_column) / 2).alias("median"))
    )

"""Approximate aggregations using sketches and samples of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollcast.functions.accuracy import absolute_error
from tollcast.functions.reports import decade
from tollcast.functions.splits import SEED, seeded_row_hash
from tollcast.operators.ordering import get_top_n

YEAR_SKETCHES_SCHEMA = "year int, total_deaths bigint, entities binary"

# HyperLogLog with 2^14 registers: at most 16 KiB per year, for a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# This many counters keep the frequent-items sketch's error below 0.1% of the row count.
_MAX_TRACKED_ENTITIES = 4_000


def build_year_sketches(predictions: DataFrame) -> DataFrame:
    """Build a mergeable summary per year: total deaths and a HyperLogLog sketch of distinct entities."""
    # Hash the names first, because the sketch ignores empty strings.
    entity_sketch = F.hll_sketch_agg(F.xxhash64("entity"), _SKETCH_BITS)
    return predictions.groupBy("year").agg(
        F.sum("reported_deaths").alias("total_deaths"), entity_sketch.alias("entities")
    )


def merge_sketches_by_decade(sketches: DataFrame) -> DataFrame:
    """Merge yearly sketches by decade and overall ('all'). Filter the input to query a range of years."""
    periods = sketches.withColumn("period", decade().cast("string"))
    aggregates = [
        F.coalesce(F.sum("total_deaths"), F.lit(0)).alias("total_deaths"),
        F.hll_sketch_estimate(F.hll_union_agg("entities")).alias("entity_estimate"),
    ]
    return (
        periods.groupBy("period")
        .agg(*aggregates)
        .union(sketches.agg(F.lit("all"), *aggregates))
    )


def estimate_error_quantiles(
    predictions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate the given percentiles of the absolute error for each year."""
    quantiles = F.percentile_approx(
        absolute_error(),
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    yearly_quantiles = predictions.groupBy("year").agg(
        F.count("*").alias("row_count"), quantiles.alias("abs_error")
    )
    with_percentiles = yearly_quantiles.withColumn("pct", F.lit(list(percentiles)))
    return with_percentiles.select(
        "year", "row_count", F.inline(F.arrays_zip("pct", "abs_error"))
    )


def find_frequent_entities(
    observations: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Return every entity whose fraction of the rows is at least `min_support`, and none below half of that."""
    max_tracked = max(_MAX_TRACKED_ENTITIES, int(40 / min_support))
    summary = observations.filter(F.isnotnull("entity")).agg(
        F.count("*").alias("total_rows"),
        F.call_function(
            "approx_top_k",
            F.col("entity"),
            F.lit(int(2 / min_support)),
            F.lit(max_tracked),
        ).alias("leaders"),
    )
    top_entities = summary.select(
        F.inline("leaders").alias("entity", "row_estimate"), "total_rows"
    )
    return top_entities.filter(
        F.col("row_estimate") >= 0.75 * min_support * F.col("total_rows")
    )


def sample_per_entity(
    predictions: DataFrame, sample_size: int = 50, seed: int = SEED
) -> DataFrame:
    """Uniformly sample up to `sample_size` rows per entity; `weight` is the number of rows each one represents."""
    sampled = get_top_n(
        predictions, sample_size, [seeded_row_hash("id", seed), "id"], ["entity"]
    ).drop("place")
    weights = predictions.groupBy("entity").agg(
        (F.count("*") / F.least(F.count("*"), F.lit(sample_size))).alias("weight")
    )
    draw_no = F.row_number().over(Window.partitionBy("entity").orderBy("id"))
    return sampled.withColumn("draw_no", draw_no).join(weights, "entity")

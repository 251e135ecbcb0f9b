"""Mergeable quantile sketches stored as DataFrames, based on DDSketch (Masson et al., 2019).

A sketch counts non-negative values in logarithmic buckets, so every quantile is accurate to within `RELATIVE_ERROR`.
Merging sums the bucket counts. It is lossless and order-independent, so merging sketches from different tasks, sources
or days gives exactly the sketch of the combined data. Values between 1e-9 and 1e9 need about 2,000 buckets, regardless
of row count.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(2**31)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of `value_col` per `keys` group, as rows of `bucket` and `count`. Null values are ignored."""
    bucket = F.when(
        F.col(value_col) > 0, F.ceil(F.log(value_col) / math.log(_BUCKET_GROWTH_FACTOR))
    ).otherwise(_ZERO_BUCKET)
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, bucket.cast("int").alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the value `count` and one quantile column per entry in `probabilities` (0 to 1) for each `keys` group."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = (
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    quantiles = (
        F.min(F.when(F.col("reached") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    )
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantiles)
    )

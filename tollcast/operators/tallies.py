"""Additive measures from which all dashboard metrics are derived.

Measures are computed per prediction row and can be rolled up to any coarser grain. Cards, rankings and
trends accept measures at any grain that includes their grouping columns, so the same code works on the raw
table, per selection or entity (`by`), and on a pre-aggregated summary shared by several panels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollcast.functions.accuracy import relative_error

# Means are stored as `<name>_sum` and `<name>_rows` columns so that they can be re-aggregated.
_MEAN_METRICS = ("r2", "error", "positive_error")
_MEASURES = (
    "row_count",
    "reported_deaths",
    "predicted_deaths",
    *(f"{name}_{suffix}" for name in _MEAN_METRICS for suffix in ("sum", "rows")),
)


def with_measures(predictions: DataFrame) -> DataFrame:
    """Add the measure columns to prediction rows. Spark prunes any that a query does not use."""
    r2 = F.coalesce("model_r2", F.lit(0.0))
    error = relative_error()
    metric_values = (
        F.when(~F.isnan(r2), r2),
        error,
        F.when(F.col("predicted_deaths") > 0, error),
    )
    measure_cols = {"row_count": F.lit(1)}
    for name, value in zip(_MEAN_METRICS, metric_values, strict=True):
        measure_cols |= {
            f"{name}_sum": value,
            f"{name}_rows": value.isNotNull().cast("int"),
        }
    return predictions.withColumns(measure_cols)


def measure_sums() -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure's name."""
    return [F.expr(f"sum({name}) AS {name}") for name in _MEASURES]


def roll_up(measures: DataFrame, *keys: str | Column) -> DataFrame:
    """Group by `keys` and sum each measure."""
    return measures.groupBy(*keys).agg(*measure_sums())


def prediction_accuracy() -> Column:
    """Return 100 minus the mean relative error in percent. May be negative; null if no count is above 0."""
    return 100 - 100 * _mean_from_sums("error")


def headline_accuracy() -> Column:
    """Return the accuracy KPI, clamped to 0-100, using the method reported by `headline_basis`."""
    score = F.when(_mean_from_sums("r2") > 0, _mean_from_sums("r2")).otherwise(
        1 - _mean_from_sums("positive_error")
    )
    return F.least(F.greatest(100 * score, F.lit(0.0)), F.lit(100.0))


def headline_basis() -> Column:
    """Return the method used for the accuracy KPI.

    'r2' if the mean R-squared is positive; else 'error' if any row has a positive count and prediction; else 'none'.
    """
    return (
        F.when(_mean_from_sums("r2") > 0, "r2")
        .when(F.col("positive_error_rows") > 0, "error")
        .otherwise("none")
    )


def _mean_from_sums(name: str) -> Column:
    return F.try_divide(f"{name}_sum", f"{name}_rows")

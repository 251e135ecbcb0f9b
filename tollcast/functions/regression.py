"""Elastic-net regression of deaths on year, implemented with built-in aggregates.

With a single feature, elastic net has a closed-form solution in the means, standard deviations and covariance.
Fitting therefore takes one pass with map-side aggregation, and a single `groupBy` can fit millions of models.
The solution is the one that MLlib's `LinearRegression` converges to.
"""

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

FALLBACK_FACTOR = 1.05

TREND_LINE_SCHEMA = "struct<mean_year double, mean_deaths double, slope double>"


@dataclass(frozen=True)
class Penalty:
    """Elastic-net regularization parameters, equivalent to MLlib's `regParam` and `elasticNetParam`.

    Pass columns instead of numbers to vary the penalty per row, as in a grid search.
    """

    strength: float | Column = 0.1
    l1_share: float | Column = 0.8

    @property
    def l1(self) -> float | Column:
        return self.strength * self.l1_share

    @property
    def l2(self) -> float | Column:
        return self.strength * (1 - self.l1_share)


DEFAULT_PENALTY = Penalty()


def moments(over: WindowSpec | None = None) -> Column:
    """Aggregate the sufficient statistics for regressing `reported_deaths` on `year`, per group or `over` a window.

    The struct holds the number of `rows`, both means, both population standard deviations and the `covariance`.
    """

    def apply_window(aggregate: Column) -> Column:
        return aggregate if over is None else aggregate.over(over)

    def stddev(col_name: str) -> Column:
        # Merging partial aggregates can introduce rounding error, but constant values must give exactly 0.
        has_variance = apply_window(F.min(col_name)) < apply_window(F.max(col_name))
        return F.when(has_variance, apply_window(F.stddev_pop(col_name))).otherwise(0.0)

    return F.struct(
        apply_window(F.count("year")).alias("rows"),
        apply_window(F.avg("year")).alias("mean_year"),
        apply_window(F.avg("reported_deaths")).alias("mean_deaths"),
        stddev("year").alias("year_spread"),
        stddev("reported_deaths").alias("deaths_spread"),
        apply_window(F.covar_pop("year", "reported_deaths")).alias("covariance"),
    )


def merge_moments(partials: Column) -> Column:
    """Aggregate the partial `moments` of disjoint sets of rows into the moments of their union."""
    row_count = F.sum(partials["rows"])

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(F.sum(partials["rows"] * value), row_count)

    def between_group_cov(left: str, right: str) -> Column:
        return weighted_mean(partials[left] * partials[right]) - weighted_mean(
            partials[left]
        ) * weighted_mean(partials[right])

    def combined_stddev(stddev_field: str, mean_field: str) -> Column:
        between_group_var = F.when(
            F.min(partials[mean_field]) < F.max(partials[mean_field]),
            between_group_cov(mean_field, mean_field),
        )
        return F.sqrt(
            weighted_mean(partials[stddev_field] ** 2)
            + F.greatest(between_group_var, F.lit(0.0))
        )

    return F.struct(
        F.coalesce(row_count, F.lit(0)).alias("rows"),
        weighted_mean(partials["mean_year"]).alias("mean_year"),
        weighted_mean(partials["mean_deaths"]).alias("mean_deaths"),
        combined_stddev("year_spread", "mean_year").alias("year_spread"),
        combined_stddev("deaths_spread", "mean_deaths").alias("deaths_spread"),
        (
            weighted_mean(partials["covariance"])
            + between_group_cov("mean_year", "mean_deaths")
        ).alias("covariance"),
    )


def fit_trend_line(stats: Column, penalty: Penalty = DEFAULT_PENALTY) -> Column:
    """Fit a `TREND_LINE_SCHEMA` line from `moments`; null with no rows. The slope is 0 for constant years or counts."""
    covariance = stats["covariance"]
    year_stddev = stats["year_spread"]
    deaths_stddev = stats["deaths_spread"]
    soft_thresholded = F.signum(covariance) * F.greatest(
        F.abs(covariance) / year_stddev - penalty.l1, F.lit(0.0)
    )
    has_variance = F.least(year_stddev, deaths_stddev) > 0
    slope = F.when(
        has_variance,
        soft_thresholded / (year_stddev * (1 + penalty.l2 / deaths_stddev)),
    ).otherwise(0.0)
    line = F.struct(
        stats["mean_year"].alias("mean_year"),
        stats["mean_deaths"].alias("mean_deaths"),
        slope.alias("slope"),
    )
    return F.when(stats["rows"] > 0, line)


def evaluate_line(line: Column, year: Column) -> Column:
    """Evaluate the trend line at `year`, using mean-centred form because the intercept at year 0 is very large."""
    return line["mean_deaths"] + line["slope"] * (year - line["mean_year"])


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike `greatest`, this preserves nulls."""
    return F.when(value < 0, 0.0).otherwise(value)


def predict_deaths(line: Column, year: Column) -> Column:
    """Predict the deaths for a year, clipped at 0. Return null if the trend line is null."""
    return clip_at_zero(evaluate_line(line, year))


def fallback_prediction() -> Column:
    """Return the reported count scaled by `FALLBACK_FACTOR`, for use when no model can be trained."""
    return F.col("reported_deaths") * FALLBACK_FACTOR


def sum_squared_deviations(stats: Column, baseline: Column) -> Column:
    """Compute the sum of squared deviations of the death counts from `baseline`, given their `moments`."""
    return stats["rows"] * (
        stats["deaths_spread"] ** 2 + (stats["mean_deaths"] - baseline) ** 2
    )


def r_squared(ss_residual: Column, ss_total: Column) -> Column:
    """Compute R-squared from sums of squares. As in MLlib, constant counts give -Infinity, or NaN for a perfect fit."""
    zero_variance_result = F.when(ss_residual > 0, float("-inf")).when(
        ss_residual == 0, float("nan")
    )
    return F.when(ss_total > 0, 1 - ss_residual / ss_total).otherwise(
        zero_variance_result
    )

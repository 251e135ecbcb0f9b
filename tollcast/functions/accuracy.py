"""Error metrics comparing `predicted_deaths` with `reported_deaths`."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def absolute_error() -> Column:
    return F.abs(F.col("predicted_deaths") - F.col("reported_deaths"))


def relative_error() -> Column:
    """Return the absolute error divided by the reported count, or null if that count is not positive."""
    return F.when(
        F.col("reported_deaths") > 0, absolute_error() / F.col("reported_deaths")
    )


def root_mean_square(error: Column) -> Column:
    """Aggregate `error` into the root mean squared error (RMSE)."""
    return F.sqrt(F.avg(error * error))


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values. Spark orders NaN above infinity, so one comparison covers both."""
    return F.abs(value) < float("inf")

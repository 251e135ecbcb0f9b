"""Forecasting from `counts`, a DataFrame with one row per entity and year."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollcast.functions import regression
from tollcast.models import trend

HORIZON_YEARS = 5
MIN_HISTORY_YEARS = 3
HOLDOUT_START_YEAR = 2014


def extrapolate_trends(
    counts: DataFrame,
    horizon: int = HORIZON_YEARS,
    min_history: int = MIN_HISTORY_YEARS,
) -> DataFrame:
    """Extrapolate each entity's trend line for `horizon` years after its last report."""
    lines = trend.fit(
        counts, ["entity"], F.max("year").cast("bigint").alias("last_year")
    )
    forecast_steps = lines.filter(F.col("row_count") >= min_history).withColumn(
        "horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    year = F.col("last_year") + F.col("horizon")
    predicted = regression.predict_deaths(F.col("line"), year)
    return forecast_steps.select(
        "entity",
        "horizon",
        year.alias("forecast_year"),
        predicted.alias("predicted_deaths"),
    )


def build_next_year_examples(counts: DataFrame) -> DataFrame:
    """Build an example for each non-negative count whose entity also has one for the previous year.

    The `history` features use earlier counts only. Counts are heavy-tailed, so `label` and `history` are on the
    scale ln(1 + count). Rolling means over several windows smooth out isolated outbreak years, and the mean of
    non-zero years limits the effect of years without deaths.
    """
    entity_window = Window.partitionBy("entity").orderBy("year")
    log_deaths = F.col("label")
    lag1 = F.lag(log_deaths).over(entity_window)

    def trailing_mean(value: Column, frame_start: int) -> Column:
        return F.avg(value).over(entity_window.rowsBetween(frame_start, -1))

    history = F.array(
        lag1,
        F.coalesce(F.lag(log_deaths, 2).over(entity_window), lag1),
        trailing_mean(log_deaths, -5),
        trailing_mean(log_deaths, -10),
        trailing_mean(log_deaths, Window.unboundedPreceding),
        F.coalesce(trailing_mean(F.when(log_deaths > 0, log_deaths), -10), F.lit(0.0)),
    )
    is_consecutive = (
        F.lag("year").over(entity_window) == F.col("year").cast("bigint") - 1
    )
    return (
        counts.filter(F.col("reported_deaths") >= 0)
        .withColumn("label", F.log1p("reported_deaths"))
        .withColumns(
            {
                "history": history,
                "previous_deaths": F.when(
                    is_consecutive, F.lag("reported_deaths").over(entity_window)
                ),
            }
        )
        .filter(F.isnotnull("previous_deaths"))
    )


def train_next_year(examples: DataFrame) -> LinearRegressionModel | None:
    """Fit one model for all entities in a single pass. Return None if there are no examples."""
    if examples.isEmpty():
        return None
    # A small ridge penalty keeps the normal equations solvable when short histories make the means collinear.
    regressor = LinearRegression(solver="normal", regParam=1e-4)
    return regressor.fit(
        examples.select("label", array_to_vector(F.col("history")).alias("features"))
    )


def predict_next_year(
    examples: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Add `predicted_deaths`, falling back to the previous year's count if `model` is None."""
    if model is None:
        return examples.withColumn(
            "predicted_deaths", F.col("previous_deaths").cast("double")
        )
    predictions = model.transform(
        examples.withColumn("features", array_to_vector(F.col("history")))
    )
    return predictions.withColumn(
        "predicted_deaths", regression.clip_at_zero(F.expm1("prediction"))
    )

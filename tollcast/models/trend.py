"""The trend model: elastic-net linear regression of deaths on year, for any grouping of the reports.

All functions expect reports with a year and a count. `by=()` fits one line, `by=["entity"]` one per entity
and `by=["batch_id"]` one per batch. Rows are pre-aggregated to moments before any shuffle, so large groups
do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollcast.functions import regression
from tollcast.functions.regression import DEFAULT_PENALTY, TREND_LINE_SCHEMA, Penalty
from tollcast.operators.lookup import LookupTable
from tollcast.session import materialize

ENTITY_LINES_SCHEMA = f"entity string, line {TREND_LINE_SCHEMA}"


def fit(
    reports: DataFrame,
    by: Sequence[str],
    *aggregates: Column,
    penalty: Penalty = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit a `line` per group and return it with `row_count` and any extra `aggregates`. Supports streaming input."""
    groups = reports.groupBy(*by).agg(
        regression.moments().alias("moments"), *aggregates
    )
    model_columns = {
        "row_count": F.col("moments.rows"),
        "line": regression.fit_trend_line(F.col("moments"), penalty),
    }
    return groups.withColumns(model_columns).drop("moments")


def fit_entity_lines(reports: DataFrame) -> DataFrame:
    """Fit a trend line for each entity with reports in at least two distinct years."""
    lines = fit(reports, ["entity"], (F.min("year") < F.max("year")).alias("has_trend"))
    return lines.filter("has_trend").select("entity", "line")


def aggregate_train_test_moments(
    reports: DataFrame, is_train: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each group to `moments`: one row per `test_year`, plus one training row with a null `test_year`.

    Predictions depend only on the year, so a year's moments give its exact squared error. Training and
    testing therefore share one scan, and each group is reduced to at most one small test row per year.
    """
    test_year = F.when(~is_train, F.col("year")).alias("test_year")
    return reports.groupBy(*by, test_year).agg(regression.moments().alias("moments"))


def fit_and_evaluate(
    train_test_moments: DataFrame,
    by: Sequence[str] = (),
    penalty: Penalty = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit a line to each group's training moments and `evaluate` it on the group's test moments."""
    train_moments = F.first(
        F.when(F.isnull("test_year"), F.col("moments")), ignorenulls=True
    )
    with_train_moments = train_test_moments.withColumn(
        "training", train_moments.over(Window.partitionBy(*by))
    )
    return evaluate(
        with_train_moments, regression.fit_trend_line(F.col("training"), penalty), by
    )


def evaluate(
    train_test_moments: DataFrame, line: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's `line`, `train_rows`, `test_rows`, and test-set `rmse` and `r2`.

    Expects the output of `aggregate_train_test_moments`. Metrics are null for groups with no line or no test rows.
    """
    moments = F.col("moments")
    is_test = F.isnotnull("test_year")
    test_rows = F.when(is_test, moments["rows"])
    group_window = Window.partitionBy(*by)
    test_mean = F.sum(test_rows * moments["mean_deaths"]).over(group_window) / F.sum(
        test_rows
    ).over(group_window)
    predicted = regression.predict_deaths(F.col("line"), F.col("test_year"))
    groups = (
        train_test_moments.withColumns(
            {"line": line, "test_mean": F.when(is_test, test_mean)}
        )
        .groupBy(*by)
        .agg(
            F.first("line").alias("line"),
            F.coalesce(F.sum(F.when(~is_test, moments["rows"])), F.lit(0)).alias(
                "train_rows"
            ),
            F.coalesce(F.sum(test_rows), F.lit(0)).alias("test_rows"),
            F.sum(regression.sum_squared_deviations(moments, predicted)).alias(
                "squared_error"
            ),
            F.sum(regression.sum_squared_deviations(moments, F.col("test_mean"))).alias(
                "scatter"
            ),
        )
    )
    squared_error = F.col("squared_error")
    return groups.select(
        *by,
        "line",
        "train_rows",
        "test_rows",
        F.sqrt(F.try_divide(squared_error, "test_rows")).alias("rmse"),
        regression.r_squared(squared_error, F.col("scatter")).alias("r2"),
    )


def train_and_test(
    reports: DataFrame,
    is_train: Column,
    by: Sequence[str] = (),
    penalty: Penalty = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit a model on each group's training rows and evaluate it on the test rows. See `evaluate` for the output."""
    return fit_and_evaluate(
        aggregate_train_test_moments(reports, is_train, by), by, penalty
    )


def summarize_models(models: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the `slope`, `intercept`, row counts and metrics of each evaluated model."""
    intercept = regression.evaluate_line(F.col("line"), F.lit(0)).alias("intercept")
    return models.select(
        *by, "train_rows", "test_rows", "line.slope", intercept, "rmse", "r2"
    )


def predict(reports: DataFrame) -> DataFrame:
    """Replace `line` with `predicted_deaths`. Rows with a null line use the fallback, flagged by `is_fallback`."""
    line = F.col("line")
    predicted = F.coalesce(
        regression.predict_deaths(line, F.col("year")), regression.fallback_prediction()
    )
    return reports.withColumns(
        {"predicted_deaths": predicted, "is_fallback": line.isNull()}
    ).drop("line")


def train_and_score(
    reports: DataFrame, is_train: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Train a model per group, score all of the group's rows, and add `model_rmse` and `model_r2`.

    Groups with no training rows or no test rows get the fallback prediction and null metrics.
    """
    model = F.struct(
        "line", F.col("rmse").alias("model_rmse"), F.col("r2").alias("model_r2")
    )
    models = train_and_test(reports, is_train, by).select(
        *by,
        F.when(F.isnotnull("rmse"), model).alias("model"),
        (F.col("train_rows") + F.col("test_rows")).alias("group_rows"),
    )
    if by:
        joined = LookupTable(materialize(models), by, counted_in="group_rows").join(
            reports
        )
    else:
        joined = reports.withColumn("model", models.select("model").scalar())
    return predict(joined.select(*reports.columns, "model.*"))

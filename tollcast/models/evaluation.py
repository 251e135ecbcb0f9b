"""Trend model evaluation: cross-validation, model comparison and backtesting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollcast.functions import regression
from tollcast.functions.accuracy import absolute_error, root_mean_square
from tollcast.functions.regression import Penalty
from tollcast.functions.splits import key_bucket, is_train_by_key
from tollcast.models import trend
from tollcast.operators.lookup import LookupTable
from tollcast.session import materialize

REGULARIZATION_STRENGTHS = (0.01, 0.1, 1.0, 10.0, 100.0)
L1_RATIOS = (0.0, 0.5, 0.8, 1.0)
NUM_FOLDS = 5
MIN_BACKTEST_HISTORY = 3


def cross_validate(
    reports: DataFrame,
    strengths: Sequence[float] = REGULARIZATION_STRENGTHS,
    l1_ratios: Sequence[float] = L1_RATIOS,
    n_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Grid-search penalties, returning each one's mean RMSE across folds, its `line` fitted on all rows, and `is_best`.

    The reports are scanned once and aggregated into moments by fold and year. Every fit reuses those moments.
    """
    fold_moments = reports.groupBy(key_bucket(n_folds).alias("fold"), "year").agg(
        regression.moments().alias("moments")
    )
    split_moments = (
        # A null placeholder row does not affect any fit, but keeps the grid in the result when the input is empty.
        fold_moments.union(reports.sparkSession.sql("SELECT NULL, NULL, NULL"))
        # Index `n_folds` matches no fold, so it holds out nothing and yields the fit on all rows.
        .withColumn("held_out", F.explode(F.sequence(F.lit(0), F.lit(n_folds))))
        .groupBy(
            "held_out",
            F.when(F.col("fold") == F.col("held_out"), F.col("year")).alias(
                "test_year"
            ),
        )
        .agg(regression.merge_moments(F.col("moments")).alias("moments"))
    )

    grid = {"strength": strengths, "l1_share": l1_ratios}
    for name, values in grid.items():
        split_moments = split_moments.withColumn(
            name, F.explode(F.lit([float(value) for value in values]))
        )
    scores = (
        trend.fit_and_evaluate(
            split_moments,
            [*grid, "held_out"],
            Penalty(F.col("strength"), F.col("l1_share")),
        )
        .groupBy(*grid)
        .agg(F.avg("rmse").alias("cv_rmse"), F.max_by("line", "held_out").alias("line"))
    )
    return scores.withColumn(
        "is_best",
        F.row_number().over(Window.orderBy(F.asc_nulls_last("cv_rmse"), *grid)) == 1,
    )


def evaluate_candidate_models(reports: DataFrame) -> DataFrame:
    """Compare the test errors of a global trend line, per-entity lines and per-entity means on the same split.

    Entities without training rows fall back to the global line.
    """
    moments, year = F.col("moments"), F.col("year")
    train_moments = materialize(
        reports.filter(is_train_by_key())
        .groupBy("entity")
        .agg(regression.moments().alias("moments"))
    )
    global_line = train_moments.agg(
        regression.merge_moments(moments).alias("moments")
    ).select(regression.fit_trend_line(moments))
    entity_lines = LookupTable(
        train_moments.select(
            "entity", regression.fit_trend_line(moments).alias("line")
        ),
        ["entity"],
    )
    test_df = entity_lines.join(reports.filter(~is_train_by_key())).withColumn(
        "overall", global_line.scalar()
    )

    global_prediction = regression.predict_deaths(F.col("overall"), year)
    predictors = {
        "global_line": global_prediction,
        "entity_line": F.coalesce(
            regression.predict_deaths(F.col("line"), year), global_prediction
        ),
        "entity_mean": F.coalesce(
            regression.clip_at_zero(F.col("line.mean_deaths")), global_prediction
        ),
    }
    scores = [
        F.struct(
            F.lit(name).alias("predictor"),
            F.count("*").alias("test_rows"),
            root_mean_square(predicted - F.col("reported_deaths")).alias("rmse"),
            F.avg(F.abs(predicted - F.col("reported_deaths"))).alias("mae"),
        )
        for name, predicted in predictors.items()
    ]
    return test_df.agg(F.array(*scores).alias("scores")).select(F.inline("scores"))


def backtest(counts: DataFrame, min_history: int = MIN_BACKTEST_HISTORY) -> DataFrame:
    """Return errors by year for expanding-window forecasts of each entity and for a naive last-value baseline.

    `counts` has one row per entity and year. Cumulative moments provide all of an entity's fits in one pass.
    """
    entity_window = Window.partitionBy("entity").orderBy("year")
    history = F.col("history")
    targets = (
        counts.withColumns(
            {
                "history": regression.moments(
                    over=entity_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "last_count": F.lag("reported_deaths")
                .over(entity_window)
                .cast("bigint"),
            }
        )
        .filter(history["rows"] >= min_history)
        .withColumn("line", regression.fit_trend_line(history))
    )
    return (
        trend.predict(targets)
        .groupBy("year")
        .agg(
            F.count("*").alias("target_count"),
            root_mean_square(absolute_error()).alias("rmse"),
            F.avg(absolute_error()).alias("mae"),
            F.avg(F.abs(F.col("last_count") - F.col("reported_deaths"))).alias(
                "naive_mae"
            ),
        )
    )

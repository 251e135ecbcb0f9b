"""Tests that compare the models with MLlib, brute-force references and series with known results."""

import random
import statistics
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import functions as F

from tests.support import assert_same_rows, to_tuples
from tollcast.functions import regression
from tollcast.functions.regression import Penalty
from tollcast.functions.splits import is_train_by_row
from tollcast.jobs import training
from tollcast.models import clusters, estimator, forecast, lagged, series, trend
from tollcast.sources.store import ModelStore

COUNTS_SCHEMA = "entity string, year int, reported_deaths int"
NAN, MINUS_INFINITY = float("nan"), float("-inf")


@pytest.fixture
def falling(frame):
    """Return noisy counts for five entities, declining steeply enough that the fitted trend ends below zero."""
    rng, years = random.Random(6), range(1960, 2024)
    rows = [
        (entity, year, max(0, 9 * (2005 - year) + rng.randint(-90, 90)))
        for entity in "ABCDE"
        for year in years
    ]
    return frame(rows, COUNTS_SCHEMA).repartition(3)


@pytest.mark.parametrize(
    "penalty", [Penalty(), Penalty(50.0, 0.0), Penalty(50.0, 0.5), Penalty(1000.0, 1.0)]
)
def test_closed_form_fit_and_metrics_match_mllib(falling, penalty):
    is_train = F.col("year") % 5 != 0
    actual = trend.summarize_models(
        trend.train_and_test(falling, is_train, penalty=penalty)
    ).first()

    model = estimator.build_trend_estimator(penalty).fit(falling.filter(is_train))
    predictions_df = model.transform(falling.filter(~is_train))
    evaluator = RegressionEvaluator(
        labelCol="reported_deaths", predictionCol="predicted_deaths"
    )
    expected_metrics = [
        evaluator.setMetricName(name).evaluate(predictions_df)
        for name in ("rmse", "r2")
    ]

    linear_model = model.stages[1]
    assert [actual.slope, actual.intercept] == pytest.approx(
        [linear_model.coefficients[0], linear_model.intercept], rel=1e-6
    )
    assert [actual.rmse, actual.r2] == pytest.approx(expected_metrics, rel=1e-6)
    assert list(
        estimator.compute_prediction_metrics(predictions_df).first()
    ) == pytest.approx(expected_metrics, rel=1e-9)


def test_scores_groups_with_undefined_slope_or_metrics(frame):
    points_by_entity = {
        "one year": [(2000, 1, True), (2000, 3, True), (2010, 5, False)],
        "hit exactly": [
            (2000, 7, True),
            (2001, 7, True),
            (2002, 7, False),
            (2003, 7, False),
        ],
        "below zero": [(2000, -4, True), (2001, 0, False)],
        "no test rows": [(2000, 100, True)],
        "no training rows": [(2000, -100, False)],
    }
    rows = [
        (entity, *point)
        for entity, points in points_by_entity.items()
        for point in points
    ]
    scored_df = trend.train_and_score(
        frame(rows, f"{COUNTS_SCHEMA}, is_train boolean"), F.col("is_train"), ["entity"]
    )
    assert_same_rows(
        scored_df.select(
            "entity", "predicted_deaths", "model_rmse", "model_r2", "is_fallback"
        ).distinct(),
        [
            ("one year", 2.0, 3.0, MINUS_INFINITY, False),
            ("hit exactly", 7.0, 0.0, NAN, False),
            ("below zero", 0.0, 0.0, NAN, False),
            ("no test rows", 105.0, None, None, True),
            ("no training rows", -105.0, None, None, True),
        ],
    )


def test_clip_at_zero_preserves_null_and_nan(frame):
    df = frame([(-1.0,), (2.0,), (None,), (NAN,)], "value double")
    assert_same_rows(
        df.select(regression.clip_at_zero(F.col("value"))),
        [(0.0,), (2.0,), (None,), (NAN,)],
    )


def test_merged_partial_moments_match_global_moments(falling):
    partials_df = falling.groupBy(F.col("reported_deaths") % 7).agg(
        regression.moments().alias("part")
    )
    merged_df = partials_df.agg(
        regression.merge_moments(F.col("part")).alias("moments")
    )
    assert_same_rows(
        merged_df.select("moments.*"),
        falling.agg(regression.moments().alias("moments")).select("moments.*"),
    )


def test_random_split_depends_on_seed_not_partitioning(spark):
    def get_training_ids(num_partitions: int, seed: int) -> set:
        return set(
            to_tuples(
                spark.range(1000, numPartitions=num_partitions).filter(
                    is_train_by_row("id", seed=seed)
                )
            )
        )

    assert get_training_ids(1, 42) == get_training_ids(7, 42) != get_training_ids(1, 43)


def test_saved_mllib_model_reproduces_job_predictions(spark, falling, tmp_path):
    observations_df = falling.withColumn("obs_id", F.xxhash64("entity", "year"))
    scored_df = training.score_with_estimator(observations_df, str(tmp_path)).select(
        "year", "predicted_deaths"
    )
    assert_same_rows(
        ModelStore(spark, str(tmp_path), PipelineModel)
        .load()
        .transform(falling.select("year")),
        scored_df,
    )
    assert scored_df.agg(F.min("predicted_deaths")).first()[0] == 0


def test_saved_trends_include_hyperparameters_and_metrics(spark, falling, tmp_path):
    evaluated = training.train_global_trend(
        falling, str(tmp_path / "global"), Penalty(2.0, 0.5)
    ).first()
    saved = spark.read.parquet(str(tmp_path / "global")).first()
    assert (saved.strength, saved.l1_share, saved.line) == (2.0, 0.5, evaluated.line)
    assert (saved.rmse, saved.r2) == pytest.approx((evaluated.rmse, evaluated.r2))

    best = min(
        training.tune_trend(falling, str(tmp_path / "tuned")).collect(),
        key=lambda candidate: candidate.cv_rmse,
    )
    refitted_df = trend.fit(falling, [], penalty=Penalty(best.strength, best.l1_share))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "tuned")).select("line.*"),
        refitted_df.select("line.*"),
    )


@pytest.mark.parametrize("penalty", [Penalty(), Penalty(120.0, 1.0)])
def test_lagged_model_matches_converged_mllib_fit(falling, penalty):
    examples_df = lagged.build_lagged_examples(falling)
    features_df = VectorAssembler(
        inputCols=list(lagged.FEATURES), outputCol="features"
    ).transform(examples_df)
    regressor = LinearRegression(
        labelCol="reported_deaths",
        regParam=penalty.strength,
        elasticNetParam=penalty.l1_share,
    )
    model = regressor.setMaxIter(10_000).setTol(0.0).fit(features_df)
    actual = [
        term.coefficient
        for term in lagged.fit_lagged_model(examples_df, penalty).collect()
    ]
    assert actual == pytest.approx(
        [model.intercept, *model.coefficients], rel=1e-4, abs=1e-6
    )


def test_lagged_model_has_zero_weights_for_constant_features_or_label(frame):
    rng = random.Random(8)
    schema = "year int, lag1 int, lag2 int, reported_deaths int"
    lags = [rng.randrange(1000) for _ in range(343)]
    examples_df = frame(
        [(2003, lag, 1, 2 * lag + rng.randrange(500)) for lag in lags], schema
    ).repartition(7)
    weights = {
        term.term: term.coefficient
        for term in lagged.fit_lagged_model(examples_df).collect()
    }
    assert (weights["year"], weights["lag2"], round(weights["lag1"])) == (0, 0, 2)
    constant_label_fit_df = lagged.fit_lagged_model(
        examples_df.withColumn("reported_deaths", F.col("lag2"))
    )
    assert [term.coefficient for term in constant_label_fit_df.collect()] == [
        1,
        0,
        0,
        0,
    ]


def test_poisson_trends_recover_exact_growth(frame):
    deaths_by_entity = {
        "doubling": [1, 2, 4, 8, 16],
        "collapse": [2**31 - 1, 1],
        "flat": [3, 3],
        "one outbreak": [0, 9, 0],
    }
    rows = [
        (entity, 2000 + index, count)
        for entity, counts in deaths_by_entity.items()
        for index, count in enumerate(counts)
    ]
    assert_same_rows(
        series.fit_poisson_by_entity(
            frame([*rows, ("flat", 98, 50), ("flat", 2002, -1)], COUNTS_SCHEMA)
        ),
        [
            ("doubling", 5, 2002.0, 4.0, 2.0),
            ("collapse", 2, 2000.5, (2**31 - 1) ** 0.5, 1 / (2**31 - 1)),
            ("flat", 2, 2000.5, 3.0, 1.0),
        ],
    )


@pytest.mark.parametrize("length", [2, 5, 1001, 1002])
def test_theil_sen_slope_is_exact_for_short_and_long_series(frame, length):
    rng = random.Random(length)
    points = [
        (year, year // 3 + rng.randrange(50))
        for year in sorted(rng.sample(range(5000), length))
    ]
    slope = statistics.median(
        (y2 - y1) / (x2 - x1) for (x1, y1), (x2, y2) in combinations(points, 2)
    )
    assert (
        series.fit_theil_sen_by_entity(
            frame([("A", *point) for point in points], COUNTS_SCHEMA)
        )
        .first()
        .slope
        == slope
    )


def test_forecast_has_no_leakage_from_target_or_later_years(spark, falling, tmp_path):
    def train_and_forecast(counts_df, model_name: str):
        predictions_df = training.train_next_year_model(
            counts_df, str(tmp_path / model_name), first_held_out=1995
        )
        return predictions_df.filter("year = 1995").select("entity", "predicted_deaths")

    baseline_df = train_and_forecast(falling, "original")
    perturbed_deaths = F.when(F.col("year") >= 1995, 77_777).otherwise(
        F.col("reported_deaths")
    )
    assert_same_rows(
        train_and_forecast(
            falling.withColumn("reported_deaths", perturbed_deaths), "changed"
        ),
        baseline_df,
    )

    saved_model = ModelStore(
        spark, str(tmp_path / "original"), LinearRegressionModel
    ).load()
    rescored_df = forecast.predict_next_year(
        forecast.build_next_year_examples(falling).filter("year = 1995"), saved_model
    )
    assert_same_rows(rescored_df.select("entity", "predicted_deaths"), baseline_df)


def test_cluster_count_is_capped_by_distinct_profiles(frame):
    rows = [(f"early {deaths}", 1951, deaths) for deaths in range(1, 200)] + [
        ("late", 2020, 4),
        ("silent", 1980, 0),
    ]
    rows += [
        (f"mixed {deaths}", year, deaths)
        for deaths in (1, 7)
        for year in (1950, 2020, 2021)
    ]
    clustering = clusters.cluster_profiles(frame(rows, COUNTS_SCHEMA))

    cluster_stats_df = clustering.members.groupBy("cluster_no").agg(
        F.count("*"), F.max("distance")
    )
    assert_same_rows(
        cluster_stats_df.drop("cluster_no"), [(199, 0.0), (1, 0.0), (2, 0.0)]
    )
    assert_same_rows(cluster_stats_df.select("cluster_no"), [(0,), (1,), (2,)])
    shares_1950s = np.sort(
        [
            centroid.share
            for centroid in clustering.centres.filter("decade = 1950").collect()
        ]
    )
    assert shares_1950s == pytest.approx([0, 1 / 3, 1])

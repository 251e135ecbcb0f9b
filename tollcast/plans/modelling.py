"""Queries that train, compare and apply models on the observations."""

from pyspark.sql import DataFrame, SparkSession

from tollcast.functions.reports import is_complete
from tollcast.jobs import training
from tollcast.models import evaluation, forecast, lagged, series, trend
from tollcast.operators.reports import get_latest_counts
from tollcast.session import new_run_dir
from tollcast.sources.tables import read_table


def split_train_test_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a random 80/20 train/test split of the observations and read both sets back."""
    return training.write_random_split(
        read_table(spark, data_dir, "observations"), new_run_dir(spark, "split")
    )


def fit_global_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one linear trend for the full history, then reload it and return its holdout metrics."""
    return trend.summarize_models(
        training.train_global_trend(
            _read_complete_observations(spark, data_dir),
            new_run_dir(spark, "global-trend"),
        )
    )


def fit_entity_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save one linear trend per entity."""
    models = training.train_entity_trends(
        _read_complete_observations(spark, data_dir),
        new_run_dir(spark, "entity-trends"),
    )
    return trend.summarize_models(models, ["entity"])


def score_with_mllib_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the trend as a standard MLlib model; return all scored observations with its test metrics."""
    scored = training.score_with_estimator(
        _read_complete_observations(spark, data_dir), new_run_dir(spark, "mllib-trend")
    )
    return scored.drop("batch_id", "sent_at")


def tune_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a grid of regularization parameters, save the best model and return one row per combination."""
    cv_results = training.tune_trend(
        _read_complete_observations(spark, data_dir), new_run_dir(spark, "tuned-trend")
    )
    return cv_results.select("strength", "l1_share", "cv_rmse", "line.slope", "is_best")


def compare_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the global trend, per-entity trends and per-entity means on the same holdout set."""
    return evaluation.evaluate_candidate_models(
        _read_complete_observations(spark, data_dir)
    )


def backtest_entity_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest trends fitted on earlier years against a naive last-value baseline, with results by year."""
    return evaluation.backtest(_read_latest_counts(spark, data_dir))


def forecast_entity_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each entity's trend for the five years after its last report."""
    return forecast.extrapolate_trends(_read_latest_counts(spark, data_dir))


def forecast_next_year_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a one-year-ahead model on years before 2014 and return its predictions from 2014 onwards."""
    predictions = training.train_next_year_model(
        _read_latest_counts(spark, data_dir), new_run_dir(spark, "next-year")
    )
    return predictions.select(
        "entity", "year", "reported_deaths", "previous_deaths", "predicted_deaths"
    )


def fit_lagged_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net on the year and the two previous counts, and return its coefficients."""
    return lagged.fit_lagged_model(
        lagged.build_lagged_examples(_read_latest_counts(spark, data_dir))
    )


def fit_poisson_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each entity's yearly growth factor with Poisson regression, which cannot predict negative deaths."""
    return series.fit_poisson_by_entity(_read_latest_counts(spark, data_dir))


def fit_robust_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Theil-Sen trend per entity, which is robust to outliers such as isolated outbreaks and mistyped years."""
    return series.fit_theil_sen_by_entity(_read_latest_counts(spark, data_dir))


def cluster_entity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster entities by their distribution of deaths across decades and save the centroids."""
    return training.cluster_entities(
        _read_latest_counts(spark, data_dir), new_run_dir(spark, "cluster-centres")
    )


def _read_complete_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations").filter(is_complete())


def _read_latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_counts(read_table(spark, data_dir, "observations"))

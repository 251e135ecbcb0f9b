"""Training jobs. Each saves its output as a new version under a caller-supplied path."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollcast.functions.regression import DEFAULT_PENALTY, Penalty, fallback_prediction
from tollcast.functions.splits import SEED, is_train_by_row, is_train_by_key
from tollcast.models import clusters, estimator, evaluation, forecast, trend
from tollcast.schemas import METRIC_COLUMNS
from tollcast.session import materialize
from tollcast.sources.store import ModelStore, SnapshotTable


def write_random_split(
    observations: DataFrame, base_path: str, seed: int = SEED
) -> DataFrame:
    """Split valid, deduplicated observations into `train` and `test` tables, and return their union."""
    valid_df = observations.dropna(subset=["year", "reported_deaths"])
    deduped = materialize(
        valid_df.select("obs_id", "entity", "year", "reported_deaths").distinct()
    )
    is_train = is_train_by_row("obs_id", seed=seed)
    train = _save_and_reload(deduped.filter(is_train), f"{base_path}/train").withColumn(
        "is_train", F.lit(True)
    )
    return train.union(
        _save_and_reload(deduped.filter(~is_train), f"{base_path}/test").withColumn(
            "is_train", F.lit(False)
        )
    )


def train_global_trend(
    reports: DataFrame, path: str, penalty: Penalty = DEFAULT_PENALTY
) -> DataFrame:
    """Train a single linear trend across all reports and save it with its hyperparameters and metrics.

    Return the evaluation of the reloaded model, so the metrics reflect what downstream jobs will read.
    """
    moments = materialize(
        trend.aggregate_train_test_moments(reports, is_train_by_key())
    )
    saved_model = _save_and_reload(
        _with_hyperparameters(
            trend.fit_and_evaluate(moments, penalty=penalty), penalty
        ),
        path,
    )
    return trend.evaluate(moments, saved_model.select("line").scalar())


def train_entity_trends(
    reports: DataFrame, path: str, penalty: Penalty = DEFAULT_PENALTY
) -> DataFrame:
    """Train and evaluate per-entity trends, save them with hyperparameters and metrics, and return the saved rows."""
    return _save_and_reload(
        _with_hyperparameters(
            trend.train_and_test(reports, is_train_by_key(), ["entity"], penalty),
            penalty,
        ),
        path,
    )


def score_with_estimator(
    observations: DataFrame, path: str, pipeline: Pipeline | None = None
) -> DataFrame:
    """Train an MLlib model on a random 80% of complete observations, save it, and score every observation.

    `pipeline` (default: the trend estimator) must add `predicted_deaths`. Every row includes the RMSE and R-squared on
    the 20% test set. If either split is empty, no model is saved and rows get the fallback prediction and null metrics.
    """
    split_df = observations.withColumn("is_train", is_train_by_row("obs_id"))
    is_train = F.col("is_train")
    if split_df.filter(is_train).isEmpty() or split_df.filter(~is_train).isEmpty():
        null_metrics = dict.fromkeys(METRIC_COLUMNS, F.lit(None).cast("double"))
        return split_df.withColumns(
            {"predicted_deaths": fallback_prediction(), **null_metrics}
        )

    model = (pipeline or estimator.build_trend_estimator()).fit(
        split_df.filter(is_train)
    )
    ModelStore(split_df.sparkSession, path, PipelineModel).save(model)
    scored = model.transform(split_df)
    metrics = estimator.compute_prediction_metrics(scored.filter(~is_train)).first()
    return scored.withColumns({name: F.lit(metrics[name]) for name in METRIC_COLUMNS})


def tune_trend(reports: DataFrame, path: str) -> DataFrame:
    """Cross-validate the penalty grid, save the best model fitted on all reports, and return the grid results."""
    cv_results = materialize(evaluation.cross_validate(reports))
    _save_and_reload(cv_results.filter("is_best").drop("is_best"), path)
    return cv_results


def train_next_year_model(
    counts: DataFrame, path: str, first_held_out: int = forecast.HOLDOUT_START_YEAR
) -> DataFrame:
    """Train the next-year model on years before `first_held_out`, save it, and predict the holdout years."""
    examples = materialize(forecast.build_next_year_examples(counts))
    is_holdout = F.col("year") >= first_held_out
    model = forecast.train_next_year(examples.filter(~is_holdout))
    if model is not None:
        ModelStore(counts.sparkSession, path, LinearRegressionModel).save(model)
    return forecast.predict_next_year(examples.filter(is_holdout), model)


def cluster_entities(counts: DataFrame, path: str) -> DataFrame:
    """Cluster the entities' decade profiles, save the centroids, and return each entity's cluster assignment."""
    clustering = clusters.cluster_profiles(counts)
    _save_and_reload(clustering.centres, path)
    return clustering.members


def _with_hyperparameters(models: DataFrame, penalty: Penalty) -> DataFrame:
    return models.withColumns(
        {"strength": F.lit(penalty.strength), "l1_share": F.lit(penalty.l1_share)}
    )


def _save_and_reload(df: DataFrame, path: str) -> DataFrame:
    table = SnapshotTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()

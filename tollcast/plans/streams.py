"""Queries that run a streaming job over all available data in a table and return the job's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.models import trend
from tollcast.operators.lookup import LookupTable
from tollcast.schemas import REJECTED_MESSAGES_SCHEMA, REPORT_COLUMNS
from tollcast.session import new_run_dir
from tollcast.sources.results import ParquetResults
from tollcast.sources.store import AppendTable, SnapshotTable
from tollcast.sources.tables import read_table, stream_table
from tollcast.sources.topic import FolderTopic
from tollcast.streaming import consumer, live, producer
from tollcast.streaming.drift import DriftAwareScorer
from tollcast.streaming.replay import run_recovery_drill
from tollcast.streaming.runner import Progress


def stream_publish_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each CSV upload once on arrival and return the topic's message counts per file."""
    run_dir, stream_config = _create_stream_workspace(spark, "file-stream")
    topic = FolderTopic(spark, f"{run_dir}/topic")
    completed_files = AppendTable(
        spark, f"{run_dir}/done", producer.COMPLETED_FILES_SCHEMA
    )
    producer.publish_uploads(
        stream_table(spark, data_dir, "uploads"), topic, completed_files, stream_config
    ).awaitTermination()
    return producer.count_published_messages(topic.read(), completed_files.read())


def stream_validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the topic's messages, quarantine invalid ones, and return every message with its `status`."""
    run_dir, stream_config = _create_stream_workspace(spark, "validation")
    accepted = AppendTable(
        spark, f"{run_dir}/accepted", consumer.ACCEPTED_MESSAGES_SCHEMA
    )
    quarantine = AppendTable(spark, f"{run_dir}/quarantine", REJECTED_MESSAGES_SCHEMA)
    consumer.validate_topic(
        _stream_topic_messages(spark, data_dir), accepted, quarantine, stream_config
    ).awaitTermination()
    accepted_df = accepted.read().select(
        "message_id", F.lit("ok").alias("status"), *REPORT_COLUMNS
    )
    rejected_df = quarantine.read().select(
        "message_id", F.col("reason").alias("status")
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def stream_score_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer, training a new model on each micro-batch of the topic, and return the result table."""
    run_dir, stream_config = _create_stream_workspace(spark, "consumer")
    results = ParquetResults(spark, f"{run_dir}/results")
    quarantine = AppendTable(spark, f"{run_dir}/quarantine", REJECTED_MESSAGES_SCHEMA)
    consumer.score_topic(
        _stream_topic_messages(spark, data_dir), results, quarantine, stream_config
    ).awaitTermination()
    return (
        results.read().withColumnRenamed("source_id", "message_id").drop("created_at")
    )


def stream_score_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score observations across a simulated crash and two restarts, and return the duplicate-free result table."""
    results = run_recovery_drill(
        read_table(spark, data_dir, "observations"),
        new_run_dir(spark, "recovery-drill"),
    )
    return (
        results.read()
        .withColumnRenamed("source_id", "obs_id")
        .drop("is_train", "created_at")
    )


def stream_score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save per-entity trend lines from the stored history, then use them to score incoming observations."""
    run_dir, stream_config = _create_stream_workspace(spark, "saved-lines")
    trend_lines = SnapshotTable(spark, f"{run_dir}/lines", trend.ENTITY_LINES_SCHEMA)
    trend_lines.replace(
        trend.fit_entity_lines(read_table(spark, data_dir, "stored_predictions"))
    )
    scored = AppendTable(
        spark, f"{run_dir}/scored", consumer.SCORED_OBSERVATIONS_SCHEMA
    )
    consumer.score_with_saved_lines(
        _stream_observations(spark, data_dir), trend_lines, scored, stream_config
    ).awaitTermination()
    return scored.read()


def stream_retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score observations with a model that is retrained on drift, and return each row with its drift check."""
    return _score_with_drift_checks(_stream_observations(spark, data_dir))


def stream_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run drift-aware scoring on the feed with level shifts, and return each row with its drift check."""
    return _score_with_drift_checks(
        stream_table(spark, data_dir, "drifting_observations")
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports, regardless of how often or how late they are re-sent."""
    return _drain_and_read(
        live.DEDUPLICATED_REPORTS, _stream_observations(spark, data_dir)
    )


def stream_latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest report for each entity and year directly from the topic."""
    return _drain_and_read(live.LATEST_REPORTS, _stream_topic_messages(spark, data_dir))


def stream_cumulative_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each entity's trend line on every micro-batch so that it is fitted to all rows seen so far."""
    return _drain_and_read(
        live.RUNNING_REGRESSIONS, _stream_observations(spark, data_dir)
    )


def stream_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard's yearly totals as scored rows are appended."""
    return _drain_and_read(
        live.YEARLY_TOTALS, stream_table(spark, data_dir, "stored_predictions")
    )


def stream_top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of the top ten entities by deaths, with their shares and prediction accuracy."""
    return _drain_and_read(
        live.LEADERBOARD, stream_table(spark, data_dir, "stored_predictions")
    )


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's messages per hour: total, malformed, missing a timestamp, late and early."""
    return _drain_and_read(live.HOURLY_HEALTH, _stream_topic_messages(spark, data_dir))


def stream_producer_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each partition by inactivity gaps to infer the timing and volume of producer runs."""
    return _drain_and_read(live.PRODUCER_RUNS, _stream_topic_messages(spark, data_dir))


def _score_with_drift_checks(observations: DataFrame) -> DataFrame:
    run_dir, stream_config = _create_stream_workspace(
        observations.sparkSession, "drift"
    )
    scorer = DriftAwareScorer(observations.sparkSession, run_dir)
    scorer.start(observations, stream_config).awaitTermination()
    return (
        LookupTable(scorer.checks(), ["stretch_no"])
        .join(scorer.scored.read())
        .fillna({"retrained": False})
    )


def _drain_and_read(table: live.LiveTable, stream_df: DataFrame) -> DataFrame:
    run_dir, stream_config = _create_stream_workspace(
        stream_df.sparkSession, "live-table"
    )
    table.start(stream_df, f"{run_dir}/table", stream_config).awaitTermination()
    return table.read(stream_df.sparkSession, f"{run_dir}/table")


def _create_stream_workspace(spark: SparkSession, purpose: str) -> tuple[str, Progress]:
    run_dir = new_run_dir(spark, purpose)
    return run_dir, Progress(f"{run_dir}/progress")


def _stream_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_messages")


def _stream_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "observations")

"""End-to-end pipeline from uploaded files to the yearly trend."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.functions.splits import is_train_by_key
from tollcast.jobs.producer import (
    DELIVERY,
    PUBLISHED_FILES_SCHEMA,
    get_latest_deliveries,
    publish_changed_days,
)
from tollcast.operators.charts import compute_yearly_trend
from tollcast.operators.selections import SELECT_ALL
from tollcast.operators.tallies import with_measures
from tollcast.schemas import REJECTED_MESSAGES_WITH_HEADERS_SCHEMA
from tollcast.sources.landing import LandingZone
from tollcast.sources.results import ParquetResults
from tollcast.sources.store import AppendTable
from tollcast.sources.topic import FolderTopic
from tollcast.streaming.consumer import score_topic
from tollcast.streaming.runner import Progress


def run_pipeline(uploads: DataFrame, root: str) -> DataFrame:
    """Land, publish, consume, score and store `uploads` under `root`, and return the trend across all landed files.

    One model is trained per landing day. Every stage is incremental, so a rerun processes only days with new or
    changed files. Those days are fully rescored, and only their latest delivery is included in the trend.
    """
    return _score_landed(
        _open_landing_zone(uploads.sparkSession, root).land(uploads), root
    )


def run_pipeline_on_files(
    spark: SparkSession, paths: Sequence[str], day: date | None, root: str
) -> DataFrame:
    """Run the stages of `run_pipeline` on local or remote files, landing them under `day` (default: today)."""
    return _score_landed(_open_landing_zone(spark, root).land_files(paths, day), root)


def _open_landing_zone(spark: SparkSession, root: str) -> LandingZone:
    return LandingZone(spark, f"{root}/landing")


def _score_landed(landing_manifest: DataFrame, root: str) -> DataFrame:
    spark = landing_manifest.sparkSession
    publish_log = AppendTable(spark, f"{root}/published", PUBLISHED_FILES_SCHEMA)
    topic = FolderTopic(spark, f"{root}/topic", unit_header=DELIVERY)
    results = ParquetResults(spark, f"{root}/results")

    publish_changed_days(
        _open_landing_zone(spark, root), landing_manifest, topic, publish_log
    )
    score_topic(
        topic.feed(),
        results,
        AppendTable(spark, f"{root}/quarantine", REJECTED_MESSAGES_WITH_HEADERS_SCHEMA),
        Progress(f"{root}/progress"),
        is_train=is_train_by_key(),
        batch_id=F.col("headers")[DELIVERY].cast("bigint"),
    ).awaitTermination()
    is_latest_delivery = F.col("batch_id").isin(
        [row[DELIVERY] for row in get_latest_deliveries(publish_log).collect()]
    )
    return compute_yearly_trend(
        with_measures(SELECT_ALL.apply(results.read().filter(is_latest_delivery)))
    )

"""Maintenance queries that update a table and return its resulting contents."""

from pyspark.sql import DataFrame, SparkSession

from tollcast.jobs import maintenance
from tollcast.schemas import METRIC_COLUMNS, REJECTED_OBSERVATIONS_SCHEMA, REPORT_KEY
from tollcast.session import new_run_dir
from tollcast.sources.store import AppendTable, PublishedTable, SnapshotTable
from tollcast.sources.tables import read_table
from tollcast.streaming.replay import split_by_batch_range

_STORED_VALUE_COLUMNS = (
    "code",
    "reported_deaths",
    "predicted_deaths",
    *METRIC_COLUMNS,
    "created_at",
)


def upsert_latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the observations, in two batches, into a table holding the latest report per entity and year."""
    run_dir = new_run_dir(spark, "current-reports")
    table = maintenance.open_current_reports(spark, f"{run_dir}/reports")
    quarantine = AppendTable(
        spark, f"{run_dir}/quarantine", REJECTED_OBSERVATIONS_SCHEMA
    )
    for batch_index, batch in enumerate(
        split_by_batch_range(read_table(spark, data_dir, "observations"), 2)
    ):
        maintenance.upsert_reports(
            batch, table, quarantine, load=f"delivery-{batch_index}"
        )
    return table.read()


def build_clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a yearly series per area, merging name variants, applying revisions and interpolating missing years."""
    run_dir = new_run_dir(spark, "clean-panel")
    panel = PublishedTable(spark, f"{run_dir}/panel", maintenance.PANEL_SCHEMA)
    quarantine = AppendTable(
        spark, f"{run_dir}/quarantine", REJECTED_OBSERVATIONS_SCHEMA
    )
    maintenance.publish_panel(
        read_table(spark, data_dir, "observations"), panel, quarantine, load="all"
    )
    return panel.read()


def compact_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the prediction table so that totals count each report once."""
    table = SnapshotTable(
        spark, new_run_dir(spark, "compacted"), maintenance.COMPACTED_SCHEMA
    )
    maintenance.compact(read_table(spark, data_dir, "stored_predictions"), table)
    return table.read().select(*REPORT_KEY, "id", *_STORED_VALUE_COLUMNS, "removed")


def merge_legacy_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add metric columns to the legacy prediction table and merge the current table into it on entity and year."""
    table = maintenance.start_migration(
        read_table(spark, data_dir, "legacy_predictions"), new_run_dir(spark, "merged")
    )
    maintenance.merge_predictions(
        read_table(spark, data_dir, "stored_predictions"), table
    )
    return table.read().select(*REPORT_KEY, "outcome", *_STORED_VALUE_COLUMNS)


def rescore_fallback_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace fallback predictions, which just copy the reported count, with predictions from the entity's trend."""
    table = SnapshotTable(
        spark, new_run_dir(spark, "rescored"), maintenance.RESCORED_SCHEMA
    )
    maintenance.rescore_fallbacks(
        read_table(spark, data_dir, "stored_predictions"), table
    )
    return table.read().select(
        "id", "entity", "year", "reported_deaths", "predicted_deaths", "rescored"
    )


def refresh_totals_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the observations in weekly increments and return the yearly totals as of each week."""
    weekly_totals = maintenance.WeeklyTotals(spark, new_run_dir(spark, "weekly-totals"))
    weekly_totals.load_backlog(read_table(spark, data_dir, "observations"))
    return weekly_totals.totals.read()

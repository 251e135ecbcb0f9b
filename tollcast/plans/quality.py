"""Data quality queries that audit the reports and the scoring job."""

from pyspark.sql import DataFrame, SparkSession

from tollcast.operators import estimates, quality, reports, series
from tollcast.sources.tables import read_table


def check_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations and batches that would violate each constraint of the prediction table."""
    return quality.count_constraint_violations(
        read_table(spark, data_dir, "observations")
    )


def batch_route_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each batch by whether an all-or-nothing consumer would model it, fall back, or fail on an invalid row."""
    return quality.classify_batch_outcomes(read_table(spark, data_dir, "observations"))


def observation_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of the count per entity and year, with its validity interval."""
    return reports.build_revision_history(read_table(spark, data_dir, "observations"))


def reconcile_observed_and_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the prediction table against the latest reports to find missing, stale and orphaned rows."""
    return quality.reconcile(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "stored_predictions"),
    )


def entity_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name variants that split one entity across several dashboard entries, with the canonical spelling."""
    return quality.find_name_variants(read_table(spark, data_dir, "stored_predictions"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find year ranges without a report, which trends and moving averages silently skip."""
    return quality.find_year_gaps(read_table(spark, data_dir, "observations"))


def detect_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of years in which an entity's deaths far exceed its moving average, with peak and excess deaths."""
    return series.outbreaks(
        reports.get_latest_counts(read_table(spark, data_dir, "observations"))
    )


def model_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fallback rows, invalid metrics and actual prediction error by write date."""
    return quality.compute_daily_model_quality(
        read_table(spark, data_dir, "stored_predictions")
    )


def approx_frequent_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a bounded-size sketch to find heavy hitters: entities re-sent often enough to dominate training."""
    return estimates.find_frequent_entities(read_table(spark, data_dir, "observations"))

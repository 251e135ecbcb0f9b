"""Table maintenance jobs: upserts, the gap-filled panel, compaction, migration, rescoring and weekly totals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.functions.clock import week_start
from tollcast.functions.regression import predict_deaths
from tollcast.functions.reports import completeness_rules, is_complete, normalize_code
from tollcast.jobs.quarantine import set_aside
from tollcast.models.trend import fit_entity_lines
from tollcast.operators.lookup import LookupTable
from tollcast.operators.ordering import get_latest_records
from tollcast.operators.reports import (
    SEND_ORDER,
    get_latest_predictions,
    find_report_upserts,
)
from tollcast.operators.series import build_gap_filled_series
from tollcast.schemas import REPORT_SCHEMA, REPORT_KEY, STORED_PREDICTIONS_SCHEMA
from tollcast.session import materialize, new_run_dir
from tollcast.sources.folders import Folder
from tollcast.sources.store import (
    AppendTable,
    KeyedTable,
    PublishedTable,
    SnapshotTable,
)

CURRENT_REPORTS_SCHEMA = "entity string, year int, obs_id bigint, code string, reported_deaths int, sent_at timestamp_ntz"
PANEL_SCHEMA = (
    "entity string, year int, deaths double, is_filled boolean, obs_id bigint"
)
PANEL_YEAR_RANGE = (1900, 2099)
COMPACTED_SCHEMA = f"{STORED_PREDICTIONS_SCHEMA}, removed bigint"
RESCORED_SCHEMA = f"{STORED_PREDICTIONS_SCHEMA}, rescored boolean"

_PRE_MIGRATION_SCHEMA = (
    f"{REPORT_SCHEMA}, predicted_deaths double, created_at timestamp_ntz"
)
MIGRATED_SCHEMA = (
    f"{_PRE_MIGRATION_SCHEMA}, model_rmse double, model_r2 double, outcome string"
)

_COUNTS_SCHEMA = (
    "entity string, year int, reported_deaths int, sent_at timestamp_ntz, obs_id bigint"
)
_WEEKLY_TOTALS_SCHEMA = "week_start date, year int, total_deaths bigint, entity_count bigint, total_change bigint"


def open_current_reports(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, CURRENT_REPORTS_SCHEMA, REPORT_KEY)


def upsert_reports(
    observations: DataFrame, table: KeyedTable, quarantine: AppendTable, load: str
) -> None:
    """Upsert observations into the current reports, writing only the keys that change.

    Conflicts are resolved by the latest send time, regardless of arrival order.
    """
    valid_df = set_aside(
        observations, completeness_rules(), quarantine, load
    ).withColumn("code", normalize_code())
    table.upsert(
        find_report_upserts(valid_df.select(table.columns), table.read()),
        table.newest_version() + 1,
    )


def publish_panel(
    observations: DataFrame, target: PublishedTable, quarantine: AppendTable, load: str
) -> None:
    """Overwrite a `PANEL_SCHEMA` table with a gap-filled yearly series per area. Invalid rows go to `quarantine`."""
    range_rules = {
        "year_out_of_range": ~F.col("year").between(*PANEL_YEAR_RANGE),
        "negative_deaths": F.col("reported_deaths") < 0,
    }
    target.replace(
        build_gap_filled_series(
            set_aside(
                observations, {**completeness_rules(), **range_rules}, quarantine, load
            )
        )
    )


def compact(predictions: DataFrame, target: SnapshotTable) -> None:
    """Write the latest row for each entity and year to a `COMPACTED_SCHEMA` table."""
    target.replace(get_latest_predictions(predictions))


def start_migration(legacy_df: DataFrame, path: str) -> SnapshotTable:
    """Open `path` as a `MIGRATED_SCHEMA` table, initializing it with the latest legacy row per key if needed.

    Adding the metric columns requires no rewrite: columns missing from a Parquet file are read as null.
    """
    legacy_table = SnapshotTable(legacy_df.sparkSession, path, _PRE_MIGRATION_SCHEMA)
    if not legacy_table.versions():
        legacy_table.replace(get_latest_predictions(legacy_df))
    return SnapshotTable(legacy_df.sparkSession, path, MIGRATED_SCHEMA)


def merge_predictions(predictions: DataFrame, target: SnapshotTable) -> None:
    """Upsert predictions into a `MIGRATED_SCHEMA` table, replacing rows with the same or an earlier `created_at`.

    `outcome` records each key's status relative to the start of the migration, so repeating a merge does not change it.
    """
    existing = (
        target.read().fillna({"outcome": "kept"}).withColumn("incoming", F.lit(False))
    )
    candidates = existing.unionByName(
        predictions.withColumn("incoming", F.lit(True)), allowMissingColumns=True
    )
    had_legacy_row = F.bool_or(F.col("outcome") != "inserted").alias("had_legacy_row")
    latest = get_latest_records(
        candidates, REPORT_KEY, ["created_at", "incoming", "id"], had_legacy_row
    )
    new_outcome = F.when(F.col("had_legacy_row"), "updated").otherwise("inserted")
    target.replace(latest.withColumn("outcome", F.coalesce("outcome", new_outcome)))


def rescore_fallbacks(predictions: DataFrame, target: SnapshotTable) -> None:
    """Write a `RESCORED_SCHEMA` copy with fallback rows rescored using their entity's trend, where available.

    `predictions` may be read from the target itself. Rows already flagged as rescored are left unchanged.
    """
    flagged = (
        predictions
        if "rescored" in predictions.columns
        else predictions.withColumn("rescored", F.lit(False))
    )
    needs_rescore = F.isnull("model_rmse") & ~F.col("rescored")
    # Join only the fallback rows, so the rest are copied without a shuffle regardless of the lookup table's size.
    fallbacks = LookupTable(
        materialize(fit_entity_lines(predictions)), ["entity"]
    ).join(flagged.filter(needs_rescore))
    predicted = F.coalesce(
        predict_deaths(F.col("line"), F.col("year")), "predicted_deaths"
    )
    updated = fallbacks.withColumns(
        {"predicted_deaths": predicted, "rescored": F.isnotnull("line")}
    )
    target.replace(flagged.filter(~needs_rescore).unionByName(updated.drop("line")))


class WeeklyTotals:
    """Weekly snapshots of each year's total, where revised reports replace earlier counts."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.reports = KeyedTable(
            spark,
            f"{base_path}/reports",
            f"{_COUNTS_SCHEMA}, replaced_deaths int",
            REPORT_KEY,
        )
        self.stragglers = AppendTable(spark, f"{base_path}/stragglers", _COUNTS_SCHEMA)
        self.totals = AppendTable(spark, f"{base_path}/totals", _WEEKLY_TOTALS_SCHEMA)

    def load_week(self, observations: DataFrame, monday: date) -> None:
        """Upsert one week's observations and apply the resulting deltas to the previous totals.

        Totals for closed weeks are immutable. Late-arriving records are staged in `stragglers` and applied
        with the next week that is loaded. They never overwrite newer reports.
        """
        self._close_last_week()
        latest_version = self.reports.newest_version()
        counts = observations.select(self.stragglers.columns)
        pending_loads = [
            load
            for load in self.stragglers.loads()
            if load.startswith(f"{latest_version}-")
        ]
        pending = self.stragglers.read(pending_loads)
        changes = find_report_upserts(counts.union(pending), self.reports.read())
        if monday.toordinal() > latest_version:
            self.reports.upsert(changes, monday.toordinal())
            self._close_last_week()
        elif not (
            new_late_records := changes.select(pending.columns).subtract(pending)
        ).isEmpty():
            self.stragglers.append(
                new_late_records, f"{latest_version}-{len(pending_loads)}"
            )

    def load_backlog(self, observations: DataFrame) -> None:
        """Backfill multiple weeks, partitioning by week in one scan so each load reads only its own partition."""
        spark = observations.sparkSession
        valid_df = observations.filter(is_complete() & F.isnotnull("sent_at")).select(
            *self.stragglers.columns, week_start(F.col("sent_at")).alias("week")
        )
        staging_dir = Folder(spark, new_run_dir(spark, "weeks"))
        get_latest_records(
            valid_df, ["week", *REPORT_KEY], SEND_ORDER
        ).write.partitionBy("week").parquet(staging_dir.path)
        for monday in staging_dir.names("week="):
            week_df = spark.read.schema(self.stragglers.schema).parquet(
                staging_dir / f"week={monday}"
            )
            self.load_week(week_df, date.fromisoformat(monday))

    def _close_last_week(self) -> None:
        """Write the totals for the most recently loaded week, unless they already exist."""
        version = self.reports.newest_version()
        if version < 0 or self.totals.holds(
            (monday := date.fromordinal(version)).isoformat()
        ):
            return
        delta = F.col("reported_deaths").cast("bigint") - F.coalesce(
            "replaced_deaths", F.lit(0)
        )
        is_new = F.isnull("replaced_deaths").cast("bigint")
        updated_totals = (
            self.totals.read(self.totals.loads()[-1:])
            .select(
                "year", "total_deaths", "entity_count", F.lit(0).alias("total_change")
            )
            .union(self.reports.changes(version).select("year", delta, is_new, delta))
            .groupBy("year")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("total_deaths", "entity_count", "total_change")
                )
            )
        )
        self.totals.append(
            updated_totals.withColumn("week_start", F.lit(monday)), monday.isoformat()
        )

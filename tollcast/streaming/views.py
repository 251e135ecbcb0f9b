"""Materialized views maintained incrementally from a stream.

Each is a streaming aggregation: rows are partially aggregated before the shuffle, running aggregates
are kept in Spark's state store, and each micro-batch emits only updated groups. No watermark is set, because
reports must be included no matter how late they arrive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollcast.functions.reports import is_complete, normalize_code
from tollcast.models import trend
from tollcast.operators.messages import decode
from tollcast.operators.ordering import get_latest_records
from tollcast.operators.rankings import compute_ranking_metrics, rank_by_deaths
from tollcast.operators.selections import SELECT_ALL
from tollcast.operators.tallies import with_measures
from tollcast.schemas import REPORT_COLUMNS, REPORT_KEY
from tollcast.sources.store import AppendTable, KeyedTable, SnapshotTable
from tollcast.streaming.runner import MicroBatch, Progress, for_each_update

LATEST_REPORTS_SCHEMA = (
    "entity string, year int, message_id bigint, code string, reported_deaths int, appended_at timestamp_ntz, "
    "message_count bigint"
)
YEARLY_TOTALS_SCHEMA = (
    "year int, reported_deaths bigint, predicted_deaths double, row_count bigint, entity_count bigint, "
    "last_update timestamp_ntz"
)
LEADERBOARD_SCHEMA = (
    "place int, entity string, total_deaths bigint, share_pct double, accuracy double"
)
RUNNING_REGRESSIONS_SCHEMA = "entity string, row_count bigint, mean_year double, mean_deaths double, slope double"


def drop_resends(
    observations: DataFrame, reports: AppendTable, progress: Progress
) -> StreamingQuery:
    """Deduplicate complete reports, appending the first occurrence of each. A revised count is a new report."""
    complete_df = observations.filter(is_complete()).withColumn(
        "code", normalize_code()
    )
    deduped_df = (
        _with_batch_timestamp(complete_df).groupBy(*REPORT_COLUMNS).agg(_is_new_group())
    )
    return for_each_update(
        deduped_df,
        progress,
        lambda df, batch: reports.append(df.filter("is_new"), batch.load),
    )


def keep_newest_reports(
    messages: DataFrame, table: KeyedTable, progress: Progress
) -> StreamingQuery:
    """Upsert the latest complete report and the number of complete reports for each entity and year."""
    reports = (
        decode(messages)
        .filter(is_complete())
        .select("message_id", "appended_at", *REPORT_COLUMNS)
    )
    latest_df = get_latest_records(
        reports,
        REPORT_KEY,
        ["appended_at", "message_id"],
        F.count("*").alias("message_count"),
    )
    return for_each_update(
        latest_df, progress, lambda df, batch: table.upsert(df, batch.number)
    )


def keep_entity_lines(
    observations: DataFrame, table: KeyedTable, progress: Progress
) -> StreamingQuery:
    """Upsert each entity's trend line, fitted to all its complete observations so far using running moments."""
    trend_lines = trend.fit(observations.filter(is_complete()), ["entity"]).select(
        "entity", "row_count", "line.*"
    )
    return for_each_update(
        trend_lines, progress, lambda df, batch: table.upsert(df, batch.number)
    )


def keep_yearly_totals(
    predictions: DataFrame, table: SnapshotTable, progress: Progress
) -> StreamingQuery:
    """Maintain the yearly totals table, including an exact distinct count of entities.

    State is kept at two grouping levels. Year-level groups hold the running totals. Each (year, entity) group
    only tracks whether the entity is new to that year, in which case it increments the published count.
    """
    running_totals = F.struct(
        F.count("*").alias("row_count"),
        F.sum("reported_deaths").alias("reported_deaths"),
        F.sum("predicted_deaths").alias("predicted_deaths"),
        F.max("created_at").alias("last_update"),
    )
    exploded_df = _with_batch_timestamp(SELECT_ALL.apply(predictions)).withColumn(
        "entity", F.explode(F.array("entity", F.lit(None)))
    )
    aggregates = exploded_df.groupBy("year", "entity").agg(
        running_totals.alias("running"), _is_new_group()
    )

    def write_snapshot(batch_df: DataFrame, batch: MicroBatch) -> bool:
        is_year_total = F.isnull("entity")
        updates_df = batch_df.select(
            "year",
            F.when(is_year_total, F.col("running")),
            (~is_year_total & F.col("is_new")).cast("bigint"),
        )
        previous_df = table.read(before=batch.number).select(
            "year",
            F.struct(*batch_df.schema["running"].dataType.names).alias("running"),
            "entity_count",
        )
        # Row counts increase monotonically, so the maximum struct holds the latest running totals.
        by_year = previous_df.union(updates_df).groupBy("year")
        totals = by_year.agg(
            F.max("running").alias("running"),
            F.sum("entity_count").alias("entity_count"),
        )
        return table.replace(
            totals.select("year", "running.*", "entity_count"), batch.number
        )

    return for_each_update(aggregates, progress, write_snapshot)


def keep_board(
    predictions: DataFrame, table: SnapshotTable, progress: Progress
) -> StreamingQuery:
    """Maintain a leaderboard of the entities with the most deaths.

    Totals never decrease, so only the previous leaders and the top updated entities need to be re-ranked.
    """

    def write_snapshot(updates_df: DataFrame, batch: MicroBatch) -> bool:
        previous_df = table.read(before=batch.number).withColumn(
            "is_fresh", F.lit(False)
        )
        candidates = previous_df.unionByName(
            rank_by_deaths(updates_df).withColumn("is_fresh", F.lit(True))
        )
        return table.replace(
            rank_by_deaths(get_latest_records(candidates, ["entity"], ["is_fresh"])),
            batch.number,
        )

    return for_each_update(
        compute_ranking_metrics(with_measures(SELECT_ALL.apply(predictions))),
        progress,
        write_snapshot,
    )


def _with_batch_timestamp(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch start time to each row. Spark checkpoints this timestamp and reuses it on replay."""
    return stream_df.withColumn("batch_time", F.current_timestamp())


def _is_new_group() -> Column:
    """Return an aggregate expression that is true if all rows of an updated group arrived in this micro-batch.

    `dropDuplicates` also finds first occurrences, but shuffles every duplicate of a report to a single task.
    """
    return (F.min("batch_time") == F.max("batch_time")).alias("is_new")

"""Streaming jobs that validate and score incoming reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollcast.functions.reports import is_complete
from tollcast.functions.splits import is_train_by_row
from tollcast.jobs.scoring import score_batches, score_into
from tollcast.models.trend import predict
from tollcast.operators.lookup import LookupTable
from tollcast.operators.messages import validate_messages
from tollcast.schemas import REPORT_SCHEMA
from tollcast.session import materialize
from tollcast.sources.arrivals import StreamSource
from tollcast.sources.results import ResultTable
from tollcast.sources.store import AppendTable, SnapshotTable
from tollcast.streaming.runner import MicroBatch, Progress, cached, for_each_batch

ACCEPTED_MESSAGES_SCHEMA = (
    f"message_id bigint, appended_at timestamp_ntz, {REPORT_SCHEMA}"
)
SCORED_OBSERVATIONS_SCHEMA = "obs_id bigint, entity string, year int, reported_deaths int, predicted_deaths double, is_fallback boolean"


def validate_topic(
    messages: DataFrame,
    accepted: AppendTable,
    quarantine: AppendTable,
    progress: Progress,
) -> StreamingQuery:
    """Route valid messages to `accepted` as reports, and invalid ones to `quarantine` with their payload and reason."""

    def route_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            accepted.append(
                _quarantine_invalid(batch_df, quarantine, batch), batch.load
            )

    return for_each_batch(_validate_batch(messages), progress, route_batch)


def score_topic(
    messages: StreamSource,
    results: ResultTable,
    quarantine: AppendTable,
    progress: Progress,
    is_train: Column | None = None,
    batch_id: Column | None = None,
) -> StreamingQuery:
    """Start the consumer, which trains a new trend model on each micro-batch and writes the scored rows.

    By default, a random 80% of the messages are used for training. If `batch_id` is given, each micro-batch is
    grouped by it and one model is trained per group. Invalid messages go to `quarantine` without affecting the rest.
    """
    results.create()
    is_train = is_train_by_row("source_id") if is_train is None else is_train
    code_required = results.requires_code
    group_cols = [] if batch_id is None else ["batch_id"]

    def score_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if results.holds(batch.load):
            return
        with cached(_validate_batch(batch_df, code_required)) as validated_df:
            reports = _quarantine_invalid(validated_df, quarantine, batch)
            if not reports.isEmpty():
                id_cols = {
                    "source_id": F.col("message_id"),
                    "batch_id": batch_id if group_cols else F.lit(batch.number),
                }
                score_into(
                    results,
                    reports.withColumns(id_cols),
                    is_train,
                    group_cols,
                    batch.load,
                )

    return for_each_batch(messages, progress, score_batch)


def score_observations(
    observations: StreamSource,
    results: ResultTable,
    quarantine: AppendTable,
    progress: Progress,
) -> StreamingQuery:
    """Deduplicate and score a stream of recorded observations, training one model per `batch_id`.

    Each recorded batch must arrive within a single micro-batch, as it does through `AppendTable.feed`. The stream
    tracks the batch IDs it has scored and skips redelivered batches.
    """

    def score_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        batch_log = AppendTable(
            batch_df.sparkSession,
            f"{progress.folder}/scored_batches",
            "batch_id bigint",
        )
        if batch_log.holds(batch.load):
            return
        new_batches = materialize(
            batch_df.select("batch_id")
            .distinct()
            .join(batch_log.read(), "batch_id", "left_anti")
        )
        with cached(
            LookupTable(new_batches, ["batch_id"]).join(batch_df, "inner").distinct()
        ) as deduped_df:
            score_batches(deduped_df, results, quarantine, batch.load)
        batch_log.append(new_batches, batch.load)

    return for_each_batch(observations, progress, score_batch)


def score_with_saved_lines(
    observations: DataFrame,
    trend_lines: SnapshotTable,
    scored_table: AppendTable,
    progress: Progress,
) -> StreamingQuery:
    """Score complete observations with their entity's saved trend line, or with the fallback if it has none.

    Trend lines are reloaded for every micro-batch, so updates take effect without a restart.
    """

    def score_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        scored_table.append(
            predict(LookupTable(trend_lines.read(), ["entity"]).join(batch_df)),
            batch.load,
        )

    return for_each_batch(observations.filter(is_complete()), progress, score_batch)


def _validate_batch(messages: DataFrame, code_required: bool = False) -> DataFrame:
    """Validate messages, retaining the payload only for invalid ones to keep the cached micro-batch small."""
    return validate_messages(messages, code_required).withColumn(
        "payload", F.when(F.isnotnull("reason"), F.col("payload"))
    )


def _quarantine_invalid(
    validated_df: DataFrame, quarantine: AppendTable, batch: MicroBatch
) -> DataFrame:
    invalid_df = validated_df.filter(F.isnotnull("reason"))
    if not invalid_df.isEmpty():
        quarantine.append(invalid_df, batch.load)
    return validated_df.filter(F.isnull("reason"))

"""Topic monitoring jobs. State size grows with the time range monitored, not with the number of messages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollcast.functions.clock import hour_start, parse_iso_timestamp
from tollcast.operators.messages import decode
from tollcast.sources.store import KeyedTable, SnapshotTable
from tollcast.streaming.runner import Progress, for_each_update

# A report delayed by more than this has missed a dashboard refresh.
LATENESS_THRESHOLD = timedelta(minutes=5)
SESSION_GAP = "60 seconds"

HOURLY_HEALTH_SCHEMA = (
    "hour_start timestamp_ntz, message_count bigint, payload_bytes bigint, malformed_count bigint, "
    "unstamped_count bigint, late_count bigint, early_count bigint"
)
PRODUCER_RUNS_SCHEMA = (
    "partition_no int, run_start timestamp_ntz, run_end timestamp_ntz, message_count bigint, "
    "first_offset bigint, last_offset bigint"
)


def keep_hourly_health(
    messages: DataFrame, table: KeyedTable, progress: Progress
) -> StreamingQuery:
    """Upsert hourly health metrics: volume and counts of malformed, untimestamped, late and future-dated messages."""
    appended_at = F.col("appended_at")
    sent_at = F.col("sent_at")
    hourly_metrics = (
        decode(messages)
        .withColumn("sent_at", parse_iso_timestamp(F.col("stamp")))
        .groupBy(hour_start(appended_at).alias("hour_start"))
        .agg(
            F.count("*").alias("message_count"),
            F.sum(F.coalesce(F.length("payload"), F.lit(0))).alias("payload_bytes"),
            F.count_if("malformed").alias("malformed_count"),
            F.count_if(~F.col("malformed") & sent_at.isNull()).alias("unstamped_count"),
            F.count_if(appended_at - sent_at > F.lit(LATENESS_THRESHOLD)).alias(
                "late_count"
            ),
            F.count_if(appended_at < sent_at).alias("early_count"),
        )
    )
    return for_each_update(
        hourly_metrics, progress, lambda df, batch: table.upsert(df, batch.number)
    )


def keep_producer_runs(
    messages: DataFrame, table: SnapshotTable, progress: Progress
) -> StreamingQuery:
    """Maintain the producer runs table by sessionizing each partition's messages with a one-minute inactivity gap.

    A late message can merge two sessions, so the table is overwritten rather than upserted.
    """
    sessions = messages.groupBy(
        "partition_no", F.session_window("appended_at", SESSION_GAP)
    ).agg(
        F.min("appended_at").alias("run_start"),
        F.max("appended_at").alias("run_end"),
        F.count("*").alias("message_count"),
        F.min("partition_offset").alias("first_offset"),
        F.max("partition_offset").alias("last_offset"),
    )
    return for_each_update(
        sessions,
        progress,
        lambda df, batch: table.replace(df, batch.number),
        mode="complete",
    )

"""Streaming producer that publishes each uploaded CSV file once, on arrival."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollcast.functions.clock import utc_now
from tollcast.functions.reports import is_complete
from tollcast.operators.csv_files import (
    split_into_line_blocks,
    parse_csv_reports,
    is_csv,
)
from tollcast.operators.messages import decode, encode
from tollcast.sources.store import AppendTable
from tollcast.sources.topic import Topic
from tollcast.streaming.runner import MicroBatch, Progress, for_each_batch

COMPLETED_FILES_SCHEMA = "upload_id bigint, uploaded_at timestamp_ntz, file_name string"


def publish_uploads(
    uploads: DataFrame, topic: Topic, completed_files: AppendTable, progress: Progress
) -> StreamingQuery:
    """Publish each row of incoming CSV uploads with an `upload_id` header, and log the files in `completed_files`."""

    def publish_batch(files_df: DataFrame, batch: MicroBatch) -> None:
        if not completed_files.holds(batch.load):
            reports = parse_csv_reports(
                split_into_line_blocks(files_df.select("upload_id", "content"))
            )
            topic.publish(encode(reports, utc_now(), ["upload_id"]), batch.load)
            completed_files.append(files_df, batch.load)

    return for_each_batch(uploads.filter(is_csv()), progress, publish_batch)


def count_published_messages(
    messages: DataFrame, completed_files: DataFrame
) -> DataFrame:
    """Return each completed file's published message count, complete report count and deaths in complete reports."""
    counts = (
        decode(messages)
        .groupBy(F.col("headers")["upload_id"].cast("bigint").alias("upload_id"))
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(is_complete()).alias("complete_count"),
            F.sum(F.when(is_complete(), F.col("reported_deaths"))).alias(
                "total_deaths"
            ),
        )
    )
    return (
        completed_files.select("upload_id").join(counts, "upload_id", "left").fillna(0)
    )

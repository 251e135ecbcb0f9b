"""Ingestion queries for uploads, the landing zone and the message topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.jobs import producer
from tollcast.operators import csv_files, messages
from tollcast.schemas import REPORT_COLUMNS
from tollcast.session import new_run_dir
from tollcast.sources.landing import LandingZone
from tollcast.sources.store import AppendTable
from tollcast.sources.tables import read_table
from tollcast.sources.topic import FolderTopic


def land_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each upload to its daily landing directory and return one manifest row per landed file."""
    return LandingZone(spark, new_run_dir(spark, "landing")).land(
        read_table(spark, data_dir, "uploads")
    )


def read_landed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed CSV files into typed records with their source file, flagging those that cannot be scored."""
    quarantine = AppendTable(
        spark, new_run_dir(spark, "flagged-lines"), producer.FLAGGED_LINES_SCHEMA
    )
    return producer.read_days(
        _prepare_landing_zone(spark, data_dir), quarantine, load="all-days"
    )


def publish_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each landed CSV row as a timestamped JSON message and read the messages back."""
    topic = FolderTopic(spark, new_run_dir(spark, "topic"))
    producer.publish_days(
        _prepare_landing_zone(spark, data_dir), topic, load="all-days"
    )
    return messages.decode(topic.read()).select(
        F.col("headers")["ingest_date"].cast("date").alias("ingest_date"),
        F.col("headers")["file_name"].alias("file_name"),
        *REPORT_COLUMNS,
        F.col("payload").cast("string"),
    )


def infer_landed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landed CSV file's schema to detect drift, such as renamed columns or counts arriving as strings."""
    latest_uploads = csv_files.get_latest_uploads(
        read_table(spark, data_dir, "uploads").filter(csv_files.is_csv())
    )
    return csv_files.infer_column_types(
        csv_files.split_into_line_blocks(latest_uploads)
    )


def repeated_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed CSV files with duplicate content and count the extra records they add to the totals."""
    return csv_files.find_duplicate_contents(read_table(spark, data_dir, "uploads"))


def replay_observations_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish each observation with its original timestamp and read the messages back."""
    topic = FolderTopic(spark, new_run_dir(spark, "topic"))
    producer.replay_observations(
        read_table(spark, data_dir, "observations"), topic, load="replay"
    )
    return messages.decode(topic.read()).select(
        F.col("headers")["obs_id"].cast("bigint").alias("obs_id"),
        F.col("payload").cast("string"),
        *REPORT_COLUMNS,
        "stamp",
    )


def decode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed report, setting invalid fields to null and flagging malformed messages."""
    decoded = messages.decode(read_table(spark, data_dir, "topic_messages"))
    return decoded.select("message_id", "malformed", *REPORT_COLUMNS, "stamp")


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and value types per day, including those that the decoder ignores."""
    return messages.profile_payload_fields(
        read_table(spark, data_dir, "topic_messages")
    )


def _prepare_landing_zone(spark: SparkSession, data_dir: str) -> LandingZone:
    landing_zone = LandingZone(spark, new_run_dir(spark, "landing"))
    landing_zone.land(read_table(spark, data_dir, "uploads"))
    return landing_zone

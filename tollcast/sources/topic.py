"""Message topics connecting the producer and consumer, backed by Kafka or a directory of Parquet files.

Messages have no key. They are published as a `payload` and a `headers` map identifying their source,
and are read with the columns of `schemas.TOPIC_MESSAGES_SCHEMA` plus those headers.
"""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.functions.clock import to_utc_ntz, utc_now
from tollcast.session import get_settings_by_prefix
from tollcast.sources.arrivals import StreamSource, FolderFeed
from tollcast.sources.store import AppendTable

SETTINGS_PREFIX = "spark.tollcast.topic."

_OFFSET_BITS = 47
_MICRO_BATCH_MESSAGES_PER_CORE = 2_000_000


class Topic(Protocol):
    def publish(self, messages: DataFrame, load_id: str) -> None:
        """Publish `messages`. Idempotent per `load_id` if the backend supports it."""

    def read(self) -> DataFrame:
        """Read all published messages as a batch DataFrame."""

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""

    def feed(self) -> StreamSource:
        """Like `stream`, but keep messages published together in one micro-batch if the backend supports it."""


class FolderTopic:
    """A topic stored as Parquet files, each of which acts as one partition.

    Each load is published exactly once. `feed` delivers a load in a single micro-batch or, if `unit_header` is set,
    keeps together the messages in the load that share a value for that header.
    """

    def __init__(self, spark: SparkSession, path: str, unit_header: str | None = None):
        self._unit_header = unit_header
        self._table = AppendTable(
            spark,
            path,
            "appended_at timestamp_ntz, payload binary, headers map<string,string>",
        )
        self._table.create()

    def publish(self, messages: DataFrame, load_id: str) -> None:
        timestamped_df = messages.withColumn("appended_at", utc_now())
        if self._unit_header:
            self._table.append_units(
                timestamped_df, load_id, F.col("headers")[self._unit_header]
            )
        else:
            self._table.append(timestamped_df, load_id)

    def holds(self, load_id: str) -> bool:
        return self._table.holds(load_id)

    def read(self) -> DataFrame:
        return self._addressed(self._table.read())

    def stream(self) -> DataFrame:
        return self._addressed(self._table.stream())

    def feed(self) -> FolderFeed:
        table_feed = self._table.feed()
        return FolderFeed(
            table_feed.files, lambda folders: self._addressed(table_feed.read(folders))
        )

    @staticmethod
    def _addressed(df: DataFrame) -> DataFrame:
        # A task reuses the same file name in every unit, so include the parent directory to identify a file.
        file_path = F.substring_index("_metadata.file_path", "/", -2)
        offset = F.col("_metadata.row_index")
        return df.select(
            F.xxhash64(file_path, offset).alias("message_id"),
            F.shiftrightunsigned(F.hash(file_path), 1).alias("partition_no"),
            offset.alias("partition_offset"),
            "*",
        )


class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires the `spark-sql-kafka-0-10` package.

    `options` are passed to the connector, for example `kafka.security.protocol` or `maxOffsetsPerTrigger`.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        common_options = {
            "kafka.bootstrap.servers": servers,
            "includeHeaders": "true",
            **(options or {}),
        }
        self.writer_options = {"topic": name, **common_options}
        cores = spark.sparkContext.defaultParallelism
        self.reader_options = {
            "subscribe": name,
            "startingOffsets": "earliest",
            # Split a skewed partition's offset range across multiple tasks.
            "minPartitions": str(cores),
            "maxOffsetsPerTrigger": str(cores * _MICRO_BATCH_MESSAGES_PER_CORE),
            **common_options,
        }

    def publish(self, messages: DataFrame, load_id: str) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self.writer_options
        ).save()

    def read(self) -> DataFrame:
        return from_kafka_records(
            self._spark.read.format("kafka").options(**self.reader_options).load()
        )

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self._spark.readStream.format("kafka").options(**self.reader_options).load()
        )

    def feed(self) -> DataFrame:
        return self.stream()


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    headers = F.map_entries(F.col("headers").cast("map<string, binary>"))
    return messages.select(F.col("payload").alias("value"), headers.alias("headers"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to messages, deriving `message_id` from partition and offset."""
    keys = F.col("headers.key")
    deduped_headers = F.filter(
        "headers",
        lambda header, index: F.array_position(keys, header["key"]) == index + 1,
    )
    return records.select(
        (
            F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
            + F.col("offset")
        ).alias("message_id"),
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("partition_offset"),
        to_utc_ntz(F.col("timestamp")).alias("appended_at"),
        F.col("value").alias("payload"),
        F.map_from_entries(deduped_headers)
        .cast("map<string, string>")
        .alias("headers"),
    )


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]/name`, or a `FolderTopic` for any other path.

    Options for the Kafka connector are taken from the session's `spark.tollcast.topic.*` settings.
    """
    if location.startswith("kafka://"):
        servers, _, name = location.removeprefix("kafka://").partition("/")
        if not (servers and name):
            raise ValueError(f"Expected kafka://host:port/name, not {location}.")
        return KafkaTopic(
            spark, servers, name, get_settings_by_prefix(spark, SETTINGS_PREFIX)
        )
    return FolderTopic(spark, location)

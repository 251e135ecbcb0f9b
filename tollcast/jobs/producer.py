"""Producer jobs that publish reports from the landing zone to the topic."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollcast.functions.clock import utc_now
from tollcast.functions.reports import (
    completeness_rules,
    first_violated_rule,
    normalize_code,
)
from tollcast.operators.csv_files import FILE_KEY, is_csv, parse_landed_reports
from tollcast.operators.messages import encode
from tollcast.operators.ordering import get_latest_records
from tollcast.session import materialize
from tollcast.sources.landing import LandingZone
from tollcast.sources.store import AppendTable
from tollcast.sources.topic import FolderTopic, Topic

FLAGGED_LINES_SCHEMA = (
    "ingest_date date, file_name string, record_no bigint, line string, problem string"
)
PUBLISHED_FILES_SCHEMA = "ingest_date date, file_name string, size_bytes bigint, content_md5 string, run_no bigint"

DELIVERY = "delivery"


def read_days(
    zone: LandingZone,
    quarantine: AppendTable,
    load: str,
    days: Iterable[date] | None = None,
) -> DataFrame:
    """Return parsed rows for the given days (default: all). Rows with a `problem` are also copied to `quarantine`."""
    flagged = parse_landed_reports(zone.csv_lines(days)).withColumn(
        "problem", first_violated_rule(completeness_rules())
    )
    reports = materialize(
        flagged.withColumn("line", F.when(F.isnotnull("problem"), F.col("line")))
    )
    quarantine.append(reports.filter(F.isnotnull("problem")), load)
    return reports.drop("line")


def publish_days(
    zone: LandingZone, topic: Topic, load: str, days: Iterable[date] | None = None
) -> None:
    """Publish every CSV row for the given days (default: all) with a send timestamp and source file headers."""
    topic.publish(
        encode(parse_landed_reports(zone.csv_lines(days)), utc_now(), FILE_KEY), load
    )


def publish_changed_days(
    zone: LandingZone, manifest: DataFrame, topic: FolderTopic, publish_log: AppendTable
) -> None:
    """Republish all rows for each day that has a new or modified CSV file.

    Changed files are recorded in `publish_log` first, then their days are published under that entry's load ID with
    a `DELIVERY` header. If a run fails between the two steps, the next run completes it.
    """
    published_files = get_latest_records(publish_log.read(), FILE_KEY, ["run_no"])
    changed_files = materialize(
        manifest.filter(is_csv()).join(
            published_files, [*FILE_KEY, "content_md5"], "left_anti"
        )
    )
    if not changed_files.isEmpty():
        run_no = len(publish_log.loads())
        publish_log.append(
            changed_files.withColumn("run_no", F.lit(run_no)), f"{run_no:08d}"
        )
    for load in publish_log.loads():
        if not topic.holds(load):
            days = [
                row.ingest_date
                for row in publish_log.read([load])
                .select("ingest_date")
                .distinct()
                .collect()
            ]
            reports = parse_landed_reports(zone.csv_lines(days)).withColumn(
                DELIVERY, _delivery_id(F.lit(int(load)))
            )
            topic.publish(encode(reports, utc_now(), [*FILE_KEY, DELIVERY]), load)


def get_latest_deliveries(publish_log: AppendTable) -> DataFrame:
    """Return the latest `DELIVERY` ID for each day, which supersedes that day's earlier deliveries."""
    return (
        publish_log.read()
        .groupBy("ingest_date")
        .agg(_delivery_id(F.max("run_no")).alias(DELIVERY))
        .select(DELIVERY)
    )


def replay_observations(observations: DataFrame, topic: Topic, load: str) -> None:
    """Republish each distinct observation with its original send time and an `obs_id` header."""
    reports = (
        observations.drop("batch_id").distinct().withColumn("code", normalize_code())
    )
    topic.publish(encode(reports, F.col("sent_at"), ["obs_id"]), load)


def _delivery_id(run_no: Column) -> Column:
    """Build a delivery ID: the run number followed by the ingest date as YYYYMMDD."""
    return run_no.cast("bigint") * 10**8 + F.date_format(
        "ingest_date", "yyyyMMdd"
    ).cast("bigint")

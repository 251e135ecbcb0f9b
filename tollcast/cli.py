"""Ingest, score and report on yearly death counts by area."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tollcast import schemas
from tollcast.jobs import daily_run, dashboard, maintenance, producer, scoring
from tollcast.jobs.pages import PageTables
from tollcast.operators.results import opening_selection, with_zero_metrics
from tollcast.operators.selections import Selection
from tollcast.plans.catalogue import QUERIES
from tollcast.session import build_session
from tollcast.sources.csv_export import CsvExports
from tollcast.sources.landing import LandingZone
from tollcast.sources.results import (
    ParquetResults,
    ResultTable,
    open_results,
    read_predictions,
)
from tollcast.sources.store import AppendTable, PublishedTable, SnapshotTable
from tollcast.sources.topic import open_topic
from tollcast.streaming import consumer, live
from tollcast.streaming.runner import Progress

Command = Callable[[SparkSession, argparse.Namespace], None]

_MAX_DISPLAY_ROWS = 100

_TOPIC_VIEWS = {
    "health": live.HOURLY_HEALTH,
    "runs": live.PRODUCER_RUNS,
    "newest": live.LATEST_REPORTS,
}
_RESULT_VIEWS = {"totals": live.YEARLY_TOTALS, "board": live.LEADERBOARD}

_OPTIONS = {
    "files": {"nargs": "+", "help": "files, folders or patterns"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "a query that `tollcast list` shows",
    },
    "data_dir": {"help": "the folder that holds the input tables as <table>.parquet"},
    "topic_view": {
        "choices": _TOPIC_VIEWS,
        "help": "hourly health, the producer's runs, or the newest reports",
    },
    "result_view": {
        "choices": _RESULT_VIEWS,
        "help": "the yearly totals, or the ten worst-hit entities",
    },
    "--landing": {"required": True, "help": "the root of the landing zone"},
    "--topic": {
        "required": True,
        "help": "kafka://host:port/name, or a folder that stands in for a topic",
    },
    "--results": {
        "required": True,
        "help": "the result table: a Parquet folder or a jdbc: URL",
    },
    "--table": {
        "default": "predictions",
        "help": "the table's name at a jdbc: URL (default: %(default)s)",
    },
    "--observations": {
        "required": True,
        "help": "a Parquet table of typed observations",
    },
    "--quarantine": {"required": True, "help": "the folder for refused rows"},
    "--progress": {
        "required": True,
        "help": "the folder in which the stream records its progress",
    },
    "--output": {"required": True, "help": "the folder to write to"},
    "--save-as": {
        "help": "write the rows to this new Parquet folder instead of showing the first ones"
    },
    "--day": {
        "type": date.fromisoformat,
        "help": "the landing day, YYYY-MM-DD (default: today, UTC)",
    },
    "--days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the landing days (default: today, UTC)",
    },
    "--load": {
        "help": "a label for this run; repeat it on a retry and nothing is stored twice (default: the time)"
    },
    "--interval": {
        "help": 'keep running with this trigger interval, e.g. "30 seconds" (default: stop when drained)'
    },
    "--entities": {
        "nargs": "*",
        "help": "the entities to show; all if no name follows (default: the first five)",
    },
    "--year-from": {"type": int, "help": "the first year to show"},
    "--year-to": {"type": int, "help": "the last year to show"},
    "--min-deaths": {
        "type": int,
        "default": 0,
        "help": "the lowest count to show (default: %(default)s)",
    },
    "--selections": {
        "help": "a Parquet table of saved filter settings, to use instead of the filter options"
    },
    "--conf": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "a Spark setting",
    },
}
_RESULT_OPTIONS = ("--results", "--table")
_STREAM_OPTIONS = ("--progress", "--interval")
_FILTER_OPTIONS = ("--entities", "--year-from", "--year-to", "--min-deaths")


def land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy files into a day's landing folder, overwriting files with the same name."""
    _show(LandingZone(spark, options.landing).land_files(options.files, options.day))


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish every row of the landed CSV files as a timestamped JSON message."""
    days = options.days or [datetime.now(timezone.utc).date()]
    producer.publish_days(
        LandingZone(spark, options.landing),
        open_topic(spark, options.topic),
        _load(options),
        days,
    )


def consume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score topic messages with a new trend model per micro-batch and write them to the result table."""
    quarantine = AppendTable(
        spark, options.quarantine, schemas.REJECTED_MESSAGES_WITH_HEADERS_SCHEMA
    )
    messages = open_topic(spark, options.topic).feed()
    config = Progress(options.progress, options.interval)
    consumer.score_topic(
        messages, _open_result_table(spark, options), quarantine, config
    ).awaitTermination()


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update a live table from the topic."""
    _run_live_view(
        _TOPIC_VIEWS[options.topic_view],
        open_topic(spark, options.topic).stream(),
        options,
    )


def follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update a live table as scored rows are appended to a Parquet result table."""
    if options.results.startswith("jdbc:"):
        raise SystemExit(
            "Only a Parquet result table can be followed; use `report` for a database."
        )
    predictions = with_zero_metrics(ParquetResults(spark, options.results).stream())
    _run_live_view(_RESULT_VIEWS[options.result_view], predictions, options)


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score historical observations with one model per batch and write them to the result table."""
    observations = spark.read.schema(schemas.OBSERVATIONS_SCHEMA).parquet(
        options.observations, recursiveFileLookup=True
    )
    quarantine = AppendTable(
        spark, options.quarantine, schemas.REJECTED_OBSERVATIONS_SCHEMA
    )
    scoring.score_batches(
        observations, _open_result_table(spark, options), quarantine, _load(options)
    )


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the full dashboard: options, bounds, last update, and each filter selection's cards, rows and charts."""
    predictions = read_predictions(_open_result_table(spark, options))
    page_tables = PageTables(spark, options.output)
    page_tables.publish(predictions, _resolve_selections(predictions, options))
    _show(page_tables.read("cards"))


def summarise(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish two summary tables for one filter selection: all panels, and totals by code and decade."""
    predictions = read_predictions(_open_result_table(spark, options))
    selection = _build_selection(predictions, options)
    output_dir = options.output
    dashboard.publish_panels(
        predictions,
        PublishedTable(spark, f"{output_dir}/panels", dashboard.PANELS_SCHEMA),
        selection,
    )
    dashboard.publish_summary(
        predictions,
        PublishedTable(spark, f"{output_dir}/summary", dashboard.SUMMARY_SCHEMA),
        selection,
    )


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the rows matching each filter selection to CSV, replacing the previous export."""
    predictions = read_predictions(_open_result_table(spark, options))
    dashboard.export_selections(
        predictions,
        _resolve_selections(predictions, options),
        CsvExports(spark, options.output),
    )


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a deduplicated copy of the result table, keeping the latest row per entity and year."""
    target = SnapshotTable(spark, options.output, maintenance.COMPACTED_SCHEMA)
    maintenance.compact(read_predictions(_open_result_table(spark, options)), target)


def rescore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a copy of the result table with fallback predictions rescored using each entity's trend."""
    target = SnapshotTable(spark, options.output, maintenance.RESCORED_SCHEMA)
    maintenance.rescore_fallbacks(
        read_predictions(_open_result_table(spark, options)), target
    )


def chain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land, publish, consume and score files in one run, and show the yearly trend."""
    _show(
        daily_run.run_pipeline_on_files(
            spark, options.files, options.day, options.output
        ).orderBy("year")
    )


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query against a data folder."""
    result_df = QUERIES[options.name](spark, options.data_dir)
    if options.save_as:
        result_df.write.parquet(options.save_as)
    else:
        _show(result_df)


_COMMANDS: dict[Command, Sequence[str]] = {
    land: ("files", "--landing", "--day"),
    publish: ("--landing", "--topic", "--days", "--load"),
    consume: ("--topic", *_RESULT_OPTIONS, "--quarantine", *_STREAM_OPTIONS),
    watch: ("topic_view", "--topic", "--output", *_STREAM_OPTIONS),
    follow: ("result_view", "--results", "--output", *_STREAM_OPTIONS),
    backfill: ("--observations", *_RESULT_OPTIONS, "--quarantine", "--load"),
    report: (*_RESULT_OPTIONS, "--output", *_FILTER_OPTIONS, "--selections"),
    summarise: (*_RESULT_OPTIONS, "--output", *_FILTER_OPTIONS),
    export: (*_RESULT_OPTIONS, "--output", *_FILTER_OPTIONS, "--selections"),
    compact: (*_RESULT_OPTIONS, "--output"),
    rescore: (*_RESULT_OPTIONS, "--output"),
    chain: ("files", "--output", "--day"),
    query: ("name", "data_dir", "--save-as"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is None:
        for name, query_fn in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")
        return
    if not all("=" in setting for setting in options.conf):
        parser.error("--conf takes KEY=VALUE")
    spark_conf = dict(setting.split("=", 1) for setting in options.conf)
    options.command(
        build_session(f"tollcast {options.command.__name__}", spark_conf), options
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tollcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, option_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in (*option_names, "--conf"):
            subparser.add_argument(name, **_OPTIONS[name])
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def _open_result_table(spark: SparkSession, options: argparse.Namespace) -> ResultTable:
    return open_results(spark, options.results, options.table)


def _run_live_view(
    table: live.LiveTable, stream_df: DataFrame, options: argparse.Namespace
) -> None:
    table.start(
        stream_df, options.output, Progress(options.progress, options.interval)
    ).awaitTermination()
    _show(table.read(stream_df.sparkSession, options.output))


def _load(options: argparse.Namespace) -> str:
    return options.load or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def _build_selection(predictions: DataFrame, options: argparse.Namespace) -> Selection:
    selection = (
        opening_selection(predictions)
        if options.entities is None
        else Selection(options.entities)
    )
    return replace(
        selection,
        year_from=options.year_from,
        year_to=options.year_to,
        min_deaths=options.min_deaths,
    )


def _resolve_selections(
    predictions: DataFrame, options: argparse.Namespace
) -> DataFrame | Selection:
    if options.selections:
        return predictions.sparkSession.read.schema(schemas.SELECTIONS_SCHEMA).parquet(
            options.selections
        )
    return _build_selection(predictions, options)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)

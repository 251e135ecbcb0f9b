"""Tests that streaming results are unaffected by micro-batch boundaries or by a crash after every micro-batch."""

import os
import random
import time
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tests.awkward_tables import build_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    run_sql,
    to_tuples,
)
from tollcast.models import trend
from tollcast.plans.streams import stream_retrain_on_drift
from tollcast.schemas import (
    OBSERVATIONS_SCHEMA,
    REJECTED_MESSAGES_SCHEMA,
    REJECTED_OBSERVATIONS_SCHEMA,
    REPORT_SCHEMA,
    TOPIC_MESSAGES_SCHEMA,
)
from tollcast.sources.store import AppendTable, SnapshotTable
from tollcast.sources.tables import TABLE_SCHEMAS, read_table, stream_table
from tollcast.sources.topic import FolderTopic
from tollcast.streaming import consumer, live, monitoring, producer, views
from tollcast.streaming.drift import DriftAwareScorer, DriftPolicy
from tollcast.streaming.runner import Progress

StreamStarter = Callable[[DataFrame, Progress], StreamingQuery]


def generate_noisy_reports(batch_id: int, mean_deaths: int) -> list[tuple]:
    rng = random.Random(batch_id)
    return [
        (
            1000 * batch_id + area,
            batch_id,
            f"Area {area}",
            None,
            1950 + area % 60,
            mean_deaths + rng.randint(-9, 9),
            timestamp_at(),
        )
        for area in range(300)
    ]


@pytest.fixture
def crashes(monkeypatch) -> None:
    """Fail each micro-batch once, after its writes finish but before Spark commits it to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    failed_batch_ids = set()

    def foreach_batch_with_crash(
        writer: DataStreamWriter, write_batch: Callable
    ) -> DataStreamWriter:
        def write_and_crash(batch_df: DataFrame, batch_id: int) -> None:
            write_batch(batch_df, batch_id)
            if batch_id not in failed_batch_ids:
                failed_batch_ids.add(batch_id)
                raise RuntimeError("crash for the test")

        return original_foreach_batch(writer, write_and_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)


@pytest.fixture
def deliver(
    spark, frame, tmp_path, crashes
) -> Callable[[list[list[tuple]], str, StreamStarter], None]:
    """Stream each list of rows as one micro-batch, appending the next batch before restarting after a crash."""

    def run(
        batches: list[list[tuple]], schema: str, start_stream: StreamStarter
    ) -> None:
        source = AppendTable(spark, str(tmp_path / "inbox"), schema)
        config = Progress(str(tmp_path / "progress"))
        for batch_id, rows in enumerate(batches):
            source.append(frame(rows, schema), str(batch_id))
            with pytest.raises(StreamingQueryException, match="crash for the test"):
                start_stream(source.stream(), config).awaitTermination()
        start_stream(source.stream(), config).awaitTermination()

    return run


@pytest.fixture
def deliver_table(deliver) -> Callable[[str, StreamStarter], None]:
    """Stream an edge-case table, randomly split into two micro-batches."""

    def run(table_name: str, start_stream: StreamStarter) -> None:
        rows = build_edge_case_tables()[table_name]
        random.Random(5).shuffle(rows)
        deliver([rows[::2], rows[1::2]], TABLE_SCHEMAS[table_name], start_stream)

    return run


@pytest.fixture
def path(tmp_path: Path) -> Callable[[str], str]:
    return lambda name: str(tmp_path / name)


@pytest.mark.parametrize(
    ("query", "source", "table"),
    [
        ("stream_drop_resends", "observations", live.DEDUPLICATED_REPORTS),
        ("stream_cumulative_trends", "observations", live.RUNNING_REGRESSIONS),
        ("stream_yearly_trend", "stored_predictions", live.YEARLY_TOTALS),
        ("stream_top_entities", "stored_predictions", live.LEADERBOARD),
        ("stream_latest_observations", "topic_messages", live.LATEST_REPORTS),
        ("stream_ingest_health", "topic_messages", live.HOURLY_HEALTH),
        ("stream_producer_runs", "topic_messages", live.PRODUCER_RUNS),
    ],
)
def test_live_table_matches_batch_query(
    spark, path, deliver_table, awkward_dir, query, source, table
):
    deliver_table(source, lambda df, config: table.start(df, path("table"), config))
    assert_matches_sql(table.read(spark, path("table")), query, awkward_dir)


def test_each_file_is_published_once(spark, path, deliver_table, awkward_dir):
    topic = FolderTopic(spark, path("topic"))
    completed_files = AppendTable(spark, path("done"), producer.COMPLETED_FILES_SCHEMA)
    deliver_table(
        "uploads",
        lambda df, config: producer.publish_uploads(df, topic, completed_files, config),
    )
    assert_matches_sql(
        producer.count_published_messages(topic.read(), completed_files.read()),
        "stream_publish_new_files",
        awkward_dir,
    )


def test_each_message_is_either_accepted_or_quarantined_with_its_payload(
    spark, path, deliver_table, awkward_dir
):
    accepted = AppendTable(spark, path("accepted"), consumer.ACCEPTED_MESSAGES_SCHEMA)
    quarantine = AppendTable(spark, path("quarantine"), REJECTED_MESSAGES_SCHEMA)
    deliver_table(
        "topic_messages",
        lambda df, config: consumer.validate_topic(df, accepted, quarantine, config),
    )
    valid_ids_sql = "SELECT message_id FROM ($decoded_messages) WHERE $is_storable"
    assert_same_rows(
        accepted.read().select("message_id"), run_sql(valid_ids_sql, awkward_dir)
    )
    expected_rejected = run_sql(
        f"SELECT * FROM topic_messages WHERE message_id NOT IN ({valid_ids_sql})",
        awkward_dir,
    )
    assert_same_rows(quarantine.read().drop("reason"), expected_rejected)


def test_saved_models_score_each_observation_once(
    spark, path, deliver_table, awkward_dir
):
    models = SnapshotTable(spark, path("lines"), trend.ENTITY_LINES_SCHEMA)
    models.replace(
        trend.fit_entity_lines(read_table(spark, awkward_dir, "stored_predictions"))
    )
    scored = AppendTable(spark, path("scored"), consumer.SCORED_OBSERVATIONS_SCHEMA)
    deliver_table(
        "observations",
        lambda df, config: consumer.score_with_saved_lines(df, models, scored, config),
    )
    assert_matches_sql(scored.read(), "stream_score_saved_models", awkward_dir)


def test_late_message_merges_two_producer_runs(spark, path, deliver):
    table = SnapshotTable(spark, path("runs"), monitoring.PRODUCER_RUNS_SCHEMA)
    batches = [
        [(0, 0, 0, timestamp_at(0), None), (1, 0, 1, timestamp_at(120), None)],
        [(2, 0, 2, timestamp_at(60), None)],
    ]
    deliver(
        batches,
        TOPIC_MESSAGES_SCHEMA,
        lambda df, config: monitoring.keep_producer_runs(df, table, config),
    )
    assert table.read(before=1).count() == 2
    assert_same_rows(table.read(), [(0, timestamp_at(0), timestamp_at(120), 3, 0, 2)])


def test_retrains_on_sustained_drift_but_not_on_single_outlier(spark, path, deliver):
    batches = [
        generate_noisy_reports(batch_id, mean)
        for batch_id, mean in enumerate([100, 100, 500, 500])
    ]
    batches[1][0] = (1000, 1, "Outbreak", None, 2000, 400, timestamp_at())
    scorer = DriftAwareScorer(spark, path("drift"), DriftPolicy(tolerance=1.5))
    deliver(batches, OBSERVATIONS_SCHEMA, scorer.start)

    assert_same_rows(
        scorer.checks().select("stretch_no", "retrained"),
        [(0, False), (1, False), (2, True), (3, False)],
    )
    assert_same_rows(
        scorer.scored.read()
        .groupBy("stretch_no", "model_version")
        .agg(F.count("*"), F.avg("predicted_deaths")),
        [
            (0, 1, 300, 100.0),
            (1, 1, 300, 100.0),
            (2, 1, 300, 100.0),
            (3, 2, 300, 500.0),
        ],
        tolerance=0.02,
    )


def test_retrains_on_drift_within_single_micro_batch(spark, frame, path):
    means = [100, 100, 100, 500, 500, 500, 40, 40]
    rows = [
        row
        for batch_id, mean in enumerate(means)
        for row in generate_noisy_reports(batch_id, mean)
    ]
    frame(rows[::-1], OBSERVATIONS_SCHEMA).write.parquet(path("observations.parquet"))
    batches = stream_retrain_on_drift(spark, path("")).groupBy(
        "batch_id", "model_version", "retrained"
    )
    expected = zip(
        range(8),
        [1, 1, 1, 1, 2, 2, 2, 3],
        [n in (3, 6) for n in range(8)],
        map(float, [100, *means[:-1]]),
    )
    assert_same_rows(batches.avg("predicted_deaths"), expected, tolerance=0.02)


def test_drift_checks_follow_row_count_regardless_of_batch_boundaries(
    spark, path, deliver
):
    rows = [
        (n, 0, f"Area {n}", None, 2000, 5 if n < 30 else 9, timestamp_at())
        for n in range(90)
    ]
    scorer = DriftAwareScorer(spark, path("drift"), DriftPolicy(rows_per_check=40))
    deliver(
        [rows[start:end] for start, end in pairwise((0, 25, 50, 90))],
        OBSERVATIONS_SCHEMA,
        scorer.start,
    )
    assert_same_rows(
        scorer.checks().drop("allowed_rmse"), [(0, 2.0, True), (1, 3.0, True)]
    )
    assert sorted(
        to_tuples(scorer.scored.read().groupBy("predicted_deaths").count())
    ) == [(5, 40), (6, 40), (9, 10)]


def test_processes_new_file_with_old_modification_time(spark, frame, path, tmp_path):
    reports = AppendTable(spark, path("reports"), REPORT_SCHEMA)
    for obs_id, age_in_days in enumerate([0, 0, 10]):
        folder = tmp_path / "observations.parquet" / str(obs_id)
        frame(
            [(obs_id, 0, "Aland", None, 2000, obs_id, timestamp_at())],
            OBSERVATIONS_SCHEMA,
        ).write.parquet(str(folder))
        for file in folder.iterdir():
            os.utime(file, (time.time() - age_in_days * 86_400,) * 2)
        observations = stream_table(spark, str(tmp_path), "observations")
        views.drop_resends(
            observations, reports, Progress(path("progress"))
        ).awaitTermination()
    assert reports.read().count() == 3


def test_stream_with_trigger_interval_runs_until_stopped(spark, frame, path):
    source = AppendTable(spark, path("inbox"), OBSERVATIONS_SCHEMA)
    reports = AppendTable(spark, path("reports"), REPORT_SCHEMA)
    query = views.drop_resends(
        source.stream(), reports, Progress(path("progress"), interval="0 seconds")
    )
    try:
        for obs_id, (code, deaths) in enumerate([(None, 5), ("NaN", 5), (None, 6)]):
            source.append(
                frame(
                    [(obs_id, 0, "Aland", code, 2000, deaths, timestamp_at())],
                    OBSERVATIONS_SCHEMA,
                ),
                str(obs_id),
            )
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_same_rows(
        reports.read(), [("Aland", None, 2000, 5), ("Aland", None, 2000, 6)]
    )

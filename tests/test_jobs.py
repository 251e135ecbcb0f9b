"""Tests that batch jobs quarantine invalid rows and are idempotent."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    CSV_HEADER,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    run_sql,
    to_tuples,
)
from tollcast.jobs import maintenance
from tollcast.jobs.daily_run import run_pipeline
from tollcast.plans.statements import get_query_sql
from tollcast.schemas import (
    LEGACY_PREDICTIONS_SCHEMA,
    OBSERVATIONS_SCHEMA,
    REJECTED_OBSERVATIONS_SCHEMA,
    UPLOADS_SCHEMA,
)
from tollcast.sources.store import AppendTable, PublishedTable, SnapshotTable
from tollcast.sources.tables import read_table
from tollcast.sources.topic import FolderTopic


@pytest.fixture
def awkward(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def quarantine(spark, tmp_path) -> AppendTable:
    return AppendTable(
        spark, str(tmp_path / "quarantine"), REJECTED_OBSERVATIONS_SCHEMA
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


def test_pipeline_ingests_only_new_files_and_resumes_after_failure(
    spark, frame, target, monkeypatch
):
    def run_and_collect(uploads: list[tuple]) -> list[tuple]:
        return sorted(
            to_tuples(
                run_pipeline(frame(uploads, UPLOADS_SCHEMA), target).select(
                    "year", "reported_deaths"
                )
            )
        )

    initial_uploads = [
        (1, timestamp_at(), "a.csv", f"{CSV_HEADER}\nAland,ALA,2000,5\nAland,ALA,n/a,5")
    ]
    assert (
        run_and_collect(initial_uploads)
        == run_and_collect(initial_uploads)
        == [(2000, 5)]
    )
    assert to_tuples(
        spark.read.parquet(f"{target}/quarantine").select("reason", "headers.file_name")
    ) == [("bad_year", "a.csv")]

    all_uploads = [
        *initial_uploads,
        (2, timestamp_at(days=1), "a.csv", f"{CSV_HEADER}\nAland,ALA,2001,7"),
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FolderTopic, "publish", lambda *args: 1 / 0)
        run_and_collect(all_uploads)
    assert run_and_collect(all_uploads) == [(2000, 5), (2001, 7)]


def test_upserts_are_idempotent_and_order_independent(
    spark, awkward, awkward_dir, quarantine, target
):
    table = maintenance.open_current_reports(spark, target)
    for batch_id in (2, 0, 1, 0):
        batch_df = awkward("observations").filter(
            F.pmod("obs_id", F.lit(3)) == batch_id
        )
        maintenance.upsert_reports(batch_df, table, quarantine, str(batch_id))
    assert_matches_sql(table.read(), "upsert_latest_observations", awkward_dir)
    incomplete_rows = run_sql(
        "SELECT * FROM observations WHERE NOT $is_complete", awkward_dir
    )
    assert_same_rows(quarantine.read().drop("reason"), incomplete_rows)


def test_upsert_writes_only_changed_keys(spark, frame, quarantine, target):
    table = maintenance.open_current_reports(spark, target)
    initial_rows = [
        (n, 0, f"Area {n}", None, 2000, 5, timestamp_at(9)) for n in range(50)
    ]
    newer_row = (50, 1, "Area 1", None, 2000, 6, timestamp_at(10))
    stale_row = (51, 1, "Area 2", None, 2000, 7, timestamp_at(8))
    for load_id, rows in enumerate(
        [initial_rows, [newer_row, stale_row, initial_rows[3]]]
    ):
        maintenance.upsert_reports(
            frame(rows, OBSERVATIONS_SCHEMA), table, quarantine, str(load_id)
        )
    assert to_tuples(table.changes(1).select("obs_id")) == [(50,)]


def test_panel_normalises_names_interpolates_gaps_and_records_rejection_reasons(
    spark, frame, quarantine, target
):
    reports = [
        ("Aland", 2000, 0),
        ("Aland", 2003, 1),
        (" ALAND ", 2003, 6),
        ("A", 1899, 1),
        ("A", 2000, -1),
    ]
    observations = frame(
        [
            (n, 0, name, None, year, deaths, timestamp_at())
            for n, (name, year, deaths) in enumerate(reports)
        ],
        OBSERVATIONS_SCHEMA,
    )
    for _ in range(2):
        maintenance.publish_panel(
            observations,
            PublishedTable(spark, target, maintenance.PANEL_SCHEMA),
            quarantine,
            "load",
        )
    expected_series = [
        (2000, 0.0, False, 0),
        (2001, 2.0, True, None),
        (2002, 4.0, True, None),
        (2003, 6.0, False, 2),
    ]
    assert_same_rows(
        spark.read.parquet(target).drop("edition"),
        [("Aland", *row) for row in expected_series],
    )
    assert_same_rows(
        quarantine.read().select("obs_id", "reason"),
        [(3, "year_out_of_range"), (4, "negative_deaths")],
    )


def test_migration_is_idempotent(awkward, awkward_dir, target):
    migrated_df = maintenance.start_migration(
        awkward("legacy_predictions"), target
    ).read()
    assert_same_rows(
        migrated_df.select("model_rmse", "model_r2").distinct(), [(None, None)]
    )
    for _ in range(2):
        table = maintenance.start_migration(awkward("legacy_predictions"), target)
        maintenance.merge_predictions(awkward("stored_predictions"), table)
    expected = run_sql(get_query_sql("merge_legacy_predictions"), awkward_dir)
    assert_same_rows(table.read().select(expected.column_names), expected)


def test_rescoring_is_idempotent(spark, awkward, target):
    table = SnapshotTable(spark, target, maintenance.RESCORED_SCHEMA)
    maintenance.rescore_fallbacks(awkward("stored_predictions"), table)
    first_run_rows = to_tuples(table.read())
    maintenance.rescore_fallbacks(table.read().repartition(7), table)
    assert_same_rows(table.read(), first_run_rows, tolerance=0)


def test_weekly_totals_apply_revisions_using_only_persisted_state(spark, frame, target):
    rows_by_week = {
        date(2024, 3, 4): [
            (1, 0, "A", None, 2000, 10, timestamp_at()),
            (2, 0, "B", None, 2001, 5, timestamp_at()),
        ],
        date(2024, 3, 18): [
            (3, 0, "A", None, 2000, 7, timestamp_at(days=14)),
            (4, 0, "C", None, 2000, -1, timestamp_at(days=15)),
        ],
        date(2024, 3, 25): [(5, 0, "A", None, 2000, 99, timestamp_at(days=1))],
    }
    for week_start in (*rows_by_week, *rows_by_week):
        maintenance.WeeklyTotals(spark, target).load_week(
            frame(rows_by_week[week_start], OBSERVATIONS_SCHEMA), week_start
        )
    week1, week2, week3 = rows_by_week
    assert_same_rows(
        maintenance.WeeklyTotals(spark, target).totals.read(),
        [
            *(
                (week1, 2000, 10, 1, 10),
                (week2, 2000, 6, 2, -4),
                (week3, 2000, 6, 2, 0),
            ),
            *((week1, 2001, 5, 1, 5), (week2, 2001, 5, 1, 0), (week3, 2001, 5, 1, 0)),
        ],
    )


@pytest.mark.parametrize("loads", [[[0], [1, 2]], [[0], [1], [0, 1], [2]]])
def test_late_rows_for_closed_week_are_counted_in_next_load(
    spark, frame, target, loads
):
    rows = [
        (n, 0, f"Area {n}", None, 2000, deaths, timestamp_at(days=day))
        for n, (deaths, day) in enumerate([(10, 0), (100, 2), (1, 7)])
    ]
    for row_indices in (*loads, [0, 1, 2]):
        weekly = maintenance.WeeklyTotals(spark, target)
        weekly.load_backlog(frame([rows[n] for n in row_indices], OBSERVATIONS_SCHEMA))
    assert_same_rows(
        weekly.totals.read().drop("week_start"),
        [(2000, 10, 1, 10), (2000, 111, 3, 101)],
    )
    assert weekly.stragglers.read().count() == 1

"""Tests for the physical plan properties that queries need to scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.support import CSV_HEADER, timestamp_at
from tollcast.jobs import pages
from tollcast.operators.csv_files import (
    split_into_line_blocks,
    parse_csv_reports,
    get_latest_uploads,
)
from tollcast.operators.messages import decode, validate_messages
from tollcast.operators.selections import Selection, match_selections
from tollcast.plans.catalogue import QUERIES
from tollcast.schemas import UPLOADS_SCHEMA
from tollcast.sources.landing import LandingZone
from tollcast.sources.tables import read_table


@pytest.fixture
def explain(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan(spark, data_dir, explain):
    return lambda query: explain(QUERIES[query](spark, data_dir))


def parse_plan_operators(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        ("decode_topic_messages", 0),
        ("actual_vs_predicted_long", 0),
        ("deaths_by_code", 1),
        ("top_entities_share", 1),
        ("worst_predictions_per_year", 1),
        ("batch_route_audit", 1),
        ("reporting_gaps", 1),
        ("observation_revision_history", 1),
        ("kpi_cards", 2),
        ("detect_outbreaks", 2),
        ("entity_moving_average", 2),
        ("forecast_entity_deaths", 2),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    plan, query, shuffles
):
    plan_text = plan(query)
    assert plan_text.count("Location:") == 1
    assert parse_plan_operators(plan_text).count("Exchange") == shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan_text)


def test_scan_uses_column_pruning_and_predicate_pushdown(plan):
    plan_text = plan("deaths_by_code")
    assert "ReadSchema: struct<code:string,reported_deaths:int>" in plan_text
    assert "GreaterThanOrEqual(reported_deaths,0)" in plan_text


def test_all_selection_filters_are_pushed_down(spark, data_dir, explain):
    predictions_df = read_table(spark, data_dir, "stored_predictions")
    plan_text = explain(
        match_selections(predictions_df, Selection(["A", "B"], 1990, 2000, 5))
    )
    for predicate in (
        "In(entity, [A,B])",
        "OrEqual(year,1990)",
        "OrEqual(year,2000)",
        "OrEqual(reported_deaths,5)",
    ):
        assert predicate in plan_text


def test_selections_use_broadcast_hash_join_and_aggregate_before_shuffle(plan):
    operators = parse_plan_operators(plan("selection_trends"))
    assert [op for op in operators if "Join" in op or "Cartesian" in op] == [
        "BroadcastHashJoin"
    ]
    assert operators.index("HashAggregate") < operators.index("Exchange")


def test_page_tables_match_selections_and_shuffle_rows_once(
    spark, data_dir, explain, monkeypatch
):
    predictions_df, selections_df = (
        read_table(spark, data_dir, name)
        for name in ("stored_predictions", "selections")
    )
    original_checkpoint = type(predictions_df).checkpoint
    checkpoint_plans = []

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        checkpoint_plans.append(explain(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(predictions_df), "checkpoint", checkpoint_spy)
    page_tables = pages._build_page_tables(predictions_df, selections_df)
    plans = [*checkpoint_plans, *map(explain, page_tables.values())]
    assert sum("filed_entity" in plan_text for plan_text in plans) == 1
    shuffle_keys = re.findall(
        r"Arguments: (?:hash|range)partitioning(.*)", "".join(plans)
    )
    assert sum("entity#" in keys and "year#" in keys for keys in shuffle_keys) == 1


@pytest.mark.parametrize("query", ["worst_predictions_per_year", "sample_chart_points"])
def test_window_group_limit_is_applied_before_shuffle(plan, query):
    operators = parse_plan_operators(plan(query))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_filtering_parsed_rows_does_not_repeat_parsing(spark, data_dir, explain):
    messages_df = read_table(spark, data_dir, "topic_messages")
    valid_df = validate_messages(messages_df).where("reason IS NULL")
    assert explain(valid_df).count("from_json") == explain(decode(messages_df)).count(
        "from_json"
    )

    reports_df = parse_csv_reports(
        split_into_line_blocks(read_table(spark, data_dir, "uploads"))
    )
    assert explain(reports_df.where("year IS NULL OR code = 'X'")).count(
        "split("
    ) == explain(reports_df).count("split(")


def test_get_latest_uploads_does_not_sort_or_shuffle_contents(spark, data_dir, explain):
    assert not {"Sort", "Exchange"} & set(
        parse_plan_operators(
            explain(get_latest_uploads(read_table(spark, data_dir, "uploads")))
        )
    )


def test_files_with_regular_names_are_scanned_once_without_pandas_udfs(
    spark, frame, tmp_path, explain
):
    landing_zone = LandingZone(spark, str(tmp_path))
    landing_zone.land(
        frame([(1, timestamp_at(), "deaths 2024.csv", CSV_HEADER)], UPLOADS_SCHEMA)
    )
    plan_text = explain(landing_zone.csv_lines())
    assert plan_text.count("Location:") == 1 and "Pandas" not in plan_text

"""Tests for dashboard metrics, using datasets small enough to verify by hand."""

import csv

import pyarrow.parquet as pq
import pytest

from tests.support import LARGE_SCALE_CONF, assert_same_rows, timestamp_at, to_tuples
from tollcast.jobs import dashboard
from tollcast.jobs.pages import PageTables
from tollcast.operators import cards, charts, rankings
from tollcast.operators.selections import Selection, match_selections
from tollcast.operators.tallies import roll_up, with_measures
from tollcast.schemas import SELECTIONS_SCHEMA, STORED_PREDICTIONS_SCHEMA
from tollcast.sources.csv_export import CsvExports
from tollcast.sources.store import PublishedTable

NAN, MINUS_INFINITY = float("nan"), float("-inf")


def make_prediction_row(
    entity="Aland", year=2000, reported=100, predicted=100.0, r2=None, code="ALA"
) -> tuple:
    return (
        entity,
        code,
        year,
        reported,
        predicted,
        None if r2 is None else 1.0,
        r2,
        timestamp_at(),
    )


@pytest.fixture
def stored(frame):
    return lambda *rows: frame(
        [(row_id, *values) for row_id, values in enumerate(rows)],
        STORED_PREDICTIONS_SCHEMA,
    )


def test_accuracy_uses_positive_r2_or_falls_back_to_relative_error(stored):
    predictions = stored(
        *(make_prediction_row("null counts as 0", r2=r2) for r2 in (0.8, None)),
        *(make_prediction_row("NaN is skipped", r2=r2) for r2 in (0.8, NAN)),
        *(
            make_prediction_row("-Infinity is counted", predicted=90.0, r2=r2)
            for r2 in (0.8, MINUS_INFINITY)
        ),
        *(
            make_prediction_row("zeros are skipped", reported=a, predicted=b)
            for a, b in ((100, 125.0), (0, 5.0), (100, 0.0))
        ),
        make_prediction_row("clamped", predicted=350.0),
        make_prediction_row("nothing to compare", reported=0, r2=NAN),
    )
    assert_same_rows(
        cards.compute_entity_cards(with_measures(predictions)).select(
            "entity", "accuracy", "basis"
        ),
        [
            ("null counts as 0", 40.0, "r2"),
            ("NaN is skipped", 80.0, "r2"),
            ("-Infinity is counted", 90.0, "error"),
            ("zeros are skipped", 75.0, "error"),
            ("clamped", 0.0, "error"),
            ("nothing to compare", 0.0, "none"),
        ],
    )


def test_distinct_year_count_is_exact_across_int32_range(stored):
    years = [-(2**31), -65, -64, -1, 0, 63, 64, 1983, 2047, 2048, 2**31 - 1]
    assert cards.compute_entity_cards(
        with_measures(stored(*(make_prediction_row(year=year) for year in years * 2)))
    ).first().year_count == len(years)


def test_cards_break_ties_by_name_and_do_not_overflow(stored):
    predictions = stored(
        *(
            make_prediction_row(entity, reported=2**31 - 1, r2=0.5)
            for entity in ("b", "b", "É", "É", "a")
        )
    )
    expected = [(5 * (2**31 - 1), 50.0, "b", 2 * (2**31 - 1), 3)]
    assert_same_rows(cards.compute_kpi_cards(with_measures(predictions)), expected)
    assert_same_rows(
        cards.compute_kpi_cards(roll_up(with_measures(predictions), "entity", "year")),
        expected,
    )
    assert_same_rows(
        cards.compute_kpi_cards(with_measures(stored())), [(0, 0.0, "N/A", 0, 0)]
    )


def test_display_text_rounds_half_to_even(frame):
    metrics = [
        (0, 12.25),
        (999, 12.75),
        (1_234_567, 100.0),
        (2**62 + 1, 0.05),
        (1_000, 0.15),
    ]
    formatted_df = cards.with_display_text(
        frame(metrics, "total_cases bigint, accuracy double")
    )
    assert_same_rows(
        formatted_df,
        [
            (total, accuracy, f"{total:,}", f"{accuracy:.1f}%")
            for total, accuracy in metrics
        ],
    )


def test_ranking_shares_use_top_n_total_and_accuracy_is_not_clamped(stored):
    predictions = stored(
        make_prediction_row("A", reported=30, predicted=90.0),
        make_prediction_row("C", reported=10),
        make_prediction_row("B", reported=10),
    )
    ranking_metrics = rankings.compute_ranking_metrics(with_measures(predictions))
    top_by_deaths = rankings.rank_by_deaths(ranking_metrics, places=2).select(
        "place", "entity", "share_pct"
    )
    assert_same_rows(top_by_deaths, [(1, "A", 75.0), (2, "B", 25.0)])
    top_by_accuracy = rankings.rank_by_accuracy(ranking_metrics, places=2).select(
        "place", "entity", "accuracy"
    )
    assert_same_rows(top_by_accuracy, [(1, "A", -100.0), (2, "B", -800.0)])


def test_moving_average_uses_five_row_window_and_requires_three_years(stored):
    deaths_by_year = {1950: 10, 1951: 20, 1960: 30, 1961: 40, 1990: 50, 2020: 60}
    predictions = stored(
        *(make_prediction_row("long", *point) for point in deaths_by_year.items()),
        make_prediction_row("short", 1),
        make_prediction_row("short", 2),
    )
    trend = charts.compute_yearly_trend(with_measures(predictions), ["entity"]).orderBy(
        "entity", "year"
    )
    assert [point.reported_average for point in trend.collect()] == [
        10.0,
        15.0,
        20.0,
        25.0,
        30.0,
        40.0,
        None,
        None,
    ]


def test_decades_round_down_including_negative_years(stored):
    predictions = stored(
        *(
            make_prediction_row(str(year), year, reported=1)
            for year in (-11, -10, -1, 0, 9, 10)
        )
    )
    assert_same_rows(
        charts.compute_decade_totals(with_measures(predictions)),
        [(-20, 1, 1), (-10, 2, 2), (0, 2, 2), (10, 1, 1)],
    )


def test_selection_apply_and_match_selections_return_same_rows(frame, stored):
    predictions = stored(
        make_prediction_row("A", 1999, 5),
        make_prediction_row("A", 2000, 4),
        make_prediction_row("B", 2001, 5),
        make_prediction_row("", 2109, 0),
        make_prediction_row("B", 98, -1),
    )
    ids_by_filters = {
        ((), None, None, 0): [0, 1, 2, 3],
        (("A", "A", "a"), None, None, 0): [0, 1],
        (("",), None, None, 0): [3],
        ((), 2000, 2001, 0): [1, 2],
        ((), 2001, 2000, 0): [],
        ((), 2105, None, 0): [3],
        ((), None, None, 5): [0, 2],
        (("B",), None, 100, -1): [4],
    }
    selections = frame(
        [(i, *filters) for i, filters in enumerate(ids_by_filters)], SELECTIONS_SCHEMA
    )
    matches = to_tuples(
        match_selections(predictions, selections)
        .select("selection_id", "id")
        .orderBy("id")
    )
    for i, (filters, expected_ids) in enumerate(ids_by_filters.items()):
        assert (
            sorted(row.id for row in Selection(*filters).apply(predictions).collect())
            == expected_ids
        )
        assert [
            row_id for selection_id, row_id in matches if selection_id == i
        ] == expected_ids


@pytest.mark.parametrize(("other_year", "decade_panels"), [(1991, 0), (1990, 2)])
def test_decade_panels_depend_on_unfiltered_year_range(
    spark, stored, tmp_path, other_year, decade_panels
):
    panels = PublishedTable(spark, str(tmp_path), dashboard.PANELS_SCHEMA)
    legacy_df = stored(
        make_prediction_row("A", 2000), make_prediction_row("B", other_year, -1)
    ).drop("model_rmse", "model_r2")
    dashboard.publish_panels(legacy_df, panels, Selection(["A"]))
    assert panels.read().filter("panel LIKE 'decade%'").count() == decade_panels


def test_export_writes_sorted_csv_and_replaces_previous_export(
    spark, frame, stored, tmp_path, as_if_huge
):
    names = [f'{letter} "x", y ' for letter in "DCBA"]
    predictions = stored(
        *(
            make_prediction_row(name, year, code=None)
            for name in names
            for year in (2000, 98)
        )
    )
    old_selections = frame(
        [(1, None, None, None, None), (3, None, None, None, None)], SELECTIONS_SCHEMA
    )
    dashboard.export_selections(
        predictions, old_selections, CsvExports(spark, str(tmp_path / "out"))
    )
    (tmp_path / "out/_notes.txt").write_text("someone else's")
    exports = CsvExports(spark, str(tmp_path / "out"))
    new_selections = frame(
        [(2, None, None, None, None), (3, ["Nowhere"], None, None, None)],
        SELECTIONS_SCHEMA,
    )
    dashboard.export_selections(predictions, new_selections, exports)

    assert_same_rows(exports.read().groupBy("selection_id").count(), [(2, 8)])
    assert_same_rows(
        spark.read.csv(str(tmp_path / "out"), header=True)
        .groupBy("selection_id")
        .count(),
        [(2, 8)],
    )
    assert (tmp_path / "out/_notes.txt").exists() and len(
        list(tmp_path.glob("out_replaced/*/selection_id=*"))
    ) == 2
    csv_rows = []
    for file in sorted((tmp_path / "out").rglob("*.csv")):
        header, *records = file.read_text("utf-8").splitlines()
        assert (
            header
            == "entity,code,year,reported_deaths,predicted_deaths,created_at,model_rmse,model_r2"
        )
        csv_rows += csv.reader(records)
    common_fields = ["100", "100.0", "2024-03-04 00:00:00.000000", "0.0", "0.0"]
    assert csv_rows == [
        [name, "", year, *common_fields]
        for name in sorted(names)
        for year in ("98", "2000")
    ]


def test_publish_accepts_legacy_schema_and_overwrites_previous_output(
    spark, frame, stored, tmp_path
):
    output_dir = str(tmp_path / "out")
    PageTables(spark, output_dir).publish(
        stored(make_prediction_row("Gone")),
        frame([(7, None, None, None, None)], SELECTIONS_SCHEMA),
    )
    legacy_df = stored(
        make_prediction_row("B", 2000),
        make_prediction_row("A", 2001),
        make_prediction_row("A", 1990),
        make_prediction_row("C", 1980),
    ).drop("model_rmse", "model_r2")
    page_tables = PageTables(spark, output_dir)
    page_tables.publish(legacy_df, Selection(year_from=1990))

    assert to_tuples(page_tables.contents()) == [
        (0, 3, 1980, 2001, 100, timestamp_at(), 3, 300, 6, 300, 300, 3, 2, 100.0)
    ]
    published_rows = to_tuples(
        page_tables.read("rows").select("entity", "year", "model_rmse", "model_r2")
    )
    assert published_rows == [
        ("A", 1990, 0.0, 0.0),
        ("A", 2001, 0.0, 0.0),
        ("B", 2000, 0.0, 0.0),
    ]
    assert_same_rows(
        page_tables.read("options"), [("A", 1, True), ("B", 2, True), ("C", 3, True)]
    )


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF], ids=["small", "huge"])
def test_publish_preserves_null_keys_and_duplicates_in_sorted_order(
    spark, frame, stored, tmp_path, set_conf, settings
):
    for key, value in settings.items():
        set_conf(key, value)
    predictions = stored(
        make_prediction_row("B", 2001, 1),
        make_prediction_row("B", None, 2),
        make_prediction_row(None, 1990, 4),
        make_prediction_row("A", 1990, 8, code=None),
    )
    selections = frame(
        [
            (2, ["B", None], None, None, 0),
            (1, None, None, None, None),
            (3, ["C"], 0, 0, 0),
        ],
        SELECTIONS_SCHEMA,
    )
    page_tables = PageTables(spark, str(tmp_path))
    page_tables.publish(predictions.union(predictions), selections)

    files = sorted(tmp_path.glob("current/rows/*.parquet"))
    published_rows = [
        row
        for file in files
        for row in to_tuples(pq.read_table(file, columns=["selection_id", "id"]))
    ]
    assert published_rows == [
        (1, 2),
        (1, 2),
        (1, 3),
        (1, 3),
        (1, 0),
        (1, 0),
        (2, 0),
        (2, 0),
    ]
    line_points = [(1, None, None)] * 2 + [
        (*series_key, point_no)
        for series_key in ((1, "A"), (1, "B"), (2, "B"))
        for point_no in (1, 2)
    ]
    expected = {
        "lines": (["entity", "point_no"], line_points * 2),
        "cards": (
            ["total_cases", "top_entity", "entity_count"],
            [(1, 26, "A", 2), (2, 2, "B", 1), (3, 0, "N/A", 0)],
        ),
        "map": (["code", "total_deaths"], [(1, "ALA", 10), (2, "ALA", 2)]),
        "pie": (
            ["entity", "place"],
            [(1, "A", 1), (1, None, 2), (1, "B", 3), (2, "B", 1)],
        ),
        "trend": (
            ["year", "reported_deaths"],
            [(1, 1990, 24), (1, 2001, 2), (2, 2001, 2)],
        ),
        "decades": (
            ["decade", "total_deaths", "entity_count"],
            [(1, 1990, 24, 1), (1, 2000, 2, 1), (2, 2000, 2, 1)],
        ),
    }
    for table_name, (columns, rows) in expected.items():
        assert_same_rows(
            page_tables.read(table_name).select("selection_id", *columns), rows
        )

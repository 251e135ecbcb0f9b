"""Dashboard queries over the full table, per saved selection and per entity.

Duplicate reports are not removed before aggregation. As on the dashboard, metrics exclude negative counts.
"""

from pyspark.sql import DataFrame, SparkSession

from tollcast.jobs import dashboard
from tollcast.jobs.pages import PageTables
from tollcast.operators import cards, charts, estimates, rankings, results
from tollcast.operators.selections import SELECT_ALL, match_selections
from tollcast.operators.tallies import with_measures
from tollcast.session import new_run_dir
from tollcast.sources.csv_export import CsvExports
from tollcast.sources.store import PublishedTable, SnapshotTable
from tollcast.sources.tables import read_table, table_path

_PER_SELECTION = ("selection_id",)
_PER_ENTITY = ("entity",)


def load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current and legacy prediction tables, numbering the rows and filling missing metrics with 0."""
    table_names = {"current": "stored_predictions", "legacy": "legacy_predictions"}
    return results.combined_results(
        {
            origin: spark.read.parquet(table_path(data_dir, name))
            for origin, name in table_names.items()
        }
    )


def entity_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entity filter options in order, flagging the five selected by default."""
    return results.offered_entities(_read_stored_predictions(spark, data_dir))


def bounds_and_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds of the year and count filters, and the last update timestamp."""
    return results.filter_bounds(_read_stored_predictions(spark, data_dir))


def dashboard_default_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all metrics for the default dashboard view and return one row per panel and label."""
    panels = PublishedTable(
        spark, new_run_dir(spark, "panels"), dashboard.PANELS_SCHEMA
    )
    dashboard.publish_panels(_read_stored_predictions(spark, data_dir), panels)
    return panels.read()


def dashboard_default_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default view's data table: rows for the first five entities, ordered by entity and year."""
    predictions = _read_stored_predictions(spark, data_dir)
    return results.listed_rows(predictions, results.opening_selection(predictions))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPI cards across all entities and years, as numeric values and display text."""
    return cards.with_display_text(
        cards.compute_kpi_cards(_read_measures(spark, data_dir))
    )


def deaths_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum reported deaths by area code for the map."""
    return charts.compute_code_totals(_read_measures(spark, data_dir))


def top_entities_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten entities by deaths and their shares of the top-ten total, for the pie chart."""
    top_entities = rankings.rank_by_deaths(
        rankings.compute_ranking_metrics(_read_measures(spark, data_dir))
    )
    return top_entities.select("place", "entity", "total_deaths", "share_pct")


def entity_accuracy_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten entities by prediction accuracy."""
    top_entities = rankings.rank_by_accuracy(
        rankings.compute_ranking_metrics(_read_measures(spark, data_dir))
    )
    return top_entities.select("place", "entity", "accuracy")


def top_entities_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decade's top ten entities by deaths, with their shares and previous-decade ranks."""
    top_entities = rankings.rank_entities_per_decade(_read_measures(spark, data_dir))
    return top_entities.select(
        "decade", "place", "entity", "total_deaths", "share_pct", "previous_place"
    )


def worst_predictions_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten predictions with the largest absolute error per year."""
    largest_errors = rankings.find_largest_errors(
        _read_visible_predictions(spark, data_dir)
    )
    return largest_errors.select(
        "year",
        "place",
        "id",
        "entity",
        *charts.DEATH_MEASURES,
        "abs_error",
        "rel_error"
    )


def yearly_trend_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reported and predicted deaths by year, with trailing five-point moving averages."""
    return charts.compute_yearly_trend(_read_measures(spark, data_dir))


def actual_vs_predicted_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each stored row into a reported and a predicted point for the per-entity line chart."""
    points = charts.unpivot_measures(
        _read_visible_predictions(spark, data_dir),
        ["id", "entity", "year"],
        charts.DEATH_MEASURES,
    )
    return points.select("id", "variable", "entity", "year", "value")


def trend_bars_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bar chart data by year and, if the table spans ten years, by decade."""
    return charts.build_bar_charts(
        _read_measures(spark, data_dir),
        results.spans_decades(_read_stored_predictions(spark, data_dir)),
    )


def code_decade_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a single summary table covering every aggregation level of the map and the decade chart."""
    summary = PublishedTable(
        spark, new_run_dir(spark, "code-decade"), dashboard.SUMMARY_SCHEMA
    )
    dashboard.publish_summary(_read_stored_predictions(spark, data_dir), summary)
    return summary.read()


def dashboard_selection_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPI cards for each saved selection."""
    return cards.compute_selection_cards(
        _read_selection_measures(spark, data_dir),
        read_table(spark, data_dir, "selections"),
    )


def selection_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly trend and its moving averages for each saved selection."""
    return charts.compute_yearly_trend(
        _read_selection_measures(spark, data_dir), _PER_SELECTION
    )


def selection_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top entities by deaths and by accuracy for each saved selection."""
    metrics = rankings.compute_ranking_metrics(
        _read_selection_measures(spark, data_dir), _PER_SELECTION
    )
    return rankings.rank_by_deaths_and_accuracy(metrics, _PER_SELECTION)


def selection_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deaths and entity counts by decade for each saved selection, if the full table spans ten years."""
    decade_totals = charts.compute_decade_totals(
        _read_selection_measures(spark, data_dir), _PER_SELECTION
    )
    return decade_totals.filter(
        results.spans_decades(_read_stored_predictions(spark, data_dir))
    )


def selection_code_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum reported deaths by area code for each saved selection's map."""
    return charts.compute_code_totals(
        _read_selection_measures(spark, data_dir), _PER_SELECTION
    )


def selection_line_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each saved selection's line chart data: reported and predicted deaths by entity, in plot order."""
    matched = match_selections(
        _read_stored_predictions(spark, data_dir),
        read_table(spark, data_dir, "selections"),
    )
    return charts.build_line_chart_points(matched, _PER_SELECTION)


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish options, bounds and each saved selection's cards, rows and charts; return control totals per page."""
    page_tables = PageTables(spark, new_run_dir(spark, "dashboard"))
    page_tables.publish(
        _read_stored_predictions(spark, data_dir),
        read_table(spark, data_dir, "selections"),
    )
    return page_tables.contents()


def export_selections_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each saved selection's rows to CSV and read the files back."""
    exports = CsvExports(spark, new_run_dir(spark, "exports"))
    dashboard.export_selections(
        _read_stored_predictions(spark, data_dir),
        read_table(spark, data_dir, "selections"),
        exports,
    )
    return exports.read()


def entity_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's total and accuracy, with the method used to compute the accuracy."""
    return cards.compute_entity_cards(_read_measures(spark, data_dir))


def entity_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's yearly trend, with moving averages and year-over-year change."""
    return charts.with_yearly_change(
        charts.compute_yearly_trend(_read_measures(spark, data_dir), _PER_ENTITY),
        _PER_ENTITY,
    )


def approx_entities_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a compact sketch per year, then merge them into deaths and approximate distinct entities per decade."""
    sketches = SnapshotTable(
        spark, new_run_dir(spark, "year-sketches"), estimates.YEAR_SKETCHES_SCHEMA
    )
    sketches.replace(
        estimates.build_year_sketches(_read_visible_predictions(spark, data_dir))
    )
    return estimates.merge_sketches_by_decade(sketches.read())


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of prediction error per year, since outbreaks dominate the mean."""
    return estimates.estimate_error_quantiles(
        _read_visible_predictions(spark, data_dir)
    ).select("year", "pct", "row_count", "abs_error")


def sample_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted sample of at most 50 rows per entity, small enough to plot without losing rare entities."""
    sample = estimates.sample_per_entity(_read_visible_predictions(spark, data_dir))
    return sample.select(
        "entity", "draw_no", "weight", "id", "year", *charts.DEATH_MEASURES
    )


def _read_stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_predictions")


def _read_visible_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return SELECT_ALL.apply(_read_stored_predictions(spark, data_dir))


def _read_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_measures(_read_visible_predictions(spark, data_dir))


def _read_selection_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_measures(
        match_selections(
            _read_stored_predictions(spark, data_dir),
            read_table(spark, data_dir, "selections"),
        )
    )

"""Publish precomputed dashboard tables so the page does not have to scan the full results."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollcast.operators import charts, rankings
from tollcast.operators.results import (
    opening_selection,
    spans_decades,
    with_zero_metrics,
)
from tollcast.operators.selections import SELECT_ALL, Selection, match_selections
from tollcast.operators.tallies import roll_up, with_measures
from tollcast.session import materialize
from tollcast.sources.csv_export import CsvExports
from tollcast.sources.store import PublishedTable

PANELS_SCHEMA = "panel string, label string, value double"
SUMMARY_SCHEMA = (
    "grain string, code string, decade bigint, reported_deaths bigint, predicted_deaths double, row_count bigint, "
    "entity_count bigint"
)


def publish_panels(
    predictions: DataFrame, target: PublishedTable, selection: Selection | None = None
) -> None:
    """Overwrite a `PANELS_SCHEMA` table with the metrics for `selection` (default: the dashboard's initial view).

    The selected rows are scanned once to build an aggregate shared by all panels.
    """
    selection = selection or opening_selection(predictions)
    aggregates = materialize(
        roll_up(_aggregate_selection(predictions, selection), "entity", "code", "year")
    )
    ranking_metrics = rankings.compute_ranking_metrics(aggregates)
    totals = ranking_metrics.agg(
        F.coalesce(F.sum("total_deaths"), F.lit(0)).alias("deaths"),
        F.count("*").alias("count"),
    )
    panels = [
        _unpivot_to_panels(totals, F.lit("all"), total="deaths", entities="count"),
        _unpivot_to_panels(
            charts.compute_code_totals(aggregates), F.col("code"), code="total_deaths"
        ),
        _unpivot_to_panels(
            rankings.rank_by_deaths(ranking_metrics), F.col("entity"), share="share_pct"
        ),
        _unpivot_to_panels(
            rankings.rank_by_accuracy(ranking_metrics),
            F.col("entity"),
            accuracy="accuracy",
        ),
        _unpivot_to_panels(
            charts.compute_yearly_trend(aggregates),
            F.col("year"),
            year_reported="reported_deaths",
            year_predicted="predicted_deaths",
            average_reported="reported_average",
            average_predicted="predicted_average",
        ).filter(F.isnotnull("value")),
        _unpivot_to_panels(
            charts.compute_decade_totals(aggregates).filter(spans_decades(predictions)),
            F.col("decade"),
            decade_reported="total_deaths",
            decade_entities="entity_count",
        ),
    ]
    target.replace(reduce(DataFrame.union, panels))


def publish_summary(
    predictions: DataFrame, target: PublishedTable, selection: Selection = SELECT_ALL
) -> None:
    """Overwrite a `SUMMARY_SCHEMA` table, which backs the map and the decade chart at every grain."""
    target.replace(
        charts.build_code_decade_cube(_aggregate_selection(predictions, selection))
    )


def export_selections(
    predictions: DataFrame, selections: DataFrame | Selection, exports: CsvExports
) -> None:
    """Overwrite the CSV exports with the rows that currently match each selection."""
    exports.replace(match_selections(with_zero_metrics(predictions), selections))


def _aggregate_selection(predictions: DataFrame, selection: Selection) -> DataFrame:
    return with_measures(selection.apply(with_zero_metrics(predictions)))


def _unpivot_to_panels(
    df: DataFrame, label: Column, **column_by_panel: str
) -> DataFrame:
    def build_panel_struct(panel: str, column: str) -> Column:
        return F.struct(F.lit(panel), label, column).cast(f"struct<{PANELS_SCHEMA}>")

    return df.select(
        F.inline(
            F.array(*(build_panel_struct(*pair) for pair in column_by_panel.items()))
        )
    )

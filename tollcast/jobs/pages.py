"""Publish the whole dashboard as a unit: its filter options and a page of tables for each filter selection."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.operators import cards, charts, rankings, results
from tollcast.operators.ordering import with_global_row_number
from tollcast.operators.selections import Selection, match_selections, get_selection_ids
from tollcast.operators.tallies import roll_up, with_measures
from tollcast.schemas import REPORT_KEY
from tollcast.session import materialize
from tollcast.sources.folders import Folder

_CURRENT = "current"
_PAGE_KEY = ("selection_id",)


class PageTables:
    """Parquet tables under `<path>/current`, which are replaced together; see `Folder.replace`.

    `options` and `bounds` describe the unfiltered table. `cards`, `rows`, `lines`, `map`, `pie`, `accuracy`,
    `trend` and `decades` have a `selection_id` column.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def publish(
        self, predictions: DataFrame, selections: DataFrame | Selection
    ) -> None:
        """Overwrite all published tables. `predictions` may be empty or lack the metric columns."""

        def write_tables(staging_path: str) -> None:
            for name, df in _build_page_tables(
                results.with_zero_metrics(predictions), selections
            ).items():
                df.write.parquet(f"{staging_path}/{name}")

        self._folder.replace(_CURRENT, write_tables)

    def read(self, table_name: str) -> DataFrame:
        return self._spark.read.parquet(self._folder / f"{_CURRENT}/{table_name}")

    def contents(self) -> DataFrame:
        """Return one row of control totals per page, for reconciling the published tables with the result table."""
        count = F.count("*")
        deaths = F.sum("total_deaths")
        totals = {
            "table_rows": ("rows", count),
            "total_cases": ("cards", F.sum("total_cases")),
            "line_points": ("lines", count),
            "map_deaths": ("map", deaths),
            "pie_deaths": ("pie", deaths),
            "trend_years": ("trend", count),
            "decade_count": ("decades", count),
        }
        aggregates = (
            self.read(table).groupBy(*_PAGE_KEY).agg(expr.alias(name))
            for name, (table, expr) in totals.items()
        )
        unioned = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            aggregates,
            self.read("accuracy"),
        )
        page_totals = unioned.groupBy(*_PAGE_KEY).agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in totals),
            F.max("accuracy").alias("best"),
        )
        return page_totals.withColumn(
            "bounds", self.read("bounds").select(F.struct("*")).scalar()
        ).select(
            *_PAGE_KEY,
            self.read("options").agg(count).scalar().alias("option_count"),
            *(
                f"bounds.{name}"
                for name in ("min_year", "max_year", "max_deaths", "last_update")
            ),
            *totals,
            F.col("best").alias("best_accuracy"),
        )


def _build_page_tables(
    predictions: DataFrame, selections: DataFrame | Selection
) -> dict[str, DataFrame]:
    """Build every page from one copy of the matching rows, shuffled once into the data table's sort order.

    Sorting co-locates each entity's rows, so partial aggregation does most of the work before any further shuffle.
    """
    matched = match_selections(predictions, selections)
    bounds = materialize(results.filter_bounds(predictions))
    sorted_df = with_global_row_number(
        matched.select(*_PAGE_KEY, "id", *results.SHOWN_COLUMNS),
        [*_PAGE_KEY, *REPORT_KEY, "id"],
        "row_no",
    )
    measures = with_measures(sorted_df)
    totals = materialize(roll_up(measures, *_PAGE_KEY, "entity"))
    ranking_metrics = rankings.compute_ranking_metrics(totals, _PAGE_KEY)
    return {
        "options": results.offered_entities(predictions),
        "bounds": bounds,
        "cards": cards.with_display_text(
            cards.compute_selection_cards(
                totals, get_selection_ids(totals.sparkSession, selections)
            )
        ),
        "rows": sorted_df.drop("row_no"),
        "lines": charts.build_line_chart_points(
            sorted_df, _PAGE_KEY, numbered_in="row_no"
        ),
        "map": charts.compute_code_totals(measures, _PAGE_KEY),
        "pie": rankings.rank_by_deaths(ranking_metrics.drop("accuracy"), _PAGE_KEY),
        "accuracy": rankings.rank_by_accuracy(
            ranking_metrics.drop("total_deaths"), _PAGE_KEY
        ),
        "trend": charts.compute_yearly_trend(measures, _PAGE_KEY),
        "decades": charts.compute_decade_totals(measures, _PAGE_KEY).filter(
            bounds.select("show_decades").scalar()
        ),
    }

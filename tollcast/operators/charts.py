"""Datasets for the dashboard's map, trend and decade charts, computed from pre-aggregated tallies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollcast.functions.reports import decade, normalize_code
from tollcast.operators.ordering import with_group_row_number
from tollcast.operators.tallies import roll_up

DEATH_MEASURES = ("reported_deaths", "predicted_deaths")
MOVING_AVERAGE_POINTS = 5
MIN_TREND_POINTS = 3


def compute_code_totals(tallies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum deaths by area code. Entities without a code cannot be mapped and are excluded."""
    totals = roll_up(tallies, *by, "code").filter(normalize_code().isNotNull())
    return totals.select(*by, "code", F.col("reported_deaths").alias("total_deaths"))


def compute_yearly_trend(tallies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum reported and predicted deaths by year, with moving averages over the last five years that have data.

    Averages are null for series shorter than three years. The windows run on yearly aggregates, never raw rows.
    """
    year_window = Window.partitionBy(*by).orderBy("year")
    trailing_window = year_window.rowsBetween(
        1 - MOVING_AVERAGE_POINTS, Window.currentRow
    )
    point_count = F.count("*").over(
        year_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return roll_up(tallies, *by, "year").select(
        *by,
        "year",
        *DEATH_MEASURES,
        F.when(
            point_count >= MIN_TREND_POINTS,
            F.avg("reported_deaths").over(trailing_window),
        ).alias("reported_average"),
        F.when(
            point_count >= MIN_TREND_POINTS,
            F.avg("predicted_deaths").over(trailing_window),
        ).alias("predicted_average"),
    )


def with_yearly_change(trend: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the year-over-year change in reported deaths; null if the previous calendar year has no rows."""
    year_window = Window.partitionBy(*by).orderBy("year")
    is_consecutive = F.lag("year").over(year_window) == F.col("year").cast("bigint") - 1
    change = F.col("reported_deaths") - F.lag("reported_deaths").over(year_window)
    return trend.withColumn("reported_change", F.when(is_consecutive, change))


def compute_decade_totals(tallies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum deaths and count distinct reporting entities by decade."""
    return tallies.groupBy(*by, decade().alias("decade")).agg(
        F.sum("reported_deaths").alias("total_deaths"),
        F.count_distinct("entity").alias("entity_count"),
    )


def unpivot_measures(
    wide_df: DataFrame, id_columns: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot `measures` into `variable` and `value` columns, the long format that plotting libraries expect."""
    numeric_df = wide_df.select(
        *id_columns, *(F.col(name).cast("double") for name in measures)
    )
    return numeric_df.unpivot(list(id_columns), list(measures), "variable", "value")


def build_line_chart_points(
    predictions: DataFrame, by: Sequence[str] = (), numbered_in: str | None = None
) -> DataFrame:
    """Return a reported and a predicted point per row, with `point_no` as the position in the entity's series.

    To skip a sort, set `numbered_in` to an existing global row number column ordered by `by`, entity, year and id.
    """
    row_number_columns = [numbered_in] if numbered_in else []
    projected = predictions.select(
        *by, "id", "entity", "year", *DEATH_MEASURES, *row_number_columns
    )
    numbered = with_group_row_number(
        projected, [*by, "entity"], ["year", "id"], "point_no", numbered_in
    )
    points = unpivot_measures(
        numbered, [*by, "id", "entity", "year", "point_no"], DEATH_MEASURES
    )
    return points.select(*by, "id", "variable", "entity", "year", "point_no", "value")


def build_bar_charts(tallies: DataFrame, show_decades: Column) -> DataFrame:
    """Build long-format data for the 'year' bar chart and, if `show_decades` is true, the 'decade' bar chart."""
    years = roll_up(tallies, F.col("year").cast("bigint").alias("period")).withColumn(
        "chart", F.lit("year")
    )
    decades = compute_decade_totals(tallies).withColumns(
        {"chart": F.lit("decade"), "period": F.col("decade")}
    )
    id_columns = ["chart", "period"]
    decade_bars = unpivot_measures(
        decades, id_columns, ["total_deaths", "entity_count"]
    ).filter(show_decades)
    return unpivot_measures(years, id_columns, DEATH_MEASURES).union(decade_bars)


def build_code_decade_cube(tallies: DataFrame) -> DataFrame:
    """Build a cube of sums and distinct entity counts over code and decade; `grain` labels the aggregation level."""
    # Pre-aggregate to the finest grain first, because the cube expands each input row into four.
    base_totals = roll_up(
        tallies, normalize_code().alias("code"), decade().alias("decade"), "entity"
    )
    grain = F.lit(["code_decade", "code", "decade", "all"])[F.grouping_id().cast("int")]
    measures = (*DEATH_MEASURES, "row_count")
    groups = base_totals.cube("code", "decade").agg(
        grain.alias("grain"),
        *(F.sum(name).alias(name) for name in measures),
        F.count_distinct("entity").alias("entity_count"),
    )
    return groups.select("grain", "code", "decade", *measures, "entity_count")

"""Dashboard KPI cards, computed from pre-aggregated tallies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollcast.operators.tallies import (
    headline_accuracy,
    headline_basis,
    measure_sums,
    roll_up,
)

NO_ENTITY = "N/A"


def compute_kpi_cards(tallies: DataFrame) -> DataFrame:
    """Return one row with total deaths, accuracy, the top entity by deaths and the entity count; zeros if empty."""
    return _aggregate_cards(roll_up(tallies, "entity"), by=())


def compute_selection_cards(tallies: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute the KPI cards for every selection, including selections that match no rows."""
    entities = roll_up(tallies, "selection_id", "entity")
    return _aggregate_cards(
        entities.unionByName(
            selections.select("selection_id"), allowMissingColumns=True
        ),
        ["selection_id"],
    )


def compute_entity_cards(tallies: DataFrame) -> DataFrame:
    """Compute the total and accuracy for each entity as if it were the only one selected."""
    # Count distinct years with 64-bit bitmaps to avoid shuffling one row per entity and year.
    year_bit = F.expr("shiftleft(1L, pmod(year, 64))")
    entities = (
        tallies.groupBy("entity", F.floor(F.col("year") / 64))
        .agg(*measure_sums(), F.bit_or(year_bit).alias("year_bits"))
        .groupBy("entity")
        .agg(*measure_sums(), F.sum(F.bit_count("year_bits")).alias("year_count"))
    )
    return entities.select(
        "entity",
        F.col("reported_deaths").alias("total_cases"),
        "year_count",
        headline_accuracy().alias("accuracy"),
        headline_basis().alias("basis"),
    )


def with_display_text(cards: DataFrame) -> DataFrame:
    """Add display strings such as `1,234,567` and `12.2%`, using half-even rounding."""
    return cards.withColumns(
        {
            "total_text": F.format_number("total_cases", 0),
            "accuracy_text": F.concat(F.format_number("accuracy", 1), F.lit("%")),
        }
    )


def _aggregate_cards(entities: DataFrame, by: Sequence[str]) -> DataFrame:
    sort_key = F.struct((-F.col("reported_deaths")).alias("minus_total"), "entity")
    groups = entities.groupBy(*by).agg(
        *measure_sums(),
        F.min(F.when(F.isnotnull("entity"), sort_key)).alias("worst_hit"),
        F.count("entity").alias("entity_count"),
    )
    return groups.select(
        *by,
        F.coalesce("reported_deaths", F.lit(0)).alias("total_cases"),
        headline_accuracy().alias("accuracy"),
        F.coalesce("worst_hit.entity", F.lit(NO_ENTITY)).alias("top_entity"),
        F.coalesce(-F.col("worst_hit.minus_total"), F.lit(0)).alias("top_entity_cases"),
        "entity_count",
    )

"""Apply a single dashboard filter, or match rows against a table of filters in one scan."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.operators.lookup import LookupTable

# The range join on year uses five-year bins. Years outside these bounds are clamped to the first or last bin.
_FIRST_BINNED_YEAR = 1900
_LAST_BINNED_YEAR = 2100
_YEARS_PER_BIN = 5


@dataclass(frozen=True)
class Selection:
    """Dashboard filter criteria. Empty `entities` matches all entities; year bounds are inclusive and optional."""

    entities: Sequence[str] = ()
    year_from: int | None = None
    year_to: int | None = None
    min_deaths: int = 0

    def apply(self, predictions: DataFrame) -> DataFrame:
        """Return the matching rows. All predicates can be pushed down to Parquet and JDBC scans."""
        filtered = predictions.filter(F.col("reported_deaths") >= self.min_deaths)
        if self.entities:
            filtered = filtered.filter(F.col("entity").isin(list(self.entities)))
        if self.year_from is not None:
            filtered = filtered.filter(F.col("year") >= self.year_from)
        if self.year_to is not None:
            filtered = filtered.filter(F.col("year") <= self.year_to)
        return filtered


# Matches all entities and years. Like every selection, it excludes negative counts.
SELECT_ALL = Selection()


def get_selection_ids(
    spark: SparkSession, selections: DataFrame | Selection
) -> DataFrame:
    """Return the `selection_id` of each selection. A single `Selection` is assigned id 0."""
    ids = (
        spark.range(1, numPartitions=1)
        if isinstance(selections, Selection)
        else selections.select("selection_id")
    )
    return ids.toDF("selection_id")


def match_selections(
    predictions: DataFrame, selections: DataFrame | Selection
) -> DataFrame:
    """Return each row once per matching selection, tagged with its `selection_id`.

    To avoid a cross join, each selection is exploded into one join key per entity or, if it lists none, per year
    bin in its range. Each row then probes with both its entity key and its year bin key. A single `Selection` is
    applied as a filter instead, which allows predicate pushdown.
    """
    if isinstance(selections, Selection):
        return selections.apply(predictions).select(
            F.lit(0).cast("bigint").alias("selection_id"), "*"
        )
    year = F.col("year")
    year_from = F.col("year_from")
    year_to = F.col("year_to")
    year_bins = F.sequence(
        _year_bin(F.coalesce(year_from, F.lit(_FIRST_BINNED_YEAR))),
        _year_bin(F.coalesce(year_to, F.lit(_LAST_BINNED_YEAR))),
    )
    entity_keys = F.transform(F.array_distinct("entities"), _entity_join_key)
    join_keys = F.when(F.size("entities") > 0, entity_keys).otherwise(
        F.transform(year_bins, _year_bin_join_key)
    )
    keyed_selections = selections.select(
        "selection_id", year_from, year_to, "min_deaths", F.inline(join_keys)
    )

    keyed_predictions = predictions.select(
        "*",
        F.inline(
            F.array(
                _entity_join_key(F.col("entity")), _year_bin_join_key(_year_bin(year))
            )
        ),
    )
    return (
        LookupTable(keyed_selections, ["filed_entity", "filed_bin"])
        .join(keyed_predictions, "inner")
        .filter(year.between(F.coalesce(year_from, year), F.coalesce(year_to, year)))
        .filter(F.col("reported_deaths") >= F.coalesce("min_deaths", F.lit(0)))
        .select("selection_id", *predictions.columns)
    )


def _year_bin(year: Column) -> Column:
    return F.floor(
        F.least(F.greatest(year, F.lit(_FIRST_BINNED_YEAR)), F.lit(_LAST_BINNED_YEAR))
        / _YEARS_PER_BIN
    )


def _entity_join_key(entity: Column) -> Column:
    return F.struct(
        entity.alias("filed_entity"), F.lit(-1).cast("bigint").alias("filed_bin")
    )


def _year_bin_join_key(year_bin: Column) -> Column:
    return F.struct(F.lit("").alias("filed_entity"), year_bin.alias("filed_bin"))

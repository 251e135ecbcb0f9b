"""Top-N rankings. Ties between entities are broken by entity name in code point order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollcast.functions.accuracy import absolute_error, relative_error
from tollcast.functions.reports import decade
from tollcast.operators.lookup import LookupTable
from tollcast.operators.ordering import get_top_n
from tollcast.operators.tallies import prediction_accuracy, roll_up
from tollcast.session import materialize

TOP_N = 10

# Round accuracies before comparing them so that floating-point summation order cannot affect ties.
_ACCURACY_DECIMALS = 6


def compute_ranking_metrics(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the `total_deaths` and prediction `accuracy` used to rank entities."""
    return roll_up(measures, *by, "entity").select(
        *by,
        "entity",
        F.col("reported_deaths").alias("total_deaths"),
        prediction_accuracy().alias("accuracy")
    )


def rank_by_deaths(
    metrics: DataFrame, by: Sequence[str] = (), places: int = TOP_N
) -> DataFrame:
    """Return the top entities by deaths, with each one's `share_pct` of the top-N total."""
    return get_top_n(
        metrics, places, [F.desc("total_deaths"), "entity"], by
    ).withColumn("share_pct", _death_share_pct(by))


def rank_by_accuracy(
    metrics: DataFrame, by: Sequence[str] = (), places: int = TOP_N
) -> DataFrame:
    """Return the top entities by prediction accuracy."""
    return get_top_n(
        metrics.filter(F.isnotnull("accuracy")),
        places,
        [_accuracy_desc(), "entity"],
        by,
    )


def rank_by_deaths_and_accuracy(
    metrics: DataFrame, by: Sequence[str], places: int = TOP_N
) -> DataFrame:
    """Compute `rank_by_deaths` ('deaths') and `rank_by_accuracy` ('accuracy') in a single pass.

    `pct` holds the share of deaths or the accuracy, depending on `ranking`.
    """
    is_deaths_ranking = F.col("ranking") == "deaths"
    candidates = metrics.withColumn("ranking", F.explode(F.lit(["deaths", "accuracy"])))
    order_by = [
        F.when(is_deaths_ranking, F.col("total_deaths")).desc(),
        _accuracy_desc(~is_deaths_ranking),
        "entity",
    ]
    partition_cols = [*by, "ranking"]
    top_entities = get_top_n(
        candidates.filter(is_deaths_ranking | F.isnotnull("accuracy")),
        places,
        order_by,
        partition_cols,
    )
    return top_entities.select(
        *partition_cols,
        "place",
        "entity",
        F.when(is_deaths_ranking, _death_share_pct(partition_cols))
        .otherwise(F.col("accuracy"))
        .alias("pct")
    )


def rank_entities_per_decade(measures: DataFrame, places: int = TOP_N) -> DataFrame:
    """Return each decade's top entities by deaths, with their previous-decade rank even if outside the top N.

    The previous rank is computed by counting entities ranked at or above each one, avoiding a full sort per decade.
    """
    totals = materialize(
        compute_ranking_metrics(
            measures.withColumn("decade", decade()), ["decade"]
        ).drop("accuracy")
    )
    top_entities = materialize(rank_by_deaths(totals, ["decade"], places))
    previous_decade = totals.select(
        (F.col("decade") + 10).alias("decade"),
        "entity",
        F.struct((-F.col("total_deaths")).alias("minus_total"), "entity").alias(
            "standing"
        ),
    )
    matched_top_entities = LookupTable(
        top_entities.select("decade", "entity"), ["decade", "entity"]
    ).join(previous_decade, "inner")
    previous_ranks = (
        LookupTable(materialize(matched_top_entities), ["decade"])
        .join(
            previous_decade.select("decade", F.col("standing").alias("rival")), "inner"
        )
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy("decade", "entity")
        .agg(F.count("*").alias("previous_place"))
    )
    return top_entities.join(previous_ranks, ["decade", "entity"], "left")


def find_largest_errors(predictions: DataFrame, places: int = TOP_N) -> DataFrame:
    """Return the rows with the largest absolute error per year, breaking ties by lowest id."""
    errors = predictions.withColumn("abs_error", absolute_error())
    return get_top_n(errors, places, [F.desc("abs_error"), "id"], ["year"]).withColumn(
        "rel_error", relative_error()
    )


def _death_share_pct(by: Sequence[str]) -> Column:
    return F.try_divide(
        100.0 * F.col("total_deaths"),
        F.sum("total_deaths").over(Window.partitionBy(*by)),
    )


def _accuracy_desc(condition: Column | bool = True) -> Column:
    return F.when(F.lit(condition), F.round("accuracy", _ACCURACY_DECIMALS)).desc()

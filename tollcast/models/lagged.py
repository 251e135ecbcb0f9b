"""Elastic net regression on three features: the year and the counts of the previous two years."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollcast.functions.regression import DEFAULT_PENALTY, Penalty
from tollcast.session import literal_frame

FEATURES = ("year", "lag1", "lag2")
COEFFICIENTS_SCHEMA = "term string, coefficient double, example_count bigint"

_VARIABLES = (*FEATURES, "reported_deaths")


def build_lagged_examples(counts: DataFrame) -> DataFrame:
    """Add `lag1` and `lag2` to `counts` (one row per entity and year), keeping rows that have both previous years."""
    entity_window = Window.partitionBy("entity").orderBy("year")
    is_consecutive = (
        F.lag("year", 2).over(entity_window) == F.col("year").cast("bigint") - 2
    )
    lags = {
        "lag1": F.lag("reported_deaths").over(entity_window),
        "lag2": F.lag("reported_deaths", 2).over(entity_window),
    }
    return (
        counts.withColumns({**lags, "unbroken": is_consecutive})
        .filter("unbroken")
        .drop("unbroken")
    )


def fit_lagged_model(
    examples: DataFrame, penalty: Penalty = DEFAULT_PENALTY
) -> DataFrame:
    """Return the fitted intercept and three coefficients in original units, or no rows if there are no examples.

    One aggregation reduces the examples to their means and 4 x 4 covariance matrix, which determine the optimum.
    """
    count, means, has_variance, covariance = examples.agg(
        F.count("*"),
        F.array(*map(F.avg, _VARIABLES)),
        F.array(*(F.min(name) < F.max(name) for name in _VARIABLES)),
        F.array(
            *(
                F.array(*(F.covar_pop(row, column) for column in _VARIABLES))
                for row in _VARIABLES
            )
        ),
    ).first()
    if count == 0:
        return literal_frame(examples.sparkSession, [], COEFFICIENTS_SCHEMA)

    # Force the covariances of constant columns to exactly 0, as merging partial aggregates can leave rounding errors.
    weights = _solve_elastic_net(
        np.outer(has_variance, has_variance) * covariance, penalty
    )
    terms = zip(
        ("intercept", *FEATURES),
        (means[-1] - weights @ means[:-1], *weights),
        strict=True,
    )
    return literal_frame(
        examples.sparkSession,
        [(term, float(value), count) for term, value in terms],
        COEFFICIENTS_SCHEMA,
    )


def _solve_elastic_net(covariance: np.ndarray, penalty: Penalty) -> np.ndarray:
    """Find the exact solution by trying all 27 sign patterns of the weights, each of which gives a linear system."""
    stddev = np.sqrt(np.diag(covariance))
    if stddev[-1] == 0:
        return np.zeros(len(FEATURES))
    scale = np.where(stddev[:-1] > 0, stddev[:-1], 1.0)
    hessian = (
        covariance[:-1, :-1] / np.outer(scale, scale)
        + np.eye(len(FEATURES)) * penalty.l2 / stddev[-1]
    )
    target_covariance = covariance[:-1, -1] / scale

    def solve_for_signs(signs: np.ndarray) -> np.ndarray:
        active = signs != 0
        weights = np.zeros(len(FEATURES))
        weights[active] = np.linalg.lstsq(
            hessian[np.ix_(active, active)],
            (target_covariance - penalty.l1 * signs)[active],
        )[0]
        return weights

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ hessian @ weights / 2
            - target_covariance @ weights
            + penalty.l1 * np.abs(weights).sum()
        )

    candidates = (
        solve_for_signs(np.array(signs))
        for signs in product((0, 1, -1), repeat=len(FEATURES))
    )
    return min(candidates, key=loss) / scale

"""Per-entity models that need the full yearly series: Poisson and Theil-Sen regression.

Both take `counts` with one row per entity and year. Series length is bounded by the number of years, regardless
of duplicate deliveries, so each series is collected into an array and fitted in batches with NumPy.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAUSIBLE_YEARS = (1900, 2099)

# No 32-bit count can grow by more than e^22 in a year.
_MAX_LOG_FACTOR = 32.0
_MAX_NEWTON_ITERATIONS = 200

# Longer series, which only arise from many mistyped years, are fitted without holding all pairwise slopes in memory.
_MAX_PAIRWISE_YEARS = 1_000


def fit_poisson_by_entity(counts: DataFrame) -> DataFrame:
    """Fit deaths = `mid_deaths` * `yearly_factor` ^ (year - `mean_year`) per entity by maximum likelihood.

    Negative counts and implausible years are excluded. Only entities with deaths in at least two years are
    returned, which guarantees a finite fit.
    """
    valid_counts = counts.where(
        (F.col("reported_deaths") >= 0) & F.col("year").between(*PLAUSIBLE_YEARS)
    )
    fit_udf = F.pandas_udf(
        _fit_poisson, "mean_year double, mid_deaths double, yearly_factor double"
    )
    fits = (
        _collect_series(valid_counts)
        .where(F.col("years_with_deaths") >= 2)
        .withColumn("fit", fit_udf("years", "deaths"))
    )
    return fits.select("entity", "year_count", "fit.*")


def fit_theil_sen_by_entity(counts: DataFrame) -> DataFrame:
    """Return the Theil-Sen `slope` and the fitted value in the last year for each entity with two or more years."""
    fit_udf = F.pandas_udf(
        _fit_theil_sen, "last_year int, slope double, last_level double"
    )
    fits = (
        _collect_series(counts)
        .where(F.col("year_count") >= 2)
        .withColumn("fit", fit_udf("years", "deaths"))
    )
    return fits.select("entity", "year_count", "fit.*")


def _collect_series(counts: DataFrame) -> DataFrame:
    entities = counts.groupBy("entity").agg(
        F.count("*").alias("year_count"),
        F.count_if(F.col("reported_deaths") > 0).alias("years_with_deaths"),
        F.sort_array(F.collect_list(F.struct("year", "reported_deaths"))).alias(
            "points"
        ),
    )
    return entities.withColumns(
        {"years": F.col("points.year"), "deaths": F.col("points.reported_deaths")}
    )


def _fit_poisson(years: pd.Series, deaths: pd.Series) -> pd.DataFrame:
    """Fit all series in a batch using vectorized Newton's method with a bisection fallback.

    At the optimum, the mean year is the same whether weighted by fitted or reported deaths. The fitted mean
    increases monotonically with the growth rate, so each series has a unique root.
    """
    lengths = years.map(len).to_numpy()
    starts = np.cumsum(lengths) - lengths
    series_index = np.repeat(np.arange(len(lengths)), lengths)
    year = np.concatenate(years.to_numpy()).astype(float)
    count = np.concatenate(deaths.to_numpy()).astype(float)

    def sum_by_series(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts)

    # Divide last so that intermediates stay integral, preserving precision when the mean is very close to one year.
    offset = (
        year * sum_by_series(count)[series_index]
        - sum_by_series(year * count)[series_index]
    ) / sum_by_series(count)[series_index]

    def compute_log_weights(rate: np.ndarray) -> np.ndarray:
        exponent = rate[series_index] * offset
        exponent -= np.maximum.reduceat(exponent, starts)[series_index]
        return exponent - np.log(sum_by_series(np.exp(exponent)))[series_index]

    rate = np.zeros(len(lengths))
    low = rate - _MAX_LOG_FACTOR
    high = rate + _MAX_LOG_FACTOR
    for _ in range(_MAX_NEWTON_ITERATIONS):
        weights = np.exp(compute_log_weights(rate))
        mean_offset = sum_by_series(weights * offset)
        low = np.where(mean_offset < 0, rate, low)
        high = np.where(mean_offset > 0, rate, high)
        newton_rate = rate - mean_offset / np.maximum(
            sum_by_series(weights * (offset - mean_offset[series_index]) ** 2), 1e-200
        )
        rate, previous_rate = (
            np.where(
                (low <= newton_rate) & (newton_rate <= high),
                newton_rate,
                (low + high) / 2,
            ),
            rate,
        )
        if np.abs(rate - previous_rate).max() < 1e-13:
            break
    if np.abs(rate - previous_rate).max() > 1e-9:
        raise RuntimeError(
            f"A Poisson trend has not settled after {_MAX_NEWTON_ITERATIONS} steps."
        )

    mid_deaths = sum_by_series(count) * np.exp(
        sum_by_series(compute_log_weights(rate)) / lengths
    )
    return pd.DataFrame(
        {
            "mean_year": sum_by_series(year) / lengths,
            "mid_deaths": mid_deaths,
            "yearly_factor": np.exp(rate),
        }
    )


def _fit_theil_sen(years: pd.Series, deaths: pd.Series) -> pd.DataFrame:
    def fit_series(year: np.ndarray, count: np.ndarray) -> tuple[int, float, float]:
        x, y = year.astype(float), count.astype(float)
        slope = _median_slope(x, y)
        return year[-1], slope, np.median(y + slope * (x[-1] - x))

    return pd.DataFrame(
        map(fit_series, years, deaths), columns=["last_year", "slope", "last_level"]
    )


def _median_slope(x: np.ndarray, y: np.ndarray) -> float:
    if len(x) <= _MAX_PAIRWISE_YEARS:
        dx = x - x[:, None]
        return np.median((y - y[:, None])[dx > 0] / dx[dx > 0])
    slope_count = len(x) * (len(x) - 1) // 2
    return np.mean(
        [
            _slope_at_rank(x, y, rank)
            for rank in {(slope_count - 1) // 2, slope_count // 2}
        ]
    )


def _slope_at_rank(x: np.ndarray, y: np.ndarray, rank: int) -> float:
    """Find the slope at `rank` by bisection in linear memory. Both bounds are actual slopes, so the result is exact."""
    adjacent_slopes = np.diff(y) / np.diff(x)
    low = adjacent_slopes.min()
    high = adjacent_slopes.max()
    while low < high:
        pivot = min((low + high) / 2, np.nextafter(high, low))
        lower_count, lower_max, upper_min = 0, low, high
        for lag in range(1, len(x)):
            slopes = (y[lag:] - y[:-lag]) / (x[lag:] - x[:-lag])
            lower_mask = slopes <= pivot
            lower_count += np.count_nonzero(lower_mask)
            lower_max = slopes.max(where=lower_mask, initial=lower_max)
            upper_min = slopes.min(where=~lower_mask, initial=upper_min)
        low, high = (low, lower_max) if lower_count > rank else (upper_min, high)
    return low

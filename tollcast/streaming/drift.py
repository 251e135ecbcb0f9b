"""Streaming scoring with drift detection: the model is retrained when its error on new reports increases.

Drift is evaluated over count-based windows (`stretch_no`), independent of micro-batch boundaries. Each window is
aggregated to its moments, which give the exact RMSE of any trend line on it. Only these small per-window summaries
are processed sequentially; the rows themselves are aggregated and scored in parallel.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from tollcast.functions import regression
from tollcast.functions.regression import TREND_LINE_SCHEMA
from tollcast.functions.reports import is_complete
from tollcast.operators.lookup import LookupTable
from tollcast.operators.ordering import with_global_row_number
from tollcast.sources.store import AppendTable
from tollcast.streaming.runner import MicroBatch, Progress, for_each_batch

_SCORED_SCHEMA = (
    "obs_id bigint, batch_id bigint, stretch_no bigint, model_version int, entity string, year int, "
    "reported_deaths int, predicted_deaths double"
)
_MOMENTS_TYPE = (
    "struct<rows bigint, mean_year double, mean_deaths double, year_spread double, deaths_spread double, "
    "covariance double>"
)
# A model's baseline is its lowest RMSE so far, initialized to its training RMSE.
_MODEL_TYPE = f"struct<version int, baseline_rmse double, line {TREND_LINE_SCHEMA}>"
_DRIFT_WINDOWS_SCHEMA = (
    f"stretch_no bigint, moments {_MOMENTS_TYPE}, scored_by {_MODEL_TYPE}, checked_rmse double, allowed_rmse double, "
    f"retrained boolean, standing {_MODEL_TYPE}"
)


@dataclass(frozen=True)
class DriftPolicy:
    """Drift detection settings. RMSE is evaluated every `rows_per_check` rows.

    The threshold is `tolerance` times the greater of the model's baseline and the RMSE of a line fitted to the
    current window. An outlier such as a single outbreak inflates both lines' errors, so it does not trigger retraining.
    """

    tolerance: float = 1.1
    rows_per_check: int = 300


class DriftAwareScorer:
    """Writes scored observations to `scored`, and logs each window's model and error metrics to `stretches`.

    The initial model is trained on the first window before scoring it. All later rows are scored before being
    used for training, so their error is a true out-of-sample error. When it exceeds the policy's threshold, a new
    model is trained on the window just evaluated and used from the next row on.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, policy: DriftPolicy | None = None
    ):
        self.scored = AppendTable(spark, f"{output_dir}/scored", _SCORED_SCHEMA)
        self.stretches = AppendTable(
            spark, f"{output_dir}/stretches", _DRIFT_WINDOWS_SCHEMA
        )
        self._policy = policy or DriftPolicy()

    def start(self, observations: DataFrame, progress: Progress) -> StreamingQuery:
        """Start scoring the complete observations in a stream, resuming with the last active model."""
        return for_each_batch(observations.where(is_complete()), progress, self._score)

    def checks(self) -> DataFrame:
        """Return the drift check result for each completed window."""
        completed_windows = self.stretches.read().where(F.isnotnull("checked_rmse"))
        return completed_windows.select(
            "stretch_no", "checked_rmse", "allowed_rmse", "retrained"
        )

    def _score(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        window_size = self._policy.rows_per_check
        prior_loads = [
            load
            for load in self.stretches.loads()
            if load.startswith(batch.stream_id) and load < batch.load
        ]
        prior_windows = self.stretches.read(prior_loads[-1:])
        last = prior_windows.orderBy(F.desc("stretch_no")).first()
        row_offset, model = (
            (
                last.stretch_no * window_size + last.moments.rows,
                last.standing.asDict(True),
            )
            if last
            else (0, None)
        )

        numbered_df = with_global_row_number(batch_df, ["batch_id", "obs_id"], "row_no")
        if numbered_df.isEmpty():
            return
        numbered_df = numbered_df.withColumn(
            "stretch_no", F.expr(f"(row_no + {row_offset} - 1) div {window_size}")
        )
        window_stats = (
            numbered_df.groupBy("stretch_no")
            .agg(regression.moments().alias("moments"))
            .union(
                prior_windows.where(F.isnull("checked_rmse")).select(
                    "stretch_no", "moments"
                )
            )
            .groupBy("stretch_no")
            .agg(regression.merge_moments(F.col("moments")).alias("moments"))
            .withColumn("own_line", regression.fit_trend_line(F.col("moments")))
        )
        check_drift = partial(
            _run_drift_checks,
            model,
            self._policy,
            to_arrow_schema(self.stretches.schema),
        )
        sorted_stats = window_stats.repartition(1).sortWithinPartitions("stretch_no")
        self.stretches.append(
            sorted_stats.mapInArrow(check_drift, self.stretches.schema), batch.load
        )

        models = self.stretches.read([batch.load]).select(
            "stretch_no", "scored_by.version", "scored_by.line"
        )
        prediction = regression.predict_deaths(F.col("line"), F.col("year"))
        score_cols = {"model_version": F.col("version"), "predicted_deaths": prediction}
        self.scored.append(
            LookupTable(models, ["stretch_no"])
            .join(numbered_df)
            .withColumns(score_cols),
            batch.load,
        )


def _run_drift_checks(
    model: dict | None,
    policy: DriftPolicy,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Evaluate `model` on consecutive windows, retraining on drift. A partial last window is not checked until full."""
    for batch in batches:
        windows = batch.to_pylist()
        for window in windows:
            moments = window["moments"]
            window_line = window["own_line"]
            candidate_model = {
                "baseline_rmse": _rmse_from_moments(window_line, moments),
                "line": window_line,
            }
            window["scored_by"] = model = model or candidate_model | {"version": 1}
            if moments["rows"] == policy.rows_per_check:
                rmse = _rmse_from_moments(model["line"], moments)
                threshold = policy.tolerance * max(
                    model["baseline_rmse"], candidate_model["baseline_rmse"]
                )
                window |= {
                    "checked_rmse": rmse,
                    "allowed_rmse": threshold,
                    "retrained": rmse > threshold,
                }
                if rmse > threshold:
                    model = candidate_model | {"version": model["version"] + 1}
                else:
                    model = model | {"baseline_rmse": min(model["baseline_rmse"], rmse)}
            window["standing"] = model
        yield pa.RecordBatch.from_pylist(windows, schema)


def _rmse_from_moments(line: dict, moments: dict) -> float:
    """Compute a trend line's RMSE on the rows summarized by `moments`, without clipping predictions at 0."""
    slope = line["slope"]
    bias = (
        line["mean_deaths"]
        + slope * (moments["mean_year"] - line["mean_year"])
        - moments["mean_deaths"]
    )
    variance = (
        moments["deaths_spread"] ** 2
        - 2 * slope * moments["covariance"]
        + (slope * moments["year_spread"]) ** 2
    )
    return math.sqrt(bias**2 + max(variance, 0.0))

"""The trend model as an MLlib estimator, for tools that load, serve or tune a `PipelineModel`.

It approximates the exact solution from `models.trend`, but fits only one line at a time and needs several passes.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollcast.functions import regression
from tollcast.functions.accuracy import absolute_error, root_mean_square
from tollcast.functions.regression import DEFAULT_PENALTY, Penalty

MAX_SOLVER_ITERATIONS = 10_000

_CLIP_PREDICTIONS_SQL = "SELECT * EXCEPT (features, prediction), greatest(prediction, 0) AS predicted_deaths FROM __THIS__"


def build_trend_estimator(
    penalty: Penalty = DEFAULT_PENALTY, max_iter: int = MAX_SOLVER_ITERATIONS
) -> Pipeline:
    """Build a pipeline whose fitted model adds non-negative `predicted_deaths` to any rows with a `year`.

    The solver works on statistics aggregated in one pass, so iterations are cheap. It usually needs two, or a few
    dozen with extreme outliers; a low `max_iter` can stop it before convergence.
    """
    regressor = LinearRegression(
        labelCol="reported_deaths",
        regParam=penalty.strength,
        elasticNetParam=penalty.l1_share,
        maxIter=max_iter,
    )
    assembler = VectorAssembler(
        inputCols=["year"], outputCol=regressor.getFeaturesCol()
    )
    return Pipeline(
        stages=[assembler, regressor, SQLTransformer(statement=_CLIP_PREDICTIONS_SQL)]
    )


def compute_prediction_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with the `model_rmse` and `model_r2` of the predictions, computed in a single pass."""
    rmse = F.col("model_rmse")
    stats = predictions.agg(
        root_mean_square(absolute_error()).alias("model_rmse"),
        regression.moments().alias("moments"),
    )
    return stats.select(
        rmse,
        regression.r_squared(rmse**2, F.col("moments.deaths_spread") ** 2).alias(
            "model_r2"
        ),
    )

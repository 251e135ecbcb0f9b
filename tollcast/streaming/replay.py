"""Feeding recorded observations to a stream as they once arrived, for recovery drills."""

from itertools import pairwise

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollcast.schemas import OBSERVATIONS_SCHEMA, REJECTED_OBSERVATIONS_SCHEMA
from tollcast.sources.results import ParquetResults
from tollcast.sources.store import AppendTable
from tollcast.streaming.consumer import score_observations
from tollcast.streaming.runner import Progress

_ROWS_PER_UNIT = 200_000_000


class PlannedCrash(Exception):
    """Raised on purpose by the recovery drill."""


class _CrashingResults(ParquetResults):
    def append(self, rows: DataFrame, load: str) -> bool:
        super().append(rows, load)
        raise PlannedCrash("The rows are stored, but their progress is not recorded.")


def split_by_batch_range(observations: DataFrame, count: int) -> list[DataFrame]:
    """Divide observations into `count` consecutive ranges of `batch_id`, so that every batch stays whole."""
    batch_id = F.col("batch_id")
    first, last = (
        bound or 0
        for bound in observations.agg(F.min(batch_id), F.max(batch_id)).first()
    )
    cuts = [first + (last + 1 - first) * part // count for part in range(count + 1)]
    return [
        observations.filter(batch_id.between(low, high - 1))
        for low, high in pairwise(cuts)
    ]


def run_recovery_drill(observations: DataFrame, folder: str) -> ParquetResults:
    """Score observations through a crash at the worst moment, and return the result table.

    The stream dies after storing its first rows and before recording that. It is restarted with more input
    waiting, and then once more with none, which must write nothing.
    """
    spark = observations.sparkSession
    inbox = AppendTable(spark, f"{folder}/inbox", OBSERVATIONS_SCHEMA)
    quarantine = AppendTable(
        spark, f"{folder}/quarantine", REJECTED_OBSERVATIONS_SCHEMA
    )
    results = ParquetResults(spark, f"{folder}/results")

    def run(table: ParquetResults) -> list[str]:
        score_observations(
            inbox.feed(), table, quarantine, Progress(f"{folder}/progress")
        ).awaitTermination()
        return table.loads()

    early, late = split_by_batch_range(observations, 2)
    unit = F.pmod(
        F.xxhash64("batch_id"), F.lit(observations.count() // _ROWS_PER_UNIT + 1)
    )
    inbox.append_units(early, "early", unit)
    try:
        run(_CrashingResults(spark, results.folder.path))
    except StreamingQueryException as error:
        if PlannedCrash.__name__ not in str(error):
            raise
    inbox.append_units(late, "late", unit)
    after_restart = run(results)
    if run(results) != after_restart:
        raise RuntimeError("A restart without new input wrote to the result table.")
    return results

"""Live table definitions. Each pairs a streaming job with the type of table it maintains."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tollcast.schemas import REPORT_SCHEMA, REPORT_KEY
from tollcast.sources.store import AppendTable, KeyedTable, SnapshotTable
from tollcast.streaming import monitoring, views
from tollcast.streaming.runner import Progress

Table = TypeVar("Table", AppendTable, KeyedTable, SnapshotTable)


@dataclass(frozen=True)
class LiveTable(Generic[Table]):
    keep: Callable[[DataFrame, Table, Progress], StreamingQuery]
    open: Callable[[SparkSession, str], Table]

    def start(
        self, stream_df: DataFrame, path: str, progress: Progress
    ) -> StreamingQuery:
        """Start the streaming query that updates the table at `path` from `stream_df`."""
        return self.keep(stream_df, self.open(stream_df.sparkSession, path), progress)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return self.open(spark, path).read()


# Built from a stream of topic messages.
LATEST_REPORTS = LiveTable(
    views.keep_newest_reports,
    partial(KeyedTable, schema=views.LATEST_REPORTS_SCHEMA, keys=REPORT_KEY),
)
HOURLY_HEALTH = LiveTable(
    monitoring.keep_hourly_health,
    partial(KeyedTable, schema=monitoring.HOURLY_HEALTH_SCHEMA, keys=["hour_start"]),
)
PRODUCER_RUNS = LiveTable(
    monitoring.keep_producer_runs,
    partial(SnapshotTable, schema=monitoring.PRODUCER_RUNS_SCHEMA),
)

# Built from a stream of observations.
DEDUPLICATED_REPORTS = LiveTable(
    views.drop_resends, partial(AppendTable, schema=REPORT_SCHEMA)
)
RUNNING_REGRESSIONS = LiveTable(
    views.keep_entity_lines,
    partial(KeyedTable, schema=views.RUNNING_REGRESSIONS_SCHEMA, keys=["entity"]),
)

# Built from a stream of scored rows.
YEARLY_TOTALS = LiveTable(
    views.keep_yearly_totals, partial(SnapshotTable, schema=views.YEARLY_TOTALS_SCHEMA)
)
LEADERBOARD = LiveTable(
    views.keep_board, partial(SnapshotTable, schema=views.LEADERBOARD_SCHEMA)
)

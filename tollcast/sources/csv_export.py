"""CSV exports of dashboard rows that round-trip without data loss."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tollcast.schemas import REPORT_SCHEMA
from tollcast.sources.store import PublishedTable

EXPORT_SCHEMA = (
    f"selection_id bigint, {REPORT_SCHEMA}, predicted_deaths double, created_at timestamp_ntz, "
    "model_rmse double, model_r2 double"
)

# Spark's defaults would trim whitespace, escape quotes with backslashes and truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Fields may contain newlines, which makes the files unsplittable, so cap the file size instead.
_MAX_ROWS_PER_FILE = 2_000_000


class CsvExports(PublishedTable):
    """CSV exports partitioned by `selection_id`. Each partition is sorted by entity and year, in file name order."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, EXPORT_SCHEMA)

    def replace(self, df: DataFrame) -> None:
        # `id` is not exported. Sorting by it avoids skew by spreading a heavily duplicated report across tasks.
        super().replace(df.orderBy("selection_id", "entity", "year", "id"))

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.partitionBy("selection_id").options(
            **_CSV_OPTIONS, maxRecordsPerFile=_MAX_ROWS_PER_FILE
        ).csv(path)

    def _load(self, paths: Sequence[str]) -> DataFrame:
        # With a `nullValue` that never occurs in the data, unquoted empty fields read as null and quoted ones as "".
        reader = self.spark.read.options(
            **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
        )
        return reader.schema(self.schema).csv(list(paths)).select(self.columns)

"""Parse CSV files into typed reports.

Uploads are processed as *line blocks*: rows with the file's key columns, its `header` line, an array of
record `lines`, and `records_before`, the number of records in the file's earlier blocks. Large files span
many blocks, so no single task has to parse all of one. Landing zone files are read line by line instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollcast.functions import csv_text
from tollcast.functions.planning import with_pushdown_barrier
from tollcast.operators.lookup import LookupTable
from tollcast.schemas import COLUMN_TO_FIELD
from tollcast.session import materialize

FILE_KEY = ("ingest_date", "file_name")
LINES_PER_BLOCK = 10_000

_BLOCK_COLUMNS = ("header", "lines", "records_before")


def is_csv() -> Column:
    """Return whether the file is read as CSV: its name contains lowercase `.csv`, not necessarily as a suffix."""
    return F.col("file_name").contains(".csv")


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload per ingest date and file name, with the number of uploads it `replaced`.

    The few duplicate keys are resolved using only metadata columns, so file contents are never sorted.
    """
    dated_uploads = uploads.withColumn("ingest_date", F.col("uploaded_at").cast("date"))
    last_id = F.max(F.struct("uploaded_at", "upload_id"))["upload_id"].alias("last_id")
    duplicate_keys = (
        dated_uploads.groupBy(*FILE_KEY)
        .agg(last_id, (F.count("*") - 1).alias("replaced"))
        .filter("replaced > 0")
    )
    return (
        LookupTable(materialize(duplicate_keys), FILE_KEY)
        .join(dated_uploads)
        .filter(F.isnull("last_id") | (F.col("upload_id") == F.col("last_id")))
        .fillna({"replaced": 0})
        .drop("uploaded_at", "last_id")
    )


def find_duplicate_contents(uploads: DataFrame) -> DataFrame:
    """Find identical CSV content that lands on different dates or under different names and is double-counted.

    `surplus_records` is the number of messages added by the duplicates. Only digests are shuffled, not contents.
    """
    record_count = F.size(csv_text.split_lines(F.col("content"))) - 1
    digests = uploads.filter(is_csv()).withColumns(
        {"content_md5": F.md5("content"), "records": record_count}
    )
    first_file = F.min(F.struct(*FILE_KEY))
    file_count = F.count("*")
    return (
        get_latest_uploads(digests.drop("content"))
        .groupBy("content_md5")
        .agg(
            first_file["ingest_date"].alias("first_date"),
            first_file["file_name"].alias("first_name"),
            F.max("ingest_date").alias("last_date"),
            file_count.alias("file_count"),
            ((file_count - 1) * F.max("records")).alias("surplus_records"),
        )
        .filter(F.col("surplus_records") > 0)
    )


def split_into_line_blocks(
    uploads: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Split each upload's `content` into line blocks and repartition them evenly. Empty files produce no blocks."""
    files = uploads.withColumn(
        "all_lines", csv_text.split_lines(F.col("content"))
    ).drop("content")
    lines = F.col("all_lines")

    def build_block(offset: Column) -> Column:
        return F.struct(
            F.get(lines, 0).alias("header"),
            F.slice(lines, offset + 2, lines_per_block).alias("lines"),
            offset.cast("bigint").alias("records_before"),
        )

    offsets = F.sequence(
        F.lit(0), F.greatest(F.size(lines) - 2, F.lit(0)), F.lit(lines_per_block)
    )
    blocks = files.select(
        "*", F.inline(F.when(F.size(lines) > 0, F.transform(offsets, build_block)))
    ).drop("all_lines")
    return blocks.repartition("upload_id", "records_before")


def parse_csv_reports(blocks: DataFrame) -> DataFrame:
    """Parse each record line into a typed report with the file's columns, a 1-based `record_no` and the raw `line`.

    Fields are matched by exact header name. Empty and missing fields are null, as are numbers that are not
    32-bit integers. Values are not trimmed, and no lines are dropped.
    """
    file_columns = [name for name in blocks.columns if name not in _BLOCK_COLUMNS]
    records = (
        _with_column_indices(blocks)
        .select(
            *file_columns,
            "records_before",
            "places",
            F.posexplode("lines").alias("index", "line"),
        )
        .withColumn("record_no", F.col("records_before") + F.col("index") + 1)
    )
    return _parse_records(records, file_columns)


def parse_landed_reports(lines: DataFrame) -> DataFrame:
    """Parse the output of `LandingZone.csv_lines` like `parse_csv_reports`, reading the input only once.

    The lines of a file split are contiguous within one task, so per-split line counts are enough to number
    the records in a file without sorting them.
    """
    split_key = [*FILE_KEY, "split_start"]
    lines = materialize(lines.withColumn("line_id", F.monotonically_increasing_id()))
    file_window = Window.partitionBy(*FILE_KEY).orderBy("split_start")
    splits = (
        lines.groupBy(*split_key)
        .agg(
            F.min(F.struct("line_id", "line")).alias("first"),
            F.count("*").alias("line_count"),
        )
        .withColumns(
            {
                "header": F.first("first.line").over(file_window),
                "shift": F.sum("line_count").over(file_window)
                - F.col("line_count")
                - F.col("first.line_id"),
            }
        )
    )
    split_metadata = materialize(
        _with_column_indices(splits).select(*split_key, "line_count", "shift", "places")
    )
    joined = LookupTable(split_metadata, split_key, counted_in="line_count").join(lines)
    return _parse_records(
        joined.withColumn("record_no", F.col("line_id") + F.col("shift")).filter(
            "record_no > 0"
        ),
        FILE_KEY,
    )


def infer_column_types(
    blocks: DataFrame, file_key: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Infer the type of each column in each file, as a reader without an explicit schema would.

    The type is 'empty', 'integer', 'float' or 'text'. A single empty cell promotes an integer column to 'float'.
    """
    cells = (
        blocks.select(
            *file_key, "lines", csv_text.column_names(F.col("header")).alias("names")
        )
        .select(*file_key, "names", F.explode_outer("lines").alias("line"))
        .select(
            *file_key, "names", csv_text.split_raw_fields(F.col("line")).alias("cells")
        )
        .select(
            *file_key,
            "cells",
            F.posexplode_outer("names").alias("index", "column_name"),
        )
        .withColumn("cell", csv_text.unquoted(F.get("cells", "index")))
    )
    cell = F.col("cell")
    non_empty_count = F.col("filled")
    record_count = F.col("record_count")
    counts = cells.groupBy(*file_key, "index", "column_name").agg(
        F.count("cells").alias("record_count"),
        F.count_if(cell != "").alias("filled"),
        F.count_if(csv_text.is_integer(cell)).alias("integers"),
        F.count_if(csv_text.is_number(cell)).alias("numbers"),
    )
    inferred_type = (
        F.when(non_empty_count == 0, "empty")
        .when(F.col("integers") == record_count, "integer")
        .when(F.col("numbers") == non_empty_count, "float")
        .otherwise("text")
    )
    return counts.select(
        *file_key,
        (F.col("index") + 1).alias("column_no"),
        "column_name",
        inferred_type.alias("inferred_type"),
        record_count,
        (record_count - non_empty_count).alias("empty_count"),
    )


def _with_column_indices(df: DataFrame) -> DataFrame:
    """Add `places`, a struct with the index of each report column in the `header`, or -1 if it is missing."""
    indices = [
        (F.array_position("names", field) - 1).cast("int").alias(column)
        for column, field in COLUMN_TO_FIELD.items()
    ]
    return df.withColumn("names", csv_text.column_names(F.col("header"))).withColumn(
        "places", F.struct(*indices)
    )


def _parse_records(records: DataFrame, file_columns: Sequence[str]) -> DataFrame:
    cells = {
        name: csv_text.unquoted(F.get("cells", F.col("places")[name]))
        for name in COLUMN_TO_FIELD
    }
    records = records.withColumn(
        "cells", csv_text.split_raw_fields(F.col("line"))
    ).withColumns(cells)
    report = F.struct(
        *(F.nullif(name, F.lit("")).alias(name) for name in ("entity", "code")),
        *(
            csv_text.parse_int(F.col(name)).alias(name)
            for name in ("year", "reported_deaths")
        ),
    )
    return records.withColumn("report", with_pushdown_barrier(report)).select(
        *file_columns, "record_no", "report.*", "line"
    )

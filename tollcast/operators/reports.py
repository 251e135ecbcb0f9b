"""Report deduplication, upsert detection and revision history, keyed by entity and year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollcast.functions.reports import is_complete
from tollcast.operators.lookup import LookupTable, find_hot_keys
from tollcast.operators.ordering import (
    SLICE_COLUMN,
    get_latest_records,
    assign_range_slices,
)
from tollcast.schemas import REPORT_KEY
from tollcast.session import materialize

SEND_ORDER = ("sent_at", "obs_id")
WRITE_ORDER = ("created_at", "id")


def get_latest_reports(observations: DataFrame) -> DataFrame:
    """Return the latest complete observation per entity and year. A null `sent_at` is treated as oldest."""
    return get_latest_records(
        observations.filter(is_complete()), REPORT_KEY, SEND_ORDER
    )


def get_latest_counts(observations: DataFrame) -> DataFrame:
    """Return `entity`, `year` and `reported_deaths` of the latest reports, pruning columns to reduce shuffle size."""
    return get_latest_reports(
        observations.select(*REPORT_KEY, "reported_deaths", *SEND_ORDER)
    ).drop(*SEND_ORDER)


def find_report_upserts(
    observations: DataFrame, current_reports: DataFrame
) -> DataFrame:
    """Return the observations to upsert into `current_reports`, with any previous count as `replaced_deaths`.

    As long as the observations have few keys, the current reports are scanned but not shuffled.
    """
    incoming = materialize(get_latest_reports(observations))
    key_cols = list(REPORT_KEY)
    matched = LookupTable(incoming.select(key_cols), key_cols).join(
        current_reports, "inner"
    )
    sort_key = F.struct(*SEND_ORDER)
    existing = matched.select(
        *key_cols,
        sort_key.alias("held"),
        F.col("reported_deaths").alias("replaced_deaths"),
    )
    return (
        incoming.join(existing, key_cols, "left")
        .filter(F.isnull("held") | (sort_key > F.col("held")))
        .drop("held")
    )


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the most recently written row per entity and year, with the number of duplicates `removed`."""
    return get_latest_records(
        predictions, REPORT_KEY, WRITE_ORDER, (F.count("*") - 1).alias("removed")
    )


def build_revision_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of counts per entity and year, with validity intervals and `report_count`.

    A version is a run of consecutive equal counts in send order. Non-skewed keys need a single shuffle. Hot keys,
    which have too many reports for one task, are split into range slices whose versions are merged afterwards.
    """
    key_cols = list(REPORT_KEY)
    reports = observations.filter(is_complete() & F.isnotnull("sent_at")).select(
        *key_cols, *SEND_ORDER, "reported_deaths"
    )
    hot_keys = find_hot_keys(reports, key_cols)
    non_skewed_versions = _collapse_to_versions(
        reports.join(F.broadcast(hot_keys), key_cols, "left_anti")
        .repartition(*key_cols)
        .distinct(),
        key_cols,
    )
    if hot_keys.isEmpty():
        return non_skewed_versions
    sliced = assign_range_slices(
        reports.join(F.broadcast(hot_keys), key_cols, "left_semi").distinct(),
        [*key_cols, *SEND_ORDER],
    )
    return non_skewed_versions.unionByName(
        _merge_versions_across_slices(
            materialize(_collapse_to_versions(sliced, [SLICE_COLUMN, *key_cols]))
        )
    )


def _collapse_to_versions(reports: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep the first report of each version, deriving `valid_to` and `report_count` from the next version's start."""
    window = Window.partitionBy(*by).orderBy(*SEND_ORDER)
    window_cols = {
        "starts_version": ~F.col("reported_deaths").eqNullSafe(
            F.lag("reported_deaths").over(window)
        ),
        "place": F.row_number().over(window),
        "last_place": F.count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    }
    version_starts = reports.withColumns(window_cols).filter("starts_version")
    return version_starts.select(
        *by,
        F.row_number().over(window).cast("bigint").alias("version_no"),
        "reported_deaths",
        F.col("sent_at").alias("valid_from"),
        F.lead("sent_at").over(window).alias("valid_to"),
        (
            F.coalesce(F.lead("place").over(window), F.col("last_place") + 1)
            - F.col("place")
        ).alias("report_count"),
    )


def _merge_versions_across_slices(versions: DataFrame) -> DataFrame:
    """Renumber per-slice versions for each key and merge those that span a slice boundary."""
    slice_stats = versions.groupBy(SLICE_COLUMN, *REPORT_KEY).agg(
        F.count("*").alias("versions"),
        F.min("valid_from").alias("first_sent"),
        F.min_by("reported_deaths", "version_no").alias("first_count"),
        F.max_by("reported_deaths", "version_no").alias("last_count"),
    )
    slice_window = Window.partitionBy(*REPORT_KEY).orderBy(SLICE_COLUMN)
    is_continuation = F.col("first_count").eqNullSafe(
        F.lag("last_count").over(slice_window)
    )
    slice_offsets = slice_stats.withColumn(
        "new_versions", F.col("versions") - is_continuation.cast("int")
    ).select(
        SLICE_COLUMN,
        *REPORT_KEY,
        (F.sum("new_versions").over(slice_window) - F.col("versions")).alias(
            "versions_before"
        ),
        F.lead("first_sent").over(slice_window).alias("next_slice_from"),
    )
    return (
        # Safe to broadcast: one row per hot key plus one per slice boundary, so at most five per shuffle partition.
        versions.join(F.broadcast(slice_offsets), [SLICE_COLUMN, *REPORT_KEY])
        .groupBy(
            *REPORT_KEY,
            (F.col("version_no") + F.col("versions_before")).alias("version_no"),
            "reported_deaths",
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "next_slice_from"), SLICE_COLUMN).alias(
                "valid_to"
            ),
            F.sum("report_count").alias("report_count"),
        )
    )

"""Tests that skew-handling operators return exact results and spread hot keys across partitions."""

import random
import statistics
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, timestamp_at, to_tuples
from tollcast.operators.lookup import (
    BROADCAST_BYTES_SETTING,
    LookupTable,
    find_hot_keys,
)
from tollcast.operators.ordering import (
    SLICE_COLUMN,
    compute_exact_median,
    get_latest_records,
    with_global_row_number,
    assign_range_slices,
    get_top_n,
)
from tollcast.operators.reports import build_revision_history
from tollcast.schemas import OBSERVATIONS_SCHEMA

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture
def skewed(spark):
    """Return 12,000 rows in 12 partitions, where every third row has key 0."""
    row_id = F.col("id")
    return spark.range(12_000, numPartitions=12).withColumn(
        "key", F.when(row_id % 3 == 0, 0).otherwise(row_id)
    )


def max_partition_share(df) -> float:
    partition_sizes = Counter(to_tuples(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_detects_hot_keys_by_row_fraction(skewed):
    assert_same_rows(find_hot_keys(skewed, ["key"]), [(0, 6)])
    assert_same_rows(
        find_hot_keys(skewed.groupBy("key").count(), ["key"], weight="count"), [(0, 6)]
    )
    assert find_hot_keys(skewed, ["id"]).isEmpty()
    assert find_hot_keys(skewed.filter("id < 0"), ["key"]).isEmpty()


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_lookup_join_matches_plain_join(frame, set_conf, how, broadcast_bytes):
    set_conf(BROADCAST_BYTES_SETTING, broadcast_bytes)
    df = frame(
        [("hot",)] * 40 + [(None,)] * 20 + [("rare",), ("unknown",)], "key string"
    ).repartition(5)
    lookup_df = frame(
        [("hot", 1), ("hot", 2), ("rare", 3), (None, 4), ("unused", 5)],
        "key string, value int",
    )
    assert_same_rows(
        LookupTable(lookup_df, ["key"]).join(df, how), df.join(lookup_df, "key", how)
    )


def test_non_broadcast_lookup_spreads_hot_key_across_partitions(skewed, set_conf):
    set_conf("spark.sql.shuffle.partitions", 16)
    lookup_df = (
        skewed.select("key", F.col("key").alias("value")).distinct().checkpoint()
    )
    assert max_partition_share(skewed.join(lookup_df, "key")) > 1 / 3
    assert (
        max_partition_share(LookupTable(lookup_df, ["key"]).join(skewed, "inner"))
        < 1 / 6
    )


def test_range_slices_split_hot_key(skewed, set_conf):
    set_conf("spark.sql.shuffle.partitions", 12)
    slice_sizes_df = (
        assign_range_slices(skewed, ["key", "id"]).groupBy(SLICE_COLUMN).count()
    )
    assert max(size for _, size in to_tuples(slice_sizes_df)) < 2_000


def test_global_row_numbers_are_contiguous_across_slices(skewed):
    expected = [
        (*row, row_number)
        for row_number, row in enumerate(
            sorted(to_tuples(skewed.select("key", "id"))), start=1
        )
    ]
    assert_same_rows(
        with_global_row_number(skewed.select("key", "id"), ["key", "id"], "number"),
        expected,
    )


def test_get_latest_records_treats_null_as_earliest_and_keeps_entire_row(frame):
    schema = "key string, time int, id int, value string"
    df = frame([("a", None, 9, "x"), ("a", 1, 1, None), ("b", None, 1, "y")], schema)
    latest_df = get_latest_records(
        df, ["key"], ["time", "id"], F.count("*").alias("rows")
    )
    assert_same_rows(latest_df, [("a", 1, 1, None, 2), ("b", None, 1, "y", 1)])


def test_get_top_n_ranks_rows_within_each_group(skewed):
    top_df = get_top_n(
        skewed.withColumn("is_hot", F.col("key") == 0), 2, [F.desc("id")], ["is_hot"]
    )
    assert_same_rows(
        top_df.select("id", "place"),
        [(11_997, 1), (11_994, 2), (11_999, 1), (11_998, 2)],
    )


def test_median_is_exact_regardless_of_slice_boundaries(frame, set_conf):
    set_conf("spark.sql.shuffle.partitions", 16)
    rng = random.Random(2)
    keys = [
        rng.choice([None, "hot", "hot", str(rng.randrange(20))]) for _ in range(200)
    ]
    weighted_rows = [
        (key, float(rng.randrange(40)), rng.randint(1, 4)) for key in keys
    ] + [("two", 1.0, 3), ("two", 2.0, 3)]
    expected = [
        (
            key,
            statistics.median(
                value
                for row_key, value, weight in weighted_rows
                if row_key == key
                for _ in range(weight)
            ),
        )
        for key in {*keys, "two"}
    ]
    df = frame(weighted_rows, "key string, value double, weight bigint")
    assert_same_rows(
        compute_exact_median(df, "key", "value", "weight"), expected, tolerance=0
    )


@pytest.mark.parametrize("change_rate", [0.0, 0.01, 0.3, 1.0])
def test_revision_history_merges_hot_key_versions_across_slices(
    frame, set_conf, change_rate
):
    set_conf("spark.sql.shuffle.partitions", 16)
    rng, deaths, reports = random.Random(4), 0, []
    for obs_id in range(400):
        deaths = (deaths + 1) % 3 if rng.random() < change_rate else deaths
        reports.append(
            (obs_id, 0, "Hotland", None, 2000, deaths, timestamp_at(obs_id // 90))
        )
    runs = [list(run) for _, run in groupby(reports, key=lambda report: report[5])]
    start_times = [run[0][6] for run in runs] + [None]
    expected = [
        (
            "Hotland",
            2000,
            index + 1,
            run[0][5],
            start_times[index],
            start_times[index + 1],
            len(run),
        )
        for index, run in enumerate(runs)
    ]
    cold_key_report = (999, 0, "Aland", None, 2000, 1, timestamp_at())
    history_df = build_revision_history(
        frame(
            [*reports, *reports[::7], cold_key_report], OBSERVATIONS_SCHEMA
        ).repartition(3)
    )
    assert_same_rows(
        history_df, [*expected, ("Aland", 2000, 1, 1, timestamp_at(), None, 1)]
    )

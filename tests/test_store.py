"""Tests that Parquet table writes are atomic and idempotent, and never delete other writers' data."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tollcast.sources.store import AppendTable, KeyedTable, SnapshotTable

KEY_VALUE_SCHEMA = "key string, value int"


def test_append_is_idempotent_per_load(spark, frame, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.append(frame([("a", 1)], KEY_VALUE_SCHEMA), "first")
    assert not table.append(frame([("a", 2)], KEY_VALUE_SCHEMA), "first")
    assert table.append(frame([("a", 1)], KEY_VALUE_SCHEMA), "second")
    assert_same_rows(table.read(), [("a", 1), ("a", 1)])
    assert_same_rows(table.read(["second"]), [("a", 1)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), [("a", 1, "first"), ("a", 1, "second")]
    )


def test_failed_write_leaves_no_files_and_can_be_retried(spark, frame, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, "load")
    assert list(tmp_path.iterdir()) == []
    assert table.append(spark.range(100), "load")
    assert table.read().count() == 100


def test_orphaned_staging_directory_is_not_read_or_deleted(spark, frame, tmp_path):
    frame([("half", 0)], KEY_VALUE_SCHEMA).write.parquet(str(tmp_path / "_draft-1"))
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.append(frame([("whole", 1)], KEY_VALUE_SCHEMA), "load")
    assert_same_rows(table.read(), [("whole", 1)])
    assert (tmp_path / "_draft-1").exists()


@pytest.mark.parametrize("label", ["", "../elsewhere", "a*", "12:30"])
def test_append_rejects_invalid_load_label(spark, frame, tmp_path, label):
    with pytest.raises(ValueError, match="cannot name a folder"):
        AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(
            frame([], KEY_VALUE_SCHEMA), label
        )


def test_missing_tables_read_as_empty(spark, tmp_path):
    table_args = (spark, str(tmp_path / "missing"), KEY_VALUE_SCHEMA)
    for table in (
        AppendTable(*table_args),
        SnapshotTable(*table_args),
        KeyedTable(*table_args, ["key"]),
    ):
        assert table.read().columns == ["key", "value"]
        assert table.read().isEmpty()


def test_snapshot_can_be_derived_from_previous_version(spark, frame, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.replace(frame([("a", 1)], KEY_VALUE_SCHEMA))
    for _ in range(3):
        table.replace(table.read().withColumn("value", F.col("value") * 2))
    assert_same_rows(table.read(), [("a", 8)])
    assert_same_rows(table.read(before=3), [("a", 4)])
    assert table.versions() == [2, 3]


def test_snapshot_retains_versions_from_earlier_runs(spark, frame, tmp_path):
    SnapshotTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).replace(
        frame([("earlier run", 0)], KEY_VALUE_SCHEMA)
    )
    table = SnapshotTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for value in (1, 2, 3):
        table.replace(frame([("this run", value)], KEY_VALUE_SCHEMA))
    assert table.versions() == [0, 2, 3]


def test_snapshot_skips_duplicate_and_rejects_out_of_order_versions(
    spark, frame, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.replace(frame([("a", 1)], KEY_VALUE_SCHEMA), version=10)
    assert not table.replace(frame([("a", 2)], KEY_VALUE_SCHEMA), version=10)
    with pytest.raises(ValueError, match="cannot take version 9"):
        table.replace(frame([("a", 3)], KEY_VALUE_SCHEMA), version=9)
    assert_same_rows(table.read(), [("a", 1)])


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(
    spark, frame, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fold_every=3)
    expected = {}
    for version, keys in enumerate(
        [["a", "b"], ["b", None], [], ["a", None], ["c"], ["b"]]
    ):
        changes = dict.fromkeys(keys, -version)
        assert table.upsert(frame(changes.items(), KEY_VALUE_SCHEMA), version)
        assert not table.upsert(frame([("replayed", 0)], KEY_VALUE_SCHEMA), version)
        expected |= changes
        assert_same_rows(table.read(), expected.items())
    assert table.folder.names("folded=")[-1] == "4"
    assert not table.folder.contains("changes=0")

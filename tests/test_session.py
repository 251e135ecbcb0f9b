"""Tests that checkpoints use the configured directory and that session settings take precedence over defaults."""

from pathlib import Path

import pytest

from tollcast.session import (
    CHECKPOINT_DIR_SETTING,
    default_settings,
    materialize,
    new_run_dir,
    get_checkpoint_dir,
)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_SETTING))
    existing_files = set(checkpoint_dir.glob("*/rdd-*/part-*"))
    df = materialize(spark.range(10, numPartitions=2))
    assert df.count() == 10
    assert len(set(checkpoint_dir.glob("*/rdd-*/part-*")) - existing_files) == 2


def test_run_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir, second_dir = (Path(new_run_dir(spark, "job")) for _ in range(2))
    assert first_dir != second_dir
    assert first_dir.is_relative_to(spark.conf.get(CHECKPOINT_DIR_SETTING))


def test_cluster_requires_explicit_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(ValueError, match=f"Set {CHECKPOINT_DIR_SETTING}"):
        get_checkpoint_dir(spark)


def test_default_settings_are_temporary_and_do_not_override_session_conf(
    spark, set_conf
):
    configured_key = "spark.sql.files.maxRecordsPerFile"
    unset_key = "spark.sql.files.minPartitionNum"
    set_conf(configured_key, 5)
    with default_settings(spark, {configured_key: "7", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("5", "7")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "5",
        None,
    )

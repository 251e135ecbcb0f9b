"""Tests for the database result table, using Derby embedded in the Spark process."""

import pytest

from tests.support import timestamp_at
from tollcast.schemas import OBSERVATIONS_SCHEMA, REJECTED_OBSERVATIONS_SCHEMA
from tollcast.sources.database import Database, open_embedded_database
from tollcast.streaming.consumer import score_topic

ROW = ("Aland", "ALA", 2000, 5, 5.25, 1.5, 0.25)


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory) -> Database:
    return open_embedded_database(spark, str(tmp_path_factory.mktemp("database")))


def test_embedded_database_is_rejected_on_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="that all executors can reach"):
        open_embedded_database(spark, str(tmp_path))

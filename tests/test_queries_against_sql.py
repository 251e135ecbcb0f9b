"""Tests that compare each query with its reference SQL statement, where one exists."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import LARGE_SCALE_CONF, assert_matches_sql
from tollcast.plans.catalogue import QUERIES
from tollcast.plans.statements import list_sql_queries

SPARK_CONF_BY_FIXTURE = {
    "data_dir": {},
    "awkward_dir": LARGE_SCALE_CONF,
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, because a single small query leaves most cores idle."""

    def compare(query: str, input_dir: str, spark_conf: dict[str, str]) -> None:
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        assert_matches_sql(QUERIES[query](session, input_dir), query, input_dir)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (query, tables): pool.submit(
            compare,
            query,
            request.getfixturevalue(tables),
            SPARK_CONF_BY_FIXTURE[tables],
        )
        for query, tables in (
            (params["query"], params["tables"]) for params in selected_params
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", list_sql_queries())
@pytest.mark.parametrize("tables", SPARK_CONF_BY_FIXTURE)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()

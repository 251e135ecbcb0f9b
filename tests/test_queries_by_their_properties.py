"""Tests for queries with no SQL equivalent, using brute-force references, exact round trips or holdout accuracy."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from tests.support import assert_same_rows, run_sql, to_tuples
from tollcast.plans.catalogue import QUERIES
from tollcast.plans.statements import list_sql_queries
from tollcast.schemas import COLUMN_TO_FIELD, MESSAGE_FIELDS


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def result(request, spark, tables) -> list[dict]:
    """Run the query under test and return its rows. The test must be named `test_<query name>`."""
    return (
        QUERIES[request.function.__name__.removeprefix("test_")](spark, tables)
        .toArrow()
        .to_pylist()
    )


def select_fields(rows: list[dict], field_names: str) -> list[tuple]:
    return [tuple(row[name] for name in field_names.split()) for row in rows]


def group_rows(rows: list[dict], key: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def is_recent(timestamp: datetime) -> bool:
    return (
        timedelta(0)
        <= datetime.now(timezone.utc).replace(tzinfo=None) - timestamp
        < timedelta(minutes=30)
    )


def get_latest_series(tables: str) -> dict[str, dict[int, int]]:
    series = defaultdict(dict)
    for entity, year, deaths in to_tuples(
        run_sql("SELECT entity, year, reported_deaths FROM $current_reports", tables)
    ):
        series[entity][year] = deaths
    return series


def fit_reference_line(rows: list[dict], floor: float = 0.0):
    x, y = np.array(select_fields(rows, "year reported_deaths"), dtype=float).T
    covariance, slope = np.mean((x - x.mean()) * (y - y.mean())), 0.0
    if x.std() and y.std():
        slope = (
            np.sign(covariance)
            * max(abs(covariance) / x.std() - 0.08, 0)
            / (x.std() * (1 + 0.02 / y.std()))
        )
    return lambda year: max(floor, y.mean() + slope * (year - x.mean()))


def assert_scored_by_own_training_rows(
    rows: list[dict], key: str, tolerance: float = 1e-9
) -> None:
    splits = group_rows(rows, "is_train")
    assert abs(len(splits[True]) / len(rows) - 0.8) <= 2.5 / math.sqrt(len(rows))
    predict = fit_reference_line(splits[True])
    errors = np.array(
        [predict(row["year"]) - row["reported_deaths"] for row in splits[False]]
    )
    mse = np.mean(errors**2)
    variance = np.var([row["reported_deaths"] for row in splits[False]])
    expected = [
        (row[key], predict(row["year"]), mse**0.5, 1 - mse / variance) for row in rows
    ]
    assert_same_rows(
        select_fields(rows, f"{key} predicted_deaths model_rmse model_r2"),
        expected,
        tolerance,
    )


def test_every_query_is_tested():
    tested_names = {name.removeprefix("test_") for name in globals()}
    assert set(QUERIES) - set(list_sql_queries()) - tested_names == set()


def test_publish_landed_rows(result, tables):
    columns = "ingest_date file_name entity code year reported_deaths"
    sql = "WITH files AS ($landed_files) SELECT * FROM ($csv_reports) JOIN files USING (upload_id)"
    assert_same_rows(
        select_fields(result, columns),
        select_fields(run_sql(sql, tables).to_pylist(), columns),
    )
    for row in result:
        message = json.loads(row["payload"], parse_constant=pytest.fail)
        assert all(
            message.get(field) == row[column]
            for column, field in COLUMN_TO_FIELD.items()
        )
        assert is_recent(datetime.fromisoformat(message["timestamp"]))


def test_replay_observations_to_topic(result, tables):
    expected = run_sql(
        "SELECT DISTINCT obs_id, entity, $known_code, year, reported_deaths, strftime(sent_at, '%Y-%m-%dT%H:%M:%S.%f') "
        "FROM observations",
        tables,
    )
    assert_same_rows(
        select_fields(result, "obs_id entity code year reported_deaths stamp"), expected
    )
    messages = [
        (row["obs_id"], json.loads(row["payload"], parse_float=pytest.fail))
        for row in result
    ]
    assert all(set(message) <= set(MESSAGE_FIELDS) for _, message in messages)
    assert_same_rows(
        [(obs_id, *map(message.get, MESSAGE_FIELDS)) for obs_id, message in messages],
        expected,
    )


def test_fallback_append_to_legacy(result, tables):
    columns = "entity code year reported_deaths predicted_deaths"
    rows_by_appended = group_rows(result, "appended")
    expected_existing = run_sql("SELECT * EXCLUDE (id) FROM legacy_predictions", tables)
    assert_same_rows(
        select_fields(rows_by_appended[False], f"{columns} created_at"),
        expected_existing,
    )
    expected_appended = run_sql(
        "SELECT entity, code, year, reported_deaths, 1.05::DOUBLE * reported_deaths FROM observations "
        "WHERE $is_storable AND code IS NOT NULL",
        tables,
    )
    assert_same_rows(
        select_fields(rows_by_appended[True], columns), expected_appended, tolerance=0
    )
    assert all(is_recent(row["created_at"]) for row in rows_by_appended[True])


def test_sql_table_round_trip(result, tables):
    expected = run_sql(
        "SELECT entity, code, year, reported_deaths, predicted_deaths, coalesce(model_rmse, 0), "
        "if(isfinite(model_r2), model_r2, 0) FROM stored_predictions WHERE $is_storable",
        tables,
    )
    columns = "entity code year reported_deaths predicted_deaths model_rmse model_r2"
    assert_same_rows(select_fields(result, columns), expected, tolerance=0)
    assert len({row["id"] for row in result}) == len(result)
    assert all(row["created_at"] for row in result)


def test_stream_score_and_store(result, tables):
    columns = "message_id entity code year reported_deaths"
    valid_rows = run_sql(
        "SELECT * FROM ($decoded_messages) WHERE $is_storable", tables
    ).to_pylist()
    assert_same_rows(select_fields(result, columns), select_fields(valid_rows, columns))
    for batch in group_rows(result, "batch_id").values():
        assert_scored_by_own_training_rows(batch, "message_id")


def test_score_with_mllib_model(result, tables):
    complete_rows = run_sql(
        "SELECT * EXCLUDE (batch_id, sent_at) FROM observations WHERE $is_complete",
        tables,
    )
    assert_same_rows(
        select_fields(result, "obs_id entity code year reported_deaths"), complete_rows
    )
    if result:
        predicted, reported = np.array(
            select_fields(
                group_rows(result, "is_train")[False],
                "predicted_deaths reported_deaths",
            )
        ).T
        mse = np.mean((predicted - reported) ** 2)
        expected = (mse**0.5, 1 - mse / reported.var())
        assert_same_rows(set(select_fields(result, "model_rmse model_r2")), [expected])
        assert_scored_by_own_training_rows(result, "obs_id", tolerance=1e-6)


def assert_drift_matches_reference(result: list[dict], table: str, tables: str) -> None:
    """Compare the result with a sequential drift detection reference that uses 300-row tumbling windows."""
    complete_rows = run_sql(
        f"SELECT * FROM {table} WHERE $is_complete ORDER BY batch_id, obs_id", tables
    ).to_pylist()
    expected, model_state = [], None
    for start in range(0, len(complete_rows), 300):
        window = complete_rows[start : start + 300]
        years, deaths = np.array(select_fields(window, "year reported_deaths"), float).T
        candidate_model = np.vectorize(fit_reference_line(window, floor=-math.inf))
        candidate_rmse = np.mean((candidate_model(years) - deaths) ** 2) ** 0.5
        version, model, baseline_rmse = model_state or (
            1,
            candidate_model,
            candidate_rmse,
        )
        rmse = np.mean((model(years) - deaths) ** 2) ** 0.5
        drifted = len(window) == 300 and bool(
            rmse > 1.1 * max(baseline_rmse, candidate_rmse)
        )
        expected += [
            (row["obs_id"], version, drifted, max(float(model(row["year"])), 0.0))
            for row in window
        ]
        model_state = (
            (version + 1, candidate_model, candidate_rmse)
            if drifted
            else (version, model, min(baseline_rmse, rmse))
        )
    assert_same_rows(
        select_fields(result, "obs_id model_version retrained predicted_deaths"),
        expected,
        tolerance=1e-6,
    )


def test_stream_retrain_on_drift(result, tables):
    assert_drift_matches_reference(result, "observations", tables)


def test_stream_level_shifts(result, tables, data_dir):
    assert_drift_matches_reference(result, "drifting_observations", tables)
    assert tables != data_dir or 3 <= len(group_rows(result, "model_version")) <= 10


def test_split_train_test_random(spark, result, tables):
    valid_rows = run_sql(
        "SELECT DISTINCT obs_id, entity, year, reported_deaths FROM observations "
        "WHERE year IS NOT NULL AND reported_deaths IS NOT NULL",
        tables,
    )
    assert_same_rows(
        select_fields(result, "obs_id entity year reported_deaths"), valid_rows
    )
    for rows in (
        result,
        *group_rows(result, "year").values(),
        *group_rows(result, "entity").values(),
    ):
        assert abs(
            sum(row["is_train"] for row in rows) - 0.8 * len(rows)
        ) <= 2.5 * math.sqrt(len(rows))
    assert_same_rows(
        QUERIES["split_train_test_random"](spark, tables),
        [row.values() for row in result],
    )


def test_forecast_next_year_learned(result, tables):
    expected = [
        (entity, year, deaths, counts[year - 1])
        for entity, counts in get_latest_series(tables).items()
        for year, deaths in counts.items()
        if year >= 2014 and deaths >= 0 and counts.get(year - 1, -1) >= 0
    ]
    assert_same_rows(
        select_fields(result, "entity year reported_deaths previous_deaths"), expected
    )
    assert all(0 <= row["predicted_deaths"] < math.inf for row in result)
    if len(result) >= 1000:
        actual, naive_forecast, predicted = np.log1p(
            select_fields(result, "reported_deaths previous_deaths predicted_deaths")
        ).T
        assert np.linalg.norm(predicted - actual) <= 0.8 * np.linalg.norm(
            naive_forecast - actual
        )


def test_fit_lagged_elastic_net(result, tables):
    examples = np.array(
        [
            (year, counts[year - 1], counts[year - 2], deaths)
            for counts in get_latest_series(tables).values()
            for year, deaths in counts.items()
            if year - 1 in counts and year - 2 in counts
        ],
        dtype=float,
    )
    terms = ["intercept", "year", "lag1", "lag2"] if len(examples) else []
    assert select_fields(result, "term example_count") == [
        (term, len(examples)) for term in terms
    ]
    if result:
        features, label = examples[:, :3], examples[:, 3]
        intercept, *weights = (row["coefficient"] for row in result)
        residual = label - intercept - features @ weights
        scaled_weights = weights * features.std(axis=0)
        neg_gradient = (
            residual
            @ (features - features.mean(axis=0))
            / features.std(axis=0)
            / len(label)
        )
        neg_gradient -= 0.02 * scaled_weights / label.std()
        assert residual.mean() == pytest.approx(0, abs=1e-8)
        assert np.where(
            scaled_weights == 0,
            np.abs(neg_gradient) <= 0.08,
            np.isclose(neg_gradient, 0.08 * np.sign(scaled_weights), atol=1e-9),
        ).all()


def test_fit_poisson_trends(result, tables):
    series = {
        entity: {
            year: deaths
            for year, deaths in counts.items()
            if deaths >= 0 and 1900 <= year <= 2099
        }
        for entity, counts in get_latest_series(tables).items()
    }
    eligible_entities = [
        (entity, len(counts))
        for entity, counts in series.items()
        if sum(map(bool, counts.values())) >= 2
    ]
    assert_same_rows(select_fields(result, "entity year_count"), eligible_entities)
    for row in result:
        years, deaths = np.array(list(series[row["entity"]].items()), dtype=float).T
        year_offsets = years - years.mean()
        fitted = row["mid_deaths"] * row["yearly_factor"] ** year_offsets
        assert row["mean_year"] == pytest.approx(years.mean(), rel=1e-14)
        assert fitted.sum() == pytest.approx(deaths.sum(), rel=1e-10)
        assert (fitted - deaths) @ year_offsets / deaths.sum() == pytest.approx(
            0, abs=1e-9
        )


def test_cluster_entity_profiles(result, tables):
    deaths = defaultdict(Counter)
    for entity, counts in get_latest_series(tables).items():
        for year, count in counts.items():
            if count > 0:
                deaths[entity][year // 10] += count
    assert_same_rows(
        select_fields(result, "entity total_deaths"),
        [(name, sum(by_decade.values())) for name, by_decade in deaths.items()],
    )
    if result:
        decades = sorted(set().union(*deaths.values()))
        profiles = np.array(
            [
                [deaths[row["entity"]][d] / row["total_deaths"] for d in decades]
                for row in result
            ]
        )
        labels = np.array([row["cluster_no"] for row in result])
        assert set(labels) == set(range(min(8, len(np.unique(profiles, axis=0)))))
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in sorted(set(labels))]
        )
        distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(result)), labels]
        assert [row["distance"] for row in result] == pytest.approx(
            assigned_distances, abs=1e-12
        )
        assert (assigned_distances - distances.min(axis=1) <= 0.001).all()


def test_approx_entities_per_decade(result, tables):
    exact = run_sql(
        "SELECT coalesce(decade::VARCHAR, 'all') AS period, coalesce(sum(reported_deaths), 0)::BIGINT AS total_deaths, "
        "count(DISTINCT entity) AS entities FROM (SELECT *, $decade AS decade FROM $shown) GROUP BY ROLLUP (decade)",
        tables,
    ).to_pylist()
    assert_same_rows(
        select_fields(result, "period total_deaths"),
        select_fields(exact, "period total_deaths"),
    )
    estimates = dict(select_fields(result, "period entity_estimate"))
    assert all(
        abs(estimates[row["period"]] - row["entities"]) <= 0.03 * row["entities"]
        for row in exact
    )


def test_approx_error_quantiles(result, tables):
    sql = "SELECT year, list_sort(list(abs(predicted_deaths - reported_deaths))) FROM $shown GROUP BY year"
    errors_by_year = dict(to_tuples(run_sql(sql, tables)))
    expected = [
        (year, pct, len(values))
        for year, values in errors_by_year.items()
        for pct in (50, 90, 99)
    ]
    assert_same_rows(select_fields(result, "year pct row_count"), expected)
    for year, pct, count, error in select_fields(
        result, "year pct row_count abs_error"
    ):
        min_rank = bisect_left(errors_by_year[year], error) + 1
        max_rank = bisect_right(errors_by_year[year], error)
        rank_tolerance = 0.002 * count + 1
        assert (
            min_rank <= max_rank
            and min_rank - rank_tolerance
            <= count * pct / 100
            <= max_rank + rank_tolerance
        )


def test_approx_frequent_entities(result, tables):
    sql = "SELECT entity, count(*) FROM observations WHERE entity IS NOT NULL GROUP BY entity"
    counts = dict(to_tuples(run_sql(sql, tables)))
    total = sum(counts.values())
    estimates = dict(select_fields(result, "entity row_estimate"))
    assert {entity for entity, count in counts.items() if count >= 0.01 * total} <= set(
        estimates
    )
    assert all(counts[entity] >= 0.005 * total for entity in estimates)
    assert all(
        abs(estimate - counts[entity]) <= 0.001 * total
        for entity, estimate in estimates.items()
    )
    assert all(row["total_rows"] == total for row in result)


def test_sample_chart_points(result, tables):
    rows_by_entity = group_rows(
        run_sql("SELECT * FROM $shown ORDER BY id", tables).to_pylist(), "entity"
    )
    samples = group_rows(sorted(result, key=lambda row: row["id"]), "entity")
    assert set(samples) == set(rows_by_entity)
    in_lower_half = []
    columns = "id year reported_deaths predicted_deaths"
    for entity, rows in rows_by_entity.items():
        sample, sample_size = samples[entity], min(len(rows), 50)
        assert select_fields(sample, "draw_no weight") == [
            (draw_no, len(rows) / sample_size) for draw_no in range(1, sample_size + 1)
        ]
        assert (
            len(set(select_fields(sample, columns)) & set(select_fields(rows, columns)))
            == sample_size
        )
        if len(rows) > 100:
            in_lower_half += [row["id"] < rows[len(rows) // 2]["id"] for row in sample]
    assert abs(sum(in_lower_half) - len(in_lower_half) / 2) <= 2 * math.sqrt(
        len(in_lower_half)
    )

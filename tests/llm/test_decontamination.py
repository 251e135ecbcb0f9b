import duckdb
import pytest

from tests.llm.support import EDGE_CASE_ROWS, generate_text, collect_columns
from tests.support import assert_same_rows
from tollcast.llm import queries
from tollcast.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tollcast.llm.tables import read_benchmark, read_documents

BENCHMARK_SCHEMA = "item_id long, text string"

TEN_WORDS = "one two three four five six seven eight nine ten"


def assert_matches_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.register("documents", read_documents(spark, data_dir).toArrow())
        conn.register("benchmark", read_benchmark(spark, data_dir).toArrow())
        expected = conn.sql(queries.CONTAMINATION_SQL).to_arrow_table()
    actual = queries.benchmark_contamination(spark, data_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(actual, expected)


def test_matches_sql_on_sample_documents(spark, data_dir):
    assert_matches_sql(spark, data_dir)


def test_matches_sql_on_edge_case_documents_and_items(
    spark, frame, odd_docs, tmp_path, as_if_huge
):
    passage = EDGE_CASE_ROWS[0][1]
    items = [
        (10, passage),
        (9, passage[:150]),
        (9, passage[:150]),
        (2, "ONE!"),
        (3, None),
        (4, "?!"),
        (None, "ß İ"),
    ]
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    frame([*items, (5, "éè"), (6, "nul it s")], BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert_matches_sql(spark, str(tmp_path))


@pytest.mark.parametrize("hash_bits", [6, 28])
def test_verified_matches_are_independent_of_hash_bits(documents, frame, hash_bits):
    benchmark = frame(
        [(1, TEN_WORDS), (2, generate_text("item", 400))], BENCHMARK_SCHEMA
    )
    docs = documents(
        [
            f"zero {TEN_WORDS.title()}.",
            TEN_WORDS.removesuffix(" ten"),
            generate_text("clean", 400),
        ]
    )
    result_df = find_contamination(docs, benchmark, hash_bits=hash_bits)
    assert sorted(collect_columns(result_df, "doc_id", "n_hit", "item_ids")) == [
        (0, 10, [1]),
        (1, 0, []),
        (2, 0, []),
    ]


def test_removes_contaminated_spans_or_documents(documents, frame):
    benchmark = frame([(1, TEN_WORDS), (2, "secret word")], BENCHMARK_SCHEMA)
    docs = documents(
        [
            f'"Keep, {TEN_WORDS.upper()}! This: secret-word\nend.',
            "Secret word",
            "Clean text.",
            None,
        ]
    )
    cleaned_df = remove_contaminated_spans(docs, benchmark)
    assert dict(collect_columns(cleaned_df, "doc_id", "text")) == {
        0: '"Keep, This: end.',
        1: "",
        2: "Clean text.",
        3: None,
    }
    assert dict(collect_columns(cleaned_df, "doc_id", "spans"))[0] == [
        {"start": 1, "end": 11},
        {"start": 12, "end": 14},
    ]
    assert sorted(collect_columns(drop_contaminated(docs, benchmark), "doc_id")) == [
        (2,),
        (3,),
    ]


def test_empty_benchmark_produces_no_matches(documents, frame):
    assert collect_columns(
        find_contamination(documents([TEN_WORDS]), frame([], BENCHMARK_SCHEMA)),
        "n_words",
        "n_hit",
    ) == [(10, 0)]

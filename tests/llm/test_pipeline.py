import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import generate_text, collect_columns
from tests.support import to_tuples
from tollcast.llm import queries, simhash
from tollcast.llm.tables import read_benchmark, read_labels


@pytest.fixture
def folder_with(spark, data_dir, tmp_path):
    """Return a function that writes documents to a data directory alongside the sample labels and benchmark."""

    def write_dataset(docs):
        sample_tables = {
            "labels": read_labels(spark, data_dir),
            "benchmark": read_benchmark(spark, data_dir),
        }
        for name, df in (sample_tables | {"documents": docs}).items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_dataset


def test_each_stage_removes_targeted_content_and_keeps_clean_document(
    spark, data_dir, sample_docs, documents, tmp_path
):
    benchmark_text = (
        read_benchmark(spark, data_dir).orderBy(F.length("text").desc()).first().text
    )
    # The insults are synthetic test data.
    injected_rows = [
        (5000, generate_text("clean", 200)),
        (
            5001,
            f"{generate_text('toxic', 80)} 1d10t and m o r o n and l0ser and scuuuum",
        ),
        (5002, f"{generate_text('own', 40)}\n{generate_text('clean', 200)} again"),
        (5003, generate_text("clean", 200).upper()),
        (5004, f"{generate_text('leak', 200)} {benchmark_text}"),
    ]
    docs = sample_docs.unionByName(
        documents(injected_rows).withColumn("n_chars", F.length("text"))
    )
    remaining_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == sample_docs.dtypes
        assert docs.filter(F.col("n_chars") != F.length("text")).isEmpty()
        texts = dict(collect_columns(docs, "doc_id", "text"))
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        remaining_by_stage.append(
            {
                doc_id - 5000
                for (doc_id,) in collect_columns(
                    docs.filter("doc_id >= 5000"), "doc_id"
                )
            }
        )
    assert remaining_by_stage == [{0, 2, 3, 4}, {0, 2, 3, 4}, {0, 2, 4}, {0, 2}, {0, 2}]
    assert (texts[5000], texts[5002]) == (
        generate_text("clean", 200),
        generate_text("own", 40),
    )
    assert len(texts) > 700 and dict(
        collect_columns(docs, "doc_id", "round_trips")
    ) == dict.fromkeys(texts, True)


def test_handles_edge_case_rows_with_column_name_collisions(
    spark, odd_docs, folder_with
):
    colliding_columns = dict.fromkeys(
        ["toxicity", "n_removed", "fingerprint", "contaminated", "token_ids"],
        F.lit("mine"),
    )
    tokens_df = corpus_pipeline.run(
        spark, folder_with(odd_docs.withColumns(colliding_columns))
    )
    rows = collect_columns(tokens_df, "doc_id", "n_tokens", "round_trips")
    assert len(rows) == len(set(rows)) and all(row[2] for row in rows)
    assert [row for row in rows if row[0] in (-3, 0, 1)] == [(-3, 0, True)]
    assert {None, 2, 3, 5, 7, 8, 2**62} <= {row[0] for row in rows}


def test_empty_input_produces_empty_output(spark, documents, folder_with):
    input_dir = folder_with(documents([]))
    assert (
        to_tuples(corpus_pipeline.run(spark, input_dir))
        == to_tuples(queries.balanced_shards(spark, input_dir))
        == []
    )


def test_reports_contain_expected_digests(spark, documents, folder_with, byte_bpe):
    text = generate_text("report", 300)
    input_dir = folder_with(documents([text, f"é{text}", None]))
    ids = Tokenizer.from_file(str(byte_bpe)).encode(text, add_special_tokens=False).ids

    def run_report(query):
        return sorted(to_tuples(query(spark, input_dir)))

    def sha256(data):
        return hashlib.sha256(data).hexdigest()

    empty_digest = sha256(b"")
    accent_only_row = (1, len(text) + 2, len(text), 1, sha256("é".encode()))
    assert run_report(queries.repeated_passages)[1:] == [
        accent_only_row,
        (2, 0, 0, 0, empty_digest),
    ]
    round_trip_row = (0, len(ids), sha256(np.array(ids, "<u4")), sha256(text.encode()))
    assert run_report(queries.bpe_round_trip)[::2] == [
        round_trip_row,
        (2, 0, empty_digest, empty_digest),
    ]
    assert run_report(queries.cached_token_counts)[::2] == [
        (0, len(text), len(ids), True),
        (2, 0, 0, False),
    ]
    fingerprint = f"{simhash.compute_simhash(text.encode(), 3) % 2**64:016x}"
    assert run_report(queries.simhash_groups)[::2] == [
        (0, fingerprint, 0),
        (2, "0" * 16, 2),
    ]
    shards = [(*row[:4], row[6]) for row in run_report(queries.balanced_shards)[::2]]
    assert shards == [
        (0, len(text) + 1, zlib.crc32(text.encode()), "bytes", None),
        (2, 1, 0, "bytes", None),
    ]

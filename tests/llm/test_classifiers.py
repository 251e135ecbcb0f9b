"""Tests for the quality classifier, the toxicity model and training data sampling."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, generate_text, collect_columns
from tests.support import assert_same_rows, to_tuples
from tollcast.llm import char_model, deobfuscation, queries, toxicity
from tollcast.llm import quality_classifier as network
from tollcast.llm.labelled_sample import draw_stratified_sample
from tollcast.llm.tables import read_labels

LABELS_SCHEMA = "doc_id long, quality int, toxic int"

# Synthetic obfuscated insults, mapped to their plain spelling.
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "M0R0N!!": "moron",
    "tr4$h": "trash",
    "d!sgust1ng": "disgusting",
    "s t u p i d": "stupid",
    "p-a-t-h-e-t-i-c": "pathetic",
    "c . l . 0 . w . n": "clown",
    "sc​um": "scum",
    "loooooser": "loser",
    "iiddiioott": "idiot",
    "ｍｏｒｏｎ": "moron",
}


@pytest.fixture(scope="module")
def toxicity_model(spark, data_dir, sample_docs):
    return toxicity.train_toxicity_model(sample_docs, read_labels(spark, data_dir))


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_dir, sample_docs, tmp_path, query, label
):
    scored_df = query(spark, data_dir)
    labelled_df = scored_df.join(read_labels(spark, data_dir), "doc_id")
    y_pred, y_true = np.array(
        collect_columns(labelled_df.filter("held_out"), "predicted", label)
    ).T
    assert np.mean(y_pred == y_true) >= 0.95
    assert all(
        np.mean(y_pred[y_true == class_id] == class_id) >= 0.75 for class_id in (0, 1)
    )

    flipped_df = labelled_df.withColumn(
        label, F.when(F.col("held_out"), 1 - F.col(label)).otherwise(F.col(label))
    )
    flipped_df.select("doc_id", label).write.parquet(f"{tmp_path}/labels.parquet")
    sample_docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(query(spark, str(tmp_path)), scored_df, tolerance=1e-4)


def test_sample_is_bounded_and_skips_invalid_labels(documents, frame):
    docs = documents(
        [
            "a",
            "a",
            "bb",
            "c" * 50,
            None,
            "",
            "d",
            "e",
            *(generate_text(n, 3) for n in range(30)),
        ]
    )
    label_rows = [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 1),
        (6, 0),
        (6, 1),
        (7, None),
        (None, 1),
        (99, 1),
    ]
    labels = frame(
        label_rows + [(n, 0) for n in range(8, 38)], "doc_id long, toxic int"
    )
    sample = to_tuples(
        draw_stratified_sample(
            docs, labels, "toxic", rows_per_class=6, bytes_per_class=52
        )
    )
    assert sorted(text for text, label in sample if label == 1) == ["a", "bb"]
    assert 0 < sum(len(text) for text, label in sample if label == 0) <= 52


@pytest.mark.parametrize(
    "marks",
    [[], [(5, 1, 1)], [(5, 1, 1), (5, 1, 1), (9, 0, 0), (1, 0, 0), (None, None, None)]],
)
def test_scores_edge_case_rows_with_few_or_no_labels(odd_docs, frame, marks):
    labels = frame(marks, LABELS_SCHEMA)
    scored_df = toxicity.score_toxicity(
        odd_docs, toxicity.train_toxicity_model(odd_docs, labels)
    )
    scored_df = network.score_quality(
        scored_df, network.train_quality_network(odd_docs, labels, steps=3)
    )
    scores = np.array(collect_columns(scored_df, "toxicity", "quality_score"))
    assert scores.shape == (len(EDGE_CASE_ROWS), 2) and np.all(
        (scores >= 0) & (scores <= 1)
    )
    assert marks or np.all(scores == 0.5)


@pytest.mark.parametrize("size", [0, 5, 256, 257, 501, 502, 3000])
def test_chunks_cover_every_filter_window(size):
    data = np.random.default_rng(size).bytes(size)
    chunks = network.Chunks(pa.array([b"before", data, b"after"]))
    doc_chunks = [
        bytes(row[row < 256].tolist())
        for row in chunks[chunks.firsts[1] : chunks.firsts[2]]
    ]
    assert doc_chunks and all(chunk in data for chunk in doc_chunks)
    assert all(
        any(data[i : i + network.FILTER_BYTES] in chunk for chunk in doc_chunks)
        for i in range(size)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: w + rng.normal(0, 0.1, w.shape)
        for name, w in network.init_weights(rng).items()
    }
    chunks = rng.integers(0, 257, (6, network.CHUNK_BYTES))
    labels = np.array([0, 1, 1])

    def compute_loss(weight_overrides):
        logits = (
            network.forward(weights | weight_overrides, chunks)[0]
            .reshape(3, 2)
            .mean(axis=1)
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.compute_gradients(weights, chunks, labels).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * np.sum(gradient * step), rel=1e-4)


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(2)
    costs = rng.uniform(0, 5, 32**4)
    starts = np.array([0, 6, 7, 12])
    contexts = np.array([0, 33, 5, 1057])
    emissions = rng.integers(-1, 4, (18, 4))
    channel_costs = np.where(
        rng.random((18, 4)) < [0, 0.3, 0.3, 0.3], np.inf, rng.uniform(0, 3, (18, 4))
    )

    def compute_path_cost(start, state, path):
        total = 0.0
        for position, candidate in enumerate(path, start):
            total += channel_costs[position, candidate]
            if (symbol := emissions[position, candidate]) >= 0:
                total += costs[state * 32 + symbol]
                state = (state * 32 + symbol) % 32**3 if symbol else 0
        return total

    viterbi_path = deobfuscation.viterbi(
        emissions, channel_costs, starts, contexts, costs
    )
    for start, end, state in zip(starts, [*starts[1:], 18], contexts, strict=True):
        min_cost = min(
            compute_path_cost(start, state, path)
            for path in product(range(4), repeat=end - start)
        )
        assert compute_path_cost(
            start, state, viterbi_path[start:end]
        ) == pytest.approx(min_cost)


def test_char_model_learns_normalized_distribution(documents):
    probabilities = np.exp(
        -char_model.train_char_model(documents(["Abc abc, abd"] * 3 + [None])).reshape(
            -1, 32
        )
    )
    assert probabilities[1:].sum(axis=1) == pytest.approx(1, abs=1e-3)
    assert probabilities[1 * 32 + 2, 3:5] == pytest.approx([2 / 3, 1 / 3], abs=0.01)


def test_restores_obfuscated_words_and_preserves_plain_words(documents, toxicity_model):
    expected = {
        f"the {obfuscated} of": f"the {word} of"
        for obfuscated, word in OBFUSCATION_CASES.items()
    }
    expected |= {"It is, in 2024, a thing!": "it is in a thing", "": "", None: ""}
    restored_df = deobfuscation.deobfuscate(
        documents(list(expected)), toxicity_model.char_costs
    )
    assert dict(collect_columns(restored_df, "text", "restored")) == expected


def test_detects_obfuscated_insults_at_end_of_long_text(documents, toxicity_model):
    clean_text = generate_text("clean", 2000)
    docs = documents(
        [clean_text, f"{clean_text} {' and '.join(OBFUSCATION_CASES)}", None]
    )
    assert sorted(
        collect_columns(toxicity.drop_toxic(docs, toxicity_model), "doc_id")
    ) == [(0,), (2,)]

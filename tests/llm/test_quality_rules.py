import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import generate_text, collect_columns
from tests.support import assert_same_rows
from tollcast.llm import quality_rules, quantile_sketch
from tollcast.llm.tables import read_labels

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    num_duplicate_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        num_duplicate_lines,
        num_repeated_words,
        base_failed,
    )


def generate_symbol_heavy_text(seed):
    return generate_text(seed, 80).replace(" ", "* ", 40)


def test_metrics_match_reference(sample_docs, odd_docs):
    docs = sample_docs.select(odd_docs.columns).union(odd_docs)
    evaluated_df = quality_rules.apply_quality_rules(quality_rules.measure(docs))
    rows = collect_columns(
        evaluated_df, "text", "kept", *quality_rules.METRIC_COLUMNS, "base_failed"
    )
    assert len(rows) == docs.count()
    assert [row[2:] for row in rows] == [
        reference_metrics(row[0] or "") for row in rows
    ]
    assert {(row[-1], row[1]) for row in rows} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_keeps_high_quality_and_rejects_low_quality_documents(
    spark, data_dir, sample_docs
):
    evaluated_df = quality_rules.apply_quality_rules(
        quality_rules.measure(sample_docs)
    ).join(read_labels(spark, data_dir), "doc_id")
    counts = Counter(
        collect_columns(evaluated_df.filter("n_words >= 50"), "quality", "kept")
    )
    assert counts[1, True] > 0.97 * (counts[1, True] + counts[1, False])
    assert counts[0, False] > 0.9 * (counts[0, True] + counts[0, False])


def test_thresholds_are_applied_per_language_and_source(documents):
    rows = [(n, generate_text(n, 80), "en", "news") for n in range(300)]
    rows += [(n, generate_symbol_heavy_text(n), "en", "code") for n in range(300, 360)]
    rows += [(n, generate_symbol_heavy_text(n), None, None) for n in range(360, 420)]
    # The last two are the only rows in their (lang, source) groups, so they fall back to language-level thresholds.
    rows += [
        (900, generate_symbol_heavy_text(0), "en", "news"),
        (901, generate_symbol_heavy_text(0), "en", "blog"),
        (902, generate_symbol_heavy_text(0), None, "blog"),
    ]
    retained_ids = {
        doc_id
        for (doc_id,) in collect_columns(
            quality_rules.drop_low_quality_documents(documents(rows)), "doc_id"
        )
    }
    assert {row[0] for row in rows} - retained_ids == {900, 901}


def test_merged_sketches_match_full_dataset_thresholds(sample_docs):
    metrics_df = quality_rules.measure(sample_docs)
    first_sketches, second_sketches = (
        quality_rules.sketch_signals(metrics_df.filter(predicate))
        for predicate in ("doc_id < 300", "doc_id >= 300")
    )
    expected_df = quality_rules.compute_thresholds(
        quality_rules.sketch_signals(metrics_df)
    )
    assert_same_rows(
        quality_rules.compute_thresholds(first_sketches.union(second_sketches)),
        expected_df,
    )


def test_quantile_estimates_are_within_relative_error(frame):
    rng = random.Random(0)
    quantiles = {"low": 0.05, "middle": 0.5, "high": 0.999}
    values = [0.0] * 500 + [rng.lognormvariate(0, 4) for _ in range(5001)]
    sketches = quantile_sketch.build_sketches(
        frame([(1, value) for value in values], "k int, v double"), ["k"], "v"
    )
    (estimates,) = collect_columns(
        quantile_sketch.estimate_quantiles(sketches, ["k"], quantiles), *quantiles
    )
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert estimates == pytest.approx(exact, rel=quantile_sketch.RELATIVE_ERROR)

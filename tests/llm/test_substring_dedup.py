import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text, rank, collect_columns
from tollcast.llm import bwt
from tollcast.llm.substring_dedup import PartitionConfig, dedup_substrings

TINY_SIZING = PartitionConfig(
    block_bytes=3000, bucket_pieces=100, crowded_pieces=6, shard_symbols=150
)

SYMBOL_SEQUENCES_STRATEGY = st.lists(
    st.lists(st.integers(1, 3), max_size=12), min_size=1, max_size=4
)


def assert_matches_brute_force(docs, min_length=50, partition_config=PartitionConfig()):
    columns = ("doc_id", "text", "n_bytes", "n_removed", "spans", "kept")
    rows = collect_columns(
        dedup_substrings(docs, min_length, partition_config), *columns
    )
    assert len(rows) == docs.count()
    first_seen_rank = {}
    for doc_id, text, n_bytes, n_removed, spans, kept_bytes in sorted(
        rows, key=lambda row: rank(row[0])
    ):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if first_seen_rank.setdefault(
                data[start : start + min_length], rank(doc_id)
            ) < rank(doc_id):
                removed_mask[start : start + min_length] = True
        expected_spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        assert [[span["start"], span["end"]] for span in spans] == expected_spans
        assert (n_bytes, n_removed) == (len(data), removed_mask.sum())
        assert kept_bytes == np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
    return sum(row[3] for row in rows)


@settings(max_examples=300, deadline=None)
@given(st.lists(SYMBOL_SEQUENCES_STRATEGY, min_size=1, max_size=4), st.integers(1, 15))
def test_bwt_merge_matches_global_suffix_sort(shards, depth):
    texts = [
        np.array(
            [symbol for string in shard for symbol in (*string, bwt.END)], np.uint8
        )
        for shard in shards
    ]
    corpus = np.concatenate(texts).tolist()
    suffixes = [
        (*corpus[start : (end := corpus.index(bwt.END, start))], end - len(corpus))
        for start in range(len(corpus))
    ]
    suffix_array = sorted(range(len(corpus)), key=suffixes.__getitem__)
    expected_lcp = [
        next(i for i, (x, y) in enumerate(zip(suffixes[a], suffixes[b])) if x != y)
        for a, b in zip(suffix_array, suffix_array[1:])
    ]

    merged, lcp = bwt.merge([bwt.transform(text) for text in texts], depth)
    assert lcp.tolist() == [0, *(min(length, depth) for length in expected_lcp)]
    assert sorted(merged.suffixes) == list(range(len(corpus)))
    assert [suffixes[start][:depth] for start in merged.suffixes] == [
        suffixes[start][:depth] for start in suffix_array
    ]
    assert merged.symbols.tolist() == [corpus[start - 1] for start in merged.suffixes]


def test_matches_brute_force_on_sample_documents(sample_docs):
    assert assert_matches_brute_force(sample_docs) > 100_000


def test_matches_brute_force_on_edge_cases(odd_docs):
    assert assert_matches_brute_force(odd_docs) > 0


@pytest.mark.parametrize("length", [1, 2, 11, 50])
def test_matches_brute_force_with_small_partitions_and_hot_anchors(documents, length):
    rng = random.Random(length)
    phrases = ["".join(rng.choices("abé", k=rng.randint(1, 30))) for _ in range(12)]
    docs = documents(
        ["".join(rng.choices(phrases, k=rng.randint(0, 14))) for _ in range(60)]
    )
    assert assert_matches_brute_force(docs, length, TINY_SIZING) > 0


def test_duplicate_must_span_fifty_bytes_within_one_document(documents):
    text = generate_text("border", 30)
    docs = documents([text, f"#{text[:49]}", f"{text[49:98]}#", f"#{text[3:53]}#"])
    assert dict(collect_columns(dedup_substrings(docs), "doc_id", "n_removed")) == {
        0: 0,
        1: 0,
        2: 0,
        3: 50,
    }

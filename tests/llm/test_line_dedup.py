import random
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.support import generate_text, collect_columns
from tollcast.llm import corpus, line_dedup
from tollcast.llm.line_dedup import dedup_lines, drop_repeated_lines


def assert_matches_brute_force(docs, threshold=0.8, **options):
    keyed_df = docs.select("*", *corpus.doc_key(), docs["text"].alias("before"))
    columns = (
        *corpus.DOC_KEY,
        "doc_id",
        "before",
        "text",
        "n_removed",
        "removed_lines",
    )
    rows = collect_columns(dedup_lines(keyed_df, threshold, **options), *columns)
    assert len(rows) == docs.count()
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen_lines, previous_row = [], ()
    for row in sorted(rows, key=lambda row: row[:2]):
        if row[:2] == previous_row[:2]:
            assert row == previous_row
            continue
        _, _, doc_id, original_text, cleaned_text, n_removed, removed_lines = (
            previous_row
        ) = row
        lines = [] if original_text is None else original_text.split("\n")
        expected_lines = []
        reported_matches = {
            line["line_no"]: (line["match_doc_id"], line["match_line_no"])
            for line in removed_lines
        }
        for line_no, line in enumerate(lines):
            words = set(line.encode().split())
            matches = {
                line_key
                for line_key, other in seen_lines
                if denominator * len(words & other) >= numerator * len(words | other)
            }
            assert reported_matches.get(line_no) in (matches or {None})
            expected_lines += [] if matches else [line]
            seen_lines += [((doc_id, line_no), words)] if words else []
        assert (cleaned_text, n_removed) == (
            original_text and "\n".join(expected_lines),
            len(lines) - len(expected_lines),
        )
    return sum(row[5] for row in rows)


def generate_near_duplicate_lines(seed, count):
    """Generate shuffled lines from a small vocabulary, most within a few word edits of another line."""
    rng = random.Random(seed)
    vocabulary = generate_text(seed, 150).split()
    lines = []
    for _ in range(count):
        words = (
            rng.choice(lines)[:]
            if lines and rng.random() < 0.8
            else rng.sample(vocabulary, rng.randint(1, 40))
        )
        for _ in range(rng.randint(0, 4)):
            position = rng.randint(0, len(words))
            words[position : position + rng.randint(0, 1)] = rng.sample(
                vocabulary, rng.randint(0, 1)
            )
        lines.append(words)
    rng.shuffle(lines)
    return [rng.choice([" ", " ", "  ", "\t"]).join(words) for words in lines]


@pytest.mark.parametrize(
    ("threshold", "counter_bits"), [(0.8, 18), (0.5, 1), (0.3, 8), (0.95, 6), (1.0, 6)]
)
def test_matches_brute_force_near_threshold(documents, threshold, counter_bits):
    lines = generate_near_duplicate_lines(threshold, 600)
    docs = documents(
        ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    )
    assert assert_matches_brute_force(docs, threshold, counter_bits=counter_bits) > 50


def test_matches_brute_force_with_high_frequency_words(
    documents, monkeypatch, as_if_huge
):
    monkeypatch.setattr(line_dedup, "_CROWDED_LEVEL", 10)
    assert (
        assert_matches_brute_force(
            documents(generate_near_duplicate_lines("crowded", 300))
        )
        > 50
    )


def test_matches_pairs_across_length_bands_and_second_bitmap(documents):
    lines = []
    for size, extra in product((4, 28, 52, 60, 64, 72, 80, 104, 124, 412, 508), (0, 1)):
        # Words unique to the longer line are its rarest, so the first shared word is last in its prefix or just past it.
        words = [f"{size}-{extra}-{index}" for index in range(size * 5 // 4 + extra)]
        lines += [" ".join(words[:size]), " ".join(words)]
    assert (
        assert_matches_brute_force(
            documents(random.Random(0).sample(lines, len(lines)))
        )
        == 11
    )


def test_matches_brute_force_on_edge_case_rows(odd_docs):
    assert assert_matches_brute_force(odd_docs) > 0


def test_keeps_first_line_of_large_near_duplicate_group(documents):
    line = generate_text("group", 40)
    cleaned_df = drop_repeated_lines(
        documents([f"{line} own{index}" for index in range(700)] + ["", None])
    )
    assert dict(collect_columns(cleaned_df, "doc_id", "text")) == {
        0: f"{line} own0",
        700: "",
        701: None,
    }


def test_threshold_is_inclusive_and_removed_lines_still_match(documents):
    docs = documents(["a b c d", "a b c d e\nkept line", "b c d e", "a b c x"])
    assert dict(collect_columns(dedup_lines(docs), "doc_id", "text")) == {
        0: "a b c d",
        1: "kept line",
        2: "",
        3: "a b c x",
    }


def test_words_with_hash_collisions_are_counted_separately(spark, documents):
    words_df = spark.range(300_000).select(
        F.md5(F.col("id").cast("string")).alias("word")
    )
    hash_groups_df = words_df.groupBy(F.hash("word")).agg(
        F.sort_array(F.collect_list("word")).alias("words")
    )
    word_a, word_b = (
        hash_groups_df.filter(F.size("words") == 2).agg(F.min("words")).first()[0]
    )
    docs = documents(
        [
            f"{word_a} {word_b} a b",
            f"{word_a} {word_b} a b c",
            f"{word_a} x y z",
            f"{word_b} x y z",
        ]
    )
    assert assert_matches_brute_force(docs) == 1


@pytest.mark.parametrize(
    "options",
    [{"threshold": 0}, {"threshold": 1.1}, {"counter_bits": 0}, {"counter_bits": 25}],
)
def test_rejects_invalid_options(documents, options):
    with pytest.raises(ValueError):
        dedup_lines(documents(["a"]), **options)

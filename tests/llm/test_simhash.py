import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import generate_text, rank, collect_columns
from tests.support import to_tuples
from tollcast.llm import simhash
from tollcast.llm.components import find_connected_components
from tollcast.llm.scratch import Scratch


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def assert_matches_brute_force(docs):
    rows = collect_columns(
        simhash.near_duplicate_groups(docs),
        "doc_id",
        "text",
        "fingerprint",
        "component_id",
    )
    assert len(rows) == docs.count()
    assert [row[2] % 2**64 for row in rows] == [
        reference_simhash(row[1]) for row in rows
    ]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if hamming_distance(rows[a][2], rows[b][2]) <= 2:
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    assert [row[3] for row in rows] == [
        min((rows[member][0] for member in group), key=rank) for group in groups
    ]


def test_matches_brute_force_on_sample_documents(sample_docs):
    assert_matches_brute_force(sample_docs)


def test_matches_brute_force_on_edge_cases(odd_docs, as_if_huge):
    assert_matches_brute_force(odd_docs)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_any_bit_flips_within_radius_are_excluded_by_some_mask(radius):
    masks = simhash.build_covering_masks(radius)
    assert (
        len(masks) == 2 ** (radius + 1) - 1
        and min(mask.bit_count() for mask in masks) >= 32
    )
    for bits in combinations(range(64), radius):
        assert any(not any(mask >> bit & 1 for bit in bits) for mask in masks)


@pytest.mark.parametrize(("radius", "bucket_size"), [(1, 2), (2, 16)])
def test_finds_all_pairs_in_oversized_buckets(spark, frame, radius, bucket_size):
    rng = random.Random(radius)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = {
        (
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        )
        - 2**63
        for _ in range(500)
    }
    fingerprints_df = frame([(value,) for value in fingerprints], "fingerprint long")
    with Scratch(spark, "test") as scratch:
        pairs_df = simhash.find_near_duplicate_pairs(
            fingerprints_df, radius, bucket_size, scratch
        )
        assert set(to_tuples(pairs_df)) == {
            (b, a)
            for a, b in combinations(sorted(fingerprints), 2)
            if hamming_distance(a, b) <= radius
        }


def test_connected_components_of_chain_and_star_across_arrow_batches(
    spark, frame, set_conf
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(0)
    chain = rng.sample(range(-100, 100), 200)
    edges = rng.sample(
        [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(500, 560))], 259
    )
    with Scratch(spark, "test") as scratch:
        roots = sorted(
            to_tuples(
                find_connected_components(frame(edges, "a long, b long"), scratch)
            )
        )
    assert roots == [(node, -100) for node in range(-99, 100)] + [
        (node, 500) for node in (*range(501, 560), 1000)
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(documents):
    long_text = generate_text("long", 4000)
    docs = documents(
        [
            (4, f"{long_text} extra"),
            (2, long_text),
            (2, long_text),
            (3, generate_text(3, 50)),
            (7, None),
            (6, " "),
        ]
    )
    assert sorted(collect_columns(simhash.drop_near_duplicates(docs), "doc_id")) == [
        (2,),
        (3,),
        (6,),
    ]

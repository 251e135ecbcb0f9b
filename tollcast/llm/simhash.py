"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

Each fingerprint bit is assigned a non-zero binary vector of length `radius + 1`. For every non-zero vector `v` of that
length, one hash table is keyed on the bits whose vector has an odd dot product with `v`. The vectors of any `radius`
differing bits cannot span the whole space, so some `v` is orthogonal to all of them, and its table ignores those bits.
Two fingerprints within Hamming distance `radius` therefore always share a bucket, so there are no false negatives.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tollcast.llm import corpus
from tollcast.llm.components import find_connected_components
from tollcast.llm.scratch import Scratch, materialize_result

BUCKET_SIZE = 32

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, radius: int = 2, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Add each document's `fingerprint` (a signed long), its group's `component_id` and an `is_first` flag.

    Words are split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in more than
    half of the XXH64 hashes of the text's `shingle`-word shingles, including repeats. A shorter text is a single
    shingle. Null and blank texts have fingerprint 0 and are matched like any other.

    Groups are the connected components formed by linking fingerprints within Hamming distance `radius`.
    `component_id` is the group's smallest document id, and is null only if all its ids are null. `is_first` is true
    for exactly one document per group, including any duplicate rows of that document.

    `bucket_size` caps the number of distinct fingerprints compared in one bucket; it does not affect the result.
    """
    return _with_duplicate_groups(
        docs, _find_duplicate_groups(docs, shingle, radius, bucket_size)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Return one row for the first document of each near-duplicate group, with its original columns."""
    groups = _find_duplicate_groups(docs, shingle, radius, BUCKET_SIZE)
    first_docs = _with_duplicate_groups(corpus.pack_original_rows(docs), groups).filter(
        "is_first"
    )
    has_duplicate_rows = not groups.filter(F.col("count") > 1).isEmpty()
    return corpus.restore_original_rows(
        first_docs.dropDuplicates(["fingerprint"]) if has_duplicate_rows else first_docs
    )


def compute_simhash(text: bytes, shingle: int) -> int:
    """Return the SimHash of `text` as a signed 64-bit integer."""
    words = text.lower().split()
    num_shingles = max(len(words) - shingle + 1, 1) if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[start + i : start + i + _SHINGLE_BATCH_SIZE]
            for i in range(min(shingle, len(words)))
        )
        hashes = np.array(
            [
                xxh64_intdigest(ngram, _SEED)
                for ngram in map(b" ".join, zip(*shifted_words))
            ],
            ">u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build masks that extend `base_mask` so that any `radius` of the other bits are excluded by at least one mask."""
    # Unit vectors come first so that every mask adds a bit as long as more than `radius` bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    return [
        base_mask
        | sum(
            1 << bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & v).bit_count() % 2
        )
        for v in vectors
    ]


def find_near_duplicate_pairs(
    fingerprints: DataFrame, radius: int, bucket_size: int, scratch: Scratch
) -> DataFrame:
    """Return all pairs of distinct `fingerprint` values within Hamming distance `radius`. Pairs may be duplicated.

    Fingerprints in an oversized bucket differ only in the bits its mask excludes. They are rebucketed with a covering
    family over those bits. Each round more than halves the free bits, so all buckets fit after a few rounds.
    """
    bucket_cols = ["mask", "key"]
    pending = fingerprints.distinct().withColumn("mask", F.lit(0).cast("long"))
    masks = [0]
    pair_dfs = []
    while masks:
        members = pending.select(
            "fingerprint",
            F.explode(_build_refined_mask_map(masks, radius)[F.col("mask")]).alias(
                "mask"
            ),
        )
        if pair_dfs:
            # Deduplicate, since the covering families of two oversized buckets may share a mask.
            members = members.distinct()
        members = members.withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized_buckets = scratch.store(
            members.groupBy(*bucket_cols).count().filter(F.col("count") > bucket_size)
        )
        small_buckets = members.join(
            oversized_buckets, bucket_cols, "left_anti"
        ).groupBy(*bucket_cols)
        pair_dfs.append(
            _find_pairs_in_buckets(
                small_buckets.agg(F.collect_list("fingerprint").alias("members")),
                radius,
            )
        )
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        if masks:
            pending = scratch.store(
                members.join(oversized_buckets, bucket_cols, "left_semi").select(
                    "fingerprint", "mask"
                )
            )
    return reduce(DataFrame.union, pair_dfs)


def _find_duplicate_groups(
    docs: DataFrame, shingle: int, radius: int, bucket_size: int
) -> DataFrame:
    """Return each document's row `count`, its `fingerprint` and the key of the `first` document in its group."""
    if shingle < 1 or radius < 0 or bucket_size < 2**radius:
        raise ValueError(
            "Shingles need a word, the radius must not be negative, and buckets must hold 2 ** radius."
        )
    simhash = corpus.block_udf(
        partial(_compute_simhash_batch, shingle=shingle), "long"
    )(corpus.text_bytes())
    with Scratch(docs.sparkSession, "simhash") as scratch:
        fingerprints = docs.select(*corpus.doc_key(), simhash.alias("fingerprint"))
        fingerprints = scratch.store(fingerprints.groupBy(fingerprints.columns).count())
        edges = find_near_duplicate_pairs(
            fingerprints.select("fingerprint"), radius, bucket_size, scratch
        )
        components = find_connected_components(edges, scratch).withColumnRenamed(
            "node", "fingerprint"
        )
        doc_components = scratch.store(
            fingerprints.join(components, "fingerprint", "left").withColumn(
                "root", F.coalesce("root", "fingerprint")
            )
        )
        first_docs = (
            doc_components.groupBy("root")
            .agg(F.min(F.struct(*corpus.DOC_KEY)).alias("first"))
            .hint("rebalance")
        )
        return materialize_result(
            doc_components.join(first_docs, "root").drop("root"), "near-duplicates"
        )


def _with_duplicate_groups(docs: DataFrame, groups: DataFrame) -> DataFrame:
    def build_columns(result: Column) -> dict[str, Column]:
        first_rank = result["first"]["doc_rank"]
        return {
            "fingerprint": result["fingerprint"],
            "component_id": F.when(first_rank != corpus.MAX_RANK, first_rank).otherwise(
                F.col("doc_id")
            ),
            "is_first": result["first"] == F.struct(*corpus.doc_key()),
        }

    return corpus.join_doc_results(docs, groups, build_columns)


def _build_refined_mask_map(masks: list[int], radius: int) -> Column:
    """Build a map column from each mask to the covering family that extends it."""

    def to_signed_long(mask: int) -> Column:
        return F.lit((mask + 2**63) % 2**64 - 2**63).cast("long")

    families = (
        F.array(*map(to_signed_long, build_covering_masks(radius, mask % 2**64)))
        for mask in masks
    )
    return F.map_from_arrays(F.array(*map(to_signed_long, masks)), F.array(*families))


def _find_pairs_in_buckets(buckets: DataFrame, radius: int) -> DataFrame:
    left = F.col("one")
    neighbors = F.filter(
        "members",
        lambda right: (right < left) & (F.bit_count(right.bitwiseXOR(left)) <= radius),
    )
    exploded_df = buckets.filter(F.size("members") > 1).select(
        "members", F.explode("members").alias("one")
    )
    return exploded_df.select(left, F.explode(neighbors).alias("other"))


def _compute_simhash_batch(texts: pa.Array, shingle: int) -> pa.Array:
    return pa.array(
        [compute_simhash(text, shingle) for text in texts.to_pylist()], pa.int64()
    )

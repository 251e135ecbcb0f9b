"""Remove near-duplicate lines with an exact set-similarity join, using only built-in Spark functions.

Each line is treated as a set of words, sorted in one global order with the rarest first. Two sets that meet the Jaccard
threshold must share a word within short prefixes of that order, so lines are joined on their prefix words. The join
prunes pairs with the length and positional filters of Xiao et al. (2008) and the bitmap filter of Sandes et al. (2017).
The remaining pairs are verified on their actual words. None of the filters produces false negatives.

One earlier match is enough to remove a line, so the pairs in a large cluster of similar lines are never enumerated:

* identical lines are deduplicated before the join;
* a semi-join finds the few lines that have any candidate, and only their words are fetched;
* candidates are compared in rounds that grow 16x each time, and a line stops probing at its first verified match.
"""

import json
from fractions import Fraction
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollcast.functions.planning import with_pushdown_barrier
from tollcast.llm import corpus
from tollcast.llm.hash_filter import prefilter_by_hash
from tollcast.llm.scratch import Scratch, persisted, materialize_result
from tollcast.session import default_settings

_LINE_KEY = [*corpus.DOC_KEY, "line_no"]
_SIGNATURE_COLUMNS = ["size", "prefix", "bitmap", "half_bitmap"]

_OTHER_WHITESPACE = "\t\v\f\r"

_HASH_BITS = 25
_MAX_FREQUENCY_LEVEL = 63
# The frequency level of a word that occurs about four million times.
_CROWDED_LEVEL = 44
_ROUND_GROWTH_FACTOR = 16
# Above this many words, a 64-bit bitmap starts to produce false positives for unrelated lines.
_LONG_LINE_THRESHOLD = 80


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, counter_bits: int = 18
) -> DataFrame:
    """Remove from `text` each line whose words have a Jaccard similarity of at least `threshold` with an earlier line.

    Lines are split on `\\n` and words on ASCII whitespace. An earlier line is one in an earlier document or higher
    up in the same one, whether or not it is itself removed. Lines without words are kept. A null text stays
    null, and a text with all its lines removed becomes empty.

    Adds `n_removed` and `removed_lines`. Each entry has the zero-based `line_no` of a removed line, and the
    `match_doc_id` and `match_line_no` of one earlier line that it matches.

    Word frequencies are estimated with `2 ** counter_bits` hashed counters, whose levels are sent to every task. More
    counters distinguish rare words better and so reduce comparisons; the same lines are removed either way.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    if not 1 <= counter_bits <= 24:
        raise ValueError("The counters need between 1 and 24 bits.")
    jaccard = Fraction(str(threshold))
    texts = docs.select(*corpus.doc_key(), "text")
    with Scratch(docs.sparkSession, "line-dedup") as scratch:
        with persisted(_hash_lines(texts), StorageLevel.DISK_ONLY) as lines:
            signatures = _compute_signatures(
                lines, _estimate_frequency_levels(lines, counter_bits), jaccard
            )
            agg_exprs = [
                F.min("place").alias("place"),
                *(F.first(name).alias(name) for name in _SIGNATURE_COLUMNS),
            ]
            distinct_lines = signatures.groupBy("digest").agg(
                *agg_exprs, F.count("*").alias("uses")
            )
            extra_columns = {
                "line_id": F.monotonically_increasing_id(),
                "last_token": F.element_at("prefix", -1),
            }
            distinct_lines = scratch.store(distinct_lines.withColumns(extra_columns))
            exact_duplicates = scratch.store(
                _find_exact_duplicates(lines, distinct_lines)
            )
        candidate_ids = _find_candidate_ids(distinct_lines, jaccard, scratch)
        candidates = scratch.store(
            _load_candidate_lines(candidate_ids, distinct_lines, texts, scratch)
        )
        matches = reduce(
            DataFrame.union,
            _find_earlier_matches(candidates, jaccard, scratch),
            exact_duplicates,
        )
        doc_results = materialize_result(_group_by_document(matches), "repeated-lines")
    return _remove_lines(docs, doc_results)


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove near-duplicate lines, preserving the input schema. Documents that lose all their words are dropped."""
    cleaned = dedup_lines(corpus.pack_original_rows(docs), threshold)
    remaining_docs = cleaned.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    )
    return corpus.restore_original_rows(remaining_docs, text=F.col("text"))


def _split_normalized_lines(text: Column) -> Column:
    """Split text into lines with whitespace normalized to spaces, so words can be split without a regex."""
    # In Java, matching one possessive character class is much faster than attempting a search at every character.
    is_normalized = text.rlike(rf"\A[^{_OTHER_WHITESPACE}]*+\z")
    return F.split(
        F.when(is_normalized, text).otherwise(
            F.regexp_replace(text, f"[{_OTHER_WHITESPACE}]", " ")
        ),
        "\n",
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return each non-blank line's location (`place`), its `digest`, and the `hashes` of its distinct words."""
    lines = texts.select(
        *corpus.DOC_KEY,
        F.posexplode(_split_normalized_lines(F.col("text"))).alias("line_no", "line"),
    )
    # Prepending a space makes the empty string the first distinct word, so it can be sliced off without a search.
    hashes = F.transform(
        F.array_distinct(F.split(F.concat(F.lit(" "), "line"), " ")),
        lambda word: F.hash(word),
    )
    return lines.filter(F.trim("line") != "").select(
        F.struct(*_LINE_KEY).alias("place"),
        F.substring(F.unhex(F.sha2("line", 256)), 1, 16).alias("digest"),
        F.slice(hashes, 2, F.octet_length("line")).alias("hashes"),
    )


def _find_exact_duplicates(lines: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    originals = distinct_lines.filter(F.col("uses") > 1).select(
        "digest", F.col("place").alias("match")
    )
    prefiltered = prefilter_by_hash(
        lines, F.xxhash64("digest"), originals.select(F.xxhash64("digest"))
    )
    return (
        prefiltered.join(originals, "digest")
        .filter(F.col("place") != F.col("match"))
        .select("place", "match")
    )


def _estimate_frequency_levels(lines: DataFrame, counter_bits: int) -> list[int]:
    """Return each counter's frequency level: about 2 * log2 of the number of lines with a word that hashes to it."""
    hashes = lines.select(F.explode("hashes").alias("hash"))
    counts = hashes.groupBy(
        F.col("hash").bitwiseAND(2**counter_bits - 1).alias("counter")
    ).count()
    level = F.least(
        F.floor(2 * F.log2(F.col("count") + 1)), F.lit(_MAX_FREQUENCY_LEVEL)
    )
    shifted_level = F.call_function("shiftleft", level, F.col("counter") % 8 * 8)
    levels = [0] * max(2**counter_bits, 8)
    # Size Spark's fast aggregation hash map to fit all counters, so tasks never fall back to the slower map.
    with default_settings(
        lines.sparkSession,
        {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19"},
    ):
        for index, packed_levels in (
            counts.groupBy(F.shiftright("counter", 3))
            .agg(F.bit_or(shifted_level))
            .collect()
        ):
            levels[8 * index : 8 * index + 8] = packed_levels.to_bytes(8, "little")
    return levels[: 2**counter_bits]


def _compute_signatures(
    lines: DataFrame, levels: list[int], jaccard: Fraction
) -> DataFrame:
    """Replace each line's `hashes` with the `_SIGNATURE_COLUMNS`.

    A token is a word's frequency level followed by 25 bits of its hash. Words that share a token are still counted
    separately, so collisions can only add candidates. Each token flips one of the 64 bits in `bitmap`. Long lines
    also get a `half_bitmap` over half of the token space, for 128 bits in total.
    """
    # Passing the levels as JSON takes one call, and Spark constant-folds them. The constant is printed in every
    # plan description, so its numbers must stay short.
    level_table = F.from_json(
        F.lit(json.dumps(levels, separators=(",", ":"))), "array<int>"
    )
    zero, one = (F.lit(value).cast("long") for value in (0, 1))

    def to_token(word_hash: Column) -> Column:
        level = F.coalesce(
            F.get(level_table, word_hash.bitwiseAND(len(levels) - 1)), F.lit(0)
        )
        return F.shiftleft(level, _HASH_BITS).bitwiseOR(
            F.shiftrightunsigned(word_hash, 32 - _HASH_BITS)
        )

    def flip_bit(bitmap: Column, token: Column) -> Column:
        return bitmap.bitwiseXOR(F.call_function("shiftleft", one, token))

    def flip_half_bitmap_bit(bitmap: Column, token: Column) -> Column:
        return F.call_function(
            "if", token.bitwiseAND(64) == 0, bitmap, flip_bit(bitmap, token)
        )

    size = F.size("tokens")
    max_missing = F.call_function(
        "div", size.cast("long") * (1 - jaccard).numerator, F.lit(jaccard.denominator)
    )
    return (
        lines.withColumn("tokens", F.sort_array(F.transform("hashes", to_token)))
        .withColumns(
            {
                "size": size,
                "prefix": F.slice("tokens", 1, max_missing.cast("int") + 1),
                "bitmap": F.aggregate("tokens", zero, flip_bit),
                "half_bitmap": F.when(
                    size > _LONG_LINE_THRESHOLD,
                    F.aggregate("tokens", zero, flip_half_bitmap_bit),
                ),
            }
        )
        .select("place", "digest", *_SIGNATURE_COLUMNS)
    )


def _passes_candidate_filters(jaccard: Fraction) -> Column:
    """Build the join condition for postings `a` and `b`. Matching lines always meet it at their first shared token."""
    num = F.lit(jaccard.numerator).cast("long")
    denom = F.lit(jaccard.denominator).cast("long")
    total_size = F.col("a.size") + F.col("b.size")
    bitmap_xor, half_xor = (
        F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}"))
        for name in ("bitmap", "half_bitmap")
    )

    def is_within_bound(hamming_distance: Column) -> Column:
        return (denom + num) * hamming_distance <= (denom - num) * total_size

    half_bitmap_filter = half_xor.isNull() | is_within_bound(
        F.bit_count(half_xor) + F.bit_count(bitmap_xor.bitwiseXOR(half_xor))
    )
    length_filter = denom * F.least("a.size", "b.size") >= num * F.greatest(
        "a.size", "b.size"
    )
    positional_filter = (denom + num) * F.least("a.rest", "b.rest") >= num * total_size
    same_key = F.col("a.key") == F.col("b.key")
    return (
        same_key
        & is_within_bound(F.bit_count(bitmap_xor))
        & length_filter
        & positional_filter
        & half_bitmap_filter
    )


def _build_postings(lines: DataFrame, jaccard: Fraction) -> DataFrame:
    """Emit a posting per prefix `token`, with the previous token (`before`) and the suffix length from it (`rest`).

    The join `key` combines the token with a length band, log2 of the line's size, so lines of very different lengths
    are never compared. Each posting is replicated to higher bands, up to that of the longest line `rest` could match.
    """
    num, denom = jaccard.as_integer_ratio()
    position, step = F.col("position"), F.col("step")
    band = F.col("own_band") + step
    max_match_size = F.call_function(
        "div", F.col("rest").cast("long") * (denom + num), F.lit(num)
    ) - F.col("size")
    return (
        lines.withColumn("own_band", F.floor(F.log2("size")))
        .select("*", F.posexplode("prefix").alias("position", "token"))
        .withColumns(
            {"before": F.get("prefix", position - 1), "rest": F.col("size") - position}
        )
        .withColumn(
            "step", F.explode(F.lit(list(range((denom // num).bit_length() + 1))))
        )
        .filter(
            (step == 0)
            | (F.call_function("shiftright", max_match_size, band.cast("int")) > 0)
        )
        .withColumn("key", F.shiftleft(band, 32) + F.col("token"))
    )


def _find_candidate_ids(
    distinct_lines: DataFrame, jaccard: Fraction, scratch: Scratch
) -> DataFrame:
    """Return each `line_id` that passes the filters with another line, and its minimum passing `rest` (`least_rest`).

    A semi-join would read all postings of a hot token in one task, so those go to the matching rounds unfiltered.
    """
    min_hot_token = _CROWDED_LEVEL << _HASH_BITS
    postings = _build_postings(distinct_lines, jaccard).filter(
        F.col("token") < min_hot_token
    )
    hot_lines = distinct_lines.filter(F.col("last_token") >= min_hot_token).select(
        "line_id", (F.col("size") - F.size("prefix") + 1).alias("rest")
    )
    join_condition = _passes_candidate_filters(jaccard) & (
        F.col("a.line_id") != F.col("b.line_id")
    )
    # Both sides of the self-join reuse a single shuffle and sort.
    partitioned = postings.select(
        "key", "line_id", "size", "rest", "bitmap", "half_bitmap"
    ).repartition("key")
    with persisted(
        partitioned.sortWithinPartitions("key"), StorageLevel.MEMORY_AND_DISK_DESER
    ) as cached:
        candidates = (
            cached.alias("a")
            .join(cached.alias("b"), join_condition, "left_semi")
            .select("line_id", "rest")
        )
        return scratch.store(
            candidates.union(hot_lines)
            .groupBy("line_id")
            .agg(F.min("rest").alias("least_rest"))
        )


def _load_candidate_lines(
    candidate_ids: DataFrame,
    distinct_lines: DataFrame,
    texts: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Load each candidate's `place`, `_SIGNATURE_COLUMNS` and `line`, trimming its prefix to the last passing token."""
    prefiltered = prefilter_by_hash(
        distinct_lines,
        F.xxhash64("line_id"),
        candidate_ids.select(F.xxhash64("line_id")),
    )
    candidates = prefiltered.join(candidate_ids, "line_id").withColumn(
        "prefix", F.slice("prefix", 1, F.col("size") - F.col("least_rest") + 1)
    )
    doc_candidates = candidates.groupBy(*_extract_doc_key("place")).agg(
        F.collect_list(F.struct("line_id", "place", *_SIGNATURE_COLUMNS))
    )
    doc_candidates = scratch.store(doc_candidates.toDF(*corpus.DOC_KEY, "wanted"))
    return (
        prefilter_by_hash(
            texts,
            F.xxhash64(*corpus.DOC_KEY),
            doc_candidates.select(F.xxhash64(*corpus.DOC_KEY)),
        )
        .dropDuplicates(corpus.DOC_KEY)
        .join(doc_candidates, corpus.DOC_KEY)
        .select(
            "wanted",
            with_pushdown_barrier(_split_normalized_lines(F.col("text"))).alias(
                "lines"
            ),
        )
        .select("lines", F.inline("wanted"))
        .select(
            "line_id",
            "place",
            *_SIGNATURE_COLUMNS,
            F.get("lines", F.col("place.line_no")).alias("line"),
        )
    )


def _find_earlier_matches(
    candidates: DataFrame, jaccard: Fraction, scratch: Scratch
) -> list[DataFrame]:
    """Return one DataFrame per round, with the `place` of each newly matched line and its earlier `match`.

    Each line is indexed in exactly one round, so a line that stays unmatched has been checked against all of them. A
    line with many matches finds one in an early, small round, after only a few comparisons.
    """
    max_postings = (
        _build_postings(candidates, jaccard)
        .groupBy("key")
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 0
    )
    round_bounds = [1.0]
    while round_bounds[0] * max_postings > _ROUND_GROWTH_FACTOR:
        round_bounds.insert(0, round_bounds[0] / _ROUND_GROWTH_FACTOR)

    hash_fraction = F.pmod(F.xxhash64("place"), F.lit(1 << 52)) / (1 << 52)
    # Lines that also share the previous token have already been paired on it.
    already_paired = F.coalesce(F.col("a.before") == F.col("b.before"), F.lit(False))
    join_condition = (
        _passes_candidate_filters(jaccard)
        & ~already_paired
        & (F.col("b.place") < F.col("a.place"))
    )
    overlap = F.size(
        F.array_remove(
            F.array_intersect(F.split("line", " "), F.split("match_line", " ")), ""
        )
    )
    total_size = F.col("size").cast("long") + F.col("match_size")
    is_similar = (
        overlap.cast("long") * (jaccard.denominator + jaccard.numerator)
        >= total_size * jaccard.numerator
    )
    line_texts = candidates.select("line_id", "place", "size", "line")
    round_matches, unmatched = [], candidates
    for low, high in zip([0.0, *round_bounds], round_bounds):
        in_round = (hash_fraction >= low) & (hash_fraction < high)
        round_postings = _build_postings(candidates.filter(in_round), jaccard).alias(
            "b"
        )
        pairs = (
            _build_postings(unmatched, jaccard)
            .alias("a")
            .join(round_postings, join_condition)
        )
        verified = (
            pairs.select("a.line_id", F.col("b.line_id").alias("match_id"))
            .distinct()
            .join(line_texts, "line_id")
            .join(
                line_texts.filter(in_round).toDF(
                    "match_id", "match", "match_size", "match_line"
                ),
                "match_id",
            )
            .filter(is_similar)
        )
        round_matches.append(
            scratch.store(
                verified.groupBy("line_id", "place").agg(F.min("match").alias("match"))
            )
        )
        unmatched = candidates.join(
            reduce(DataFrame.union, round_matches), "line_id", "left_anti"
        )
    return [matches.drop("line_id") for matches in round_matches]


def _extract_doc_key(place: str) -> list[Column]:
    return [F.col(place)[name].alias(name) for name in corpus.DOC_KEY]


def _group_by_document(matches: DataFrame) -> DataFrame:
    removed = F.struct(
        "place.line_no",
        F.nullif(F.col("match.doc_rank"), F.lit(corpus.MAX_RANK)).alias("match_doc_id"),
        F.col("match.line_no").alias("match_line_no"),
    )
    return matches.groupBy(*_extract_doc_key("place")).agg(
        F.sort_array(F.collect_set(removed)).alias("removed_lines")
    )


def _remove_lines(docs: DataFrame, doc_results: DataFrame) -> DataFrame:
    annotated = corpus.join_doc_results(
        docs,
        doc_results,
        lambda result: {
            "removed_lines": F.coalesce(result["removed_lines"], F.array())
        },
    )
    lines_col = corpus.unique_column_name(annotated, "lines")
    n_removed = F.size("removed_lines").cast("long")
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), F.col("removed_lines")["line_no"]
    )
    cleaned = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get(lines_col, line_no)), "\n"
    )
    return (
        annotated.withColumn(
            lines_col,
            with_pushdown_barrier(F.when(n_removed > 0, F.split("text", "\n"))),
        )
        .withColumns(
            {
                "n_removed": n_removed,
                "text": F.when(n_removed > 0, cleaned).otherwise(F.col("text")),
            }
        )
        .drop(lines_col)
    )

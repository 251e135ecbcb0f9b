"""Detect benchmark contamination in training documents using only built-in Spark functions.

The benchmark n-grams go into a bounded-size hash set, which is broadcast. Every window of every document is
probed against it without a shuffle. Only the windows that pass are converted to strings and verified against
the actual n-grams.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollcast.functions.planning import with_pushdown_barrier
from tollcast.llm import corpus
from tollcast.llm.hash_filter import HASH_BITS, prefilter_by_hash
from tollcast.llm.scratch import materialize_result
from tollcast.operators.lookup import LookupTable
from tollcast.session import materialize

# Non-alphanumeric ASCII characters separate words; all non-ASCII characters are word characters.
# Java uses a lookup table for individually listed characters, which is several times faster than testing ranges.
_SEPARATORS = "".join(
    f"\\x{code_point:02x}" for code_point in range(128) if not chr(code_point).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, hash_bits: int = HASH_BITS
) -> DataFrame:
    """Flag the words in each document that are part of a `window`-word n-gram from a benchmark item.

    `benchmark` has `item_id` and `text`. Matching is case-insensitive for A-Z only. An item shorter than `window`
    is a single n-gram, and a null or wordless item has none. The added columns are:

    * `n_words`, and `n_hit`, the number of flagged words; both are 0 for a null or empty text;
    * `spans`, the maximal runs of flagged words, as zero-based word offsets `start` (inclusive) and `end` (exclusive);
    * `item_ids`, the sorted distinct ids of matched items; an item with a null id flags words but is not listed;
    * `contaminated`, whether any word is flagged.

    The broadcast set keeps `hash_bits` bits of each hash. Using fewer bits sends more windows to verification but
    does not change the result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    ngrams = materialize(_build_ngram_index(benchmark, window))
    lengths = sorted(
        row.length for row in ngrams.select("length").distinct().collect()
    ) or [window]
    candidates = _find_candidate_windows(
        docs, ngrams.select("hash"), lengths, hash_bits
    )
    hits = LookupTable(ngrams.select("ngram", "item_ids"), ["ngram"]).join(
        candidates, "inner"
    )
    window_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    doc_results = hits.groupBy(*corpus.DOC_KEY).agg(
        _sorted_union(window_positions).alias("marked"),
        _sorted_union(F.col("item_ids")).alias("item_ids"),
    )

    def build_columns(result: Column) -> dict[str, Column]:
        hit_positions = F.coalesce(result["marked"], F.array())
        return {
            "n_hit": F.size(hit_positions).cast("long"),
            "spans": _positions_to_spans(hit_positions),
            "item_ids": F.coalesce(result["item_ids"], F.array()),
            "contaminated": result.isNotNull(),
        }

    with_word_counts = docs.withColumn(
        "n_words", F.regexp_count(corpus.text(), F.lit(_WORD_PATTERN)).cast("long")
    )
    return corpus.join_doc_results(
        with_word_counts,
        materialize_result(doc_results, "contamination"),
        build_columns,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram, preserving the input schema."""
    return corpus.restore_original_rows(
        find_contamination(corpus.pack_original_rows(docs), benchmark, window).filter(
            "NOT contaminated"
        )
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Run `find_contamination` and remove each flagged word and its trailing separators from `text`."""
    annotated = find_contamination(docs, benchmark, window)
    # Segment 0 is the text before the first word; segment i + 1 is word i with its trailing separators.
    segments = F.concat(
        F.array(F.regexp_extract(corpus.text(), f"^[{_SEPARATORS}]*", 0)),
        F.regexp_extract_all(
            corpus.text(), F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0
        ),
    )
    segments_col = corpus.unique_column_name(annotated, "segments")
    starts = F.array_prepend(F.transform("spans", lambda span: span["end"] + 1), 0)
    ends = F.array_append(
        F.transform("spans", lambda span: span["start"] + 1), F.size(segments_col)
    )
    clean_segments = F.flatten(
        F.zip_with(
            starts,
            ends,
            lambda start, end: F.slice(segments_col, start + 1, end - start),
        )
    )
    return (
        annotated.withColumn(
            segments_col, with_pushdown_barrier(F.when(F.col("contaminated"), segments))
        )
        .withColumn(
            "text",
            F.when(F.col("contaminated"), F.array_join(clean_segments, "")).otherwise(
                F.col("text")
            ),
        )
        .drop(segments_col)
    )


def _tokenize_words(text: Column) -> Column:
    # `lower` is much faster than `translate`, but would also lowercase non-ASCII letters.
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _build_ngram_index(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct `ngram` with its `length` in words, its `hash`, and the `item_ids` that contain it."""
    items = benchmark.select(
        "item_id", with_pushdown_barrier(_tokenize_words(corpus.text())).alias("words")
    ).filter(F.size("words") > 0)
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    )
    words = F.slice("words", F.col("start"), window)
    ngram = [
        F.array_join(words, " ").alias("ngram"),
        F.size(words).alias("length"),
        F.xxhash64(words).alias("hash"),
    ]
    return (
        items.withColumn("start", starts)
        .groupBy(*ngram)
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _find_candidate_windows(
    docs: DataFrame, hashes: DataFrame, lengths: list[int], hash_bits: int
) -> DataFrame:
    """Return the document windows of the given `lengths` that pass the prefilter built from `hashes`."""
    words = F.slice("words", F.col("start") + 1, F.col("length"))
    windows = (
        docs.select(*corpus.doc_key(), corpus.text().alias("text"))
        .select(
            *corpus.DOC_KEY,
            with_pushdown_barrier(_tokenize_words(F.col("text"))).alias("words"),
        )
        .withColumn("length", F.explode(F.lit(lengths)))
        .filter(F.size("words") >= F.col("length"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
        )
    )
    candidates = prefilter_by_hash(
        windows.withColumn("hash", F.xxhash64(words)), F.col("hash"), hashes, hash_bits
    )
    return candidates.select(
        *corpus.DOC_KEY, "start", "length", F.array_join(words, " ").alias("ngram")
    )


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into maximal half-open spans."""
    firsts = F.filter(
        positions, lambda position, i: ~F.get(positions, i - 1).eqNullSafe(position - 1)
    )
    lasts = F.filter(
        positions, lambda position, i: ~F.get(positions, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        firsts,
        lasts,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )

"""Predefined corpus reports over a data directory containing the `documents`, `labels` and `benchmark` tables.

Each report applies one operator to all documents and returns one row per document. Large outputs, such as texts and
token ids, are reported as digests so that runs can be compared without storing the full values.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.llm import (
    bpe,
    corpus,
    decontamination,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    toxicity,
)
from tollcast.llm.line_dedup import dedup_lines
from tollcast.llm.scratch import materialize_result
from tollcast.llm.substring_dedup import dedup_substrings
from tollcast.llm.tables import read_benchmark, read_documents, read_labels
from tollcast.llm.token_counts import TokenCountCache
from tollcast.llm.tokenizer_files import resolve_tokenizer_path
from tollcast.session import new_run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
NUM_SHARDS = 8

CONTAMINATION_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), ahead AS (
    SELECT row_no, is_item, id, start,
           list(word) OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT row_no, is_item, id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)
), item_windows AS (
    SELECT id AS item_id, len(words) AS length, words AS ngram FROM ahead WHERE is_item AND (start = 0 OR length = 10)
), windows AS (
    SELECT row_no, length, start, words[1 : length] AS ngram
    FROM ahead JOIN (SELECT DISTINCT length FROM item_windows) ON length <= len(words) WHERE NOT is_item
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT row_no, item_id::VARCHAR AS item, unnest(range(start, start + length)) AS word_no
          FROM windows JOIN item_windows USING (length, ngram))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.row_no IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON hits.row_no = texts.row_no WHERE NOT is_item
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains of each document after removing 50-byte substrings that occur in an earlier document."""
    return dedup_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it meets the thresholds for its language and source."""
    metrics_df = materialize_result(
        quality_rules.measure(read_documents(spark, data_dir)).drop("text"), "measures"
    )
    return quality_rules.apply_quality_rules(metrics_df).select(
        "doc_id",
        *quality_rules.METRIC_COLUMNS,
        "base_failed",
        "kept",
        F.array_join("failed_signals", ",").alias("failed")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a byte-level network, holding out a fifth of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = _assign_fold(5) == 0
    network = quality_classifier.train_quality_network(
        docs, read_labels(spark, data_dir).filter(~held_out)
    )
    scored_df = quality_classifier.score_quality(docs, network)
    return _select_predictions(
        scored_df, held_out, "quality_score", quality_classifier.THRESHOLD
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in 10-grams shared with benchmark items, and which items match."""
    contamination_df = decontamination.find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to token ids and decode it back to text."""
    vocabulary = bpe.read_vocabulary(resolve_tokenizer_path(TOKENIZER_FILE))
    return bpe.round_trip(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _ids_digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that have a Jaccard similarity of at least 0.8 with an earlier line."""
    deduped_df = dedup_lines(read_documents(spark, data_dir))
    return deduped_df.select("doc_id", "n_removed", "removed_lines", "text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity after spelling normalization, holding out a third of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = _assign_fold(3) == 1
    model = toxicity.train_toxicity_model(
        docs, read_labels(spark, data_dir).filter(~held_out)
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, model), held_out, "toxicity", toxicity.THRESHOLD
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash over 3-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def cached_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document using a new digest-keyed cache, and flag documents over the 512-token context."""
    cache = TokenCountCache(
        spark,
        new_run_dir(spark, "token-counts"),
        resolve_tokenizer_path(TOKENIZER_FILE),
    )
    docs = read_documents(spark, data_dir).withColumn(
        "n_bytes", F.octet_length(corpus.text_bytes()).cast("long")
    )
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return cache.count_tokens(docs).select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight shards of near-equal byte size and report each document's shard and slot."""
    sharded_df = sharding.assign_shards(read_documents(spark, data_dir), NUM_SHARDS)
    return sharding.write_shards(sharded_df, new_run_dir(spark, "shards")).select(
        "doc_id",
        "size",
        F.crc32(corpus.text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _select_predictions(
    scored_df: DataFrame, held_out: Column, score_col: str, threshold: float
) -> DataFrame:
    """Select scores and binary predictions. A document with a null id has no fold, so it is not held out."""
    return scored_df.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(score_col).alias("score"),
        (F.col(score_col) >= threshold).cast("int").alias("predicted"),
    )


def _ids_digest(token_ids: Column) -> Column:
    """Return the SHA-256 digest of the token ids encoded as little-endian 32-bit integers."""

    def hash_token_ids(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(np.asarray(ids.values, "<u4")).hexdigest()
                for ids in batch
            ],
            pa.string(),
        )

    return F.arrow_udf(hash_token_ids, "string")(token_ids)

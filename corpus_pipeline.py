"""Corpus preprocessing pipeline: toxicity filtering, line and document deduplication, decontamination, BPE encoding.

Every stage takes `(spark, docs, data_dir)` and consumes the full output of the previous stage. All but the last
preserve their input columns. Null or empty texts contain no words, so they pass the toxicity, line deduplication and
decontamination stages, and near-duplicate removal keeps only one of them. That stage also removes duplicate rows.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.llm import bpe, corpus, decontamination, line_dedup, simhash, toxicity
from tollcast.llm.queries import TOKENIZER_FILE
from tollcast.llm.scratch import Scratch, materialize_result
from tollcast.llm.tables import read_benchmark, read_documents, read_labels
from tollcast.llm.tokenizer_files import resolve_tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop those whose deobfuscated text scores 0.7 or more."""
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity_model(docs, read_labels(spark, data_dir))
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near duplicates of earlier lines, drop documents that lose all their words, and recompute `n_chars`."""
    deduplicated_df = line_dedup.drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (3-word shingles, linked at Hamming distance <= 2)."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return decontamination.drop_contaminated(docs, read_benchmark(spark, data_dir))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each `doc_id` with its `token_ids`, `n_tokens` and whether decoding reproduces the original text."""
    vocabulary = bpe.read_vocabulary(resolve_tokenizer_path(TOKENIZER_FILE))
    return bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == corpus.text()).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing each result as Parquet for the next stage to read."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with Scratch(spark, "corpus-stages") as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir), "corpus-tokens")

"""Fit a classifier on a bounded sample of labelled texts."""

import pickle
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollcast.llm import corpus

Parameters = TypeVar("Parameters")


def draw_stratified_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    rows_per_class: int,
    bytes_per_class: int,
) -> DataFrame:
    """Sample distinct rows of untruncated `text` and `class` by id hash, so the result is independent of partitioning.

    Classes 0 and 1 each contribute at most `rows_per_class` texts. If they exceed `bytes_per_class`, the longest
    are dropped. Null labels, labels other than 0 or 1, ids with conflicting labels, and empty texts are ignored.
    """
    classes = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias("class"),
            F.max(label_col).alias("highest"),
        )
        .filter(F.col("class") == F.col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_ids = _limit_per_class(
        classes.select("doc_id", "class"), "doc_id", rows_per_class
    )
    examples = (
        docs.select("doc_id", corpus.text().alias("text"))
        .join(F.broadcast(sampled_ids), "doc_id")
        .filter(F.col("text") != "")
        .select("text", "class")
        .distinct()
    )
    size = F.octet_length("text")
    return (
        _limit_per_class(examples, "text", rows_per_class)
        .withColumn(
            "bytes_so_far",
            F.sum(size).over(Window.partitionBy("class").orderBy(size, "text")),
        )
        .filter(F.col("bytes_so_far") <= bytes_per_class)
        .select("text", "class")
    )


def fit_on_sample(
    sample: DataFrame, fit: Callable[[pa.Array, np.ndarray], Parameters]
) -> Parameters:
    """Run `fit` on the sample's texts and classes in one task and collect only its result, which must be plain data."""

    def fit_sorted(table: pa.Table) -> pa.Table:
        table = table.sort_by([("text", "ascending"), ("class", "ascending")])
        params = fit(table["text"].combine_chunks(), table["class"].to_numpy())
        corpus.release_memory()
        return pa.table({"fitted": [pickle.dumps(params)]})

    results = sample.groupBy().applyInArrow(fit_sorted, "fitted binary").collect()
    return (
        pickle.loads(results[0].fitted)
        if results
        else fit(pa.array([], pa.string()), np.zeros(0, np.int32))
    )


def _limit_per_class(df: DataFrame, key: str, limit: int) -> DataFrame:
    negatives, positives = (
        df.filter(F.col("class") == label).orderBy(F.xxhash64(key), key).limit(limit)
        for label in (0, 1)
    )
    return negatives.union(positives)

"""Quality rules with adaptive thresholds computed from the corpus, per language and source.

Typical word length and symbol frequency vary by language (German vs. English) and source (forum vs. code site), so no
signal has a fixed cutoff. Each signal gets a quantile sketch per language and source, and a document fails if it is an
outlier by its group's interquartile range (IQR). Unlike a percentile cutoff, this drops nothing from a clean group.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollcast.llm import corpus, quantile_sketch
from tollcast.operators.lookup import LookupTable
from tollcast.session import materialize

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

GROUP_COLUMNS = ("lang", "source")

_SYMBOLS = b"#*$%&|<>"
# Bytes excluded when counting word characters: ASCII whitespace and UTF-8 continuation bytes.
_IGNORED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_MIN_WORDS = 50
_MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Signal:
    """A metric normalized by word count. `least_spread` is a floor on the IQR, e.g. for when both quartiles are 0."""

    name: str
    measure: str
    least_spread: float
    low_is_bad: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.measure, "n_words")


SIGNALS = (
    Signal("word_length", "word_chars", 0.5, low_is_bad=True),
    Signal("symbols", "n_symbols", 0.03),
    Signal("duplicate_lines", "n_dup_lines", 0.007),
    Signal("repeated_words", "n_repeat_words", 0.1),
)


def measure(docs: DataFrame) -> DataFrame:
    """Add `METRIC_COLUMNS`, computed over each full text, and `base_failed`. Metrics are 0 for null or empty text.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. `n_symbols` counts the
    characters `#*$%&|<>`. `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words`
    counts words covered by trigrams that occur more than once. `base_failed` is true if a text has fewer than 50
    words or more than half of them are repeated; its ratios are then not representative of its group.
    """
    metrics_udf = corpus.block_udf(
        _measure_block, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    )
    n_words = F.col("n_words")
    base_failed = (n_words < _MIN_WORDS) | (
        100 * F.col("n_repeat_words") > _MAX_REPEAT_PERCENT * n_words
    )
    return corpus.expand_struct(docs, metrics_udf(corpus.text_bytes())).withColumn(
        "base_failed", base_failed
    )


def sketch_signals(
    metrics_df: DataFrame, groups: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Build a quantile sketch per `group` and `signal`. Results can be unioned to cover multiple sets of documents."""
    signals = F.array(
        *(
            F.struct(F.lit(signal.name).alias("signal"), signal.value.alias("value"))
            for signal in SIGNALS
        )
    )
    values = metrics_df.filter("NOT base_failed").select(
        _group(groups).alias("group"), F.inline(signals)
    )
    return quantile_sketch.build_sketches(values, ["group", "signal"], "value")


def compute_thresholds(
    sketches: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Compute the quartiles and the `low` and `high` thresholds per `group` and `signal`.

    Thresholds lie `iqr_multiplier` IQRs beyond the quartiles. A group with fewer than `min_documents` falls back to
    the merged sketches of its language, then of the whole corpus. `basis` is the prefix of `group` whose sketch was
    used.
    """
    sketches = materialize(sketches)
    group = F.col("group")
    prefixes = F.explode(
        F.transform(
            F.sequence(F.lit(0), F.size(group)), lambda depth: F.slice(group, 1, depth)
        )
    )
    merged = quantile_sketch.merge(
        sketches.withColumn("basis", prefixes), ["basis", "signal"]
    )
    quartiles = quantile_sketch.estimate_quantiles(
        merged, ["basis", "signal"], {"q1": 0.25, "q3": 0.75}
    )
    eligible_quartiles = quartiles.filter(
        (F.col("count") >= min_documents) | (F.size("basis") == 0)
    )
    candidates = (
        sketches.select("group", "signal").distinct().withColumn("basis", prefixes)
    )
    group_quartiles = (
        LookupTable(materialize(eligible_quartiles), ["basis", "signal"])
        .join(candidates, "inner")
        .groupBy("group", "signal")
        .agg(F.max_by(F.struct("basis", "q1", "q3"), F.size("basis")).alias("best"))
        .select("group", "signal", "best.*")
    )
    min_iqr = F.coalesce(
        *(
            F.when(F.col("signal") == signal.name, signal.least_spread)
            for signal in SIGNALS
        )
    )
    margin = iqr_multiplier * F.greatest(F.col("q3") - F.col("q1"), min_iqr)
    has_lower_bound = F.col("signal").isin(
        [signal.name for signal in SIGNALS if signal.low_is_bad]
    )
    lower_bound = F.when(has_lower_bound, F.col("q1") - margin).otherwise(0.0)
    return group_quartiles.withColumns(
        {"low": lower_bound, "high": F.col("q3") + margin}
    )


def apply_quality_rules(
    metrics_df: DataFrame,
    thresholds: DataFrame | None = None,
    groups: Sequence[str] = GROUP_COLUMNS,
) -> DataFrame:
    """Add `failed_signals` and `kept`, which is true if the document passes every signal and the base rules.

    `thresholds` is the output of `compute_thresholds` and is computed from `metrics_df` by default. A null language
    or source is treated as a regular group value. Bounds are inclusive, and a document whose group has no thresholds
    passes every signal.
    """
    if thresholds is None:
        thresholds = compute_thresholds(sketch_signals(metrics_df, groups))
    group_col = corpus.unique_column_name(metrics_df, "group")
    bounds_col = corpus.unique_column_name(metrics_df, "bounds")
    bounds_by_signal = F.map_from_entries(
        F.collect_list(F.struct("signal", F.struct("low", "high")))
    )
    group_bounds = materialize(
        thresholds.groupBy("group").agg(bounds_by_signal).toDF(group_col, bounds_col)
    )
    keyed_df = metrics_df.select(
        _group(groups).alias(group_col), F.struct("*").alias("row")
    )

    def flag_if_failed(signal: Signal) -> Column:
        bounds = F.try_element_at(bounds_col, F.lit(signal.name))
        return F.when(~signal.value.between(bounds["low"], bounds["high"]), signal.name)

    return (
        LookupTable(group_bounds, [group_col])
        .join(keyed_df)
        .select("row.*", bounds_col)
        .withColumn(
            "failed_signals", F.array_compact(F.array(*map(flag_if_failed, SIGNALS)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_signals") == 0))
        .drop(bounds_col)
    )


def drop_low_quality_documents(
    docs: DataFrame, groups: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Return the documents that pass `apply_quality_rules`, with their original columns.

    Metrics are computed twice, but the text is never shuffled.
    """
    return corpus.restore_original_rows(
        apply_quality_rules(
            measure(corpus.pack_original_rows(docs, *groups)), groups=groups
        ).filter("kept")
    )


def _group(groups: Sequence[str]) -> Column:
    """Build a null-safe join key: an array of the group columns, from coarsest to finest."""
    return F.array(*(F.col(name).cast("string") for name in groups))


def _measure_block(texts: pa.Array) -> pa.Array:
    counts = np.array([_measure_text(text) for text in texts.to_pylist()], np.int64)
    return pa.StructArray.from_arrays(list(counts.T), METRIC_COLUMNS)


def _measure_text(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = (
        [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
        if len(counts) < len(trigrams)
        else []
    )
    return (
        len(words),
        len(text.translate(None, _IGNORED_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        sum(
            min(start - prev_start, 3)
            for prev_start, start in zip([-3, *repeat_starts], repeat_starts)
        ),
    )

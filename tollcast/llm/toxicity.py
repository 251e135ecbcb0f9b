"""Toxicity scoring that is robust to obfuscated spelling.

Each text is first deobfuscated (see `deobfuscation`). Its words are then matched against a lexicon of word stems,
learned from labelled documents in any language, and a logistic regression converts the match count and the text
length into a score.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollcast.llm import corpus
from tollcast.llm.char_model import train_char_model
from tollcast.llm.deobfuscation import deobfuscate_block
from tollcast.llm.labelled_sample import draw_stratified_sample, fit_on_sample

THRESHOLD = 0.7

_STEM_LENGTHS = range(3, 13)
# A stem must be this many times more frequent in toxic texts, with a log-likelihood ratio unlikely to occur by chance.
_MIN_RATE_RATIO = 20
_MIN_LOG_LIKELIHOOD_RATIO = 9.0
# Prefer the longer of two stems with similar scores, as it is less likely to cause false positives.
_STEM_LENGTH_BONUS = 1.03
_RIDGE_PENALTIES = np.array([0.01, 0.05, 5.0])


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon-based toxicity classifier.

    `stems` match word prefixes, or whole words if they end in a space. `weights` are the coefficients for the
    output of `_extract_features`.
    """

    char_costs: np.ndarray
    stems: tuple[str, ...]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(
                _extract_features(deobfuscate_block(texts, self.char_costs), self.stems)
                @ self.weights
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 2048,
    bytes_per_class: int = 16 << 20,
) -> ToxicityModel:
    """Train the character model on all `docs`, then fit stems and weights on a sample stratified by `labels.toxic`.

    The sample is bounded by `rows_per_class` and `bytes_per_class`, and both classes are weighted equally.
    Without any labelled text the model has no stems and scores everything 0.5.
    """
    costs = train_char_model(docs)
    sample = draw_stratified_sample(
        docs, labels, "toxic", rows_per_class, bytes_per_class
    )
    return ToxicityModel(
        costs, *fit_on_sample(sample, partial(_fit_stems_and_weights, costs=costs))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` score from 0 to 1, based only on the full text. Null and empty texts count as zero matches."""
    return docs.withColumn(
        "toxicity", corpus.block_udf(model.scores, "double")(corpus.text())
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below `threshold`, with their original columns."""
    return corpus.restore_original_rows(
        score_toxicity(corpus.pack_original_rows(docs), model).filter(
            F.col("toxicity") < threshold
        )
    )


def _fit_stems_and_weights(
    texts: pa.Array, toxic: np.ndarray, costs: np.ndarray
) -> tuple[tuple[str, ...], np.ndarray]:
    deobfuscated = pa.chunked_array(
        [deobfuscate_block(block, costs) for block in corpus.iter_blocks(texts)],
        pa.string(),
    ).combine_chunks()
    stems = _learn_stems(deobfuscated, toxic == 1)
    return stems, _fit_logistic(_extract_features(deobfuscated, stems), toxic)


def _extract_features(deobfuscated: pa.Array, stems: tuple[str, ...]) -> np.ndarray:
    """Return one feature row per text: an intercept term, log1p(stem matches) and log1p(byte length / 1,000)."""
    match_counts = np.zeros(len(deobfuscated))
    if stems:
        padded = pc.binary_join_element_wise(
            " ", pc.replace_substring(deobfuscated, " ", "  "), " ", ""
        )
        match_counts = pc.count_substring_regex(
            padded, f" (?:{'|'.join(stems)})"
        ).to_numpy()
    return np.column_stack(
        [
            np.ones(len(match_counts)),
            np.log1p(match_counts),
            np.log1p(corpus.byte_lengths(deobfuscated) / 1000),
        ]
    )


def _learn_stems(deobfuscated: pa.Array, toxic: np.ndarray) -> tuple[str, ...]:
    """Greedily select stems by descending score, keeping those that remain significant on words not yet matched."""
    words, counts = _count_word_contexts(deobfuscated, toxic)
    if not counts.any(axis=1).all():
        return ()
    class_priors = counts.sum(axis=1, keepdims=True) / counts.sum()

    candidates = []
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words, 0, length).dictionary_encode()
        stem_ids = stems.indices.to_numpy()
        llr = _log_likelihood_ratio(
            np.stack([np.bincount(stem_ids, class_counts) for class_counts in counts]),
            class_priors,
        )
        significant_words = np.flatnonzero(llr[stem_ids] >= _MIN_LOG_LIKELIHOOD_RATIO)
        for stem_id in np.unique(stem_ids[significant_words]):
            stem = stems.dictionary[stem_id].as_py()
            if len(stem) == length:
                score = llr[stem_id] * _STEM_LENGTH_BONUS ** len(stem.rstrip())
                candidates.append(
                    (
                        -score,
                        stem,
                        significant_words[stem_ids[significant_words] == stem_id],
                    )
                )

    selected, matched = [], np.zeros(len(words), bool)
    for _, stem, word_ids in sorted(candidates):
        if (
            _log_likelihood_ratio(
                counts[:, word_ids[~matched[word_ids]]].sum(axis=1, keepdims=True),
                class_priors,
            )[0]
            >= _MIN_LOG_LIKELIHOOD_RATIO
        ):
            selected.append(stem)
            matched[word_ids] = True
    return tuple(selected)


def _count_word_contexts(
    deobfuscated: pa.Array, toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words, each with a trailing space, and their counts in clean and in toxic texts.

    A word is counted once per distinct following word, so near-duplicates of a toxic document do not inflate
    the counts of its benign words.
    """
    word_lists = pc.split_pattern(deobfuscated, " ")
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    n_words = len(encoded.dictionary)
    class_word_keys = (
        np.repeat(toxic * n_words, word_lists.value_lengths().to_numpy()) + word_ids
    )
    bigrams = np.sort(class_word_keys * n_words + np.roll(word_ids, -1))
    counts = np.bincount(
        bigrams[np.diff(bigrams, prepend=-1) != 0] // max(n_words, 1),
        minlength=2 * n_words,
    )
    return pc.binary_join_element_wise(encoded.dictionary, " ", ""), counts.reshape(
        2, n_words
    )


def _log_likelihood_ratio(counts: np.ndarray, class_priors: np.ndarray) -> np.ndarray:
    """Return the log-likelihood ratio of clean and toxic `counts` against `class_priors`.

    The result is 0 unless the toxic rate is at least `_MIN_RATE_RATIO` times the clean rate.
    """
    expected = np.maximum(counts.sum(axis=0), 1) * class_priors
    clean_rate, toxic_rate = counts / class_priors
    return np.sum(counts * np.log(np.maximum(counts, 1) / expected), axis=0) * (
        toxic_rate >= _MIN_RATE_RATIO * clean_rate
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a class-balanced, ridge-penalised logistic regression using Newton's method with steps capped at 1."""
    weights = np.zeros(features.shape[1])
    sample_weights = len(labels) / 2 / np.bincount(labels)[labels]
    for _ in range(200):
        probs = _sigmoid(features @ weights)
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + np.diag(_RIDGE_PENALTIES)
        step = np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (labels - probs))
            - _RIDGE_PENALTIES * weights,
        )
        weights += step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-8:
            return weights
    raise ArithmeticError("The toxicity curve did not converge.")


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2

"""A character-level n-gram language model trained on every text in the corpus.

The alphabet has 32 symbols: a word boundary, the letters a to z, and five buckets for all other letters. Each symbol is
predicted from the previous three in the same word, so the counts fit a table of 32 ** 4 entries at any corpus size.
"""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tollcast.llm import corpus

NGRAM_ORDER = 4
SYMBOL_BITS = 5
WORD_BOUNDARY = 0
END_OF_TEXT = "\0"

_ALPHABET_SIZE = 1 << SYMBOL_BITS
_NGRAM_TABLE_SIZE = _ALPHABET_SIZE**NGRAM_ORDER
# Cap the cost so that, even in a large corpus, an unseen spelling is not so unlikely that it always gets "restored".
_MAX_COST = 14.0


def _build_symbol_table() -> np.ndarray:
    code_points = np.arange(1 << 16)
    is_letter = np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(len(code_points))
        ]
    )
    table = np.where(is_letter, 27 + code_points % 5, WORD_BOUNDARY)
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table.astype(np.int8)


_SYMBOL_TABLE = _build_symbol_table()


def to_code_points(texts: pa.Array) -> np.ndarray:
    """Convert texts to lowercase NFKC code points, clamped to U+FFFF, with `END_OF_TEXT` after each text."""
    normalized = (
        unicodedata.normalize("NFKC", text).lower().replace(END_OF_TEXT, " ")
        for text in texts.to_pylist()
    )
    joined = END_OF_TEXT.join([*normalized, ""])
    return np.minimum(np.frombuffer(joined.encode("utf-32-le"), "<u4"), 0xFFFF).astype(
        np.uint16
    )


def to_symbols(code_points: np.ndarray) -> np.ndarray:
    return _SYMBOL_TABLE.take(code_points)


def pack_contexts(symbols: np.ndarray) -> np.ndarray:
    """Bit-pack the symbols that precede each position in its word, with the most recent in the lowest bits."""
    contexts = np.zeros(len(symbols), np.int16)
    in_word = symbols[:-1] != WORD_BOUNDARY
    for _ in range(NGRAM_ORDER - 1):
        contexts[1:] = (contexts[:-1] << SYMBOL_BITS | symbols[:-1]) * in_word
    return contexts.astype(np.int32)


def train_char_model(docs: DataFrame) -> np.ndarray:
    """Train the model and return each n-gram's cost in nats, indexed by `context << SYMBOL_BITS | symbol`.

    Each task emits its partial counts once, and Witten-Bell smoothing interpolates with the lower-order models.
    An empty corpus gives a uniform distribution.
    """
    partial_counts = docs.select(corpus.text()).mapInArrow(
        _count_ngrams, "gram long, count long"
    )
    ngrams, totals = (
        column.to_numpy()
        for column in partial_counts.groupBy("gram").sum("count").toArrow().columns
    )
    counts = np.zeros(_NGRAM_TABLE_SIZE)
    counts[ngrams] = totals
    # Treat consecutive word boundaries as one.
    counts[WORD_BOUNDARY] = 0

    probs = np.full((1, _ALPHABET_SIZE), 1 / _ALPHABET_SIZE)
    for context_length in range(NGRAM_ORDER):
        ngram_counts = counts.reshape(
            -1, _ALPHABET_SIZE**context_length, _ALPHABET_SIZE
        ).sum(axis=0)
        n_distinct = np.maximum(
            np.count_nonzero(ngram_counts, axis=1, keepdims=True), 1
        )
        backoff_probs = np.tile(probs, (len(ngram_counts) // len(probs), 1))
        probs = (ngram_counts + n_distinct * backoff_probs) / (
            ngram_counts.sum(axis=1, keepdims=True) + n_distinct
        )
    costs = np.minimum(-np.log(probs.ravel()), _MAX_COST).astype(np.float32)
    costs[WORD_BOUNDARY] = 0
    return costs


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NGRAM_TABLE_SIZE, np.int64)
    for batch in batches:
        for block in corpus.iter_blocks(batch.column(0)):
            symbols = to_symbols(to_code_points(block))
            counts += np.bincount(
                pack_contexts(symbols) << SYMBOL_BITS | symbols,
                minlength=_NGRAM_TABLE_SIZE,
            )
    ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": ngrams, "count": counts[ngrams]})

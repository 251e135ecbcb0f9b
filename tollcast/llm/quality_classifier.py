"""A byte-level convolutional network in NumPy that scores document quality.

Each text is split into overlapping chunks so that every convolution window fits entirely within one chunk. A chunk
passes through a byte embedding, a convolution, global max pooling and a hidden layer to produce a logit. The document
score is the sigmoid of the mean chunk logit. No tokenizer or vocabulary is needed, so one network handles every
language.

Filters can match byte patterns but cannot compare bytes, so they would have to learn repetition separately for each
word. Bytes that repeat a nearby sequence are therefore replaced with a dedicated repeat symbol before embedding.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tollcast.llm import corpus
from tollcast.llm.labelled_sample import draw_stratified_sample, fit_on_sample

THRESHOLD = 0.3

CHUNK_BYTES = 256
FILTER_BYTES = 12

_PADDING, _ECHO, _SYMBOLS = 256, 257, 258
_REPEAT_BYTES = 8
_REPEAT_LOOKBACK = 20

_EMBEDDING_SIZE = 8
_NUM_FILTERS = 32
_HIDDEN_SIZE = 16
# Small enough for a batch's convolution windows to fit in the CPU cache.
_CHUNKS_PER_BATCH = 8

_TEXTS_PER_BATCH = 64
_CHUNKS_PER_TEXT = 2
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.05

Weights = dict[str, np.ndarray]


class Chunks:
    """Overlapping byte chunks of a batch of texts. Text `i` has `counts[i]` chunks, starting at index `firsts[i]`."""

    def __init__(self, texts: pa.Array):
        data, offsets = corpus.flatten_bytes(texts)
        extra_bytes = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        self.counts = 1 - (-extra_bytes // (CHUNK_BYTES - FILTER_BYTES + 1))
        self.firsts = np.cumsum(self.counts) - self.counts
        text_idx = np.repeat(np.arange(len(texts)), self.counts)
        # Space chunks evenly across each text so that only texts shorter than one chunk need padding.
        shifts = (
            (np.arange(len(text_idx)) - self.firsts[text_idx])
            * extra_bytes[text_idx]
            // np.maximum(self.counts[text_idx] - 1, 1)
        )
        self._starts = offsets[text_idx] + shifts
        self._ends = offsets[text_idx + 1]
        self._data = sliding_window_view(
            np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint8)]), CHUNK_BYTES
        )

    def __len__(self) -> int:
        return len(self._starts)

    def __getitem__(self, indices: np.ndarray | slice) -> np.ndarray:
        starts = self._starts[indices]
        ends = self._ends[indices]
        return np.where(
            np.arange(CHUNK_BYTES) < (ends - starts)[:, None],
            self._data[starts],
            np.int16(_PADDING),
        )


@dataclass(frozen=True)
class QualityNetwork:
    weights: Weights

    def scores(self, texts: pa.Array) -> pa.Array:
        chunks, batch_size = Chunks(texts), 256
        batches = (
            mark_repeats(chunks[start : start + batch_size])
            for start in range(0, len(chunks), batch_size)
        )
        logits = np.concatenate([forward(self.weights, batch)[0] for batch in batches])
        return pa.array(
            _sigmoid(
                np.add.reduceat(logits.astype(np.float64), chunks.firsts)
                / chunks.counts
            )
        )


def train_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 2048,
    bytes_per_class: int = 16 << 20,
    steps: int = 500,
) -> QualityNetwork:
    """Train the network with Adam on a stratified sample of documents whose `labels.quality` is 0 or 1.

    The sample is capped by `rows_per_class` and `bytes_per_class`. Classes are weighted equally, and each step
    samples chunks from anywhere in its texts. If there is no labelled text, the network always predicts 0.5.
    """
    sample = draw_stratified_sample(
        docs, labels, "quality", rows_per_class, bytes_per_class
    )
    return QualityNetwork(fit_on_sample(sample, partial(fit, steps=steps)))


def score_quality(docs: DataFrame, network: QualityNetwork) -> DataFrame:
    """Add `quality_score` (0 to 1), based only on the full text. Null or empty text is scored as one padded chunk."""
    return docs.withColumn(
        "quality_score", corpus.block_udf(network.scores, "double")(corpus.text_bytes())
    )


def mark_repeats(chunks: np.ndarray) -> np.ndarray:
    """Replace the last byte of an 8-byte n-gram with `_ECHO` if the n-gram occurs up to 20 bytes earlier in its chunk."""
    ngrams = (
        sliding_window_view(chunks.astype(np.uint8), _REPEAT_BYTES, axis=1)
        .view(np.uint64)[:, :, 0]
        .copy()
    )
    is_repeat = np.zeros(chunks.shape, bool)
    for lag in range(1, _REPEAT_LOOKBACK + 1):
        is_repeat[:, _REPEAT_BYTES - 1 + lag :] |= ngrams[:, lag:] == ngrams[:, :-lag]
    return np.where(is_repeat & (chunks != _PADDING), np.int16(_ECHO), chunks)


def init_weights(rng: np.random.Generator) -> Weights:
    fan_in = FILTER_BYTES * _EMBEDDING_SIZE
    weights = {
        "embedding": rng.normal(0, 0.3, (_SYMBOLS, _EMBEDDING_SIZE)),
        "filters": rng.normal(0, fan_in**-0.5, (_NUM_FILTERS, fan_in)),
        "hidden": rng.normal(0, _NUM_FILTERS**-0.5, (_NUM_FILTERS, _HIDDEN_SIZE)),
        "hidden_bias": np.zeros(_HIDDEN_SIZE),
        "output": np.zeros(_HIDDEN_SIZE),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(weights: Weights, chunks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each chunk's logit, hidden activations, max-pooled filter outputs and their argmax positions."""
    maxima, positions = [], []
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        batch = chunks[start : start + _CHUNKS_PER_BATCH]
        embedded = weights["embedding"].take(batch, axis=0).reshape(len(batch), -1)
        windows = sliding_window_view(embedded, FILTER_BYTES * _EMBEDDING_SIZE, axis=1)[
            :, ::_EMBEDDING_SIZE
        ]
        responses = (
            weights["filters"] @ windows.reshape(-1, windows.shape[2]).T
        ).reshape(_NUM_FILTERS, len(batch), -1)
        max_idx = responses.argmax(axis=2)
        maxima.append(np.take_along_axis(responses, max_idx[:, :, None], 2)[:, :, 0].T)
        positions.append(max_idx.T)
    pooled = np.concatenate(maxima)
    hidden = np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])
    return (
        hidden @ weights["output"] + weights["output_bias"],
        hidden,
        pooled,
        np.concatenate(positions),
    )


def compute_gradients(
    weights: Weights, chunks: np.ndarray, classes: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss. Each text must have the same number of consecutive `chunks`."""
    logits, hidden, pooled, positions = forward(weights, chunks)
    errors = _sigmoid(logits.reshape(len(classes), -1).mean(axis=1)) - classes.astype(
        logits.dtype
    )
    grad_logits = np.repeat(errors, len(chunks) // len(classes)) / len(chunks)
    grad_hidden = np.outer(grad_logits, weights["output"]) * (1 - hidden**2)
    grad_pooled = grad_hidden @ weights["hidden"].T

    # Max pooling backpropagates only to the argmax window.
    max_windows = chunks[
        np.arange(len(chunks))[:, None, None],
        positions[:, :, None] + np.arange(FILTER_BYTES),
    ]
    taps = np.arange(_NUM_FILTERS * FILTER_BYTES).reshape(_NUM_FILTERS, FILTER_BYTES)
    sums = np.bincount(
        (taps * _SYMBOLS + max_windows).ravel(),
        np.repeat(grad_pooled, FILTER_BYTES),
        taps.size * _SYMBOLS,
    )
    grad_tap_symbol = sums.reshape(taps.size, _SYMBOLS).astype(logits.dtype)
    return {
        "embedding": grad_tap_symbol.T @ weights["filters"].reshape(taps.size, -1),
        "filters": (grad_tap_symbol @ weights["embedding"]).reshape(_NUM_FILTERS, -1),
        "hidden": pooled.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": hidden.T @ grad_logits,
        "output_bias": grad_logits.sum(keepdims=True),
    }


def fit(texts: pa.Array, classes: np.ndarray, steps: int) -> Weights:
    rng = np.random.default_rng(0)
    weights = init_weights(rng)
    if not len(texts):
        return weights
    chunks = Chunks(texts)
    inv_freq = 1 / np.bincount(classes)[classes]
    exp_avg = dict.fromkeys(weights, 0.0)
    exp_avg_sq = dict.fromkeys(weights, 0.0)
    for step, batch in enumerate(
        rng.choice(len(texts), (steps, _TEXTS_PER_BATCH), p=inv_freq / inv_freq.sum()),
        1,
    ):
        text_idx = np.repeat(batch, _CHUNKS_PER_TEXT)
        sampled_chunks = mark_repeats(
            chunks[chunks.firsts[text_idx] + rng.integers(chunks.counts[text_idx])]
        )
        learning_rate = _LEARNING_RATE * min(step / 20, 1 - (step - 1) / steps)
        for name, gradient in compute_gradients(
            weights, sampled_chunks, classes[batch]
        ).items():
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
            exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * gradient**2
            update = (
                exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-8)
            )
            weights[name] -= learning_rate * (update + _WEIGHT_DECAY * weights[name])
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2

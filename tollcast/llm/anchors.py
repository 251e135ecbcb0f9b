"""Split texts into pieces so that identical byte windows always fall in pieces with the same key.

A window's anchor is its minimizer: the minimum hash among its substrings of about half its length. It depends only on
the window's bytes, and adjacent windows usually share it. A piece is a run of consecutive windows with the same key.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tollcast.llm import corpus

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_WINDOWS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Pieces:
    """Parallel arrays of each piece's anchor, key, text index, offset in that text, size and start in `data`."""

    anchors: np.ndarray
    keys: np.ndarray
    texts: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray
    data: np.ndarray

    def contents(self, selected: np.ndarray) -> pa.Array:
        """Return the bytes of the `selected` pieces as an Arrow binary array."""
        sizes = self.sizes[selected]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        data = self.data.take(
            np.repeat(self.starts[selected] - bounds[:-1], sizes)
            + np.arange(bounds[-1])
        )
        return pa.Array.from_buffers(
            pa.binary(),
            len(sizes),
            [None, *map(pa.py_buffer, (bounds.astype("i4"), data))],
        )


def split_into_pieces(
    texts: pa.Array, window_size: int, hot_anchors: np.ndarray | None = None
) -> Iterator[Pieces]:
    """Yield batches of pieces covering each `window_size`-byte window once, with at most that many windows per piece.

    The key is the anchor, or the hash of the whole window if the anchor is in the sorted `hot_anchors`. This reduces
    skew by spreading the distinct windows around a very common phrase while keeping identical windows together.
    """
    data, offsets = corpus.flatten_bytes(texts)
    boundaries = np.sort(np.concatenate([offsets, offsets - window_size + 1]))
    for batch_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        batch = data[batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1]
        anchor_size = (window_size + 1) // 2
        keys = minimizers = _rolling_reduce(
            _rolling_hashes(batch, anchor_size),
            window_size - anchor_size + 1,
            lambda a, b, _: np.minimum(a, b),
        )
        split_points = (
            boundaries[
                slice(
                    *np.searchsorted(boundaries, [batch_start, batch_start + len(keys)])
                )
            ]
            - batch_start
        )
        starts, run_lengths = _find_runs(keys, split_points, window_size)
        if (
            hot_anchors is not None
            and (is_hot := isin_sorted(keys[starts], hot_anchors)).any()
        ):
            keys = np.where(
                np.repeat(is_hot, run_lengths),
                _rolling_hashes(batch, window_size),
                keys,
            )
            starts, run_lengths = _find_runs(keys, split_points, window_size)

        text_idx = np.searchsorted(offsets, batch_start + starts, "right") - 1
        in_bounds = batch_start + starts + window_size <= offsets[text_idx + 1]
        starts = starts[in_bounds]
        text_idx = text_idx[in_bounds]
        sizes = run_lengths[in_bounds] + window_size - 1
        yield Pieces(
            minimizers[starts],
            keys[starts],
            text_idx,
            batch_start + starts - offsets[text_idx],
            sizes,
            starts,
            batch,
        )


def isin_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    return sorted_keys.take(np.searchsorted(sorted_keys, keys), mode="clip") == keys


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Bucket keys by their middle bits, since minimizers' high bits are biased and the hash's low bits are weak."""
    return (keys >> 16 & 0xFFFFFFFFFF) % num_buckets


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width at each step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], current_width)
        current_width += step
    return values


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    def combine_hashes(
        left: np.ndarray, right: np.ndarray, current_width: int
    ) -> np.ndarray:
        return left * np.uint64(pow(_HASH_MULTIPLIER, current_width, 2**64)) + right

    return _rolling_reduce(
        data * np.uint64(_HASH_MULTIPLIER), width, combine_hashes
    ).view(np.int64)


def _find_runs(
    keys: np.ndarray, split_points: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of equal keys, also split at `split_points` and every `max_length` keys."""
    is_run_start = np.concatenate([[True], keys[1:] != keys[:-1]])
    is_run_start[split_points] = True
    starts = np.flatnonzero(is_run_start)
    num_chunks = -(-np.diff(starts, append=len(keys)) // max_length)
    starts = np.repeat(
        starts - max_length * (np.cumsum(num_chunks) - num_chunks), num_chunks
    ) + max_length * np.arange(num_chunks.sum())
    return starts, np.diff(starts, append=len(keys))

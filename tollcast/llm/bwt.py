"""Compute Burrows-Wheeler transforms (BWTs) of small shards and merge them by interleave refinement.

A text is an array of symbols in which every string is terminated by `END`. Each terminator is treated as a distinct
symbol that sorts before ordinary symbols and later terminators, so common prefixes never cross string boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

END = 0

MAX_SHARD_SYMBOLS = 1 << 20


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """A BWT and its suffix array: the preceding symbol and start offset of each suffix, in sorted order."""

    symbols: np.ndarray
    suffixes: np.ndarray


def transform(text: np.ndarray) -> BurrowsWheelerTransform:
    """Compute one shard's BWT by prefix doubling, packing as many ranks as fit into each 63-bit sort key."""
    size, is_terminator = len(text), text == END
    if not 0 < size <= MAX_SHARD_SYMBOLS:
        raise ValueError(
            f"A shard must have between 1 and {MAX_SHARD_SYMBOLS} symbols."
        )
    rank = np.where(
        is_terminator,
        np.cumsum(is_terminator) - 1,
        text.astype(np.int64) + np.count_nonzero(is_terminator),
    )
    bits = max(size, int(rank.max())).bit_length()
    ranks_per_key, prefix_length = 63 // bits - 1, 1
    while True:
        keys = np.arange(size)
        for i in range(ranks_per_key):
            shifted_ranks = rank[i * prefix_length :]
            keys[: len(shifted_ranks)] |= shifted_ranks << bits * (ranks_per_key - i)
        keys.sort()
        suffixes = keys & (1 << bits) - 1
        is_new_rank = (keys[1:] ^ keys[:-1]) >= 1 << bits
        if is_new_rank.all():
            return BurrowsWheelerTransform(text[suffixes - 1], suffixes)
        rank[suffixes[0]], rank[suffixes[1:]] = 0, np.cumsum(is_new_rank)
        prefix_length *= ranks_per_key


def merge(
    shards: Sequence[BurrowsWheelerTransform], max_lcp: int
) -> tuple[BurrowsWheelerTransform, np.ndarray]:
    """Return the BWT and longest common prefix (LCP) array of the shards' concatenated texts.

    Both are exact up to `max_lcp` symbols: LCP values are capped at `max_lcp`, and suffixes that match that
    far remain in shard order. The merge needs neither suffix comparisons nor the original texts.

    Uses the method of Holt and McMillan (2014). The interleave maps each merged row to a shard row and is
    initially sorted by first symbol. Each pass stably sorts the rows by BWT symbol, extending the sorted
    prefix by one symbol. Adjacent rows that came from different blocks form a new block boundary,
    and the pass number is their LCP. As in Egidi and Manzini (2017), singleton blocks are
    final and are skipped in later passes.
    """
    sizes = [len(shard.symbols) for shard in shards]
    offsets = np.cumsum(sizes) - sizes
    symbols = np.concatenate([shard.symbols for shard in shards])
    num_symbols = len(symbols)
    num_terminators = np.count_nonzero(symbols == END)
    # LF mapping: for each row, the row in the same shard whose suffix starts one symbol earlier.
    lf_mapping = np.empty(num_symbols, np.int32)
    for offset, shard in zip(offsets, shards, strict=True):
        lf_mapping[offset + np.argsort(shard.symbols, kind="stable")] = np.arange(
            offset, offset + len(shard.symbols)
        )

    interleave = lf_mapping[np.argsort(symbols, kind="stable")]
    lcp = np.full(num_symbols + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[:num_terminators] = lcp[np.cumsum(np.bincount(symbols))] = 0
    sources = targets = np.arange(num_symbols)
    for prefix_length in range(1, max_lcp):
        is_block_start = lcp.take(sources) < prefix_length
        rows = interleave.take(sources)
        sort_order = np.argsort(symbols.take(rows), kind="stable")
        # Terminator rows sort first and never move.
        num_fixed = np.searchsorted(targets, num_terminators)
        interleave[targets[num_fixed:]] = lf_mapping.take(rows).take(
            sort_order[num_fixed:]
        )
        block_ids = np.cumsum(is_block_start, dtype=np.int32).take(sort_order)
        is_new_boundary = (block_ids[1:] != block_ids[:-1]) & (
            lcp.take(targets[1:]) == max_lcp
        )
        lcp[targets[1:][is_new_boundary]] = prefix_length

        is_active = ~(is_block_start & np.append(is_block_start[1:], True))
        sources = sources.compress(is_active)
        targets = targets.compress(is_active.take(sort_order))
        if not len(sources):
            break
    suffixes = np.concatenate(
        [offset + shard.suffixes for offset, shard in zip(offsets, shards, strict=True)]
    )
    return BurrowsWheelerTransform(symbols[interleave], suffixes[interleave]), lcp[:-1]

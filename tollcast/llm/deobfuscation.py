"""Restore obfuscated words, such as `1d10t`, `i d i o t` and `iiidiooot`, with a noisy-channel model.

Each text becomes a lattice with one position per character. The candidates at a position are to keep the character,
substitute a lookalike letter, or drop it if it is a repeat or an inserted separator. Each candidate has a channel
cost, and the Viterbi algorithm finds the path with the lowest combined channel and language model cost.

Most positions have one candidate, and after three of those all paths converge to the same state. The lattice
therefore splits into short independent segments, and all segments in a block are decoded in one vectorized pass.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tollcast.llm import char_model, corpus
from tollcast.llm.char_model import WORD_BOUNDARY, END_OF_TEXT, NGRAM_ORDER, SYMBOL_BITS

# Maps each leetspeak character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "€": "e",
}

# Channel costs in nats: the negative log-likelihood of the observed character given the intended one.
_LOOKALIKE_COST = 1.0
_PUNCTUATION_BESIDE_LETTER_COST = 3.0
_DOUBLED_LETTER_COST = 5.0
_ELONGATED_LETTER_COST = 0.1
_INSERTED_PUNCTUATION_COST = 2.0
_SPACED_OUT_COST = 0.1
_ONE_LETTER_WORDS_COST = 2.0

# Candidate indices at each position: 0 keeps the character, 1 and 2 are lookalikes, and 3 drops it.
_DROP = 3
_NO_SYMBOL = -1
_SPACE = ord(" ")
_STATE_BITS = SYMBOL_BITS * (NGRAM_ORDER - 1)
_MAX_SEGMENT_LENGTH = 512


def _build_lookalike_table() -> np.ndarray:
    table = np.zeros((2, 1 << 16), np.uint8)
    for char, letters in LOOKALIKES.items():
        table[: len(letters), ord(char)] = list(letters.encode())
    return table


_LOOKALIKE_TABLE = _build_lookalike_table()


def deobfuscate(docs: DataFrame, costs: np.ndarray) -> DataFrame:
    """Add a `restored` column with the most likely words under the model `costs`, lowercased and single-spaced.

    Numbers and punctuation are not treated as words. A null or empty text gives an empty string.
    """
    deobfuscate_udf = corpus.block_udf(
        lambda texts: deobfuscate_block(texts, costs), "string"
    )
    return docs.withColumn("restored", deobfuscate_udf(corpus.text()))


def deobfuscate_block(texts: pa.Array, costs: np.ndarray) -> pa.Array:
    """Deobfuscate one block of texts; see `deobfuscate`."""
    code_points, elongated = _collapse_repeats(char_model.to_code_points(texts))
    symbols = char_model.to_symbols(code_points)
    positions, candidates, channel_costs = _build_lattice(
        code_points, symbols, elongated
    )

    # Segments longer than 512 positions are decoded in chunks, each starting from the context in the observed text.
    indices = np.arange(len(positions))
    segment_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, indices, 0)
    )
    starts = np.flatnonzero((indices - segment_starts) % _MAX_SEGMENT_LENGTH == 0)
    emitted = np.where(
        candidates == _NO_SYMBOL, _NO_SYMBOL, char_model.to_symbols(candidates)
    )
    best_path = viterbi(
        emitted,
        channel_costs,
        starts,
        char_model.pack_contexts(symbols)[positions[starts]],
        costs,
    )

    result = np.where(
        (symbols != WORD_BOUNDARY) | (code_points == ord(END_OF_TEXT)),
        code_points,
        _SPACE,
    ).astype("<i4")
    changed = np.flatnonzero(best_path)
    result[positions[changed]] = candidates[changed, best_path[changed]]
    result = result[result != _NO_SYMBOL]
    result = result[(result != _SPACE) | (_lag(result) != _SPACE)]
    restored = result.tobytes().decode("utf-32-le").split(END_OF_TEXT)[:-1]
    return pa.array([text.strip() for text in restored], pa.string())


def viterbi(
    emitted: np.ndarray,
    channel_costs: np.ndarray,
    starts: np.ndarray,
    contexts: np.ndarray,
    costs: np.ndarray,
) -> np.ndarray:
    """Return each position's candidate index on the lowest-cost path through its segment.

    `emitted` and `channel_costs` give each candidate's symbol (negative for none) and cost (infinite if disallowed).
    `starts` gives each segment's first position, and `contexts` its initial language model state.
    """
    lengths = np.diff(starts, append=len(emitted))
    segment = np.arange(len(starts))
    state = contexts
    cost = np.zeros(len(starts))
    active, backpointers = segment, []
    for step in range(lengths.max(initial=0)):
        source, candidate = np.nonzero(
            np.isfinite(channel_costs[starts[segment[active]] + step])
        )
        source = active[source]
        segment, state = segment[source], state[source]
        position = starts[segment] + step
        symbol = emitted[position, candidate]
        ngram = state << SYMBOL_BITS | np.maximum(symbol, 0)
        cost = (
            cost[source]
            + channel_costs[position, candidate]
            + np.where(symbol < 0, 0, costs[ngram])
        )
        state = np.where(
            symbol < 0,
            state,
            np.where(symbol == WORD_BOUNDARY, 0, ngram % (1 << _STATE_BITS)),
        )

        # Keep only the lowest-cost path into each state, or the lowest-cost path overall at the end of a segment.
        ended = lengths[segment] == step + 1
        group_keys = segment << _STATE_BITS | np.where(ended, 0, state)
        order = np.lexsort((cost, group_keys))
        best = order[np.diff(group_keys[order], prepend=-1) != 0]
        segment = segment[best]
        state = state[best]
        cost = cost[best]
        active = np.flatnonzero(~ended[best])
        backpointers.append(
            (position[best], candidate[best], source[best], np.flatnonzero(ended[best]))
        )

    best_path = np.zeros(len(emitted), np.int64)
    paths = np.zeros(0, np.int64)
    for position, candidate, source, ended_paths in reversed(backpointers):
        paths = np.concatenate([paths, ended_paths])
        best_path[position[paths]] = candidate[paths]
        paths = source[paths]
    return best_path


def _lag(values: np.ndarray, offset: int = 1) -> np.ndarray:
    """Return the value `offset` positions earlier. Wraparound is safe because every block ends with `END_OF_TEXT`."""
    return np.roll(values, offset)


def _lead(values: np.ndarray, offset: int = 1) -> np.ndarray:
    return np.roll(values, -offset)


def _may_be_letter(code_points: np.ndarray) -> np.ndarray:
    return (char_model.to_symbols(code_points) != WORD_BOUNDARY) | (
        _LOOKALIKE_TABLE[0].take(code_points) != 0
    )


def _collapse_repeats(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Collapse separator runs to one space and truncate longer repeats to two, flagging the second as elongated."""
    is_separator = ~_may_be_letter(code_points) & (code_points != ord(END_OF_TEXT))
    code_points = np.where(
        is_separator & (_lead(is_separator) | (code_points < _SPACE)),
        _SPACE,
        code_points,
    )
    is_repeat = (code_points == _lag(code_points)) & (code_points != ord(END_OF_TEXT))
    keep_mask = ~(is_repeat & _lag(is_repeat)) & ~(is_separator & _lag(is_separator))
    return code_points[keep_mask], (is_repeat & _lead(is_repeat))[keep_mask]


def _build_lattice(
    code_points: np.ndarray, symbols: np.ndarray, elongated: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the positions where paths differ, with the code points and channel costs of their four candidates."""
    is_letter = symbols != WORD_BOUNDARY
    in_word = _may_be_letter(code_points)
    isolated = in_word & ~_lag(in_word) & ~_lead(in_word)
    inner_separator = (
        ~in_word & _lag(in_word) & _lead(in_word) & (code_points != ord(END_OF_TEXT))
    )
    gap = inner_separator & _lag(isolated) & _lead(isolated)
    spaced_out = gap & (_lag(gap, 2) | _lead(gap, 2))
    inserted = inner_separator & (code_points != _SPACE)
    doubled = in_word & (code_points == _lag(code_points))
    is_lookalike = in_word & ~is_letter
    is_exclamation = (code_points == ord("!")) & ~_lead(is_letter)
    beside_letter = (
        is_lookalike
        & ~is_exclamation
        & (_lag(is_letter | spaced_out) | _lead(is_letter | spaced_out))
    )

    ambiguous = is_lookalike | spaced_out | inserted | doubled
    for _ in range(NGRAM_ORDER - 1):
        ambiguous |= _lag(ambiguous & (in_word | spaced_out | inserted))
    positions = np.flatnonzero(ambiguous)

    candidates = np.column_stack(
        [
            code_points[positions],
            *_LOOKALIKE_TABLE[:, code_points[positions]],
            np.full(len(positions), _NO_SYMBOL),
        ]
    )
    channel_costs = np.where(candidates != 0, _LOOKALIKE_COST, np.inf)
    channel_costs[:, 0] = (
        _PUNCTUATION_BESIDE_LETTER_COST * beside_letter[positions]
        + _ONE_LETTER_WORDS_COST * spaced_out[positions]
    )
    channel_costs[:, _DROP] = np.select(
        [
            elongated[positions],
            doubled[positions],
            spaced_out[positions],
            inserted[positions],
        ],
        [
            _ELONGATED_LETTER_COST,
            _DOUBLED_LETTER_COST,
            _SPACED_OUT_COST,
            _INSERTED_PUNCTUATION_COST,
        ],
        np.inf,
    )
    return positions, candidates, channel_costs

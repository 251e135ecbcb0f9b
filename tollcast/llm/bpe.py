"""Byte-level BPE as a streaming transducer, with a lookahead computed from the merge list.

Text is read in chunks. Tokens are emitted as soon as no further input can change them, so the encoder's state
stays bounded, even within a single word of many megabytes. Berglund and van der Merwe (2023) show that such a
bound exists for every merge list. Spark processes documents in parallel, without a shuffle.
"""

import codecs
import json
import re
import sys
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollcast.llm import corpus
from tollcast.llm.pretokens import StreamingPretokenizer, piece_patterns

_NO_MERGE = sys.maxsize
_CHUNK_SIZE = 1 << 16
_REMEMBERED_PIECES = 300_000
_MAX_CACHED_LENGTH = 32


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model. `ranks` maps ID pairs to merge ranks, and `merged` maps ranks to the resulting IDs."""

    spellings: list[bytes]
    byte_ids: list[int]
    ranks: dict[tuple[int, int], int]
    merged: list[int]
    added_ids: dict[str, int]
    lookahead: int
    patterns: tuple[re.Pattern, re.Pattern]


def read_vocabulary(path: Path) -> Vocabulary:
    """Load a byte-level BPE file in the `tokenizers` format. Raise `ValueError` for unsupported settings."""
    config = json.loads(path.read_text("utf-8"))
    if not is_plain_byte_level(config):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normaliser, prefix space, dropout or word marks."
        )
    ids = config["model"]["vocab"]
    added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    merges = [
        rule.split(" ") if isinstance(rule, str) else rule
        for rule in config["model"]["merges"]
    ]
    alphabet = byte_level_alphabet()
    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
    token_bytes = [b""] * (max((ids | added_ids).values()) + 1)
    for token, token_id in (ids | added_ids).items():
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
    return Vocabulary(
        token_bytes,
        [ids[char] for char in alphabet],
        {(ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)},
        [ids[left + right] for left, right in merges],
        added_ids,
        compute_lookahead_bound(merges),
        piece_patterns(),
    )


def compute_lookahead_bound(merges: Iterable[Sequence[str]]) -> int:
    """Return an upper bound on the bytes of lookahead needed to guarantee that a token is final.

    Further input can only change tokens to the right of a frontier, which starts at the end of the known input. Rules
    are applied in order, and each moves the frontier left by at most one token: by `left`, when `right` may be the
    token that starts at the frontier. `reach[token]` is the furthest the frontier can have moved with `token` starting
    at it. The rules must be in training order: no rule may produce a token that an earlier rule has used.
    """
    reach, used_tokens = defaultdict(int), set()
    for left, right in merges:
        if left + right in used_tokens:
            raise ValueError(
                f"The merge list uses {left + right!r} before the rule that makes it."
            )
        used_tokens.update((left, right))
        reach[left] = max(reach[left], len(left) + reach[right])
        reach[left + right] = max(reach[left + right], reach[left])
    return max(reach.values(), default=0)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `token_ids` column matching the output of the `tokenizers` library, without adding BOS or EOS tokens.

    Null or empty text yields no tokens. Special token strings in the text are encoded as those tokens.
    """

    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Encoder(vocabulary).encode_all, batches)

    return docs.withColumn(
        "token_ids", F.arrow_udf(bpe_encode, "array<int>")(corpus.text_bytes())
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `decoded` column with the text decoded from `token_ids`.

    A null array yields an empty string. Null and unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = Decoder(vocabulary.spellings)

    def bpe_decode(id_lists: pa.Array) -> pa.Array:
        return decoder.decode_all(id_lists)

    return df.withColumn("decoded", F.arrow_udf(bpe_decode, "string")("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single UDF, using one Python worker per task instead of two."""

    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(vocabulary.spellings)
        for ids in map(Encoder(vocabulary).encode_all, batches):
            yield pa.StructArray.from_arrays(
                [ids, decoder.decode_all(ids)], ["token_ids", "decoded"]
            )

    round_trip_udf = F.arrow_udf(bpe_round_trip, "token_ids array<int>, decoded string")
    return corpus.expand_struct(docs, round_trip_udf(corpus.text_bytes()))


class Encoder:
    """Streaming encoder from UTF-8 bytes to token IDs. Resets for the next text after a `last` chunk.

    Its state consists of an incomplete character, a few characters buffered by the pretokenizer, and up to three times
    the lookahead in unmerged bytes. It also keeps a bounded cache of the IDs of short pretokens.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._splitter = StreamingPretokenizer(
            vocabulary.patterns, vocabulary.added_ids
        )
        self._open_piece = _StreamingMerger(vocabulary)
        self._whole_pieces = _PretokenCache(_StreamingMerger(vocabulary))
        self._added_ids = vocabulary.added_ids

    @property
    def state_size(self) -> int:
        """Number of buffered characters and bytes that have not yet been emitted."""
        return len(self._splitter.held) + len(self._open_piece.pending)

    def feed(self, data: bytes, last: bool = False) -> bytes:
        """Consume a chunk and return the newly finalized token IDs as native 32-bit integers."""
        out = []
        for pretokens, partial_pretoken, added_token in self._splitter.feed(
            self._characters.decode(data, last), last
        ):
            if pretokens and self._open_piece.pending:
                out.append(self._open_piece.feed(pretokens.pop(0).encode(), last=True))
            out.extend(map(self._whole_pieces.__getitem__, pretokens))
            if partial_pretoken:
                out.append(self._open_piece.feed(partial_pretoken.encode()))
            if added_token:
                out.append(array("i", [self._added_ids[added_token]]).tobytes())
        return b"".join(out)

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode each text in chunks. `texts` must not contain nulls."""
        ids, offsets = bytearray(), [0]
        for text in texts:
            data = memoryview(text.as_buffer())
            for start in range(0, len(data), _CHUNK_SIZE):
                ids += self.feed(
                    data[start : start + _CHUNK_SIZE],
                    last=start + _CHUNK_SIZE >= len(data),
                )
            offsets.append(len(ids) // 4)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), np.frombuffer(ids, np.int32)
        )


class Decoder:
    """Streaming decoder from token IDs to text. Buffers up to three bytes of an incomplete character."""

    def __init__(self, token_bytes: Sequence[bytes]):
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray, last: bool = False) -> str:
        """Consume a chunk of token IDs and return the characters they complete."""
        data, _ = corpus.flatten_bytes(
            self._spellings.take(ids[(ids >= 0) & (ids < len(self._spellings))])
        )
        return self._characters.decode(data.tobytes(), last)

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs in chunks."""
        texts, offsets = bytearray(), [0]
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        for ids in np.split(
            id_lists.flatten().fill_null(-1).to_numpy(), np.cumsum(lengths)[:-1]
        ):
            for start in range(0, len(ids), _CHUNK_SIZE):
                texts += self.feed(
                    ids[start : start + _CHUNK_SIZE],
                    last=start + _CHUNK_SIZE >= len(ids),
                ).encode()
            offsets.append(len(texts))
        return pa.StringArray.from_buffers(
            len(id_lists),
            pa.array(offsets, pa.int32()).buffers()[1],
            pa.py_buffer(texts),
        )


class _StreamingMerger:
    """Streaming BPE for a single pretoken. Merges a window of bytes and emits the tokens before the lookahead."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        # Tokens are at most lookahead + 1 bytes long, so every window finalizes at least one.
        self._window = 3 * vocabulary.lookahead + 1
        self.pending = b""

    def feed(self, data: bytes, last: bool = False) -> bytes:
        data = self.pending + data
        position = 0
        out = array("i")
        token_bytes = self._vocabulary.spellings
        while len(data) - position >= self._window:
            stable_end = position + self._window - self._vocabulary.lookahead
            for token in self._merge(data[position : position + self._window]):
                if position + len(token_bytes[token]) > stable_end:
                    break
                position += len(token_bytes[token])
                out.append(token)
        if last:
            out.extend(self._merge(data[position:]))
        self.pending = b"" if last else data[position:]
        return out.tobytes()

    def _merge(self, data: bytes) -> list[int]:
        """Repeatedly apply the lowest-ranked merge at its leftmost match until no merge applies."""
        get_rank = self._vocabulary.ranks.get
        merged_ids = self._vocabulary.merged
        # A -1 sentinel at each end avoids bounds checks.
        tokens = [-1, *map(self._vocabulary.byte_ids.__getitem__, data), -1]
        ranks = [get_rank(pair, _NO_MERGE) for pair in zip(tokens, tokens[1:])]
        while (best_rank := min(ranks)) != _NO_MERGE:
            idx = ranks.index(best_rank)
            tokens[idx] = token = merged_ids[best_rank]
            del tokens[idx + 1], ranks[idx]
            ranks[idx - 1] = get_rank((tokens[idx - 1], token), _NO_MERGE)
            ranks[idx] = get_rank((token, tokens[idx + 1]), _NO_MERGE)
        return tokens[1:-1]


class _PretokenCache(dict):
    """Cache of token IDs by pretoken. Cleared entirely when full, since frequent pretokens quickly repopulate it."""

    def __init__(self, merger: _StreamingMerger):
        self._merger = merger

    def __missing__(self, piece: str) -> bytes:
        ids = self._merger.feed(piece.encode(), last=True)
        if len(piece) <= _MAX_CACHED_LENGTH:
            if len(self) >= _REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def byte_level_alphabet() -> list[str]:
    """Return each byte's vocabulary character: visible Latin-1 maps to itself, the rest to U+0100 onward."""
    extra_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(extra_code_points)
        )
        for byte in range(256)
    ]


def is_plain_byte_level(config: dict) -> bool:
    """Return whether a tokenizer config uses only byte-level pretokenization and BPE merges."""
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return not (
        (model.get("type"), pretokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pretokenizer.get("add_prefix_space")
        or not pretokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    )

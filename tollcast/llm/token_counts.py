"""Token counts, cached by content digest to avoid encoding a text twice with the same tokenizer."""

import hashlib
import json
import os
import re
import uuid
from collections.abc import Callable, Iterator
from importlib import metadata
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tollcast.llm import bpe, corpus
from tollcast.llm.pretokens import StreamingPretokenizer, piece_patterns
from tollcast.session import default_settings, materialize
from tollcast.sources.store import AppendTable

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}

_CACHE_SCHEMA = "content_digest binary, n_tokens long"

_MAX_BROADCAST_DIGESTS = 1_000_000

# Bound the per-task piece cache, regardless of corpus size and vocabulary.
_REMEMBERED_PIECES = 80_000
_MAX_CACHED_PIECE_LENGTH = 32

# Texts are tokenized one at a time, so larger batches would only increase memory usage.
_SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(corpus.BLOCK_BYTES)
}


class TokenCountCache:
    """Token count cache for one tokenizer file, backed by a Parquet table at `path` that tokenizers can share.

    The table is partitioned by `tokenizer_digest`, a hash of the file and the version of the library that loads
    it, so a changed tokenizer starts with an empty cache and never reads other partitions. Within a partition the
    key is `content_digest`, the SHA-256 of the normalised text. Each run with cache misses appends one load
    atomically. Concurrent runs may write the same count twice; duplicates are resolved on read.

    Normalisation replaces null texts with empty strings and repairs invalid UTF-8. `normalise` can add steps, such
    as unifying line endings. Tokens are then counted on its output, so equal digests always imply equal counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tokenizer: Path,
        normalise: Callable[[Column], Column] | None = None,
    ):
        if tokenizer.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"{tokenizer.name} is neither a tokenizers .json nor a sentencepiece .model file."
            )
        self._library = _LIBRARY_BY_EXTENSION[tokenizer.suffix]
        self._model = tokenizer.read_bytes()
        library_version = f"{self._library} {metadata.version(self._library)}\n"
        self.tokenizer_digest = hashlib.sha256(
            library_version.encode() + self._model
        ).hexdigest()
        self._table = AppendTable(
            spark,
            f"{path.rstrip('/')}/tokenizer_digest={self.tokenizer_digest}",
            _CACHE_SCHEMA,
        )
        self._content = normalise(corpus.text()) if normalise else corpus.text()
        self._digest = F.unhex(F.sha2(self._content, 256))

    def count_tokens(self, docs: DataFrame) -> DataFrame:
        """Add `n_tokens` for the full text, excluding BOS, EOS and padding tokens. Null and empty texts count as 0."""
        self._fill(docs)
        digest_col = corpus.unique_column_name(docs, "digest")
        count_col = corpus.unique_column_name(docs, "count")
        # The rebalance hint lets Spark split partitions skewed by heavily duplicated texts.
        counts = (
            self.entries()
            .groupBy("content_digest")
            .agg(F.min("n_tokens"))
            .hint("rebalance")
            .toDF(digest_col, count_col)
        )
        docs_with_counts = docs.withColumn(digest_col, self._digest).join(
            counts, digest_col, "left"
        )
        return docs_with_counts.withColumn("n_tokens", F.col(count_col)).drop(
            digest_col, count_col
        )

    def entries(self) -> DataFrame:
        """Return the cached `content_digest` and `n_tokens` rows for this tokenizer."""
        return self._table.read(self._table.loads())

    def _fill(self, docs: DataFrame) -> None:
        """Cache token counts for the distinct uncached texts. Misses are found by digest, without shuffling any text."""
        contents = docs.select(
            self._digest.alias("content_digest"), self._content.alias("content")
        )
        cached_digests = self.entries().select("content_digest")
        missing_digests = materialize(
            contents.select("content_digest")
            .distinct()
            .join(cached_digests, "content_digest", "left_anti")
        )
        n_missing = missing_digests.count()
        if n_missing == 0:
            return
        if n_missing <= _MAX_BROADCAST_DIGESTS and not cached_digests.isEmpty():
            # With few misses, filter with a broadcast semi join to avoid shuffling the texts of cache hits.
            contents = contents.join(
                F.broadcast(missing_digests), "content_digest", "left_semi"
            )
        misses = contents.dropDuplicates(["content_digest"]).join(
            missing_digests, "content_digest", "left_semi"
        )
        new_entries = misses.withColumn(
            "n_tokens", _counting_udf(self._library, self._model)("content")
        )
        with default_settings(docs.sparkSession, _SMALL_ARROW_BATCH_CONF):
            self._table.append(new_entries, uuid.uuid4().hex)


def _counting_udf(library: str, model: bytes) -> Callable[[str], Column]:
    patterns = _get_split_patterns(library, model)

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _build_token_counter(library, model, patterns)
        for texts in batches:
            yield pa.array([counter(text.as_py()) for text in texts], pa.int64())

    return F.arrow_udf(count_tokens, "long")


def _get_split_patterns(
    library: str, model: bytes
) -> tuple[re.Pattern, re.Pattern] | None:
    """Return `StreamingPretokenizer` patterns that split text exactly like this tokenizer, or None if unsupported."""
    if library != "tokenizers":
        return None
    config = json.loads(Tokenizer.from_buffer(model).to_str())
    # The library matches raw and normalised added tokens in separate passes, but the pretokenizer uses a single pass.
    normalised_flags = {token["normalized"] for token in config["added_tokens"]}
    return (
        piece_patterns()
        if bpe.is_plain_byte_level(config) and len(normalised_flags) <= 1
        else None
    )


def _build_token_counter(
    library: str, model: bytes, patterns: tuple[re.Pattern, re.Pattern] | None
) -> Callable[[str], int]:
    if library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=model)
        return lambda text: len(processor.encode(text))
    # Each task is allocated one core, but by default the library starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(model)
    if patterns:
        return _build_piecewise_counter(tokenizer, patterns)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
    )


def _build_piecewise_counter(
    tokenizer: Tokenizer, patterns: tuple[re.Pattern, re.Pattern]
) -> Callable[[str], int]:
    """Build a counter that sums per-piece token counts. Tokens never span pieces, so no full encoding is needed."""
    pretokenizer = StreamingPretokenizer(
        patterns,
        [token.content for token in tokenizer.get_added_tokens_decoder().values()],
    )
    piece_counts = _PieceTokenCountCache(tokenizer)

    def count_tokens(text: str) -> int:
        runs = pretokenizer.feed(text, last=True)
        return sum(
            sum(map(piece_counts.__getitem__, pieces)) + bool(added_token)
            for pieces, _, added_token in runs
        )

    return count_tokens


class _PieceTokenCountCache(dict[str, int]):
    """Token counts per piece, computed on demand by the tokenizer's underlying model.

    Short pieces are cached until the cache is full, with no eviction. A task receives its texts in digest order,
    which is effectively random, so frequent pieces are cached early.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenize = tokenizer.model.tokenize
        self._letters = bpe.byte_level_alphabet()

    def __missing__(self, piece: str) -> int:
        count = len(
            self._tokenize(piece.encode().decode("latin-1").translate(self._letters))
        )
        if len(self) < _REMEMBERED_PIECES and len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = count
        return count

"""Exact substring deduplication using suffix arrays merged from per-shard Burrows-Wheeler transforms (BWTs).

Merging the BWTs of a whole corpus would shuffle all of it once per byte of the match length. However, suffixes
that share their first `length` bytes have the same anchor (see `anchors`), so the index can be partitioned by anchor
into buckets with no cross-bucket duplicates, and each bucket is merged within a single task:

1. Hash-partition documents into blocks and count each block's anchors. An anchor found in only one document cannot
   be part of a duplicate. For each block, list the shared anchors and flag hot ones, too frequent for one bucket.
2. Shuffle the pieces with shared anchors to their buckets. Identical pieces need only one index entry, for their
   first document, so later copies are marked as duplicates both before and after the shuffle.
3. Split each bucket into shards and merge their BWTs by interleave refinement (see `bwt`), which yields the longest
   common prefix (LCP) array. In each interval of suffixes sharing `length` bytes, all but the first document's
   are duplicates.
4. Join the duplicate spans back to their documents and remove them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tollcast.llm import anchors, bwt, corpus
from tollcast.llm.scratch import Scratch, materialize_result

# A document's byte range [start, end). Rows with a `piece` are candidates; a null `piece` marks a confirmed duplicate.
_SEGMENT_ARROW_SCHEMA = pa.schema(
    dict.fromkeys([*corpus.DOC_KEY, "start", "end", "bucket"], pa.int64())
    | {"piece": pa.binary()}
)
_SEGMENT_SCHEMA = from_arrow_schema(_SEGMENT_ARROW_SCHEMA)

_ANCHOR_USAGE_SCHEMA = "bucket long, block long, anchors array<long>, uses array<int>"
_SHARED_ANCHORS_SCHEMA = "block long, anchors array<long>, crowded array<boolean>"

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct(
    {
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)

_DEDUP_BUFFER_BYTES = 16 << 20


@dataclass(frozen=True)
class PartitionConfig:
    """Block, bucket and shard sizes. These settings do not affect the result."""

    block_bytes: int = 8 << 20
    bucket_pieces: int = 1 << 13
    crowded_pieces: int = 1 << 14
    shard_symbols: int = 30_000


def dedup_substrings(
    docs: DataFrame, length: int = 50, sizing: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Remove every substring of `length` bytes that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes, and matches never cross documents. Matching runs on the original input, so a
    passage is retained in its first document. Duplicates within one document, or between rows with the same id, are
    retained. Null texts are treated as empty, and texts shorter than `length` bytes are left unchanged.

    Adds `n_bytes`, `n_removed`, `spans` (the maximal removed ranges, as [start, end)), and `kept`, the remaining
    bytes. `kept` is binary because a span boundary may fall inside a multi-byte character.
    """
    if not 1 <= length <= 10_000:
        raise ValueError("The match length must be between 1 and 10,000 bytes.")
    texts = docs.select(*corpus.doc_key(), corpus.text_bytes().alias("text")).where(
        F.octet_length("text") >= length
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(
        total_bytes // sizing.block_bytes + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    with Scratch(docs.sparkSession, "substring-dedup") as scratch:
        blocks = texts.withColumn(
            "block", F.pmod(F.xxhash64(*corpus.DOC_KEY), F.lit(n_blocks))
        )
        blocks = blocks.repartition("block").dropDuplicates(["block", *corpus.DOC_KEY])
        shared_anchors = scratch.store(
            _find_shared_anchors(blocks, length, n_blocks, sizing.crowded_pieces)
        )
        n_pieces = shared_anchors.agg(F.sum(F.size("anchors"))).first()[0] or 0
        segments = scratch.store(
            _extract_shared_segments(
                blocks, shared_anchors, length, n_pieces // sizing.bucket_pieces + 1
            )
        )
        bucket_duplicates = _find_duplicates_by_bucket(
            segments.where(F.col("piece").isNotNull()), length, sizing.shard_symbols
        )
        duplicates = bucket_duplicates.union(segments.where(F.col("piece").isNull()))
        packed_spans = F.collect_set(F.shiftleft("start", 32) + F.col("end")).alias(
            "repeats"
        )
        spans_by_doc = materialize_result(
            duplicates.groupBy(*corpus.DOC_KEY).agg(packed_spans), "repeated-passages"
        )

    spans_col = corpus.unique_column_name(docs, "repeats")
    docs_with_spans = corpus.join_doc_results(
        docs, spans_by_doc, lambda results: {spans_col: results["repeats"]}
    )
    return corpus.expand_struct(
        docs_with_spans, _remove_duplicate_spans(corpus.text_bytes(), F.col(spans_col))
    ).drop(spans_col)


def find_duplicate_windows(
    pieces: pa.Array, ranks: np.ndarray, length: int, shard_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece index and offset of each window also found in a lower-ranked piece, using the merged index."""
    data, offsets = corpus.flatten_bytes(pieces)
    text = np.insert(
        data.astype(np.min_scalar_type(int(data.max()) + 1)) + 1, offsets[1:], bwt.END
    )
    offsets = offsets + np.arange(len(offsets))
    shard_starts = offsets[:-1][np.diff(offsets[:-1] // shard_symbols, prepend=0) > 0]
    merged, lcp = bwt.merge(
        [bwt.transform(shard) for shard in np.split(text, shard_starts)], length
    )

    is_interval_start = lcp < length
    in_interval = ~(is_interval_start & np.append(is_interval_start[1:], True))
    suffixes = merged.suffixes[in_interval]
    is_interval_start = is_interval_start[in_interval]
    piece_ids = np.repeat(np.arange(len(pieces), dtype=np.int32), np.diff(offsets))[
        suffixes
    ]
    min_ranks = np.minimum.reduceat(ranks[piece_ids], np.flatnonzero(is_interval_start))
    is_duplicate = ranks[piece_ids] > min_ranks[np.cumsum(is_interval_start) - 1]
    return (
        piece_ids[is_duplicate],
        suffixes[is_duplicate] - offsets[piece_ids[is_duplicate]],
    )


def _find_shared_anchors(
    blocks: DataFrame, length: int, n_buckets: int, hot_key_threshold: int
) -> DataFrame:
    """List each block's anchors that occur in multiple documents. Counts are pre-aggregated per block and anchor."""

    def count_block_anchors(block: pa.Table) -> pa.Table:
        batches = [
            (batch.keys, batch.texts)
            for batch in anchors.split_into_pieces(
                block["text"].combine_chunks(), length
            )
        ]
        keys, text_ids = map(np.concatenate, zip(*batches))
        order = np.argsort(keys)
        keys, text_ids = keys[order], text_ids[order]
        group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        in_multiple_docs = np.minimum.reduceat(
            text_ids, group_starts
        ) != np.maximum.reduceat(text_ids, group_starts)
        counts = np.where(
            in_multiple_docs, np.diff(group_starts, append=len(keys)), 1
        ).astype(np.int32)
        bucket_ids, *lists = _collect_lists_by_group(
            anchors.assign_buckets(keys[group_starts], n_buckets),
            keys[group_starts],
            counts,
        )
        columns = [bucket_ids, pa.repeat(block["block"][0], len(bucket_ids)), *lists]
        return pa.table(columns, ["bucket", "block", "anchors", "uses"])

    def select_shared_anchors(usage: pa.Table) -> pa.Table:
        lists = usage["anchors"].combine_chunks()
        keys = lists.flatten().to_numpy()
        _, anchor_ids = np.unique(keys, return_inverse=True)
        counts = np.bincount(
            anchor_ids, usage["uses"].combine_chunks().flatten().to_numpy()
        )[anchor_ids]
        block_ids = np.repeat(
            usage["block"].to_numpy(), lists.value_lengths().to_numpy()
        )
        is_shared = counts > 1
        columns = _collect_lists_by_group(
            block_ids[is_shared], keys[is_shared], counts[is_shared] > hot_key_threshold
        )
        return pa.table(columns, ["block", "anchors", "crowded"])

    return (
        blocks.groupBy("block")
        .applyInArrow(count_block_anchors, _ANCHOR_USAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(select_shared_anchors, _SHARED_ANCHORS_SCHEMA)
    )


def _collect_lists_by_group(groups: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Return the distinct `groups` and, for each column, a list per group. Lists shuffle far faster than single rows."""
    order = np.argsort(groups)
    group_starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
    offsets = np.append(group_starts, len(groups)).astype(np.int32)
    return [
        pa.array(groups[order][group_starts]),
        *(pa.ListArray.from_arrays(offsets, column[order]) for column in columns),
    ]


def _extract_shared_segments(
    blocks: DataFrame, shared_anchors: DataFrame, length: int, n_buckets: int
) -> DataFrame:
    def extract_segments(block: pa.Table, block_anchors: pa.Table) -> pa.Table:
        shared_keys = block_anchors["anchors"].combine_chunks().flatten().to_numpy()
        hot_keys = np.sort(
            shared_keys[
                block_anchors["crowded"]
                .combine_chunks()
                .flatten()
                .to_numpy(zero_copy_only=False)
            ]
        )
        shared_keys, doc_keys = (
            np.sort(shared_keys),
            block.select(corpus.DOC_KEY).combine_chunks(),
        )

        def build_segments(batch: anchors.Pieces) -> pa.Table:
            selected = np.flatnonzero(anchors.isin_sorted(batch.anchors, shared_keys))
            start = batch.offsets[selected]
            bucket_ids = anchors.assign_buckets(batch.keys[selected], n_buckets)
            columns = [
                start,
                start + batch.sizes[selected],
                bucket_ids,
                batch.contents(selected),
            ]
            return pa.table(
                [*doc_keys.take(batch.texts[selected]).columns, *columns],
                schema=_SEGMENT_ARROW_SCHEMA,
            )

        batches = anchors.split_into_pieces(
            block["text"].combine_chunks(), length, hot_keys
        )
        return pa.concat_tables(_split_exact_duplicates(map(build_segments, batches)))

    return (
        blocks.groupBy("block")
        .cogroup(shared_anchors.groupBy("block"))
        .applyInArrow(extract_segments, _SEGMENT_SCHEMA)
    )


def _find_duplicates_by_bucket(
    candidates: DataFrame, length: int, shard_symbols: int
) -> DataFrame:
    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in _split_exact_duplicates(
            pa.table(batch).cast(_SEGMENT_ARROW_SCHEMA) for batch in batches
        ):
            if segments["piece"].null_count < len(segments):
                segments = _find_duplicate_spans(segments, length, shard_symbols)
            yield from segments.to_batches()

    return candidates.groupBy("bucket").applyInArrow(find_duplicates, _SEGMENT_SCHEMA)


def _split_exact_duplicates(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Yield duplicate spans for pieces identical to one in an earlier document, then a table of the remaining rows.

    The buffer is deduplicated incrementally, so memory usage scales with the number of distinct pieces.
    """
    buffer = [_SEGMENT_ARROW_SCHEMA.empty_table()]
    new_bytes = 0
    for table in chain(tables, [None]):
        if table is not None:
            buffer.append(table)
            new_bytes += table.nbytes
        if table is None or new_bytes > max(_DEDUP_BUFFER_BYTES, buffer[0].nbytes):
            segments = pa.concat_tables(buffer).combine_chunks()
            _, piece_ids, min_ranks = _index_distinct_segments(segments)
            is_duplicate = segments["doc_rank"].to_numpy() > min_ranks[piece_ids]
            yield _build_duplicate_spans(
                *(column.to_numpy()[is_duplicate] for column in segments.columns[:4])
            )
            buffer = [segments.filter(~is_duplicate)]
            new_bytes = 0
    yield buffer[0]


def _index_distinct_segments(
    segments: pa.Table,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct pieces, each row's index into them, and the minimum document rank of each piece."""
    encoded = segments["piece"].combine_chunks().dictionary_encode()
    piece_ids = encoded.indices.to_numpy()
    min_ranks = np.full(len(encoded.dictionary), corpus.MAX_RANK)
    np.minimum.at(min_ranks, piece_ids, segments["doc_rank"].to_numpy())
    return encoded.dictionary, piece_ids, min_ranks


def _find_duplicate_spans(
    segments: pa.Table, length: int, shard_symbols: int
) -> pa.Table:
    pieces, piece_ids, min_ranks = _index_distinct_segments(segments)
    duplicate_ids, offsets = find_duplicate_windows(
        pieces, min_ranks, length, shard_symbols
    )
    # Any two windows of a piece overlap, so its duplicate windows form one contiguous span.
    min_offsets = np.full(len(pieces), length)
    max_offsets = np.full(len(pieces), -1)
    np.minimum.at(min_offsets, duplicate_ids, offsets)
    np.maximum.at(max_offsets, duplicate_ids, offsets)
    matched_rows = np.flatnonzero(max_offsets[piece_ids] >= 0)
    rank, text_hash, start = (
        column.to_numpy()[matched_rows] for column in segments.columns[:3]
    )
    return _build_duplicate_spans(
        rank,
        text_hash,
        start + min_offsets[piece_ids[matched_rows]],
        start + max_offsets[piece_ids[matched_rows]] + length,
    )


def _build_duplicate_spans(
    rank: np.ndarray, text_hash: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Table:
    """Build segments with a null `piece`, merging each span that starts within or right after the previous row's."""
    extends_previous = (rank[1:] == rank[:-1]) & (text_hash[1:] == text_hash[:-1])
    extends_previous &= (start[:-1] <= start[1:]) & (start[1:] <= end[:-1])
    group_starts = np.flatnonzero(np.append(True, ~extends_previous)[: len(rank)])
    columns = [
        rank[group_starts],
        text_hash[group_starts],
        start[group_starts],
        np.maximum.reduceat(end, group_starts),
    ]
    return pa.table(
        [*columns, pa.nulls(len(group_starts)), pa.nulls(len(group_starts))],
        schema=_SEGMENT_ARROW_SCHEMA,
    )


def _remove_duplicate_spans(texts: Column, spans: Column) -> Column:
    def remove_spans(text: bytes, packed: pa.Array | None) -> dict:
        packed = np.zeros(0, np.int64) if packed is None else np.sort(packed.to_numpy())
        start = packed >> 32
        max_end = np.maximum.accumulate(packed & 0xFFFFFFFF)
        gaps = start[1:] > max_end[:-1]
        starts = [*start[:1], *start[1:][gaps]]
        ends = [*max_end[:-1][gaps], *max_end[-1:]]
        remaining = b"".join(
            text[low:high] for low, high in zip([0, *ends], [*starts, len(text)])
        )
        return {
            "n_bytes": len(text),
            "n_removed": len(text) - len(remaining),
            "spans": [*zip(starts, ends)],
            "kept": remaining,
        }

    def remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                remove_spans(text.as_py(), packed.values)
                for text, packed in zip(texts, spans)
            ],
            _RESULT_TYPE,
        )

    return F.arrow_udf(remove_spans_batch, from_arrow_type(_RESULT_TYPE))(texts, spans)

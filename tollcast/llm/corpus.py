"""The input and output contract for corpus operators, and the helpers that implement it.

An operator takes a DataFrame with an integer `doc_id`, a string `text` and any other columns. It returns one row
for each input row: the input columns followed by its result columns.

* An input column with the same name as a result column is replaced. All others pass through, regardless of name.
* A null text is treated as empty.
* Ids need not be unique. A document is identified by its id and text, so duplicate rows are one document and
  get the same result.
* Where order matters, ids sort ascending with nulls last.
* An empty input gives an empty result with the usual schema.

Most operators scan their input more than once, so pass a materialized table rather than an expensive query.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ["doc_rank", "text_hash"]

MAX_RANK = 2**63 - 1

BLOCK_BYTES = 1 << 20


def text() -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def text_bytes() -> Column:
    """Return the raw bytes of the text column, treating null as empty."""
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def doc_key() -> list[Column]:
    """Return the two non-null key columns that identify a document and define a total order on documents."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_RANK))
    return [rank.alias("doc_rank"), F.xxhash64(text_bytes()).alias("text_hash")]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` to `df` as a top-level column."""
    name = unique_column_name(df, "fields")
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def pack_original_rows(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select an operator's inputs and pack each row in a struct safe from overwrites; see `restore_original_rows`."""
    return docs.select(
        "doc_id", "text", *required_columns, F.struct("*").alias("_document")
    )


def restore_original_rows(results: DataFrame, text: Column | None = None) -> DataFrame:
    """Unpack the rows saved by `pack_original_rows`, optionally replacing `text`."""
    if text is not None:
        results = results.withColumn(
            "_document", F.col("_document").withField("text", text)
        )
    return results.select("_document.*")


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join `results`, which must be unique on `DOC_KEY`, and add the columns from `build_columns`.

    `build_columns` receives a document's result as a struct, which is null if it has none. This is a plain equi-join:
    Spark broadcasts the results if runtime statistics show they are small, and otherwise splits skewed partitions.
    """
    rank_col, hash_col, result_col = (
        unique_column_name(docs, name) for name in (*DOC_KEY, "found")
    )
    packed = results.select(*DOC_KEY, F.struct(*results.drop(*DOC_KEY).columns)).toDF(
        rank_col, hash_col, result_col
    )
    keyed = docs.withColumns(dict(zip((rank_col, hash_col), doc_key(), strict=True)))
    joined = keyed.join(packed, [rank_col, hash_col], "left")
    return joined.withColumns(dict(build_columns(F.col(result_col)))).drop(
        rank_col, hash_col, result_col
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and their boundary offsets."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive blocks of whole texts, about `block_bytes` each, to keep intermediate arrays small."""
    sizes = byte_lengths(texts) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // block_bytes, prepend=-1)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def block_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to a column of non-null texts, one block at a time."""

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays([func(block) for block in iter_blocks(texts)])
        release_memory()
        return results

    return F.arrow_udf(apply_to_blocks, return_type)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Spark reuses Python workers, which would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()

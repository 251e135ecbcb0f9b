"""A bounded-size broadcast filter for approximate hash membership, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BITS = 26


def prefilter_by_hash(
    df: DataFrame, hash_col: Column, members: DataFrame, hash_bits: int = HASH_BITS
) -> DataFrame:
    """Keep rows whose 64-bit `hash_col` may be in the single-column `members`, without shuffling `df`.

    The filter keeps `hash_bits` bits of each hash in a sparse bitmap of at most `2 ** hash_bits / 64` rows. There are
    no false negatives, but false positives increase as the bitmap fills, so an exact join must follow.
    """
    if not 6 <= hash_bits <= 32:
        raise ValueError("The hash set needs between 6 and 32 bits.")

    def locate_bit(value: Column) -> tuple[Column, Column]:
        row = F.shiftrightunsigned(value, 6).bitwiseAND((1 << hash_bits - 6) - 1)
        return row, F.call_function(
            "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
        )

    row, mask = locate_bit(F.col("member"))
    bitmap = (
        members.toDF("member")
        .groupBy(row.alias("bitmap_row"))
        .agg(F.bit_or(mask).alias("bitmap_bits"))
    )
    row, mask = locate_bit(hash_col)
    is_set = (row == F.col("bitmap_row")) & (mask.bitwiseAND(F.col("bitmap_bits")) != 0)
    return df.join(F.broadcast(bitmap), is_set, "left_semi")

"""Deterministic, hash-based train/test splits.

Both splits depend only on the row's values. Unlike `randomSplit`, they are stable across repartitioning
and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAINING_PERCENT = 80
SEED = 42


def key_bucket(num_buckets: int) -> Column:
    """Hash the entity and year into a zero-based bucket, using MD5 so that other tools can reproduce it."""
    digest = F.md5(F.concat("entity", F.lit("|"), F.col("year").cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % num_buckets


def is_train_by_key(train_percent: int = TRAINING_PERCENT) -> Column:
    """Flag training rows by entity and year, so that duplicate reports cannot leak into the test set."""
    return key_bucket(100) < train_percent


def seeded_row_hash(id_col: str, seed: int = SEED) -> Column:
    """Return a seeded, uniformly distributed 64-bit hash of `id_col`."""
    return F.xxhash64(F.lit(seed), id_col)


def is_train_by_row(
    id_col: str, train_percent: int = TRAINING_PERCENT, seed: int = SEED
) -> Column:
    """Flag training rows by sampling each value of `id_col` independently."""
    return F.pmod(seeded_row_hash(id_col, seed), F.lit(100)) < train_percent

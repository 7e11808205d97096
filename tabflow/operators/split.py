"""Training / validation splits.

``key_hash_split`` is a pure function of the row key, so it is the same on
any cluster layout, survives recomputation after executor loss, and puts all
copies of a repeated key on one side (no leakage of duplicates into
validation). ``random_split`` draws a seeded uniform number per row; it
depends on partitioning, so materialise it before using both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_hash_side(key: str | Column, seed: int = 42, train_fraction: float = 0.8) -> Column:
    """'train' when the first 8 hex digits of md5('<seed>:<key>') fall below
    ``train_fraction`` of 16^8, else 'validation'."""
    key = F.col(key) if isinstance(key, str) else key
    bound = format(int(train_fraction * 16**8), "08x")
    digest = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))), 1, 8)
    return F.when(digest < F.lit(bound), F.lit("train")).otherwise(F.lit("validation"))


def key_hash_split(df: DataFrame, key: str, seed: int = 42, train_fraction: float = 0.8, name: str = "split") -> DataFrame:
    """Add the keyed split side as a column."""
    return df.withColumn(name, key_hash_side(key, seed, train_fraction))


def key_fold(key: str | Column, folds: int, seed: int = 42) -> Column:
    """A number from 0 to ``folds`` - 1 that depends on the key only, so all
    rows of a key share a fold."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(f"fold {seed}"), key), F.lit(folds)).cast("int")


def random_side(seed: int = 42, validation_fraction: float = 0.2) -> Column:
    """'validation' with probability ``validation_fraction``, else 'train'."""
    return F.when(F.rand(seed) < F.lit(validation_fraction), F.lit("validation")).otherwise(F.lit("train"))


def random_split(df: DataFrame, seed: int = 42, validation_fraction: float = 0.2, name: str = "split") -> DataFrame:
    """Add the seeded per-row random split side as a column."""
    return df.withColumn(name, random_side(seed, validation_fraction))


def split_sizes(df: DataFrame, name: str = "split") -> DataFrame:
    """Rows on each side that occurs."""
    return df.groupBy(name).agg(F.count(F.lit(1)).alias("rows")).orderBy(name)

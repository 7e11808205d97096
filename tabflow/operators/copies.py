"""Tables with repeated rows: written out, merged, replaced.

A key or a row can repeat very often, so nothing here gathers all copies in one
place: they are combined inside each task first, or dealt out in lots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.operators.joins import lookup_join
from tabflow.session import materialize

#: Copies of one row that one task writes out at once.
LOT = 10_000


def written_out(df: DataFrame, times: str, number: str) -> DataFrame:
    """Each row as often as its column ``times`` (1 or more) says, numbered from
    0 in the new column ``number``. Many copies are dealt out in lots."""
    lots = df.withColumn("__lot", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(times) - 1) / LOT))))
    dealt = lots.repartition(F.xxhash64("__lot", *df.columns))
    last = F.least(F.col(times), (F.col("__lot") + 1) * LOT) - 1
    return dealt.withColumn(number, F.explode(F.sequence(F.col("__lot") * LOT, last))).drop("__lot")


def newest_per_key(df: DataFrame, key: str, age: Sequence[str]) -> DataFrame:
    """The row of each key that comes last by the columns ``age``, which
    together should tell all rows of a key apart. Rows without a key are left
    out."""
    newest = F.max_by(F.struct(*df.columns), F.struct(*age)).alias("__row")
    return df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__key")).agg(newest).select("__row.*")


def upsert(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """``updates`` (one row per key) and all rows of ``table`` with other keys,
    as they are. Doing the same again changes nothing."""
    rest = table.join(updates.select(F.col(key).alias("__updated")), F.col(key) == F.col("__updated"), "left_anti")
    return rest.unionByName(updates.select(*table.columns))


def merge_copies(df: DataFrame, key: str, standard: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """One row per key, and all rows of contradictory keys.

    ``standard`` says how columns are brought into a common form first. Copies
    then complete each other: a value that one lacks comes from another. A key
    is contradictory when its copies hold two different values in any column;
    its rows come back in the second table just as they were. A key of NULL is a
    key like any other.
    """
    values = [c for c in df.columns if c != key]
    same = df.select(key, *[standard.get(c, F.col(c)).alias(c) for c in values])
    ends = [f(c).alias(f"__{name}_{i}") for i, c in enumerate(values) for name, f in (("least", F.min), ("most", F.max))]
    merged = materialize(same.groupBy(key).agg(*ends))
    agree = F.lit(True)
    for i in range(len(values)):
        agree = agree & F.col(f"__least_{i}").eqNullSafe(F.col(f"__most_{i}"))
    clean = merged.where(agree).select(key, *[F.col(f"__most_{i}").alias(c) for i, c in enumerate(values)])
    torn = materialize(merged.where(~agree).select(F.col(key).isNull().alias("__no_key"), F.coalesce(F.col(key).cast("string"), F.lit("")).alias("__name")))
    named = df.withColumns({"__no_key": F.col(key).isNull(), "__name": F.coalesce(F.col(key).cast("string"), F.lit(""))})
    return clean.select(*df.columns), lookup_join(named, torn, ["__no_key", "__name"], "inner").select(*df.columns)

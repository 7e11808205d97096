"""Joins to small lookup tables.

A lookup table (one row per key: learned statistics, file headers) is
broadcast only after its row count has been checked against a bound; beyond
the bound the join stays a shuffle join, where adaptive execution splits
skewed keys. Broadcasting avoids shuffling the large side at all, which also
keeps a hot key (a third of the rows on one value) from landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_MAX_BYTES = 64 * 1024 * 1024
#: Rows of one key that may meet in one task.
CROWD = 100_000


# Per-type size estimates, as Spark's planner uses them (text counts 20 bytes).
_FIXED_BYTES = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8,
    T.FloatType: 4, T.DoubleType: 8, T.DateType: 4, T.TimestampType: 8, T.StringType: 20,
}


def _type_bytes(dtype: T.DataType) -> int:
    for kind, size in _FIXED_BYTES.items():
        if isinstance(dtype, kind):
            return size
    if isinstance(dtype, T.DecimalType):
        return 8 if dtype.precision <= 18 else 16
    if isinstance(dtype, T.StructType):
        return sum(_type_bytes(f.dataType) for f in dtype.fields)
    return 100


def estimated_row_bytes(df: DataFrame) -> int:
    """Bytes per row by per-type size estimates, plus a row header."""
    return 8 + sum(_type_bytes(f.dataType) for f in df.schema.fields)


def measured_bytes(df: DataFrame) -> int:
    """Bytes of all rows, with texts and binary values measured, in one scan."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    total = sum((F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)).cast("bigint") for c in texts), F.lit(estimated_row_bytes(df)))
    return df.agg(F.sum(total)).first()[0] or 0


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Left (or inner) equi-join of ``df`` to ``lookup`` on ``keys``.

    Keeps ``df``'s column order, followed by the lookup's other columns.
    NULL keys match nothing. The lookup is broadcast when its measured size
    stays within ``max_broadcast_bytes``. ``lookup`` should be materialised
    (cached or checkpointed) since it is measured first, unless the caller
    passes a known ``lookup_rows``; texts then count as 20 bytes each.
    """
    size = measured_bytes(lookup) if lookup_rows is None else lookup_rows * estimated_row_bytes(lookup)
    extra = [c for c in lookup.columns if c not in keys]
    # Fresh key names: the lookup is often derived from ``df`` itself, and
    # shared column identities would make the join condition ambiguous.
    renamed = lookup.select(*[F.col(k).alias(f"__lk{i}") for i, k in enumerate(keys)], *extra)
    # Spark guesses sizes from compressed files, so a large lookup is kept from a broadcast.
    right = F.broadcast(renamed) if size <= max_broadcast_bytes else renamed.hint("merge")
    cond = None
    for i, k in enumerate(keys):
        term = F.col(k) == F.col(f"__lk{i}")
        cond = term if cond is None else cond & term
    joined = df.join(right, cond, how)
    return joined.select(*df.columns, *extra)


def crowd_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str], rows: str, crowd: int = CROWD) -> DataFrame:
    """Inner equi-join of ``df`` to ``lookup``, one row per key, whose column
    ``rows`` says how many rows of ``df`` have the key.

    Keys with more than ``crowd`` rows are few, however large the table is. Only
    they are broadcast, so their rows stay where they are; the others are
    shuffled, and no task gets a crowd.
    """
    extra = [c for c in lookup.columns if c not in keys]
    named = lookup.select(*[F.col(k).alias(f"__ck{i}") for i, k in enumerate(keys)], *[F.col(c).alias(f"__cx_{c}") for c in extra])
    many = F.col(f"__cx_{rows}") > crowd
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"__ck{i}") for i, k in enumerate(keys)])
    tried = df.join(F.broadcast(named.where(many)), cond, "left")
    out = [*df.columns, *[F.col(f"__cx_{c}").alias(c) for c in extra]]
    rest = tried.where("__ck0 is null").select(*df.columns).join(named.where(~many).hint("merge"), cond)
    return tried.where("__ck0 is not null").select(*out).union(rest.select(*out))

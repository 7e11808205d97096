"""Small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of bytes other than these (ASCII space, tab to carriage return).
SPACES = r"\x20\x09-\x0D"


def key_remainder(key: str | Column, modulus: int) -> Column:
    """crc32 of the key's text modulo ``modulus``: a split that depends on
    nothing but the key. NULL for a NULL key."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string").cast("binary")) % modulus


def utf8(text: str | Column) -> Column:
    """The text as UTF-8 bytes, NULL as no bytes; what Python workers take."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text, F.lit("")).cast("binary")


def word_count(text: str | Column) -> Column:
    """Number of words in the text; 0 for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACES}]+")), F.lit(0)).cast("long")


def beside_other_columns(docs: DataFrame, own: list[str], operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``operator`` keeps of ``docs``, with all columns as they were.

    The operator sees only its ``own`` columns, and the others as one that no
    name of its own can clash with."""
    others = [c for c in docs.columns if c not in own]
    seen = docs.select(*own, *([F.struct(*[F.col(f"`{c}`") for c in others]).alias("__others")] if others else []))
    return operator(seen).select(*[F.col(c) if c in own else F.col("__others")[c].alias(c) for c in docs.columns])

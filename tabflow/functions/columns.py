"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_of(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, dtype: T.DataType) -> Column:
    """NULL, or the empty string for string columns.

    Numeric columns are never compared with ``""``: under ANSI mode that
    comparison is a cast error, and NaN is a value, not a missing one.
    The result is never NULL.
    """
    c = col_of(c)
    if isinstance(dtype, T.StringType):
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so that quantiles skip it like a missing value."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast(T.DoubleType()))


def is_nan_or_null(c: str | Column) -> Column:
    """True for NULL or NaN."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def in_set(c: str | Column, values: Sequence) -> Column:
    """Case-sensitive membership in a literal set."""
    return col_of(c).isin(list(values))


def bucketize(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed labelled bins: the first label whose edge is >= the value.

    ``labels`` has one more entry than ``edges``; the last label takes every
    value above the top edge, and also NULL and NaN (a NULL comparison falls
    through every branch, and NaN compares above all numbers in Spark).
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("bucketize needs exactly one more label than edges")
    c = col_of(c)
    expr = None
    for edge, label in zip(edges, labels):
        cond = c <= F.lit(float(edge))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(labels[-1]) if expr is not None else F.lit(labels[-1])


def prefix_category(c: str | Column, n: int, default: str) -> Column:
    """The first ``n`` characters, or ``default`` when the value is missing."""
    c = col_of(c)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(default)).otherwise(F.substring(c, 1, n))


def extract_token(c: str | Column, pattern: str, group: int = 1) -> Column:
    """Capture group of the first regex match; ``""`` when nothing matches,
    NULL when the input is NULL."""
    return F.regexp_extract(col_of(c), pattern, group)


def recode(c: str | Column, mapping: Mapping[str, Sequence[str]]) -> Column:
    """Replace values found in a group by that group's new value.

    ``mapping`` maps each new value to the old values it replaces. Values in
    no group pass through unchanged, and so does NULL.
    """
    c = col_of(c)
    expr = None
    for new_value, old_values in mapping.items():
        cond = c.isin(list(old_values))
        expr = F.when(cond, F.lit(new_value)) if expr is None else expr.when(cond, F.lit(new_value))
    return expr.otherwise(c) if expr is not None else c


def row_sum(cols: Sequence[str | Column], offset: int = 0) -> Column:
    """Sum of columns plus an offset; NULL when any input is NULL."""
    total = F.lit(offset)
    for c in cols:
        total = total + col_of(c)
    return total


def indicator(predicate: Column) -> Column:
    """1 where the predicate holds, else 0 (also when it is NULL)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def pct(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``100 * numerator / denominator`` rounded half up; NULL when the
    denominator is 0 or NULL. Multiplying first keeps exact halves exact."""
    return F.round(F.try_divide(numerator.cast("double") * F.lit(100.0), denominator), places)

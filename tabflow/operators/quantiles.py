"""Medians and modes, grouped or over the whole table.

Approximate medians use Spark's ``percentile_approx`` sketch: each task keeps
a bounded summary per group and summaries merge after the shuffle, so memory
does not grow with the group size. Exact lower medians count distinct values in a
shuffle and find the middle by distributed running sums, so no task holds all
values of a table or a group. NaN is treated as missing for every quantile.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import is_missing, nan_to_null
from tabflow.operators.prefix import exclusive_prefix_sums, group_prefix_sums
from tabflow.session import materialize

DEFAULT_ACCURACY = 10000


def group_median(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    name: str,
    exact: bool = False,
    rel_error: float | None = None,
) -> DataFrame:
    """One row per distinct key tuple (NULL is its own key value) with the
    lower median of ``col``; NULL when the group has no known value."""
    value = nan_to_null(F.col(col).cast("double"))
    values = df.select(*keys, value.alias("__v"))
    if exact:
        return _exact_group_medians(values, keys, name)
    accuracy = DEFAULT_ACCURACY if rel_error is None else max(1, int(math.ceil(1.0 / rel_error)))
    med = F.percentile_approx(F.col("__v"), F.lit(0.5), F.lit(accuracy))
    return values.groupBy(*keys).agg(med.cast("double").alias(name))


def _exact_group_medians(values: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Lower median of ``__v`` per key tuple: the smallest value up to which
    half of the group's known values lie."""
    known = F.count("__v").alias("__n")  # 0 for the row that stands for missing values
    counts = materialize(values.groupBy(*keys, "__v").agg(known))
    reached = 2 * (F.col("__n_before") + F.col("__n")) >= F.col("__n_total")
    return group_prefix_sums(counts, keys, "__v", ["__n"]).groupBy(*keys).agg(F.min(F.when(reached, F.col("__v"))).alias(name))


def table_median(
    df: DataFrame,
    col: str,
    name: str,
    exact: bool = False,
    rel_error: float | None = 0.01,
) -> DataFrame:
    """One row with the lower median of ``col`` over the whole table.

    The default rank error of 1% matches the sketch a one-machine job would
    use; ``exact`` gives the value at rank ``ceil(n/2)``. The row also carries
    ``n``, the number of values summarised, so callers can fail clearly when
    nothing can be learned.
    """
    value = nan_to_null(F.col(col).cast("double"))
    if exact:
        counts = materialize(df.select(value.alias("__v")).where("__v is not null").groupBy("__v").agg(F.count("*").alias("__n")))
        n = counts.agg(F.sum("__n")).first()[0] or 0
        reached = F.col("__n_before") + F.col("__n")
        middle = F.min(F.when(2 * reached >= n, F.col("__v")))
        return exclusive_prefix_sums(counts, "__v", ["__n"]).agg(middle.alias(name), F.lit(n).cast("bigint").alias("n"))
    accuracy = DEFAULT_ACCURACY if rel_error is None else max(1, int(math.ceil(1.0 / rel_error)))
    med = F.percentile_approx(F.col("__v"), F.lit(0.5), F.lit(accuracy))
    return df.select(value.alias("__v")).agg(med.cast("double").alias(name), F.count("__v").alias("n"))


def column_mode(df: DataFrame, col: str, count_name: str = "count", fail_if_none: bool = True) -> DataFrame:
    """One row: the most frequent value of ``col`` that is neither NULL nor
    ``""``, with its row count; ties go to the smallest value (code point
    order). A grouped count (map-side combined) followed by a global
    ``min_by``, so no group is ever gathered in one task.

    When no such value exists the job fails with a clear error, or with
    ``fail_if_none=False`` the row holds NULLs.
    """
    dtype = df.schema[col].dataType
    counts = (
        df.filter(~is_missing(F.col(col), dtype))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    best = counts.agg(
        F.min_by(F.struct(F.col(col).alias("v"), F.col("__n").alias("n")),
                 F.struct((-F.col("__n")).alias("k"), F.col(col).alias("v"))).alias("__m")
    )
    value = F.col("__m.v")
    if fail_if_none:
        value = F.when(F.col("__m").isNull(), F.raise_error(F.lit(f"no {col} value to learn a mode from"))).otherwise(value)
    return best.select(value.cast(dtype).alias(col), F.col("__m.n").alias(count_name))

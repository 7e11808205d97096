"""How far two tables' columns are apart, value by value.

Both measures work on counts of distinct values, combined inside each task
first, so a value that most rows share costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import nan_to_null
from tabflow.operators.joins import lookup_join
from tabflow.operators.prefix import ROWS_PER_BUCKET, group_prefix_sums
from tabflow.session import materialize


def _value_counts(first: DataFrame, second: DataFrame, cols: Sequence[str], value: Callable[[Column], Column]) -> DataFrame:
    """``feature``, ``value`` and the value's rows ``a`` and ``b`` in each table."""
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), value(F.col(c)).alias("value")) for c in cols]))
    both = first.select(pairs).withColumn("__a", F.lit(True)).unionByName(second.select(pairs).withColumn("__a", F.lit(False)))
    counts = both.where("value is not null").groupBy("feature", "value")
    return materialize(counts.agg(F.count_if("__a").alias("a"), F.count_if(~F.col("__a")).alias("b")))


def category_distances(first: DataFrame, second: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column half the sum of all differences between a value's shares
    (total variation), and ``unseen_rows``: rows of ``second`` with a value that
    ``first`` lacks."""
    counts = _value_counts(first, second, cols, lambda c: c.cast("string"))
    totals = counts.groupBy("feature").agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b"))
    shares = lookup_join(counts, totals, ["feature"], lookup_rows=len(cols))
    apart = F.abs(F.try_divide("a", "all_a") - F.try_divide("b", "all_b"))
    return shares.groupBy("feature").agg((F.sum(apart) / 2).alias("distance"), F.sum(F.when(F.col("a") == 0, F.col("b")).otherwise(0)).alias("unseen_rows"))


def number_distances(first: DataFrame, second: DataFrame, cols: Sequence[str], rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per column the largest difference between the shares of values up to any
    number (Kolmogorov-Smirnov); NaN counts as missing."""
    counts = _value_counts(first, second, cols, lambda c: nan_to_null(c.cast("double")))
    summed = group_prefix_sums(counts, ["feature"], "value", ["a", "b"], rows_per_bucket)
    upto = lambda c: F.try_divide(F.col(f"{c}_before") + F.col(c), F.col(f"{c}_total"))
    return summed.groupBy("feature").agg(F.max(F.abs(upto("a") - upto("b"))).alias("distance"))


def distribution_distances(first: DataFrame, second: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """One row per column: ``feature``, ``distance`` (0 for equal distributions,
    1 at most; NULL if a table has no values) and, for categories, the rows of
    ``second`` with values that ``first`` never has. Missing values are left out."""
    found = category_distances(first, second, categorical).unionByName(number_distances(first, second, numeric), allowMissingColumns=True)
    names = first.sparkSession.createDataFrame([(c, 0) for c in categorical] + [(c, None) for c in numeric], "feature string, none_unseen bigint")
    every = lookup_join(names, found, ["feature"], lookup_rows=len(categorical) + len(numeric))
    return every.select("feature", "distance", F.coalesce("unseen_rows", "none_unseen").alias("unseen_rows"))

"""Distributed running sums over an ordered key.

A window with no partition key would pull every row into one task. Instead
rows are range-bucketed on the order key (bucket edges from an approximate
quantile sketch), bucket totals are summed in a window over the few buckets,
and each bucket then runs its own windowed running sum plus its offset. No
task holds more than about one bucket.

The input should already be aggregated to one row per order value, so a hot
value (a third of all rows) is a single row here.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.session import materialize

ROWS_PER_BUCKET = 200_000
MAX_BUCKETS = 20_000


def exclusive_prefix_sums(
    df: DataFrame,
    order_col: str,
    value_cols: Sequence[str],
    descending: bool = False,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``<v>_before``: the sum of ``v`` over rows strictly earlier in
    ``order_col`` order, for each value column. ``order_col`` must be a
    non-NULL, non-NaN number, unique per row."""
    key = F.col(order_col).cast("double")
    key = -key if descending else key
    keyed = df.withColumn("__key", key)
    n = keyed.count()
    buckets = max(1, min(MAX_BUCKETS, math.ceil(n / rows_per_bucket)))
    if buckets == 1:
        w = Window.orderBy("__key").rowsBetween(Window.unboundedPreceding, -1)
        out = keyed
        for v in value_cols:
            out = out.withColumn(f"{v}_before", F.coalesce(F.sum(v).over(w), F.lit(0)))
        return out.drop("__key")

    probs = [i / buckets for i in range(1, buckets)]
    edges = sorted(set(keyed.approxQuantile("__key", probs, 1.0 / (4 * buckets))))
    splits = [-math.inf] + [e for e in edges if math.isfinite(e)] + [math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="__key", outputCol="__bucket").transform(keyed)

    totals = bucketed.groupBy("__bucket").agg(*[F.sum(v).alias(f"__t_{v}") for v in value_cols])
    w_tot = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__bucket", *[F.coalesce(F.sum(f"__t_{v}").over(w_tot), F.lit(0)).alias(f"__o_{v}") for v in value_cols]
    )
    # At most MAX_BUCKETS rows: a bounded side, safe to broadcast.
    with_offsets = bucketed.join(F.broadcast(offsets), "__bucket")
    w = Window.partitionBy("__bucket").orderBy("__key").rowsBetween(Window.unboundedPreceding, -1)
    out = with_offsets
    for v in value_cols:
        out = out.withColumn(f"{v}_before", F.coalesce(F.sum(v).over(w), F.lit(0)) + F.col(f"__o_{v}"))
    return out.drop("__key", "__bucket", *[f"__o_{v}" for v in value_cols])


def group_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add, within each key tuple, ``<v>_before`` (the sum of ``v`` over rows
    earlier in ``order_col`` order) and ``<v>_total`` (over all rows).

    Rows are cut into ranges over (keys, order), so a group of any size covers
    as many tasks as it needs. What lies before a range enters it as one more
    row, which the running sum inside the range starts with. NULL is a key like
    any other. ``df`` holds one row per key tuple and order value, and should be
    materialised, since it is counted first.
    """
    buckets = math.ceil(df.count() / rows_per_bucket)
    group = Window.partitionBy(*keys)
    if buckets <= 1:
        before = group.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
        sums = {f"{v}_before": F.coalesce(F.sum(v).over(before), F.lit(0)) for v in value_cols}
        return df.withColumns(sums | {f"{v}_total": F.sum(v).over(group) for v in value_cols})

    # Range limits come from a sample, so the ranges are written down once.
    placed = materialize(df.repartitionByRange(buckets, *keys, order_col).withColumn("__bucket", F.spark_partition_id()))
    sums = placed.groupBy(*keys, "__bucket").agg(*[F.sum(v).alias(v) for v in value_cols])
    earlier = group.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        *keys, "__bucket", F.lit(False).alias("__is_row"),
        *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(v) for v in value_cols],
        *[F.sum(v).over(group).alias(f"{v}_total") for v in value_cols])
    rows = placed.withColumn("__is_row", F.lit(True)).unionByName(starts, allowMissingColumns=True)
    inside = Window.partitionBy(*keys, "__bucket")
    before = inside.orderBy("__is_row", order_col).rowsBetween(Window.unboundedPreceding, -1)
    added = {f"{v}_before": F.sum(v).over(before) for v in value_cols} | {f"{v}_total": F.max(f"{v}_total").over(inside) for v in value_cols}
    return rows.withColumns(added).where("__is_row").select(*df.columns, *added)

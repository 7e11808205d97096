"""Which combinations of values are common, and the outcome of each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.session import materialize


def common_trait_sets(df: DataFrame, features: Sequence[str], label: str, min_percent: int = 5) -> DataFrame:
    """Every set of traits that at least ``min_percent`` of all rows share.

    A trait is a feature with its value, such as ``Sex=female``; NULL gives none.
    Each set comes with its number of ``rows``, their mean label (``rate``) and
    ``gain``, the smallest difference in rate to a set with one trait fewer: what
    the combination tells beyond its parts.

    Rows are first reduced to their different combinations of traits, leaving out
    traits too rare to be in any common set, so what is then counted for all
    subsets no longer grows with the table. A row is in 2^n sets of n features,
    so there are at most 2^n x 100 / ``min_percent`` common ones.
    """
    names = [f"__t{i}" for i in range(len(features))]
    traits = [F.concat(F.lit(f"{f}="), F.col(f).cast("string")).alias(n) for f, n in zip(features, names)]
    combined = materialize(df.select(*traits, F.col(label).cast("bigint").alias("__label")).groupBy(*names).agg(
        F.count(F.lit(1)).alias("__n"), F.count("__label").alias("__known"), F.sum("__label").alias("__sum")))
    total = combined.agg(F.sum("__n")).first()[0] or 0
    enough = F.sum("__n") * 100 >= F.lit(total) * min_percent

    each = F.explode(F.array_compact(F.array(*names))).alias("trait")
    # Of one feature at most 100 / min_percent values are common.
    common = [r["trait"] for r in combined.select(each, "__n").groupBy("trait").agg(enough.alias("__enough")).where("__enough").collect()]
    kept = combined.select(*[F.when(F.col(n).isin(common), F.col(n)).alias(n) for n in names], "__n", "__known", "__sum")
    reduced = kept.groupBy(*names).agg(*[F.sum(c).alias(c) for c in ("__n", "__known", "__sum")])

    counted = reduced.cube(*names).agg(
        F.grouping_id().alias("__left_out"), F.sum("__n").alias("rows"), (F.sum("__sum") / F.sum("__known")).alias("rate"), enough.alias("__enough"))
    chosen = F.array_compact(F.array(*names))
    # A feature that takes part but has no value is not a trait.
    whole = F.size(chosen) + F.bit_count("__left_out") == len(names)
    sets = materialize(counted.where(F.col("__enough") & whole).select(chosen.alias("traits"), "rows", "rate"))

    fewer = sets.where(F.size("traits") > 0).select("*", F.explode("traits").alias("__without"))
    fewer = fewer.withColumn("__rest", F.array_remove("traits", F.col("__without")))
    parts = F.broadcast(sets.select(F.col("traits").alias("__part"), F.col("rate").alias("__part_rate")))
    return fewer.join(parts, F.col("__rest") == F.col("__part")).groupBy("traits", "rows", "rate").agg(
        F.min(F.abs(F.col("rate") - F.col("__part_rate"))).alias("gain"))

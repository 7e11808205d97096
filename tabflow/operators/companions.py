"""Who belongs together, and what is known about the others in a group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.operators.components import connected_components
from tabflow.operators.copies import written_out
from tabflow.operators.joins import crowd_join, lookup_join
from tabflow.session import materialize


def others_outcome(labelled: DataFrame, unlabelled: DataFrame, group: str, key: str, label: str) -> DataFrame:
    """For every row of both tables the size of its group and how the others in
    it fared.

    ``party_size`` counts different keys in the group, ``others_known`` those
    other than the row's own with a label, and ``others_rate`` is their mean
    label, each key counting once with the mean of its rows (NULL if there are
    none). The group's sum less the row's own part gives the mean of the others,
    so members are never paired with each other. Parts are exact decimals:
    nothing of a row's own label is left in its result. A NULL group links nobody.
    """
    rows = labelled.select(group, key, F.col(label).cast("double").alias("__label"), F.lit(1).alias("__a"), F.lit(0).alias("__b"))
    rows = rows.unionByName(unlabelled.select(group, key, F.lit(None).cast("double").alias("__label"), F.lit(0).alias("__a"), F.lit(1).alias("__b")))
    members = materialize(rows.groupBy(group, key).agg(
        F.avg("__label").cast("decimal(38,18)").alias("__own"), F.sum("__a").alias("__a"), F.sum("__b").alias("__b")))
    parties = materialize(members.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("__size"), F.count("__own").alias("__known"), F.sum("__own").alias("__sum")))
    own = F.col("__own").isNotNull().cast("bigint")
    others = F.coalesce(F.col("__known") - own, F.lit(0)).cast("bigint")
    found = lookup_join(members, parties, [group]).select(
        key, group, F.coalesce("__size", F.lit(1)).cast("bigint").alias("party_size"), others.alias("others_known"),
        F.when(others > 0, (F.col("__sum") - F.coalesce("__own", F.lit(0))).cast("double") / others).alias("others_rate"),
        F.inline(F.array(F.struct(F.lit("labelled").alias("side"), F.col("__a").alias("__times")), F.struct(F.lit("unlabelled").alias("side"), F.col("__b").alias("__times")))))
    # Equal rows have equal results, so they were counted and are written out again.
    return written_out(found.where("__times > 0"), "__times", "__copy").select("side", key, group, "party_size", "others_known", "others_rate")


def linked_groups(df: DataFrame, key: str, links: Sequence[Sequence[Column]]) -> DataFrame:
    """``key``, ``group_id`` and ``group_size`` for every different key of ``df``.

    Two keys are linked when a row of each has the same values in one of the
    ``links``; a NULL among them links nobody. A group is everyone who can be
    reached over such links, and its id is the smallest key in it. Keys with the
    same values are tied to the smallest of them, never to each other, so a
    value that a third of the rows share costs one link a key.
    """
    ties = []
    for columns in links:
        names = [f"__v{i}" for i in range(len(columns))]
        shared = df.select(F.col(key).alias("a"), *[c.alias(n) for c, n in zip(columns, names)]).dropna(subset=names).distinct()
        smallest = materialize(shared.groupBy(*names).agg(F.min("a").alias("b"), F.count("a").alias("__keys")).where("__keys > 1"))
        ties.append(crowd_join(shared, smallest, names, "__keys").select("a", "b"))
    roots = materialize(connected_components(reduce(DataFrame.union, ties)))
    members = materialize(df.select(key).distinct().join(roots, F.col(key) == F.col("node"), "left").select(key, F.coalesce("root", key).alias("group_id")))
    sizes = materialize(members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")))
    grouped = crowd_join(members.where(F.col("group_id").isNotNull()), sizes, ["group_id"], "group_size")
    return grouped.union(members.where(F.col("group_id").isNull()).withColumn("group_size", F.lit(None).cast("bigint")))

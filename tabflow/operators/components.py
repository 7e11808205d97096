"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.operators.joins import crowd_join
from tabflow.session import materialize


def _attach_to_smallest(links: DataFrame) -> DataFrame:
    """For each node ``a``, tie its neighbours ``b`` to the smallest of them
    and itself. A node with very many neighbours is never gathered in one place,
    neither to find the smallest nor to hand it on."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"), F.count(F.lit(1)).alias("__links"))
    return crowd_join(links, smallest, ["a"], "__links").select("a", "b", "least")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a``, ``b``).

    The root is the smallest node that can be reached. Rounds alternate
    between tying larger neighbours and tying smaller neighbours to the
    smallest one, which takes a number of rounds logarithmic in the longest
    path. Each round is checkpointed, so a lost executor never restarts the
    whole loop. Repeated links and links to oneself change nothing.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = materialize(_attach_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        tied = _attach_to_smallest(larger)
        moved = tied.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialize(tied.select("a", F.col("least").alias("b")).union(moved).distinct())

"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (three rounds of random signs and a Hadamard transform)
turns each unit vector, and the vector is filed under the signed axis nearest
to it. Several tables with different signs are kept. A query looks at its few
nearest axes in every table, and the vectors filed there are ranked by their
exact inner product. A query that meets too few vectors this way is compared
with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.session import materialize

SIGN_SEED = 20
INDEX_ROWS = 20_000
QUERY_ROWS = 5_000
FILED = "table int, axis int, id long, vector array<double>"


def _rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """The vectors, padded to a power of two, under one table's rotation."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), size))
    turned[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng([SIGN_SEED, table, size]).choice([-1.0, 1.0], (3, size))
    for round_signs in signs:
        turned *= round_signs
        width = 1
        while width < size:
            halves = turned.reshape(len(turned), -1, 2, width)
            turned = np.stack((halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]), axis=2).reshape(len(turned), size)
            width *= 2
    return turned


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` signed axes nearest to each vector, nearest first."""
    turned = _rotated(vectors, table)
    signed = np.concatenate((turned, -turned), axis=1)
    return np.argsort(-signed, axis=1, kind="stable")[:, :probes]


def _filed(rows: DataFrame, tables: int, probes: int) -> DataFrame:
    def file_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch["vector"].tolist())
                for table in range(tables):
                    axes = nearest_axes(vectors, table, probes)
                    for nth in range(axes.shape[1]):
                        yield pd.DataFrame({"table": table, "axis": axes[:, nth], "id": batch["id"], "vector": batch["vector"]})

    return rows.mapInPandas(file_rows, FILED)


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` in double precision, without vectors that are
    NULL or zero, hold a NULL or a number that is not finite, or differ in
    length from most others; rows without a key are left out too."""
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(F.col(key).isNotNull() & value.isNotNull() & finite & F.exists(value, lambda x: x != 0)).select(F.col(key).cast("long").alias("id"), value.alias("vector"))
    usual = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("vector") == (usual["n"] if usual else 0))


def _best_pairs(queries: pd.DataFrame, index: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best of one block, by the exact product, then key."""
    found = []
    if len(queries) and len(index):
        ids, rows = index["id"].to_numpy(), np.stack(index["vector"].tolist())
        for at in range(0, len(queries), 256):
            part = queries.iloc[at:at + 256]
            wanted = np.stack(part["vector"].tolist())
            products = wanted @ rows.T
            products[part["id"].to_numpy()[:, None] == ids[None, :]] = -np.inf
            floor = np.partition(products, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -np.inf)
            for query, vector, scores, least in zip(part["id"], wanted, products, floor):
                near = np.flatnonzero((scores >= least - 1e-9 * max(1.0, abs(least) if np.isfinite(least) else 1.0)) & (scores > -np.inf))
                exact = (rows[near] * vector).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": exact[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _searched(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best among the vectors filed under its axes."""
    # A row for each table and axis: as many as there are dimensions, never more with more rows.
    size = lambda rows, most, name: rows.groupBy("table", "axis").agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    blocks = F.broadcast(size(index, INDEX_ROWS, "blocks").join(size(queries, QUERY_ROWS, "asks"), ["table", "axis"]))
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = queries.join(blocks, ["table", "axis"]).withColumn("ask", part("asks")).withColumn("block", each("blocks"))
    right = index.join(blocks, ["table", "axis"]).withColumn("block", part("blocks")).withColumn("ask", each("asks"))
    group = ["table", "axis", "block", "ask"]
    kept = lambda df: df.select(*group, "id", "vector").groupBy(*group)
    pairs = kept(left).cogroup(kept(right)).applyInPandas(lambda q, x: _best_pairs(q, x, k), "query_id long, vec_id long, score double")
    best = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20, tables: int = 16, probes: int = 8) -> DataFrame:
    """``query_id``, ``rank`` (from 1), the neighbour's key and ``score``.

    Every usable vector is indexed, and every one for which ``is_query`` holds
    searches all others for the ``k`` largest inner products; ties go to the
    smaller key. Vectors of one axis are split into blocks of bounded size,
    and so are its queries, so a common vector makes more tasks, not larger
    ones. A key that repeats is found once, with its best score. Every query
    gets ``k`` neighbours, or all others where there are fewer.
    """
    every = materialize(usable_vectors(vectors, key, vector))
    asking = every.join(vectors.where(is_query).select(F.col(key).cast("long").alias("id")).distinct(), "id", "left_semi")
    index, queries = materialize(_filed(every, tables, 1)), materialize(_filed(asking, tables, probes))
    found = materialize(_searched(index, queries, k))
    due = min(k, every.select("id").distinct().count() - 1)
    enough = found.groupBy("query_id").count().where(F.col("count") >= due).select(F.col("query_id").alias("id"))
    short = materialize(asking.join(enough, "id", "left_anti")) if due > 0 else asking.limit(0)
    if not short.isEmpty():
        # One table with one axis: everything meets, in blocks of the same size.
        together = lambda rows: rows.select(F.lit(0).alias("table"), F.lit(0).alias("axis"), F.col("id").alias("id"), F.col("vector").alias("vector"))
        again = short.select(F.col("id").alias("query_id")).distinct()
        found = found.join(again, "query_id", "left_anti").unionByName(_searched(together(every), together(short), k))
    return found.select("query_id", "rank", F.col("vec_id").alias(key), "score")

"""Mixing sources to target token counts by entropy balancing.

Each source has a target number of words. Document rates are the ones closest
in entropy to "take everything once" that meet the target: a document of size
x is taken 3 / (1 + 2 exp(-l x)) times, an exponential tilt by its size held
between 0 and 3. The multiplier l of each source solves a convex dual by Newton
steps whose sums Spark computes over all documents. Rates are then rounded to
whole copies from large documents to small ones, each size making up for the
rounding errors before it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.columns import word_count
from tabflow.operators.joins import lookup_join
from tabflow.session import materialize

MAX_COPIES = 3
ROWS_PER_RANGE = 100_000


@dataclass
class _Source:
    size: int
    target: float
    tilt: float = 0.0
    low: float = -math.inf
    high: float = math.inf
    solved: bool = False


def share_targets(sizes: dict[str | None, int], weights: Sequence[float], max_copies: int = MAX_COPIES) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, NULL last, have the ``weights`` in turn and
    share the total size by them. No target exceeds ``max_copies`` times its
    source; the excess is shared among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    open_, left = order, float(sum(sizes.values()))
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit >= max_copies * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in open_}
        targets |= {s: float(max_copies * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return targets


def _rate(tilt: Column, size: Column) -> Column:
    return MAX_COPIES / (1 + (MAX_COPIES - 1) * F.exp(F.least(F.greatest(-tilt * size, F.lit(-700.0)), F.lit(700.0))))


def _with_sources(df: DataFrame, sources: dict[str | None, _Source]) -> DataFrame:
    """Adds each source's total, target and tilt; one small row a source."""
    rows = [(k is None, k or "", s.size, s.target, s.tilt) for k, s in sources.items()]
    table = df.sparkSession.createDataFrame(rows, "no_source boolean, source_name string, source_size long, target double, tilt double")
    named = df.withColumns({"no_source": F.col("source").isNull(), "source_name": F.coalesce("source", F.lit(""))})
    return lookup_join(named, table, ["no_source", "source_name"], "inner", lookup_rows=len(rows)).drop("no_source", "source_name")


def balance(sized: DataFrame, sources: dict[str | None, _Source], tolerance: float = 1e-6, max_steps: int = 60) -> None:
    """Solves every source's tilt. ``sized`` has ``source``, ``size`` and the
    number ``n`` of documents of that size, so copies cost nothing."""
    for s in sources.values():
        if s.target >= MAX_COPIES * s.size:
            s.tilt, s.solved = math.inf, True
    for _ in range(max_steps):
        unsolved = {k: s for k, s in sources.items() if not s.solved}
        if not unsolved:
            return
        rated = _with_sources(sized, unsolved).withColumn("r", _rate(F.col("tilt"), F.col("size")))
        words = F.col("n") * F.col("size") * F.col("r")
        sums = rated.groupBy("source").agg(F.sum(words), F.sum(words * F.col("size") * (1 - F.col("r") / MAX_COPIES))).collect()
        for name, taken, slope in sums:
            s = sources[name]
            if abs(taken - s.target) <= tolerance * max(1.0, s.target):
                s.solved = True
                continue
            if taken < s.target:
                s.low = s.tilt
            else:
                s.high = s.tilt
            step = s.tilt + (s.target - taken) / slope if slope > 0 else math.nan
            if not s.low < step < s.high:  # beyond what is known: halve or widen
                if math.isfinite(s.low) and math.isfinite(s.high):
                    step = (s.low + s.high) / 2
                else:
                    step = 2 * s.tilt or math.copysign(1e-4, s.target - taken)
            s.tilt = step


def _round_source(rated: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for each size of one source, from large to small: every
    size also makes up for the words that larger ones took too few or many."""
    rated = rated.sort_values("size", ascending=False, ignore_index=True)
    owed, copies = 0.0, []
    for size, n, rate in zip(rated["size"].tolist(), rated["n"].tolist(), rated["rate"].tolist()):
        owed += n * rate * size
        take = min(max(round(owed / size), 0), MAX_COPIES * n) if size else n
        owed -= take * size
        copies.append(take)
    return rated.drop(columns="rate").assign(copies=copies)


def _rounded_groups(sized: DataFrame, sources: dict[str | None, _Source]) -> DataFrame:
    """Whole copies for all documents of one source and size together.

    There is one row a text length, so even a source with most of all
    documents is a small group here.
    """
    rate = F.when(F.col("tilt") == math.inf, float(MAX_COPIES)).otherwise(_rate(F.col("tilt"), F.col("size")))
    rated = _with_sources(sized, sources).withColumn("rate", rate).drop("tilt")
    return rated.groupBy("source").applyInPandas(_round_source, "source string, size long, n long, source_size long, target double, copies long")


def _extra_copy_bounds(drawn: DataFrame, groups: DataFrame) -> DataFrame:
    """For each source and size, the draw up to which documents get one copy
    more than the rest. Large groups are ranked range by range."""
    wanted = groups.withColumn("extra", F.col("copies") % F.col("n")).where("extra > 0").select(
        F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("unnamed"), F.col("size").alias("length"), "extra",
        F.ceil(F.col("n") / ROWS_PER_RANGE).alias("ranges"))
    rows = drawn.join(wanted, (F.coalesce("source", F.lit("")) == F.col("name")) & (F.col("source").isNull() == F.col("unnamed")) & (F.col("size") == F.col("length")))
    ranged = rows.select("name", "unnamed", "length", "extra", "draw", F.floor(F.col("draw") * F.col("ranges")).alias("range"))
    group = ["name", "unnamed", "length"]
    counts = ranged.groupBy(*group, "range").agg(F.count("*").alias("rows"))
    ahead = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("before", F.coalesce(F.sum("rows").over(ahead), F.lit(0))).drop("rows")
    rank = F.row_number().over(Window.partitionBy(*group, "range").orderBy("draw")) + F.col("before")
    return ranged.join(before, [*group, "range"]).withColumn("rank", rank).where("rank <= extra").groupBy(*group).agg(F.max("draw").alias("bound"))


def plan_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes are words; a NULL text has none. Reruns over the same rows give the
    same copies. Identical rows are drawn alike, so they get the same number
    of copies. An empty table comes back empty. Columns of ``docs`` with one
    of the four names are replaced.
    """
    draw = F.pmod(F.xxhash64(F.col(key), F.col(source), F.lit("mix")), F.lit(1 << 52)) / F.lit(float(1 << 52))
    drawn = materialize(docs.select(F.col(source).alias("source"), word_count(text).alias("size"), draw.alias("draw")))
    sized = materialize(drawn.groupBy("source", "size").agg(F.count("*").alias("n")))
    totals = {r[0]: r[1] for r in sized.groupBy("source").agg(F.sum(F.col("n") * F.col("size"))).collect()}
    sources = {k: _Source(totals[k], t) for k, t in share_targets(totals, weights).items()}
    balance(sized, sources)
    groups = materialize(_rounded_groups(sized, sources))
    bounds = _extra_copy_bounds(drawn, groups)
    group = groups.select(F.col("source").isNull().alias("unnamed"), F.coalesce("source", F.lit("")).alias("name"), F.col("size").alias("length"),
                          "source_size", "target", F.floor(F.col("copies") / F.col("n")).alias("each"))
    plan = materialize(group.join(bounds, ["unnamed", "name", "length"], "left"))
    fresh = docs.drop("size", "source_size", "target", "copies").withColumns({
        "unnamed": F.col(source).isNull(), "name": F.coalesce(F.col(source), F.lit("")), "length": word_count(text), "__draw": draw})
    planned = lookup_join(fresh, plan, ["unnamed", "name", "length"], "inner")
    copies = (F.col("each") + F.coalesce(F.col("__draw") <= F.col("bound"), F.lit(False)).cast("long")).cast("int")
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    return planned.select(*kept, F.col("length").alias("size"), "source_size", "target", copies.alias("copies"))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it."""
    planned = plan_copies(docs, key, text, source, weights)
    return planned.where("copies > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)

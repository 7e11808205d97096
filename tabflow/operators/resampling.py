"""How far quality metrics can be trusted: intervals from resampled rows.

Every key is drawn a Poisson number of times for each resample, a function of
the seed, the key and the resample's number only. So no resample is ever built,
tasks need not agree on anything, and a lost one draws the same again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.operators.metrics import metrics_from_counts

METRICS = ("accuracy", "precision", "recall", "f1", "auc")
ROWS_PER_TASK = 50_000
#: Rows whose draws for all resamples are held in memory at once.
BLOCK_ROWS = 2_000
#: Chance of at most 0, 1, 2, ... draws when one is expected.
DRAWS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
COUNTS = ("pos", "neg", "tp", "fp", "won")


def draws(keys: np.ndarray, resamples: int) -> np.ndarray:
    """How often each key (a 64-bit hash) is in each resample. Resample 0 holds
    everything once."""
    x = keys.astype(np.uint64)[:, None] + np.arange(resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    uniform = ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53
    times = np.searchsorted(DRAWS, uniform, side="right")
    times[:, 0] = 1
    return times


def _stretches(rows: pd.DataFrame, resamples: int) -> Iterator[pd.DataFrame]:
    """Counts of rows in score order, per resample: those with the first score,
    those between, and those with the last.

    ``won`` sums, over the positive rows of a stretch, the negative ones in it
    with a lower score, and half of those with the same.
    """
    score, positive, predicted = (rows[c].to_numpy() for c in ("score", "positive", "predicted"))
    times = draws(rows["key"].to_numpy(), resamples)
    pos, neg = times * positive[:, None], times * ~positive[:, None]
    cuts = sorted({0, int(np.searchsorted(score, score[0], "right")), int(np.searchsorted(score, score[-1], "left")), len(score)})
    for a, b in zip(cuts, cuts[1:]):
        starts = np.flatnonzero(np.diff(score[a:b], prepend=np.nan) != 0)
        p, n = np.add.reduceat(pos[a:b], starts), np.add.reduceat(neg[a:b], starts)
        yield pd.DataFrame({
            "resample": np.arange(resamples + 1), "lowest": score[a], "single": len(starts) == 1, "pos": p.sum(0), "neg": n.sum(0),
            "tp": pos[a:b][predicted[a:b]].sum(0), "fp": neg[a:b][predicted[a:b]].sum(0), "won": (p * (np.cumsum(n, axis=0) - n / 2)).sum(0)})


def metric_intervals(scored: DataFrame, key: str, label: str, score: str, prediction: str = "prediction", resamples: int = 1000, seed: int = 42) -> DataFrame:
    """``metric``, its ``value`` on all rows, and the ``lower`` and ``upper`` end
    of its 95% interval over resamples of the keys.

    A drawn key brings all its rows. All metrics see the same resamples; the ROC
    area leaves out those without both classes. Rows without a 0/1 label or
    a score are ignored. Scores are cut into ranges, each counted on its own; how
    many negative rows lie below a range is then a running sum per resample, so
    equal scores may cover any number of tasks.
    """
    rows = scored.where(F.col(label).isin(0, 1) & F.col(score).isNotNull()).select(
        F.xxhash64(F.lit(seed), key).alias("key"), F.col(score).cast("double").alias("score"),
        (F.col(label) == 1).alias("positive"), (F.col(prediction) == 1).alias("predicted"))
    tasks = math.ceil(max(1, rows.count()) / ROWS_PER_TASK)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                yield from _stretches(batch.iloc[at:at + BLOCK_ROWS], resamples)

    ordered = rows.repartitionByRange(tasks, "score", "key").sortWithinPartitions("score")
    stretches = ordered.mapInPandas(counted, "resample int, lowest double, single boolean, pos long, neg long, tp long, fp long, won double")
    # Stretches of one and the same score are put together again.
    summed = stretches.groupBy("resample", "lowest", "single").agg(*[F.sum(c).alias(c) for c in COUNTS])
    own = F.when(F.col("single"), F.col("pos") * F.col("neg") / 2).otherwise(F.col("won"))
    below = F.coalesce(F.sum("neg").over(Window.partitionBy("resample").orderBy("lowest").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = summed.withColumn("won", own + F.col("pos") * below).groupBy("resample").agg(*[F.sum(c).alias(c) for c in COUNTS])
    cells = sums.where("pos + neg > 0").withColumns({"tn": F.col("neg") - F.col("fp"), "fn": F.col("pos") - F.col("tp")})
    area = F.when((F.col("pos") > 0) & (F.col("neg") > 0), F.col("won") / (F.col("pos") * F.col("neg"))).alias("auc")
    found = metrics_from_counts(cells, {m: m for m in METRICS[:-1]}, keep=["resample", area])
    # Weighted by class, recall is accuracy; rounding must not tell them apart.
    each = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col("accuracy" if m == "recall" else m).alias("v")) for m in METRICS]))
    ends = F.percentile(F.when(F.col("resample") > 0, F.col("v")), F.array(F.lit(0.025), F.lit(0.975)))
    return found.select("resample", each).groupBy("metric").agg(
        F.max(F.when(F.col("resample") == 0, F.col("v"))).alias("value"), ends.alias("__ends")).select(
        "metric", "value", F.get("__ends", F.lit(0)).alias("lower"), F.get("__ends", F.lit(1)).alias("upper"))

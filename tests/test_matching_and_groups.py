"""Misspelt names, travel groups, trait combinations and metric intervals, on
small made-up rows against brute force."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabflow.operators import resampling
from tabflow.operators.companions import linked_groups
from tabflow.operators.trait_sets import common_trait_sets


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def misspelt(r: random.Random, name: str, times: int) -> str:
    for _ in range(times):
        at = r.randrange(len(name) + 1)
        name = name[:at] + r.choice(["", "a", "é", "b", "𝒳"]) + name[at + r.randrange(2):]
    return name


def test_groups_equal_brute_force(spark):
    r = random.Random(4)
    rows = [(i, r.choice([None, f"t{r.randrange(40)}"]), r.choice([None, f"s{r.randrange(30)}"]), r.randrange(3)) for i in r.sample(range(500), 90)]
    rows += [(900 + i, "hot", None, 0) for i in range(60)] + rows[:20]
    parent = {i: i for i, *_ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(rows, 2):
        if (a[1] and a[1] == b[1]) or (a[2] and a[2:] == b[2:]):
            x, y = sorted((root(a[0]), root(b[0])))
            parent[y] = x
    want = {i: (root(i), sum(root(j) == root(i) for j in parent)) for i in parent}
    df = spark.createDataFrame(rows, "id long, t string, s string, f int")
    got = linked_groups(df, "id", [[F.col("t")], [F.col("s"), F.col("f")]]).collect()
    assert len(got) == len(want) and {x.id: (x.group_id, x.group_size) for x in got} == want
    assert linked_groups(df.where("false"), "id", [[F.col("t")]]).count() == 0


def test_common_trait_sets_equal_brute_force(spark):
    r = random.Random(6)
    rows = [(r.choice(["x", "y", "", None]), r.choice([1, 2, 3]), r.choice(["p", "q", f"rare{r.randrange(99)}"]), r.randrange(2)) for _ in range(200)]
    sets: dict[tuple, list[int]] = {(): [y for *_, y in rows]}
    for *values, y in rows:
        traits = [f"{f}={v}" for f, v in zip("abc", values) if v is not None]
        for n in range(1, 4):
            for chosen in combinations(traits, n):
                sets.setdefault(chosen, []).append(y)
    rate = {s: sum(ys) / len(ys) for s, ys in sets.items() if 10 * len(ys) >= len(rows)}
    want = {s: (len(sets[s]), rate[s], min(abs(rate[s] - rate[tuple(t for t in s if t != gone)]) for gone in s)) for s in rate if s}
    df = spark.createDataFrame(rows, "a string, b int, c string, y int")
    for times in (1, 3):
        repeated = df.crossJoin(spark.range(times)).drop("id")
        got = {tuple(x.traits): (x["rows"] // times, x.rate, x.gain) for x in common_trait_sets(repeated, ["a", "b", "c"], "y", min_percent=10).collect()}
        assert got == want
    assert common_trait_sets(df.where("false"), ["a", "b"], "y").count() == 0


def test_intervals_equal_metrics_of_written_out_resamples(spark, monkeypatch):
    """Small blocks and tasks, so that equal scores lie in several of them."""
    monkeypatch.setattr(resampling, "BLOCK_ROWS", 7)
    monkeypatch.setattr(resampling, "ROWS_PER_TASK", 40)
    r = random.Random(3)
    rows = [(r.randrange(100), r.randrange(2), r.choice([0.25, 0.5, round(r.random(), 2)])) for _ in range(150)]
    df = spark.createDataFrame(rows, "id long, y int, p double").withColumn("prediction", (F.col("p") > 0.5).cast("double"))
    got = {x.metric: x for x in resampling.metric_intervals(df, "id", "y", "p", resamples=60, seed=1).collect()}
    table = df.withColumn("key", F.xxhash64(F.lit(1), "id")).toPandas()
    times = resampling.draws(table["key"].to_numpy(), 60)
    accuracy, area = [], []
    for n in times.T:
        s = table.loc[np.repeat(table.index, n)]
        accuracy.append((s["y"] == s["prediction"]).mean())
        high, low = s["p"][s["y"] == 1].to_numpy()[:, None], s["p"][s["y"] == 0].to_numpy()
        area.append(((high > low) + (high == low) / 2).mean())
    for metric, values in (("accuracy", accuracy), ("recall", accuracy), ("auc", area)):
        want = (values[0], *np.percentile(values[1:], [2.5, 97.5]))
        assert (got[metric].value, got[metric].lower, got[metric].upper) == pytest.approx(want)
    assert all(0 <= x.lower <= x.upper <= 1 for x in got.values()) and len(got) == 5


def test_draws_are_poisson():
    times = resampling.draws(pd.util.hash_array(np.arange(2000)), 200)[:, 1:]
    assert times.mean() == pytest.approx(1, abs=0.01) and times.var() == pytest.approx(1, abs=0.02)
    assert (times == 0).mean() == pytest.approx(math.exp(-1), abs=0.005)
    assert abs(np.corrcoef(times[:, 0], times[:, 1])[0, 1]) < 0.1

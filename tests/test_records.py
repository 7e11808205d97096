"""Merging, cleaning and comparing records, on small made-up rows against brute
force and the promises that each job makes."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tabflow.operators import copies as C
from tabflow.operators.companions import others_outcome
from tabflow.operators.drift import category_distances, distribution_distances, number_distances
from tabflow.operators.model import spread
from tabflow.operators.prefix import group_prefix_sums
from tabflow.operators.quantiles import group_median


def rows_of(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def uneven(spark):
    """Values per group with a NULL group, a large one and one without values."""
    r = random.Random(5)
    rows = [(r.choice(["a", "a", "a", "b", None]), r.choice([None, float("nan"), *map(float, range(60))])) for _ in range(3000)]
    return rows + [("none", None), ("none", float("nan")), ("one", 4.0)]


def test_group_prefix_sums_across_buckets_equal_brute_force(spark, uneven):
    counted = Counter((g, v) for g, v in uneven if v is not None and v == v)
    df = spark.createDataFrame([(g, v, n, 1) for (g, v), n in counted.items()], "g string, v double, n long, one long")
    for size in (7, 100_000):
        got = group_prefix_sums(df, ["g"], "v", ["n", "one"], rows_per_bucket=size).collect()
        assert len(got) == len(counted)
        for r in got:
            mates = {v: n for (g, v), n in counted.items() if g == r.g}
            assert r.n_before == sum(n for v, n in mates.items() if v < r.v) and r.n_total == sum(mates.values())
            assert r.one_before == sum(v < r.v for v in mates) and r.one_total == len(mates)


def test_exact_group_medians_equal_brute_force(spark, uneven, monkeypatch):
    df = spark.createDataFrame(uneven, "g string, v double")
    want = {}
    for group in {g for g, _ in uneven}:
        known = sorted(v for g, v in uneven if g == group and v is not None and v == v)
        want[group] = known[(len(known) - 1) // 2] if known else None
    assert dict(map(tuple, group_median(df, ["g"], "v", "m", exact=True).collect())) == want


def test_rows_are_written_out_as_counted(spark, monkeypatch):
    monkeypatch.setattr(C, "LOT", 7)
    df = spark.createDataFrame([("x", 1), ("y", 7), ("z", 50), (None, 8)], "v string, n long")
    got = C.written_out(df, "n", "i").collect()
    assert sorted((str(r.v), r.i) for r in got) == sorted((str(v), i) for v, n in (("x", 1), ("y", 7), ("z", 50), (None, 8)) for i in range(n))


def test_training_rows_lie_in_the_same_places_whatever_the_input(spark):
    rows = [(i % 50, float(i % 7)) for i in range(600)] + [(99, 1.0)] * 600
    df = spark.createDataFrame(rows, "a int, b double")
    placed = lambda d: [tuple(map(tuple, p)) for p in spread(d, rows_per_partition=100).rdd.glom().collect()]
    one, other = placed(df.coalesce(1)), placed(df.orderBy(F.desc("b")).repartition(5))
    assert one == other and len(one) == 12
    assert Counter(r for p in one for r in p) == Counter(rows)
    assert max(sum(r == (99, 1.0) for r in p) for p in one) < 100  # copies spread


def test_merging_twice_changes_nothing(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, None)], "id long, v string")
    landed = spark.createDataFrame([(2, "new", 5, 1), (2, "old", 4, 9), (4, None, 1, 1), (None, "x", 9, 9), (2, "newest", 5, 2)], "id long, v string, at int, line int")
    newest = C.newest_per_key(landed, "id", ["at", "line"])
    once = C.upsert(table, newest, "id")
    assert rows_of(once) == Counter([(1, "a"), (1, "a"), (2, "newest"), (3, None), (4, None)])
    assert rows_of(C.upsert(once, newest, "id")) == rows_of(once)


def test_every_key_is_merged_or_set_aside(spark):
    rows = [(1, "a ", None), (1, "A", 2.0), (1, None, None), (2, "b", 1.0), (2, "c", 1.0), (2, "b", 1.0), (3, " ", None), (None, "n", 1.0), (None, "N", 1.0)]
    df = spark.createDataFrame(rows, "id long, v string, x double")
    clean, aside = C.merge_copies(df, "id", {"v": F.nullif(F.upper(F.trim("v")), F.lit(""))})
    assert rows_of(clean) == Counter([(1, "A", 2.0), (3, None, None), (None, "N", 1.0)])
    assert rows_of(aside) == Counter(r for r in rows if r[0] == 2)
    again, _ = C.merge_copies(df.unionByName(df), "id", {"v": F.nullif(F.upper(F.trim("v")), F.lit(""))})
    assert rows_of(again) == rows_of(clean)


def brute_others(labelled, unlabelled):
    members = defaultdict(lambda: defaultdict(list))
    for t, i, s in labelled:
        members[t][i].append(s)
    for t, i in unlabelled:
        members[t][i]
    out = []
    for side, t, i in [("labelled", t, i) for t, i, _ in labelled] + [("unlabelled", t, i) for t, i in unlabelled]:
        group = members[t] if t is not None else {i: []}
        others = [Fraction(sum(v), len(v)) for k, v in group.items() if k != i and v]
        out.append((side, i, t, len(group), len(others), round(float(sum(others) / len(others)), 9) if others else None))
    return Counter(out)


def test_others_outcome_never_sees_ones_own(spark):
    r = random.Random(2)
    labelled = [(r.choice(["hot", "hot", "hot", "t1", "t2", None]), r.randrange(25), r.randrange(2)) for _ in range(80)]
    unlabelled = [(r.choice(["hot", "t1", "t3"]), 100 + r.randrange(9)) for _ in range(30)]
    frames = lambda rows: (spark.createDataFrame(rows, "t string, id long, y int"), spark.createDataFrame(unlabelled, "t string, id long"))
    got = others_outcome(*frames(labelled), "t", "id", "y").collect()
    assert Counter((*x[:5], None if x[5] is None else round(x[5], 9)) for x in got) == brute_others(labelled, unlabelled)
    flipped = others_outcome(*frames([(t, i, 1 - y if i == 3 else y) for t, i, y in labelled]), "t", "id", "y").collect()
    own = lambda rows: Counter(tuple(x) for x in rows if x.id == 3)
    assert own(got) == own(flipped)


def test_drift_equals_brute_force(spark):
    r = random.Random(8)
    first = [(r.choice(["a", "b", "", None]), r.choice([None, float("nan"), 1.0, 2.5, r.random() * 9])) for _ in range(300)]
    second = [(r.choice(["a", "c", None]), r.random() * 12) for _ in range(200)]
    frame = lambda rows: spark.createDataFrame(rows, "c string, x double").withColumn("gone", F.lit(None).cast("double"))
    share = lambda rows, i, test: sum(test(v[i]) for v in rows if v[i] is not None and v[i] == v[i]) / sum(v[i] is not None and v[i] == v[i] for v in rows)
    tv = sum(abs(share(first, 0, lambda v: v == k) - share(second, 0, lambda v: v == k)) for k in ("a", "b", "c", "")) / 2
    ks = max(abs(share(first, 1, lambda v: v <= k) - share(second, 1, lambda v: v <= k)) for k in [v[1] for v in first + second if v[1] is not None and v[1] == v[1]])
    got = category_distances(frame(first), frame(second), ["c"]).first()
    assert got.distance == pytest.approx(tv) and got.unseen_rows == sum(c == "c" for c, _ in second)
    assert number_distances(frame(first), frame(second), ["x"], rows_per_bucket=20).first().distance == pytest.approx(ks)
    same = {x.feature: x.distance for x in distribution_distances(frame(first), frame(first * 3), ["c"], ["x", "gone"]).collect()}
    assert same == {"c": pytest.approx(0), "x": pytest.approx(0), "gone": None}

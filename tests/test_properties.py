"""Properties checked on generated inputs against plain-Python versions."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabflow.functions.columns import bucketize, extract_token, recode
from tabflow.operators.split import key_hash_side
from tabflow.plans import passengers as Q
from tabflow.plans.presets import FARE_EDGES, FARE_LABELS, TITLE_PATTERN, TITLE_RECODE
from tabflow.plans.workflow import keyed_sides

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_bin(v):
    if v is None or math.isnan(v):
        return FARE_LABELS[-1]
    for edge, label in zip(FARE_EDGES, FARE_LABELS):
        if v <= edge:
            return label
    return FARE_LABELS[-1]


fares = st.one_of(st.none(), st.just(float("nan")), st.sampled_from(FARE_EDGES),
                  st.floats(min_value=-1, max_value=600, allow_nan=False))


@SETTINGS
@given(st.lists(fares, min_size=1, max_size=40))
def test_bins_match_a_python_version(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = {r.i: r.g for r in df.select("i", bucketize(F.col("v"), FARE_EDGES, FARE_LABELS).alias("g")).collect()}
    assert got == {i: python_bin(v) for i, v in enumerate(values)}


FOLD = {old: new for new, olds in TITLE_RECODE.items() for old in olds}
words = st.text(alphabet="abcXYZ .,'é-", min_size=0, max_size=12)


def python_title(name):
    if name is None:
        return None
    m = re.search(r" ([A-Za-z]+)\.", name)
    raw = m.group(1) if m else ""
    return FOLD.get(raw, raw)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.builds(lambda a, t, b: f"{a}, {t}. {b}", words, st.sampled_from(
    ["Mr", "Mrs", "Mlle", "Ms", "Mme", "Dona", "Countess", "Dr", "Prof", "J", "é"]), words), words), max_size=30))
def test_titles_match_a_python_version(spark, names):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    title = recode(extract_token(F.col("n"), TITLE_PATTERN, 1), TITLE_RECODE)
    got = {r.i: r.t for r in df.select("i", title.alias("t")).collect()}
    assert got == {i: python_title(n) for i, n in enumerate(names)}
    assert all(t is None or (" " not in t and "." not in t) for t in got.values())


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=60))
def test_key_hash_side_is_a_function_of_the_key(spark, ids):
    df = spark.createDataFrame([(k,) for k in ids + ids], "k bigint").repartition(3)
    sides = df.select("k", key_hash_side("k").alias("s")).distinct().groupBy("k").count()
    assert sides.filter(F.col("count") > 1).count() == 0


def test_holdout_sides_are_disjoint_and_complete(spark, data_dir_root):
    data = f"{data_dir_root}/sf0.001"
    features = Q.labelled_features(spark, data)
    train, validation = keyed_sides(features, Q.MODEL_SPEC, Q.SPEC.id_col)
    usable = features.dropna(subset=list(Q.MODEL_SPEC.numeric)).filter(~F.isnan("Age") & ~F.isnan("Fare"))
    assert train.count() + validation.count() == usable.count()
    assert train.select("PassengerId").intersect(validation.select("PassengerId")).count() == 0

"""Approximate statistics stay within their rank bounds: the value returned
is an observed one, and its rank is close enough to the median rank."""

from __future__ import annotations

import math
import os

import pytest
from compare import normalise
from pyspark.sql import functions as F

from tabflow.plans import passengers as Q
from tabflow.sources.tables import labelled_passengers, unlabelled_passengers


def ranks_of(values, v):
    """1-based ranks a value can take in the sorted list (ties span a range)."""
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return lo, hi


def within(values, v, slack):
    target = math.ceil(len(values) / 2)
    lo, hi = ranks_of(values, v)
    return hi >= lo and lo - slack <= target <= hi + slack


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_dir_root):
    path = f"{data_dir_root}/{request.param}"
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir_root), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables next to TEST_DATA_DIR")
    return path


def group_ages(spark, data_dir):
    rows = labelled_passengers(spark, data_dir).select("Pclass", "Sex", "Age").collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault((r.Pclass, r.Sex), [])
        if r.Age is not None and not math.isnan(r.Age):
            groups[(r.Pclass, r.Sex)].append(r.Age)
    return groups


def test_group_medians_within_rank_bound(spark, data_dir):
    groups = group_ages(spark, data_dir)
    got = {(r.Pclass, r.Sex): r.MedianAge for r in Q.median_age_by_class_sex(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for key, ages in groups.items():
        if not ages:
            assert got[key] is None
            continue
        assert got[key] in ages
        assert within(sorted(ages), got[key], math.ceil(len(ages) / 10000)), key


def labelled_fares(spark, data_dir):
    return sorted(r.Fare for r in labelled_passengers(spark, data_dir).select("Fare").collect()
                  if r.Fare is not None and not math.isnan(r.Fare))


def test_median_fare_within_one_percent_rank(spark, data_dir):
    fares = labelled_fares(spark, data_dir)
    got = Q.median_fare(spark, data_dir).first().MedianFare
    assert got in fares and within(fares, got, math.ceil(0.01 * len(fares)))


def test_fare_fill_is_one_labelled_value_and_present_fares_stay(spark, data_dir):
    fares = labelled_fares(spark, data_dir)
    out = Q.impute_fare(spark, data_dir)
    raw = unlabelled_passengers(spark, data_dir).select("PassengerId", F.col("Fare").alias("raw"))
    filled = out.filter("Fare_was_missing").select("Fare").distinct().collect()
    assert len(filled) <= 1
    if filled:
        assert filled[0].Fare in fares and within(fares, filled[0].Fare, math.ceil(0.01 * len(fares)))
    assert out.count() == raw.count()
    # Repeated ids may carry different fares, so compare multisets, not a join.
    kept = out.filter(~F.col("Fare_was_missing")).select("PassengerId", "Fare").collect()
    present = raw.filter(F.col("raw").isNotNull()).collect()
    assert normalise(kept) == normalise(present)


def test_age_fill_uses_the_group_median(spark, data_dir):
    groups = group_ages(spark, data_dir)
    out = Q.impute_age_by_group(spark, data_dir).filter("Age_was_missing").collect()
    for r in out:
        ages = groups.get((r.Pclass, r.Sex), [])
        if r.Pclass is None or r.Sex is None or not ages:
            assert r.Age is None
        else:
            assert r.Age in ages and within(sorted(ages), r.Age, math.ceil(len(ages) / 10000))


def test_labelled_features_differ_from_exact_only_in_filled_values(spark, data_dir):
    approx = Q.labelled_features(spark, data_dir).select(
        "PassengerId", *[F.col(c).alias(f"a_{c}") for c in ("Pclass", "Sex", "Embarked", "Title", "Deck", "FamilySize")])
    exact = Q.labelled_features(spark, data_dir, exact=True).select(
        "PassengerId", *[F.col(c).alias(f"e_{c}") for c in ("Pclass", "Sex", "Embarked", "Title", "Deck", "FamilySize")])
    assert normalise(approx.collect()) == normalise(exact.collect())


def test_statistics_table_holds_the_learned_statistics(spark, data_dir):
    stats = Q.imputation_statistics(spark, data_dir).collect()
    ages = {(r.Pclass, r.Sex): r.value for r in stats if r.statistic == "median_age"}
    assert ages == {(r.Pclass, r.Sex): r.MedianAge for r in Q.median_age_by_class_sex(spark, data_dir).collect()}
    fare = [r for r in stats if r.statistic == "median_fare"]
    assert len(fare) == 1 and fare[0].value == Q.median_fare(spark, data_dir).first().MedianFare
    port = [r for r in stats if r.statistic == "mode_embarked"]
    assert len(port) == 1 and port[0].text == Q.embarked_mode(spark, data_dir).first().Embarked
    assert all(r.text is None for r in stats if r.statistic != "mode_embarked")

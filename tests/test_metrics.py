"""Metrics against brute force, against MLlib's evaluators, and the
published holdout confusion matrix as a golden case."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tabflow.operators import metrics as M
from tabflow.operators.prefix import exclusive_prefix_sums


def golden(spark):
    rows = [(0, 0.0)] * 81 + [(0, 1.0)] * 9 + [(1, 0.0)] * 12 + [(1, 1.0)] * 43
    return spark.createDataFrame(rows, "Survived int, prediction double")


def test_golden_confusion_matrix_reproduces_published_metrics(spark):
    row = M.classification_metrics(golden(spark), "Survived").first()
    assert row.accuracy == pytest.approx(0.855172, abs=5e-7)
    assert row.weighted_precision == pytest.approx(0.854261, abs=5e-7)
    assert row.weighted_recall == pytest.approx(0.855172, abs=5e-7)
    assert row.weighted_f1 == pytest.approx(0.854329, abs=5e-7)


@pytest.mark.parametrize("metric,field", [("accuracy", "accuracy"), ("weightedPrecision", "weighted_precision"),
                                          ("weightedRecall", "weighted_recall"), ("f1", "weighted_f1")])
def test_metrics_equal_mllib_evaluator(spark, metric, field):
    rng = random.Random(3)
    rows = [(rng.randint(0, 1), float(rng.random() < 0.4)) for _ in range(500)]
    df = spark.createDataFrame(rows, "Survived int, prediction double")
    ours = M.classification_metrics(df, "Survived").first()[field]
    theirs = MulticlassClassificationEvaluator(labelCol="Survived", predictionCol="prediction", metricName=metric).evaluate(
        df.withColumn("Survived", F.col("Survived").cast("double")))
    assert ours == pytest.approx(theirs, abs=1e-12)


def test_confusion_matrix_omits_empty_cells(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 1.0), (0, 1.0)], "Survived int, prediction double")
    assert [tuple(r) for r in M.confusion_matrix(df, "Survived").collect()] == [(0, 1.0, 1), (1, 1.0, 2)]


def brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_exact_auc_equals_pairwise_count_with_ties(spark):
    rng = random.Random(5)
    pairs = [(rng.randint(0, 1), float(rng.randint(0, 20))) for _ in range(300)]
    df = spark.createDataFrame(pairs, "y int, s double")
    assert M.roc_auc(df, "y", "s").first().auc == pytest.approx(brute_auc(pairs), abs=1e-12)


def test_exact_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.9)], "y int, s double")
    assert M.roc_auc(df, "y", "s").first().auc is None


def test_exact_auc_equals_mllib_without_binning(spark):
    rng = random.Random(8)
    pairs = [(rng.randint(0, 1), rng.random()) for _ in range(3000)]
    df = spark.createDataFrame(pairs, "y int, s double")
    theirs = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y", numBins=0).evaluate(
        df.withColumn("y", F.col("y").cast("double")))
    assert M.roc_auc(df, "y", "s").first().auc == pytest.approx(theirs, abs=1e-9)


def test_binned_auc_thins_like_mllib(spark):
    rng = random.Random(9)
    pairs = [(int(rng.random() < 0.3 + 0.4 * x), x) for x in (rng.random() for _ in range(5000))]
    df = spark.createDataFrame(pairs, "y int, s double").coalesce(1)
    theirs = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y", numBins=1000).evaluate(
        df.withColumn("y", F.col("y").cast("double")))
    ours = M.roc_auc(df, "y", "s", num_bins=1000).first().auc
    assert ours == pytest.approx(theirs, abs=1e-4)
    assert ours == pytest.approx(brute_auc(pairs), abs=5e-3)


def test_binned_auc_is_exact_for_few_scores(spark):
    rng = random.Random(2)
    pairs = [(rng.randint(0, 1), float(rng.randint(0, 5)) / 10) for _ in range(400)]
    df = spark.createDataFrame(pairs, "y int, s double")
    assert M.roc_auc(df, "y", "s", num_bins=1000).first().auc == pytest.approx(brute_auc(pairs), abs=1e-12)


@pytest.mark.parametrize("descending", [False, True])
def test_prefix_sums_across_many_buckets_equal_brute_force(spark, descending):
    rng = random.Random(11)
    keys = rng.sample(range(100000), 2000)
    rows = [(float(k), rng.randint(0, 9)) for k in keys]
    df = spark.createDataFrame(rows, "k double, v long")
    out = {r.k: r.v_before for r in exclusive_prefix_sums(df, "k", ["v"], descending=descending, rows_per_bucket=97).collect()}
    ordered = sorted(rows, reverse=descending)
    running = 0
    for k, v in ordered:
        assert out[k] == running
        running += v


def test_prediction_counts_in_one_pass(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (1.0,)], "prediction double")
    assert tuple(M.prediction_counts(df).first()) == (2, 1, 3)

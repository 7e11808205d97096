"""Calibration, repeated keys, unscorable rows and state fitted on replaced data."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabflow.operators.metrics import calibration
from tabflow.operators.profile import repeated_keys
from tabflow.plans import passengers, survival
from tabflow.sources.tables import labelled_passengers


def test_calibration_puts_equal_probabilities_in_one_decile(spark):
    rows = [(0.1, 0)] * 4 + [(0.5, 1), (0.5, 0)] + [(0.9, 1)] * 4
    got = calibration(spark.createDataFrame(rows, "p double, y int"), "y", "p").orderBy("decile").collect()
    assert [(r["decile"], r["rows"], r["min_probability"], r["max_probability"], r["observed_rate"]) for r in got] == [
        (1, 4, 0.1, 0.1, 0.0), (5, 2, 0.5, 0.5, 0.5), (7, 4, 0.9, 0.9, 1.0)]


def test_repeated_keys_tell_copies_from_changes(spark):
    nan = float("nan")
    rows = [(1, "a", 1.0), (2, "b", nan), (2, "b", nan), (3, None, 1.0), (3, "", 1.0), (3, "", 1.0), (4, "c", None), (4, "d", nan)]
    got = repeated_keys(spark.createDataFrame(rows, "id long, name string, fare double"), "id").orderBy("id").collect()
    assert [tuple(r) for r in got] == [(2, 2, 1, 1, 0, []), (3, 3, 2, 1, 1, ["name"]), (4, 2, 2, 0, 1, ["name", "fare"])]


def test_scores_and_report_cover_every_row(spark, data_dir_root):
    folder = f"{data_dir_root}/sf0.001"
    features = passengers.unlabelled_features(spark, folder)
    odd = features.limit(3).withColumn("Fare", F.lit(float("nan")))
    every = features.unionByName(odd)
    scores, left_out = survival.score_and_report(survival.full_model(spark, folder), every, survival.MODEL_SPEC, ["PassengerId"], "test")
    assert left_out.count() >= 3 and scores.count() + left_out.count() == every.count()


def test_statistics_follow_a_replaced_table(spark, data_dir_root, scratch_dir):
    rows = labelled_passengers(spark, f"{data_dir_root}/sf0.001")
    table = f"{scratch_dir}/passengers_labelled.parquet"
    rows.write.parquet(table)
    fare = lambda: passengers.imputation_statistics(spark, scratch_dir).collect()
    before = fare()
    assert fare() == before
    rows.withColumn("Fare", F.col("Fare") + 1000).write.mode("overwrite").parquet(table)
    assert fare() != before

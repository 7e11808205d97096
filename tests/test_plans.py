"""Physical plans: work stays in the JVM, filters and column pruning reach
the Parquet scan, one-pass profiles scan once, lookups are broadcast."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from tabflow.operators.joins import crowd_join, lookup_join
from tabflow.plans import documents, manifests, passengers

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def data(data_dir_root):
    return f"{data_dir_root}/sf0.001"


@pytest.mark.parametrize("job", [
    passengers.survival_by_class, passengers.missing_profile, passengers.summary_stats,
    passengers.engineer_features_exact, passengers.string_index, passengers.roc_auc_exact,
    passengers.classification_metrics, manifests.load_manifest_files, documents.doc_quality_rate_by_source,
])
def test_no_python_in_the_plan(spark, data, job):
    text = plan(job(spark, data))
    assert not any(node in text for node in PYTHON_NODES), text


def test_missing_profile_scans_once(spark, data):
    scans = re.findall(r"^\(\d+\) Scan parquet", plan(passengers.missing_profile(spark, data)), re.MULTILINE)
    assert len(scans) == 1


def test_filters_and_columns_reach_the_scan(spark, data):
    text = plan(passengers.cohort_exact_match(spark, data))
    assert "PushedFilters" in text and "EqualTo(Pclass,1)" in text and "EqualTo(Sex,female)" in text
    scan = plan(passengers.survival_by_class(spark, data))
    read_schema = [line for line in scan.splitlines() if "ReadSchema" in line][0]
    assert "Pclass" in read_schema and "Survived" in read_schema and "Name" not in read_schema


def test_statistics_lookup_is_broadcast(spark, data):
    text = plan(passengers.engineer_features_unlabelled(spark, data))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_document_text_is_reduced_before_the_join(spark, data):
    text = plan(documents.doc_quality_view(spark, data))
    # Formatted plans number children before parents; the projection right
    # above the join sees the join's output, which must not hold the text.
    details = [d.strip() for d in text.split("\n\n")]
    join = min(int(m.group(1)) for d in details
               if (m := re.match(r"\((\d+)\) (BroadcastHashJoin|SortMergeJoin|ShuffledHashJoin)", d)))
    above = [d for d in details if (m := re.match(r"\((\d+)\) Project", d)) and int(m.group(1)) > join]
    assert above
    join_output = [line for line in above[0].splitlines() if line.startswith("Input")][0]
    assert "n_spaces" in join_output and not re.search(r"\btext#", join_output), text


def test_lookup_join_keeps_order_and_falls_back_to_a_shuffle_join(spark):
    from tabflow.operators.joins import lookup_join

    df = spark.createDataFrame([(1, "a", 10.0), (2, None, 20.0), (3, "b", 30.0)], "id int, k string, v double")
    lookup = spark.createDataFrame([("a", 1.5), ("b", 2.5)], "k string, m double")
    joined = lookup_join(df, lookup, ["k"])
    assert joined.columns == ["id", "k", "v", "m"]
    assert sorted((r.id, r.m) for r in joined.collect()) == [(1, 1.5), (2, None), (3, 2.5)]
    assert "BroadcastHashJoin" in plan(joined)
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # let only the explicit bound decide
    try:
        big = lookup_join(df, lookup, ["k"], max_broadcast_bytes=1)
        assert "BroadcastHashJoin" not in plan(big)
        assert sorted((r.id, r.m) for r in big.collect()) == [(1, 1.5), (2, None), (3, 2.5)]
    finally:
        spark.conf.set(key, before)


def test_a_large_lookup_is_not_broadcast_on_a_small_estimate(spark):
    df = spark.range(100).withColumnRenamed("id", "k")
    lookup = spark.range(50).select(F.col("id").alias("k"), F.lit("x").alias("v"))
    joined = lookup_join(df, lookup, ["k"], max_broadcast_bytes=1)
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.where("v is not null").count() == 50


def test_rows_of_crowded_keys_are_joined_where_they_are(spark):
    df = spark.createDataFrame([("a", i) for i in range(20)] + [("b", 1), ("c", 2), (None, 3)], "k string, i int")
    sizes = df.groupBy("k").agg(F.count(F.lit(1)).alias("n")).where("k <> 'c'")
    joined = crowd_join(df, sizes, ["k"], "n", crowd=5)
    assert sorted(map(tuple, joined.collect())) == sorted([("a", i, 20) for i in range(20)] + [("b", 1, 1)])
    text = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text and "SortMergeJoin" in text

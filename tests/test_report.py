"""The one-table profile report agrees with the individual profile jobs."""

from __future__ import annotations

import os

import pytest
from compare import normalise
from pyspark.sql import functions as F

from tabflow.plans import passengers as Q
from tabflow.plans import survival as S


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def report(request, spark, data_dir_root):
    path = f"{data_dir_root}/{request.param}"
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir_root), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables next to TEST_DATA_DIR")
    return path, S.eda_report(spark, path).collect()


def section(rows, name):
    return [r for r in rows if r.section == name]


def test_class_rates_match(spark, report):
    path, rows = report
    got = {r.group_value: (r.rows, r.positives) for r in section(rows, "class")}
    want = {None if r.Pclass is None else str(r.Pclass): (r.Total, r.Survived) for r in Q.survival_by_class(spark, path).collect()}
    assert got == want


def test_bands_and_best_groups_match(spark, report):
    path, rows = report
    bands = {r.group_value: (r.rows, r.rate) for r in section(rows, "age_band")}
    want = {r.AgeGroup: (r.Count, r.Survival_Rate) for r in Q.age_band_profile(spark, path).collect()}
    assert bands == want
    best = Q.best_class(spark, path).first()
    assert section(rows, "best_class")[0].group_value == str(best.Pclass)
    assert section(rows, "best_class")[0].pct == best.Survival_Percentage
    assert section(rows, "best_age_band")[0].group_value == Q.best_age_band(spark, path).first().AgeGroup


def test_cohorts_and_missing_match(spark, report):
    path, rows = report
    assert section(rows, "cohort_exact_match")[0].rows == Q.cohort_exact_match(spark, path).count()
    assert section(rows, "cohort_any_age_match")[0].rows == Q.cohort_any_age_match(spark, path).count()
    got = [(r.group_value, r.rows, r.pct) for r in section(rows, "missing")]
    want = [(r.column_name, r.missing, r.missing_pct) for r in Q.missing_profile(spark, path).collect()]
    assert normalise(got) == normalise(want)


def test_port_and_sex_sections_keep_raw_values(spark, report):
    path, rows = report
    ports = {r.group_value for r in section(rows, "port")}
    want = {r.Embarked for r in Q.survival_by_port(spark, path).select(F.col("Embarked")).collect()}
    assert ports == want
    assert sum(r.rows for r in section(rows, "sex")) == section(rows, "overall")[0].rows

"""Profiles and derived columns of eight made-up passengers, with results worked
out by hand."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tabflow.operators import split
from tabflow.plans import passengers as Q
from tabflow.sources.tables import LABELLED_PASSENGERS, UNLABELLED_PASSENGERS

#       id y  class name              sex       age   sib par ticket fare  cabin port
ROWS = [(1, 1, 1, "A, Mrs. B", "female", 30.0, 1, 0, "T1", 80.0, "C1", "C"),
        (2, 0, 1, "C, Mr. D", "male", 40.0, 1, 0, "T1", 80.0, None, "S"),
        (3, 0, 3, "E, Mr. F", "male", 20.0, 0, 0, "T2", 8.0, None, "S"),
        (4, 1, 3, "G, Miss. H", "female", 10.0, 1, 2, "T3", 20.0, "", "S"),
        (5, 0, 3, "I, Master. J", "male", None, 1, 2, "T3", 20.0, None, ""),
        (6, 1, 3, "K, Miss. L", "female", 20.0, 0, 0, "T4", 8.0, None, None),
        (7, 0, 3, "M, Mr. N", "male", None, 0, 0, "T5", 8.0, None, "Q"),
        (8, 0, None, "O, Mr. P", None, 24.0, 0, 0, "T6", None, None, "Q")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("passengers"))
    spark.createDataFrame(ROWS, LABELLED_PASSENGERS).write.parquet(f"{root}/passengers_labelled.parquet")
    spark.createDataFrame([r[:1] + r[2:] for r in ROWS[:3]], UNLABELLED_PASSENGERS).write.parquet(f"{root}/passengers_unlabelled.parquet")
    return root


def rows(df, places=6):
    return Counter(tuple(round(v, places) if isinstance(v, float) else v for v in r) for r in df.collect())


EXPECTED = {
    "survival_by_sex": [("female", 3, 3, 1.0, 100.0), ("male", 4, 0, 0.0, 0.0), (None, 1, 0, 0.0, 0.0)],
    "survival_by_class_sex": [(1, "female", 1, 1, 1.0, 100.0), (1, "male", 1, 0, 0.0, 0.0), (3, "female", 2, 2, 1.0, 100.0), (3, "male", 3, 0, 0.0, 0.0), (None, None, 1, 0, 0.0, 0.0)],
    "overall_survival": [(8, 3, 5, 37.5)],
    "embarked_value_counts": [("S", 3), ("Q", 2), ("C", 1), ("", 1), (None, 1)],
    "survived_value_counts": [(0, 5), (1, 3)],
    "survival_by_family_size": [(1, 4, 0.25, 25.0), (2, 2, 0.5, 50.0), (4, 2, 0.5, 50.0)],
    "survival_by_port": [("S", 3, 0.333333, 33.33), ("Q", 2, 0.0, 0.0), ("C", 1, 1.0, 100.0), ("", 1, 0.0, 0.0), (None, 1, 1.0, 100.0)],
    "family_features": [(1, 2, 0), (2, 2, 0), (3, 1, 1), (4, 4, 0), (5, 4, 0), (6, 1, 1), (7, 1, 1), (8, 1, 1)],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_gives_hand_made_values(spark, folder, job):
    assert rows(getattr(Q, job)(spark, folder)) == Counter(EXPECTED[job])


def test_ages_are_summed_up_without_missing_ones(spark, folder):
    count, mean, deviation, least, most = Q.age_summary(spark, folder).first()
    # 30, 40, 20, 10, 20 and 24: squares of the distances to 24 add up to 520.
    assert (count, mean, least, most) == (6, 24.0, 10.0, 40.0) and deviation == pytest.approx(math.sqrt(520 / 5))


def test_shapes_name_rows_columns_and_types(spark, folder):
    shapes = [r.asDict() for r in Q.table_shape(spark, folder).collect()]
    assert [8, 12] in [[v for v in s.values() if isinstance(v, int)][:2] for s in shapes]
    assert [3, 11] in [[v for v in s.values() if isinstance(v, int)][:2] for s in shapes]


def test_split_sizes_count_each_side(spark):
    df = spark.createDataFrame([("train",), ("validation",), ("train",)], "split string")
    assert rows(split.split_sizes(df)) == Counter([("train", 2), ("validation", 1)])

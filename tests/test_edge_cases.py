"""Edge cases of the column functions, quantiles, imputation and profiles,
on small tables built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions.columns import bucketize, extract_token, is_missing, prefix_category, recode
from tabflow.operators import profile as P
from tabflow.operators.impute import NothingToLearn, fit_imputation
from tabflow.operators.quantiles import column_mode, group_median, table_median
from tabflow.plans.presets import AGE_EDGES, AGE_LABELS, FARE_EDGES, FARE_LABELS, TITLE_PATTERN, TITLE_RECODE

def one_col(spark, values, dtype="double", name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_age_bins_are_closed_on_the_right(spark):
    ages = [12.0, 12.5, 18.0, 35.0, 60.0, 60.5, None, float("nan")]
    rows = one_col(spark, ages).select(bucketize(F.col("x"), AGE_EDGES, AGE_LABELS).alias("g")).collect()
    assert [r.g for r in rows] == ["Child", "Teen", "Teen", "Young_Adult", "Adult", "Senior", "Senior", "Senior"]


def test_fare_bins_use_exact_edges(spark):
    fares = [0.0, 7.91, 7.925, 14.454, 14.4541, 14.4542, 31.0, 31.45, None, float("nan")]
    rows = one_col(spark, fares).select(bucketize(F.col("x"), FARE_EDGES, FARE_LABELS).alias("g")).collect()
    assert [r.g for r in rows] == ["Low", "Low", "Medium", "Medium", "High", "High", "High", "Very_High", "Very_High", "Very_High"]


def test_band_labels_are_off_by_one_and_sort_numerically(spark):
    df = spark.createDataFrame([(0.17, 1, 1.0), (10.0, 0, 2.0), (20.0, 1, 3.0), (100.0, 0, 4.0), (230.0, 1, 5.0), (None, 1, 6.0)],
                               "Age double, Survived int, Fare double")
    rows = P.band_profile(df, "Age", 10, "Survived", "Fare").collect()
    assert [r.AgeGroup for r in rows] == ["1-10", "11-20", "21-30", "101-110", "231-240"]
    assert [r.Band_Start for r in rows] == [0, 10, 20, 100, 230]


@pytest.mark.parametrize("exact", [True, False])
def test_group_median_is_an_observed_lower_median(spark, exact):
    df = spark.createDataFrame([("a", v) for v in [1.0, 2.0, 3.0, 4.0, None]] + [("b", None)], "k string, v double")
    rows = {r.k: r.m for r in group_median(df, ["k"], "v", "m", exact=exact).collect()}
    assert rows == {"a": 2.0, "b": None}


@pytest.mark.parametrize("exact", [True, False])
def test_quantiles_ignore_nan(spark, exact):
    df = one_col(spark, [1.0, 2.0, 3.0, float("nan"), float("nan"), None])
    row = table_median(df, "x", "m", exact=exact).first()
    assert row.m == 2.0 and row.n == 3


def test_imputation_fills_only_missing_values_and_learns_from_reference(spark):
    ref = spark.createDataFrame([
        (1, 1, "f", 30.0, 10.0, "S"), (2, 1, "f", 40.0, 20.0, "S"), (3, 1, "f", 50.0, 30.0, "C"),
        (4, 3, "m", None, None, ""), (5, 3, "m", 20.0, float("nan"), None),
    ], "PassengerId bigint, Pclass int, Sex string, Age double, Fare double, Embarked string")
    fitted = fit_imputation(ref, ["Pclass", "Sex"], "Age", "Fare", "Embarked", exact=True)
    assert fitted.mode_value == "S"
    assert fitted.median_value == 20.0
    target = spark.createDataFrame([
        (10, 1, "f", None, None, None),
        (11, 3, "m", None, 0.0, "s"),
        (12, 2, "f", None, float("nan"), ""),   # group absent from the learning table
        (13, None, "f", None, 5.0, "Q"),       # NULL key matches nothing
        (14, 1, "f", float("nan"), 7.0, "C"),  # NaN age is a value
    ], "PassengerId bigint, Pclass int, Sex string, Age double, Fare double, Embarked string")
    out = {r.PassengerId: r for r in fitted.transform(target).collect()}
    assert out[10].Age == 40.0 and out[10].Fare == 20.0 and out[10].Embarked == "S"
    assert out[11].Age == 20.0 and out[11].Fare == 0.0 and out[11].Embarked == "s"
    assert out[12].Age is None and math.isnan(out[12].Fare) and out[12].Embarked == "S"
    assert out[13].Age is None and out[13].Embarked == "Q"
    assert math.isnan(out[14].Age)


def test_imputation_fails_clearly_without_values(spark):
    ref = spark.createDataFrame([(1, "f", None, None, None)], "Pclass int, Sex string, Age double, Fare double, Embarked string")
    with pytest.raises(NothingToLearn, match="Fare"):
        fit_imputation(ref, ["Pclass", "Sex"], "Age", "Fare", "Embarked")


def test_mode_breaks_ties_on_the_smaller_value_and_skips_blanks(spark):
    df = one_col(spark, ["b", "a", "b", "a", "", "", "", None, None, None, None], "string")
    row = column_mode(df, "x").first()
    assert (row.x, row["count"]) == ("a", 2)


def test_mode_fails_when_nothing_is_recorded(spark):
    df = one_col(spark, ["", None], "string")
    with pytest.raises(Exception, match="no x value"):
        column_mode(df, "x").collect()


def test_titles_are_extracted_and_folded(spark):
    # Made-up names for the test.
    names = [
        "Xavi, the Countess. of Y", "Van Der Berg, Mr. C", "Lee, J. Tom", "St. Ane, Mrs. B", "Roe, Mlle. A",
        "Roe, Ms. B", "Roe, Mme. C", "Roe, Dona. D", "Roe, Prof. E", "No Title Here", None, "Café, Mr. Ámbar",
    ]
    df = one_col(spark, names, "string", "Name")
    raw = extract_token(F.col("Name"), TITLE_PATTERN, 1)
    rows = df.select(raw.alias("r"), recode(raw, TITLE_RECODE).alias("t")).collect()
    assert [r.t for r in rows] == ["Rare", "Mr", "J", "Mrs", "Miss", "Miss", "Mrs", "Rare", "Prof", "", None, "Mr"]


def test_deck_is_first_character_or_unknown(spark):
    df = one_col(spark, [None, "", "B1 B2", "F G1", "c12"], "string", "Cabin")
    rows = df.select(prefix_category(F.col("Cabin"), 1, "Unknown").alias("d")).collect()
    assert [r.d for r in rows] == ["Unknown", "Unknown", "B", "F", "c"]


def test_missing_profile_counts_numeric_nulls_without_cast_errors(spark):
    df = spark.createDataFrame([(1, None, " ", float("nan")), (None, 2.0, "", None), (3, 3.0, None, 1.0)],
                               "a int, b double, c string, d double")
    rows = P.missing_profile(df).collect()
    assert [(r.column_position, r.column_name, r.missing) for r in rows] == [(1, "a", 1), (2, "b", 1), (3, "c", 2), (4, "d", 1)]
    assert rows[2].missing_pct == 66.67


def test_missing_profile_of_empty_table_has_null_percentages(spark):
    df = spark.createDataFrame([], "a int, c string")
    rows = P.missing_profile(df).collect()
    assert [(r.missing, r.missing_pct) for r in rows] == [(0, None), (0, None)]


def test_single_row_group_has_null_deviation(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 1.0), (2, 3.0)], "Pclass int, Fare double")
    rows = {r.Pclass: r for r in P.numeric_stats_by(df, ["Pclass"], "Fare").collect()}
    assert rows[1].StdDev_Fare is None and rows[2].StdDev_Fare == pytest.approx(math.sqrt(2))


def test_is_missing_never_compares_numbers_with_text(spark):
    df = spark.createDataFrame([(None, ""), (1, "x")], "n int, s string")
    rows = df.select(is_missing("n", T.IntegerType()).alias("a"), is_missing("s", T.StringType()).alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [(True, True), (False, False)]


def test_cohort_any_age_is_not_a_range(spark):
    df = spark.createDataFrame([(1, 19.0, "male"), (2, 19.5, "male"), (3, 20.0, "male"), (4, 20.0, "Male")],
                               "id int, Age double, Sex string")
    rows = P.matching_rows(df, {"Sex": "male"}, any_of={"Age": [19.0, 20.0]}).collect()
    assert sorted(r.id for r in rows) == [1, 3]


def test_summary_treats_text_as_text(spark):
    df = spark.createDataFrame([("10", 1.0), ("9", float("nan")), (None, 3.0)], "s string, v double")
    rows = {r.column_name: r for r in P.summary_stats(df).collect()}
    assert rows["s"].mean is None and rows["s"].min_text == "10" and rows["s"].max_text == "9"
    assert rows["s"]["count"] == 2
    assert math.isnan(rows["v"].mean) and math.isnan(rows["v"].max_value) and rows["v"].min_value == 1.0


def test_head_rows_order_is_total(spark):
    df = spark.createDataFrame([(2, "b"), (1, "z"), (1, None), (1, "a")], "id int, v string")
    rows = P.head_rows(df, 3, ["id"]).collect()
    assert [(r.id, r.v) for r in rows] == [(1, None), (1, "a"), (1, "z")]


def test_top_groups_breaks_ties_on_key_with_null_first(spark):
    df = spark.createDataFrame([(None, 50.0), (1, 50.0), (2, 40.0)], "k int, p double")
    assert P.top_groups(df, "p", ["k"]).first().k is None


def test_saved_statistics_load_back_and_fill_the_same_way(spark, scratch_dir):
    from tabflow.operators.impute import load_imputation

    ref = spark.createDataFrame([
        (1, "f", 30.0, 10.0, "S"), (1, "f", 40.0, 20.0, "C"), (3, "m", 20.0, 30.0, "S"), (None, "m", 50.0, None, ""),
    ], "Pclass int, Sex string, Age double, Fare double, Embarked string")
    fitted = fit_imputation(ref, ["Pclass", "Sex"], "Age", "Fare", "Embarked", exact=True)
    path = f"{scratch_dir}/stats"
    fitted.save(path)
    loaded = load_imputation(spark, path, ["Pclass", "Sex"], "Age", "Fare", "Embarked")
    assert (loaded.median_value, loaded.mode_value, loaded.group_rows) == (fitted.median_value, fitted.mode_value, 3)
    target = spark.createDataFrame([(1, "f", None, None, None), (3, "m", None, 1.0, "Q"), (2, "m", None, None, "")],
                                   "Pclass int, Sex string, Age double, Fare double, Embarked string")
    assert sorted(map(tuple, loaded.transform(target).collect()), key=str) == sorted(
        map(tuple, fitted.transform(target).collect()), key=str)
    stats = {r.statistic for r in spark.read.parquet(path).collect()}
    assert stats == {"median_age", "median_fare", "mode_embarked"}

"""Encoding semantics, training-input validation, and model invariants."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabflow.operators import metrics as M
from tabflow.operators import model as forests
from tabflow.operators.importance import in_random_order, permutation_importance
from tabflow.operators.model import (
    InvalidTrainingInput,
    ModelSpec,
    blank_categories_to_null,
    bundled,
    encoding_pipeline,
    fit_model,
    score,
    score_counted,
    unscorable_rows,
)
from tabflow.plans import passengers as Q
from tabflow.plans import survival as S
from tabflow.plans.workflow import cross_validate

SMALL_FOREST = {"numTrees": 5, "maxDepth": 4, "maxBins": 32, "seed": 42}


def test_indices_by_frequency_and_unseen_values_encode_as_zeros(spark):
    spec = ModelSpec(("c",), (), "y", SMALL_FOREST)
    fit_rows = spark.createDataFrame([("c",), ("c",), ("a",), ("b",)], "c string")
    model = encoding_pipeline(spec).fit(fit_rows)
    rows = spark.createDataFrame([("a",), ("b",), ("c",), ("z",), (None,), ("",)], "c string")
    out = model.transform(blank_categories_to_null(rows, ["c"])).select(
        "c_index", vector_to_array("c_vec").alias("v")).collect()
    assert [r.c_index for r in out] == [1.0, 2.0, 0.0, 3.0, 3.0, 3.0]
    assert all(len(r.v) == 3 for r in out)
    assert [r.v for r in out[3:]] == [[0.0, 0.0, 0.0]] * 3


def small_training(spark, label_values, cat_values):
    rows = [(label_values[i % len(label_values)], cat_values[i % len(cat_values)], float(i)) for i in range(40)]
    return spark.createDataFrame(rows, "y int, c string, x double")


def test_empty_category_values_do_not_break_training(spark):
    spec = ModelSpec(("c",), ("x",), "y", SMALL_FOREST)
    df = small_training(spark, [0, 1], ["a", "", "b", None])
    model = fit_model(df, spec)
    scored = score(model, df, spec).collect()
    assert len(scored) == 40 and {r.prediction for r in scored} <= {0.0, 1.0}


@pytest.mark.parametrize("labels,cats,column,check", [
    ([0, None, 1], ["a"], "y", "label_values"),
    ([0, 0], ["a"], "y", "label_classes"),
    ([0, 1], [None, ""], "c", "category_present"),
])
def test_invalid_training_input_fails_naming_the_column(spark, labels, cats, column, check):
    spec = ModelSpec(("c",), ("x",), "y", SMALL_FOREST)
    with pytest.raises(InvalidTrainingInput, match=f"{check} on {column}"):
        fit_model(small_training(spark, labels, cats), spec)


def test_unscorable_rows_list_reasons_in_feature_order(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (2, 1.0, 2.0), (3, 1.0, None)], "id int, a double, b double")
    rows = {r.id: r.reasons for r in unscorable_rows(df, ["a", "b"], ["id"]).collect()}
    assert rows == {1: ["a", "b"], 3: ["b"]}


@pytest.fixture(scope="module")
def sf001(data_dir_root):
    return f"{data_dir_root}/sf0.01"


def test_holdout_quality(spark, sf001):
    metrics = S.holdout_evaluation(spark, sf001).first()
    confusion = S.holdout_confusion_matrix(spark, sf001).collect()
    n = sum(r["count"] for r in confusion)
    correct = sum(r["count"] for r in confusion if r.Survived == r.prediction)
    majority = max(sum(r["count"] for r in confusion if r.Survived == c) for c in (0, 1)) / n
    assert metrics.accuracy == pytest.approx(correct / n)
    assert metrics.recall == pytest.approx(metrics.accuracy)
    assert metrics.accuracy >= 0.70 and metrics.accuracy > majority
    assert metrics.auc > 0.5
    for field in ("accuracy", "precision", "recall", "f1", "auc"):
        assert 0.0 <= metrics[field] <= 1.0


def test_scoring_invariants(spark, sf001):
    scored = S.score_unlabelled(spark, sf001)
    rows = scored.collect()
    unlabelled = Q.unlabelled_passengers(spark, sf001).count()
    unscorable = Q.unscorable_rows(spark, sf001).count()
    assert len(rows) == unlabelled - unscorable
    assert all(0.0 <= r.p_survived <= 1.0 for r in rows)
    assert all(r.prediction == (1.0 if r.p_survived > 0.5 else 0.0) for r in rows)
    counts = S.model_prediction_counts(spark, sf001).first()
    assert counts.Survived_Predicted + counts.Died_Predicted == counts.Total == len(rows)


def test_equal_features_get_equal_scores(spark, sf001):
    features = Q.unlabelled_features(spark, sf001)
    scored = score(S.full_model(spark, sf001), features, Q.MODEL_SPEC, keep=[*Q.MODEL_SPEC.categorical, *Q.MODEL_SPEC.numeric])
    spread = scored.groupBy(*Q.MODEL_SPEC.categorical, *Q.MODEL_SPEC.numeric).agg(
        F.countDistinct("p_survived").alias("n"))
    assert spread.filter(F.col("n") > 1).count() == 0


def test_label_is_not_a_feature(spark, sf001):
    model = S.full_model(spark, sf001)
    assembler = model.stages[2]
    assert Q.SPEC.label not in assembler.getInputCols()


def test_landed_lines_are_parsed_once_for_all_scoring_steps(spark, sf001):
    read = S.score_landed_manifests(spark, sf001).inputFiles()
    assert read and not any("manifest_lines" in path for path in read)


def test_retraining_comparison_scores_both_sets_on_the_same_rows(spark, sf001):
    rows = {r.training_set: r for r in S.retrain_with_landed_records(spark, sf001).collect()}
    alone = S.holdout_evaluation(spark, sf001).first()
    for field in ("accuracy", "precision", "recall", "f1", "auc"):
        assert rows["labelled"][field] == pytest.approx(alone[field])
    landed = S.landed_labelled_records(spark, sf001)
    assert landed.filter(~F.col("Survived").isin(0, 1) | F.col("Survived").isNull()).count() == 0
    assert rows["labelled_plus_landed"].training_rows > rows["labelled"].training_rows
    assert rows["labelled_plus_landed"].accuracy >= 0.70


def test_holdout_predictions_agree_with_the_metrics(spark, sf001):
    rows = S.holdout_predictions(spark, sf001).collect()
    confusion = S.holdout_confusion_matrix(spark, sf001).collect()
    assert len(rows) == sum(r["count"] for r in confusion)
    accuracy = sum(1 for r in rows if r.Survived == r.prediction) / len(rows)
    assert accuracy == pytest.approx(S.holdout_evaluation(spark, sf001).first().accuracy)
    assert all(r.prediction == (1.0 if r.p_survived > 0.5 else 0.0) for r in rows)


def test_document_workflow_on_a_second_schema(spark, data_dir_root):
    from tabflow.plans import documents as D

    data = f"{data_dir_root}/sf0.001"
    out = D.doc_quality_workflow(spark, data)
    view = D.doc_quality_view(spark, data)
    expected = view.filter(F.col("quality").isNull() & F.col("n_chars").isNotNull() & F.col("n_spaces").isNotNull())
    rows = out.collect()
    assert len(rows) == expected.count()
    assert {r.quality for r in rows} <= {0, 1}
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in expected.select("doc_id").collect())
    assert out.columns == ["doc_id", "quality"]


def test_assembled_vectors_equal_a_brute_force_layout(spark, data_dir_root):
    import math

    data = f"{data_dir_root}/sf0.001"
    index = {}
    width = {}
    for r in Q.string_index(spark, data).collect():
        index[(r.column_name, r.value)] = r["index"]
        width[r.column_name] = width.get(r.column_name, 0) + 1
    offsets, total = {}, 0
    for c in Q.MODEL_SPEC.categorical:
        offsets[c] = total
        total += width.get(c, 0)
    expected = set()
    for r in Q.engineer_features_exact(spark, data).filter("side = 'unlabelled'").collect():
        nums = [r[c] for c in Q.MODEL_SPEC.numeric]
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in nums):
            continue
        for c in Q.MODEL_SPEC.categorical:
            if (c, r[c]) in index:
                expected.add((r.PassengerId, offsets[c] + index[(c, r[c])], 1.0))
        for j, v in enumerate(nums):
            if float(v) != 0.0:
                expected.add((r.PassengerId, total + j, float(v)))
    got = {tuple(r) for r in Q.assemble_features(spark, data).collect()}
    assert got == expected


def test_random_split_size_is_within_its_bound(spark, sf001):
    import math

    rows = Q.train_validation_split(spark, sf001).collect()
    n = len(rows)
    v = sum(1 for r in rows if r.split == "validation")
    assert {r.split for r in rows} == {"train", "validation"}
    assert abs(v - 0.2 * n) <= 4 * math.sqrt(0.16 * n)
    assert n == Q.labelled_passengers(spark, sf001).count()


def test_forest_summary_covers_every_vector_slot(spark, sf001):
    rows = S.fit_forest_model(spark, sf001).collect()
    width = len(S.full_model(spark, sf001).stages[-1].featureImportances)
    assert [r.position for r in rows] == list(range(width))
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert all(r.trees == 100 for r in rows)
    assert [r.feature for r in rows][-len(Q.MODEL_SPEC.numeric):] == list(Q.MODEL_SPEC.numeric)


def test_workflow_writes_the_refitted_forest_predictions(spark, data_dir_root):
    import glob

    data = f"{data_dir_root}/sf0.001"
    written = S.survival_workflow(spark, data)
    expected = S.score_unlabelled(spark, data).select("PassengerId", F.col("prediction").cast("int").alias("Survived"))
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))
    parts = sorted(f for path in written.inputFiles() for f in glob.glob(path.replace("file:", "")))
    ids = []
    for part in parts:
        with open(part, encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert lines[0] == "PassengerId,Survived"
        ids += [int(line.split(",")[0]) for line in lines[1:]]
    assert ids == sorted(ids)


def test_holdout_can_learn_statistics_from_the_training_side_only(spark, data_dir_root):
    from tabflow.operators.split import key_hash_side

    data = f"{data_dir_root}/sf0.001"
    held = S.holdout_run(spark, data, statistics_from="train")
    metrics = held.metrics(Q.SPEC.label).first()
    assert metrics.accuracy >= 0.70 and metrics.recall == pytest.approx(metrics.accuracy)
    validation_ids = {r.PassengerId for r in held.scored.select("PassengerId").collect()}
    sides = Q.labelled_passengers(spark, data).select("PassengerId", key_hash_side("PassengerId").alias("s")).collect()
    assert validation_ids <= {r.PassengerId for r in sides if r.s == "validation"}
    with pytest.raises(ValueError):
        S.holdout_run(spark, data, statistics_from="scored")


def test_every_value_is_handed_round_once(spark):
    rows = [(i % 7, float(i % 3)) for i in range(101)]
    df = spark.createDataFrame(rows, "a int, b double")
    one, other = (sorted(map(tuple, in_random_order(d, 42, "i").collect()), key=lambda r: r[2]) for d in (df.coalesce(1), df.repartition(4)))
    assert one == other and [r[2] for r in one] == list(range(101)) and sorted(r[:2] for r in one) == sorted(rows)
    assert [r[:2] for r in one] != sorted(rows)


def test_importance_sees_what_the_forest_uses(spark):
    rng = random.Random(4)
    rows = [(i, y, rng.choice("ab"), "same", float(y) + rng.random(), rng.random()) for i in range(400) for y in [rng.randint(0, 1)]]
    df = spark.createDataFrame(rows, "id long, y int, noise string, one string, signal double, more double")
    spec = ModelSpec(categorical=("noise", "one"), numeric=("signal", "more"), label="y", forest={"numTrees": 5, "maxDepth": 3, "seed": 1})
    model = fit_model(df.where("id < 250"), spec)
    held = df.where("id >= 250")
    got = {r.feature: r for r in permutation_importance(model, held, spec).collect()}
    auc = M.roc_auc(score(model, held, spec, keep=["y"]), "y", "p_survived").first().auc
    assert all(r.auc == pytest.approx(auc) for r in got.values()) and auc > 0.9
    assert got["one"].auc_drop == 0 and got["signal"].auc_drop > 0.3 and abs(got["more"].auc_drop) < 0.1


def test_cross_validation_scores_every_row_once_and_never_trains_on_copies(spark):
    rng = random.Random(6)
    # The label is random for each key and copied with it: only leaked copies could tell it.
    keys = [(k, rng.randint(0, 1), rng.random()) for k in range(150)]
    df = spark.createDataFrame([(k, y, "c", x) for k, y, x in keys for _ in range(3)], "id long, y int, c string, x double")
    specs = {d: ModelSpec(categorical=("c",), numeric=("x",), label="y", forest={"numTrees": 5, "maxDepth": d, "seed": 1}) for d in (2, 8)}
    got = cross_validate(df, specs, "id").collect()
    assert sorted((r.setting, r.fold) for r in got) == [(d, f) for d in (2, 8) for f in range(3)]
    assert all(0.2 < r.auc < 0.8 for r in got)


def test_equal_rows_are_bundled_and_none_is_lost(spark):
    df = spark.createDataFrame([("a", 1)] * 10 + [("b", 0)] * 3 + [(None, 1)], "c string, y int")
    got = sorted(((r.c or "", r.y, r.w) for r in bundled(df, ["c", "y"], 4, "w").collect()))
    assert got == [("", 1, 1.0), ("a", 1, 2.0), ("a", 1, 4.0), ("a", 1, 4.0), ("b", 0, 3.0)]


def test_a_large_table_is_learned_from_without_a_training_row_for_each_row(spark, monkeypatch):
    rng = random.Random(8)
    rows = [(i, y, rng.choice("ab"), float(y) + rng.random() * 1.5, rng.randint(1, 3)) for i in range(3000) for y in [rng.randint(0, 1)]]
    df = spark.createDataFrame([*rows, (-1, 1, "a", None, 1)], "id long, y int, c string, x double, k int")
    spec = ModelSpec(("c",), ("x", "k"), "y", SMALL_FOREST)
    singly = fit_model(df, spec)
    entered = []
    def counted(*given):
        bundles = bundled(*given)
        entered.append(bundles.count())
        return bundles
    monkeypatch.setattr(forests, "SINGLE_ROWS", 200)
    monkeypatch.setattr(forests, "bundled", counted)
    together = fit_model(df, spec)
    assert entered and entered[0] < 1000
    areas = [M.roc_auc(score(m, df, spec, keep=["y"]), "y", "p_survived").first().auc for m in (singly, together)]
    assert areas[1] == pytest.approx(areas[0], abs=0.03) and areas[1] > 0.75
    assert score(together, df, spec, keep=["id"]).count() == 3000
    assert len(together.stages[-1].featureImportances) == len(singly.stages[-1].featureImportances)


@pytest.fixture(scope="module")
def grown_on_bundles(spark):
    """A forest for a large table, its spec, and rows of which many are alike to it."""
    rng = random.Random(9)
    rows = [(i, y, rng.choice(["a", "b", "", None]), float(y) + rng.random() * 1.5, rng.randint(1, 3)) for i in range(3000) for y in [rng.randint(0, 1)]]
    df = spark.createDataFrame([*rows, *rows[:50], (-1, 1, "a", None, 1), (-2, 0, "unseen", 0.5, 9)], "id long, y int, c string, x double, k int")
    spec = ModelSpec(("c",), ("x", "k"), "y", SMALL_FOREST)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forests, "SINGLE_ROWS", 200)
        return fit_model(df, spec), spec, df


def test_rows_alike_to_a_forest_are_scored_once_and_all_come_back(spark, grown_on_bundles, monkeypatch):
    model, spec, df = grown_on_bundles
    p = vector_to_array("probability")[1]
    singly = model.transform(blank_categories_to_null(df, ["c"])).select("id", "c", p.alias("p"))
    walked = []
    def counted(kinds):
        walked.append(kinds.count())
        return forests.stored(kinds, "test", "kinds")
    monkeypatch.setattr(forests, "materialize", counted)
    got = score(model, df, spec, keep=["id", "c"])
    order = lambda rows: sorted((r.id, r[2]) for r in rows)
    assert order(got.collect()) == order(singly.collect()) and got.count() == 3051
    assert walked and walked[0] < 600
    assert got.where("prediction != cast(p_survived > 0.5 as double)").count() == 0


def test_counted_scores_give_the_same_area(spark, grown_on_bundles):
    model, spec, df = grown_on_bundles
    rows = score_counted(model, df, spec, ["y"], "n")
    assert rows.count() < 1000 and rows.agg(F.sum("n")).first()[0] == 3051
    area = M.roc_auc(score(model, df, spec, keep=["y"]), "y", "p_survived").first().auc
    assert M.roc_auc_by(rows.withColumn("all", F.lit(1)), ["all"], "y", "p_survived", rows="n").first().auc == pytest.approx(area, abs=1e-12)


def test_importance_of_a_forest_grown_on_bundles_names_the_features(spark, grown_on_bundles):
    model, spec, df = grown_on_bundles
    got = {r.feature: r for r in permutation_importance(model, df.dropna(subset=["x"]), spec).collect()}
    assert set(got) == {"c", "x", "k"}
    assert got["x"].auc_drop > 0.2 and abs(got["c"].auc_drop) < 0.1

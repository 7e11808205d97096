"""The passenger survival model: fit, holdout evaluation, scoring, the
end-to-end workflow and the profiling report that precedes it."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions.columns import is_missing, pct
from tabflow.operators import metrics as M
from tabflow.operators import profile as P
from tabflow.operators.features import engineer_features, family_size
from tabflow.operators.importance import permutation_importance
from tabflow.operators.resampling import metric_intervals
from tabflow.operators.split import key_hash_side
from tabflow.plans import passengers as Q
from tabflow.plans.fitted import memo
from tabflow.plans.presets import AGE_BAND_WIDTH, DEPTHS, SPLIT_SEED
from tabflow.operators.impute import fit_imputation
from tabflow.plans.workflow import Holdout, cross_validate, evaluate_on, holdout, keyed_sides, refit, run_workflow, score_and_report
from tabflow.session import materialize, output_path, stored
from tabflow.sources.csv import read_csv
from tabflow.sources.manifests import KIND_RECORD, classify_lines
from tabflow.sources.tables import LABELLED_PASSENGERS, labelled_passengers, manifest_lines

SPEC = Q.SPEC
MODEL_SPEC = Q.MODEL_SPEC


def holdout_run(spark: SparkSession, data_dir: str, statistics_from: str = "all") -> Holdout:
    """The seeded 80/20 holdout fit, shared by the jobs that report on it.

    ``statistics_from="all"`` learns the imputation statistics from every
    labelled row, as the feature tables do, so validation rows take part in
    the medians and the mode; ``"train"`` learns them from the training side
    only, so the validation side is never seen before scoring.
    """
    def build() -> Holdout:
        if statistics_from == "all":
            features = Q.labelled_features(spark, data_dir, keep_id=True)
            return holdout(features, MODEL_SPEC, SPEC.id_col, seed=SPLIT_SEED)
        if statistics_from != "train":
            raise ValueError("statistics_from is 'all' or 'train'")
        labelled = labelled_passengers(spark, data_dir)
        train_rows = labelled.filter(key_hash_side(SPEC.id_col, SPLIT_SEED) == "train")
        imputation = fit_imputation(train_rows, keys=SPEC.group_keys, group_col=SPEC.age,
                                    median_col=SPEC.fare, mode_col=SPEC.port)
        features = engineer_features(labelled, imputation, SPEC, keep_id=True)
        return holdout(features, MODEL_SPEC, SPEC.id_col, seed=SPLIT_SEED)
    return memo(spark, data_dir, "holdout", build, statistics_from)


def full_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The forest refitted on every labelled feature row."""
    def build() -> PipelineModel:
        return refit(Q.labelled_features(spark, data_dir, keep_id=True), MODEL_SPEC)
    return memo(spark, data_dir, "full_model", build)


def fit_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full pipeline and describe the fitted forest: one row per
    feature-vector position with its name and importance."""
    model = full_model(spark, data_dir)
    forest = model.stages[-1]
    importances = forest.featureImportances.toArray().tolist()
    names = _vector_names(model)
    rows = [(i, names[i] if i < len(names) else f"f{i}", float(v), forest.getNumTrees) for i, v in enumerate(importances)]
    return spark.createDataFrame(rows, "position int, feature string, importance double, trees int")


def _vector_names(model: PipelineModel) -> list[str]:
    """Slot names of the assembled vector: ``<column>=<value>`` for one-hot
    slots, the column name for numeric features."""
    indexer = model.stages[0]
    names: list[str] = []
    for col, labels in zip(MODEL_SPEC.categorical, indexer.labelsArray):
        names += [f"{col}={v}" for v in labels]
    return names + list(MODEL_SPEC.numeric)


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """accuracy, precision, recall, f1 and auc on the validation side."""
    return holdout_run(spark, data_dir).metrics(SPEC.label)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation rows of the holdout with their label, class-1
    probability and prediction, for calibration and threshold checks."""
    return holdout_run(spark, data_dir).scored.select(SPEC.id_col, SPEC.label, "p_survived", "prediction")


def holdout_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (label, prediction) on the validation side of the holdout."""
    return holdout_run(spark, data_dir).confusion(SPEC.label)


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed outcome rate against the mean predicted probability, per
    decile of the holdout's probabilities."""
    return M.calibration(holdout_run(spark, data_dir).scored, SPEC.label, "p_survived")


def holdout_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each holdout metric with its 95% interval over resampled passengers."""
    return metric_intervals(holdout_run(spark, data_dir).scored, SPEC.id_col, SPEC.label, "p_survived", seed=SPLIT_SEED)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much ROC area the holdout loses when one feature is shuffled."""
    _, validation = keyed_sides(Q.labelled_features(spark, data_dir), MODEL_SPEC, SPEC.id_col, seed=SPLIT_SEED)
    return permutation_importance(holdout_run(spark, data_dir).model, validation, MODEL_SPEC, SPLIT_SEED)


def tune_forest_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ROC area over three folds for each maximum depth, and which depth
    to choose: the best one, or the smallest of equally good ones."""
    specs = {depth: replace(MODEL_SPEC, forest={**MODEL_SPEC.forest, "maxDepth": depth}) for depth in DEPTHS}
    areas = cross_validate(Q.labelled_features(spark, data_dir), specs, SPEC.id_col, seed=SPLIT_SEED)
    means = {r[0]: r[1] for r in areas.groupBy("setting").agg(F.avg("auc")).collect()}
    best = min(DEPTHS, key=lambda depth: (-(means[depth] or 0), depth))
    return spark.createDataFrame([(d, means[d], d == best) for d in DEPTHS], "max_depth int, mean_auc double, chosen boolean")


def score_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability and prediction for every scorable unlabelled row;
    the others are reported by ``score_and_report``."""
    features = Q.unlabelled_features(spark, data_dir)
    return score_and_report(full_model(spark, data_dir), features, MODEL_SPEC, [SPEC.id_col], "score_unlabelled")[0]


def predicted_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One predicted outcome for each scorable unlabelled passenger, from the
    mean probability of the passenger's rows; written once for later use."""
    mean = F.avg("p_survived")
    return stored(score_unlabelled(spark, data_dir).groupBy(SPEC.id_col).agg((mean > 0.5).cast("int").alias("predicted")), "predicted_outcomes")


def score_landed_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability and prediction for every well-formed record of
    the landed files without a label column, scored by the forest refitted
    on all labelled rows with statistics learned from the labelled table.
    Records that cannot be scored (a numeric feature still missing) are
    reported by ``score_and_report``."""
    classified = classify_lines(manifest_lines(spark, data_dir))
    arrivals = classified.filter((F.col("kind") == KIND_RECORD) & ~F.col("labelled_file")).drop("Survived")
    features = engineer_features(arrivals, Q.fitted_imputation(spark, data_dir), SPEC, keep_id=True,
                                 keep=("file_name", "line_no"))
    # Parsing lines costs far more than reading records, and several steps read them.
    features = stored(features, "score_landed_manifests", "features")
    return score_and_report(full_model(spark, data_dir), features, MODEL_SPEC, ["file_name", "line_no", SPEC.id_col], "score_landed_manifests")[0]


def landed_labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed records of landed files whose header has the label, with
    a 0/1 label, in the labelled table's columns."""
    classified = classify_lines(manifest_lines(spark, data_dir))
    return classified.filter(
        (F.col("kind") == KIND_RECORD) & F.col("labelled_file") & F.col(SPEC.label).isin(0, 1)
    ).select(*LABELLED_PASSENGERS.fieldNames())


def retrain_with_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout metrics of the forest trained on the labelled table alone and
    on the labelled table plus the labelled records of landed manifests.

    Both are scored on the same rows: the validation side of the keyed split
    of the labelled table, less passengers who have a landed record too. Every landed record is trained on. Each training set learns its own imputation
    statistics (the first from the labelled table, as the holdout job does,
    the second from the labelled table and the landed records), and the two
    fits run together. One row per training set.
    """
    labelled = labelled_passengers(spark, data_dir)
    landed = stored(landed_labelled_records(spark, data_dir), "retrain", "landed")
    combined = labelled.unionByName(landed)

    def run(name: str, added: DataFrame | None, imputation) -> DataFrame:
        features = engineer_features(labelled, imputation, SPEC, keep_id=True)
        train, _ = keyed_sides(features, MODEL_SPEC, SPEC.id_col, seed=SPLIT_SEED)
        if added is not None:
            train = train.unionByName(engineer_features(added, imputation, SPEC, keep_id=True).select(*train.columns))
        # Passengers with landed records are trained on, so they cannot validate.
        unseen = labelled.join(landed.select(F.col(SPEC.id_col).alias("__landed")), F.col(SPEC.id_col) == F.col("__landed"), "left_anti")
        own_labelled = engineer_features(unseen, imputation, SPEC, keep_id=True)
        _, validation = keyed_sides(own_labelled, MODEL_SPEC, SPEC.id_col, seed=SPLIT_SEED)
        held = evaluate_on(train, validation, MODEL_SPEC, SPEC.id_col)
        rows = train.count()
        metrics = held.metrics(SPEC.label).collect()[0]
        held.scored.unpersist()
        return name, rows, metrics

    jobs = [
        ("labelled", None, lambda: Q.fitted_imputation(spark, data_dir)),
        ("labelled_plus_landed", landed, lambda: fit_imputation(
            combined, keys=SPEC.group_keys, group_col=SPEC.age, median_col=SPEC.fare, mode_col=SPEC.port)),
    ]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        results = list(pool.map(lambda j: run(j[0], j[1], j[2]()), jobs))
    schema = T.StructType([
        T.StructField("training_set", T.StringType()), T.StructField("training_rows", T.LongType()),
        *[T.StructField(m, T.DoubleType()) for m in ("accuracy", "precision", "recall", "f1", "auc")],
    ])
    return spark.createDataFrame(
        [(name, rows, m.accuracy, m.precision, m.recall, m.f1, m.auc) for name, rows, m in results], schema
    )


def model_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted positives, negatives and total among the scored unlabelled passengers."""
    return M.prediction_counts(score_unlabelled(spark, data_dir))


def survival_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, build features, evaluate a holdout forest, refit, score and
    write the prediction file; returns the file read back."""
    out_dir = output_path(spark, "survival_workflow", data_dir)
    result = run_workflow(
        stored(Q.labelled_features(spark, data_dir, keep_id=True), "survival_workflow", "labelled"),
        stored(Q.unlabelled_features(spark, data_dir), "survival_workflow", "unlabelled"),
        MODEL_SPEC,
        SPEC.id_col,
        out_dir,
        seed=SPLIT_SEED,
        side_jobs={"eda_report": lambda: eda_report(spark, data_dir)},
    )
    schema = T.StructType([T.StructField(SPEC.id_col, T.LongType()), T.StructField(SPEC.label, T.IntegerType())])
    return read_csv(spark, result.predictions_path, schema=schema)


# ---------------------------------------------------------------- profiling report

REPORT_COLUMNS = (
    "section string, group_value string, rows bigint, positives bigint, rate double, pct double, "
    "avg_fare double, min_fare double, max_fare double, stddev_fare double"
)


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile of the labelled table as one long table, from two scans.

    Sections ``overall``, ``class``, ``sex``, ``family_size``, ``port`` and
    ``age_band`` hold outcome counts, rates and fare statistics per group,
    all from one grouping-sets aggregate (one scan, one shuffle); that small
    result is checkpointed and also yields ``best_class`` (highest rounded
    percentage) and ``best_age_band`` (highest unrounded rate). A second
    one-row aggregate gives the two cohorts (``cohort_exact_match``,
    ``cohort_any_age_match``: matching rows) and ``missing`` (missing values
    per column).
    """
    df = labelled_passengers(spark, data_dir)
    age = F.col(SPEC.age)
    band = F.when(age.isNotNull() & ~F.isnan(age), (F.floor(age / AGE_BAND_WIDTH) * AGE_BAND_WIDTH).cast("bigint"))
    keys = ["k_class", "k_sex", "k_family", "k_port", "k_band"]
    sections = ["class", "sex", "family_size", "port", "age_band"]
    base = df.select(
        F.col("Pclass").alias("k_class"),
        F.col("Sex").alias("k_sex"),
        family_size(SPEC).alias("k_family"),
        F.col(SPEC.port).alias("k_port"),
        band.alias("k_band"),
        SPEC.label,
        SPEC.fare,
    )
    lab = F.col(SPEC.label)
    fare = F.col(SPEC.fare)
    grouped = base.groupingSets([[], *[[k] for k in keys]], *keys).agg(
        F.grouping_id(*keys).alias("gid"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(lab).alias("positives"),
        F.avg(lab).alias("rate"),
        pct(F.sum(lab), F.count(lab)).alias("pct"),
        F.avg(fare).alias("avg_fare"),
        F.min(fare).alias("min_fare"),
        F.max(fare).alias("max_fare"),
        F.stddev_samp(fare).alias("stddev_fare"),
    )
    # grouping_id sets one bit per key not grouped on, the first key highest.
    everything = (1 << len(keys)) - 1
    gid_of = {name: everything ^ (1 << (len(keys) - 1 - i)) for i, name in enumerate(sections)}
    section = F.when(F.col("gid") == everything, F.lit("overall"))
    value = F.lit(None).cast("string")
    for k, name in zip(keys, sections):
        section = section.when(F.col("gid") == gid_of[name], F.lit(name))
        value = F.when(F.col("gid") == gid_of[name], F.col(k).cast("string")).otherwise(value)
    band_label = F.concat((F.col("k_band") + 1).cast("string"), F.lit("-"),
                          (F.col("k_band") + AGE_BAND_WIDTH).cast("string"))
    is_band = F.col("gid") == gid_of["age_band"]
    profiles = (
        grouped.filter(~(is_band & F.col("k_band").isNull()))  # bands exist only for known ages
        .select(
            section.alias("section"),
            F.when(is_band, band_label).otherwise(value).alias("group_value"),
            F.col("k_class"), F.col("k_band"),
            "rows", "positives", "rate", "pct",
            "avg_fare", "min_fare", "max_fare", "stddev_fare",
        )
    )
    profiles = materialize(profiles)
    class_pct = pct(F.col("positives"), F.col("rows"))
    best_class = P.top_groups(
        profiles.filter(F.col("section") == "class").withColumn("__p", class_pct), "__p", ["k_class"]
    ).select(F.lit("best_class").alias("section"), "group_value", "rows", "positives", "rate", F.col("__p").alias("pct"))
    best_band = P.top_groups(profiles.filter(F.col("section") == "age_band"), "rate", ["k_band"]).select(
        F.lit("best_age_band").alias("section"), "group_value", "rows", "positives", "rate", "pct")

    cohorts = {
        "cohort_exact_match": (F.col("Age") == 17.0) & (F.col("Sex") == "female") & (F.col("Pclass") == 1)
        & (F.col("Parch") == 1),
        "cohort_any_age_match": F.col("Age").isin(19.0, 20.0) & (F.col("Sex") == "male") & (F.col("Pclass") == 3)
        & (F.col("SibSp") == 0) & (F.col("Parch") == 0),
    }
    fields = df.schema.fields
    single = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(F.col(f.name), f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)],
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(f"__{n}") for n, c in cohorts.items()],
    )
    single = materialize(single)
    cohort_rows = single.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("section"), F.lit(None).cast("string").alias("group_value"), F.col(f"__{n}").alias("rows"))
        for n in cohorts
    ])))
    missing = P.missing_rows(single, fields).select(
        F.lit("missing").alias("section"), F.col("column_name").alias("group_value"),
        F.col("missing").alias("rows"), F.col("missing_pct").alias("pct"),
    )
    out = profiles.drop("k_class", "k_band")
    for part in [best_class, best_band, cohort_rows, missing]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out.select(*[c.split()[0] for c in REPORT_COLUMNS.split(", ")])

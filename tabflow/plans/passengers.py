"""Passenger jobs: profiles, imputation, features, encodings and metrics.

Each public function takes a session and a data directory holding
``passengers_labelled.parquet`` and ``passengers_unlabelled.parquet`` and
returns a DataFrame. Statistics are always learned from the labelled table;
the unlabelled table is only ever transformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import bucketize, extract_token, prefix_category, recode
from tabflow.operators import metrics as M
from tabflow.operators import profile as P
from tabflow.operators.drift import distribution_distances
from tabflow.operators.features import engineer_features, family_size, title
from tabflow.operators.impute import Imputation, fit_imputation, load_imputation
from tabflow.operators.model import (
    ModelSpec,
    blank_categories_to_null,
    encoding_pipeline,
    validation_checks,
)
from tabflow.operators.model import unscorable_rows as unscorable
from tabflow.operators.quantiles import column_mode, group_median, table_median
from tabflow.operators.split import key_hash_split as hash_split
from tabflow.operators.split import random_split, split_sizes as sizes
from tabflow.operators.trait_sets import common_trait_sets
from tabflow.plans.fitted import memo
from tabflow.plans.presets import (
    AGE_BAND_WIDTH,
    AGE_EDGES,
    AGE_LABELS,
    DECK_DEFAULT,
    FARE_EDGES,
    FARE_LABELS,
    PASSENGERS,
    SPLIT_SEED,
    TITLE_PATTERN,
    TITLE_RECODE,
)
from tabflow.plans.workflow import scorable
from tabflow.session import output_path, work_path
from tabflow.sources.csv import read_csv, write_csv
from tabflow.sources.tables import LABELLED_PASSENGERS, labelled_passengers, unlabelled_passengers

SPEC = PASSENGERS
MODEL_SPEC = ModelSpec(
    categorical=SPEC.categorical, numeric=SPEC.numeric, label=SPEC.label, forest=SPEC.forest
)


# ---------------------------------------------------------------- statistics

def fitted_imputation(spark: SparkSession, data_dir: str, exact: bool = False) -> Imputation:
    """Imputation statistics learned once from the labelled table."""
    def build() -> Imputation:
        return fit_imputation(
            labelled_passengers(spark, data_dir),
            keys=SPEC.group_keys,
            group_col=SPEC.age,
            median_col=SPEC.fare,
            mode_col=SPEC.port,
            exact=exact,
        )
    return memo(spark, data_dir, "imputation", build, exact)


def _fail_if_empty(value: Column, n: Column, what: str) -> Column:
    return F.when(n == 0, F.raise_error(F.lit(f"no {what} value to learn a median from"))).otherwise(value)


def median_age_by_class_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median age per (Pclass, Sex): the statistic that fills
    missing ages. Rank error at most n/10000 within each group."""
    return group_median(labelled_passengers(spark, data_dir), SPEC.group_keys, SPEC.age, "MedianAge")


def median_age_by_class_sex_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median age per (Pclass, Sex)."""
    return group_median(labelled_passengers(spark, data_dir), SPEC.group_keys, SPEC.age, "MedianAge", exact=True)


def median_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median fare (1% rank error); fails when no fare is known."""
    m = table_median(labelled_passengers(spark, data_dir), SPEC.fare, "MedianFare", rel_error=0.01)
    return m.select(_fail_if_empty(F.col("MedianFare"), F.col("n"), "Fare").alias("MedianFare"))


def median_fare_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median fare; fails when no fare is known."""
    m = table_median(labelled_passengers(spark, data_dir), SPEC.fare, "MedianFare", exact=True)
    return m.select(_fail_if_empty(F.col("MedianFare"), F.col("n"), "Fare").alias("MedianFare"))


def embarked_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent recorded port (NULL and '' excluded), ties to the
    smallest value; fails when no port is recorded."""
    return column_mode(labelled_passengers(spark, data_dir), SPEC.port)


def duplicate_passenger_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger ids with several rows: exact copies, changed copies and the
    fields that differ."""
    return P.repeated_keys(labelled_passengers(spark, data_dir), SPEC.id_col)


def imputation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All learned statistics as one table, written to the shared folder
    and read back, as scoring and streaming jobs load it."""
    fitted = fitted_imputation(spark, data_dir)
    path = output_path(spark, "imputation_statistics", data_dir)
    fitted.save(path)
    return spark.read.parquet(path)


def saved_imputation(spark: SparkSession, data_dir: str) -> Imputation:
    """The learned statistics as scoring and streaming jobs reuse them: the
    statistics table written by ``imputation_statistics``, read back."""
    imputation_statistics(spark, data_dir).count()
    return load_imputation(
        spark, output_path(spark, "imputation_statistics", data_dir),
        keys=SPEC.group_keys, group_col=SPEC.age, median_col=SPEC.fare, mode_col=SPEC.port,
    )


# ---------------------------------------------------------------- imputation

def impute_age_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled passengers with missing ages filled from the labelled
    median of their exact (Pclass, Sex)."""
    fitted = fitted_imputation(spark, data_dir)
    df = unlabelled_passengers(spark, data_dir).select(SPEC.id_col, *SPEC.group_keys, SPEC.age)
    return fitted.fill_group(df, flag="Age_was_missing").select(
        SPEC.id_col, *SPEC.group_keys, SPEC.age, "Age_was_missing"
    )


def impute_embarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled ports with NULL or '' replaced by the labelled table's most
    frequent port; other values, case and spaces included, are kept."""
    fitted = fitted_imputation(spark, data_dir)
    df = unlabelled_passengers(spark, data_dir).select(SPEC.id_col, SPEC.port)
    return fitted.fill_mode(df)


def impute_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled fares with NULL filled by the labelled table's approximate
    median fare; NaN and zero fares are values and stay."""
    fitted = fitted_imputation(spark, data_dir)
    df = unlabelled_passengers(spark, data_dir).select(SPEC.id_col, SPEC.fare)
    return fitted.fill_median(df, flag="Fare_was_missing")


# ---------------------------------------------------------------- derived columns

def title_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled passenger's raw honorific from the name and its folded form
    (rare titles to Rare, synonyms to Miss / Mrs)."""
    df = labelled_passengers(spark, data_dir)
    raw = extract_token(F.col(SPEC.name), TITLE_PATTERN, 1)
    return df.select(SPEC.id_col, SPEC.name, raw.alias("Raw_Title")).withColumn(
        "Title", recode(F.col("Raw_Title"), TITLE_RECODE)
    )


def family_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family size aboard (siblings or spouses + parents or children + 1) and the
    travelling-alone flag."""
    df = labelled_passengers(spark, data_dir)
    size = family_size(SPEC)
    return df.select(
        SPEC.id_col,
        size.alias("FamilySize"),
        F.when(size == 1, F.lit(1)).otherwise(F.lit(0)).alias("IsAlone"),
    )


def age_group_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Life stage of the raw age, bins closed on the right; a missing or NaN age is Senior."""
    df = labelled_passengers(spark, data_dir)
    return df.select(SPEC.id_col, SPEC.age, bucketize(F.col(SPEC.age), AGE_EDGES, AGE_LABELS).alias("AgeGroup"))


def fare_group_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price band of the raw fare, bins closed on the right; a missing or NaN fare is Very_High."""
    df = labelled_passengers(spark, data_dir)
    return df.select(SPEC.id_col, SPEC.fare, bucketize(F.col(SPEC.fare), FARE_EDGES, FARE_LABELS).alias("FareGroup"))


def deck_from_cabin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deck: the first character of the cabin as stored, or Unknown when the cabin is missing."""
    df = labelled_passengers(spark, data_dir)
    return df.select(SPEC.id_col, SPEC.cabin, prefix_category(F.col(SPEC.cabin), 1, DECK_DEFAULT).alias("Deck"))


# ---------------------------------------------------------------- feature tables

def labelled_features(spark: SparkSession, data_dir: str, exact: bool = False, keep_id: bool = True) -> DataFrame:
    """Feature table of the labelled passengers (id and label kept), statistics
    learned from the same table."""
    fitted = fitted_imputation(spark, data_dir, exact)
    return engineer_features(labelled_passengers(spark, data_dir), fitted, SPEC, keep_id=keep_id)


def unlabelled_features(spark: SparkSession, data_dir: str, exact: bool = False) -> DataFrame:
    """Feature table of the unlabelled passengers, statistics learned from the
    labelled table only."""
    fitted = fitted_imputation(spark, data_dir, exact)
    return engineer_features(unlabelled_passengers(spark, data_dir), fitted, SPEC, keep_id=True)


def engineer_features_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training feature table: statistics learned once from the labelled
    table and applied to it; id, name, ticket and cabin dropped."""
    return labelled_features(spark, data_dir, keep_id=False)


def engineer_features_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring feature table; every statistic comes from the labelled table."""
    return unlabelled_features(spark, data_dir)


def engineer_features_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feature tables with exact medians, tagged by side, ids kept."""
    lab = labelled_features(spark, data_dir, exact=True)
    unl = unlabelled_features(spark, data_dir, exact=True)
    cols = [c for c in lab.columns if c != SPEC.label]
    return (
        lab.select(F.lit("labelled").alias("side"), *cols, SPEC.label)
        .unionByName(unl.select(F.lit("unlabelled").alias("side"), *cols, F.lit(None).cast("int").alias(SPEC.label)))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature of the unlabelled passengers lies from the
    labelled ones that the forest learns from."""
    labelled, unlabelled = (f(spark, data_dir, exact=True) for f in (labelled_features, unlabelled_features))
    return distribution_distances(labelled, unlabelled, MODEL_SPEC.categorical, MODEL_SPEC.numeric)


def survival_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every combination of traits that at least 5% of the labelled passengers
    share, its outcome rate, and what it tells beyond its parts."""
    found = common_trait_sets(labelled_features(spark, data_dir, exact=True), [*MODEL_SPEC.categorical, "Pclass", "IsAlone"], SPEC.label)
    return found.select("traits", F.col("rows").alias("passengers"), F.col("rate").alias("survival_rate"), "gain")


def unscorable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled rows that cannot be scored, with the numeric features that
    stay NULL or NaN after imputation."""
    return unscorable(unlabelled_features(spark, data_dir, exact=True), SPEC.numeric, [SPEC.id_col])


def validate_training_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checks a model fit runs first, as a table."""
    return validation_checks(labelled_features(spark, data_dir, exact=True), MODEL_SPEC)


# ---------------------------------------------------------------- splits

def key_hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed 80/20 split of the labelled rows: repeatable on any layout, every
    copy of an id on one side."""
    df = labelled_passengers(spark, data_dir).select(SPEC.id_col)
    return hash_split(df, SPEC.id_col, seed=SPLIT_SEED)


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows on each side of the keyed split."""
    return sizes(key_hash_split(spark, data_dir))


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded per-row random 80/20 split of the labelled feature rows."""
    df = labelled_features(spark, data_dir, exact=True).select(SPEC.id_col)
    return random_split(df, seed=SPLIT_SEED, validation_fraction=0.2)


# ---------------------------------------------------------------- encodings

def fitted_encoding(spark: SparkSession, data_dir: str):
    """Category indices and one-hot encoder learned once from the labelled feature rows."""
    def build():
        features = blank_categories_to_null(labelled_features(spark, data_dir, exact=True), MODEL_SPEC.categorical)
        return encoding_pipeline(MODEL_SPEC).fit(features)
    return memo(spark, data_dir, "encoding", build)


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of every category value, most frequent first, ties by value.

    One scan unpivots the six columns, a grouped count (map-side combined)
    gives the frequencies, and a window per column ranks its distinct values.
    """
    features = labelled_features(spark, data_dir, exact=True)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in MODEL_SPEC.categorical
    ])
    counts = (
        features.select(F.inline(pairs))
        .filter(F.col("value").isNotNull() & (F.col("value") != ""))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.select(
        "column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("index"), "count"
    )


def _indexed_unlabelled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[int]]:
    """Unlabelled features with the index of every category, and how many known
    values each category has; an unseen, empty or NULL value has that number as
    its index and takes no slot."""
    learned = fitted_encoding(spark, data_dir).stages[0]
    features = blank_categories_to_null(unlabelled_features(spark, data_dir, exact=True), MODEL_SPEC.categorical)
    return learned.transform(features), [len(labels) for labels in learned.labelsArray]


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (passenger, categorical column) with a known value: its
    one-hot slot and the block width; unseen, empty or NULL values give no
    row (all zeros)."""
    indexed, widths = _indexed_unlabelled(spark, data_dir)
    slots = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(i).cast("int").alias("slot"), F.lit(width).alias("width"))
        for c, i, width in zip(MODEL_SPEC.categorical, MODEL_SPEC.index_cols, widths)
    ])
    return indexed.select(SPEC.id_col, F.inline(slots)).where("slot < width")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero entries of each scorable passenger's feature vector: one-hot
    blocks in feature order, then the numeric features. They follow from the
    category indices, so no vector is ever written out in full."""
    indexed, widths = _indexed_unlabelled(spark, data_dir)
    entry = lambda place, value: F.struct(place.cast("int").alias("position"), value.cast("double").alias("value"))
    known = [
        F.when(F.col(i) < width, entry(F.col(i) + sum(widths[:n]), F.lit(1.0)))
        for n, (i, width) in enumerate(zip(MODEL_SPEC.index_cols, widths))
    ]
    numbers = [entry(F.lit(sum(widths) + n), F.col(c)) for n, c in enumerate(MODEL_SPEC.numeric)]
    entries = F.filter(F.array(*known, *numbers), lambda e: e.isNotNull() & (e["value"] != 0))
    return scorable(indexed, MODEL_SPEC).select(SPEC.id_col, F.inline(entries))


# ---------------------------------------------------------------- profiles

def survival_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives and the positive share of rows per travel class, NULL class included."""
    return P.rate_by(
        labelled_passengers(spark, data_dir), ["Pclass"], SPEC.label,
        measures=["Total", "Positives", "ShareOfRows"],
        names={"Positives": "Survived", "ShareOfRows": "Survival_Percentage"},
    )


def survival_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives, rate and percentage per recorded sex value, exactly as stored."""
    return P.rate_by(
        labelled_passengers(spark, data_dir), ["Sex"], SPEC.label,
        measures=["Total", "Positives", "Rate", "Pct"],
        names={"Positives": "Survived", "Pct": "Survival_Pct"},
        sort=False,
    )


def survival_by_class_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives, rate and percentage per (travel class, recorded sex)."""
    return P.rate_by(
        labelled_passengers(spark, data_dir), ["Pclass", "Sex"], SPEC.label,
        measures=["Total", "Positives", "Rate", "Pct"],
        names={"Positives": "Survived", "Pct": "Survival_Pct"},
    )


def survival_by_family_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rate and percentage per family size aboard."""
    return P.rate_by(
        labelled_passengers(spark, data_dir), {"FamilySize": family_size(SPEC)}, SPEC.label,
        measures=["Total", "Rate", "Pct"],
        names={"Total": "Count", "Pct": "Survival_Pct"},
    )


def survival_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rate and percentage per raw port code; NULL and '' are separate groups."""
    return P.rate_by(
        labelled_passengers(spark, data_dir), [SPEC.port], SPEC.label,
        measures=["Total", "Rate", "Pct"],
        names={"Pct": "Survival_Pct"},
        sort=False,
    )


def survival_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives, rate and percentage per folded honorific (NULL when
    the name is missing, '' when it holds no honorific), sorted by title."""
    return P.rate_by(
        labelled_passengers(spark, data_dir), {"Title": title(F.col(SPEC.name))}, SPEC.label,
        measures=["Total", "Positives", "Rate", "Pct"],
        names={"Positives": "Survived", "Pct": "Survival_Pct"},
    )


def age_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean fare and outcome rate per ten-year age band of passengers with a known age."""
    return P.band_profile(labelled_passengers(spark, data_dir), SPEC.age, AGE_BAND_WIDTH, SPEC.label, SPEC.fare)


def overall_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows, positives, negatives and the positive percentage."""
    return P.overall_rate(labelled_passengers(spark, data_dir), SPEC.label)


def survived_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per outcome value."""
    return P.count_by(labelled_passengers(spark, data_dir), [SPEC.label])


def embarked_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw port code, most frequent first: what the port imputation learns from."""
    return P.value_counts(labelled_passengers(spark, data_dir), [SPEC.port])


def best_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class with the highest rounded outcome percentage."""
    return P.top_groups(survival_by_class(spark, data_dir), "Survival_Percentage", ["Pclass"]).select(
        "Pclass", "Survival_Percentage"
    )


def best_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-year band with the highest unrounded outcome rate."""
    return P.top_groups(age_band_profile(spark, data_dir), "Survival_Rate", ["Band_Start"]).select(
        "AgeGroup", "Band_Start", "Count", "Survival_Rate"
    )


def fare_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare mean, minimum, maximum and sample deviation per travel class."""
    return P.numeric_stats_by(labelled_passengers(spark, data_dir), ["Pclass"], SPEC.fare)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the labelled table, in one scan."""
    return P.missing_profile(labelled_passengers(spark, data_dir))


def missing_profile_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the unlabelled table, in one scan."""
    return P.missing_profile(unlabelled_passengers(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed summary of every labelled column, in one scan."""
    return P.summary_stats(labelled_passengers(spark, data_dir))


def age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of the known ages."""
    return P.column_summary(labelled_passengers(spark, data_dir), SPEC.age)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count, names and types of both passenger tables."""
    return P.table_shape(labelled_passengers(spark, data_dir), "passengers_labelled").unionByName(
        P.table_shape(unlabelled_passengers(spark, data_dir), "passengers_unlabelled")
    )


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty labelled records in a total order by id, as a repeatable preview."""
    return P.head_rows(labelled_passengers(spark, data_dir), 20, [SPEC.id_col])


def cohort_exact_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age 17, female, first class, one parent or child aboard."""
    df = labelled_passengers(spark, data_dir)
    return P.matching_rows(df, {"Age": 17.0, "Sex": "female", "Pclass": 1, "Parch": 1}).select(
        SPEC.id_col, "Name", "Age", "Sex", "Pclass", "Parch", SPEC.label
    )


def cohort_any_age_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aged exactly 19 or 20, male, third class, travelling alone."""
    df = labelled_passengers(spark, data_dir)
    return P.matching_rows(
        df, {"Sex": "male", "Pclass": 3, "SibSp": 0, "Parch": 0}, any_of={"Age": [19.0, 20.0]}
    ).select(SPEC.id_col, "Name", "Age", "Sex", "Pclass", "SibSp", "Parch", SPEC.label)


# ---------------------------------------------------------------- rule-based scores

def rule_scores(df: DataFrame) -> DataFrame:
    """A fixed score for checking the metrics without a model: by class and
    whether the recorded sex is exactly 'female'; rows without a class are
    left out. Predicts 1.0 from 0.5 up."""
    pclass = F.col("Pclass")
    female = F.coalesce(F.col("Sex") == F.lit("female"), F.lit(False))
    raw = F.when(female, F.lit(115) - F.lit(18) * pclass).otherwise(F.lit(42) - F.lit(11) * pclass)
    score = raw.cast("double") / F.lit(100.0)
    return (
        df.filter(pclass.isNotNull())
        .select(SPEC.label, score.alias("score"))
        .withColumn("prediction", F.when(F.col("score") >= 0.5, F.lit(1.0)).otherwise(F.lit(0.0)))
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 of the rule-based
    scores, in one pass."""
    return M.classification_metrics(rule_scores(labelled_passengers(spark, data_dir)), SPEC.label)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (label, prediction) of the rule-based scores."""
    return M.confusion_matrix(rule_scores(labelled_passengers(spark, data_dir)), SPEC.label)


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of the rule-based scores, ties counting half."""
    return M.roc_auc(rule_scores(labelled_passengers(spark, data_dir)), SPEC.label, "score", num_bins=0)


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the rule-based scores with the curve thinned to about 1,000 points."""
    return M.roc_auc(rule_scores(labelled_passengers(spark, data_dir)), SPEC.label, "score", num_bins=1000)


def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted positives, negatives and total of the rule-based scores."""
    return M.prediction_counts(rule_scores(labelled_passengers(spark, data_dir)))


# ---------------------------------------------------------------- CSV

def write_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a rule-based prediction file (female with a known class: 1) as
    headed CSV in id order, written by all tasks, and read it back."""
    df = unlabelled_passengers(spark, data_dir)
    female = F.coalesce((F.col("Sex") == F.lit("female")) & F.col("Pclass").isNotNull(), F.lit(False))
    preds = df.select(SPEC.id_col, F.when(female, F.lit(1)).otherwise(F.lit(0)).alias(SPEC.label))
    path = output_path(spark, "rule_predictions", data_dir)
    write_csv(preds, path, order_by=[SPEC.id_col])
    return read_csv(spark, path, schema=preds.schema)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled table as headed CSV to a fresh folder and read it
    back with inferred types, cast to the table's types."""
    df = labelled_passengers(spark, data_dir)
    path = work_path(spark, "csv_round_trip")
    write_csv(df, path)
    return read_csv(spark, path, cast_to=LABELLED_PASSENGERS)

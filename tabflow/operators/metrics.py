"""Quality metrics of a scored table with a 0/1 label.

``confusion_counts`` is one aggregate; accuracy and the class-weighted
precision, recall and F1 are arithmetic on its four counts, so all of them
cost one scan. The ROC area groups rows by score first (map-side combined)
and integrates with distributed running sums, so no task ever sees more than
a bucket of distinct scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.operators.prefix import exclusive_prefix_sums, group_prefix_sums
from tabflow.session import materialize


def confusion_matrix(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs, sorted."""
    return (
        scored.groupBy(label, prediction)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(label, prediction)
    )


def confusion_counts(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: tn, fp, fn, tp for a binary label and prediction."""
    lab = F.col(label).cast("double")
    pred = F.col(prediction).cast("double")
    return scored.agg(
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
    )


def _ratio(a: Column, b: Column) -> Column:
    """a / b, or 0 when b is 0."""
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def metrics_from_counts(counts: DataFrame, names: dict[str, str] | None = None, keep: Sequence[str | Column] = ()) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 from tn/fp/fn/tp.

    For class c with n_c true rows: P_c, R_c and F_c are 0 when undefined,
    and each weighted metric is sum(n_c / N * M_c) - so weighted F1 is not
    the harmonic mean of the weighted precision and recall. Columns in
    ``keep`` come first.
    """
    names = {"accuracy": "accuracy", "precision": "weighted_precision", "recall": "weighted_recall",
             "f1": "weighted_f1", **(names or {})}
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n0 = tn + fp
    n1 = fn + tp
    total = n0 + n1
    p0, p1 = _ratio(tn, tn + fn), _ratio(tp, tp + fp)
    r0, r1 = _ratio(tn, n0), _ratio(tp, n1)
    f0 = F.when(p0 + r0 == 0, F.lit(0.0)).otherwise(2 * p0 * r0 / (p0 + r0))
    f1 = F.when(p1 + r1 == 0, F.lit(0.0)).otherwise(2 * p1 * r1 / (p1 + r1))
    w0 = _ratio(n0, total)
    w1 = _ratio(n1, total)
    return counts.select(
        *keep,
        _ratio(tn + tp, total).alias(names["accuracy"]),
        (w0 * p0 + w1 * p1).alias(names["precision"]),
        (w0 * r0 + w1 * r1).alias(names["recall"]),
        (w0 * f0 + w1 * f1).alias(names["f1"]),
    )


def classification_metrics(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 in one pass."""
    return metrics_from_counts(confusion_counts(scored, label, prediction))


def prediction_counts(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Predicted positives, negatives and total, in one pass."""
    pred = F.col(prediction).cast("double")
    return scored.agg(
        F.count_if(pred == 1).alias("Survived_Predicted"),
        F.count_if(pred == 0).alias("Died_Predicted"),
        F.count(F.lit(1)).alias("Total"),
    )


def roc_auc(scored: DataFrame, label: str, score: str, num_bins: int = 0, name: str = "auc") -> DataFrame:
    """Area under the ROC curve of ``score`` against a 0/1 ``label``.

    Exact when ``num_bins`` is 0: over all (positive, negative) pairs, the
    share where the positive scores higher, ties counting one half. With
    ``num_bins`` > 0 the curve is thinned the way MLlib's binary evaluator
    does it: when there are at least twice as many distinct scores as bins,
    runs of ``distinct // num_bins`` consecutive scores (highest first) are
    merged into one point. NULL when either class is absent. Rows with a
    NULL label or score are ignored.
    """
    lab = F.col(label).cast("double")
    s = F.col(score).cast("double")
    by_score = (
        scored.select(s.alias("__s"), lab.alias("__l"))
        .filter(F.col("__s").isNotNull() & F.col("__l").isNotNull())
        .groupBy("__s")
        .agg(F.count_if(F.col("__l") == 1).alias("pos"), F.count_if(F.col("__l") == 0).alias("neg"))
    )
    # One row per distinct score, read by several actions below (counts, the
    # bucket-edge sketch, the final sum): checkpoint it so the scored table is
    # scanned once.
    by_score = materialize(by_score)
    if num_bins and num_bins > 0:
        distinct = by_score.count()
        grouping = distinct // num_bins
        if grouping >= 2:
            ranked = exclusive_prefix_sums(by_score.withColumn("one", F.lit(1)), "__s", ["one"], descending=True)
            by_score = (
                ranked.groupBy(F.floor(F.col("one_before") / F.lit(grouping)).alias("__chunk"))
                .agg(F.max("__s").alias("__s"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
                .select("__s", "pos", "neg")
            )
    cum = exclusive_prefix_sums(by_score, "__s", ["neg"])
    num = F.sum(F.col("pos").cast("decimal(38,0)") * (2 * F.col("neg_before") + F.col("neg")).cast("decimal(38,0)"))
    agg = cum.agg(
        num.alias("__num"),
        F.sum("pos").cast("decimal(38,0)").alias("__p"),
        F.sum("neg").cast("decimal(38,0)").alias("__n"),
    )
    return agg.select(
        F.when((F.col("__p") == 0) | (F.col("__n") == 0) | F.col("__p").isNull(), F.lit(None).cast("double"))
        .otherwise(F.col("__num").cast("double") / (2 * F.col("__p") * F.col("__n")).cast("double"))
        .alias(name)
    )


def roc_auc_by(scored: DataFrame, keys: Sequence[str], label: str, score: str, name: str = "auc", rows: str | None = None) -> DataFrame:
    """The exact area of ``roc_auc`` for each key tuple, all in one go. The column
    ``rows``, if given, says how many rows each one stands for."""
    lab = F.col(label).cast("double")
    number = lambda of: F.sum(F.when(of, F.col(rows) if rows else F.lit(1)).otherwise(0))
    known = scored.where(lab.isNotNull() & F.col(score).isNotNull()).groupBy(*keys, F.col(score).cast("double").alias("__s"))
    levels = materialize(known.agg(number(lab == 1).alias("pos"), number(lab == 0).alias("neg")))
    exact = lambda c: c.cast("decimal(38,0)")
    won = F.sum(exact(F.col("pos")) * exact(2 * F.col("neg_before") + F.col("neg")))
    pairs = exact(F.sum("pos")) * exact(F.sum("neg"))
    return group_prefix_sums(levels, keys, "__s", ["neg"]).groupBy(*keys).agg(
        F.when(pairs > 0, won.cast("double") / (2 * pairs.cast("double"))).alias(name))


def calibration(scored: DataFrame, label: str, probability: str) -> DataFrame:
    """Per decile of ``probability``: rows, its mean, least and greatest value,
    and the share of rows with label 1.

    A row's decile is 1 + floor(10 x L / N), where L of all N rows have a lower
    probability: equal ones share a decile, and an empty decile has no row.
    """
    levels = scored.groupBy(F.col(probability).alias("p")).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("positives"))
    total = max(1, scored.count())
    placed = exclusive_prefix_sums(levels, "p", ["n"]).withColumn("decile", F.expr(f"cast(1 + (10 * n_before) div {total} as int)"))
    rows = F.sum("n")
    return placed.groupBy("decile").agg(
        rows.alias("rows"), (F.sum(F.col("p") * F.col("n")) / rows).alias("mean_probability"),
        F.min("p").alias("min_probability"), F.max("p").alias("max_probability"), (F.sum("positives") / rows).alias("observed_rate"))

"""Train, evaluate and score: the workflow shared by every labelled table.

``holdout`` splits labelled feature rows 80/20 on a hash of the row key
(the same split on any cluster layout, and all copies of a repeated key on
one side), validates the training side, fits on it and scores the other.
``refit_and_score`` fits again on every labelled row and scores new rows.
``run_workflow`` chains both, writes the metrics record and the prediction
file, and returns where they are.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.operators import metrics as M
from tabflow.operators.model import ModelSpec, fit_model, fit_models, require_valid, score, score_counted, unscorable_rows
from tabflow.operators.split import key_fold, key_hash_side
from tabflow.session import materialize, stored
from tabflow.sources.csv import write_csv

log = logging.getLogger(__name__)


@dataclass
class Holdout:
    model: PipelineModel
    scored: DataFrame  # validation rows: label, p_survived, prediction

    def metrics(self, label: str) -> DataFrame:
        """accuracy, precision, recall, f1 (class-weighted) and exact auc.

        The ROC area is a single number computed first and attached as a
        literal, so the one-row result needs no join.
        """
        counts = M.metrics_from_counts(
            M.confusion_counts(self.scored, label),
            names={"precision": "precision", "recall": "recall", "f1": "f1"},
        )
        auc = M.roc_auc(self.scored, label, "p_survived", num_bins=0).first()["auc"]
        return counts.withColumn("auc", F.lit(auc).cast("double"))

    def confusion(self, label: str) -> DataFrame:
        return M.confusion_matrix(self.scored, label)


def scorable(features: DataFrame, spec: ModelSpec) -> DataFrame:
    """Rows whose numeric features are all present and not NaN."""
    cond = F.lit(True)
    for c in spec.numeric:
        v = F.col(c).cast("double")
        cond = cond & v.isNotNull() & ~F.isnan(v)
    return features.filter(cond)


def keyed_sides(features: DataFrame, spec: ModelSpec, key: str, seed: int = 42,
                train_fraction: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """(training, validation) rows of a keyed split, scorable rows only."""
    usable = scorable(features, spec).withColumn("__side", key_hash_side(key, seed, train_fraction))
    train = usable.filter(F.col("__side") == "train").drop("__side")
    validation = usable.filter(F.col("__side") == "validation").drop("__side")
    return train, validation


def score_and_report(model: PipelineModel, features: DataFrame, spec: ModelSpec, keep: Sequence[str], job: str) -> tuple[DataFrame, DataFrame]:
    """The scores, and the rows that cannot be scored with the reasons.

    Both together are all rows of ``features``. The second table is written to
    the shared folder, and the log tells when it is not empty.
    """
    left_out = stored(unscorable_rows(features, spec.numeric, keep), job, "unscorable")
    if rows := left_out.count():
        log.warning("%s: %d rows cannot be scored; they are listed in %s", job, rows, left_out.inputFiles()[0].rsplit("/", 1)[0])
    return score(model, features, spec, keep=keep), left_out


def evaluate_on(train: DataFrame, validation: DataFrame, spec: ModelSpec, key: str) -> Holdout:
    """Validate and fit on ``train``, score ``validation``.

    The validation scores are persisted: the metrics and the confusion
    matrix read them without scoring twice.
    """
    model = fit_model(train, spec, validate=True)
    scored = score(model, validation, spec, keep=[key, spec.label]).persist()
    return Holdout(model=model, scored=scored)


def holdout(features: DataFrame, spec: ModelSpec, key: str, seed: int = 42, train_fraction: float = 0.8) -> Holdout:
    """Fit on the training side of a keyed split, score the validation side."""
    train, validation = keyed_sides(features, spec, key, seed, train_fraction)
    return evaluate_on(train, validation, spec, key)


def cross_validate(features: DataFrame, specs: dict[int, ModelSpec], key: str, folds: int = 3, seed: int = 42) -> DataFrame:
    """``setting``, ``fold`` and ``auc`` for each of ``specs`` (by setting) and
    each fold: the fold's rows are scored by a forest fitted on all others.

    Folds go by the key, so no copy of a scored row is trained on. The settings
    of one fold are fitted together on the same prepared rows, and its scores are
    written down before the next fold, so that no more forests are held at once.
    """
    usable = stored(scorable(features, next(iter(specs.values()))).withColumn("__fold", key_fold(key, folds, seed)), "cross_validate", "rows")
    scored = []
    for fold in range(folds):
        rows = usable.drop("__fold")
        models = fit_models(rows.where(usable["__fold"] != fold), list(specs.values()))
        for (setting, spec), model in zip(specs.items(), models):
            found = score_counted(model, rows.where(usable["__fold"] == fold), spec, [spec.label], "__rows")
            scored.append(materialize(found.select(F.lit(setting).alias("setting"), F.lit(fold).alias("fold"), F.col(spec.label).alias("label"), "p_survived", "__rows")))
    return M.roc_auc_by(reduce(DataFrame.unionByName, scored), ["setting", "fold"], "label", "p_survived", rows="__rows")


def refit(features: DataFrame, spec: ModelSpec, validate: bool = True) -> PipelineModel:
    """Validate, then fit on every labelled row."""
    return fit_model(features, spec, validate=validate)


@dataclass
class WorkflowResult:
    metrics: DataFrame
    predictions_path: str
    metrics_path: str
    unscorable: DataFrame


def run_workflow(
    labelled: DataFrame,
    unlabelled: DataFrame,
    spec: ModelSpec,
    key: str,
    out_dir: str,
    seed: int = 42,
    side_jobs: dict[str, Callable[[], DataFrame]] | None = None,
) -> WorkflowResult:
    """Validate, evaluate on a holdout, refit on all labelled rows, score the
    unlabelled rows and write ``<out_dir>/predictions`` as headed CSV of
    ``key,label`` in key order (replacing earlier output) and
    ``<out_dir>/metrics`` as a one-row Parquet record. Both inputs are read
    several times, so pass stored tables where deriving them is costly.

    The holdout fit, the refit and any ``side_jobs`` (name -> DataFrame,
    written to ``<out_dir>/<name>``) do not depend on each other, so they are
    submitted together: Spark interleaves their tasks, filling slots that a
    single fit leaves idle between its iterations.
    """
    require_valid(labelled, spec)
    metrics_path = f"{out_dir}/metrics"

    def evaluate() -> None:
        held = holdout(labelled, spec, key, seed)
        try:
            held.metrics(spec.label).write.mode("overwrite").parquet(metrics_path)
        finally:
            held.scored.unpersist()

    def write_side(name: str, build: Callable[[], DataFrame]) -> None:
        build().write.mode("overwrite").parquet(f"{out_dir}/{name}")

    side = dict(side_jobs or {})
    with ThreadPoolExecutor(max_workers=2 + len(side)) as pool:
        refitted = pool.submit(refit, labelled, spec, validate=False)
        waits = [pool.submit(evaluate)] + [pool.submit(write_side, n, b) for n, b in side.items()]
        model = refitted.result()
        for w in waits:
            w.result()

    scored, left_out = score_and_report(model, unlabelled, spec, [key], "workflow")
    # Sorting samples its input first, so the scores are stored before it.
    predictions = stored(scored.select(key, F.col("prediction").cast("int").alias(spec.label)), "workflow", "predictions")
    predictions_path = f"{out_dir}/predictions"
    write_csv(predictions, predictions_path, order_by=[key])
    metrics = labelled.sparkSession.read.parquet(metrics_path)
    return WorkflowResult(
        metrics=metrics,
        predictions_path=predictions_path,
        metrics_path=metrics_path,
        unscorable=left_out,
    )

"""What a fitted model relies on: the loss when one input is shuffled."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.operators.copies import written_out
from tabflow.operators.metrics import roc_auc_by
from tabflow.operators.model import ModelSpec, score_counted, seen_by
from tabflow.operators.prefix import group_prefix_sums
from tabflow.session import materialize


def in_random_order(df: DataFrame, seed: int, place: str) -> DataFrame:
    """``df`` with each row's place (from 0, each taken once) in an order that
    depends on the seed and the rows only, not on how they are stored."""
    counted = materialize(df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__times")))
    single = written_out(counted, "__times", "__copy").drop("__times")
    keyed = materialize(single.select(*df.columns, F.xxhash64(F.lit(seed), "__copy", *df.columns).alias("__draw"), F.lit(1).alias("__one")))
    ordered = group_prefix_sums(keyed, [], "__draw", ["__one"])
    return materialize(ordered.select(*df.columns, F.col("__one_before").cast("bigint").alias(place)))


def permutation_importance(model: PipelineModel, rows: DataFrame, spec: ModelSpec, seed: int = 42) -> DataFrame:
    """``feature``, ``auc`` on the rows as they are, and ``auc_drop``, how much
    of it is lost when the values of that feature are handed round.

    In a random order every row takes the values of the one half a round ahead,
    so each value is used exactly once. One join brings both together; then all
    features are tried in a single scoring run, where equal rows are scored once.
    """
    names = [*spec.categorical, *spec.numeric]
    model, rows, spec = seen_by(model, rows, spec)
    inputs = [*spec.categorical, *spec.numeric]
    placed = in_random_order(rows.select(*inputs, spec.label), seed, "__place")
    n = max(1, placed.count())
    ahead = placed.select(((F.col("__place") + (n + 1) // 2) % n).alias("__to"), *[F.col(c).alias(f"__new_{c}") for c in inputs])
    both = placed.join(ahead, F.col("__place") == F.col("__to"))
    trials = [F.struct(F.lit(f).alias("__tried"), *[F.col(f"__new_{c}" if c == f else c).alias(c) for c in inputs], F.col(spec.label)) for f in ("", *inputs)]
    areas = {r["__tried"]: r["auc"] for r in roc_auc_by(
        score_counted(model, both.select(F.inline(F.array(*trials))), spec, ["__tried", spec.label], "__rows"),
        ["__tried"], spec.label, "p_survived", rows="__rows").collect()}
    whole = areas.get("")
    drop = lambda f: None if whole is None else whole - areas[f]
    return rows.sparkSession.createDataFrame([(name, whole, drop(f)) for name, f in zip(names, inputs)], "feature string, auc double, auc_drop double")

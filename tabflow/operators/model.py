"""Encoding, training and scoring with MLlib.

One multi-column ``StringIndexer`` (frequency order, ties alphabetical,
unseen and NULL values kept as an extra index) feeds one multi-column
``OneHotEncoder``; the indexer's metadata gives the encoder k + 1 categories
and ``dropLast`` removes the extra one, so k known values take k slots and an
unseen or NULL value encodes as all zeros. ``VectorAssembler`` appends the
numeric features and skips rows with a NULL or NaN numeric value; those rows
are reported by ``unscorable_rows`` rather than dropped silently.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import is_nan_or_null
from tabflow.operators.copies import written_out
from tabflow.operators.joins import lookup_join
from tabflow.session import checkpoint_root, materialize, stored


@dataclass(frozen=True)
class ModelSpec:
    """What the model reads: categorical and numeric inputs and the label."""

    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    label: str
    forest: dict

    @property
    def index_cols(self) -> list[str]:
        return [f"{c}_index" for c in self.categorical]

    @property
    def vec_cols(self) -> list[str]:
        return [f"{c}_vec" for c in self.categorical]


class InvalidTrainingInput(ValueError):
    """Raised before fitting when the label or a categorical feature is unusable."""


def blank_categories_to_null(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Empty strings become NULL, so they are encoded like a missing value
    (MLlib cannot name a one-hot slot after an empty string)."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in categorical})


def indexer(spec: ModelSpec) -> StringIndexer:
    """One multi-column indexer: frequency order, ties alphabetical, unseen and NULL kept."""
    return StringIndexer(
        inputCols=list(spec.categorical),
        outputCols=spec.index_cols,
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )


def encoder(spec: ModelSpec) -> OneHotEncoder:
    """One multi-column one-hot encoder on the indices."""
    return OneHotEncoder(inputCols=spec.index_cols, outputCols=spec.vec_cols, dropLast=True)


def assembler(spec: ModelSpec, on_invalid: str = "skip") -> VectorAssembler:
    """One-hot blocks then numeric features into ``features``."""
    return VectorAssembler(inputCols=spec.vec_cols + list(spec.numeric), outputCol="features", handleInvalid=on_invalid)


#: Training rows of one partition. A small table still gets the fewest
#: partitions, so that a fit uses several cores.
TRAINING_ROWS = 100_000
FEWEST_PARTITIONS = 8
#: Larger tables are learned from in bundles of rows that the forest cannot
#: tell apart.
SINGLE_ROWS = 200_000
# Execution settings of the forest, separate from what it learns: a larger
# histogram budget lets each pass over the data grow more nodes at once, and
# cached node ids avoid shipping the growing trees to every task.
FOREST_EXECUTION = {"maxMemoryInMB": 512, "cacheNodeIds": True, "checkpointInterval": 10}


def forest(spec: ModelSpec) -> RandomForestClassifier:
    """The random forest with the spec's settings."""
    return RandomForestClassifier(labelCol=spec.label, featuresCol="features", **{**FOREST_EXECUTION, **spec.forest})


def spread(df: DataFrame, rows_per_partition: int = TRAINING_ROWS) -> DataFrame:
    """Deal the rows by their content into sorted partitions, as many as their
    number asks for.

    The forest draws its samples partition by partition, so the same rows must
    lie in the same places for the same model to come out, whatever the number
    of cores or input files. Equal rows are counted first and then numbered,
    and the number takes part in the dealing: copies spread evenly, and a row
    that makes up a third of the table never lands in one task.
    """
    counted = materialize(df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies")))
    rows = counted.agg(F.sum("__copies")).first()[0] or 0
    partitions = max(FEWEST_PARTITIONS, math.ceil(rows / rows_per_partition))
    dealt = written_out(counted, "__copies", "__copy").repartition(partitions, F.xxhash64("__copy", *df.columns))
    return dealt.select(*df.columns).sortWithinPartitions(*df.columns)


def numeric_bins(df: DataFrame, spec: ModelSpec) -> Bucketizer:
    """Cuts each numeric feature into the bins that the forest tells apart: one
    for each value if there are few, else ``maxBins`` of about equal size. Rows
    with a NULL or NaN among them are skipped."""
    bins = spec.forest.get("maxBins", 32)
    value = {c: F.col(c).cast("double") for c in spec.numeric}
    shares = [i / bins for i in range(1, bins)]
    known = df.agg(*[F.percentile_approx(v, shares).alias(c) for c, v in value.items()],
                   *[F.approx_count_distinct(v).alias(f"__n_{c}") for c, v in value.items()]).first()
    # The number is an estimate, so a column near the limit is looked at too.
    few = [c for c in spec.numeric if known[f"__n_{c}"] <= 2 * bins]
    values = df.agg(F.count(F.lit(1)), *[F.collect_set(value[c]).alias(c) for c in few]).first()
    cuts = []
    for c in spec.numeric:
        at = sorted(set(known[c]))
        if c in few and len(values[c]) <= bins:
            each = sorted(values[c])
            at = [(a + b) / 2 for a, b in zip(each, each[1:])] or each
        cuts.append([-math.inf, *[x for x in at if math.isfinite(x)], math.inf])
    return Bucketizer(splitsArray=cuts, inputCols=list(spec.numeric), outputCols=[f"{c}_bin" for c in spec.numeric], handleInvalid="skip")


def bundled(binned: DataFrame, columns: Sequence[str], size: int, weight: str) -> DataFrame:
    """``columns`` of rows that are equal in them, in bundles of ``size`` rows and
    one of those left over; ``weight`` says how many rows a bundle stands for."""
    counted = materialize(binned.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies")))
    bundles = written_out(counted.withColumn("__bundles", F.ceil(F.col("__copies") / size)), "__bundles", "__bundle")
    return bundles.select(*columns, "__bundle", F.least(F.lit(size), F.col("__copies") - F.col("__bundle") * size).cast("double").alias(weight))


def fit_on_bundles(prepared: DataFrame, specs: Sequence[ModelSpec], rows: int) -> list[PipelineModel]:
    """Forests for a table of ``rows`` rows that is too large to grow them row by row.

    A forest sees a row only as its categories and the bins of its numbers, so
    rows that agree in these and the label are counted first. They enter as
    weighted bundles, which the trees draw as they would draw rows: every row
    counts, and what is kept for each tree and training row stays bounded by the
    different rows and ``SINGLE_ROWS``, not by the table.
    """
    spec = specs[0]
    encoding = encoding_pipeline(spec).fit(prepared)
    bins = numeric_bins(prepared.dropna(subset=list(spec.numeric)), spec)
    seen = replace(spec, numeric=tuple(bins.getOutputCols()))
    columns = [*seen.categorical, *seen.numeric, spec.label]
    bundles = bundled(bins.transform(prepared), columns, math.ceil(rows / SINGLE_ROWS), "__weight")
    vectors = assembler(seen).transform(encoding.transform(spread(bundles, 2 * TRAINING_ROWS))).select("features", spec.label, "__weight").persist()
    grow = lambda s: PipelineModel([*encoding.stages, bins, assembler(seen), forest(s).setWeightCol("__weight").fit(vectors)])
    try:
        with ThreadPoolExecutor(max_workers=len(specs)) as pool:
            return list(pool.map(grow, specs))
    finally:
        vectors.unpersist()


def encoding_pipeline(spec: ModelSpec) -> Pipeline:
    """Indexer and encoder only."""
    return Pipeline(stages=[indexer(spec), encoder(spec)])


def model_pipeline(spec: ModelSpec) -> Pipeline:
    """Indexer, encoder, assembler and forest."""
    return Pipeline(stages=[indexer(spec), encoder(spec), assembler(spec), forest(spec)])


def validation_checks(features: DataFrame, spec: ModelSpec) -> DataFrame:
    """One row per check, computed in a single aggregate:

    - ``label_values``: rows whose label is NULL or not 0/1
    - ``label_classes``: 2 minus the number of classes 0 and 1 present
    - ``category_present`` per categorical: rows with a NULL or empty value;
      ok while below the row count
    """
    lab = F.col(spec.label)
    aggs = [
        F.count(F.lit(1)).alias("__rows"),
        F.count_if(lab.isNull() | ~lab.isin(0, 1)).alias("__bad_label"),
        F.count_if(lab == 0).alias("__zeros"),
        F.count_if(lab == 1).alias("__ones"),
    ]
    aggs += [F.count_if(F.col(c).isNull() | (F.col(c) == "")).alias(f"__m{i}") for i, c in enumerate(spec.categorical)]
    counts = features.agg(*aggs)
    classes_missing = (F.col("__zeros") == 0).cast("bigint") + (F.col("__ones") == 0).cast("bigint")
    rows = [
        F.struct(F.lit("label_values").alias("check"), F.lit(spec.label).alias("column_name"),
                 F.col("__bad_label").alias("bad_rows"), (F.col("__bad_label") == 0).alias("ok")),
        F.struct(F.lit("label_classes").alias("check"), F.lit(spec.label).alias("column_name"),
                 classes_missing.alias("bad_rows"), (classes_missing == 0).alias("ok")),
    ]
    rows += [
        F.struct(F.lit("category_present").alias("check"), F.lit(c).alias("column_name"),
                 F.col(f"__m{i}").alias("bad_rows"), (F.col(f"__m{i}") < F.col("__rows")).alias("ok"))
        for i, c in enumerate(spec.categorical)
    ]
    return counts.select(F.inline(F.array(*rows)))


def require_valid(features: DataFrame, spec: ModelSpec) -> None:
    """Fail, naming the column, when any training-input check fails."""
    failed = [r for r in validation_checks(features, spec).collect() if not r["ok"]]
    if failed:
        detail = "; ".join(f"{r['check']} on {r['column_name']} ({r['bad_rows']} bad)" for r in failed)
        raise InvalidTrainingInput(f"training input rejected: {detail}")


def fit_models(features: DataFrame, specs: Sequence[ModelSpec], validate: bool = True) -> list[PipelineModel]:
    """Validate, then fit indexer, encoder, assembler and forest for each spec.

    The specs differ in their forest settings only. The prepared input is dealt
    out once and persisted while fitting: the indexer, the split finder and
    every level of every forest read it. The fits run together, so one fills the
    cores that another leaves idle. Forest checkpoints go to the shared folder.
    Large tables are learned from in bundles (``fit_on_bundles``).
    """
    spec = specs[0]
    rows = features.count()
    large = bool(spec.numeric) and rows > SINGLE_ROWS
    if large:  # Deriving features costs more than reading them, and they are read several times.
        features = stored(features.select(*spec.categorical, *spec.numeric, spec.label), "fit", "features")
    if validate:
        require_valid(features, spec)
    checkpoint_root(features.sparkSession)
    filled = blank_categories_to_null(features, spec.categorical)
    if large:
        return fit_on_bundles(filled, specs, rows)
    prepared = spread(filled).persist()
    try:
        with ThreadPoolExecutor(max_workers=len(specs)) as pool:
            return list(pool.map(lambda spec: model_pipeline(spec).fit(prepared), specs))
    finally:
        prepared.unpersist()


def fit_model(features: DataFrame, spec: ModelSpec, validate: bool = True) -> PipelineModel:
    """``fit_models`` for a single spec."""
    return fit_models(features, [spec], validate)[0]


def seen_by(model: PipelineModel, features: DataFrame, spec: ModelSpec) -> tuple[PipelineModel, DataFrame, ModelSpec]:
    """``features`` as the model tells them apart, with the model and the spec
    that go on from there. A forest grown on bundles sees only the bins of the
    numbers; for any other all three come back as they are."""
    bins = next((s for s in model.stages if isinstance(s, Bucketizer)), None)
    if bins is None:
        return model, features, spec
    rest = PipelineModel([s for s in model.stages if s is not bins])
    return rest, bins.transform(features), replace(spec, numeric=tuple(bins.getOutputCols()))


def score(model: PipelineModel, features: DataFrame, spec: ModelSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Class-1 probability and a 0/1 prediction (1.0 when above 0.5).

    Rows with a NULL or NaN numeric feature are skipped by the assembler;
    see ``unscorable_rows``. Walking the trees is what costs most, so a forest
    grown on bundles scores rows that it cannot tell apart only once.
    """
    rest, seen, binned = seen_by(model, features, spec)
    if rest is not model:
        inputs = {f"__seen_{c}": F.coalesce(F.col(c), F.lit("")) if c in spec.categorical else F.col(c) for c in [*binned.categorical, *binned.numeric]}
        rows = seen.select(*keep, *[v.alias(k) for k, v in inputs.items()])
        # Neighbours in order take nearly the same way down each tree, which keeps it in the processor's cache.
        kinds = rows.select(*inputs).distinct().sortWithinPartitions(*inputs).withColumns({k.removeprefix("__seen_"): F.col(k) for k in inputs})
        return lookup_join(rows, materialize(score(rest, kinds, binned, keep=[*inputs])), [*inputs]).drop(*inputs)
    scored = model.transform(blank_categories_to_null(features, spec.categorical))
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        *keep,
        p.alias("p_survived"),
        F.when(p > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def score_counted(model: PipelineModel, features: DataFrame, spec: ModelSpec, keep: Sequence[str], rows: str) -> DataFrame:
    """``score`` where only numbers of rows matter: one row for all that agree in
    ``keep`` and in what the model sees of them, with their number in ``rows``."""
    rest, seen, spec = seen_by(model, features, spec)
    alike = seen.groupBy(*keep, *spec.categorical, *spec.numeric).agg(F.count(F.lit(1)).alias(rows))
    return score(rest, alike, spec, keep=[*keep, rows])


def unscorable_rows(features: DataFrame, numeric: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Rows the assembler would skip, with the offending numeric features
    listed in feature order."""
    flags = F.array(*[F.when(is_nan_or_null(F.col(c).cast("double")), F.lit(c)) for c in numeric])
    reasons = F.filter(flags, lambda x: x.isNotNull())
    return features.select(*keep, reasons.alias("reasons")).filter(F.size("reasons") > 0)

"""The document quality model: the same operators on a second schema.

The view joins documents to their optional quality labels. The space count
is computed from the text before the join, so only narrow columns are
shuffled; the join itself is left to the planner because both sides grow
with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.operators import profile as P
from tabflow.operators.model import ModelSpec
from tabflow.plans.presets import FOREST_PARAMS, SPLIT_SEED
from tabflow.plans.workflow import run_workflow
from tabflow.session import output_path, stored
from tabflow.sources.csv import read_csv
from tabflow.sources.tables import read_table

DOC_MODEL = ModelSpec(
    categorical=("lang", "source"),
    numeric=("n_chars", "n_spaces"),
    label="quality",
    forest=dict(FOREST_PARAMS),
)


def doc_quality_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, lang, source, n_chars, n_spaces (spaces in the text) and the
    quality label (NULL when the document has none)."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", "n_chars",
        (F.length("text") - F.length(F.replace(F.col("text"), F.lit(" "), F.lit("")))).cast("int").alias("n_spaces"),
    )
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    return docs.join(labels, "doc_id", "left").select("doc_id", "lang", "source", "n_chars", "n_spaces", "quality")


def doc_quality_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the document view, in one scan."""
    return P.missing_profile(doc_quality_view(spark, data_dir))


def doc_quality_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, labelled rows, positives and the positive rate per source."""
    q = F.col("quality")
    return (
        doc_quality_view(spark, data_dir)
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("Total"),
            F.count(q).alias("Labelled"),
            F.count_if(q == 1).alias("Positives"),
        )
        .withColumn("Rate", F.try_divide(F.col("Positives").cast("double"), F.col("Labelled")))
        .withColumn("Rate_Pct", F.round(F.try_divide(F.col("Positives") * 100.0, F.col("Labelled")), 2))
    )


def doc_quality_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, evaluate on a holdout, refit on all labelled documents,
    predict quality for the rest, write ``doc_id,quality`` CSV in id order
    and return it read back."""
    view = stored(doc_quality_view(spark, data_dir), "doc_quality_workflow", "view")
    labelled = view.filter(F.col("quality").isNotNull())
    unlabelled = view.filter(F.col("quality").isNull()).drop("quality")
    out_dir = output_path(spark, "doc_quality_workflow", data_dir)
    result = run_workflow(labelled, unlabelled, DOC_MODEL, "doc_id", out_dir, seed=SPLIT_SEED)
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("quality", T.IntegerType())])
    return read_csv(spark, result.predictions_path, schema=schema)


__all__ = [
    "doc_quality_view",
    "doc_quality_missing_profile",
    "doc_quality_rate_by_source",
    "doc_quality_workflow",
]

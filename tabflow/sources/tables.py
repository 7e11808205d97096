"""Fixed schemas and readers for the tables the jobs consume.

Reading with a declared schema (never inferring per file) keeps plans stable
and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PASSENGER_FIELDS = [
    T.StructField("PassengerId", T.LongType()),
    T.StructField("Survived", T.IntegerType()),
    T.StructField("Pclass", T.IntegerType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Sex", T.StringType()),
    T.StructField("Age", T.DoubleType()),
    T.StructField("SibSp", T.IntegerType()),
    T.StructField("Parch", T.IntegerType()),
    T.StructField("Ticket", T.StringType()),
    T.StructField("Fare", T.DoubleType()),
    T.StructField("Cabin", T.StringType()),
    T.StructField("Embarked", T.StringType()),
]

LABELLED_PASSENGERS = T.StructType(PASSENGER_FIELDS)
UNLABELLED_PASSENGERS = T.StructType([f for f in PASSENGER_FIELDS if f.name != "Survived"])

MANIFEST_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

# Times as written down on the spot, whatever the session's time zone.
OUTCOME_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("PassengerId", T.LongType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Survived", T.IntegerType()),
    T.StructField("reported_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

DOCUMENT_LABELS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("quality", T.IntegerType()),
    T.StructField("toxic", T.IntegerType()),
])

SCHEMAS = {
    "passengers_labelled": LABELLED_PASSENGERS,
    "passengers_unlabelled": UNLABELLED_PASSENGERS,
    "manifest_lines": MANIFEST_LINES,
    "outcome_reports": OUTCOME_REPORTS,
    "documents": DOCUMENTS,
    "labels": DOCUMENT_LABELS,
}


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def labelled_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger records with a known outcome."""
    return read_table(spark, data_dir, "passengers_labelled")


def unlabelled_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger records to be scored."""
    return read_table(spark, data_dir, "passengers_unlabelled")


def manifest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of landed manifest files."""
    return read_table(spark, data_dir, "manifest_lines")


def outcome_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes of scored passengers, reported later; some name the passenger
    instead of giving the id."""
    return read_table(spark, data_dir, "outcome_reports")

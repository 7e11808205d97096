"""Batch jobs over landed manifest files: typed records and the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabflow.sources.manifests import classify_lines, intake_counts, quarantine, records, with_rejected_share
from tabflow.sources.tables import manifest_lines


def load_manifest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed records of every landed file, typed with a fixed schema;
    files with and without the label column land in one table."""
    return records(classify_lines(manifest_lines(spark, data_dir)))


def quarantine_manifest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are neither skipped nor well-formed, text as stored."""
    return quarantine(classify_lines(manifest_lines(spark, data_dir)))


def daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, accepted records and rejected lines per day of landing."""
    return with_rejected_share(intake_counts(classify_lines(manifest_lines(spark, data_dir), keep=("landed_at",))))

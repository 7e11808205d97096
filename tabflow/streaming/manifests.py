"""Restartable ingestion of manifest files as they land.

Each micro-batch is parsed with the batch parser (records and quarantine),
persisted once, and both outputs are written to the batch's own folder, so a
replayed batch replaces its earlier attempt. The file source tracks which
files it has read in the checkpoint, so a restart resumes with the next
unread file; a late file is simply read when it appears, and a file landing
again under a new name is a new file.

Two sources are offered: landed raw CSV text files, and landed Parquet files
of line records (``file_name, line_no, line, landed_at``). Either way a
manifest must arrive as one file, so its header is in the same batch as its
lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabflow.sources.manifests import QUARANTINE_SCHEMA, RECORD_SCHEMA, classify_lines, quarantine, records
from tabflow.sources.tables import MANIFEST_LINES
from tabflow.streaming.sinks import read_appended, write_batch


def line_record_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed Parquet files of manifest line records, as a stream."""
    reader = spark.readStream.schema(MANIFEST_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def csv_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed raw CSV files, one row per physical line.

    Each file is read whole, split on line feeds and numbered from 1; a
    final line feed does not make an extra line. ``landed_at`` is the file's
    modification time.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.text(landing_dir, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.regexp_replace(F.col("value"), r"\n$", "").alias("text"),
    )
    return files.select(
        "file_name", F.posexplode(F.split(F.col("text"), "\n")).alias("pos", "line"), "landed_at"
    ).select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "landed_at")


@dataclass(frozen=True)
class IngestPaths:
    records: str
    quarantine: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> IngestPaths:
        return cls(f"{root}/records", f"{root}/quarantine", f"{root}/_checkpoint")


def start_ingest(lines: DataFrame, paths: IngestPaths, available_now: bool = True) -> StreamingQuery:
    """Start ingesting a stream of manifest lines.

    With ``available_now`` the query processes what has landed and stops;
    run it again (same paths) to pick up files landed since.
    """
    def ingest(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).persist()
        try:
            write_batch(records(classified), paths.records, batch_id)
            write_batch(quarantine(classified), paths.quarantine, batch_id)
        finally:
            classified.unpersist()

    writer = lines.writeStream.foreachBatch(ingest).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_records(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Every record ingested so far, each (file, line) once."""
    return read_appended(spark, paths.records, RECORD_SCHEMA)


def ingested_quarantine(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Every quarantined line so far, each (file, line) once."""
    return read_appended(spark, paths.quarantine, QUARANTINE_SCHEMA)

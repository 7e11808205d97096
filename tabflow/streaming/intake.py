"""Live count of what lands each day: files, accepted records, rejected lines.

A manifest arrives as a whole, so its day's totals only ever grow by what a
micro-batch brings. Each batch adds its counts to the totals as they were
before it; a replayed batch starts from the same totals, so nothing is lost or
counted twice. Once files of a later day land, a day's row stays as it is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabflow.sources.manifests import classify_lines, intake_counts, with_rejected_share
from tabflow.streaming.sinks import BATCHES_KEPT, read_latest, write_changes

TOTALS = ("files", "records", "rejected")
INTAKE_SCHEMA = T.StructType([T.StructField("landed_on", T.DateType()), *[T.StructField(c, T.LongType()) for c in TOTALS]])


@dataclass(frozen=True)
class IntakePaths:
    totals: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> IntakePaths:
        return cls(f"{root}/totals", f"{root}/_checkpoint")


def start_intake(lines: DataFrame, paths: IntakePaths, available_now: bool = True, batches_kept: int = BATCHES_KEPT) -> StreamingQuery:
    """Start counting a stream of manifest lines; run it again with the same
    paths to go on with files landed since."""

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = intake_counts(classify_lines(batch, keep=("landed_at",)))
        before = read_latest(batch.sparkSession, paths.totals, INTAKE_SCHEMA, ["landed_on"], before=batch_id)
        known = before.select(F.col("landed_on").alias("__day"), *[F.col(c).alias(f"__{c}") for c in TOTALS])
        grown = [(F.col(c) + F.coalesce(f"__{c}", F.lit(0))).alias(c) for c in TOTALS]
        totals = counts.join(known, F.col("landed_on").eqNullSafe(F.col("__day")), "left").select("landed_on", *grown)
        write_changes(totals, paths.totals, batch_id, ["landed_on"], batches_kept)

    writer = lines.writeStream.foreachBatch(add).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_intake(spark: SparkSession, paths: IntakePaths) -> DataFrame:
    """The totals of every day on which a file has landed so far."""
    return with_rejected_share(read_latest(spark, paths.totals, INTAKE_SCHEMA, ["landed_on"]))

"""Session-level helpers: where jobs keep durable intermediate data.

Jobs that cut lineage, persist learned statistics or write stream state use
the folder the cluster names in ``spark.checkpoint.dir``. That folder must be
shared by all executors (HDFS, S3, ...). Only a local-mode session without the
setting gets a private temporary folder, so tests and one-machine runs work.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared durable folder for this session.

    Reads the session's checkpoint directory (set with
    ``SparkContext.setCheckpointDir`` or ``spark.checkpoint.dir``). When
    neither is set and the master is local, a fresh temporary folder is
    created and registered; on a cluster that is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="tabflow-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A path under the checkpoint root for a job's own output.

    With ``unique`` a random suffix keeps concurrent or repeated runs apart.
    """
    segments = [checkpoint_root(spark), "tabflow", *parts]
    if unique:
        segments.append(uuid.uuid4().hex)
    return "/".join(segments)


def output_path(spark: SparkSession, job: str, data_dir: str) -> str:
    """The fixed output folder of ``job`` for the data in ``data_dir``.

    Running the job again over the same data writes to the same place, so
    its output replaces the earlier one; other data directories get their
    own folders.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return work_path(spark, job, tag, unique=False)


def stored(df: DataFrame, *parts: str) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint root and read back.

    For tables that several later steps read: a lost executor then costs only
    its own tasks, and nothing before the write is computed again.
    """
    path = work_path(df.sparkSession, *parts)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used where a later step must see exactly the same rows even if executors
    are lost and a nondeterministic expression would be recomputed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

"""Fitted state shared between passenger jobs.

Learning imputation statistics and fitting forests are the expensive steps;
jobs in one session that read the same labelled table with the same settings
reuse them instead of fitting again. When the table's files change, the state
is fitted anew.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from threading import RLock
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tabflow.sources.tables import table_path

_CACHE: dict[tuple, tuple[tuple, Any]] = {}
_LOCKS: defaultdict[tuple, RLock] = defaultdict(RLock)


def table_version(spark: SparkSession, path: str) -> tuple:
    """A value that changes when files under ``path`` are added, removed or
    replaced. Only names, sizes and times are read, never the contents."""
    files = spark.read.format("binaryFile").load(path)
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def _release(value: Any) -> None:
    scored = getattr(value, "scored", None)
    if scored is not None:
        scored.unpersist()


def memo(spark: SparkSession, data_dir: str, what: str, build: Callable[[], Any], *params: Any) -> Any:
    """Build once per (session, labelled table, kind, parameters) and reuse."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), what, *params)
    version = table_version(spark, table_path(data_dir, "passengers_labelled"))
    with _LOCKS[key]:
        known = _CACHE.get(key)
        if known is None or known[0] != version:
            _CACHE[key] = (version, build())
            if known is not None:
                _release(known[1])
        return _CACHE[key][1]


def forget(spark: SparkSession) -> None:
    """Drop everything fitted in this session."""
    app = spark.sparkContext.applicationId
    for key in [k for k in _CACHE if k[0] == app]:
        _release(_CACHE.pop(key)[1])

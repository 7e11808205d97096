"""Percentages round exact halves up."""

from __future__ import annotations

from tabflow.operators.profile import rate_by


def test_exact_half_rounds_up(spark):
    rows = spark.range(160).selectExpr("1 as k", "if(id < 23, 1, 0) as y")
    assert rate_by(rows, "k", "y", measures=["Pct", "ShareOfRows"]).first()[1:] == (14.38, 14.38)

"""Column expressions built from Spark's built-in functions."""

from tabflow.functions.columns import (
    bucketize,
    extract_token,
    in_set,
    indicator,
    is_missing,
    is_nan_or_null,
    nan_to_null,
    pct,
    prefix_category,
    recode,
    row_sum,
)

__all__ = [
    "bucketize",
    "extract_token",
    "in_set",
    "indicator",
    "is_missing",
    "is_nan_or_null",
    "nan_to_null",
    "pct",
    "prefix_category",
    "recode",
    "row_sum",
]

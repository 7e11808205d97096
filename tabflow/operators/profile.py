"""Profiling operators: counts, grouped statistics, outcome rates, missing
values and summaries.

Every operator is a single aggregation plan. Grouped aggregates get Spark's
partial (map-side) aggregation, so a hot group - one key holding a third of
the rows - is combined inside each task before the shuffle and never lands
whole in one task. Whole-table profiles (missing values, summaries) are one
``agg`` over all columns, so the input is scanned once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions.columns import in_set, is_missing, pct

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def sort_keys(keys: Sequence[str | Column]) -> list[Column]:
    """Ascending, NULLs first, for every key."""
    return [(F.col(k) if isinstance(k, str) else k).asc_nulls_first() for k in keys]


def value_counts(df: DataFrame, keys: str | Sequence[str], count_name: str = "count") -> DataFrame:
    """Rows per distinct key value, NULL and ``""`` kept as their own values;
    most frequent first, ties by key ascending with NULL first."""
    ks = _keys(keys)
    return (
        df.groupBy(*ks)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), *sort_keys(ks))
    )


def count_by(df: DataFrame, keys: str | Sequence[str], count_name: str = "count") -> DataFrame:
    """Rows per distinct key value, sorted by key ascending, NULL first."""
    ks = _keys(keys)
    return df.groupBy(*ks).agg(F.count(F.lit(1)).alias(count_name)).orderBy(*sort_keys(ks))


def numeric_stats_by(df: DataFrame, keys: str | Sequence[str], col: str, suffix: str | None = None) -> DataFrame:
    """Mean, minimum, maximum and sample standard deviation of ``col`` per
    group, over non-NULL values; sorted by key ascending, NULL first.

    Column names are ``Avg_<suffix>``, ``Min_<suffix>``, ``Max_<suffix>``,
    ``StdDev_<suffix>``. NaN ranks above every number, as in Spark SQL.
    """
    ks = _keys(keys)
    s = suffix or col
    c = F.col(col)
    return (
        df.groupBy(*ks)
        .agg(
            F.avg(c).alias(f"Avg_{s}"),
            F.min(c).alias(f"Min_{s}"),
            F.max(c).alias(f"Max_{s}"),
            F.stddev_samp(c).alias(f"StdDev_{s}"),
        )
        .orderBy(*sort_keys(ks))
    )


def rate_by(
    df: DataFrame,
    keys: str | Sequence[str] | Mapping[str, Column],
    label: str,
    measures: Sequence[str] = ("Total", "Positives", "Rate", "Pct"),
    names: Mapping[str, str] | None = None,
    sort: bool = True,
) -> DataFrame:
    """Outcome rate per group of a 0/1 label.

    ``keys`` are column names, or a mapping of output name to expression
    (for grouping on a derived value). Available measures:

    - ``Total``: rows in the group
    - ``Positives``: sum of the label
    - ``Rate``: mean of the non-NULL labels
    - ``Pct``: ``Rate`` x 100 rounded half up to 2 places
    - ``ShareOfRows``: ``Positives / Total`` x 100 rounded (divides by all rows)

    ``names`` renames measures in the output, e.g. ``{"Total": "Count"}``.
    """
    if isinstance(keys, Mapping):
        key_cols = [expr.alias(name) for name, expr in keys.items()]
        key_names = list(keys)
    else:
        key_names = _keys(keys)
        key_cols = [F.col(k) for k in key_names]
    names = dict(names or {})
    lab = F.col(label)
    total = F.count(F.lit(1))
    positives = F.sum(lab)
    rate = F.avg(lab)
    exprs: dict[str, Column] = {
        "Total": total,
        "Positives": positives,
        "Rate": rate,
        "Pct": pct(positives, F.count(lab)),
        "ShareOfRows": pct(positives, total),
    }
    aggs = [exprs[m].alias(names.get(m, m)) for m in measures]
    out = df.groupBy(*key_cols).agg(*aggs)
    return out.orderBy(*sort_keys(key_names)) if sort else out


def band_profile(
    df: DataFrame,
    col: str,
    width: int,
    label: str,
    measure: str,
    band_name: str = "AgeGroup",
) -> DataFrame:
    """Per fixed-width band of ``col``: row count, mean of ``measure`` and
    outcome rate, for rows where ``col`` is neither NULL nor NaN.

    ``Band_Start`` is ``floor(col / width) * width``; the band label is
    ``(Band_Start + 1) || '-' || (Band_Start + width)``, so with width 10 ages
    in [0, 10) are ``1-10`` and age 10 is ``11-20``. Sorted numerically by
    ``Band_Start``, not by label text.
    """
    c = F.col(col)
    start = (F.floor(c / F.lit(width)) * F.lit(width)).cast("bigint")
    known = df.filter(c.isNotNull() & ~F.isnan(c)).withColumn("Band_Start", start)
    label_text = F.concat(
        (F.col("Band_Start") + 1).cast("string"), F.lit("-"), (F.col("Band_Start") + width).cast("string")
    )
    rate = F.avg(F.col(label))
    return (
        known.groupBy("Band_Start")
        .agg(
            F.count(F.lit(1)).alias("Count"),
            F.avg(F.col(measure)).alias(f"Avg_{measure}"),
            rate.alias("Survival_Rate"),
            pct(F.sum(F.col(label)), F.count(F.col(label))).alias("Survival_Percentage"),
        )
        .select(
            label_text.alias(band_name),
            "Band_Start",
            "Count",
            f"Avg_{measure}",
            "Survival_Rate",
            "Survival_Percentage",
        )
        .orderBy("Band_Start")
    )


def overall_rate(df: DataFrame, label: str) -> DataFrame:
    """Total rows, positives (label = 1), negatives (label = 0) and the
    positive percentage, in one pass; NULL percentage on an empty table."""
    lab = F.col(label)
    agg = df.agg(
        F.count(F.lit(1)).alias("Total"),
        F.count_if(lab == 1).alias("Survived"),
        F.count_if(lab == 0).alias("Died"),
    )
    return agg.withColumn("Survival_Percentage", pct(F.col("Survived"), F.col("Total")))


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing-value count and percentage for every column, in one scan.

    Missing is NULL, or ``""`` in string columns; NaN and white space are
    values. One aggregate computes every count; the result is unpivoted on
    the JVM with ``inline``.
    """
    return missing_rows(missing_counts(df), df.schema.fields)


def missing_counts(df: DataFrame) -> DataFrame:
    """One row: ``_rows`` and ``m<i>``, the missing count of column i.

    Plain sums and counts, so it also runs as a streaming aggregation.
    """
    fields = df.schema.fields
    aggs = [F.count_if(is_missing(F.col(f.name), f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)]
    return df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)


def missing_rows(counts: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    """Unpivot ``missing_counts`` into one row per column."""
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).cast("int").alias("column_position"),
            F.lit(f.name).alias("column_name"),
            F.col(f"m{i}").alias("missing"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select("_rows", F.inline(rows)).select(
        "column_position",
        "column_name",
        "missing",
        pct(F.col("missing"), F.col("_rows")).alias("missing_pct"),
    )


def summary_stats(df: DataFrame) -> DataFrame:
    """Typed summary of every column in one scan.

    Numeric columns: non-NULL count, mean, sample standard deviation, min and
    max as doubles. String columns: count, and min / max text by code point.
    Fields that do not apply to a column's type are NULL. Other types get the
    count only.
    """
    fields = df.schema.fields
    aggs = []
    entries = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"c{i}"))
        null_d = F.lit(None).cast("double")
        null_s = F.lit(None).cast("string")
        if isinstance(f.dataType, NUMERIC_TYPES):
            d = c.cast("double")
            aggs += [
                F.avg(d).alias(f"a{i}"),
                F.stddev_samp(d).alias(f"s{i}"),
                F.min(d).alias(f"lo{i}"),
                F.max(d).alias(f"hi{i}"),
            ]
            entries.append(F.struct(
                F.lit(f.name).alias("column_name"), F.col(f"c{i}").alias("count"),
                F.col(f"a{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"),
                null_s.alias("min_text"), null_s.alias("max_text"),
            ))
        elif isinstance(f.dataType, T.StringType):
            aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
            entries.append(F.struct(
                F.lit(f.name).alias("column_name"), F.col(f"c{i}").alias("count"),
                null_d.alias("mean"), null_d.alias("stddev"),
                null_d.alias("min_value"), null_d.alias("max_value"),
                F.col(f"lo{i}").alias("min_text"), F.col(f"hi{i}").alias("max_text"),
            ))
        else:
            entries.append(F.struct(
                F.lit(f.name).alias("column_name"), F.col(f"c{i}").alias("count"),
                null_d.alias("mean"), null_d.alias("stddev"),
                null_d.alias("min_value"), null_d.alias("max_value"),
                null_s.alias("min_text"), null_s.alias("max_text"),
            ))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def column_summary(df: DataFrame, col: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of one numeric
    column over its non-NULL values."""
    c = F.col(col).cast("double")
    return df.agg(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """Row count plus column count, names and lower-case Spark SQL type
    names, as one row. Only the row count needs a job."""
    fields = df.schema.fields
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        F.lit(len(fields)).cast("int").alias("column_count"),
        F.array(*[F.lit(f.name) for f in fields]).cast("array<string>").alias("column_names"),
        F.array(*[F.lit(f.dataType.simpleString().lower()) for f in fields]).cast("array<string>").alias("column_types"),
    )


def head_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in a total order: ``order_by`` first, then every
    other column in table order, all ascending with NULL first. Planned as a
    per-task top-n merged once (``TakeOrderedAndProject``), not a full sort."""
    rest = [c for c in df.columns if c not in order_by]
    return df.orderBy(*sort_keys(list(order_by) + rest)).limit(n)


def top_groups(df: DataFrame, by: str, keys: Sequence[str], k: int = 1) -> DataFrame:
    """The ``k`` rows with the largest ``by``; ties broken by the keys
    ascending, NULL first, so the answer is repeatable."""
    return df.orderBy(F.col(by).desc(), *sort_keys(keys)).limit(k)


def matching_rows(df: DataFrame, equals: Mapping[str, object], any_of: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Rows where every ``equals`` column equals its value and every
    ``any_of`` column is one of its values. A NULL fails every test."""
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    for name, values in (any_of or {}).items():
        cond = cond & in_set(name, values)
    return df.filter(cond)


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` value with two or more rows: ``records``,
    ``versions`` (distinct rows), ``exact_copies``, ``changed_copies`` and
    ``changed_fields``, the columns with more than one value, in table order.

    NULL equals NULL and NaN equals NaN here, and nothing else. Equal rows are
    counted inside each task first, so a row with very many copies is one row
    in the shuffle.
    """
    fields = [c for c in df.columns if c != key]
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    differs = [~F.min(c).eqNullSafe(F.max(c)) | F.count(c).between(1, F.count(F.lit(1)) - 1) for c in fields]
    found = F.array_compact(F.array(*[F.when(d, F.lit(c)) for c, d in zip(fields, differs)]))
    per_key = versions.groupBy(key).agg(F.sum("__copies").alias("records"), F.count(F.lit(1)).alias("versions"), found.alias("changed_fields"))
    return per_key.where("records > 1").select(
        key, "records", "versions", (F.col("records") - F.col("versions")).alias("exact_copies"), (F.col("versions") - 1).alias("changed_copies"), "changed_fields")

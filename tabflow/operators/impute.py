"""Imputation statistics learned from one table and applied to others.

``fit_imputation`` learns, in three aggregation jobs over the learning table,
the median of one column per group, the median of another column over the
whole table and the mode of a text column. The grouped medians stay a
DataFrame (one row per group, checkpointed in the shared folder); the two
scalars are single values. ``Imputation.transform`` fills any table with them
through a size-checked lookup join, so the table being filled never shuffles
and never influences a statistic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions.columns import is_missing
from tabflow.operators.joins import lookup_join
from tabflow.operators.quantiles import column_mode, group_median, table_median
from tabflow.session import materialize


class NothingToLearn(ValueError):
    """Raised when the learning table has no value to learn a statistic from."""


@dataclass
class Imputation:
    """Fitted statistics.

    ``group_medians`` has the group keys plus ``median_name``;
    ``median_value`` fills ``median_col``; ``mode_value`` fills ``mode_col``.
    """

    keys: tuple[str, ...]
    group_col: str
    median_name: str
    group_medians: DataFrame
    group_rows: int
    median_col: str
    median_value: float
    mode_col: str
    mode_value: str

    def statistics_table(self) -> DataFrame:
        """All statistics as one table: ``statistic, <keys>, value, text``."""
        spark = self.group_medians.sparkSession
        key_types = {f.name: f.dataType for f in self.group_medians.schema.fields}
        groups = self.group_medians.select(
            F.lit(f"median_{self.group_col.lower()}").alias("statistic"),
            *self.keys,
            F.col(self.median_name).cast("double").alias("value"),
            F.lit(None).cast("string").alias("text"),
        )
        scalar_schema = T.StructType(
            [T.StructField("statistic", T.StringType())]
            + [T.StructField(k, key_types[k]) for k in self.keys]
            + [T.StructField("value", T.DoubleType()), T.StructField("text", T.StringType())]
        )
        nulls = [None] * len(self.keys)
        scalars = spark.createDataFrame(
            [
                (f"median_{self.median_col.lower()}", *nulls, float(self.median_value), None),
                (f"mode_{self.mode_col.lower()}", *nulls, None, self.mode_value),
            ],
            scalar_schema,
        )
        return groups.unionByName(scalars)

    def save(self, path: str) -> None:
        """Write the statistics table so scoring and streaming jobs reuse it."""
        self.statistics_table().coalesce(1).write.mode("overwrite").parquet(path)

    def fill_group(self, df: DataFrame, flag: str | None = None) -> DataFrame:
        """Fill NULL ``group_col`` with its group's median (exact key match;
        NULL keys match nothing). A present value, NaN included, is kept."""
        joined = lookup_join(df, self.group_medians, list(self.keys), lookup_rows=self.group_rows)
        c = F.col(self.group_col)
        if flag:
            joined = joined.withColumn(flag, c.isNull())
        return joined.withColumn(self.group_col, F.coalesce(c, F.col(self.median_name))).drop(self.median_name)

    def fill_median(self, df: DataFrame, flag: str | None = None) -> DataFrame:
        """Fill NULL ``median_col`` with the learned median; NaN and zero stay."""
        c = F.col(self.median_col)
        if flag:
            df = df.withColumn(flag, c.isNull())
        return df.withColumn(self.median_col, F.coalesce(c, F.lit(float(self.median_value))))

    def fill_mode(self, df: DataFrame) -> DataFrame:
        """Replace a NULL or empty ``mode_col`` with the learned mode."""
        c = F.col(self.mode_col)
        return df.withColumn(
            self.mode_col,
            F.when(is_missing(c, T.StringType()), F.lit(self.mode_value)).otherwise(c),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return self.fill_mode(self.fill_median(self.fill_group(df)))


def fit_imputation(
    ref: DataFrame,
    keys: Sequence[str],
    group_col: str,
    median_col: str,
    mode_col: str,
    exact: bool = False,
    median_name: str | None = None,
    group_rel_error: float | None = None,
    median_rel_error: float = 0.01,
) -> Imputation:
    """Learn the grouped median, the table median and the mode from ``ref``.

    Approximate medians by default (rank error 1/10000 for groups and 1% for
    the table median); ``exact`` gives exact lower medians. Raises
    ``NothingToLearn`` when the median or mode column has no usable value.
    """
    keys = tuple(keys)
    median_name = median_name or f"Median{group_col}"
    medians = group_median(ref, keys, group_col, median_name, exact=exact, rel_error=group_rel_error)
    medians = materialize(medians)
    group_rows = medians.count()

    med = table_median(ref, median_col, "m", exact=exact, rel_error=median_rel_error).first()
    if med is None or med["n"] == 0 or med["m"] is None:
        raise NothingToLearn(f"no {median_col} value to learn a median from")

    mode = column_mode(ref, mode_col, fail_if_none=False).first()
    if mode is None or mode[mode_col] is None:
        raise NothingToLearn(f"no {mode_col} value to learn a mode from")

    return Imputation(
        keys=keys,
        group_col=group_col,
        median_name=median_name,
        group_medians=medians,
        group_rows=group_rows,
        median_col=median_col,
        median_value=float(med["m"]),
        mode_col=mode_col,
        mode_value=mode[mode_col],
    )


def load_imputation(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    group_col: str,
    median_col: str,
    mode_col: str,
    median_name: str | None = None,
) -> Imputation:
    """Read statistics written by ``Imputation.save``."""
    keys = tuple(keys)
    median_name = median_name or f"Median{group_col}"
    table = spark.read.parquet(path)
    medians = table.filter(F.col("statistic") == f"median_{group_col.lower()}").select(
        *keys, F.col("value").alias(median_name)
    )
    medians = materialize(medians)
    scalars = {r["statistic"]: r for r in table.filter(F.col("statistic") != f"median_{group_col.lower()}").collect()}
    return Imputation(
        keys=keys,
        group_col=group_col,
        median_name=median_name,
        group_medians=medians,
        group_rows=medians.count(),
        median_col=median_col,
        median_value=float(scalars[f"median_{median_col.lower()}"]["value"]),
        mode_col=mode_col,
        mode_value=scalars[f"mode_{mode_col.lower()}"]["text"],
    )

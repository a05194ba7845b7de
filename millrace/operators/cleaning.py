"""Table cleaning: column names, missing values and summary rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.scalars import holds
from millrace.operators.joins import attach

# Means are rounded to this many decimals so that they do not depend on floating-point summation order,
# and so that the mean of identical values equals that value.
_MEAN_DECIMALS = 11


def remove_whitespace(name: str) -> str:
    """Remove all whitespace, e.g. ``'Q. 1 /5.00'`` becomes ``'Q.1/5.00'``."""
    return "".join(name.split())


def strip_column_names(df: DataFrame) -> DataFrame:
    """Remove all whitespace from the column names."""
    return df.toDF(*map(remove_whitespace, df.columns))


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` if any of the given columns are missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is false or null for a row, or null if all checks pass."""
    return F.coalesce(*(F.when(~holds(check), name) for name, check in checks.items()))


def impute_mean(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], truncate: bool = False
) -> DataFrame:
    """Fill nulls in ``columns`` with the mean of the non-null values in the row's group.

    If ``truncate`` is set, the existing values are first truncated to whole numbers.
    """
    if truncate:
        df = df.withColumns({name: F.col(name) - F.col(name) % 1 for name in columns})
    means = F.struct(
        *(F.round(F.avg(name), _MEAN_DECIMALS).alias(name) for name in columns)
    )
    with_means = attach(df, df.groupBy(*by).agg(means.alias("_means")), by, "left")
    return with_means.withColumns(
        {name: F.coalesce(name, F.col("_means")[name]) for name in columns}
    ).drop("_means")


def append_summary_rows(df: DataFrame, summaries: DataFrame) -> DataFrame:
    """Append aggregate rows, flagged by ``is_summary``. Missing columns are filled with nulls."""
    return df.withColumn("is_summary", F.lit(False)).unionByName(
        summaries.withColumn("is_summary", F.lit(True)), allowMissingColumns=True
    )

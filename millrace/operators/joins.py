"""Join helpers shared across operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(
    rows: DataFrame, per_key: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate with one row per key to ``rows``, whose join keys may be skewed.

    Spark broadcasts the aggregate if it is small enough. Otherwise, adaptive query execution splits skewed keys
    across tasks, but only if no upstream or downstream operator shares the join's partitioning. The aggregate is
    therefore rebalanced first, and the output keys are rebuilt as new columns with no known partitioning.
    """
    aliases = {
        key: f"_other_{key}" for key in ([keys] if isinstance(keys, str) else keys)
    }
    rebalanced = per_key.hint("rebalance").withColumnsRenamed(aliases)
    joined = rows.join(
        rebalanced, [F.col(key) == F.col(alias) for key, alias in aliases.items()], how
    )
    return joined.withColumns(
        {key: F.coalesce(key, alias) for key, alias in aliases.items()}
    ).drop(*aliases.values())


def recode(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace a column's values using a two-column lookup table of distinct old values and their replacements.

    The mapping is applied once, not transitively. Unmatched values are left unchanged.
    """
    recoded = attach(df, mapping.toDF(column, "_new"), column, "left")
    return recoded.withColumn(column, F.coalesce("_new", column)).select(df.columns)


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Inner join on ``keys``, adding a suffix to non-key columns that appear on both sides."""
    overlapping_cols = set(left.columns) & set(right.columns) - set(keys)
    left, right = (
        df.withColumnsRenamed({name: name + suffix for name in overlapping_cols})
        for df, suffix in zip((left, right), suffixes)
    )
    return left.join(right, list(keys))

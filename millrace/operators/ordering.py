"""Order-dependent operators that do not require a group to fit in one task.

A plain window sends a whole group, or the whole table if unpartitioned, to one task. These operators
range-partition the rows into sorted partitions of similar size. Each partition is processed independently,
and only one subtotal per partition is carried over to the next.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.scalars import ColumnOrName, as_column, quote_identifier
from millrace.runtime import materialize, create_local_df

# Spark only pushes a window group limit below the shuffle for limits up to this size.
_MAX_PUSHDOWN_LIMIT = 1000
_MAX_WINDOW_ROWS = 2_000_000
# monotonically_increasing_id() stores the row offset in this many low bits and the partition ID above them.
_ROW_OFFSET_BITS = 33
# SQL templates that combine each running aggregate with the value carried over from preceding partitions.
_COMBINE_TEMPLATES = {
    "sum": "{} + {}",
    "max": "greatest({}, {})",
    "min": "least({}, {})",
    "bit_xor": "{} ^ {}",
}


def _range_partition_and_sort(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort by ``keys``, adding the partition ID (``_range``) and row offset (``_place``).

    The partition bounds are sampled, so the result is materialized to keep them stable.
    """
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    materialized = materialize(
        ranged.selectExpr("*", "monotonically_increasing_id() AS _id")
    )
    return materialized.selectExpr(
        "*",
        f"shiftright(_id, {_ROW_OFFSET_BITS}) AS _range",
        f"_id % {2**_ROW_OFFSET_BITS} AS _place",
    ).drop("_id")


def _with_partition_offsets(
    ranged: DataFrame, by: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``_carry``, the sum of ``amount`` over the group's rows in preceding partitions.

    Only a partition's first group can start in an earlier partition, so there is at most one offset per partition.
    """
    subtotals = ranged.groupBy("_range", *by).agg(F.sum(amount).alias("_subtotal"))
    if by:
        preceding = (
            Window.partitionBy(*by)
            .orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = subtotals.select(
            "_range",
            F.struct(*by).alias("_carried"),
            F.sum("_subtotal").over(preceding),
        )
        offsets = offsets.toDF("_range", "_carried", "_carry").filter(
            "_carry IS NOT NULL"
        )
        offset = F.when(F.col("_carried") == F.struct(*by), F.col("_carry")).otherwise(
            0
        )
        return (
            ranged.join(F.broadcast(offsets), "_range", "left")
            .withColumn("_carry", offset)
            .drop("_carried")
        )
    totals = dict(sorted(subtotals.collect()))
    offset_rows = zip(totals, itertools.accumulate(totals.values(), initial=0))
    return ranged.join(
        F.broadcast(
            create_local_df(
                ranged.sparkSession, offset_rows, "_range long, _carry long"
            )
        ),
        "_range",
    )


def with_running_total(
    df: DataFrame,
    amount: ColumnOrName,
    order: Sequence[ColumnOrName],
    name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of a non-null integer ``amount`` within each group, including the current row."""
    amount = as_column(amount)
    ranged = _with_partition_offsets(
        _range_partition_and_sort(df, [*by, *order]), by, amount
    )
    window = (
        Window.partitionBy("_range", *by)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return ranged.withColumn(name, F.sum(amount).over(window) + F.col("_carry")).drop(
        "_range", "_place", "_carry"
    )


def with_row_numbers(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    name: str,
    by: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers from ``start`` within each group. ``order`` should end in a unique key."""
    if by:
        return with_running_total(df, F.lit(1), order, name, by).withColumn(
            name, F.col(name) + (start - 1)
        )
    ranged = _with_partition_offsets(_range_partition_and_sort(df, order), by, F.lit(1))
    return ranged.withColumn(name, F.expr(f"_carry + _place + {start}")).drop(
        "_range", "_place", "_carry"
    )


@dataclass(frozen=True)
class SortedGroups:
    """Grouped rows that are sorted once and reused for any number of running aggregates."""

    ranged: DataFrame
    by: Sequence[str]
    order: Sequence[ColumnOrName]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[ColumnOrName],
        largest_group: int | None = None,
    ) -> SortedGroups:
        """Range-partition and sort the rows, unless the group size bound ``largest_group`` allows a plain window."""
        if largest_group is not None and largest_group <= _MAX_WINDOW_ROWS:
            return cls(df, by, order)
        return cls(_range_partition_and_sort(df, [*by, *order]), by, ["_place"])

    def running(self, **aggregates: tuple[str, ColumnOrName]) -> SortedGroups:
        """Add a running ``sum``, ``min``, ``max`` or ``bit_xor`` within each group, including the current row."""
        agg_exprs = {
            name: F.call_function(func, as_column(column))
            for name, (func, column) in aggregates.items()
        }
        is_range_partitioned = "_range" in self.ranged.columns
        partition_cols = ["_range", *self.by] if is_range_partitioned else self.by
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        df = self.ranged.withColumns(
            {name: expr.over(window) for name, expr in agg_exprs.items()}
        )
        if not is_range_partitioned:
            return replace(self, ranged=df)

        subtotals = self.ranged.groupBy(*partition_cols).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        preceding = (
            Window.partitionBy(*self.by)
            .orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_exprs = (
            F.call_function(func, F.col(name)).over(preceding).alias(name)
            for name, (func, _) in aggregates.items()
        )
        carry_df = subtotals.select(
            "_range",
            F.struct(*self.by),
            F.struct(*carry_exprs),
            F.count("*").over(preceding) > 0,
        )
        # Only a partition's first group can start in an earlier one, so there is at most one carry row per partition.
        carry_df = (
            carry_df.toDF("_range", "_group", "_carry", "_continues")
            .filter("_continues")
            .drop("_continues")
        )
        df = df.join(F.broadcast(carry_df), "_range", "left")
        df = df.withColumn(
            "_carry", F.when(F.col("_group") == F.struct(*self.by), F.col("_carry"))
        )
        merged = {
            name: F.coalesce(
                F.expr(_COMBINE_TEMPLATES[func].format(name, f"_carry.{name}")),
                name,
                f"_carry.{name}",
            )
            for name, (func, _) in aggregates.items()
        }
        return replace(self, ranged=df.withColumns(merged).drop("_group", "_carry"))

    def rows(self, position_col: str | None = None) -> DataFrame:
        """Return the result without helper columns.

        For range-partitioned rows, ``position_col`` adds an ID in sort order, with a gap after each partition.
        """
        id_cols = (
            {position_col: F.expr(f"shiftleft(_range, {_ROW_OFFSET_BITS}) + _place")}
            if position_col
            else {}
        )
        return self.ranged.withColumns(id_cols).drop("_range", "_place")


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int | Column,
    name: str = "place",
    largest_group: int | None = None,
) -> DataFrame:
    """Return the first ``k`` rows of each group with their 1-based rank. ``k`` may differ between groups.

    A plain window is used if Spark can push the limit below the shuffle, or if ``largest_group`` gives a small
    enough upper bound on the rows per group.
    """
    can_push_down = isinstance(k, int) and k <= _MAX_PUSHDOWN_LIMIT
    if can_push_down or (
        largest_group is not None and largest_group <= _MAX_WINDOW_ROWS
    ):
        ranked = df.withColumn(
            name, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked = with_row_numbers(df, order, name, by, start=1)
    return ranked.filter(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))


def top_k(
    df: DataFrame, sort_keys: Sequence[ColumnOrName], k: int, name: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows by ascending ``sort_keys``, ranked from 1. Negate a key to sort it descending."""
    keys = [as_column(key).alias(f"key{i}") for i, key in enumerate(sort_keys)]
    top_df = df.orderBy(*sort_keys).limit(k)
    ranking = top_df.agg(
        F.sort_array(F.collect_list(F.struct(*keys, F.struct("*").alias("row")))).alias(
            "ranking"
        )
    )
    return ranking.selectExpr("posexplode(ranking)").selectExpr(
        f"pos + 1 AS {quote_identifier(name)}", "col.row.*"
    )


def keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order``. Null keys are treated as equal."""
    return _deduplicate_by_key(df, keys, order, "min_by")


def keep_last(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order``. Null keys are treated as equal."""
    return _deduplicate_by_key(df, keys, order, "max_by")


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: str, agg_func: str
) -> DataFrame:
    """Deduplicate with an aggregate rather than a window, so hot keys are partially aggregated before the shuffle."""
    value_cols = [
        quote_identifier(column) for column in df.columns if column not in keys
    ]
    agg_exprs = [
        F.expr(f"{agg_func}({column}, {quote_identifier(order)}) AS {column}")
        for column in value_cols
    ]
    return (
        df.groupBy(*map(quote_identifier, keys))
        .agg(*agg_exprs)
        .selectExpr(*map(quote_identifier, df.columns))
    )


def concat_ordered(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    text: str,
    separator: str,
    extra_aggs: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Concatenate each group's non-null ``text`` values, sorted by the ``order`` column.

    Range partitioning gives partitions of similar size even if ``order`` is skewed. The segments of a large group
    are therefore sorted and concatenated in separate tasks, and only the partial strings are merged.
    ``extra_aggs`` maps additional columns to an aggregate that is safe to apply twice, such as ``F.sum`` or ``F.max``.
    """
    order_col = quote_identifier(order)
    text_col = quote_identifier(text)
    sorted_values = f"sort_array(collect_list(IF({text_col} IS NULL, NULL, struct({order_col} AS at, string({text_col}) AS text))))"
    aggregates = [
        F.min(order).alias(order),
        F.when(
            F.count(text) > 0, F.array_join(F.expr(f"{sorted_values}.text"), separator)
        ).alias(text),
        *(
            aggregate(column).alias(column)
            for column, aggregate in (extra_aggs or {}).items()
        ),
    ]
    ranged = df.repartitionByRange(*by, order_col).withColumn(
        "_range", F.spark_partition_id()
    )
    partials = ranged.groupBy(*by, "_range").agg(*aggregates)
    return partials.groupBy(*by).agg(*aggregates).drop(order).fillna({text: ""})


def concat_ordered_chunks(
    df: DataFrame, by: Sequence[str], order: str, text: str, separator: str, size: int
) -> DataFrame:
    """Like :func:`concat_ordered`, but in chunks of at most ``size`` values, so no row or task holds a whole group.

    Each row has the group keys, a 0-based ``part_no``, ``n_values`` and the concatenated ``text``. All chunks of a
    group except the last are full, and ties in ``order`` are broken by value, so the chunks do not depend on the input
    partitioning. Null values are skipped, and a group with only nulls produces one empty chunk.
    """
    if size < 1:
        raise ValueError("a part must hold at least one value")
    values = df.select(
        F.struct(*map(quote_identifier, by)),
        quote_identifier(order),
        quote_identifier(text),
    ).toDF("group", "at", "value")
    numbered = with_row_numbers(
        values, [F.col("value").isNull(), "at", "value"], "number", ["group"]
    )
    chunks = numbered.groupBy(
        "group", F.expr(f"IF(value IS NULL, 0, number div {size}) AS part_no")
    ).agg(
        F.expr(
            "sort_array(collect_list(IF(value IS NULL, NULL, struct(number, string(value) AS text)))) AS listed"
        )
    )
    return chunks.select(
        "group.*",
        "part_no",
        F.size("listed").cast("long").alias("n_values"),
        F.array_join("listed.text", separator).alias(text),
    )

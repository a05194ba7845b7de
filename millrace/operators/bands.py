"""Band joins fused with aggregation, so that matching pairs are never materialized.

A row matches the preceding rows in its group whose values fall within a band around its own. Ranking the distinct
values turns each band into a rank range, which is decomposed into a few adjacent dyadic buckets. Each row emits an
insert event for every bucket containing its value and a query event for every bucket covering its band. A running
aggregate in row order then answers all queries on a bucket.

The cost per row is logarithmic in the number of distinct values in a band, regardless of how many rows match. Buckets
are range-partitioned, so neither a large group nor a hot value has to be processed by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.buckets import explode_range_buckets, explode_point_buckets
from millrace.functions.scalars import (
    ColumnOrName,
    as_column,
    is_finite,
    quote_identifier,
)
from millrace.operators.joins import attach
from millrace.operators.ordering import SortedGroups
from millrace.runtime import materialize, materialize_counted

# Values whose difference equals the band width within this tolerance do not match.
BOUNDARY_TOLERANCE = 1e-9


def aggregate_band_matches(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    value_col: str,
    width: float,
    outcome_col: str | None = None,
) -> DataFrame:
    """For each row, aggregate the preceding rows in its group whose ``value_col`` differs by less than ``width``.

    Returns the group keys, ``order``, ``n_matches`` and ``last_match`` (the ``order`` of the latest match). If
    ``outcome_col`` is given, also returns its mean as ``match_mean``, ignoring nulls. Null and non-finite values
    never match. Matching is not transitive.
    """
    aggregates = {
        "n_matches": ("sum", F.lit(1)),
        "last_match": ("max", F.col(quote_identifier(order))),
    }
    if outcome_col is not None:
        outcome = F.col(quote_identifier(outcome_col))
        aggregates |= {
            "_total": ("sum", outcome),
            "_n_known": ("sum", outcome.isNotNull().cast("int")),
        }
    value = F.col(quote_identifier(value_col)).cast("double")
    match_stats = aggregate_preceding_in_band(
        df,
        by,
        order,
        F.when(is_finite(value), value),
        F.lit(width - BOUNDARY_TOLERANCE),
        **aggregates,
    )
    mean = (
        {"match_mean": F.try_divide("_total", "_n_known")}
        if outcome_col is not None
        else {}
    )
    return match_stats.withColumns(
        {"n_matches": F.coalesce("n_matches", F.lit(0)), **mean}
    ).drop("_total", "_n_known")


def aggregate_preceding_in_band(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    value: ColumnOrName,
    max_distance: Column,
    **aggregates: tuple[str, ColumnOrName],
) -> DataFrame:
    """For each row, compute ``sum``, ``min`` or ``max`` over the preceding rows within ``max_distance`` of its value.

    Returns the group keys, ``order`` and the aggregates, which are null if nothing matches. ``order`` must be unique
    within a group. Group keys use null-safe equality, and a null value never matches.
    """
    group_key = F.struct(*map(quote_identifier, by)) if by else F.lit(0)
    agg_inputs = (
        as_column(column).alias(name) for name, (_, column) in aggregates.items()
    )
    keys = (
        group_key.alias("group"),
        F.col(quote_identifier(order)).alias("at"),
        as_column(value).alias("value"),
    )
    rows, n_rows = materialize_counted(df.select(*keys, *agg_inputs))
    bands = materialize(_compute_band_rank_ranges(rows, max_distance, n_rows))
    max_widths = bands.groupBy("group").agg(F.expr("max(end - start) AS longest"))
    ranked = attach(rows, attach(bands, max_widths, "group"), ["group", "value"]).drop(
        "group", "value"
    )

    inserts = explode_point_buckets(ranked, "rank", "longest").selectExpr(
        "scale", "bucket", "at", "NULL AS asker", *aggregates
    )
    queries = explode_range_buckets(ranked, "start", "end").selectExpr(
        "scale", "bucket", "at", "rank AS asker"
    )
    # Sort a row's queries before its inserts to prevent self-matches.
    events = queries.unionByName(inserts, allowMissingColumns=True)
    sort_keys = ["at", F.asc_nulls_last("asker")]
    buckets = SortedGroups.of(
        events, ["scale", "bucket"], sort_keys, largest_group=2 * n_rows
    )
    partial_aggs = buckets.running(
        **{f"_{name}": (agg_func, name) for name, (agg_func, _) in aggregates.items()}
    ).rows()
    merge_exprs = (
        F.call_function(agg_func, F.col(f"_{name}")).alias(name)
        for name, (agg_func, _) in aggregates.items()
    )
    totals = (
        partial_aggs.filter("asker IS NOT NULL")
        .groupBy(F.col("asker").alias("rank"), "at")
        .agg(*merge_exprs)
    )

    rows_with_bands = attach(
        rows.select("group", "at", "value"), bands, ["group", "value"], "left"
    )
    output_cols = [*(["group.*"] if by else []), F.col("at").alias(order), *aggregates]
    return rows_with_bands.join(totals, ["rank", "at"], "left").select(output_cols)


def _compute_band_rank_ranges(
    rows: DataFrame, max_distance: Column, n_rows: int
) -> DataFrame:
    """Return each distinct ``group`` and ``value`` with its ``rank`` and its band's rank range ``[start, end)``.

    Ranks do not restart between groups, so a bucket inside a band never contains values from another group.
    """
    values = rows.filter("value IS NOT NULL").select("group", "value").distinct()
    points = F.array(
        F.col("value") - max_distance, "value", F.col("value") + max_distance
    )
    sweep_events = values.select(
        "*", F.posexplode(points).alias("kind", "point")
    ).selectExpr("*", "int(kind < 0) AS line")
    sorted_events = SortedGroups.of(
        sweep_events, ["line"], ["group", "point", "kind"], largest_group=3 * n_rows
    )
    running_counts = sorted_events.running(
        passed=("sum", F.expr("int(kind = 1)"))
    ).rows()
    return running_counts.groupBy("group", "value").agg(
        F.expr("max(IF(kind = 0, passed, NULL)) AS start"),
        F.expr("max(IF(kind = 1, passed - 1, NULL)) AS rank"),
        F.expr("max(IF(kind = 2, passed, NULL)) AS end"),
    )

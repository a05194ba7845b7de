"""Compute rooted spanning forests in O(log n) rounds of joins, regardless of graph diameter."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.buckets import explode_range_buckets, explode_point_buckets
from millrace.operators.graph.components import connected_components
from millrace.operators.graph.pointers import resolve_pointer_chains
from millrace.operators.graph.simple import symmetrize_edges
from millrace.operators.joins import attach
from millrace.operators.ordering import with_row_numbers
from millrace.runtime import materialize, materialize_counted, release


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Compute a spanning forest of distinct ``edges`` with ``src < dst`` (Boruvka, 1926).

    Each component selects an edge to its lowest-ID neighbour, which cannot create a cycle. The components connected
    by these edges are then contracted, so each round at least halves their number.
    """
    cross_edges, n_edges = materialize_counted(
        edges.selectExpr("src", "dst", "struct(src, dst) AS edge")
    )
    forest_parts = [edges.select("src", "dst").limit(0)]
    while n_edges:
        by_component = cross_edges.union(
            cross_edges.selectExpr("dst", "src", "edge")
        ).groupBy("src")
        min_edges = materialize(
            by_component.agg(F.expr("min(struct(dst, edge)) AS hook")).select(
                "src", "hook.*"
            )
        )
        forest_parts.append(min_edges.select("edge.*").distinct())
        components = materialize(
            connected_components(min_edges).select("id", "component")
        )
        labelled = cross_edges
        for endpoint in "src", "dst":
            labelled = labelled.join(
                components.toDF(endpoint, f"{endpoint}_piece"), endpoint
            )
        contracted = labelled.filter("src_piece != dst_piece").groupBy(
            F.least("src_piece", "dst_piece").alias("src"),
            F.greatest("src_piece", "dst_piece").alias("dst"),
        )
        previous, (cross_edges, n_edges) = cross_edges, materialize_counted(
            contracted.agg(F.min("edge").alias("edge"))
        )
        release(previous, components)
    return functools.reduce(DataFrame.union, forest_parts)


def euler_tours(forest: DataFrame, roots: DataFrame) -> DataFrame:
    """Root each tree of ``forest`` at its single ``id`` in ``roots`` using an Euler tour (Tarjan and Vishkin, 1985).

    Returns a materialized DataFrame with one row per ``id``: its ``parent``, its ``root``, and the tour interval
    [``start``, ``end``) of its subtree. A vertex is in a subtree if and only if its ``start`` is in that interval.
    The tour leaves each vertex by the edge following the incoming one, and list ranking assigns the positions.
    """
    arcs = materialize(
        with_row_numbers(symmetrize_edges(forest), ["src", "dst"], "arc")
    )
    arc_ranges = arcs.groupBy("src").agg(
        F.min("arc").alias("first"), F.max("arc").alias("last")
    )
    arc_ranges = arc_ranges.join(
        roots.selectExpr("id AS src", "true AS is_root"), "src", "left"
    )
    next_arc_expr = (
        "CASE WHEN arc < last THEN arc + 1 WHEN is_root IS NULL THEN first END AS next"
    )
    successors = attach(arcs, arc_ranges, "src").selectExpr(
        "dst AS src", "src AS dst", next_arc_expr
    )
    ranks = resolve_pointer_chains(
        arcs.join(successors, ["src", "dst"]).selectExpr("arc AS id", "next")
    ).toDF("arc", "last_arc", "place")

    # Positions count from the end of the tour, so an edge's child-to-parent arc has the lower position of the two.
    ranked_arcs = arcs.join(ranks, "arc").join(
        arcs.selectExpr("arc AS last_arc", "dst AS root"), "last_arc"
    )
    child_rows = ranked_arcs.groupBy(
        "root", F.least("src", "dst"), F.greatest("src", "dst")
    ).agg(
        F.expr("min_by(src, place) AS id"),
        F.expr("min_by(dst, place) AS parent"),
        F.expr("min(place) + 1 AS start"),
        F.expr("max(place) + 1 AS end"),
    )
    root_rows = (
        ranked_arcs.groupBy("root")
        .agg(F.expr("max(place) + 1 AS end"))
        .selectExpr("root", "NULL", "root", "0L", "end")
    )
    tours = materialize(
        child_rows.select("id", "parent", "root", "start", "end").union(root_rows)
    )
    release(arcs)
    return tours


def subtree_extremes(tours: DataFrame, values: DataFrame) -> DataFrame:
    """Return the minimum ``low`` and maximum ``high`` in the subtree of each ``id`` from :func:`euler_tours`.

    ``values`` provides both columns for a subset of ids; subtrees with no values are omitted. Each subtree is a
    contiguous range of tour positions, so it decomposes into a few aligned buckets.
    """
    aggs = [F.min("low").alias("low"), F.max("high").alias("high")]
    bucket_keys = ["root", "scale", "bucket"]
    tour_lengths = tours.filter("parent IS NULL").selectExpr("root", "end AS length")
    point_buckets = explode_point_buckets(
        tours.join(values, "id").join(tour_lengths, "root"), "start", "length"
    )
    range_buckets = explode_range_buckets(tours, "start", "end").select(
        "id", *bucket_keys
    )
    return (
        attach(
            range_buckets, point_buckets.groupBy(*bucket_keys).agg(*aggs), bucket_keys
        )
        .groupBy("id")
        .agg(*aggs)
    )

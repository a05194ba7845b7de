"""Build a simple undirected graph from a raw edge list (``src``, ``dst``) and compute basic graph metrics.

The input may contain duplicates, reversed edges, self-loops and null endpoints. Rows with a null endpoint are
ignored. A self-loop does not count as an edge, but its endpoint still counts as a vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import attach
from millrace.runtime import repartition_for_compute

_MEMBERS_PER_TILE = 1000


def drop_incomplete_edges(raw_edges: DataFrame) -> DataFrame:
    """Drop edges with a null endpoint."""
    return raw_edges.filter("src IS NOT NULL AND dst IS NOT NULL")


def deduplicate_edges(raw_edges: DataFrame) -> DataFrame:
    """Return distinct undirected edges with ``src <= dst``. Self-loops are kept so that no vertex is lost."""
    return (
        drop_incomplete_edges(raw_edges)
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def simple_edges(raw_edges: DataFrame) -> DataFrame:
    """Return distinct undirected edges with ``src < dst``, excluding self-loops."""
    return deduplicate_edges(raw_edges.filter("src != dst"))


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions in a single scan, preserving other columns."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))", *other_cols
    )


def vertices(raw_edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``id``."""
    return (
        drop_incomplete_edges(raw_edges)
        .selectExpr("explode(array(src, dst)) AS id")
        .distinct()
    )


def degrees(raw_edges: DataFrame) -> DataFrame:
    """Return each vertex ``id`` with its ``degree``, the number of distinct neighbours excluding itself."""
    symmetric_edges = symmetrize_edges(deduplicate_edges(raw_edges))
    return symmetric_edges.groupBy(F.col("src").alias("id")).agg(
        F.expr("count_if(src != dst) AS degree")
    )


def degree_distribution(raw_edges: DataFrame) -> DataFrame:
    """Count the vertices (``n_vertices``) of each nonzero ``degree``."""
    return (
        degrees(raw_edges)
        .filter("degree > 0")
        .groupBy("degree")
        .agg(F.count("*").alias("n_vertices"))
    )


def size_report(raw_edges: DataFrame) -> DataFrame:
    """Count input rows, incomplete rows, vertices, self-loops and edges in a single scan, returning one row."""
    canonical_edges = raw_edges.selectExpr(
        "IF(src <= dst, src, IF(src > dst, dst, NULL)) AS low",
        "IF(src <= dst, dst, IF(src > dst, src, NULL)) AS high",
        "CASE WHEN src < dst THEN 1 WHEN src > dst THEN 2 ELSE 0 END AS direction",
    )
    edge_stats = canonical_edges.groupBy("low", "high").agg(
        F.count("*").alias("copies"),
        F.expr("bit_count(bit_or(direction)) AS directions"),
    )
    vertex_stats = (
        edge_stats.selectExpr("*", "posexplode(array(low, high)) AS (is_second, id)")
        .groupBy("id")
        .agg(
            F.expr("sum(is_second * copies) AS lines"),
            F.expr("sum(IF(low = high, is_second * copies, 0)) AS loops"),
            F.expr("sum(is_second * directions) AS directed"),
            F.expr("count_if(low < high) AS degree"),
        )
    )
    return vertex_stats.selectExpr(
        "sum(lines) AS n_lines",
        "sum(IF(id IS NULL, lines, 0)) AS n_broken",
        "count(id) AS n_vertices",
        "sum(loops) AS n_loop_lines",
        "sum(directed) AS n_directed",
        "sum(degree) div 2 AS n_edges",
        "max(degree) AS max_degree",
    ).fillna(0)


def has_edge(
    pairs: DataFrame, src_col: str, dst_col: str, raw_edges: DataFrame
) -> DataFrame:
    """Add a ``has_edge`` column indicating whether an edge connects the row's two vertices in either direction."""
    edges = deduplicate_edges(raw_edges).toDF("_low", "_high")
    join_condition = (F.least(src_col, dst_col) == F.col("_low")) & (
        F.greatest(src_col, dst_col) == F.col("_high")
    )
    is_matched = (
        F.col("_low").isNotNull()
        & F.col(src_col).isNotNull()
        & F.col(dst_col).isNotNull()
    )
    return (
        pairs.join(edges, join_condition, "left")
        .withColumn("has_edge", is_matched)
        .drop("_low", "_high")
    )


def induced_subgraph(edges: DataFrame, vertex_ids: DataFrame) -> DataFrame:
    """Keep the edges whose endpoints both appear in the ``id`` column of ``vertex_ids``."""
    for endpoint in ("src", "dst"):
        edges = edges.join(
            vertex_ids.select(F.col("id").alias(endpoint)), endpoint, "left_semi"
        ).select(edges.columns)
    return edges


def pairs_within_groups(
    members: DataFrame, group_col: str, tile_members: int = _MEMBERS_PER_TILE
) -> DataFrame:
    """Return all pairs of ``id`` values within each group, with ``src < dst``.

    Use this only when the pairs themselves are the required output, since their count is quadratic in group size.
    Large groups are split into tiles to spread the self-join across tasks, so no task holds an entire large group.
    """
    block_counts = members.groupBy(group_col).agg(
        F.ceil(F.count("*") / tile_members).alias("blocks")
    )
    tiles = attach(members, block_counts, group_col).selectExpr(
        group_col,
        "id",
        "pmod(xxhash64(id), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    keys = [group_col, "row", "column"]
    left = tiles.toDF(group_col, "src", "row", "column")
    right = tiles.toDF(group_col, "dst", "column", "row")
    return (
        repartition_for_compute(left, *keys)
        .join(right, keys)
        .filter("src < dst")
        .select("src", "dst", group_col)
    )

"""Community detection on attributed graphs (SAC1; Dang and Viennet, 2012).

Vertices start in singleton communities and move to the community that maximizes a weighted sum of modularity gain and
attribute similarity. Each community is then contracted into a vertex and the local moves are repeated. All values of
alpha (the weight of structure relative to attributes) share the same Spark jobs, and each level is scored from its
contracted graph.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from millrace.functions import vectors
from millrace.operators.graph.moves import (
    CONVERGENCE_FRACTION,
    AttributedGraph,
    run_local_moves,
    sum_per_graph,
)
from millrace.operators.graph.simple import symmetrize_edges
from millrace.operators.joins import attach
from millrace.operators.ordering import with_row_numbers
from millrace.runtime import (
    run_concurrently,
    materialize,
    materialize_observed,
    release,
    create_local_df,
)

# Vectors are quantized to multiples of 1 / scale. This makes sums and differences exact in any order, so community
# totals do not drift under incremental updates and results are reproducible.
_QUANTIZATION_SCALE = 2**20
_LEVEL_SCHEMA = "alpha double, level int, n_communities long, modularity double, cohesion double, composite double, is_kept boolean"
_EMPTY_SCORES = Row(n_communities=0, modularity=None, cohesion=None, composite=None)


@dataclass(frozen=True)
class Segmentation:
    """``members`` maps each ``id`` to its ``community``; ``levels`` scores both levels and flags the selected one."""

    members: DataFrame
    levels: DataFrame


def find_communities(
    members: DataFrame,
    raw_edges: DataFrame,
    dims: int,
    alphas: Sequence[float],
    max_sweeps: int = 15,
    tolerance: float = CONVERGENCE_FRACTION,
) -> list[Segmentation]:
    """Detect communities in ``members`` (unique ``id``, unit ``vector``) for each structural weight in ``alphas``.

    Of the two levels, the one with the higher composite modularity on the original graph is selected; ties go to the
    second. Communities are numbered from 0 in order of their minimum id. A level stops after ``max_sweeps``, or once
    the fraction of members that move in a sweep is at most ``tolerance``.
    """
    if not all(0 <= alpha <= 1 for alpha in alphas):
        raise ValueError("alpha must lie between 0 and 1")
    spark = members.sparkSession
    members = materialize(
        with_row_numbers(members.select("id", "vector"), ["id"], "number")
    )
    graph = build_member_graph(members, raw_edges, dims, alphas)
    fine = run_local_moves(graph, max_sweeps, tolerance)
    level1 = contract(graph, fine)
    coarse = run_local_moves(level1, max_sweeps, tolerance)
    level2 = contract(level1, coarse)
    scores = list(zip(*run_concurrently(spark, score_level, [level1, level2])))
    best_levels = [0 if _is_better(*levels) else 1 for levels in scores]

    n_graphs = len(graph.alphas)
    is_coarse = (F.col("id") % n_graphs).isin(
        [index for index, level in enumerate(best_levels) if level]
    )
    labels = _assign_community_labels(
        level1.nodes.filter(~is_coarse).union(level2.nodes.filter(is_coarse)), n_graphs
    )
    lookup = coarse.select(
        F.col("id").alias("community"),
        F.when(is_coarse, F.col("community")).otherwise(F.col("id")),
    )
    labelled = attach(
        fine, attach(lookup.toDF("community", "final"), labels, "final"), "community"
    )
    assignments = labelled.selectExpr(
        f"id div {n_graphs} AS number", f"id % {n_graphs} AS graph", "label"
    )
    assignments = materialize(
        assignments.join(members.select("number", "id"), "number")
    )
    release(
        members,
        *(df for level in (graph, level1, level2) for df in (level.nodes, level.links)),
    )

    def build_segmentation(index: int) -> Segmentation:
        offset = sum(scores[i][best_levels[i]].n_communities for i in range(index))
        result = assignments.filter(F.col("graph") == index).select(
            "id", (F.col("label") - offset).alias("community")
        )
        alpha = graph.alphas[index]
        report = [
            (alpha, level + 1, *score, level == best_levels[index])
            for level, score in enumerate(scores[index])
        ]
        return Segmentation(result, create_local_df(spark, report, _LEVEL_SCHEMA))

    return [build_segmentation(graph.alphas.index(alpha)) for alpha in alphas]


def build_member_graph(
    members: DataFrame, raw_edges: DataFrame, dims: int, alphas: Sequence[float]
) -> AttributedGraph:
    """Build a graph with one vertex per member, giving each input edge between members weight 1.

    Vertex ids are derived from the members' zero-based ``number`` column.
    """
    alphas = sorted(set(map(float, alphas)))
    graph_expr = f"explode(sequence(0, {len(alphas) - 1})) AS graph"

    def id_expr(number_col: str, alias: str) -> str:
        return f"{number_col} * {len(alphas)} + graph AS {alias}"

    edges = _remap_edges(
        raw_edges.selectExpr("src", "dst", "1L AS weight"),
        members.selectExpr("id", "number AS community"),
    )
    links = _sum_edge_weights(symmetrize_edges(edges)).selectExpr("*", graph_expr)
    quantized = members.selectExpr(
        "number",
        f"transform(vector, x -> rint(x * {_QUANTIZATION_SCALE}) / {_QUANTIZATION_SCALE}) AS vector",
    )
    singletons = quantized.withColumn(
        "own_likeness", vectors.dot("vector", "vector")
    ).selectExpr("*", graph_expr)
    nodes = singletons.selectExpr(
        id_expr("number", "id"),
        "number AS least",
        "1L AS size",
        "own_likeness",
        "vector",
    )
    return _materialize_graph(
        alphas,
        nodes,
        links.selectExpr(id_expr("src", "src"), id_expr("dst", "dst"), "weight"),
        dims,
    )


def contract(graph: AttributedGraph, assignments: DataFrame) -> AttributedGraph:
    """Contract each ``community`` in ``assignments`` into a single vertex."""
    sums = (F.sum(name).alias(name) for name in ("size", "own_likeness"))
    vector = vectors.fixed_length_sum("vector", graph.dims).alias("vector")
    nodes = (
        graph.nodes.join(assignments, "id")
        .groupBy("community")
        .agg(F.min("least").alias("least"), *sums, vector)
    )
    edges = _sum_edge_weights(_remap_edges(graph.links, assignments))
    return _materialize_graph(
        graph.alphas, nodes.withColumnRenamed("community", "id"), edges, graph.dims
    )


def score_level(graph: AttributedGraph) -> list[Row]:
    """Score the communities represented by a contracted graph's vertices, returning one row per alpha.

    The scores match :func:`millrace.operators.graph.modularity.composite_modularity` up to vector quantization error.
    """
    scores = graph.nodes.groupBy(F.col("id") % len(graph.alphas)).agg(F.expr("""struct(
                count(*) AS n_communities,
                try_divide(sum(inner_degree) - try_divide(sum(pow(degree, 2)), sum(degree)), sum(degree)) AS modularity,
                avg((self_likeness - own_likeness) / size) AS cohesion
            ) AS scores"""))
    composite = F.col("scores").withField(
        "composite", F.expr("scores.modularity + scores.cohesion")
    )
    scores_by_graph = dict(scores.withColumn("scores", composite).collect())
    return [
        scores_by_graph.get(index, _EMPTY_SCORES) for index in range(len(graph.alphas))
    ]


def _is_better(fine: Row, coarse: Row) -> bool:
    """Return whether the fine level has more communities and a higher composite score than the coarse level.

    Equal community counts imply identical communities, so any score difference is then rounding error.
    """
    return fine.n_communities > coarse.n_communities and (fine.composite or 0) > (
        coarse.composite or 0
    )


def _remap_edges(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    for endpoint in "src", "dst":
        edges = edges.join(
            assignments.selectExpr(f"id AS {endpoint}", f"community AS new_{endpoint}"),
            endpoint,
        )
    return edges.selectExpr("new_src AS src", "new_dst AS dst", "weight")


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _materialize_graph(
    alphas: Sequence[float], nodes: DataFrame, edges: DataFrame, dims: int
) -> AttributedGraph:
    edges = materialize(edges)
    degree_aggs = F.sum("weight").alias("degree"), F.expr(
        "sum(IF(src = dst, weight, 0)) AS inner_degree"
    )
    with_degrees = nodes.join(
        edges.groupBy(F.col("src").alias("id")).agg(*degree_aggs), "id", "left"
    ).fillna(0)
    nodes, stats = materialize_observed(
        with_degrees.withColumn(
            "self_likeness", vectors.fixed_length_dot("vector", "vector", dims)
        ),
        counts=sum_per_graph(alphas, "1"),
        sizes=sum_per_graph(alphas, "size"),
        volumes=sum_per_graph(alphas, "degree"),
    )
    return AttributedGraph(
        alphas,
        nodes,
        edges,
        list(stats["counts"]),
        stats["sizes"][0],
        stats["volumes"][0],
        dims,
    )


def _assign_community_labels(communities: DataFrame, n_graphs: int) -> DataFrame:
    """Assign consecutive labels to the ``final`` communities, ordered by graph index and then minimum member."""
    sort_keys = communities.selectExpr(
        "id AS final", f"id % {n_graphs} AS graph", "least"
    )
    return with_row_numbers(sort_keys, ["graph", "least"], "label").select(
        "final", "label"
    )

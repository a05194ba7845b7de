"""Market segmentation of a social network using community detection on friendships and member attributes."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.graph import modularity
from millrace.operators.graph.communities import Segmentation, find_communities
from millrace.operators.graph.simple import simple_edges
from millrace.runtime import materialize
from millrace.sources.files import read_entries
from millrace.sources.graph_files import read_edge_list, write_communities
from millrace.sources.tables import is_table, load, read_table, write_tables

NUM_ATTRIBUTES = 24
ALPHAS = [0.0, 0.5, 1.0]


def read_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Read ``member_id`` and ``attrs`` from a table, or from CSV files with headers (ID = zero-based row index)."""
    if is_table(source):
        return read_table(spark, source)
    lines = read_entries(spark, source, header=True)
    return lines.selectExpr(
        "line_no AS member_id", "try_cast(split(entry, ',') AS array<double>) AS attrs"
    )


def profiles_to_vertices(
    profiles: DataFrame, traits: int = NUM_ATTRIBUTES
) -> DataFrame:
    """Add the ``id`` and unit-length ``vector`` columns that the graph operators expect."""
    return profiles.withColumns(
        {
            "id": F.col("member_id"),
            "vector": modularity.attribute_vector("attrs", traits),
        }
    )


def _load_house_communities(spark: SparkSession, tables: str) -> DataFrame:
    vertices = profiles_to_vertices(
        load(spark, tables, "profiles").filter("house_id IS NOT NULL")
    )
    return vertices.selectExpr("id", "house_id AS community", "vector")


def _compute_segmentations(spark: SparkSession, tables: str) -> list[Segmentation]:
    vertices = profiles_to_vertices(load(spark, tables, "profiles"))
    return find_communities(
        vertices, load(spark, tables, "friendships"), NUM_ATTRIBUTES, ALPHAS
    )


def friend_attribute_similarity(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the cosine similarity of attributes for each pair of friends."""
    edges = simple_edges(load(spark, tables, "friendships"))
    similarities = modularity.pair_similarity(
        edges, profiles_to_vertices(load(spark, tables, "profiles")), NUM_ATTRIBUTES
    )
    return similarities.toDF("member_a", "member_b", "similarity")


def house_modularity(spark: SparkSession, tables: str) -> DataFrame:
    """Compute structural modularity, attribute cohesion and their composite, treating houses as communities."""
    scores = modularity.composite_modularity(
        _load_house_communities(spark, tables),
        load(spark, tables, "friendships"),
        NUM_ATTRIBUTES,
    )
    return scores.withColumnRenamed("n_communities", "n_houses")


def community_move_gains(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the gain from moving each member to a friend's house, weighting structure and attributes equally."""
    gains = modularity.move_gains(
        materialize(_load_house_communities(spark, tables)),
        load(spark, tables, "friendships"),
        NUM_ATTRIBUTES,
        0.5,
    )
    return gains.withColumnsRenamed({"id": "member_id", "target": "target_house"})


def contracted_house_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Contract each house into a single vertex, summing edge weights and similarities."""
    houses = materialize(
        modularity.renumber_communities(_load_house_communities(spark, tables))
    )
    contracted = modularity.contract(
        houses, load(spark, tables, "friendships"), NUM_ATTRIBUTES
    )
    return contracted.withColumnsRenamed({"src": "community_a", "dst": "community_b"})


def attributed_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Assign members to communities using attributes only (alpha 0), friendships only (1) and both (0.5)."""
    assignments = (
        segmentation.members.select(
            F.lit(alpha).alias("alpha"), F.col("id").alias("member_id"), "community"
        )
        for alpha, segmentation in zip(ALPHAS, _compute_segmentations(spark, tables))
    )
    return functools.reduce(DataFrame.union, assignments)


def community_levels(spark: SparkSession, tables: str) -> DataFrame:
    """For each alpha, return community counts and scores for both levels and flag the selected level."""
    return functools.reduce(
        DataFrame.union,
        (result.levels for result in _compute_segmentations(spark, tables)),
    )


def run_communities(
    spark: SparkSession,
    attributes: str,
    edges: str,
    alpha: float,
    output: str,
    traits: int = NUM_ATTRIBUTES,
    per_line: int | None = None,
) -> None:
    """Detect communities from an attribute CSV and a space-separated edge list, or from tables.

    Set ``per_line`` to limit the members per output line, splitting large communities across lines.
    """
    vertices = profiles_to_vertices(read_profiles(spark, attributes), traits)
    [segmentation] = find_communities(
        vertices, materialize(read_edge_list(spark, edges, "space")), traits, [alpha]
    )
    output_dir = f"{output}/alpha-{alpha:g}"
    write_communities(segmentation.members, f"{output_dir}/communities", per_line)
    write_tables(output_dir, members=segmentation.members, levels=segmentation.levels)

"""Quality metrics for a community assignment on an attributed graph.

``members`` has a vertex ``id``, its ``community`` and its ``vector`` from :func:`attribute_vector`. Each row of
``raw_edges`` between two members is an undirected edge of weight 1: duplicate edges are summed, and a self-loop
adds 2 to its vertex's degree.

The sum of pairwise cosine similarities between two sets equals the dot product of their summed unit vectors.
Similarity is therefore computed from one vector per community, without enumerating member pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import vectors
from millrace.functions.scalars import TOLERANCE
from millrace.operators.graph.simple import symmetrize_edges
from millrace.operators.joins import attach
from millrace.operators.ordering import with_row_numbers
from millrace.runtime import materialize, materialize_observed


def attribute_vector(attributes: str, dims: int) -> Column:
    """Normalize attributes to unit length. Invalid vectors become zero vectors, whose similarity is always 0."""
    normalized = F.when(
        vectors.is_valid_vector(attributes, dims), vectors.unit(attributes)
    )
    return F.coalesce(normalized, F.array_repeat(F.lit(0.0), dims))


def pair_similarity(pairs: DataFrame, members: DataFrame, dims: int) -> DataFrame:
    """Add the cosine ``similarity`` of ``src`` and ``dst``; null if either is not a member."""
    joined = pairs
    for endpoint in ("src", "dst"):
        # A shuffle hash join holds one partition of members per task and streams the pairs, avoiding a sort of
        # rows that carry vectors.
        endpoint_vectors = members.selectExpr(
            f"id AS {endpoint}", f"vector AS {endpoint}_vector"
        ).hint("shuffle_hash")
        joined = attach(joined, endpoint_vectors, endpoint, "left")
    return joined.select(
        *pairs.columns,
        vectors.fixed_length_dot("src_vector", "dst_vector", dims).alias("similarity"),
    )


def renumber_communities(members: DataFrame) -> DataFrame:
    """Renumber communities from 0 in order of their minimum ``id``."""
    min_ids = members.groupBy("community").agg(F.min("id").alias("first_id"))
    labels = with_row_numbers(min_ids, ["first_id"], "number").select(
        "community", "number"
    )
    return (
        attach(members, labels, "community")
        .withColumn("community", F.col("number"))
        .select(members.columns)
    )


def with_communities(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``src_community`` and ``dst_community``, dropping edges with an endpoint that is not a member."""
    for endpoint in ("src", "dst"):
        edges = attach(
            edges,
            members.selectExpr(
                f"id AS {endpoint}", f"community AS {endpoint}_community"
            ),
            endpoint,
        )
    return edges


def _totals(members: DataFrame, dims: int) -> DataFrame:
    """Aggregate each community's ``size``, vector sum (``total``) and nonzero vector count (``usable``)."""
    return members.groupBy("community").agg(
        F.count("*").alias("size"),
        vectors.fixed_length_sum("vector", dims).alias("total"),
        F.count_if(vectors.is_nonzero("vector")).alias("usable"),
    )


def composite_modularity(
    members: DataFrame, raw_edges: DataFrame, dims: int
) -> DataFrame:
    """Return one row with Newman's ``modularity``, the attribute ``cohesion`` and their sum, ``composite``.

    Cohesion is the summed similarity of all ordered pairs of distinct members in a community, divided by its size
    and averaged over communities.
    """
    degrees = (
        symmetrize_edges(
            with_communities(raw_edges, members).selectExpr(
                "src_community AS src", "dst_community AS dst"
            )
        )
        .groupBy(F.col("src").alias("community"))
        .agg(
            F.count("*").alias("degree"), F.expr("count_if(src = dst) AS inner_degree")
        )
    )
    cohesion = (
        vectors.fixed_length_dot("total", "total", dims) - F.col("usable")
    ) / F.col("size")
    communities = _totals(members, dims).select(
        "community", "size", cohesion.alias("cohesion")
    )
    scores = communities.join(degrees, "community", "left").selectExpr(
        "coalesce(sum(size), 0) AS n_members",
        "count(*) AS n_communities",
        "coalesce(sum(degree), 0) div 2 AS total_weight",
        "sum(inner_degree) / sum(degree) - sum(pow(degree, 2)) / pow(sum(degree), 2) AS modularity",
        "avg(cohesion) AS cohesion",
    )
    return scores.withColumn("composite", F.expr("modularity + cohesion"))


def move_gains(
    members: DataFrame, raw_edges: DataFrame, dims: int, alpha: float
) -> DataFrame:
    """Compute the gain from moving each member ``id`` individually to each neighbouring ``target`` community.

    ``gain`` is ``alpha * modularity_gain + (1 - alpha) * attribute_gain``. ``is_best`` flags each member's
    largest positive gain, breaking ties by the smallest target.
    """
    edges = with_communities(symmetrize_edges(raw_edges), members)
    links = materialize(
        edges.groupBy("src", "src_community", "dst_community")
        .agg(F.count("*"), F.expr("count_if(src != dst)"))
        .toDF("id", "community", "target", "ends", "weight")
    )
    # A self-loop moves with its vertex, so it counts towards degree but not home_weight.
    degrees = links.groupBy("id").agg(
        F.sum("ends").alias("degree"),
        F.expr("sum(IF(target = community, weight, 0)) AS home_weight"),
    )
    volumes = links.groupBy("community").agg(F.sum("ends").alias("volume"))
    communities, stats = materialize_observed(
        _totals(members, dims).join(volumes, "community", "left"),
        count=F.count("*"),
        volume=F.sum("volume"),
    )
    edge_count = (stats["volume"] or 0) / 2
    nodes = members.join(degrees, "id").join(
        communities.selectExpr("community", "volume AS home_volume"), "community"
    )
    targets = communities.withColumnRenamed("community", "target")
    candidates = (
        links.filter("target != community")
        .drop("community")
        .join(targets, "target")
        .join(nodes, "id")
    )
    degree_penalty = F.expr("double(degree) * (volume - home_volume + degree)")
    modularity_gain = (
        F.expr("weight - home_weight") * (2 * edge_count) - degree_penalty
    ) / (2 * edge_count**2)
    attribute_gain = (
        vectors.fixed_length_dot("vector", "total", dims)
        / F.col("size")
        / stats["count"]
    )
    gains = materialize(
        candidates.select(
            "id",
            "target",
            modularity_gain.alias("modularity_gain"),
            attribute_gain.alias("attribute_gain"),
        ).withColumn(
            "gain",
            alpha * F.col("modularity_gain") + (1 - alpha) * F.col("attribute_gain"),
        )
    )
    positive_gains = gains.filter("gain > 0")
    max_gains = positive_gains.groupBy("id").agg(F.max("gain").alias("top"))
    tied = positive_gains.join(max_gains, "id").filter(
        f"gain >= top * (1 - {TOLERANCE!r})"
    )
    best_targets = tied.groupBy("id").agg(F.min("target").alias("best"))
    return (
        gains.join(best_targets, "id", "left")
        .withColumn("is_best", F.expr("target <=> best"))
        .drop("best")
    )


def contract(members: DataFrame, raw_edges: DataFrame, dims: int) -> DataFrame:
    """Build the community graph: pairs ``src <= dst`` with their total edge ``weight`` and member ``similarity_sum``.

    The result has one row per pair of adjacent communities, plus a self-loop row for every community.
    """
    totals = materialize(
        _totals(members, dims).selectExpr("community AS id", "total AS vector")
    )
    edges = with_communities(raw_edges, members).selectExpr(
        "least(src_community, dst_community) AS src",
        "greatest(src_community, dst_community) AS dst",
        "1 AS weight",
    )
    weights = (
        edges.union(totals.selectExpr("id", "id", "0"))
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
    return pair_similarity(weights, totals, dims).withColumnRenamed(
        "similarity", "similarity_sum"
    )

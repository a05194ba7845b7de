"""Moving vertices between communities for a blend of modularity and attribute similarity.

A vertex's score for a community is what it would gain by joining it after first leaving home: ``alpha`` times
the change in modularity, plus ``1 - alpha`` times its mean similarity to the members divided by the number of
communities in the whole graph. Staying is scored as joining home again, and a vertex moves only for a better score.

The search is a delta iteration, the same at every size. A sweep scores only the active vertices: those that have
just moved or were held back, and those linked to a vertex that moved elsewhere (Ozaki et al., 2016). The totals of the
communities are never summed from their members again; each move takes from one total and adds to another.

A vertex is offered the communities of the vertices that it is linked to. Besides its neighbours these are a few
lookalikes, at weight 0, who may be anywhere in the graph. Links and vectors stay in their blocks through all sweeps.
"""

from __future__ import annotations

import functools
import random
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.arrow import to_matrix
from millrace.functions.scalars import TOLERANCE
from millrace.operators.graph.blocks import BlockedGraph
from millrace.operators.joins import attach
from millrace.runtime import run_concurrently, materialize_observed, release

# By default a graph has settled when no more than this share of its members move in a sweep.
CONVERGENCE_FRACTION = 0.05

_SEED_FRACTION = 0.15
_SIGNATURE_BITS = 24
# A vertex has one lookalike for each of these numbers of agreeing signature bits, from close matches to loose ones.
_MATCHED_BITS = (24, 16, 12, 12, 8, 4)


@dataclass(frozen=True)
class AttributedGraph:
    """One weighted graph for each of the ``alphas``, whose vertices stand for one or more members.

    The graphs share their tables: the remainder of an id by the number of alphas says to which of them it belongs.

    Attributes:
        nodes: ``id``, ``size``, ``degree``, the members' summed unit ``vector`` and its squared length,
            ``self_likeness``.
        links: ``src``, ``dst`` and ``weight``, in both directions; a loop holds twice its weight.
        n_vertices: the number of vertices for each alpha.
        n_members: the sum of all sizes in one graph.
        volume: the sum of all degrees in one graph.
        dims: the length of the vectors.
    """

    alphas: Sequence[float]
    nodes: DataFrame
    links: DataFrame
    n_vertices: Sequence[int]
    n_members: int
    volume: int
    dims: int

    @functools.cached_property
    def amounts(self) -> DataFrame:
        """What each vertex adds to the totals of its community."""
        return self.nodes.selectExpr(
            "id", "size", "degree", _vector_if_needed_expr(self), "self_likeness"
        )


@dataclass(frozen=True)
class LocalMoveState:
    """The state between two sweeps.

    Attributes:
        blocks: the vertices, with those of their links that can affect a move and those to lookalikes.
        places: every ``id`` with its ``community``, and whether it ``is_active``.
        totals: every community's ``id``, ``size``, ``degree`` and ``vector``; no vector where alpha is 1.
        n_communities: their number, for each alpha.
        directions: for each alpha, 1 if the next sweep allows moves to larger communities, -1 if it allows moves to
            smaller ones, and 0 once the graph has settled.
    """

    graph: AttributedGraph
    blocks: BlockedGraph
    places: DataFrame
    totals: DataFrame
    n_communities: Sequence[int]
    directions: Sequence[int]
    n_sweeps: int = 0

    @classmethod
    def start(cls, graph: AttributedGraph) -> LocalMoveState:
        """The state in which every vertex is alone and active."""
        edges = graph.links.filter(
            f"src != dst AND {_graph_value_expr('src', graph.alphas)} > 0"
        )
        n_rows = edges.count() + (1 + len(_MATCHED_BITS)) * sum(graph.n_vertices)
        blocks = BlockedGraph.build(
            graph.amounts, edges.union(_build_lsh_edges(graph)), n_rows, graph.dims
        )
        places = graph.nodes.selectExpr("id", "id AS community", "true AS is_active")
        totals = graph.amounts.drop("self_likeness")
        return cls(
            graph, blocks, places, totals, graph.n_vertices, [1] * len(graph.alphas)
        )

    def sweep(self, tolerance: float = 0.0) -> LocalMoveState:
        """Move all active vertices at once, and store what follows from their moves.

        Moves go to larger communities until at most the share ``tolerance`` of the members take part in one. The
        vertices that were held back then get one last sweep in the other direction.
        """
        alphas = self.graph.alphas
        moved = sum_per_graph(alphas, "IF(community = home, 0, size)")
        held = sum_per_graph(alphas, "int(is_held)")
        wishes, found = materialize_observed(self._wishes(), moved=moved, held=held)

        def next_direction(direction: int, n_moved: int, n_held: int) -> int:
            if direction <= 0 or not n_moved + n_held:
                return 0
            return (
                1
                if n_moved > tolerance * self.graph.n_members or not self.n_sweeps
                else -min(n_held, 1)
            )

        directions = list(
            map(next_direction, self.directions, found["moved"], found["held"])
        )
        moves = wishes.filter("community != home").select("id", "home", "community")
        (places, _), (totals, found) = run_concurrently(
            wishes.sparkSession,
            lambda update: materialize_observed(
                update(), rows=sum_per_graph(alphas, "1")
            ),
            [
                lambda: self.blocks.woken(self.places, wishes),
                lambda: self._totals(moves),
            ],
        )
        release(wishes)
        return LocalMoveState(
            self.graph,
            self.blocks,
            places,
            totals,
            list(found["rows"]),
            directions,
            self.n_sweeps + 1,
        )

    def _wishes(self) -> DataFrame:
        """The vertices for which some offer beats their ``home``, with the ``community`` that they are allowed to take.

        Ties go to staying and otherwise to the least draw, through a negligible bonus on the score.
        """
        unsettled = self.places.filter(
            f"{_graph_value_expr('id', self.directions)} != 0"
        )
        scored = self.blocks.offers(unsettled, self.totals)
        preference = (
            f"IF(target = home, 2, 1 - {_random_priority_expr('target', self.graph)})"
        )
        merit = f"score + {preference} * (abs(score) * {TOLERANCE!r} + 1e-300) AS merit"
        mover = "id", "size", "home"
        scored = scored.selectExpr(
            *mover,
            "target",
            f"{self._is_allowed()} AS is_allowed",
            self._score(),
            merit,
        )
        chosen = scored.groupBy(*mover).agg(
            F.expr("max_by(target, IF(is_allowed, merit, NULL)) AS community"),
            F.expr("max_by(target, merit) AS favorite"),
        )
        return chosen.filter("favorite != home").selectExpr(
            *mover, "community", "favorite != community AS is_held"
        )

    def _is_allowed(self) -> str:
        """Whether a move follows the sweep's one direction, so that two vertices never swap places.

        At first all communities are alike, and a vertex would mostly follow one that leaves at the same time. So in
        the first sweep a few random seeds stay, and only they can be joined.
        """
        target = _random_priority_expr("target", self.graph)
        home = _random_priority_expr("home", self.graph)
        if not self.n_sweeps:
            return f"target = home OR ({target} < {_SEED_FRACTION} AND {home} >= {_SEED_FRACTION})"
        growth = (
            f"IF(target_size = home_size, {home} - {target}, target_size - home_size)"
        )
        return f"{growth} * {_graph_value_expr('id', self.directions)} >= 0"

    def _score(self) -> str:
        volume = float(max(self.graph.volume, 1))
        alpha = _graph_value_expr("id", self.graph.alphas)
        others_degree = "target_degree - IF(target = home, degree, 0)"
        structural = (
            f"(weight - degree / {volume!r}D * ({others_degree})) * {2 / volume!r}D"
        )
        staying = (
            "greatest(try_divide(likeness - self_likeness, target_size - size), 0D)"
        )
        similarity = f"IF(target = home, {staying}, likeness / target_size) / {_graph_value_expr('id', self.n_communities)}"
        return f"{alpha} * {structural} + (1 - {alpha}) * {similarity} AS score"

    def _totals(self, moves: DataFrame) -> DataFrame:
        ends = self.blocks.with_amounts(moves).selectExpr(
            "*", "explode(array(1, -1)) AS sign"
        )
        changes = ends.selectExpr(
            "IF(sign > 0, community, home)", "size", "degree", "vector", "sign"
        )
        components = ", ".join(
            f"sum(sign * get(vector, {i}))" for i in range(self.graph.dims)
        )
        sums = (
            "sum(sign * size) AS size",
            "sum(sign * degree) AS degree",
            f"array({components}) AS vector",
        )
        totals = (
            self.totals.selectExpr("*", "1 AS sign")
            .union(changes)
            .groupBy("id")
            .agg(*map(F.expr, sums))
        )
        return totals.filter("size > 0").selectExpr(
            "id", "size", "degree", _vector_if_needed_expr(self.graph)
        )


def run_local_moves(
    graph: AttributedGraph,
    max_sweeps: int = 15,
    tolerance: float = CONVERGENCE_FRACTION,
) -> DataFrame:
    """Each ``id`` with the ``community`` that it has moved to from being alone."""
    search = LocalMoveState.start(graph)
    while any(search.directions) and search.n_sweeps < max_sweeps:
        earlier, search = search, search.sweep(tolerance)
        release(earlier.places, earlier.totals)
    release(search.blocks.stored, search.totals)
    return search.places.drop("is_active")


def sum_per_graph(alphas: Sequence[float], amount: str) -> Column:
    """An aggregate: for each alpha, the sum of a whole ``amount`` over the rows whose ``id`` is in its graph."""
    sums = (
        f"coalesce(sum(IF(id % {len(alphas)} = {i}, {amount}, 0)), 0)"
        for i in range(len(alphas))
    )
    return F.expr(f"array({', '.join(sums)})")


def _graph_value_expr(vertex: str, values: Sequence[float]) -> str:
    """Of one value per alpha, that of a vertex's graph. All sweeps share generated code, whatever the values are."""
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})[int({vertex} % {len(values)})]"


def _random_priority_expr(vertex: str, graph: AttributedGraph) -> str:
    """A fixed random number from 0 to 1 that does not depend on which other alphas are searched."""
    return f"(xxhash64({vertex} div {len(graph.alphas)}) / {2.0**64!r}D + 0.5D)"


def _vector_if_needed_expr(graph: AttributedGraph) -> str:
    return f"IF({_graph_value_expr('id', graph.alphas)} < 1, vector, NULL) AS vector"


def _build_lsh_edges(graph: AttributedGraph) -> DataFrame:
    """Links of weight 0 from each vertex to the one with the least draw among those that share some signature bits."""
    rng = random.Random(0)
    masks = [
        sum(1 << bit for bit in rng.sample(range(_SIGNATURE_BITS), n_bits))
        for n_bits in _MATCHED_BITS
    ]
    comparable = graph.nodes.filter(
        f"{_graph_value_expr('id', graph.alphas)} < 1 AND self_likeness > 0"
    )
    signed = comparable.select(
        "id", _lsh_signature("vector", graph.dims).alias("signature")
    )
    buckets = f"posexplode(array({', '.join(f'signature & {mask}' for mask in masks)})) AS (band, bits)"
    hashed = signed.selectExpr("id", f"id % {len(graph.alphas)} AS graph", buckets)
    bucket = ["graph", "band", "bits"]
    hosts = hashed.groupBy(*bucket).agg(
        F.expr(f"min_by(id, xxhash64(id div {len(graph.alphas)})) AS host")
    )
    return (
        attach(hashed, hosts, bucket)
        .filter("id != host")
        .selectExpr("id AS src", "host AS dst", "0L AS weight")
    )


def _lsh_signature(vector: str, dims: int) -> Column:
    """Random-hyperplane bits: the smaller the angle between two vectors, the more of their bits agree."""
    planes = np.random.default_rng(0).normal(size=(dims, _SIGNATURE_BITS))

    def bits(cells: pa.Array) -> pa.Array:
        return pa.array(
            (to_matrix(cells) @ planes > 0) @ (1 << np.arange(_SIGNATURE_BITS))
        )

    return F.arrow_udf(bits, "long")(vector)

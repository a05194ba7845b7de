import collections
import itertools
import math
import random

import numpy as np
import pytest

from millrace.operators.graph import components, simple
from millrace.runtime import create_local_df
from tests.support import assert_rows

EDGE_SCHEMA = "src long, dst long"
KITE = "AB AC AD BC BD BE CD CF CH DE DF DG EF EG FG FH HI IJ".split()
IRREGULAR_EDGES = [
    (1, 2),
    (2, 1),
    (1, 2),
    (2, 3),
    (3, 3),
    (9, 9),
    (None, 4),
    (5, None),
    (None, None),
    (-7, 0),
    (0, 2**62),
]


@pytest.fixture(scope="module")
def odd(make_tables):
    profiles = [
        (1, 1, [1.0]),
        (2, 1, [1.0, 0.0]),
        (3, 1, []),
        (9, None, [1.0]),
        (0, None, None),
        (4, 2, [1.0]),
    ]
    return make_tables(friendships=IRREGULAR_EDGES, profiles=profiles)


def build_adjacency(edges):
    graph = collections.defaultdict(set)
    for a, b in edges:
        if a is not None and b is not None:
            graph[a] |= {b} - {a}
            graph[b] |= {a} - {b}
    return graph


def bfs_distances(graph, start, without=None):
    distances = {start: 0}
    queue = collections.deque([start])
    while queue:
        vertex = queue.popleft()
        for neighbour in graph[vertex]:
            if neighbour not in distances and neighbour != without:
                distances[neighbour] = distances[vertex] + 1
                queue.append(neighbour)
    return distances


def brute_force_articulation_flags(graph):
    return [
        (
            v,
            int(
                bool(neighbours)
                and not neighbours
                <= bfs_distances(graph, min(neighbours), without=v).keys()
            ),
        )
        for v, neighbours in graph.items()
    ]


def make_sparse_graph(seed, size):
    """Generate random trees with a few extra edges to produce many bridges, cycles and articulation points."""
    rng = random.Random(seed)
    ids = rng.sample(range(10**9), size)
    edges = [(ids[i], ids[rng.randrange(i % 2, i, 2)]) for i in range(2, size)]
    return (
        edges
        + [(ids[i], ids[i + 2]) for i in rng.sample(range(size - 2), size // 8)]
        + IRREGULAR_EDGES
    )


def test_connected_components_of_long_path_across_small_batches(spark, many_partitions):
    edges = [(i, i + 1) for i in range(1500)] + [(5000, 5001 + i) for i in range(700)]
    labels = components.connected_components(
        create_local_df(spark, edges, EDGE_SCHEMA), batch_edges=200
    )
    assert_rows(
        labels,
        [(i, 0, 1501) for i in range(1501)]
        + [(5000 + i, 5000, 701) for i in range(701)],
    )


def test_tiling_generates_all_pairs_within_large_group(spark):
    members = create_local_df(
        spark,
        [(i, 1) for i in range(40)] + [(50, 2), (60, None), (61, None)],
        "id long, house long",
    )
    pairs = simple.pairs_within_groups(members, "house", tile_members=7)
    assert_rows(pairs, [(a, b, 1) for a, b in itertools.combinations(range(40), 2)])

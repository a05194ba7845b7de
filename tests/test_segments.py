import itertools
from dataclasses import replace

import numpy as np
import pytest

from millrace.operators.graph import blocks, modularity, moves
from millrace.operators.graph.communities import (
    contract,
    find_communities,
    build_member_graph,
)
from millrace.plans import segments, segments_sql
from millrace.runtime import create_local_df
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    read_part_lines,
    get_test_id,
    get_executed_plan,
    run_sql,
)

QUERIES = [
    (segments.friend_attribute_similarity, segments_sql.FRIEND_SIMILARITY_SQL),
    (segments.house_modularity, segments_sql.HOUSE_MODULARITY_SQL),
    (segments.community_move_gains, segments_sql.MOVE_GAINS_SQL),
    (segments.contracted_house_graph, segments_sql.CONTRACTED_GRAPH_SQL),
]

TWO_TRIANGLES = [(0, 1), (1, 2), (2, 0), (3, 4), (4, 5), (5, 3), (2, 3)]


def traits(*leading_values):
    return [*leading_values, *[0.0] * (segments.NUM_ATTRIBUTES - len(leading_values))]


@pytest.fixture(scope="module")
def odd(make_tables):
    return make_tables(
        friendships=[
            *TWO_TRIANGLES,
            (2, 2),
            (2, 2),
            (3, 2),
            (0, 99),
            (None, 1),
            (6, 0),
            (7, 8),
            (7, 9),
            (10, 1),
        ],
        profiles=[
            (0, 20, traits(1.0, 1.0)),
            (1, 20, traits(5.0, 5.0)),
            (2, 20, traits(0.0, -1.0, 2.0)),
            (3, 10, traits()),
            (4, 10, traits(1.0, NAN)),
            (5, 10, traits(1.0, 0.0, 3.0)),
            (6, None, traits(1.0)),
            (7, 30, None),
            (8, 50, [1.0]),
            (9, 40, traits(INF)),
            (10, 60, traits(None, 1.0)),
            (11, 70, traits(1.0)),
        ],
    )


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("query, sql", QUERIES, ids=get_test_id)
def test_query_matches_sql(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_modularity_of_two_connected_triangles(spark):
    members = create_local_df(
        spark,
        [(i, i // 3, [1.0]) for i in range(6)],
        "id long, community long, vector array<double>",
    )
    scores = modularity.composite_modularity(
        members, create_local_df(spark, TWO_TRIANGLES, "src long, dst long"), dims=1
    )
    assert_rows(scores, [(6, 2, 7, 5 / 14, 2.0, 5 / 14 + 2)])


def test_alpha_selects_structural_or_attribute_communities(spark):
    """The graph is a ring of four cliques whose members alternate between two orthogonal attribute vectors."""
    clique_edges = [
        pair
        for start in range(0, 24, 6)
        for pair in itertools.combinations(range(start, start + 6), 2)
    ]
    edges_df = create_local_df(
        spark,
        [*clique_edges, (5, 6), (11, 12), (17, 18), (23, 0)],
        "src long, dst long",
    )
    members = create_local_df(
        spark,
        [(i, [i % 2, 1.0 - i % 2]) for i in range(24)],
        "id long, vector array<double>",
    )
    by_attributes, by_edges = find_communities(members, edges_df, 2, [0.0, 1.0])
    assert_rows(by_attributes.members, [(i, i % 2) for i in range(24)])
    assert_rows(by_edges.members, [(i, i // 6) for i in range(24)])


def test_identical_attributes_cluster_across_components_regardless_of_row_order_and_house(
    spark,
):
    edges_df = create_local_df(
        spark, [(i, i + 1) for i in range(0, 3000, 2)], "src long, dst long"
    )
    for order, house_size in (range(3000), 10), (
        np.random.default_rng(0).permutation(3000).tolist(),
        700,
    ):
        rows = [(i, i // house_size, np.eye(3)[i % 3].tolist()) for i in order]
        members = segments.profiles_to_vertices(
            create_local_df(
                spark, rows, "member_id long, house_id long, attrs array<double>"
            ),
            3,
        )
        assert_rows(
            find_communities(members, edges_df, 3, [0.0])[0].members,
            [(i, i % 3) for i in range(3000)],
        )


@pytest.fixture(scope="module")
def random_graph(spark):
    rng = np.random.default_rng(1)
    edges = rng.integers(40, size=(90, 2))
    unit_vectors = rng.normal(size=(40, 3))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    members = create_local_df(
        spark, enumerate(unit_vectors.tolist()), "id long, vector array<double>"
    )
    return (
        edges,
        unit_vectors,
        members,
        create_local_df(spark, edges.tolist(), "src long, dst long"),
    )


def test_moves_have_positive_gain_keep_totals_consistent_and_ignore_row_order(
    random_graph,
):
    edges, unit_vectors, members, edges_df = random_graph
    graph = build_member_graph(
        members.selectExpr("*", "id AS number"), edges_df, 3, [0.5]
    )

    def compute_newman_modularity(labels):
        return np.mean(np.equal(*labels[edges].T)) - np.sum(
            (np.bincount(labels[edges].ravel()) / edges.size) ** 2
        )

    state, labels = moves.LocalMoveState.start(graph), np.arange(40)
    for _ in range(3):
        previous_state, state = state, state.sweep()
        new_labels = np.array(
            [row.community for row in state.places.orderBy("id").collect()]
        )
        assert (new_labels != labels).any()
        for vertex in np.flatnonzero(new_labels != labels):
            structural_gain = compute_newman_modularity(
                np.where(np.arange(40) == vertex, new_labels, labels)
            ) - compute_newman_modularity(labels)
            assert (
                structural_gain
                + np.mean(
                    unit_vectors[labels == new_labels[vertex]] @ unit_vectors[vertex]
                )
                / len(set(labels))
                > 0
            )
        labels = new_labels
    recomputed_totals = contract(graph, state.places.drop("is_active")).nodes
    assert_rows(state.totals, recomputed_totals.select(state.totals.columns).collect())
    assert_rows(
        replace(previous_state, places=previous_state.places.repartition(5))
        .sweep()
        .places,
        state.places.collect(),
    )


def test_moves_are_independent_of_block_partitioning(random_graph, monkeypatch):
    _, _, members, edges_df = random_graph
    graph = build_member_graph(
        members.selectExpr("*", "id AS number"), edges_df, 3, [0.0, 0.5, 1.0]
    )
    default_state = moves.LocalMoveState.start(graph).sweep().sweep()
    monkeypatch.setattr(blocks, "STRIPE_IDS", 7)
    monkeypatch.setattr(blocks, "BLOCK_LINKS", 300)
    small_block_state = moves.LocalMoveState.start(graph).sweep().sweep()
    assert_rows(small_block_state.places, default_state.places.collect())
    assert_rows(small_block_state.totals, default_state.totals.collect())


def test_sweep_does_not_shuffle_edges_or_per_candidate_vectors(
    random_graph, stored_plans, many_partitions
):
    _, _, members, edges_df = random_graph
    initial_state = moves.LocalMoveState.start(
        build_member_graph(members.selectExpr("*", "id AS number"), edges_df, 3, [0.5])
    )
    stored_plans.clear()
    initial_state.sweep()
    assert len(stored_plans) == 3 and not any("Join" in plan for plan in stored_plans)
    assert all(
        "Bucketed: true" in plan and "Bucketed: false" not in plan
        for plan in stored_plans
    )


def test_only_vertices_near_a_change_are_rescored(spark):
    """The graph has 20 disjoint triangles, and only the first has active vertices."""
    triangle_edges = [
        (start + i, start + (i + 1) % 3) for start in range(0, 60, 3) for i in range(3)
    ]
    members = spark.range(60).selectExpr("id", "id AS number", "array(1D) AS vector")
    initial_state = moves.LocalMoveState.start(
        build_member_graph(
            members,
            create_local_df(spark, triangle_edges, "src long, dst long"),
            1,
            [1.0],
        )
    )
    state = replace(
        initial_state,
        places=initial_state.places.selectExpr(
            "id", "community", "id < 3 AS is_active"
        ),
        n_sweeps=1,
    ).sweep()
    affected_vertices = state.places.where("is_active OR id != community").collect()
    assert sorted(row.id for row in affected_vertices) == [0, 1, 2]
    assert state.n_communities == [58] and state.sweep().directions == [0]


def test_level_scores_match_original_graph_and_alphas_are_independent(random_graph):
    _, _, members, edges_df = random_graph
    result, _ = find_communities(members, edges_df, 3, [0.5, 0.0], max_sweeps=2)
    expected_scores = modularity.composite_modularity(
        members.join(result.members, "id"), edges_df, 3
    )
    reported_scores = result.levels.where("is_kept").drop("alpha", "level", "is_kept")
    assert_rows(
        reported_scores,
        expected_scores.select(reported_scores.columns).collect(),
        tolerance=1e-5,
    )
    assert_rows(
        find_communities(members, edges_df, 3, [0.5], max_sweeps=2)[0].members,
        result.members.collect(),
    )


def test_graph_without_members_has_no_communities(random_graph):
    _, _, members, edges_df = random_graph
    [result] = find_communities(members.where("id < 0"), edges_df, 3, [0.5])
    assert result.members.count() == 0
    assert_rows(
        result.levels.select("level", "n_communities", "is_kept"),
        [(1, 0, False), (2, 0, True)],
    )


def test_read_profiles_skips_headers_and_assigns_sequential_ids_across_files(
    spark, tmp_path
):
    for name, rows in {
        "a.csv": "1,0\n2,0\n",
        "b.csv": "",
        "c.csv": "3,0\n4,0\n",
    }.items():
        (tmp_path / name).write_text(f"x,y\n{rows}")
    assert_rows(
        segments.read_profiles(spark, str(tmp_path)),
        [(i, [i + 1.0, 0.0]) for i in range(4)],
    )


def test_communities_are_well_formed_and_better_than_chance(spark, small):
    assignments = (
        segments.attributed_communities(spark, small)
        .toPandas()
        .sort_values("member_id")
    )
    _, profiles = run_sql(
        "SELECT member_id, attrs FROM profiles ORDER BY member_id", small
    )
    for _, rows in assignments.groupby("alpha"):
        assert list(rows.member_id) == [member_id for member_id, _ in profiles]
        assert list(rows.community.unique()) == list(range(rows.community.nunique()))

    label_by_member = (
        assignments[assignments.alpha == 1].set_index("member_id").community.to_dict()
    )
    endpoint_labels = np.array(
        [
            (label_by_member[src], label_by_member[dst])
            for src, dst in run_sql("FROM friendships", small)[1]
            if src in label_by_member and dst in label_by_member
        ]
    )
    assert (
        np.mean(endpoint_labels[:, 0] == endpoint_labels[:, 1])
        - np.sum((np.bincount(endpoint_labels.ravel()) / endpoint_labels.size) ** 2)
        > 0.8
    )

    vectors = np.array([attrs or traits() for _, attrs in profiles])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    labels = assignments[assignments.alpha == 0].community.to_numpy()
    off_diagonal = ~np.eye(len(vectors), dtype=bool)
    similarity = vectors @ vectors.T
    assert (
        similarity[off_diagonal & (labels == labels[:, None])].mean()
        > similarity[off_diagonal].mean() + 0.1
    )


def test_job_reads_text_files_and_writes_one_line_per_community(spark, tmp_path):
    (tmp_path / "traits.csv").write_text("a,b\n" + "1,0\n" * 3 + "0,1\n" * 3)
    (tmp_path / "edges.txt").write_text("".join(f"{a} {b}\n" for a, b in TWO_TRIANGLES))
    segments.run_communities(
        spark,
        str(tmp_path / "traits.csv"),
        str(tmp_path / "edges.txt"),
        0.5,
        str(tmp_path),
        2,
    )
    assert read_part_lines(tmp_path / "alpha-0.5" / "communities") == ["0,1,2", "3,4,5"]
    levels = spark.read.parquet(str(tmp_path / "alpha-0.5" / "levels.parquet"))
    assert_rows(
        levels.select("level", "n_communities", "is_kept"),
        [(1, 2, False), (2, 2, True)],
    )


def test_friend_similarity_uses_shuffled_hash_joins(spark, tiny):
    assert (
        get_executed_plan(segments.friend_attribute_similarity(spark, tiny)).count(
            "ShuffledHashJoin"
        )
        == 2
    )

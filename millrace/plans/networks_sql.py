"""Independent DuckDB SQL reference implementations of the network queries."""

_GRAPH_CTE = """
arcs AS (
    SELECT src, dst FROM friendships WHERE src IS NOT NULL AND dst IS NOT NULL
    UNION SELECT dst, src FROM friendships WHERE src IS NOT NULL AND dst IS NOT NULL),
degrees AS (SELECT src AS id, count(*) FILTER (src != dst) AS degree FROM arcs GROUP BY src)"""

# Breadth-first search from each vertex in 'sources'. The (source, id) key keeps only the first visit to a vertex.
_DISTANCES_CTE = """
distances(source, id, hops) USING KEY (source, id) AS (
    SELECT id, id, 0 FROM sources
    UNION ALL
    SELECT DISTINCT d.source, a.dst, d.hops + 1
    FROM distances d JOIN arcs a ON a.src = d.id
    ANTI JOIN recurring.distances seen ON seen.source = d.source AND seen.id = a.dst)"""

SIZE_REPORT_SQL = f"""
WITH {_GRAPH_CTE}
SELECT count(*) AS n_lines, count(*) FILTER (src IS NULL OR dst IS NULL) AS n_broken,
       (SELECT count(*) FROM degrees) AS n_vertices, count(*) FILTER (src = dst) AS n_loop_lines,
       count(DISTINCT (src, dst)) FILTER (src != dst) AS n_directed,
       (SELECT count(*) FROM arcs WHERE src < dst) AS n_edges,
       (SELECT coalesce(max(degree), 0) FROM degrees) AS max_degree
FROM friendships"""

DEGREE_DISTRIBUTION_SQL = f"""
WITH {_GRAPH_CTE}
SELECT degree, count(*) AS n_vertices FROM degrees WHERE degree > 0 GROUP BY degree"""

ADJACENCY_SQL = f"""
WITH {_GRAPH_CTE}
SELECT src AS vertex_id, count(*) FILTER (src != dst) AS degree,
       coalesce(string_agg(dst::VARCHAR, ' ' ORDER BY dst) FILTER (src != dst), '') AS neighbors
FROM arcs GROUP BY src"""

ADJACENCY_PARTS_SQL = f"""
WITH {_GRAPH_CTE},
placed AS (
    SELECT src, dst, (row_number() OVER (PARTITION BY src ORDER BY dst) - 1) // 100 AS part_no
    FROM arcs WHERE src != dst)
SELECT src AS vertex_id, part_no, count(*) AS n_neighbors, string_agg(dst::VARCHAR, ' ' ORDER BY dst) AS neighbors
FROM placed GROUP BY src, part_no
UNION ALL SELECT id, 0, 0, '' FROM degrees WHERE degree = 0"""

HOUSEMATE_EDGES_SQL = f"""
WITH {_GRAPH_CTE}
SELECT a.member_id AS member_a, b.member_id AS member_b, a.house_id, src IS NOT NULL AS has_edge
FROM profiles a JOIN profiles b ON a.house_id = b.house_id AND a.member_id < b.member_id
LEFT JOIN arcs ON src = a.member_id AND dst = b.member_id"""

TRAIT_SUBGRAPH_SQL = f"""
WITH {_GRAPH_CTE},
chosen AS (SELECT id FROM degrees JOIN profiles ON id = member_id WHERE attrs[1] = 1),
inside AS (SELECT * FROM arcs WHERE src != dst AND dst IN (SELECT id FROM chosen))
SELECT id AS vertex_id, dst AS neighbor_id, count(dst) OVER (PARTITION BY id) AS degree
FROM chosen LEFT JOIN inside ON id = src"""

COMPONENTS_SQL = f"""
WITH RECURSIVE {_GRAPH_CTE}, sources AS (SELECT id FROM degrees), {_DISTANCES_CTE}
SELECT source AS vertex_id, min(id) AS component_id, count(*) AS component_size FROM distances GROUP BY source"""

LANDMARK_DISTANCES_SQL = f"""
WITH RECURSIVE {_GRAPH_CTE}, sources AS (SELECT id FROM degrees ORDER BY degree DESC, id LIMIT 16), {_DISTANCES_CTE}
SELECT id AS vertex_id, source AS landmark_id, hops FROM distances"""

CLOSENESS_SQL = f"""
WITH RECURSIVE {_GRAPH_CTE}, sources AS (SELECT id FROM degrees), {_DISTANCES_CTE},
sums AS (
    SELECT id AS vertex_id, count(*) - 1 AS n_reached, sum(hops)::BIGINT AS distance_sum,
           1 / nullif(sum(hops), 0) AS closeness
    FROM distances GROUP BY id)
SELECT *, row_number() OVER (ORDER BY closeness DESC NULLS LAST, vertex_id) AS place FROM sums"""

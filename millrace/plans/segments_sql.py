"""Reference implementations of the segmentation queries in DuckDB SQL, using pairwise member comparisons."""

_MEMBERS_CTES = """
described AS (
    SELECT member_id, house_id,
           CASE WHEN len(attrs) = 24 AND len(list_filter(attrs, lambda x: isfinite(x))) = 24
                     AND len(list_filter(attrs, lambda x: x != 0)) > 0 THEN attrs END AS attrs
    FROM profiles),
members AS (SELECT * FROM described WHERE house_id IS NOT NULL),
edges AS (
    SELECT src, dst, a.house_id AS src_house, b.house_id AS dst_house
    FROM friendships JOIN members a ON src = a.member_id JOIN members b ON dst = b.member_id),
ends AS (SELECT * FROM edges UNION ALL SELECT dst, src, dst_house, src_house FROM edges),
houses AS (
    SELECT house_id, count(*) AS size, row_number() OVER (ORDER BY min(member_id)) - 1 AS number,
           (SELECT count(*) FROM ends WHERE src_house = house_id) AS volume,
           (SELECT count(*) FROM edges WHERE src_house = house_id AND dst_house = house_id) AS inside,
           (SELECT nullif(count(*), 0) FROM edges) AS m
    FROM members GROUP BY house_id)"""

_COSINE = "coalesce(list_cosine_similarity(a.attrs, b.attrs), 0)"

FRIEND_SIMILARITY_SQL = f"""
WITH {_MEMBERS_CTES},
friends AS (
    SELECT DISTINCT least(src, dst) AS member_a, greatest(src, dst) AS member_b FROM friendships WHERE src != dst)
SELECT member_a, member_b, IF(a.member_id IS NULL OR b.member_id IS NULL, NULL, {_COSINE}) AS similarity
FROM friends LEFT JOIN described a ON a.member_id = member_a LEFT JOIN described b ON b.member_id = member_b"""

HOUSE_MODULARITY_SQL = f"""
WITH {_MEMBERS_CTES},
alike AS (
    SELECT house_id, sum({_COSINE}) AS total
    FROM members a JOIN members b USING (house_id) WHERE a.member_id != b.member_id GROUP BY house_id)
SELECT coalesce(sum(size), 0)::BIGINT AS n_members, count(*) AS n_houses, coalesce(max(m), 0) AS total_weight,
       sum(inside / m - pow(volume / (2 * m), 2)) AS modularity, avg(coalesce(total, 0) / size) AS cohesion,
       modularity + cohesion AS composite
FROM houses LEFT JOIN alike USING (house_id)"""

MOVE_GAINS_SQL = f"""
WITH {_MEMBERS_CTES},
links AS (
    SELECT src, src_house, dst_house, count(*) AS weight, sum(count(*)) OVER (PARTITION BY src) AS degree,
           sum(count(*) FILTER (src_house = dst_house AND src != dst)) OVER (PARTITION BY src) AS at_home
    FROM ends GROUP BY src, src_house, dst_house),
alike AS (
    SELECT src, dst_house, avg({_COSINE}) AS similarity
    FROM links JOIN members a ON a.member_id = src JOIN members b ON b.house_id = dst_house GROUP BY ALL),
gains AS (
    SELECT src AS member_id, dst_house AS target_house,
           (4 * h.m * (weight - at_home) + pow(h.volume, 2) + pow(t.volume, 2)
            - pow(h.volume - degree, 2) - pow(t.volume + degree, 2)) / (4 * h.m * h.m) AS modularity_gain,
           similarity / (SELECT count(*) FROM houses) AS attribute_gain
    FROM links JOIN alike USING (src, dst_house)
    JOIN houses h ON h.house_id = src_house JOIN houses t ON t.house_id = dst_house WHERE src_house != dst_house),
blended AS (SELECT *, (modularity_gain + attribute_gain) / 2 AS gain FROM gains),
tied AS (SELECT *, gain > 0 AND gain >= max(gain) OVER (PARTITION BY member_id) * (1 - 1e-9) AS ties FROM blended)
SELECT * EXCLUDE (ties), ties AND target_house = min(target_house) OVER (PARTITION BY member_id, ties) AS is_best
FROM tied"""

CONTRACTED_GRAPH_SQL = f"""
WITH {_MEMBERS_CTES},
weights AS (
    SELECT src_house, dst_house, count(*) AS weight FROM ends WHERE src_house != dst_house GROUP BY ALL
    UNION ALL SELECT house_id, house_id, inside FROM houses)
SELECT h.number AS community_a, t.number AS community_b, weight, sum({_COSINE}) AS similarity_sum
FROM weights JOIN houses h ON h.house_id = src_house JOIN houses t ON t.house_id = dst_house
JOIN members a ON a.house_id = src_house JOIN members b ON b.house_id = dst_house
WHERE h.number <= t.number GROUP BY ALL"""

"""DuckDB reference SQL for the boundary map queries that can be expressed in SQL."""

from pinproof.queries.shared_sql import COMMON_CTES

VALIDITY_ERRORS = f"""{COMMON_CTES}, vectors AS (
    SELECT *, x2 - x1 AS dx, y2 - y1 AS dy, sqrt(dx * dx + dy * dy) AS size FROM edges
), crossings AS (
    SELECT feature_no, a.size AS size_a, b.size AS size_b, a.dx * b.dy - a.dy * b.dx AS skew,
        ((b.x1 - a.x1) * b.dy - (b.y1 - a.y1) * b.dx) / skew AS along_a,
        ((b.x1 - a.x1) * a.dy - (b.y1 - a.y1) * a.dx) / skew AS along_b
    FROM vectors a JOIN vectors b USING (feature_no, polygon_no, ring_no)
    WHERE a.place < b.place AND abs(skew) > 1e-9 * a.size * b.size
)
SELECT feature_no, 'no_id' AS fault FROM boundary_features WHERE idsls IS NULL OR idsls = ''
UNION SELECT feature_no, 'repeated_id' FROM boundary_features WHERE idsls != ''
    QUALIFY count(*) OVER (PARTITION BY idsls) > 1
UNION SELECT feature_no, 'no_geometry' FROM boundary_features ANTI JOIN edges USING (feature_no)
UNION SELECT feature_no, 'open_ring' FROM vectors WHERE is_closing AND size > 0
UNION SELECT feature_no, 'repeated_vertex' FROM vectors WHERE NOT is_closing AND size = 0
UNION SELECT feature_no, 'short_ring' FROM edges
    GROUP BY feature_no, polygon_no, ring_no HAVING count(DISTINCT [x1, y1]) < 3
UNION SELECT feature_no, 'self_crossing' FROM crossings
    WHERE least(along_a, 1 - along_a) * size_a > 1e-9
        AND least(along_b, 1 - along_b) * size_b > 1e-9
"""

_BORDERS_CTE = f"""{COMMON_CTES}, borders AS (
    SELECT DISTINCT feature_no, idsls,
        least([x1, y1], [x2, y2]) || greatest([x1, y1], [x2, y2]) AS ends
    FROM edges WHERE idsls IS NOT NULL AND (x1 != x2 OR y1 != y2)
), neighbours AS (
    SELECT DISTINCT a.idsls[1:10] AS iddesa_a, b.idsls[1:10] AS iddesa_b, ends
    FROM borders a JOIN borders b USING (ends)
)"""

VILLAGE_ADJACENCY = f"""{_BORDERS_CTE}
SELECT iddesa_a, iddesa_b, count(*) AS segments,
    sum(sqrt((ends[1] - ends[3]) ** 2 + (ends[2] - ends[4]) ** 2)) AS length_deg
FROM neighbours WHERE iddesa_a < iddesa_b GROUP BY ALL
"""

REGENCY_CONNECTED_COMPONENTS = f"""{_BORDERS_CTE}, links AS (
    SELECT DISTINCT a.feature_no AS src, b.feature_no AS dst
    FROM borders a JOIN borders b USING (ends) WHERE a.idsls[1:4] = b.idsls[1:4]
), reach AS (
    SELECT feature_no, idsls[1:4] AS regency, feature_no AS other FROM boundary_features
    WHERE idsls IS NOT NULL
    UNION SELECT feature_no, regency, dst FROM reach JOIN links ON src = other
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY fragment_no) AS fragment_size
    FROM (SELECT feature_no, regency, min(other) AS fragment_no FROM reach GROUP BY ALL)
)
SELECT *, rank() OVER (PARTITION BY regency ORDER BY fragment_size DESC, fragment_no) = 1 AS is_main
FROM sized
"""

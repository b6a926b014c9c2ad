"""DuckDB reference SQL for the location queries."""

from pinproof.queries.shared_sql import (
    COMMON_CTES,
    point_in_polygon_sql,
    great_circle_distance_sql,
)

DECLARED_AREAS = (
    f"{COMMON_CTES} SELECT record_no, agreement, found_iddesa FROM agreements"
)

REGENCY_MATRIX = f"""{COMMON_CTES}
SELECT kdkab AS declared_kdkab, found_iddesa[3:4] AS found_kdkab, count(*) AS records,
    count(DISTINCT nullif(gc_username, '')) AS officers,
    count(*) / sum(count(*)) OVER (PARTITION BY kdkab) AS share
FROM agreements GROUP BY kdkab, found_kdkab
"""

_RING_DISTANCES_CTE = f"""{COMMON_CTES}, lost AS (
    SELECT record_no, lon, lat FROM located WHERE checkable AND feature_no IS NULL
), distances AS (
    SELECT record_no, feature_no, idsls,
        min(sqrt((lon - x1 - along * (x2 - x1)) ** 2 + (lat - y1 - along * (y2 - y1)) ** 2))
            AS distance
    FROM (
        SELECT *, least(1, greatest(0, coalesce(((lon - x1) * (x2 - x1) + (lat - y1) * (y2 - y1))
            / nullif((x2 - x1) ** 2 + (y2 - y1) ** 2, 0), 0))) AS along
        FROM lost
        JOIN boxes ON lon BETWEEN west - 0.021 AND east + 0.021
            AND lat BETWEEN south - 0.021 AND north + 0.021
        JOIN edges USING (feature_no, polygon_no))
    GROUP BY ALL
)"""

OUTSIDE_REASONS = f"""{_RING_DISTANCES_CTE}, shells AS (SELECT * FROM edges WHERE ring_no = 1)
SELECT record_no, CASE
    WHEN lon IS NULL OR lat IS NULL THEN 'no_position'
    WHEN abs(lon) > 180 OR abs(lat) > 90 THEN 'off_globe'
    WHEN lon = 0 AND lat = 0 THEN 'zero'
    WHEN record_no IN (SELECT record_no FROM distances WHERE distance <= 1e-9) THEN 'on_border'
    WHEN record_no IN (SELECT record_no
        FROM lost JOIN {point_in_polygon_sql("lost", "shells")} USING (lon, lat))
        THEN 'in_hole'
    ELSE 'unmapped' END AS reason
FROM lost
"""

NEAREST_BOUNDARIES = f"""{_RING_DISTANCES_CTE}, winners AS (
    SELECT * FROM (SELECT *, min(distance) OVER (PARTITION BY record_no) AS shortest FROM distances)
    WHERE shortest <= 0.02 AND distance <= shortest + 1e-9
    QUALIFY feature_no = min(feature_no) OVER (PARTITION BY record_no)
)
SELECT record_no, feature_no, idsls[1:10] AS iddesa,
    if(shortest < 1e-9, 0, shortest) AS distance_deg
FROM lost LEFT JOIN winners USING (record_no) WHERE lon IS NOT NULL AND lat IS NOT NULL
"""

COORDINATE_REPAIRS = f"""{COMMON_CTES}, lost AS (
    SELECT record_no, lon AS x, lat AS y FROM located
    WHERE gcs_result = '1' AND feature_no IS NULL AND lon IS NOT NULL AND lat IS NOT NULL
), tries AS (
    SELECT record_no, -1 AS try_no, 'latitude_sign' AS repair, x AS lon, -y AS lat FROM lost
    UNION ALL SELECT record_no, 0, 'swap', y, x FROM lost
    UNION ALL SELECT record_no, k, 'decimal_point', x / 10 ** k, y / 10 ** k
    FROM (SELECT *, unnest(range(1, 16)) AS k FROM lost)
), best AS (
    SELECT * FROM tries JOIN {point_in_polygon_sql("tries")} USING (lon, lat)
    QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY try_no, feature_no) = 1
)
SELECT record_no, coalesce(repair, 'none') AS repair, lon AS new_lon, lat AS new_lat, feature_no
FROM lost LEFT JOIN best USING (record_no)
"""

_REGISTERED_LOCATIONS_CTE = f"""{COMMON_CTES}, located_homes AS (
    SELECT * FROM homes JOIN {point_in_polygon_sql("homes")} USING (lon, lat)
)"""

_BOUNDARY_AREA_EXPRS = {
    "kdkab": "f.idsls[3:4]",
    "kdkec": "f.idsls[5:7]",
    "kddesa": "f.idsls[8:10]",
    "nmkab": "f.nmkab",
    "nmkec": "f.nmkec",
    "nmdesa": "f.nmdesa",
}
_FILL_EXPRS = (
    f"if(r.{name} != '' OR source IS NULL, r.{name}, {expr}) AS {name}"
    for name, expr in _BOUNDARY_AREA_EXPRS.items()
)

FILLED_AREAS = f"""{_REGISTERED_LOCATIONS_CTE}, sources AS (
    SELECT * FROM (
        SELECT record_no, 'check' AS source, feature_no, idsls FROM located
        WHERE latlong_status_gc = 'valid'
        UNION ALL
        SELECT record_no, 'register', feature_no, idsls FROM located_homes
        WHERE latlong_status = 'valid')
    WHERE idsls IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY source, feature_no) = 1
)
SELECT record_no, coalesce(source, 'none') AS located_by, {", ".join(_FILL_EXPRS)}
FROM register_records r LEFT JOIN sources USING (record_no)
LEFT JOIN boundary_features f USING (feature_no)
WHERE {" OR ".join(f"r.{name} IS NULL OR r.{name} = ''" for name in _BOUNDARY_AREA_EXPRS)}
"""

POSITION_STATES = f"""{_REGISTERED_LOCATIONS_CTE}
SELECT kdkab, registered_state, checked_state, count(*) AS records,
    count(*) FILTER (together) AS same_feature
FROM (
    SELECT kdkab,
        CASE WHEN home_lon IS NULL OR home_lat IS NULL THEN 'none'
             WHEN record_no IN (SELECT record_no FROM located_homes) THEN 'inside'
             ELSE 'outside' END AS registered_state,
        CASE WHEN lon IS NULL OR lat IS NULL THEN 'none'
             WHEN record_no IN (SELECT record_no FROM located
                 WHERE feature_no IS NOT NULL) THEN 'inside'
             ELSE 'outside' END AS checked_state,
        record_no IN (SELECT record_no
            FROM located JOIN located_homes USING (record_no, feature_no)) AS together
    FROM records)
GROUP BY ALL
"""

BOUNDARY_COVERAGE = f"""{_REGISTERED_LOCATIONS_CTE}
SELECT feature_no, idsls,
    (SELECT count(*) FROM located_homes p
        WHERE p.feature_no = f.feature_no AND latlong_status = 'valid')
        AS registered,
    (SELECT count(*) FROM located p WHERE p.feature_no = f.feature_no AND checkable) AS found,
    (SELECT count(DISTINCT nullif(gc_username, '')) FROM located p
        WHERE p.feature_no = f.feature_no AND checkable) AS officers
FROM boundary_features f
"""

POSITION_SHIFTS = f"""{COMMON_CTES}
SELECT record_no, kdkab, gc_username, {great_circle_distance_sql("home_lon", "home_lat", "lon", "lat")} AS shift_m
FROM records
WHERE checkable AND latlong_status = 'valid'
    AND abs(lon) <= 180 AND abs(lat) <= 90 AND abs(home_lon) <= 180 AND abs(home_lat) <= 90
"""

SHARED_POSITIONS = f"""{COMMON_CTES}
SELECT lon, lat, count(DISTINCT idsbr) AS businesses, count(*) AS records,
    count(DISTINCT nullif(gc_username, '')) AS officers,
    first(gc_username ORDER BY visits DESC, gc_username) FILTER (gc_username != '') AS top_officer
FROM (
    SELECT *, count(*) OVER (PARTITION BY lon, lat, gc_username) AS visits FROM records
    WHERE gcs_result = '1' AND lon IS NOT NULL AND lat IS NOT NULL)
GROUP BY lon, lat HAVING count(DISTINCT idsbr) >= 3
"""

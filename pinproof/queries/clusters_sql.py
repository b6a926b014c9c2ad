"""DuckDB SQL reference implementation of the nearest-landmark search."""

from pinproof.queries.shared_sql import COMMON_CTES, great_circle_distance_sql

NEAREST_LANDMARKS = f"""{COMMON_CTES}, targets AS (
    SELECT * FROM homes
    WHERE coalesce(gcs_result, '') = '' AND latlong_status = 'valid'
        AND abs(lon) <= 180 AND abs(lat) <= 90
), pairs AS (
    SELECT t.record_no, m.record_no AS landmark_no,
        {great_circle_distance_sql("t.lon", "t.lat", "m.lon", "m.lat")} AS distance_m
    FROM targets t JOIN records m ON m.lat BETWEEN t.lat - 0.003 AND t.lat + 0.003
    WHERE m.checkable AND abs(m.lon) <= 180 AND abs(m.lat) <= 90 AND distance_m <= 250
)
SELECT record_no,
    row_number() OVER (
        PARTITION BY record_no ORDER BY round(distance_m, 3), landmark_no)::INT AS place,
    landmark_no, distance_m
FROM pairs QUALIFY place <= 3
"""

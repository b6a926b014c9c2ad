"""DuckDB SQL fragments shared by the reference queries, favouring readability over performance."""

from pinproof.vocabulary import CONFORMING, INVALID, OUTSIDE

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def number(column: str) -> str:
    """Return SQL that parses a coordinate string, allowing decimal commas; NULL if invalid."""
    normalized = f"replace({column}, ',', '.')"
    value = f"TRY_CAST({normalized} AS DOUBLE)"
    return f"if(regexp_full_match({normalized}, '{DECIMAL_PATTERN}') AND isfinite({value}), {value}, NULL)"


def great_circle_distance_sql(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    """Return SQL for the great-circle (haversine) distance in metres."""
    return f"""2 * 6371000 * asin(least(1, sqrt(
        sin(radians({lat_b} - {lat_a}) / 2) ** 2
        + cos(radians({lat_a})) * cos(radians({lat_b}))
            * sin(radians({lon_b} - {lon_a}) / 2) ** 2)))"""


def point_in_polygon_sql(points_table: str, edges_table: str = "edges") -> str:
    """Return a subquery joining each point in ``points_table`` to every feature containing it."""
    return f"""(
        SELECT DISTINCT lon, lat, feature_no, idsls FROM (
            SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS turn
            FROM (SELECT DISTINCT lon, lat FROM {points_table})
            JOIN boxes ON lon BETWEEN west AND east AND lat BETWEEN south AND north
            JOIN {edges_table} USING (feature_no, polygon_no))
        GROUP BY lon, lat, feature_no, idsls, polygon_no
        HAVING count(*) FILTER ((y1 > lat) != (y2 > lat) AND (turn > 0) = (y2 > y1)) % 2 = 1
            AND NOT bool_or(turn = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)
                                     AND lat BETWEEN least(y1, y2) AND greatest(y1, y2)))"""


def selection_filter_sql(*facets: str) -> str:
    """Return a predicate matching row ``r`` to selection ``s``; NULL in ``s`` is a wildcard."""
    return " AND ".join(
        f"(s.{facet} IS NULL OR s.{facet} = r.{facet})" for facet in facets
    )


# CTEs for parsed positions, boundary geometry, and anomaly flags on records and field checks.
COMMON_CTES = f"""
WITH RECURSIVE records AS (
    SELECT *, {number("longitude_gc")} AS lon, {number("latitude_gc")} AS lat,
        {number("longitude")} AS home_lon, {number("latitude")} AS home_lat,
        coalesce(gcs_result = '1' AND latlong_status_gc = 'valid', false) AS checkable
    FROM register_records
), homes AS (
    SELECT * EXCLUDE (lon, lat), home_lon AS lon, home_lat AS lat FROM records
), businesses AS (
    SELECT * FROM register_records WHERE idsbr IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY idsbr)
), polygons AS (
    SELECT feature_no, idsls, generate_subscripts(listed, 1) AS polygon_no,
        unnest(listed) AS polygon
    FROM (
        SELECT *, CASE geometry ->> 'type'
            WHEN 'Polygon' THEN [TRY_CAST(geometry -> 'coordinates' AS DOUBLE[][][])]
            WHEN 'MultiPolygon' THEN TRY_CAST(geometry -> 'coordinates' AS DOUBLE[][][][]) END
                AS listed
        FROM (SELECT * REPLACE (if(json_valid(geometry), geometry, NULL) AS geometry)
            FROM boundary_features))
), rings AS (
    SELECT * EXCLUDE (polygon), generate_subscripts(polygon, 1) AS ring_no, unnest(polygon) AS ring
    FROM polygons
), vertices AS (
    SELECT * EXCLUDE (ring), generate_subscripts(ring, 1) AS place, unnest(ring) AS vertex
    FROM rings
), edges AS (
    SELECT * EXCLUDE (vertex), vertex[1] AS x1, vertex[2] AS y1,
        coalesce(lead(vertex[1]) OVER along, first_value(vertex[1]) OVER along) AS x2,
        coalesce(lead(vertex[2]) OVER along, first_value(vertex[2]) OVER along) AS y2,
        lead(place) OVER along IS NULL AS is_closing
    FROM vertices WINDOW along AS (PARTITION BY feature_no, polygon_no, ring_no ORDER BY place)
), boxes AS (
    SELECT feature_no, polygon_no, min(x1) AS west, max(x1) AS east, min(y1) AS south,
        max(y1) AS north
    FROM edges GROUP BY ALL
), located AS (
    SELECT * FROM records LEFT JOIN {point_in_polygon_sql("records")} USING (lon, lat)
), flagged AS (
    SELECT r.*, CASE WHEN r.gcs_result = '1' AND v.record_no IS NULL THEN '{INVALID}'
                     WHEN r.gcs_result = '1' AND v.feature_no IS NULL THEN '{OUTSIDE}'
                     ELSE '{CONFORMING}' END AS vflag_006
    FROM register_records r LEFT JOIN (SELECT * FROM located WHERE checkable) v ON r.idsbr = v.idsbr
), anomalies AS MATERIALIZED (
    SELECT flagged.*, lon, lat FROM flagged JOIN records USING (record_no)
    WHERE vflag_006 != '{CONFORMING}'
), points AS MATERIALIZED (
    SELECT * FROM anomalies WHERE lon IS NOT NULL AND lat IS NOT NULL
), agreements AS (
    SELECT *, idsls[1:10] AS found_iddesa,
        CASE WHEN idsls IS NULL THEN 1 WHEN kdkab IS DISTINCT FROM idsls[3:4] THEN 2
             WHEN kdkec IS DISTINCT FROM idsls[5:7] THEN 3
                 WHEN kddesa IS DISTINCT FROM idsls[8:10] THEN 4
             ELSE 5 END AS fit,
        ['outside', 'other_regency', 'regency', 'district', 'village'][fit] AS agreement
    FROM located WHERE checkable
    QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY fit DESC, idsls) = 1
), checks AS (
    SELECT DISTINCT *, {number("longitude_gc")} AS lon, {number("latitude_gc")} AS lat,
        make_timestamp(epoch_us(checked_at)) AS utc
    FROM ground_checks
), latest_checks AS (
    SELECT * FROM checks WHERE idsbr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY idsbr ORDER BY utc DESC NULLS LAST, check_id DESC) = 1
), check_flags AS (
    SELECT check_id, min(feature_no) FILTER (gcs_result = '1' AND latlong_status_gc = 'valid')
        AS lowest,
        CASE WHEN gcs_result IS DISTINCT FROM '1' THEN '{CONFORMING}'
             WHEN latlong_status_gc IS DISTINCT FROM 'valid' THEN '{INVALID}'
             WHEN lowest IS NULL THEN '{OUTSIDE}' ELSE '{CONFORMING}' END AS vflag_006
    FROM checks LEFT JOIN {point_in_polygon_sql("checks")} USING (lon, lat)
    GROUP BY check_id, gcs_result, latlong_status_gc
)"""

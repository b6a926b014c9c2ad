"""DuckDB reference SQL for the field work queries."""

from pinproof.queries.shared_sql import (
    COMMON_CTES,
    point_in_polygon_sql,
    great_circle_distance_sql,
)
from pinproof.vocabulary import INVALID, IS_ANOMALY, OUTSIDE

_RECORDS_WITH_FLAGS = """register_records
    LEFT JOIN (SELECT DISTINCT record_no, vflag_006 FROM anomalies) USING (record_no)"""

AREA_ROLLUP = f"""{COMMON_CTES}
SELECT CASE grouping(kdkab, kdkec, kddesa)
        WHEN 0 THEN 'village' WHEN 1 THEN 'district'
            WHEN 3 THEN 'regency' ELSE 'all' END AS area_level,
    kdkab, kdkec, kddesa, count(*) AS records, count(nullif(gcs_result, '')) AS checked,
    count(*) FILTER (gcs_result = '1') AS found, count(vflag_006) AS anomalous,
    anomalous / nullif(found, 0) AS anomaly_rate
FROM {_RECORDS_WITH_FLAGS} GROUP BY ROLLUP (kdkab, kdkec, kddesa)
"""

OFFICER_SCORECARD = f"""{COMMON_CTES}
SELECT *, (outside + invalid) / nullif(found, 0) AS anomaly_rate,
    rank() OVER (ORDER BY outside + invalid DESC) AS place
FROM (
    SELECT gc_username, count(*) AS records, count(*) FILTER (gcs_result = '1') AS found,
        count(*) FILTER (vflag_006 = '{OUTSIDE}') AS outside,
        count(*) FILTER (vflag_006 = '{INVALID}') AS invalid,
        count(DISTINCT nullif(kode_wilayah, '')) AS villages
    FROM {_RECORDS_WITH_FLAGS} WHERE gc_username != '' GROUP BY gc_username)
"""

WORST_VILLAGES = f"""{COMMON_CTES}
SELECT kdkab, row_number() OVER (PARTITION BY kdkab ORDER BY size DESC, kdkec, kddesa)::INT
    AS place,
    kdkec, kddesa, size AS anomalies, size / sum(size) OVER (PARTITION BY kdkab) AS share
FROM (
    SELECT kdkab, kdkec, kddesa, count(DISTINCT record_no) AS size FROM anomalies
    WHERE kdkab != '' AND kdkec != '' AND kddesa != '' GROUP BY ALL)
QUALIFY place <= 3
"""

DAILY_PROGRESS = f"""{COMMON_CTES}
SELECT kdkab, check_date, count(*) FILTER (first_day = check_date) AS newly_checked,
    count(*) FILTER (first_day <= check_date) AS checked_so_far,
        checked_so_far / count(*) AS coverage
FROM (
    SELECT kdkab, first_day,
        unnest((SELECT list(DISTINCT utc::DATE) FROM checks WHERE utc IS NOT NULL)) AS check_date
    FROM businesses
    LEFT JOIN (SELECT idsbr, min(utc)::DATE AS first_day FROM checks GROUP BY idsbr) USING (idsbr))
GROUP BY kdkab, check_date
"""

IMPOSSIBLE_MOVES = f"""{COMMON_CTES}, stops AS (
    SELECT *, lag(check_id) OVER (PARTITION BY gc_username ORDER BY utc, check_id)
        AS previous_check_id
    FROM checks
    WHERE utc IS NOT NULL AND gc_username != '' AND latlong_status_gc = 'valid'
        AND abs(lon) <= 180 AND abs(lat) <= 90
)
SELECT b.check_id, b.gc_username, b.previous_check_id,
    {great_circle_distance_sql("a.lon", "a.lat", "b.lon", "b.lat")} AS distance_m,
    (epoch_us(b.utc) - epoch_us(a.utc)) / 1e6 AS seconds
FROM stops a JOIN stops b ON a.check_id = b.previous_check_id
WHERE distance_m > 1000 AND distance_m > 30 * seconds
"""

CHECK_HISTORY = f"""{COMMON_CTES}, changes AS (
    SELECT *, [gcs_result, latlong_status_gc] IS DISTINCT FROM
        lag([gcs_result, latlong_status_gc]) OVER (PARTITION BY idsbr ORDER BY utc, check_id)
            AS differs
    FROM checks WHERE idsbr IS NOT NULL AND utc IS NOT NULL
)
SELECT idsbr, version_no, gcs_result, latlong_status_gc, min(utc) AS valid_from,
    lead(min(utc)) OVER (PARTITION BY idsbr ORDER BY version_no) AS valid_to, count(*) AS checks
FROM (
    SELECT *, sum(differs::INT) OVER (PARTITION BY idsbr ORDER BY utc, check_id)::INT AS version_no
    FROM changes)
GROUP BY idsbr, version_no, gcs_result, latlong_status_gc
"""

FIX_TIMES = f"""{COMMON_CTES}, timeline AS (
    SELECT idsbr, utc, {IS_ANOMALY} AS is_bad,
        NOT bool_or(is_bad) OVER (PARTITION BY idsbr ORDER BY utc DESC, check_id DESC) AS is_over
    FROM checks JOIN check_flags USING (check_id) WHERE idsbr IS NOT NULL AND utc IS NOT NULL
)
SELECT idsbr, count(*) FILTER (is_bad) AS bad_checks, min(utc) FILTER (is_bad) AS opened_at,
    min(utc) FILTER (is_over) AS fixed_at,
    (epoch_us(fixed_at) - epoch_us(opened_at)) / 3.6e9 AS hours_open
FROM timeline GROUP BY idsbr HAVING bad_checks > 0
"""

# Exact baselines for validating the two approximate queries.
CONTAINING_FEATURES_PER_CHECK = f"""{COMMON_CTES}
SELECT check_id, lon, lat, coalesce(list(feature_no) FILTER (feature_no IS NOT NULL), [])
    AS features
FROM checks LEFT JOIN {point_in_polygon_sql("checks")} USING (lon, lat)
WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY check_id, lon, lat
"""

BUSINESSES_VISITED = f"""{COMMON_CTES}
SELECT ['regency_day', 'regency', 'day', 'all'][grouping(kdkab, check_date) + 1] AS grain,
    kdkab, check_date, count(DISTINCT idsbr) AS businesses
FROM (SELECT idsbr, utc::DATE AS check_date FROM checks WHERE idsbr IS NOT NULL AND utc IS NOT NULL)
LEFT JOIN businesses USING (idsbr)
GROUP BY CUBE (kdkab, check_date) HAVING count(*) > 0
"""

"""DuckDB SQL reference implementations of the dashboard queries."""

from pinproof.queries.register_sql import UPDATED_REGISTER
from pinproof.queries.shared_sql import COMMON_CTES, selection_filter_sql
from pinproof.vocabulary import AREA_NAMES, FACETS, OUTSIDE, UNKNOWN_REGENCY

_RECAP_COLUMNS = (
    *AREA_NAMES,
    "idsbr",
    "latitude_gc",
    "longitude_gc",
    "gc_username",
    "vflag_006",
)
_SELECTED_POINTS_CTE = f"""{COMMON_CTES}, selected AS (
    SELECT selection_id, r.* FROM dashboard_selections s JOIN points r ON {selection_filter_sql(*FACETS)}
)"""

REGENCY_RANKING = f"""{_SELECTED_POINTS_CTE}, labels AS (
    SELECT selection_id, coalesce(nullif(nmkab, ''), '{UNKNOWN_REGENCY}') AS regency_label,
        count(*) AS points
    FROM selected GROUP BY ALL
)
SELECT selection_id,
    row_number() OVER (PARTITION BY selection_id ORDER BY points DESC, regency_label)::INT AS place,
    regency_label, points
FROM labels
UNION ALL
SELECT selection_id, 0, NULL, count(record_no)
FROM dashboard_selections LEFT JOIN selected USING (selection_id) GROUP BY selection_id
"""

PUBLISHED_RECAP = f"""{_SELECTED_POINTS_CTE}
SELECT selection_id, {", ".join(f"coalesce(nullif({name}, ''), '-') AS {name}" for name in _RECAP_COLUMNS)}
FROM selected
"""

ANALYST_RECAP = f"""{COMMON_CTES}
SELECT selection_id, {", ".join(f"r.{name}" for name in _RECAP_COLUMNS)}
FROM dashboard_selections s JOIN anomalies r ON {selection_filter_sql("nmkab", "gc_username")}
"""

MARKERS = f"""{_SELECTED_POINTS_CTE}
SELECT selection_id, record_no, lon, lat, nama_usaha, idsbr, gc_username, vflag_006 FROM selected
"""

FACET_OPTIONS = f"""{COMMON_CTES}
SELECT facet, choice, row_number() OVER (PARTITION BY facet ORDER BY choice) AS place,
    bool_or(lon IS NOT NULL AND lat IS NOT NULL) AS on_map
FROM anomalies UNPIVOT (choice FOR facet IN ({", ".join(FACETS)}))
WHERE choice != '' GROUP BY facet, choice
"""

CASCADING_OPTIONS = f"""{COMMON_CTES}
SELECT *, row_number() OVER (PARTITION BY selection_id, facet ORDER BY choice) AS place
FROM (
    SELECT selection_id, 'nmkec' AS facet, r.nmkec AS choice
    FROM dashboard_selections s JOIN points r ON {selection_filter_sql("nmkab")}
    UNION
    SELECT selection_id, 'nmdesa', r.nmdesa
    FROM dashboard_selections s JOIN points r ON {selection_filter_sql("nmkab", "nmkec")})
WHERE choice != ''
"""

RESOLVED_SELECTIONS = f"""{COMMON_CTES}, districts AS (
    SELECT * REPLACE ((SELECT any_value(r.nmkec) FROM points r
        WHERE {selection_filter_sql("nmkab")} AND r.nmkec = s.nmkec AND r.nmkec != '') AS nmkec)
    FROM dashboard_selections s
), villages AS (
    SELECT * REPLACE ((SELECT any_value(r.nmdesa) FROM points r
        WHERE {selection_filter_sql("nmkab", "nmkec")} AND r.nmdesa = s.nmdesa AND r.nmdesa != '') AS nmdesa)
    FROM districts s
)
SELECT v.*, v.nmkec IS DISTINCT FROM s.nmkec OR v.nmdesa IS DISTINCT FROM s.nmdesa AS was_reset
FROM villages v JOIN dashboard_selections s USING (selection_id)
"""

SELECTION_EXTENTS = f"""{_SELECTED_POINTS_CTE}
SELECT selection_id, count(record_no) AS points,
    min(lon) FILTER (zooms) AS west, min(lat) FILTER (zooms) AS south,
    max(lon) FILTER (zooms) AS east, max(lat) FILTER (zooms) AS north
FROM (SELECT selection_id, coalesce({", ".join(FACETS)}) IS NOT NULL AS zooms
    FROM dashboard_selections)
LEFT JOIN selected USING (selection_id) GROUP BY selection_id
"""

SELECTED_FEATURES = f"""
SELECT selection_id, feature_no, idsls
FROM dashboard_selections s JOIN boundary_features r ON {selection_filter_sql(*AREA_NAMES)}
"""

FACET_CUBE = f"""{COMMON_CTES}
SELECT (15 - grouping({", ".join(FACETS)}))::INT AS facets_set, {", ".join(FACETS)},
    count(*) AS anomalies, count(*) FILTER (lon IS NOT NULL AND lat IS NOT NULL) AS mappable
FROM anomalies GROUP BY CUBE ({", ".join(FACETS)})
"""

TILE_COUNTS = f"""{COMMON_CTES}
SELECT zoom::INT AS zoom, floor(2 ** zoom * (lon + 180) / 360)::INT AS tile_x,
    floor(2 ** zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2)::INT AS tile_y,
    count(*) AS points, count(*) FILTER (vflag_006 = '{OUTSIDE}') AS outside,
    avg(lon) AS mean_lon, avg(lat) AS mean_lat
FROM (SELECT *, unnest(range(8, 15)) AS zoom FROM points)
WHERE lon >= -180 AND lon < 180 AND abs(lat) <= 85 GROUP BY ALL
"""

_OVERVIEW = f"""
SELECT selection_id, e.points, regency_label AS top_regency, coalesce(districts, 0) AS districts,
    coalesce(villages, 0) AS villages, west, south, east, north
FROM ({SELECTION_EXTENTS}) e
LEFT JOIN (SELECT * FROM ({REGENCY_RANKING}) WHERE place = 1) USING (selection_id)
LEFT JOIN (SELECT selection_id, count(*) FILTER (facet = 'nmkec') AS districts,
               count(*) FILTER (facet = 'nmdesa') AS villages
           FROM ({CASCADING_OPTIONS}) GROUP BY selection_id) USING (selection_id)
"""

OVERVIEWS_ACROSS_RUNS = f"""
WITH updated AS ({UPDATED_REGISTER}), runs AS (
    SELECT 1 AS run_no, * FROM ({_OVERVIEW})
    UNION ALL
    SELECT 2, * FROM ({_OVERVIEW.replace("register_records", "updated")})
)
SELECT moment, selection_id, runs.* EXCLUDE (selection_id)
FROM (VALUES (1, 1), (2, 1), (3, 2)) moments(moment, shown) JOIN runs ON run_no = shown
"""

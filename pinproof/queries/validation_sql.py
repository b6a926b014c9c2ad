"""DuckDB SQL equivalents of the location check queries."""

from pinproof.queries.shared_sql import COMMON_CTES, DECIMAL_PATTERN
from pinproof.vocabulary import CONFORMING

_NUMBER_PATTERN = f"{DECIMAL_PATTERN}|[+-]?(?i:nan|inf|infinity)"

PARSED_COORDINATES = f"""{COMMON_CTES}
SELECT record_no,
    coalesce(regexp_full_match(longitude_gc, '{_NUMBER_PATTERN}'), true)
        AND coalesce(regexp_full_match(latitude_gc, '{_NUMBER_PATTERN}'), true) AS strict_ok,
    checkable AND NOT strict_ok AS blocks_run, lon, lat,
    coalesce(abs(lon) <= 180 AND abs(lat) <= 90, false) AS on_globe
FROM records
"""

CONTAINING_FEATURES = f"""{COMMON_CTES}
SELECT record_no, feature_no, idsls[1:10] AS iddesa FROM located WHERE checkable
"""

FLAGGED_REGISTER = f"{COMMON_CTES} SELECT * FROM flagged"

ANOMALIES = f"{COMMON_CTES} SELECT * EXCLUDE (lon, lat) FROM anomalies"

WORKBOOK_ROWS = rf"""{COMMON_CTES}
SELECT 'data_anomali_18' || replace(replace(replace(kdkab, '%', '%25'), '/', '%2F'), '\', '%5C')
        || '.xlsx' AS file_name,
    nullif(idsbr, '') AS idsbr, nullif(nama_usaha, '') AS nama_usaha, kdkab,
    nullif(kddesa, '') AS kddesa, nullif(latitude_gc, '') AS latitude_gc,
    nullif(longitude_gc, '') AS longitude_gc, nullif(gc_username, '') AS gc_username, vflag_006
FROM anomalies WHERE kdkab != ''
"""

PUBLISHED_POINTS = f"{COMMON_CTES} SELECT * EXCLUDE (record_no) FROM points"

FLAGGED_PER_REGENCY = f"""{COMMON_CTES}
SELECT kdkab, count(*) AS flagged_rows, count(DISTINCT record_no) AS records,
    count(*) FILTER (vflag_006 != '{CONFORMING}') AS anomalies
FROM flagged GROUP BY kdkab
"""

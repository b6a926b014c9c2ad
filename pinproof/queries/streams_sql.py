"""DuckDB SQL batch queries that compute the final output of the streaming jobs."""

from pinproof.queries.shared_sql import COMMON_CTES
from pinproof.vocabulary import (
    CHECK_COLUMNS,
    CONFORMING,
    INVALID,
    OUTSIDE,
    UNKNOWN_REGENCY,
)

FLAGGED_CHECKS = f"""{COMMON_CTES}
SELECT check_id, idsbr, gc_username, vflag_006, lowest AS feature_no
FROM checks JOIN check_flags USING (check_id)
"""

LATEST_CHECKS = f"""{COMMON_CTES}
SELECT idsbr, check_id, {", ".join(CHECK_COLUMNS)}, utc AS checked_at, size AS checks
FROM latest_checks JOIN (SELECT idsbr, count(*) AS size FROM checks GROUP BY idsbr) USING (idsbr)
"""

HOURLY_ANOMALIES = f"""{COMMON_CTES}
SELECT date_trunc('hour', utc) AS hour_start, kdkab, count(*) AS checks,
    count(*) FILTER (vflag_006 = '{OUTSIDE}') AS outside,
        count(*) FILTER (vflag_006 = '{INVALID}') AS invalid
FROM checks JOIN check_flags USING (check_id) LEFT JOIN businesses USING (idsbr)
WHERE utc IS NOT NULL GROUP BY ALL
"""

OPEN_ANOMALIES = f"""{COMMON_CTES}
SELECT coalesce(nullif(nmkab, ''), '{UNKNOWN_REGENCY}') AS regency_label, count(*) AS businesses,
    count(*) FILTER (vflag_006 != '{CONFORMING}') AS open_anomalies
FROM latest_checks JOIN check_flags USING (check_id) LEFT JOIN businesses USING (idsbr) GROUP BY ALL
"""

OFFICER_SESSIONS = f"""{COMMON_CTES}, pauses AS (
    SELECT *, coalesce(
        utc > lag(utc) OVER (PARTITION BY gc_username ORDER BY utc) + INTERVAL 30 MINUTE,
            true) AS opens
    FROM checks WHERE utc IS NOT NULL AND gc_username != ''
)
SELECT gc_username, min(utc) AS started_at, max(utc) AS ended_at, count(*) AS checks,
    count(*) FILTER (gcs_result = '1') AS found
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY gc_username ORDER BY utc) AS session_no
    FROM pauses)
GROUP BY gc_username, session_no
"""

CONFLICTING_CHECKS = f"""{COMMON_CTES}
SELECT a.check_id AS found_check_id, b.check_id AS other_check_id, idsbr,
    a.gc_username AS found_by, b.gc_username AS other_by, b.gcs_result AS other_result
FROM checks a JOIN checks b USING (idsbr)
WHERE a.gcs_result = '1' AND b.gcs_result NOT IN ('1', '')
    AND a.gc_username != '' AND b.gc_username NOT IN ('', a.gc_username)
    AND b.utc BETWEEN a.utc - INTERVAL 24 HOUR AND a.utc + INTERVAL 24 HOUR
"""

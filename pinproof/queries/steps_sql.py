"""DuckDB SQL equivalents of the individual job steps."""

from pinproof.queries.shared_sql import COMMON_CTES
from pinproof.queries.validation_sql import WORKBOOK_ROWS
from pinproof.vocabulary import CONFORMING, UNKNOWN_REGENCY

RANKED_REGENCIES = f"""{COMMON_CTES}
SELECT row_number() OVER (ORDER BY size DESC, regency_label) AS place, regency_label,
    size AS anomalies
FROM (
    SELECT coalesce(nullif(nmkab, ''), '{UNKNOWN_REGENCY}') AS regency_label, count(*) AS size
    FROM anomalies GROUP BY ALL)
"""

CHECKABLE_RECORDS = f"""{COMMON_CTES}
SELECT record_no, idsbr, lon, lat FROM records WHERE checkable
"""

VERDICTS_PER_RECORD = f"""{COMMON_CTES}
SELECT r.record_no, r.idsbr, count(v.feature_no) AS inside_verdicts,
    count(v.record_no) - count(v.feature_no) AS outside_verdicts,
    coalesce(any_value(a.vflag_006), '{CONFORMING}') AS vflag_006
FROM register_records r
LEFT JOIN (SELECT * FROM located WHERE checkable) v ON r.idsbr = v.idsbr
LEFT JOIN (SELECT DISTINCT record_no, vflag_006 FROM anomalies) a ON a.record_no = r.record_no
GROUP BY r.record_no, r.idsbr
"""

RUN_TOTALS = f"""{COMMON_CTES}
SELECT count(*) AS records, count(*) FILTER (checkable) AS checkable,
    (SELECT count(*) FROM flagged) AS flagged_rows, (SELECT count(*) FROM anomalies) AS anomalies,
    (SELECT count(*) FROM points) AS points
FROM records
"""

WORKBOOK_SIZES = f"""
SELECT kdkab, file_name, count(*) AS anomalies FROM ({WORKBOOK_ROWS}) GROUP BY ALL
"""

REGENCY_EXTENTS = f"""{COMMON_CTES}
SELECT kdkab, count(*) AS points, min(lon) AS west, min(lat) AS south, max(lon) AS east,
    max(lat) AS north
FROM points GROUP BY kdkab
"""

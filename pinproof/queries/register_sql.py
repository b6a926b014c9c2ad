"""DuckDB reference SQL for the register reports and updates."""

from pinproof.queries.shared_sql import COMMON_CTES
from pinproof.vocabulary import CHECK_COLUMNS, OUTSIDE, REGISTER_COLUMNS

# The characters with the Unicode property White_Space.
WHITE_SPACE = r"\t-\r\x{85}\p{Z}"
_COLUMNS = ", ".join(REGISTER_COLUMNS)

INDUSTRY_CODES = f"""
SELECT record_no, nullif(nullif(rtrim(rtrim(
    regexp_extract(kegiatan_usaha, 'KBLI:[{WHITE_SPACE}]*([^{WHITE_SPACE}]*)', 1),
    ']'), ','), ''), '-') AS kbli
FROM register_records
"""

DUPLICATE_IDS = f"""{COMMON_CTES}
SELECT idsbr, records, versions, coalesce(verdicts, 0) AS verdicts,
    records * coalesce(verdicts, 1) AS flagged_rows, coalesce(mixed, false) AS mixed
FROM (
    SELECT idsbr, count(*) AS records, count(DISTINCT [{_COLUMNS}]) AS versions
    FROM register_records WHERE idsbr IS NOT NULL GROUP BY idsbr HAVING count(*) > 1)
LEFT JOIN (
    SELECT idsbr, count(*) AS verdicts, count(DISTINCT feature_no IS NULL) = 2 AS mixed
    FROM located WHERE checkable GROUP BY idsbr) USING (idsbr)
"""

AREA_CODE_ERRORS = """
WITH coded AS (
    SELECT *, if(kdprov != '' AND kdkab != '' AND kdkec != '' AND kddesa != '',
                 kdprov || kdkab || kdkec || kddesa, NULL) AS code,
        EXISTS (FROM boundary_features f WHERE f.idsls[1:10] = code) AS mapped
    FROM register_records
)
SELECT record_no, 'missing_code' AS fault FROM coded WHERE code IS NULL
UNION ALL
SELECT record_no, 'code_mismatch' FROM coded
WHERE code IS NOT NULL AND code IS DISTINCT FROM kode_wilayah
UNION ALL
SELECT record_no, 'unknown_village' FROM coded WHERE code IS NOT NULL AND NOT mapped
UNION ALL
SELECT record_no, 'name_mismatch' FROM coded r WHERE mapped AND NOT EXISTS (
    FROM boundary_features f
    WHERE f.idsls[1:10] = code AND f.nmkab = r.nmkab AND f.nmkec = r.nmkec AND f.nmdesa = r.nmdesa)
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count(v) AS null_count,
        count(*) FILTER (v = '') AS empty_count,
        count(DISTINCT v) AS distinct_count, max(length(v))::INT AS max_length,
        first(v ORDER BY size DESC, v) AS top_value, coalesce(max(size), 0) AS top_count
    FROM (SELECT {name} AS v, count({name}) OVER (PARTITION BY {name}) AS size
          FROM register_records)
    """ for name in REGISTER_COLUMNS)

SECTORS_PER_REGENCY = f"""
SELECT *, records / sum(records) OVER (PARTITION BY kdkab) AS share,
    share / (sum(records) OVER (PARTITION BY sector) / sum(records) OVER ()) AS location_quotient
FROM (
    SELECT kdkab, if(kbli IS NULL, 'none', coalesce(sector, 'unlisted')) AS sector,
        count(*) AS records, count(*) FILTER (gcs_result = '1') AS found
    FROM register_records JOIN ({INDUSTRY_CODES}) USING (record_no)
    LEFT JOIN industry_codes USING (kbli)
    GROUP BY 1, 2)
"""

UPDATED_REGISTER = f"""{COMMON_CTES}
SELECT r.* REPLACE (
        if(check_id IS NULL, gcid, check_id::VARCHAR) AS gcid,
        {", ".join(f"if(check_id IS NULL, r.{name}, c.{name}) AS {name}" for name in CHECK_COLUMNS)}),
    check_id IS NOT NULL AS was_updated
FROM register_records r LEFT JOIN latest_checks c ON r.idsbr = c.idsbr
"""

APPLIED_CHECKS = f"""
SELECT record_no, idsbr, gcid, {", ".join(CHECK_COLUMNS)}, was_updated FROM ({UPDATED_REGISTER})
"""

_ANOMALY_STATES = f"""{COMMON_CTES}
SELECT DISTINCT record_no, if(vflag_006 = '{OUTSIDE}', 'outside', 'invalid') AS state FROM anomalies
"""

ANOMALY_TRENDS = f"""
WITH updated AS ({UPDATED_REGISTER})
SELECT record_no, idsbr, kdkab,
    coalesce(a.state, 'ok') AS old_state, coalesce(b.state, 'ok') AS new_state,
    CASE WHEN a.state IS NULL THEN 'new' WHEN b.state IS NULL THEN 'resolved'
         ELSE 'open' END AS trend
FROM register_records
LEFT JOIN ({_ANOMALY_STATES}) a USING (record_no)
LEFT JOIN ({_ANOMALY_STATES.replace("register_records", "updated")}) b USING (record_no)
WHERE a.state IS NOT NULL OR b.state IS NOT NULL
"""

NAME_VARIANTS = """
WITH names AS (
    SELECT on_map, unnest(['nmkab', 'nmkec', 'nmdesa']) AS facet,
        unnest([id[1:4], id[1:7], id[1:10]]) AS area_id, unnest([nmkab, nmkec, nmdesa]) AS name
    FROM (SELECT false AS on_map, kode_wilayah AS id, nmkab, nmkec, nmdesa FROM register_records
          UNION ALL SELECT true, idsls, nmkab, nmkec, nmdesa FROM boundary_features)
    WHERE id != ''
), map_names AS (
    SELECT facet, area_id, name AS map_name FROM names WHERE on_map AND name != ''
    GROUP BY facet, area_id, name
    QUALIFY row_number() OVER (PARTITION BY facet, area_id ORDER BY count(*) DESC, name) = 1
)
SELECT facet, area_id, name, count(*) AS records, map_name
FROM names JOIN map_names USING (facet, area_id)
WHERE NOT on_map AND name IS DISTINCT FROM map_name GROUP BY ALL
"""

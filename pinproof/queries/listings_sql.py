"""DuckDB reference SQL for the listing file queries."""

from pinproof.queries.register_sql import INDUSTRY_CODES

_JSON_MEMBERS_CTE = """
WITH objects AS MATERIALIZED (
    SELECT row_number() OVER () AS record_no, object
    FROM (SELECT unnest(content::JSON::JSON[]) AS object FROM listing_files
          WHERE file_name LIKE '%.json')
), members AS (
    SELECT record_no, key, type, value ->> '$' AS text FROM objects, json_each(object)
    QUALIFY id = max(id) OVER (PARTITION BY record_no, key)
)"""

KEY_PROFILE = f"""{_JSON_MEMBERS_CTE}
SELECT key, count(*) AS records, count(*) FILTER (type = 'NULL') AS "nulls",
    count(*) FILTER (type = 'VARCHAR') AS texts,
    count(*) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers,
    count(*) FILTER (type = 'BOOLEAN') AS booleans,
    count(*) FILTER (type IN ('ARRAY', 'OBJECT')) AS nested
FROM members GROUP BY key
"""

LISTED_INDUSTRIES = f"""{_JSON_MEMBERS_CTE}, listed AS (
    SELECT record_no, any_value(text) FILTER (key = 'kdkab') AS kdkab,
        any_value(text) FILTER (key = 'kegiatan_usaha') AS kegiatan_usaha
    FROM objects LEFT JOIN members USING (record_no) GROUP BY record_no
)
SELECT kdkab, kbli, count(*) AS records
FROM listed JOIN ({INDUSTRY_CODES.replace("register_records", "listed")}) USING (record_no)
GROUP BY kdkab, kbli
"""

"""DuckDB SQL equivalents of the queries on persisted tables."""

from pinproof.queries.register_sql import UPDATED_REGISTER
from pinproof.queries.shared_sql import COMMON_CTES, selection_filter_sql
from pinproof.vocabulary import FACETS

_FLAGS = f"{COMMON_CTES} SELECT kdkab, vflag_006 FROM flagged"

FLAGS_BEFORE_AND_AFTER = f"""
WITH updated AS ({UPDATED_REGISTER})
SELECT kdkab, vflag_006, count(*) FILTER (is_old) AS rows_before,
    count(*) FILTER (NOT is_old) AS rows_after
FROM (SELECT *, true AS is_old FROM ({_FLAGS})
      UNION ALL SELECT *, false FROM ({_FLAGS.replace("register_records", "updated")}))
GROUP BY kdkab, vflag_006
"""

FLAGGED_AFTER_CHECKS = f"""
WITH updated AS ({UPDATED_REGISTER})
SELECT * FROM ({COMMON_CTES.replace("register_records", "updated")} SELECT * FROM flagged)
"""

OFFICER_WORKLISTS = f"""{COMMON_CTES}
SELECT selection_id, record_no, idsbr, nama_usaha, alamat_usaha, r.nmdesa, vflag_006
FROM dashboard_selections s JOIN anomalies r ON {selection_filter_sql(*FACETS)}
WHERE s.gc_username IS NOT NULL
"""

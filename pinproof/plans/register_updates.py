"""Incrementally update the stored register and flagged table from downloads and field checks.

Key the tables on ``idsbr`` so that an update reads and rewrites only the partitions containing the
affected businesses.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinproof.analysis.field_checks import latest_checks
from pinproof.analysis.flags import flag_register, filter_anomalies
from pinproof.analysis.register_quality import get_latest_records
from pinproof.functions.sql import quoted
from pinproof.operators.containment import BoundaryMap
from pinproof.operators.ordering import first_per_group
from pinproof.operators.relational import join_lookup
from pinproof.sources.downloads import extract_download_records, read_downloads
from pinproof.storage.bucketed import Bucketed, attach
from pinproof.storage.partitioned import HashedTable
from pinproof.storage.scratch import MaterializedTable, release, store
from pinproof.storage.tables import VersionedTable
from pinproof.vocabulary import CHECK_COLUMNS, IS_OUTSIDE, REGISTER_COLUMNS


def initialize_register(register: HashedTable, records: DataFrame) -> MaterializedTable:
    """Write a new table version with the latest of the numbered ``records`` for each business."""
    latest_records = store(get_latest_records(records).select(*REGISTER_COLUMNS)).table
    new_version = register.replace(latest_records)
    release(latest_records)
    return new_version


def read_download(
    spark: SparkSession, folder: str, arrival_times: DataFrame | None = None
) -> DataFrame:
    """Read the records in a download folder, each with its file's arrival time.

    Copying files loses their timestamps, so ``arrival_times`` (``file_name``, ``modified_at``) can
    supply the original ones.
    """
    records = extract_download_records(read_downloads(spark, folder))
    if arrival_times is None:
        return records
    file_timestamps = arrival_times.select("file_name", "modified_at")
    return join_lookup(records.drop("modified_at"), file_timestamps, ["file_name"])


def newest_records(download: DataFrame) -> DataFrame:
    """Return the latest record per business, by arrival time, file name and position in file."""
    order_by = "modified_at DESC, file_name DESC, record_pos DESC"
    records_with_id = download.filter("idsbr IS NOT NULL")
    return first_per_group(records_with_id, ["idsbr"], order_by).select(
        *REGISTER_COLUMNS
    )


def _join_old_and_new(current: DataFrame, incoming: DataFrame, how: str) -> DataFrame:
    record_sql = f"struct({', '.join(REGISTER_COLUMNS)})"
    return current.selectExpr(
        "idsbr", f"{record_sql} AS old", "struct(*) AS stored"
    ).join(incoming.selectExpr("idsbr", f"{record_sql} AS new"), "idsbr", how)


def merge_download(
    register: HashedTable, download: DataFrame, rejects: VersionedTable
) -> DataFrame:
    """Upsert one full record per business and return the new table version.

    The ``outcome`` column holds the merge result: 'inserted', 'updated', 'unchanged', or 'kept'
    for a business absent from the download. Records without an id go to ``rejects``. Extra
    table columns keep their stored values and are null for inserted businesses.
    """
    download = store(download).table
    rejects.replace(download.filter("idsbr IS NULL"))

    def upsert(current: DataFrame) -> DataFrame:
        extra_columns = (
            f"stored.{quoted(name)}" for name in current.drop(*REGISTER_COLUMNS).columns
        )
        return _join_old_and_new(current, newest_records(download), "full").selectExpr(
            *extra_columns,
            "inline(array(coalesce(new, old)))",
            """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
                    WHEN old <=> new THEN 'unchanged' ELSE 'updated' END AS outcome""",
        )

    merged, unaffected = register.update(download.select("idsbr").dropna(), upsert)
    merged = merged.select(*REGISTER_COLUMNS, "outcome")
    return merged.union(unaffected.selectExpr(*REGISTER_COLUMNS, "'kept'"))


def field_changes(current: DataFrame, download: DataFrame) -> DataFrame:
    """Return the old and new value of each field that merging the download would change."""
    stack_args = ", ".join(
        f"'{name}', old.{name}, new.{name}" for name in REGISTER_COLUMNS
    )
    return (
        _join_old_and_new(current, newest_records(download), "inner")
        .selectExpr(
            "idsbr",
            f"stack({len(REGISTER_COLUMNS)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
    )


def with_latest_checks[Rows: (DataFrame, Bucketed)](
    register: Rows, checks: DataFrame
) -> Rows:
    """Update each record from its business's latest check and add a ``was_updated`` column.

    Bucketing by ``idsbr`` is preserved, so a bucketed register can be flagged without a shuffle.
    """
    latest = latest_checks(checks).selectExpr(
        "idsbr",
        f"struct(string(check_id) AS gcid, {', '.join(CHECK_COLUMNS)}) AS latest",
    )
    updates = {
        name: F.expr(f"IF(latest IS NULL, {name}, latest.{name})")
        for name in ("gcid", *CHECK_COLUMNS)
    }
    updates["was_updated"] = F.expr("latest IS NOT NULL")
    joined = attach(register, latest, "idsbr")
    return joined.transform(lambda df: df.withColumns(updates).drop("latest"))


def apply_checks(
    register: HashedTable, checks: DataFrame, rejects: VersionedTable
) -> DataFrame:
    """Apply the checks to the stored register and return it. Unmatched checks go to ``rejects``."""

    def apply_updates(current: DataFrame) -> DataFrame:
        existing_ids = current.select("idsbr").dropna().distinct()
        rejects.replace(join_lookup(checks, existing_ids, ["idsbr"], "anti"))
        return with_latest_checks(current, checks)

    updated, unaffected = register.update(
        checks.select("idsbr").dropna(), apply_updates
    )
    return updated.union(unaffected.withColumn("was_updated", F.lit(False)))


def refresh_flagged(
    flagged: HashedTable,
    register: DataFrame | Bucketed,
    checks: DataFrame,
    boundaries: BoundaryMap,
) -> DataFrame:
    """Recompute flags only for businesses with new checks and return the new table version.

    Flags are computed independently per id, so this matches a full non-strict run. If the
    register and the flagged table have the same bucketing, neither is shuffled.
    """
    affected_ids = store(checks.select("idsbr").dropna().distinct()).table
    is_bucketed = isinstance(register, Bucketed)
    is_copartitioned = is_bucketed and flagged.buckets() == register.buckets
    if not is_bucketed:
        register = join_lookup(register, affected_ids, ["idsbr"], "semi")
    updated = with_latest_checks(register, checks).transform(
        lambda df: df.filter("was_updated").drop("was_updated")
    )
    reflagged = flag_register(updated, boundaries, strict=False)

    def replace_affected_rows(current: DataFrame) -> DataFrame:
        if is_copartitioned:
            return (
                register.alike(current)
                .without(affected_ids)
                .rows.unionByName(reflagged)
            )
        return join_lookup(current, affected_ids, ["idsbr"], "anti").unionByName(
            reflagged
        )

    flagged.update(affected_ids, replace_affected_rows, rebalance=not is_copartitioned)
    return flagged.read()


def anomaly_trends(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two flagged tables and classify each anomaly as 'new', 'resolved' or 'open'."""

    def get_anomaly_states(flagged: DataFrame, state_column: str) -> DataFrame:
        state_sql = f"IF({IS_OUTSIDE}, 'outside', 'invalid') AS {state_column}"
        return filter_anomalies(flagged).selectExpr(
            "record_no", "idsbr", "kdkab", state_sql
        )

    return (
        get_anomaly_states(before, "old_state")
        .unionByName(get_anomaly_states(after, "new_state"), allowMissingColumns=True)
        .groupBy("record_no", "idsbr", "kdkab")
        .agg(
            F.expr("coalesce(max(old_state), 'ok') AS old_state"),
            F.expr("coalesce(max(new_state), 'ok') AS new_state"),
        )
        .selectExpr(
            "*",
            """CASE WHEN old_state = 'ok' THEN 'new' WHEN new_state = 'ok' THEN 'resolved'
                    ELSE 'open' END AS trend""",
        )
    )

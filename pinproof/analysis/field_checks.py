"""Analysis of check events from field devices, which may be late, out of order or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.functions.coordinates import (
    HAS_POSITION,
    IS_IN_COORDINATE_RANGE,
    great_circle_distance_sql,
    with_position,
)
from pinproof.functions.times import time_bucket_sql, seconds_between_sql
from pinproof.operators.containment import BoundaryMap
from pinproof.operators.ordering import first_per_group, with_sequence
from pinproof.operators.relational import join_lookup
from pinproof.storage.scratch import checkpoint
from pinproof.vocabulary import (
    CONFORMING,
    FLAG,
    HAS_OFFICER,
    INVALID,
    IS_ANOMALY,
    IS_CHECKABLE,
    IS_FOUND,
    OUTSIDE,
)


def latest_checks(checks: DataFrame) -> DataFrame:
    """Return the latest check per business by device time, then id. Null times rank as earliest."""
    checks_with_id = checks.filter("idsbr IS NOT NULL")
    return first_per_group(
        checks_with_id, ["idsbr"], "checked_at DESC NULLS LAST, check_id DESC"
    )


def flag_checks(checks: DataFrame, boundaries: BoundaryMap) -> DataFrame:
    """Flag each distinct check independently and add the lowest ``feature_no`` that contains it."""
    points = with_position(
        checks,
        f"IF({IS_CHECKABLE}, longitude_gc, NULL)",
        f"IF({IS_CHECKABLE}, latitude_gc, NULL)",
    )
    flag_sql = f"""
        CASE WHEN inside THEN '{CONFORMING}' WHEN {IS_CHECKABLE} THEN '{OUTSIDE}'
             WHEN {IS_FOUND} THEN '{INVALID}' ELSE '{CONFORMING}' END
    """
    flagged = boundaries.locate(points, "feature_no").withColumn(FLAG, F.expr(flag_sql))
    return first_per_group(flagged, ["check_id"], "feature_no").drop(
        "lon", "lat", "inside"
    )


def compute_resolution_times(checks: DataFrame, boundaries: BoundaryMap) -> DataFrame:
    """Compute the time to final resolution for each business with an anomalous check.

    The interval runs from the first anomalous check to the check after the last anomalous one.
    ``fixed_at`` is null until that check exists. Checks without a device time are ignored.
    """
    timestamped_checks = checks.dropna(subset=["idsbr", "checked_at"])
    flagged = checkpoint(
        flag_checks(timestamped_checks, boundaries.merging_copies()).selectExpr(
            "idsbr", "struct(checked_at, check_id) AS moment", f"{IS_ANOMALY} AS is_bad"
        )
    )
    anomaly_stats = (
        flagged.filter("is_bad")
        .groupBy("idsbr")
        .agg(
            F.expr("count(*) AS bad_checks"),
            F.expr("min(moment.checked_at) AS opened_at"),
            F.expr("max(moment) AS last_bad"),
        )
    )
    return (
        join_lookup(flagged, anomaly_stats, ["idsbr"], "inner")
        .groupBy("idsbr", "bad_checks", "opened_at")
        .agg(F.expr("min(IF(moment > last_bad, moment.checked_at, NULL)) AS fixed_at"))
        .withColumn(
            "hours_open",
            F.expr(f"{seconds_between_sql('opened_at', 'fixed_at')} / 3600"),
        )
    )


def screen_locations(
    checks: DataFrame, boundaries: BoundaryMap, tolerance: float = 2e-4
) -> DataFrame:
    """Test whether each check is inside the map; approximate within ``tolerance`` of a boundary."""
    points = with_position(checks).filter(HAS_POSITION).select("check_id", "lon", "lat")
    return (
        boundaries.merging_copies("feature_no")
        .coarsened(tolerance)
        .locate(points, "feature_no")
        .groupBy("check_id")
        .agg(
            F.expr("bool_or(inside) AS inside"), F.expr("min(feature_no) AS feature_no")
        )
    )


def build_check_history(checks: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each business's check result and position status."""
    order_cols = ["checked_at", "check_id"]
    tracked_cols = ["gcs_result", "latlong_status_gc"]
    visits = checks.dropna(subset=["idsbr", "checked_at"]).select(
        "idsbr", *order_cols, *tracked_cols
    )
    changes = (
        with_sequence(
            checkpoint(visits.distinct()), ["idsbr"], order_cols, carry=tracked_cols
        )
        .filter(f"NOT previous <=> struct({', '.join(tracked_cols)})")
        .selectExpr(
            "idsbr",
            *tracked_cols,
            "checked_at",
            "place AS visit_no",
            "group_size AS visits",
        )
    )
    versions = with_sequence(
        checkpoint(changes), ["idsbr"], ["visit_no"], ["checked_at", "visit_no"]
    )
    return versions.selectExpr(
        "idsbr",
        "int(place) AS version_no",
        *tracked_cols,
        "checked_at AS valid_from",
        "following.checked_at AS valid_to",
        "coalesce(following.visit_no, visits + 1) - visit_no AS checks",
    )


def compute_officer_moves(checks: DataFrame) -> DataFrame:
    """Compute ``distance_m`` and ``seconds`` between each officer's consecutive valid positions."""
    valid_checks = checks.filter(
        f"checked_at IS NOT NULL AND {HAS_OFFICER} AND latlong_status_gc = 'valid'"
    )
    point_cols = ["checked_at", "check_id", "lon", "lat"]
    points = (
        with_position(valid_checks)
        .filter(IS_IN_COORDINATE_RANGE)
        .select("gc_username", *point_cols)
        .distinct()
    )
    return (
        with_sequence(
            checkpoint(points),
            ["gc_username"],
            ["checked_at", "check_id"],
            carry=point_cols,
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            "check_id",
            "gc_username",
            "previous.check_id AS previous_check_id",
            f"{great_circle_distance_sql('previous.')} AS distance_m",
            f"{seconds_between_sql('previous.checked_at', 'checked_at')} AS seconds",
        )
    )


def is_impossible_travel_sql(
    min_distance_m: float = 1000.0, max_speed: float = 30.0
) -> str:
    """Return a SQL predicate for moves too far to be GPS noise and above ``max_speed`` (m/s)."""
    return f"(distance_m > {min_distance_m}D AND distance_m > {max_speed}D * seconds)"


def find_conflicting_checks(
    found_checks: DataFrame, other_checks: DataFrame, window_seconds: int
) -> DataFrame:
    """Return check pairs within the window where one officer found a business and another did not.

    Found checks are first deduplicated to visits (business, time bucket, officer). Only visits
    close in time to another officer's check are expanded into check pairs, so the cost scales
    with the number of alerts, regardless of how often one officer checks the same business.
    """
    # With half-window buckets, checks in the same or adjacent buckets are always within the window.
    bucket_sql = time_bucket_sql("checked_at", -(-window_seconds // 2))
    found_checks = found_checks.filter(IS_FOUND).selectExpr(
        "idsbr",
        f"{bucket_sql} AS found_bucket",
        "gc_username AS found_by",
        "check_id AS found_check_id",
        "checked_at AS found_at",
    )
    other_checks = other_checks.filter(f"NOT {IS_FOUND}").selectExpr(
        "idsbr",
        f"{bucket_sql} AS other_bucket",
        "gc_username AS other_by",
        "check_id AS other_check_id",
        "checked_at AS other_at",
        "gcs_result AS other_result",
    )
    visit_keys = ["idsbr", "found_bucket", "found_by"]
    candidates = (
        found_checks.select(*visit_keys)
        .distinct()
        .selectExpr(
            "*", "explode(sequence(found_bucket - 2, found_bucket + 2)) AS other_bucket"
        )
        .join(other_checks, ["idsbr", "other_bucket"])
        .filter("found_by != other_by")
    )
    return (
        candidates.join(found_checks, visit_keys)
        .filter(
            f"abs({seconds_between_sql('found_at', 'other_at')}) <= {window_seconds}"
        )
        .select(
            "found_check_id",
            "other_check_id",
            "idsbr",
            "found_by",
            "other_by",
            "other_result",
        )
    )

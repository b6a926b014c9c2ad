"""Validate positions against the boundary map, diagnose unmatched points and suggest repairs."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinproof.analysis.flags import get_checked_points, filter_mappable
from pinproof.functions.coordinates import (
    HAS_POSITION,
    IS_IN_COORDINATE_RANGE,
    great_circle_distance_sql,
    with_position,
    with_registered_position,
)
from pinproof.functions.geometry import SHAPE_DIGEST
from pinproof.functions.text import area_code_sql
from pinproof.operators.containment import BoundaryMap
from pinproof.operators.ordering import first_per_group
from pinproof.operators.relational import join_lookup
from pinproof.storage.scratch import checkpoint
from pinproof.vocabulary import (
    AREA_CODES,
    AREA_NAMES,
    HAS_OFFICER,
    IS_CHECKABLE,
    IS_FOUND,
    IS_REGISTERED_VALID,
)

# Distances in degrees that differ by less than this are treated as equal.
_TOLERANCE = 1e-9
_MAX_DECIMAL_SHIFT = 15
_OFFICER_COUNT = "count(DISTINCT nullif(gc_username, ''))"


def compare_declared_areas(
    register: DataFrame, boundaries: BoundaryMap, *extra_cols: str
) -> DataFrame:
    """Compare each checkable record's declared area with the area containing its position.

    ``agreement`` is 'village', 'district', 'regency', 'other_regency' or 'outside'. Where features
    overlap, ``found_iddesa`` comes from the best match. The area codes, the position and
    ``extra_cols`` are passed through.
    """
    mismatch_cases = (
        f"WHEN NOT coalesce({code} = {area_code_sql(code)}, false) THEN {matched_levels}"
        for matched_levels, code in enumerate(AREA_CODES)
    )
    levels_sql = (
        f"CASE WHEN idsls IS NULL THEN -1 {' '.join(mismatch_cases)} ELSE 3 END"
    )
    agreement_sql = (
        "elt(levels + 2, 'outside', 'other_regency', 'regency', 'district', 'village')"
    )
    points = get_checked_points(register, "record_no", *AREA_CODES, *extra_cols)
    located = _with_candidate_ids(points, boundaries).withColumn(
        "levels", F.expr(levels_sql)
    )
    return (
        first_per_group(located, ["record_no"], "levels DESC, idsls")
        .selectExpr(
            "*",
            f"{agreement_sql} AS agreement",
            f"{area_code_sql('iddesa')} AS found_iddesa",
        )
        .drop("inside", "idsls", "levels")
    )


def _with_candidate_ids(points: DataFrame, boundaries: BoundaryMap) -> DataFrame:
    """Join each point to the ``idsls`` of containing features, always including the best match."""
    if not boundaries.has_many_copies:
        return boundaries.locate(points, "idsls")

    def explode_prefixes(codes: Iterable[str]) -> Column:
        prefixes_sql = (
            f"transform(sequence(0, 3), n -> slice(array({', '.join(codes)}), 1, n))"
        )
        return F.expr(f"explode({prefixes_sql}) AS codes")

    # Join points to deduplicated geometries, then look up each geometry's minimum id for every
    # prefix of the point's area codes.
    shape_sql = f"{SHAPE_DIGEST} AS shape"
    min_ids = (
        boundaries.features.selectExpr(shape_sql, "idsls")
        .select("*", explode_prefixes(map(area_code_sql, AREA_CODES)))
        .groupBy("shape", "codes")
        .agg(F.expr("min(idsls) AS idsls"))
    )
    located = (
        boundaries.merging_copies()
        .locate(points, shape_sql)
        .select("*", explode_prefixes(AREA_CODES))
    )
    return join_lookup(located, min_ids, ["shape", "codes"]).drop("shape", "codes")


def build_regency_matrix(register: DataFrame, boundaries: BoundaryMap) -> DataFrame:
    """Count checked positions by declared regency and containing regency."""
    return (
        compare_declared_areas(register, boundaries, "gc_username")
        .groupBy(
            F.expr("kdkab AS declared_kdkab"),
            F.expr(f"{area_code_sql('kdkab', 'found_iddesa')} AS found_kdkab"),
        )
        .agg(F.expr("count(*) AS records"), F.expr(f"{_OFFICER_COUNT} AS officers"))
        .selectExpr(
            "*", "records / sum(records) OVER (PARTITION BY declared_kdkab) AS share"
        )
    )


def _filter_outside_points(points: DataFrame, boundaries: BoundaryMap) -> DataFrame:
    return boundaries.locate(points).filter("NOT inside").drop("inside")


def classify_outside_points(register: DataFrame, boundaries: BoundaryMap) -> DataFrame:
    """Classify checked positions outside the map to separate map errors from officer errors."""
    boundaries = boundaries.merging_copies()
    outside_points = checkpoint(
        _filter_outside_points(get_checked_points(register, "record_no"), boundaries)
    )
    distinct_coords = (
        outside_points.filter(IS_IN_COORDINATE_RANGE).select("lon", "lat").distinct()
    )
    on_border = boundaries.near_borders(distinct_coords, _TOLERANCE).selectExpr(
        "lon", "lat", "true AS border"
    )
    in_hole = (
        boundaries.without_holes()
        .locate(distinct_coords, how="inner")
        .selectExpr("lon", "lat", "false")
    )
    map_errors = (
        on_border.union(in_hole)
        .groupBy("lon", "lat")
        .agg(F.expr("max(border) AS border"))
    )
    return join_lookup(outside_points, map_errors, ["lon", "lat"]).selectExpr(
        "record_no",
        f"""CASE WHEN NOT {HAS_POSITION} THEN 'no_position' WHEN NOT {IS_IN_COORDINATE_RANGE} THEN 'off_globe'
                 WHEN lon = 0 AND lat = 0 THEN 'zero' WHEN border THEN 'on_border'
                 WHEN NOT border THEN 'in_hole' ELSE 'unmapped' END AS reason""",
    )


def find_nearest_boundaries(
    register: DataFrame, boundaries: BoundaryMap, radius: float = 0.02
) -> DataFrame:
    """Find the nearest feature within ``radius`` degrees of checked positions outside the map."""
    boundaries = boundaries.merging_copies("feature_no")
    points = get_checked_points(register, "record_no").filter(HAS_POSITION)
    outside_points = checkpoint(_filter_outside_points(points, boundaries))
    distinct_coords = outside_points.select("lon", "lat").distinct()
    candidates = (
        boundaries.near_borders(
            distinct_coords, radius + _TOLERANCE, "feature_no", "idsls"
        )
        .selectExpr("*", "min(distance) OVER (PARTITION BY lon, lat) AS shortest")
        .filter(f"shortest <= {radius}D AND distance <= shortest + {_TOLERANCE}D")
    )
    nearest_features = first_per_group(candidates, ["lon", "lat"], "feature_no")
    return join_lookup(outside_points, nearest_features, ["lon", "lat"]).selectExpr(
        "record_no",
        "feature_no",
        f"{area_code_sql('iddesa')} AS iddesa",
        f"IF(shortest < {_TOLERANCE}D, 0D, shortest) AS distance_deg",
    )


def suggest_coordinate_repairs(
    register: DataFrame, boundaries: BoundaryMap
) -> DataFrame:
    """For found businesses outside the map, suggest the first typo fix that moves them inside."""
    repairs = [
        ("latitude_sign", "lon", "-lat"),
        ("swap", "lat", "lon"),
        *(
            ("decimal_point", f"lon / 1e{k}", f"lat / 1e{k}")
            for k in range(1, _MAX_DECIMAL_SHIFT + 1)
        ),
        ("none", "double(NULL)", "double(NULL)"),
    ]
    stack_args = ", ".join(
        f"{n}, '{name}', {lon}, {lat}" for n, (name, lon, lat) in enumerate(repairs)
    )
    boundaries = boundaries.merging_copies("feature_no")
    points = filter_mappable(register.filter(IS_FOUND)).select(
        "record_no", "lon", "lat"
    )
    candidates = _filter_outside_points(points, boundaries).selectExpr(
        "record_no",
        f"stack({len(repairs)}, {stack_args}) AS (try_no, repair, lon, lat)",
    )
    matches = boundaries.locate(candidates, "feature_no").filter(
        "inside OR repair = 'none'"
    )
    return first_per_group(matches, ["record_no"], "try_no, feature_no").selectExpr(
        "record_no", "repair", "lon AS new_lon", "lat AS new_lat", "feature_no"
    )


def _unpivot_positions(register: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each record's checked and registered positions into two rows with a ``status``."""
    stacked = register.selectExpr(
        *columns,
        """stack(2, true, latlong_status_gc, longitude_gc, latitude_gc,
                    false, latlong_status, longitude, latitude) AS (from_check, status, x, y)""",
    )
    return with_position(stacked, "x", "y").drop("x", "y")


def fill_missing_areas(register: DataFrame, boundaries: BoundaryMap) -> DataFrame:
    """Return records with a blank area code or name, filled from the containing feature.

    A valid checked position takes precedence over a valid registered one. Non-blank values are
    never overwritten.
    """
    fill_exprs = {code: area_code_sql(code) for code in AREA_CODES}
    fill_exprs |= {name: f"names.{name}" for name in AREA_NAMES}
    incomplete = register.filter(
        " OR ".join(f"coalesce({name}, '') = ''" for name in fill_exprs)
    )
    located = (
        boundaries.merging_copies("idsls IS NULL", "feature_no")
        .locate(
            _unpivot_positions(incomplete, "record_no", *fill_exprs),
            "feature_no",
            "idsls",
            f"struct({', '.join(AREA_NAMES)}) AS names",
        )
        .withColumn("usable", F.expr("idsls IS NOT NULL AND status <=> 'valid'"))
    )
    best_matches = first_per_group(
        located, ["record_no"], "usable DESC, from_check DESC, feature_no"
    )
    return best_matches.selectExpr(
        "record_no",
        "IF(usable, IF(from_check, 'check', 'register'), 'none') AS located_by",
        *(
            f"IF(usable AND coalesce({name}, '') = '', {value}, {name}) AS {name}"
            for name, value in fill_exprs.items()
        ),
    )


def audit_registered_positions(
    register: DataFrame, boundaries: BoundaryMap
) -> DataFrame:
    """Compare point-in-polygon results for registered and checked positions per regency."""
    state_sql = f"CASE WHEN inside THEN 3 WHEN {HAS_POSITION} THEN 2 ELSE 1 END"
    return (
        boundaries.merging_copies("feature_no")
        .locate(_unpivot_positions(register, "record_no", "kdkab"), "feature_no")
        .selectExpr(
            "record_no", "kdkab", "feature_no", "from_check", f"{state_sql} AS state"
        )
        .repartition("record_no")
        .groupBy("record_no", "kdkab", "feature_no")
        .agg(
            F.expr("max(IF(from_check, 0, state)) AS registered"),
            F.expr("max(IF(from_check, state, 0)) AS checked"),
        )
        .groupBy("record_no", "kdkab")
        .agg(
            F.expr(
                "elt(max(registered), 'none', 'outside', 'inside') AS registered_state"
            ),
            F.expr("elt(max(checked), 'none', 'outside', 'inside') AS checked_state"),
            F.expr("bool_or(registered = 3 AND checked = 3) AS together"),
        )
        .groupBy("kdkab", "registered_state", "checked_state")
        .agg(
            F.expr("count(*) AS records"), F.expr("count_if(together) AS same_feature")
        )
    )


def compute_boundary_coverage(
    register: DataFrame, boundaries: BoundaryMap
) -> DataFrame:
    """Count registered businesses, found businesses and distinct officers per feature."""
    points = _unpivot_positions(register, "gcs_result", "gc_username").filter(
        f"status = 'valid' AND (NOT from_check OR {IS_FOUND})"
    )
    counts = (
        boundaries.merging_copies("feature_no")
        .locate(points, "feature_no", how="inner")
        .groupBy("feature_no")
        .agg(
            F.expr("count_if(NOT from_check) AS registered"),
            F.expr("count_if(from_check) AS found"),
            F.expr(
                "count(DISTINCT IF(from_check, nullif(gc_username, ''), NULL)) AS officers"
            ),
        )
    )
    count_cols = ["registered", "found", "officers"]
    features = boundaries.features.selectExpr(
        "feature_no", "idsls", f"{SHAPE_DIGEST} AS shape"
    )
    shape_counts = (
        counts.join(features, "feature_no").select("shape", *count_cols).distinct()
    )
    return (
        join_lookup(features, shape_counts, ["shape"])
        .drop("shape")
        .fillna(0, count_cols)
    )


def compute_position_shifts(register: DataFrame) -> DataFrame:
    """Compute the distance in metres between the registered and checked positions."""
    both_valid = register.filter(f"{IS_CHECKABLE} AND {IS_REGISTERED_VALID}")
    checked = with_position(both_valid).filter(IS_IN_COORDINATE_RANGE)
    return (
        with_registered_position(
            checked.withColumnsRenamed({"lon": "gc_lon", "lat": "gc_lat"})
        )
        .filter(IS_IN_COORDINATE_RANGE)
        .selectExpr(
            "record_no",
            "kdkab",
            "gc_username",
            f"{great_circle_distance_sql('gc_')} AS shift_m",
        )
    )


def compute_shift_quantiles(register: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p90 and p99 position shifts per regency, with a rank error of 1/accuracy."""
    return (
        compute_position_shifts(register)
        .groupBy("kdkab")
        .agg(
            F.expr("count(*) AS records"),
            F.expr(
                f"approx_percentile(shift_m, array(0.5, 0.9, 0.99), {accuracy}) AS shifts"
            ),
        )
        .selectExpr(
            "kdkab",
            "records",
            "shifts[0] AS p50_m",
            "shifts[1] AS p90_m",
            "shifts[2] AS p99_m",
        )
    )


def find_shared_positions(register: DataFrame, min_businesses: int = 3) -> DataFrame:
    """Find positions shared by many businesses, a sign of default map pins or off-site checks."""
    found = filter_mappable(register.filter(IS_FOUND))
    shared_positions = (
        found.groupBy("lon", "lat")
        .agg(
            F.expr("count(DISTINCT idsbr) AS businesses"), F.expr("count(*) AS records")
        )
        .filter(f"businesses >= {min_businesses}")
    )
    officer_stats = (
        found.filter(HAS_OFFICER)
        .groupBy("lon", "lat", "gc_username")
        .agg(F.expr("count(*) AS visits"))
        .groupBy("lon", "lat")
        .agg(
            F.expr("count(*) AS officers"),
            F.expr("min_by(gc_username, struct(-visits, gc_username)) AS top_officer"),
        )
    )
    return shared_positions.join(officer_stats, ["lon", "lat"], "left").fillna(
        0, ["officers"]
    )

"""Spatial analysis of businesses: landmarks, duplicates, hotspots, centres and work zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.analysis.flags import get_checked_points
from pinproof.functions.coordinates import (
    IS_IN_COORDINATE_RANGE,
    with_position,
    with_registered_position,
)
from pinproof.functions.text import (
    normalise_business_name,
    one_edit_apart_sql,
    one_edit_signatures_sql,
)
from pinproof.operators.components import link_rows_by_key, with_component
from pinproof.operators.density import find_dense_clusters
from pinproof.operators.median import geometric_medians
from pinproof.operators.ordering import top_per_group
from pinproof.operators.proximity import (
    SimilarityRule,
    find_nearest_candidates,
    proximity_links,
)
from pinproof.operators.relational import join_lookup
from pinproof.operators.zoning import build_compact_zones
from pinproof.storage.scratch import checkpoint
from pinproof.vocabulary import IS_REGISTERED_VALID, IS_UNCHECKED


def _get_registered_points(register: DataFrame) -> DataFrame:
    return with_registered_position(register.filter(IS_REGISTERED_VALID)).filter(
        IS_IN_COORDINATE_RANGE
    )


def find_nearest_landmarks(
    register: DataFrame, radius_m: float = 250.0, k: int = 3
) -> DataFrame:
    """For each unchecked business, return the ``k`` nearest businesses already found by officers.

    Distances are compared at millimetre precision, with ties broken by lowest record number.
    """
    coord_cols = ["lon", "lat"]
    targets = _get_registered_points(register.filter(IS_UNCHECKED)).select(
        "record_no", *coord_cols
    )
    checked_points = get_checked_points(register, "record_no").filter(
        IS_IN_COORDINATE_RANGE
    )
    # Among landmarks with identical coordinates, only the k lowest record numbers can be selected.
    landmarks = top_per_group(checked_points, coord_cols, "record_no", k).drop("place")
    candidates = find_nearest_candidates(
        targets.select(*coord_cols).distinct(), landmarks, radius_m, k
    )
    nearest = top_per_group(
        candidates.selectExpr(
            *coord_cols, "match_record_no AS landmark_no", "distance_m"
        ),
        coord_cols,
        "floor(distance_m * 1000 + 0.5), landmark_no",
        k,
    )
    return join_lookup(targets, nearest, coord_cols, "inner").select(
        "record_no", "place", "landmark_no", "distance_m"
    )


def find_duplicate_groups(register: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """Group duplicate records by business id, or by fuzzy name match within ``radius_m``."""
    named_points = checkpoint(
        _get_registered_points(register)
        .select(
            "record_no",
            "lon",
            "lat",
            normalise_business_name("nama_usaha").alias("label"),
        )
        .filter("label != ''")
    )
    sites = named_points.groupBy("lon", "lat", "label").agg(
        F.expr("min(record_no) AS id")
    )
    edges = (
        link_rows_by_key(register.filter("idsbr IS NOT NULL"), "record_no", "idsbr")
        .union(link_rows_by_key(named_points, "record_no", "lon", "lat", "label"))
        .union(
            proximity_links(
                sites,
                radius_m,
                SimilarityRule(one_edit_apart_sql, one_edit_signatures_sql),
            )
        )
    )
    records = with_component(register.select("record_no"), "record_no", edges)
    group_sizes = records.groupBy("component").agg(F.expr("count(*) AS group_size"))
    return join_lookup(records, group_sizes, ["component"]).selectExpr(
        "record_no", "component AS group_no", "group_size"
    )


def find_anomaly_hotspots(
    anomalous_records: DataFrame, radius_m: float = 100.0, min_records: int = 5
) -> DataFrame:
    """Find dense clusters of anomalies, which indicate missing map coverage or a faulty device."""
    points = with_position(anomalous_records).filter(IS_IN_COORDINATE_RANGE)
    clustered = find_dense_clusters(
        points.selectExpr("record_no AS id", "lon", "lat"), radius_m, min_records
    )
    return clustered.selectExpr(
        "id AS record_no", "point_type", "cluster AS hotspot_no"
    )


def compute_village_centres(register: DataFrame) -> DataFrame:
    """Compute the geometric median of each village's found businesses, for outlier robustness."""
    points = get_checked_points(register.filter("kode_wilayah != ''"), "kode_wilayah")
    return geometric_medians(points.filter(IS_IN_COORDINATE_RANGE), "kode_wilayah")


def assign_work_zones(register: DataFrame, zone_size: int = 100) -> DataFrame:
    """Split each regency's unchecked businesses into compact zones for assignment to officers."""
    unchecked = _get_registered_points(
        register.filter(f"{IS_UNCHECKED} AND kdkab != ''")
    )
    points = checkpoint(
        unchecked.selectExpr("record_no AS id", "kdkab AS area", "lon", "lat")
    )
    return build_compact_zones(points, zone_size).selectExpr(
        "id AS record_no",
        "area AS kdkab",
        "int(zone) AS zone_no",
        "centre_lon",
        "centre_lat",
    )

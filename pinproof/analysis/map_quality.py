"""Geometry validation, repair and topology analysis for the boundary map.

``shapes`` are boundary features with parsed ``polygons``, as returned by ``with_polygons``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.analysis.flags import get_checked_points
from pinproof.analysis.locations import compare_declared_areas
from pinproof.functions.geometry import (
    EDGE_COLUMNS,
    multipolygon_json,
    segments_sql,
    vertex_count_sql,
)
from pinproof.functions.text import area_code_sql, village_id
from pinproof.operators.components import link_rows_by_key, with_component
from pinproof.operators.containment import BoundaryMap
from pinproof.operators.crossings import self_crossing
from pinproof.operators.hops import compute_hop_distances
from pinproof.operators.overlay import (
    dissolve,
    find_overlapping_pairs,
    with_shape_id,
    without_overlaps,
)
from pinproof.operators.relational import join_lookup
from pinproof.operators.simplify import simplify_polygons
from pinproof.storage.scratch import checkpoint
from pinproof.vocabulary import AREA_NAMES

_SEGMENTS = f"inline({segments_sql('flatten(polygons)')})"


def find_validity_errors(shapes: DataFrame) -> DataFrame:
    """Validate feature ids and rings, returning one row per feature and ``fault``."""
    shapes = checkpoint(shapes.select("feature_no", "idsls", "polygons"))
    rules = {
        "no_id": "coalesce(idsls, '') = ''",
        "no_geometry": "size(polygons) = 0",
        "open_ring": "exists(rings, ring -> NOT get(ring, 0) <=> get(ring, size(ring) - 1))",
        "short_ring": """exists(
            transform(rings, ring -> filter(ring, v -> v != ring[0])),
            rest -> NOT exists(rest, v -> v != rest[0]))""",
        "repeated_vertex": """exists(
            rings, ring -> size(filter(ring, (v, i) -> v <=> get(ring, i - 1))) > 0)""",
    }
    errors_sql = ", ".join(
        f"IF({condition}, '{error}', NULL)" for error, condition in rules.items()
    )
    row_errors = shapes.withColumn("rings", F.expr("flatten(polygons)")).selectExpr(
        "feature_no", f"explode(array({errors_sql})) AS fault"
    )
    duplicate_ids = (
        shapes.filter("idsls != ''").groupBy("idsls").count().filter("count > 1")
    )
    duplicates = join_lookup(shapes, duplicate_ids, ["idsls"], "semi")
    return (
        row_errors.dropna()
        .union(duplicates.selectExpr("feature_no", "'repeated_id'"))
        .union(
            self_crossing(shapes, "feature_no").selectExpr(
                "feature_no", "'self_crossing'"
            )
        )
    )


def repair_features(boundaries: BoundaryMap) -> DataFrame:
    """Build valid geometry covering the same area for each feature with invalid rings.

    ``repaired`` has closed rings with no self-intersections or repeated vertices, and is null
    for a feature with no area.
    """
    invalid_features = checkpoint(
        find_validity_errors(boundaries.features)
        .filter("fault NOT IN ('no_id', 'repeated_id', 'no_geometry')")
        .groupBy("feature_no")
        .agg(F.expr("array_join(sort_array(collect_set(fault)), ',') AS faults"))
    )
    to_repair = boundaries.with_features(
        boundaries.features.join(invalid_features, "feature_no", "semi")
    )
    repaired = dissolve(to_repair, "string(feature_no)").selectExpr(
        "bigint(region) AS feature_no", "area", "outline AS repaired"
    )
    return invalid_features.join(repaired, "feature_no", "left").fillna(0.0, ["area"])


def find_feature_overlaps(boundaries: BoundaryMap, min_area: float = 1e-9) -> DataFrame:
    """Find pairs of features that overlap by more than ``min_area`` square degrees."""
    villages = boundaries.features.select("feature_no", village_id())
    return (
        find_overlapping_pairs(boundaries, "feature_no", min_area)
        .join(villages.toDF("low", "village_a"), "low")
        .join(villages.toDF("high", "village_b"), "high")
        .selectExpr(
            "low AS feature_a",
            "high AS feature_b",
            "area AS overlap_area",
            "coalesce(village_a = village_b, false) AS same_village",
        )
    )


def resolve_overlaps(
    boundaries: BoundaryMap, register: DataFrame, min_area: float = 1e-12
) -> DataFrame:
    """Resolve overlaps by assigning each to the feature with the lowest ``feature_no``.

    Returns each feature's id and names, its remaining geometry as GeoJSON in ``resolved``, and its
    area and checked position count before and after. Later duplicates of a feature retain no
    geometry, and areas below ``min_area`` are treated as zero.
    """
    features = with_shape_id(boundaries, "feature_no")
    deduplicated_map = boundaries.with_features(features.filter("feature_no = shape"))
    coord_counts = get_checked_points(register).groupBy("lon", "lat").count()
    located = deduplicated_map.locate(coord_counts, "shape", how="inner")
    point_counts = (
        located.selectExpr(
            "*", "shape = min(shape) OVER (PARTITION BY lon, lat) AS is_first"
        )
        .groupBy("shape")
        .agg(F.expr("sum(count) AS held"), F.expr("sum(IF(is_first, count, 0)) AS won"))
    )
    resolved = without_overlaps(deduplicated_map, "shape").join(
        point_counts, "shape", "full"
    )
    has_remaining_area = f"feature_no = shape AND area >= {min_area}D"
    return join_lookup(features, resolved, ["shape"]).selectExpr(
        "feature_no",
        "idsls",
        *AREA_NAMES,
        f"IF(claimed >= {min_area}D, claimed, 0D) AS area_before",
        f"IF({has_remaining_area}, area, 0D) AS area_after",
        f"IF({has_remaining_area}, outline, NULL) AS resolved",
        "coalesce(held, 0) AS points_before",
        "IF(feature_no = shape, coalesce(won, 0), 0) AS points_after",
    )


def dissolve_by_village(boundaries: BoundaryMap) -> DataFrame:
    """Dissolve features into one ``outline`` per village, with its area and feature count."""
    counts = (
        boundaries.features.filter("idsls IS NOT NULL").groupBy(village_id()).count()
    )
    outlines = dissolve(boundaries, area_code_sql("iddesa")).withColumnRenamed(
        "region", "iddesa"
    )
    return counts.join(outlines, "iddesa", "left").selectExpr(
        "iddesa", "count AS features", "coalesce(area, 0D) AS area", "outline"
    )


def simplify_features(shapes: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Return features with ``simplified`` GeoJSON for the web map, and their vertex counts."""
    with_counts = shapes.withColumn(
        "vertices_before", F.expr(vertex_count_sql("polygons"))
    )
    return (
        simplify_polygons(with_counts, "feature_no", tolerance)
        .withColumn("vertices_after", F.expr(vertex_count_sql("polygons")))
        .withColumn("simplified", multipolygon_json("polygons"))
        .drop("polygons")
    )


def compute_village_adjacency(shapes: DataFrame) -> DataFrame:
    """Return adjacent village pairs with the count and total length of shared border segments."""
    segments = (
        shapes.filter("idsls IS NOT NULL")
        .selectExpr(f"{area_code_sql('iddesa')} AS iddesa_a", _SEGMENTS)
        .distinct()
    )
    return (
        segments.join(
            segments.withColumnRenamed("iddesa_a", "iddesa_b").hint("merge"),
            list(EDGE_COLUMNS),
        )
        .filter("iddesa_a < iddesa_b")
        .groupBy("iddesa_a", "iddesa_b")
        .agg(
            F.expr("count(*) AS segments"),
            F.expr("sum(hypot(x2 - x1, y2 - y1)) AS length_deg"),
        )
    )


def find_regency_components(shapes: DataFrame) -> DataFrame:
    """Assign each feature to a connected component within its regency.

    Small components indicate detached or miscoded features.
    """
    features = checkpoint(
        shapes.filter("idsls IS NOT NULL").selectExpr(
            "feature_no", f"{area_code_sql('idkab')} AS regency", "polygons"
        )
    )
    segments = features.selectExpr("feature_no", "regency", _SEGMENTS)
    edges = link_rows_by_key(segments, "feature_no", "regency", *EDGE_COLUMNS)
    labelled = with_component(features.drop("polygons"), "feature_no", edges)
    sizes = labelled.groupBy("regency", "component").agg(
        F.expr("count(*) AS fragment_size")
    )
    largest_components = sizes.groupBy("regency").agg(
        F.expr("min_by(component, struct(-fragment_size, component)) AS main")
    )
    components = join_lookup(sizes, largest_components, ["regency"])
    return join_lookup(labelled, components, ["regency", "component"]).selectExpr(
        "feature_no",
        "regency",
        "component AS fragment_no",
        "fragment_size",
        "component = main AS is_main",
    )


def count_hops_to_declared_regency(
    register: DataFrame, boundaries: BoundaryMap
) -> DataFrame:
    """Count village adjacency hops from positions in the wrong regency to the declared one."""
    mismatches = checkpoint(
        compare_declared_areas(register, boundaries)
        .filter("agreement = 'other_regency'")
        .select("record_no", "kdkab", "found_iddesa")
    )
    villages = boundaries.features.selectExpr(
        f"{area_code_sql('iddesa')} AS node", f"{area_code_sql('kdkab')} AS goal"
    ).distinct()
    targets = villages.join(
        mismatches.selectExpr("kdkab AS goal").distinct(), "goal", "semi"
    )
    edges = compute_village_adjacency(boundaries.features).selectExpr(
        "iddesa_a AS src", "iddesa_b AS dst"
    )
    hops = compute_hop_distances(edges, targets).toDF("found_iddesa", "kdkab", "hops")
    return join_lookup(mismatches, hops, ["found_iddesa", "kdkab"])

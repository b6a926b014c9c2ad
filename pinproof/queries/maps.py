"""Queries for boundary map validation, topology, version comparison and web export."""

from pyspark.sql import DataFrame, SparkSession

from pinproof.analysis import map_editions, map_quality
from pinproof.analysis.flags import anomalous_records
from pinproof.operators.containment import with_polygons
from pinproof.operators.overlay import find_enclosed_gaps
from pinproof.plans import web_map
from pinproof.queries.dataset import Dataset
from pinproof.sources.geojson import read_boundaries
from pinproof.storage import scratch
from pinproof.vocabulary import AREA_NAMES


def boundary_validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find features with invalid IDs or rings."""
    return map_quality.find_validity_errors(Dataset(spark, data_dir).shapes())


def repair_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the geometry of features with unclosed, degenerate or self-intersecting rings."""
    return map_quality.repair_features(Dataset(spark, data_dir).boundaries())


def boundary_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping neighbourhoods, which cause points to be double-counted."""
    return map_quality.find_feature_overlaps(Dataset(spark, data_dir).boundaries())


def resolve_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each overlap to the first feature that covers it and export the result as GeoJSON."""
    data = Dataset(spark, data_dir)
    path = f"{scratch.create_scratch_folder(spark)}/resolved.geojson"
    return web_map.export_resolved(data.boundaries(), data.register(), path).drop(
        *AREA_NAMES
    )


def boundary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enclosed gaps in the map, where correct positions get flagged as outside."""
    return find_enclosed_gaps(Dataset(spark, data_dir).boundaries(), min_area=1e-8)


def village_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of adjacent villages with the length of their shared border."""
    return map_quality.compute_village_adjacency(Dataset(spark, data_dir).shapes())


def regency_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each regency's features."""
    return map_quality.find_regency_components(Dataset(spark, data_dir).shapes())


def hops_to_declared_regency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count village adjacency hops from each misplaced position to its declared regency."""
    data = Dataset(spark, data_dir)
    return map_quality.count_hops_to_declared_regency(
        data.register(), data.boundaries()
    )


def dissolve_villages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve features into one geometry per village and export the result as GeoJSON."""
    path = f"{scratch.create_scratch_folder(spark)}/villages.geojson"
    return web_map.export_villages(Dataset(spark, data_dir).boundaries(), path)


def simplify_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify boundaries with a tolerance of about 10 metres and export the result as GeoJSON."""
    path = f"{scratch.create_scratch_folder(spark)}/boundaries.geojson"
    features = web_map.export_simplified(Dataset(spark, data_dir).shapes(), path)
    return features.select(
        "feature_no", "vertices_before", "vertices_after", "simplified"
    )


def export_vector_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export boundaries and anomalies as vector tiles and return the tile listing."""
    data = Dataset(spark, data_dir)
    output_dir = scratch.create_scratch_folder(spark)
    boundaries = data.boundaries()
    anomalies = anomalous_records(data.register(), boundaries)
    return web_map.export_tiles(boundaries, anomalies, output_dir, weight="copies")


def _read_revised_boundaries(data: Dataset) -> DataFrame:
    return with_polygons(read_boundaries(data.spark, data.unpacked("boundary_files")))


def boundary_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find neighbourhoods that were added, removed, renamed or redrawn in the revised map."""
    data = Dataset(spark, data_dir)
    return map_editions.diff_map_editions(data.shapes(), _read_revised_boundaries(data))


def map_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checked businesses that enter the map, leave it or change village after the revision."""
    data = Dataset(spark, data_dir)
    return map_editions.compute_revision_impact(
        data.register(), data.shapes(), _read_revised_boundaries(data)
    )

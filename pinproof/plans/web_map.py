"""Lightweight web map exports: village outlines, simplified boundaries and vector tiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.analysis.dashboard import POPUP_COLUMNS
from pinproof.analysis.flags import filter_mappable
from pinproof.analysis.map_quality import (
    resolve_overlaps,
    simplify_features,
    dissolve_by_village,
)
from pinproof.functions.geometry import parse_polygons
from pinproof.functions.text import area_code_sql
from pinproof.operators.containment import BoundaryMap
from pinproof.operators.overlay import dissolve
from pinproof.sinks.geojson import write_features
from pinproof.sinks.tile_format import COUNT_KEY
from pinproof.sinks.vector_tiles import (
    build_point_layer,
    build_polygon_layer,
    write_tiles,
)
from pinproof.storage import files
from pinproof.storage.scratch import checkpoint
from pinproof.vocabulary import AREA_NAMES, FACETS

_BOUNDARY_PROPERTIES = ("feature_no", "idsls", *AREA_NAMES)
_LAYERS = {
    "villages": ("iddesa", *AREA_NAMES),
    "boundaries": _BOUNDARY_PROPERTIES,
    "anomalies": (*POPUP_COLUMNS, *AREA_NAMES),
}


def export_villages(boundaries: BoundaryMap, path: str) -> DataFrame:
    """Write one outline per village to a GeoJSON file and return the outlines."""
    outlines = checkpoint(dissolve_by_village(boundaries))
    write_features(
        outlines, path, "villages", F.col("outline"), ("iddesa", "features", "area")
    )
    return outlines


def export_simplified(
    shapes: DataFrame, path: str, tolerance: float = 1e-4
) -> DataFrame:
    """Write the simplified boundaries to a GeoJSON file and return the features."""
    features = checkpoint(simplify_features(shapes, tolerance))
    write_features(
        features, path, "boundaries", F.col("simplified"), _BOUNDARY_PROPERTIES
    )
    return features


def export_resolved(
    boundaries: BoundaryMap, register: DataFrame, path: str
) -> DataFrame:
    """Assign each overlap to a single feature, write the map as GeoJSON and return the features."""
    features = checkpoint(resolve_overlaps(boundaries, register))
    write_features(
        features, path, "boundaries", F.col("resolved"), _BOUNDARY_PROPERTIES
    )
    return features


def export_tiles(
    boundaries: BoundaryMap,
    anomalies: DataFrame,
    folder: str,
    weight: str = "1",
    min_zoom: int = 7,
    boundary_zoom: int = 11,
    max_zoom: int = 14,
) -> DataFrame:
    """Write the map and the 'anomalies' layer as vector tiles and return the tile index.

    The 'boundaries' layer contains every feature at ``boundary_zoom`` and above. At lower zooms a
    neighbourhood is only a few pixels wide, so the 'villages' layer covers the same area with
    internal boundaries dissolved. The TileJSON metadata, ``tiles.json``, is written last.
    """
    zooms = range(min_zoom, max_zoom + 1)
    points = filter_mappable(anomalies)
    features = build_point_layer(
        points, "anomalies", _LAYERS["anomalies"], FACETS, zooms, weight
    )
    if low_zooms := zooms[: max(boundary_zoom - min_zoom, 0)]:
        villages = _dissolve_villages(boundaries)
        features = features.union(
            build_polygon_layer(villages, "villages", _LAYERS["villages"], low_zooms)
        )
    if high_zooms := zooms[len(low_zooms) :]:
        shapes = boundaries.features
        features = features.union(
            build_polygon_layer(shapes, "boundaries", _LAYERS["boundaries"], high_zooms)
        )
    tile_index = write_tiles(features, _LAYERS, folder)

    fields = {layer: dict.fromkeys(names, "String") for layer, names in _LAYERS.items()}
    fields["anomalies"][COUNT_KEY] = "Number"
    tilejson = {
        "tilejson": "3.0.0",
        "tiles": ["{z}/{x}/{y}.pbf"],
        "minzoom": min_zoom,
        "maxzoom": max_zoom,
        "vector_layers": [
            {"id": layer, "fields": schema} for layer, schema in fields.items()
        ],
    }
    files.write_json(
        f"{files.qualify_path(tile_index.sparkSession, folder)}/tiles.json", tilejson
    )
    return tile_index


def _dissolve_villages(boundaries: BoundaryMap) -> DataFrame:
    """Dissolve features by village code and the area names that the map filters on.

    Features without an id are not merged.
    """
    fallback_key_sql = "IF(idsls IS NULL, feature_no, NULL) AS alone"
    names_sql = ", ".join(AREA_NAMES)
    region_sql = f"to_json(struct({area_code_sql('iddesa')} AS iddesa, {names_sql}, {fallback_key_sql}))"
    properties = F.from_json(
        "region", ", ".join(f"{name} STRING" for name in _LAYERS["villages"])
    )
    return dissolve(boundaries, region_sql).select(
        F.inline(F.array(properties)), parse_polygons("outline").alias("polygons")
    )

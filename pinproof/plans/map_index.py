"""Index a boundary map once so downstream jobs do not have to read or parse its GeoJSON."""

from pyspark.sql import DataFrame, SparkSession

from pinproof.operators.cell_index import TILE_CELLS
from pinproof.operators.containment import BoundaryMap, with_polygons
from pinproof.sources.geojson import read_boundaries
from pinproof.storage.scratch import store

_BOUNDARIES_FILE = "boundaries.parquet"


def index_map(
    spark: SparkSession, map_path: str, folder: str, tile_cells: int = TILE_CELLS
) -> BoundaryMap:
    """Write the map to a new ``folder``, converted to degrees, numbered, parsed and cell-indexed."""
    features = store(
        read_boundaries(spark, map_path, numbered=True), f"{folder}/{_BOUNDARIES_FILE}"
    )
    return BoundaryMap.prepare(with_polygons(features.table)).save(folder, tile_cells)


def load_map(spark: SparkSession, path: str) -> BoundaryMap:
    """Load a map from a GeoJSON file, a folder of GeoJSON files or the output of ``index_map``."""
    if BoundaryMap.is_saved(spark, path):
        return BoundaryMap.open(spark, path)
    return BoundaryMap.prepare(
        with_polygons(read_boundaries(spark, path, numbered=True))
    )


def indexed_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read the features of an indexed map, as numbered by ``read_boundaries``."""
    return spark.read.parquet(f"{folder}/{_BOUNDARIES_FILE}")

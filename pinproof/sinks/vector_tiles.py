"""Writer for a folder of vector tiles, laid out as ``<zoom>/<x>/<y>.pbf``.

Spark projects the geometry, snaps it to each zoom level's grid and assigns it to tiles. Features
are clipped and encoded before the shuffle. The task that writes a tile streams its features to
add their properties, and keeps only that tile's bytes in memory.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pinproof.functions.coordinates import mercator_x_sql, mercator_y_sql
from pinproof.functions.geometry import (
    edges_sql,
    extent_sql,
    x_extent_in_band_sql,
    deduplicate_vertices_sql,
)
from pinproof.sinks.tile_format import (
    BUFFER,
    EXTENT,
    POINT,
    POLYGON,
    LayerEncoder,
    Vertices,
    encode_geometries,
)
from pinproof.storage import files
from pinproof.storage.tables import VersionedTable

_UNITS_PER_PIXEL = 16
_MAX_LATITUDE = 85.05
_TILE_COLUMNS = ("zoom", "tile_x", "tile_y")
_INDEX_SCHEMA = pa.schema(
    dict.fromkeys(_TILE_COLUMNS, pa.int32())
    | dict.fromkeys(("polygons", "markers", "points", "bytes"), pa.int64())
)


def _projection_sql(lon: str, lat: str, grid_size: str = "1") -> str:
    x = mercator_x_sql(f"greatest(-180D, least({lon}, 180D))")
    y = mercator_y_sql(f"greatest(-{_MAX_LATITUDE}D, least({lat}, {_MAX_LATITUDE}D))")
    x, y = (
        f"floor({coord} * shiftleft({EXTENT}L, zoom) / {grid_size}) * {grid_size}"
        for coord in (x, y)
    )
    return f"named_struct('x', {x}, 'y', {y})"


def _explode_tile_range_sql(low: str, high: str) -> str:
    first_tile = f"greatest(int(({low} - {BUFFER}) DIV {EXTENT}), 0)"
    last_tile = f"least(int(({high} + {BUFFER}) DIV {EXTENT}), shiftleft(1, zoom) - 1)"
    return f"explode(sequence({first_tile}, {last_tile}))"


def _properties_sql(names: Sequence[str]) -> str:
    return f"array({', '.join(f'string({name})' for name in names)}) AS properties"


def build_polygon_layer(
    shapes: DataFrame, layer: str, properties: Sequence[str], zooms: range
) -> DataFrame:
    """Build tile features from the ``polygons`` column at each zoom level."""
    projected = f"transform(polygon, ring -> transform(ring, v -> {_projection_sql('v.x', 'v.y')}))"
    rings = f"transform({projected}, ring -> {deduplicate_vertices_sql('ring')})"
    # A long diagonal polygon fills little of its bounding box, so get its x extent per tile row.
    row_bounds = (
        f"(tile_y * {EXTENT}D - {BUFFER})",
        f"((tile_y + 1) * {EXTENT}D + {BUFFER})",
    )
    x_extent = f"""IF(box.east - box.west > {EXTENT}, {x_extent_in_band_sql(edges_sql("rings"), *row_bounds)},
                  named_struct('west', double(box.west), 'east', double(box.east)))"""
    tiled = (
        shapes.selectExpr(
            _properties_sql(properties), "explode_outer(polygons) AS polygon"
        )
        .selectExpr("*", f"explode(sequence({zooms[0]}, {zooms[-1]})) AS zoom")
        .selectExpr(
            "*", f"explode(filter(array({rings}), r -> size(get(r, 0)) > 0)) AS rings"
        )
        .selectExpr("*", f"{extent_sql('rings[0]')} AS box")
        .selectExpr(
            "*", f"{_explode_tile_range_sql('box.south', 'box.north')} AS tile_y"
        )
        .selectExpr("*", f"{x_extent} AS span")
        .selectExpr(
            "*",
            f"{_explode_tile_range_sql('floor(span.west)', 'ceil(span.east)')} AS tile_x",
        )
    )
    return tiled.selectExpr(
        *_TILE_COLUMNS,
        f"'{layer}' AS layer",
        f"{POLYGON} AS kind",
        "properties",
        "0L AS points",
        "rings",
    )


def build_point_layer(
    points: DataFrame,
    layer: str,
    properties: Sequence[str],
    facets: Sequence[str],
    zooms: range,
    weight: str = "1",
) -> DataFrame:
    """Build marker features, each with the number of ``points`` it represents.

    At the maximum zoom, rows share a marker only if their position and all properties match. At
    lower zooms, rows in the same pixel are merged if their ``facets`` match, so counts stay correct
    when the map filters by facet. A merged marker shows the properties that sort first.
    """
    is_max_zoom = f"zoom = {zooms[-1]}"
    position = _projection_sql(
        "lon", "lat", f"IF({is_max_zoom}, 1, {_UNITS_PER_PIXEL})"
    )
    properties_struct = f"struct({', '.join(properties)})"
    return (
        points.filter(f"lon >= -180 AND lon < 180 AND abs(lat) <= {_MAX_LATITUDE}")
        .selectExpr("*", f"explode(sequence({zooms[0]}, {zooms[-1]})) AS zoom")
        .selectExpr(
            "*",
            f"{position} AS spot",
            f"IF({is_max_zoom}, {properties_struct}, NULL) AS identity",
        )
        .groupBy("zoom", "spot", *facets, "identity")
        .agg(
            F.expr(f"sum({weight}) AS points"),
            F.expr(f"min({properties_struct}) AS shown"),
        )
        .select("zoom", "spot", "points", "shown.*")
        .selectExpr(
            "zoom",
            f"int(spot.x DIV {EXTENT}) AS tile_x",
            f"int(spot.y DIV {EXTENT}) AS tile_y",
            f"'{layer}' AS layer",
            f"{POINT} AS kind",
            _properties_sql(properties),
            "points",
            "array(array(spot)) AS rings",
        )
    )


def write_tiles(
    features: DataFrame, layers: Mapping[str, Sequence[str]], folder: str
) -> DataFrame:
    """Write tiles for a union of layers, then store the tile index under ``index`` and return it.

    ``layers`` maps each layer to its property names, ordered bottom to top. The index holds each
    tile's counts of ``polygons``, ``markers``, ``points`` and ``bytes``.
    """
    folder = files.qualify_path(features.sparkSession, folder)
    files.require_replaceable(f"{folder}/index")

    def write_tile(
        tile_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        zoom, x, y = (scalar.as_py() for scalar in tile_key)
        content, counts = _encode_tile(batches, layers)
        files.make_folder(f"{folder}/{zoom}/{x}")
        files.write_bytes(f"{folder}/{zoom}/{x}/{y}.pbf", content)
        yield pa.record_batch(
            [[n] for n in (zoom, x, y, *counts, len(content))], schema=_INDEX_SCHEMA
        )

    encoded_schema = (
        features.drop("rings").withColumn("geometry", F.expr("binary(NULL)")).schema
    )
    index = (
        features.mapInArrow(_encode_rings, encoded_schema)
        .filter("length(geometry) > 0")
        .groupBy(*_TILE_COLUMNS)
        .applyInArrow(write_tile, from_arrow_schema(_INDEX_SCHEMA))
    )
    return VersionedTable(index.sparkSession, f"{folder}/index").replace(index).table


def _encode_rings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rings = batch["rings"].flatten()
        feature_idx = batch["rings"].value_parent_indices().to_numpy()
        ring_idx = rings.value_parent_indices().to_numpy()
        world_xy = np.column_stack(rings.flatten().flatten())
        tile_origins = EXTENT * np.column_stack(
            [batch["tile_x"], batch["tile_y"]]
        ).astype(np.int64)
        vertices = Vertices(world_xy - tile_origins[feature_idx[ring_idx]], ring_idx)
        encoded = encode_geometries(vertices, feature_idx, batch["kind"].to_numpy())
        yield batch.drop_columns("rings").append_column("geometry", encoded)


def _encode_tile(
    batches: Iterator[pa.RecordBatch], layers: Mapping[str, Sequence[str]]
) -> tuple[bytes, np.ndarray]:
    """Return the encoded tile and its polygon, marker and point counts."""
    encoders, counts = {}, np.zeros(3, np.int64)
    for batch in batches:
        for name in batch["layer"].unique().to_pylist():
            layer_batch = batch.filter(pc.equal(batch["layer"], name))
            geom_types = layer_batch["kind"].to_numpy()
            point_counts = layer_batch["points"].to_numpy()
            if name not in encoders:
                encoders[name] = LayerEncoder(name, layers[name])
            encoders[name].add(
                geom_types,
                layer_batch["geometry"],
                layer_batch["properties"],
                point_counts,
            )
            counts += (
                (geom_types == POLYGON).sum(),
                (geom_types == POINT).sum(),
                point_counts.sum(),
            )
    return (
        b"".join(encoders[name].finish() for name in layers if name in encoders),
        counts,
    )

"""Polygon overlay operations: overlaps, gaps and unions.

The map is partitioned into square tiles a few polygons wide, and tiles with too many small
polygons are subdivided recursively. Each tile is processed independently (see ``trapezoids``),
and Spark then sums, connects or cancels the pieces along tile borders. No step compares all pairs
of polygons, and identical shapes are deduplicated before the plane sweep.
"""

import json
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pinproof.functions.geometry import EDGE_COLUMNS, SHAPE_DIGEST
from pinproof.operators.components import with_component
from pinproof.operators.containment import (
    CELL,
    BoundaryMap,
    cover_cells,
    nearest_power_of_two,
)
from pinproof.operators.relational import join_lookup
from pinproof.operators.rings import polygonize_edges, ring_area
from pinproof.operators.trapezoids import (
    CONTACT_TOLERANCE,
    Sweep,
    find_uncovered_pieces,
    cover_outline,
    assign_by_priority,
    shared_areas,
    sweep,
)
from pinproof.storage.scratch import store

# Target tile width in typical polygons, and its upper limit in the smallest polygons.
_TYPICAL_ACROSS, _SMALL_ACROSS = 8, 32
# Small-polygon count above which a tile is subdivided, and the number of subtiles per side.
_CROWD, _DIVISIONS = 512, 4
_MIN_TILE_WIDTH = 2.0**-18
# A tile is a grid cell or part of one, offset by (tile_x, tile_y) from the cell's south-west corner.
_TILE_COLUMNS = (*CELL, "tile_x", "tile_y", "width")
# Padding that keeps polygons away from the borders a tile shares with empty tiles.
_MARGIN = 1e-7
_OUTLINE_DECIMALS = 11

_SHARED_AREAS_SCHEMA = pa.schema({"shapes": pa.list_(pa.int64()), "area": pa.float64()})
_OPENING_TYPE = pa.struct(
    {"side": pa.string(), "start": pa.float64(), "stop": pa.float64()}
)
_GAP_PIECES_SCHEMA = pa.schema(
    dict.fromkeys(CELL, pa.int32())
    | dict.fromkeys(("tile_x", "tile_y", "width"), pa.float64())
    | dict.fromkeys(("area", "west", "south", "east", "north"), pa.float64())
    | {"openings": pa.list_(_OPENING_TYPE)}
)
_OUTLINE_SCHEMA = pa.schema(
    dict.fromkeys((*EDGE_COLUMNS, "direction"), pa.float64()) | {"region": pa.string()}
)
_CLAIMS_SCHEMA = _OUTLINE_SCHEMA.append(pa.field("claimed", pa.float64()))


def _tile_size(boundaries: BoundaryMap) -> float:
    target_size = min(
        _TYPICAL_ACROSS * boundaries.typical_size, _SMALL_ACROSS * boundaries.small_size
    )
    return max(boundaries.cell_size, nearest_power_of_two(target_size))


def _apply_per_tile(
    shapes: DataFrame,
    size: float,
    func: Callable[[pa.Table], pa.Table],
    schema: pa.Schema,
    apart: Sequence[str] = (),
    with_empty: bool = False,
) -> DataFrame:
    """Apply ``func`` to each tile's polygons, passed as rows with their ``edges`` in that tile.

    ``apart`` lists additional grouping columns. ``with_empty`` adds a placeholder row without
    edges to every subtile, so that empty subtiles are processed too.
    """
    keys, leaf_tiles = [*apart, *_TILE_COLUMNS], []
    pending = cover_cells(shapes, size, _MARGIN).selectExpr(
        "* EXCEPT (parts)",
        "inline(parts)",
        "0D AS tile_x",
        "0D AS tile_y",
        f"{size}D AS width",
    )
    is_small = (
        f"greatest(box.east - box.west, box.north - box.south) < width / {_DIVISIONS}"
    )
    while True:
        pending = store(pending).table
        dense_tiles = store(
            pending.filter(f"{is_small} AND width > {_MIN_TILE_WIDTH}D")
            .groupBy(*keys)
            .count()
            .filter(f"count > {_CROWD}")
            .drop("count")
        )
        if not dense_tiles.rows:
            break
        leaf_tiles.append(join_lookup(pending, dense_tiles.table, keys, "anti"))
        if with_empty:
            leaf_tiles.append(_explode_subtiles(dense_tiles.table))
        pending = _assign_to_subtiles(
            join_lookup(pending, dense_tiles.table, keys, "semi"), size
        )
    tiles = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        leaf_tiles,
        pending,
    )
    return (
        tiles.drop("box", "span")
        .groupBy(*keys)
        .applyInArrow(func, from_arrow_schema(schema))
    )


def _explode_subtiles(tiles: DataFrame) -> DataFrame:
    """Explode each row into one row per subtile of its tile."""
    steps_sql = f"explode(sequence(0, {_DIVISIONS - 1}))"
    return (
        tiles.selectExpr("*", f"{steps_sql} AS step_x", f"{steps_sql} AS step_y")
        .withColumn("width", F.col("width") / _DIVISIONS)
        .withColumns(
            {
                f"tile_{axis}": F.expr(f"tile_{axis} + step_{axis} * width")
                for axis in "xy"
            }
        )
        .drop("step_x", "step_y")
    )


def _assign_to_subtiles(polygons: DataFrame, size: float) -> DataFrame:
    """Assign polygons to the subtiles their bounds overlap, keeping only the edges each needs."""

    def overlaps_sql(low: str, high: str, axis: str) -> str:
        start = f"(cell_{axis} * {size}D + tile_{axis})"
        return (
            f"{high} + {_MARGIN}D >= {start} AND {low} - {_MARGIN}D <= {start} + width"
        )

    return (
        _explode_subtiles(polygons)
        .filter(overlaps_sql("span.west", "span.east", "x"))
        .filter(overlaps_sql("box.south", "box.north", "y"))
        .withColumn(
            "edges", F.expr(f"filter(edges, e -> {overlaps_sql('e.y1', 'e.y2', 'y')})")
        )
    )


def _tile_origin(polygons: pa.Table, size: float) -> np.ndarray:
    cell_x, cell_y, tile_x, tile_y, _ = (
        polygons[name][0].as_py() for name in _TILE_COLUMNS
    )
    return np.array([cell_x * size + tile_x, cell_y * size + tile_y] * 2)


def _sweep_tile(polygons: pa.Table, size: float) -> Sweep:
    edge_lists = polygons["edges"].combine_chunks()
    edges = np.column_stack(
        [field.to_numpy() for field in edge_lists.flatten().flatten()]
    )
    polygon_indices = edge_lists.value_parent_indices().to_numpy()
    return sweep(
        edges - _tile_origin(polygons, size),
        polygon_indices,
        polygons["width"][0].as_py(),
    )


def with_shape_id(boundaries: BoundaryMap, id_column: str) -> DataFrame:
    """Add ``shape``, the lowest id with the same geometry, and the duplicate flag ``copied``."""
    features = boundaries.features.selectExpr("*", f"{SHAPE_DIGEST} AS digest")
    shape_ids = features.groupBy("digest").agg(
        F.expr(f"min({id_column}) AS shape"), F.expr("count(*) > 1 AS copied")
    )
    return store(join_lookup(features, shape_ids, ["digest"]).drop("digest")).table


def find_overlapping_pairs(
    boundaries: BoundaryMap, id_column: str, min_area: float
) -> DataFrame:
    """Return the feature pairs (``low``, ``high``) whose overlap ``area`` exceeds ``min_area``."""
    size = _tile_size(boundaries)
    features = with_shape_id(boundaries, id_column).withColumn("id", F.col(id_column))
    shapes = features.filter("id = shape").select("shape", "copied", "polygons")
    overlaps = (
        _apply_per_tile(
            shapes,
            size,
            lambda polygons: _tile_shared_areas(polygons, size),
            _SHARED_AREAS_SCHEMA,
        )
        .selectExpr("*", "posexplode(shapes) AS (place, first)")
        .selectExpr(
            "area", "first", "explode(slice(shapes, place + 1, size(shapes))) AS second"
        )
        .groupBy("first", "second")
        .agg(F.expr("sum(area) AS area"))
        .filter(f"area > {min_area}D")
    )
    return (
        overlaps.join(features.selectExpr("shape AS first", "id AS a"), "first")
        .join(features.selectExpr("shape AS second", "id AS b"), "second")
        .filter("first != second OR a < b")
        .selectExpr("least(a, b) AS low", "greatest(a, b) AS high", "area")
    )


def _tile_shared_areas(polygons: pa.Table, size: float) -> pa.Table:
    shape_ids = polygons["shape"].to_pylist()
    is_duplicated = polygons["copied"].to_pylist()
    # A duplicated shape overlaps its duplicate even where no other shape covers it.
    areas = shared_areas(
        _sweep_tile(polygons, size), min_depth=1 if any(is_duplicated) else 2
    )
    overlaps = [
        {
            "shapes": sorted({shape_ids[index] for index in polygon_indices}),
            "area": area,
        }
        for polygon_indices, area in areas.items()
        if len(polygon_indices) > 1 or is_duplicated[min(polygon_indices)]
    ]
    return pa.Table.from_pylist(overlaps, _SHARED_AREAS_SCHEMA)


def find_enclosed_gaps(boundaries: BoundaryMap, min_area: float) -> DataFrame:
    """Return the bounding box and ``area`` of each enclosed region that no feature covers.

    Only cells that contain polygons are swept. Their uncovered margins already connect the pieces
    along each boundary of an empty region, so empty cells only need bridging from west to east. A
    piece that opens eastwards with no further cell belongs to the unbounded exterior.
    """
    size = _tile_size(boundaries)
    uncovered_pieces = _apply_per_tile(
        boundaries.features.select("polygons").distinct(),
        size,
        lambda polygons: _tile_gap_pieces(polygons, size, min_area),
        _GAP_PIECES_SCHEMA,
        with_empty=True,
    )
    pieces = store(
        uncovered_pieces.withColumn("piece", F.monotonically_increasing_id())
    ).table
    cells = pieces.filter("area IS NULL AND tile_x = 0 AND tile_y = 0").selectExpr(
        *CELL, "lead(cell_x) OVER (PARTITION BY cell_y ORDER BY cell_x) AS next_x"
    )
    pieces = pieces.filter("area IS NOT NULL").join(cells, list(CELL))

    empty_area_sql = f"coalesce((next_x - cell_x - 1) * {size}D * width, double('inf'))"
    exits_cell_east = (
        f"array_contains(openings.side, 'east') AND tile_x + width = {size}D"
    )
    return (
        with_component(pieces, "piece", _links_between_tiles(pieces, size))
        .groupBy("component")
        .agg(
            F.expr(f"min(cell_x * {size}D + tile_x + west) AS west"),
            F.expr(f"min(cell_y * {size}D + tile_y + south) AS south"),
            F.expr(f"max(cell_x * {size}D + tile_x + east) AS east"),
            F.expr(f"max(cell_y * {size}D + tile_y + north) AS north"),
            F.expr(f"sum(area + IF({exits_cell_east}, {empty_area_sql}, 0D)) AS area"),
        )
        .filter(f"area > {min_area}D AND area < double('inf')")
        .drop("component")
    )


def _links_between_tiles(pieces: DataFrame, size: float) -> DataFrame:
    """Link each piece to the adjacent pieces in the next tile to the east or north.

    An opening lies on a vertical (``upright``) or horizontal ``line`` of its cell. An opening on
    the cell's east or north border joins to line 0 of the next cell.
    """
    openings = (
        pieces.selectExpr("piece", *_TILE_COLUMNS, "next_x", "inline(openings)")
        .selectExpr("*", "side IN ('west', 'east') AS upright")
        .selectExpr("*", "side IN ('east', 'north') AS leaves")
        .selectExpr("*", "IF(upright, tile_x, tile_y) + IF(leaves, width, 0) AS line")
        .withColumns(
            {
                bound: F.expr(f"{bound} + IF(upright, tile_y, tile_x)")
                for bound in ("start", "stop")
            }
        )
    )
    exits = openings.filter("leaves").selectExpr(
        "piece AS src",
        f"IF(upright AND line = {size}D, next_x, cell_x) AS cell_x",
        f"IF(NOT upright AND line = {size}D, cell_y + 1, cell_y) AS cell_y",
        "upright",
        f"line % {size}D AS line",
        "start AS exit_start",
        "stop AS exit_stop",
    )
    return (
        exits.join(openings.filter("NOT leaves"), [*CELL, "upright", "line"])
        .filter(
            f"least(stop, exit_stop) - greatest(start, exit_start) > {CONTACT_TOLERANCE}D"
        )
        .selectExpr("src", "piece AS dst")
    )


def _tile_gap_pieces(polygons: pa.Table, size: float, min_area: float) -> pa.Table:
    """Return a null-area marker row for the tile, followed by its candidate gap pieces."""
    tile = {name: polygons[name][0].as_py() for name in _TILE_COLUMNS}
    pieces = find_uncovered_pieces(_sweep_tile(polygons, size))
    candidates = [
        tile | piece
        for piece in pieces
        if piece["openings"] or piece["area"] > min_area
    ]
    return pa.Table.from_pylist([tile, *candidates], _GAP_PIECES_SCHEMA)


def dissolve(boundaries: BoundaryMap, region_sql: str) -> DataFrame:
    """Union the features of each non-null ``region`` and return its ``area`` and GeoJSON ``outline``.

    Internal borders are removed within each tile and tile borders cancel out in an aggregation, so
    the task that assembles a region receives only its outline.
    """
    size = _tile_size(boundaries)
    shapes = (
        boundaries.features.selectExpr(f"{region_sql} AS region", "polygons")
        .dropna()
        .distinct()
    )

    def compute_outline(polygons: pa.Table) -> pa.Table:
        edges = _outline_in_map_coordinates(
            _sweep_tile(polygons, size), _tile_origin(polygons, size)
        )
        return pa.table(
            [*edges.T, pa.repeat(polygons["region"][0], len(edges))],
            schema=_OUTLINE_SCHEMA,
        )

    return _merge_outlines(
        _apply_per_tile(
            shapes, size, compute_outline, _OUTLINE_SCHEMA, apart=["region"]
        )
    )


def without_overlaps(boundaries: BoundaryMap, id_column: str) -> DataFrame:
    """Resolve overlaps by assigning each shared area to the feature with the lowest id.

    Returns each feature's remaining ``area`` and GeoJSON ``outline``, and its original area as
    ``claimed``. Features that originally cover no area are omitted. Deduplicate geometries first;
    see ``with_shape_id``.
    """
    size = _tile_size(boundaries)

    def resolve_overlaps(polygons: pa.Table) -> pa.Table:
        tables = [_CLAIMS_SCHEMA.empty_table()]
        corner = _tile_origin(polygons, size)
        for feature_id, area, assigned in assign_by_priority(
            _sweep_tile(polygons, size), polygons["id"].to_numpy()
        ):
            edges = _outline_in_map_coordinates(assigned, corner)
            region = pa.repeat(str(feature_id), len(edges))
            tables.append(pa.table([*edges.T, region], schema=_OUTLINE_SCHEMA))
            tables.append(pa.table({"region": [str(feature_id)], "claimed": [area]}))
        return pa.concat_tables(tables, promote_options="default").combine_chunks()

    shapes = boundaries.features.selectExpr(f"{id_column} AS id", "polygons")
    pieces = store(
        _apply_per_tile(shapes, size, resolve_overlaps, _CLAIMS_SCHEMA)
    ).table
    original_areas = pieces.groupBy("region").agg(F.expr("sum(claimed) AS claimed"))
    clipped_outlines = _merge_outlines(pieces.filter("claimed IS NULL"))
    return original_areas.join(clipped_outlines, "region", "left").selectExpr(
        f"bigint(region) AS {id_column}",
        "claimed",
        "coalesce(area, 0D) AS area",
        "outline",
    )


def _outline_in_map_coordinates(tile: Sweep, corner: np.ndarray) -> np.ndarray:
    outline = cover_outline(tile)
    width = tile.levels[-1]
    # Adjacent tiles must round their shared border identically, or its edges will not cancel out.
    for side in (0, width):
        xs = outline[:, 0:3:2]
        xs[abs(xs - side) < 2 * 10.0**-_OUTLINE_DECIMALS] = side
    outline[:, :4] = np.round(outline[:, :4] + corner, _OUTLINE_DECIMALS)
    return outline


def _merge_outlines(edges: DataFrame) -> DataFrame:
    return (
        edges.groupBy("region", *EDGE_COLUMNS)
        .agg(F.expr("int(sum(direction)) AS direction"))
        .filter("direction != 0 AND y1 != y2")
        .groupBy("region")
        .applyInArrow(_region_polygons, "region STRING, area DOUBLE, outline STRING")
    )


def _region_polygons(edges: pa.Table) -> pa.Table:
    edges = edges.sort_by([(name, "ascending") for name in EDGE_COLUMNS])
    x1, y1, x2, y2, direction = (
        edges[name].to_numpy() for name in (*EDGE_COLUMNS, "direction")
    )
    endpoints = np.array([x1 + 1j * y1, x2 + 1j * y2])
    polygons = polygonize_edges(
        *np.where(direction > 0, endpoints, endpoints[::-1]).repeat(
            abs(direction), axis=1
        )
    )
    coordinates = [
        [np.c_[ring.real, ring.imag].tolist() for ring in polygon]
        for polygon in polygons
    ]
    outline = json.dumps(
        {"type": "MultiPolygon", "coordinates": coordinates}, separators=(",", ":")
    )
    return pa.table(
        {
            "region": edges["region"][:1],
            "area": [
                float(sum(ring_area(ring) for polygon in polygons for ring in polygon))
            ],
            "outline": pa.array([outline if polygons else None], pa.string()),
        }
    )

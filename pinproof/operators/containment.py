"""Grid-based point-in-polygon join.

Joining on containment alone would require a cross join of points and features. Instead, each
feature is assigned to the square grid cells its polygons overlap, each point to one cell, and the
two are equi-joined on the cell. The exact test is part of the join condition, so a left join keeps
unmatched points, and each point-feature pair appears at most once.
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pinproof.functions.geometry import (
    SHAPE_DIGEST,
    edge_distance_sql,
    edges_sql,
    contains_point_sql,
    extent_sql,
    parse_polygons,
    x_extent_in_band_sql,
    vertex_count_sql,
)
from pinproof.functions.sql import let_sql
from pinproof.operators.cell_index import TILE_CELLS, CellIndex, memory_footprint_sql
from pinproof.operators.relational import join_lookup
from pinproof.session import get_broadcast_threshold
from pinproof.storage import files
from pinproof.storage.scratch import checkpoint, create_scratch_folder, store

CELL = ("cell_x", "cell_y")

# Coordinates are clamped to this limit, so a single outlier vertex cannot inflate the grid.
_GRID_LIMIT = 256
_MIN_POLYGON_SIZE = 1e-5
# A cell with more features than this is subdivided, if they are small enough to benefit.
_CROWD = 64
# Up to this many duplicates of a geometry are cheaper to test than to deduplicate.
_DUPLICATE_THRESHOLD = 100
# A top-k sketch of this capacity misses no geometry that exceeds this fraction of the map.
_TRACKED_SHAPES, _OVERLOOKED_SHARE = 3000, 0.002
_SHAPE_HASH = "IF(size(polygons) > 0, xxhash64(polygons), NULL) AS _shape"
_EDGES_PER_RUN = 32
# The upper bound on a grid's size is about four times its actual size.
_MAX_BROADCAST_BOUND = 256 << 20
_BOUND_OVER_SIZE = 4
_SAVED = "_saved"
_MAP_STATISTICS = (
    "typical_size",
    "small_size",
    "cell_size",
    "grid_bytes",
    "has_many_copies",
)


def with_polygons(features: DataFrame) -> DataFrame:
    """Replace the GeoJSON text in ``geometry`` with parsed ``polygons``."""
    return features.withColumn("polygons", parse_polygons()).drop("geometry")


def nearest_power_of_two(value: float) -> float:
    """Return the nearest power of two. Dividing by it avoids rounding error at cell borders."""
    return 2.0 ** round(math.log2(value))


def _cell_sql(coordinate: str, cell_size: float, divisions: str = "1") -> str:
    clamped = f"least(greatest({coordinate}, -{_GRID_LIMIT}D), {_GRID_LIMIT}D)"
    return f"int(floor({clamped} / ({cell_size}D / {divisions})))"


def _same_cell_sql(cell_size: float) -> str:
    return f"cell_x = {_cell_sql('lon', cell_size)} AND cell_y = {_cell_sql('lat', cell_size)}"


def cover_cells(
    features: DataFrame, cell_size: float, margin: float = 0.0
) -> DataFrame:
    """Explode each feature into the grid cells that may lie within ``margin`` of its polygons.

    ``parts`` holds the cell's polygons as ``struct<box, span, edges>``, with only the edges that
    overlap its grid row: no other edge can cross a horizontal ray from a point in the cell.
    """

    def cell_range(low: str, high: str) -> tuple[str, str]:
        return _cell_sql(f"{low} - {margin}D", cell_size), _cell_sql(
            f"{high} + {margin}D", cell_size
        )

    def explode_cells_sql(low: str, high: str) -> str:
        ranges = "transform(parts, part -> sequence({}, {}))".format(
            *cell_range(low, high)
        )
        return f"explode(array_distinct(flatten({ranges})))"

    def overlaps_sql(cell: str, low: str, high: str) -> str:
        first, last = cell_range(low, high)
        return f"{first} <= {cell} AND {cell} <= {last}"

    columns = [name for name in features.columns if name != "polygons"]
    x_bounds = ("part.span.west", "part.span.east")
    y_bounds = ("part.box.south", "part.box.north")
    all_parts = f"""
        transform(filter(polygons, polygon -> exists(polygon, ring -> size(ring) > 0)), polygon ->
            named_struct('box', {extent_sql("flatten(polygon)")}, 'edges', {edges_sql("polygon")}))
    """
    # A long diagonal polygon fills little of its bounding box, so recompute its x extent per row.
    low = f"(cell_y - 0.01D) * {cell_size}D - {margin}D"
    high = f"(cell_y + 1.01D) * {cell_size}D + {margin}D"
    row_span = f"""
        IF(part.box.east - part.box.west > {4 * cell_size}D
               AND {low} > -{_GRID_LIMIT} AND {high} < {_GRID_LIMIT},
           {x_extent_in_band_sql("part.edges", low, high)}, struct(part.box.west, part.box.east))
    """
    parts_in_row = f"""
        transform(filter(parts, part -> {overlaps_sql("cell_y", *y_bounds)}), part -> named_struct(
            'box', part.box, 'span', {row_span},
            'edges', filter(part.edges, e -> {overlaps_sql("cell_y", "e.y1", "e.y2")})))
    """
    parts_in_cell = f"filter(parts, part -> {overlaps_sql('cell_x', *x_bounds)})"
    return (
        features.selectExpr(*columns, f"{all_parts} AS parts")
        .selectExpr("*", f"{explode_cells_sql(*y_bounds)} AS cell_y")
        .selectExpr(*columns, "cell_y", f"{parts_in_row} AS parts")
        .selectExpr("*", f"{explode_cells_sql(*x_bounds)} AS cell_x")
        .selectExpr(*columns, *CELL, f"{parts_in_cell} AS parts")
    )


@dataclass(frozen=True)
class BoundaryMap:
    """Parsed boundary features with precomputed statistics for point-in-polygon joins."""

    features: DataFrame
    # The median feature width, first-percentile feature width and grid cell width, in degrees.
    typical_size: float
    small_size: float
    cell_size: float
    # An upper bound on the size of the features after they are exploded into grid cells.
    grid_bytes: float
    # Whether any geometry has enough duplicates that joins should deduplicate it.
    has_many_copies: bool
    # The dense cells, with the number of ``divisions`` along each side.
    divided_cells: DataFrame | None = None
    index: CellIndex | None = None

    @classmethod
    def prepare(
        cls, features: DataFrame, cell_size: float | None = None
    ) -> "BoundaryMap":
        """Checkpoint features with parsed ``polygons`` and derive the grid from their sizes.

        Cells are about as wide as the typical polygon. A few huge polygons would cover too many
        of those, so the width is the geometric mean of the median and the root-mean-square size.
        Dense cells with much smaller polygons, as in a city, are then subdivided.
        """
        row_bytes = memory_footprint_sql(
            vertex_count_sql("polygons"), "polygons", features.columns
        )
        boxes = f"transform(polygons, polygon -> {extent_sql('flatten(polygon)')})"
        width = f"least({_max_extent_sql(boxes)}, {2 * _GRID_LIMIT}D)"
        profiled = features.selectExpr(
            "*",
            f"IF(size(polygons) > 0, {width}, NULL) AS _size",
            _SHAPE_HASH,
            f"{row_bytes} AS _bytes",
        )
        top_shapes = f"filter(approx_top_k(_shape, 2, {_TRACKED_SHAPES}), s -> s.item IS NOT NULL)"
        observation = Observation()
        checkpointed = checkpoint(
            profiled.observe(
                observation,
                F.expr("approx_percentile(nullif(_size, 0), 0.5, 500) AS median"),
                F.expr("approx_percentile(nullif(_size, 0), 0.01, 500) AS small"),
                F.expr("sqrt(avg(_size * _size)) AS rms"),
                *(
                    F.expr(f"sum(_bytes * pow(_size, {n})) AS moment{n}")
                    for n in range(3)
                ),
                F.expr(f"array_max({top_shapes}.count) AS copies"),
                F.expr("count(_shape) AS shapes"),
            )
        ).drop("_size", "_shape", "_bytes")
        stats = {name: value or 0.0 for name, value in observation.get.items()}
        median_size, p01_size = (
            max(stats[name], _MIN_POLYGON_SIZE) for name in ("median", "small")
        )
        size = cell_size or nearest_power_of_two(
            math.sqrt(median_size * max(stats["rms"], median_size))
        )
        # A polygon of width w overlaps at most (w / size + 2) squared cells.
        max_bytes = (
            stats["moment2"] / size**2
            + 4 * stats["moment1"] / size
            + 4 * stats["moment0"]
        )
        dense_cells = (
            _subdivide_dense_cells(checkpointed, size)
            if (size / p01_size) ** 2 > _CROWD
            else None
        )
        duplicate_bound = max(stats["copies"], _OVERLOOKED_SHARE * stats["shapes"])
        has_many_copies = (
            duplicate_bound > _DUPLICATE_THRESHOLD
            and _max_duplicate_count(checkpointed) > _DUPLICATE_THRESHOLD
        )
        return cls(
            checkpointed,
            median_size,
            p01_size,
            size,
            max_bytes,
            has_many_copies,
            dense_cells,
        )

    def save(self, folder: str, tile_cells: int = TILE_CELLS) -> "BoundaryMap":
        """Write the parsed features and their cell index to ``folder`` for reuse across sessions.

        Joins to the saved map read only the tiles that contain their points, each ``tile_cells``
        cells wide. Each save commits a new version atomically and does not affect open maps.
        """
        spark = self.features.sparkSession
        version = f"map-{uuid.uuid4().hex[:8]}"
        folder = files.qualify_path(spark, folder)
        features = store(self.features, f"{folder}/{version}/features").table
        grid = cover_cells(features, self.cell_size)
        index = CellIndex.write(grid, f"{folder}/{version}/cells", tile_cells)
        if self.divided_cells is not None:
            store(self.divided_cells, f"{folder}/{version}/divided")
        manifest = {
            "edition": version,
            "schema": features.schema.toDDL(),
            "measures": {name: getattr(self, name) for name in _MAP_STATISTICS},
            "index": index.description(),
        }
        commit_log = _markers(spark, folder)
        commit_log.add(len(commit_log), manifest)
        return self.open(spark, folder)

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        return len(_markers(spark, folder)) > 0

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "BoundaryMap":
        """Load the latest map version in ``folder`` without reparsing or recomputing statistics."""
        if not (commit_log := _markers(spark, folder)):
            raise FileNotFoundError(f"no map has been saved in {folder}")
        manifest = commit_log[len(commit_log) - 1]
        path = f"{files.qualify_path(spark, folder)}/{manifest['edition']}"
        is_subdivided = files.exists(f"{path}/divided")
        return cls(
            spark.read.schema(manifest["schema"]).parquet(f"{path}/features"),
            **manifest["measures"],
            divided_cells=(
                spark.read.parquet(f"{path}/divided") if is_subdivided else None
            ),
            index=CellIndex.read(spark, f"{path}/cells", manifest["index"]),
        )

    def with_features(self, features: DataFrame) -> "BoundaryMap":
        """Return a map that reuses this grid for a subset of the features or smaller geometries."""
        return replace(self, features=features, index=None)

    def locate(self, points: DataFrame, *columns: str, how: str = "left") -> DataFrame:
        """Join points (``lon``, ``lat``) to every feature that contains them.

        Adds ``inside`` and the given feature columns. Edges, vertices and holes are not inside.
        With ``how="left"``, an unmatched point or one without a position keeps one row. A small
        map is broadcast; otherwise both sides are shuffled by cell, and adaptive query execution
        splits skewed cells. A saved map is first pruned to the tiles that contain points, which
        requires an extra scan of the positions.
        """
        (grid, max_bytes), same_cell = self._grid(points, columns), _same_cell_sql(
            self.cell_size
        )
        if self.divided_cells is not None:
            points, grid, same_cell = self._divided(points, grid)
        candidate_runs = (
            "filter(part.runs, run -> run.south <= lat AND lat <= run.north)"
        )
        contains_point = f"""
            exists(parts, part -> lon > part.box.west AND lon < part.box.east
                AND lat > part.box.south AND lat < part.box.north
                AND {contains_point_sql(f"flatten({candidate_runs}.edges)", "lon", "lat")})
        """
        grid = _group_edges_into_runs(grid).hint(
            "broadcast" if self._is_small(max_bytes) else "merge"
        )
        return (
            points.join(grid, F.expr(f"{same_cell} AND {contains_point}"), how)
            .withColumn("inside", F.expr("cell_x IS NOT NULL"))
            .drop(*CELL, "parts", "divisions", "fine_x", "fine_y")
        )

    def near_borders(
        self, positions: DataFrame, radius: float, *columns: str
    ) -> DataFrame:
        """Join distinct positions to the features that have a ring within ``radius`` degrees.

        Returns ``lon``, ``lat``, the given feature columns and the minimum ``distance`` to a ring.
        """
        cell_size = max(self.cell_size, nearest_power_of_two(2 * radius))
        # Pad the radius slightly so that floating-point error cannot exclude a candidate.
        margin = radius + 1e-12
        grid = cover_cells(
            self.features.select(*columns, "polygons"), cell_size, margin
        )
        near_box = f"""
            exists(parts, part ->
                lon >= part.box.west - {margin}D AND lon <= part.box.east + {margin}D
                AND lat >= part.box.south - {margin}D AND lat <= part.box.north + {margin}D)
        """
        return (
            positions.join(
                grid.hint("merge"),
                F.expr(f"{_same_cell_sql(cell_size)} AND {near_box}"),
            )
            .selectExpr("lon", "lat", *columns, "explode(flatten(parts.edges)) AS e")
            .withColumn("distance", F.expr(edge_distance_sql("e", "lon", "lat")))
            .filter(f"distance <= {radius}D")
            .groupBy("lon", "lat", *columns)
            .agg(F.expr("min(distance) AS distance"))
        )

    def for_small_batches(self, *columns: str) -> "BoundaryMap":
        """Optimise the map for repeated small joins that need only ``columns``, as in streaming.

        A large map is saved with a cell index, so that each join reads only the cells it needs.
        """
        if self.index is not None or self._is_small(self.grid_bytes):
            return self
        projected = self.with_features(self.features.select(*columns, "polygons"))
        return projected.save(create_scratch_folder(self.features.sparkSession))

    def merging_copies(
        self, *order_by: str, apart: Sequence[str] = ()
    ) -> "BoundaryMap":
        """Deduplicate heavily repeated geometries to limit join fan-out.

        Features are grouped by geometry and the ``apart`` expressions. Each group keeps its first
        row by ``order_by``, with the group size in ``copies``. A map with few duplicates skips the
        shuffle and keeps every row, so callers must still resolve multiple matches.
        """
        if not self.has_many_copies:
            copy_count, index = F.expr("1L"), self.index
            if index is not None:
                index = index._replace(
                    cells=index.cells.withColumn("copies", copy_count)
                )
            return replace(
                self,
                features=self.features.withColumn("copies", copy_count),
                index=index,
            )
        first_row = f"min_by(struct(*), struct({', '.join(order_by) or 0})) AS first"
        grouped = self.features.groupBy(*map(F.expr, (SHAPE_DIGEST, *apart)))
        deduplicated = grouped.agg(
            F.expr(first_row), F.expr("count(*) AS copies")
        ).select("first.*", "copies")
        return self.with_features(checkpoint(deduplicated))

    def without_holes(self) -> "BoundaryMap":
        """Return a map with only the exterior (first) ring of each polygon."""
        return self._reshaped("slice(polygon, 1, 1)")

    def coarsened(self, tolerance: float) -> "BoundaryMap":
        """Return a simplified map that differs only within ``tolerance`` degrees of a ring.

        When consecutive vertices fall in the same small grid square, only the first is kept.
        """
        grid_step = tolerance / 1.5
        in_new_square = " OR ".join(
            f"floor(v.{axis} / {grid_step}D) != floor(ring[i - 1].{axis} / {grid_step}D)"
            for axis in "xy"
        )
        simplified_ring = f"filter(ring, (v, i) -> IF(i = 0, true, {in_new_square}))"
        return self._reshaped(f"transform(polygon, ring -> {simplified_ring})")

    def _reshaped(self, polygon_sql: str) -> "BoundaryMap":
        polygons = F.expr(f"transform(polygons, polygon -> {polygon_sql})")
        return self.with_features(self.features.withColumn("polygons", polygons))

    def _is_small(self, grid_bytes: float) -> bool:
        # Subdivision assigns a feature to at most nine times as many cells.
        max_bytes = grid_bytes * (1 if self.divided_cells is None else 9)
        return max_bytes <= get_broadcast_threshold(
            self.features.sparkSession, _MAX_BROADCAST_BOUND
        )

    def _in_cells(self, points: DataFrame) -> DataFrame:
        cell_x, cell_y = (_cell_sql(axis, self.cell_size) for axis in ("lon", "lat"))
        return points.selectExpr("*", f"{cell_x} AS cell_x", f"{cell_y} AS cell_y")

    def _grid(
        self, points: DataFrame, columns: tuple[str, ...]
    ) -> tuple[DataFrame, float]:
        """Return the candidate cells for the points and an upper bound on their size in bytes."""
        if self.index is None:
            features = self.features.selectExpr(*columns, "polygons")
            return cover_cells(features, self.cell_size), self.grid_bytes
        query_cells = self._in_cells(points.dropna(subset=["lon", "lat"])).select(*CELL)
        cells, size_bytes = self.index.near(query_cells)
        max_bytes = size_bytes * _BOUND_OVER_SIZE
        if not self._is_small(max_bytes):
            cells = cells.join(query_cells.distinct(), list(CELL), "semi")
        return cells.selectExpr(*columns, *CELL, "parts"), max_bytes

    def _divided(
        self, points: DataFrame, grid: DataFrame
    ) -> tuple[DataFrame, DataFrame, str]:
        """Prepare the points and grid for a subcell join; return both with the join condition."""

        def subcell_sql(coordinate: str) -> str:
            return _cell_sql(coordinate, self.cell_size, "coalesce(divisions, 1)")

        points = join_lookup(self._in_cells(points), self.divided_cells, CELL).drop(
            *CELL
        )
        grid = join_lookup(grid, self.divided_cells, CELL).fillna(1, ["divisions"])
        for axis, low, high in (("x", "west", "east"), ("y", "south", "north")):
            start = f"cell_{axis} * divisions"
            first = f"greatest({subcell_sql(f'array_min(parts.box.{low})')}, {start})"
            last = f"least({subcell_sql(f'array_max(parts.box.{high})')}, {start} + divisions - 1)"
            grid = grid.selectExpr(
                "*", f"explode(sequence({first}, {last})) AS fine_{axis}"
            )
        same_subcell = (
            f"fine_x = {subcell_sql('lon')} AND fine_y = {subcell_sql('lat')}"
        )
        join_condition = f"{_same_cell_sql(self.cell_size)} AND {same_subcell}"
        return points, grid.drop("divisions"), join_condition


def _markers(spark: SparkSession, folder: str) -> files.AppendOnlyLog:
    return files.AppendOnlyLog(f"{files.qualify_path(spark, folder)}/{_SAVED}")


def _group_edges_into_runs(grid: DataFrame) -> DataFrame:
    """Group each part's edges into ``runs``, so containment tests skip most of a detailed ring."""
    run = let_sql(
        "es",
        f"slice(part.edges, start, {_EDGES_PER_RUN})",
        "struct(array_min(es.y1) AS south, array_max(es.y2) AS north, es AS edges)",
    )
    starts = f"sequence(1, greatest(size(part.edges), 1), {_EDGES_PER_RUN})"
    part = f"struct(part.box AS box, transform({starts}, start -> {run}) AS runs)"
    return grid.withColumn("parts", F.expr(f"transform(parts, part -> {part})"))


def _max_extent_sql(boxes: str) -> str:
    return f"array_max(transform({boxes}, b -> greatest(b.east - b.west, b.north - b.south)))"


def _max_duplicate_count(features: DataFrame) -> int:
    shape_hashes = features.selectExpr(_SHAPE_HASH).dropna()
    return shape_hashes.groupBy("_shape").count().selectExpr("max(count)").first()[0]


def _subdivide_dense_cells(features: DataFrame, cell_size: float) -> DataFrame | None:
    """Compute ``divisions`` for each dense cell from the root-mean-square size of its features."""
    width = f"greatest(least({_max_extent_sql('parts.box')}, {cell_size}D), {_MIN_POLYGON_SIZE}D)"
    divisions = f"int(pow(2, floor(log2({cell_size}D / sqrt(avg(pow({width}, 2)))))))"
    dense_cells = store(
        cover_cells(features.select("polygons"), cell_size)
        .groupBy(*CELL)
        .agg(F.expr(f"IF(count(*) > {_CROWD}, {divisions}, 1) AS divisions"))
        .filter("divisions > 1")
    )
    return dense_cells.table if dense_cells.rows else None

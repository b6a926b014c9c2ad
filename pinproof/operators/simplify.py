"""Polygon simplification that preserves shared borders between adjacent features.

Vertices at which shared borders begin or end are pinned. All rings that share an arc between two
pinned vertices have the same vertices along it, and the Douglas-Peucker implementation is
direction-independent, so features can be simplified independently and their borders still match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.functions.geometry import transform_rings_sql, deduplicate_vertices_sql
from pinproof.operators.arrays import run_starts
from pinproof.operators.relational import join_lookup
from pinproof.storage.scratch import checkpoint


def simplify_polygons(shapes: DataFrame, id_column: str, tolerance: float) -> DataFrame:
    """Simplify ``polygons`` to closed rings that lie within ``tolerance`` of every dropped vertex.

    No ring is dropped, and each keeps at least three distinct vertices if it had that many. A
    vertex shared by several rings is kept in all of them or in none.
    """
    open_rings_sql = transform_rings_sql(deduplicate_vertices_sql("ring"))
    shapes = checkpoint(shapes.withColumn("polygons", F.expr(open_rings_sql)))

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            polygons = _simplify_features(batch["polygons"], batch["pins"], tolerance)
            yield batch.set_column(
                batch.num_columns - 2, "polygons", polygons
            ).drop_columns("pins")

    other_columns = [name for name in shapes.columns if name != "polygons"]
    with_pins = shapes.join(
        _find_pinned_vertices(shapes, id_column), id_column, "left"
    ).select(*other_columns, "polygons", "pins")
    simplified = with_pins.mapInArrow(
        simplify_batches, with_pins.drop("pins").schema.toNullable()
    )
    return simplified.withColumn(
        "polygons", F.expr(transform_rings_sql("concat(ring, slice(ring, 1, 1))"))
    )


def _find_anchor_vertices(rings: DataFrame) -> DataFrame:
    """Return each ring's two extreme vertices and the farthest from their line, if there is one."""
    deviation = "abs((v.x - a.x) * (b.y - a.y) - (v.y - a.y) * (b.x - a.x))"
    candidates = f"transform(filter(ring, v -> v != a AND v != b), v -> struct({deviation}, v AS vertex))"
    extremes = rings.selectExpr("ring", "array_min(ring) AS a", "array_max(ring) AS b")
    return extremes.selectExpr(
        f"inline(array_compact(array(a, b, array_max({candidates}).vertex)))"
    )


def _find_pinned_vertices(shapes: DataFrame, id_column: str) -> DataFrame:
    """Return the vertices that each feature must keep."""
    ring_key = [id_column, "ring_no"]
    rings = shapes.selectExpr(
        id_column, "posexplode(flatten(polygons)) AS (ring_no, ring)"
    )
    vertices = rings.selectExpr(
        *ring_key,
        """inline(transform(ring, (v, i) -> struct(
               v.x AS x, v.y AS y,
               ring[pmod(i - 1, size(ring))] AS before, ring[(i + 1) % size(ring)] AS after)))""",
    )
    neighbour_hash = "xxhash64(least(before, after), greatest(before, after))"
    junctions = (
        vertices.groupBy("x", "y")
        .agg(
            F.expr(
                f"min({neighbour_hash}) != max({neighbour_hash}) OR bool_or(before = after) AS forks"
            )
        )
        .filter("forks")
    )
    vertices = vertices.drop("before", "after")
    junction_vertices = checkpoint(
        join_lookup(vertices, junctions.hint("merge"), ["x", "y"], "semi")
    )

    # A ring with fewer than three junctions could collapse, so pin its anchor vertices too.
    anchored_rings = (
        junction_vertices.groupBy(*ring_key)
        .agg(F.expr("count(DISTINCT x, y) AS pins"))
        .filter("pins >= 3")
    )
    anchors = _find_anchor_vertices(
        rings.join(anchored_rings, ring_key, "anti")
    ).distinct()
    return (
        junction_vertices.union(join_lookup(vertices, anchors, ["x", "y"], "semi"))
        .groupBy(id_column)
        .agg(F.expr("collect_list(struct(x, y)) AS pins"))
    )


def _as_complex(vertices: pa.StructArray) -> np.ndarray:
    x, y = (field.to_numpy() for field in vertices.flatten())
    return x + 1j * y


def _simplify_features(
    features: pa.ListArray, pins: pa.ListArray, tolerance: float
) -> pa.ListArray:
    polygons = features.flatten()
    rings = polygons.flatten()
    points = _as_complex(rings.flatten())
    ring_ids = rings.value_parent_indices().to_numpy()
    keep_mask = _douglas_peucker(
        points, ring_ids, np.isin(points, _as_complex(pins.flatten())), tolerance
    )

    nested = pa.StructArray.from_arrays(
        [points.real[keep_mask], points.imag[keep_mask]], ["x", "y"]
    )
    ring_sizes = np.bincount(ring_ids[keep_mask], minlength=len(rings))
    for sizes in (ring_sizes, polygons.value_lengths(), features.value_lengths()):
        nested = pa.ListArray.from_arrays(
            np.r_[0, np.cumsum(sizes)].astype(np.int32), nested
        )
    return nested


def _douglas_peucker(
    points: np.ndarray, ring_ids: np.ndarray, keep_mask: np.ndarray, tolerance: float
) -> np.ndarray:
    """Update ``keep_mask`` in place, vectorised over all arcs between kept vertices."""
    pending = np.flatnonzero(~keep_mask)
    while len(pending):
        kept_idx = np.flatnonzero(keep_mask)
        first, stop = (
            ring_ids[kept_idx].searchsorted(ring_ids[pending], side)
            for side in ("left", "right")
        )
        num_preceding = kept_idx.searchsorted(pending) - first
        prev_idx, next_idx = (
            kept_idx[first + (num_preceding - shift) % (stop - first)]
            for shift in (1, 0)
        )

        # Sort the endpoints so that the arithmetic is identical in both ring directions.
        start, end = np.sort([points[prev_idx], points[next_idx]], axis=0)
        chord = end - start
        offset = points[pending] - start
        dx, dy = chord.real, chord.imag
        projection = (offset.real * dx + offset.imag * dy) / np.maximum(
            dx * dx + dy * dy, 1e-300
        )
        projection = projection.clip(0, 1)
        distance = np.sqrt(
            (offset.real - projection * dx) ** 2 + (offset.imag - projection * dy) ** 2
        )

        order = np.lexsort((offset.imag, offset.real, -distance, prev_idx))
        farthest = order[run_starts(prev_idx[order])]
        farthest = farthest[distance[farthest] > tolerance * (1 - 1e-6)]
        keep_mask[pending[farthest]] = True
        pending = pending[np.isin(prev_idx, prev_idx[farthest]) & ~keep_mask[pending]]
    return keep_mask

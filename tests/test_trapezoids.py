"""Property-based tests of the per-tile overlay against exact arithmetic. Spark is not required."""

from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pinproof.operators.rings import polygonize_edges
from pinproof.operators.trapezoids import (
    find_uncovered_pieces,
    cover_outline,
    shared_areas,
    sweep,
)
from tests import brute_force
from tests.builders import polygon

CENTRE = np.array([103.5, -6.0])
TILE_SIZE = 1 / 128

vertices = st.tuples(st.integers(-4, 4), st.integers(-4, 4)).map(
    lambda offset: tuple(np.round(CENTRE + np.array(offset) / 1000, 6).tolist())
)
rings = st.lists(vertices, min_size=3, max_size=7)
polygon_lists = st.lists(
    st.lists(rings, min_size=1, max_size=2), min_size=1, max_size=4
)
many = settings(max_examples=150, deadline=None, derandomize=True, database=None)


def run_sweep(polygons, origin, tile_size):
    edge_rows = [
        (
            *min(edge, key=lambda v: v[::-1]),
            *max(edge, key=lambda v: v[::-1]),
            polygon_id,
        )
        for polygon_id, shape in enumerate(polygons)
        for edge in brute_force.ring_edges(shape)
    ]
    edges, polygon_ids = np.hsplit(np.array(edge_rows), [4])
    return sweep(edges - np.tile(origin, 2), polygon_ids.ravel().astype(int), tile_size)


def exact_slabs(polygons):
    return brute_force.exact_overlay(
        {n: polygon(*shape) for n, shape in enumerate(polygons)}
    )


@many
@given(polygon_lists)
def test_single_tile_areas_and_gaps_match_exact_overlay(polygons):
    tile = run_sweep(polygons, CENTRE - TILE_SIZE, 2 * TILE_SIZE)
    slabs = exact_slabs(polygons)
    areas = shared_areas(tile, min_depth=1)
    for piece in (piece for slab in slabs for piece in slab if piece.cover):
        areas[piece.cover] -= piece.area
    assert all(abs(error) < 1e-15 for error in areas.values())

    gap_areas = sorted(
        piece["area"] for piece in find_uncovered_pieces(tile) if not piece["openings"]
    )
    expected = sorted(gap[-1] for gap in brute_force.exact_gaps(slabs))
    assert [area for area in gap_areas if area > 1e-15] == pytest.approx(
        expected, abs=1e-15
    )


@many
@given(polygon_lists)
def test_outline_merged_from_four_tiles_matches_polygon_union(polygons):
    tile_edges = []
    for origin in CENTRE - TILE_SIZE * np.array(list(product((0, 1), repeat=2))):
        tile_edges.append(
            cover_outline(run_sweep(polygons, origin, TILE_SIZE))
            + [*origin, *origin, 0]
        )
    x1, y1, x2, y2, direction = np.vstack(tile_edges).round(11).T
    endpoints = np.array([x1 + 1j * y1, x2 + 1j * y2])
    outline = polygonize_edges(
        *np.where(direction > 0, endpoints, endpoints[::-1])[:, y1 != y2]
    )

    outline_polygons = [
        [np.c_[ring.real, ring.imag].tolist() for ring in shape] for shape in outline
    ]
    mismatched_area = Fraction(0)
    for piece in (
        piece for slab in exact_slabs(polygons + outline_polygons) for piece in slab
    ):
        outline_depth = sum(polygon_id >= len(polygons) for polygon_id in piece.cover)
        if outline_depth != (len(piece.cover) > outline_depth):
            mismatched_area += piece.area
    assert mismatched_area < 1e-12

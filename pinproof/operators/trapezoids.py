"""Decompose one overlay tile into trapezoids of constant coverage, within a single task.

Horizontal lines through every vertex and intersection split the tile into slabs, in which edges do
not cross. The segment of an edge within a slab is a *wall*. Scanning the walls from west to east
alternately enters and exits each polygon (the even-odd rule), so holes, ring orientation and
self-intersections need no special cases. Coordinates are relative to the tile's south-west corner.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pinproof.operators.arrays import (
    component_labels,
    expand_ranges,
    run_ends,
    run_starts,
)

# Pieces whose shared border is shorter than this are treated as touching at a single point.
CONTACT_TOLERANCE = 1e-10
# Parallel walls closer than this are coincident up to floating-point error.
_EPSILON = 1e-12
_PARALLEL_RADIANS = 1e-7
_NODE_TOLERANCE = 1e-11
# Sentinel owner ID for the tile's western and eastern borders.
_FRAME = -1


class Walls(NamedTuple):
    """A tile's walls, sorted by slab and then west to east, with the x of both endpoints."""

    slab: np.ndarray
    edge: np.ndarray
    bottom: np.ndarray
    top: np.ndarray


class Sweep(NamedTuple):
    """A tile's trapezoidal decomposition. Each trapezoid is identified by its western wall."""

    # The y coordinates of the slab boundaries.
    levels: np.ndarray
    walls: Walls
    trapezoids: np.ndarray
    # The number of polygons covering each trapezoid.
    depth: np.ndarray
    # Pairs of entry and exit walls, and the polygon that each pair belongs to.
    spans: np.ndarray
    span_owner: np.ndarray


def sweep(edges: np.ndarray, owners: np.ndarray, size: float) -> Sweep:
    """Sweep edges (x1, y1, x2, y2; southern end first) whose polygon IDs are in ``owners``."""
    # Sort the edges so that a retried task produces the same rows regardless of input order.
    non_horizontal = np.flatnonzero(edges[:, 1] < edges[:, 3])
    non_horizontal = non_horizontal[np.lexsort(edges[non_horizontal].T)]
    edges = np.vstack([edges[non_horizontal], [[0, 0, 0, size], [size, 0, size, size]]])
    owners = np.r_[owners[non_horizontal], _FRAME, _FRAME]
    slopes = (edges[:, 2] - edges[:, 0]) / (edges[:, 3] - edges[:, 1])

    # Intersecting walls appear as out-of-order neighbours; add a level at each intersection.
    levels = np.unique(edges[:, [1, 3]].clip(0, size))
    while True:
        walls = _build_walls(edges, slopes, levels)
        slope = slopes[walls.edge]
        bottom_gap = np.diff(walls.bottom)
        top_gap = np.diff(walls.top)
        tolerance = _EPSILON * (1 + np.minimum(abs(slope[:-1]), abs(slope[1:])))
        intersects = (np.diff(walls.slab) == 0) & (
            np.minimum(bottom_gap, top_gap) < -tolerance
        )
        slab = walls.slab[:-1][intersects]
        fraction = bottom_gap[intersects] / (bottom_gap - top_gap)[intersects]
        refined_levels = np.union1d(
            levels, levels[slab] + fraction * np.diff(levels)[slab]
        )
        if len(refined_levels) == len(levels):
            break
        levels = refined_levels

    owner = owners[walls.edge]
    spans = np.argsort(owner, kind="stable").reshape(-1, 2)
    depth_delta = np.ones(len(owner), dtype=int)
    depth_delta[spans[:, 1]] = -1
    in_tile = np.cumsum(depth_delta * (owner == _FRAME))[:-1] > 0
    parallel = abs(np.diff(np.arctan(slope))) < _PARALLEL_RADIANS
    coincident = parallel & (np.maximum(bottom_gap, top_gap) <= tolerance)
    trapezoids = np.flatnonzero(in_tile & ~coincident)
    depth = np.cumsum(depth_delta * (owner != _FRAME))[trapezoids]
    spans = spans[owner[spans[:, 0]] != _FRAME]
    return Sweep(levels, walls, trapezoids, depth, spans, owner[spans[:, 0]])


def _build_walls(edges: np.ndarray, slopes: np.ndarray, levels: np.ndarray) -> Walls:
    first, last = levels.searchsorted(edges[:, [1, 3]].clip(0, levels[-1]).T)
    edge, slab = expand_ranges(first, last)
    x1, y1, x2, y2 = edges[edge].T
    bottom, top = (
        np.where(y == y2, x2, x1 + (y - y1) * slopes[edge])
        for y in (levels[slab], levels[slab + 1])
    )
    order = np.lexsort((bottom + top, slab))
    return Walls(slab[order], edge[order], bottom[order], top[order])


def _areas(tile: Sweep, west: np.ndarray, east: np.ndarray) -> np.ndarray:
    mid_x = (tile.walls.bottom + tile.walls.top) / 2
    return (mid_x[east] - mid_x[west]) * np.diff(tile.levels)[tile.walls.slab[west]]


def _find_coverage_runs(tile: Sweep, covered: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return the west and east walls of each contiguous run of covered or uncovered trapezoids."""
    is_covered = tile.depth > 0
    keys = tile.walls.slab[tile.trapezoids], is_covered
    mask = is_covered == covered
    first = run_starts(*keys) & mask
    last = run_ends(*keys) & mask
    return tile.trapezoids[first], tile.trapezoids[last] + 1


def shared_areas(tile: Sweep, min_depth: int) -> Counter[frozenset[int]]:
    """Sum area by exact set of covering polygons, for sets of at least ``min_depth`` polygons."""
    overlaps = tile.trapezoids[tile.depth >= min_depth]
    span_idx, overlap_idx = expand_ranges(*overlaps.searchsorted(tile.spans.T))
    owners_by_overlap = defaultdict(set)
    for index, owner in zip(
        overlap_idx.tolist(), tile.span_owner[span_idx].tolist(), strict=True
    ):
        owners_by_overlap[index].add(owner)
    areas = _areas(tile, overlaps, overlaps + 1).tolist()
    totals = Counter()
    for index, owners in owners_by_overlap.items():
        totals[frozenset(owners)] += areas[index]
    return totals


def assign_by_priority(
    tile: Sweep, priorities: np.ndarray
) -> Iterator[tuple[int, float, Sweep]]:
    """Yield each priority, the area its polygons cover, and the tile masked to its trapezoids.

    ``priorities`` has one value per polygon. A trapezoid is assigned to the lowest that covers it.
    """
    unique_priorities, ranks = np.unique(priorities, return_inverse=True)
    span_idx, trapezoid_idx = expand_ranges(*tile.trapezoids.searchsorted(tile.spans.T))
    covering_ranks = ranks[tile.span_owner[span_idx]]
    min_rank = np.full(len(tile.trapezoids), len(unique_priorities))
    np.minimum.at(min_rank, trapezoid_idx, covering_ranks)
    areas = _areas(tile, tile.trapezoids, tile.trapezoids + 1)
    for rank in np.unique(covering_ranks):
        covered_area = areas[np.unique(trapezoid_idx[covering_ranks == rank])].sum()
        yield int(unique_priorities[rank]), float(covered_area), tile._replace(
            depth=min_rank == rank
        )


def find_uncovered_pieces(tile: Sweep) -> list[dict]:
    """Return each connected uncovered piece's area, bounding box and tile-border ``openings``."""
    run_walls = np.array(_find_coverage_runs(tile, covered=False))
    slab = tile.walls.slab[run_walls[0]]
    size = tile.levels[-1]
    bottom = tile.walls.bottom[run_walls]
    top = tile.walls.top[run_walls]
    south = tile.levels[slab]
    north = tile.levels[slab + 1]
    labels = _label_connected_runs(slab, bottom, top)
    border_intervals = _find_border_intervals(
        labels,
        south=(south == 0, *bottom),
        north=(north == size, *top),
        west=(np.maximum(bottom[0], top[0]) < CONTACT_TOLERANCE, south, north),
        east=(np.minimum(bottom[1], top[1]) > size - CONTACT_TOLERANCE, south, north),
    )

    order = np.argsort(labels)
    group_starts = np.flatnonzero(run_starts(labels[order]))
    aggregations = {
        "area": (np.add, _areas(tile, *run_walls)),
        "west": (np.minimum, np.minimum(bottom[0], top[0])),
        "south": (np.minimum, south),
        "east": (np.maximum, np.maximum(bottom[1], top[1])),
        "north": (np.maximum, north),
    }
    stats = {
        name: ufunc.reduceat(values[order], group_starts)
        for name, (ufunc, values) in aggregations.items()
    }
    return [
        {name: values[index] for name, values in stats.items()}
        | {"openings": border_intervals[label]}
        for index, label in enumerate(labels[order][group_starts].tolist())
    ]


def _label_connected_runs(
    slab: np.ndarray, bottom: np.ndarray, top: np.ndarray
) -> np.ndarray:
    """Label connected components, linking runs where one's top overlaps another's bottom."""
    # Complex keys sort by slab and then by x, so a binary search finds the runs above each run.
    lower, upper = expand_ranges(
        np.searchsorted(slab + 1j * bottom[1], slab + 1 + 1j * top[0]),
        np.searchsorted(slab + 1j * bottom[0], slab + 1 + 1j * top[1]),
    )
    west = np.maximum(top[0, lower], bottom[0, upper])
    east = np.minimum(top[1, lower], bottom[1, upper])
    is_connected = east - west > CONTACT_TOLERANCE
    return component_labels(len(slab), lower[is_connected], upper[is_connected])


def _find_border_intervals(
    labels: np.ndarray, **sides: tuple[np.ndarray, ...]
) -> dict[int, list[dict]]:
    """Return the contiguous intervals along which each piece touches each side of the tile."""
    intervals_by_label = defaultdict(list)
    for side, (touches, starts, stops) in sides.items():
        for index in np.flatnonzero(touches):
            intervals = intervals_by_label[int(labels[index])]
            if (
                intervals
                and intervals[-1]["side"] == side
                and intervals[-1]["stop"] == starts[index]
            ):
                intervals[-1]["stop"] = stops[index]
            else:
                intervals.append(
                    {"side": side, "start": starts[index], "stop": stops[index]}
                )
    return intervals_by_label


def cover_outline(tile: Sweep) -> np.ndarray:
    """Return the covered region's non-horizontal edges as rows of x1, y1, x2, y2 and direction.

    Direction 1 runs north and -1 south, so that the interior lies on the left. Walls from the same
    edge are merged, except where another part of the outline touches them.
    """
    west, east = _find_coverage_runs(tile, covered=True)
    boundary_walls = np.r_[west, east]
    order = np.lexsort(
        (tile.walls.slab[boundary_walls], tile.walls.edge[boundary_walls])
    )
    direction = np.repeat([-1, 1], len(west))[order]
    slab, edge, bottom, top = (values[boundary_walls[order]] for values in tile.walls)

    # Sort endpoints by level and x; snap those differing only by floating-point error to one node.
    endpoints, inverse = np.unique(
        np.r_[slab + 1j * bottom, slab + 1 + 1j * top], return_inverse=True
    )
    is_new_node = abs(np.diff(endpoints, prepend=-1)) > _NODE_TOLERANCE
    node = (np.cumsum(is_new_node) - 1)[inverse]
    node_x = endpoints.imag[is_new_node]
    lower, upper = node.reshape(2, -1)

    is_junction = np.bincount(node)[lower] != 2
    first = run_starts(edge, direction, slab - np.arange(len(slab))) | is_junction
    last = np.roll(first, -1)
    south = tile.levels[slab[first]]
    north = tile.levels[slab[last] + 1]
    return np.c_[
        node_x[lower[first]], south, node_x[upper[last]], north, direction[first]
    ]

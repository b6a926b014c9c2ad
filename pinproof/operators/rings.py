"""Assemble the outline edges of a dissolved region into polygons within a single task.

Points are complex numbers, and every edge is directed with the region on its left.
"""

import cmath
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

# Rings with a smaller area than this are floating-point artefacts.
_MIN_AREA = 1e-18


def polygonize_edges(starts: np.ndarray, ends: np.ndarray) -> list[list[np.ndarray]]:
    """Build polygons, each a closed shell and its holes, from the given non-horizontal edges."""
    # Vertical edges from opposite sides of a tile border cancel out where they overlap.
    is_vertical = starts.real == ends.real
    vertical_starts, vertical_ends = _balancing_edges(
        starts[is_vertical], ends[is_vertical]
    )
    starts = np.r_[starts[~is_vertical], vertical_starts]
    ends = np.r_[ends[~is_vertical], vertical_ends]
    # Reconstruct the horizontal edges by connecting unmatched end points to unmatched start points.
    horizontal_starts, horizontal_ends = map(
        _swap_axes, _balancing_edges(_swap_axes(ends), _swap_axes(starts))
    )
    rings = list(
        _trace_rings(
            np.r_[starts, horizontal_starts].tolist(),
            np.r_[ends, horizontal_ends].tolist(),
        )
    )

    shells = sorted(
        (ring for ring in rings if ring_area(ring) > _MIN_AREA), key=ring_area
    )
    polygons = [[shell] for shell in shells]
    for hole in (ring for ring in rings if ring_area(ring) < -_MIN_AREA):
        longest_edge = np.abs(np.diff(hole)).argmax()
        midpoint = hole[longest_edge : longest_edge + 2].mean()
        next((p for p in polygons if _encloses(p[0], midpoint)), polygons[-1]).append(
            hole
        )
    return polygons


def ring_area(ring: np.ndarray) -> float:
    """Return the signed area of a closed ring: positive for a shell and negative for a hole."""
    offsets = ring - ring[0]
    return float((offsets[:-1].conj() * offsets[1:]).imag.sum() / 2)


def _swap_axes(points: np.ndarray) -> np.ndarray:
    return points.imag + 1j * points.real


def _balancing_edges(
    sources: np.ndarray, sinks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vertical source-to-sink edges that do not cancel out, split at every point."""
    points, point_idx = np.unique(np.r_[sources, sinks], return_inverse=True)
    net_flow = (
        np.bincount(point_idx, np.repeat([1, -1], len(sources))).cumsum().astype(int)
    )
    segment_idx = np.repeat(np.arange(len(net_flow)), abs(net_flow))
    is_reversed = net_flow[segment_idx] < 0
    return points[segment_idx + is_reversed], points[segment_idx + ~is_reversed]


def _trace_rings(starts: list[complex], ends: list[complex]) -> Iterator[np.ndarray]:
    """Yield closed rings, always taking the leftmost turn to separate rings that touch at a point."""
    adjacency = defaultdict(list)
    for start, end in zip(starts, ends, strict=True):
        adjacency[start].append(end)
    for origin in starts:
        path, path_indices, heading = [origin], {origin: 0}, 1
        while successors := adjacency[current := path[-1]]:
            turn_angles = [
                cmath.phase((successor - current) / heading) for successor in successors
            ]
            point = successors.pop(turn_angles.index(max(turn_angles)))
            heading = point - current
            if point in path_indices:
                yield np.array([*path[path_indices[point] :], point])
                while path[-1] != point:
                    del path_indices[path.pop()]
            else:
                path_indices[point] = len(path)
                path.append(point)


def _encloses(ring: np.ndarray, point: complex) -> bool:
    offsets = ring - point
    return abs(np.angle(offsets[1:] * offsets[:-1].conj()).sum()) > np.pi

"""Brute-force Python reference implementations used to verify the library's results."""

import json
import math
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from pinproof.vocabulary import REGISTER_COLUMNS


class Number(str):
    """A JSON number that preserves its source text."""


def _reject_token(token: str) -> None:
    raise ValueError(token)


def parse_json(text: str) -> object:
    return json.loads(
        text, parse_float=Number, parse_int=Number, parse_constant=_reject_token
    )


def _to_json(value: object) -> str:
    if isinstance(value, Number):
        return value
    if isinstance(value, list):
        return f"[{','.join(map(_to_json, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_json(key)}:{_to_json(item)}" for key, item in value.items()
            )
            + "}"
        )
    return json.dumps(value, ensure_ascii=False)


def as_text(value: object) -> str | None:
    if value is None:
        return None
    return str(value) if isinstance(value, str) else _to_json(value)


def read_download(content: str) -> tuple[str, list[dict], int]:
    """Parse a download into its layout, string-valued records and number of skipped values."""

    def try_parse(text: str) -> object:
        try:
            return parse_json(text)
        except ValueError:
            return None

    if content.lstrip().startswith("["):
        values = try_parse(content)
        layout = "broken_array" if values is None else "array"
    else:
        values = [try_parse(line) for line in content.split("\n") if line.strip()]
        layout = "lines" if values else "blank"
    objects = [value for value in values or [] if isinstance(value, dict)]
    records = [
        {name: as_text(record.get(name)) for name in REGISTER_COLUMNS}
        for record in objects
    ]
    return layout, records, len(values or []) - len(objects)


def download_records(downloads: list[dict]) -> list[dict]:
    """Extract records from a downloads table, ordered so that later ones supersede earlier ones."""
    return [
        {"file_name": file["file_name"], "record_pos": position} | record
        for file in sorted(
            downloads, key=lambda file: (file["modified_at"], file["file_name"])
        )
        if file["file_name"].endswith(".json")
        for position, record in enumerate(read_download(file["content"])[1], start=1)
    ]


def globe_position(lon: str | None, lat: str | None) -> tuple[float, float] | None:
    texts = [(text or "").replace(",", ".") for text in (lon, lat)]
    if not all(
        re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t, re.ASCII)
        for t in texts
    ):
        return None
    x, y = map(float, texts)
    return (x, y) if abs(x) <= 180 and abs(y) <= 90 else None


def haversine_distances(origin: tuple[float, float], points: np.ndarray) -> np.ndarray:
    (lon, lat), (lons, lats) = np.radians(origin), np.radians(points).T
    haversine = (
        np.sin((lats - lat) / 2) ** 2
        + math.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
    )
    return 2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def neighbours_within(
    positions: dict[int, tuple], radius_m: float
) -> dict[int, list[int]]:
    ids = np.array(list(positions))
    points = np.array(list(positions.values()))
    return {
        i: ids[haversine_distances(point, points) <= radius_m].tolist()
        for i, point in positions.items()
    }


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    adjacency = defaultdict(list)
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    labels = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack += adjacency[node]
    return labels


def hop_counts(
    sources: Iterable[str], edges: Iterable[tuple[str, str]]
) -> dict[str, int]:
    symmetric_edges = [pair for a, b in edges for pair in ((a, b), (b, a))]
    hops, frontier, depth = {}, set(sources), 0
    while frontier:
        hops |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            b for a, b in symmetric_edges if a in frontier and b not in hops
        }, depth + 1
    return hops


def within_one_edit(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) <= 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def parse_polygons(
    geometry: str | None, number_type: type = float
) -> list[list[list[tuple]]]:
    try:
        parsed = (
            json.loads(geometry or "{}", parse_float=number_type, parse_int=number_type)
            or {}
        )
    except ValueError:
        return []
    coordinates = parsed.get("coordinates")
    polygons = {"Polygon": [coordinates], "MultiPolygon": coordinates}.get(
        parsed.get("type"), []
    )
    return [
        [[tuple(vertex[:2]) for vertex in ring] for ring in rings]
        for rings in polygons
        if rings
    ]


def ring_edges(rings: Iterable[list[tuple]]) -> list[tuple[tuple, tuple]]:
    return [edge for ring in rings for edge in pairwise(ring + ring[:1])]


def contains(polygons: list, x: float, y: float) -> bool:
    for rings in polygons:
        crossings = 0
        for (x1, y1), (x2, y2) in ring_edges(rings):
            orientation = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            if (
                orientation == 0
                and min(x1, x2) <= x <= max(x1, x2)
                and min(y1, y2) <= y <= max(y1, y2)
            ):
                break
            crossings += (y1 > y) != (y2 > y) and (orientation > 0) == (y2 > y1)
        else:
            if crossings % 2:
                return True
    return False


def distance_to_rings(rings: Iterable[list[tuple]], x: float, y: float) -> float:
    starts, ends = np.array(
        [(complex(*a), complex(*b)) for a, b in ring_edges(rings)]
    ).T
    segments = ends - starts
    offsets = complex(x, y) - starts
    projections = (
        (offsets * segments.conj()).real / np.maximum(abs(segments) ** 2, 1e-300)
    ).clip(0, 1)
    return abs(offsets - projections * segments).min()


class Trapezoid(NamedTuple):
    """A cell of a vertical slab, with its corners' y-coordinates and the geometries covering it."""

    west: Fraction
    east: Fraction
    lower: tuple
    upper: tuple
    cover: frozenset

    @property
    def area(self) -> Fraction:
        return (sum(self.upper) - sum(self.lower)) * (self.east - self.west) / 2


def exact_overlay(geometries: dict[Hashable, str | None]) -> list[list[Trapezoid]]:
    """Decompose the plane into vertical slabs of trapezoids, using exact arithmetic."""
    polygons_by_edge = defaultdict(set)
    for name, geometry in geometries.items():
        for polygon_index, rings in enumerate(parse_polygons(geometry, Fraction)):
            for a, b in ring_edges(rings):
                if a[0] != b[0]:
                    polygons_by_edge[min(a, b), max(a, b)] ^= {(name, polygon_index)}
    pending_edges = sorted(polygons_by_edge, reverse=True)
    slabs, active_edges = [], []
    for west, east in pairwise(
        sorted({x for edge in polygons_by_edge for x, _ in edge})
    ):
        while pending_edges and pending_edges[-1][0][0] <= west:
            active_edges.append(pending_edges.pop())
        active_edges = [edge for edge in active_edges if edge[1][0] > west]
        slabs += _build_slabs(
            {edge: polygons_by_edge[edge] for edge in active_edges}, west, east
        )
    return slabs


def _build_slabs(
    polygons_by_edge: dict[tuple, set], west: Fraction, east: Fraction
) -> list[list[Trapezoid]]:
    lines = defaultdict(set)
    for ((x1, y1), (x2, y2)), polygon_ids in polygons_by_edge.items():
        lines[
            tuple(y1 + (x - x1) * (y2 - y1) / (x2 - x1) for x in (west, east))
        ] ^= polygon_ids
    sorted_lines = sorted(line for line, polygon_ids in lines.items() if polygon_ids)
    for (a1, a2), (b1, b2) in pairwise(sorted_lines):
        if a2 > b2:
            split_x = west + (east - west) * (b1 - a1) / (b1 - a1 + a2 - b2)
            return _build_slabs(polygons_by_edge, west, split_x) + _build_slabs(
                polygons_by_edge, split_x, east
            )
    trapezoids, covering_polygons = [], set()
    for lower, upper in pairwise([(-math.inf,) * 2, *sorted_lines, (math.inf,) * 2]):
        covering_polygons ^= lines[lower]
        trapezoids.append(
            Trapezoid(
                west,
                east,
                lower,
                upper,
                frozenset(name for name, _ in covering_polygons),
            )
        )
    return [trapezoids]


def exact_gaps(slabs: list[list[Trapezoid]]) -> list[tuple[float, ...]]:
    """Return (west, south, east, north, area) for each enclosed, uncovered region."""
    uncovered = [
        {(i, j): t for j, t in enumerate(slab) if not t.cover}
        for i, slab in enumerate(slabs)
    ]
    cells = {key: cell for slab in uncovered for key, cell in slab.items()}
    exterior = (0, 0)
    edges = [
        (key, exterior)
        for side, outermost in enumerate((uncovered[:1], uncovered[-1:]))
        for slab in outermost
        for key, cell in slab.items()
        if cell.upper[side] > cell.lower[side]
    ]
    edges += [
        (a, b)
        for left, right in pairwise(uncovered)
        for a, p in left.items()
        for b, q in right.items()
        if min(p.upper[1], q.upper[0]) > max(p.lower[1], q.lower[0])
    ]
    gaps = defaultdict(list)
    for key, label in components(cells, edges).items():
        if label != exterior:
            gaps[label].append(cells[key])
    return [
        (
            float(min(cell.west for cell in gap)),
            float(min(min(cell.lower) for cell in gap)),
            float(max(cell.east for cell in gap)),
            float(max(max(cell.upper) for cell in gap)),
            float(sum(cell.area for cell in gap)),
        )
        for gap in gaps.values()
    ]

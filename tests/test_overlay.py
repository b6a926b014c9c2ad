"""Test overlaps, gaps and unions against an exact-arithmetic reference overlay."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from pinproof.operators import overlay
from pinproof.queries import maps, maps_sql, validation_sql
from tests import brute_force
from tests.builders import box, multipolygon, polygon, read_rows, write_tables
from tests.compare import assert_same_rows, query_table


def grid_to_lon_lat(ring, cell_size):
    return [
        [round(103.5 + x * cell_size, 9), round(-6 + y * cell_size, 9)] for x, y in ring
    ]


def tangle(seed, cell_size):
    """Generate small random grid multipolygons that share edges, touch at points and self-intersect."""
    rng = random.Random(seed)

    def generate_rings(x, y):
        return [
            grid_to_lon_lat(
                [
                    [x + rng.randint(0, 4), y + rng.randint(0, 4)]
                    for _ in range(rng.randint(3, 7))
                ],
                cell_size,
            )
            for _ in range(rng.choice([1, 1, 2]))
        ]

    geometries = [
        multipolygon(
            *(
                generate_rings(rng.randint(-9, 6), rng.randint(-9, 6))
                for _ in range(rng.choice([1, 1, 2]))
            )
        )
        for _ in range(90)
    ]
    return geometries + geometries[:3] * 2


def atoll():
    """Build polygons around a multi-tile gap with an island and an adjacent area open to the north."""
    closed_border = {(x, y) for x in range(50) for y in range(50) if {x, y} & {0, 49}}
    open_border = {(x, 0) for x in range(50, 90)} | {(89, y) for y in range(50)}
    squares = [
        polygon(grid_to_lon_lat(box(x, y, x + 1, y + 1), 0.001))
        for x, y in sorted(closed_border | open_border)
    ]
    return [
        *squares,
        polygon(
            grid_to_lon_lat(box(23, 23, 27, 27), 0.001),
            grid_to_lon_lat(box(24, 24, 25, 25), 0.001),
        ),
    ]


MAPS = {
    "decimal tangle": tangle(1, 0.001),
    "tangle on tile borders": tangle(2, 1 / 512),
    "atoll": atoll(),
    "atoll with a stray vertex": [
        *atoll(),
        polygon(grid_to_lon_lat([[1, 0], [140, 90], [0, 2]], 0.001)),
    ],
}


@pytest.fixture(scope="module", params=[*MAPS, "tiny_dir", "odd_dir", "empty_dir"])
def overlaid(request, tmp_path_factory):
    if request.param in MAPS:
        features = [
            {
                "feature_no": feature_no,
                "idsls": f"180100100{feature_no * 3 // 100}",
                "geometry": geometry,
            }
            for feature_no, geometry in enumerate(MAPS[request.param])
        ]
        data_dir = write_tables(
            tmp_path_factory.mktemp("map"), boundary_features=features
        )
    else:
        data_dir = request.getfixturevalue(request.param)
    features = read_rows(data_dir, "boundary_features")
    village_ids = {
        row["feature_no"]: row["idsls"] and row["idsls"][:10] for row in features
    }
    geometries = {row["feature_no"]: row["geometry"] for row in features}
    return data_dir, village_ids, geometries, brute_force.exact_overlay(geometries)


def test_overlaps(spark, overlaid):
    data_dir, village_ids, _, slabs = overlaid
    overlap_areas = Counter()
    for piece in (piece for slab in slabs for piece in slab):
        for pair in combinations(sorted(piece.cover), 2):
            overlap_areas[pair] += piece.area
    expected = (
        (
            a,
            b,
            float(area),
            village_ids[a] is not None and village_ids[a] == village_ids[b],
        )
        for (a, b), area in overlap_areas.items()
        if area > 1e-9
    )
    assert_same_rows(maps.boundary_overlaps(spark, data_dir), expected)


def test_gaps(spark, overlaid):
    data_dir, _, _, slabs = overlaid
    expected = (gap for gap in brute_force.exact_gaps(slabs) if gap[-1] > 1e-8)

    def drop_borderline_gaps(gaps):
        return [gap for gap in gaps if gap[-1] > 1.001e-8]

    assert_same_rows(
        drop_borderline_gaps(maps.boundary_gaps(spark, data_dir).collect()),
        drop_borderline_gaps(expected),
    )


def assert_outlines(geometries, area, outline):
    """Assert that the outline covers the geometries' union exactly once, within a boundary tolerance."""
    polygons = brute_force.parse_polygons(outline)
    parts = {
        ("part", part_no): polygon(*rings) for part_no, rings in enumerate(polygons)
    }
    pieces = [
        piece
        for slab in brute_force.exact_overlay(geometries | parts)
        for piece in slab
    ]
    union_area = sum(piece.area for piece in pieces if piece.cover & geometries.keys())
    mismatch_area = sum(
        piece.area
        for piece in pieces
        if len(piece.cover & parts.keys()) != bool(piece.cover & geometries.keys())
    )
    edges = [
        frozenset(edge) for rings in polygons for edge in brute_force.ring_edges(rings)
    ]
    perimeter = sum(math.dist(*edge) for edge in edges if len(edge) == 2)
    assert (outline is None) == (union_area == 0)
    assert (
        abs(area - union_area) <= perimeter * 1e-11
        and mismatch_area <= perimeter * 1e-11
    )
    assert all(
        ring[0] == ring[-1] and len(ring) >= 4 for rings in polygons for ring in rings
    )
    assert all(count == 1 for edge, count in Counter(edges).items() if len(edge) == 2)


def test_village_outlines(spark, overlaid):
    data_dir, village_ids, geometries, _ = overlaid
    outlines = maps.dissolve_villages(spark, data_dir).collect()
    feature_counts = Counter(
        village_id for village_id in village_ids.values() if village_id is not None
    )
    assert_same_rows((row[:2] for row in outlines), feature_counts.items())
    for village_id, _, area, outline in outlines:
        village_geometries = {
            n: geometries[n] for n in village_ids if village_ids[n] == village_id
        }
        assert_outlines(village_geometries, area, outline)


def test_overlaps_are_assigned_to_lowest_feature_number(spark, overlaid):
    data_dir, _, geometries, slabs = overlaid
    areas_before = Counter()
    areas_after = Counter()
    features_by_record = defaultdict(list)
    for piece in (piece for slab in slabs for piece in slab if piece.cover):
        areas_before.update(dict.fromkeys(piece.cover, piece.area))
        areas_after[min(piece.cover)] += piece.area
    for row in query_table(data_dir, validation_sql.CONTAINING_FEATURES).to_pylist():
        features_by_record[row["record_no"]].append(row["feature_no"])
    points_before = Counter(sum(features_by_record.values(), []))
    points_after = Counter(map(min, features_by_record.values()))

    resolved_rows = maps.resolve_overlaps(spark, data_dir).collect()
    assert sorted(row.feature_no for row in resolved_rows) == sorted(geometries)
    for feature_no, _, area_before, area_after, outline, *point_counts in resolved_rows:
        expected_areas = pytest.approx(
            [float(areas_before[feature_no]), float(areas_after[feature_no])], abs=1e-11
        )
        assert [area_before, area_after] == expected_areas and point_counts == [
            points_before[feature_no],
            points_after[feature_no],
        ]
        assert (outline is None) == (area_after == 0)

    rng = random.Random(0)
    resolved_geometries = {row.feature_no: row.resolved for row in resolved_rows}
    old, new = (
        {n: brute_force.parse_polygons(g) for n, g in m.items()}
        for m in (geometries, resolved_geometries)
    )
    vertices = [
        vertex for polygons in old.values() for rings in polygons for vertex in rings[0]
    ]
    for x, y in rng.sample(vertices, min(len(vertices), 150)):
        x, y = x + rng.gauss(0, 0.001), y + rng.gauss(0, 0.001)
        old_matches, new_matches = (
            [n for n in m if brute_force.contains(m[n], x, y)] for m in (old, new)
        )
        assert new_matches == sorted(old_matches)[:1]


@pytest.mark.parametrize("overlaid", ["decimal tangle", "atoll"], indirect=True)
def test_subdividing_dense_tiles_preserves_results(spark, overlaid, monkeypatch):
    monkeypatch.setattr(overlay, "_CROWD", 2)
    test_overlaps(spark, overlaid)
    test_gaps(spark, overlaid)
    test_village_outlines(spark, overlaid)


def test_repaired_features_preserve_coverage_and_pass_validation(
    spark, any_dir, tmp_path
):
    ring_errors_sql = f"""SELECT feature_no, string_agg(fault, ',' ORDER BY fault)
                      FROM ({maps_sql.VALIDITY_ERRORS})
                      WHERE fault NOT IN ('no_id', 'repeated_id', 'no_geometry') GROUP BY ALL"""
    geometries = {
        r["feature_no"]: r["geometry"] for r in read_rows(any_dir, "boundary_features")
    }
    repairs = maps.repair_boundaries(spark, any_dir).collect()
    assert_same_rows(
        (row[:2] for row in repairs), query_table(any_dir, ring_errors_sql)
    )
    for feature_no, _, area, repaired_geometry in repairs:
        assert_outlines({feature_no: geometries[feature_no]}, area, repaired_geometry)
    features = [
        {"feature_no": row.feature_no, "geometry": row.repaired} for row in repairs
    ]
    assert not query_table(
        write_tables(tmp_path, boundary_features=features), ring_errors_sql
    )


def test_dissolve_removes_internal_borders_with_mismatched_vertices(spark, tmp_path):
    halves = [
        [[-3, -3], [3, 3], [3, -3]],
        [[-3, -3], [-1, -1], [2, 2], [3, 3], [-3, 3]],
    ]
    features = [
        {
            "feature_no": feature_no,
            "idsls": "1801001001",
            "geometry": polygon(grid_to_lon_lat(ring, 0.001)),
        }
        for feature_no, ring in enumerate(halves)
    ]
    outline = (
        maps.dissolve_villages(
            spark, write_tables(tmp_path, boundary_features=features)
        )
        .first()
        .outline
    )
    [[ring]] = brute_force.parse_polygons(outline)
    assert sum(
        math.dist(*edge) for edge in brute_force.ring_edges([ring])
    ) == pytest.approx(0.024)

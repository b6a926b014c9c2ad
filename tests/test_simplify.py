import math
import random
from collections import defaultdict

from pinproof.queries import maps
from tests import brute_force
from tests.builders import box, polygon, read_rows, write_tables

TOLERANCE = 1e-4


def douglas_peucker_count(line):
    if len(line) < 3:
        return len(line)
    distances = [
        brute_force.distance_to_rings([[line[0], line[-1]]], *vertex) for vertex in line
    ]
    if max(distances) <= TOLERANCE:
        return 2
    split = distances.index(max(distances))
    return (
        douglas_peucker_count(line[: split + 1])
        + douglas_peucker_count(line[split:])
        - 1
    )


def is_cyclic_subsequence(candidate, ring):
    def matches_from(start):
        remaining = iter(ring[start:] + ring[:start])
        return all(vertex in remaining for vertex in candidate)

    return any(
        matches_from(start)
        for start, vertex in enumerate(ring)
        if vertex == candidate[0]
    )


def assert_valid_simplification(spark, folder):
    originals = {
        row["feature_no"]: brute_force.parse_polygons(row["geometry"])
        for row in read_rows(folder, "boundary_features")
    }
    rows = maps.simplify_boundaries(spark, folder).collect()
    assert sorted(row.feature_no for row in rows) == sorted(originals)
    retention_by_vertex = defaultdict(set)
    vertex_count = 0
    vertex_budget = 0
    for feature_no, vertices_before, vertices_after, simplified in rows:
        old = originals[feature_no]
        new = brute_force.parse_polygons(simplified)
        assert list(map(len, old)) == list(map(len, new)) and (simplified is None) == (
            not old
        )
        old, new = sum(old, []), sum(new, [])
        assert (vertices_before, vertices_after) == (
            sum(map(len, old)),
            sum(map(len, new)),
        )
        for original_ring, ring in zip(old, new, strict=True):
            retained = set(ring)
            assert ring[0] == ring[-1] and len(retained) >= min(
                3, len(set(original_ring))
            )
            assert is_cyclic_subsequence(ring[:-1], original_ring)
            for vertex in original_ring:
                retention_by_vertex[vertex].add(vertex in retained)
                assert (
                    vertex in retained
                    or brute_force.distance_to_rings([ring], *vertex) <= TOLERANCE
                )
            if len(original_ring) > 200:
                vertex_count = vertex_count + len(ring)
                vertex_budget = vertex_budget + 2 * douglas_peucker_count(original_ring)
    assert all(len(outcomes) == 1 for outcomes in retention_by_vertex.values())
    assert vertex_count <= vertex_budget


def test_simplifies_sample_maps(spark, any_dir):
    assert_valid_simplification(spark, any_dir)


def test_simplifies_shared_borders_enclaves_and_slivers(spark, tmp_path):
    rng = random.Random(5)
    border = [
        [step / 20_000, rng.uniform(-6e-5, 6e-5) + math.sin(step / 30) / 1000]
        for step in range(400)
    ]
    circle = [
        [0.01 + math.cos(step / 50) / 500, 0.01 + math.sin(step / 50) / 500]
        for step in range(314)
    ]
    geometries = [
        polygon([*border, [0.02, 0.02], [0, 0.02]], circle),
        polygon([*border[::-1], [0, -0.02], [0.02, -0.02]]),
        polygon((circle[100:] + circle[:100])[::-1]),
        polygon(border[50:54]),
        polygon(box(1, 1, 1.00001, 1.00001)),
        polygon([[2, 2], [2, 2]]),
    ]
    features = [
        {"feature_no": number, "geometry": text}
        for number, text in enumerate(geometries)
    ]
    assert_valid_simplification(
        spark, write_tables(tmp_path, boundary_features=features)
    )

import cmath
import math
import random

import pytest

from pinproof.queries import field_work, field_work_sql
from pinproof.session import session_settings
from tests import brute_force
from tests.builders import (
    box,
    frame,
    build_boundary_map,
    multipolygon,
    polygon,
    read_rows,
)
from tests.compare import assert_same_rows, query_table

POINTS = [(x / 2, y / 2) for x in range(-14, 15) for y in range(-14, 15)]


def random_geometries(seed):
    """Generate multipolygons with unclosed, self-intersecting and overlapping rings.

    Vertices lie on an integer grid so that many test points fall exactly on edges.
    """
    rng = random.Random(seed)

    def make_ring():
        return [
            [rng.randint(-6, 6), rng.randint(-6, 6)] for _ in range(rng.randint(1, 7))
        ]

    return [
        multipolygon(
            *(
                [make_ring() for _ in range(rng.randint(1, 2))]
                for _ in range(rng.randint(1, 2))
            )
        )
        for _ in range(25)
    ]


def expected_matches(geometries, points):
    shapes = [brute_force.parse_polygons(geometry) for geometry in geometries]
    for point in points:
        matches = [
            i for i, shape in enumerate(shapes) if brute_force.contains(shape, *point)
        ]
        yield from ((*point, i, i is not None) for i in matches or [None])


@pytest.mark.parametrize("cell_size", [None, 0.7, 1.0, 64.0])
@pytest.mark.parametrize("broadcast_threshold", ["10MB", "-1"])
def test_spatial_join_is_exact_for_any_grid_and_strategy(
    spark, cell_size, broadcast_threshold
):
    geometries = random_geometries(seed=3)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        located_df = build_boundary_map(spark, geometries, cell_size=cell_size).locate(
            frame(spark, "lon DOUBLE, lat DOUBLE", POINTS), "feature_no"
        )
        assert_same_rows(located_df, expected_matches(geometries, POINTS))


def test_locate_handles_ring_with_thousands_of_vertices(spark):
    rng = random.Random(5)
    vertices = (
        cmath.rect(rng.uniform(2, 7), step * math.tau / 2000) for step in range(2000)
    )
    geometries = [polygon([[vertex.real, vertex.imag] for vertex in vertices])]
    points_df = frame(spark, "lon DOUBLE, lat DOUBLE", POINTS)
    located_df = build_boundary_map(spark, geometries).locate(points_df, "feature_no")
    assert_same_rows(located_df, expected_matches(geometries, POINTS))


def test_grid_index_handles_outlier_vertex(spark):
    geometries = [polygon(box(x / 100, 0, (x + 1) / 100, 0.01)) for x in range(20)]
    geometries.append(polygon([[0, 0], [1e9, 1], [0, 2]]))
    points = [(0.015, 0.005), (500.0, 1.0), (5e8, 1.0), (2e9, 1.0), (-1e300, 1e300)]
    located_df = build_boundary_map(spark, geometries).locate(
        frame(spark, "lon DOUBLE, lat DOUBLE", points), "feature_no"
    )
    assert_same_rows(located_df, expected_matches(geometries, points))


@pytest.mark.parametrize("broadcast_threshold", ["10MB", "-1"])
def test_dense_grid_cells_are_subdivided(spark, broadcast_threshold):
    small_boxes = [
        box(x / 64, y / 64, (x + 1) / 64, (y + 1) / 64)
        for x in range(-9, 9)
        for y in range(12)
    ]
    large_boxes = [box(x, y, x + 1, y + 1) for x in range(-9, 9) for y in range(-9, 9)]
    geometries = list(map(polygon, small_boxes + large_boxes))
    points = POINTS[::7] + [(x / 40, y / 40) for x, y in POINTS]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        boundaries = build_boundary_map(spark, geometries).for_small_batches(
            "feature_no"
        )
        assert boundaries.divided_cells.count() == 2
        located_df = boundaries.locate(
            frame(spark, "lon DOUBLE, lat DOUBLE", points), "feature_no"
        )
        assert_same_rows(located_df, expected_matches(geometries, points))


@pytest.mark.parametrize("radius", [1e-9, 0.6, 3.3])
def test_near_borders(spark, radius):
    geometries = random_geometries(seed=4)[:6]
    distances = (
        (
            *point,
            feature_no,
            float(
                brute_force.distance_to_rings(
                    sum(brute_force.parse_polygons(geometry), []), *point
                )
            ),
        )
        for feature_no, geometry in enumerate(geometries)
        for point in POINTS
    )
    near_border_df = build_boundary_map(spark, geometries, cell_size=1.0).near_borders(
        frame(spark, "lon DOUBLE, lat DOUBLE", POINTS), radius, "feature_no"
    )
    assert_same_rows(near_border_df, (row for row in distances if row[-1] <= radius))


def test_approx_location_check_differs_from_exact_only_near_borders(spark, any_dir):
    shapes = {
        row["feature_no"]: brute_force.parse_polygons(row["geometry"])
        for row in read_rows(any_dir, "boundary_features")
    }
    exact = query_table(
        any_dir, field_work_sql.CONTAINING_FEATURES_PER_CHECK
    ).to_pylist()
    approx = field_work.approx_location_check(spark, any_dir).collect()
    assert sorted(row.check_id for row in approx) == sorted(
        check["check_id"] for check in exact
    )

    def is_near_border(feature_no, check):
        return (
            brute_force.distance_to_rings(
                sum(shapes[feature_no], []), check["lon"], check["lat"]
            )
            <= 2e-4
        )

    checks_by_id = {check["check_id"]: check for check in exact}
    for check_id, is_inside, feature_no in approx:
        check = checks_by_id[check_id]
        assert is_inside == (feature_no is not None)
        if is_inside:
            assert feature_no in check["features"] or is_near_border(feature_no, check)
        else:
            assert all(is_near_border(missed, check) for missed in check["features"])

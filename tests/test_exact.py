"""Test points on and near diagonal edges against exact rational arithmetic."""

import math
import random
from fractions import Fraction

from pinproof.functions.exact import orientation_sql
from tests.builders import frame, build_boundary_map, polygon
from tests.compare import assert_same_rows


def side(x1, y1, x2, y2, x, y) -> int:
    cross_product = (x - x1) * (y2 - y1) - (x2 - x1) * (y - y1)
    return (cross_product > 0) - (cross_product < 0)


def point_near_edge(
    rng: random.Random, x1: float, y1: float, x2: float, y2: float
) -> tuple[float, float]:
    """Return a point on the edge, up to rounding, sometimes shifting x by one ULP.

    An x of zero is never shifted, to avoid subnormal doubles.
    """
    t = rng.choice([0.25, 0.5, rng.uniform(0.05, 0.95)])
    x, y = x1 + t * (x2 - x1), y1 + t * (y2 - y1)
    return x and math.nextafter(x, rng.choice([-math.inf, x, x, math.inf])), y


def test_orientation_matches_exact_arithmetic(spark):
    rng, cases = random.Random(0), []
    for _ in range(6000):
        centre, scale = rng.choice(
            [(105, 0.01), (0, 1), (0, 1e-100), (0, 1e140), (1, 1e9)]
        )
        offsets = (
            rng.choice([rng.uniform(-1, 1), rng.randrange(9) / 8]) for _ in range(4)
        )
        edge = [centre + scale * offset for offset in offsets]
        cases.append((*edge, *point_near_edge(rng, *edge)))
    exact = [side(*map(Fraction, case)) for case in cases]
    assert (
        exact.count(0) > 50
        and sum(side(*c) != sign for c, sign in zip(cases, exact)) > 500
    )

    df = frame(
        spark, ", ".join(f"{name} DOUBLE" for name in "x1 y1 x2 y2 x y".split()), cases
    )
    edges_df = df.selectExpr("struct(x1, y1, x2, y2) AS e", "x", "y")
    orientations_df = edges_df.selectExpr(orientation_sql("e", "x", "y"))
    assert [sign for (sign,) in orientations_df.collect()] == exact


def test_point_near_shared_border_matches_only_containing_feature(spark):
    rng = random.Random(1)
    border = (-0.3, -0.7, 0.9, 1.1)
    endpoints = [list(border[:2]), list(border[2:])]
    boundaries = build_boundary_map(
        spark, [polygon([*endpoints, [-0.3, 1.1]]), polygon([*endpoints, [0.9, -0.7]])]
    )
    points = list({point_near_edge(rng, *border) for _ in range(2000)})
    expected = [
        {-1: 0, 1: 1}.get(side(*map(Fraction, (*border, *point)))) for point in points
    ]
    assert (
        sum(side(*border, *point) == 0 for point in points) > expected.count(None) + 100
    )
    located_df = boundaries.locate(
        frame(spark, "lon DOUBLE, lat DOUBLE", points), "feature_no"
    )
    actual = {(row.lon, row.lat): row.feature_no for row in located_df.collect()}
    assert actual == dict(zip(points, expected))
    assert_same_rows(located_df.selectExpr("count(*)"), [(len(points),)])

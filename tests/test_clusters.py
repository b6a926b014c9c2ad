import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pinproof.functions.text import one_edit_apart_sql, one_edit_signatures_sql
from pinproof.operators.density import find_dense_clusters
from pinproof.operators.median import geometric_medians
from pinproof.operators.proximity import (
    SimilarityRule,
    find_nearest_candidates,
    proximity_links,
)
from pinproof.operators.zoning import build_compact_zones
from pinproof.queries import clusters, validation_sql
from tests import brute_force
from tests.builders import frame, read_rows
from tests.compare import assert_same_rows, query_table

POINT_SCHEMA = "id BIGINT, lon DOUBLE, lat DOUBLE"
DEGREES_PER_METRE = 1 / 111_195


def generate_clustered_positions(seed):
    """Generate dense clusters about one search radius apart, plus scattered points.

    Also include points near a pole and the antimeridian.
    """
    rng = random.Random(seed)

    def sample_cluster(size, east_m, stddev_m):
        return [
            (
                30 + rng.gauss(east_m, stddev_m) * DEGREES_PER_METRE,
                rng.gauss(0, stddev_m) * DEGREES_PER_METRE,
            )
            for _ in range(size)
        ]

    positions = (
        sample_cluster(250, 0, 1)
        + sample_cluster(250, 104, 1)
        + sample_cluster(250, 213, 1)
        + sample_cluster(300, 2000, 700)
    )
    positions += [
        (rng.uniform(-180, 180), 90 - rng.uniform(0, 300) * DEGREES_PER_METRE)
        for _ in range(40)
    ]
    positions += [
        (
            sign * (180 - rng.uniform(0, 300) * DEGREES_PER_METRE),
            rng.gauss(0, 99) * DEGREES_PER_METRE,
        )
        for sign in (1, -1) * 20
    ]
    return dict(enumerate(positions))


def build_points_df(spark, positions):
    return frame(
        spark,
        POINT_SCHEMA,
        [(point_id, *point) for point_id, point in positions.items()],
    )


def registered_positions(records):
    valid_records = (row for row in records if row["latlong_status"] == "valid")
    positions = {
        row["record_no"]: brute_force.globe_position(row["longitude"], row["latitude"])
        for row in valid_records
    }
    return {record_no: point for record_no, point in positions.items() if point}


def test_nearest_candidates_include_nearest_without_cross_joining_clusters(spark):
    targets = generate_clustered_positions(1)
    candidates = generate_clustered_positions(2)
    pairs_df = find_nearest_candidates(
        build_points_df(spark, targets),
        build_points_df(spark, candidates),
        150.0,
        3,
        crowd=16,
    )
    pairs = set(pairs_df.select("id", "match_id").collect())
    candidate_coords = np.array(list(candidates.values()))
    for target_id, point in targets.items():
        distances = brute_force.haversine_distances(point, candidate_coords)
        assert all(
            (target_id, i) in pairs
            for i in distances.argsort()[:3]
            if distances[i] <= 150
        )
    assert len(pairs) < 40 * len(targets)


@pytest.mark.parametrize("with_names", [False, True])
def test_proximity_links_match_brute_force_connected_components(spark, with_names):
    rng = random.Random(3)
    positions = generate_clustered_positions(3)
    names = {
        n: rng.choice(["".join(rng.choices("ABCD", k=rng.randint(1, 6))), "AAAAAAAA"])
        for n in positions
    }
    sites_df = frame(
        spark,
        f"{POINT_SCHEMA}, label STRING",
        [(n, *positions[n], names[n]) for n in positions],
    )
    similarity = (
        SimilarityRule(one_edit_apart_sql, one_edit_signatures_sql)
        if with_names
        else None
    )
    links = proximity_links(sites_df, 100.0, similarity, crowd=16).collect()
    all_pairs = (
        (a, b)
        for a, neighbours in brute_force.neighbours_within(positions, 100).items()
        for b in neighbours
        if not with_names or brute_force.within_one_edit(names[a], names[b])
    )
    assert brute_force.components(positions, links) == brute_force.components(
        positions, all_pairs
    )


def expected_clusters(positions):
    neighbours = brute_force.neighbours_within(positions, 100)
    cores = {point_id for point_id in positions if len(neighbours[point_id]) >= 5}
    labels = brute_force.components(
        cores, ((a, b) for a in cores for b in neighbours[a] if b in cores)
    )
    for point_id in positions:
        label = min(
            (labels[n] for n in neighbours[point_id] if n in cores), default=None
        )
        yield point_id, (
            "core" if point_id in cores else "noise" if label is None else "border"
        ), label


def test_dense_clusters(spark):
    positions = generate_clustered_positions(4)
    positions |= {5000 + i: positions[800 + i // 3] for i in range(60)}
    result_df = find_dense_clusters(build_points_df(spark, positions), 100.0, 5)
    assert_same_rows(
        result_df.select("id", "point_type", "cluster"), expected_clusters(positions)
    )


def test_anomaly_hotspots(spark, any_dir):
    anomalies = query_table(any_dir, validation_sql.ANOMALIES).to_pylist()
    positions = {
        r["record_no"]: brute_force.globe_position(r["longitude_gc"], r["latitude_gc"])
        for r in anomalies
    }
    expected = expected_clusters(
        {record_no: point for record_no, point in positions.items() if point}
    )
    assert_same_rows(clusters.anomaly_hotspots(spark, any_dir), expected)


def test_duplicate_business_groups(spark, any_dir):
    records = read_rows(any_dir, "register_records")
    name_keys = {
        row["record_no"]: re.sub("[^A-Za-z0-9]", "", row["nama_usaha"] or "").upper()
        for row in records
    }
    last_record_by_id = {row["idsbr"]: row["record_no"] for row in records}
    links = [
        (row["record_no"], last_record_by_id[row["idsbr"]])
        for row in records
        if row["idsbr"] is not None
    ]
    links += [
        (a, b)
        for a, neighbours in brute_force.neighbours_within(
            registered_positions(records), 50
        ).items()
        for b in neighbours
        if name_keys[a]
        and name_keys[b]
        and brute_force.within_one_edit(name_keys[a], name_keys[b])
    ]
    groups = brute_force.components(name_keys, links)
    sizes = Counter(groups.values())
    expected = ((record_no, group, sizes[group]) for record_no, group in groups.items())
    assert_same_rows(clusters.duplicate_business_groups(spark, any_dir), expected)


def least_mean_distance(points):
    """Return the minimum mean distance from any location to ``points``.

    Nests a grid search over y in a golden-section search over x. This is valid because the
    mean distance is convex.
    """

    def minimise(cost, low, high):
        ratio = (5**0.5 - 1) / 2
        while high - low > 1e-8:
            left = high - ratio * (high - low)
            right = low + ratio * (high - low)
            low, high = (low, right) if cost(left) < cost(right) else (left, high)
        return cost(low)

    def minimise_over_y(x):
        low, high = points.imag.min(), points.imag.max()
        for _ in range(9):
            ys = np.linspace(low, high, 41)
            costs = abs(points - (x + 1j * ys[:, None])).mean(axis=1)
            low = ys[max(costs.argmin() - 1, 0)]
            high = ys[min(costs.argmin() + 1, 40)]
        return costs.min()

    return minimise(minimise_over_y, points.real.min(), points.real.max())


def assert_medians(rows, groups):
    assert_same_rows(
        (row[:2] for row in rows),
        ((name, len(points)) for name, points in groups.items()),
    )
    for name, _, lon, lat in rows:
        points = np.array([complex(*point) for point in groups[name]])
        assert (
            abs(points - complex(lon, lat)).mean() <= least_mean_distance(points) + 1e-7
        ), name


@pytest.mark.parametrize("task_sites", [2, 1000])
def test_geometric_medians_handle_edge_cases(spark, task_sites):
    rng = random.Random(5)
    cluster = [(rng.gauss(104, 0.01), rng.gauss(-6, 0.001)) for _ in range(300)]
    groups = {
        "one": [(1.0, 2.0)],
        "two": [(-170.0, -80.0), (170.0, 80.0)],
        "on a point": [(0.0, 0.0)] * 3 + [(1.0, 0.0), (0.0, 1.0), (5.0, 5.0)],
        "line": [(float(step**2), step**2 / 2) for step in range(8)],
        "strays": cluster + [(0.0, 0.0)] * 140 + [(-6.0, 80.0)],
        "two camps": cluster[:50] + [(lat, lon / 2) for lon, lat in cluster[50:100]],
    }
    rows = [(name, *point) for name, points in groups.items() for point in points]
    medians_df = geometric_medians(
        frame(spark, "name STRING, lon DOUBLE, lat DOUBLE", rows), "name", task_sites
    )
    assert_medians(medians_df.collect(), groups)


def test_village_median_centres(spark, any_dir):
    groups = defaultdict(list)
    for row in read_rows(any_dir, "register_records"):
        point = brute_force.globe_position(row["longitude_gc"], row["latitude_gc"])
        if (
            point
            and row["kode_wilayah"]
            and (row["gcs_result"], row["latlong_status_gc"]) == ("1", "valid")
        ):
            groups[row["kode_wilayah"]].append(point)
    assert_medians(clusters.village_median_centres(spark, any_dir).collect(), groups)


def assert_compact_zones(rows, members, zone_size):
    """Assert that zones are valid and compact. ``members`` maps each id to (area, position)."""
    assert_same_rows(
        (row[:2] for row in rows),
        ((point_id, area) for point_id, (area, _) in members.items()),
    )
    areas = defaultdict(list)
    for row in sorted(rows, key=lambda row: (members[row[0]][1][0], row[0])):
        areas[row[1]].append((complex(*members[row[0]][1]), row[2], complex(*row[3:])))
    for area in areas.values():
        points, zones, centres = map(np.array, zip(*area, strict=True))
        max_zones = -(-len(points) // zone_size)
        assert set(zones) == set(range(1, zones.max() + 1)) and zones.max() <= max_zones
        assert all(
            abs(centres[zones == z] - points[zones == z].mean()).max() < 1e-9
            for z in set(zones)
        )
        min_distances = abs(points[:, None] - np.unique(centres)).min(axis=1)
        assert (abs(points - centres) <= min_distances + 1e-12).mean() >= 0.99
        strips = np.arange(len(points)) * max_zones // len(points)
        baseline_inertia = sum(
            points[strips == strip].var() * (strips == strip).sum()
            for strip in range(max_zones)
        )
        assert (abs(points - centres) ** 2).sum() <= baseline_inertia * (
            1 + 1e-9
        ) + 1e-20


@pytest.mark.parametrize("block_zones", [8, 1000])
def test_compact_zones(spark, block_zones):
    rng = random.Random(6)
    areas = {
        "plain": [(rng.random(), rng.random()) for _ in range(400)],
        "one pin": [(0.1, 0.7)] * 200
        + [(rng.random(), rng.random()) for _ in range(100)]
        + [(99.0, 9.0)],
        "line": [(rng.random(), 5.0) for _ in range(200)],
        "single": [(3.0, 3.0)],
    }
    members = dict(
        enumerate((area, point) for area, points in areas.items() for point in points)
    )
    rows = [(point_id, area, *point) for point_id, (area, point) in members.items()]
    zones_df = build_compact_zones(
        frame(spark, "id BIGINT, area STRING, lon DOUBLE, lat DOUBLE", rows),
        10,
        block_zones,
    )
    assert_compact_zones(zones_df.collect(), members, 10)


def test_field_work_zones(spark, any_dir):
    records = [
        row
        for row in read_rows(any_dir, "register_records")
        if row["kdkab"] and not row["gcs_result"]
    ]
    areas = {row["record_no"]: row["kdkab"] for row in records}
    members = {
        record_no: (areas[record_no], point)
        for record_no, point in registered_positions(records).items()
    }
    assert_compact_zones(
        clusters.field_work_zones(spark, any_dir).collect(), members, 100
    )

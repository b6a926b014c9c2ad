"""Test that heavily duplicated geometries and checks neither change results nor skew tasks."""

import pyarrow.parquet as pq
import pytest

from pinproof.analysis.map_editions import compute_revision_impact
from pinproof.operators.containment import with_polygons
from pinproof.queries import locations
from pinproof.streaming import checks
from tests import odd_tables
from tests.builders import (
    arrow_table,
    box,
    frame,
    build_boundary_map,
    polygon,
    write_tables,
)
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def copied_dir(tmp_path_factory):
    """Write the edge-case tables with two overlapping geometries duplicated under every map id."""
    tables = odd_tables.build()
    features = tables["boundary_features"]
    duplicates = [
        row | {"geometry": features[n]["geometry"]}
        for row in features * 7
        for n in (0, 7)
    ]
    duplicates.append(duplicates[0] | {"idsls": None})
    features += [row | {"feature_no": -100 - i} for i, row in enumerate(duplicates)]
    return write_tables(tmp_path_factory.mktemp("copied"), **tables)


@pytest.mark.parametrize(
    ("drawn", "expected"), [(2, [(0, 1), (1, 1)]), (5000, [(0, 5000)])]
)
def test_heavily_duplicated_geometries_yield_single_match(spark, drawn, expected):
    boundaries = build_boundary_map(
        spark, [polygon(box(0, 0, 2, 2))] * drawn + [None] * 500
    )
    point_df = frame(spark, "lon DOUBLE, lat DOUBLE", [(1.0, 1.0)])
    located_df = boundaries.merging_copies("feature_no").locate(
        point_df, "feature_no", "copies"
    )
    assert_same_rows(located_df.select("feature_no", "copies"), expected)


def test_geometries_are_not_deduplicated_across_map_editions(spark):
    def build_edition(*ids):
        features = [
            {"idsls": idsls, "geometry": polygon(box(0, 0, 2, 2))} for idsls in ids
        ]
        return with_polygons(frame(spark, "boundary_features", features * 100))

    found = {"gcs_result": "1", "latlong_status_gc": "valid"}
    record = found | {"record_no": 1, "longitude_gc": "1", "latitude_gc": "1"}
    register = frame(spark, "register_records", [record])
    impact_df = compute_revision_impact(
        register, build_edition("b", None, "a"), build_edition(None, "c")
    )
    assert_same_rows(impact_df, [(1, True, True, "a", "c")])


def test_checks_are_deduplicated_before_shuffle(spark, tmp_path):
    rows = [{"check_id": i if i % 3 else 0, "idsbr": "a"} for i in range(9000)]
    (inbox := tmp_path / "inbox").mkdir()
    pq.write_table(arrow_table("ground_checks", rows), inbox / "checks.parquet")
    job = checks.LatestChecks(spark, tmp_path / "job")
    query = job.start(checks.read_check_stream(spark, str(inbox)))
    query.awaitTermination()
    [dedupe] = (
        s for s in query.recentProgress[0].stateOperators if s.operatorName == "dedupe"
    )
    assert dedupe.customMetrics["numDroppedDuplicateRows"] < 10
    assert_same_rows(job.result().select("check_id", "checks"), [(8999, 6001)])

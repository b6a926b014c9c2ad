import json
import math
from collections import Counter
from pathlib import Path

import pytest

from pinproof.analysis.flags import UnreadableCoordinates
from pinproof.plans.ground_check import published_stages, run_ground_check
from pinproof.queries import dashboard, maps, validation, validation_sql
from pinproof.sources.workbooks import read_workbooks
from pinproof.vocabulary import AREA_NAMES, FACETS, FLAG
from tests import brute_force
from tests.builders import (
    box,
    feature_collection,
    polygon,
    read_rows,
    write_files,
    write_tables,
)
from tests.compare import assert_same_rows, query_table, collect_rows


def revised_features(data_dir):
    files = sorted(
        read_rows(data_dir, "boundary_files"), key=lambda file: file["file_name"]
    )
    features = (
        feature for file in files for feature in json.loads(file["content"])["features"]
    )
    return [
        {
            name: brute_force.as_text(feature["properties"].get(name))
            for name in ("idsls", *AREA_NAMES)
        }
        | {"feature_no": feature_no, "geometry": json.dumps(feature["geometry"])}
        for feature_no, feature in enumerate(features)
    ]


def build_tables_from_raw_files(data_dir, output_dir):
    """Parse the raw files into register and boundary tables and return their directory."""
    records = brute_force.download_records(read_rows(data_dir, "register_files"))
    return write_tables(
        output_dir,
        register_records=[
            record | {"record_no": record_no}
            for record_no, record in enumerate(records)
        ],
        boundary_features=revised_features(data_dir),
    )


def test_stored_run_dashboard_panels_match_reference_filters(spark, any_dir, tmp_path):
    parsed_dir = build_tables_from_raw_files(any_dir, tmp_path)
    features = [
        row
        | {
            "vertices": sum(
                map(len, sum(brute_force.parse_polygons(row["geometry"]), []))
            )
        }
        for row in revised_features(any_dir)
    ]
    anomalies, points = (
        query_table(parsed_dir, sql).to_pylist()
        for sql in (validation_sql.ANOMALIES, validation_sql.PUBLISHED_POINTS)
    )
    panels = {
        "recap": (anomalies, ("nmkab", "gc_username")),
        "marker": (points, FACETS),
        "boundary": (features, AREA_NAMES),
    }
    result_df = dashboard.explore_ground_check_run(spark, any_dir)
    expected = (
        [selection["selection_id"], panel, *map(row.get, result_df.columns[2:])]
        for selection in read_rows(any_dir, "dashboard_selections")
        for panel, (rows, facets) in panels.items()
        for row in rows
        if all(selection[facet] in (None, row[facet]) for facet in facets)
    )
    assert_same_rows(result_df, expected)


def test_full_and_resumed_runs_match_reference_sql(spark, any_dir, tmp_path):
    parsed_dir = build_tables_from_raw_files(any_dir, tmp_path)
    records = read_rows(parsed_dir, "register_records")
    stage_counts = [
        Counter(collect_rows(query_table(parsed_dir, sql).select(["kdkab", FLAG])))
        for sql in (
            validation_sql.FLAGGED_REGISTER,
            validation_sql.WORKBOOK_ROWS,
            validation_sql.PUBLISHED_POINTS,
        )
    ]
    assert_same_rows(
        validation.ground_check_run(spark, any_dir),
        (
            (*group, *(counts[group] for counts in stage_counts))
            for group in stage_counts[0]
        ),
    )
    stages = ("extract", "flag", "workbooks", "geojson")
    assert_same_rows(
        validation.resume_ground_check_run(spark, any_dir),
        zip(
            (1, 2, 3, 4),
            stages,
            (1, 1, 2, 2),
            (len(records), *map(Counter.total, stage_counts)),
            strict=True,
        ),
    )


def build_download_json(*longitudes):
    base_record = {"gcs_result": 1, "latlong_status_gc": "valid", "latitude_gc": 1}
    return json.dumps(
        [
            base_record | {"idsbr": n, "kdkab": n, "longitude_gc": lon}
            for n, lon in enumerate(longitudes)
        ]
    )


def test_runs_publish_only_when_complete_and_reuse_only_unchanged_stages(
    spark, tmp_path
):
    downloads_dir = write_files(
        tmp_path / "downloads", {"a.json": build_download_json(1, 5, 9)}
    )
    boundaries_dir = write_files(
        tmp_path / "map",
        {"m.geojson": feature_collection([{"geometry": polygon(box(0, 0, 2, 2))}])},
    )
    output_dir = str(tmp_path / "out")

    def run_pipeline(**options):
        stages = run_ground_check(
            spark, downloads_dir, boundaries_dir, output_dir, **options
        )
        assert stages == published_stages(spark, output_dir)
        return [stage.attempt for stage in stages.values()]

    def read_exported_ids():
        stages = published_stages(spark, output_dir)
        points = json.loads(
            Path(stages["geojson"].path.removeprefix("file:")).read_bytes()
        )["features"]
        exported_ids = sorted(
            row.idsbr
            for row in read_workbooks(
                spark, stages["workbooks"].path, ["idsbr"]
            ).collect()
        )
        assert exported_ids == sorted(point["properties"]["idsbr"] for point in points)
        workbooks_dir = Path(stages["workbooks"].path.removeprefix("file:"))
        assert {path.name for path in workbooks_dir.iterdir()} == {
            "manifest",
            *(f"data_anomali_18{regency}.xlsx" for regency in exported_ids),
        }
        return exported_ids

    def interrupt_at(target_stage):
        def on_progress(stage, _):
            if stage == target_stage:
                raise InterruptedError

        return on_progress

    with pytest.raises(InterruptedError):
        run_pipeline(on_progress=interrupt_at("workbooks"))
    assert published_stages(spark, output_dir) == {}
    assert run_pipeline() == [1, 1, 2, 2] and read_exported_ids() == ["1", "2"]
    assert run_pipeline() == [1, 1, 2, 2]

    write_files(
        tmp_path / "map",
        {"n.geojson": feature_collection([{"geometry": polygon(box(4, 0, 6, 2))}])},
    )
    with pytest.raises(InterruptedError):
        run_pipeline(on_progress=interrupt_at("geojson"))
    assert read_exported_ids() == ["1", "2"]
    assert run_pipeline() == [1, 4, 4, 5] and read_exported_ids() == ["2"]

    write_files(tmp_path / "downloads", {"a.json": build_download_json("1,5")})
    with pytest.raises(UnreadableCoordinates):
        run_pipeline()
    assert read_exported_ids() == ["2"]
    assert run_pipeline(strict=False) == [6, 7, 7, 7] and read_exported_ids() == []

    write_files(tmp_path / "downloads", {"a.json": build_download_json(9, 9)})
    with pytest.raises(InterruptedError):
        run_pipeline(on_progress=interrupt_at("workbooks"))
    write_files(tmp_path / "downloads", {"a.json": build_download_json(1, 9)})
    assert run_pipeline() == [9, 9, 9, 9] and read_exported_ids() == ["1"]


def test_boundary_version_changes(spark, any_dir):
    def index_by_id(features):
        first_by_id = {}
        for row in sorted(features, key=lambda row: row["feature_no"]):
            edges = brute_force.ring_edges(
                sum(brute_force.parse_polygons(row["geometry"]), [])
            )
            edge_set = {frozenset(edge) for edge in edges if math.dist(*edge)}
            first_by_id.setdefault(
                row["idsls"], ([row[name] for name in AREA_NAMES], edge_set)
            )
        first_by_id.pop(None, None)
        return first_by_id

    old = index_by_id(read_rows(any_dir, "boundary_features"))
    new = index_by_id(revised_features(any_dir))
    expected = [
        *((idsls, "added", None, None) for idsls in new.keys() - old.keys()),
        *((idsls, "removed", None, None) for idsls in old.keys() - new.keys()),
        *(
            (
                idsls,
                "changed",
                *(a != b for a, b in zip(old[idsls], new[idsls], strict=True)),
            )
            for idsls in old.keys() & new.keys()
            if old[idsls] != new[idsls]
        ),
    ]
    assert_same_rows(maps.boundary_version_changes(spark, any_dir), expected)


def test_map_revision_impact(spark, any_dir, tmp_path):
    revised_dir = write_tables(
        tmp_path,
        register_records=read_rows(any_dir, "register_records"),
        boundary_features=revised_features(any_dir),
    )
    containment_sql = f"""SELECT record_no, count(feature_no) > 0, min(iddesa)
                 FROM ({validation_sql.CONTAINING_FEATURES})
                 GROUP BY record_no ORDER BY record_no"""
    old, new = (
        collect_rows(query_table(data_dir, containment_sql))
        for data_dir in (any_dir, revised_dir)
    )
    expected = (
        (a[0], a[1], b[1], a[2], b[2]) for a, b in zip(old, new, strict=True) if a != b
    )
    assert_same_rows(maps.map_revision_impact(spark, any_dir), expected)

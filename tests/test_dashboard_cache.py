"""Test that the dashboard service caches each published run and never serves unpublished ones."""

from pathlib import Path

import pytest

from pinproof.plans import ground_check
from pinproof.plans.dashboard_view import (
    DashboardService,
    as_selection,
    explore_published,
)
from pinproof.plans.ground_check import NothingPublished, PublishedRun, prepare_run
from pinproof.session import session_settings
from pinproof.storage.tables import VersionedTable
from pinproof.vocabulary import FLAG, IS_ANOMALY
from tests.builders import box, frame, polygon
from tests.compare import assert_same_rows, collect_rows
from tests.plans import executed_nodes


def count_cached_tables(spark) -> int:
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def test_dashboard_caches_run_and_reloads_on_publish(spark, tmp_path):
    def write_run(*regencies):
        anomaly = {
            "gcs_result": "1",
            "latitude_gc": "1",
            "longitude_gc": "2",
            "nmkec": "x",
        }
        register = frame(
            spark, "register_records", [anomaly | {"nmkab": r} for r in regencies]
        )
        return prepare_run(register, frame(spark, "boundary_features", []), tmp_path)

    def collect_overview(overview_df):
        return collect_rows(overview_df.select("run_no", "points", "top_regency"))

    unfiltered = as_selection(spark)
    baseline = count_cached_tables(spark)
    with DashboardService(spark, tmp_path) as service:
        first_run = write_run("A", "B", "B")
        with pytest.raises(NothingPublished):
            service.overview(unfiltered)
        stages = first_run.publish()
        initial_df = service.overview(unfiltered)
        assert collect_overview(initial_df) == [(1, 3, "B")]

        # Corrupt the published file so that any attempt to reread it fails.
        Path(stages["geojson"].path.removeprefix("file:")).write_text("made-up damage")
        view = service.view(nmkab="A", nmkec="unknown")
        assert_same_rows(view.selection, [("A", None, None, None, True)])
        assert_same_rows(view.summary, [(0, None, 1), (1, "A", 1)])
        assert (
            executed_nodes(view.recap, "InMemoryTableScan") and view.recap.count() == 1
        )
        assert count_cached_tables(spark) == baseline + 2

        first_run.publish()
        second_run = write_run("C")
        assert collect_overview(service.overview(unfiltered)) == [(2, 3, "B")]
        second_run.publish()
        assert collect_overview(service.overview(unfiltered)) == [(3, 1, "C")]
        assert (
            collect_overview(initial_df) == [(1, 3, "B")]
            and count_cached_tables(spark) <= baseline + 2
        )
    assert count_cached_tables(spark) == baseline

    PublishedRun.open(spark, tmp_path).name_tables("published_")
    assert_same_rows(spark.sql("SELECT nmkab FROM published_flagged"), [("C",)])


def test_analyst_view_is_cached_per_run(spark, tmp_path):
    def publish(*regencies):
        anomaly = {"gcs_result": "1", "latitude_gc": "1"}
        records = [
            anomaly | {"nmkab": r, "longitude_gc": x}
            for r in regencies
            for x in ("2", "?")
        ]
        areas = [{"nmkab": r, "geometry": polygon(box(0, 0, 1, 1))} for r in regencies]
        tables = frame(spark, "register_records", records), frame(
            spark, "boundary_features", areas
        )
        prepare_run(*tables, tmp_path).publish()

    def count_rows(view):
        return [panel.count() for panel in view]

    publish("A", "B")
    selection = as_selection(spark, nmkab="B")
    baseline = count_cached_tables(spark)
    uncached = [
        panel.toArrow() for panel in explore_published(spark, tmp_path, selection)
    ]
    with DashboardService(spark, tmp_path) as service:
        assert count_rows(service.explore(as_selection(spark))) == [4, 2, 2]
        initial_view = service.explore(selection)
        for panel, expected in zip(initial_view, uncached, strict=True):
            assert not executed_nodes(panel, "Scan parquet")
            assert_same_rows(panel, expected)

        publish("C")
        assert (count_rows(service.explore(selection)), count_rows(initial_view)) == (
            [0, 0, 0],
            [2, 1, 1],
        )
        assert count_rows(service.explore(as_selection(spark))) == [2, 1, 1]
        assert count_cached_tables(spark) == baseline + 2
    assert count_cached_tables(spark) == baseline


def test_clustered_table_exports_use_all_cores(spark, tmp_path, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    partition_counts = []

    def spy_on(export):
        def wrapper(flagged_df, path):
            partition_ids_df = flagged_df.filter(IS_ANOMALY).selectExpr(
                "spark_partition_id()"
            )
            partition_counts.append(partition_ids_df.distinct().count())
            return export(flagged_df, path)

        return wrapper

    for name in ("export_workbooks", "export_points"):
        monkeypatch.setattr(ground_check, name, spy_on(getattr(ground_check, name)))
    location = "1 AS kdkab", "1 AS latitude_gc", "2 AS longitude_gc"
    register = spark.range(200 * cores).selectExpr(
        "id AS idsbr", "id % 10 AS gcs_result", *location
    )
    stages = prepare_run(
        register, frame(spark, "boundary_features", []), tmp_path
    ).publish()
    assert partition_counts == [cores, cores]
    assert stages["workbooks"].rows == stages["geojson"].rows == 20 * cores


def test_run_joins_flags_with_shuffled_hash_join(spark, tmp_path, monkeypatch):
    original_replace = VersionedTable.replace
    hash_joins = []

    def replace_spy(table, df):
        if FLAG in df.columns:
            hash_joins.extend(executed_nodes(df, "ShuffledHashJoin"))
        return original_replace(table, df)

    monkeypatch.setattr(VersionedTable, "replace", replace_spy)
    checked = {"gcs_result": "1", "latlong_status_gc": "valid"}
    register = frame(spark, "register_records", [checked | {"idsbr": n} for n in "abc"])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        prepare_run(register, frame(spark, "boundary_features", []), tmp_path)
    assert any("nama_usaha#" in join.output().toString() for join in hash_joins)

"""Test the physical plan properties that affect performance on a cluster."""

import pytest
from pyspark.sql import functions as F

from pinproof.analysis.flags import flag_register
from pinproof.operators.ordering import first_per_group
from pinproof.operators.relational import join_lookup
from pinproof.queries import dashboard, locations, validation
from pinproof.queries.dataset import Dataset
from pinproof.session import session_settings
from pinproof.storage import scratch
from tests.builders import box, build_boundary_map, polygon, write_tables

# Treat a few hundred KB as a skewed partition; disable auto-broadcast and forced skew optimization.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50kb",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50kb",
}


def executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "query",
    [
        validation.anomaly_records,
        dashboard.selection_extent,
        locations.nearest_boundary,
    ],
)
def test_spatial_and_facet_joins_are_equi_joins_without_python_udfs(
    spark, tiny_dir, capsys, query
):
    plan = executed_plan(query(spark, tiny_dir), capsys)
    assert not any(
        operator in plan
        for operator in ("NestedLoop", "Cartesian", "Python", "InArrow")
    )


def test_point_in_polygon_join_uses_predicate_pushdown_and_column_pruning(
    spark, tiny_dir, capsys
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(validation.point_in_polygon_join(spark, tiny_dir), capsys)
    assert "EqualTo(gcs_result,1)" in plan and "nama_usaha" not in plan


def test_lookup_between_aggregations_uses_skew_join_for_hot_key(spark, capsys):
    skewed_df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 999) AS key", "hash(id) AS x"
    )
    with session_settings(spark, SMALL_CLUSTER_CONF):
        joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert "skew=true" in executed_plan(
            joined_df.groupBy("key").agg(F.expr("sum(x / count)")), capsys
        )


def test_locate_uses_skew_join_for_hot_coordinate(spark, capsys):
    points_df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 100) + 0.5D AS lon", "0.5D AS lat", "hash(id) AS x"
    )
    with session_settings(spark, SMALL_CLUSTER_CONF):
        located_df = build_boundary_map(
            spark, [polygon(box(x, 0, x + 1, 1)) for x in range(100)]
        ).locate(points_df)
        assert "skew=true" in executed_plan(
            located_df.groupBy("inside").sum("x"), capsys
        )


@pytest.mark.parametrize(
    "threshold, broadcast",
    [
        (None, True),
        ("10MB", True),
        ("1g", True),
        ("2kb", False),
        ("500", False),
        ("-1", False),
    ],
)
def test_boundary_map_broadcast_respects_configured_threshold(
    spark, capsys, threshold, broadcast
):
    points_df = spark.range(100).selectExpr("id + 0.5D AS lon", "0.5D AS lat")
    boundaries = build_boundary_map(
        spark, [polygon(box(x, 0, x + 1, 1)) for x in range(100)]
    )
    conf_overrides = (
        {"spark.sql.autoBroadcastJoinThreshold": threshold} if threshold else {}
    )
    with session_settings(spark, conf_overrides):
        boundaries.locate(points_df).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


def test_hot_keys_are_repartitioned_without_extra_file_scans(spark, tmp_path, capsys):
    base_record = {"gcs_result": "1", "latlong_status_gc": "valid"}
    records = [
        base_record | {"record_no": n, "idsbr": str(max(n, 260))} for n in range(300)
    ]
    features = [{"feature_no": 1, "geometry": polygon(box(0, 0, 1, 1))}]
    data_dir = write_tables(
        tmp_path, register_records=records, boundary_features=features
    )
    dataset = Dataset(spark, data_dir)
    with session_settings(spark, SMALL_CLUSTER_CONF):
        flagged_df = flag_register(dataset.register(), dataset.boundaries())
        plan = executed_plan(flagged_df.selectExpr("sum(record_no)"), capsys)
    assert "RoundRobinPartitioning" in plan and plan.count("FileScan") == 2


def test_first_per_group_applies_window_group_limit_before_shuffle(spark, capsys):
    plan = executed_plan(
        first_per_group(
            spark.range(99).selectExpr("id", "id % 3 AS key"), ["key"], "id"
        ),
        capsys,
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_intermediate_tables_are_written_to_configured_directory(spark):
    shared_dir = scratch.get_shared_folder(spark).removeprefix("file:")
    assert shared_dir.endswith(spark.conf.get("spark.checkpoint.dir", shared_dir))
    assert all(
        shared_dir in path for path in scratch.store(spark.range(9)).table.inputFiles()
    )

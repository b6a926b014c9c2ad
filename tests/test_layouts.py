"""Verify via Spark metrics that bucketing and clustering reduce I/O without changing results."""

import duckdb
import pytest

from pinproof.analysis import dashboard
from pinproof.analysis.flags import flag_register, filter_anomalies, with_verdicts
from pinproof.plans.register_updates import with_latest_checks
from pinproof.session import session_settings
from pinproof.storage import bucketed
from pinproof.storage.bucketed import BucketedTable
from pinproof.storage.clustering import Clustering
from pinproof.storage.scratch import store
from pinproof.storage.tables import VersionedTable
from pinproof.vocabulary import CONFORMING, FLAG, OUTSIDE
from tests.builders import box, frame, build_boundary_map, polygon
from tests.compare import assert_same_rows
from tests.plans import executed_nodes, scan_metric, count_shuffled_rows

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
RECORD_COUNT = 24_000


def build_skewed_register(spark, hot_id: str):
    """Build a register where a third of the records share one ID, with only a few of those checked."""
    records_df = spark.range(RECORD_COUNT).selectExpr(
        "id AS record_no",
        f"IF(id % 3 = 0, {hot_id}, string(id DIV 2)) AS idsbr",
        "sha1(string(id)) AS nama_usaha",
        "IF(id % 3 > 0 OR id < 5, '1', NULL) AS gcs_result",
        "'valid' AS latlong_status_gc",
        "string(id % 4 + 0.5) AS longitude_gc",
        "'0.5' AS latitude_gc",
    )
    return store(records_df).table


@pytest.mark.parametrize("hot_id", ["'hot'", "NULL"])
def test_flagging_does_not_shuffle_bucketed_records(spark, tmp_path, hot_id):
    records_df = build_skewed_register(spark, hot_id)
    table = BucketedTable(spark, tmp_path, "idsbr", 12)
    table.replace(records_df)
    register = table.for_joins()
    boundaries = build_boundary_map(spark, [polygon(box(0, 0, 2, 1))])
    assert register.hot_keys.count() == 1 and register.hot.count() == RECORD_COUNT // 3
    assert len(register.in_buckets.inputFiles()) == 12

    with session_settings(spark, NO_BROADCASTS):
        exchanges = executed_nodes(with_verdicts(register, boundaries), "Exchange")
        assert not any("nama_usaha" in node.output().toString() for node in exchanges)
        flagged_df = flag_register(register, boundaries)
        baseline_df = flag_register(records_df, boundaries)
        assert count_shuffled_rows(flagged_df, "nama_usaha") == 0
        assert count_shuffled_rows(baseline_df, "nama_usaha") == RECORD_COUNT
        assert_same_rows(flagged_df, baseline_df)
        partition_sizes_df = (
            flagged_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        assert (
            max(row["count"] for row in partition_sizes_df.collect())
            < flagged_df.count() / 6
        )


@pytest.mark.parametrize("hot_id", ["'hot'", "string(-id)"])
def test_applying_checks_and_flagging_does_not_shuffle_bucketed_records(
    spark, tmp_path, hot_id
):
    records_df = build_skewed_register(spark, hot_id).selectExpr(
        "*", "'0' AS gcid", "'ani' AS gc_username"
    )
    table = BucketedTable(spark, tmp_path, "idsbr")
    boundaries = build_boundary_map(spark, [polygon(box(0, 0, 2, 1))])
    table.replace(records_df)
    base_check = {"gcs_result": "1", "latlong_status_gc": "valid", "latitude_gc": "0.5"}
    checks = [
        base_check | {"check_id": n, "idsbr": str(n), "longitude_gc": str(n)}
        for n in range(9)
    ]
    checks_df = frame(
        spark, "ground_checks", [*checks, {"check_id": 9, "idsbr": "hot"}]
    )

    with session_settings(spark, NO_BROADCASTS):
        flagged_df, baseline_df = (
            flag_register(with_latest_checks(register, checks_df), boundaries)
            for register in (table.for_joins(), records_df)
        )
        assert count_shuffled_rows(flagged_df, "nama_usaha") == 0
        assert_same_rows(flagged_df, baseline_df)
    assert flagged_df.filter(f"was_updated AND {FLAG} = '{OUTSIDE}'").count() > 0


def test_attach_raises_when_join_key_differs_from_bucket_key(spark, tmp_path):
    table = BucketedTable(spark, tmp_path, "id", 2)
    table.replace(spark.range(4).selectExpr("id", "id AS other"))
    with pytest.raises(ValueError, match="bucketed by id, not by other"):
        bucketed.attach(table.for_joins(), spark.range(1).toDF("other"), "other")


def test_business_lookup_uses_bucket_pruning(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bucketed, "BUCKET_BYTES", 40_000)
    table = BucketedTable(spark, tmp_path, "idsbr")
    table.replace(build_skewed_register(spark, "'hot'"))
    assert len(table.for_joins().in_buckets.inputFiles()) > 50
    business_df = table.for_joins().rows.filter("idsbr = '2'").select("record_no")
    assert scan_metric(business_df, "numOutputRows") < RECORD_COUNT / 50
    assert_same_rows(business_df, [(4,), (5,)])


@pytest.fixture(scope="module")
def flagged_tables(spark, tmp_path_factory):
    """Return unclustered and clustered tables of the same rows, a third of which are identical."""
    df = spark.range(0, 240_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 1, id) AS n"
    )
    df = df.selectExpr(
        "n",
        f"IF(n % 10 = 0, '{OUTSIDE}', '{CONFORMING}') AS {FLAG}",
        "string(pmod(hash(n, 24), 24)) AS nmkab",
        "string(pmod(hash(n, 9), 9)) AS nmkec",
        "string(pmod(hash(n, 7), 7)) AS nmdesa",
        "sha2(string(pmod(hash(n), 50000)), 512) AS gc_username",
    )
    clustering = Clustering(
        dashboard.FLAG_AREA_CLUSTERING.order, ("gc_username",), row_group_bytes=200_000
    )
    table = VersionedTable(
        spark, tmp_path_factory.mktemp("clustered"), clustering=clustering
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table.replace(df)
    return store(df, options={"parquet.block.size": "200000"}).table, table.read()


@pytest.mark.parametrize(
    "choices, share",
    [
        ([{}], 0.12),
        ([{"nmkab": "7"}], 0.02),
        ([{"nmkab": "7", "nmkec": "3"}, {"nmkab": "21"}], 0.04),
    ],
)
def test_anomaly_selections_skip_row_groups(spark, flagged_tables, choices, share):
    selections_df = frame(spark, "dashboard_selections", choices)
    unclustered_df, clustered_df = (
        dashboard.match_selections(
            dashboard.prefilter_by_selections(filter_anomalies(df), selections_df),
            selections_df,
        )
        for df in flagged_tables
    )
    assert (
        0
        < scan_metric(clustered_df, "numOutputRows")
        < share * scan_metric(unclustered_df, "numOutputRows")
    )
    all_anomalies_df = filter_anomalies(flagged_tables[0])
    assert_same_rows(
        clustered_df, dashboard.match_selections(all_anomalies_df, selections_df)
    )


def test_bloom_filters_skip_row_groups_for_username_lookup(flagged_tables):
    username = flagged_tables[0].filter("n = 20").first().gc_username
    unclustered_df, clustered_df = (
        dashboard.filter_by_selection(df, gc_username=username) for df in flagged_tables
    )
    assert scan_metric(clustered_df, "numOutputRows") < 0.1 * 240_000
    assert_same_rows(clustered_df, unclustered_df)
    paths = [path.removeprefix("file://") for path in flagged_tables[1].inputFiles()]
    counts_sql = """SELECT (SELECT count(bloom_filter_offset) FROM parquet_metadata($1)),
                       count_if(bloom_filter_excludes)
                FROM parquet_bloom_probe($1, 'gc_username', $2)"""
    [(filter_count, excluded_count)] = duckdb.execute(
        counts_sql, [paths, username]
    ).fetchall()
    assert excluded_count > 0.9 * filter_count > 0


def test_range_partitioning_splits_duplicate_rows_across_files(flagged_tables):
    file_row_counts = flagged_tables[1].groupBy("_metadata.file_name").count().collect()
    assert max(row["count"] for row in file_row_counts) < 240_000 / 5


@pytest.mark.parametrize("count", [0, 100])
def test_prefilter_keeps_matching_rows_for_zero_or_many_selections(
    spark, flagged_tables, count
):
    selections_df = frame(
        spark, "dashboard_selections", [{"nmkab": str(n)} for n in range(count)]
    )
    assert (
        dashboard.prefilter_by_selections(flagged_tables[1], selections_df).count()
        == 2400 * count
    )

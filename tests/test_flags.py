import pytest
from pyspark.sql import functions as F

from pinproof.analysis.dashboard import filter_by_selection
from pinproof.analysis.flags import (
    UnreadableCoordinates,
    anomalous_records,
    flag_register,
)
from pinproof.session import session_settings
from pinproof.vocabulary import CONFORMING, FLAG, INVALID, OUTSIDE
from tests.builders import box, frame, build_boundary_map, multipolygon, polygon
from tests.compare import assert_same_rows

SCHEMA = """idsbr STRING, gcs_result STRING, latlong_status_gc STRING,
            longitude_gc STRING, latitude_gc STRING"""
CASES = [
    (("interior", "1", "valid", "0.5", "0.5"), [CONFORMING]),
    (("at sea", "1", "valid", "99", "0.5"), [OUTSIDE]),
    (("outer edge", "1", "valid", "0", "0.5"), [OUTSIDE]),
    (("shared edge", "1", "valid", "4", "0.5"), [OUTSIDE]),
    (("in a hole", "1", "valid", "2", "2"), [OUTSIDE]),
    (("exclave", "1", "valid", "21", "1"), [CONFORMING]),
    (("overlap", "1", "valid", "7", "1"), [CONFORMING, CONFORMING]),
    (("not valid", "1", "Valid", "0,5", "0,5"), [INVALID]),
    (("no status", "1", None, "n/a", ""), [INVALID]),
    (("closed", "3", "valid", "n/a", "0.5"), [CONFORMING]),
    (("looks found", "1.0", "valid", "99", "0.5"), [CONFORMING]),
    (("unchecked", None, None, None, None), [CONFORMING]),
    ((None, "1", "valid", "0.5", "0.5"), [INVALID]),
    (("no position", "1", "valid", None, "NaN"), [OUTSIDE]),
    (("repeated", "1", "valid", "0.5", "0.5"), [CONFORMING, OUTSIDE]),
    (("repeated", "1", "valid", "99", "0.5"), [CONFORMING, OUTSIDE]),
    (("repeated", "1", "invalid", None, None), [CONFORMING, OUTSIDE]),
    (("repeated", "3", None, None, None), [CONFORMING, CONFORMING]),
]


@pytest.fixture(scope="module")
def boundaries(spark):
    polygon_with_hole = polygon(box(0, 0, 4, 4), box(1, 1, 3, 3))
    return build_boundary_map(
        spark,
        [
            polygon_with_hole,
            multipolygon([box(4, 0, 8, 4)], [box(20, 0, 22, 2)]),
            polygon(box(6, 0, 9, 4)),
        ],
    )


def test_flag_register_handles_each_record_type(spark, boundaries):
    flagged_df = flag_register(
        frame(spark, SCHEMA, [record for record, _ in CASES]), boundaries
    )
    assert_same_rows(
        flagged_df, ((*record, flag) for record, flags in CASES for flag in flags)
    )


@pytest.mark.parametrize("idsbr", ["a", None])
def test_malformed_coordinates_raise_only_in_strict_mode(spark, boundaries, idsbr):
    register_df = frame(spark, SCHEMA, [(idsbr, "1", "valid", "0,5", "0.5")])
    with pytest.raises(UnreadableCoordinates, match="0,5"):
        flag_register(register_df, boundaries)
    assert flag_register(register_df, boundaries, strict=False).first()[FLAG] == (
        CONFORMING if idsbr else INVALID
    )


def test_hot_key_duplicates_are_counted_without_row_explosion(spark, boundaries):
    register_df = frame(spark, SCHEMA, [("hot", "1", "valid", "99", "0")]).selectExpr(
        "*", "explode(sequence(1, 100000))"
    )
    totals = (
        anomalous_records(register_df, boundaries)
        .selectExpr("count(*)", "sum(copies)")
        .first()
    )
    assert totals == (10**5, 10**10)


def test_hot_key_output_is_balanced_across_partitions(spark, boundaries):
    register_df = frame(spark, SCHEMA, [("hot", "1", "valid", "99", "0")] * 2000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        flagged_df = flag_register(register_df, boundaries).withColumn(
            "task", F.spark_partition_id()
        )
        partition_sizes = [
            count for _, count in flagged_df.groupBy("task").count().collect()
        ]
    assert (
        sum(partition_sizes) == 4_000_000 and max(partition_sizes) <= 2 * 4_000_000 / 8
    )


def test_filter_by_single_selection(spark):
    rows = [("A", "x"), ("A", None), ("a", "x"), (None, "")]
    df = frame(spark, "nmkab STRING, nmkec STRING", rows)
    assert_same_rows(filter_by_selection(df, nmkab="A", nmkec=None), rows[:2])
    assert_same_rows(filter_by_selection(df, nmkec=""), rows[3:])

import random
from collections import defaultdict

from pinproof.operators.ordering import with_sequence
from pinproof.operators.relational import (
    select_as_strings,
    join_lookup,
    repeat_rows,
    union_by_name,
)
from tests.builders import frame
from tests.compare import assert_same_rows


def test_sequence_is_continuous_across_slices_of_a_skewed_key(spark):
    rng, groups = random.Random(1), defaultdict(list)
    for row_id in range(3000):
        groups[rng.choice(["hot", None, str(rng.randrange(300))])].append(
            (rng.randrange(5), row_id)
        )
    rows = [(key, *member) for key, members in groups.items() for member in members]
    sequenced_df = with_sequence(
        frame(spark, "key STRING, tied BIGINT, id BIGINT", rows),
        ["key"],
        ["tied", "id"],
        carry=["id"],
    )
    expected = []
    for members in groups.values():
        ids = [None, *(row_id for _, row_id in sorted(members)), None]
        expected += [
            (ids[n], n, len(members), ids[n - 1], ids[n + 1])
            for n in range(1, len(ids) - 1)
        ]
    assert_same_rows(
        sequenced_df.select("id", "place", "group_size", "previous.id", "following.id"),
        expected,
    )


def test_join_lookup_is_null_safe(spark):
    df = frame(spark, "key STRING", [("a",), ("",), (None,)])
    lookup_df = frame(spark, "key STRING, value BIGINT", [("a", 1), (None, 2)])
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"]), [("a", 1), ("", None), (None, 2)]
    )


def test_repeat_rows_handles_small_and_large_counts(spark):
    counts = [1, 2, 65_536, 65_537, 200_000]
    repeated_df = repeat_rows(
        frame(spark, "copies BIGINT", [(count,) for count in counts]), "copies"
    )
    totals_df = repeated_df.groupBy("copies").sum("copy_no")
    assert_same_rows(totals_df, ((count, count * (count + 1) // 2) for count in counts))


def test_union_preserves_leading_zeros_on_type_conflict(spark):
    first_df = spark.sql("SELECT 1 AS code, 2.5D AS `a.b`, NULL AS size")
    second_df = spark.sql("SELECT 7 AS size, '01' AS code")
    union_df = union_by_name(first_df, second_df, second_df)
    assert_same_rows(union_df, [("1", 2.5, None), ("01", None, 7), ("01", None, 7)])
    assert_same_rows(select_as_strings(first_df, ["absent", "a.b"]), [(None, "2.5")])

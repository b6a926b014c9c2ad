"""Skew-resistant ranking and lag/lead operations for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.operators.relational import join_lookup

_CUTS_PER_PARTITION = 8
_MAX_CUTS = 100_000


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group by the SQL ordering ``order_by``, ranked in ``place``.

    Spark applies the limit in every input partition before the shuffle, so a hot key sends
    only ``limit`` rows per partition to the task that ranks it.
    """
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS place"
    return df.selectExpr("*", row_number_sql).filter(f"place <= {limit}")


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row of each group by the SQL ordering ``order_by``."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def with_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of each group without requiring a whole group to fit in one task.

    Adds ``place`` (1-based, ascending by the ``order_by`` columns, which must be unique within a
    group) and ``group_size``. If ``carry`` names columns, the structs ``previous`` and
    ``following`` hold their lag and lead values, and are null at group boundaries.

    Groups are range-partitioned into slices at a fixed number of split points sampled by hash, so
    large groups get many splits and most small ones get none. Window functions run per slice, and
    slice statistics extend the results across slices. ``df`` is read three times; checkpoint it
    first if it is expensive to compute.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_splits = min(_CUTS_PER_PARTITION * num_partitions, _MAX_CUTS)
    df = df.selectExpr(
        "*",
        f"struct({', '.join(keys) or 0}) AS _group",
        f"struct({', '.join(order_by)}) AS _order",
        f"struct({', '.join(carry) or 0}) AS _carry",
    )
    split_points = (
        df.select("_group", "_order")
        .orderBy(F.expr("xxhash64(_group, _order)"), "_group", "_order")
        .limit(num_splits)
        .groupBy("_group")
        .agg(F.expr("sort_array(collect_list(_order)) AS _cuts"))
    )
    # Both broadcasts are bounded: at most num_splits split points and twice as many slices.
    split_points = F.broadcast(split_points)
    group_window = "OVER (PARTITION BY _group ORDER BY _slice)"
    slice_stats = (
        _with_slice(df.join(split_points, "_group"), num_splits)
        .groupBy("_group", "_slice")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("min_by(_carry, _order) AS head"),
            F.expr("max_by(_carry, _order) AS tail"),
        )
        .selectExpr(
            "_group",
            "_slice",
            f"sum(size) {group_window} - size AS _offset",
            "sum(size) OVER (PARTITION BY _group) AS _total",
            f"lag(tail) {group_window} AS _before",
            f"lead(head) {group_window} AS _after",
        )
    )
    slice_window = "OVER (PARTITION BY _group, _slice ORDER BY _order)"
    window_exprs = [
        f"coalesce(_offset, 0) + row_number() {slice_window} AS place",
        "coalesce(_total, count(*) OVER (PARTITION BY _group, _slice)) AS group_size",
    ]
    if carry:
        window_exprs += [
            f"coalesce(lag(_carry) {slice_window}, _before) AS previous",
            f"coalesce(lead(_carry) {slice_window}, _after) AS following",
        ]
    sliced_df = _with_slice(df.join(split_points, "_group", "left"), num_splits)
    return (
        join_lookup(sliced_df, F.broadcast(slice_stats), ["_group", "_slice"])
        .selectExpr("*", *window_exprs)
        .drop(
            "_group",
            "_order",
            "_carry",
            "_slice",
            "_offset",
            "_total",
            "_before",
            "_after",
        )
    )


def _with_slice(df: DataFrame, num_splits: int) -> DataFrame:
    """Replace ``_cuts`` with ``_slice``, the number of split points at or before the row.

    The binary search is unrolled into plain projections, which compile into the join. A lambda
    would not, and Spark would then copy the whole array into every row.
    """
    df = df.selectExpr("*", "0 AS _slice")
    for step in (1 << bit for bit in reversed(range(num_splits.bit_length()))):
        increment_sql = f"IF(get(_cuts, _slice + {step - 1}) <= _order, {step}, 0)"
        df = df.selectExpr("* EXCEPT (_slice)", f"_slice + {increment_sql} AS _slice")
    return df.drop("_cuts")

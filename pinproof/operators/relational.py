"""Joins, unions and row replication that handle data skew and mismatched column types."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.functions.sql import quoted
from pinproof.session import CASE_SENSITIVE_SETTINGS, session_settings

_COPIES_PER_RANGE = 256


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to ``df``, which may be heavily skewed on the join keys.

    Adaptive query execution splits a skewed partition only if both inputs come directly from a
    shuffle and no later step relies on the join's partitioning. A lookup that was just grouped by
    the same keys breaks the first condition, and grouping the result breaks the second. Packing the
    keys into one struct restores both. It also makes the join null-safe: null matches null.
    """
    key_struct = F.expr(f"struct({', '.join(join_keys)})")
    lookup = lookup.withColumn("_key", key_struct).drop(*join_keys)
    return df.withColumn("_key", key_struct).join(lookup, "_key", how).drop("_key")


def repeat_rows(df: DataFrame, copies: str) -> DataFrame:
    """Repeat each row ``copies`` times, at least once, numbering the copies in ``copy_no``.

    Adaptive query execution cannot anticipate that a few small rows will explode into many. Rows
    with many copies are therefore repartitioned across all tasks, split into ranges of copies, and
    repartitioned again before the final explode. Other rows are not shuffled.
    """
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    has_many_copies = f"{copies} > {_COPIES_PER_RANGE}"
    copy_ranges = (
        df.filter(has_many_copies)
        .repartition(num_partitions)
        .selectExpr(
            "*", f"explode(sequence(1L, {copies}, {_COPIES_PER_RANGE}L)) AS _first"
        )
        .repartition(num_partitions)
    )
    copy_numbers_sql = (
        f"sequence(_first, least(_first + {_COPIES_PER_RANGE - 1}, {copies}))"
    )
    return (
        df.filter(f"NOT {has_many_copies}")
        .selectExpr("*", "1L AS _first")
        .union(copy_ranges)
        .selectExpr("*", f"explode({copy_numbers_sql}) AS copy_no")
        .drop("_first")
    )


def repartition_scan(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core for a file scan with few but expensive rows."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def for_each_batch(df: DataFrame, action: Callable[[pa.RecordBatch], None]) -> None:
    """Run ``action`` on every record batch on the executors. It must be idempotent."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            action(batch)
        return iter(())

    df.mapInArrow(process_batches, "done BOOLEAN").write.save(
        format="noop", mode="append"
    )


def select_as_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in order, cast to strings. Columns missing from ``df`` are null."""
    column_exprs = {
        quoted(name): quoted(name) if name in df.columns else "NULL" for name in columns
    }
    return df.selectExpr(
        *(f"string({expr}) AS {name}" for name, expr in column_exprs.items())
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by case-sensitive column name.

    Missing columns are filled with null. Columns with mismatched types are cast to string, because
    Spark's type coercion would turn the code '01' into the number 1.
    """
    types_by_column: dict[str, set[str]] = {}
    for df in dfs:
        for name, data_type in df.dtypes:
            types_by_column.setdefault(name, set()).add(data_type)
    mixed_columns = {
        name for name, types in types_by_column.items() if len(types - {"void"}) > 1
    }
    aligned_dfs = (
        df.withColumns(
            {
                name: F.expr(f"string({quoted(name)})")
                for name in mixed_columns.intersection(df.columns)
            }
        )
        for df in dfs
    )
    with session_settings(dfs[0].sparkSession, CASE_SENSITIVE_SETTINGS):
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), aligned_dfs
        )

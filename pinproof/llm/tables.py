"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinproof.functions.sql import quoted
from pinproof.operators.ordering import first_per_group, top_per_group
from pinproof.storage.scratch import MaterializedTable, release, store

BROADCAST_ROWS = 500_000
_SLICES_PER_PARTITION = 4
# Oversample by this many values so that approximate downsampling almost never returns too few.
_OVERSAMPLE_MARGIN = 64


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(materialized: MaterializedTable) -> DataFrame:
    """Add a broadcast hint if the row count is within ``BROADCAST_ROWS``. Assumes narrow rows."""
    return (
        F.broadcast(materialized.table)
        if materialized.rows <= BROADCAST_ROWS
        else materialized.table
    )


def pack_rows(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with ``extra_cols``."""
    aliased_cols = (value.alias(name) for name, value in extra_cols.items())
    return rows.select(F.struct("*").alias("row"), *aliased_cols)


def unpacked(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    field_names = rows.schema["row"].dataType.names
    row_cols = (
        F.col("row")[name].alias(name)
        for name in field_names
        if name.lower() not in extra_cols
    )
    return rows.select(*row_cols, *extra_cols)


def document_key(*columns: str) -> Column:
    """Build a key from ``doc_id`` and a hash of ``columns``, as ids may be null or duplicated."""
    return F.struct("doc_id", F.xxhash64(*columns).alias("digest"))


def with_documents(keys_df: DataFrame, docs: DataFrame, key: Column) -> DataFrame:
    """Join each ``key`` to its packed document ``row``, deduplicating documents deterministically.

    Texts are shuffled only once, which requires identical join key types, including nullability.
    """
    tiebreak_cols = (quoted(name) for name in docs.columns if name != "text")
    keyed_docs = pack_rows(
        docs,
        key=key.cast(keys_df.schema["key"].dataType),
        tie=F.to_json(F.struct(*tiebreak_cols)),
    )
    return first_per_group(keyed_docs, ["key"], "tie").drop("tie").join(keys_df, "key")


def downsample_per_label(
    labelled_df: DataFrame, column: str, target_rows: int
) -> DataFrame:
    """Sample about ``target_rows`` per ``label`` by hashing ``column``, or all rows if fewer."""
    label_counts = store(
        labelled_df.groupBy("label").agg(F.count("*").alias("label_size"))
    )
    return (
        labelled_df.join(broadcast_if_small(label_counts), "label")
        .filter(F.pmod(F.xxhash64(column), F.col("label_size")) < target_rows)
        .drop("label_size")
    )


def top_per_label(sampled_df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return up to ``limit`` distinct ``column`` values per ``label`` from downsampled input."""
    distinct_df = sampled_df.select("label", column).distinct()
    return top_per_group(
        distinct_df, ["label"], f"xxhash64({column}), {column}", limit
    ).drop("place")


def sample_per_label(rows: DataFrame, column: str, sample_size: int) -> DataFrame:
    """Hash-sample up to ``sample_size`` distinct ``column`` values with equal quotas per ``label``.

    Each label gets at least one value, so more labels than ``sample_size`` raises ``ValueError``.
    Duplicates do not affect selection. ``rows`` is read twice, and only sampled values are shuffled.
    """
    hashed_df = rows.select("label", column, F.xxhash64(column).alias("draw"))
    hashes = store(hashed_df.select("label", "draw").distinct()).table
    num_labels = hashes.select("label").distinct().count()
    if num_labels > sample_size:
        raise ValueError(
            f"a sample of {sample_size} is too small for {num_labels} labels"
        )
    quota = sample_size // max(num_labels, 1)
    sampled = store(
        top_per_label(
            downsample_per_label(hashes, "draw", 2 * quota + _OVERSAMPLE_MARGIN),
            "draw",
            quota,
        )
    )
    release(hashes)
    return (
        hashed_df.join(broadcast_if_small(sampled), ["label", "draw"])
        .drop("draw")
        .distinct()
    )


def with_offsets(
    rows: DataFrame,
    group_cols: Sequence[str],
    sort_hash: Column,
    size: str,
    tiebreak_cols: Sequence[str],
) -> DataFrame:
    """Add ``offset``, the cumulative ``size`` of the preceding rows in each group.

    Rows are ordered by ``sort_hash``, then ``tiebreak_cols``. The hash also splits each group into
    even buckets, which spreads a skewed group across many tasks. ``rows`` is read twice.
    """
    min_buckets = _SLICES_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    bucketed_df = rows.withColumns(
        {
            "_group": F.struct(*group_cols or [F.lit(0)]),
            "_draw": sort_hash,
            "_slice": F.shiftright(sort_hash, 64 - min_buckets.bit_length()),
        }
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    bucket_offsets = (
        bucketed_df.groupBy("_group", "_slice")
        .agg(F.sum(size).alias("total"))
        .select(
            "_group",
            "_slice",
            (F.sum("total").over(group_window) - F.col("total")).alias("_start"),
        )
    )
    bucket_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy("_draw", *tiebreak_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed_df.join(bucket_offsets, ["_group", "_slice"])
        .withColumn(
            "offset", F.col("_start") + F.sum(size).over(bucket_window) - F.col(size)
        )
        .drop("_group", "_draw", "_slice", "_start")
    )

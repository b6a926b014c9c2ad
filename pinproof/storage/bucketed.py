"""Wide tables that are shuffled by key once, on write, so that joins need not shuffle them.

Rows are stored in a Spark bucketed table, so a join on the key shuffles only the other side.
Adaptive query execution cannot split a skewed bucket, so rows with hot keys are stored separately,
distributed evenly, and joined by broadcasting the few matching lookup rows.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pinproof.functions.sql import quoted
from pinproof.operators.relational import join_lookup
from pinproof.storage.scratch import MaterializedTable, store
from pinproof.storage.tables import (
    Version,
    VersionedTable,
    schema_to_ddl,
    estimate_uncompressed_bytes,
)

BUCKET_BYTES = 512 << 20


class Bucketed(NamedTuple):
    """A snapshot of a bucketed table. It has fewer than two ``hot_keys`` per bucket, or none."""

    key: str
    in_buckets: DataFrame
    hot: DataFrame
    hot_keys: DataFrame | None
    buckets: int

    @property
    def rows(self) -> DataFrame:
        return self.in_buckets.union(self.hot)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Bucketed":
        """Apply a projection or filter, preserving bucketing. It must not modify the key."""
        return self._replace(in_buckets=func(self.in_buckets), hot=func(self.hot))

    def join(self, lookup: DataFrame) -> "Bucketed":
        """Left-join a ``lookup`` with at most one row per key, without shuffling the stored rows.

        Bucketing is preserved for later joins. Null keys never match. ``lookup`` is read twice;
        materialize it first if it is expensive to compute.
        """
        # A shuffled hash join builds on the lookup side, which also avoids sorting the wide rows.
        joined = self.in_buckets.join(lookup.hint("shuffle_hash"), self.key, "left")
        hot_rows = joined.filter("false")
        if self.hot_keys is not None:
            hot_lookup = F.broadcast(
                lookup.join(F.broadcast(self.hot_keys), self.key, "semi")
            )
            hot_rows = self.hot.join(hot_lookup, self.key, "left")
        columns = [
            quoted(name) for name in (*self.hot.columns, *lookup.drop(self.key).columns)
        ]
        return self._replace(
            in_buckets=joined.select(*columns), hot=hot_rows.select(*columns)
        )

    def without(self, keys: DataFrame) -> "Bucketed":
        """Anti-join against the distinct ``keys``, keeping null keys and preserving bucketing."""
        flagged = self.join(keys.select(self.key, F.lit(True).alias("_listed")))
        return flagged.transform(
            lambda rows: rows.filter("_listed IS NULL").drop("_listed")
        )

    def alike(self, rows: DataFrame) -> "Bucketed":
        """Wrap the rows of an identically bucketed table, splitting out the same hot keys."""
        hot_rows, regular_rows = _split_hot_keys(rows, self.hot_keys, self.key)
        return self._replace(in_buckets=regular_rows, hot=hot_rows)


def _split_hot_keys(
    rows: DataFrame, hot_keys: DataFrame | None, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with hot keys and the rest."""
    if hot_keys is None:
        return rows.filter("false"), rows
    broadcast_keys = F.broadcast(hot_keys)
    return join_lookup(rows, broadcast_keys, [key], "semi"), join_lookup(
        rows, broadcast_keys, [key], "anti"
    )


def attach[Rows: (DataFrame, Bucketed)](
    rows: Rows, lookup: DataFrame, key: str
) -> Rows:
    """Left-join a ``lookup`` with distinct, non-null keys, using a bucketed join if possible."""
    if not isinstance(rows, Bucketed):
        return join_lookup(rows, lookup, [key])
    if rows.key != key:
        raise ValueError(f"the table is bucketed by {rows.key}, not by {key}")
    return rows.join(store(lookup).table)


def to_dataframe(rows: DataFrame | Bucketed) -> DataFrame:
    return rows.rows if isinstance(rows, Bucketed) else rows


class BucketedTable(VersionedTable):
    """A table bucketed by ``key``. A filter on a single key is pruned to one bucket.

    If ``buckets`` is unset, each version gets one per ``bucket_bytes``, and at least one per core.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        buckets: int | None = None,
        name: str | None = None,
        bucket_bytes: int | None = None,
    ):
        self._key, self._buckets = key, buckets
        self._bucket_bytes = bucket_bytes or BUCKET_BYTES
        super().__init__(spark, folder, name)

    def replace(self, rows: DataFrame) -> MaterializedTable:
        """Commit ``rows`` as a new version. They are read repeatedly; materialize if expensive."""
        base_version = self.versions()
        key = self._key
        row_count = rows.count()
        folder = self._new_folder(base_version)
        cores = self.spark.sparkContext.defaultParallelism
        buckets = self._buckets or max(
            math.ceil(estimate_uncompressed_bytes(rows) / self._bucket_bytes), cores
        )
        hot_key_counts = (
            rows.groupBy(key)
            .count()
            .filter(F.col("count") > max(row_count / buckets / 2, 1))
        )
        hot_keys = store(hot_key_counts.select(key), f"{self.folder}/{folder}/hot-keys")
        layout = {"key": key, "buckets": buckets, "has_hot_keys": hot_keys.rows > 0}
        version = Version(
            schema_to_ddl(rows.schema), [f"{folder}/buckets", f"{folder}/hot"], layout
        )

        hot_rows, regular_rows = _split_hot_keys(
            rows, hot_keys.table if hot_keys.rows else None, key
        )
        # Repartitioning uses the same hash as Spark's bucketing, so each task writes one file.
        repartitioned = regular_rows.repartition(buckets, key)
        observation = Observation()
        repartitioned.observe(observation, F.expr("count(*) AS rows")).write.insertInto(
            self._tables(version)[0]
        )
        num_hot_partitions = max(
            math.ceil(buckets * (1 - observation.get["rows"] / max(row_count, 1))), 1
        )
        store(hot_rows.repartition(num_hot_partitions), self._locations(version)[1])
        self._commit(version, base_version)
        return MaterializedTable(self.for_joins().rows, row_count)

    def for_joins(self, version: int | None = None) -> Bucketed:
        """Read a version (default: latest) through the catalog, which holds its bucket spec."""
        snapshot = self._version(version)
        bucketed_rows, hot_rows = map(self.spark.table, self._tables(snapshot))
        hot_keys = None
        if snapshot.layout["has_hot_keys"]:
            hot_keys = self.spark.read.parquet(f"{self._locations(snapshot)[1]}-keys")
        return Bucketed(
            snapshot.layout["key"],
            bucketed_rows,
            hot_rows,
            hot_keys,
            snapshot.layout["buckets"],
        )

    def _tables(self, version: Version) -> tuple[str, str]:
        clauses = "CLUSTERED BY ({key}) INTO {buckets} BUCKETS".format(**version.layout)
        bucketed_path, hot_path = self._locations(version)
        schema = version.schema
        return self._declare(bucketed_path, schema, clauses), self._declare(
            hot_path, schema
        )

    def _select_sql(self, version: Version) -> str:
        return " UNION ALL ".join(
            f"SELECT * FROM {table}" for table in self._tables(version)
        )

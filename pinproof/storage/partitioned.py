"""Tables with partition-level overwrites, so an update's cost scales with the affected partitions.

An update writes only the affected partitions, to a new folder. Each version is a partitioned table
in Spark's catalog whose unchanged partitions still point to their existing folders, so partition
pruning works and the whole update commits atomically. An update that conflicts with a concurrent
commit is retried on top of that commit, so neither is lost.
"""

import math
from collections.abc import Callable, Collection
from contextlib import suppress
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pinproof.functions.sql import quoted, text_sql
from pinproof.operators.relational import join_lookup
from pinproof.storage import files
from pinproof.storage.scratch import MaterializedTable
from pinproof.storage.tables import (
    Version,
    VersionedTable,
    schema_to_ddl,
    estimate_uncompressed_bytes,
)

PARTITION_BYTES = 128 << 20
_PARTITION_COLUMN = "_part"
_MAX_ATTEMPTS = 4


class PartitionedTable(VersionedTable):
    """A table partitioned by ``partition_expr``, which must yield short, non-blank strings."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_expr: Column,
        name: str | None = None,
    ):
        self._partition = partition_expr
        self._last_declared: str | None = None
        super().__init__(spark, folder, name)

    def replace(self, rows: DataFrame) -> MaterializedTable:
        return self._write(rows, {}, self.versions())

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving all other partitions untouched."""
        self._change(
            lambda base_version, snapshot: self._write(
                rows, snapshot.layout, base_version, snapshot
            )
        )

    def read_partitions(self, *values: str | Column) -> DataFrame:
        """Read the given partitions of the latest version, pruning all others."""
        return (
            self._catalogued(self._version())
            .filter(F.col(_PARTITION_COLUMN).isin(*values))
            .drop(_PARTITION_COLUMN)
        )

    def _partition_of(self, layout: dict) -> Column:
        return self._partition

    def _clauses(self, layout: dict) -> str:
        return f"PARTITIONED BY ({_PARTITION_COLUMN})"

    def _save(self, partitioned_rows: DataFrame, path: str, layout: dict) -> None:
        partitioned_rows.write.parquet(path, partitionBy=_PARTITION_COLUMN)

    def _change[T](self, write: Callable[[int, Version], T]) -> T:
        """Call ``write`` with the latest version number and snapshot, retrying on conflict."""

        def attempt_write() -> T:
            base_version = self.versions()
            return write(base_version, self._version(base_version))

        for _ in range(_MAX_ATTEMPTS - 1):
            with suppress(files.ConcurrentWrite):
                return attempt_write()
        return attempt_write()

    def _write(
        self,
        rows: DataFrame,
        layout: dict,
        base_version: int,
        base_snapshot: Version | None = None,
        cleared_partitions: Collection[str] = (),
        rebalance: bool = True,
    ) -> MaterializedTable:
        """Commit ``rows`` on top of ``base_snapshot`` and read back only the written rows."""
        if base_snapshot:
            _require_columns(rows, base_snapshot.schema)
        folder = self._new_folder(base_version)
        observation = Observation()
        partitioned_rows = rows.withColumn(
            _PARTITION_COLUMN, self._partition_of(layout)
        )
        if rebalance:
            # Rebalancing gives a small partition one file and splits a large one over many tasks.
            partitioned_rows = partitioned_rows.hint("rebalance", _PARTITION_COLUMN)
        observed_rows = partitioned_rows.observe(
            observation, F.expr("count(*) AS rows")
        )
        self._save(observed_rows, f"{self.folder}/{folder}", layout)
        for value in cleared_partitions:
            files.make_folder(f"{self.folder}/{folder}/{_PARTITION_COLUMN}={value}")
        version = written = Version(
            schema_to_ddl(rows.schema), [folder], layout, partitioned=True
        )
        if base_snapshot:
            version = base_snapshot._replace(folders=[*base_snapshot.folders, folder])
            referenced_folders = {
                path.split("/")[-2] for path in self._locations(version)
            } | {folder}
            version = version._replace(
                folders=[name for name in version.folders if name in referenced_folders]
            )
        self._commit(version, base_version)
        return MaterializedTable(
            self._scan(self._locations(written), written.schema),
            observation.get["rows"],
        )

    def _catalogued(self, version: Version) -> DataFrame:
        return self.spark.table(self._table(version))

    def _select_sql(self, version: Version) -> str:
        return f"SELECT * EXCEPT ({_PARTITION_COLUMN}) FROM {self._table(version)}"

    def _table(self, version: Version) -> str:
        latest_path = f"{self.folder}/{version.folders[-1]}"
        schema = f"{version.schema}, {_PARTITION_COLUMN} STRING"
        table = self._declare(latest_path, schema, self._clauses(version.layout))
        if table == self._last_declared:
            return table
        partition_specs = [
            f"PARTITION ({_PARTITION_COLUMN} = {text_sql(unquote(path.rpartition('=')[2]))}) "
            f"LOCATION {text_sql(path)}"
            for path in self._locations(version)
        ]
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        self._last_declared = table
        return table


def _require_columns(rows: DataFrame, schema: str) -> None:
    """Validate ``rows`` against ``schema``; mismatched columns would read as null or fail."""
    actual_types = {field.name: field.dataType for field in rows.schema.toNullable()}
    for field in StructType.fromDDL(schema):
        if actual_types.get(field.name) != field.dataType:
            raise ValueError(
                f"the table needs {field.name} as {field.dataType.simpleString()}"
            )


class PartitionUpdate(NamedTuple):
    """The rows of a new version, split into ``rewritten`` and unchanged (``kept``) partitions."""

    rewritten: DataFrame
    kept: DataFrame


class HashedTable(PartitionedTable):
    """A table that is hash-partitioned and updated by ``key``.

    The partition count scales with table size: each holds about ``partition_bytes`` uncompressed,
    and the table is repartitioned once it doubles. Updating k keys therefore rewrites at most k
    partitions of that size, regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        partition_bytes: int = PARTITION_BYTES,
        name: str | None = None,
    ):
        self._key = key
        self._partition_bytes = partition_bytes
        super().__init__(spark, folder, F.xxhash64(key), name)

    def replace(
        self, rows: DataFrame, num_buckets: int | None = None
    ) -> MaterializedTable:
        """Commit ``rows`` as a new version. They are read twice; materialize if expensive.

        Rows already bucketed by the key into ``num_buckets`` are read once and not shuffled: each
        bucket becomes a partition, and later joins on the key reuse the bucketing.
        """
        if num_buckets is None:
            return self._divide(rows, self.versions())
        layout = {"partitions": num_buckets, "buckets": num_buckets}
        return self._write(rows, layout, self.versions(), rebalance=False)

    def buckets(self) -> int | None:
        """Return the latest version's bucket count, or None if it is not bucketed."""
        return self._version().layout.get("buckets")

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys``, scanning only those keys' partitions."""
        snapshot = self._version()
        partition_filter = F.col(_PARTITION_COLUMN).isin(
            self._touched(keys, snapshot.layout)
        )
        rows = (
            self._catalogued(snapshot).filter(partition_filter).drop(_PARTITION_COLUMN)
        )
        return join_lookup(rows, keys, [self._key], "semi")

    def update(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        rebalance: bool = True,
    ) -> PartitionUpdate:
        """Rewrite the partitions containing ``keys`` by applying ``transform`` to their rows.

        ``transform`` may insert rows only for ``keys``. Columns it adds appear in ``rewritten`` but
        not in the table schema. If it preserves bucketing, ``rebalance`` can be disabled.
        """
        return self._change(partial(self._update, keys, transform, rebalance))

    def _update(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        rebalance: bool,
        base_version: int,
        snapshot: Version,
    ) -> PartitionUpdate:
        affected_partitions = self._touched(keys, snapshot.layout)
        rows = self._catalogued(snapshot)
        is_affected = F.col(_PARTITION_COLUMN).isin(affected_partitions)
        updated = transform(rows.filter(is_affected).drop(_PARTITION_COLUMN))
        rewritten = self._write(
            updated,
            snapshot.layout,
            base_version,
            snapshot,
            affected_partitions,
            rebalance,
        ).table
        # Adding partitions cannot split a hot key, so also check the size deduplicated by key.
        if self._partitions_for(rewritten) > 2 * max(len(affected_partitions), 1) and (
            self._partitions_for(rewritten.dropDuplicates([self._key]))
            > 2 * len(affected_partitions)
        ):
            # The update is already committed. On conflict, leave repartitioning to a later update.
            with suppress(files.ConcurrentWrite):
                self._divide(self.read(base_version + 1), base_version + 1)
        return PartitionUpdate(
            rewritten, rows.filter(~is_affected).drop(_PARTITION_COLUMN)
        )

    def _divide(self, rows: DataFrame, base_version: int) -> MaterializedTable:
        return self._write(
            rows, {"partitions": self._partitions_for(rows)}, base_version
        )

    def _partition_of(self, layout: dict) -> Column:
        key_hash = F.hash(self._key) if "buckets" in layout else self._partition
        return F.pmod(key_hash, F.lit(layout["partitions"])).cast("string")

    def _clauses(self, layout: dict) -> str:
        clauses = super()._clauses(layout)
        if "buckets" in layout:
            clauses += (
                f" CLUSTERED BY ({quoted(self._key)}) INTO {layout['buckets']} BUCKETS"
            )
        return clauses

    def _save(self, partitioned_rows: DataFrame, path: str, layout: dict) -> None:
        if "buckets" in layout:
            # Bucketed writes require a table. Use a separate one: the version's may lack columns.
            clauses = f"{self._clauses(layout)} COMMENT 'as written'"
            partitioned_rows.write.insertInto(
                self._declare(path, schema_to_ddl(partitioned_rows.schema), clauses)
            )
        else:
            super()._save(partitioned_rows, path, layout)

    def _partitions_for(self, rows: DataFrame) -> int:
        return max(
            math.ceil(estimate_uncompressed_bytes(rows) / self._partition_bytes), 1
        )

    def _touched(self, keys: DataFrame, layout: dict) -> list[str]:
        return [
            value
            for (value,) in keys.select(self._partition_of(layout)).distinct().collect()
        ]

"""Versioned Parquet tables that are overwritten without moving or deleting files.

Every write goes to a new subfolder of the table and is committed by a numbered version log entry.
Readers therefore see a consistent snapshot, however long they read, and a job that fails midway
has no effect. A table with a ``name`` is also registered as a view in Spark's catalog, which is
switched atomically to each new version.

Writes use optimistic concurrency, choosing their version number at the start. If another job
commits it first, the write aborts with ``ConcurrentWrite`` to prevent a lost update.
"""

import hashlib
import re
import uuid
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pinproof.functions.sql import quoted, text_sql
from pinproof.storage import files
from pinproof.storage.clustering import Clustering
from pinproof.storage.scratch import MaterializedTable, store

_VERSION_LOG_FOLDER = "_versions"
_VERSION_FOLDER_PATTERN = re.compile(r"v(?P<number>[0-9]+)-[0-9a-f]{8}")


class Version(NamedTuple):
    """A version log entry: the schema, the data ``folders`` and their layout.

    In a ``partitioned`` version, a partition in a later folder supersedes its earlier copies.
    """

    schema: str
    folders: list[str]
    layout: dict[str, Any]
    partitioned: bool = False

    def top_folders(self) -> set[str]:
        """Return the table's top-level folders that this version references."""
        return {folder.partition("/")[0] for folder in self.folders}


class VersionedTable:
    """A table that is fully overwritten on each write. Earlier versions stay readable."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str | None = None,
        clustering: Clustering | None = None,
    ):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self._name, self._clustering = name, clustering
        self._markers = files.AppendOnlyLog(f"{self.folder}/{_VERSION_LOG_FOLDER}")
        self.refresh_view()

    def versions(self) -> int:
        """Return the number of committed versions. Versions are numbered from 1."""
        return len(self._markers)

    def locations(self, version: int | None = None) -> list[str]:
        """Return the plain Parquet folders of a version (default: latest) for external tools."""
        return self._locations(self._version(version))

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version (default: latest). The result is unaffected by later writes."""
        snapshot = self._version(version)
        return self._scan(self._locations(snapshot), snapshot.schema)

    def replace(self, rows: DataFrame) -> MaterializedTable:
        """Commit ``rows`` as a new version. They may be derived from this table."""
        base_version = self.versions()
        folder = self._new_folder(base_version)
        options = {}
        if self._clustering:
            rows = self._clustering.arrange(rows)
            options = self._clustering.writer_options()
        materialized = store(rows, f"{self.folder}/{folder}", options)
        self._commit(Version(schema_to_ddl(rows.schema), [folder], {}), base_version)
        return materialized

    def restore(self, version: int) -> None:
        """Restore an earlier version as the latest, without copying its data."""
        if not self.is_intact(version):
            raise FileNotFoundError(
                f"folders of version {version} of {self.folder} are gone"
            )
        self._commit(self._version(version), self.versions())

    def is_intact(self, version: int) -> bool:
        """Return whether all folders referenced by ``version`` still exist."""
        folder_names = self._version(version).top_folders()
        return all(files.exists(f"{self.folder}/{name}") for name in folder_names)

    def unused_folders(self, keep: int) -> list[str]:
        """List the folders that can be deleted without affecting the last ``keep`` versions.

        Age alone is not enough, since updates and restores still reference older folders. Includes
        folders of failed or conflicting writes, but not of writes that may still commit.
        """
        if keep < 1:
            raise ValueError("the latest version must be kept")
        latest_version = self.versions()
        retained_versions = range(max(latest_version - keep, 0) + 1, latest_version + 1)
        referenced_folders = {
            name
            for version in retained_versions
            for name in self._version(version).top_folders()
        }
        entries = files.list_entries(self.folder)
        matches = filter(
            None,
            (_VERSION_FOLDER_PATTERN.fullmatch(entry.base_name) for entry in entries),
        )
        return [
            f"{self.folder}/{match[0]}"
            for match in matches
            if int(match["number"]) <= latest_version
            and match[0] not in referenced_folders
        ]

    def refresh_view(self) -> None:
        """Switch the view, if any, to the latest version, which another job may have written."""
        view_version = 0
        # Recheck after switching so that a slow writer cannot leave the view on a stale version.
        while self._name and view_version != (latest_version := self.versions()):
            self._switch_view(self._version(latest_version))
            view_version = latest_version

    def _version(self, version: int | None = None) -> Version:
        latest_version = self.versions()
        version = latest_version if version is None else version
        if not 1 <= version <= latest_version:
            raise FileNotFoundError(
                f"{self.folder} holds no complete version {version or 1}"
            )
        return Version(**self._markers[version - 1])

    def _new_folder(self, base_version: int) -> str:
        """Generate the next version's folder name. Fails if a new table has unrelated files."""
        if not base_version and files.exists(self.folder):
            for entry in files.list_entries(self.folder):
                if (
                    entry.base_name != _VERSION_LOG_FOLDER
                    and not _VERSION_FOLDER_PATTERN.fullmatch(entry.base_name)
                ):
                    raise FileExistsError(
                        f"{self.folder} is no table: it holds {entry.base_name}"
                    )
        return f"v{base_version + 1}-{uuid.uuid4().hex[:8]}"

    def _commit(self, version: Version, base_version: int) -> None:
        """Commit ``version``, provided that ``base_version`` is still the latest."""
        self._markers.add(base_version, version._asdict())
        self.refresh_view()

    def _locations(self, version: Version) -> list[str]:
        paths = [f"{self.folder}/{folder}" for folder in version.folders]
        if not version.partitioned:
            return paths
        latest_path_by_partition = {
            name: path for path in paths for name in files.list_partitions(path)
        }
        return [f"{path}/{name}" for name, path in latest_path_by_partition.items()]

    def _scan(self, locations: list[str], schema: str) -> DataFrame:
        if not locations:
            return self.spark.createDataFrame([], schema).filter("false")
        return self.spark.read.schema(schema).parquet(*locations)

    def _switch_view(self, version: Version) -> None:
        # CREATE OR REPLACE would drop the view first, leaving it briefly unavailable.
        action = "ALTER" if self.spark.catalog.tableExists(self._name) else "CREATE"
        self.spark.sql(f"{action} VIEW {self._name} AS {self._select_sql(version)}")

    def _select_sql(self, version: Version) -> str:
        tables = (
            self._declare(path, version.schema) for path in self._locations(version)
        )
        return " UNION ALL ".join(f"SELECT * FROM {table}" for table in tables)

    def _declare(self, location: str, schema: str, clauses: str = "") -> str:
        """Register an external table and return its name. Dropping it does not delete any files."""
        table = (
            f"pinproof_{hashlib.sha256((location + clauses).encode()).hexdigest()[:24]}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet {clauses} "
            f"LOCATION {text_sql(location)}"
        )
        return table


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version of any versioned table, or else a plain Parquet file or folder."""
    table = VersionedTable(spark, folder)
    return table.read() if table.versions() else spark.read.parquet(table.folder)


def schema_to_ddl(schema: StructType) -> str:
    return schema.toNullable().toDDL()


def estimate_uncompressed_bytes(rows: DataFrame) -> int:
    """Estimate the uncompressed size in bytes of a DataFrame with a flat schema."""
    variable_width_columns = [
        quoted(name)
        for name, data_type in rows.dtypes
        if data_type in ("string", "binary")
    ]
    size_exprs = [
        str(8 * len(rows.columns)),
        *(f"nvl(octet_length({name}), 0L)" for name in variable_width_columns),
    ]
    return rows.selectExpr(f"nvl(sum({' + '.join(size_exprs)}), 0)").first()[0]

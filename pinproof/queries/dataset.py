"""Read the tables in a data folder, each stored as ``<name>.parquet``."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinproof.analysis import flags
from pinproof.operators.containment import BoundaryMap, with_polygons
from pinproof.operators.relational import repartition_scan
from pinproof.sources.downloads import REGISTER_SCHEMA
from pinproof.sources.folders import unpack_files
from pinproof.storage import scratch
from pinproof.vocabulary import CHECK_SCHEMA

_AREA_NAMES = "nmkab STRING, nmkec STRING, nmdesa STRING"
SCHEMAS = {
    "register_records": f"record_no BIGINT, {REGISTER_SCHEMA}",
    "boundary_features": f"feature_no BIGINT, idsls STRING, {_AREA_NAMES}, geometry STRING",
    "ground_checks": CHECK_SCHEMA,
    "dashboard_selections": f"selection_id BIGINT, {_AREA_NAMES}, gc_username STRING",
    "industry_codes": "kbli STRING, sector STRING, title STRING",
    "register_files": "file_name STRING, modified_at TIMESTAMP, content STRING",
    "listing_files": "file_name STRING, content STRING",
    "boundary_files": "file_name STRING, content STRING",
}
_ROW_NUMBER_COLUMNS = {
    "register_records": "record_no",
    "boundary_features": "feature_no",
}


@dataclass(frozen=True)
class Dataset:
    """Accessors for a data folder's tables and the derived data shared by many queries."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema.

        Missing columns are read as null, but a query that needs a missing row number fails.
        """
        df = self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
        if id_column := _ROW_NUMBER_COLUMNS.get(name):
            error_sql = f"raise_error('every row of {name} needs a {id_column}')"
            return df.withColumn(
                id_column, F.expr(f"coalesce({id_column}, {error_sql})")
            )
        return df

    def register(self) -> DataFrame:
        return self.table("register_records")

    def checks(self) -> DataFrame:
        return self.table("ground_checks")

    def selections(self) -> DataFrame:
        return self.table("dashboard_selections")

    def features(self) -> DataFrame:
        return self.table("boundary_features")

    def shapes(self) -> DataFrame:
        """Return the boundary features with parsed ``polygons``."""
        return with_polygons(repartition_scan(self.features()))

    def boundaries(self) -> BoundaryMap:
        return BoundaryMap.prepare(self.shapes())

    def anomalous_records(self) -> DataFrame:
        return flags.anomalous_records(self.register(), self.boundaries())

    def stored_flagged(self) -> DataFrame:
        """Flag the register in non-strict mode and return the materialized table."""
        flagged = flags.flag_register(self.register(), self.boundaries(), strict=False)
        return scratch.store(flagged).table

    def unpacked(self, name: str) -> str:
        """Unpack the files archived in table ``name`` to a new scratch folder and return its path."""
        folder = scratch.create_scratch_folder(self.spark)
        unpack_files(repartition_scan(self.table(name)), folder)
        return folder

    @contextmanager
    def briefly_unpacked(self, *names: str) -> Iterator[list[str]]:
        """Unpack each table to a temporary folder and yield the paths.

        The folders are deleted on exit, so jobs must finish reading them inside the ``with`` block.
        """
        with scratch.temp_folder(self.spark) as temp_root:
            for name in names:
                unpack_files(repartition_scan(self.table(name)), f"{temp_root}/{name}")
            yield [f"{temp_root}/{name}" for name in names]

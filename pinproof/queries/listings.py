"""Queries that merge the listing files and split them by regency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinproof.functions.text import industry_code
from pinproof.plans.register_split import CODE_HEADER, merge_listings, split_register
from pinproof.queries.dataset import Dataset
from pinproof.sources.listings import profile_keys, record_value, store_variant_listings
from pinproof.sources.workbooks import read_workbooks
from pinproof.storage import scratch
from pinproof.storage.tables import VersionedTable


def split_register_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one listings workbook per regency and return its record and column counts."""
    output_dir = scratch.create_scratch_folder(spark)
    with Dataset(spark, data_dir).briefly_unpacked("listing_files") as [listings_dir]:
        split_result = split_register(spark, listings_dir, output_dir)
    stats = (
        read_workbooks(spark, output_dir, [CODE_HEADER])
        .groupBy("file_name")
        .agg(
            F.expr("count(*) AS records"),
            F.expr(f"count({CODE_HEADER}) AS coded_records"),
            F.expr("max(column_count) AS column_count"),
        )
    )
    regencies = split_result.regencies.selectExpr(
        "kdkab", "regency_label", "workbook AS file_name"
    )
    return regencies.join(stats, "file_name").select(
        "kdkab", "regency_label", *stats.columns
    )


def merge_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listing files to a single typed table and return a summary of its columns."""
    with Dataset(spark, data_dir).briefly_unpacked("listing_files") as [listings_dir]:
        return merge_listings(spark, listings_dir, scratch.create_scratch_folder(spark))


def profile_listing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the value types of each JSON key in the listings. Supports any number of keys."""
    return profile_keys(_load_variant_listings(Dataset(spark, data_dir)))


def count_listings_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count semi-structured listing records by regency code and industry code."""
    records = _load_variant_listings(Dataset(spark, data_dir))
    fields = records.select(
        *(record_value(key).alias(key) for key in ("kdkab", "kegiatan_usaha"))
    )
    return fields.groupBy("kdkab", industry_code().alias("kbli")).agg(
        F.expr("count(*) AS records")
    )


def _load_variant_listings(data: Dataset) -> DataFrame:
    table = VersionedTable(data.spark, scratch.create_scratch_folder(data.spark))
    with data.briefly_unpacked("listing_files") as [listings_dir]:
        return store_variant_listings(listings_dir, table).table

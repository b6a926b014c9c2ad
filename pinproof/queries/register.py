"""Queries that profile, audit and update the register."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pinproof.analysis import register_quality
from pinproof.analysis.flags import flag_register
from pinproof.functions.text import industry_code
from pinproof.plans import register_updates
from pinproof.plans.business_frame import build_frame
from pinproof.queries.dataset import Dataset
from pinproof.storage import scratch
from pinproof.storage.bucketed import BucketedTable
from pinproof.storage.partitioned import PARTITION_BYTES, HashedTable
from pinproof.storage.tables import VersionedTable
from pinproof.vocabulary import CHECK_COLUMNS

log = logging.getLogger(__name__)


def extract_industry_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the industry code from each record's activity text and log how many have one."""
    codes = (
        Dataset(spark, data_dir)
        .register()
        .select("record_no", industry_code().alias("kbli"))
    )
    observation = Observation()
    stored = scratch.store(codes.observe(observation, F.expr("count(kbli) AS coded")))
    log.info(
        "%d of %d records have an industry code", observation.get["coded"], stored.rows
    )
    return stored.table


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate business IDs and the join fan-out they cause in the flagged table."""
    data = Dataset(spark, data_dir)
    return register_quality.find_duplicate_ids(data.register(), data.boundaries())


def area_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find area codes and names that are inconsistent with each other or with the map."""
    data = Dataset(spark, data_dir)
    return register_quality.find_area_code_mismatches(data.register(), data.features())


def area_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register's area name variants, each with its canonical name from the map."""
    data = Dataset(spark, data_dir)
    return register_quality.find_name_variants(data.register(), data.features())


def register_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of every register column."""
    return register_quality.profile_columns(Dataset(spark, data_dir).register())


def industry_by_regency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses by regency and industry sector."""
    data = Dataset(spark, data_dir)
    return register_quality.count_by_regency_and_sector(
        data.register(), data.table("industry_codes")
    )


def build_business_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated businesses, each with its best position, village and industry code."""
    data = Dataset(spark, data_dir)
    frame = build_frame(
        data.register(), data.boundaries(), scratch.create_scratch_folder(spark)
    )
    return frame.businesses.select(
        *("group_no", "records", "record_no", "idsbr", "nama_usaha", "kbli", "found"),
        *("located_by", "lon", "lat", "feature_no", "iddesa"),
    )


def _read_register_download(data: Dataset) -> DataFrame:
    download_dir = data.unpacked("register_files")
    return register_updates.read_download(
        data.spark, download_dir, data.table("register_files")
    )


def upsert_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the JSON download into the stored register and return one record per business."""
    data = Dataset(spark, data_dir)
    scratch_dir = scratch.create_scratch_folder(spark)
    register = HashedTable(spark, f"{scratch_dir}/register", "idsbr")
    register_updates.initialize_register(register, data.register())
    rejects = VersionedTable(spark, f"{scratch_dir}/without_id")
    return register_updates.merge_download(
        register, _read_register_download(data), rejects
    )


def register_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes that the JSON download makes to the register."""
    data = Dataset(spark, data_dir)
    latest_records = register_quality.get_latest_records(data.register())
    return register_updates.field_changes(latest_records, _read_register_download(data))


def apply_ground_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each business's latest check to the stored register and return the check columns."""
    data = Dataset(spark, data_dir)
    scratch_dir = scratch.create_scratch_folder(spark)
    register = HashedTable(spark, f"{scratch_dir}/register", "idsbr")
    register.replace(data.register())
    rejects = VersionedTable(spark, f"{scratch_dir}/unmatched_checks")
    updated = register_updates.apply_checks(register, data.checks(), rejects)
    return updated.select("record_no", "idsbr", "gcid", *CHECK_COLUMNS, "was_updated")


def refresh_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify anomalies as new, resolved or still open after applying the field checks."""
    data = Dataset(spark, data_dir)
    scratch_dir = scratch.create_scratch_folder(spark)
    register_table = BucketedTable(
        spark, f"{scratch_dir}/register", "idsbr", bucket_bytes=PARTITION_BYTES
    )
    register_table.replace(data.register())
    register = register_table.for_joins()
    boundaries = data.boundaries()
    flagged_table = HashedTable(spark, f"{scratch_dir}/flagged", "idsbr")
    initial_flags = flag_register(register, boundaries, strict=False)
    before = flagged_table.replace(initial_flags, register.buckets).table
    after = register_updates.refresh_flagged(
        flagged_table, register, data.checks(), boundaries
    )
    return register_updates.anomaly_trends(before, after)

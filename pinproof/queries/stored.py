"""Location check queries on persisted tables: versioned, bucketed, clustered or indexed."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinproof.analysis import dashboard, flags
from pinproof.functions.text import village_id
from pinproof.operators.containment import BoundaryMap
from pinproof.plans.register_updates import with_latest_checks
from pinproof.queries.dataset import Dataset
from pinproof.storage.bucketed import BucketedTable
from pinproof.storage.scratch import create_scratch_folder, store
from pinproof.storage.tables import VersionedTable
from pinproof.vocabulary import FLAG


def compare_flagged_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the flagged table after the field checks, and count both versions' rows by flag."""
    dataset = Dataset(spark, data_dir)
    view = f"flagged_{uuid.uuid4().hex}"
    table = VersionedTable(spark, create_scratch_folder(spark), view)
    boundaries = dataset.boundaries()
    updated_register = with_latest_checks(dataset.register(), dataset.checks()).drop(
        "was_updated"
    )
    table.replace(flags.flag_register(dataset.register(), boundaries, strict=False))
    old_version = spark.sql(f"SELECT kdkab, {FLAG}, true AS is_old FROM {view}")
    table.replace(flags.flag_register(updated_register, boundaries, strict=False))
    both_versions = old_version.union(
        spark.sql(f"SELECT kdkab, {FLAG}, false FROM {view}")
    )
    counts = (
        F.expr("count_if(is_old) AS rows_before"),
        F.expr("count_if(!is_old) AS rows_after"),
    )
    comparison = store(both_versions.groupBy("kdkab", FLAG).agg(*counts)).table
    spark.sql(f"DROP VIEW {view}")
    return comparison


def flag_bucketed_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the register bucketed by id and flag it in lenient mode."""
    dataset = Dataset(spark, data_dir)
    register = BucketedTable(spark, create_scratch_folder(spark), "idsbr")
    register.replace(dataset.register())
    return flags.flag_register(register.for_joins(), dataset.boundaries(), strict=False)


def reflag_bucketed_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest field checks and recompute flags without shuffling the stored register."""
    dataset = Dataset(spark, data_dir)
    register = BucketedTable(spark, create_scratch_folder(spark), "idsbr")
    register.replace(dataset.register())
    updated_register = with_latest_checks(register.for_joins(), dataset.checks())
    return flags.flag_register(updated_register, dataset.boundaries(), strict=False)


def officer_worklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List anomalies to revisit for each selection naming an officer, using a clustered table."""
    dataset = Dataset(spark, data_dir)
    table = VersionedTable(
        spark, create_scratch_folder(spark), clustering=dashboard.FLAG_AREA_CLUSTERING
    )
    table.replace(
        flags.flag_register(dataset.register(), dataset.boundaries(), strict=False)
    )
    selections = dataset.selections().filter("gc_username IS NOT NULL")
    anomalies = dashboard.prefilter_by_selections(
        flags.filter_anomalies(table.read()), selections
    )
    return dashboard.match_selections(anomalies, selections).select(
        "selection_id",
        "record_no",
        "idsbr",
        "nama_usaha",
        "alamat_usaha",
        "nmdesa",
        FLAG,
    )


def locate_with_map_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the features and villages containing each checked point, using a saved spatial index."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark)
    dataset.boundaries().save(folder)
    points = flags.get_checked_points(dataset.register(), "record_no")
    located = BoundaryMap.open(spark, folder).locate(points, "feature_no", "idsls")
    return located.select("record_no", "feature_no", village_id())

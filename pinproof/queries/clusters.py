"""Spatial clustering and proximity queries for businesses and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from pinproof.analysis import clusters
from pinproof.queries.dataset import Dataset


def nearest_found_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest found businesses within 250 m of each unchecked one as landmarks."""
    return clusters.find_nearest_landmarks(Dataset(spark, data_dir).register())


def duplicate_business_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to a group of duplicates that describe the same business."""
    return clusters.find_duplicate_groups(Dataset(spark, data_dir).register())


def anomaly_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each anomaly's density-based cluster membership, if any."""
    return clusters.find_anomaly_hotspots(Dataset(spark, data_dir).anomalous_records())


def village_median_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric median of each village's found businesses."""
    return clusters.compute_village_centres(Dataset(spark, data_dir).register())


def field_work_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each regency's unchecked businesses into compact zones of about 100."""
    return clusters.assign_work_zones(Dataset(spark, data_dir).register())

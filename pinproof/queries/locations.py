"""Data quality queries for the positions in the register."""

from pyspark.sql import DataFrame, SparkSession

from pinproof.analysis import locations
from pinproof.queries.dataset import Dataset


def declared_area_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finest level at which each record's declared area matches its checked position."""
    data = Dataset(spark, data_dir)
    comparison = locations.compare_declared_areas(data.register(), data.boundaries())
    return comparison.select("record_no", "agreement", "found_iddesa")


def regency_mismatch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate declared regencies against those containing the checked positions."""
    data = Dataset(spark, data_dir)
    return locations.build_regency_matrix(data.register(), data.boundaries())


def outside_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reason to each position that falls outside all boundaries."""
    data = Dataset(spark, data_dir)
    return locations.classify_outside_points(data.register(), data.boundaries())


def nearest_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbourhood within about 2 km of each position outside the map."""
    data = Dataset(spark, data_dir)
    return locations.find_nearest_boundaries(data.register(), data.boundaries())


def coordinate_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest coordinate repairs for a missing sign, swapped axes or a missing decimal point."""
    data = Dataset(spark, data_dir)
    return locations.suggest_coordinate_repairs(data.register(), data.boundaries())


def fill_missing_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing area codes and names from the boundary map."""
    data = Dataset(spark, data_dir)
    return locations.fill_missing_areas(data.register(), data.boundaries())


def registered_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the quality of registered and ground-checked positions per regency."""
    data = Dataset(spark, data_dir)
    return locations.audit_registered_positions(data.register(), data.boundaries())


def boundary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered and found businesses per neighbourhood to identify unvisited areas."""
    data = Dataset(spark, data_dir)
    return locations.compute_boundary_coverage(data.register(), data.boundaries())


def position_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance in metres between each record's registered and checked positions."""
    return locations.compute_position_shifts(Dataset(spark, data_dir).register())


def approx_shift_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the position shift per regency."""
    return locations.compute_shift_quantiles(Dataset(spark, data_dir).register())


def shared_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical coordinates reported for three or more businesses."""
    return locations.find_shared_positions(Dataset(spark, data_dir).register())

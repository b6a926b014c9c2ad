"""Queries for field work progress and quality."""

from pyspark.sql import DataFrame, SparkSession

from pinproof.analysis import field_checks, progress
from pinproof.queries.dataset import Dataset
from pinproof.storage import scratch


def check_progress_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return progress and anomaly rate per village, with district, regency and grand totals."""
    data = Dataset(spark, data_dir)
    return progress.build_area_rollup(data.register(), data.boundaries())


def officer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workload and anomaly metrics for each field officer."""
    data = Dataset(spark, data_dir)
    return progress.build_officer_scorecard(data.register(), data.boundaries())


def worst_villages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three villages by anomaly count in each regency."""
    return progress.rank_villages_by_anomalies(
        Dataset(spark, data_dir).anomalous_records()
    )


def daily_check_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of businesses visited per regency and day."""
    data = Dataset(spark, data_dir)
    return progress.compute_daily_progress(data.register(), data.checks())


def approx_businesses_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct businesses visited from stored sketches per regency and day."""
    data = Dataset(spark, data_dir)
    sketches = scratch.store(
        progress.build_visit_sketches(data.register(), data.checks())
    ).table
    return progress.estimate_businesses_visited(sketches)


def recheck_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a reproducible 5% random sample of found businesses, stratified by officer."""
    return progress.sample_for_recheck(Dataset(spark, data_dir).register(), seed=seed)


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive checks by the same officer that imply an impossible travel speed."""
    moves = field_checks.compute_officer_moves(Dataset(spark, data_dir).checks())
    return moves.filter(field_checks.is_impossible_travel_sql())


def check_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the SCD Type 2 history of each business's check result and position status."""
    return scratch.store(
        field_checks.build_check_history(Dataset(spark, data_dir).checks())
    ).table


def anomaly_fix_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time from each business's first anomaly to its resolution by a later check."""
    data = Dataset(spark, data_dir)
    return field_checks.compute_resolution_times(data.checks(), data.boundaries())


def approx_location_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen every field check against simplified boundaries.

    Results are exact for positions more than about 20 metres from a border.
    """
    data = Dataset(spark, data_dir)
    return field_checks.screen_locations(data.checks(), data.boundaries())

"""Spark session creation and configuration."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# By default Spark creates one scan task per 32 small files, and one listing task per new file.
SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}
# Keep a join's balanced shuffle partitions instead of reverting to the scan's partitioning.
BALANCED_JOIN_SETTINGS = {"spark.sql.adaptive.localShuffleReader.enabled": "false"}
# Use a shuffled hash join if all build-side partitions are this small, to skip the probe-side sort.
HASH_JOIN_SETTINGS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}
RECOMMENDED_SETTINGS = {
    **SMALL_FILE_SETTINGS,
    **BALANCED_JOIN_SETTINGS,
    # Adaptive query execution splits partitions with skewed join keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}
CASE_SENSITIVE_SETTINGS = {"spark.sql.caseSensitive": "true"}
_BYTE_UNITS = ("", "k", "m", "g", "t", "p")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("pinproof")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager:
    """Like ``session_settings``, but only apply settings the user has not configured."""
    unset = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return session_settings(spark, unset)


def get_broadcast_threshold(spark: SparkSession, max_bytes: int) -> int:
    """Return the broadcast join threshold: ``max_bytes``, or the user's setting if lower."""
    configured = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    if configured is None:
        return max_bytes
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", configured.strip().lower()).groups()
    return min(max_bytes, int(number) * 1024 ** _BYTE_UNITS.index(unit))

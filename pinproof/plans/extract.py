"""Merge a folder of JSON downloads into the clean register table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pinproof.operators.ordering import with_sequence
from pinproof.sources.downloads import (
    IS_FIRST_CHUNK,
    absent_columns,
    extract_download_records,
    read_downloads,
)
from pinproof.storage.tables import VersionedTable, read_table
from pinproof.vocabulary import REGISTER_COLUMNS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractResult:
    """The clean register table and its extraction metrics."""

    table: DataFrame
    rows: int
    files: int
    broken_files: int
    skipped_values: int
    absent_columns: list[str]


def extract_downloads(
    spark: SparkSession,
    downloads_folder: str,
    table_path: str,
    with_origin: bool = False,
    view: str | None = None,
) -> ExtractResult:
    """Overwrite the ``VersionedTable`` at ``table_path`` with all records, as 33 string columns.

    Malformed input is skipped, and counted during the same scan. ``with_origin`` also stores each
    record's ``file_name`` and ``record_pos``. ``view`` is the table's name in Spark's catalog.
    """
    downloads = read_downloads(spark, downloads_folder)
    scan_metrics = Observation()
    non_null_counts = Observation()
    observed = downloads.observe(
        scan_metrics,
        F.expr(f"count_if({IS_FIRST_CHUNK}) AS files"),
        F.expr(
            f"count_if({IS_FIRST_CHUNK} AND layout = 'broken_array') AS broken_files"
        ),
        F.expr(f"coalesce(sum(IF({IS_FIRST_CHUNK}, skipped, 0)), 0) AS skipped_values"),
    )
    lineage_columns = ("file_name", "record_pos") if with_origin else ()
    records = extract_download_records(observed).select(
        *lineage_columns, *REGISTER_COLUMNS
    )
    records = records.observe(
        non_null_counts, *(F.expr(f"count({n}) AS {n}") for n in REGISTER_COLUMNS)
    )
    stored = VersionedTable(spark, table_path, view).replace(records)

    # Only all-null columns need a second scan to distinguish missing keys from null values.
    missing_columns = absent_columns(
        downloads, [name for name, count in non_null_counts.get.items() if not count]
    )
    result = ExtractResult(
        stored.table, stored.rows, absent_columns=missing_columns, **scan_metrics.get
    )
    log.info(
        "extracted %d records from %d files; skipped %d broken files and %d other values",
        result.rows,
        result.files,
        result.broken_files,
        result.skipped_values,
    )
    if missing_columns:
        log.warning("no download has the columns %s", ", ".join(missing_columns))
    return result


def read_register(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a stored register, adding ``record_no`` in file and row order if it is missing."""
    register = read_table(spark, table_path)
    if "record_no" in register.columns:
        return register
    with_metadata = register.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    numbered = with_sequence(with_metadata, [], ["_file", "_row"])
    return numbered.selectExpr("place AS record_no", *REGISTER_COLUMNS)

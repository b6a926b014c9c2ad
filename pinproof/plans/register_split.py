"""Merge the listing files and split all records into one workbook per regency."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pinproof.functions.text import (
    build_export_file_name,
    industry_code,
    sanitize_label,
)
from pinproof.operators.relational import join_lookup
from pinproof.session import CASE_SENSITIVE_SETTINGS, session_settings
from pinproof.sinks.workbooks import MAX_SHEET_ROWS, WorkbookExport, write_workbooks
from pinproof.sources.listings import Listings, read_listings
from pinproof.storage.scratch import checkpoint, store
from pinproof.storage.tables import VersionedTable

log = logging.getLogger(__name__)

# Workbook name template, industry code column header, and placeholder for a missing code or name.
WORKBOOK_TEMPLATE = "SBR_%s_%s.xlsx"
CODE_HEADER = "KBLI"
UNKNOWN = "UNKNOWN"


@dataclass(frozen=True)
class SplitResult:
    """Summary of a split's inputs and outputs. ``regencies`` comes from ``regency_workbooks``."""

    file_sizes: DataFrame
    regencies: DataFrame
    workbooks: WorkbookExport
    files: int
    records: int
    coded_records: int


def coded_records(listings: Listings) -> DataFrame:
    """Add string columns for the regency (``kdkab``, ``nmkab``) and industry code (``kbli``)."""
    return listings.records.withColumns(
        {
            "kdkab": F.expr(f"coalesce({listings.text_sql('kdkab')}, '{UNKNOWN}')"),
            "nmkab": F.expr(listings.text_sql("nmkab")),
            "kbli": industry_code(listings.text_sql("kegiatan_usaha")),
        }
    )


def regency_workbooks(
    records: DataFrame, template: str = WORKBOOK_TEMPLATE
) -> DataFrame:
    """Return the ``regency_label``, ``workbook`` name and record counts for each ``kdkab``.

    The label is the group's first non-null regency name, ordered by file name and position in file.
    """
    first_name_sql = "min_by(nmkab, IF(nmkab IS NULL, NULL, struct(file_name, place)))"
    return (
        records.groupBy("kdkab")
        .agg(
            sanitize_label(f"coalesce({first_name_sql}, '{UNKNOWN}')").alias(
                "regency_label"
            ),
            F.expr("count(*) AS records"),
            F.expr("count(kbli) AS coded_records"),
        )
        .withColumn(
            "workbook", build_export_file_name(template, "kdkab", "regency_label")
        )
    )


def split_register(
    spark: SparkSession,
    listings_folder: str,
    output_folder: str,
    template: str = WORKBOOK_TEMPLATE,
    max_sheet_rows: int = MAX_SHEET_ROWS,
) -> SplitResult:
    """Write each record to its regency's workbook with all files' columns and its industry code."""
    listings = read_listings(spark, listings_folder)
    records = coded_records(listings)
    observation = Observation()
    coded_count = F.expr("coalesce(sum(coded_records), 0) AS coded")
    regencies = store(
        regency_workbooks(records, template).observe(observation, coded_count)
    ).table

    keys = [key for key in listings.types if key != CODE_HEADER]
    value_columns = [listings.text_sql(key) for key in keys]
    typed_records = records.selectExpr(
        "kdkab",
        "kbli",
        *(f"{listings.typed_sql(key)} AS {listings.text_sql(key)}" for key in keys),
    )
    workbooks = write_workbooks(
        join_lookup(typed_records, regencies.select("kdkab", "workbook"), ["kdkab"]),
        output_folder,
        F.col("workbook"),
        columns=[*value_columns, "kbli"],
        headers=[*keys, CODE_HEADER],
        sheet_rows=max_sheet_rows,
    )
    result = SplitResult(
        listings.file_sizes,
        regencies,
        workbooks,
        files=listings.files,
        records=workbooks.rows,
        coded_records=observation.get["coded"],
    )
    log.info(
        "split %d records of %d files, %d of them with an industry code, over %d regencies",
        result.records,
        result.files,
        result.coded_records,
        workbooks.files,
    )
    return result


def merge_listings(
    spark: SparkSession, listings_folder: str, table_path: str
) -> DataFrame:
    """Overwrite ``table_path`` with the merged, typed records and return a column profile.

    If column names differ only in case, read the table with ``spark.sql.caseSensitive`` enabled.
    """
    listings = read_listings(spark, listings_folder)
    if not listings.types:
        schema = "column_name STRING, column_type STRING, filled BIGINT, missing BIGINT"
        return spark.createDataFrame([], schema)
    with session_settings(spark, CASE_SENSITIVE_SETTINGS):
        merged = VersionedTable(spark, table_path).replace(listings.table()).table
        column_names, column_types = map(list, zip(*merged.dtypes, strict=True))
        positional_names = [f"column_{index}" for index in range(len(column_names))]
        counts_sql = ", ".join(f"count({name})" for name in positional_names)
        column_profile = (
            merged.toDF(*positional_names)
            .selectExpr("count(*) AS records", f"array({counts_sql}) AS counts")
            .selectExpr("records", "posexplode(counts) AS (number, filled)")
            .select(
                F.get(F.lit(column_names), "number").alias("column_name"),
                F.get(F.lit(column_types), "number").alias("column_type"),
                "filled",
                F.expr("records - filled AS missing"),
            )
        )
        return checkpoint(column_profile)

"""Read register downloads: JSON files that may be malformed or have inconsistent schemas.

A file that starts with '[' is parsed as a single array and yields no records if it is malformed.
Any other file is parsed as JSON Lines, ignoring blank lines. Only objects are treated as records;
all other values are skipped and counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinproof.functions.json_text import (
    parse_array_sql,
    is_object_sql,
    parse_value_sql,
    with_members,
)
from pinproof.sources.folders import Documents, read_documents
from pinproof.storage.scratch import checkpoint
from pinproof.vocabulary import REGISTER_COLUMNS

DOWNLOAD_SUFFIX = ".json"
REGISTER_SCHEMA = ", ".join(f"{name} STRING" for name in REGISTER_COLUMNS)
IS_FIRST_CHUNK = "piece_no = 0"
IS_MALFORMED = "(layout IN ('blank', 'broken_array') OR skipped > 0)"


def read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the downloads in ``folder`` and parse them with ``parse_downloads``."""
    return parse_downloads(read_documents(spark, folder, DOWNLOAD_SUFFIX, by_line=True))


def parse_downloads(documents: Documents) -> DataFrame:
    """Parse documents into one row per file, with the output schema of ``split_downloads``.

    A large file produces one row per chunk. Each has its own ``objects`` and ``records_before``,
    along with the file-level layout and counts.
    """
    downloads_df = split_downloads(documents.whole)
    if documents.pieces is None:
        return downloads_df
    return downloads_df.unionByName(
        _with_file_totals(checkpoint(split_downloads(documents.pieces)))
    )


def split_downloads(documents_df: DataFrame) -> DataFrame:
    """Return each document's ``layout``, ``objects``, and ``records`` and ``skipped`` counts.

    The layout is 'array', 'broken_array', 'lines' or 'blank'.
    """
    lines = r"filter(split(content, '\n'), line -> line RLIKE r'\S')"
    values = f"""
        IF(is_array, {parse_array_sql("content")},
           transform({lines}, line -> {parse_value_sql("line")}))
    """
    layout = """
        CASE WHEN opening = '' THEN 'blank' WHEN NOT is_array THEN 'lines'
             WHEN elements IS NULL THEN 'broken_array' ELSE 'array' END
    """
    elements = "coalesce(elements, array())"
    return (
        documents_df.selectExpr("*", r"regexp_extract(content, r'\S', 0) AS opening")
        .selectExpr("*", "opening = '[' AND NOT mid_lines AS is_array")
        .selectExpr("*", f"{values} AS elements")
        .selectExpr(
            "*", f"filter({elements}, element -> {is_object_sql('element')}) AS objects"
        )
        .selectExpr(
            "file_name",
            "modified_at",
            "piece_no",
            "objects",
            "0L AS records_before",
            f"{layout} AS layout",
            "bigint(size(objects)) AS records",
            f"bigint(size({elements}) - size(objects)) AS skipped",
        )
    )


def _with_file_totals(chunks_df: DataFrame) -> DataFrame:
    """Add the file-level layout and counts. One malformed chunk invalidates the whole array."""
    file_window = "OVER (PARTITION BY file_name)"
    totals_df = chunks_df.selectExpr(
        "file_name",
        "piece_no",
        "sum(records) OVER (PARTITION BY file_name ORDER BY piece_no) - records AS records_before",
        # When a file's chunks have different layouts, the one that takes precedence sorts last.
        f"max(layout) {file_window} AS layout",
        f"sum(records) {file_window} AS records",
        f"sum(skipped) {file_window} AS skipped",
    )
    malformed_overrides = {
        name: F.expr(f"IF(layout = 'broken_array', {empty_value}, {name})")
        for name, empty_value in (
            ("objects", "array()"),
            ("records", "0"),
            ("skipped", "0"),
        )
    }
    objects_df = chunks_df.select("file_name", "modified_at", "piece_no", "objects")
    return objects_df.join(totals_df, ["file_name", "piece_no"], "left").withColumns(
        malformed_overrides
    )


def build_file_report(downloads_df: DataFrame) -> DataFrame:
    """Return the layout, record count and skipped value count of each file."""
    return downloads_df.filter(IS_FIRST_CHUNK).select(
        "file_name", "layout", "records", "skipped"
    )


def extract_download_records(downloads_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``modified_at``, ``record_pos`` and the register columns per record.

    Values keep their source text regardless of other records, so 1, 1.0 and "01" stay distinct.
    Missing keys become null, unknown keys are dropped, and duplicate keys use the last value.
    """
    # An inner explode would make Spark parse each file again just to filter out the empty ones.
    objects_df = downloads_df.selectExpr(
        "file_name",
        "modified_at",
        "records_before",
        "posexplode_outer(objects) AS (position, object)",
    ).filter("position IS NOT NULL")
    numbered_df = objects_df.selectExpr(
        "file_name",
        "modified_at",
        "records_before + position + 1 AS record_pos",
        "object",
    )
    return with_members(numbered_df, REGISTER_COLUMNS, REGISTER_COLUMNS)


def absent_columns(downloads_df: DataFrame, candidates: list[str]) -> list[str]:
    """Return the ``candidates`` missing from every record. Null-valued keys count as present."""
    if not candidates:
        return []
    keys_df = downloads_df.selectExpr(
        "explode(array_distinct(flatten(transform(objects, o -> json_object_keys(o))))) AS name"
    )
    present = {
        row.name
        for row in keys_df.filter(F.col("name").isin(candidates)).distinct().collect()
    }
    return [name for name in REGISTER_COLUMNS if name in set(candidates) - present]

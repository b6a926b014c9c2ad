"""Individual job steps, exposed as queries for inspecting each stage's input and output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinproof.analysis import dashboard, flags
from pinproof.functions.coordinates import (
    HAS_POSITION,
    parse_coordinate_strict,
    with_position,
)
from pinproof.functions.text import build_export_file_name
from pinproof.operators import relational
from pinproof.operators.ordering import with_sequence
from pinproof.plans import exports, register_split
from pinproof.queries.dataset import Dataset
from pinproof.sources.listings import read_listings
from pinproof.storage.scratch import checkpoint
from pinproof.vocabulary import FLAG, IS_ANOMALY, IS_CHECKABLE, REGISTER_COLUMNS


def rank_regencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regencies by descending anomaly count, including unmappable anomalies."""
    counts = dashboard.count_by_regency(
        Dataset(spark, data_dir).anomalous_records(), weight="copies"
    )
    counts = checkpoint(counts.selectExpr("*", "-points AS descending"))
    ranked = with_sequence(counts, [], ["descending", "regency_label"])
    return ranked.selectExpr("place", "regency_label", "points AS anomalies").orderBy(
        "place"
    )


def filter_checkable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkable records with strictly parsed coordinates; non-finite values become null."""
    checkable = Dataset(spark, data_dir).register().filter(IS_CHECKABLE)
    coords = {
        "lon": parse_coordinate_strict("longitude_gc"),
        "lat": parse_coordinate_strict("latitude_gc"),
    }
    finite_exprs = (
        f"IF(abs({name}) < double('inf'), {name}, NULL) AS {name}" for name in coords
    )
    return checkable.withColumns(coords).selectExpr("record_no", "idsbr", *finite_exprs)


def attach_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's flag with the per-id verdict counts that explain it."""
    dataset = Dataset(spark, data_dir)
    records = flags.with_verdicts(dataset.register(), dataset.boundaries())
    return records.select(
        "record_no", "idsbr", "inside_verdicts", "outside_verdicts", FLAG
    ).fillna(0)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a lenient run's row counts, from records to published points, without running it."""
    dataset = Dataset(spark, data_dir)
    anomaly_count_sql = f"IF({IS_ANOMALY}, coalesce(outside_verdicts, 1), 0)"
    return with_position(
        flags.with_verdicts(dataset.register(), dataset.boundaries())
    ).selectExpr(
        "count(*) AS records",
        f"count_if({IS_CHECKABLE}) AS checkable",
        "coalesce(sum(coalesce(inside_verdicts + outside_verdicts, 1)), 0) AS flagged_rows",
        f"coalesce(sum({anomaly_count_sql}), 0) AS anomalies",
        f"coalesce(sum({anomaly_count_sql}) FILTER (WHERE {HAS_POSITION}), 0) AS points",
    )


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the anomaly workbooks an export would write, with their row counts."""
    return (
        exports.filter_has_regency_code(Dataset(spark, data_dir).anomalous_records())
        .groupBy(
            "kdkab",
            build_export_file_name(exports.WORKBOOK_TEMPLATE, "kdkab").alias(
                "file_name"
            ),
        )
        .agg(F.expr("sum(copies) AS anomalies"))
    )


def point_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and bounding box of each regency's mappable anomalies."""
    points = flags.filter_mappable(Dataset(spark, data_dir).anomalous_records())
    return dashboard.extent(points, "kdkab", weight="copies")


def json_document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from all listing files, with a typed column for each JSON key."""
    return read_listings(
        spark, Dataset(spark, data_dir).unpacked("listing_files")
    ).table()


def first_label_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regency code in the listing files with its label and target split workbook."""
    listings = read_listings(spark, Dataset(spark, data_dir).unpacked("listing_files"))
    return register_split.regency_workbooks(register_split.coded_records(listings))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored register and the listing files by column name."""
    register = relational.select_as_strings(
        Dataset(spark, data_dir).register(), REGISTER_COLUMNS
    )
    return relational.union_by_name(register, json_document_scan(spark, data_dir))

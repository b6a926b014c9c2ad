"""Per-stage and end-to-end queries for the location check."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinproof.analysis import flags
from pinproof.functions.text import village_id
from pinproof.plans import exports
from pinproof.plans.extract import extract_downloads
from pinproof.plans.ground_check import FinishedStage, run_ground_check
from pinproof.queries.dataset import Dataset
from pinproof.sinks.regency_store import RegencyStore
from pinproof.sources.downloads import build_file_report, read_downloads
from pinproof.sources.geojson import (
    read_boundaries,
    read_points,
    with_geometry_metadata,
)
from pinproof.sources.workbooks import read_workbooks
from pinproof.storage import scratch
from pinproof.storage.tables import VersionedTable, read_table
from pinproof.vocabulary import AREA_NAMES, FLAG, FLAGGED_COLUMNS, IS_ANOMALY


def _read_stage_outputs(
    spark: SparkSession, stages: dict[str, FinishedStage]
) -> dict[str, DataFrame]:
    group_columns = ["kdkab", FLAG]
    return {
        "extract": read_table(spark, stages["extract"].path),
        "flag": read_table(spark, stages["flag"].path),
        "workbooks": read_workbooks(spark, stages["workbooks"].path, group_columns),
        "geojson": read_points(spark, stages["geojson"].path, group_columns),
    }


def ground_check_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw files and reconcile its outputs by regency and flag."""
    with Dataset(spark, data_dir).briefly_unpacked(
        "register_files", "boundary_files"
    ) as inputs:
        outputs = _read_stage_outputs(
            spark,
            run_ground_check(spark, *inputs, scratch.create_scratch_folder(spark)),
        )
    count_columns = {
        "flag": "flagged_rows",
        "workbooks": "workbook_rows",
        "geojson": "map_points",
    }
    stage_dfs = (
        outputs[stage].selectExpr("kdkab", FLAG, f"'{stage}' AS stage")
        for stage in count_columns
    )
    return (
        reduce(DataFrame.union, stage_dfs)
        .groupBy("kdkab", FLAG)
        .agg(
            *(
                F.expr(f"count_if(stage = '{stage}') AS {name}")
                for stage, name in count_columns.items()
            )
        )
    )


class _Cancelled(Exception):
    """Raised to cancel a run deliberately."""


def resume_ground_check_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancel a run during the workbooks stage, resume it, and count each stage's output rows."""

    def cancel_in_workbooks_stage(stage: str, message: str) -> None:
        if stage == "workbooks":
            raise _Cancelled(message)

    output_dir = scratch.create_scratch_folder(spark)
    with Dataset(spark, data_dir).briefly_unpacked(
        "register_files", "boundary_files"
    ) as inputs:
        with suppress(_Cancelled):
            run_ground_check(
                spark, *inputs, output_dir, on_progress=cancel_in_workbooks_stage
            )
        stages = run_ground_check(spark, *inputs, output_dir)
    summaries = (
        df.selectExpr(
            f"{stage_no} AS stage_no",
            f"'{stage}' AS stage",
            f"{stages[stage].attempt} AS finished_in",
            "count(*) AS output_rows",
        )
        for stage_no, (stage, df) in enumerate(
            _read_stage_outputs(spark, stages).items(), start=1
        )
    )
    return reduce(DataFrame.union, summaries)


def extract_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the records from all JSON downloads into the clean table and return it."""
    output_dir = scratch.create_scratch_folder(spark)
    with Dataset(spark, data_dir).briefly_unpacked("register_files") as [downloads_dir]:
        return extract_downloads(
            spark, downloads_dir, output_dir, with_origin=True
        ).table


def rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each download's layout and its counts of extracted and dropped records."""
    return build_file_report(
        read_downloads(spark, Dataset(spark, data_dir).unpacked("register_files"))
    )


def read_boundary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the GeoJSON boundary features as a table and list their ids and extents."""
    with Dataset(spark, data_dir).briefly_unpacked("boundary_files") as [folder]:
        features = scratch.store(
            with_geometry_metadata(read_boundaries(spark, folder))
        ).table
    return features.select(
        *("file_name", "feature_pos", "idsls", "iddesa", *AREA_NAMES),
        *(
            "geometry_type",
            "polygons",
            "holes",
            "vertices",
            "west",
            "south",
            "east",
            "north",
        ),
    )


def parse_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's checked coordinates and report whether they would fail a strict run."""
    return flags.audit_coordinate_parsing(Dataset(spark, data_dir).register())


def point_in_polygon_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each checked point to every containing feature and village, with nulls if unmatched."""
    dataset = Dataset(spark, data_dir)
    points = flags.get_checked_points(dataset.register(), "record_no")
    located = dataset.boundaries().locate(points, "feature_no", "idsls")
    return located.select("record_no", "feature_no", village_id())


def flag_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the register in strict mode, then store and return the result."""
    dataset = Dataset(spark, data_dir)
    flagged = VersionedTable(spark, scratch.create_scratch_folder(spark))
    return flagged.replace(
        flags.flag_register(dataset.register(), dataset.boundaries())
    ).table


def anomaly_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomalies in lenient mode, which never fails on malformed coordinates."""
    dataset = Dataset(spark, data_dir)
    return flags.find_anomalies(dataset.register(), dataset.boundaries())


def export_anomaly_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an anomaly workbook for each regency and read the main columns back."""
    folder = scratch.create_scratch_folder(spark)
    exports.export_workbooks(Dataset(spark, data_dir).stored_flagged(), folder)
    columns = (
        "idsbr",
        "nama_usaha",
        "kdkab",
        "kddesa",
        "latitude_gc",
        "longitude_gc",
        "gc_username",
    )
    return read_workbooks(spark, folder, (*columns, FLAG)).drop("column_count")


def export_anomaly_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the mappable anomalies to a single GeoJSON file and read its features back."""
    path = f"{scratch.create_scratch_folder(spark)}/{exports.POINTS_FILE}"
    exports.export_points(Dataset(spark, data_dir).stored_flagged(), path)
    return read_points(spark, path, FLAGGED_COLUMNS)


def store_flagged_by_regency(
    spark: SparkSession, data_dir: str, regency_to_overwrite: str = "71"
) -> DataFrame:
    """Write the flagged table partitioned by regency, overwrite one partition, and count rows."""
    flagged = Dataset(spark, data_dir).stored_flagged()
    regency_store = RegencyStore(spark, scratch.create_scratch_folder(spark))
    regency_store.replace(flagged)
    regency_store.replace_partitions(
        flagged.filter(F.col("kdkab") == regency_to_overwrite)
    )
    return (
        regency_store.read()
        .groupBy("kdkab")
        .agg(
            F.expr("count(*) AS flagged_rows"),
            F.expr("count(DISTINCT record_no) AS records"),
            F.expr(f"count_if({IS_ANOMALY}) AS anomalies"),
        )
    )

"""Export the flagged table as workbooks for the offices and GeoJSON points for the web map."""

import logging

from pyspark.sql import DataFrame

from pinproof.analysis.flags import filter_mappable, filter_anomalies
from pinproof.functions.geometry import point_json
from pinproof.functions.text import build_export_file_name
from pinproof.sinks.geojson import write_feature_shards, write_features
from pinproof.sinks.workbooks import WorkbookExport, write_workbooks
from pinproof.vocabulary import FLAGGED_COLUMNS

log = logging.getLogger(__name__)

# Export names that the offices and the web dashboard depend on.
WORKBOOK_TEMPLATE = "data_anomali_18%s.xlsx"
POINTS_NAME = "anomali_titik"
POINTS_FILE = f"{POINTS_NAME}.geojson"


def filter_has_regency_code(df: DataFrame) -> DataFrame:
    """Return the rows assigned to an office: those whose ``kdkab`` is neither null nor empty."""
    return df.filter("kdkab != ''")


def export_workbooks(
    flagged: DataFrame, folder: str, template: str = WORKBOOK_TEMPLATE
) -> WorkbookExport:
    """Write one workbook of anomalies per regency code, and none if there are no anomalies."""
    anomalies = filter_has_regency_code(filter_anomalies(flagged))
    file_name = build_export_file_name(template, "kdkab")
    return write_workbooks(anomalies, folder, file_name, FLAGGED_COLUMNS)


def export_points(flagged: DataFrame, path: str, sharded: bool = False) -> int:
    """Write the mappable anomalies as GeoJSON, and return their count.

    ``path`` is a single file or, with ``sharded``, a folder with one FeatureCollection per task.
    """
    write = write_feature_shards if sharded else write_features
    points = filter_mappable(filter_anomalies(flagged))
    count = write(
        points, path, POINTS_NAME, point_json(), (*FLAGGED_COLUMNS, "lon", "lat")
    )
    log.info("wrote %s with %d points", path, count)
    return count

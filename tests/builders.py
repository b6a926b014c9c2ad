"""Builders for small test tables and geometries."""

import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pinproof.operators.containment import BoundaryMap, with_polygons
from pinproof.queries.dataset import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    fields = dict(column.split() for column in SCHEMAS.get(schema, schema).split(","))
    rows = [
        row if isinstance(row, dict) else dict(zip(fields, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[sql_type] for name, sql_type in fields.items()}),
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    return spark.createDataFrame(arrow_table(schema, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to ``folder`` as Parquet, leaving unspecified tables empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_files(folder: Path, contents: dict[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def box(west: float, south: float, east: float, north: float) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def polygon(*rings: list) -> str:
    return json.dumps({"type": "Polygon", "coordinates": rings})


def multipolygon(*polygons: list) -> str:
    return json.dumps({"type": "MultiPolygon", "coordinates": polygons})


def feature_collection(features: Iterable[dict]) -> str:
    """Serialize rows with a ``geometry`` string to GeoJSON. Other keys become properties."""
    geojson_features = [
        {
            "type": "Feature",
            "properties": {
                key: value for key, value in row.items() if key != "geometry"
            },
            "geometry": json.loads(row.get("geometry") or "null"),
        }
        for row in features
    ]
    return json.dumps({"type": "FeatureCollection", "features": geojson_features})


def build_shapes_df(spark: SparkSession, geometries: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of polygon features, with ``feature_no`` starting at 0."""
    return with_polygons(
        frame(spark, "feature_no BIGINT, geometry STRING", enumerate(geometries))
    )


def build_boundary_map(
    spark: SparkSession, geometries: Iterable[str | None], **options: float
) -> BoundaryMap:
    return BoundaryMap.prepare(build_shapes_df(spark, geometries), **options)

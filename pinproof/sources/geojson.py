"""GeoJSON readers for folders of map files and for point collections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinproof.functions.geometry import (
    extent_sql,
    geometry_type_sql,
    parse_polygons,
    vertex_count_sql,
)
from pinproof.functions.json_text import JSON_NUMBER, parse_object_sql
from pinproof.functions.projections import (
    WGS84,
    epsg_code_sql,
    reproject_geometry_sql,
    crs_name_sql,
)
from pinproof.functions.sql import let_sql, quoted
from pinproof.functions.text import area_code_sql
from pinproof.operators.ordering import with_sequence
from pinproof.operators.relational import join_lookup
from pinproof.sources.folders import read_documents
from pinproof.sources.large_files import FEATURE_COLLECTION
from pinproof.storage.scratch import checkpoint
from pinproof.vocabulary import AREA_NAMES

BOUNDARY_PROPERTIES = ("idsls", *AREA_NAMES)


def read_features(
    spark: SparkSession, path: str, properties: Sequence[str], as_written: bool = False
) -> DataFrame:
    """Read a GeoJSON file or folder into one row per feature, regardless of JSON formatting.

    The columns are ``file_name``, ``feature_pos`` (1-based), the given properties as strings, and
    ``geometry`` as a GeoJSON string in degrees. Each file is read in the CRS declared by its
    ``crs`` member, defaulting to WGS84 longitude and latitude. ``as_written`` adds the source
    ``epsg`` code and the original ``written_geometry``. A byte-order mark is skipped. The job fails
    if a file is truncated, is not a FeatureCollection or declares an unsupported CRS.
    """
    # Quote numeric properties to preserve their digits, which the parser would otherwise reformat.
    names_pattern = "|".join(rf"\Q{name}\E" for name in properties)
    text = F.expr(
        "IF(startswith(content, '\N{BYTE ORDER MARK}'), substring(content, 2), content)"
    )
    quoted_text = F.regexp_replace(
        text, rf'("(?:{names_pattern})"\s*+:\s*+)({JSON_NUMBER})', '$1"$2"'
    )
    documents = read_documents(spark, path, envelope=FEATURE_COLLECTION)
    # One file may hold most of the features, so repartition to avoid skew downstream.
    features_df = (
        documents.all()
        .withColumn("content", quoted_text)
        .selectExpr("file_name", "piece_no", f"inline({_parse_collection_sql()})")
        .selectExpr(
            "* EXCEPT (features)", "posexplode(features) AS (position, feature)"
        )
        .repartition(documents.tasks)
    )
    if documents.pieces is not None:
        features_df = _merge_chunks(checkpoint(features_df))
    parsed_properties = F.from_json(
        "feature.properties", ", ".join(f"{quoted(n)} STRING" for n in properties)
    )
    source_columns = (
        ("epsg", F.expr("feature.geometry AS written_geometry")) if as_written else ()
    )
    return features_df.fillna(WGS84, ["epsg"]).select(
        "file_name",
        F.expr("position + 1L AS feature_pos"),
        F.inline(F.array(parsed_properties)),
        F.expr(f"{reproject_geometry_sql('feature.geometry', 'epsg')} AS geometry"),
        *source_columns,
    )


def _parse_collection_sql() -> str:
    """Build SQL that parses ``content`` into a one-struct array of ``features`` and ``epsg``."""

    def raise_error_sql(*message_parts: str) -> str:
        return f"raise_error(concat(file_name, {', '.join(message_parts)}))"

    feature_schema = "STRUCT<properties: STRING, geometry: STRING>"
    fields = f"type: STRING, crs: STRING, features: ARRAY<{feature_schema}>"
    crs_error = raise_error_sql(
        "' declares the unsupported coordinate system '", "system"
    )
    epsg_lookup = (
        f"IF(system IS NULL, NULL, coalesce({epsg_code_sql('system')}, {crs_error}))"
    )
    features = f"""
        IF(parsed.type = 'FeatureCollection' AND parsed.features IS NOT NULL, parsed.features,
           {raise_error_sql("' is not a GeoJSON FeatureCollection'")})
    """
    epsg = let_sql("system", crs_name_sql("parsed.crs"), epsg_lookup)
    return f"""transform(array({parse_object_sql("content", fields)}),
                         parsed -> struct({features} AS features, {epsg} AS epsg))"""


def read_boundaries(
    spark: SparkSession, folder: str, numbered: bool = False
) -> DataFrame:
    """Read the boundary features in ``folder``, with their IDs and area names."""
    boundaries_df = read_features(spark, folder, BOUNDARY_PROPERTIES)
    return with_feature_no(checkpoint(boundaries_df)) if numbered else boundaries_df


def with_feature_no(features: DataFrame) -> DataFrame:
    """Number materialized features across all files as ``feature_no``, the ID used by analyses."""
    numbered_df = with_sequence(features, [], ["file_name", "feature_pos"])
    return numbered_df.selectExpr("place AS feature_no", *features.columns)


def _merge_chunks(features: DataFrame) -> DataFrame:
    """Make feature positions file-relative and propagate a file's EPSG code to all its chunks."""
    offset_sql = (
        "sum(count) OVER (PARTITION BY file_name ORDER BY piece_no) - count AS before"
    )
    file_epsg_sql = "max(epsg) OVER (PARTITION BY file_name) AS epsg"
    chunk_counts_df = features.groupBy("file_name", "piece_no", "epsg").count()
    offsets_df = chunk_counts_df.selectExpr(
        "file_name", "piece_no", offset_sql, file_epsg_sql
    )
    joined_df = join_lookup(
        features.drop("epsg"), offsets_df, ["file_name", "piece_no"]
    )
    return joined_df.withColumn("position", F.expr("before + position"))


def with_geometry_metadata(features: DataFrame) -> DataFrame:
    """Add the village ID, geometry type, bounding box, and polygon, hole and vertex counts."""
    return (
        features.withColumn("shape", parse_polygons())
        .selectExpr(
            "*",
            f"{area_code_sql('iddesa')} AS iddesa",
            f"{geometry_type_sql('geometry')} AS geometry_type",
            "size(shape) AS polygons",
            "size(flatten(shape)) - size(shape) AS holes",
            f"{vertex_count_sql('shape')} AS vertices",
            f"inline(array({extent_sql('flatten(flatten(shape))')}))",
        )
        .drop("shape")
    )


def read_points(
    spark: SparkSession, path: str, properties: Sequence[str], with_origin: bool = False
) -> DataFrame:
    """Read the given properties, ``lon`` and ``lat`` of each feature using ``read_features``.

    The coordinates are null unless the geometry is a Point. ``with_origin`` prepends the
    ``file_name`` and ``feature_pos`` columns.
    """
    point = let_sql(
        "parsed",
        "from_json(geometry, 'type STRING, coordinates ARRAY<DOUBLE>')",
        "IF(parsed.type = 'Point' AND size(parsed.coordinates) >= 2, parsed.coordinates, NULL)",
    )
    lineage_columns = ("file_name", "feature_pos") if with_origin else ()
    return (
        read_features(spark, path, properties)
        .withColumn("geometry", F.expr(point))
        .selectExpr(
            *lineage_columns,
            *map(quoted, properties),
            "geometry[0] AS lon",
            "geometry[1] AS lat",
        )
    )

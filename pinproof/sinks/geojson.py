"""Distributed GeoJSON writers that produce a single FeatureCollection or one per partition."""

import shutil
import uuid
from collections.abc import Iterator, Sequence
from itertools import accumulate
from json import dumps

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pinproof.operators.relational import for_each_batch
from pinproof.storage import files

CRS_NAME = "urn:ogc:def:crs:OGC:1.3:CRS84"
_SEPARATOR = ",\n"
_FOOTER = "\n]}\n"
_COPY_BUFFER_BYTES = 8 << 20


def write_features(
    rows: DataFrame, path: str, name: str, geometry: Column, properties: Sequence[str]
) -> int:
    """Overwrite ``path`` with a collection of one feature per row and return the feature count.

    ``geometry`` is a GeoJSON string column. Null properties are written as null, and each feature
    takes one line. Empty input produces an empty collection.
    """
    return write_collection(
        _serialize_features(rows, geometry, properties), path, _build_header(name)
    )


def write_collection(
    features: DataFrame,
    path: str,
    opening: str,
    separator: str = _SEPARATOR,
    closing: str = _FOOTER,
) -> int:
    """Overwrite ``path`` with a single document of serialized features and return their count.

    Spark writes text part files, which are then concatenated between ``opening`` and ``closing``.
    Readers see the old file until the new one is complete.
    """
    spark = features.sparkSession
    path = files.qualify_path(spark, path)
    files.require_replaceable(path)
    observation = Observation()
    lines = features.observe(observation, F.expr("count(*) AS features"))
    with files.temporary_folder(path.rpartition("/")[0]) as staging:
        lines.write.text(f"{staging}/parts", compression="none", lineSep=separator)
        parts = [
            (f"{staging}/parts/{part.base_name}", part.size)
            for part in files.list_files(f"{staging}/parts")
            if part.base_name.startswith("part-") and part.size
        ]
        if parts:
            last_part, size = parts.pop()
            parts.append((last_part, size - len(separator)))
        concat_parts = (
            _join_in_parallel
            if files.get_mounted_path(staging)
            else _concat_parts_as_stream
        )
        files.move(
            concat_parts(spark, staging, opening.encode(), parts, closing.encode()),
            path,
        )
    return observation.get["features"]


def write_feature_shards(
    rows: DataFrame, folder: str, name: str, geometry: Column, properties: Sequence[str]
) -> int:
    """Like ``write_features``, but write one collection per partition to a new or empty ``folder``.

    This avoids concatenation, which suits HDFS and object stores. The readers accept such a folder.
    """
    folder = files.qualify_path(rows.sparkSession, folder)
    if files.exists(folder) and files.list_entries(folder):
        raise FileExistsError(f"{folder} is not empty")
    separator = _SEPARATOR.encode()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_path = f"{staging}/{uuid.uuid4().hex}"
        count = 0
        with files.open_output(temp_path) as target:
            target.write(_build_header(name).encode())
            for batch in filter(len, batches):
                features = batch["feature"].cast(pa.binary()).to_pylist()
                target.write((separator if count else b"") + separator.join(features))
                count += len(features)
            target.write(_FOOTER.encode())
        files.move(
            temp_path, f"{folder}/part-{TaskContext.get().partitionId():05}.geojson"
        )
        yield pa.record_batch({"features": [count]})

    with files.temporary_folder(folder) as staging:
        counts = _serialize_features(rows, geometry, properties).mapInArrow(
            write_partition, "features BIGINT"
        )
        return counts.selectExpr("coalesce(sum(features), 0)").first()[0]


def _build_header(name: str) -> str:
    crs = dumps({"type": "name", "properties": {"name": CRS_NAME}})
    return (
        f'{{"type":"FeatureCollection","name":{dumps(name)},"crs":{crs},"features":[\n'
    )


def _serialize_features(
    rows: DataFrame, geometry: Column, properties: Sequence[str]
) -> DataFrame:
    feature = F.concat(
        F.lit('{"type":"Feature","properties":'),
        F.expr(
            f"to_json(struct({', '.join(properties)}), map('ignoreNullFields', 'false'))"
        ),
        F.lit(',"geometry":'),
        F.coalesce(geometry, F.lit("null")),
        F.lit("}"),
    )
    return rows.select(feature.alias("feature"))


def _copy_part(part_path: str, length: int, target: pa.NativeFile) -> None:
    with files.open_input(part_path) as source:
        shutil.copyfileobj(source.get_stream(0, length), target, _COPY_BUFFER_BYTES)


def _join_in_parallel(
    spark: SparkSession,
    staging: str,
    opening: bytes,
    parts: list[tuple[str, int]],
    closing: bytes,
) -> str:
    """Concatenate part files in parallel, writing each at its own offset in a shared file."""
    temp_path = files.get_mounted_path(f"{staging}/draft")
    offsets = list(accumulate((length for _, length in parts), initial=len(opening)))
    with open(temp_path, "wb") as temp_file:
        temp_file.write(opening)
        temp_file.seek(offsets[-1])
        temp_file.write(closing)

    def copy_parts(batch: pa.RecordBatch) -> None:
        with open(temp_path, "r+b") as target:
            for index in batch["id"].to_pylist():
                target.seek(offsets[index])
                _copy_part(*parts[index], target)

    num_tasks = max(1, min(len(parts), spark.sparkContext.defaultParallelism))
    for_each_batch(spark.range(0, len(parts), numPartitions=num_tasks), copy_parts)
    return temp_path


def _concat_parts_as_stream(
    spark: SparkSession,
    staging: str,
    opening: bytes,
    parts: list[tuple[str, int]],
    closing: bytes,
) -> str:
    """Concatenate part files in one task, as HDFS and object stores allow one writer per file."""

    def concat_parts(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_path = f"{staging}/{uuid.uuid4().hex}"
        with files.open_output(temp_path) as target:
            target.write(opening)
            for part_path, length in parts:
                _copy_part(part_path, length, target)
            target.write(closing)
        yield pa.record_batch({"draft": [temp_path]})

    return (
        spark.range(0, 1, numPartitions=1)
        .mapInArrow(concat_parts, "draft STRING")
        .first()
        .draft
    )

"""Read and write text files as DataFrames of ``file_name``, ``modified_at`` and ``content``.

Spark's built-in file sources skip empty files and names that start with '_' or '.'. To include
them, this module lists the folder once and has tasks read the listed files directly.
"""

import os
import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from pinproof.operators.relational import for_each_batch
from pinproof.sources.large_files import ARRAY, Envelope, split_files
from pinproof.storage import files

# Larger files are split into chunks of about this size.
PIECE_BYTES = 8 << 20
WHOLE_FILE_EXPRS = ("0L AS piece_no", "false AS mid_lines")
LISTING_SCHEMA = "path STRING, modified_at TIMESTAMP, length BIGINT"

_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
    }
)
# Metadata and temp files created by Hadoop, file managers and this package's writers.
_IGNORED_FILE_PATTERN = re.compile(
    r"_SUCCESS|\..+\.crc|\.DS_Store|\.draft-[0-9a-f]{32}"
)
_PORTABLE_NAME_PATTERN = re.compile(r"[A-Za-z0-9_ .-]*[A-Za-z0-9]")
# Marks a name that was percent-encoded because a file system might reject it.
_ENCODED_NAME_PREFIX = "%~"
_BYTES_PER_TASK = 128 << 20
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
# By default a stream ignores files that are a week older than the newest.
_MAX_FILE_AGE = "100000d"


class Documents(NamedTuple):
    """A folder's JSON files: small files in ``whole``, and chunks of large files in ``pieces``."""

    whole: DataFrame
    pieces: DataFrame | None
    # Target partition count, based on the total input size.
    tasks: int

    def all(self) -> DataFrame:
        """Return the union of whole files and chunks."""
        return (
            self.whole if self.pieces is None else self.whole.unionByName(self.pieces)
        )


def list_documents(folder: str, suffix: str = "") -> pa.Table:
    """List the files ending in ``suffix`` at a qualified path, either a folder or a single file."""
    parent = folder.rpartition("/")[0] if files.is_file(folder) else folder
    file_metadata = [
        {
            "path": f"{parent}/{entry.base_name}",
            "modified_at": entry.mtime,
            "length": entry.size,
        }
        for entry in files.list_files(folder)
        if entry.base_name.endswith(suffix)
        and not _IGNORED_FILE_PATTERN.fullmatch(entry.base_name)
    ]
    return pa.Table.from_pylist(file_metadata, _LISTING_ARROW_SCHEMA)


def read_documents(
    spark: SparkSession,
    folder: str,
    suffix: str = "",
    envelope: Envelope = ARRAY,
    by_line: bool = False,
) -> Documents:
    """Read all UTF-8 files in ``folder`` whose name ends in ``suffix``, including empty files.

    ``envelope`` and ``by_line`` control how large files are split; see ``split_files``. ``folder``
    may also be the path of a single file.
    """
    listing = list_documents(files.qualify_path(spark, folder), suffix)
    size_stats = (
        agg_func(listing["length"]).as_py() or 0 for agg_func in (pc.sum, pc.max)
    )
    return _load(spark.createDataFrame(listing), *size_stats, envelope, by_line)


def build_file_listing(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """List the files in ``folder`` ending in ``suffix`` as a DataFrame with ``LISTING_SCHEMA``."""
    return spark.createDataFrame(
        list_documents(files.qualify_path(spark, folder), suffix)
    )


def stream_file_listing(
    spark: SparkSession, folder: str, suffix: str = ""
) -> DataFrame:
    """Return a streaming DataFrame that lists new files in ``folder`` without opening them."""
    reader = spark.readStream.options(
        pathGlobFilter=f"*{suffix}", maxFileAge=_MAX_FILE_AGE
    )
    stream_df = reader.load(
        files.qualify_path(spark, folder), "binaryFile", _BINARY_FILE_SCHEMA
    )
    return stream_df.selectExpr("path", "modificationTime AS modified_at", "length")


def load_documents(
    listing_df: DataFrame, envelope: Envelope = ARRAY, by_line: bool = False
) -> Documents:
    """Read the files in ``listing_df`` in the same way as ``read_documents``."""
    size_stats = listing_df.selectExpr("sum(length)", "max(length)").fillna(0).first()
    return _load(
        listing_df.select(*_LISTING_ARROW_SCHEMA.names), *size_stats, envelope, by_line
    )


def with_file_name(listing_df: DataFrame) -> DataFrame:
    """Add the ``file_name`` of each ``path``, decoded if ``unpack_files`` had to encode it."""
    name = "substring_index(path, '/', -1)"
    encoded = f"IF(startswith({name}, '{_ENCODED_NAME_PREFIX}'), substring({name}, {len(_ENCODED_NAME_PREFIX) + 1}), NULL)"
    return listing_df.selectExpr(
        "*", f"coalesce(try_url_decode({encoded}), {name}) AS file_name"
    )


def _load(
    listing_df: DataFrame,
    total_bytes: int,
    max_file_bytes: int,
    envelope: Envelope,
    by_line: bool,
) -> Documents:
    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = batch["length"].to_numpy().cumsum() // PIECE_BYTES
            for sub_batch in (
                batch.filter(group_ids == group_id)
                for group_id in sorted(set(group_ids))
            ):
                contents = map(files.read_bytes, sub_batch["path"].to_pylist())
                yield sub_batch.append_column(
                    "content", pa.array(contents, pa.binary())
                )

    parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, total_bytes // _BYTES_PER_TASK)
    small_files_df = listing_df.filter(f"length <= {PIECE_BYTES}L").repartition(
        num_partitions
    )
    whole_files_df = small_files_df.mapInArrow(
        read_contents, f"{LISTING_SCHEMA}, content BINARY"
    ).selectExpr("*", *WHOLE_FILE_EXPRS)
    chunks_df = None
    if max_file_bytes > PIECE_BYTES:
        large_files_df = listing_df.filter(f"length > {PIECE_BYTES}L")
        chunks_df = _as_text(
            split_files(large_files_df, envelope, PIECE_BYTES, num_partitions, by_line)
        )
    return Documents(_as_text(whole_files_df), chunks_df, num_partitions)


def _as_text(binary_df: DataFrame) -> DataFrame:
    return with_file_name(binary_df).selectExpr(
        "file_name",
        "modified_at",
        "piece_no",
        "mid_lines",
        "string(content) AS content",
    )


def unpack_files(files_df: DataFrame, folder: str) -> None:
    """Write each row of ``files_df`` as a file in ``folder``, in parallel.

    On a mounted file system, modification times are set from ``modified_at`` if the column exists.
    """
    folder = files.qualify_path(files_df.sparkSession, folder)
    files.make_folder(folder)

    def write_batch(batch: pa.RecordBatch) -> None:
        for name, content, mtime_micros in zip(*batch.columns, strict=True):
            path = f"{folder}/{_encode_file_name(name.as_py())}"
            files.write_bytes(path, content.as_buffer())
            if mtime_micros.is_valid and (mounted_path := files.get_mounted_path(path)):
                os.utime(mounted_path, ns=(max(mtime_micros.as_py(), 0) * 1000,) * 2)

    mtime_sql = (
        "unix_micros(modified_at)"
        if "modified_at" in files_df.columns
        else "bigint(NULL)"
    )
    for_each_batch(
        files_df.selectExpr("file_name", "content", f"{mtime_sql} AS micros"),
        write_batch,
    )


def _encode_file_name(name: str) -> str:
    if _PORTABLE_NAME_PATTERN.fullmatch(name) and not _IGNORED_FILE_PATTERN.fullmatch(
        name
    ):
        return name
    return _ENCODED_NAME_PREFIX + quote(name, safe="")

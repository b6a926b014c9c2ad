"""Read the workbooks written by ``write_workbooks``, one sheet at a time."""

import re
import zipfile
from collections.abc import Iterator, Sequence
from itertools import batched
from xml.sax.saxutils import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from pinproof.sinks.workbooks import MANIFEST, SHEET_PART
from pinproof.storage import files
from pinproof.storage.tables import read_table

_ESCAPE_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")
_ROWS_PER_BATCH = 8_192
_READ_BYTES = 1 << 20


def read_workbooks(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Read the data rows of the workbooks listed in the folder's manifest.

    Returns ``file_name``, the sheet's ``column_count`` and the requested ``columns`` as strings.
    Workbooks do not distinguish '' from null, so both are read as null.
    """
    folder = files.qualify_path(spark, folder)
    manifest = read_table(spark, f"{folder}/{MANIFEST}")
    sheets = manifest.selectExpr(
        "file_name", "stored_as", "explode(sequence(1, sheets)) AS number"
    )
    types = [pa.string(), pa.int32(), *[pa.string()] * len(columns)]
    names = ["file_name", "column_count", *columns]

    def read_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sheet in (row for batch in batches for row in batch.to_pylist()):
            rows = _iter_sheet_rows(f"{folder}/{sheet['stored_as']}", sheet["number"])
            headers = [_parse_cell_text(cell) for cell in next(rows)]
            column_indices = [headers.index(name) for name in columns]
            values = (
                (
                    sheet["file_name"],
                    len(headers),
                    *(_parse_cell_text(row[i]) or None for i in column_indices),
                )
                for row in rows
            )
            for chunk in batched(values, _ROWS_PER_BATCH):
                yield pa.record_batch(
                    list(map(pa.array, zip(*chunk, strict=True), types)), names
                )

    schema = from_arrow_schema(pa.schema(zip(names, types, strict=True)))
    return sheets.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        read_sheets, schema
    )


def _iter_sheet_rows(path: str, sheet_number: int) -> Iterator[list[bytes]]:
    """Yield each row's cells. Every '<' in cell text is escaped, so splitting on tags is safe."""
    with files.open_input(path) as stream, zipfile.ZipFile(stream) as archive:
        sheet, remainder = archive.open(SHEET_PART.format(sheet_number)), b""
        while chunk := sheet.read(_READ_BYTES):
            *rows, remainder = (remainder + chunk).split(b"</row>")
            yield from (row.split(b"<c")[1:] for row in rows)


def _parse_cell_text(cell: bytes) -> str:
    text = cell.partition(b"</")[0].rpartition(b">")[2].decode()
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), unescape(text))

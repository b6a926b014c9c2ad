"""Write one XLSX workbook per group of rows.

Rows are serialized to XML in the JVM and compressed into blocks within their input partitions, so
even a heavily skewed group is processed by all executors. Only the compressed blocks are shuffled,
and the task that writes a workbook streams them to the file without decompressing them.
"""

import hashlib
import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pinproof.functions.sql import quoted
from pinproof.sinks.zip_blocks import Block, ZipAssembler, deflate, inflate
from pinproof.storage import files
from pinproof.storage.tables import VersionedTable

log = logging.getLogger(__name__)

MAX_SHEET_ROWS = 1_048_576
MAX_SHEET_COLUMNS = 16_384
MANIFEST = "manifest"
MANIFEST_SCHEMA = "file_name STRING, stored_as STRING, rows BIGINT, sheets INT"
SHEET_PART = "xl/worksheets/sheet{}.xml"

# Names defined by the Office Open XML standard (ECMA-376).
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_MEDIA_TYPE = "application/vnd.openxmlformats-"

_TEXT_START, _TEXT_END = (
    '<c t="inlineStr"><is><t xml:space="preserve">',
    "</t></is></c>",
)
_ROW_END = b"</row>"
_NUMBER_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")
# Characters that XML cannot preserve, and any '_' that would be parsed as the start of an escape.
_NEEDS_ESCAPE = re.compile(
    rb"[\x00-\x08\x0b-\x1f]|\xef\xbf[\xbe\xbf]|_(?=x[0-9A-Fa-f]{4})"
)
_SAFE_BYTES = b"\t\n" + bytes(range(0x20, 0x100))
_MAX_FILE_NAME_LENGTH = 255


class WorkbookExport(NamedTuple):
    """Result of an export: the persisted ``manifest`` and the counts of ``files`` and ``rows``.

    The manifest lists each workbook's ``file_name``, ``rows`` and ``sheets``. ``stored_as``
    differs from ``file_name`` only if the name had to be sanitized.
    """

    manifest: DataFrame
    files: int
    rows: int


def write_workbooks(
    df: DataFrame,
    folder: str,
    file_name: Column,
    columns: Sequence[str],
    headers: Sequence[str] | None = None,
    sheet_rows: int = MAX_SHEET_ROWS,
) -> WorkbookExport:
    """Write ``columns`` of ``df`` to one workbook per distinct value of ``file_name``.

    Cells keep their column's type, and strings are never interpreted as numbers or formulas. Every
    sheet starts with a header row and holds up to ``sheet_rows`` rows. Tasks commit each workbook
    as soon as it is complete, and the manifest is written last. Other files in the folder are not
    removed, so use a new folder for every export that others will read.
    """
    if len(columns) > MAX_SHEET_COLUMNS:
        raise ValueError(
            f"a sheet holds {MAX_SHEET_COLUMNS} columns, not {len(columns)}"
        )
    folder = files.qualify_path(df.sparkSession, folder)
    files.require_replaceable(f"{folder}/{MANIFEST}")
    blocks_df = _build_compressed_blocks(df, file_name, columns)
    metrics = Observation()
    with files.temporary_folder(folder) as staging:
        entries_df = _assemble_workbooks(
            blocks_df, staging, folder, headers or columns, sheet_rows
        ).observe(
            metrics,
            F.expr("coalesce(sum(rows), 0) AS rows"),
            F.expr("count_if(stored_as != file_name) AS renamed"),
        )
        manifest = VersionedTable(df.sparkSession, f"{folder}/{MANIFEST}").replace(
            entries_df
        )
    log.info("wrote %d workbooks with %d rows", manifest.rows, metrics.get["rows"])
    if renamed_count := metrics.get["renamed"]:
        log.warning(
            "%d workbooks have a shortened name; see %s/%s",
            renamed_count,
            folder,
            MANIFEST,
        )
    return WorkbookExport(manifest.table, manifest.rows, metrics.get["rows"])


def _build_compressed_blocks(
    df: DataFrame, file_name: Column, columns: Sequence[str]
) -> DataFrame:
    column_groups = groupby(columns, dict(df.dtypes).get)
    cells = ", ".join(
        _cells_sql(names, data_type) for data_type, names in column_groups
    )
    xml = F.expr(f"binary(concat('<row>', {cells})) AS xml")
    xml_df = df.select(file_name.alias("file_name"), xml).sortWithinPartitions(
        "file_name"
    )
    schema = "file_name STRING, rows BIGINT, data BINARY, size BIGINT, crc BIGINT"
    return xml_df.mapInArrow(_compress, schema)


def _assemble_workbooks(
    blocks_df: DataFrame,
    staging: str,
    folder: str,
    headers: Sequence[str],
    sheet_rows: int,
) -> DataFrame:
    """Write each workbook to ``staging``, move it to ``folder`` and emit its manifest row."""
    header_cells = "".join(
        f"{_TEXT_START}{escape(header)}{_TEXT_END}" for header in headers
    )
    sheet_prefix = _escape_xml(
        f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData><row>{header_cells}</row>'.encode()
    )

    def write_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Use a unique temp file per attempt so retried and speculative tasks cannot collide.
        temp_path = f"{staging}/{uuid.uuid4().hex}"
        row_count, sheet_count = _write_workbook(
            temp_path, sheet_prefix, _iter_blocks(batches), sheet_rows - 1
        )
        name = key[0].as_py()
        files.move(temp_path, f"{folder}/{_sanitize_file_name(name)}")
        entry = {
            "file_name": [name],
            "stored_as": [_sanitize_file_name(name)],
            "rows": [row_count],
        }
        yield pa.record_batch(entry | {"sheets": pa.array([sheet_count], pa.int32())})

    return blocks_df.groupBy("file_name").applyInArrow(write_group, MANIFEST_SCHEMA)


def _cells_sql(columns: Iterable[str], data_type: str) -> str:
    """Build SQL that serializes adjacent columns of the same type as XML cells."""
    escaped = "replace(replace(replace(string(value), '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    cell = f"concat('{_TEXT_START}', {escaped}, '{_TEXT_END}')"
    if data_type == "boolean":
        cell = """concat('<c t="b"><v>', int(value), '</v></c>')"""
    elif data_type in _NUMBER_TYPES:
        is_finite = "abs(double(value)) < double('inf')"
        cell = f"IF({is_finite}, concat('<c><v>', string(value), '</v></c>'), {cell})"
    values = ", ".join(map(quoted, columns))
    return (
        f"concat_ws('', transform(array({values}), value -> coalesce({cell}, '<c/>')))"
    )


def _escape_xml(xml: bytes) -> bytes:
    if (
        not xml.translate(None, _SAFE_BYTES)
        and b"_x" not in xml
        and b"\xef\xbf" not in xml
    ):
        return xml
    return _NEEDS_ESCAPE.sub(lambda match: b"_x%04X_" % ord(match[0].decode()), xml)


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keyed_rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
        for name, group in groupby(keyed_rows, itemgetter(0)):
            xml_rows = [xml for _, xml in group]
            block = deflate(_escape_xml(_ROW_END.join(xml_rows) + _ROW_END))
            yield pa.RecordBatch.from_pylist(
                [{"file_name": name, "rows": len(xml_rows), **block._asdict()}]
            )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield row["rows"], Block(row["data"], row["size"], row["crc"])


def _write_workbook(
    path: str,
    sheet_prefix: bytes,
    blocks: Iterable[tuple[int, Block]],
    rows_per_sheet: int,
) -> tuple[int, int]:
    """Stream blocks into sheets of ``rows_per_sheet`` data rows. Return row and sheet counts."""
    rows_written = sheet_count = 0

    def split_by_sheet() -> Iterator[tuple[int, Block]]:
        nonlocal rows_written
        for row_count, block in blocks:
            while row_count > (
                free_rows := rows_per_sheet - rows_written % rows_per_sheet
            ):
                *head_rows, overflow = inflate(block).split(_ROW_END, free_rows)
                yield rows_written // rows_per_sheet, deflate(
                    _ROW_END.join(head_rows) + _ROW_END
                )
                block, row_count, rows_written = (
                    deflate(overflow),
                    row_count - free_rows,
                    rows_written + free_rows,
                )
            yield rows_written // rows_per_sheet, block
            rows_written += row_count

    prefix, suffix = deflate(sheet_prefix), deflate(b"</sheetData></worksheet>")
    with files.open_output(path) as stream:
        archive = ZipAssembler(stream)
        for _, group in groupby(split_by_sheet(), itemgetter(0)):
            sheet_count += 1
            archive.add(
                SHEET_PART.format(sheet_count),
                chain([prefix], map(itemgetter(1), group), [suffix]),
            )
        for name, xml in _build_package_parts(sheet_count).items():
            archive.add(name, [deflate(xml.encode())])
        archive.finish()
    return rows_written, sheet_count


def _build_package_parts(sheet_count: int) -> dict[str, str]:
    def render_per_sheet(template: str) -> str:
        return "".join(
            template.replace("#", str(number)) for number in range(1, sheet_count + 1)
        )

    def render_relationship(rel_id: str, rel_type: str, target: str) -> str:
        return f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'

    def wrap_relationships(body: str) -> str:
        return (
            f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{body}</Relationships>'
        )

    def render_override(part: str, part_type: str) -> str:
        media_type = f"{_MEDIA_TYPE}officedocument.spreadsheetml.{part_type}+xml"
        return f'<Override PartName="/{part}" ContentType="{media_type}"/>'

    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            f'<Default Extension="rels" ContentType="{_MEDIA_TYPE}package.relationships+xml"/>'
            + render_override("xl/workbook.xml", "sheet.main")
            + render_per_sheet(render_override(SHEET_PART.format("#"), "worksheet"))
            + "</Types>"
        ),
        "_rels/.rels": wrap_relationships(
            render_relationship("book", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
            + render_per_sheet('<sheet name="Sheet#" sheetId="#" r:id="sheet#"/>')
            + "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": wrap_relationships(
            render_per_sheet(
                render_relationship("sheet#", "worksheet", "worksheets/sheet#.xml")
            )
        ),
    }


def _sanitize_file_name(name: str) -> str:
    """Return ``name`` if valid; otherwise truncate it, replace illegal characters and add a hash."""
    encoded = name.encode()
    if len(encoded) <= _MAX_FILE_NAME_LENGTH and not re.search(r"[\0/]", name):
        return name
    suffix = f"~{hashlib.sha256(encoded).hexdigest()[:32]}.xlsx"
    prefix = encoded[: _MAX_FILE_NAME_LENGTH - len(suffix)].decode(errors="ignore")
    return re.sub(r"[\0/]", "_", prefix) + suffix

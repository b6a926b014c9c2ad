import io
import json
import zipfile
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pinproof.functions.geometry import point_json
from pinproof.sinks import geojson
from pinproof.sinks.regency_store import RegencyStore
from pinproof.sinks.workbooks import write_workbooks
from pinproof.sinks.zip_blocks import Block, ZipAssembler, deflate
from pinproof.sources.geojson import read_points
from pinproof.sources.workbooks import read_workbooks
from tests.builders import feature_collection, frame
from tests.compare import assert_same_rows
from tests.plans import scan_metric

# Synthetic cell values that XML, JSON or spreadsheet serialization could corrupt.
TEXTS = [
    "007",
    " padded\t",
    "=1+1",
    "<a>&amp;</row>]]>",
    "😀é \uffff",
    "a\r\nb\rc",
    "\x00\x01\x1f",
    "_x0041_ _x005F_x0041\x02",
    '"coordinates": \\',
    "x" * 40_000,
]


def read_sheets(path):
    with zipfile.ZipFile(path) as archive:
        assert archive.testzip() is None
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    targets = {
        rel.get("Id"): rel.get("Target") for rel in parts["xl/_rels/workbook.xml.rels"]
    }
    sheets = parts["xl/workbook.xml"].findall(".//{*}sheet")
    sheet_paths = [
        f"xl/{targets[value]}"
        for sheet in sheets
        for key, value in sheet.items()
        if key.endswith("}id")
    ]
    assert {f"/{name}" for name in sheet_paths} <= {
        entry.get("PartName") for entry in parts["[Content_Types].xml"]
    }
    return [parts[name].findall(".//{*}row") for name in sheet_paths]


def test_workbook_text_round_trips(spark, tmp_path):
    rows = [
        (name, text, None)
        for name in ("a.xlsx", "b: é.xlsx", "c" * 300)
        for text in TEXTS
    ]
    df = frame(spark, "book STRING, text STRING, blank STRING", rows)
    export = write_workbooks(df, str(tmp_path), F.col("book"), ["blank", "text"])
    manifest = export.manifest.collect()
    assert (export.files, export.rows) == (3, len(rows))
    assert all(entry.stored_as[:200] == entry.file_name[:200] for entry in manifest)
    assert [(entry.rows, entry.sheets) for entry in manifest] == [(len(TEXTS), 1)] * 3
    assert_same_rows(
        read_workbooks(spark, str(tmp_path), ["text", "blank"]).drop("column_count"),
        rows,
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        entry.stored_as for entry in manifest
    } | {"manifest"}


def test_workbook_preserves_cell_types(spark, tmp_path):
    df = spark.sql(
        "SELECT '01' AS a, 2L AS b, 0.5D AS c, true AS d, bigint(NULL) AS e, double('inf') AS f"
    )
    write_workbooks(
        df, str(tmp_path), F.lit("t.xlsx"), df.columns, headers=list("ABCDE&")
    )
    [[header, cells]] = read_sheets(tmp_path / "t.xlsx")
    assert "".join(header.itertext()) == "ABCDE&"
    assert [cell.get("t") for cell in cells] == [
        "inlineStr",
        None,
        None,
        "b",
        None,
        "inlineStr",
    ]
    assert ["".join(cell.itertext()) for cell in cells] == [
        "01",
        "2",
        "0.5",
        "1",
        "",
        "Infinity",
    ]


@pytest.mark.parametrize(
    ("rows", "sizes"), [(10, [11]), (11, [11, 2]), (100, [11] * 10)]
)
def test_starts_new_sheet_at_row_limit(spark, tmp_path, rows, sizes):
    df = spark.range(0, rows, numPartitions=3)
    write_workbooks(df, str(tmp_path), F.lit("n.xlsx"), ["id"], sheet_rows=11)
    assert [len(sheet) for sheet in read_sheets(tmp_path / "n.xlsx")] == sizes
    assert_same_rows(
        read_workbooks(spark, str(tmp_path), ["id"]).selectExpr("bigint(id)"), df
    )


def test_zip_supports_entries_over_four_gigabytes():
    stream = io.BytesIO()
    block = deflate(b"0123456789abcdef" * (1 << 20))
    archive = ZipAssembler(stream)
    archive.add("large", [block] * 257)
    archive.add("small", [deflate(b"one"), deflate(b"two")])
    archive.finish()
    with zipfile.ZipFile(stream) as zip_file:
        assert zip_file.getinfo("large").file_size == 257 << 24
        assert zip_file.read("small") == b"onetwo"


def test_combines_checksums_without_scanning_data():
    def compute_checksum(*sizes):
        archive = ZipAssembler(stream := io.BytesIO())
        archive.add(
            "entry", [deflate(b"start"), *(Block(b"", size, 0) for size in sizes)]
        )
        archive.finish()
        return zipfile.ZipFile(stream).getinfo("entry").CRC

    # These synthetic blocks declare sizes far too large to scan.
    assert (
        compute_checksum(10**18)
        == compute_checksum(10**18 - 7, 7)
        != compute_checksum(10**18 + 1)
    )


@pytest.mark.parametrize("count", [0, len(TEXTS)])
def test_writes_one_geojson_shard_per_partition(spark, tmp_path, count):
    rows = [(text, 0.1 * i, 1.0) for i, text in enumerate(TEXTS)][:count]
    df = frame(spark, "text STRING, lon DOUBLE, lat DOUBLE", rows).repartition(3)
    assert (
        geojson.write_feature_shards(df, str(tmp_path), "p", point_json(), ["text"])
        == count
    )
    assert_same_rows(read_points(spark, str(tmp_path), ["text"]), rows)
    assert not count or len(list(tmp_path.iterdir())) == 3


@pytest.mark.parametrize("count", [0, 1, len(TEXTS) + 2])
@pytest.mark.parametrize("single_writer", [False, True])
def test_writes_single_valid_geojson_document(
    spark, tmp_path, monkeypatch, count, single_writer
):
    if single_writer:
        monkeypatch.setattr(
            geojson, "_join_in_parallel", geojson._concat_parts_as_stream
        )
    rows = [(text, 0.1 * i, -1e-7) for i, text in enumerate([None, "", *TEXTS])][:count]
    df = frame(spark, "text STRING, lon DOUBLE, lat DOUBLE", rows)
    path = tmp_path / "p.geojson"
    path.write_text("an older and longer file " * 10_000)
    assert (
        geojson.write_features(
            df.repartition(5), str(path), "p", point_json(), ["text"]
        )
        == count
    )
    document = json.loads(path.read_bytes())
    assert (document["type"], document["name"]) == ("FeatureCollection", "p")
    assert document["crs"]["properties"]["name"] == "urn:ogc:def:crs:OGC:1.3:CRS84"
    assert_same_rows(
        (
            (f["properties"]["text"], *f["geometry"]["coordinates"])
            for f in document["features"]
        ),
        rows,
    )
    assert_same_rows(read_points(spark, str(path), ["text"]), rows)
    assert list(tmp_path.iterdir()) == [path]


@pytest.mark.parametrize(
    "content", ["<html>A made-up error page", feature_collection([{}, {}])[:-2]]
)
def test_read_points_rejects_truncated_or_non_geojson_files(spark, tmp_path, content):
    (tmp_path / "p.geojson").write_text(content)
    with pytest.raises(
        PySparkException, match="p.geojson is not a GeoJSON FeatureCollection"
    ):
        read_points(spark, str(tmp_path / "p.geojson"), ["text"]).collect()


def test_failed_export_preserves_existing_files(spark, tmp_path):
    failing_df = spark.range(9).selectExpr(
        "string(IF(id = 7, raise_error('made-up fault'), id)) AS text"
    )
    for name in ("a.xlsx", "a.geojson"):
        (tmp_path / name).write_text("old")
    with pytest.raises(Exception, match="made-up fault"):
        write_workbooks(failing_df, str(tmp_path), F.lit("a.xlsx"), ["text"])
    with pytest.raises(Exception, match="made-up fault"):
        geojson.write_features(
            failing_df, str(tmp_path / "a.geojson"), "a", F.lit("null"), ["text"]
        )
    assert {path.name: path.read_text() for path in tmp_path.glob("a.*")} == {
        "a.xlsx": "old",
        "a.geojson": "old",
    }


def test_partition_overwrite_leaves_other_regencies_untouched(spark, tmp_path):
    schema = "kdkab STRING, edition BIGINT"
    folder = str(tmp_path / "store")
    codes = ["04", "4", " ", "07/08", "", "none", "x" * 999, None]
    store = RegencyStore(spark, folder)
    store.replace(frame(spark, schema, [(code, 1) for code in codes]))
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")
    }
    store.replace_partitions(frame(spark, schema, [("4", 2)]))
    mtimes_after = {
        path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")
    }
    assert (
        mtimes_before.items() < mtimes_after.items()
        and len(mtimes_after) == len(codes) + 1
    )
    for code in codes:
        regency_df = store.read_regency(code)
        assert scan_metric(regency_df, "numFiles") == 1
        assert regency_df.collect() == [(code, 2 if code == "4" else 1)]

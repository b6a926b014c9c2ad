"""Tests for the JSON and GeoJSON readers. All malformed input here is synthetic."""

import json
import random

import pytest
from pyspark.errors import PySparkException

from pinproof.plans.extract import extract_downloads
from pinproof.queries import listings, validation
from pinproof.sources import folders
from pinproof.sources.downloads import (
    extract_download_records,
    build_file_report,
    read_downloads,
    split_downloads,
)
from pinproof.sources.folders import read_documents, unpack_files
from pinproof.sources.geojson import (
    read_boundaries,
    read_points,
    with_geometry_metadata,
)
from pinproof.sources.listings import read_listings
from pinproof.storage.tables import read_table
from pinproof.vocabulary import AREA_NAMES, REGISTER_COLUMNS
from tests import brute_force
from tests.builders import (
    box,
    feature_collection,
    frame,
    polygon,
    read_rows,
    write_files,
)
from tests.compare import assert_same_rows

SENTINEL = "\ufdd0"
SCALARS = [
    "1",
    "1.0",
    "0.50",
    "-0",
    "1E+2",
    "12345678901234567890123",
    "true",
    "false",
    "null",
]
STRINGS = [
    "01",
    "",
    " é😀 ",
    r"a\"1,",
    r"\u007b}",
    r"\\",
    "{}",
    "[1]",
    "true",
    "-1]",
    SENTINEL * 2,
]
NESTED = ['[ 1.10, "a],{b", "{", null ]', '{"idsbr": 2e0, "{": [true]}', "{}"]
SENTINEL_LIKE_VALUES = [
    f'"{SENTINEL}"',
    f'"{SENTINEL}1{SENTINEL}"',
    rf'["{SENTINEL}", "a\"{SENTINEL}1{SENTINEL}"]',
]
EMOJI = [r'{"😀":["\\😀\n","\\uD83D\\uDE00"]}']
VALUES = [
    *SCALARS,
    *(f'"{text}"' for text in STRINGS),
    *NESTED,
    *SENTINEL_LIKE_VALUES,
    *EMOJI,
]
CORRUPTION_FRAGMENTS = [
    ",",
    "]",
    "}",
    '"',
    "'",
    "0",
    "x",
    "\t",
    "NaN",
    "[]",
    "{}",
    "\n",
    f',"{SENTINEL}"]',
    "//",
    "+",
    ".",
]


def random_download(rng):
    def make_record():
        members = (
            f'"{rng.choice(["idsbr", "kdkab", "KDKAB", "x"])}": {rng.choice(VALUES)}'
            for _ in range(3)
        )
        return "{" + ", ".join(members) + "}"

    values = [
        make_record() if rng.random() < 0.7 else rng.choice(VALUES)
        for _ in range(rng.randrange(4))
    ]
    content = rng.choice(
        [f" [{', '.join(values)}]\n", "\n".join(values), "\r\n\r\n".join(values)]
    )
    offset = rng.choice([rng.randrange(len(content) + 1), len(content)])
    return rng.choice(
        [
            content,
            content[:offset],
            content[:offset] + rng.choice(CORRUPTION_FRAGMENTS) + content[offset:],
        ]
    )


def expected_report(files):
    for file in files:
        if file["file_name"].endswith(".json"):
            layout, records, skipped = brute_force.read_download(file["content"])
            yield file["file_name"], layout, len(records), skipped


def test_download_parsing_matches_strict_json_parser(spark):
    rng = random.Random(1)
    files = [
        {
            "file_name": f"{number}.json",
            "modified_at": 0,
            "content": random_download(rng),
        }
        for number in range(5000)
    ]
    downloads_df = split_downloads(
        frame(spark, "register_files", files)
        .selectExpr("*", *folders.WHOLE_FILE_EXPRS)
        .repartition(4)
    )
    assert_same_rows(build_file_report(downloads_df), expected_report(files))
    expected = (record.values() for record in brute_force.download_records(files))
    assert_same_rows(
        extract_download_records(downloads_df).drop("modified_at"), expected
    )


@pytest.mark.parametrize("piece_bytes", [3, 40])
def test_chunked_download_reads_match_whole_file_reads(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(folders, "PIECE_BYTES", piece_bytes)
    rng = random.Random(piece_bytes)
    delimiter_cases = ["[ ,{}]", "[{}, ,{}]", "[{}, ]", "[{}], [{}, {}]", "[    ]"]
    texts = [*delimiter_cases, *(random_download(rng) for _ in range(400))]
    contents = {f"{number}.json": text for number, text in enumerate(texts)}
    files = [
        {"file_name": name, "modified_at": 0, "content": text}
        for name, text in contents.items()
    ]
    downloads_df = read_downloads(spark, write_files(tmp_path, contents))
    assert downloads_df.filter("piece_no > 0").count() > 100
    assert_same_rows(build_file_report(downloads_df), expected_report(files))
    expected = (record.values() for record in brute_force.download_records(files))
    assert_same_rows(
        extract_download_records(downloads_df).drop("modified_at"), expected
    )


@pytest.mark.parametrize(
    "query", [validation.read_boundary_files, listings.split_register_workbooks]
)
def test_chunked_map_and_listing_reads_match_whole_file_reads(
    spark, tiny_dir, monkeypatch, query
):
    expected = query(spark, tiny_dir).collect()
    monkeypatch.setattr(folders, "PIECE_BYTES", 1000)
    assert_same_rows(query(spark, tiny_dir), expected)


def test_extract_refuses_to_overwrite_non_table_directory(spark, tmp_path):
    folder = write_files(tmp_path, {"a.json": "[{}]"})
    with pytest.raises(FileExistsError, match="a.json"):
        extract_downloads(spark, folder, folder)
    assert (tmp_path / "a.json").exists()


def test_extract_register(spark, any_dir):
    files = read_rows(any_dir, "register_files")
    expected = (record.values() for record in brute_force.download_records(files))
    assert_same_rows(validation.extract_register(spark, any_dir), expected)
    assert_same_rows(validation.rows_per_file(spark, any_dir), expected_report(files))


def test_extract_reports_malformed_input_and_missing_columns(spark, tmp_path):
    contents = {
        "a.json": '[{"idsbr": 1, "gcid": null}, 2]',
        "b.json": "[",
        "c.json": "",
        "d.tmp": "{}",
    }
    folder = write_files(tmp_path / "in", contents)
    table_path = str(tmp_path / "clean")
    extract_downloads(spark, folder, table_path)
    result = extract_downloads(spark, folder, table_path)
    assert (result.rows, result.files, result.broken_files, result.skipped_values) == (
        1,
        3,
        1,
        1,
    )
    assert result.absent_columns == [
        name for name in REGISTER_COLUMNS if name not in ("idsbr", "gcid")
    ]
    output_df = read_table(spark, table_path)
    assert output_df.dtypes == [(name, "string") for name in REGISTER_COLUMNS]
    assert output_df.count() == 1


def test_special_file_names_round_trip(spark, tmp_path):
    names = [
        "a.json",
        "_a.json",
        ".a",
        "../up",
        "a:b",
        "%~x",
        "a b+é%20",
        "[x]*",
        "a._COPYING_",
        "",
        "..",
    ]
    rows = [(name, name * 2) for name in names]
    unpack_files(frame(spark, "listing_files", rows), str(tmp_path / "out"))
    assert_same_rows(
        read_documents(spark, str(tmp_path / "out"))
        .all()
        .select("file_name", "content"),
        rows,
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["out"]


def test_reads_files_spark_treats_as_hidden(spark, tmp_path):
    names = ["_a.json", ".b.json", "c.json"]
    folder = write_files(tmp_path / "in", dict.fromkeys(names, '[{"idsbr": 1}]'))
    report_df = build_file_report(read_downloads(spark, folder))
    assert_same_rows(report_df, [(name, "array", 1, 0) for name in names])
    assert_same_rows(
        read_listings(spark, folder).file_sizes, [(name, 1) for name in names]
    )

    map_files = dict.fromkeys(
        ["_m.geojson", ".n"], feature_collection([{"idsls": "1"}])
    )
    folder = write_files(
        tmp_path / "map", map_files | {"_SUCCESS": "", "._m.geojson.crc": "x"}
    )
    assert_same_rows(read_boundaries(spark, folder).select("file_name"), zip(map_files))


def test_parses_escaped_and_special_json_keys(spark, tmp_path):
    record = {
        "idsbr": "a",
        "étage": "[b",
        "[x]": "c",
        "{": "d",
        "\\": "e",
        SENTINEL: "f",
    }
    escaped = json.dumps([record]).replace("idsbr", r"\u0069dsbr").replace('":', '" :')
    plain = json.dumps([record], ensure_ascii=False)
    folder = write_files(tmp_path, {"escaped.json": escaped, "plain.json": plain})
    assert [row.asDict() for row in read_listings(spark, folder).table().collect()] == [
        record
    ] * 2
    assert_same_rows(
        extract_download_records(read_downloads(spark, folder)).select("idsbr"),
        zip("aa"),
    )


@pytest.mark.parametrize("piece_bytes", [folders.PIECE_BYTES, 500])
def test_read_points_handles_any_json_layout(spark, tmp_path, monkeypatch, piece_bytes):
    monkeypatch.setattr(folders, "PIECE_BYTES", piece_bytes)
    rows = [(f'é "features":[{number}', number + 0.5, -1e-7) for number in range(30)]
    features = [
        {
            "properties": {"a b": text},
            "geometry": {"type": "Point", "coordinates": [lon, lat]},
        }
        for text, lon, lat in rows
    ] + [
        {"geometry": None, "properties": {"a b": ""}},
        {"geometry": None, "properties": None},
    ]
    rows += [("", None, None), (None, None, None)]
    document = {"features": features, "type": "FeatureCollection"}
    layouts = {
        "minified": json.dumps(document, separators=(",", ":")),
        "indented": json.dumps(document, indent=1, ensure_ascii=False),
        "several per line": json.dumps(document).replace("4.5,", "4.5,\n"),
        "nested key": json.dumps({"metadata": {"features": ["a", "b"]}} | document),
        "long header": json.dumps({"note": '"features":[ ' * 6000} | document),
        "escaped key": json.dumps(document).replace("features", r"\u0066eatures", 1),
    }
    folder = write_files(tmp_path, layouts)
    assert_same_rows(
        read_points(spark, folder, ["a b"], with_origin=True),
        (
            (name, position, *row)
            for name in layouts
            for position, row in enumerate(rows, 1)
        ),
    )


@pytest.mark.parametrize(
    "content", ["", "{}", "[{}", "[{}] x", "[{}, null]", '["{}"]', "{}\n{}"]
)
def test_listing_must_be_an_array_of_objects(spark, tmp_path, content):
    folder = write_files(tmp_path, {"good.json": '[{"a": 1}]', "bad.json": content})
    with pytest.raises(
        PySparkException, match="bad.json is not a JSON array of objects"
    ):
        read_listings(spark, folder)


def test_read_boundary_files(spark, any_dir):
    expected = []
    for file in read_rows(any_dir, "boundary_files"):
        for position, feature in enumerate(
            json.loads(file["content"])["features"], start=1
        ):
            properties = feature["properties"]
            geometry = feature["geometry"]
            idsls = brute_force.as_text(properties.get("idsls"))
            polygons = brute_force.parse_polygons(json.dumps(geometry))
            rings = [ring for rings in polygons for ring in rings]
            vertices = [vertex for ring in rings for vertex in ring]
            extent = [
                agg_func((v[axis] for v in vertices), default=None)
                for agg_func in (min, max)
                for axis in (0, 1)
            ]
            expected.append(
                (
                    file["file_name"],
                    position,
                    idsls,
                    idsls and idsls[:10],
                    *map(properties.get, AREA_NAMES),
                )
                + (
                    geometry and geometry["type"],
                    len(polygons),
                    len(rings) - len(polygons),
                    len(vertices),
                )
                + tuple(extent)
            )
    assert_same_rows(validation.read_boundary_files(spark, any_dir), expected)


@pytest.mark.parametrize(
    "content",
    [
        "",
        "[]",
        '{"type": "Feature", "features": []}',
        '{"type": "FeatureCollection"}',
        feature_collection([]) + "x",
    ],
)
def test_boundary_file_must_be_a_feature_collection(spark, tmp_path, content):
    with pytest.raises(
        PySparkException, match="bad.geojson is not a GeoJSON FeatureCollection"
    ):
        read_boundaries(
            spark, write_files(tmp_path, {"bad.geojson": content})
        ).collect()


def test_features_are_numbered_sequentially_across_files(spark, tmp_path):
    contents = {
        name: feature_collection([{"idsls": name + "1"}, {"idsls": name + "2"}])
        for name in "ba"
    }
    features_df = read_boundaries(spark, write_files(tmp_path, contents), numbered=True)
    assert_same_rows(
        features_df.select("feature_no", "idsls"),
        enumerate(["a1", "a2", "b1", "b2"], 1),
    )


def test_malformed_geometry_has_no_polygons(spark):
    square = box(0, 0, 1, 1)
    geometries = [
        polygon(square) + "}",
        polygon([*square, [1]]),
        polygon([*square, None]),
        polygon([*square, ["1", "2"]]),
        polygon([*square, [None, 2]]),
        polygon(square, None),
        polygon([square]),
        polygon([]),
        polygon(square).replace("1", "1e999"),
        polygon(square).replace("Polygon", "MultiLineString"),
        '{"type": "Polygon"}',
        "[]",
        "",
    ]
    metadata_df = with_geometry_metadata(
        frame(spark, "idsls STRING, geometry STRING", [("1", g) for g in geometries])
    )
    assert_same_rows(
        metadata_df.select("polygons", "holes", "vertices", "west"),
        [(0, 0, 0, None)] * len(geometries),
    )

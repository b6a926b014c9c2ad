"""Test tile export by decoding the raw bytes according to the Mapbox Vector Tile specification."""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Iterator

from pinproof.plans.web_map import export_tiles
from pinproof.queries import dashboard_sql, maps
from pinproof.queries.dataset import Dataset
from pinproof.vocabulary import FLAG
from tests import brute_force
from tests.builders import box, polygon, write_tables
from tests.compare import assert_same_rows, query_table


def decode_varints(data: Iterator[int]) -> Iterator[int]:
    value = shift = 0
    for byte in data:
        value = value | (byte & 127) << shift
        shift = shift + 7
        if byte < 128:
            yield value
            value = shift = 0


def message(data: bytes) -> dict[int, list]:
    fields, stream = defaultdict(list), iter(data)
    for tag in (varints := decode_varints(stream)):
        value = next(varints)
        fields[tag >> 3].append(
            bytes(next(stream) for _ in range(value)) if tag & 7 == 2 else value
        )
    return fields


def decode_rings(geometry: bytes) -> list[list[tuple[int, int]]]:
    rings, cursor = [], (0, 0)
    for command in (varints := decode_varints(iter(geometry))):
        rings += [[]] if command & 7 == 1 else []
        for _ in range(0 if command & 7 == 7 else command >> 3):
            deltas = next(varints), next(varints)
            cursor = tuple(
                pos + (delta >> 1 ^ -(delta & 1))
                for pos, delta in zip(cursor, deltas, strict=True)
            )
            rings[-1].append(cursor)
    return rings


def decode_features(tile: bytes) -> Iterator[tuple[str, dict, list]]:
    for layer in map(message, message(tile)[3]):
        assert (layer[15], layer[5]) == ([2], [4096])
        values = [
            value[1][0].decode() if value[1] else value[5][0]
            for value in map(message, layer[4])
        ]
        for feature in map(message, layer[2]):
            tags = decode_varints(iter(feature[2][0]))
            properties = {layer[3][key].decode(): values[next(tags)] for key in tags}
            yield layer[1][0].decode(), properties, decode_rings(feature[4][0])


def position(zoom, x, y):
    return x / 2**zoom * 360 - 180, math.degrees(
        math.atan(math.sinh(math.pi * (1 - 2 * y / 2**zoom)))
    )


def test_tiles_encode_boundary_polygon_and_anomaly_markers(spark, tmp_path):
    shape = [
        [[104, -6], [104.09, -5.99], [104.05, -5.95], [104.08, -5.9], [103.99, -5.92]],
        box(104.01, -5.98, 104.04, -5.94),
    ]
    records = [
        {
            "record_no": n,
            "idsbr": str(n),
            "longitude_gc": "104.02",
            "latitude_gc": "-5,96",
        }
        for n in (1, 2)
    ]
    features = [
        {"feature_no": 1, "idsls": "01", "nmkab": "É", "geometry": polygon(*shape)}
    ]
    dataset = Dataset(
        spark,
        write_tables(tmp_path, register_records=records, boundary_features=features),
    )
    tile_index_df = export_tiles(
        dataset.boundaries(),
        dataset.register().selectExpr("*", f"'odd' AS {FLAG}"),
        str(tmp_path / "tiles"),
    )
    assert len(list(tmp_path.glob("tiles/*/*/*.pbf"))) == tile_index_df.count()
    assert json.loads((tmp_path / "tiles/tiles.json").read_text())["maxzoom"] == 14

    counts = Counter()
    for zoom, x, y, *_ in tile_index_df.collect():
        for layer, properties, rings in decode_features(
            (tmp_path / f"tiles/{zoom}/{x}/{y}.pbf").read_bytes()
        ):
            counts[layer, zoom] += 1
            pixel_degrees = 360 / 2**zoom / 256
            if layer == "anomalies":
                [[(local_x, local_y)]] = rings
                assert properties.pop("idsbr") in ("12" if zoom == 14 else "1")
                assert properties == {FLAG: "odd", "points": 1 if zoom == 14 else 2}
                assert (
                    math.dist(
                        position(zoom, x + local_x / 4096, y + local_y / 4096),
                        (104.02, -5.96),
                    )
                    < 2 * pixel_degrees
                )
                continue
            expected_ids = (
                {"iddesa": "01"} if zoom < 11 else {"feature_no": "1", "idsls": "01"}
            )
            assert properties == expected_ids | {"nmkab": "É"}
            signed_areas = [
                sum(
                    a[0] * b[1] - b[0] * a[1] for a, b in brute_force.ring_edges([ring])
                )
                for ring in rings
            ]
            assert signed_areas[0] > 0 and all(area < 0 for area in signed_areas[1:])
            for local_x, local_y in (
                (i, j) for i in range(9, 4096, 400) for j in range(9, 4096, 400)
            ):
                lon_lat = position(zoom, x + local_x / 4096, y + local_y / 4096)
                containment_matches = brute_force.contains(
                    [rings], local_x, local_y
                ) == brute_force.contains([shape], *lon_lat)
                assert (
                    containment_matches
                    or brute_force.distance_to_rings(shape, *lon_lat) < pixel_degrees
                )
    assert [counts["anomalies", zoom] for zoom in range(7, 15)] == [1] * 7 + [2]
    assert counts["boundaries", 14] > 15 and all(
        counts["villages", zoom] for zoom in range(7, 11)
    )


def test_tiles_preserve_colocated_businesses_and_subpixel_features(spark, tmp_path):
    coords = {"longitude_gc": "104.02", "latitude_gc": "-5.96"}
    records = [
        coords
        | {
            "record_no": n,
            "idsbr": str(n),
            "gc_username": f"u{n % 7}",
            "nmkab": "AB"[n % 2],
        }
        for n in range(25_000)
    ]
    tiny_polygons = [polygon(box(x, -6, x + 1e-7, -6 + 1e-7)) for x in (104.001, 104.5)]
    features = [
        {"feature_no": 1, "idsls": "1", "nmkab": "A", "geometry": tiny_polygons[0]},
        {"feature_no": 2, "nmkab": "B", "geometry": tiny_polygons[1]},
    ]
    data_dir = write_tables(
        tmp_path, register_records=records, boundary_features=features
    )
    dataset = Dataset(spark, data_dir)
    anomalies_df = dataset.register().selectExpr("*", f"'odd' AS {FLAG}")
    export_tiles(dataset.boundaries(), anomalies_df, str(tmp_path / "tiles"))

    for zoom in range(7, 15):
        tile_paths = tmp_path.glob(f"tiles/{zoom}/*/*.pbf")
        decoded = [
            feature
            for path in tile_paths
            for feature in decode_features(path.read_bytes())
        ]
        markers = [
            properties for layer, properties, _ in decoded if layer == "anomalies"
        ]
        counts = Counter()
        for marker in markers:
            counts[marker["gc_username"], marker["nmkab"]] += marker["points"]
        assert counts == Counter(
            (record["gc_username"], record["nmkab"]) for record in records
        )
        assert len({marker["idsbr"] for marker in markers}) == (
            25_000 if zoom == 14 else 14
        )
        assert {
            properties["nmkab"]
            for layer, properties, _ in decoded
            if layer != "anomalies"
        } == {"A", "B"}


def test_every_anomaly_is_in_one_tile_per_zoom(spark, any_dir):
    tile_index_df = maps.export_vector_tiles(spark, any_dir).filter(
        "zoom >= 8 AND points > 0"
    )
    columns = ["zoom", "tile_x", "tile_y", "points"]
    assert_same_rows(
        tile_index_df.select(columns),
        query_table(any_dir, dashboard_sql.TILE_COUNTS).select(columns),
    )

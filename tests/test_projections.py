"""Boundary maps in a projected CRS produce the same flags as their WGS 84 equivalents."""

import cmath
import json
import math
import random

import numpy as np
import pytest

from pinproof.analysis.flags import flag_register
from pinproof.functions.projections import epsg_code_sql, crs_name_sql, to_degrees_sql
from pinproof.plans.map_index import load_map
from pinproof.queries.dataset import Dataset
from pinproof.sources import folders
from pinproof.sources.geojson import read_boundaries, read_features, read_points
from tests.builders import feature_collection, frame, read_rows, write_files
from tests.compare import assert_same_rows

AXIS, FLATTENING = 6_378_137, 1 / 298.257223563
ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))
NODES, WEIGHTS = np.polynomial.legendre.leggauss(24)
# Central meridian, scale, false easting and false northing.
GRIDS = {
    32601: (-177, 0.9996, 5e5, 0),
    32660: (177, 0.9996, 5e5, 0),
    32748: (105, 0.9996, 5e5, 1e7),
    23867: (99, 0.9996, 5e5, 0),
    23878: (105, 0.9996, 5e5, 1e7),
    23834: (106.5, 0.9999, 2e5, 1.5e6),
}


def reference_projection(lon: float, lat: float, epsg: int) -> list[float]:
    """Project to metres. Transverse Mercator is computed as the meridian arc at a complex latitude."""
    if epsg == 3857:
        return [
            AXIS * math.radians(lon),
            AXIS * math.asinh(math.tan(math.radians(lat))),
        ]
    meridian, scale, easting, northing = GRIDS[epsg]

    def ellipsoid_correction(angle: complex) -> complex:
        return ECCENTRICITY * cmath.atanh(ECCENTRICITY * cmath.sin(angle))

    angle = math.radians(lat)
    isometric = (
        math.asinh(math.tan(angle))
        - ellipsoid_correction(angle)
        + 1j * math.radians(lon - meridian)
    )
    for _ in range(12):
        angle = cmath.atan(cmath.sinh(isometric + ellipsoid_correction(angle)))
    radii = (1 - (ECCENTRICITY * np.sin(angle * (NODES + 1) / 2)) ** 2) ** -1.5
    arc = scale * AXIS * (1 - ECCENTRICITY**2) * angle / 2 * complex(WEIGHTS @ radii)
    return [easting + arc.imag, northing + arc.real]


def named(name: str) -> dict:
    return {"type": "name", "properties": {"name": name}}


def project_geojson(text: str, epsg: int, crs_first: bool = True) -> str:
    def project_coordinates(coordinates: list) -> list:
        if coordinates and not isinstance(coordinates[0], list):
            return reference_projection(*coordinates[:2], epsg) + coordinates[2:]
        return list(map(project_coordinates, coordinates))

    document = json.loads(text)
    crs = {"crs": named(f"urn:ogc:def:crs:EPSG::{epsg}")}
    for geometry in filter(
        None, (feature["geometry"] for feature in document["features"])
    ):
        geometry["coordinates"] = project_coordinates(geometry["coordinates"])
    return json.dumps(crs | document if crs_first else document | crs)


def test_coordinates_round_trip_within_a_hundredth_of_a_millimetre(spark):
    rng, rows = random.Random(0), []
    for epsg, (meridian, *_) in (GRIDS | {3857: (105,)}).items():
        for _ in range(100):
            lon = meridian + rng.uniform(-9, 9)
            lat = rng.uniform(-84, 84)
            rows.append((epsg, lon, lat, *reference_projection(lon, lat, epsg)))
    # Published reference points: the equator at a zone's western edge, and 45 N on its central meridian.
    rows += [
        (32631, 0.0, 0.0, 166021.443081, 0.0),
        (32631, 3.0, 45.0, 5e5, 4982950.400227),
    ]
    positions_df = frame(
        spark, "epsg BIGINT, lon DOUBLE, lat DOUBLE, x DOUBLE, y DOUBLE", rows
    )
    round_trip_df = positions_df.selectExpr(
        "lon", "lat", f"{to_degrees_sql('x', 'y', 'epsg')} AS p"
    )
    assert round_trip_df.filter(
        "abs(p.x - lon) + abs(p.y - lat) < 1e-10"
    ).count() == len(rows)


def test_parses_common_crs_identifiers(spark):
    epsg_by_name = {
        "urn:ogc:def:crs:OGC:1.3:CRS84": 4326,
        "urn:ogc:def:crs:OGC::CRS84": 4326,
        "http://www.opengis.net/def/crs/OGC/1.3/CRS84": 4326,
        "CRS84": 4326,
        "epsg:4326": 4326,
        "urn:ogc:def:crs:EPSG:6.6:32748": 32748,
        "http://www.opengis.net/def/crs/EPSG/0/23834": 23834,
        "EPSG:32661": None,
        "ESRI:32748": None,
        f"EPSG:{'9' * 30}": None,
    }
    cases = [(named(name), code) for name, code in epsg_by_name.items()]
    cases += [
        ({"type": "EPSG", "properties": {"code": 3857}}, 3857),
        ({"type": "link"}, None),
    ]
    rows = [(json.dumps(crs), code) for crs, code in cases]
    crs_df = frame(spark, "crs STRING, epsg BIGINT", rows)
    assert_same_rows(
        crs_df.selectExpr("crs", epsg_code_sql(crs_name_sql("crs"))), crs_df
    )


def test_mixed_crs_map_produces_same_flags_as_wgs84_map(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "PIECE_BYTES", 30_000)
    features = read_rows(data_dir, "boundary_features")
    dataset = Dataset(spark, data_dir)
    shards = [feature_collection(features[n::5]) for n in range(5)]
    contents = {
        "utm": "\N{BYTE ORDER MARK}" + project_geojson(shards[0], 32748),
        "crs-last": project_geojson(shards[1], 23878, crs_first=False),
        "cadastral": project_geojson(shards[2], 23834),
        "web": project_geojson(shards[3], 3857),
        "degrees": "\N{BYTE ORDER MARK}" + shards[4],
        "small": "\N{BYTE ORDER MARK}" + feature_collection([]),
    }
    assert len(contents["crs-last"]) > 3 * folders.PIECE_BYTES
    boundaries = load_map(spark, write_files(tmp_path, contents))
    assert_same_rows(
        *(
            flag_register(dataset.register(), m)
            for m in (boundaries, dataset.boundaries())
        )
    )
    assert_same_rows(
        *(df.select("polygons") for df in (boundaries.features, dataset.shapes()))
    )


def test_reprojects_any_geometry_type_and_preserves_elevation(spark, tmp_path):
    point = reference_projection(105.25, -5.5, 32748)
    geometries = [
        (
            {"type": "Point", "coordinates": [*point, 12.5], "bbox": point * 2},
            [105.25, -5.5, 12.5],
        ),
        (
            {"bbox": point * 2, "type": "LineString", "coordinates": [point]},
            [[105.25, -5.5]],
        ),
        ({"type": "Point", "coordinates": [1e300, 0]}, [None, None]),
        ({"type": "Polygon", "coordinates": []}, []),
    ]
    document = json.loads(
        feature_collection({"geometry": json.dumps(source)} for source, _ in geometries)
    )
    text = json.dumps(document | {"crs": named("EPSG:32748")}, indent=1)
    folder = write_files(tmp_path, {"a": text})
    features = (
        read_features(spark, folder, ["name"], as_written=True)
        .sort("feature_pos")
        .collect()
    )
    for row, (source, coordinates) in zip(features, geometries, strict=True):
        assert json.loads(row.geometry) == {
            "type": source["type"],
            "coordinates": coordinates,
        }
        assert (row.epsg, json.loads(row.written_geometry)) == (32748, source)
    assert_same_rows(
        read_points(spark, folder, ["name"]).filter("lon > 0"), [(None, 105.25, -5.5)]
    )


@pytest.mark.parametrize("features", [0, 900])
def test_unsupported_crs_error_names_file_and_crs(
    spark, tmp_path, monkeypatch, features
):
    monkeypatch.setattr(folders, "PIECE_BYTES", 20_000)
    document = json.loads(feature_collection([{"idsls": "1"}] * features)) | {
        "crs": named("EPSG:27700")
    }
    with pytest.raises(
        Exception, match="uk.geojson declares the unsupported .* EPSG:27700"
    ):
        read_boundaries(
            spark, write_files(tmp_path, {"uk.geojson": json.dumps(document)})
        ).count()

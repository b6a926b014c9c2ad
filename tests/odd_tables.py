"""A test dataset in which nearly every row is an edge case. All names and corruption are synthetic.

Coordinates are multiples of 1/1024 degree, so points lie exactly on boundaries and distances tie.
Row numbers count down from zero to avoid collisions with the sample rows.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from pinproof.vocabulary import AREA_NAMES, FACETS
from tests.builders import box, feature_collection, multipolygon, polygon

UNIT = 1 / 1024
START = datetime(2026, 3, 1, 22, tzinfo=UTC)
NAMES = ["A", "A", "A", "B", "b", "B ", "É😀", "\uffee", " ", "", None]
CODES = ["01", "01", "01", "02", "71", "1", "0", " ", "07/08", "a%\\", "", None]
TEXTS = [
    "Toko Satu",
    "TOKO-SATU",
    "Toko Sato",
    "=1+1",
    "a<b>&\r\n\x01_x0041_",
    "007",
    "!!",
    "",
    None,
]
ACTIVITIES = [
    "[KBLI: 01111]",
    "KBLI:\u00a047111,] roti",
    "KBLI: 47111],",
    "KBLI: - KBLI: 2",
    "kbli: 1",
    "KBLI:",
    "",
    None,
]


def _grid_to_lon_lat(ring: list) -> list:
    return [[104 + x * UNIT, -6 + y * UNIT, *height] for x, y, *height in ring]


def _geometries() -> list[str | None]:
    def make_polygon(*rings: list) -> str:
        return polygon(*map(_grid_to_lon_lat, rings))

    return [
        make_polygon(box(0, 0, 4, 4)),
        make_polygon(box(4, 0, 8, 4)[::-1]),
        make_polygon(box(8, 0, 12, 4)[:-1]),
        make_polygon(box(0, 4, 4, 8), box(1, 5, 3, 7)),
        make_polygon([[4, 4], [8, 8], [8, 4], [4, 8], [4, 4]]),
        make_polygon(
            [[8, 4, 7], [12, 4, 7], [12, 4, 7], [12, 8, 7], [8, 8, 7], [8, 4, 7]]
        ),
        make_polygon(box(0, 0, 4, 4)),
        make_polygon(box(3, 1, 6, 3)),
        multipolygon(
            [_grid_to_lon_lat(box(0, 8, 12, 10))],
            [_grid_to_lon_lat(box(10, 9, 14, 12))],
        ),
        make_polygon([[0, 12], [4, 12], [0, 12]]),
        make_polygon(box(20, 20, 22, 22)),
        multipolygon(),
        '{"type":"Point","coordinates":[104,-6]}',
        None,
    ]


def _random_features(rng: random.Random) -> list[dict]:
    ids = [
        f"18{kab}001{desa}000{sls}"
        for kab in ("01", "02", "71")
        for desa in ("001", "002")
        for sls in "12"
    ]
    return [
        {"idsls": idsls, "geometry": geometry}
        | {name: rng.choice(NAMES) for name in AREA_NAMES}
        for idsls, geometry in zip(
            [*ids[:6], ids[0], None, *ids[8:], "", "180"], _geometries(), strict=True
        )
    ]


def _random_position(
    rng: random.Random, readable: bool
) -> tuple[str | None, str | None]:
    lon, lat = _grid_to_lon_lat(
        [[rng.randrange(-4, 30) / 2, rng.randrange(-4, 26) / 2]]
    )[0]
    coords = [(lon, lat)] * 14 + [
        (lon, -lat),
        (lat, lon),
        (lon * 1e4, lat * 1e4),
        (0, -0.0),
        (104.25, -6),
    ]
    coord_strings = [
        *((repr(x), repr(y)) for x, y in coords),
        ("NaN", "-inf"),
        (None, "1"),
        ("1e999", ".5"),
    ]
    if not readable:
        coord_strings += [
            (repr(lon).replace(".", ","), repr(lat)),
            (" 104", "1.5d"),
            ("", "n/a"),
            ("104\n", "0x1p3"),
        ]
    return rng.choice(coord_strings)


def _random_check(rng: random.Random, strict: bool) -> dict:
    result = rng.choice(["1"] * 8 + ["3", "99", "1.0", "", None, None])
    status = rng.choice(["valid"] * 6 + ["Valid", "invalid", None])
    lon, lat = _random_position(
        rng, readable=strict and (result, status) == ("1", "valid")
    )
    return {
        "idsbr": rng.choice([str(rng.randrange(400))] * 12 + ["hot", "", None]),
        "gcs_result": result,
        "latlong_status_gc": status,
        "longitude_gc": lon,
        "latitude_gc": lat,
        "gc_username": rng.choice(NAMES),
    }


def _record(rng: random.Random) -> dict:
    lon, lat = _random_position(rng, readable=False)
    codes = {
        "kdprov": "18",
        "kdkab": rng.choice(CODES),
        "kdkec": rng.choice(["001"] * 5 + ["002", "", None]),
        "kddesa": rng.choice(["001"] * 3 + ["002", "", None]),
    }
    return {
        **_random_check(rng, strict=True),
        **codes,
        **{name: rng.choice(NAMES) for name in AREA_NAMES},
        "kode_wilayah": rng.choice(
            ["".join(filter(None, codes.values()))] * 4 + ["", None]
        ),
        "nama_usaha": rng.choice(TEXTS),
        "alamat_usaha": rng.choice(
            ["Jl. Satu No.1", "JALAN SATU 7, RT 002", "RT 2", "9" * 30, *TEXTS]
        ),
        "kegiatan_usaha": rng.choice(ACTIVITIES),
        "skor_kalo": rng.choice(["0.50", "0,9", "NaN", "1e400", "-", None]),
        "latlong_status": rng.choice(["valid"] * 4 + ["invalid", None]),
        "longitude": lon,
        "latitude": lat,
    }


def _random_downloads(rng: random.Random) -> dict[str, str]:
    def make_json_rows(count: int) -> list[str]:
        return [
            json.dumps(_record(rng), ensure_ascii=rng.random() < 0.5)
            for _ in range(count)
        ]

    return {
        "b.json": f"[{','.join(make_json_rows(60))}]",
        "a b+é%20.json": f'\n [null, 7, "{{}}", {",".join(make_json_rows(40))}]',
        "_lines:1.json": "\r\n".join(
            [*make_json_rows(40), "", '{"idsbr": "cut', "[]", *make_json_rows(5)]
        ),
        "types.json": '[{"idsbr": 7, "gcs_result": 1.0, "skor_kalo": 0.50, '
        '"allow_edit": true, "gcid": [1.10]}]',
        "cut.json": f"[{make_json_rows(1)[0]},",
        "empty.json": "",
        "none.json": "[]",
        "page.json": "<html>\n</html>",
        "left.json.tmp": f"[{make_json_rows(1)[0]}]",
    }


def _random_listings(rng: random.Random) -> dict[str, str]:
    return {
        "b.json": json.dumps([_record(rng) for _ in range(60)]),
        "a.json": '[{"kdkab": 1, "nmkab": " KAB. A/É_²\\t", "n": 1, "x": 2, '
        '"ok": true, "void": null, "N": "01"}]',
        "c.json": '[{"n": "gone", "n": -2, "x": 0.5, "ok": false, "N": 2, '
        '"big": 9223372036854775808}, {"a.b`": {}}]',
        "d.json": "[]",
        "notes.txt": "not JSON",
    }


def build() -> dict[str, list[dict]]:
    rng = random.Random(7)
    features = _random_features(rng)
    revised = [
        old if rng.random() < 0.6 else new
        for old, new in zip(features, _random_features(rng), strict=True)
    ]
    revised[0] = revised[0] | {
        "geometry": polygon(_grid_to_lon_lat(box(0, 0, 4, 4))[::-1])
    }
    revised[1] = revised[1] | {"geometry": polygon(_grid_to_lon_lat(box(4, -2, 7, 4)))}
    revised[2] = revised[2] | {"idsls": 18990010010001}
    boundary_files = {
        "b.geojson": feature_collection(revised[:5]),
        "a.geojson": feature_collection(revised[5:]),
        "c": feature_collection([]),
    }
    checks = [
        _random_check(rng, strict=False)
        | {
            "check_id": check_id,
            "checked_at": rng.choice(
                [START + timedelta(minutes=30 * rng.randrange(150))] * 9 + [None]
            ),
            "received_at": START + timedelta(minutes=rng.randrange(9000)),
        }
        for check_id in range(500)
    ]
    features.append(
        {
            "idsls": "18020010010009",
            "geometry": '{"type":"Polygon","coordinates":[[[104,',
        }
    )
    return {
        "register_records": [_record(rng) | {"record_no": -n} for n in range(500)],
        "boundary_features": [
            row | {"feature_no": -n} for n, row in enumerate(features)
        ],
        "ground_checks": checks + rng.sample(checks, 60),
        "dashboard_selections": [
            {"selection_id": -n}
            | {name: rng.choice([None] * 12 + NAMES) for name in FACETS}
            for n in range(60)
        ],
        "industry_codes": [
            {"kbli": code, "sector": code[0], "title": "t"}
            for code in ("01111", "47111")
        ],
        "register_files": [
            {
                "file_name": name,
                "content": content,
                "modified_at": START + timedelta(microseconds=n % 2),
            }
            for n, (name, content) in enumerate(_random_downloads(rng).items())
        ],
        "listing_files": [
            {"file_name": name, "content": text}
            for name, text in _random_listings(rng).items()
        ],
        "boundary_files": [
            {"file_name": name, "content": text}
            for name, text in boundary_files.items()
        ],
    }

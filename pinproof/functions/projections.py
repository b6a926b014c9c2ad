"""Supported coordinate reference systems (CRS) for map files, and reprojection to degrees.

Inverse Transverse Mercator uses the Krueger series in the third flattening (Karney, J. Geod. 85,
2011). Four terms keep the error far below a millimetre, even several zones from the central
meridian. All supported systems use the WGS 84 ellipsoid and datum, so no datum shift is needed.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pinproof.functions.json_text import JSON_NUMBER
from pinproof.functions.sql import let_sql

WGS84 = 4326
DECIMALS = 7


class _ZoneRange(NamedTuple):
    """Consecutive EPSG codes whose central meridians step east by ``width`` degrees."""

    first: int
    last: int
    meridian: float
    width: float = 6
    scale: float = 0.9996
    easting: float = 500_000
    northing: float = 0


# EPSG codes for geographic systems (WGS 84 2D and 3D, DGN95) and Web Mercator.
_GEOGRAPHIC = (WGS84, 4979, 4755)
_WEB_MERCATOR = 3857
# UTM north and south on WGS 84 and on DGN95, and Indonesia's cadastral TM-3 zones.
_GRIDS = (
    _ZoneRange(32601, 32660, -177),
    _ZoneRange(32701, 32760, -177, northing=10_000_000),
    _ZoneRange(23866, 23872, 93),
    _ZoneRange(23877, 23884, 99, northing=10_000_000),
    _ZoneRange(
        23830, 23845, 94.5, width=3, scale=0.9999, easting=200_000, northing=1_500_000
    ),
)

# WGS 84 ellipsoid parameters: semi-major axis in metres, and third flattening.
_SEMI_MAJOR_AXIS = 6_378_137
THIRD_FLATTENING = 1 / (2 * 298.257223563 - 1)
RECTIFYING_RADIUS = (
    _SEMI_MAJOR_AXIS
    / (1 + THIRD_FLATTENING)
    * (1 + THIRD_FLATTENING**2 / 4 + THIRD_FLATTENING**4 / 64)
)
# One row per series term: the coefficients of the first four powers of the third flattening.
_GRID_TO_SPHERE = (
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360),
    (0, -1 / 48, -1 / 15, 437 / 1440),
    (0, 0, -17 / 480, 37 / 840),
    (0, 0, 0, -4397 / 161280),
)
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45),
    (0, 0, 56 / 15, -136 / 35),
    (0, 0, 0, 4279 / 630),
)

_AUTHORITY = r"(?i)\A(?:urn:(?:x-)?ogc:def:crs:|https?://www\.opengis\.net/def/crs/)?"
_VERSION = r"[:/](?:[0-9.]*[:/])?"
_POSITION = rf"(?<=\[)\s*+{JSON_NUMBER}\s*+,\s*+{JSON_NUMBER}"
_BBOX = r'"bbox"\s*+:\s*+\[[^\[\]]*+\]'


def crs_name_sql(crs: str) -> str:
    """Extract the CRS name from a GeoJSON ``crs`` member, falling back to its raw JSON."""
    code = f"get_json_object({crs}, '$.type') || ':' || get_json_object({crs}, '$.properties.code')"
    return f"coalesce(get_json_object({crs}, '$.properties.name'), {code}, {crs})"


def epsg_code_sql(crs_name: str) -> str:
    """Resolve a CRS name to its EPSG code, or null if the CRS is unsupported."""
    code = f"""
        IF({crs_name} RLIKE r'{_AUTHORITY}(?:OGC{_VERSION})?CRS:?84h?\\z', {WGS84},
           try_cast(regexp_extract({crs_name}, r'{_AUTHORITY}EPSG{_VERSION}([0-9]+)\\z') AS INT))
    """
    predicates = [f"code IN {(*_GEOGRAPHIC, _WEB_MERCATOR)}"]
    predicates += [
        f"(code >= {zones.first} AND code <= {zones.last})" for zones in _GRIDS
    ]
    return let_sql("code", code, f"IF({' OR '.join(predicates)}, code, NULL)")


def reproject_geometry_sql(geometry: str, epsg: str) -> str:
    """Reproject a GeoJSON geometry string of any type to longitude and latitude.

    Reprojected coordinates are rounded to ``DECIMALS`` places (about a centimetre) so that shared
    borders match across files with different CRSs. Z coordinates are preserved and any ``bbox``
    is dropped. Geometry that is already in a geographic CRS is returned unchanged.
    """

    def format_coord(degrees: str) -> str:
        rounded = f"rint({degrees} * 1e{DECIMALS}D) / 1e{DECIMALS}D + 0D"
        return f"IF(abs({degrees}) < 1e9D, string({rounded}), 'null')"

    x, y = (f"double(substring_index(position, ',', {side}))" for side in (1, -1))
    pair = let_sql(
        "p",
        to_degrees_sql(x, y, epsg),
        f"{format_coord('p.x')} || ',' || {format_coord('p.y')}",
    )
    pairs = (
        f"transform(regexp_extract_all(text, r'{_POSITION}', 0), position -> {pair})"
    )
    parts = f"zip_with(split(text, r'{_POSITION}'), {pairs}, (gap, pair) -> gap || nvl(pair, ''))"
    without_bbox = f"regexp_replace({geometry}, r'{_BBOX}\\s*+,|,\\s*+{_BBOX}', '')"
    reprojected = let_sql("text", without_bbox, f"array_join({parts}, '')")
    return f"IF({epsg} IN {_GEOGRAPHIC}, {geometry}, {reprojected})"


def to_degrees_sql(x: str, y: str, epsg: str) -> str:
    """Convert projected coordinates to a ``struct<x, y>`` of longitude and latitude."""
    grid_cases = " ".join(
        f"""WHEN {epsg} >= {zones.first} AND {epsg} <= {zones.last} THEN struct(
            {zones.meridian}D + {zones.width}D * ({epsg} - {zones.first}) AS meridian,
            {zones.scale * RECTIFYING_RADIUS}D AS radius,
            {zones.easting}D AS easting, {zones.northing}D AS northing)"""
        for zones in _GRIDS
    )
    normalized = f"""struct(({y} - grid.northing) / grid.radius AS xi,
                      ({x} - grid.easting) / grid.radius AS eta)"""
    sine_terms = (
        f"{coeff}D * sin({2 * n}D * chi)"
        for n, coeff in _compute_series_coefficients(_CONFORMAL_TO_GEODETIC)
    )
    geodetic = f"degrees(chi + {' + '.join(sine_terms)})"
    latitude = let_sql("chi", "asin(sin(s.xi) / cosh(s.eta))", geodetic)
    longitude = "grid.meridian + degrees(atan2(sinh(s.eta), cos(s.xi)))"
    spherical = krueger_series_sql(normalized, _GRID_TO_SPHERE)
    lon_lat = let_sql("s", spherical, f"struct({longitude} AS x, {latitude} AS y)")
    from_web_mercator = f"struct(degrees({x} / {_SEMI_MAJOR_AXIS}D) AS x, degrees(atan(sinh({y} / {_SEMI_MAJOR_AXIS}D))) AS y)"
    from_transverse_mercator = let_sql("grid", f"CASE {grid_cases} END", lon_lat)
    return (
        f"IF({epsg} = {_WEB_MERCATOR}, {from_web_mercator}, {from_transverse_mercator})"
    )


def krueger_series_sql(point: str, series: Sequence[Sequence[float]]) -> str:
    """Evaluate z + sum(c_n * sin(2 * n * z)) for a ``struct<xi, eta>``, where z = xi + i * eta."""
    terms = _compute_series_coefficients(series)
    xi = (
        f"{coeff}D * sin({2 * n}D * z.xi) * cosh({2 * n}D * z.eta)"
        for n, coeff in terms
    )
    eta = (
        f"{coeff}D * cos({2 * n}D * z.xi) * sinh({2 * n}D * z.eta)"
        for n, coeff in terms
    )
    transformed = (
        f"struct(z.xi + ({' + '.join(xi)}) AS xi, z.eta + ({' + '.join(eta)}) AS eta)"
    )
    return let_sql("z", point, transformed)


def _compute_series_coefficients(
    series: Sequence[Sequence[float]],
) -> list[tuple[int, float]]:
    return [
        (
            n,
            sum(
                coeff * THIRD_FLATTENING**power
                for power, coeff in enumerate(coeffs, start=1)
            ),
        )
        for n, coeffs in enumerate(series, start=1)
    ]

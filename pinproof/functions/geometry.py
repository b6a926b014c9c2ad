"""Planar geometry on nested arrays, in degrees.

A feature's ``polygons`` column is an array of polygons, a polygon is an array of rings, and a ring
is an array of ``struct<x, y>``. An edge is ``struct<x1, y1, x2, y2>`` with its southern endpoint
first (western if horizontal), which makes it independent of the ring's winding order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pinproof.functions.exact import orientation_sql
from pinproof.functions.json_text import parse_object_sql
from pinproof.functions.sql import let_sql

EDGE_COLUMNS = ("x1", "y1", "x2", "y2")
# Features share this hash if and only if their polygon arrays are identical.
SHAPE_DIGEST = "sha2(string(polygons), 256)"
_POLYGON_JSON = "ARRAY<ARRAY<ARRAY<DOUBLE>>>"


def geometry_type_sql(geometry: str) -> str:
    """Extract the raw ``type`` field from a GeoJSON string."""
    return f"get_json_object({geometry}, '$.type')"


def parse_polygons(geometry: str = "geometry") -> Column:
    """Parse a GeoJSON Polygon or MultiPolygon into an array of polygons, dropping Z coordinates.

    Return an empty array for null, empty or malformed geometry and for all other geometry types.
    """
    polygon = parse_object_sql(geometry, f"coordinates: {_POLYGON_JSON}")
    multipolygon = parse_object_sql(geometry, f"coordinates: ARRAY<{_POLYGON_JSON}>")
    raw_polygons = f"""
        CASE {geometry_type_sql(geometry)} WHEN 'Polygon' THEN array({polygon}.coordinates)
                                           WHEN 'MultiPolygon' THEN {multipolygon}.coordinates END
    """
    is_valid = let_sql(
        "vs",
        "flatten(flatten(written))",
        "size(vs) > 0 AND forall(vs, v -> abs(get(v, 0)) + abs(get(v, 1)) < double('inf'))",
    )
    # Adding zero normalizes -0.0 to 0.0, so equal vertices have the same hash.
    polygons_2d = transform_rings_sql(
        "transform(ring, v -> named_struct('x', v[0] + 0D, 'y', v[1] + 0D))",
        "filter(written, rings -> size(rings) > 0)",
    )
    return F.expr(
        let_sql("written", raw_polygons, f"IF({is_valid}, {polygons_2d}, array())")
    )


def transform_rings_sql(ring_expr: str, polygons: str = "polygons") -> str:
    """Replace each ring with ``ring_expr``, which refers to the current ring as ``ring``."""
    return f"transform({polygons}, polygon -> transform(polygon, ring -> {ring_expr}))"


def multipolygon_json(polygons: str) -> Column:
    """Serialize polygons as a GeoJSON MultiPolygon, or return null if there are none."""
    coordinates = transform_rings_sql("transform(ring, v -> array(v.x, v.y))", polygons)
    geometry = f"named_struct('type', 'MultiPolygon', 'coordinates', {coordinates})"
    return F.expr(f"IF(size({polygons}) > 0, to_json({geometry}), NULL)")


def point_json(lon: str = "lon", lat: str = "lat") -> Column:
    """Serialize a position as a GeoJSON Point, without validating the coordinate range."""
    return F.expr(
        f"to_json(named_struct('type', 'Point', 'coordinates', array({lon}, {lat})))"
    )


def vertex_count_sql(polygons: str) -> str:
    """Count all vertices, including closing and duplicate vertices."""
    return f"aggregate(flatten({polygons}), 0L, (total, ring) -> total + size(ring))"


def extent_sql(vertices: str) -> str:
    """Compute the bounding box of a vertex array as ``struct<west, south, east, north>``."""
    bbox = """named_struct('west', array_min(vs.x), 'south', array_min(vs.y),
                          'east', array_max(vs.x), 'north', array_max(vs.y))"""
    return let_sql("vs", vertices, bbox)


def _ring_edges_sql(ring: str) -> str:
    """Build an edge from each vertex to the next, wrapping from the last vertex to the first."""
    return f"""
        zip_with({ring}, concat(slice({ring}, 2, size({ring})), slice({ring}, 1, 1)), (p, q) ->
            IF(p.y < q.y OR (p.y = q.y AND p.x < q.x),
               named_struct('x1', p.x, 'y1', p.y, 'x2', q.x, 'y2', q.y),
               named_struct('x1', q.x, 'y1', q.y, 'x2', p.x, 'y2', p.y)))
    """


def edges_sql(rings: str) -> str:
    """Return the edges of all rings, including zero-length edges."""
    return f"flatten(transform({rings}, ring -> {_ring_edges_sql('ring')}))"


def segments_sql(rings: str) -> str:
    """Return the edges of all rings, excluding zero-length edges."""
    return f"filter({edges_sql(rings)}, e -> e.x1 != e.x2 OR e.y1 != e.y2)"


def deduplicate_vertices_sql(ring: str) -> str:
    """Remove consecutive duplicate vertices and the closing vertex from a ring."""
    deduplicated = f"filter({ring}, (v, i) -> NOT v <=> get({ring}, i - 1))"
    is_closed = "size(vs) > 1 AND get(vs, 0) = get(vs, size(vs) - 1)"
    return let_sql(
        "vs", deduplicated, f"IF({is_closed}, slice(vs, 1, size(vs) - 1), vs)"
    )


def x_extent_in_band_sql(edges: str, min_y: str, max_y: str) -> str:
    """Compute the x extent, ``struct<west, east>``, of the edges clipped to a horizontal band."""

    def interpolate_x(y: str, horizontal_fraction: int) -> str:
        fraction = (
            f"IF(e.y1 = e.y2, {horizontal_fraction}, ({y} - e.y1) / (e.y2 - e.y1))"
        )
        return f"e.x1 + least(1D, greatest(0D, {fraction})) * (e.x2 - e.x1)"

    band_edges = f"filter({edges}, e -> e.y2 >= {min_y} AND e.y1 <= {max_y})"
    xs = f"flatten(transform({band_edges}, e -> array({interpolate_x(min_y, 0)}, {interpolate_x(max_y, 1)})))"
    return let_sql(
        "xs", xs, "named_struct('west', array_min(xs), 'east', array_max(xs))"
    )


def contains_point_sql(edges: str, x: str, y: str) -> str:
    """Run a point-in-polygon test using the even-odd rule, excluding points on the boundary.

    Uses ray casting: each edge east of the point flips a sign, and an edge through the point zeroes
    it. The result is exact for the given doubles, however close the point is to a sloped edge.
    """
    return f"""
        aggregate({edges}, 1D, (side, e) ->
            CASE WHEN {y} < e.y1 OR {y} > e.y2 THEN side
                 WHEN e.y1 = e.y2 THEN IF({x} >= e.x1 AND {x} <= e.x2, 0D, side)
                 WHEN {y} = e.y2 THEN IF({x} = e.x2, 0D, side)
                 WHEN {x} > e.x1 AND {x} > e.x2 THEN side
                 WHEN {x} < e.x1 AND {x} < e.x2 THEN -side
                 ELSE side * {orientation_sql("e", x, y)}
            END) < 0
    """


def edge_distance_sql(edge: str, x: str, y: str) -> str:
    """Compute the shortest distance from a point to an edge."""
    dx = f"({edge}.x2 - {edge}.x1)"
    dy = f"({edge}.y2 - {edge}.y1)"
    px = f"({x} - {edge}.x1)"
    py = f"({y} - {edge}.y1)"
    projection = f"try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy})"
    clamped = f"least(1D, greatest(0D, {projection}))"
    return f"sqrt(pow({px} - {clamped} * {dx}, 2) + pow({py} - {clamped} * {dy}, 2))"

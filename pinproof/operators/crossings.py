"""Detect self-intersecting rings without comparing all pairs of segments."""

from pyspark.sql import DataFrame

from pinproof.functions.geometry import extent_sql, segments_sql

# An intersection this close to an endpoint counts as touching, not crossing.
_END_TOLERANCE = 1e-9
# An endpoint this close to the other segment's line is collinear within floating-point error.
_COLLINEAR_TOLERANCE = 1e-13


def self_crossing(features: DataFrame, id_column: str) -> DataFrame:
    """Return the ids of features that have a self-intersecting ring.

    Each ring's bounding box is split into a grid whose resolution grows with the vertex count, and
    only segments that share a cell are compared.
    """
    max_extent = "greatest(box.east - box.west, box.north - box.south)"
    segments = (
        features.selectExpr(
            id_column, "posexplode(flatten(polygons)) AS (ring_no, ring)"
        )
        .selectExpr("*", f"{extent_sql('ring')} AS box")
        .selectExpr("*", f"2 * {max_extent} / sqrt(greatest(size(ring), 1)) AS side")
        .selectExpr("* EXCEPT (ring)", f"inline({segments_sql('array(ring)')})")
        .selectExpr("*", "least(x1, x2) AS low_x", "greatest(x1, x2) AS high_x")
    )
    for name, low, high, origin in (
        ("across", "low_x", "high_x", "box.west"),
        ("upwards", "y1", "y2", "box.south"),
    ):
        first, last = (f"floor(({bound} - {origin}) / side)" for bound in (low, high))
        segments = segments.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS {name}"
        )
    segments = segments.drop("box", "side")

    boxes_overlap = (
        "a.y1 <= b.y1 AND b.y1 < a.y2 AND a.low_x < b.high_x AND b.low_x < a.high_x"
    )
    return (
        segments.alias("a")
        .join(
            segments.alias("b").hint("merge"),
            [id_column, "ring_no", "across", "upwards"],
        )
        .filter(
            f"{boxes_overlap} AND {_line_crosses_segment_sql('a', 'b')} AND {_line_crosses_segment_sql('b', 'a')}"
        )
        .select(id_column)
        .distinct()
    )


def _line_crosses_segment_sql(line: str, segment: str) -> str:
    """Build SQL testing whether the line through one segment crosses the other's interior."""

    def cross_product_sql(endpoint: int) -> str:
        return f"""(({line}.x2 - {line}.x1) * ({segment}.y{endpoint} - {line}.y1)
                    - ({line}.y2 - {line}.y1) * ({segment}.x{endpoint} - {line}.x1))"""

    def length_sql(edge: str) -> str:
        return f"hypot({edge}.x2 - {edge}.x1, {edge}.y2 - {edge}.y1)"

    min_abs_cross = f"least(abs({cross_product_sql(1)}), abs({cross_product_sql(2)}))"
    return f"""
        {cross_product_sql(1)} * {cross_product_sql(2)} < 0
        AND {min_abs_cross} > {_COLLINEAR_TOLERANCE}D * {length_sql(line)}
        AND {min_abs_cross} * {length_sql(segment)} > {_END_TOLERANCE}D * abs({cross_product_sql(1)} - {cross_product_sql(2)})
    """

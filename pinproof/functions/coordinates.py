"""Coordinate parsing, great-circle distance and Web Mercator projection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

# Predicates on the ``lon`` and ``lat`` columns added by ``with_position``.
HAS_POSITION = "(lon IS NOT NULL AND lat IS NOT NULL)"
IS_IN_COORDINATE_RANGE = "(abs(lon) <= 180 AND abs(lat) <= 90)"

# Spark's cast also accepts padded strings, '1.5d' and hexadecimal, so validate the format first.
_DECIMAL = r"[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NOT_FINITE = r"[+-]?+(?i:nan|infinity|inf)"


def is_parseable_sql(text: str) -> str:
    """Check whether strict parsing accepts the text: null, a decimal number, NaN or infinity."""
    return rf"({text} IS NULL OR {text} RLIKE r'\A(?:{_DECIMAL}|{_NOT_FINITE})\z')"


def parse_coordinate_strict(text: str) -> Column:
    """Parse a coordinate as a double. Nulls pass through; invalid input fails the job."""
    return F.expr(f"""
        CASE WHEN NOT {is_parseable_sql(text)}
             THEN raise_error(concat('unreadable coordinate: ', {text}))
             WHEN {text} IS NOT NULL THEN coalesce(try_cast({text} AS DOUBLE), double('NaN')) END
    """)


def parse_coordinate_lenient(text: str) -> Column:
    """Parse a coordinate, accepting decimal commas. Invalid or non-finite values become null."""
    normalized = f"replace({text}, ',', '.')"
    parsed = f"try_cast({normalized} AS DOUBLE)"
    return F.expr(rf"""
        IF({normalized} RLIKE r'\A{_DECIMAL}\z' AND abs({parsed}) < double('inf'), {parsed}, NULL)
    """)


def with_position(
    df: DataFrame, longitude: str = "longitude_gc", latitude: str = "latitude_gc"
) -> DataFrame:
    """Add leniently parsed ``lon`` and ``lat``, using the field-check coordinates by default."""
    return df.withColumns(
        {
            "lon": parse_coordinate_lenient(longitude),
            "lat": parse_coordinate_lenient(latitude),
        }
    )


def with_registered_position(df: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` parsed from the business's registered coordinates."""
    return with_position(df, "longitude", "latitude")


def great_circle_distance_sql(from_prefix: str, to_prefix: str = "") -> str:
    """Compute the haversine distance in metres between two prefixed ``lon``/``lat`` pairs."""
    haversine = f"""
        pow(sin(radians({to_prefix}lat - {from_prefix}lat) / 2), 2)
        + cos(radians({from_prefix}lat)) * cos(radians({to_prefix}lat))
          * pow(sin(radians({to_prefix}lon - {from_prefix}lon) / 2), 2)
    """
    # For antipodal points, rounding can push the sum just above 1, where asin returns NaN.
    return f"({2 * EARTH_RADIUS_M}D * nanvl(asin(sqrt({haversine})), pi() / 2))"


def mercator_x_sql(lon: str) -> str:
    """Project a longitude to normalized Web Mercator x, from 0 (west) to 1 (east)."""
    return f"(({lon} + 180) / 360)"


def mercator_y_sql(lat: str) -> str:
    """Project a latitude to normalized Web Mercator y, from 0 (north) to 1 (south)."""
    return f"((1 - asinh(tan(radians({lat}))) / pi()) / 2)"

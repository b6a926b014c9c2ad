"""Location validation: flag each register record as conforming, outside the map or invalid.

Each checkable record produces one *inside* verdict per feature that contains its position, or a
single *outside* verdict. Verdicts are keyed by business id rather than by record, so the flagged
table has one row per (record, verdict) pair with the same ``idsbr``. A found business with no
verdict, such as one with a null id, is invalid. Which regency contains the position is ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.functions.coordinates import (
    HAS_POSITION,
    IS_IN_COORDINATE_RANGE,
    is_parseable_sql,
    with_position,
)
from pinproof.operators.containment import BoundaryMap
from pinproof.operators.relational import repeat_rows
from pinproof.storage.bucketed import Bucketed, to_dataframe, attach
from pinproof.vocabulary import (
    CONFORMING,
    FLAG,
    INVALID,
    IS_ANOMALY,
    IS_CHECKABLE,
    IS_FOUND,
    OUTSIDE,
)

_IS_PARSEABLE = (
    f"({is_parseable_sql('longitude_gc')} AND {is_parseable_sql('latitude_gc')})"
)


class UnreadableCoordinates(ValueError):
    """Raised when a record that must be tested against the map has non-numeric coordinates."""


def audit_coordinate_parsing(register: DataFrame) -> DataFrame:
    """Report how each record's checked coordinates parse and whether they fail strict mode."""
    return with_position(register).selectExpr(
        "record_no",
        f"{_IS_PARSEABLE} AS strict_ok",
        f"coalesce({IS_CHECKABLE} AND NOT {_IS_PARSEABLE}, false) AS blocks_run",
        "lon",
        "lat",
        f"coalesce({IS_IN_COORDINATE_RANGE}, false) AS on_globe",
    )


def require_parseable_coordinates(register: DataFrame) -> None:
    """Raise ``UnreadableCoordinates`` if any checkable record fails strict parsing."""
    unparseable = register.filter(f"{IS_CHECKABLE} AND NOT {_IS_PARSEABLE}")
    example_sql = "min(struct(idsbr, longitude_gc, latitude_gc))"
    count, example = unparseable.selectExpr("count(*)", example_sql).first()
    if count:
        raise UnreadableCoordinates(
            f"unreadable coordinates in {count} of the records, such as {example.asDict()}"
        )


def get_checked_points(register: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the checkable records, plus ``lon`` and ``lat`` where parseable."""
    return with_position(register.filter(IS_CHECKABLE)).select(*columns, "lon", "lat")


def count_verdicts(register: DataFrame, boundaries: BoundaryMap) -> DataFrame:
    """Count ``inside_verdicts`` and ``outside_verdicts`` for each id with at least one verdict."""
    points = get_checked_points(register.filter("idsbr IS NOT NULL"), "idsbr")
    return (
        boundaries.merging_copies()
        .locate(points, "copies")
        .groupBy("idsbr")
        .agg(
            F.expr("coalesce(sum(copies), 0) AS inside_verdicts"),
            F.expr("count_if(NOT inside) AS outside_verdicts"),
        )
    )


def with_verdicts(register: DataFrame | Bucketed, boundaries: BoundaryMap) -> DataFrame:
    """Return one row per record, with its id's verdict counts and its most severe flag.

    Reports use this form because its size stays linear regardless of duplicate ids. If the register
    is bucketed by ``idsbr``, only ids and positions are shuffled, never the full records.
    """
    flag_sql = f"""
        CASE WHEN {IS_FOUND} AND outside_verdicts > 0 THEN '{OUTSIDE}'
             WHEN {IS_FOUND} AND outside_verdicts IS NULL THEN '{INVALID}'
             ELSE '{CONFORMING}' END
    """
    joined = attach(
        register, count_verdicts(to_dataframe(register), boundaries), "idsbr"
    )
    return to_dataframe(joined).withColumn(FLAG, F.expr(flag_sql))


def flag_register(
    register: DataFrame | Bucketed, boundaries: BoundaryMap, strict: bool = True
) -> DataFrame:
    """Build the flagged table: all input columns plus the flag, one row per (record, verdict) pair.

    Strict mode fails fast with ``UnreadableCoordinates``, before anything is written.
    Lenient mode normalises decimal commas and treats positions that still fail to parse as outside.
    """
    if strict:
        require_parseable_coordinates(to_dataframe(register))
    verdict_rows = repeat_rows(
        with_verdicts(register, boundaries),
        "coalesce(inside_verdicts + outside_verdicts, 1)",
    )
    verdict_flag = F.expr(f"IF(copy_no <= inside_verdicts, '{CONFORMING}', {FLAG})")
    return verdict_rows.withColumn(FLAG, verdict_flag).drop(
        "inside_verdicts", "outside_verdicts", "copy_no"
    )


def anomalous_records(register: DataFrame, boundaries: BoundaryMap) -> DataFrame:
    """Return one row per anomalous record; ``copies`` is its anomaly count in the flagged table."""
    return (
        filter_anomalies(with_verdicts(register.filter(IS_FOUND), boundaries))
        .withColumn("copies", F.expr("coalesce(outside_verdicts, 1)"))
        .drop("inside_verdicts", "outside_verdicts")
    )


def find_anomalies(register: DataFrame, boundaries: BoundaryMap) -> DataFrame:
    """Return the lenient-mode anomalies without generating the conforming rows first."""
    return repeat_rows(anomalous_records(register, boundaries), "copies").drop(
        "copies", "copy_no"
    )


def filter_anomalies(flagged: DataFrame) -> DataFrame:
    """Return the rows flagged as outside the map or invalid."""
    return flagged.filter(IS_ANOMALY)


def filter_mappable(df: DataFrame) -> DataFrame:
    """Return the rows whose checked position can be plotted, adding ``lon`` and ``lat``."""
    return with_position(df).filter(HAS_POSITION)

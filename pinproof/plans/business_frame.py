"""Deduplicate the checked register into the final business frame, one record per business."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.analysis.clusters import find_duplicate_groups
from pinproof.analysis.flags import get_checked_points
from pinproof.analysis.locations import suggest_coordinate_repairs
from pinproof.functions.coordinates import with_registered_position
from pinproof.functions.text import industry_code, village_id
from pinproof.operators.containment import BoundaryMap
from pinproof.storage.tables import VersionedTable
from pinproof.vocabulary import IS_FOUND, IS_REGISTERED_VALID

# Sources of a business's position, highest priority first.
POSITION_KINDS = ("check", "repair", "register", "none")


class BusinessFrame(NamedTuple):
    """The deduplicated ``businesses``, and the ``links`` mapping ``record_no`` to ``group_no``."""

    businesses: DataFrame
    links: DataFrame


def build_frame(
    register: DataFrame, boundaries: BoundaryMap, folder: str
) -> BusinessFrame:
    """Merge the duplicate records of each business, and store both tables in ``folder``.

    Register columns come from the record with the highest-priority position on the map, with ties
    broken by the highest ``record_no``. ``located_by`` is the source of that position, and ``lon``,
    ``lat``, ``feature_no`` and the village ``iddesa`` give its location. Each business also has its
    number of ``records``, their last non-null industry code, and whether any was ``found``.
    """
    groups = find_duplicate_groups(register).select("record_no", "group_no")
    links = (
        VersionedTable(register.sparkSession, f"{folder}/links").replace(groups).table
    )
    members = (
        register.select(
            "record_no", industry_code().alias("kbli"), F.expr(f"{IS_FOUND} AS found")
        )
        .join(links, "record_no")
        .join(_best_positions(register, boundaries), "record_no", "left")
        .fillna(POSITION_KINDS.index("none"), ["kind"])
    )
    best_record_sql = (
        "max_by(struct(record_no, kind, position), struct(-kind, record_no))"
    )
    merged = members.groupBy("group_no").agg(
        F.expr("count(*) AS records"),
        F.expr("max_by(kbli, record_no) FILTER (WHERE kbli IS NOT NULL) AS kbli"),
        F.expr("count_if(found) > 0 AS found"),
        F.expr(f"{best_record_sql} AS chosen"),
    )
    businesses = merged.select(
        *("group_no", "records", "chosen.record_no", "kbli", "found"),
        F.lit(list(POSITION_KINDS))[F.col("chosen.kind")].alias("located_by"),
        "chosen.position.*",
    ).join(register, "record_no")
    stored = VersionedTable(register.sparkSession, f"{folder}/businesses").replace(
        businesses
    )
    return BusinessFrame(stored.table, links)


def _best_positions(register: DataFrame, boundaries: BoundaryMap) -> DataFrame:
    """Return the highest-priority ``position`` and its ``kind`` for each record on the map."""
    registered = with_registered_position(register.filter(IS_REGISTERED_VALID))
    sources = (
        get_checked_points(register, "record_no"),
        suggest_coordinate_repairs(register, boundaries).select(
            "record_no", "new_lon", "new_lat"
        ),
        registered.select("record_no", "lon", "lat"),
    )
    checks, repairs, registrations = (
        df.withColumn("kind", F.lit(n)) for n, df in enumerate(sources)
    )
    located = boundaries.merging_copies("feature_no").locate(
        checks.union(repairs).union(registrations), "feature_no", "idsls", how="inner"
    )
    position = F.struct("lon", "lat", "feature_no", village_id())
    return located.groupBy("record_no").agg(
        F.min("kind").alias("kind"),
        F.min_by(position, F.struct("kind", "feature_no")).alias("position"),
    )

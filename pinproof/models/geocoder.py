"""Geocode addresses with a model trained on field checks located in their declared village.

House numbers run along a street, so a linear regression of position on house number is fitted per
village and street. Less complete addresses fall back to the mean position of their street, block
(RT) or village. The model is a lookup table with a few rows per street, built and applied by joins.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.analysis.locations import compare_declared_areas
from pinproof.models.holdout import IS_HELD_OUT, IS_TRAINING, with_subset
from pinproof.operators.containment import BoundaryMap
from pinproof.operators.relational import join_lookup
from pinproof.storage.scratch import checkpoint
from pinproof.vocabulary import AREA_CODES

log = logging.getLogger(__name__)

_AXES = ("lon", "lat")
# Indonesian address patterns: block numbers (RT/RW) and stopwords for street, alley and number.
_BLOCK_PATTERN = r"\br([tw])\W*+0*([0-9]++)"
_ADDRESS_STOPWORD_PATTERN = r"\b(?:jalan|jln|jl|gang|gg|nomor|no)(?!\p{L})"


def with_address_parts(records: DataFrame) -> DataFrame:
    """Parse the address into ``street``, ``house`` and ``block``; missing parts are null."""
    address = "lower(coalesce(alamat_usaha, ''))"
    cleaned = f"regexp_replace({address}, r'{_BLOCK_PATTERN}|{_ADDRESS_STOPWORD_PATTERN}', ',')"
    return records.selectExpr(
        "*",
        rf"nullif(replace(regexp_extract({cleaned}, r'\p{{L}}[\p{{L}} .]*+', 0), ' '), '') AS street",
        rf"double(try_cast(regexp_extract({cleaned}, '[0-9]++', 0) AS INT)) AS house",
        rf"nullif(regexp_extract({address}, r'{_BLOCK_PATTERN}', 2), '') AS block",
    )


def estimate_positions(records: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``est_lon`` and ``est_lat``, which are null for a village without training records."""

    def build_lookup(name: str, keys: list[str], *aggregates: str) -> DataFrame:
        fields = ", ".join(
            template.format(axis) for template in aggregates for axis in _AXES
        )
        valid_df = train_df.dropna(subset=[*AREA_CODES, *keys])
        return valid_df.groupBy(*AREA_CODES, *keys).agg(
            F.expr(f"struct({fields}) AS {name}")
        )

    mean = "avg({0}) AS {0}"
    linear_fit = (
        "regr_slope({0}, house) AS {0}_slope",
        "regr_intercept({0}, house) AS {0}_start",
    )
    levels = (
        ("by_street", ["street"], mean, *linear_fit),
        ("by_block", ["block"], mean),
        ("by_village", [], mean, "min({0}) AS {0}_min", "max({0}) AS {0}_max"),
    )
    for name, keys, *aggregates in levels:
        records = join_lookup(
            records, build_lookup(name, keys, *aggregates), [*AREA_CODES, *keys]
        )
    # A regression on few houses is unstable, so clamp estimates to the village's bounding box.
    estimate_sql = """least(by_village.{0}_max, greatest(by_village.{0}_min, coalesce(
        by_street.{0}_start + by_street.{0}_slope * house,
        by_street.{0}, by_block.{0}, by_village.{0})))"""
    estimate_columns = {
        f"est_{axis}": F.expr(estimate_sql.format(axis)) for axis in _AXES
    }
    return records.withColumns(estimate_columns).drop(*(level[0] for level in levels))


def geocode(
    register: DataFrame, boundaries: BoundaryMap
) -> tuple[DataFrame, float | None]:
    """Return a position estimate for every record and the median holdout error in degrees."""
    confirmed = compare_declared_areas(register, boundaries).filter(
        "agreement = 'village'"
    )
    addresses = with_address_parts(register).select(
        "record_no", *AREA_CODES, "street", "house", "block"
    )
    labelled = addresses.join(
        confirmed.select("record_no", *_AXES), "record_no", "left"
    )
    records = checkpoint(with_subset(labelled, "lon IS NOT NULL"))
    estimates = checkpoint(
        estimate_positions(records, records.filter(IS_TRAINING)).selectExpr(
            "record_no",
            "subset",
            "est_lon",
            "est_lat",
            "hypot(est_lon - lon, est_lat - lat) AS error",
        )
    )
    median_error = (
        estimates.filter(IS_HELD_OUT)
        .selectExpr("approx_percentile(error, 0.5)")
        .first()[0]
    )
    log.info("geocoding: median error of %s degrees on held-out records", median_error)
    return estimates.drop("error"), median_error

"""Queries for the anomaly dashboards.

A *selection* filters on any of the regency, district, village and officer facets; null matches all
values. Most functions evaluate a whole table of selections (``selection_id`` and the facets) in
one pass. ``weight`` is a SQL expression for the number of anomalies per row and defaults to 1.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinproof.functions.coordinates import (
    HAS_POSITION,
    mercator_x_sql,
    mercator_y_sql,
    with_position,
)
from pinproof.functions.text import default_if_blank
from pinproof.operators.ordering import with_sequence
from pinproof.storage.clustering import Clustering
from pinproof.storage.scratch import checkpoint
from pinproof.vocabulary import AREA_NAMES, FACETS, FLAG, IS_OUTSIDE, UNKNOWN_REGENCY

# Columns of the recap table and the marker pop-up, in display order.
RECAP_COLUMNS = (
    *AREA_NAMES,
    "idsbr",
    "latitude_gc",
    "longitude_gc",
    "gc_username",
    FLAG,
)
POPUP_COLUMNS = ("nama_usaha", "idsbr", "gc_username", FLAG)
# Cluster the flagged table so that anomaly selections benefit from data skipping.
FLAG_AREA_CLUSTERING = Clustering(order=(FLAG, *AREA_NAMES), scattered=("gc_username",))
# Above this many selections, a pushdown filter is likely to cost more than it saves.
_SELECTIONS_PER_FILTER = 64


def filter_by_selection(rows: DataFrame, **selection: str | None) -> DataFrame:
    """Filter rows by a single selection, such as ``nmkab="KOTA A"``, with predicate pushdown."""
    return rows.filter(_build_selection_predicate(selection))


def prefilter_by_selections(
    rows: DataFrame, selections: DataFrame, facets: Sequence[str] = FACETS
) -> DataFrame:
    """Return a superset of the rows matching any selection, using predicate pushdown.

    A join cannot skip row groups, so call this before ``match_selections`` on a stored table.
    """
    distinct_selections = (
        selections.select(*facets).distinct().take(_SELECTIONS_PER_FILTER + 1)
    )
    if len(distinct_selections) > _SELECTIONS_PER_FILTER:
        return rows
    predicates = (
        _build_selection_predicate(row.asDict()) for row in distinct_selections
    )
    return rows.filter(reduce(operator.or_, predicates, F.lit(False)))


def _build_selection_predicate(selection: dict[str, str | None]) -> Column:
    predicates = (
        F.col(facet) == value for facet, value in selection.items() if value is not None
    )
    return reduce(operator.and_, predicates, F.lit(True))


def _explode_facet_subsets(
    rows: DataFrame, facets: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return the rows exploded by facet subset, and a subset-membership predicate per facet."""
    in_subset = {
        name: f"(facets_set & {1 << bit}) > 0"
        for bit, name in enumerate(reversed(facets))
    }
    subsets_sql = f"explode(sequence(0, {(1 << len(facets)) - 1})) AS facets_set"
    return rows.selectExpr("*", subsets_sql), in_subset


def match_selections(
    rows: DataFrame, selections: DataFrame, facets: Sequence[str] = FACETS
) -> DataFrame:
    """Join each row to the selections that it matches on ``facets``; other facets are ignored.

    A row matches exactly the selections that set a subset of its non-null facet values. Generating
    a join key for each of these few subsets replaces a cross join with an equi-join.
    """
    exploded, in_subset = _explode_facet_subsets(rows, facets)
    key_fields = ", ".join(
        f"IF({in_subset[name]}, {name}, NULL) AS {name}" for name in facets
    )
    keyed_rows = (
        exploded.filter(
            " AND ".join(
                f"NOT ({in_subset[name]} AND {name} IS NULL)" for name in facets
            )
        )
        .withColumn("_choice", F.expr(f"struct({key_fields})"))
        .drop("facets_set")
    )
    keyed_selections = selections.withColumn(
        "_choice", F.expr(f"struct({', '.join(facets)})")
    ).drop(*FACETS)
    return keyed_rows.join(keyed_selections, "_choice").drop("_choice")


def count_by_regency(rows: DataFrame, *group_cols: str, weight: str = "1") -> DataFrame:
    """Count ``points`` per ``regency_label``, grouping rows with no regency name together."""
    label = default_if_blank("nmkab", UNKNOWN_REGENCY).alias("regency_label")
    return rows.groupBy(*group_cols, label).agg(F.expr(f"sum({weight}) AS points"))


def rank_regencies(
    points: DataFrame, selections: DataFrame, weight: str = "1"
) -> DataFrame:
    """Rank regencies by descending count within each selection, with the total at ``place`` 0."""
    counts = points.groupBy(*FACETS).agg(F.expr(f"sum({weight}) AS size"))
    total_rows = selections.selectExpr(
        "selection_id", "string(NULL) AS regency_label", "0L AS points"
    )
    order_by = "regency_label IS NOT NULL, points DESC, regency_label"
    total_sql = "sum(points) OVER (PARTITION BY selection_id)"
    return (
        count_by_regency(
            match_selections(counts, selections), "selection_id", weight="size"
        )
        .unionByName(total_rows)
        .selectExpr(
            "selection_id",
            f"row_number() OVER (PARTITION BY selection_id ORDER BY {order_by}) - 1 AS place",
            "regency_label",
            f"IF(regency_label IS NULL, {total_sql}, points) AS points",
        )
    )


def recap(
    anomalies: DataFrame,
    selections: DataFrame,
    facets: Sequence[str] = FACETS,
    placeholder: str | None = None,
) -> DataFrame:
    """Build the recap table for each selection, filling blanks with ``placeholder`` if given."""
    output_cols = (
        name if placeholder is None else default_if_blank(name, placeholder).alias(name)
        for name in RECAP_COLUMNS
    )
    matched = match_selections(anomalies.select(*RECAP_COLUMNS), selections, facets)
    return matched.select("selection_id", *output_cols)


def markers(points: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the marker coordinates and pop-up details for each selection."""
    return match_selections(points, selections).select(
        "selection_id", "record_no", "lon", "lat", *POPUP_COLUMNS
    )


def get_facet_options(anomalies: DataFrame, drop_blank: bool = True) -> DataFrame:
    """Return each facet's sorted options. ``on_map`` marks those with a mappable anomaly.

    Nulls are always excluded; empty strings are excluded when ``drop_blank`` is true.
    """
    options = (
        with_position(anomalies)
        .selectExpr(*FACETS, f"{HAS_POSITION} AS located")
        .unpivot("located", list(FACETS), "facet", "choice")
        .filter("choice != ''" if drop_blank else "choice IS NOT NULL")
        .groupBy("facet", "choice")
        .agg(F.expr("bool_or(located) AS on_map"))
    )
    ranked = with_sequence(checkpoint(options), ["facet"], ["choice"])
    return ranked.select("facet", "choice", "place", "on_map")


def get_selection_options(points: DataFrame, **selection: str | None) -> DataFrame:
    """Return the four filter lists for one selection, as sorted ``choice`` values per ``facet``."""
    parent_facets = {
        facet: AREA_NAMES[:level] for level, facet in enumerate(AREA_NAMES)
    }
    option_cols = (
        F.when(
            _build_selection_predicate(
                {n: selection.get(n) for n in parent_facets.get(facet, ())}
            ),
            F.col(facet),
        )
        for facet in FACETS
    )
    unpivoted = (
        points.select(*option_cols)
        .toDF(*FACETS)
        .unpivot([], list(FACETS), "facet", "choice")
    )
    options = checkpoint(unpivoted.filter("choice != ''").distinct())
    return with_sequence(options, ["facet"], ["choice"]).select(
        "facet", "place", "choice"
    )


def get_cascading_options(points: DataFrame, selections: DataFrame) -> DataFrame:
    """Return each selection's district and village options, filtered by their parent facets."""
    options = checkpoint(_get_cascading_option_rows(points, selections))
    ranked = with_sequence(options, ["selection_id", "facet"], ["choice"])
    return ranked.select("selection_id", "facet", "choice", "place")


def _get_cascading_option_rows(points: DataFrame, selections: DataFrame) -> DataFrame:
    parent_filters = selections.selectExpr(
        "selection_id",
        "nmkab",
        "stack(2, 'nmkec', NULL, 'nmdesa', nmkec) AS (facet, nmkec)",
    )
    return (
        match_selections(
            points.select(*AREA_NAMES).distinct(), parent_filters, ("nmkab", "nmkec")
        )
        .selectExpr(
            "selection_id", "facet", "IF(facet = 'nmkec', nmkec, nmdesa) AS choice"
        )
        .filter("choice != ''")
        .distinct()
    )


def resolve_selections(points: DataFrame, selections: DataFrame) -> DataFrame:
    """Reset the district, then the village, if it is not a valid option under its parent facets."""
    lookups = selections.selectExpr(
        "selection_id",
        "nmkab",
        """stack(3, 'district', nmkec, NULL, 'village in district', nmkec, nmdesa,
                    'village in regency', NULL, nmdesa) AS (question, nmkec, nmdesa)""",
    )
    matched_lookups = (
        match_selections(points.select(*AREA_NAMES).distinct(), lookups, AREA_NAMES)
        .groupBy("selection_id")
        .agg(F.expr("collect_set(question) AS offered"))
    )
    village_lookup_sql = (
        "IF(district IS NULL, 'village in regency', 'village in district')"
    )
    return (
        selections.join(matched_lookups, "selection_id", "left")
        .selectExpr(
            "*",
            "IF(array_contains(offered, 'district'), nullif(nmkec, ''), NULL) AS district",
            f"IF(array_contains(offered, {village_lookup_sql}), nullif(nmdesa, ''), NULL) AS village",
        )
        .withColumn(
            "was_reset", F.expr("NOT (district <=> nmkec AND village <=> nmdesa)")
        )
        .selectExpr(
            "selection_id",
            "nmkab",
            "district AS nmkec",
            "village AS nmdesa",
            "gc_username",
            "was_reset",
        )
    )


def extent(points: DataFrame, *group_cols: str, weight: str = "1") -> DataFrame:
    """Compute the count and bounding box of ``points``, overall or per group."""
    return points.groupBy(*group_cols).agg(
        F.expr(f"coalesce(sum({weight}), 0) AS points"),
        F.expr("min(lon) AS west"),
        F.expr("min(lat) AS south"),
        F.expr("max(lon) AS east"),
        F.expr("max(lat) AS north"),
    )


def compute_selection_extents(
    points: DataFrame, selections: DataFrame, weight: str = "1"
) -> DataFrame:
    """Compute each selection's zoom bounds; null with no points or no facet set (default view)."""
    return merge_group_extents(extent(points, *FACETS, weight=weight), selections)


def merge_group_extents(group_extents: DataFrame, selections: DataFrame) -> DataFrame:
    """Like ``compute_selection_extents``, from a precomputed ``extent`` per facet combination."""
    bound_aggs = {"west": "min", "south": "min", "east": "max", "north": "max"}
    bounding_boxes = (
        match_selections(group_extents, selections)
        .groupBy("selection_id")
        .agg(
            F.expr("sum(points) AS points"),
            *(
                F.expr(f"{agg_func}({bound}) AS {bound}")
                for bound, agg_func in bound_aggs.items()
            ),
        )
    )
    is_unfiltered = f"coalesce({', '.join(FACETS)}) IS NULL"
    return selections.join(bounding_boxes, "selection_id", "left").selectExpr(
        "selection_id",
        "coalesce(points, 0) AS points",
        *(f"IF({is_unfiltered}, NULL, {bound}) AS {bound}" for bound in bound_aggs),
    )


def summarise_selections(group_extents: DataFrame, selections: DataFrame) -> DataFrame:
    """Return one summary row per selection, given the ``extent`` of each facet combination.

    Each row has the ``points`` count, the ``top_regency`` by count, the number of options for
    ``districts`` and ``villages``, and the bounding box to zoom to.
    """
    top_regencies = rank_regencies(group_extents, selections, weight="points").filter(
        "place = 1"
    )
    grouped_options = _get_cascading_option_rows(group_extents, selections).groupBy(
        "selection_id"
    )
    option_counts = grouped_options.agg(
        F.expr("count_if(facet = 'nmkec') AS districts"),
        F.expr("count_if(facet = 'nmdesa') AS villages"),
    )
    return (
        merge_group_extents(group_extents, selections)
        .join(
            top_regencies.select("selection_id", "regency_label"),
            "selection_id",
            "left",
        )
        .join(option_counts, "selection_id", "left")
        .fillna(0, ["districts", "villages"])
        .selectExpr(
            *(
                "selection_id",
                "points",
                "regency_label AS top_regency",
                "districts",
                "villages",
            ),
            *("west", "south", "east", "north"),
        )
    )


def build_facet_cube(anomalies: DataFrame, weight: str = "1") -> DataFrame:
    """Count anomalies for every subset of the facets; ``facets_set`` is the subset's bitmask."""
    base_counts = (
        with_position(anomalies)
        .groupBy(*FACETS)
        .agg(
            F.expr(f"sum({weight}) AS anomalies"),
            F.expr(f"sum(IF({HAS_POSITION}, {weight}, 0)) AS mappable"),
        )
    )
    exploded, in_subset = _explode_facet_subsets(base_counts, FACETS)
    # Unlike Spark's cube, this keeps a grand total when there are no anomalies.
    zero_total = anomalies.sparkSession.sql(
        "SELECT 0 AS facets_set, 0L AS anomalies, 0L AS mappable"
    )
    return (
        exploded.withColumns(
            {name: F.expr(f"IF({in_subset[name]}, {name}, NULL)") for name in FACETS}
        )
        .unionByName(zero_total, allowMissingColumns=True)
        .groupBy("facets_set", *FACETS)
        .agg(F.expr("sum(anomalies) AS anomalies"), F.expr("sum(mappable) AS mappable"))
    )


def count_by_tile(
    points: DataFrame, weight: str = "1", min_zoom: int = 8, max_zoom: int = 14
) -> DataFrame:
    """Compute counts and mean position per Web Mercator tile, rolled up from ``max_zoom``."""
    max_zoom_tiles = (
        points.filter("lon >= -180 AND lon < 180 AND abs(lat) <= 85")
        .groupBy(
            F.expr(f"int(floor({1 << max_zoom} * {mercator_x_sql('lon')})) AS x"),
            F.expr(f"int(floor({1 << max_zoom} * {mercator_y_sql('lat')})) AS y"),
        )
        .agg(
            F.expr(f"sum({weight}) AS size"),
            F.expr(f"sum(IF({IS_OUTSIDE}, {weight}, 0)) AS outside"),
            F.expr(f"sum({weight} * lon) AS lon_sum"),
            F.expr(f"sum({weight} * lat) AS lat_sum"),
        )
    )
    return (
        max_zoom_tiles.selectExpr(
            "*", f"explode(sequence({min_zoom}, {max_zoom})) AS zoom"
        )
        .groupBy(
            "zoom",
            F.expr(f"shiftright(x, {max_zoom} - zoom) AS tile_x"),
            F.expr(f"shiftright(y, {max_zoom} - zoom) AS tile_y"),
        )
        .agg(
            F.expr("sum(size) AS points"),
            F.expr("sum(outside) AS outside"),
            F.expr("sum(lon_sum) / sum(size) AS mean_lon"),
            F.expr("sum(lat_sum) / sum(size) AS mean_lat"),
        )
    )

"""Spherical distance joins that stay exact under heavy spatial skew.

Positions are converted to 3D Cartesian coordinates in metres and joined on a grid of cubes, so the
poles and the antimeridian need no special handling. Euclidean distances only prune candidate
pairs; matches are always decided by great-circle distance.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.functions.coordinates import EARTH_RADIUS_M, great_circle_distance_sql
from pinproof.operators.relational import join_lookup
from pinproof.storage.scratch import store

_AXES = "xyz"
# Cubes with at most this many rows are compared pairwise.
_CROWD = 128
_SPLIT_FACTOR = 4
_MIN_CUBE_SIDE_M = 1e-3
# Keep rows up to this far beyond the k-th nearest neighbour, so callers can break ties.
_TOLERANCE_M = 2e-3
_BBOX_AGGREGATES = [
    f"{bound}({axis}) AS {bound}_{axis}" for axis in _AXES for bound in ("min", "max")
]


class SimilarityRule(NamedTuple):
    """SQL expression builders that define when two labels are similar.

    ``test`` builds the match predicate for two labels. ``signatures`` builds an array of numeric
    blocking keys for one label; similar labels must share at least one key.
    """

    test: Callable[[str, str], str]
    signatures: Callable[[str], str]


def with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Add Cartesian ``x``, ``y`` and ``z`` columns computed from ``lon`` and ``lat``."""
    parallel_radius_sql = f"{EARTH_RADIUS_M}D * cos(radians(lat))"
    return df.withColumns(
        {
            "x": F.expr(f"{parallel_radius_sql} * cos(radians(lon))"),
            "y": F.expr(f"{parallel_radius_sql} * sin(radians(lon))"),
            "z": F.expr(f"{EARTH_RADIUS_M}D * sin(radians(lat))"),
        }
    )


def _cube_sql(side_m: float, *keys: str) -> str:
    return f"struct({', '.join([*(f'floor({axis} / {side_m}D) AS cube_{axis}' for axis in _AXES), *keys])})"


def clique_cell_sql(radius_m: float, *keys: str) -> str:
    """Build SQL for the cube at ``x``, ``y``, ``z`` in which any two points are within the radius."""
    return _cube_sql(0.999 * radius_m / math.sqrt(3), *keys)


def _explode_probe_cubes(
    df: DataFrame, low: str, high: str, side_m: float, *keys: str
) -> DataFrame:
    """Explode to one row per ``cube`` between two SQL bounds, where '{}' is the axis placeholder."""
    for axis in _AXES:
        first, last = (
            f"floor(({bound.format(axis)}) / {side_m}D)" for bound in (low, high)
        )
        df = df.selectExpr("*", f"explode(sequence({first}, {last})) AS cube_{axis}")
    index_columns = [f"cube_{axis}" for axis in _AXES]
    return df.selectExpr(
        "*", f"struct({', '.join([*index_columns, *keys])}) AS cube"
    ).drop(*index_columns)


def _euclidean_norm_sql(axis_template: str) -> str:
    return (
        f"sqrt({' + '.join(f'pow({axis_template.format(axis)}, 2)' for axis in _AXES)})"
    )


def find_nearest_candidates(
    targets: DataFrame,
    candidates: DataFrame,
    radius_m: float,
    k: int,
    on: Sequence[str] = (),
    crowd: int = _CROWD,
) -> DataFrame:
    """Return pairs within the radius that include each target's ``k`` nearest candidates.

    The result has the target columns, the candidate columns prefixed with ``match_``, and
    ``distance_m``. ``on`` lists additional join keys. Targets must be distinct, and ``candidates``
    should have at most ``k`` rows per position.

    Dense cubes are subdivided rather than compared pairwise. Each target searches only the
    subcubes that could be closer than the best one known to contain at least ``k`` rows.
    """
    side_m = 2 * (radius_m + _TOLERANCE_M)
    match_columns = [f"{name} AS match_{name}" for name in candidates.columns]
    probes = with_cartesian_coordinates(targets).withColumn("reach", F.lit(side_m / 2))
    probes = _explode_probe_cubes(probes, "{} - reach", "{} + reach", side_m, *on)
    # Force a sort-merge join: Spark's size estimate ignores the explode and could pick a broadcast.
    probes = probes.hint("merge")
    candidates = store(with_cartesian_coordinates(candidates)).table
    pairs = []
    while True:
        binned = candidates.withColumn("cube", F.expr(_cube_sql(side_m, *on)))
        dense_cubes = store(
            binned.groupBy("cube").count().filter(f"count > {crowd}").select("cube")
        )
        if not dense_cubes.rows or side_m < _MIN_CUBE_SIDE_M:
            pairs.append(probes.join(binned.selectExpr("cube", *match_columns), "cube"))
            break
        sparse_candidates = join_lookup(binned, dense_cubes.table, ["cube"], "anti")
        pairs.append(
            probes.join(sparse_candidates.selectExpr("cube", *match_columns), "cube")
        )
        candidates = store(
            join_lookup(binned, dense_cubes.table, ["cube"], "semi")
        ).table
        side_m /= _SPLIT_FACTOR
        probes = store(
            _prune_search_cubes(probes, candidates, _cube_sql(side_m, *on), k)
        ).table
    return (
        reduce(DataFrame.unionByName, pairs)
        .drop("cube", "reach", *_AXES)
        .withColumn("distance_m", F.expr(great_circle_distance_sql("match_")))
        .filter(f"distance_m <= {radius_m}D")
    )


def _prune_search_cubes(
    probes: DataFrame, candidates: DataFrame, subcube_sql: str, k: int
) -> DataFrame:
    target_columns = [name for name in probes.columns if name not in ("cube", "reach")]
    bboxes = candidates.groupBy("cube", F.expr(f"{subcube_sql} AS smaller")).agg(
        *map(F.expr, ["count(*) AS size", *_BBOX_AGGREGATES])
    )
    min_distance_sql = _euclidean_norm_sql("greatest(0D, min_{0} - {0}, {0} - max_{0})")
    max_distance_sql = _euclidean_norm_sql("greatest(max_{0} - {0}, {0} - min_{0})")
    upper_bound_sql = f"min(IF(size >= {k}, {max_distance_sql}, NULL)) OVER (PARTITION BY {', '.join(target_columns)})"
    return (
        join_lookup(probes, bboxes, ["cube"], "inner")
        .withColumn("nearest", F.expr(min_distance_sql))
        .filter("nearest <= reach")
        .withColumn(
            "reach", F.expr(f"least(reach, {upper_bound_sql} + {_TOLERANCE_M}D)")
        )
        .filter("nearest <= reach")
        .selectExpr(*target_columns, "reach", "smaller AS cube")
    )


def proximity_links(
    sites: DataFrame,
    radius_m: float,
    similarity: SimilarityRule | None = None,
    crowd: int = _CROWD,
) -> DataFrame:
    """Return links (``src``, ``dst``) with the same connectivity as all pairs within the radius.

    Sites have a unique ``id``, ``lon`` and ``lat``. If ``similarity`` is given, they also have a
    ``label``, and only sites with similar labels are paired. Sites must be distinct on the columns
    other than ``id``.

    Sites with the same label in the same small cube form a clique and are linked to its
    representative, the site with the lowest id. Two cliques need at most one link, which comparing
    their representatives is usually enough to determine.
    """
    binned = with_cartesian_coordinates(
        sites if similarity else sites.withColumn("label", F.lit(""))
    )
    binned = binned.withColumn("clump", F.expr(clique_cell_sql(radius_m, "label")))
    representative_aggs = [
        "min(id) AS id",
        "min_by(lon, id) AS lon",
        "min_by(lat, id) AS lat",
    ]
    cliques = store(
        binned.groupBy("clump", "label").agg(
            *map(F.expr, [*representative_aggs, "count(*) AS size", *_BBOX_AGGREGATES])
        )
    ).table
    members = join_lookup(binned, cliques.selectExpr("clump", "id AS first"), ["clump"])

    pairs = store(
        _find_candidate_cell_pairs(cliques.drop("clump"), radius_m, similarity, crowd)
    ).table
    links = members.selectExpr("id AS src", "first AS dst").union(
        pairs.filter("settled").drop("settled")
    )
    unresolved_pairs = pairs.filter("NOT settled")
    if unresolved_pairs.isEmpty():
        return links
    targets = join_lookup(
        members.selectExpr("first AS src", "lon", "lat"),
        unresolved_pairs,
        ["src"],
        "inner",
    )
    candidates = join_lookup(
        members.selectExpr("first AS dst", "lon", "lat"),
        unresolved_pairs,
        ["dst"],
        "semi",
    )
    matches = find_nearest_candidates(
        targets, candidates, radius_m, 1, on=["dst"], crowd=crowd
    )
    return links.union(matches.select("src", "dst"))


def _find_candidate_cell_pairs(
    cliques: DataFrame, radius_m: float, similarity: SimilarityRule | None, crowd: int
) -> DataFrame:
    """Return the clique pairs that may be linked, flagging confirmed links as ``settled``."""
    # A clique is narrower than the radius, which bounds where a neighbour's minimum corner can lie.
    side_m = 4 * radius_m
    binned = _explode_probe_cubes(cliques, "min_{}", "min_{}", side_m)
    probes = _explode_probe_cubes(
        cliques, f"min_{{}} - {2 * radius_m}D", f"max_{{}} + {radius_m}D", side_m
    )
    join_keys, is_similar = ["cube"], "true"
    if similarity:
        # Without labels, geometry limits the number of cliques per cube. With labels, dense cubes
        # use signatures as blocking keys, pairing only the cliques that share one.
        is_similar = similarity.test("a.label", "b.label")
        dense_cubes = store(binned.groupBy("cube").count().filter(f"count > {crowd}"))
        if dense_cubes.rows:
            signatures_sql = (
                f"IF(count IS NULL, array(0L), {similarity.signatures('label')})"
            )
            binned, probes = (
                join_lookup(df, dense_cubes.table, ["cube"]).selectExpr(
                    "* EXCEPT (count)", f"explode({signatures_sql}) AS signature"
                )
                for df in (binned, probes)
            )
            join_keys.append("signature")
    bbox_distance_sql = _euclidean_norm_sql(
        "greatest(0D, a.min_{0} - b.max_{0}, b.min_{0} - a.max_{0})"
    )
    return (
        probes.alias("a")
        .join(binned.alias("b").hint("merge"), join_keys)
        .filter(
            f"a.id < b.id AND {bbox_distance_sql} <= {radius_m + _TOLERANCE_M}D AND {is_similar}"
        )
        .withColumn(
            "settled", F.expr(f"{great_circle_distance_sql('a.', 'b.')} <= {radius_m}D")
        )
        .filter("settled OR a.size > 1 OR b.size > 1")
        .selectExpr("a.id AS src", "b.id AS dst", "settled")
        .distinct()
    )

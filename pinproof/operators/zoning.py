"""K-means within groups, where the number of clusters scales with group size.

Comparing every point with every centre would be quadratic. Each group is therefore partitioned
into rectangular blocks of bounded size, each block is clustered in one task, and Lloyd iterations
over neighbouring zones then reassign the points along block boundaries.
"""

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.operators.ordering import with_sequence
from pinproof.operators.relational import join_lookup
from pinproof.storage.scratch import release, store

_BLOCK_ZONES = 256
# A clustering has converged once at most this fraction of its points has a nearer centre.
_CONVERGENCE_FRACTION = 0.008


def build_compact_zones(
    points: DataFrame, zone_size: int, zones_per_block: int = _BLOCK_ZONES
) -> DataFrame:
    """Cluster the points (``id``, ``area``, ``lon``, ``lat``) of each area into compact zones.

    An area of n points gets at most ceil(n / ``zone_size``) zones. Returns ``id``, ``area``,
    ``zone`` (1-based) and the zone's centroid, ``centre_lon`` and ``centre_lat``. The result is
    never less compact than equal-count strips ordered from west to east.
    """
    with_strips = store(
        with_sequence(points, ["area"], ["lon", "id"]).selectExpr(
            *points.columns,
            f"(group_size - 1) DIV {zone_size} + 1 AS zones",
            "(CAST(place - 1 AS DECIMAL(18)) * zones) DIV group_size AS strip",
        )
    ).table
    clustered = store(_cluster_blocks(_tile_strips(with_strips, zones_per_block))).table
    assignments, centres = _reassign_until_converged(_select_best_clustering(clustered))
    renumbered = join_lookup(
        assignments, with_sequence(centres, ["area"], ["zone"]), ["area", "zone"]
    )
    return renumbered.selectExpr(
        "id", "area", "place AS zone", "centre_lon", "centre_lat"
    )


def _tile_strips(points: DataFrame, zones_per_block: int) -> DataFrame:
    """Group strips into lanes, then assign each lane's zones and blocks from south to north."""
    lanes = points.selectExpr(
        "*",
        f"ceil(sqrt(zones / {zones_per_block})) * {zones_per_block} AS width",
        "strip - strip % width AS lane",
    )
    return with_sequence(lanes, ["area", "lane"], ["lat", "lon", "id"]).selectExpr(
        "*",
        "lane + (place - 1) * least(width, zones - lane) DIV group_size AS zone",
        f"zone DIV {zones_per_block} AS block",
    )


def _cluster_blocks(points: DataFrame) -> DataFrame:
    input_df = points.select("id", "area", "lon", "lat", "strip", "zone", "block")
    schema = input_df.drop("block").schema.toNullable()
    return input_df.groupBy("area", "block").applyInArrow(_cluster_block, schema)


def _cluster_block(block: pa.Table) -> pa.Table:
    positions = block["lon"].to_numpy() + 1j * block["lat"].to_numpy()
    # Sort by ID so that the result does not depend on row order after the shuffle.
    order = np.argsort(block["id"].to_numpy())
    block, positions = block.take(order), positions[order]
    zones, input_labels = np.unique(block["zone"].to_numpy(), return_inverse=True)
    initial_labels = min(
        _divided(positions, len(zones)),
        input_labels,
        key=lambda labels: _compute_inertia(positions, labels),
    )
    labels = _lloyd(positions, initial_labels)
    return block.drop_columns(["zone", "block"]).append_column("zone", [zones[labels]])


def _compute_centroids(positions: np.ndarray, labels: np.ndarray) -> np.ndarray:
    anchors = np.empty(labels.max() + 1, dtype=complex)
    anchors[labels] = positions
    offsets = positions - anchors[labels]
    sums = np.bincount(labels, offsets.real) + 1j * np.bincount(labels, offsets.imag)
    return anchors + sums / np.bincount(labels)


def _compute_inertia(positions: np.ndarray, labels: np.ndarray) -> float:
    return float(
        (np.abs(positions - _compute_centroids(positions, labels)[labels]) ** 2).sum()
    )


def _divided(positions: np.ndarray, max_zones: int) -> np.ndarray:
    """Seed labels by repeatedly bisecting the highest-inertia zone on its highest-variance axis."""
    labels = np.zeros(len(positions), dtype=int)
    heap = [(0.0, 0, np.arange(len(positions)))]
    num_zones = 1
    while heap and num_zones < max_zones:
        _, label, members = heapq.heappop(heap)
        offsets = positions[members] - positions[members].mean()
        above_mean = max(offsets.real, offsets.imag, key=np.var) > 0
        if above_mean.any() and not above_mean.all():
            for child_label, indices in (
                (label, members[~above_mean]),
                (num_zones, members[above_mean]),
            ):
                labels[indices] = child_label
                heapq.heappush(
                    heap,
                    (-len(indices) * positions[indices].var(), child_label, indices),
                )
            num_zones += 1
    return labels


def _lloyd(positions: np.ndarray, labels: np.ndarray) -> np.ndarray:
    point_idx = np.arange(len(positions))
    while True:
        centres = _compute_centroids(positions, labels)
        distances = np.subtract.outer(positions.real, centres.real) ** 2
        distances += np.subtract.outer(positions.imag, centres.imag) ** 2
        nearest = distances.argmin(axis=1)
        has_nearer_centre = (
            distances[point_idx, nearest] < distances[point_idx, labels] - 1e-24
        )
        if has_nearer_centre.mean() <= _CONVERGENCE_FRACTION / 4:
            return labels
        labels = np.unique(
            np.where(has_nearer_centre, nearest, labels), return_inverse=True
        )[1]


def _select_best_clustering(points: DataFrame) -> DataFrame:
    """Select the block clustering or the strips for each area, whichever has lower inertia."""
    strategy_by_area = (
        points.selectExpr(
            "area", "lon", "lat", "stack(2, 1, zone, -1, strip) AS (side, label)"
        )
        .groupBy("area", "side", "label")
        .agg(F.expr("count(*) * (var_pop(lon) + var_pop(lat)) AS scatter"))
        .groupBy("area")
        .agg(F.expr("sum(side * scatter) > 0 AS use_strips"))
    )
    return join_lookup(points, strategy_by_area, ["area"]).selectExpr(
        "id", "area", "lon", "lat", "IF(use_strips, strip, zone) AS zone"
    )


def _compute_zone_centres(points: DataFrame) -> DataFrame:
    return points.groupBy("area", "zone").agg(
        F.expr("least(max(lon), greatest(min(lon), avg(lon))) AS centre_lon"),
        F.expr("least(max(lat), greatest(min(lat), avg(lat))) AS centre_lat"),
        F.expr("hypot(max(lon) - min(lon), max(lat) - min(lat)) AS diameter"),
    )


def _find_candidate_centres(centres: DataFrame) -> DataFrame:
    """For each zone, return the centres that could be nearest to its points, including its own.

    Each zone searches a grid scaled to its diameter. Centres are indexed in every grid in use.
    """
    query_zones = centres.filter("diameter > 0").selectExpr(
        "*",
        "2 * diameter AS reach",
        "pow(4, ceil(log(4, greatest(reach, 1e-9)))) AS side",
    )
    cell_sizes = query_zones.groupBy("area").agg(F.expr("collect_set(side) AS sides"))
    by_position = centres.groupBy(
        "area", F.expr("centre_lon AS rival_lon"), F.expr("centre_lat AS rival_lat")
    )
    grid_index = (
        join_lookup(
            by_position.agg(F.expr("min(zone) AS rival")), cell_sizes, ["area"], "inner"
        )
        .selectExpr("* EXCEPT (sides)", "explode(sides) AS side")
        .selectExpr(
            "*",
            "floor(rival_lon / side) AS at_lon",
            "floor(rival_lat / side) AS at_lat",
        )
    )
    for axis in ("lon", "lat"):
        first, last = (f"floor((centre_{axis} {sign} reach) / side)" for sign in "-+")
        query_zones = query_zones.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS at_{axis}"
        )
    return (
        query_zones.join(grid_index, ["area", "side", "at_lon", "at_lat"])
        .filter("hypot(rival_lon - centre_lon, rival_lat - centre_lat) <= reach")
        .select(
            "area",
            "zone",
            "centre_lon",
            "centre_lat",
            "rival",
            "rival_lon",
            "rival_lat",
        )
    )


def _reassign_until_converged(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reassign points to their nearest centres until convergence; return the points and centres."""
    gain = "hypot(lon - centre_lon, lat - centre_lat) - hypot(lon - rival_lon, lat - rival_lat)"
    points = previous = store(points).table
    while True:
        centres = store(_compute_zone_centres(points)).table
        assignments = store(
            join_lookup(points, _find_candidate_centres(centres), ["area", "zone"])
            .groupBy("id", "area", "lon", "lat", "zone")
            .agg(
                F.expr(f"max_by(rival, {gain}) FILTER (WHERE {gain} > 1e-12) AS nearer")
            )
        ).table
        change_rates = assignments.groupBy("area").agg(
            F.expr("count(nearer) / count(*) AS share")
        )
        if change_rates.filter(f"share > {_CONVERGENCE_FRACTION}").isEmpty():
            release(assignments)
            return points, centres
        release(previous, centres)
        previous = assignments
        points = assignments.withColumn("zone", F.expr("coalesce(nearer, zone)")).drop(
            "nearer"
        )

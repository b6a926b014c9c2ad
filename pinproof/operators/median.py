"""Per-group geometric median: the point that minimises the mean planar distance to the rows."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.operators.relational import join_lookup
from pinproof.storage.scratch import release, store

_TOLERANCE = 5e-8
_MAX_CUTS = 600
_TASK_SITES = 100_000
# Probes lie at these fractions of the distance from a search region's centre to its boundary.
_PROBE_FRACTIONS = np.array([[0.03], [0.2], [0.55]])
_POSITIONS_TYPE = "ARRAY<ARRAY<DOUBLE>>"
# ``best`` holds the lowest mean distance so far, followed by the position that achieves it.
_SEARCH_SCHEMA = f"points BIGINT, best ARRAY<DOUBLE>, region {_POSITIONS_TYPE}, probes {_POSITIONS_TYPE}"


def geometric_medians(
    points: DataFrame, key: str, max_local_sites: int = _TASK_SITES
) -> DataFrame:
    """Return the number of ``points`` and their median (``centre_lon``, ``centre_lat``) per ``key``.

    A cutting-plane method guarantees that each centre's mean distance is within 5e-8 degrees of
    the optimum: the gradient at a probe point eliminates a half-plane. A group with up to
    ``max_local_sites`` distinct positions is solved in one task. For larger groups, the gradients
    are computed with a Spark aggregation.
    """
    sites = store(
        points.groupBy(key, "lon", "lat").agg(F.expr("count(*) AS weight"))
    ).table
    corner_aggs = ("min", "min"), ("max", "min"), ("max", "max"), ("min", "max")
    bbox_sql = ", ".join(
        f"array({lon_agg}(lon), {lat_agg}(lat))" for lon_agg, lat_agg in corner_aggs
    )
    large_groups = store(
        sites.groupBy(key)
        .agg(
            F.expr("count(*) AS sites"),
            F.expr("sum(weight) AS points"),
            F.expr("array(double('inf'), 0D, 0D) AS best"),
            F.expr(f"array({bbox_sql}) AS region"),
            F.expr("array(array(avg(lon), avg(lat))) AS probes"),
        )
        .filter(f"sites > {max_local_sites}")
        .drop("sites")
    )
    if not large_groups.rows:
        return _solve_locally(sites, key)
    local_medians = _solve_locally(
        join_lookup(sites, large_groups.table.select(key), [key], "anti"), key
    )
    return local_medians.union(_solve_distributed(sites, large_groups.table, key))


def _solve_distributed(
    sites: DataFrame, search_states: DataFrame, key: str
) -> DataFrame:
    """Find the medians by shrinking each group's search ``region`` until it is empty.

    The region bounds where a centre better than ``best`` could lie. Each iteration evaluates the
    mean distance and its gradient at a few dozen probe points in the region.
    """
    schema = f"{key} {dict(sites.dtypes)[key]}, {_SEARCH_SCHEMA}"

    def shrink_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            updated_rows = [
                row | _shrink_search_region(row) if row["cuts"] else row
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(
                updated_rows, batch.drop_columns("cuts").schema
            )

    previous_states = []
    for _ in range(_MAX_CUTS):
        probes = search_states.selectExpr(key, "points", "explode(probes) AS probe")
        if probes.isEmpty():
            return search_states.selectExpr(key, "points", "best[1]", "best[2]")
        cuts = (
            join_lookup(sites, probes, [key], "inner")
            .selectExpr("*", "probe[0] AS x", "probe[1] AS y")
            .selectExpr("*", "hypot(x - lon, y - lat) AS distance")
            .groupBy(key, "x", "y")
            .agg(
                F.expr("sum(weight / points * distance) AS mean"),
                F.expr(
                    "sum(weight / points * (x - lon) / greatest(distance, 1e-300)) AS slope_x"
                ),
                F.expr(
                    "sum(weight / points * (y - lat) / greatest(distance, 1e-300)) AS slope_y"
                ),
            )
            .groupBy(key)
            .agg(
                F.expr(
                    "sort_array(collect_list(array(mean, x, y, slope_x, slope_y))) AS cuts"
                )
            )
        )
        search_states = store(
            join_lookup(search_states, cuts, [key]).mapInArrow(shrink_regions, schema)
        ).table
        release(*previous_states)
        previous_states = [search_states]
    raise ArithmeticError(f"a median is still unproven after {_MAX_CUTS} passes")


def _shrink_search_region(state: dict) -> dict:
    """Clip the region to where the best mean could still improve by at least the tolerance."""
    best = min(state["best"], state["cuts"][0][:3])
    vertices = np.array([complex(*vertex) for vertex in state["region"]])
    for mean, x, y, slope_x, slope_y in state["cuts"]:
        linear_term = ((vertices - complex(x, y)) * complex(slope_x, -slope_y)).real
        excess = mean + linear_term - (best[0] - _TOLERANCE)
        crosses_cut = excess * np.roll(excess, -1) < 0
        fraction = excess / np.where(crosses_cut, excess - np.roll(excess, -1), np.inf)
        intersections = vertices + fraction * (np.roll(vertices, -1) - vertices)
        vertices = np.column_stack([vertices, intersections])[
            np.column_stack([excess <= 0, crosses_cut])
        ]

    probes = vertices
    if len(vertices):
        boundary_offsets = (
            np.concatenate([vertices, (vertices + np.roll(vertices, -1)) / 2])
            - vertices.mean()
        )
        probes = np.unique(
            vertices.mean() + np.append(_PROBE_FRACTIONS * boundary_offsets, 0)
        )
    region, probes = (
        np.column_stack([xy.real, xy.imag]).tolist() for xy in (vertices, probes)
    )
    return {"best": best, "region": region, "probes": probes}


def _solve_locally(sites: DataFrame, key: str) -> DataFrame:
    def compute_medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            lon, lat, weight = (
                field.to_numpy() for field in batch["sites"].flatten().flatten()
            )
            centres = _compute_ellipsoid_medians(
                batch["sites"].value_lengths().to_numpy(), lon + 1j * lat, weight
            )
            yield pa.record_batch(
                [batch[key], batch["points"], centres.real, centres.imag],
                [key, "points", "centre_lon", "centre_lat"],
            )

    groups = sites.groupBy(key).agg(
        F.expr("sum(weight) AS points"),
        F.expr("sort_array(collect_list(struct(lon, lat, weight))) AS sites"),
    )
    schema = f"{key} {dict(sites.dtypes)[key]}, points BIGINT, centre_lon DOUBLE, centre_lat DOUBLE"
    return groups.mapInArrow(compute_medians, schema)


def _compute_ellipsoid_medians(
    sizes: np.ndarray, positions: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run the ellipsoid method, vectorised over the groups of a batch.

    Positions are complex numbers. Unlike Weiszfeld's algorithm, this method does not stall on a
    data point, and it provides an error bound: the ellipse always contains the optimum, and each
    gradient eliminates half of it.
    """
    group_starts = np.cumsum(sizes) - sizes
    normalised_weights = weights / np.add.reduceat(weights, group_starts).repeat(sizes)
    centre = np.add.reduceat(normalised_weights * positions, group_starts)
    radius = np.maximum.reduceat(abs(positions - centre.repeat(sizes)), group_starts)
    axes = np.array([radius, 1j * radius])
    best_centre = centre.copy()
    upper_bound = np.full(len(sizes), np.inf)
    lower_bound = np.zeros(len(sizes))
    for _ in range(_MAX_CUTS):
        offset = centre.repeat(sizes) - positions
        distance = abs(offset)
        mean = np.add.reduceat(normalised_weights * distance, group_starts)
        gradient = np.add.reduceat(
            offset * (normalised_weights / np.maximum(distance, 1e-300)), group_starts
        )
        slopes = (axes * gradient.conj()).real
        max_improvement = np.hypot(*slopes)

        best_centre = np.where(mean < upper_bound, centre, best_centre)
        upper_bound = np.minimum(upper_bound, mean)
        lower_bound = np.maximum(lower_bound, mean - max_improvement)
        unconverged = upper_bound - lower_bound > _TOLERANCE
        if not unconverged.any():
            return best_centre
        direction = slopes[:, unconverged] / max_improvement[unconverged]
        step = (axes[:, unconverged] * direction).sum(axis=0)
        centre[unconverged] -= step / 3
        projection = step * direction
        axes[:, unconverged] = (
            2 / math.sqrt(3) * (axes[:, unconverged] - projection) + 2 / 3 * projection
        )
    raise ArithmeticError(f"a median is still unproven after {_MAX_CUTS} cuts")

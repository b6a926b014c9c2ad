"""Density-based clustering of geographic points (DBSCAN; Ester, Kriegel, Sander and Xu, KDD 1996)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.operators.components import with_component
from pinproof.operators.proximity import (
    clique_cell_sql,
    with_cartesian_coordinates,
    find_nearest_candidates,
    proximity_links,
)
from pinproof.operators.relational import join_lookup
from pinproof.storage.scratch import store


def find_dense_clusters(
    points: DataFrame, radius_m: float, min_points: int
) -> DataFrame:
    """Add ``point_type`` and ``cluster`` to points that have a unique ``id``, ``lon`` and ``lat``.

    A 'core' point has at least ``min_points`` within the radius, including itself. Connected core
    points form a cluster, labelled with their minimum id. A 'border' point takes the minimum
    cluster id among its core neighbours, and all other points are 'noise'.

    Full neighbour lists are never materialised. Points in a dense clique cell are core without a
    search; the others need only their nearest neighbours, which is exhaustive for non-core points.
    """
    points = store(points).table
    positions = with_cartesian_coordinates(
        points.groupBy("lon", "lat").agg(
            F.expr("min(id) AS id"), F.expr("count(*) AS weight")
        )
    ).selectExpr("id", "lon", "lat", "weight", f"{clique_cell_sql(radius_m)} AS clump")
    core_by_cell = positions.groupBy("clump").agg(
        F.expr(f"sum(weight) >= {min_points} AS is_core")
    )
    positions = store(
        join_lookup(positions, core_by_cell, ["clump"]).drop("clump")
    ).table

    neighbours = store(
        find_nearest_candidates(
            positions.filter("NOT is_core"), positions, radius_m, min_points
        ).selectExpr(
            "id", "lon", "lat", "match_id AS neighbour", "match_weight AS weight"
        )
    ).table
    core_by_neighbours = neighbours.groupBy("id", "lon", "lat").agg(
        F.expr(f"sum(weight) >= {min_points} AS is_core")
    )
    core_points = store(
        positions.drop("weight").unionByName(core_by_neighbours).filter("is_core")
    ).table
    core_points = with_component(
        core_points, "id", proximity_links(core_points, radius_m)
    )

    core_labels = core_points.selectExpr("id AS neighbour", "component")
    core_neighbours = join_lookup(neighbours, core_labels, ["neighbour"], "inner")
    memberships = (
        core_points.unionByName(core_neighbours, allowMissingColumns=True)
        .groupBy("lon", "lat")
        .agg(F.expr("max(is_core) AS is_core"), F.expr("min(component) AS cluster"))
    )
    point_type = "CASE WHEN is_core THEN 'core' WHEN cluster IS NULL THEN 'noise' ELSE 'border' END"
    classified = join_lookup(points, memberships, ["lon", "lat"]).withColumn(
        "point_type", F.expr(point_type)
    )
    return classified.drop("is_core")

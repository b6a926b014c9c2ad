"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the neighbour with the lowest hash, which shrinks the graph by
a constant factor regardless of its diameter. An iteration needs only an aggregation and two lookup
joins, so even a high-degree node with a third of all edges is not a bottleneck.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.operators.arrays import component_labels
from pinproof.operators.relational import join_lookup
from pinproof.storage.scratch import MaterializedTable, release, store

# 4 MB of edges: at or below this size, a single task is faster than further shuffles.
_LOCAL_SOLVE_MAX_LINKS = 250_000


def connected_components(
    edges: DataFrame, max_local_edges: int = _LOCAL_SOLVE_MAX_LINKS
) -> DataFrame:
    """Label each ``node`` in the edges (``src``, ``dst``) with its ``component`` (minimum id)."""
    graph = _build_simple_graph(edges)
    contractions = []
    while graph.rows > max_local_edges:
        contraction = store(
            graph.table.selectExpr("src", "dst", "explode(array(src, dst)) AS node")
            .selectExpr("node", "explode(array(src, dst)) AS other")
            .groupBy("node")
            .agg(
                F.expr(f"min_by(other, xxhash64({len(contractions)}, other)) AS merged")
            )
        ).table
        contractions.append(contraction)
        src_mapped = join_lookup(
            graph.table, contraction.toDF("src", "new_src"), ["src"]
        )
        remapped = join_lookup(src_mapped, contraction.toDF("dst", "new_dst"), ["dst"])
        previous_graph = graph
        graph = _build_simple_graph(
            remapped.selectExpr("new_src AS src", "new_dst AS dst")
        )
        release(previous_graph.table)

    labels = graph.table.coalesce(1).mapInArrow(
        _solve_components_locally, "node BIGINT, component BIGINT"
    )
    for contraction in reversed(contractions):
        parent_labels = store(labels).table.toDF("merged", "component")
        labels = join_lookup(contraction, parent_labels, ["merged"]).selectExpr(
            "node", "coalesce(component, merged) AS component"
        )
    labels = store(labels).table
    if not contractions:
        return labels
    min_nodes = labels.groupBy("component").agg(F.expr("min(node) AS lowest"))
    return join_lookup(labels, min_nodes, ["component"]).selectExpr(
        "node", "lowest AS component"
    )


def with_component(df: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    """Add each row's ``component``; a row without edges forms a singleton component."""
    labels = connected_components(edges).withColumnRenamed("node", id_column)
    labelled = df.join(labels, id_column, "left")
    return labelled.withColumn("component", F.expr(f"coalesce(component, {id_column})"))


def link_rows_by_key(df: DataFrame, id_column: str, *keys: str) -> DataFrame:
    """Return edges connecting rows with equal keys: one from each row to its group's minimum id."""
    groups = df.groupBy(*keys).agg(
        F.expr(f"min({id_column}) AS dst"), F.expr("count(*) AS size")
    )
    joined = join_lookup(df, groups.filter("size > 1").hint("merge"), keys, "inner")
    return joined.selectExpr(f"{id_column} AS src", "dst")


def _build_simple_graph(edges: DataFrame) -> MaterializedTable:
    canonical_edges = edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    return store(canonical_edges.filter("src != dst").distinct())


def _solve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]
    if edges:
        nodes, endpoint_indices = np.unique(
            np.hstack(edges).ravel(), return_inverse=True
        )
        labels = component_labels(len(nodes), *endpoint_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})

"""Breadth-first search (BFS) distances in a large-diameter graph, such as the villages of a map.

Running one Spark job per hop would take as many jobs as the graph's diameter. Instead, edges are
sorted by node and partitioned into blocks of bounded size. Each iteration searches the active
blocks to convergence and propagates the improved distances to adjacent blocks, so it advances by a
block rather than a hop. Each iteration writes only the distances that it improved.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.operators.arrays import expand_ranges
from pinproof.operators.ordering import with_sequence
from pinproof.storage.scratch import checkpoint, create_scratch_folder, store

_BLOCK_LINKS = 100_000
_UNREACHED = np.iinfo(np.int32).max


def compute_hop_distances(
    links: DataFrame, goals: DataFrame, links_per_block: int = _BLOCK_LINKS
) -> DataFrame:
    """Return the minimum number of ``hops`` from each ``node`` to each reachable ``goal``.

    ``links`` is an undirected edge list with the string columns ``src`` and ``dst``. ``goals``
    lists which ``node`` belongs to which ``goal``.
    """
    directed_links = checkpoint(
        links.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
    )
    blocks = store(
        with_sequence(directed_links, [], ["src", "dst"]).selectExpr(
            f"(place - 1) DIV {links_per_block} AS block", "src", "dst"
        )
    ).table
    block_nodes = blocks.selectExpr("block", "src AS node").distinct()
    scratch_folder = create_scratch_folder(links.sparkSession)
    frontier = goals.selectExpr(
        "node", "goal", "0 AS hops", "-1L AS found_in"
    ).distinct()
    for iteration in count():
        frontier = store(frontier, f"{scratch_folder}/pass={iteration}").table
        known_distances = links.sparkSession.read.schema(frontier.schema).parquet(
            scratch_folder
        )
        seeds = store(
            frontier.join(block_nodes, "node")
            .filter("block != found_in")
            .select("block", "node", "goal", "hops")
        )
        if not seeds.rows:
            return known_distances.groupBy("node", "goal").agg(
                F.expr("min(hops) AS hops")
            )
        block_distances = (
            blocks.join(seeds.table.select("block").distinct(), "block", "left_semi")
            .groupBy("block")
            .cogroup(seeds.table.groupBy("block"))
            .applyInArrow(
                _search_block, "node STRING, goal STRING, hops INT, found_in BIGINT"
            )
        )
        previous_distances = known_distances.selectExpr(
            "struct(node, goal) AS pair", "hops AS known_hops"
        )
        frontier = (
            block_distances.groupBy("node", "goal")
            .agg(F.expr("min(struct(hops, found_in)) AS shortest"))
            .select("node", "goal", "shortest.*")
            .join(
                previous_distances,
                F.expr("struct(node, goal) = pair AND known_hops <= hops"),
                "anti",
            )
        )


def _search_block(links: pa.Table, seeds: pa.Table) -> pa.Table:
    node_ids = pa.chunked_array(
        links["src"].chunks + links["dst"].chunks + seeds["node"].chunks
    )
    nodes = node_ids.combine_chunks().dictionary_encode()
    goals = seeds["goal"].combine_chunks().dictionary_encode()
    src, dst, seed_nodes = np.split(
        nodes.indices.to_numpy(), [len(links), 2 * len(links)]
    )
    order = np.argsort(src)
    offsets = np.searchsorted(src[order], np.arange(len(nodes.dictionary) + 1))
    dst = dst[order]

    hops = np.full(
        (len(goals.dictionary), len(nodes.dictionary)), _UNREACHED, dtype=np.int32
    )
    goal_idx = goals.indices.to_numpy()
    node_idx = seed_nodes
    hops[goal_idx, node_idx] = seeds["hops"].to_numpy()
    while len(node_idx):
        parent_idx, link_idx = expand_ranges(offsets[node_idx], offsets[node_idx + 1])
        candidate_hops = hops[goal_idx, node_idx][parent_idx] + 1
        goal_idx = goal_idx[parent_idx]
        node_idx = dst[link_idx]
        is_shorter = candidate_hops < hops[goal_idx, node_idx]
        improved_idx = np.ravel_multi_index(
            (goal_idx[is_shorter], node_idx[is_shorter]), hops.shape
        )
        np.minimum.at(hops.ravel(), improved_idx, candidate_hops[is_shorter])
        goal_idx, node_idx = np.unravel_index(np.unique(improved_idx), hops.shape)

    goal_idx, node_idx = np.nonzero(hops < _UNREACHED)
    return pa.table(
        {
            "node": nodes.dictionary.take(node_idx),
            "goal": goals.dictionary.take(goal_idx),
            "hops": hops[goal_idx, node_idx],
            "found_in": np.full(len(node_idx), seeds["block"][0].as_py()),
        }
    )

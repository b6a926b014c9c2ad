"""Approximate nearest neighbour search over balanced posting lists (Chen et al., NeurIPS 2021).

Centroids are fitted by balanced clustering of a sample and searched through a graph. Each vector is
assigned to its nearest centroid's posting list, and boundary vectors are replicated to adjacent
lists. A query probes the lists whose centroids are within a pruning ratio of its nearest centroid's
distance. The ratio is calibrated against exact search, so recall holds for any data distribution.

Input tables need ``vec_id`` and ``embedding``; other columns are ignored. Rows with a null id, and
vectors that are null, zero or contain a null or non-finite component, are dropped. Rows are
deduplicated, short vectors are zero-padded, and empty input returns no neighbours. Task memory
usage is independent of ties and of the magnitude of the values.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.llm.centroids import (
    CentroidGraph,
    compute_balanced_centroids,
    compute_relative_neighbour_mask,
)
from pinproof.llm.tables import broadcast_if_small
from pinproof.operators.ordering import top_per_group
from pinproof.storage.scratch import store

_BEAM_WIDTH = 16
_MIN_LISTS = 3
_SAMPLES_PER_LIST = 4
# Approximate number of queries, and of postings, that a task compares at a time.
_BLOCK_ROWS = 2048
# Batch limits on candidate pairs and subtracted values, to bound memory even with many ties.
_PAIRS_PER_BATCH = 1 << 16
_VALUES_PER_BATCH = 1 << 20
_HITS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


class VectorIndex(NamedTuple):
    """A centroid graph and its ``postings``, each with a ``list_no``, ``vector`` and ``ids``.

    Identical vectors share one posting. Ties are broken by the smaller id, so a posting stores only
    the ids that could rank among a query's ``neighbours``, regardless of the number of duplicates.
    """

    graph: CentroidGraph
    postings: DataFrame
    neighbours: int


def build_index(
    embeddings: DataFrame,
    neighbours: int = 10,
    list_size: int = 256,
    max_replicas: int = 4,
    boundary_ratio: float = 1.1,
    sample_rows: int = 65_536,
) -> VectorIndex:
    """Index all vectors, fitting the centroids on at most ``sample_rows`` of them.

    Each vector is assigned to at most ``max_replicas`` lists, whose centroids lie in different
    directions and within ``boundary_ratio`` times the nearest centroid's distance. The graph is
    capped at one list per four sampled rows; past that cap, lists grow beyond ``list_size``.
    """
    smallest_ids = top_per_group(
        _select_valid_vectors(embeddings), ["vector"], "id", neighbours + 1
    )
    distinct = store(
        smallest_ids.groupBy("vector").agg(F.collect_list("id").alias("ids"))
    )
    width = distinct.table.agg(F.max(F.size("vector"))).first()[0] or 1
    sample_key = F.pmod(F.xxhash64("vector"), F.lit(distinct.rows + 1))
    sample_df = (
        distinct.table.filter(sample_key < 2 * sample_rows)
        .orderBy(sample_key, "vector")
        .limit(sample_rows)
    )
    sample = (
        _to_matrix(sample_df.toArrow()["vector"], width)
        if distinct.rows
        else np.zeros((1, width))
    )
    num_lists = min(
        math.ceil(distinct.rows / list_size), len(sample) // _SAMPLES_PER_LIST
    )
    graph = CentroidGraph.build(compute_balanced_centroids(sample, max(num_lists, 1)))

    def assign_to_lists(batch: pa.RecordBatch) -> pa.RecordBatch:
        centroid_ids, distances = graph.nearest(
            _to_matrix(batch["vector"], width), _BEAM_WIDTH
        )
        mask = compute_relative_neighbour_mask(graph.points[centroid_ids], distances)
        mask &= distances <= boundary_ratio * distances[:, :1]
        row_idx, rank = np.nonzero(mask & (mask.cumsum(axis=1) <= max_replicas))
        postings = batch.take(row_idx).append_column(
            "list_no", pa.array(centroid_ids[row_idx, rank], pa.int32())
        )
        return postings.append_column("home", pa.array(rank == 0))

    schema = f"{distinct.table.schema.toDDL()}, list_no INT, home BOOLEAN"
    return VectorIndex(
        graph,
        store(_map_blocks(distinct.table, assign_to_lists, schema)).table,
        neighbours,
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    recall: float = 0.97,
    sample_queries: int = 200,
) -> DataFrame:
    """Return each query's nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Self-matches are excluded, and the score is the exact Euclidean distance. Every query is
    searched, with list pruning calibrated to reach ``recall`` on a sample of at most
    ``sample_queries``. Queries that return too few neighbours are retried against all lists.
    """
    valid_queries = store(_select_valid_vectors(queries)).table
    pruning_ratio = _calibrate_pruning_ratio(
        index, _sample_queries(valid_queries, sample_queries, seed=0), recall
    )
    hits = store(_search_lists(index, valid_queries, pruning_ratio)).table
    complete_ids = hits.filter(F.col("rank") == index.neighbours).selectExpr(
        "query_id AS id"
    )
    incomplete_queries = store(valid_queries.join(complete_ids, "id", "left_anti"))
    if not incomplete_queries.rows:
        return hits
    fallback_hits = _search_lists(index, incomplete_queries.table, math.inf)
    return _rank_hits(hits.union(fallback_hits), index.neighbours)


def measure_recall(
    index: VectorIndex, queries: DataFrame, found: DataFrame, sample_queries: int = 200
) -> float:
    """Return the recall of ``found`` against brute-force search on a fresh sample of queries.

    The result is exact for up to ``sample_queries`` queries, and an estimate if there are more.
    """
    ground_truth = _exact_neighbours(
        index, _sample_queries(_select_valid_vectors(queries), sample_queries, seed=1)
    )
    hits = found.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined.selectExpr("coalesce(avg(nvl(hit, 0)), 1D)").first()[0]


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select distinct valid rows. Vectors keep their type and are cast to double only in tasks."""
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('infinity'), false))"
    return (
        embeddings.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
        .filter(f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")
        .distinct()
    )


def _sample_queries(queries: DataFrame, sample_size: int, seed: int) -> pa.Table:
    if sample_size < 1:
        raise ValueError("sample_queries must be at least 1")
    sort_key = F.xxhash64(F.lit(seed), "id")
    return queries.orderBy(sort_key, "id").limit(sample_size).toArrow()


def _exact_neighbours(index: VectorIndex, queries: pa.Table) -> DataFrame:
    """Run a blockwise brute-force search over all vectors for a small set of queries."""
    vectors = index.postings.filter("home").select("vector", "ids")
    k = index.neighbours
    return _rank_hits(
        _map_blocks(
            vectors,
            lambda block: find_nearest_neighbours(queries, block, k),
            _HITS_SCHEMA,
        ),
        k,
    )


def _calibrate_pruning_ratio(
    index: VectorIndex, sample: pa.Table, recall: float
) -> float:
    """Return the smallest pruning ratio that achieves ``recall`` on the sampled queries."""
    # Safe to broadcast: the row count is at most the sample size times the number of neighbours.
    ground_truth = F.broadcast(store(_exact_neighbours(index, sample)).table)
    neighbour_lists = (
        index.postings.selectExpr("explode(ids) AS vec_id", "list_no")
        .join(ground_truth, "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.collect_set("list_no").alias("lists"))
        .collect()
    )
    centroids = index.graph.points
    vectors = _to_matrix(sample["vector"], centroids.shape[1])
    distances = {
        query_id: np.maximum(
            np.linalg.norm(centroids - vector, axis=1), np.finfo(np.float32).tiny
        )
        for query_id, vector in zip(sample["id"].to_pylist(), vectors)
    }
    ratios = [
        distances[query_id][list_ids].min() / distances[query_id].min()
        for query_id, _, list_ids in neighbour_lists
    ]
    return float(np.quantile(ratios or [1.0], recall, method="higher"))


def _search_lists(
    index: VectorIndex, queries: DataFrame, pruning_ratio: float
) -> DataFrame:
    graph, k = index.graph, index.neighbours

    def route_queries(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = _to_matrix(batch["vector"], graph.points.shape[1])
        centroid_ids, distances = graph.nearest(vectors, _BEAM_WIDTH)
        radii = pruning_ratio * np.maximum(distances[:, 0], np.finfo(np.float32).tiny)
        list_ids = [
            np.union1d(
                entry_points[:_MIN_LISTS], graph.within(vector, entry_points, radius)
            )
            for vector, entry_points, radius in zip(vectors, centroid_ids, radii)
        ]
        return batch.append_column("lists", pa.array(list_ids, pa.list_(pa.int32())))

    def search_block(query_block: pa.Table, posting_block: pa.Table) -> pa.Table:
        return pa.table(find_nearest_neighbours(query_block, posting_block, k))

    routed_queries = _map_blocks(
        queries, route_queries, f"{queries.schema.toDDL()}, lists ARRAY<INT>"
    )
    probes = store(routed_queries).table.selectExpr(
        "id", "vector", "explode(lists) AS list_no"
    )

    # Salt both sides to handle skew from long or hot lists, then compare all block pairs per list.
    def count_blocks(rows: DataFrame, output_col: str) -> DataFrame:
        return rows.groupBy("list_no").agg(
            F.ceil(F.count("*") / _BLOCK_ROWS).alias(output_col)
        )

    block_counts = broadcast_if_small(
        store(
            count_blocks(probes, "groups").join(
                count_blocks(index.postings, "shards"), "list_no"
            )
        )
    )
    salted_queries = probes.join(block_counts, "list_no").selectExpr(
        "id",
        "vector",
        "list_no",
        "pmod(xxhash64(id), groups) AS group",
        "explode(sequence(0L, shards - 1)) AS shard",
    )
    salted_postings = index.postings.join(block_counts, "list_no").selectExpr(
        "ids",
        "vector",
        "list_no",
        "explode(sequence(0L, groups - 1)) AS group",
        "pmod(xxhash64(vector), shards) AS shard",
    )
    block_keys = ("list_no", "group", "shard")
    hits = (
        salted_queries.groupBy(*block_keys)
        .cogroup(salted_postings.groupBy(*block_keys))
        .applyInArrow(search_block, _HITS_SCHEMA)
    )
    return _rank_hits(hits, k)


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits per query, deduplicating those found in multiple lists."""
    unique_hits = hits.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return top_per_group(unique_hits, ["query_id"], "score, vec_id", k).selectExpr(
        "query_id", "place AS rank", "vec_id", "score"
    )


def _map_blocks(
    rows: DataFrame, block_fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _BLOCK_ROWS):
                yield block_fn(batch.slice(offset, _BLOCK_ROWS))

    return rows.mapInArrow(process_batches, schema)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def find_nearest_neighbours(
    queries: pa.Table, postings: pa.Table | pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return the ``k`` nearest ids in ``postings`` for each query, with exact distances."""
    vector_cols = (queries["vector"], postings["vector"])
    width = max(pc.max(pc.list_value_length(col)).as_py() or 1 for col in vector_cols)
    query_matrix, posting_matrix = (_to_matrix(col, width) for col in vector_cols)

    squared_norms = (posting_matrix**2).sum(axis=1)
    batch_size = max(_PAIRS_PER_BATCH // max(len(posting_matrix), 1), 1)
    query_ids = queries["id"].to_numpy()
    hit_batches = []
    for offset in range(0, max(len(query_matrix), 1), batch_size):
        query_idx, posting_idx, scores = _find_candidate_pairs(
            query_matrix[offset : offset + batch_size], posting_matrix, squared_norms, k
        )
        ids = postings["ids"].take(posting_idx)
        pair_idx = pc.list_parent_indices(ids).to_numpy()
        hits = np.rec.fromarrays(
            [
                query_ids[offset + query_idx[pair_idx]],
                scores[pair_idx],
                pc.list_flatten(ids).to_numpy(),
            ],
            names="query_id,score,vec_id",
        )
        hits = hits[hits.query_id != hits.vec_id]
        hits = hits[np.lexsort((hits.vec_id, hits.score, hits.query_id))]
        hit_batches.append(
            hits[np.arange(len(hits)) - hits.query_id.searchsorted(hits.query_id) < k]
        )
    top_hits = np.concatenate(hit_batches)
    return pa.record_batch(
        {name: top_hits[name] for name in ("query_id", "vec_id", "score")}
    )


def _find_candidate_pairs(
    query_matrix: np.ndarray,
    posting_matrix: np.ndarray,
    squared_norms: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, posting indices and exact distances of top-``k`` candidates."""
    # Prefilter with a matrix product, allowing for rounding error and the query's self-match.
    approx_scores = squared_norms - 2 * query_matrix @ posting_matrix.T
    tolerance = 1e-12 * (squared_norms + (query_matrix**2).sum(axis=1, keepdims=True))
    threshold = (
        np.partition(approx_scores + tolerance, k, axis=1)[:, [k]]
        if len(posting_matrix) > k
        else np.inf
    )
    query_idx, posting_idx = np.nonzero(~(approx_scores - tolerance > threshold))
    scores = np.empty(len(query_idx))
    batch_size = max(_VALUES_PER_BATCH // posting_matrix.shape[1], 1)
    for batch in (
        slice(offset, offset + batch_size)
        for offset in range(0, len(query_idx), batch_size)
    ):
        scores[batch] = np.sqrt(
            (
                (query_matrix[query_idx[batch]] - posting_matrix[posting_idx[batch]])
                ** 2
            ).sum(axis=1)
        )
    return query_idx, posting_idx, scores

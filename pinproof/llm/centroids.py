"""Centroids and their neighbour graph: the part of the vector index each task keeps in memory."""

from typing import NamedTuple

import numpy as np

_DEGREE = 24
_CANDIDATES = 64
_SPLIT_STEPS = 6
_POINTS_PER_BATCH = 256


class CentroidGraph(NamedTuple):
    """A strongly connected graph of centroids, stored as adjacency lists."""

    points: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> "CentroidGraph":
        """Link each point to its successor and to near neighbours, favouring diverse directions."""
        sq_norms, links = (points**2).sum(axis=1), []
        for batch_ids in _split_into_batches(len(points)):
            sq_distances = (
                sq_norms[batch_ids, None] + sq_norms - 2 * points[batch_ids] @ points.T
            )
            sq_distances[np.arange(len(batch_ids)), batch_ids] = np.inf
            num_candidates = max(min(_CANDIDATES, len(points) - 1), 1)
            candidates = np.argpartition(sq_distances, num_candidates - 1, axis=1)[
                :, :num_candidates
            ]
            candidates, distances = _sort_by_distance(
                candidates, _compute_distances(points[batch_ids], points[candidates])
            )
            order = np.argsort(
                ~compute_relative_neighbour_mask(points[candidates], distances),
                axis=1,
                kind="stable",
            )
            neighbours = np.take_along_axis(candidates, order[:, : _DEGREE - 1], axis=1)
            successors = (batch_ids + 1) % len(points)
            # Pad with a self-loop if the successor is already a neighbour.
            ring_links = np.where(
                (neighbours == successors[:, None]).any(axis=1), batch_ids, successors
            )
            links.append(np.column_stack([neighbours, ring_links]))
        return cls(points, np.concatenate(links).astype(np.int32))

    def nearest(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the centroid ids and distances found by best-first search for each vector."""
        results = [
            self._search(vectors[batch_ids], beam_width)
            for batch_ids in _split_into_batches(len(vectors))
        ]
        return tuple(np.concatenate(parts) for parts in zip(*results))

    def within(
        self, vector: np.ndarray, start_ids: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return centroids reachable from ``start_ids`` while staying within ``radius`` of ``vector``."""
        visited = np.zeros(len(self.points), bool)
        matches = []
        frontier = start_ids
        while len(frontier):
            visited[frontier] = True
            in_radius = np.linalg.norm(self.points[frontier] - vector, axis=1) <= radius
            matches.append(frontier[in_radius])
            neighbours = np.unique(self.links[matches[-1]])
            frontier = neighbours[~visited[neighbours]]
        return np.concatenate(matches)

    def _search(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched beam search; each step expands every query's nearest unexplored centroid."""
        beam_width = min(beam_width, len(self.points))
        entry_points = np.arange(beam_width) * len(self.points) // beam_width
        beam_ids = np.tile(entry_points, (len(vectors), 1))
        beam_ids, distances = _sort_by_distance(
            beam_ids, _compute_distances(vectors, self.points[beam_ids])
        )
        unexplored = np.ones(beam_ids.shape, bool)
        visited = np.zeros((len(vectors), len(self.points)), bool)
        visited[:, entry_points] = True
        while len(active := np.flatnonzero(unexplored.any(axis=1))):
            beam_index = unexplored[active].argmax(axis=1)
            unexplored[active, beam_index] = False
            neighbours = self.links[beam_ids[active, beam_index]]
            unvisited = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            new_distances = np.full(neighbours.shape, np.inf)
            offsets = (
                self.points[neighbours[unvisited]]
                - vectors[active[unvisited.nonzero()[0]]]
            )
            new_distances[unvisited] = np.sqrt(np.einsum("pd,pd->p", offsets, offsets))
            order = np.argsort(
                np.hstack([distances[active], new_distances]), axis=1, kind="stable"
            )
            for state, new_values in (
                (beam_ids, neighbours),
                (distances, new_distances),
                (unexplored, unvisited),
            ):
                merged = np.hstack([state[active], new_values])
                state[active] = np.take_along_axis(
                    merged, order[:, :beam_width], axis=1
                )
        return beam_ids, distances


def compute_balanced_centroids(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return the centroids of ``num_clusters`` equal-sized clusters, using recursive bisection."""
    if num_clusters == 1:
        return sample.mean(axis=0, keepdims=True)
    split_index = len(sample) * (num_clusters // 2) // num_clusters
    direction = sample[-1] - sample[0]
    for _ in range(_SPLIT_STEPS):
        order = np.argsort(sample @ direction, kind="stable")
        lower = sample[np.sort(order[:split_index])]
        upper = sample[np.sort(order[split_index:])]
        direction = upper.mean(axis=0) - lower.mean(axis=0)
    return np.vstack(
        [
            compute_balanced_centroids(lower, num_clusters // 2),
            compute_balanced_centroids(upper, num_clusters - num_clusters // 2),
        ]
    )


def compute_relative_neighbour_mask(
    candidates: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Return a mask of the candidates to keep per point. Candidates must be sorted nearest first.

    Applies the relative neighbourhood graph rule to diversify directions: a candidate is pruned if
    it is closer to an already selected candidate than to the point.
    """
    offsets = candidates - candidates[:, :1]
    sq_norms = (offsets**2).sum(axis=2)
    pairwise_sq_distances = (
        sq_norms[:, :, None]
        + sq_norms[:, None, :]
        - 2 * offsets @ offsets.swapaxes(1, 2)
    )
    mask = np.ones(distances.shape, bool)
    for rank in range(1, distances.shape[1]):
        is_closer = (
            pairwise_sq_distances[:, rank, :rank] < distances[:, rank, None] ** 2
        )
        mask[:, rank] = ~(is_closer & mask[:, :rank]).any(axis=1)
    return mask


def _split_into_batches(count: int) -> list[np.ndarray]:
    return np.split(
        np.arange(count), range(_POINTS_PER_BATCH, count, _POINTS_PER_BATCH)
    )


def _compute_distances(vectors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    return np.linalg.norm(candidates - vectors[:, None], axis=2)


def _sort_by_distance(
    ids: np.ndarray, distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(distances, axis=1, kind="stable")
    return np.take_along_axis(ids, order, axis=1), np.take_along_axis(
        distances, order, axis=1
    )

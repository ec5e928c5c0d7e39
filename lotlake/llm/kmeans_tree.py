"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2014), for inner product search."""

import heapq
from collections.abc import Iterator

import numpy as np

LLOYD_ITERATIONS = 8

# A bin's priority is the query's inner product with its centroid, plus this many standard deviations of the
# query's inner products with its members.
OPTIMISM = 2.0


class KMeansTree:
    """Recursively splits a sample into ``branching`` clusters until each has at most ``leaf_size`` vectors.

    Leaf IDs are assigned depth first, so leaves with nearby IDs are close to each other.
    """

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int):
        self.dimensions, self.leaves = sample.shape[1], 0
        self._branching = branching
        self._leaf_size = leaf_size
        # For each internal node: its children's centroids, standard deviations and node IDs. Leaf ``i`` has ID ``~i``.
        self._nodes: list[tuple[np.ndarray, np.ndarray, list[int]]] = []
        self._root = self._grow(np.unique(sample, axis=0), np.random.default_rng(0))

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest centroid at each level."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(self._root, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if node < 0:
                leaf_ids[rows] = ~node
            elif len(rows):
                centroids, _, children = self._nodes[node]
                assignments = _nearest_centroid(vectors[rows], centroids)
                stack += [
                    (child, rows[assignments == index])
                    for index, child in enumerate(children)
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-bin-first order, using a priority queue of unexplored branches."""
        std_weight = OPTIMISM * np.linalg.norm(query)
        queue = [(0.0, self._root)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield ~node
                continue
            centroids, stds, children = self._nodes[node]
            for entry in zip(
                (-(centroids @ query) - std_weight * stds).tolist(), children
            ):
                heapq.heappush(queue, entry)

    def _grow(self, vectors: np.ndarray, rng: np.random.Generator) -> int:
        n_clusters = min(self._branching, -(-len(vectors) // self._leaf_size))
        clusters = _run_kmeans(vectors, n_clusters, rng) if n_clusters > 1 else []
        if len(clusters) < 2:
            self.leaves += 1
            return ~(self.leaves - 1)
        children = [self._grow(members, rng) for members in clusters]
        centroids = np.stack([members.mean(axis=0) for members in clusters])
        # Add the parent's variance as one pseudo-observation, because small samples underestimate a bin's variance.
        variances = [
            (m.var(axis=0).mean() * len(m) + vectors.var(axis=0).mean()) / len(m)
            for m in clusters
        ]
        self._nodes.append((centroids, np.sqrt(variances), children))
        return len(self._nodes) - 1


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)


def _run_kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm from randomly sampled centroids, dropping clusters that become empty."""
    centroids = rng.choice(vectors, n_clusters, replace=False)
    for _ in range(LLOYD_ITERATIONS):
        assignments = _nearest_centroid(vectors, centroids)
        clusters = [
            vectors[assignments == cluster_id] for cluster_id in np.unique(assignments)
        ]
        centroids = np.stack([members.mean(axis=0) for members in clusters])
    return clusters

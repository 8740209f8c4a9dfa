"""Inverted file index with product-quantised residuals, or IVF-PQ (Jégou, Douze and Schmid, 2011)."""

import math
from dataclasses import dataclass

import numpy as np

CODES_PER_SUBSPACE = 256
MAX_DISTANCES_PER_BLOCK = 2**21


@dataclass(frozen=True)
class ProductQuantizer:
    """Approximates a vector as its nearest centroid plus the nearest codeword to its residual in each subspace."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        n_lists: int,
        n_subspaces: int,
        rng: np.random.Generator,
    ) -> "ProductQuantizer":
        centroids = k_means(points, n_lists, rng)
        residuals = (
            points - centroids[find_nearest_centroids(points, centroids, 1)[:, 0]]
        )
        subvectors = np.split(residuals[: 40 * CODES_PER_SUBSPACE], n_subspaces, axis=1)
        return cls(
            centroids,
            np.array(
                [
                    k_means(subvector, CODES_PER_SUBSPACE, rng)
                    for subvector in subvectors
                ]
            ),
        )

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each point's residual as one byte per subspace and return the codes and reconstruction errors."""
        subvectors = np.split(
            points - self.centroids[list_ids], len(self.codebooks), axis=1
        )
        codes = np.hstack(
            [
                find_nearest_centroids(subvector, codebook, 1)
                for subvector, codebook in zip(subvectors, self.codebooks, strict=True)
            ]
        )
        decoded = self.codebooks[np.arange(len(subvectors)), codes].reshape(
            points.shape
        )
        return codes.astype(np.uint8), np.linalg.norm(
            np.hstack(subvectors) - decoded, axis=1
        )

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from a list's codes to each query, with one table lookup per subspace."""
        sq_distances = np.zeros((len(codes), len(queries)), np.float32)
        subvectors = np.split(
            queries - self.centroids[list_id], len(self.codebooks), axis=1
        )
        for subvector, codebook, code in zip(
            subvectors, self.codebooks, codes.T, strict=True
        ):
            lookup_table = (
                (codebook**2).sum(axis=1)[:, None]
                - 2 * codebook @ subvector.T
                + (subvector**2).sum(axis=1)
            )
            sq_distances += lookup_table[code]
        return np.sqrt(np.maximum(sq_distances, 0))

    def sufficient_probes(
        self, points: np.ndarray, cosine: float, recall: float, rng: np.random.Generator
    ) -> int:
        """Estimate the minimum probe count that achieves `recall` on random pairs with similarity exactly `cosine`."""
        orthogonal = rng.normal(size=points.shape).astype(np.float32)
        orthogonal -= points * (orthogonal * points).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9
        )
        neighbours = cosine * points + math.sqrt(1 - cosine**2) * orthogonal
        return int(
            np.quantile(self.probes_needed(points, neighbours), recall, method="higher")
        )

    def probes_needed(self, points: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """Return, for each pair, how many nearest lists both points must probe for either to find the other."""
        distances = [
            _partial_squared_distances(vectors, self.centroids)
            for vectors in (points, neighbours)
        ]
        rows = np.arange(len(points))
        ranks = [
            (query_dist < query_dist[rows, target_dist.argmin(axis=1), None]).sum(
                axis=1
            )
            for query_dist, target_dist in (distances, distances[::-1])
        ]
        return 1 + np.minimum(*ranks)

    def assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's inverted list id and its distance to that list's centroid."""
        list_ids = find_nearest_centroids(points, self.centroids, 1)[:, 0]
        return list_ids, np.linalg.norm(points - self.centroids[list_ids], axis=1)

    def probes(
        self, points: np.ndarray, n_probes: int, radii: np.ndarray
    ) -> list[np.ndarray]:
        """Return each point's `n_probes` nearest lists, its own first, plus any whose centroid is within `radii`."""
        nearest = find_nearest_centroids(points, self.centroids, n_probes)
        sq_distances = _partial_squared_distances(points, self.centroids) + (
            points**2
        ).sum(axis=1, keepdims=True)
        in_radius = np.sqrt(np.maximum(sq_distances, 0)) <= radii
        np.put_along_axis(in_radius, nearest, False, axis=1)
        return [
            np.append(list_ids, np.flatnonzero(mask)).astype(np.int32)
            for list_ids, mask in zip(nearest, in_radius, strict=True)
        ]


def split_row_blocks(n_rows: int, n_columns: int) -> list[slice]:
    """Split the rows into blocks small enough to compare with all columns at once."""
    block_size = max(MAX_DISTANCES_PER_BLOCK // n_columns, 1)
    return [slice(start, start + block_size) for start in range(0, n_rows, block_size)]


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each point's `k` nearest centroids, nearest first."""
    results = []
    for block in np.array_split(
        points, len(points) * len(centroids) // MAX_DISTANCES_PER_BLOCK + 1
    ):
        distances = _partial_squared_distances(block, centroids)
        nearest = np.zeros((len(block), k), np.int32)
        for rank in range(k):
            nearest[:, rank] = distances.argmin(axis=1)
            distances[np.arange(len(block)), nearest[:, rank]] = np.inf
        results.append(nearest)
    return np.concatenate(results)


def k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator, iterations: int = 8
) -> np.ndarray:
    """Run Lloyd's algorithm from a seeded sample of points, returning at most as many centroids as there are points."""
    centroids = points[rng.permutation(len(points))[:n_clusters]]
    for _ in range(iterations):
        assignments = find_nearest_centroids(points, centroids, 1)[:, 0]
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _partial_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared distances without each point's squared norm, which is constant across centroids."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T

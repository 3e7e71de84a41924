"""Cosine similarity search over the token vectors available to a single task."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Similarities that agree to nine decimal places are treated as tied.
SIMILARITY_RESOLUTION = 1e-9

_SIMILARITIES_PER_TILE = 1 << 19
_CACHED_SIMILARITIES = 1 << 17
_CLUSTERING_PASSES = 4
_LIKELY_BOUND_STDDEVS = 2.5
_BOUND_TOLERANCE = 1e-6


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length. Zero rows stay zero, so their cosine similarities are 0."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class CandidateIndex:
    """Brute-force index of the tokens a prediction can be decoded to, in ascending token order."""

    tokens: np.ndarray
    vectors: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, vectors: np.ndarray) -> CandidateIndex:
        """Build an index from dictionary entries, skipping zero vectors (they have no direction)."""
        is_nonzero = vectors.any(axis=1)
        return cls(
            tokens[is_nonzero], vectors[is_nonzero], l2_normalize(vectors[is_nonzero])
        )

    def best(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of each query's `k` nearest candidates.

        Ties go to the lowest token id.
        """
        top_indices = np.empty((len(queries), min(k, len(self.tokens))), np.intp)
        for tile in _tile_slices(len(queries), len(self.tokens)):
            scores = (queries[tile] / SIMILARITY_RESOLUTION) @ self.units.T
            np.rint(scores, out=scores)
            for rank in range(top_indices.shape[1]):
                top_indices[tile, rank] = scores.argmax(axis=1)
                scores[np.arange(len(scores)), top_indices[tile, rank]] = -np.inf
        return top_indices, np.einsum("qd,qkd->qk", queries, self.units[top_indices])


@dataclass(frozen=True)
class ClusteredCandidateIndex:
    """Inverted file (IVF) index that clusters candidates so a query can prune most clusters.

    Each cluster lies in a cone around its centroid. `along` is the range of the members' cosine
    similarities to the centroid, and `reach` is their maximum distance from the centroid axis.
    Together they bound a query's similarity to any member. `likely_reach` estimates how far members
    extend in any single orthogonal direction; using it instead of `reach` prunes more clusters but
    makes the search approximate.
    """

    tokens: np.ndarray
    units: np.ndarray
    ends: np.ndarray
    centres: np.ndarray
    along: np.ndarray
    reach: np.ndarray
    likely_reach: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, vectors: np.ndarray) -> ClusteredCandidateIndex:
        """Cluster dictionary entries with a few iterations of spherical k-means."""
        flat = CandidateIndex.of(tokens, vectors)
        centroids = flat.units[:: math.isqrt(len(flat.units))]
        for _ in range(_CLUSTERING_PASSES):
            tiles = _tile_slices(len(flat.units), len(centroids))
            labels = np.concatenate(
                [(flat.units[tile] @ centroids.T).argmax(1) for tile in tiles]
            )
            order = labels.argsort(kind="stable")
            ends = np.unique(labels, return_counts=True)[1].cumsum()
            clusters = np.split(flat.units[order], ends[:-1])
            centroids = l2_normalize(
                np.array([cluster.sum(axis=0) for cluster in clusters])
            )
        extents = np.array(
            [
                compute_cluster_extent(cluster, centroid)
                for cluster, centroid in zip(clusters, centroids)
            ]
        ).T
        return cls(
            flat.tokens[order],
            flat.units[order],
            ends,
            centroids,
            extents[:2],
            *extents[2:],
        )

    def count_above(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the exact number of candidates whose similarity exceeds each query's threshold.

        Single precision is enough for nearly all comparisons. A cluster with a similarity within
        rounding error of the threshold is recounted in double precision.
        """
        counts = np.zeros(len(queries), np.int64)
        probe_masks = (
            cosine_upper_bounds(self.centres @ queries.T, self.along, self.reach)
            > thresholds
        )
        # Append a dimension so that the matrix product also subtracts the threshold.
        queries_f32 = np.c_[queries, -thresholds.clip(-2, 2)].astype(np.float32)
        units_f32 = np.ones((len(self.units), queries_f32.shape[1]), np.float32)
        units_f32[:, :-1] = self.units
        tolerance = 2 * (queries_f32.shape[1] + 2) * np.finfo(np.float32).eps
        for start, end, probe_mask in zip([0, *self.ends], self.ends, probe_masks):
            query_indices = np.flatnonzero(probe_mask)
            for tile in _tile_slices(
                len(query_indices), end - start, _CACHED_SIMILARITIES
            ):
                rows = query_indices[tile]
                margins = units_f32[start:end] @ queries_f32.take(rows, axis=0).T
                num_above = _count_true(margins > tolerance)
                ambiguous = np.flatnonzero(
                    num_above != _count_true(margins >= -tolerance)
                )
                if ambiguous.size:
                    similarities = self.units[start:end] @ queries[rows[ambiguous]].T
                    num_above[ambiguous] = _count_true(
                        similarities > thresholds[rows[ambiguous]]
                    )
                counts[rows] += num_above
        return counts

    def approximate_best(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's approximate nearest token and its exact cosine similarity.

        Probes the nearest cluster first, then every cluster likely to contain a better match.
        """
        queries_f32 = queries.astype(np.float32)
        units_f32 = self.units.astype(np.float32)
        best_indices = np.zeros(len(queries), np.intp)
        best_scores = np.full(len(queries), -np.inf, np.float32)

        def probe_clusters(probe_masks: np.ndarray) -> None:
            for start, end, probe_mask in zip([0, *self.ends], self.ends, probe_masks):
                query_indices = np.flatnonzero(probe_mask)
                for tile in _tile_slices(len(query_indices), end - start):
                    rows = query_indices[tile]
                    scores = queries_f32.take(rows, axis=0) @ units_f32[start:end].T
                    top_indices = scores.argmax(axis=1)
                    top_scores = scores[np.arange(len(rows)), top_indices]
                    improved = top_scores > best_scores[rows]
                    best_indices[rows[improved]] = start + top_indices[improved]
                    best_scores[rows[improved]] = top_scores[improved]

        centroid_scores = self.centres.astype(np.float32) @ queries_f32.T
        is_nearest = centroid_scores == centroid_scores.max(axis=0)
        probe_clusters(is_nearest)
        probe_clusters(
            (
                cosine_upper_bounds(centroid_scores, self.along, self.likely_reach)
                > best_scores
            )
            & ~is_nearest
        )
        return self.tokens[best_indices], np.einsum(
            "ij,ij->i", queries, self.units[best_indices]
        )


def cosine_upper_bounds(
    centroid_scores: np.ndarray, axial_range: np.ndarray, radius: np.ndarray
) -> np.ndarray:
    """Return, per cluster and query, an upper bound on similarity within the cluster's extent."""
    low, high, radius = np.vstack([axial_range, radius]).astype(centroid_scores.dtype)[
        :, :, None
    ]
    orthogonal_bound = np.sqrt(np.abs(1 - centroid_scores**2)) * radius
    return (
        np.maximum(centroid_scores * low, centroid_scores * high)
        + orthogonal_bound
        + _BOUND_TOLERANCE
    )


def compute_cluster_extent(
    members: np.ndarray, centroid: np.ndarray
) -> tuple[float, float, float, float]:
    """Return the `along` minimum and maximum, `reach` and `likely_reach` of clustered unit vectors."""
    projections = members @ centroid
    residuals = members - np.outer(projections, centroid)
    radius = np.linalg.norm(residuals, axis=1).max()
    max_stddev = np.linalg.norm(residuals, 2) / math.sqrt(len(members))
    return (
        projections.min(),
        projections.max(),
        radius,
        min(radius, _LIKELY_BOUND_STDDEVS * max_stddev),
    )


def _count_true(mask: np.ndarray) -> np.ndarray:
    """Count the true values in each column, using the smallest integer dtype that fits."""
    return mask.view(np.uint8).sum(0, np.min_scalar_type(len(mask)))


def _tile_slices(
    num_rows: int, num_columns: int, tile_size: int = _SIMILARITIES_PER_TILE
) -> list[slice]:
    """Split rows into slices that bound the size of each similarity matrix."""
    step = max(1, tile_size // num_columns)
    return [slice(start, start + step) for start in range(0, num_rows, step)]

"""Product quantisers for unit vectors (Jégou, Douze and Schmid, 2011).

A coarse quantiser assigns each vector to an inverted list, and a fine quantiser encodes its
residual with one byte per subspace. When one codebook cannot index enough lists, the coarse
quantiser is itself a product quantiser (an inverted multi-index; Babenko and Lempitsky, 2012), so
the model stays small for any number of lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from lauda.llm import arrays

_POINTS_PER_CENTROID, _LLOYD_STEPS = 28, 8
_CALIBRATION_PAIRS = 4096
# Exceeds the float32 rounding error in an inner product of unit vectors.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each contiguous subspace of a vector."""

    centroids: tuple[np.ndarray, ...]

    @classmethod
    def fit(
        cls, points: np.ndarray, num_subspaces: int, num_centroids: int
    ) -> Codebooks:
        """Fit k-means in each subspace. ``points`` must already be in random order."""
        training = points[: num_centroids * _POINTS_PER_CENTROID]
        return cls(
            tuple(
                _fit_k_means(part, num_centroids)
                for part in np.array_split(training, num_subspaces, 1)
            )
        )

    @property
    def sizes(self) -> list[int]:
        return [len(centroids) for centroids in self.centroids]

    def encode(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the nearest centroid for each point and subspace."""
        return np.column_stack(
            [_centroid_distances(*pair).argmin(axis=1) for pair in self._parts(points)]
        )

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.hstack(
            [centroids[code] for centroids, code in zip(self.centroids, codes.T)]
        )

    def products(self, codes: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Compute inner products of encoded and exact vectors using per-subspace lookup tables."""
        sums = np.zeros((len(codes), len(points)), np.float32)
        for code, (subvectors, centroids) in zip(codes.T, self._parts(points)):
            sums += (centroids @ subvectors.T).take(code, axis=0)
        return sums

    def nearest_cells(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return the IDs of each point's ``k`` nearest cells (centroid tuples), nearest first."""
        cells = np.zeros((len(points), 1), np.int64)
        cell_dists = np.zeros((len(points), 1), np.float32)
        for subvectors, centroids in self._parts(points):
            nearest, centroid_dists = _smallest_k(
                _centroid_distances(subvectors, centroids), k
            )
            # The i-th cell combined with the j-th centroid ranks at best i * j, so prune i * j > k.
            widths = np.minimum(k // np.arange(1, cells.shape[1] + 1), nearest.shape[1])
            cell_idx = arrays.get_group_indices(widths)
            centroid_idx = arrays.offsets(widths)
            candidates = cells[:, cell_idx] * len(centroids) + nearest[:, centroid_idx]
            top_k, cell_dists = _smallest_k(
                cell_dists[:, cell_idx] + centroid_dists[:, centroid_idx], k
            )
            cells = np.take_along_axis(candidates, top_k, axis=1)
        return cells

    def _parts(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        bounds = np.cumsum([0, *(centroids.shape[1] for centroids in self.centroids)])
        return zip(
            (points[:, start:end] for start, end in pairwise(bounds)), self.centroids
        )


@dataclass(frozen=True)
class Quantiser:
    """An IVF-PQ quantiser for finding pairs with a cosine similarity of at least ``threshold``."""

    coarse: Codebooks
    fine: Codebooks
    dimension: int
    probes: int
    threshold: float

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's lists to probe (its assigned list first), PQ code and score cutoff.

        By the triangle inequality, a neighbour's distance from the reconstructed vector is at most
        the threshold distance plus the quantisation error. The cutoff expresses that bound in terms
        of the inner product.
        """
        list_ids = self.coarse.nearest_cells(points, self.probes)
        centroids = self.coarse.decode(self._coarse_codes(list_ids[:, 0]))
        codes = self.fine.encode(points - centroids)
        decoded = centroids + self.fine.decode(codes)
        max_dists = math.sqrt(2 - 2 * self.threshold) + np.linalg.norm(
            points - decoded, axis=1
        )
        cutoffs = (
            np.square(decoded).sum(axis=1) - np.square(max_dists)
        ) / 2 - _ROUNDING_TOLERANCE
        return list_ids, codes.astype(np.uint8), cutoffs

    def may_link(
        self,
        list_ids: np.ndarray,
        codes: np.ndarray,
        cutoffs: np.ndarray,
        points: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of candidate (encoded vector, exact point) pairs by asymmetric distance."""
        scores = self.fine.products(codes, points)
        scores += self.coarse.products(self._coarse_codes(list_ids), points)
        scores -= np.square(points).sum(axis=1) / 2
        return scores >= cutoffs[:, None]

    def _coarse_codes(self, list_ids: np.ndarray) -> np.ndarray:
        return np.column_stack(np.unravel_index(list_ids, self.coarse.sizes))


def estimate_min_probes(
    coarse: Codebooks, points: np.ndarray, threshold: float, recall: float, seed: int
) -> int:
    """Estimate the minimum number of probes that achieves ``recall`` on worst-case pairs.

    The last points, which were held out from codebook training, each get a synthetic neighbour at
    exactly the threshold, in a direction in which the data vary. A pair counts as found when either
    point probes the other's assigned list.
    """
    rng, points = np.random.default_rng(seed), points.take(
        range(-_CALIBRATION_PAIRS, 0), 0, mode="wrap"
    )
    noise = _ROUNDING_TOLERANCE * rng.normal(size=points.shape)
    directions = rng.permutation(points) - rng.permutation(points) + noise
    directions -= points * np.sum(directions * points, axis=1, keepdims=True)
    neighbours = threshold * points + math.sqrt(1 - threshold**2) * l2_normalize(
        directions
    )
    num_probes = 1
    while True:
        left_cells, right_cells = (
            coarse.nearest_cells(side, num_probes) for side in (points, neighbours)
        )
        hits = (left_cells == right_cells[:, :1]) | (right_cells == left_cells[:, :1])
        meets_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= recall
        if meets_recall.any():
            return int(meets_recall.argmax()) + 1
        num_probes *= 4


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving zero vectors unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _fit_k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    for _ in range(_LLOYD_STEPS):
        nearest = _centroid_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        counts = np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, minus each point's squared norm."""
    return np.square(centroids).sum(axis=1) - points @ (2 * centroids.T)


def _smallest_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    indices = np.argsort(values, axis=1)[:, :k]
    return indices, np.take_along_axis(values, indices, axis=1)

"""Cross-polytope locality-sensitive hashing (LSH) for unit vectors.

From Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal LSH for angular distance" (2015).
"""

from __future__ import annotations

import math

import numpy as np

# Three rounds of random sign flips and Hadamard transforms approximate a random rotation, given enough dimensions.
_ROTATION_ROUNDS = 3
_MIN_WIDTH = 32


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column. The row count must be a power of two."""
    width, num_vectors = matrix.shape
    result = np.ascontiguousarray(matrix / math.sqrt(width))
    for stride in (1 << step for step in range(width.bit_length() - 1)):
        pairs = result.reshape(width // (2 * stride), 2, stride * num_vectors)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
    return result


class CrossPolytopeHash:
    """LSH tables that bucket each vector by its nearest signed axis after a pseudo-random rotation.

    Each table has at least ``buckets`` buckets and uses at least one full cross-polytope. Larger tables concatenate
    the hashes of several rotations, with the last one using only as many axes as needed.
    """

    def __init__(self, dimension: int, buckets: float, tables: int, seed: int) -> None:
        self.width = max(_MIN_WIDTH, 1 << (dimension - 1).bit_length())
        self.axes = [self.width]
        while self.buckets < buckets:
            self.axes.append(min(self.width, math.ceil(buckets / self.buckets / 2)))
        shape = (tables, len(self.axes), _ROTATION_ROUNDS, self.width, 1)
        self.signs = np.random.default_rng(seed).choice(
            np.array([-1, 1], np.float32), shape
        )

    @property
    def buckets(self) -> int:
        """The number of buckets per table."""
        return math.prod(2 * num_axes for num_axes in self.axes)

    @property
    def tables(self) -> range:
        """The indices of the hash tables."""
        return range(len(self.signs))

    def probe(
        self, vectors: np.ndarray, num_probes: int = 1, tables: range | None = None
    ) -> np.ndarray:
        """Return the ``num_probes`` nearest bucket ids for each vector and table.

        The vector's own bucket comes first. Bucket ids are unique across tables.
        """
        padded_vectors = np.zeros((self.width, len(vectors)), np.float32)
        padded_vectors[: vectors.shape[1]] = (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        ).T
        buckets_by_table = {
            table: self._nearest_buckets(padded_vectors, self.signs[table], num_probes)
            for table in tables or self.tables
        }
        return np.stack(
            [
                table * self.buckets + bucket_ids
                for table, bucket_ids in buckets_by_table.items()
            ],
            axis=1,
        )

    def _nearest_buckets(
        self, padded_vectors: np.ndarray, signs: np.ndarray, num_probes: int
    ) -> np.ndarray:
        """Find each vector's top ``num_probes`` buckets in one table using beam search.

        A bucket's score is the sum of the coordinates along its axes, so the best buckets always extend the best
        partial buckets.
        """
        num_vectors = padded_vectors.shape[1]
        buckets = np.zeros((num_vectors, 1), np.int64)
        scores = np.zeros((num_vectors, 1), np.float32)
        for num_axes, rotation_signs in zip(self.axes, signs):
            rotated = padded_vectors
            for sign_flips in rotation_signs:
                rotated = hadamard_transform(rotated * sign_flips)
            vertex_scores = np.hstack([rotated[:num_axes].T, -rotated[:num_axes].T])
            candidate_scores = (scores[:, :, None] + vertex_scores[:, None, :]).reshape(
                num_vectors, -1
            )
            top_indices = (
                candidate_scores.argmax(axis=1)[:, None]
                if num_probes == 1
                else np.argsort(-candidate_scores, kind="stable")[:, :num_probes]
            )
            beam_indices, vertex_indices = np.divmod(top_indices, 2 * num_axes)
            buckets = (
                np.take_along_axis(buckets, beam_indices, axis=1) * (2 * num_axes)
                + vertex_indices
            )
            scores = np.take_along_axis(candidate_scores, top_indices, axis=1)
        return buckets

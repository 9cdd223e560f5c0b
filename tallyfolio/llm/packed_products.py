"""Exact inner products of integer vectors, computing several per multiplication using Kronecker substitution.

The same component of several candidates is packed into adjacent bit fields of one wide integer. Multiplying it by an
anchor's component and summing over the components leaves each candidate's inner product in its own field. See Dumas,
Fousse and Salvy, "Simultaneous modular reduction and Kronecker substitution for small finite fields" (2011).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyfolio.llm.text_arrays import positions_in_groups

_WORD_BITS = 64

# Number of fields packed into each arbitrary-precision Python integer when two won't fit in a machine word.
_LONG_INTEGER_FIELDS = 16


class QuantizedVectors(NamedTuple):
    """Zero-padded vectors, their source indices (``places``), and an upper bound on their Euclidean ``norm``."""

    places: np.ndarray
    values: np.ndarray
    norm: int


def quantize(vectors: pa.Array, scale: float) -> list[QuantizedVectors]:
    """Quantize components to ``floor(scale * x)``, bucketing vectors by length so padding at most doubles each one."""
    lengths = vectors.value_lengths().to_numpy()
    groups = []
    exponents = np.frexp(lengths)[1]
    for exponent in np.unique(exponents):
        indices = np.flatnonzero(exponents == exponent)
        components = vectors.take(indices).flatten().to_numpy().astype(np.float64)
        values = np.zeros((len(indices), max(1, lengths[indices].max())))
        values[positions_in_groups(lengths[indices])] = np.floor(scale * components)
        squares_fit_int64 = np.abs(values).max() < 2**31 / math.sqrt(values.shape[1])
        values = (
            values.astype(np.int64)
            if squares_fit_int64
            else np.frompyfunc(int, 1, 1)(values)
        )
        groups.append(
            QuantizedVectors(
                indices,
                values,
                math.isqrt(int((values * values).sum(axis=1).max())) + 1,
            )
        )
    return groups


def inner_products(
    anchors: Sequence[QuantizedVectors], candidates: Sequence[QuantizedVectors]
) -> np.ndarray:
    """Return the anchor-by-candidate matrix of inner products. Missing components are treated as zero."""
    scores = np.empty(
        [sum(len(group.places) for group in side) for side in (anchors, candidates)],
        np.int64,
    )
    for rows in anchors:
        for columns in candidates:
            min_dim = min(rows.values.shape[1], columns.values.shape[1])
            block = packed_products(
                rows.values[:, :min_dim],
                columns.values[:, :min_dim],
                rows.norm,
                columns.norm,
            )
            if block.shape == scores.shape:
                return block
            scores = scores.astype(np.result_type(scores, block), copy=False)
            scores[np.ix_(rows.places, columns.places)] = block
    return scores


def packed_products(
    anchors: np.ndarray, candidates: np.ndarray, anchor_norm: int, candidate_norm: int
) -> np.ndarray:
    """Compute ``anchors @ candidates.T``, given positive upper bounds on the row norms of each matrix.

    Candidate components are biased by ``candidate_norm`` so that no field is negative, which adds the bias times the
    anchor's sum to each product. That term is then replaced with ``bound``, the maximum magnitude of any product, so
    every field lies between 0 and twice the bound and never borrows from the next. Intermediate values may safely
    overflow and wrap around.
    """
    bound = anchor_norm * candidate_norm
    bias = candidate_norm
    bits = (2 * bound).bit_length()
    dtype, n_fields = (
        (np.uint64, _WORD_BITS // bits)
        if 2 * bits <= _WORD_BITS
        else (object, _LONG_INTEGER_FIELDS)
    )
    shifts = [field * bits for field in range(n_fields)]

    padded = np.zeros(
        (n_fields * math.ceil(len(candidates) / n_fields), candidates.shape[1]), dtype
    )
    padded[: len(candidates)] = candidates.astype(dtype)
    packed = sum(
        part << shift for part, shift in zip(np.split(padded + bias, n_fields), shifts)
    )
    anchors = anchors.astype(dtype)
    bias_correction = (bound - bias * anchors.sum(axis=1, keepdims=True)) * sum(
        1 << shift for shift in shifts
    )
    sums = anchors @ packed.T + bias_correction
    unpacked = np.concatenate(
        [sums >> shift & (1 << bits) - 1 for shift in shifts], axis=1
    )[:, : len(candidates)]
    return (unpacked if dtype is object else unpacked.view(np.int64)) - bound

"""Compute risk parity (equal risk contribution) weights from small covariance matrices."""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-13

# Rounding error can keep the Newton decrement above the convergence tolerance, but not above this looser one.
_ACCEPTANCE_TOLERANCE = 1e-8


def solve_equal_risk(covariances: np.ndarray) -> np.ndarray:
    """Compute risk parity weights for a batch of positive definite covariance matrices of the same size.

    The weights are proportional to the minimizer of the convex objective ``y'Cy / 2 - sum(log y)``. A damped Newton
    method converges to it from any positive starting point (Spinu, "An Algorithm for Computing Risk Parity Weights",
    2013). Raises ``ArithmeticError`` if the solver doesn't converge.
    """
    std_devs = np.sqrt(np.einsum("kii->ki", covariances))
    correlations = covariances / (std_devs[:, :, None] * std_devs[:, None, :])
    scaled_weights = np.ones_like(std_devs)
    for _ in range(_MAX_ITERATIONS):
        gradient = (
            np.einsum("kij,kj->ki", correlations, scaled_weights) - 1 / scaled_weights
        )
        hessian = (
            correlations
            + np.eye(scaled_weights.shape[1]) / scaled_weights[:, :, None] ** 2
        )
        step = np.linalg.solve(hessian, gradient[:, :, None])[:, :, 0]
        decrement = np.sqrt(np.abs((gradient * step).sum(axis=1, keepdims=True)))
        scaled_weights -= step / (1 + decrement)
        if decrement.max() < _CONVERGENCE_TOLERANCE:
            break
    if not decrement.max() < _ACCEPTANCE_TOLERANCE:
        raise ArithmeticError(
            f"The risk weights haven't converged after {_MAX_ITERATIONS} steps."
        )
    weights = scaled_weights / std_devs
    return weights / weights.sum(axis=1, keepdims=True)


def equal_risk_weights(matrix: Column) -> Column:
    """Compute risk parity weights for a flattened row-major matrix. Same-size matrices in a batch are solved together."""

    @pandas_udf("array<double>")
    def risk_weights_udf(matrices: pd.Series) -> pd.Series:
        results = [None] * len(matrices)
        for num_elements, indices in matrices.groupby(
            matrices.map(len)
        ).indices.items():
            num_assets = math.isqrt(num_elements)
            covariances = np.stack(matrices.iloc[indices].to_list()).reshape(
                -1, num_assets, num_assets
            )
            for index, weights in zip(indices, solve_equal_risk(covariances)):
                results[index] = weights
        return pd.Series(results, dtype=object)

    return risk_weights_udf(matrix)

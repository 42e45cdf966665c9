"""Newton's method on the feature points of one group, used to fit many small models in parallel.

This module runs inside executor tasks. It imports nothing from this package, so it can be pickled by value.
"""

import numpy as np
import pandas as pd

_MAX_ITERATIONS = 200
_MAX_HALVINGS = 60
_TOLERANCE = 1e-15


def fit_points(points: pd.DataFrame, features: list[str]) -> pd.DataFrame:
    """Minimise the mean log-loss plus ``l2 / 2`` times the squared weights. ``l2`` must be positive.

    Returns a single row with the ``group``, its counts, the feature ``weights``, the ``intercept`` and the
    ``objective``. The last three are null unless both classes are present.
    """
    counts = points["n_rows"].to_numpy()
    labels = points["label"].to_numpy()
    n_rows = int(counts.sum())
    n_positive = int(counts[labels == 1].sum())
    weights = intercept = objective = None
    if 0 < n_positive < n_rows:
        inputs = np.column_stack([points[features], np.ones(len(points))])
        penalty = points["l2"].iloc[0] * np.append(np.ones(len(features)), 0.0)
        # Negating the inputs of negative examples gives both classes the same loss, log(1 + exp(-margin)).
        *weights, intercept, objective = _minimise(
            inputs * (2.0 * labels - 1.0)[:, None], counts / n_rows, penalty
        )
    columns = ["group", "n_rows", "n_positive", "weights", "intercept", "objective"]
    return pd.DataFrame(
        [[points["group"].iloc[0], n_rows, n_positive, weights, intercept, objective]],
        columns=columns,
    )


def _minimise(
    inputs: np.ndarray, sample_weights: np.ndarray, penalty: np.ndarray
) -> list[float]:
    def compute_objective(params: np.ndarray) -> float:
        return float(
            sample_weights @ np.logaddexp(0.0, -inputs @ params)
            + penalty @ params**2 / 2
        )

    coefficients = np.zeros(inputs.shape[1])
    objective = compute_objective(coefficients)
    for _ in range(_MAX_ITERATIONS):
        error_prob = np.exp(-np.logaddexp(0.0, inputs @ coefficients))
        gradient = penalty * coefficients - inputs.T @ (sample_weights * error_prob)
        hessian = (
            inputs.T * (sample_weights * error_prob * (1.0 - error_prob))
        ) @ inputs + np.diag(penalty)
        direction = np.linalg.solve(hessian, gradient)
        if gradient @ direction < _TOLERANCE:
            break
        candidates = (
            coefficients - direction * 0.5**n_halvings
            for n_halvings in range(_MAX_HALVINGS)
        )
        accepted = next(
            (
                candidate
                for candidate in candidates
                if compute_objective(candidate) < objective
            ),
            None,
        )
        if accepted is None:
            break
        coefficients, objective = accepted, compute_objective(accepted)
    return [*coefficients, objective]

"""NumPy reference implementation of model training, used to verify queries that cannot be expressed in SQL."""

import numpy as np
import pandas as pd

from buysignal.plans.inputs_sql import (
    BATCH_FEATURES_CTE,
    DECODED_CTE,
    FEATURES_CTE,
    batch_features,
)
from tests.support import Run

COEFFICIENTS = ("w_clicks", "w_time", "intercept")


def load_window_features(run: Run) -> pd.DataFrame:
    return run.sql(f"WITH {FEATURES_CTE} SELECT * FROM features").to_pandas()


def load_trainable_batches(
    run: Run, from_messages: bool = False
) -> dict[int, pd.DataFrame]:
    """Return the feature rows of each trainable batch, in batch order. Each row includes its batch's ``n_events``."""
    ctes = (
        f"{DECODED_CTE}, {batch_features('decoded')}"
        if from_messages
        else BATCH_FEATURES_CTE
    )
    df = run.sql(
        f"WITH {ctes} SELECT * FROM batch_features JOIN trainable USING (batch_id)"
    ).to_pandas()
    return dict(iter(df.groupby("batch_id")))


def extract_coefficients(record: dict) -> np.ndarray:
    return np.array([record[name] for name in COEFFICIENTS])


def design_matrix(df: pd.DataFrame) -> np.ndarray:
    return np.column_stack([df.clicks_in_session, df.time_on_page, np.ones(len(df))])


def gradient_terms(df: pd.DataFrame, model: np.ndarray) -> np.ndarray:
    x = design_matrix(df)
    return x * ((1 + np.tanh(x @ model / 2)) / 2 - df.label.to_numpy())[:, None]


def apply_gradient_step(df: pd.DataFrame, model: np.ndarray) -> np.ndarray:
    return model - 0.05 * (
        gradient_terms(df, model).mean(axis=0) + 0.01 * model * [1, 1, 0]
    )


def objective(
    df: pd.DataFrame,
    model: np.ndarray,
    l2: float = 0.0,
    sample_weights: np.ndarray | None = None,
) -> float:
    logits = design_matrix(df) @ model
    losses = np.logaddexp(0, logits) - df.label.to_numpy() * logits
    return np.average(losses, weights=sample_weights) + l2 / 2 * (
        model[0] ** 2 + model[1] ** 2
    )


def fit_reference_model(
    df: pd.DataFrame, l2: float = 0.0, sample_weights: np.ndarray | None = None
) -> np.ndarray:
    """Minimize ``objective`` using iteratively reweighted least squares with a step size of 0.5."""
    x = design_matrix(df)
    model = np.zeros(3)
    ridge = l2 * np.array([1.0, 1.0, 0.0])
    normalized_weights = (
        np.full(len(df), 1 / len(df))
        if sample_weights is None
        else sample_weights / sample_weights.sum()
    )
    for _ in range(120):
        p = (1 + np.tanh(x @ model / 2)) / 2
        hessian = x.T @ (x * (normalized_weights * p * (1 - p))[:, None]) + np.diag(
            ridge
        )
        model -= (
            np.linalg.pinv(hessian)
            @ (normalized_weights @ gradient_terms(df, model) + ridge * model)
            / 2
        )
    return model

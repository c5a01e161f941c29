"""Cumulative-link (proportional odds) regression on sparse features (McCullagh, 1980)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from loadbay.llm.boosting import sigmoid


class CooMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    n_rows: int
    n_columns: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `X @ weights`."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `X.T @ weights`."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.n_columns
        )


@dataclass(frozen=True)
class OrdinalModel:
    """P(grade > k) = sigmoid(x . weights - thresholds[k]), with one weight vector for all k."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: CooMatrix) -> np.ndarray:
        """Return P(grade > k) for each row and threshold k. Each row sums to its expected grade."""
        return sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def fit_ordinal(
    features: CooMatrix, grades: np.ndarray, n_grades: int, l2: float, steps: int = 400
) -> OrdinalModel:
    """Fit grades from 0 to `n_grades` - 1 by maximising the L2-penalised likelihood with Adam.

    Thresholds are parameterised as the first threshold and the log gaps, which keeps them ordered.
    They are initialised from smoothed grade frequencies; empty input returns this initial model.
    """
    counts = np.bincount(grades, minlength=n_grades) + 0.5
    cdf = counts.cumsum()[:-1] / counts.sum()
    logits = np.log(cdf / (1 - cdf))
    params = np.concatenate(
        [np.zeros(features.n_columns), logits[:1], np.log(np.diff(logits))]
    )
    exp_avg = np.zeros_like(params)
    exp_avg_sq = np.zeros_like(params)
    for step in range(1, steps + 1):
        grad = _compute_gradient(params, features, grades, l2)
        exp_avg += 0.1 * (grad - exp_avg)
        exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
        direction = (
            exp_avg / (1 - 0.9**step) / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
        )
        params -= 0.3 * (1 - step / steps) * direction
    return _model_from_params(params, features.n_columns)


def _model_from_params(params: np.ndarray, n_weights: int) -> OrdinalModel:
    gaps = np.exp(params[n_weights + 1 :])
    return OrdinalModel(params[:n_weights], np.cumsum([params[n_weights], *gaps]))


def _compute_gradient(
    params: np.ndarray, features: CooMatrix, grades: np.ndarray, l2: float
) -> np.ndarray:
    """Return the gradient of the negative log-likelihood plus the L2 penalty on the weights."""
    model = _model_from_params(params, features.n_columns)
    cutpoints = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
    margins = features.times(model.weights)
    p_below = sigmoid(cutpoints[grades] - margins)
    p_above = sigmoid(margins - cutpoints[grades + 1])
    gap_term = (1 / np.expm1(np.diff(cutpoints).clip(1e-9, 700)))[grades]
    cutpoint_grad = np.bincount(grades, p_below + gap_term, len(cutpoints))
    cutpoint_grad = (
        cutpoint_grad - np.bincount(grades + 1, p_above + gap_term, len(cutpoints))
    )[1:-1]
    gap_grad = cutpoint_grad[::-1].cumsum()[::-1] * [1, *np.diff(model.thresholds)]
    return np.concatenate(
        [features.transposed_times(p_above - p_below) + l2 * model.weights, gap_grad]
    )

"""Positive-unlabeled (PU) learning of a linear classifier (Kiryo et al., NeurIPS 2017)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with ``values`` at ``rows`` and ``columns``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> SparseRows:
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_non_negative_pu(
    features: SparseRows,
    is_positive: np.ndarray,
    is_unlabeled: np.ndarray,
    prior: float,
    penalty: float,
    num_steps: int = 600,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimize the non-negative PU risk plus an L1 ``penalty``.

    ``prior`` is the fraction of unlabeled examples that are positive. The negative-class risk is
    therefore the loss of classifying unlabeled examples as negative, minus ``prior`` times the
    loss of classifying positives as negative. Overfitting the positives drives this estimate below
    zero; when that happens, the step does gradient ascent on it instead of minimizing the risk.

    The sigmoid loss is used because it is bounded, which limits how far the model can exploit
    sampling noise in that estimate. Features are evidence for the positive class, so weights are
    constrained to be non-negative.
    """
    positive_coefs = prior * is_positive / is_positive.sum()
    negative_coefs = is_unlabeled / is_unlabeled.sum() - positive_coefs
    parameters = np.append(np.zeros(features.shape[1]), np.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, num_steps + 1):
        scores = sigmoid(features.times(parameters[:-1]) + parameters[-1])
        score_grads = (
            negative_coefs - positive_coefs
            if negative_coefs @ scores >= 0
            else -negative_coefs
        )
        margin_grads = score_grads * scores * (1 - scores)
        gradient = np.append(
            features.transposed().times(margin_grads) + penalty, margin_grads.sum()
        )
        # Adam update, with a learning rate that decays linearly to zero.
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        parameters -= 0.3 * (1 - step / num_steps) * update
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])

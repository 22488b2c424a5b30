"""Cumulative-link ordinal regression: P(grade > level j) = sigmoid(sum of a row's feature weights - threshold j)."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm import ragged

# Forward selection adds features in small batches, highest gain first, as long as one of the trial
# weights improves the penalized log-likelihood by more than this.
_MIN_GAIN = 3.0
_TRIAL_WEIGHTS = (-5.0, -2.0, -0.5, 0.5, 2.0, 5.0)
_FEATURES_PER_PASS = 32
_MIN_DOC_FREQUENCY = 3

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model with shared ``weights`` for the sorted ``features`` and ascending ``thresholds`` between ``grades``."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def scores(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the sum of each row's feature weights. Unknown features are ignored."""
        known_indices = np.flatnonzero(np.isin(features, self.features, kind="table"))
        weights = self.weights[np.searchsorted(self.features, features[known_indices])]
        return np.bincount(
            ragged.parent_index_at(bounds, known_indices), weights, len(bounds) - 1
        ).astype(np.float64)


def fit_ordinal(
    features: np.ndarray,
    bounds: np.ndarray,
    ratings: np.ndarray,
    *,
    max_features: int,
    ridge: float
) -> OrdinalModel:
    """Fit the model by maximizing the ridge-penalized likelihood with forward feature selection.

    Excluding uninformative features prevents noise from accumulating over the thousands of words in a long text.
    """
    grades, levels = np.unique(ratings, return_inverse=True)
    num_thresholds = max(0, len(grades) - 1)
    candidates, chunks = _frequent_features(features, bounds)
    selected = np.zeros(0, np.int64)
    parameters = np.zeros(num_thresholds)
    while num_thresholds:
        feature_to_column = np.full(len(candidates), -1)
        feature_to_column[selected] = np.arange(len(selected))
        rows, feature_indices = np.hstack(
            [chunk[:, feature_to_column[chunk[1]] >= 0] for chunk in chunks]
        )
        likelihood = _OrdinalLikelihood(
            rows, feature_to_column[feature_indices], levels, num_thresholds, ridge
        )
        parameters = minimise_lbfgs(likelihood.objective, parameters)

        gain = np.zeros(len(candidates))
        for weight in _TRIAL_WEIGHTS:
            row_gains = likelihood.gains(parameters, weight)
            feature_gains = sum(
                np.bincount(chunk[1], row_gains[chunk[0]], len(candidates))
                for chunk in chunks
            )
            gain = np.maximum(gain, feature_gains - ridge * weight**2 / 2)
        informative = np.flatnonzero((gain > _MIN_GAIN) & (feature_to_column < 0))
        max_new_features = min(_FEATURES_PER_PASS, max_features - len(selected))
        new_features = informative[
            np.argsort(-gain[informative], kind="stable")[:max_new_features]
        ]
        if not len(new_features):
            break
        selected = np.append(selected, new_features)
        parameters = np.append(parameters, np.zeros(len(new_features)))
    order = np.argsort(selected)
    return OrdinalModel(
        grades,
        _decode_thresholds(parameters[:num_thresholds]),
        candidates[selected[order]],
        parameters[num_thresholds:][order],
    )


def _frequent_features(
    features: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the features that meet the minimum document frequency, and their (row, feature index) pairs in chunks."""
    doc_frequencies = np.zeros(features.max(initial=0) + 1, np.int32)
    np.add.at(doc_frequencies, features, np.int32(1))
    is_frequent = doc_frequencies >= _MIN_DOC_FREQUENCY
    feature_ranks = np.cumsum(is_frequent, out=doc_frequencies)
    chunks = []
    for rows in ragged.batch_slices(bounds, 2**18):
        start, end = bounds[rows.start], bounds[rows.stop]
        positions = start + np.flatnonzero(is_frequent[features[start:end]])
        chunks.append(
            np.array(
                [
                    ragged.parent_index_at(bounds, positions),
                    feature_ranks[features[positions]] - 1,
                ],
                np.int32,
            )
        )
    return np.flatnonzero(is_frequent), chunks


def _decode_thresholds(parameters: np.ndarray) -> np.ndarray:
    """Map parameters to ordered thresholds: the first is unconstrained and the rest add softplus increments."""
    return np.cumsum(np.append(parameters[:1], np.logaddexp(0, parameters[1:])))


def _log_sigmoid(values: np.ndarray) -> np.ndarray:
    return -np.logaddexp(0, -values)


@dataclass(frozen=True)
class _OrdinalLikelihood:
    """Penalized negative log-likelihood over a sparse feature matrix with entries at ``(rows[i], columns[i])``.

    The first ``cuts`` parameters encode the thresholds, and the rest are feature weights.
    """

    rows: np.ndarray
    columns: np.ndarray
    level: np.ndarray
    cuts: int
    ridge: float

    def objective(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[self.cuts :]
        losses, grad_lower, grad_upper = self._terms(parameters)
        grad_thresholds = (
            np.bincount(self.level, grad_lower)[1:]
            + np.bincount(self.level, grad_upper)[:-1]
        )
        grad_increments = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.exp(_log_sigmoid(parameters[1 : self.cuts]))
        )
        grad_weights = self.ridge * weights - np.bincount(
            self.columns, (grad_lower + grad_upper)[self.rows], len(weights)
        )
        return losses.sum() + self.ridge * (weights @ weights) / 2, np.append(
            grad_increments, grad_weights
        )

    def gains(self, parameters: np.ndarray, shift: float) -> np.ndarray:
        """Return the reduction in each row's loss when ``shift`` is added to its score."""
        return self._terms(parameters)[0] - self._terms(parameters, shift)[0]

    def _terms(
        self, parameters: np.ndarray, shift: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's negative log-likelihood and its derivatives with respect to its lower and upper thresholds."""
        score = shift + np.bincount(
            self.rows, parameters[self.cuts :][self.columns], len(self.level)
        )
        edges = np.concatenate(
            [[-np.inf], _decode_thresholds(parameters[: self.cuts]), [np.inf]]
        )
        # Compute sigmoid(upper) - sigmoid(lower) as a product of three factors to avoid catastrophic cancellation.
        log_p_above = _log_sigmoid(score - edges[self.level])
        log_p_below = _log_sigmoid(edges[self.level + 1] - score)
        gap_factor = np.maximum(-np.expm1(-np.diff(edges)), np.finfo(float).eps)[
            self.level
        ]
        grad_log_gap = (1 - gap_factor) / gap_factor
        return (
            -(log_p_above + log_p_below + np.log(gap_factor)),
            grad_log_gap - np.expm1(log_p_above),
            np.expm1(log_p_below) - grad_log_gap,
        )


def minimise_lbfgs(
    objective: Objective, point: np.ndarray, tolerance: float = 1e-5
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search until the relative loss improvement is within ``tolerance``."""
    loss, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    while True:
        direction, alphas = gradient.copy(), []
        for step, grad_delta in reversed(history):
            alphas.append((step @ direction) / (step @ grad_delta))
            direction -= alphas[-1] * grad_delta
        step, grad_delta = (
            history[-1]
            if history
            else (np.ones(1), np.full(1, 1 + np.linalg.norm(gradient)))
        )
        direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
        for step, grad_delta in history:
            direction += step * (
                alphas.pop() - (grad_delta @ direction) / (step @ grad_delta)
            )

        new_loss, new_gradient = objective(point - direction)
        while new_loss > loss - 1e-4 * (gradient @ direction):
            direction /= 2
            new_loss, new_gradient = objective(point - direction)
        if direction @ (gradient - new_gradient) > 0:
            history.append((-direction, new_gradient - gradient))
        if loss - new_loss <= tolerance * max(1.0, abs(loss)):
            return point - direction
        point = point - direction
        loss = new_loss
        gradient = new_gradient

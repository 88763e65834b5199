"""A generalised additive classifier with pairwise interactions (Lou et al., 2013).

The log-odds are a sum of table lookups: one table per binned feature, and a 2D table for each
selected feature pair. Tables are trained by cyclic boosting: each term in turn fits one shallow
tree to the residuals, so that the effect is spread across correlated features.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from rollbook.llm.arrays import sigmoid

Term = tuple[int, ...]

_MAX_BINS = 32
_LEARNING_RATE = 0.1
_L2_PENALTY = 2.0
_MAX_ROUNDS = 400
_PATIENCE = 5
_MIN_GAIN_PER_ROW = 1e-4
_NUM_BAGS = 5
_MIN_ROWS_FOR_VALIDATION = 50
_ROUNDS_WITHOUT_VALIDATION = 40


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: bin `edges` per feature and a table of log-odds contributions per term."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of features."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.ravel()[_cells(bins, term)]
        return sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray, targets: np.ndarray, num_pairs: int
) -> AdditiveModel:
    """Fit a model to `targets` between 0 and 1. Rows must already be in random order.

    The result averages several models, each early-stopped on its own validation fold. All use the
    `num_pairs` feature pairs that best explain the residuals of the first model's main effects.
    With empty input, the model always predicts 0.5.
    """
    intercept = float(np.log((targets.sum() + 0.5) / ((1 - targets).sum() + 0.5)))
    if not len(targets):
        return AdditiveModel([np.zeros(0)] * features.shape[1], intercept, {})
    edges = [_bin_edges(column) for column in features.T]
    bins = _bin_features(features, edges)
    tables: dict[Term, np.ndarray] = {}
    interactions = None
    for bag in range(_NUM_BAGS):
        is_validation = (np.arange(len(targets)) % _NUM_BAGS == bag) & (
            len(targets) >= _MIN_ROWS_FOR_VALIDATION
        )
        booster = _Booster(bins, targets, is_validation, intercept)
        main_effects = booster.boost([(feature,) for feature in range(len(edges))])
        if interactions is None:
            interactions = booster.strongest(
                list(combinations(range(len(edges)), 2)), num_pairs
            )
        for term, table in (main_effects | booster.boost(interactions)).items():
            tables[term] = tables.get(term, 0) + table / _NUM_BAGS
    return AdditiveModel(edges, intercept, tables)


class _Booster:
    """A cyclic booster that fits on the training rows and tracks the log-odds of all rows."""

    def __init__(
        self,
        bins: np.ndarray,
        targets: np.ndarray,
        is_validation: np.ndarray,
        intercept: float,
    ) -> None:
        order = np.argsort(is_validation, kind="stable")
        self.bins = bins[:, order]
        self.targets = targets[order]
        self.training = int((~is_validation).sum())
        self.log_odds = np.full(len(targets), intercept)

    def boost(self, terms: list[Term]) -> dict[Term, np.ndarray]:
        """Boost `terms` cyclically and return their tables from the best validation round."""
        cells = {term: _cells(self.bins, term) for term in terms}
        tables = {term: np.zeros((_MAX_BINS,) * len(term)) for term in terms}
        num_validation = len(self.targets) - self.training
        best_loss = self._validation_loss()
        best_state = (tables, self.log_odds)
        best_round = 0
        for round_idx in range(
            _MAX_ROUNDS if num_validation else _ROUNDS_WITHOUT_VALIDATION
        ):
            tables = dict(tables)
            for term in terms:
                hist = self._histogram(cells[term], len(term), self._derivatives())
                step = _LEARNING_RATE * _fit_tree(hist, depth=2)[0]
                tables[term] = tables[term] + step
                self.log_odds = self.log_odds + step.ravel()[cells[term]]
            if (
                loss := self._validation_loss()
            ) <= best_loss - _MIN_GAIN_PER_ROW * num_validation:
                best_loss = loss
                best_state = (tables, self.log_odds)
                best_round = round_idx
            elif round_idx - best_round >= _PATIENCE:
                break
        tables, self.log_odds = best_state
        return tables

    def strongest(self, terms: list[Term], top_k: int) -> list[Term]:
        """Return the `top_k` terms ranked by the gain of a single tree."""
        derivatives = self._derivatives()

        def compute_gain(term: Term) -> float:
            return _fit_tree(
                self._histogram(_cells(self.bins, term), len(term), derivatives), 2
            )[1]

        return sorted(terms, key=compute_gain, reverse=True)[:top_k]

    def _derivatives(self) -> tuple[np.ndarray, np.ndarray]:
        probs = 0.5 + 0.5 * np.tanh(self.log_odds[: self.training] / 2)
        return self.targets[: self.training] - probs, probs * (1 - probs)

    def _histogram(
        self, cells: np.ndarray, ndim: int, derivatives: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        sums = [
            np.bincount(cells[: self.training], values, _MAX_BINS**ndim)
            for values in derivatives
        ]
        return np.reshape(sums, (2, *[_MAX_BINS] * ndim))

    def _validation_loss(self) -> float:
        log_odds = self.log_odds[self.training :]
        targets = self.targets[self.training :]
        return float((np.logaddexp(0, log_odds) - targets * log_odds).sum())


def _fit_tree(
    hist: np.ndarray, depth: int, excluded_axis: int = 0
) -> tuple[np.ndarray, float]:
    """Fit a greedy tree to a gradient and Hessian histogram.

    Return the Newton step per cell and the tree's gain. With two features, the second level splits
    on the feature that the first level did not use.
    """
    shape = hist.shape[1:]
    splits = []
    for axis in range(1, hist.ndim):
        if (
            depth
            and hist.shape[axis] > 1
            and (axis != excluded_axis or len(shape) == 1)
        ):
            marginal = hist if len(shape) == 1 else hist.sum(axis=3 - axis)
            left_sums = marginal.cumsum(axis=1)
            gains = _gain(left_sums[:, :-1]) + _gain(
                left_sums[:, -1:] - left_sums[:, :-1]
            )
            splits.append((gains.max(), axis, int(gains.argmax()) + 1))
    if not splits:
        total = hist.reshape(2, -1).sum(axis=1)
        return np.full(shape, total[0] / (total[1] + _L2_PENALTY)), _gain(total)
    _, axis, split = max(splits)
    children = (
        (hist[:, :split], hist[:, split:])
        if axis == 1
        else (hist[..., :split], hist[..., split:])
    )
    steps, gains = zip(
        *(_fit_tree(child, depth - 1, axis) for child in children), strict=True
    )
    return np.concatenate(steps, axis=axis - 1), sum(gains)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute bin edges midway between adjacent values, at quantiles and in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    num_gaps = _MAX_BINS // 4
    ranks = np.linspace(0, len(values), _MAX_BINS - num_gaps + 1)[1:-1]
    quantile_idx = np.searchsorted(counts.cumsum(), ranks)
    lower_idx = np.union1d(
        quantile_idx, np.argsort(-np.diff(distinct), kind="stable")[:num_gaps]
    )
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.array(list(map(np.searchsorted, edges, features.T)))


def _cells(bins: np.ndarray, term: Term) -> np.ndarray:
    return np.ravel_multi_index(
        [bins[feature] for feature in term], (_MAX_BINS,) * len(term)
    )

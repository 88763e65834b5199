"""A tree-structured conditional random field (CRF) with binary node states.

A labelling's score is the sum of the unary potentials of the nodes in state 1 and the pairwise
potentials of all parent-child edges. On a tree, one upward and one downward pass of sum-product
message passing give exact marginals, and therefore the exact gradient of the likelihood.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from rollbook.llm.arrays import run_offsets, sigmoid

_MAX_ITERATIONS = 120
_LBFGS_HISTORY_SIZE = 20
_CONVERGENCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Trees:
    """Per-node arrays: parent (itself for a root), depth, role (selects weights) and features."""

    parents: np.ndarray
    depths: np.ndarray
    roles: np.ndarray
    features: np.ndarray

    def levels(self) -> list[np.ndarray]:
        """Return node indices grouped by depth, roots first."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, run_offsets(self.depths[order])[1:-1])


@dataclass(frozen=True)
class TreeModel:
    """CRF parameters.

    Indexed as ``weights[feature, role]`` and ``couplings[child role, parent state, child state]``.
    """

    weights: np.ndarray
    couplings: np.ndarray

    def marginals(self, trees: Trees) -> np.ndarray:
        """Return each node's marginal probability of state 1."""
        return self.sum_product(trees, trees.levels())[0]

    def sum_product(
        self, trees: Trees, levels: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Run belief propagation and return P(node = 1), P(node = 1 | parent state) and log Z."""
        nodes = np.arange(len(trees.parents))
        scores = trees.features @ self.weights.astype(np.float32)
        # Accumulates each node's log-odds given all the evidence in its subtree.
        belief = scores[nodes, trees.roles].astype(float)
        coupling = self.couplings.transpose(1, 2, 0)[..., trees.roles]
        log_partition = 0.0
        for level in reversed(levels[1:]):
            pairwise = coupling[..., level]
            msg_off, msg_on = np.logaddexp(
                pairwise[:, 0], pairwise[:, 1] + belief[level]
            )
            np.add.at(belief, trees.parents[level], msg_on - msg_off)
            log_partition += msg_off.sum()
        log_partition += np.logaddexp(0, belief[levels[0]]).sum()

        p_cond = sigmoid(coupling[:, 1] - coupling[:, 0] + belief)
        marginals = np.empty(len(nodes))
        marginals[levels[0]] = sigmoid(belief[levels[0]])
        for level in levels[1:]:
            p_parent = marginals[trees.parents[level]]
            marginals[level] = (1 - p_parent) * p_cond[0, level] + p_parent * p_cond[
                1, level
            ]
        return marginals, p_cond, log_partition


def fit_tree_model(
    trees: Trees, labels: np.ndarray, n_roles: int, l2: float
) -> TreeModel:
    """Fit the CRF to `labels` by maximum likelihood, with L2 regularisation of strength `l2`."""
    levels = trees.levels()
    n_features = trees.features.shape[1]
    role_mask = (trees.roles[:, None] == np.arange(n_roles)).astype(np.float32)
    child_role_mask = role_mask * (trees.depths > 0)[:, None]

    def unpack_model(parameters: np.ndarray) -> TreeModel:
        weights, couplings = np.split(parameters, [n_features * n_roles])
        return TreeModel(
            weights.reshape(n_features, n_roles), couplings.reshape(n_roles, 2, 2)
        )

    def compute_counts(marginals: np.ndarray, p_cond: np.ndarray) -> np.ndarray:
        """Return the expected feature count (sufficient statistic) for each parameter."""
        p_parent = np.array([1 - marginals[trees.parents], marginals[trees.parents]])
        edge_counts = (
            np.stack([p_parent * (1 - p_cond), p_parent * p_cond], axis=1)
            @ child_role_mask
        )
        feature_counts = trees.features.T @ (
            role_mask * marginals[:, None].astype(np.float32)
        )
        return np.concatenate(
            [feature_counts.ravel(), edge_counts.transpose(2, 0, 1).ravel()]
        )

    observed_counts = compute_counts(
        labels.astype(float), np.array([labels, labels], float)
    )

    def compute_loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, p_cond, log_partition = unpack_model(parameters).sum_product(
            trees, levels
        )
        loss = (
            log_partition - parameters @ observed_counts + l2 * parameters @ parameters
        )
        return (
            loss,
            compute_counts(marginals, p_cond) - observed_counts + 2 * l2 * parameters,
        )

    return unpack_model(
        _minimise_lbfgs(compute_loss_and_gradient, np.zeros(len(observed_counts)))
    )


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise a smooth convex function from `x` using L-BFGS with backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = loss_fn(x)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ step / (s @ y))
            step = step - alphas[-1] * y
        if history:
            s, y = history[-1]
            step = step * (s @ y / (y @ y))
        else:
            step = step / max(1.0, np.linalg.norm(step))
        for (s, y), alpha in zip(history, reversed(alphas), strict=True):
            step = step + (alpha - y @ step / (s @ y)) * s

        while -(gradient @ step) > _CONVERGENCE_TOLERANCE * loss:
            next_loss, next_gradient = loss_fn(x + step)
            if next_loss <= loss + 1e-4 * (gradient @ step):
                break
            step = step / 2
        else:
            return x
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        x = x + step
        loss = next_loss
        gradient = next_gradient
    return x

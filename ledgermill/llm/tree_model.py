"""A tree-structured conditional random field, with exact inference by sum-product.

Each node takes one of a few states. The pairwise potential scores a child's states given each
parent state, based on the child's features, and the unary potential adds the node's own evidence.
Messages are passed from the leaves to the root and back, so each marginal reflects the whole tree.
Computation is vectorized across trees, one level at a time.
"""

from dataclasses import dataclass

import numpy as np

from ledgermill.llm.arrays import run_offsets

_STEPS, _STEP_SIZE, _RIDGE = 150, 0.25, 0.05
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99


class Forest:
    """A set of trees defined by each node's `parent` and `depth`. Roots have depth 0."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray):
        order = np.argsort(depth, kind="stable")
        self.parent = parent
        self.roots, *self.levels = np.split(order, run_offsets(depth[order])[1:-1])

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Return each node's subtree sum, including its own value."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def inherit(self, values: np.ndarray) -> np.ndarray:
        """Return the values with each zero filled from the nearest non-zero ancestor."""
        values = values.copy()
        for level in self.levels:
            values[level] = np.where(
                values[level], values[level], values[self.parent[level]]
            )
        return values


def compute_edge_marginals(
    forest: Forest, pairwise: np.ndarray, log_unary: np.ndarray
) -> np.ndarray:
    """Return the joint probability of parent state s and node state t, indexed `[node, s, t]`.

    `pairwise` holds the potentials in the same layout. A root's parent is treated as in state 0.
    """
    log_inside = log_unary.T.copy()
    conditionals = np.empty_like(pairwise)
    for level in reversed([forest.roots, *forest.levels]):
        belief = np.exp(log_inside[:, level] - log_inside[:, level].max(axis=0)).T
        joint = pairwise[level] * belief[:, None, :]
        upward = np.einsum("nst->ns", joint)
        conditionals[level] = joint / upward[:, :, None]
        if level is not forest.roots:
            for log_belief, log_message in zip(log_inside, np.log(upward).T):
                np.add.at(log_belief, forest.parent[level], log_message)

    marginals = conditionals
    marginals[forest.roots, 1:] = 0
    for level in forest.levels:
        downward = np.einsum("nst->nt", marginals[forest.parent[level]])
        marginals[level] *= downward[:, :, None]
    return marginals


@dataclass(frozen=True)
class TreeModel:
    """A tree CRF. Each feature has one weight row per parent state, plus one for unary potentials.

    Log unary potentials are scaled by `node_weights`, which should sum to 1 per tree so that a
    thousand paragraphs influence their ancestors no more than ten that fill the same page.
    """

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        forest: Forest,
        features: np.ndarray,
        node_weights: np.ndarray,
        allowed_states: np.ndarray,
    ) -> "TreeModel":
        """Maximize the likelihood that each node is in one of its label's `allowed_states`.

        The gradient is the difference between the label-constrained and unconstrained marginals.
        """
        num_states = allowed_states.shape[1]
        weights = np.zeros((features.shape[1], num_states + 1, num_states))
        first_moment = 0
        second_moment = 0
        log_mask = np.where(allowed_states, 0, -np.inf)
        for step in range(1, _STEPS + 1):
            pairwise, log_unary = cls(weights).potentials(features, node_weights)
            residual = compute_edge_marginals(forest, pairwise, log_unary + log_mask)
            residual -= compute_edge_marginals(forest, pairwise, log_unary)
            pairwise_grad = (
                residual - np.einsum("nst->ns", residual)[:, :, None] * pairwise
            )
            unary_grad = np.einsum("nst,n->nt", residual, node_weights)[:, None, :]
            gradient = (
                np.tensordot(features.T, np.hstack([pairwise_grad, unary_grad]), 1)
                - _RIDGE * weights
            )
            first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * gradient
            second_moment = (
                _SCALE_MEMORY * second_moment + (1 - _SCALE_MEMORY) * gradient**2
            )
            weights += (
                _STEP_SIZE
                * first_moment
                / (np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + 1)
            )
        return cls(weights)

    def potentials(
        self, features: np.ndarray, node_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise potentials and the log unary potentials."""
        scores = np.tensordot(features, self.weights, 1)
        odds = np.exp(scores[:, :-1])
        return (
            odds / np.einsum("nst->ns", odds)[:, :, None],
            scores[:, -1] * node_weights[:, None],
        )

    def marginals(
        self, forest: Forest, features: np.ndarray, node_weights: np.ndarray
    ) -> np.ndarray:
        """Return the marginal probability of each state for each node."""
        return np.einsum(
            "nst->nt",
            compute_edge_marginals(forest, *self.potentials(features, node_weights)),
        )

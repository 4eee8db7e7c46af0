"""A tree-structured conditional random field (CRF) with exact sum-product inference.

Trees are batched into one forest and processed level by level, so each step is vectorized.
"""

from dataclasses import dataclass

import numpy as np

from meterhouse.llm.training import Weights, minimize

HIDDEN_UNITS = 32


class Forest:
    """A batch of trees, represented by each node's ``parent`` index (-1 for a root) and depth."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray) -> None:
        self.parent, self.depth = parent, depth
        depth_order = np.argsort(depth, kind="stable")
        self.levels = np.split(
            depth_order, np.flatnonzero(np.diff(depth[depth_order])) + 1
        )[1:]

    def gather(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        """Aggregate each node's value with those of all its descendants."""
        result = values.copy()
        for level in reversed(self.levels):
            reducer.at(result, self.parent[level], result[level])
        return result

    def inherit(self, values: np.ndarray, reducer: np.ufunc = np.maximum) -> np.ndarray:
        """Aggregate each node's value with those of all its ancestors."""
        result = values.copy()
        for level in self.levels:
            result[level] = reducer(result[level], result[self.parent[level]])
        return result


Batch = tuple[Forest, np.ndarray, np.ndarray]


def sum_product(
    forest: Forest, unary: np.ndarray, pairwise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node marginals and the expected edge count for each pair of states.

    ``unary`` holds log-potentials by node and state, and ``pairwise`` by parent and child state.
    """
    edge_potentials = np.exp(pairwise - pairwise.max())
    log_beliefs = unary.copy()
    upward_messages = np.ones_like(unary)
    for level in reversed(forest.levels):
        upward_messages[level] = _softmax(log_beliefs[level]) @ edge_potentials.T
        for state, log_messages in enumerate(np.log(upward_messages[level]).T):
            np.add.at(log_beliefs[:, state], forest.parent[level], log_messages)

    marginals = _softmax(log_beliefs)
    edge_counts = np.zeros_like(edge_potentials)
    for level in forest.levels:
        downward_messages = marginals[forest.parent[level]] / upward_messages[level]
        edge_counts += edge_potentials * (downward_messages.T @ marginals[level])
        marginals[level] *= downward_messages @ edge_potentials
    return marginals, edge_counts


@dataclass(frozen=True)
class TreeField:
    """A tree CRF with parent-child log-potentials and a one-hidden-layer network for unary ones.

    The hidden layer captures feature interactions: a short line alone is a weak signal, but a short
    line at the start of one of several similar containers indicates a signature.
    """

    weights: Weights

    @classmethod
    def fit(
        cls, batches: list[Batch], num_features: int, num_states: int, steps: int
    ) -> "TreeField":
        """Maximize the conditional likelihood over ``(forest, features, labels)`` batches."""
        rng = np.random.default_rng(0)
        initial_weights = {
            "hidden": rng.normal(
                scale=num_features**-0.5, size=(num_features, HIDDEN_UNITS)
            ),
            "unary": np.zeros((HIDDEN_UNITS, num_states)),
            "pairwise": np.zeros((num_states, num_states)),
        }

        def compute_batch_gradient(weights: Weights) -> Weights:
            return cls(weights).gradient(*batches[rng.integers(len(batches))])

        return cls(
            minimize(
                compute_batch_gradient,
                initial_weights,
                steps if batches else 0,
                rate=0.03,
                ridge=2e-4,
            )
        )

    def marginals(self, forest: Forest, features: np.ndarray) -> np.ndarray:
        """Return the marginal probability of each state for each node."""
        return self._infer(forest, self._encoded(features))[0]

    def gradient(
        self, forest: Forest, features: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Return the gradient of the negative log-likelihood of ``labels``, averaged over nodes."""
        activations = self._encoded(features)
        marginals, expected_edge_counts = self._infer(forest, activations)
        one_hot = np.eye(len(expected_edge_counts))[labels]
        has_parent = forest.parent >= 0
        observed_edge_counts = (
            one_hot[forest.parent[has_parent]].T @ one_hot[has_parent]
        )
        grad_unary = (marginals - one_hot) / len(labels)
        grad_hidden = grad_unary @ self.weights["unary"].T * (activations > 0)
        return {
            "hidden": features.T @ grad_hidden.astype(features.dtype),
            "unary": activations.T @ grad_unary,
            "pairwise": (expected_edge_counts - observed_edge_counts) / len(labels),
        }

    def _encoded(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.weights["hidden"].astype(features.dtype), 0)

    def _infer(
        self, forest: Forest, activations: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return sum_product(
            forest, activations @ self.weights["unary"], self.weights["pairwise"]
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)

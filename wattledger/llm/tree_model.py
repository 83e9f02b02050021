"""Tree-structured conditional random field with exact inference by sum-product message passing.

Each node is *layout* (only a wrapper around the article), *content* or *boilerplate*. A potential on every
parent-child edge scores the nine state pairs from the child's features. The upward pass propagates evidence
from paragraphs to their container, and the downward pass propagates context, such as a paragraph being inside
a comment thread. Trees from many pages are processed as a batch, one depth level at a time.
"""

from collections.abc import Sequence

import numpy as np

from wattledger.llm.fitting import minimise_with_adam

LAYOUT, CONTENT, BOILERPLATE = STATES = range(3)

_VOTES_PER_DEPTH = 8


class Forest:
    """A batch of trees, each defined by its nodes' parents and depths. Nodes are indexed consecutively across trees."""

    def __init__(
        self, parents: Sequence[Sequence[int]], depths: Sequence[Sequence[int]]
    ) -> None:
        sizes = [len(tree) for tree in parents]
        self.starts = np.cumsum([0, *sizes])
        self.parents = np.concatenate(parents) + np.repeat(self.starts[:-1], sizes)
        depth = np.concatenate(depths)
        self.roots, *self.levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )
        # Average the messages from a node's children and cap the total message weight at each depth.
        # Otherwise, the text blocks of a thousand paragraphs would overwhelm their container's own evidence.
        child_counts = np.bincount(self.parents, weights=depth > 0)
        shares = np.ones(len(depth))
        for level in self.levels:
            shares[level] = (
                shares[self.parents[level]] / child_counts[self.parents[level]]
            )
        message_weights = np.minimum(
            1 / np.where(depth > 0, child_counts[self.parents], 1),
            _VOTES_PER_DEPTH * shares,
        )
        self.damping = (1 - message_weights)[:, None, None]

    def pair_marginals(self, scores: np.ndarray) -> np.ndarray:
        """Compute pairwise marginals from edge scores. Both arrays are indexed by (node, parent state, state).

        Each root is treated as the child of a virtual layout node.
        """
        potentials = scores - self.damping * _log_sum_exp(scores)
        upward_messages = np.zeros((len(scores), len(STATES)))
        for level in reversed(self.levels):
            messages = _log_sum_exp(potentials[level] + upward_messages[level, None, :])
            np.add.at(upward_messages, self.parents[level], messages[:, :, 0])

        marginals = _softmax(potentials + upward_messages[:, None, :])
        marginals[self.roots] *= np.eye(len(STATES))[LAYOUT, :, None]
        for level in self.levels:
            marginals[level] *= marginals[self.parents[level]].sum(axis=1)[:, :, None]
        return marginals


def fit_weights(
    forest: Forest,
    features: np.ndarray,
    node_types: np.ndarray,
    states: np.ndarray,
    steps: int,
    l2_penalty: float,
) -> np.ndarray:
    """Fit weights, indexed by feature and state pair, that maximise the L2-regularised likelihood of ``states``.

    ``features`` is a binary matrix with one row per node type, and ``node_types`` maps each node to its row.
    """
    parent_states = states[forest.parents]
    parent_states[forest.roots] = LAYOUT
    observed = np.zeros((len(states), len(STATES), len(STATES)))
    observed[np.arange(len(states)), parent_states, states] = 1

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        scores = np.tensordot(features, weights, 1)
        residuals = forest.pair_marginals(scores[node_types]) - observed
        residuals -= (
            forest.damping
            * _softmax(scores)[node_types]
            * residuals.sum(axis=2, keepdims=True)
        )
        residuals_by_type = np.stack(
            [
                np.bincount(node_types, pair)
                for pair in residuals.reshape(len(states), -1).T
            ],
            axis=1,
        )
        return (features.T @ residuals_by_type).reshape(
            weights.shape
        ) + l2_penalty * weights

    return minimise_with_adam(
        compute_gradient,
        np.zeros((features.shape[1], *observed.shape[1:])),
        steps,
        step_size=0.3,
    )


def _log_sum_exp(values: np.ndarray) -> np.ndarray:
    layout, content, boilerplate = np.split(values, len(STATES), axis=-1)
    max_value = np.maximum(np.maximum(layout, content), boilerplate)
    return max_value + np.log(
        np.exp(layout - max_value)
        + np.exp(content - max_value)
        + np.exp(boilerplate - max_value)
    )


def _softmax(values: np.ndarray) -> np.ndarray:
    return np.exp(values - _log_sum_exp(values))

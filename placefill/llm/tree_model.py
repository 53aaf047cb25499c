"""A conditional random field on element trees, with exact inference by sum-product message passing.

Each node is a *wrapper* around the article, *content*, or *clutter*. The pairwise potential between a node and its
parent is log-linear in the node's features, with separate weights for each pair of states. Clutter can only
contain clutter, and content cannot contain a wrapper. Trees are processed in batches, one depth level at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from placefill.llm import numerics

WRAPPER, CONTENT, CLUTTER = STATES = range(3)

_LOG_ZERO = -1e30
_STEPS, _RATE, _PENALTY = 80, 0.4, 1.0


@dataclass(frozen=True)
class Forest:
    """A batch of trees in flat arrays. A root is its own ``parent``, and ``levels`` groups non-root nodes by depth."""

    parent: np.ndarray
    tree: np.ndarray
    roots: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, trees: Sequence[Sequence[int]]) -> "Forest":
        """Build a forest from each tree's parent indices. The root must come first, and parents before children."""
        depths = []
        for parents in trees:
            root = len(depths)
            depths.append(0)
            for parent in parents[1:]:
                depths.append(depths[root + parent] + 1)
        sizes = np.array([len(parents) for parents in trees])
        roots = numerics.lengths_to_offsets(sizes)[:-1]
        tree_ids = np.repeat(np.arange(len(trees)), sizes)
        levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )
        return cls(
            np.maximum(np.concatenate(trees), 0) + roots[tree_ids],
            tree_ids,
            roots,
            levels[1:],
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        sums = values.astype(float)
        for level in self.levels:
            sums[level] += sums[self.parent[level]]
        return sums

    def nearest_above(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by ``mask``, falling back to its root."""
        nearest = np.arange(len(mask))
        for level in self.levels:
            nearest[level] = np.where(mask[level], level, nearest[self.parent[level]])
        return nearest

    def per_tree(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values`` within each tree and broadcast the result to its nodes."""
        return reducer.reduceat(values, self.roots)[self.tree]

    def best(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of the first node with the maximum value in each tree, if that maximum is positive."""
        indices = np.arange(len(values))
        is_max = (values > 0) & (values == self.per_tree(np.maximum, values))
        return indices == self.per_tree(
            np.minimum, np.where(is_max, indices, len(values))
        )


def compute_marginals(
    forest: Forest, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute pairwise marginals: ``[a, b, n]`` is the probability that node n has state b and its parent state a.

    ``weights[a, b]`` holds the feature weights for that pair of states. Roots are always wrappers.
    """
    beliefs = np.einsum("abf,nf->abn", weights, features, optimize=True)
    beliefs[np.tril_indices(len(STATES), -1)] = _LOG_ZERO

    # Upward pass: each node sends its parent the log-sum-exp of its subtree's scores for each parent state.
    inside_scores = np.zeros((len(STATES), len(features)))
    for level in reversed(forest.levels):
        scores = beliefs[:, :, level] + inside_scores[:, level]
        max_scores = scores.max(axis=1, keepdims=True)
        exp_scores = np.exp(scores - max_scores)
        normalizer = exp_scores.sum(axis=1, keepdims=True)
        beliefs[:, :, level] = exp_scores / normalizer
        for state, message in enumerate((max_scores + np.log(normalizer))[:, 0]):
            np.add.at(inside_scores[state], forest.parent[level], message)

    # Downward pass: multiply each node's conditional probabilities by its parent's marginal to get joint ones.
    beliefs[:, :, forest.roots] = 0
    beliefs[WRAPPER, WRAPPER, forest.roots] = 1
    for level in forest.levels:
        beliefs[:, :, level] *= beliefs[:, :, forest.parent[level]].sum(axis=0)[:, None]
    return beliefs


def derive_node_states(forest: Forest, is_content: np.ndarray) -> np.ndarray:
    """Derive all node states from the content leaves. Nodes above their lowest common ancestor are wrappers."""
    content_counts = forest.below(is_content)
    has_all_content = (content_counts > 0) & (
        content_counts == content_counts[forest.roots][forest.tree]
    )
    states = np.where(content_counts > 0, CONTENT, CLUTTER)
    states[forest.parent[has_all_content]] = WRAPPER
    states[forest.roots] = WRAPPER
    return states


def fit(forest: Forest, features: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Fit the maximum a posteriori weights for the observed states under a Gaussian prior."""
    features = features.astype(float)
    weights = np.zeros((len(STATES), len(STATES), features.shape[1]))

    def compute_gradients() -> list[np.ndarray]:
        residuals = compute_marginals(forest, features, weights)
        residuals[states[forest.parent], states, np.arange(len(states))] -= 1
        return [residuals @ features + _PENALTY * weights]

    numerics.minimize_adam([weights], compute_gradients, _STEPS, _RATE)
    return weights

"""Exact Shapley values for tree ensembles (path-dependent TreeSHAP), computed per batch of rows.

When a feature is absent from a coalition, a row follows both branches, weighted by the proportions of
a background sample (Lundberg et al., 2020). A leaf's weight in a coalition is then a product with one
factor per feature, and its Shapley weights are the integral of a polynomial, which Gauss-Legendre
quadrature evaluates exactly. Each tree therefore needs one traversal, not one per feature subset.

Trees and batches use the formats defined in ``batches``. Like that module, this one is pickled by
value and shipped to the executors with each task.
"""

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# At a branch, a row is in one of three states: already off the feature's path, leaving it here, or staying on it.
_FOLLOWS_BEFORE = np.array([[0], [1], [1]])
_FOLLOWS_AFTER = np.array([[0], [0], [1]])


def branch_shares(splits, reached):
    """Return each node's fraction of its parent's background rows, or 0.5 if the parent has none.

    ``reached`` holds the number of background rows in each leaf.
    """
    counts = np.array(reached, float)
    shares = np.ones(len(reached))
    for node, _, left, right in splits:
        counts[node] = counts[left] + counts[right]
        shares[[left, right]] = (
            counts[[left, right]] / counts[node] if counts[node] else 0.5
        )
    return shares


def expected_value(splits, values, shares):
    """Return the tree's expected contribution to the margin when no feature is known."""
    means = values.copy()
    for node, _, left, right in splits:
        means[node] = shares[left] * means[left] + shares[right] * means[right]
    return means[0]


def add_effects(effects, matrix, splits, values, shares):
    """Add one tree's Shapley values to ``effects`` in place. Like ``matrix``, it has one row per feature."""
    children = {node: rest for node, *rest in splits}
    path_features = {}
    for node, (feature, _, _), left, right in reversed(splits):
        path_features[left] = path_features[right] = path_features.get(
            node, frozenset()
        ) | {feature}
    points, weights = np.polynomial.legendre.leggauss(
        (max(map(len, path_features.values()), default=1) + 1) // 2
    )
    inclusion_probs, weights = (points + 1) / 2, weights / 2

    def compute_factors(share, follows):
        """Return a feature's factor for each row state at each quadrature point."""
        return share * (1 - inclusion_probs) + follows * inclusion_probs

    def safe_divide(numerator, denominator):
        return np.divide(
            numerator,
            denominator,
            out=np.zeros_like(denominator),
            where=denominator > 0,
        )

    def traverse(node, weight, paths):
        """Return the value-weighted sum of the factor products of the leaves under ``node``.

        ``paths`` maps each feature to its background share and a mask of the rows still on its path.
        """
        if node not in children:
            return values[node] * weight
        (feature, is_threshold, split_value), *child_nodes = children[node]
        goes_left = (
            matrix[feature] <= split_value
            if is_threshold
            else matrix[feature] == split_value
        )
        share, followed = paths.get(feature, (1.0, np.ones(len(goes_left), bool)))
        old = compute_factors(share, _FOLLOWS_BEFORE)
        total = 0
        for child, branch_mask in zip(child_nodes, (goes_left, ~goes_left)):
            child_share = share * shares[child]
            follows = followed & branch_mask
            new = compute_factors(child_share, _FOLLOWS_AFTER)
            state = followed.astype(np.intp) + follows
            subtree_sum = traverse(
                child,
                weight * safe_divide(new, old).T[:, state],
                paths | {feature: (child_share, follows)},
            )
            # A leaf is attributed at the deepest split on the feature, so each split subtracts the previous one's term.
            delta = safe_divide(_FOLLOWS_AFTER - child_share, new) - safe_divide(
                _FOLLOWS_BEFORE - share, old
            )
            effects[feature] += np.choose(state, (delta * weights) @ subtree_sum)
            total = total + subtree_sum
        return total

    traverse(0, np.ones((len(inclusion_probs), matrix.shape[1])), {})

"""Vectorized tree traversal on executors, one batch of records at a time.

A batch is a matrix with one row per input column. A tree is a list of splits
``(node, condition, yes, no)``, ordered children before parents, and an array of values indexed by node. A
condition ``(column, is_threshold, bound)`` checks ``column <= bound`` for a threshold and equality otherwise.

This module imports nothing from the package and is pickled by value, so executors don't need
the package installed.
"""

import itertools
import sys

import numpy as np
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of trees traversed together: enough to amortize NumPy call overhead, few enough to fit in the CPU cache.
_TREES_PER_GROUP = 8
# A path uses one bit per level. Deeper trees fall back to split-by-split traversal.
_MAX_LEVELS = 16


def evaluate_split(matrix, condition):
    """Return a boolean mask of the records that satisfy a split condition."""
    column, is_threshold, bound = condition
    return matrix[column] <= bound if is_threshold else matrix[column] == bound


def find_leaf_nodes(matrix, splits, mask_cache):
    """Return the leaf node that each record reaches. ``mask_cache`` caches condition results across trees.

    Splits are evaluated bottom-up, each selecting between its children's results with branchless arithmetic.
    """
    dtype = np.int16 if len(splits) < 2**13 else np.int32
    leaves_by_node = {}
    for node, condition, yes, no in splits:
        if condition not in mask_cache:
            mask_cache[condition] = evaluate_split(matrix, condition).astype(np.int16)
        yes_leaves = leaves_by_node.pop(yes, dtype(yes))
        no_leaves = leaves_by_node.pop(no, dtype(no))
        leaves_by_node[node] = no_leaves + mask_cache[condition] * (
            yes_leaves - no_leaves
        )
    return leaves_by_node[0] if splits else np.zeros(len(matrix[0]), dtype)


class Forest:
    """A model's trees, compiled for level-order traversal on bit vectors with one bit per record.

    Each distinct condition is evaluated once per batch. A split then costs a few bitwise operations per 64
    records to route the records that reach it to its two children. At each level, the records that satisfy
    their condition set one bit of their path, and the full path is the index of the leaf value.
    """

    def __init__(self, base_margin, trees):
        self._base_margin = base_margin
        self._tests = {}
        self._groves = []
        trees_with_levels = (
            (_levels(splits), splits, values) for splits, values in trees
        )
        for is_deep, consecutive_trees in itertools.groupby(
            trees_with_levels, lambda tree: len(tree[0]) > _MAX_LEVELS
        ):
            if is_deep:
                self._groves += [
                    _DeepTree(splits, values) for _, splits, values in consecutive_trees
                ]
            else:
                self._groves += [
                    _TreeGroup(group, self._tests)
                    for group in itertools.batched(consecutive_trees, _TREES_PER_GROUP)
                ]

    def margins(self, matrix):
        """Return the final margin of each record in a batch."""
        *_, margins = self.staged_margins(matrix)
        return margins

    def staged_margins(self, matrix):
        """Yield the margins before the first tree and after each tree. The same array is updated in place."""
        num_records = matrix.shape[1]
        condition_masks = np.zeros((len(self._tests), -(-num_records // 64)), np.uint64)
        for packed, condition in zip(
            condition_masks.view(np.uint8)[:, : -(-num_records // 8)], self._tests
        ):
            packed[:] = np.packbits(evaluate_split(matrix, condition))
        margins = np.full(num_records, self._base_margin)
        yield margins
        for group in self._groves:
            for values in group.leaf_values(matrix, condition_masks):
                margins += values
                yield margins


def _levels(splits):
    """Group a tree's splits by depth."""
    splits_by_node, levels, nodes = {split[0]: split for split in splits}, [], [0]
    while level := [splits_by_node[node] for node in nodes if node in splits_by_node]:
        levels.append(level)
        nodes = [child for _, _, yes, no in level for child in (yes, no)]
    return levels


class _TreeGroup:
    """A group of trees padded to the same number of splits per level. Adds new conditions to ``condition_ids``."""

    def __init__(self, trees, condition_ids):
        depth = max(len(levels) for levels, _, _ in trees)
        # Each level outputs an all-zero padding mask, then every split's "no" mask, then every split's "yes" mask.
        mask_ids = [{0: 1} for _ in trees]
        paths = [{0: 0} for _ in trees]
        self._levels = []
        for level in range(depth):
            level_splits = [
                levels[level] if level < len(levels) else [] for levels, _, _ in trees
            ]
            sources, conditions = np.zeros(
                (2, max(map(len, level_splits)), len(trees)), np.int32
            )
            for tree, splits in enumerate(level_splits):
                for i, (node, condition, yes, no) in enumerate(splits):
                    sources[i, tree], conditions[i, tree] = mask_ids[tree][
                        node
                    ], condition_ids.setdefault(condition, len(condition_ids))
                    no_mask_id = 1 + i * len(trees) + tree
                    path = paths[tree].pop(node)
                    mask_ids[tree] |= {no: no_mask_id, yes: no_mask_id + sources.size}
                    paths[tree] |= {no: path, yes: path | 1 << depth - 1 - level}
            self._levels.append((sources, conditions))
        self._leaves = [
            (np.array([*leaf_paths.values()]), values[[*leaf_paths]])
            for leaf_paths, (_, _, values) in zip(paths, trees)
        ]

    def leaf_values(self, matrix, condition_masks):
        """Yield each tree's leaf value for every record."""
        num_records = matrix.shape[1]
        num_words = condition_masks.shape[1]
        num_paths = 1 << len(self._levels)
        masks = np.zeros((2, num_words), np.uint64)
        masks[1] = ~masks[0]
        paths = np.zeros(
            (len(self._leaves), 64 * num_words), np.min_scalar_type(num_paths - 1)
        )
        for sources, conditions in self._levels:
            node_masks = masks.take(sources, axis=0)
            masks = np.empty((1 + 2 * sources.size, num_words), np.uint64)
            masks[0] = 0
            no_masks, yes_masks = masks[1:].reshape(2, *node_masks.shape)
            np.bitwise_and(
                node_masks, condition_masks.take(conditions, axis=0), out=yes_masks
            )
            np.bitwise_xor(node_masks, yes_masks, out=no_masks)
            paths += paths
            paths += np.unpackbits(
                np.bitwise_or.reduce(yes_masks).view(np.uint8), axis=1
            )
        lookup_table = np.empty(num_paths)
        for path, (leaf_paths, values) in zip(paths, self._leaves):
            lookup_table[leaf_paths] = values
            yield lookup_table.take(path[:num_records])


class _DeepTree:
    def __init__(self, splits, values):
        self._splits, self._values = splits, values

    def leaf_values(self, matrix, _):
        yield self._values.take(find_leaf_nodes(matrix, self._splits, {}))


def logistic(margins):
    """Convert margins (log-odds) to probabilities."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))


def as_matrix(columns, fills, vocabularies):
    """Stack Arrow columns into a matrix, replacing nulls with each column's fill value.

    String columns with an entry in ``vocabularies`` are encoded as one-based indices into that vocabulary.
    """
    encoded = list(columns)
    for index, vocabulary in vocabularies.items():
        encoded[index] = pc.add(
            pc.index_in(columns[index], vocabulary.cast(columns[index].type)), 1
        )
    return np.stack(
        [column.fill_null(fill).to_numpy() for column, fill in zip(encoded, fills)]
    )

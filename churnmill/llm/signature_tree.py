"""Jaccard similarity self-join over a bounded number of sets, using dual traversal of a signature tree.

Two sets are at least ``percent`` similar iff ``(100 + percent) * differences <= (100 - percent) * sum of sizes``,
where ``differences`` is the size of their symmetric difference. Each set therefore contributes a mismatch
budget, its *allowance*, and a pair matches if the combined allowance covers the cost of its differences.

Inverting a token's membership in every set preserves all symmetric differences. Tokens present in most sets
are therefore inverted, so that a set bit means the token is *absent*. This keeps the bitmaps sparse even when
all sets derive from one template, so OR-ing them loses little pruning power.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def allowance(size, private, percent: int):
    """Return a set's mismatch budget after deducting the ``private`` differences it has with every other set.

    The arguments may be numbers or columns. Two sets cannot match if the sum of their allowances is negative.
    """
    return (100 - percent) * size - (100 + percent) * private


@dataclass(slots=True)
class _Node:
    """Summary of the sets in a subtree. ``united`` is true if they are known to be in one connected component.

    ``allowance`` is their maximum allowance, and ``balance`` is the maximum after also deducting the cost of
    every bit in a set's bitmap.
    """

    bitmap: int
    smallest: int
    largest: int
    most_bits: int
    allowance: int
    balance: int
    member: int
    united: bool = True
    children: tuple["_Node", ...] = ()


class SignatureJoin:
    """Connect sets whose Jaccard similarity is at least ``percent`` percent. Empty sets never match.

    Each shared token is assigned its own bit, and each node stores the OR of its sets' bitmaps and
    their size range. The intersection of two nodes' bitmaps is an upper bound on the overlap of any pair
    of sets in their subtrees, and is exact for leaves. Nodes already in the same component are skipped,
    so a thousand near-duplicates take about a thousand comparisons.

    Sets with equal ``labels`` start in the same component. If ``sides`` is given, only sets on opposite sides
    are compared. Sets may also be passed as symmetric differences from any common template, along with their
    original ``sizes`` and the number of ``private`` differences omitted from each.
    """

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        labels: Sequence[int],
        percent: int,
        *,
        sizes: Sequence[int] | None = None,
        private: Sequence[int] | None = None,
        sides: Sequence[bool] | None = None,
    ):
        self._percent = percent
        self._price = 100 + percent
        root_by_label = {}
        self._parent = [
            root_by_label.setdefault(label, member)
            for member, label in enumerate(labels)
        ]
        self._labels, self.comparisons = labels, 0
        leaves = self._leaves(
            sets, sizes or list(map(len, sets)), private or [0] * len(sets)
        )
        if sides is None:
            if leaves:
                self._build(leaves, self_join=True)
        elif all(
            leaves_by_side := [
                [leaf for leaf in leaves if sides[leaf.member] == side]
                for side in (False, True)
            ]
        ):
            self._traverse(
                *(
                    self._build(side_leaves, self_join=False)
                    for side_leaves in leaves_by_side
                )
            )

    def root(self, member: int) -> int:
        """Return the union-find root of the component containing ``member``."""
        while self._parent[member] != member:
            self._parent[member] = self._parent[self._parent[member]]
            member = self._parent[member]
        return member

    def links(self) -> list[tuple[int, int]]:
        """Return ``(label, min_label)`` for every label other than the minimum of its component."""
        min_label_by_root = {}
        label_roots = sorted(
            {(label, self.root(member)) for member, label in enumerate(self._labels)}
        )
        return [
            (label, min_label_by_root[root])
            for label, root in label_roots
            if min_label_by_root.setdefault(root, label) != label
        ]

    def _leaves(
        self, sets: Sequence[np.ndarray], sizes: Sequence[int], private: Sequence[int]
    ) -> list[_Node]:
        """Build one leaf per non-empty set, sorted by approximate required overlap and then by most frequent bits."""
        leaves = []
        for member, (size, num_private, (bitmap, num_unshared)) in enumerate(
            zip(sizes, private, _build_diff_bitmaps(sets))
        ):
            bit_count = bitmap.bit_count()
            budget = allowance(size, num_private + num_unshared, self._percent)
            if size:
                leaves.append(
                    _Node(
                        bitmap,
                        size,
                        size,
                        bit_count,
                        budget,
                        budget - self._price * bit_count,
                        member,
                    )
                )

        def sort_key(leaf: _Node) -> tuple:
            if leaf.allowance < 0:
                return True, -leaf.allowance, leaf.bitmap
            return False, (max(-leaf.balance, 0) ** 2).bit_length(), leaf.bitmap

        return sorted(leaves, key=sort_key)

    def _build(self, leaves: list[_Node], self_join: bool) -> _Node:
        """Build a tree over ``leaves``. If ``self_join`` is true, also connect all matching pairs among them."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        left = self._build(leaves[:middle], self_join)
        right = self._build(leaves[middle:], self_join)
        if self_join:
            self._traverse(left, right)
        return _Node(
            bitmap=left.bitmap | right.bitmap,
            smallest=min(left.smallest, right.smallest),
            largest=max(left.largest, right.largest),
            most_bits=max(left.most_bits, right.most_bits),
            allowance=max(left.allowance, right.allowance),
            balance=max(left.balance, right.balance),
            member=left.member,
            united=self._connected(left, right),
            children=(left, right),
        )

    def _traverse(self, left: _Node, right: _Node) -> None:
        """Connect matching sets across two subtrees."""
        if self._connected(left, right) or not self._may_link(left, right):
            return
        if not left.children and not right.children:
            self._parent[self.root(right.member)] = self.root(left.member)
            return
        for left_child in left.children or (left,):
            for right_child in right.children or (right,):
                self._traverse(left_child, right_child)

    def _connected(self, left: _Node, right: _Node) -> bool:
        return (
            left.united
            and right.united
            and self.root(left.member) == self.root(right.member)
        )

    def _may_link(self, left: _Node, right: _Node) -> bool:
        self.comparisons += 1
        # A bit set in both bitmaps is not a difference, so its cost is added back to both balances.
        overlap = min(
            (left.bitmap & right.bitmap).bit_count(), left.most_bits, right.most_bits
        )
        return (
            left.balance + right.balance + 2 * self._price * overlap >= 0
            and left.allowance + right.allowance >= 0
            and 100 * min(left.largest, right.largest)
            >= self._percent * max(left.smallest, right.smallest)
        )


def _build_diff_bitmaps(sets: Sequence[np.ndarray]) -> list[tuple[int, int]]:
    """Encode each set's differences from the majority as a bitmap of shared differences and a count of unique ones.

    More frequent differences are assigned higher bits.
    """
    _, token_ids, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_majority = 2 * token_counts > len(sets)
    diff_counts = np.where(is_majority, len(sets) - token_counts, token_counts)
    shared_ids = np.flatnonzero(diff_counts > 1)
    shared_ids = shared_ids[np.argsort(diff_counts[shared_ids], kind="stable")]
    # Tokens without an assigned bit map to a trailing dummy flag, which is dropped when packing.
    bit_positions = np.full(len(token_counts), len(shared_ids))
    bit_positions[shared_ids] = np.arange(len(shared_ids))
    empty_set_flags = np.append(is_majority[shared_ids], False)
    num_majority = int(is_majority.sum())
    signatures = []
    for set_token_ids in np.split(
        token_ids, np.cumsum([len(tokens) for tokens in sets])[:-1]
    ):
        flags = empty_set_flags.copy()
        flags[bit_positions[set_token_ids]] ^= True
        bitmap = int.from_bytes(
            np.packbits(flags[:-1], bitorder="little").tobytes(), "little"
        )
        num_diffs = (
            num_majority
            + len(set_token_ids)
            - 2 * int(np.count_nonzero(is_majority[set_token_ids]))
        )
        signatures.append((bitmap, num_diffs - bitmap.bit_count()))
    return signatures

"""Deep-shallow string sorting (Manzini and Ferragina, 2004).

Multikey quicksort separates most strings within their first few bytes. Strings that are still tied
are likely to share a long prefix, so a blind trie sorts them with one full comparison each.
"""

SHALLOW_DEPTH = 32
_KEY_BYTES = 8
_END_OF_STRING = -1


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length in bytes of the longest common prefix."""
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def deep_shallow_argsort(
    strings: list[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> list[int]:
    """Return the indices that sort ``strings`` in ascending order."""
    order: list[int] = []
    stack = [(list(range(len(strings))), 0)]
    while stack:
        indices, depth = stack.pop()
        if len(indices) < 2:
            order += indices
        elif depth >= shallow_depth:
            order += _blind_trie_argsort(strings, indices)
        else:
            keys = [strings[index][depth : depth + _KEY_BYTES] for index in indices]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            less, equal, greater = [], [], []
            for index, key in zip(indices, keys):
                (equal if key == pivot else less if key < pivot else greater).append(
                    index
                )
            stack += (greater, depth), (equal, depth + _KEY_BYTES), (less, depth)
    return order


class _TrieNode:
    """A blind trie node that branches on the byte at ``depth``. The shared prefix is not stored."""

    __slots__ = ("branches", "depth", "example")

    def __init__(self, depth: int, example: int, branches: dict):
        self.depth = depth
        self.example = example
        self.branches = branches


def _blind_trie_argsort(strings: list[bytes], indices: list[int]) -> list[int]:
    """Sort ``indices`` by building a blind trie and traversing it in order. Each leaf lists equal strings."""

    def byte_at(string: bytes, depth: int) -> int:
        return string[depth] if depth < len(string) else _END_OF_STRING

    root = {_END_OF_STRING: [indices[0]]}
    for index in indices[1:]:
        string, node = strings[index], root[_END_OF_STRING]
        # Descend by comparing only the branching bytes to find a string with the longest common prefix.
        while isinstance(node, _TrieNode):
            node = node.branches.get(byte_at(string, node.depth)) or [node.example]
        nearest = strings[node[0]]
        if nearest == string:
            node.append(index)
            continue
        depth = common_prefix_length(string, nearest)
        branches, key = root, _END_OF_STRING
        while isinstance(node := branches[key], _TrieNode) and node.depth < depth:
            branches, key = node.branches, byte_at(string, node.depth)
        if not isinstance(node, _TrieNode) or node.depth > depth:
            branches[key] = node = _TrieNode(
                depth, index, {byte_at(nearest, depth): node}
            )
        node.branches[byte_at(string, depth)] = [index]

    order, stack = [], [root[_END_OF_STRING]]
    while stack:
        node = stack.pop()
        if isinstance(node, _TrieNode):
            stack += (node.branches[key] for key in sorted(node.branches, reverse=True))
        else:
            order += node
    return order

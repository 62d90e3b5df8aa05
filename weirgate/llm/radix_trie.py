"""A compressed radix (Patricia) trie over byte strings that supports spilling whole subtrees."""

from collections.abc import Iterator

import numpy as np


class _Node:
    __slots__ = ("label", "children", "value")

    def __init__(
        self,
        label: bytes,
        children: dict[int, "_Node"] | None = None,
        value: object = None,
    ):
        self.label = label
        self.children = children or {}
        self.value = value


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, length) != np.frombuffer(
        right, np.uint8, length
    )
    return int(mismatches.argmax()) if mismatches.any() else length


class RadixTrie:
    """Maps byte strings to non-None values. Each non-branching path is compressed into a single edge."""

    def __init__(self) -> None:
        self._root = _Node(b"")
        self.label_bytes = 0

    def setdefault(self, key: bytes, value: object) -> object:
        """Return the value stored for ``key``, inserting ``value`` first if the key is missing."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = _Node(key[depth:])
                self.label_bytes += len(child.label)
            elif not key.startswith(child.label, depth):
                prefix_len = _common_prefix_length(child.label, key[depth:])
                suffix = _Node(child.label[prefix_len:], child.children, child.value)
                child.label, child.children, child.value = (
                    child.label[:prefix_len],
                    {suffix.label[0]: suffix},
                    None,
                )
            node, depth = child, depth + len(child.label)
        if node.value is None:
            node.value = value
        return node.value

    def spill(self, keep: bytes | None = None) -> list:
        """Evict all keys except those with the prefix ``keep``, and return the evicted values."""
        if keep is None:
            root, self._root = self._root, _Node(b"")
            return list(self._release(root))
        spilled, node, depth = [], self._root, 0
        while node is not None and depth < len(keep):
            next_node = node.children.get(keep[depth])
            if next_node is not None and not keep.startswith(
                next_node.label[: len(keep) - depth], depth
            ):
                next_node = None
            evicted = {
                byte: child
                for byte, child in node.children.items()
                if child is not next_node
            }
            spilled += self._release(_Node(b"", evicted, node.value))
            node.children, node.value = (
                {keep[depth]: next_node} if next_node else {}
            ), None
            node, depth = next_node, depth + (len(next_node.label) if next_node else 0)
        return spilled

    def _release(self, subtree: _Node) -> Iterator:
        stack = [subtree]
        while stack:
            node = stack.pop()
            self.label_bytes -= len(node.label)
            stack += node.children.values()
            if node.value is not None:
                yield node.value

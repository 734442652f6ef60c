"""An adaptive radix tree: a trie over bytes whose nodes take the layout that their size needs.

A node holds the bytes of a whole path without branches. Its children lie in a short
sorted list, behind an index of 256 bytes, or in a full table of 256 places.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator


class _Sorted:
    """Up to 16 children, their first bytes sorted."""

    __slots__ = "bytes", "nodes"

    def __init__(self):
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.bytes.find(byte)
        return None if at < 0 else self.nodes[at]

    def put(self, byte: int, node: Node):
        at = bisect_left(self.bytes, byte)
        if at < len(self.bytes) and self.bytes[at] == byte:
            self.nodes[at] = node
        elif len(self.nodes) == 16:
            return _moved(self, _Indexed()).put(byte, node)
        else:
            self.bytes.insert(at, byte)
            self.nodes.insert(at, node)
        return self

    def __iter__(self) -> Iterator[tuple[int, Node]]:
        return iter(zip(self.bytes, self.nodes))


class _Indexed:
    """Up to 48 children, found by an index of one byte for each first byte."""

    __slots__ = "index", "nodes"
    NONE = 255

    def __init__(self):
        self.index, self.nodes = bytearray([self.NONE]) * 256, []

    def get(self, byte: int) -> Node | None:
        at = self.index[byte]
        return None if at == self.NONE else self.nodes[at]

    def put(self, byte: int, node: Node):
        at = self.index[byte]
        if at != self.NONE:
            self.nodes[at] = node
        elif len(self.nodes) == 48:
            return _moved(self, _Full()).put(byte, node)
        else:
            self.index[byte] = len(self.nodes)
            self.nodes.append(node)
        return self

    def __iter__(self) -> Iterator[tuple[int, Node]]:
        return ((byte, self.nodes[at]) for byte, at in enumerate(self.index) if at != self.NONE)


class _Full:
    """A place for every first byte."""

    __slots__ = ("nodes",)

    def __init__(self):
        self.nodes = [None] * 256

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node):
        self.nodes[byte] = node
        return self

    def __iter__(self) -> Iterator[tuple[int, Node]]:
        return ((byte, node) for byte, node in enumerate(self.nodes) if node is not None)


def _moved(old, new):
    for byte, node in old:
        new = new.put(byte, node)
    return new


def common_bytes(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differing = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differing.bit_length() + 7) // 8


class Node:
    """The bytes of a path without branches, what lies below it, and the value of a key that ends here."""

    __slots__ = "path", "children", "value"

    def __init__(self, path: bytes = b"", value=None):
        self.path, self.children, self.value = path, _Sorted(), value

    def insert(self, key: bytes, value) -> None:
        """Set the value of a key; this node must be a root, whose own path is empty."""
        node, at = self, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                node.children = node.children.put(key[at], Node(key[at:], value))
                return
            shared = common_bytes(child.path, key[at : at + len(child.path)])
            if shared < len(child.path):
                # The path parts here: a new node takes what both have in common.
                upper = Node(child.path[:shared])
                child.path = child.path[shared:]
                upper.children = upper.children.put(child.path[0], child)
                node.children = node.children.put(key[at], upper)
                child = upper
            node, at = child, at + shared
        node.value = value

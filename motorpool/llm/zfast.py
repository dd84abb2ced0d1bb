"""A dynamic z-fast trie (Belazzougui, Boldi and Vigna 2010) over one batch of conversations.

A *path* is the concatenation of a conversation's turn digests. The trie is compacted, and each
node is indexed by one prefix, its handle: the prefix whose length is the 2-fattest number on the
node's edge. A binary search that probes 2-fattest lengths therefore finds a path's exit node in a
logarithmic number of lookups, regardless of how many ancestors that node has.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

DIGEST_BYTES = 16


class Totals(NamedTuple):
    """Aggregates over a node and its descendants. ``conv_id`` is the minimum conversation id."""

    conv_id: int = 2**63 - 1
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0

    def plus(self, other: Totals) -> Totals:
        return Totals(
            min(self.conv_id, other.conv_id), *map(sum, zip(self[1:], other[1:]))
        )


@dataclass(slots=True, eq=False)
class Node:
    """A trie node. ``prefixes`` and ``sizes`` come from any path that passes through it."""

    parent: Node | None
    depth: int
    prefixes: Sequence[bytes]
    sizes: Sequence[int]
    totals: Totals = Totals()


def prefix_digests(path: bytes) -> list[bytes]:
    """Return the digest of each prefix of a path, starting with the empty prefix."""
    hasher = hashlib.sha256()
    digests = [hasher.digest()[:DIGEST_BYTES]]
    for start in range(0, len(path), DIGEST_BYTES):
        hasher.update(path[start : start + DIGEST_BYTES])
        digests.append(hasher.digest()[:DIGEST_BYTES])
    return digests


def two_fattest_number(low: int, high: int) -> int:
    """Return the integer in ``(low, high]`` with the most trailing zero bits."""
    return high & -1 << (low ^ high).bit_length() - 1


class ZFastTrie:
    def __init__(self) -> None:
        self.root = Node(None, 0, prefix_digests(b""), ())
        self.by_handle: dict[bytes, Node] = {}
        # Index for child lookups. A node's name is the shortest prefix on its incoming edge.
        self._by_name: dict[bytes, Node] = {}

    def locate(self, prefixes: Sequence[bytes]) -> tuple[Node, int]:
        """Return a path's exit node and the length of its longest prefix in the trie."""
        node, length = self.root, len(prefixes) - 1
        high = length
        while node.depth < high:
            probe = two_fattest_number(node.depth, high)
            if found := self.by_handle.get(prefixes[probe]):
                node = found
            else:
                high = probe - 1
        # The search stops at the exit node's parent if the path diverges above the handle.
        if node.depth < length:
            node = self._by_name.get(prefixes[node.depth + 1], node)
        depths = range(min(node.depth, length) + 1)
        node_prefixes = node.prefixes
        return (
            node,
            bisect_left(depths, True, key=lambda d: prefixes[d] != node_prefixes[d])
            - 1,
        )

    def insert(
        self, path: bytes, sizes: Sequence[int], totals: Totals = Totals()
    ) -> None:
        """Insert a path with the given turn ``sizes`` and add ``totals`` to its terminal node."""
        prefixes = prefix_digests(path)
        node, match_depth = self.locate(prefixes)
        if match_depth < node.depth:
            # Split the edge. One of the two halves reuses the old handle.
            node.parent = self._register(
                Node(node.parent, match_depth, node.prefixes, node.sizes)
            )
            node = self._register(node).parent
        if match_depth < len(sizes):
            node = self._register(Node(node, len(sizes), prefixes, sizes))
        node.totals = node.totals.plus(totals)

    def _register(self, node: Node) -> Node:
        self.by_handle[
            node.prefixes[two_fattest_number(node.parent.depth, node.depth)]
        ] = node
        self._by_name[node.prefixes[node.parent.depth + 1]] = node
        return node

    def expand(self, min_depth: int) -> Iterator[tuple]:
        """Yield a row for every prefix of at least ``min_depth`` turns. This consumes the trie.

        Each row has the prefix's digest, its parent's digest, its depth, the parent's ``conv_id``
        if the parent is also yielded, and its :class:`Totals` fields.
        """
        bottom_up = sorted(self._by_name.values(), key=lambda node: -node.depth)
        for node in bottom_up:
            conv_id, n_convs, _, n_leaves, saved_tokens = node.totals
            saved_tokens += (n_convs - 1) * sum(
                node.sizes[node.parent.depth : node.depth]
            )
            child_totals = Totals(conv_id, n_convs, 1, n_leaves or 1, saved_tokens)
            node.parent.totals = node.parent.totals.plus(child_totals)
        for node in [*bottom_up, self.root]:
            conv_id, n_convs, n_children, n_leaves, saved_tokens = node.totals
            name_depth = node.parent.depth + 1 if node.parent else 0
            for depth in range(node.depth, max(name_depth, min_depth) - 1, -1):
                saved_tokens += (n_convs - 1) * node.sizes[depth - 1] if depth else 0
                parent_node = node if depth > name_depth else node.parent
                yield (
                    node.prefixes[depth],
                    node.prefixes[depth - 1] if depth else None,
                    depth,
                    parent_node.totals.conv_id if depth > min_depth else None,
                    *(conv_id, n_convs, n_children, n_leaves or 1, saved_tokens),
                )
                n_children = 1

"""Set similarity self-join within a single task, using a signature tree to prune comparisons."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np


class Node:
    """A signature tree node, holding the bitwise OR of its sets' token bitmaps and their size range.

    ``label`` is None until all the sets are known to be in one connected component, then the label of any one of them.
    """

    __slots__ = ("bitmap", "smallest", "largest", "children", "height", "label")

    def __init__(
        self,
        bitmap: int,
        min_size: int,
        max_size: int,
        children: tuple = (),
        label: int | None = None,
    ):
        self.bitmap = bitmap
        self.smallest = min_size
        self.largest = max_size
        self.children = children
        self.label = label
        self.height = 1 + max((child.height for child in children), default=0)

    def may_match(self, other: "Node", threshold: Fraction) -> bool:
        """Check whether the upper bound on Jaccard similarity between the two nodes' sets reaches ``threshold``.

        For two leaves the bound uses the actual overlap, so the result is exact.
        """
        overlap = min(
            (self.bitmap & other.bitmap).bit_count(), self.largest, other.largest
        )
        union = max(self.smallest, overlap) + max(other.smallest, overlap) - overlap
        return overlap * threshold.denominator >= union * threshold.numerator


def build_tree(token_sets: Sequence[np.ndarray], labels: Sequence[int]) -> Node:
    """Build a balanced signature tree over non-empty token sets.

    Only tokens that appear in two or more sets get a bit, since the others cannot contribute to any overlap. Sorting
    by bitmap groups sets with the same tokens under the same nodes, which keeps node bitmaps sparse.
    """
    _, token_ids, token_counts = np.unique(
        np.concatenate(token_sets), return_inverse=True, return_counts=True
    )
    token_to_bit = np.cumsum(token_counts > 1) * (token_counts > 1)
    width = token_to_bit.max() + 1
    level = []
    for bits, label in zip(
        np.split(token_to_bit[token_ids], np.cumsum(list(map(len, token_sets)))[:-1]),
        labels,
    ):
        mask = np.zeros(width, bool)
        mask[bits] = True
        level.append(
            Node(
                int.from_bytes(np.packbits(mask[1:]).tobytes()),
                len(bits),
                len(bits),
                label=label,
            )
        )
    level.sort(key=lambda leaf: leaf.bitmap)
    while len(level) > 1:
        parents = [
            Node(
                a.bitmap | b.bitmap,
                min(a.smallest, b.smallest),
                max(a.largest, b.largest),
                (a, b),
            )
            for a, b in zip(level[0::2], level[1::2])
        ]
        level = parents + level[2 * len(parents) :]
    return level[0]


def find_similar_leaves(
    a: Node, b: Node, threshold: Fraction
) -> Iterator[tuple[int, int, float]]:
    """Yield the labels and Jaccard similarity of each similar pair with one leaf under ``a`` and another under ``b``."""
    if a is b:
        for left, right in combinations_with_replacement(a.children, 2):
            yield from find_similar_leaves(left, right, threshold)
    elif a.may_match(b, threshold):
        taller, other = (a, b) if a.height >= b.height else (b, a)
        for child in taller.children:
            yield from find_similar_leaves(child, other, threshold)
        if not taller.children:
            overlap = (a.bitmap & b.bitmap).bit_count()
            yield *sorted((a.label, b.label)), overlap / (
                a.largest + b.largest - overlap
            )


class SimilarityTraversal:
    """Uses union-find to connect the labels of all sets in a tree whose Jaccard similarity reaches a threshold.

    A pair of nodes is pruned if it cannot contain a similar pair, or if all its sets are already connected. A cluster
    of near-duplicates therefore costs about one comparison per set.
    """

    def __init__(self, root: Node, threshold: Fraction):
        self._threshold = threshold
        self._merged_into: dict[int, int] = {}
        self.comparisons = 0
        self._within(root)

    def links(self) -> list[tuple[int, int]]:
        """Return ``(label, root)`` for each non-root label, where the root is the smallest label in its component."""
        return [(label, self._smallest(label)) for label in self._merged_into]

    def _within(self, node: Node) -> None:
        if node.children:
            for child in node.children:
                self._within(child)
            self._between(*node.children)
            self._settle(node)

    def _between(self, a: Node, b: Node) -> None:
        if self._connected(a, b):
            return
        self.comparisons += 1
        if not a.may_match(b, self._threshold):
            return
        taller, other = (a, b) if a.height >= b.height else (b, a)
        if taller.children:
            for child in taller.children:
                self._between(child, other)
            self._settle(taller)
        else:
            min_root, max_root = sorted(
                (self._smallest(a.label), self._smallest(b.label))
            )
            self._merged_into[max_root] = min_root

    def _settle(self, node: Node) -> None:
        if node.label is None and self._connected(*node.children):
            node.label = node.children[0].label

    def _connected(self, a: Node, b: Node) -> bool:
        return (
            a.label is not None
            and b.label is not None
            and self._smallest(a.label) == self._smallest(b.label)
        )

    def _smallest(self, label: int) -> int:
        path = []
        while label in self._merged_into:
            path.append(label)
            label = self._merged_into[label]
        for visited_label in path:
            self._merged_into[visited_label] = label
        return label

"""Vectorized construction and pairwise traversal of many small signature trees within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np

from eventferry.llm import arrays

# Number of 64-bit bitmap words compared per traversal step.
STEP_WORDS = 1 << 20

Pairs = tuple[np.ndarray, np.ndarray]


def count_common_bits(
    bitmaps: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the set bits shared by each pair of bitmap rows."""
    batch_size = max(STEP_WORDS // bitmaps.shape[1], 1)
    counts = np.empty(len(left), np.int64)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(
            bitmaps[left[batch]] & bitmaps[right[batch]]
        ).sum(1)
    return counts


def meets_jaccard_threshold(
    overlap: np.ndarray, total_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check the Jaccard threshold in exact arithmetic, given each pair's overlap and summed sizes."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes at one tree level. Each node summarizes all sets in its subtree.

    ``bitmaps`` is the bitwise OR of their bitmaps, and ``smallest`` and ``largest`` bound their
    sizes. ``hidden`` is the maximum number of tokens any one set loses to bitmap collisions.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray
    tree_bounds: np.ndarray
    child_bounds: np.ndarray | None = None

    def parents(self) -> Self:
        """Build the parent level by merging pairs of adjacent nodes within each tree."""
        is_left_child = arrays.positions_within_rows(self.tree_bounds) % 2 == 0
        starts = np.flatnonzero(is_left_child)
        return _TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
            np.maximum.reduceat(self.hidden, starts),
            arrays.filter_offsets(is_left_child, self.tree_bounds),
            np.append(starts, len(is_left_child)),
        )

    def promising(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> Pairs:
        """Return the node pairs whose upper bound on Jaccard similarity meets ``threshold``."""
        size_bound = np.minimum(self.largest[left], self.largest[right])
        is_candidate = meets_jaccard_threshold(
            size_bound, self.smallest[left] + self.smallest[right], threshold
        )
        left = left[is_candidate]
        right = right[is_candidate]
        collision_slack = np.minimum(self.hidden[left], self.hidden[right])
        bitmap_bound = count_common_bits(self.bitmaps, left, right) + collision_slack
        is_candidate = meets_jaccard_threshold(
            bitmap_bound, self.smallest[left] + self.smallest[right], threshold
        )
        return left[is_candidate], right[is_candidate]

    def child_pairs(self, left: np.ndarray, right: np.ndarray) -> Pairs:
        """Return the cross product of each node pair's children, without symmetric duplicates."""
        left_children = self.child_bounds[left, None] + [0, 0, 1, 1]
        right_children = self.child_bounds[right, None] + [0, 1, 0, 1]
        is_valid = left_children < self.child_bounds[left + 1, None]
        is_valid &= (right_children < self.child_bounds[right + 1, None]) & (
            left_children <= right_children
        )
        return left_children[is_valid], right_children[is_valid]


class SignatureForest:
    """Binary trees over contiguous ranges of sets. Sorting sets by size tightens node size bounds."""

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray, tree_bounds: np.ndarray):
        collisions = sizes - np.bitwise_count(bitmaps).sum(1, dtype=np.int64)
        self._levels = [_TreeLevel(bitmaps, sizes, sizes, collisions, tree_bounds)]
        while len(self._levels[-1].bitmaps) >= len(tree_bounds):
            self._levels.append(self._levels[-1].parents())

    def candidates(self, tree_pairs: Pairs, threshold: Fraction) -> Iterator[Pairs]:
        """Traverse pairs of trees and yield the candidate set pairs that survive pruning.

        Each tree pair must satisfy ``left <= right``. Pruning produces no false negatives.
        The traversal is depth-first and processes node pairs in bounded batches.
        """
        batch_size = max(STEP_WORDS // 4 // self._levels[0].bitmaps.shape[1], 16)
        stack = [(len(self._levels) - 1, *tree_pairs)]
        while stack:
            height, left, right = stack.pop()
            if len(left) > batch_size:
                stack.append((height, left[batch_size:], right[batch_size:]))
            level = self._levels[height]
            left, right = level.promising(
                left[:batch_size], right[:batch_size], threshold
            )
            if height:
                stack.append((height - 1, *level.child_pairs(left, right)))
            else:
                yield left[left < right], right[left < right]


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's components in place using union-find.

    ``roots`` maps each element to the lowest index in its component.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents

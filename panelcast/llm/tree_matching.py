"""Exact simple tree matching (Yang, 1991), optimised for long lists of children.

Equivalent subtrees are interned as a single ``Shape``, so the weight of each pair of shapes is computed once, however
many paragraphs share them. The dynamic programming (DP) table that aligns two lists of children is vectorised by row.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, islice

import numpy as np

# DP tables of up to this many cells are stored in full. Larger ones store checkpoint rows and recompute the rest.
_KEPT_CELLS = 2**22


@dataclass(eq=False, slots=True)
class Shape:
    """An interned subtree with its self-match ``weight``, all its ``texts``, and its text-free form, ``bare``."""

    label: Hashable
    text: str | None
    children: tuple[Shape, ...]
    weight: int
    texts: frozenset[str]
    bare: Shape | None = None


class TreeMatcher:
    """Matches shapes, preserving labels, ancestry and order. A node pair has weight 1, or 2 if its texts are equal."""

    def __init__(self) -> None:
        self._shapes: dict[Hashable, Shape] = {}
        self._weights: dict[tuple[Shape, Shape], int] = {}

    def shape(
        self, label: Hashable, text: str | None, children: tuple[Shape, ...]
    ) -> Shape:
        """Return the interned shape for this label, text and children, creating it if needed."""
        if (key := (label, text, children)) not in self._shapes:
            root_texts = frozenset(() if text is None else (text,))
            weight = 1 + len(root_texts) + sum(child.weight for child in children)
            shape = self._shapes[key] = Shape(
                *key, weight, root_texts.union(*(child.texts for child in children))
            )
            shape.bare = (
                self.shape(label, None, tuple(child.bare for child in children))
                if shape.texts
                else shape
            )
        return self._shapes[key]

    def weight(self, left: Shape, right: Shape) -> int:
        """Return the maximum matching weight of two shapes."""
        if left.label != right.label:
            return 0
        if left.texts.isdisjoint(right.texts):
            left, right = left.bare, right.bare
        if left is right:
            return left.weight
        if (left, right) not in self._weights:
            start = _common_prefix_length(left.children, right.children)
            lefts = left.children[start:]
            rights = right.children[start:]
            root_weight = 1 + (left.text is not None and left.text == right.text)
            tail_weight = (
                reduce(self._next_row(rights), lefts, _first_row(rights))[-1]
                if lefts and rights
                else 0
            )
            self._weights[left, right] = (
                root_weight
                + sum(child.weight for child in left.children[:start])
                + int(tail_weight)
            )
        return self._weights[left, right]

    def align(
        self, lefts: Sequence[Shape], rights: Sequence[Shape]
    ) -> Iterator[tuple[int, int]]:
        """Yield the index pairs of the maximum-weight matching of two lists, breaking ties by earliest position."""
        start = _common_prefix_length(lefts, rights)
        yield from zip(range(start), range(start))
        lefts, rights = lefts[start:], rights[start:]
        if not lefts or not rights:
            return
        next_row = self._next_row(rights)
        column = len(rights)
        stride = max(math.isqrt(len(lefts)), _KEPT_CELLS // len(rights))
        offsets = range(0, len(lefts), stride)
        checkpoints = list(
            islice(
                accumulate(lefts[: offsets[-1]], next_row, initial=_first_row(rights)),
                0,
                None,
                stride,
            )
        )
        for offset in reversed(offsets):
            rows = list(
                accumulate(
                    lefts[offset : offset + stride], next_row, initial=checkpoints.pop()
                )
            )
            for row_index in reversed(range(len(rows) - 1)):
                prev_row = rows[row_index]
                row = rows[row_index + 1]
                if row[column] > prev_row[column]:
                    column = int(row.searchsorted(row[column])) - 1
                    yield start + offset + row_index, start + column

    def _next_row(
        self, rights: Sequence[Shape]
    ) -> Callable[[np.ndarray, Shape], np.ndarray]:
        """Return a function that computes the next DP row from the previous row and one more left shape.

        Cell k of a row holds the maximum weight using the first k shapes of ``rights``.
        """
        by_label = defaultdict(lambda: defaultdict(list))
        by_text = defaultdict(lambda: defaultdict(list))
        for column, right in enumerate(rights):
            by_label[right.label][right.bare].append(column)
            for text in right.texts:
                by_text[text][right].append(column)
        for columns_by_shape in (*by_label.values(), *by_text.values()):
            columns_by_shape.update(
                {
                    shape: np.array(columns)
                    for shape, columns in columns_by_shape.items()
                }
            )

        def compute_next_row(prev_row: np.ndarray, left: Shape) -> np.ndarray:
            if left.label not in by_label:
                return prev_row
            row = np.zeros_like(prev_row)
            match_weights = row[1:]
            for bare, columns in by_label[left.label].items():
                match_weights[columns] = self.weight(left.bare, bare)
            # Only shapes that share a text can have a higher matching weight than their text-free forms.
            text_matches = {
                right: columns
                for text in left.texts
                for right, columns in by_text.get(text, {}).items()
            }
            for right, columns in text_matches.items():
                match_weights[columns] = self.weight(left, right)
            match_weights += prev_row[:-1]
            return np.maximum.accumulate(np.maximum(row, prev_row, out=row), out=row)

        return compute_next_row


def _first_row(rights: Sequence[Shape]) -> np.ndarray:
    return np.zeros(len(rights) + 1, np.int32)


def _common_prefix_length(lefts: Sequence[Shape], rights: Sequence[Shape]) -> int:
    """Return the length of the common prefix. A shape's best match is itself, so pairing the prefix is optimal."""
    mismatches = (
        index
        for index, (left, right) in enumerate(zip(lefts, rights))
        if left is not right
    )
    return next(mismatches, min(len(lefts), len(rights)))

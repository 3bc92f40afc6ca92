"""Compare all pairs of rows in a block, or between two blocks, without making a row of any pair."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class Groups:
    """Linked items, each group named by its least item."""

    def __init__(self, size: int):
        self.of = np.arange(size)

    def link(self, item: int, others: np.ndarray) -> None:
        met = self.of[others]
        least = min(met.min(), self.of[item])
        if met.max() > least or self.of[item] > least:
            self.of[np.isin(self.of, np.append(np.unique(met), self.of[item]))] = least


def compare_blocks(
    blocks: np.ndarray, low: int, high: int, copies: np.ndarray,
    linked: Callable[[np.ndarray, np.ndarray], np.ndarray], strip_rows: int = 512,
) -> tuple[np.ndarray, np.ndarray]:
    """The group of each row, and its links with each other row counted ``copies`` times.

    ``blocks`` tells for each row whether it is in block ``low`` or ``high``. ``linked(left, right)``
    gets row numbers, ``strip_rows`` of them on the left at most, and returns a boolean matrix.
    """
    mine = np.flatnonzero(blocks == low)
    other = mine if low == high else np.flatnonzero(blocks == high)
    groups, links = Groups(len(blocks)), np.zeros(len(blocks))
    for at in range(0, len(mine), strip_rows):
        strip = mine if len(mine) <= strip_rows else mine[at:at + strip_rows]
        found = linked(strip, other)
        if low == high:
            found[np.arange(len(strip)), np.arange(at, at + len(strip))] = False
        links[strip] += found @ copies[other]
        if low != high:
            links[other] += copies[strip] @ found
        for i in np.flatnonzero(found.any(1)).tolist():
            groups.link(strip[i], other[found[i]])
    return groups.of, links.astype(np.int64)

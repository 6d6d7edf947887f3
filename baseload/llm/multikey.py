"""Multikey quicksort (Bentley and Sedgewick), vectorized across all active partitions."""

from __future__ import annotations

import numpy as np

from baseload.llm.texts import concat_ranges, prefix_sums


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows of a byte matrix.

    Each 8-byte chunk is treated as one character. Partitions are split three ways around a random
    pivot, and only the equal part advances to the next character, so common prefixes are read once.
    """
    characters = np.pad(keys, ((0, 0), (0, -keys.shape[1] % 8))).view(">u8")
    order = np.arange(len(keys))
    if len(keys) < 2 or not characters.size:
        return order
    rng = np.random.default_rng(0)
    # Active partitions are stored contiguously; `starts` holds each one's offset in `order`.
    rows, current = order.copy(), characters[:, 0].astype(np.uint64)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while len(sizes):
        bounds = prefix_sums(sizes)
        pivots = np.repeat(current[bounds[:-1] + rng.integers(sizes)], sizes)
        parts = [
            np.flatnonzero(op(current, pivots))
            for op in (np.less, np.greater, np.equal)
        ]
        n_less, n_greater, n_equal = (
            np.diff(np.searchsorted(part, bounds)) for part in parts
        )
        indices = np.concatenate(parts)
        starts = np.concatenate([starts, starts + n_less + n_equal, starts + n_less])
        sizes = np.concatenate([n_less, n_greater, n_equal])
        depths = np.concatenate([depths, depths, depths + 1])

        done = (sizes < 2) | (depths == characters.shape[1])
        row_done = np.repeat(done, sizes)
        order[concat_ranges(starts[done], sizes[done])] = rows[indices[row_done]]
        equal_parts = slice(np.count_nonzero(~done[: 2 * len(n_less)]), None)
        indices = indices[~row_done]
        starts = starts[~done]
        sizes = sizes[~done]
        depths = depths[~done]
        rows, current = rows[indices], current[indices]
        next_depths = np.repeat(depths[equal_parts], sizes[equal_parts])
        equal_rows = slice(len(rows) - len(next_depths), None)
        current[equal_rows] = characters[rows[equal_rows], next_depths]
    return order


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of corresponding rows in two byte matrices."""
    differs = left != right
    first_diff = differs.argmax(axis=1)
    return np.where(
        differs[np.arange(len(first_diff)), first_diff], first_diff, differs.shape[1]
    )

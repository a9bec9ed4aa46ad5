"""NumPy helpers shared by the executor-side code of several operators."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: an odd number whose multiples are evenly distributed.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values using the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def odd_multipliers(count: int) -> np.ndarray:
    """Generate deterministic pseudo-random odd multipliers; each permutes the 64-bit integers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | np.uint64(1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous group, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group ID and index within its group, given the group sizes."""
    offsets = sizes_to_offsets(sizes)
    group_ids = offsets_to_group_ids(offsets)
    return group_ids, np.arange(offsets[-1]) - offsets[group_ids]


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each group. Empty groups sum to zero."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for values in columns:
        starts[1:] |= values[1:] != values[:-1]
    return starts


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices whose total weight, excluding their first element, is below ``limit``."""
    for start, stop in pairwise(
        run_offsets(np.cumsum(weights, dtype=np.int64) // limit)
    ):
        yield slice(int(start), int(stop))


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a 2D NumPy array. Every list must have ``width`` elements."""
    return list_array.flatten().to_numpy().reshape(len(list_array), width)


def to_list_column(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Build an Arrow list array split at ``offsets``, or with one list per matrix row if None."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values.ravel())
    )

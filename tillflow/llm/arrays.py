"""NumPy helpers for hashes and ragged arrays, where group ``i`` is ``bounds[i]:bounds[i + 1]``."""

from collections.abc import Callable, Iterator

import numpy as np

Combine = Callable[[np.ndarray, np.ndarray], np.ndarray]

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to 64-bit hashes using the SplitMix64 finalizer."""
    values = values.astype(np.uint64, copy=False) + HASH_MULTIPLIER
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    return splitmix64(first * HASH_MULTIPLIER + second)


def sliding_reduce(
    values: np.ndarray, window_size: int, combine: Combine = chain
) -> np.ndarray:
    """Reduce each sliding window by repeated doubling. The combined halves may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to group bounds."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def sum_by_group(
    values: np.ndarray, bounds: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each group independently, so rounding error does not depend on other groups."""
    non_empty = bounds[:-1] < bounds[1:]
    totals = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    totals[non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def chain_equal_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs that link equal keys: ``n`` equal keys produce ``n - 1`` pairs."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    equals_next = sorted_keys[1:] == sorted_keys[:-1]
    return order[:-1][equals_next], order[1:][equals_next]


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``limit``. An oversized item gets its own slice."""
    bounds, start = counts_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop

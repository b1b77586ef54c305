"""NumPy helpers for ragged arrays: variable-length rows stored contiguously in one flat array."""

from collections.abc import Iterator

import numpy as np

LEADING_BYTES = 16


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and its index within that row."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(lengths)[row_indices],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def weighted_ranges(weights: np.ndarray, max_weight: int) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive ranges, each with a total weight of at most `max_weight` or a single row."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield start, end
        start = end


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative int64 keys: radix sort if small, else packed with their indices if they fit."""
    index_bits = len(keys).bit_length()
    key_bits = int(keys.max(initial=0)).bit_length()
    if key_bits <= 16:
        return np.argsort(keys.astype(np.uint16), kind="stable")
    if key_bits + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def find_sorted_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the ascending array `sorted_values`, or -1 if it is absent."""
    if not len(sorted_values):
        return np.full(values.shape, -1)
    indices = np.searchsorted(sorted_values, values)
    return np.where(sorted_values.take(indices, mode="clip") == values, indices, -1)


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return bytes 0-7 and 8-15 of each slice of `data` as zero-padded uint64 values."""
    uint64_view = np.ndarray(
        len(data) + 9, "<u8", np.pad(data, (0, LEADING_BYTES)), strides=(1,)
    )
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    return tuple(
        uint64_view[starts + offset] & masks.take(sizes - offset, mode="clip")
        for offset in (0, 8)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 mixing function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        values ^= values >> shift
        values *= np.uint64(factor)
    return values ^ values >> 31

"""Elias-Fano encoding of non-decreasing integers, with batched access and successor search on the encoded data."""

import numpy as np

from pointlab.llm.arrays import lengths_to_offsets

# Lookup table of the set bit positions in each byte value, least significant first.
_SET_BITS = np.argsort(
    np.arange(256)[:, None] >> np.arange(8) & 1 == 0, axis=1, kind="stable"
).astype(np.uint8)


class EliasFano:
    """A sequence of n integers up to u, stored in about n * (2 + log2(u / n)) bits.

    The low parts of the values are bit-packed. The high parts are unary-coded: a zero starts the
    bucket of each high part, followed by a one for every value in that bucket.
    """

    def __init__(self, encoded: np.ndarray) -> None:
        """Wrap the output of `encode`, or its bytes, without copying. Only counts per 64 high bits are allocated."""
        encoded = encoded.view("<u8")
        self._length, self._width, self._n_buckets, n_low_words = map(int, encoded[:4])
        self._lows = np.ndarray(
            8 * n_low_words - 7, "<u8", encoded[4 : 4 + n_low_words], strides=(1,)
        )
        self._highs = encoded[4 + n_low_words :]
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._highs))
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before

    def __len__(self) -> int:
        return self._length

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode one or more non-negative, non-decreasing int64 values as 64-bit words."""
        width = min(max((int(values[-1]) // len(values)).bit_length() - 1, 0), 56)
        indices = np.arange(len(values))
        word_indices = indices * width >> 6
        shifts = (indices * width & 63).view(np.uint64)
        low_parts = (values & (1 << width) - 1).view(np.uint64)
        lows = np.zeros(word_indices[-1] + 2, np.uint64)
        np.add.at(lows, word_indices, low_parts << shifts)
        np.add.at(lows, word_indices + 1, low_parts >> 1 >> 63 - shifts)

        # An empty sentinel bucket handles searches past the largest value.
        n_buckets = (int(values[-1]) >> width) + 2
        highs = np.zeros((len(values) + n_buckets) // 64 * 64 + 64, bool)
        highs[(values >> width) + indices + 1] = True
        header = np.array([len(values), width, n_buckets, len(lows)], np.uint64)
        return np.concatenate(
            [header, lows, np.packbits(highs, bitorder="little").view("<u8")]
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices`."""
        return self._numbers(indices, self._select(indices, ones=True))

    def take_ranges(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values at `indices` and at `indices + 1`."""
        positions, next_positions = self._select_two(indices, ones=True)
        return self._numbers(indices, positions), self._numbers(
            indices + 1, next_positions
        )

    def successor(
        self, targets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each range's first index with a value >= its target (or the range end), and an exact-match flag."""
        buckets = np.minimum(targets >> self._width, self._n_buckets - 1)
        target_lows = targets & (1 << self._width) - 1
        bucket_starts, bucket_ends = self._select_two(buckets, ones=False)
        indices = (bucket_starts - buckets).clip(starts, ends)
        ends = (bucket_ends - buckets - 1).clip(starts, ends)

        # Binary search all buckets at once. Sorting the largest first lets each step work on a prefix of them.
        n_steps = np.frexp(ends - indices)[1].astype(np.int8)
        order = np.argsort(-n_steps, kind="stable")
        left = indices[order]
        right = ends[order] - 1
        search_keys = target_lows[order]
        n_active = np.cumsum(np.bincount(n_steps)[:0:-1])
        for step, n in zip(1 << np.arange(len(n_active))[::-1], n_active):
            probe = np.minimum(left[:n] + (step - 1), right[:n])
            left[:n] += (probe + 1 - left[:n]) * (
                self._low_parts(probe) < search_keys[:n]
            )
        indices[order] = left
        return indices, (indices < ends) & (
            self._low_parts(np.minimum(indices, self._length - 1)) == target_lows
        )

    def _numbers(self, indices: np.ndarray, high_positions: np.ndarray) -> np.ndarray:
        return (high_positions - indices - 1) << self._width | self._low_parts(indices)

    def _select_two(
        self, ranks: np.ndarray, *, ones: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return `_select` for `ranks` and `ranks + 1`. The second bit is nearly always in the same word."""
        positions = self._select(ranks, ones=ones)
        words = self._highs[positions >> 6]
        remaining_bits = (
            (words if ones else ~words) >> (positions & 63).view(np.uint64) >> 1
        )
        next_positions = positions + np.bitwise_count(
            remaining_bits ^ (remaining_bits - 1)
        )
        in_later_word = remaining_bits == 0
        next_positions[in_later_word] = self._select(
            ranks[in_later_word] + 1, ones=ones
        )
        return positions, next_positions

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._lows[bit_offsets >> 3].view(np.int64) >> (bit_offsets & 7)
            & (1 << self._width) - 1
        )

    def _select(self, ranks: np.ndarray, *, ones: bool) -> np.ndarray:
        """Return the position in the high bits of the one (or zero, if not `ones`) with each zero-based rank."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        word_indices = np.searchsorted(prefix_counts, ranks, "right") - 1
        bits = self._highs[word_indices] if ones else ~self._highs[word_indices]
        remaining = (ranks - prefix_counts[word_indices]).astype(np.uint8)
        skipped = np.zeros(len(ranks), np.uint8)
        for half_width, half_dtype in (32, np.uint32), (16, np.uint16), (8, np.uint8):
            lower_popcount = np.bitwise_count(bits.astype(half_dtype))
            in_upper_half = (remaining >= lower_popcount).view(np.uint8)
            remaining -= lower_popcount * in_upper_half
            skipped += half_width * in_upper_half
            bits = (bits >> half_width * in_upper_half).astype(half_dtype)
        return 64 * word_indices + (skipped + _SET_BITS[bits, remaining])

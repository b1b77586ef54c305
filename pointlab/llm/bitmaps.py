"""Compressed bit-sliced bitmaps that store a count per member, batched in a single array.

Bit plane k of a bitmap holds the members whose count has bit k set. Planes are split into words of
16 members, and only non-zero words are stored. Each word is 32 bits: 11 for its index, 5 for its
plane and 16 for its members. Union and counting operate on these words without decompressing them.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pointlab.llm.arrays import run_start_mask, lengths_to_offsets
from pointlab.llm.tasks import flatten_to_bytes, array_from_offsets

MEMBER_BITS = 15

_PLANE_SHIFT = 16
_PLACE_SHIFT = 21
_OWNER_SHIFT = 32
_STORAGE_DTYPE = np.dtype("<u4")


class Bitmaps(NamedTuple):
    """A batch of `size` bitmaps. `words` is sorted ascending, with the bitmap id packed above each 32-bit word."""

    words: np.ndarray
    size: int

    @classmethod
    def of(
        cls, bitmap_ids: np.ndarray, members: np.ndarray, counts: np.ndarray, size: int
    ) -> "Bitmaps":
        """Build bitmaps from `bitmap_ids`, their distinct `MEMBER_BITS`-bit `members` and positive 32-bit `counts`."""
        words = (
            bitmap_ids << _OWNER_SHIFT
            | members >> 4 << _PLACE_SHIFT
            | 1 << (members & 15)
        )
        planes = [words[:0]]
        while len(words):
            planes.append(words[counts & 1 == 1])
            words = words[counts > 1] + (1 << _PLANE_SHIFT)
            counts = counts[counts > 1] >> 1
        return cls(_or_merge_words(np.sort(np.concatenate(planes)), _PLANE_SHIFT), size)

    @classmethod
    def from_arrow(cls, values: pa.Array) -> "Bitmaps":
        """Deserialise bitmaps produced by `to_arrow`."""
        data, offsets = flatten_to_bytes(values)
        bitmap_ids = np.repeat(
            np.arange(len(values)), np.diff(offsets) // _STORAGE_DTYPE.itemsize
        )
        return cls(bitmap_ids << _OWNER_SHIFT | data.view(_STORAGE_DTYPE), len(values))

    def to_arrow(self) -> pa.Array:
        """Serialise to an Arrow array with one binary value per bitmap."""
        data = self.words.astype(_STORAGE_DTYPE).view(np.uint8)
        return array_from_offsets(data, self._offsets() * _STORAGE_DTYPE.itemsize).cast(
            pa.binary()
        )

    def united(self, target_ids: np.ndarray) -> "Bitmaps":
        """Union the bitmaps that share a target id. Counts remain correct if their members are disjoint."""
        words = (
            target_ids[self.words >> _OWNER_SHIFT] << _OWNER_SHIFT
            | self.words & 0xFFFFFFFF
        )
        return Bitmaps(
            _or_merge_words(np.sort(words), _PLANE_SHIFT),
            int(target_ids.max(initial=-1)) + 1,
        )

    def n_members(self) -> np.ndarray:
        """Return each bitmap's cardinality: the popcount of the OR of its planes."""
        merged = Bitmaps(_or_merge_words(self.words, _PLACE_SHIFT), self.size)
        return merged._sums(merged._populations())

    def totals(self) -> np.ndarray:
        """Return the sum of member counts for each bitmap."""
        return self._sums(self._populations() << self._planes())

    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bitmap id, member and weight of every set bit. A member's weights sum to its count."""
        bits = np.flatnonzero(
            np.unpackbits(
                self.words.astype("<u2").view(np.uint8), bitorder="little"
            ).view(bool)
        )
        expanded = Bitmaps(self.words[bits >> 4], self.size)
        members = (expanded.words & 0xFFFFFFFF) >> _PLACE_SHIFT << 4 | bits & 15
        return expanded.words >> _OWNER_SHIFT, members, 1 << expanded._planes()

    def _planes(self) -> np.ndarray:
        return self.words >> _PLANE_SHIFT & 31

    def _populations(self) -> np.ndarray:
        return np.bitwise_count(self.words & 0xFFFF).astype(np.int64)

    def _offsets(self) -> np.ndarray:
        return np.searchsorted(self.words, np.arange(self.size + 1) << _OWNER_SHIFT)

    def _sums(self, word_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(word_values)[self._offsets()])


def _or_merge_words(words: np.ndarray, shift: int) -> np.ndarray:
    """OR together the sorted words that are equal above their lowest `shift` bits."""
    return np.bitwise_or.reduceat(words, np.flatnonzero(run_start_mask(words >> shift)))

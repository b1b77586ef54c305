"""Word splitting and hashing shared by the language model and the similarity join."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pointlab.llm.arrays import LEADING_BYTES, leading_bytes, mix64
from pointlab.llm.tasks import flatten_to_bytes


class WordHashes(NamedTuple):
    """The 64-bit word `hashes` for a batch of texts, in order, and the word count of each text."""

    hashes: np.ndarray
    per_text: np.ndarray


def hash_words(texts: pa.Array) -> WordHashes:
    """Lowercase the ASCII letters in non-null texts, split on ASCII whitespace and hash each word."""
    data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
    in_word = np.pad((data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))), 1)
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)

    # Nearly all words fit in two integers, so their hashing is vectorized. Longer words are hashed individually.
    lengths = ends - starts
    heads, tails = leading_bytes(data, starts, lengths)
    hashes = mix64(mix64(tails) + lengths.view(np.uint64)) + heads
    long_indices = np.flatnonzero(lengths > LEADING_BYTES)
    view = memoryview(data)
    hashes[long_indices] = [
        xxhash.xxh3_64_intdigest(view[start:end])
        for start, end in zip(
            starts[long_indices].tolist(), ends[long_indices].tolist()
        )
    ]
    return WordHashes(mix64(hashes), np.diff(np.searchsorted(starts, offsets)))

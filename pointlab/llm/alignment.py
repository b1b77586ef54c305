"""Byte-level token alignment between two tokenizers, for distillation and vocabulary transfer.

Both tokenizers start a new token at every word, so each distinct word in a batch of texts is encoded
and aligned once. `pair_index` counts the resulting links over a corpus.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pointlab.llm.arrays import lengths_to_offsets
from pointlab.llm.tasks import (
    WorkerSingleton,
    read_tokenizer_file,
    sanitize_text,
    with_computed_columns,
)
from pointlab.llm.vocabularies import load_vocabulary, split_space_prefixed_words

_RESULT_SCHEMA = "n_a BIGINT, n_b BIGINT, n_groups BIGINT, groups STRING, links ARRAY<STRUCT<a_id: INT, b_id: INT, n: INT>>"


def align_tokens(
    docs: DataFrame, file_a: str, file_b: str, *, text: str = "text"
) -> DataFrame:
    """Add `n_a`, `n_b`, `n_groups`, `groups` and `links` to every row, replacing columns of those names.

    Each file contains a byte-level BPE tokenizer as JSON, or a SentencePiece model. Both encode the
    space-prefixed text, without truncation, into `n_a` and `n_b` tokens; special token strings are
    treated as plain text. Wherever a token from each ends at the same byte offset, a group ends and
    those two tokens are linked. `groups` serialises all ids, as in `a1,a2|b1;a3|b2,b3`. `links` lists
    each linked `a_id` and `b_id` in ascending order, with the pair's count `n` in the text.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip its bytes.
    Duplicate rows are preserved, empty input gives empty output, and no shuffle is performed.
    """
    aligner = WorkerSingleton(
        docs.sparkSession,
        Aligner,
        read_tokenizer_file(file_a),
        read_tokenizer_file(file_b),
    )
    return with_computed_columns(
        docs,
        sanitize_text(text),
        _RESULT_SCHEMA,
        lambda texts: aligner.get().align(texts),
    )


class _Tokens(NamedTuple):
    """Flattened token `ids`, with `offsets` marking the word boundaries."""

    ids: np.ndarray
    offsets: np.ndarray

    def only_of(self, mask: np.ndarray) -> "_Tokens":
        lengths = np.diff(self.offsets)
        return _Tokens(
            self.ids[np.repeat(mask, lengths)], lengths_to_offsets(lengths * mask)
        )


class _AlignedWords(NamedTuple):
    """Per-word alignment: `counts` of each tokenizer's tokens and of groups, serialised groups, and linked pairs."""

    counts: np.ndarray
    groups: pa.Array
    pairs: pa.ListArray


class Aligner:
    """Per-worker aligner for a pair of tokenizers."""

    def __init__(self, *files: bytes) -> None:
        self._sides = [load_vocabulary(content) for content in files]
        self._lengths = [
            pc.binary_length(vocab.token_bytes).to_numpy() for vocab in self._sides
        ]
        self._decimals = pa.array(np.arange(max(map(len, self._lengths)))).cast(
            pa.string()
        )

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """Compute the `align_tokens` output columns for a batch of non-null texts."""
        words, offsets = split_space_prefixed_words(texts)
        words = words.dictionary_encode()
        aligned = self._align_words(words.dictionary)
        text_words = _Tokens(words.indices.to_numpy(), offsets)
        n_lossy_words = _sums(aligned.counts[0, text_words.ids] == 0, offsets)
        words, offsets = text_words.only_of(
            (n_lossy_words == 0) & (pc.binary_length(texts).to_numpy() > 0)
        )
        n_a, n_b, n_groups = (
            _sums(counts[words], offsets) for counts in aligned.counts
        )
        groups = _join_strings(aligned.groups.take(words), offsets, ";")
        return [
            *map(pa.array, (n_a, n_b, n_groups)),
            groups,
            _count_pairs(aligned.pairs, words, n_groups),
        ]

    def _align_words(self, words: pa.Array) -> _AlignedWords:
        """Align each word's tokens. A word that either tokenizer fails to round-trip gets no tokens."""
        encoded = [_Tokens(*vocab.encode(words)) for vocab in self._sides]
        decoded = [
            _join_strings(vocab.token_bytes.take(ids), offsets, "")
            for vocab, (ids, offsets) in zip(self._sides, encoded)
        ]
        is_lossless = pc.and_(
            *(pc.equal(actual, words) for actual in decoded)
        ).to_numpy(zero_copy_only=False)
        a, b = (tokens.only_of(is_lossless) for tokens in encoded)

        a_ends, b_ends = (
            np.cumsum(lengths[tokens.ids])
            for lengths, tokens in zip(self._lengths, (a, b))
        )
        last_a = np.flatnonzero(np.isin(a_ends, b_ends))
        last_b = np.flatnonzero(np.isin(b_ends, a_ends))
        a_lists = _join_strings(
            self._decimals.take(a.ids), np.append(0, last_a + 1), ","
        )
        b_lists = _join_strings(
            self._decimals.take(b.ids), np.append(0, last_b + 1), ","
        )
        group_offsets = np.searchsorted(last_a, a.offsets)
        return _AlignedWords(
            np.diff([a.offsets, b.offsets, group_offsets]),
            _join_strings(
                pc.binary_join_element_wise(a_lists, b_lists, "|"), group_offsets, ";"
            ),
            pa.ListArray.from_arrays(
                group_offsets, a.ids[last_a].astype(np.int64) << 32 | b.ids[last_b]
            ),
        )


def _count_pairs(
    pairs: pa.ListArray, word_ids: np.ndarray, links_per_text: np.ndarray
) -> pa.ListArray:
    """Count the occurrences of each distinct token pair in each text, given the pairs of its words."""
    unique_pairs, codes = np.unique(pairs.values.to_numpy(), return_inverse=True)
    codes = (
        pa.ListArray.from_arrays(pairs.offsets, codes).take(word_ids).values.to_numpy()
    )
    text_keys = np.arange(len(links_per_text) + 1) << 32
    keys, counts = np.unique(
        np.repeat(text_keys[:-1], links_per_text) | codes, return_counts=True
    )
    fields = [
        field.astype(np.int32)
        for field in (*np.divmod(unique_pairs[keys & 0xFFFFFFFF], 1 << 32), counts)
    ]
    links = pa.StructArray.from_arrays(fields, ["a_id", "b_id", "n"])
    return pa.ListArray.from_arrays(np.searchsorted(keys, text_keys), links)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def _join_strings(strings: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, strings), pa.scalar(separator, strings.type)
    )

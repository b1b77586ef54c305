"""Vectorized pre-tokenization for byte-level BPE tokenizers, and a compact hash table keyed by pre-token."""

import json
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pointlab.llm.arrays import (
    LEADING_BYTES,
    run_start_mask,
    leading_bytes,
    lengths_to_offsets,
    mix64,
)
from pointlab.llm.tasks import flatten_to_bytes, array_from_offsets

# Suffixes that the byte-level split pattern groups with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
KEY_BYTES = LEADING_BYTES - 1
_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
# Byte-level vocabularies map these bytes to their own code points, and all others to U+0100 and above.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_TO_CODE_POINT = {
    byte: 0x100 + index
    for index, byte in enumerate(sorted(set(range(0x100)) - _PRINTABLE))
}
ALPHABET = "".join(chr(_BYTE_TO_CODE_POINT.get(byte, byte)) for byte in range(0x100))


class PreTokenizer:
    """Vectorized text splitter that exactly matches a tokenizer's byte-level pre-tokenizer."""

    def __init__(self, tokenizer_json: bytes, *, special_tokens: bool = True) -> None:
        config = json.loads(tokenizer_json)
        split_config = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or split_config.get("type") != "ByteLevel"
            or split_config["add_prefix_space"]
            or not split_config.get("use_regex", True)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError(
                "Tokens can be counted only for a plain byte-level tokenizer without a normalizer."
            )
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = (
            "|".join(map(re.escape, longest_first)) if special_tokens else ""
        )
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return all pre-tokens in order, the per-text offsets into them, and each text's special token count."""
        n_special = np.zeros(len(texts), np.int64)
        if self._special:
            segments = pc.split_pattern_regex(texts, self._special)
            texts = segments.flatten()
            n_special = pc.list_value_length(segments).to_numpy() - 1
        data, offsets = flatten_to_bytes(texts)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le") + bytes(8), "<u4"
        )
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        bounds = char_offsets[
            np.flatnonzero(
                self._starts(code_points, np.searchsorted(char_offsets, offsets))
            )
        ]
        return (
            array_from_offsets(data, bounds),
            np.searchsorted(bounds, offsets[lengths_to_offsets(n_special + 1)]),
            n_special,
        )

    def _starts(self, code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that start a pre-token. Expects two padding characters after the last text."""
        char_classes = self._kinds_of(code_points)
        continues_text = np.ones(len(char_classes), bool)
        continues_text[text_starts] = False
        is_start = run_start_mask(char_classes)
        # Split off the last whitespace character before non-whitespace. A plain space joins the next pre-token.
        is_last_whitespace = (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & continues_text[1:]
        )
        is_start[:-1] |= is_last_whitespace
        is_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))
        is_start[text_starts] = True
        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & continues_text[matches + offset]
                ]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify characters, probing the tokenizer for uncached ones to avoid Unicode version mismatches."""
        char_classes = self._kinds.take(code_points)
        if char_classes.all():
            return char_classes
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        for code in np.unique(code_points[char_classes == _UNSEEN]):
            probes = (_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")
            self._kinds[code] = next(
                (
                    kind
                    for kind, prefix in probes
                    if len(split(prefix + chr(code))) == 1
                ),
                _SPACE,
            )
        return self._kinds.take(code_points)


class LengthTable(NamedTuple):
    """Open-addressing hash table from short pre-tokens to their token counts, using 17 bytes per slot.

    Each key packs the full pre-token and its size into two integers, so lookups have no false positives.
    """

    heads: np.ndarray
    tails: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, pretokens: pa.Array, lengths: np.ndarray) -> "LengthTable":
        """Build a table with a load factor of at most 0.5.

        Expects distinct pre-tokens of up to `KEY_BYTES` bytes, sorted by descending frequency.
        """
        capacity = 2 << max(len(pretokens) - 1, 0).bit_length()
        table = cls(
            np.zeros(capacity, np.uint64),
            np.zeros(capacity, np.uint64),
            np.zeros(capacity, np.uint8),
        )
        heads, tails, slots = table._keys(pretokens)
        pending = np.arange(len(pretokens))
        while len(pending):
            target_slots, first_indices = np.unique(slots[pending], return_index=True)
            insertable = first_indices[table.lengths[target_slots] == 0]
            key_indices = pending[insertable]
            for column, values in zip(table, (heads, tails, lengths)):
                column[slots[key_indices]] = values[key_indices]
            pending = np.delete(pending, insertable)
            slots[pending] = (slots[pending] + 1) % capacity
        return table

    def look_up(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        heads, tails, slots = self._keys(pretokens)
        token_counts = np.zeros(len(slots), np.int64)
        pending = np.arange(len(slots))
        while len(pending):
            token_counts[pending] = lengths = self.lengths[slots]
            collisions = np.flatnonzero(
                (lengths > 0)
                & ((self.heads[slots] != heads) | (self.tails[slots] != tails))
            )
            pending = pending[collisions]
            heads = heads[collisions]
            tails = tails[collisions]
            slots = (slots[collisions] + 1) % len(self.lengths)
        return token_counts

    def _keys(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = flatten_to_bytes(pretokens)
        sizes = np.minimum(np.diff(offsets), KEY_BYTES + 1)
        heads, tails = leading_bytes(data, offsets[:-1], sizes)
        tails = tails << 8 | sizes.view(np.uint64)
        return (
            heads,
            tails,
            mix64(heads + tails * 0x10001).view(np.int64) & (len(self.lengths) - 1),
        )

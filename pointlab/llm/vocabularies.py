"""A common interface to byte-level BPE and SentencePiece for batch-encoding words and mapping token ids to bytes.

A word here starts with a space and extends up to a later space that is a token boundary for both tokenizers.
"""

import re
from array import array
from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from pointlab.llm.arrays import lengths_to_offsets
from pointlab.llm.bpe import MAY_START_WHITE_SPACE
from pointlab.llm.pretokens import ALPHABET, PreTokenizer
from pointlab.llm.tasks import flatten_to_bytes, array_from_offsets

CACHE_ENTRIES = 1 << 18
MAX_CACHED_BYTES = 32
# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"


def split_space_prefixed_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each non-null text and split it, returning the words and per-text offsets.

    Texts are split before each single space that is guaranteed to be followed by non-whitespace.
    """
    data, offsets = flatten_to_bytes(texts)
    data = np.insert(data, offsets[:-1], ord(" "))
    offsets = offsets + np.arange(len(offsets))
    spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
    prev_bytes = data[spaces - 1]
    next_bytes = data[spaces + 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        spaces[
            (prev_bytes != ord(" "))
            & (next_bytes > ord(" "))
            & ~np.isin(next_bytes, MAY_START_WHITE_SPACE)
        ]
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return array_from_offsets(data, boundaries), np.searchsorted(boundaries, offsets)


def load_vocabulary(content: bytes) -> "ByteLevelVocabulary | PieceVocabulary":
    """Load a tokenizer from the contents of a `tokenizers` JSON file or a SentencePiece model."""
    return (
        ByteLevelVocabulary(content)
        if content.startswith(b"{")
        else SentencePieceVocabulary(content)
    )


class ByteLevelVocabulary:
    """A byte-level BPE tokenizer that treats special token strings as plain text."""

    def __init__(self, tokenizer_json: bytes) -> None:
        self._splitter = PreTokenizer(tokenizer_json, special_tokens=False)
        self._model = self._splitter.tokenizer.model
        self._cache = _IdCache(self._tokenize)
        char_to_byte = {ord(character): byte for byte, character in enumerate(ALPHABET)}
        vocab_size = max(self._splitter.tokenizer.get_vocab().values()) + 1
        tokens = (
            (self._model.id_to_token(token_id) or "").translate(char_to_byte)
            for token_id in range(vocab_size)
        )
        self.token_bytes = pa.array(
            [token.encode("latin-1", "replace") for token in tokens], pa.large_binary()
        )

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the per-word offsets."""
        pretokens, word_offsets, _ = self._splitter.split(words)
        ids, offsets = self._cache.ids_of(pretokens)
        return ids, offsets[word_offsets]

    def _tokenize(self, pretokens: list[bytes]) -> Iterable[list[int]]:
        for pretoken in pretokens:
            yield [
                token.id
                for token in self._model.tokenize(
                    pretoken.decode("latin-1").translate(ALPHABET)
                )
            ]


class SentencePieceVocabulary:
    """A SentencePiece model that prepends a space to every text and whose pieces never cross word boundaries."""

    def __init__(self, model: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self._cache = _IdCache(self._tokenize)
        pieces = [
            processor.id_to_piece(token_id).replace(SPACE_MARK, " ")
            for token_id in range(len(processor))
        ]
        adds_prefix_space = pieces[processor.encode("a")[0]].startswith(" ")
        if not adds_prefix_space or any(re.search("[^ ] ", piece) for piece in pieces):
            raise ValueError(
                "The model must add a leading space, and start a new piece at every word."
            )
        piece_bytes = [
            bytes.fromhex(piece[3:5]) if processor.is_byte(token_id) else piece.encode()
            for token_id, piece in enumerate(pieces)
        ]
        self.token_bytes = pa.array(piece_bytes, pa.large_binary())

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the per-word offsets."""
        return self._cache.ids_of(words)

    def _tokenize(self, words: list[bytes]) -> Iterable[list[int]]:
        return self._processor.encode(
            [word[1:].decode() for word in words], num_threads=1
        )


class _IdCache:
    """A per-worker cache of token ids for short strings. When full, it evicts the newer, typically rarer half."""

    def __init__(self, tokenize: Callable[[list[bytes]], Iterable[list[int]]]) -> None:
        self._tokenize = tokenize
        self._packed: dict[bytes, bytes] = {}

    def ids_of(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = strings.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._packed.get, strings))
        if cache_misses := list(
            dict.fromkeys(
                string for string, ids in zip(strings, packed_ids) if ids is None
            )
        ):
            new_entries = {
                string: array("i", ids).tobytes()
                for string, ids in zip(cache_misses, self._tokenize(cache_misses))
            }
            packed_ids = [
                new_entries[string] if ids is None else ids
                for string, ids in zip(strings, packed_ids)
            ]
            self._packed.update(
                entry
                for entry in new_entries.items()
                if len(entry[0]) <= MAX_CACHED_BYTES
            )
        if len(self._packed) > CACHE_ENTRIES:
            self._packed = dict(islice(self._packed.items(), CACHE_ENTRIES // 2))
        ids = np.frombuffer(b"".join(packed_ids), np.intc)
        return (
            ids,
            lengths_to_offsets(
                np.fromiter(map(len, packed_ids), np.int64, len(packed_ids))
            )
            // ids.itemsize,
        )

"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pointlab.llm.arrays import lengths_to_offsets
from pointlab.llm.tasks import (
    WorkerSingleton,
    flatten_to_bytes,
    read_tokenizer_file,
    array_from_offsets,
    sanitize_text,
    with_computed_columns,
)

# Pre-tokenization pattern for GPT-2 style vocabularies. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Positions that no SPLIT_PATTERN match or lookahead crosses: the start of a whitespace run,
# and punctuation that follows a letter or digit.
SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[.,;:!?、。，]")
# UTF-8 lead bytes of all non-ASCII whitespace characters.
MAY_START_WHITE_SPACE = (0xC2, 0xE1, 0xE2, 0xE3)
SEGMENT_CHARS = 1 << 15
PACKED_ID = np.dtype("<u4")
SHORT_ID = np.dtype("<u2")


def encode(
    docs: DataFrame,
    rank_file: str,
    *,
    text: str = "text",
    packed: bool = False,
    id_type: np.dtype = PACKED_ID,
) -> DataFrame:
    """Tokenize each row, adding or replacing the `token_ids` column. Special tokens are treated as plain text.

    The ids are an array or, with `packed`, the raw bytes of an `id_type` array for training data
    loaders. Null or empty text yields no ids. Long texts are split at safe boundaries, which gives the
    same ids as encoding them whole. Duplicate rows are preserved, and empty input gives empty output.
    """
    splitting, unsplit = _per_worker_encodings(docs.sparkSession, rank_file, id_type)
    schema = "token_ids BINARY" if packed else "token_ids ARRAY<INT>"
    return with_computed_columns(
        docs,
        sanitize_text(text),
        schema,
        partial(_encode, splitting, unsplit, packed, id_type),
    )


def encode_by_words(
    docs: DataFrame,
    rank_file: str,
    *,
    text: str = "text",
    id_type: np.dtype = PACKED_ID,
) -> DataFrame:
    """Return the same result as `encode` with `packed`, encoding each distinct word only once per chunk of texts."""
    encodings = _per_worker_encodings(docs.sparkSession, rank_file, id_type)
    sizes = WorkerSingleton(
        docs.sparkSession, _token_sizes, read_tokenizer_file(rank_file)
    )
    return with_computed_columns(
        docs,
        sanitize_text(text),
        "token_ids BINARY",
        partial(_encode_words, *encodings, sizes, id_type),
    )


def decode(
    df: DataFrame,
    rank_file: str,
    *,
    token_ids: str = "token_ids",
    id_type: np.dtype = PACKED_ID,
) -> DataFrame:
    """Decode token ids (an array, or packed as `id_type`) to raw bytes, adding or replacing the `decoded` column.

    A sequence that ends mid-character decodes to its exact bytes. The result is null if the
    sequence is null, contains a null, or contains an out-of-vocabulary id.
    """
    encoding = WorkerSingleton(
        df.sparkSession, _load_encoding, read_tokenizer_file(rank_file), SPLIT_PATTERN
    )
    return with_computed_columns(
        df, col(token_ids), "decoded BINARY", partial(_decode, encoding, id_type)
    )


def first_free_id(rank_file: str) -> int:
    """Return the first id after the highest rank."""
    return max(map(int, read_tokenizer_file(rank_file).split()[1::2])) + 1


def segments(text: str, min_length: int = SEGMENT_CHARS) -> Iterator[str]:
    """Split a text at the first safe boundary after every `min_length` characters."""
    start = 0
    while boundary := SAFE_BOUNDARY.search(text, start + min_length):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _per_worker_encodings(
    spark: SparkSession, rank_file: str, id_type: np.dtype
) -> list[WorkerSingleton]:
    """Return two encodings: one that splits on `SPLIT_PATTERN`, and one that treats its input as a single match."""
    if first_free_id(rank_file) > np.iinfo(id_type).max:
        raise ValueError(f"{rank_file} has too many tokens for ids of type {id_type}.")
    ranks = read_tokenizer_file(rank_file)
    return [
        WorkerSingleton(spark, _load_encoding, ranks, pattern)
        for pattern in (SPLIT_PATTERN, r"(?s).+")
    ]


def _load_ranks(rank_file: bytes) -> dict[bytes, int]:
    fields = rank_file.split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2], strict=True)
    }


def _load_encoding(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "local",
        pat_str=pattern,
        mergeable_ranks=_load_ranks(rank_file),
        special_tokens={},
    )


def _token_sizes(rank_file: bytes) -> np.ndarray:
    """Return the byte length of each token, indexed by id."""
    ranks = _load_ranks(rank_file)
    return np.bincount(list(ranks.values()), list(map(len, ranks))).astype(np.int32)


def _encode(
    splitting: WorkerSingleton,
    unsplit: WorkerSingleton,
    packed: bool,
    id_type: np.dtype,
    texts: pa.Array,
) -> list[pa.Array]:
    def encode_segments(text: str) -> Iterator[np.ndarray]:
        for segment in segments(text):
            if len(segment) <= 4 * SEGMENT_CHARS:
                yield splitting.get().encode_to_numpy(segment, disallowed_special=())
            else:
                # A segment this long can overflow the stack of tiktoken's regex engine, so pre-tokenize it here.
                for match in regex.finditer(SPLIT_PATTERN, segment):
                    yield unsplit.get().encode_to_numpy(match[0], disallowed_special=())

    ids = [
        np.concatenate(list(encode_segments(text)), dtype=PACKED_ID)
        for text in texts.to_pylist()
    ]
    if packed:
        return [
            pa.array(
                [row_ids.astype(id_type, copy=False).tobytes() for row_ids in ids],
                pa.binary(),
            )
        ]
    offsets = lengths_to_offsets([len(row_ids) for row_ids in ids]).astype(np.int32)
    return [pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32))]


def _encode_words(
    splitting: WorkerSingleton,
    unsplit: WorkerSingleton,
    sizes: WorkerSingleton,
    id_type: np.dtype,
    texts: pa.Array,
) -> list[pa.Array]:
    """Encode the concatenated distinct words, then rebuild each text. A word's ids do not depend on word order."""
    data, offsets = flatten_to_bytes(texts)
    is_boundary = _word_start_mask(data, offsets)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = array_from_offsets(data, boundaries).dictionary_encode()

    word_bytes, word_offsets = flatten_to_bytes(words.dictionary)
    # A text may not begin at a word start, so its first piece must also begin a concatenated text.
    text_starts = word_offsets[
        ~_word_start_mask(word_bytes, word_offsets)[word_offsets]
    ]
    concatenated = array_from_offsets(word_bytes, np.append(0, text_starts)).cast(
        pa.large_string()
    )
    ids = _encode(splitting, unsplit, False, id_type, concatenated)[0].values.to_numpy()
    token_offsets = np.searchsorted(lengths_to_offsets(sizes.get()[ids]), word_offsets)
    packed = array_from_offsets(
        ids.astype(id_type).view(np.uint8), token_offsets * id_type.itemsize
    ).cast(pa.binary())
    return [
        pc.binary_join(
            pa.ListArray.from_arrays(
                np.searchsorted(boundaries, offsets), packed.take(words.indices)
            ),
            b"",
        )
    ]


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag the spaces that start a pattern match whatever precedes them. Has one entry per byte, plus the end."""
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    next_bytes = data[spaces + 1]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[
        spaces[(next_bytes > ord(" ")) & ~np.isin(next_bytes, MAY_START_WHITE_SPACE)]
    ] = True
    # The last byte of a text cannot start a word, as the next byte belongs to another text.
    is_start[offsets - 1] = False
    return is_start


def _decode(
    encoding: WorkerSingleton, id_type: np.dtype, sequences: pa.Array
) -> list[pa.Array]:
    def decode_sequence(ids: bytes | list | None) -> bytes | None:
        if isinstance(ids, bytes) and len(ids) % id_type.itemsize == 0:
            ids = np.frombuffer(ids, id_type).tolist()
        elif not isinstance(ids, list) or None in ids:
            return None
        try:
            return encoding.get().decode_bytes(ids)
        except (KeyError, OverflowError):
            return None

    return [
        pa.array([decode_sequence(ids) for ids in sequences.to_pylist()], pa.binary())
    ]

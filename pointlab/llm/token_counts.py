"""Compute exact token counts without encoding every text or shuffling pre-tokens.

A byte-level BPE tokenizer encodes each pre-token (roughly, a word) separately, so a text's count is
a sum over its pre-tokens. Their token counts are looked up in a broadcast table of frequent
pre-tokens, then in a per-worker cache. The tokenizer runs only on a cache miss.
"""

from collections import Counter
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pointlab.llm.arrays import lengths_to_offsets
from pointlab.llm.pretokens import ALPHABET, KEY_BYTES, LengthTable, PreTokenizer
from pointlab.llm.tasks import (
    WorkerSingleton,
    iter_chunks,
    read_tokenizer_file,
    sanitize_text,
    with_computed_columns,
)

TABLE_ENTRIES = 1 << 18
CACHE_ENTRIES = 1 << 18


def build_length_table(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    text: str = "text",
    entries: int = TABLE_ENTRIES,
    sample_texts: int = 8_192,
    sample_chars: int = 1_024,
) -> LengthTable:
    """Build a lookup table of token counts for up to `entries` frequent pre-tokens.

    Pre-tokens are sampled from the first `sample_chars` characters of `sample_texts` texts, scanning
    only as many partitions as needed. The table affects performance but never the counts, and
    can be reused across runs with the same tokenizer.
    """
    pretokenizer = PreTokenizer(read_tokenizer_file(tokenizer_file))
    counts = Counter()
    # Unlike `take`, a limit collected through Arrow shuffles that many rows from every partition.
    sample = docs.select(sanitize_text(text).substr(1, sample_chars)).take(sample_texts)
    for chunk in iter_chunks(
        [pa.record_batch({"text": pa.array((row[0] for row in sample), pa.string())})]
    ):
        counts.update(pretokenizer.split(chunk[0])[0].to_numpy(zero_copy_only=False))
    short_pretokens = (
        pretoken for pretoken, _ in counts.most_common() if len(pretoken) <= KEY_BYTES
    )
    pretokens = pa.array(islice(short_pretokens, entries), pa.binary())
    return LengthTable.of(pretokens, _LengthCache(pretokenizer).lengths(pretokens))


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    text: str = "text",
    frequent: LengthTable | None = None,
) -> DataFrame:
    """Add or replace the `n_tokens` column with each text's token count.

    The count equals the number of ids the `tokenizers` library returns for the full text, with no
    truncation or extra tokens. A special token's string counts as one token, and null or empty texts
    count as 0. Duplicate rows are preserved, and empty input produces empty output. If the `frequent`
    lookup table is omitted, one is built from a sample. Either way, full texts are pre-tokenized only once.
    """
    frequent = frequent or build_length_table(docs, tokenizer_file, text=text)
    counter = WorkerSingleton(
        docs.sparkSession, _TokenCounter, read_tokenizer_file(tokenizer_file), *frequent
    )
    return with_computed_columns(
        docs,
        sanitize_text(text),
        "n_tokens BIGINT",
        lambda texts: [counter.get().count(texts)],
    )


class _LengthCache(dict):
    """A second-level cache of token counts that tokenizes on a miss and evicts the newer half when full.

    Frequent pre-tokens tend to appear early, so the older entries are more likely to be reused.
    """

    def __init__(self, pretokenizer: PreTokenizer) -> None:
        self._tokenize = pretokenizer.tokenizer.model.tokenize

    def __missing__(self, pretoken: bytes) -> int:
        self[pretoken] = length = len(
            self._tokenize(pretoken.decode("latin-1").translate(ALPHABET))
        )
        return length

    def lengths(self, pretokens: pa.Array) -> np.ndarray:
        if len(self) > CACHE_ENTRIES:
            for pretoken in list(islice(self, CACHE_ENTRIES // 2, None)):
                del self[pretoken]
        return np.fromiter(
            map(self.__getitem__, pretokens.to_numpy(zero_copy_only=False)),
            np.int64,
            len(pretokens),
        )


class _TokenCounter:
    def __init__(self, tokenizer_json: bytes, *table_arrays: np.ndarray) -> None:
        self._splitter = PreTokenizer(tokenizer_json)
        self._frequent = LengthTable(*table_arrays)
        self._cache = _LengthCache(self._splitter)

    def count(self, texts: pa.Array) -> pa.Array:
        pretokens, offsets, n_special = self._splitter.split(texts)
        lengths = self._frequent.look_up(pretokens)
        miss_indices = np.flatnonzero(lengths == 0)
        lengths[miss_indices] = self._cache.lengths(pretokens.take(miss_indices))
        return pa.array(np.diff(lengths_to_offsets(lengths)[offsets]) + n_special)

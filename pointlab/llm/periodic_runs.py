"""Detect and collapse periodic runs (consecutively repeated word sequences) of any period.

Periods are processed in dyadic ranges: 1, 2 to 3, 4 to 7, and so on. For each range, blocks of words are
sampled densely enough that every run contains a block and its next repetition. A convolution finds all
occurrences of each block in the window that follows it. The distance to an occurrence is a candidate
period, and the match is extended in both directions to find its boundaries. A text of n words takes
O(n log^2 n) time, regardless of how repetitive it is.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pointlab.llm.arrays import run_start_mask, lengths_to_offsets, ragged_indices
from pointlab.llm.ntt import occurrences
from pointlab.llm.tasks import (
    flatten_to_bytes,
    array_from_offsets,
    sanitize_text,
    with_computed_columns,
)

# Transform windows in batches of roughly this many words so that they fit in the CPU cache.
WORDS_PER_TRANSFORM = 1 << 15

_RESULTS = "n_words BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed STRING"


class Runs(NamedTuple):
    """Runs as half-open intervals [`starts`, `ends`), with their smallest `periods`."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray

    def take(self, indexer: np.ndarray) -> "Runs":
        """Select runs by boolean mask or index array."""
        return Runs(*(column[indexer] for column in self))


def collapse_runs(
    docs: DataFrame, *, text: str = "text", min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Add or replace the `n_words`, `runs` and `collapsed` columns, without a shuffle.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is a maximal
    periodic span of at least `min_words` words that repeats its smallest period at least `min_repeats`
    times. `runs` lists the `start`, `length` and `period` of every run, sorted by start and then
    period; runs may overlap or nest. `collapsed` drops the words after each run's first period and
    joins the remaining words with single spaces.

    Texts are searched in full, regardless of length. Null or empty text yields no words, no runs and
    an empty `collapsed`. Duplicate rows are preserved, and empty input returns an empty result.
    """
    _validate_min_repeats(min_repeats)
    return with_computed_columns(
        docs, sanitize_text(text), _RESULTS, partial(_collapse, min_repeats, min_words)
    )


def cut_runs(
    docs: DataFrame, *, text: str = "text", min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Remove the same words as `collapse_runs` while preserving the text's original layout.

    Adds or replaces `shortened` (the resulting text) and `n_cut` (the number of words removed). Each
    word is removed with its preceding whitespace, so paragraphs and indentation are preserved and text
    without runs is unchanged. Null text becomes an empty string. Duplicate rows are preserved, and
    empty input returns an empty result.
    """
    _validate_min_repeats(min_repeats)
    return with_computed_columns(
        docs,
        sanitize_text(text),
        "shortened STRING, n_cut BIGINT",
        partial(_cut, min_repeats, min_words),
    )


def find_runs(
    symbols: np.ndarray, sizes: np.ndarray, min_repeats: int, min_words: int
) -> Runs:
    """Find all runs in the sequences concatenated in `symbols`, sorted by start and then period."""
    offsets = lengths_to_offsets(sizes)
    # Surround each sequence with unique sentinels so that matches stop at sequence boundaries.
    sentinels = np.arange(len(offsets))
    delimited = np.insert(
        symbols.astype(np.int64), offsets, symbols.max(initial=0) + 1 + sentinels
    )
    seq_starts = offsets[:-1] + sentinels[1:]

    runs, scale = Runs(*np.empty((3, 0), np.int64)), 1
    while (is_long := sizes >= max(min_words, min_repeats * scale)).any():
        # Any run in this period range has at least this many consecutive words that recur one period later.
        n_matching = max((min_repeats - 1) * scale, min_words - (2 * scale - 1))
        stride = n_matching - scale + 1
        seq_indices, block_indices = ragged_indices(
            (sizes[is_long] - 2 * scale) // stride + 1
        )
        block_starts, distances = _find_seeds(
            delimited, seq_starts[is_long][seq_indices] + stride * block_indices, scale
        )
        can_cover_block = (
            np.maximum(min_words, min_repeats * runs.periods) <= scale
        ) & (runs.ends - runs.starts >= scale)
        is_new = _may_start_new_run(
            block_starts, distances, scale, runs.take(can_cover_block)
        )
        candidates = _extend_seeds(
            delimited, block_starts[is_new], distances[is_new], scale, stride
        )
        is_run = candidates.ends - candidates.starts >= np.maximum(
            min_words, min_repeats * candidates.periods
        )
        runs = _merge_and_deduplicate_runs(runs, candidates.take(is_run))
        scale *= 2

    runs = runs.take(np.lexsort([runs.periods, runs.starts]))
    n_sentinels = np.searchsorted(seq_starts, runs.starts, "right")
    return Runs(runs.starts - n_sentinels, runs.ends - n_sentinels, runs.periods)


def _validate_min_repeats(min_repeats: int) -> None:
    if min_repeats < 3:
        raise ValueError("A run must repeat its period at least three times.")


def _find_seeds(
    symbols: np.ndarray, block_starts: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block start and distance for each recurrence of a `scale`-word block in this period range."""
    word_offsets = np.arange(3 * scale)[:, None]
    batch_size = max(1, WORDS_PER_TRANSFORM // (2 * scale))
    seeds = []
    for batch_start in range(0, len(block_starts), batch_size):
        starts = block_starts[batch_start : batch_start + batch_size]
        words = symbols.take(starts + word_offsets, mode="clip")
        shifts, columns = np.nonzero(occurrences(words[:scale], words[scale:])[:scale])
        seeds.append((starts[columns], scale + shifts))
    return tuple(map(np.concatenate, zip(*seeds)))


def _may_start_new_run(
    block_starts: np.ndarray, distances: np.ndarray, scale: int, known_runs: Runs
) -> np.ndarray:
    """Return a mask that prunes seeds to a few per block, even for periodic blocks that match at many distances.

    A block that is itself a run lies inside one of `known_runs`, as does its recurrence. A longer
    period must align either the starts or the ends of those two runs.
    """
    if not len(known_runs.starts):
        return np.ones(len(block_starts), bool)
    # These runs never overlap by a full block, so only the last one starting at or before a block can contain it.
    block_run, match_run = (
        np.searchsorted(known_runs.starts, positions, "right") - 1
        for positions in (block_starts, block_starts + distances)
    )
    is_contained = (block_run >= 0) & (
        known_runs.ends[block_run] >= block_starts + scale
    )
    aligns_start, aligns_end = (
        bounds[match_run] - bounds[block_run] == distances
        for bounds in (known_runs.starts, known_runs.ends)
    )
    return ~is_contained | aligns_start | aligns_end


def _extend_seeds(
    symbols: np.ndarray,
    block_starts: np.ndarray,
    distances: np.ndarray,
    scale: int,
    stride: int,
) -> Runs:
    """Extend seeds to maximal periodic spans. Only the first block of each span is extended to the right."""
    n_left = _count_matching(symbols, block_starts - 1, distances, -1, stride)
    block_starts, distances, n_left = (
        column[n_left < stride] for column in (block_starts, distances, n_left)
    )
    n_right = _count_matching(symbols, block_starts + scale, distances, 1, len(symbols))
    return Runs(
        block_starts - n_left, block_starts + scale + n_right + distances, distances
    )


def _count_matching(
    symbols: np.ndarray,
    places: np.ndarray,
    distances: np.ndarray,
    direction: int,
    enough: int,
) -> np.ndarray:
    """Count consecutive symbols that recur `distances` later, doubling the window until `enough` are compared."""
    counts = np.zeros(len(places), np.int64)
    active = np.arange(len(places))
    n_compared = 0
    while len(active) and n_compared < enough:
        window = places[active, None] + direction * np.arange(
            n_compared, 2 * n_compared + 2
        )
        mismatches = symbols.take(window, mode="clip") != symbols.take(
            window + distances[active, None], mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        counts[active] += np.where(
            has_mismatch, mismatches.argmax(axis=1), n_compared + 2
        )
        active = active[~has_mismatch]
        n_compared = 2 * n_compared + 2
    return counts


def _merge_and_deduplicate_runs(known_runs: Runs, new_runs: Runs) -> Runs:
    """Merge runs in start order. Multiples of a period yield the same span, so keep only the smallest period."""
    runs = Runs(*map(np.concatenate, zip(known_runs, new_runs)))
    runs = runs.take(np.lexsort(runs[::-1]))
    return runs.take(run_start_mask(runs.starts) | run_start_mask(runs.ends))


def _collapse(min_repeats: int, min_words: int, texts: pa.Array) -> list[pa.Array]:
    split_texts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.binary_length(split_texts.values).to_numpy() > 0
    words = split_texts.values.filter(is_word)
    offsets = lengths_to_offsets(is_word)[split_texts.offsets.to_numpy()]
    sizes = np.diff(offsets)
    starts, ends, periods = find_runs(
        words.dictionary_encode().indices.to_numpy(), sizes, min_repeats, min_words
    )

    run_offsets = np.searchsorted(starts, offsets)
    fields = [
        starts - np.repeat(offsets[:-1], np.diff(run_offsets)),
        ends - starts,
        periods,
    ]
    runs = pa.ListArray.from_arrays(
        run_offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    )

    keep_mask = _outside_ranges_mask(starts + periods, ends, len(words))
    retained_words = pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
    )
    return [pa.array(sizes), runs, pc.binary_join(retained_words, " ")]


def _cut(min_repeats: int, min_words: int, texts: pa.Array) -> list[pa.Array]:
    data, offsets = flatten_to_bytes(texts)
    is_whitespace = np.isin(data, list(b" \t\n\v\f\r"))
    bounds = np.union1d(np.flatnonzero(run_start_mask(is_whitespace)), offsets)
    is_word = ~is_whitespace[bounds[:-1]]
    symbols = (
        array_from_offsets(data, bounds)
        .filter(is_word)
        .dictionary_encode()
        .indices.to_numpy()
    )
    word_ends = bounds[1:][is_word]
    word_offsets = np.searchsorted(word_ends, offsets, "right")
    starts, ends, periods = find_runs(
        symbols, np.diff(word_offsets), min_repeats, min_words
    )

    n_cut = np.diff(
        lengths_to_offsets(~_outside_ranges_mask(starts + periods, ends, len(symbols)))[
            word_offsets
        ]
    )
    keep_mask = _outside_ranges_mask(
        word_ends[starts + periods - 1], word_ends[ends - 1], len(data)
    )
    return [
        array_from_offsets(
            data[keep_mask], lengths_to_offsets(keep_mask)[offsets]
        ).cast(pa.string()),
        pa.array(n_cut),
    ]


def _outside_ranges_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true outside all of the given ranges, which may overlap."""
    n_opened, n_closed = (
        np.bincount(bounds, minlength=size + 1) for bounds in (starts, ends)
    )
    return np.cumsum(n_opened - n_closed)[:-1] == 0

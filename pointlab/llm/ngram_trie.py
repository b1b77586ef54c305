"""File-backed Elias-Fano trie for one shard of an n-gram model (based on Pibiri and Venturini, SIGIR 2017).

Level j stores the sorted j-grams, and its pointers give the offset of each (j - 1)-gram's children.
A child is encoded as its word id plus the last value of the previous context. This makes each level
a single increasing sequence, so looking up a word in a context takes one successor search.
"""

from itertools import batched
from typing import NamedTuple

import numpy as np

from pointlab.llm.array_files import map_arrays, write_arrays
from pointlab.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    find_sorted_indices,
    stable_argsort,
)
from pointlab.llm.elias_fano import EliasFano

# Frequent words are encoded by rank, and all others by their hash with this bit set.
RARE_WORD_FLAG = np.uint64(1 << 63)
MAX_RANKED = 1 << 20

# Lookup table from byte code to probability: 0, then 1 down to 1e-15 in increasing log-scale steps.
PROBABILITIES = np.concatenate([[0], 10 ** -((np.arange(255) / 64) ** 2)])
PROBABILITY_ONE_CODE = 1


class Level(NamedTuple):
    """A trie level holding the n-grams of one length. `backoffs` stores each context's backoff weight."""

    pointers: EliasFano
    words: EliasFano
    probabilities: np.ndarray
    backoffs: np.ndarray

    def children(self, contexts: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the child node of each (context, word) pair, or -1. Consecutive equal contexts share one lookup."""
        is_run_start = run_start_mask(contexts)
        run_contexts = contexts[is_run_start]
        run_indices = np.cumsum(is_run_start) - 1
        starts, ends = self.pointers.take_ranges(run_contexts)
        # `self.words` has a leading 0, so node i is at index i + 1 and a context's base is at its start offset.
        targets = self.words.take(starts)[run_indices] + word_ids + 1
        indices, is_match = self.words.successor(
            targets, starts[run_indices] + 1, ends[run_indices] + 1
        )
        return np.where(is_match, indices - 1, -1)


class Trie:
    """A memory-mapped model shard. A shard with no n-grams has an empty file."""

    def __init__(self, path: str) -> None:
        self._rare_words = np.empty(0, np.uint64)
        self.levels = []
        if sections := list(map_arrays(path)):
            self._rare_words = sections[0].view("<u8")
            self._counts = EliasFano(sections[1])
            self.levels = [
                Level(EliasFano(pointers), EliasFano(words), probabilities, backoffs)
                for pointers, words, probabilities, backoffs in batched(
                    sections[2:], len(Level._fields)
                )
            ]

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up every prefix of the given n-grams (one per column) in this shard.

        Return the count of the first word and, for each later word, its quantised conditional probability
        and its context's quantised backoff weight. Sorted input lets common prefixes share a traversal.
        """
        word_ids = _word_ids(ngrams, self._rare_words)
        probabilities = np.zeros(ngrams.shape, np.uint8)
        backoffs = np.full(ngrams.shape, PROBABILITY_ONE_CODE, np.uint8)
        counts = np.zeros(ngrams.shape[1], np.int64)
        active, nodes = np.arange(len(counts)), np.zeros(len(counts), np.int64)
        for depth, level in enumerate(self.levels):
            backoffs[depth, active] = level.backoffs[nodes]
            next_words = word_ids[depth, active]
            active, nodes, next_words = (
                array[next_words >= 0] for array in (active, nodes, next_words)
            )
            is_run_start = run_start_mask(nodes) | run_start_mask(next_words)
            children = level.children(nodes[is_run_start], next_words[is_run_start])
            run_indices = np.cumsum(is_run_start) - 1
            if depth == 0:
                starts, ends = self._counts.take_ranges(children.clip(0))
                counts[active] = np.where(children >= 0, ends - starts, 0)[run_indices]
            nodes = children[run_indices]
            active, nodes = active[nodes >= 0], nodes[nodes >= 0]
            probabilities[depth, active] = level.probabilities[nodes]
        return counts, probabilities[1:], backoffs[1:]


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map positive probabilities to the byte codes of their nearest `PROBABILITIES` entries."""
    return (
        np.rint(64 * np.sqrt(-np.log10(probabilities))).clip(0, 254)
        + PROBABILITY_ONE_CODE
    ).astype(np.uint8)


def distinct_ngrams(word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate n-grams given as columns of small word ids.

    Return the first column index of each distinct n-gram in sorted order, and the dense rank of every column.
    """
    ranks = word_ids[0]
    for next_words in word_ids[1:]:
        keys = ranks * (next_words.max() + 1) + next_words
        sort_order = stable_argsort(keys)
        is_first = run_start_mask(keys[sort_order])
        ranks = np.empty_like(keys)
        ranks[sort_order] = np.cumsum(is_first) - 1
    return sort_order[is_first], ranks


def sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams (columns of word codes) and the total count of each."""
    word_ids = ngrams.view(np.int64).copy()
    is_rare = ngrams >= RARE_WORD_FLAG
    word_ids[is_rare] = MAX_RANKED + np.unique(ngrams[is_rare], return_inverse=True)[1]
    first_indices, ranks = distinct_ngrams(word_ids)
    return ngrams.take(first_indices, axis=1), np.bincount(ranks, counts).astype(
        np.int64
    )


def write_trie(
    path: str,
    ngrams: np.ndarray,
    counts: np.ndarray,
    global_totals: np.ndarray,
    discount: float,
) -> None:
    """Write the output of `sum_ngram_counts` as a trie, smoothed by absolute discounting.

    `global_totals[j]` is the corpus-wide count of each n-gram's first j + 1 words if that context
    is split across shards, and 0 otherwise.
    """
    rare_words = np.sort(ngrams[ngrams >= RARE_WORD_FLAG])
    rare_words = rare_words[run_start_mask(rare_words)]
    sections = [rare_words]
    is_node = np.arange(len(counts)) == 0
    totals = counts.sum(keepdims=True)
    for depth, word_ids in enumerate(_word_ids(ngrams, rare_words)):
        is_context = is_node
        is_node = is_node | run_start_mask(word_ids)
        nodes = np.flatnonzero(is_node)
        pointers = np.append(np.flatnonzero(is_context[nodes]), len(nodes))
        n_children = np.diff(pointers)
        word_offsets = word_ids[nodes] + 1
        node_counts = np.add.reduceat(counts, nodes)
        bases = lengths_to_offsets(word_offsets[pointers[1:] - 1])[:-1]
        if depth == 0:
            sections.append(EliasFano.encode(lengths_to_offsets(node_counts)))
        sections += [
            EliasFano.encode(pointers),
            EliasFano.encode(np.append(0, np.repeat(bases, n_children) + word_offsets)),
            quantise((node_counts - discount) / np.repeat(totals, n_children)),
            quantise(discount * n_children / totals),
        ]
        totals = np.maximum(node_counts, global_totals[depth][nodes])
    write_arrays(path, sections)


def _word_ids(ngrams: np.ndarray, rare_words: np.ndarray) -> np.ndarray:
    """Map word codes to shard-local ids. Ranks are unchanged; rare words start at `MAX_RANKED`, or are -1 if absent."""
    word_ids = ngrams.view(np.int64).copy()
    is_rare = ngrams >= RARE_WORD_FLAG
    rare_indices = find_sorted_indices(rare_words, ngrams[is_rare])
    word_ids[is_rare] = np.where(rare_indices >= 0, MAX_RANKED + rare_indices, -1)
    return word_ids

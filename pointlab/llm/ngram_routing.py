"""Convert texts to n-grams of word codes and route each n-gram to a model shard.

N-grams are partitioned by their first word, so a single trie traversal resolves all of their prefixes.
To limit skew, very frequent contexts are marked as hot: their n-grams are further partitioned by the
next word, and their totals are broadcast to every task.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pointlab.llm.arrays import (
    lengths_to_offsets,
    find_sorted_indices,
    mix64,
    stable_argsort,
)
from pointlab.llm.ngram_trie import RARE_WORD_FLAG, distinct_ngrams
from pointlab.llm.parcels import serialise_table
from pointlab.llm.words import hash_words

# Word code used for both the start-of-text context and the end token.
BOUNDARY = 0


class HotContexts(NamedTuple):
    """Hot contexts of one length, sorted by key, with their occurrence counts and distinct next-word counts."""

    keys: np.ndarray
    totals: np.ndarray
    n_children: np.ndarray


class Block(NamedTuple):
    """The n-grams starting at each token in a block of texts.

    `grams` holds the distinct n-grams as columns, sorted by shard (`shards`) and then by n-gram.
    `of_token` maps each token to its column in `grams`.
    """

    grams: np.ndarray
    shards: np.ndarray
    of_token: np.ndarray
    tokens_per_text: np.ndarray

    def parcels(self, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Serialise the n-grams by shard, with `values` as extra rows. Return shard ids, n-gram counts and payloads."""
        shards, sizes = np.unique(self.shards, return_counts=True)
        return (
            shards,
            sizes,
            serialise_table(
                np.vstack([self.grams, *(row.view(np.uint64) for row in values)]), sizes
            ),
        )


class Router(NamedTuple):
    """Routing metadata broadcast to every task. Its size is bounded regardless of corpus size."""

    n_shards: int
    ranked_hashes: np.ndarray
    ranks: np.ndarray
    hot: tuple[HotContexts, ...]

    @classmethod
    def from_arrays(
        cls,
        n_shards: np.ndarray,
        hashes: np.ndarray,
        ranks: np.ndarray,
        *hot: np.ndarray
    ) -> "Router":
        """Rebuild a router from the output of `arrays`, given as typed arrays or raw bytes."""
        triples = zip(hot[::3], hot[1::3], hot[2::3])
        contexts = (
            HotContexts(keys.view("<u8"), totals.view("<i8"), n.view("<i8"))
            for keys, totals, n in triples
        )
        return cls(
            n_shards.view("<i8").item(),
            hashes.view("<u8"),
            ranks.view("<u4"),
            tuple(contexts),
        )

    def arrays(self) -> list[np.ndarray]:
        """Return the router as plain arrays for broadcasting or saving."""
        hot_arrays = (array for contexts in self.hot for array in contexts)
        return [np.array([self.n_shards]), self.ranked_hashes, self.ranks, *hot_arrays]

    @property
    def order(self) -> int:
        """The length of the n-grams."""
        return len(self.hot) + 1

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted word codes, the n-grams as columns of indices into them, and the token count per text.

        One n-gram starts at each text's opening boundary and one at each word, right-padded with `BOUNDARY`.
        """
        words = hash_words(texts)
        encoded = pa.array(words.hashes).dictionary_encode()
        hashes = encoded.dictionary.to_numpy()
        hash_order = np.argsort(hashes)
        rank_indices = find_sorted_indices(self.ranked_hashes, hashes[hash_order])
        codes = hashes | RARE_WORD_FLAG
        codes[hash_order[rank_indices >= 0]] = self.ranks[
            rank_indices[rank_indices >= 0]
        ]
        codes, code_indices = np.unique(
            np.append(codes, np.uint64(BOUNDARY)), return_inverse=True
        )

        ngrams = np.full((self.order, len(words.hashes) + len(texts)), BOUNDARY)
        ngrams[0] = np.insert(
            code_indices[encoded.indices.to_numpy()],
            lengths_to_offsets(words.per_text)[:-1],
            BOUNDARY,
        )
        ngrams[1, :-1] = ngrams[0, 1:]
        for row in range(2, self.order):
            ngrams[row, :-1] = np.where(
                ngrams[1, :-1] == BOUNDARY, BOUNDARY, ngrams[row - 1, 1:]
            )
        return codes, ngrams, words.per_text + 1

    def block(self, texts: pa.Array) -> Block:
        """Build a block of deduplicated n-grams from one or more texts."""
        codes, ngrams, tokens_per_text = self.ngrams(texts)
        first_indices, token_to_ngram = distinct_ngrams(ngrams)
        ngrams = codes[ngrams.take(first_indices, axis=1)]
        shards = (self.follow_hot(ngrams)[1] % self.n_shards).view(np.int64)
        shard_order = stable_argsort(shards)
        inverse_order = np.empty_like(shard_order)
        inverse_order[shard_order] = np.arange(len(shard_order))
        return Block(
            ngrams.take(shard_order, axis=1),
            shards[shard_order],
            inverse_order[token_to_ngram],
            tokens_per_text,
        )

    def follow_hot(
        self, ngrams: np.ndarray
    ) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """Match n-gram prefixes against the hot contexts.

        Return the matching columns and their indices in `hot` for each prefix length, along with
        the key of each n-gram's shortest non-hot prefix.
        """
        hot_matches = []
        keys = mix64(ngrams[0])
        columns = np.arange(ngrams.shape[1])
        for contexts, next_words in zip(self.hot, ngrams[1:]):
            hot_indices = find_sorted_indices(contexts.keys, keys[columns])
            columns = columns[hot_indices >= 0]
            hot_matches.append((columns, hot_indices[hot_indices >= 0]))
            keys[columns] = mix64(keys[columns] + next_words[columns])
        return hot_matches, keys

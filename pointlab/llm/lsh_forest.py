"""Task-local MinHash LSH forest (Bawa, Condie and Ganesan, WWW 2005) over word shingles.

Each tree maps a text to a path of one-byte MinHash labels. The probability that two texts match on
a label is approximately their Jaccard similarity. Sorted by path, the texts form the leaves of a
prefix trie in which every subtree is a contiguous range of rows.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from pointlab.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    mix64,
    ragged_indices,
    weighted_ranges,
)
from pointlab.llm.tasks import flatten_to_bytes
from pointlab.llm.words import hash_words

DEPTH = 8
PAIR_BATCH_SIZE = 1 << 16
MATRIX_CELLS = 1 << 22
# Skip verification if a pair's MinHash estimate is more than this many standard deviations below the threshold.
UNLIKELY = 7
# Margin of error on MinHash similarity estimates, in standard deviations, used when estimating recall.
PLAUSIBLE = 3
# Texts with at least this many shingles are assumed to have possible matches exactly at the threshold.
MANY_SHINGLES = 64


@dataclass(frozen=True)
class Forest:
    """LSH forest for matching texts whose `words`-word shingle sets have Jaccard similarity >= `threshold`.

    Prefixes are shortened until a match is found with probability `target_recall`. By default this
    holds for any possible match; after `adapted_to`, it holds for the corpus's similarity distribution.
    """

    words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.9999
    trees: int = 32
    seed: int = 0
    min_prefix: int = 1

    def __post_init__(self) -> None:
        if (
            self.words < 1
            or not 0 < self.threshold <= 1
            or self.recall(self.threshold, 1) < self.target_recall
        ):
            raise ValueError(
                "A forest needs shingles, a threshold in (0, 1], and enough trees for its target recall."
            )

    def recall(self, similarity: float | np.ndarray, depth: int) -> float | np.ndarray:
        """Return the probability that a pair collides on its first `depth` labels in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def adapted_to(self, agreements: Mapping[int, int]) -> "Forest":
        """Return a copy with `min_prefix` tuned so that the estimated recall on a corpus meets the target.

        `agreements` is a histogram of matching label counts for pairs that share a full path. Each pair
        uses the lower bound of its similarity estimate and is weighted by inverse collision probability
        to account for unobserved pairs. One pseudo-observation is always added at the threshold, so
        small samples lead to short prefixes.
        """
        n_labels = self.trees * DEPTH
        estimates = np.array(list(agreements)) / n_labels
        counts = np.array(list(agreements.values()))
        margin = PLAUSIBLE * (self.threshold * (1 - self.threshold) / n_labels) ** 0.5
        similarities = np.append(
            np.maximum(estimates - margin, self.threshold), self.threshold
        )
        weights = (
            np.append(counts * (estimates + margin >= self.threshold), 1)
            / similarities**DEPTH
        )
        depth = DEPTH
        while (
            depth > 1
            and np.average(self.recall(similarities, depth), weights=weights)
            < self.target_recall
        ):
            depth -= 1
        return replace(self, min_prefix=depth)

    def shortest_prefixes(self, sizes: np.ndarray) -> np.ndarray:
        """Return the shortest prefix length that must be searched to meet the target recall, per shingle count.

        Small sets can use longer prefixes, because they have only a few possible similarities above the threshold.
        """
        overlaps = np.arange(1, MANY_SHINGLES)
        similarities = overlaps / np.floor(overlaps / self.threshold + 1e-9)
        is_possible = (overlaps <= overlaps[:, None]) & (
            overlaps / overlaps[:, None] >= self.threshold
        )
        min_similarities = np.concatenate(
            [[1], np.where(is_possible, similarities, 1).min(axis=1), [self.threshold]]
        )
        depths = np.full(len(min_similarities), DEPTH)
        while (
            below_target := self.recall(min_similarities, depths) < self.target_recall
        ).any():
            depths -= below_target
        return np.maximum(depths, self.min_prefix).take(sizes, mode="clip")

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        A text shorter than the shingle size forms a single shingle, or none if it has no words.
        """
        words = hash_words(texts)
        ends = lengths_to_offsets(words.per_text)[1:]
        padded = np.insert(words.hashes, np.repeat(ends, self.words - 1), 0)
        hashes = np.zeros(len(padded) - self.words + 1, np.uint64)
        for shift in range(self.words):
            hashes = mix64(hashes + padded[shift : shift + len(hashes)])
        starts = lengths_to_offsets(words.per_text + self.words - 1)
        counts = np.maximum(
            words.per_text - self.words + 1, np.minimum(words.per_text, 1)
        )
        sorted_hashes = (
            np.sort(hashes[start : start + count])
            for start, count in zip(starts.tolist(), counts.tolist())
        )
        return [
            text_hashes[run_start_mask(text_hashes)] for text_hashes in sorted_hashes
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each shingle set's MinHash signature: one row of bytes holding its paths in all trees."""
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        values = np.concatenate(shingle_sets).astype(np.uint32) | 1
        hash_seeds = np.arange(self.trees * DEPTH, dtype=np.uint64) + np.uint64(
            self.seed << 32
        )
        min_hashes = np.zeros((len(hash_seeds), len(shingle_sets)), np.uint64)
        permuted = np.empty_like(values)
        for row, multiplier in zip(min_hashes, mix64(hash_seeds).astype(np.uint32) | 1):
            row[sizes > 0] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return mix64(min_hashes).astype(np.uint8).T.copy()

    def candidates(self, leaves: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield candidate pairs as 2 x n arrays of row indices. `leaves` must be sorted by `tile` and path.

        Each leaf is first paired with those that share its full path, then its prefix is shortened one
        label at a time until the target recall is met. Leaves on the same non-zero `side` are compared
        in another tile, and leaves with the same `group_id` are never compared. A pair that collides in
        multiple trees is emitted only for the first.
        """
        columns = "tile", "tree", "side", "size", "group_id"
        tiles, trees, sides, sizes, groups = (
            leaves[name].to_numpy() for name in columns
        )
        labels = flatten_to_bytes(leaves["signature"])[0].reshape(len(leaves), -1)
        paths = labels.view(">u8").astype(np.uint64)
        rows = np.arange(len(leaves))
        min_depths = self.shortest_prefixes(sizes)
        margin = (
            UNLIKELY * (self.threshold * (1 - self.threshold) / labels.shape[1]) ** 0.5
        )

        for left, right in _pair_leaves_bottom_up(
            run_start_mask(tiles), paths[rows, trees], min_depths
        ):
            smaller = np.minimum(sizes[left], sizes[right])
            larger = np.maximum(sizes[left], sizes[right])
            is_eligible = (sides[left] + sides[right] == 0) & (
                smaller / larger >= self.threshold
            )
            is_eligible &= groups[left] != groups[right]
            left = left[is_eligible]
            right = right[is_eligible]
            suffix_bits = (
                8 * (DEPTH - np.maximum(min_depths[left], min_depths[right]))
            ).view(np.uint64)
            for tree in range(trees[left].max(initial=0)):
                prefix_differs = (
                    paths[left, tree] ^ paths[right, tree]
                ) >> suffix_bits > 0
                keep_idx = np.flatnonzero(prefix_differs | (trees[left] <= tree))
                left = left[keep_idx]
                right = right[keep_idx]
                suffix_bits = suffix_bits[keep_idx]
            n_matching_labels = np.bitwise_count(
                (labels[left] == labels[right]).view(np.uint64)
            ).sum(axis=1)
            yield np.stack([left, right])[
                :, n_matching_labels >= (self.threshold - margin) * labels.shape[1]
            ]


def _pair_leaves_bottom_up(
    is_tile_start: np.ndarray, paths: np.ndarray, min_depths: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Pair each leaf with the later leaves that enter its subtree as the prefix shortens.

    A pair is emitted only if its common prefix meets the minimum depth of both leaves.
    """
    prev_ends = np.arange(len(paths)) + 1
    for depth in range(DEPTH, min_depths.min() - 1, -1):
        is_subtree_start = is_tile_start | run_start_mask(paths >> 8 * (DEPTH - depth))
        ends = np.append(np.flatnonzero(is_subtree_start), len(paths))[
            np.cumsum(is_subtree_start)
        ]
        n_added = np.where(min_depths <= depth, ends - prev_ends, 0)
        for start, end in weighted_ranges(n_added, PAIR_BATCH_SIZE):
            left, offsets = ragged_indices(n_added[start:end])
            right = prev_ends[start + left] + offsets
            is_active = min_depths[right] <= depth
            yield start + left[is_active], right[is_active]
        prev_ends = ends


def jaccard(shingle_sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Compute exact Jaccard similarities for 2 x n index pairs: individually if few, else by matrix multiplication."""
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets], np.int32)
    if pairs.shape[1] <= 4 * len(shingle_sets):
        overlaps = np.array(
            [
                len(
                    np.intersect1d(shingle_sets[a], shingle_sets[b], assume_unique=True)
                )
                for a, b in pairs.T
            ]
        )
    else:
        overlaps = _intersection_sizes(shingle_sets)[pairs[0], pairs[1]]
    return overlaps / (sizes[pairs[0]] + sizes[pairs[1]] - overlaps)


def _intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute the matrix of pairwise intersection sizes.

    The incidence matrix omits shingles that occur in just one set, so only off-diagonal entries are valid.
    """
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(
        np.flatnonzero(run_start_mask(shingles[order])), append=len(order)
    )
    rows = ragged_indices([len(shingle_set) for shingle_set in shingle_sets])[0][
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    columns = ragged_indices(doc_freqs[doc_freqs > 1])[0]
    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)), np.int32)
    n_columns = np.count_nonzero(doc_freqs > 1)
    for start in range(
        0, n_columns, width := max(1, MATRIX_CELLS // len(shingle_sets))
    ):
        entries = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros(
            (len(shingle_sets), min(width, n_columns - start)), np.float32
        )
        incidence[rows[entries], columns[entries] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps

"""Train an unpruned n-gram language model and store it as sharded Elias-Fano tries."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pointlab.llm.array_files import map_arrays, write_arrays
from pointlab.llm.arrays import run_start_mask, find_sorted_indices, mix64
from pointlab.llm.ngram_routing import BOUNDARY, HotContexts, Router
from pointlab.llm.ngram_trie import (
    MAX_RANKED,
    RARE_WORD_FLAG,
    sum_ngram_counts,
    write_trie,
)
from pointlab.llm.parcels import deserialise_table
from pointlab.llm.tasks import (
    SHUFFLE_CLEANUP_SETTING,
    WorkerSingleton,
    iter_chunks,
    sanitize_text,
)
from pointlab.llm.words import hash_words
from pointlab.sources.files import as_uri, exists
from pointlab.workspace import (
    new_scratch_path,
    session_setting,
    temporary_tables,
    materialize_parquet,
)

BLOCK_BYTES = 1 << 22
MAX_HOT_CONTEXTS = 1 << 19


class NgramModel(NamedTuple):
    """A trained model stored in `folder`, with its total (`n_tokens`) and distinct (`n_types`) token counts."""

    folder: str
    n_tokens: int
    n_types: int
    discount: float
    router: Router

    @classmethod
    def load(cls, folder: str) -> "NgramModel":
        """Load a model from a folder written by `train_model`, or from a copy of that folder."""
        sizes, discount, *router_arrays = (
            array.copy() for array in map_arrays(f"{folder}/router")
        )
        return cls(
            folder,
            *sizes.view("<i8").tolist(),
            discount.view("<f8").item(),
            Router.from_arrays(*router_arrays),
        )


def trie_path(folder: str, shard: int) -> str:
    """Return the path of a shard's trie file."""
    return f"{folder}/trie-{shard}"


def train_model(
    docs: DataFrame,
    path: str | None = None,
    *,
    text: str = "text",
    order: int = 3,
    discount: float = 0.75,
    shard_tokens: int = 1 << 20,
    ranked_words: int = MAX_RANKED - 1,
) -> NgramModel:
    """Train an unpruned n-gram model and write it to the new folder `path` (default: a shared scratch folder).

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null texts
    are treated as empty. Words are identified by a 63-bit hash. Duplicate rows are all counted, and
    other columns are ignored. The model interpolates absolutely discounted n-grams with add-0.5
    smoothed unigrams. A model trained on empty input assigns probability 1 to every token.

    `shard_tokens` bounds per-task memory, and the `ranked_words` most frequent words get short
    codes. Neither setting affects scores.
    """
    if order < 2 or not 0 < discount < 1 or ranked_words >= MAX_RANKED:
        raise ValueError(
            f"A model needs order >= 2, 0 < discount < 1 and ranked_words < {MAX_RANKED}."
        )
    spark = docs.sparkSession
    texts = docs.select(sanitize_text(text))
    if path and exists(spark, path):
        raise FileExistsError(f"{path} already exists.")
    folder = as_uri(spark, path or new_scratch_path(spark, "ngram-model"))
    # Each shuffle is corpus-sized and read only once, so let Spark clean up its files immediately.
    with session_setting(spark, SHUFFLE_CLEANUP_SETTING, True), temporary_tables(
        spark, "ngram-training"
    ):
        counts = materialize_parquet(
            _sum_counts(texts.mapInArrow(_count_words, "key BIGINT, n BIGINT")),
            "word-counts",
        )
        # Safe to collect: N tokens produce fewer than sqrt(2N) distinct counts.
        n_words_by_count = dict(counts.groupBy("n").count().collect())
        n_tokens = sum(count * n_words for count, n_words in n_words_by_count.items())
        # Fewer than `MAX_HOT_CONTEXTS` contexts of any given length can exceed this threshold.
        hot_threshold = max(shard_tokens // 16, n_tokens // MAX_HOT_CONTEXTS)
        ranked_threshold = _count_cutoff(n_words_by_count, ranked_words)
        router = _build_bigram_router(
            counts,
            ranked_threshold,
            hot_threshold,
            max(1, -(-n_tokens // shard_tokens)),
        )
        while router.order < order:
            router = _extend_router(texts, router, hot_threshold)
        router = _write_tries(texts, router, folder, discount, shard_tokens)
    sizes = np.array([n_tokens, sum(n_words_by_count.values())])
    write_arrays(f"{folder}/router", [sizes, np.array([discount]), *router.arrays()])
    return NgramModel.load(folder)


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(counts.columns[:-1]).agg(F.sum("n").alias("n"))


def _collect_sorted_by_key(counts: DataFrame) -> list[np.ndarray]:
    """Collect a bounded-size DataFrame as column arrays, sorted by the first column as unsigned integers."""
    keys, *value_columns = (column.to_numpy() for column in counts.toArrow().columns)
    sort_order = np.argsort(keys.view(np.uint64))
    return [column[sort_order] for column in (keys.view(np.uint64), *value_columns)]


def _count_cutoff(n_words_by_count: dict[int, int], n_words: int) -> int:
    """Return the count of the most frequent word outside the top `n_words`, or 0 if there is none."""
    for count in sorted(n_words_by_count, reverse=True):
        n_words -= n_words_by_count[count]
        if n_words < 0:
            return count
    return 0


def _build_bigram_router(
    counts: DataFrame, ranked_threshold: int, hot_threshold: int, n_shards: int
) -> Router:
    """Build a bigram router from the word counts."""
    hashes, totals = _collect_sorted_by_key(
        counts.filter(f"key IS NOT NULL AND n > {min(ranked_threshold, hot_threshold)}")
    )
    ranks = (np.argsort(np.argsort(-totals, kind="stable")) + BOUNDARY + 1).astype(
        np.uint32
    )
    is_ranked = totals > ranked_threshold
    keys = mix64(
        np.append(
            np.where(is_ranked, ranks, hashes | RARE_WORD_FLAG), np.uint64(BOUNDARY)
        )
    )
    totals = np.append(
        totals, counts.filter("key IS NULL").agg(F.sum("n")).first()[0] or 0
    )
    keys = keys[totals > hot_threshold]
    totals = totals[totals > hot_threshold]
    hot_contexts = HotContexts(
        np.sort(keys), totals[np.argsort(keys)], np.zeros_like(totals)
    )
    return Router(n_shards, hashes[is_ranked], ranks[is_ranked], (hot_contexts,))


def _extend_router(texts: DataFrame, router: Router, hot_threshold: int) -> Router:
    """Increase the router's order by one by finding which of its n-grams are themselves hot contexts."""
    shared = WorkerSingleton(texts.sparkSession, Router.from_arrays, *router.arrays())
    counts = _sum_counts(
        texts.mapInArrow(
            partial(_count_hot_candidates, shared),
            "key BIGINT, parent BIGINT, n BIGINT",
        )
    )
    keys, parents, totals = _collect_sorted_by_key(
        counts.filter(col("n") > hot_threshold)
    )
    # A hot child spans multiple shards, so count it here to avoid double counting.
    np.add.at(router.hot[-1].n_children, parents, 1)
    return router._replace(
        hot=(*router.hot, HotContexts(keys, totals, np.zeros_like(totals)))
    )


def _write_tries(
    texts: DataFrame, router: Router, folder: str, discount: float, shard_tokens: int
) -> Router:
    """Write each shard's trie in its own task, then add the shards' hot-context child counts to the router."""
    spark = texts.sparkSession
    shared = WorkerSingleton(spark, Router.from_arrays, *router.arrays())

    def build_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = iter_chunks(batch.select(["parcel"]).drop_null() for batch in batches)
        tables = (
            deserialise_table(chunk[0], shared.get().order + 1)[0] for chunk in chunks
        )
        partial_counts = ((table[:-1], table[-1].view(np.int64)) for table in tables)
        yield from _build_trie(
            shared.get(),
            partial_counts,
            trie_path(folder, key[0].as_py()),
            discount,
            shard_tokens,
        )

    payloads = texts.mapInArrow(
        partial(_count_ngrams, shared), "shard BIGINT, parcel BINARY"
    )
    all_shards = spark.range(router.n_shards, numPartitions=1).withColumn(
        "parcel", lit(None)
    )
    child_counts = (
        payloads.union(all_shards)
        .groupBy("shard")
        .applyInArrow(build_shard, "length BIGINT, place BIGINT, n BIGINT")
    )
    lengths, hot_indices, n_children = (
        column.to_numpy() for column in _sum_counts(child_counts).toArrow().columns
    )
    for length, contexts in enumerate(router.hot, 1):
        contexts.n_children[hot_indices[lengths == length]] += n_children[
            lengths == length
        ]
    return router


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by word hash. End tokens are counted under a null key."""
    for chunk in iter_chunks(batches, BLOCK_BYTES):
        hashes, counts = np.unique(hash_words(chunk[0]).hashes, return_counts=True)
        yield pa.record_batch({"key": hashes.view(np.int64), "n": counts})
        yield pa.record_batch({"key": pa.nulls(1, pa.int64()), "n": [len(chunk)]})


def _count_hot_candidates(
    shared: WorkerSingleton, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count candidate hot n-grams. An n-gram can only be hot if both its context and its last word are."""
    router = shared.get()
    for chunk in iter_chunks(batches, BLOCK_BYTES):
        codes, ngrams, _ = router.ngrams(chunk[0])
        is_hot_word = find_sorted_indices(router.hot[0].keys, mix64(codes)) >= 0
        hot_matches, keys = router.follow_hot(
            codes[ngrams[:, is_hot_word[ngrams].all(axis=0)]]
        )
        columns, parents = hot_matches[-1]
        keys, first_indices, counts = np.unique(
            keys[columns], return_index=True, return_counts=True
        )
        yield pa.record_batch(
            {"key": keys.view(np.int64), "parent": parents[first_indices], "n": counts}
        )


def _count_ngrams(
    shared: WorkerSingleton, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, BLOCK_BYTES):
        block = shared.get().block(chunk[0])
        shards, _, payloads = block.parcels(np.bincount(block.of_token))
        yield pa.record_batch({"shard": shards, "parcel": payloads})


def _build_trie(
    router: Router,
    partial_counts: Iterator[tuple[np.ndarray, ...]],
    path: str,
    discount: float,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Write one shard's trie and yield each hot context's number of non-hot children in that shard."""
    buffer, n_unmerged = [], 0
    for ngrams, counts in partial_counts:
        buffer.append((ngrams, counts))
        n_unmerged += len(counts)
        if n_unmerged > 2 * shard_tokens:
            buffer = [sum_ngram_counts(*map(np.hstack, zip(*buffer)))]
            n_unmerged = 0
    if not buffer:
        write_arrays(path, [])
        return
    ngrams, counts = map(np.hstack, zip(*buffer))
    buffer.clear()
    ngrams, counts = sum_ngram_counts(ngrams, counts)

    global_totals = np.zeros(ngrams.shape, np.int64)
    is_node = run_start_mask(ngrams[0])
    hot_matches = router.follow_hot(ngrams)[0]
    for totals, contexts, (columns, hot_indices) in zip(
        global_totals, router.hot, hot_matches
    ):
        totals[columns] = contexts.totals[hot_indices]
    for length, (columns, hot_indices) in enumerate(hot_matches, 1):
        is_node |= run_start_mask(ngrams[length])
        hot_indices, n_children = np.unique(
            hot_indices[(is_node & (global_totals[length] == 0))[columns]],
            return_counts=True,
        )
        yield pa.record_batch(
            {
                "length": np.full_like(hot_indices, length),
                "place": hot_indices,
                "n": n_children,
            }
        )
    write_trie(path, ngrams, counts, global_totals, discount)

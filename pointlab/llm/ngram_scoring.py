"""Score texts with a sharded n-gram model of any size.

The tries are never shuffled. Each block of texts sends lookup requests for its distinct n-grams to the
owning shards, tasks serve them from memory-mapped tries, and the responses are regrouped by block.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from pointlab.functions.planning import pushdown_barrier
from pointlab.llm.array_files import compressed, decompress_arrays
from pointlab.llm.arrays import ragged_indices
from pointlab.llm.ngram_model import BLOCK_BYTES, NgramModel, trie_path
from pointlab.llm.ngram_routing import Router
from pointlab.llm.ngram_trie import PROBABILITIES, Trie, quantise
from pointlab.llm.parcels import serialise_table, deserialise_table
from pointlab.llm.tasks import WorkerSingleton, chunk_ranges, iter_chunks, sanitize_text
from pointlab.workspace import get_shuffle_partitions

# Requests are shuffled by (shard, salt). Layouts and responses use this sentinel shard, with the block id as salt.
HOME = -1
ADDRESS = "shard", "salt"
# Lookup requests are batched up to this many bytes.
LOOK_UP_BYTES = 1 << 19

_SCORES = "n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"


def score_texts(
    docs: DataFrame, model: NgramModel, *, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return one row per document with its id, `n_tokens`, `n_known`, `base_score` and `score`.

    `score` is the log10 probability of the full, untruncated text, and `base_score` is its unigram
    equivalent. `n_known` counts tokens seen in training; out-of-vocabulary tokens share the probability
    of a single unknown word. A null or empty text has only its end token. Duplicate rows and null ids
    are preserved, other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    id_type = docs.select(id_column).dtypes[0][1]
    folder, n_tokens, n_types, discount, router = model
    shared = WorkerSingleton(spark, Router.from_arrays, *router.arrays())
    response_schema = "shard BIGINT, salt BIGINT, sender BIGINT, parcel BINARY"

    def serve_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return map(
            partial(
                _serve_lookup_requests,
                shared.get(),
                Trie(trie_path(folder, key[0].as_py())),
                discount,
            ),
            batches,
        )

    # Sort so that a retried task builds the same blocks regardless of input row order.
    texts = docs.select(sanitize_text(text).alias("text"), col(id_column).alias("id"))
    texts = texts.sortWithinPartitions("id", xxhash64("text"))
    # Any task can memory-map any trie, so salt the requests to keep full parallelism with few shards.
    n_salts = -(-4 * get_shuffle_partitions(spark) // router.n_shards)
    messages = texts.mapInArrow(
        partial(_build_lookup_requests, shared, n_salts),
        f"{response_schema}, ids ARRAY<{id_type}>",
    )
    # Split layouts from requests only after the shuffle, so layouts are already partitioned for the cogroup.
    messages = messages.repartition(*ADDRESS).select(
        "*", pushdown_barrier({"is_layout": col("shard") == HOME})
    )
    responses = (
        messages.filter("NOT is_layout")
        .groupBy(*ADDRESS)
        .applyInArrow(serve_shard, response_schema)
    )
    blocks = (
        messages.filter("is_layout")
        .groupBy(*ADDRESS)
        .cogroup(responses.groupBy(*ADDRESS))
    )
    score_block = partial(_combine, router.order, n_tokens, n_types)
    scores = blocks.applyInArrow(
        lambda layout, answers: score_block(layout, answers), f"id {id_type}, {_SCORES}"
    )
    return scores.withColumnRenamed("id", id_column)


def _build_lookup_requests(
    shared: WorkerSingleton, n_salts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's per-shard lookup requests and the layout needed to map responses back to tokens."""
    router = shared.get()
    for chunk_index, chunk in enumerate(iter_chunks(batches, BLOCK_BYTES)):
        partition_id = TaskContext.get().partitionId()
        block = router.block(chunk["text"])
        block_id = partition_id << 32 | chunk_index
        layout = pa.array([compressed(block.tokens_per_text, block.of_token)])
        ids = pa.ListArray.from_arrays([0, len(chunk)], chunk["id"])
        yield pa.record_batch(
            {
                "shard": [HOME],
                "salt": [block_id],
                "sender": [block_id],
                "parcel": layout,
                "ids": ids,
            }
        )

        shards, sizes, payloads = block.parcels()
        # A context can be hot here even if it was not in training. Salt oversized requests by block id to avoid skew.
        is_oversized = sizes > 1_024 + 4 * len(block.shards) // router.n_shards
        shuffle_key = {
            "shard": shards,
            "salt": np.where(
                is_oversized, block_id, (partition_id + chunk_index) % n_salts
            ),
        }
        body = {
            "sender": np.full(len(shards), block_id),
            "parcel": payloads,
            "ids": pa.nulls(len(shards), ids.type),
        }
        yield pa.record_batch(shuffle_key | body)


def _serve_lookup_requests(
    router: Router, trie: Trie, discount: float, questions: pa.RecordBatch
) -> pa.RecordBatch:
    responses = []
    for start, end in chunk_ranges(questions["parcel"], LOOK_UP_BYTES):
        ngrams, sizes = deserialise_table(questions["parcel"][start:end], router.order)
        responses.append(
            serialise_table(
                np.stack(_look_up_ngrams(router, trie, discount, ngrams)).view(
                    np.uint64
                ),
                sizes,
            )
        )
    shuffle_key = {"shard": np.full(len(questions), HOME), "salt": questions["sender"]}
    return pa.record_batch(
        shuffle_key
        | {"sender": questions["shard"], "parcel": pa.concat_arrays(responses)}
    )


def _look_up_ngrams(
    router: Router, trie: Trie, discount: float, ngrams: np.ndarray
) -> list[np.ndarray]:
    """Look up n-grams in the trie, using global statistics for hot contexts, whose shard data is partial or missing."""
    counts, probabilities, backoffs = trie.look_up(ngrams)
    totals = np.zeros_like(counts)
    for depth, (contexts, (columns, hot_indices)) in enumerate(
        zip(router.hot, router.follow_hot(ngrams)[0])
    ):
        if depth == 0:
            counts[columns] = contexts.totals[hot_indices]
        else:
            probabilities[depth - 1, columns] = quantise(
                (contexts.totals[hot_indices] - discount) / totals[columns]
            )
        totals[columns] = contexts.totals[hot_indices]
        backoffs[depth, columns] = quantise(
            discount * contexts.n_children[hot_indices] / totals[columns]
        )
    return [counts, *probabilities, *backoffs]


def _combine(
    order: int, n_tokens: int, n_types: int, layout: pa.Table, answers: pa.Table
) -> pa.Table:
    """Interpolate token probabilities from the shortest context to the longest, and sum their logs per text."""
    tokens_per_text, token_to_ngram = decompress_arrays(layout["parcel"][0].as_py())
    sorted_payloads = answers.sort_by("sender")["parcel"].combine_chunks()
    counts, *weights = deserialise_table(sorted_payloads, 2 * order - 1)[0].view(
        np.int64
    )
    weights = [codes.astype(np.uint8)[token_to_ngram] for codes in weights]

    # Each n-gram predicts the first token of the next n-gram. A predicted boundary is always an end token.
    counts = np.roll(counts[token_to_ngram], -1)
    unigram_probs = (counts + 0.5) / (n_tokens + 0.5 * (n_types + 1))
    token_probs, (text_indices, positions), max_context = (
        unigram_probs,
        ragged_indices(tokens_per_text),
        len(weights) // 2,
    )
    for shift, (probabilities, backoffs) in enumerate(
        zip(weights[:max_context], weights[max_context:])
    ):
        interpolated = (
            PROBABILITIES[np.roll(probabilities, shift)]
            + PROBABILITIES[np.roll(backoffs, shift)] * token_probs
        )
        token_probs = np.where(positions >= shift, interpolated, token_probs)
    return pa.table(
        {
            "id": layout["ids"][0].values,
            "n_tokens": tokens_per_text,
            "n_known": np.bincount(
                text_indices[counts > 0], minlength=len(tokens_per_text)
            ),
            "base_score": np.bincount(text_indices, np.log10(unigram_probs)),
            "score": np.bincount(text_indices, np.log10(np.minimum(token_probs, 1))),
        }
    )

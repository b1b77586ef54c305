"""Build training batches with minimal padding, using optimal length buckets and a per-batch token budget."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    get,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    repeat,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from pointlab.functions.planning import json_literal
from pointlab.llm.arrays import lengths_to_offsets
from pointlab.llm.bpe import SHORT_ID, encode_by_words, first_free_id
from pointlab.operators.ordering import with_row_index
from pointlab.workspace import materialize_parquet


def pack_documents(
    docs: DataFrame,
    rank_file: str,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    id_type: np.dtype = SHORT_ID,
    **settings: int,
) -> DataFrame:
    """Encode documents once and `pack` them. Each sequence's `token_ids` holds the bytes of an `id_type` array.

    The vocabulary's `first_free_id` is appended as an end token, so a null or empty text yields a one-token sequence.
    """
    encoded = encode_by_words(
        docs.select(id_column, text), rank_file, text=text, id_type=id_type
    )
    end_token = lit(np.array(first_free_id(rank_file), id_type).tobytes())
    with_end_token = encoded.withColumn("token_ids", concat("token_ids", end_token))
    with_lengths = with_end_token.withColumn(
        "n_tokens", F.length("token_ids") / id_type.itemsize
    )
    return pack(with_lengths, id_column=id_column, tokens="token_ids", **settings)


def batch_matrices(
    sequences: DataFrame, *, pad_id: int = 0, id_type: np.dtype = SHORT_ID
) -> DataFrame:
    """Aggregate `pack_documents` output to one row per batch: `batch_id`, `padded_length`, `lengths` and `token_ids`.

    `lengths` holds each slot's unpadded length, and `token_ids` is a padded matrix with one row per slot.
    Decode it with `np.frombuffer(token_ids, id_type).reshape(-1, padded_length)`.
    """
    pad_hex = lit(np.array(pad_id, id_type).tobytes().hex())
    padded = concat(
        "token_ids",
        unhex(repeat(pad_hex, (col("padded_length") - col("n_tokens")).cast("int"))),
    )
    slots = sort_array(
        collect_list(struct("slot", "n_tokens", padded.alias("token_ids")))
    ).alias("slots")
    return (
        sequences.groupBy("batch_id", "padded_length")
        .agg(slots)
        .select(
            "batch_id",
            "padded_length",
            col("slots.n_tokens").alias("lengths"),
            unhex(
                array_join(transform("slots.token_ids", lambda ids: F.hex(ids)), "")
            ).alias("token_ids"),
        )
    )


def pack(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    length: str = "n_tokens",
    tokens: str | None = None,
    max_length: int = 4_096,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign every token of every document to a batch, returning one row per sequence.

    Documents are split into sequences of at most `max_length` tokens, indexed by `piece`, each holding
    `n_tokens` tokens from offset `token_start`. A sequence is padded to the `padded_length` of its
    `bucket`, and the `n_buckets` lengths are chosen to minimise total padding. Within a bucket, sequences
    are randomly ordered using `seed` and assigned consecutive `batch_id` and `slot` values. Each batch
    holds as many sequences as fit in `batch_tokens`, including padding; only a bucket's last batch may
    hold fewer. If `tokens` names a column of packed ids, each sequence includes its slice as `token_ids`.
    The ids are shuffled only once, and the output is grouped by batch.

    Documents whose length is null or below 1 are dropped. Duplicate rows and null ids are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    if not (1 <= max_length <= batch_tokens and n_buckets >= 1):
        raise ValueError(
            "Packing needs at least one bucket, and batches that hold a sequence of max_length."
        )
    sequences = materialize_parquet(
        _split_into_sequences(docs, id_column, length, tokens, max_length, seed),
        "sequences",
    )
    # Safe to collect: the histogram has at most `max_length` rows.
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    limits = optimal_bucket_lengths(histogram, n_buckets)

    buckets, n_batches = [], 0
    for prev_limit, limit in zip([0, *limits], limits):
        capacity = batch_tokens // limit
        buckets.append({"limit": limit, "capacity": capacity, "first_batch": n_batches})
        n_batches += -(
            -sum(n for size, n in histogram.items() if prev_limit < size <= limit)
            // capacity
        )
    plan = json_literal(
        buckets, "ARRAY<STRUCT<limit: INT, capacity: INT, first_batch: BIGINT>>"
    )

    bucketed = sequences.withColumn(
        "bucket", F.size(F.filter(plan["limit"], lambda limit: limit < col("n_tokens")))
    )
    indexed = with_row_index(bucketed, ["bucket"], ["lot", "n_tokens", "row"], "place")
    return indexed.withColumn("plan", get(plan, "bucket")).select(
        col("id").alias(id_column),
        "piece",
        "token_start",
        "n_tokens",
        "bucket",
        col("plan.limit").alias("padded_length"),
        expr("plan.first_batch + place div plan.capacity").alias("batch_id"),
        expr("int(place % plan.capacity)").alias("slot"),
        *(["token_ids"] if tokens else []),
    )


def optimal_bucket_lengths(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return the ascending bucket lengths that minimise padding for a histogram of sequence lengths.

    Uses divide-and-conquer dynamic programming, adding one bucket per layer. The optimal start of the
    last bucket is non-decreasing in its end, so each layer takes O(m log m) for m distinct lengths.
    Ties are broken by the earliest start.
    """
    lengths = sorted(histogram)
    prefix_counts = lengths_to_offsets([histogram[length] for length in lengths])
    # cost[i] is the minimum token count, including padding, for the first i lengths with the buckets so far.
    cost = prefix_counts * np.array([0, *lengths])
    backpointers = [np.zeros(len(cost), int)]
    for _ in range(1, min(n_buckets, len(lengths))):
        next_cost = np.zeros_like(cost)
        starts = np.zeros(len(cost), int)
        stack = [(1, len(lengths), 0, len(lengths))]
        while stack:
            first_end, last_end, low, high = stack.pop()
            if first_end <= last_end:
                end = (first_end + last_end) // 2
                candidates = slice(low, min(high + 1, end))
                totals = (
                    cost[candidates]
                    + (prefix_counts[end] - prefix_counts[candidates])
                    * lengths[end - 1]
                )
                next_cost[end], starts[end] = totals.min(), low + totals.argmin()
                stack += [
                    (first_end, end - 1, low, starts[end]),
                    (end + 1, last_end, starts[end], high),
                ]
        cost = next_cost
        backpointers.append(starts)

    limits, end = [], len(lengths)
    while end:
        limits.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return limits[::-1]


def _split_into_sequences(
    docs: DataFrame,
    id_column: str,
    length: str,
    tokens: str | None,
    max_length: int,
    seed: int,
) -> DataFrame:
    """Return one row per sequence. `row` is a tiebreaker that lets many duplicate rows be indexed across tasks."""
    token_ids = col(tokens) if tokens else lit(b"")
    with_lengths = docs.select(
        col(id_column).alias("id"),
        col(length).cast("bigint").alias("total"),
        token_ids.alias("ids"),
    )
    starts = sequence(lit(0), col("total") - 1, lit(max_length))
    bytes_per_id = expr("length(ids) div total")
    return (
        with_lengths.filter("total > 0")
        .select("*", posexplode(starts).alias("piece", "token_start"))
        .select(
            "id",
            "piece",
            "token_start",
            least(col("total") - col("token_start"), lit(max_length)).alias("n_tokens"),
            substring(
                "ids", col("token_start") * bytes_per_id + 1, max_length * bytes_per_id
            ).alias("token_ids"),
            xxhash64("id", "piece", lit(seed)).alias("lot"),
            monotonically_increasing_id().alias("row"),
        )
    )

"""Exact top-k search by inner product, with branch and bound over columns (after de Vries et al., SIGMOD 2002).

Each shard stores its vectors in column-major order. Scores are accumulated a few dimensions at a time.
The remaining dimensions can contribute at most the product of the two vectors' remaining norms,
so candidates that can no longer reach a query's top k are pruned, and the rest are compacted.
Each shard uses the k-th scores from earlier shards as thresholds, so the bounds tighten as a task progresses.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, transform

from pointlab.llm.vector_blocks import (
    Hits,
    filter_finite_vectors,
    pack_into_blocks,
    rank_within_query,
    search_shards,
)

DIMENSIONS_PER_STEP = 8
QUERIES_PER_TILE = 64
MIN_STRIP, MAX_STRIP = 64, 2_048
# Below this fraction of unpruned pairs, scoring them individually is faster than dense matrix multiplication.
SPARSE_FRACTION = 0.03
MIN_SCORE, MAX_SCORE = -(2**63), 2**63 - 1


def top_inner_products(
    corpus: DataFrame,
    queries: DataFrame,
    *,
    k: int = 5,
    scale: float = 256,
    id_column: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int = 16_384,
) -> DataFrame:
    """Return the exact top `k` rows for each query as `query_id`, one-based `rank`, `vec_id` and `score`.

    Each component x is quantized to floor(scale * x), and the score is the inner product of those integers.
    Ties go to the smaller id. Components and scores are clamped to the signed 64-bit range.

    A query never matches its own id and is compared only with vectors of the same dimension. Queries
    with the same id share one ranking. Rows with a null id, a null vector, or a null or non-finite
    component are excluded. Rows are deduplicated by id and vector, other columns are ignored, and
    empty input produces empty output.
    """

    def quantize(df: DataFrame) -> DataFrame:
        quantized = transform("vector", lambda x: floor(x * scale))
        return filter_finite_vectors(df, id_column, vector).withColumn(
            "vector", quantized
        )

    shards = pack_into_blocks(
        quantize(corpus),
        shard_rows,
        _pack_column_major,
        "columns ARRAY<BIGINT>, dimensions ARRAY<BIGINT>",
    )
    return search_shards(shards, quantize(queries), k, partial(_search_shard, k))


def _pack_column_major(ids: np.ndarray, matrix: np.ndarray) -> dict[str, np.ndarray]:
    """Pack vectors column-major, ordering dimensions by descending sum of squares so the bounds tighten early."""
    dimensions = np.argsort(
        -np.square(matrix, dtype=np.float64).sum(axis=0), kind="stable"
    )
    return {
        "ids": ids,
        "columns": matrix.T[dimensions].ravel(),
        "dimensions": dimensions,
    }


def _search_shard(
    k: int,
    query_ids: np.ndarray,
    queries: np.ndarray,
    shard: dict[str, np.ndarray],
    so_far: Hits,
) -> Iterator[Hits]:
    ids = shard["ids"]
    queries = queries.T[shard["dimensions"]]
    columns = shard["columns"].reshape(len(queries), len(ids))
    score_bound = (
        int(
            np.linalg.norm(queries, axis=0).max()
            * np.linalg.norm(columns, axis=0).max()
            * 1.001
        )
        + 1
    )
    # Use the fastest dtype that exactly represents every partial sum and the difference of any two.
    exact_dtype = (
        np.float64
        if score_bound < 2**52
        else np.int64 if score_bound < 2**62 else object
    )
    queries = queries.astype(exact_dtype)
    columns = columns.astype(exact_dtype)

    # This shard may hold a smaller id, so tying an earlier score is enough. A score clamped to MIN_SCORE gives no bound.
    is_threshold_hit = (rank_within_query(so_far.askers) == k - 1) & (
        so_far.scores > MIN_SCORE
    )
    thresholds = np.full(len(query_ids), -score_bound, exact_dtype)
    thresholds[so_far.askers[is_threshold_hit]] = (
        so_far.scores[is_threshold_hit]
        .astype(exact_dtype)
        .clip(-score_bound, score_bound)
        - 1
    )

    for start in range(0, len(query_ids), QUERIES_PER_TILE):
        tile = slice(start, start + QUERIES_PER_TILE)
        query_indices, row_indices, scores = _search_tile(
            k, query_ids[tile], queries[:, tile], ids, columns, thresholds[tile]
        )
        yield Hits(start + query_indices, ids[row_indices], scores.astype(np.int64))


def _search_tile(
    k: int,
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    columns: np.ndarray,
    thresholds: np.ndarray,
) -> list[np.ndarray]:
    """Scan candidates in growing batches by ascending id, so later ones must strictly exceed the k-th score."""
    top_hits = [np.empty(0, int), np.empty(0, int), np.empty(0, columns.dtype)]
    start = 0
    while start < len(ids):
        end = start + min(max(start, MIN_STRIP), MAX_STRIP)
        query_indices, row_indices, scores = find_pairs_above_threshold(
            queries, columns[:, start:end], thresholds
        )
        row_indices, scores = row_indices + start, scores.clip(MIN_SCORE, MAX_SCORE)
        ids_differ = query_ids[query_indices] != ids[row_indices]
        query_indices, row_indices, scores = (
            np.concatenate([old, new[ids_differ]])
            for old, new in zip(top_hits, (query_indices, row_indices, scores))
        )
        order = np.argsort(-scores, kind="stable")
        order = order[np.argsort(query_indices[order], kind="stable")]
        top_indices = order[rank_within_query(query_indices[order]) < k]
        top_hits = query_indices, row_indices, scores = (
            query_indices[top_indices],
            row_indices[top_indices],
            scores[top_indices],
        )
        is_kth_hit = rank_within_query(query_indices) == k - 1
        thresholds[query_indices[is_kth_hit]] = scores[is_kth_hit]
        start = end
    return top_hits


def find_pairs_above_threshold(
    queries: np.ndarray, columns: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query index, candidate index and score of each pair above its threshold. Vectors are matrix columns."""
    blocks = [
        slice(start, start + DIMENSIONS_PER_STEP)
        for start in range(0, len(columns) or 1, DIMENSIONS_PER_STEP)
    ]
    steps = zip(
        blocks, _remaining_norms(queries, blocks), _remaining_norms(columns, blocks)
    )
    active_indices = np.arange(columns.shape[1])
    scores = np.zeros((len(thresholds), len(active_indices)), columns.dtype)
    for block, query_tail_norms, row_tail_norms in steps:
        scores += queries[block].T @ columns[block, active_indices]
        is_candidate = thresholds[:, None] - scores < np.outer(
            query_tail_norms, row_tail_norms[active_indices]
        )
        if not (is_active := is_candidate.any(axis=0)).all():
            active_indices = active_indices[is_active]
            scores = scores[:, is_active]
            is_candidate = is_candidate[:, is_active]
        if np.count_nonzero(is_candidate) <= SPARSE_FRACTION * is_candidate.size:
            break

    query_indices, active_positions = np.nonzero(is_candidate)
    row_indices = active_indices[active_positions]
    scores = scores[is_candidate]
    for block, query_tail_norms, row_tail_norms in steps:
        scores += (queries[block, query_indices] * columns[block, row_indices]).sum(
            axis=0
        )
        is_candidate = (
            thresholds[query_indices] - scores
            < query_tail_norms[query_indices] * row_tail_norms[row_indices]
        )
        query_indices = query_indices[is_candidate]
        row_indices = row_indices[is_candidate]
        scores = scores[is_candidate]
    return query_indices, row_indices, scores


def _remaining_norms(columns: np.ndarray, blocks: list[slice]) -> np.ndarray:
    """Return a slight overestimate of each vector's norm over the dimensions remaining after each block."""
    squared_norms = [
        np.square(columns[block].astype(np.float64)).sum(axis=0)
        for block in reversed(blocks[1:])
    ]
    return np.sqrt(np.cumsum([np.zeros(columns.shape[1]), *squared_norms], axis=0))[
        ::-1
    ] * (1 + 1e-9)

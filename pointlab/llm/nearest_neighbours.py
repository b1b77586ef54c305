"""Approximate nearest neighbour search by cosine similarity, merging results from one HNSW graph per shard."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from pointlab.llm.arrays import lengths_to_offsets, ragged_indices
from pointlab.llm.hnsw import BATCH_SIZE, Graph
from pointlab.llm.vector_blocks import (
    Hits,
    filter_finite_vectors,
    pack_into_blocks,
    rank_within_query,
    search_shards,
)

_SHARD_SCHEMA = "components ARRAY<DOUBLE>, nodes ARRAY<INT>, layer_sizes ARRAY<INT>, neighbours ARRAY<INT>"


def build_index(
    df: DataFrame,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int = 8_192,
    links: int = 16,
    beam: int = 64,
) -> DataFrame:
    """Build an HNSW index with one row per shard, storing its ids, vectors and graph as flat arrays.

    The index can be saved and loaded as Parquet. Rows are skipped if the id is null, or if the vector
    is null, all zeros or has a null or non-finite component. Rows are deduplicated on id and vector,
    and other columns are ignored.
    """
    if not 2 <= links <= beam:
        raise ValueError(
            "A node needs at least 2 links, and a beam of at least that width."
        )
    build_fn = partial(_build_shard, links, beam)
    return pack_into_blocks(
        _nonzero_vectors(df, id_column, vector), shard_rows, build_fn, _SHARD_SCHEMA
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    *,
    k: int = 5,
    id_column: str = "vec_id",
    vector: str = "embedding",
    beam: int = 128,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the double-precision cosine similarity of the original vectors, and ties go to the
    smaller id. A query never matches its own id and is compared only with vectors of the same
    dimension. Queries follow the same filtering rules as indexed rows, and queries with the same id
    share one ranking. The result is empty if either input is empty. A wider `beam` increases both
    recall and cost.

    Each shard's graph ranks in single precision, and its top 2 * `k` rows are rescored exactly. If
    more rows than that are indistinguishable in single precision, a slightly nearer one may be missed.
    """
    search_fn = partial(_search_shard, k, max(beam, 2 * k + 2))
    return search_shards(
        index, _nonzero_vectors(queries, id_column, vector), k, search_fn
    )


def _nonzero_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    return filter_finite_vectors(df, id_column, vector).filter(
        exists("vector", lambda x: x != 0)
    )


def _build_shard(
    links: int, beam: int, ids: np.ndarray, matrix: np.ndarray
) -> dict[str, np.ndarray]:
    """Build the HNSW graph for one shard and return the shard as flat arrays.

    Vectors with the same direction share a node, so that duplicates do not fill each other's neighbour lists.
    """
    unit_vectors, row_to_unique = np.unique(
        _normalise_rows(matrix), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(unit_vectors))
    graph = Graph.build(unit_vectors[permutation], links, beam)
    return {
        "ids": ids,
        "components": matrix.ravel(),
        "nodes": np.argsort(permutation)[row_to_unique].astype(np.int32),
        "layer_sizes": graph.layer_sizes,
        "neighbours": graph.neighbours,
    }


def _search_shard(
    k: int,
    beam: int,
    query_ids: np.ndarray,
    queries: np.ndarray,
    shard: dict[str, np.ndarray],
    _: Hits,
) -> Iterator[Hits]:
    ids = shard["ids"]
    matrix = shard["components"].reshape(len(shard["ids"]), -1)
    rows_by_node = np.argsort(shard["nodes"], kind="stable")
    node_sizes = np.bincount(shard["nodes"])
    node_starts = lengths_to_offsets(node_sizes)[:-1]
    graph = Graph(
        _normalise_rows(matrix[rows_by_node[node_starts]]),
        shard["layer_sizes"],
        shard["neighbours"],
    )

    for start in range(0, len(queries), BATCH_SIZE):
        nodes = graph.search(_normalise_rows(queries[start : start + BATCH_SIZE]), beam)
        query_idx = start + np.nonzero(nodes >= 0)[0]
        nodes = nodes[nodes >= 0]
        # Rows that share a node tie on score, so take only the first k, plus one in case of a self-match.
        hit_idx, offsets = ragged_indices(np.minimum(node_sizes[nodes], k + 1))
        query_idx = query_idx[hit_idx]
        row_idx = rows_by_node[node_starts[nodes[hit_idx]] + offsets]
        is_not_self = ids[row_idx] != query_ids[query_idx]
        query_idx = query_idx[is_not_self]
        row_idx = row_idx[is_not_self]
        # The beam is ranked in single precision, so oversample and rescore the top 2 * k exactly.
        should_rescore = rank_within_query(query_idx) < 2 * k
        query_idx = query_idx[should_rescore]
        row_idx = row_idx[should_rescore]
        yield Hits(
            query_idx,
            ids[row_idx],
            _cosine_similarities(queries[query_idx], matrix[row_idx]),
        )


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is lossless, to avoid overflow or underflow when squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = _rescale_rows(matrix)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_rows(left)
    right = _rescale_rows(right)
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )

"""Pack vectors into blocks of bounded size, and search every index shard with every query block."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, groupby, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, pmod, row_number, size, xxhash64
from pyspark.sql.pandas.types import to_arrow_type

from pointlab.functions.planning import json_literal
from pointlab.llm.array_files import map_arrays, write_arrays
from pointlab.sources.files import as_uri
from pointlab.workspace import (
    new_scratch_path,
    get_shuffle_partitions,
    materialize_parquet,
)

# Upper bound on the average number of components per block, regardless of vector dimension.
BLOCK_COMPONENTS = 1 << 21
BLOCK_QUERIES = 16_384
# A task holds the top hits for BLOCKS_PER_WAVE query blocks, and loads each block once per SHARDS_AT_ONCE shards.
BLOCKS_PER_WAVE = 32
SHARDS_AT_ONCE = 4

_BLOCK = "dimension INT, block INT, ids ARRAY<BIGINT>"


class Hits(NamedTuple):
    """Search results as parallel arrays: query indices within the block (`askers`), matched row ids and scores."""

    askers: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def best_of(cls, partial_hits: Iterable["Hits"], k: int) -> "Hits":
        """Merge hits into the top `k` per query, sorted by query and descending score. Ties go to the smaller id."""
        query_indices, ids, scores = map(np.concatenate, zip(*partial_hits))
        order = np.lexsort([~ids, scores, ~query_indices])[::-1]
        order = order[rank_within_query(query_indices[order]) < k]
        return cls(query_indices[order], ids[order], scores[order])


Packer = Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]
Searcher = Callable[
    [np.ndarray, np.ndarray, dict[str, np.ndarray], Hits], Iterator[Hits]
]


def filter_finite_vectors(rows: DataFrame, id_column: str, vector: str) -> DataFrame:
    """Select `id` and a `vector` of doubles, dropping rows where either is null or a component is null or non-finite."""
    vectors = rows.select(
        col(id_column).cast("bigint").alias("id"),
        col(vector).cast("array<double>").alias("vector"),
    )
    return vectors.where(
        col("id").isNotNull() & forall("vector", lambda x: F.abs(x) < float("inf"))
    )


def pack_into_blocks(
    vectors: DataFrame, block_rows: int, pack: Packer, arrays_schema: str
) -> DataFrame:
    """Hash-partition vectors of the same `dimension` into numbered blocks, and materialize one row per `block`.

    `pack` converts a block's ascending ids and its matrix into that row's `ids` and the columns in
    `arrays_schema`. Rows are deduplicated by id and vector, so duplicates cannot skew a block.
    """
    vectors = vectors.withColumn("dimension", size("vector"))
    n_blocks = {
        dimension: -(
            -n // max(1, min(block_rows, BLOCK_COMPONENTS // max(dimension, 1)))
        )
        for dimension, n in vectors.groupBy("dimension").count().collect()
    }
    block = pmod(xxhash64("id", "vector"), _lookup_by_dimension(n_blocks)).cast("int")
    partitioned = (
        vectors.distinct()
        .withColumn("block", block)
        .repartitionById(max(n_blocks.values(), default=1), "block")
    )
    packed = partitioned.groupBy("dimension", "block").applyInArrow(
        lambda rows: _packed(pack, rows), f"{_BLOCK}, {arrays_schema}"
    )
    return materialize_parquet(packed, "vector-blocks")


def search_shards(
    shards: DataFrame, queries: DataFrame, k: int, search: Searcher
) -> DataFrame:
    """Return the top `k` hits from `search` for each query, across all shards of the same dimension.

    `search` takes query ids, the query matrix, a shard's arrays and the current top hits, and yields
    hits whose scores have the same type as the components. Shards are never shuffled: each task reads
    its partition of shards from storage and streams the query blocks from a shared directory. Each
    partition emits at most `k` hits per query. Query blocks are processed in batches (waves), each
    of which persists its results, so neither task memory nor the cost of recovering from a lost
    executor grows with the number of queries.
    """
    spark = shards.sparkSession
    element_type = queries.schema["vector"].dataType.elementType
    folder = as_uri(spark, new_scratch_path(spark, "query-blocks"))
    element_ddl = element_type.simpleString()
    query_blocks = pack_into_blocks(
        queries, BLOCK_QUERIES, _pack_row_major, f"components ARRAY<{element_ddl}>"
    )
    n_blocks = _count_blocks(
        query_blocks.mapInArrow(
            partial(_save_blocks, folder), "dimension INT, block INT"
        )
    )
    load = partial(_load_block, folder, to_arrow_type(element_type).to_pandas_dtype())
    coalesced_shards = shards.coalesce(get_shuffle_partitions(spark))
    path = new_scratch_path(spark, "vector-hits")
    schema = f"query_id BIGINT, vec_id BIGINT, score {element_ddl}"
    for first_block in range(0, max(n_blocks.values(), default=1), BLOCKS_PER_WAVE):
        wave = {
            dimension: range(n)[first_block : first_block + BLOCKS_PER_WAVE]
            for dimension, n in n_blocks.items()
        }
        coalesced_shards.mapInArrow(
            partial(_search_partition, search, k, load, wave), schema
        ).write.mode("append").parquet(path)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    hits = spark.read.schema(schema).parquet(path)
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def rank_within_query(query_indices: np.ndarray) -> np.ndarray:
    """Return each hit's zero-based rank within its query. Hits must be sorted by query index."""
    return np.arange(len(query_indices)) - np.searchsorted(query_indices, query_indices)


def _lookup_by_dimension(values: dict[int, int]) -> Column:
    return json_literal(values, "MAP<STRING, INT>")[col("dimension").cast("string")]


def _count_blocks(blocks: DataFrame) -> dict[int, int]:
    return dict(blocks.groupBy("dimension").agg(F.max("block") + 1).collect())


def _pack_row_major(ids: np.ndarray, matrix: np.ndarray) -> dict[str, np.ndarray]:
    return {"ids": ids, "components": matrix.ravel()}


def _packed(pack: Packer, rows: pa.Table) -> pa.Table:
    ids = rows["id"].to_numpy()
    matrix = (
        rows["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(ids), rows["dimension"][0].as_py())
    )
    order = np.lexsort([*matrix.T, ids])
    row = rows.select(["dimension", "block"])[:1]
    for name, values in pack(ids[order], matrix[order]).items():
        row = row.append_column(
            name, pa.ListArray.from_arrays([0, len(values)], values)
        )
    return row


def _save_blocks(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            write_arrays(
                f"{folder}/{row['dimension']}-{row['block']}",
                _row_to_arrays(row).values(),
            )
        yield batch.select(["dimension", "block"])


def _load_block(
    folder: str, number_type: type, dimension: int, block: int
) -> tuple[np.ndarray, np.ndarray]:
    ids, components = map_arrays(f"{folder}/{dimension}-{block}")
    ids = ids.view(np.int64)
    return ids, components.view(number_type).reshape(len(ids), dimension)


def _search_partition(
    search: Searcher,
    k: int,
    load: Callable,
    wave: dict[int, range],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Search a partition, yielding at most `k` rows per query regardless of how many shards it holds."""
    hits_by_block, query_ids_by_block = {}, {}
    for rows in batched(
        (row for batch in batches for row in batch.to_struct_array()), SHARDS_AT_ONCE
    ):
        for dimension, shard_group in groupby(
            rows, lambda row: row["dimension"].as_py()
        ):
            shards = list(map(_row_to_arrays, shard_group))
            for block_key in product([dimension], wave.get(dimension, [])):
                query_ids, queries = load(*block_key)
                hits = hits_by_block.get(block_key) or Hits(
                    *np.empty((2, 0), np.int64), np.empty(0, queries.dtype)
                )
                for shard in shards:
                    hits = Hits.best_of(
                        [hits, *search(query_ids, queries, shard, hits)], k
                    )
                hits_by_block[block_key], query_ids_by_block[block_key] = (
                    hits,
                    query_ids.copy(),
                )
    for block_key, hits in hits_by_block.items():
        yield pa.record_batch(
            [query_ids_by_block[block_key][hits.askers], hits.ids, hits.scores],
            ["query_id", "vec_id", "score"],
        )


def _row_to_arrays(row: pa.StructScalar) -> dict[str, np.ndarray]:
    list_fields = (
        (name, value) for name, value in row.items() if pa.types.is_list(value.type)
    )
    return {
        name: value.values.to_numpy() for name, value in list_fields if value.is_valid
    }

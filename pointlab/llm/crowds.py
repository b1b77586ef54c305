"""Count the links within each crowd (a large cluster of near-duplicates) once, instead of once per tree.

Oversized subtrees from all trees are merged into crowds around centres. Each member is represented by
the symmetric difference between its shingles and its centre's, which is compact and gives exact
similarities. Jaccard distance obeys the triangle inequality, so members within half the distance
threshold of the centre form a clique and need no pairwise comparison. The choice of centres affects
only performance.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    spark_partition_id,
    struct,
    when,
)

from pointlab.llm.arrays import find_sorted_indices, ragged_indices
from pointlab.llm.lsh_forest import MATRIX_CELLS, Forest
from pointlab.llm.tasks import flatten_to_bytes, iter_chunks
from pointlab.operators.components import find_component_roots
from pointlab.operators.joins import lookup_join
from pointlab.workspace import get_shuffle_partitions, materialize_parquet

# Below this similarity, storing a text as its difference from the centre saves nothing.
MIN_SIMILARITY = 0.5
# A tile is a pair of blocks from one crowd. Blocks stay within both limits on average.
BLOCK_MEMBERS = 3_072
BLOCK_BYTES = 4 << 20
ROWS_PER_STRIP = 256

_MEMBERS = "node BIGINT, centre BIGINT, copies BIGINT, size BIGINT, is_close BOOLEAN, difference BINARY"


def choose_centres(leaves: DataFrame) -> DataFrame:
    """Assign each `node` the top-scoring `centre` of its subtrees, skipping those too different in `size` to match.

    A `subtree` has `n_texts` leaves. Its centre is the node with the highest total `n_texts` across all trees,
    typically an original among edited copies. If a centre is assigned to another centre, so are its members.
    """
    scored = leaves.withColumn(
        "company", F.sum("n_texts").over(Window.partitionBy("node"))
    )
    centres = scored.groupBy("subtree").agg(
        F.max(struct("company", "node", "size")).alias("best")
    )
    size_ratio = least("size", "best.size") / greatest("size", "best.size")
    candidates = lookup_join(leaves, centres, ["subtree"]).filter(
        size_ratio >= MIN_SIMILARITY
    )
    assignments = materialize_parquet(
        candidates.groupBy("node").agg(F.max("best")["node"].alias("nearest")),
        "nearest-centres",
    )
    centre_lookup = assignments.join(
        assignments.selectExpr("nearest AS node").distinct(), "node", "semi"
    ).toDF("nearest", "centre")
    return lookup_join(assignments, centre_lookup, ["nearest"]).drop("nearest")


def crowd_members(texts: DataFrame, forest: Forest) -> DataFrame:
    """Return the nodes similar enough to their centre, with their shingle `difference` and an `is_close` flag.

    `texts` has one row per `node`, with its `centre`, `text` and number of `copies`. Only a node that
    is its own centre forms a crowd.
    """
    texts = materialize_parquet(
        texts.select("text", "node", "centre", "copies"), "crowd-texts"
    )
    centres = texts.filter("node = centre").select(
        "centre", col("text").alias("centre_text")
    )
    paired = lookup_join(texts, centres, ["centre"]).select(
        *texts.columns, "centre_text"
    )
    members = paired.mapInArrow(partial(_diff_against_centres, forest), _MEMBERS)
    return materialize_parquet(
        members.withColumn("task", spark_partition_id()), "crowd-members"
    )


def crowd_links(members: DataFrame, forest: Forest) -> DataFrame:
    """Return all links within crowds as rows of `node`, its `lowest` connected node, `n_links` and `task`."""
    is_close = col("is_close")
    crowd_stats = members.groupBy("centre").agg(
        F.sum(when(is_close, col("copies"))).alias("n_close_rows"),
        _count_blocks(is_close).alias("n_close"),
        _count_blocks(~is_close).alias("n_loose"),
    )
    members = lookup_join(members, crowd_stats, ["centre"])
    clique_links = members.filter(is_close).selectExpr(
        "node", "centre AS lowest", "n_close_rows - copies AS n_links", "task"
    )

    # Loose (non-close) blocks are numbered first and pair with every block. Close blocks pair only with loose ones.
    tiles = (
        members.filter("n_loose > 0")
        .withColumn(
            "own",
            expr(
                "if(is_close, n_loose + pmod(hash(node), n_close), pmod(hash(node), n_loose))"
            ),
        )
        .withColumn(
            "other",
            explode(expr("sequence(0, n_loose + if(is_close, 0, n_close) - 1)")),
        )
        .withColumns(
            {"first": least("own", "other"), "second": greatest("own", "other")}
        )
        .select(
            "centre", "first", "second", "own", "node", "copies", "size", "difference"
        )
    )
    # A tile's compute cost grows faster than its byte size, so stop Spark from coalescing small partitions.
    repartitioned = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "centre", "first", "second"
    )
    compare = partial(_compare_tile, forest.threshold)
    schema = "node BIGINT, lowest BIGINT, n_links BIGINT"
    tile_links = repartitioned.groupBy("centre", "first", "second").applyInArrow(
        lambda tile: compare(tile), schema
    )
    return clique_links.union(
        materialize_parquet(
            tile_links.withColumn("task", spark_partition_id()), "crowd-links"
        )
    )


def _count_blocks(condition: Column) -> Column:
    block_fraction = greatest(
        length("difference") / BLOCK_BYTES, lit(1 / BLOCK_MEMBERS)
    )
    return ceil(F.sum(when(condition, least(block_fraction, lit(1))).otherwise(0)))


def _diff_against_centres(
    forest: Forest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Minimum similarity for `is_close`, with a margin for floating-point error.
    close_threshold = min(1, (1 + forest.threshold) / 2 + 1e-12)
    for chunk in iter_chunks(batches):
        _, first_rows, centre_indices = np.unique(
            chunk["centre"].to_numpy(), return_index=True, return_inverse=True
        )
        member_sets, centre_sets = forest.shingles(chunk["text"]), forest.shingles(
            chunk["centre_text"].take(first_rows)
        )
        differences = [
            np.setxor1d(shingles, centre_sets[i], assume_unique=True)
            for shingles, i in zip(member_sets, centre_indices)
        ]
        sizes, centre_sizes, n_differing = (
            np.array(list(map(len, sets)))
            for sets in (member_sets, centre_sets, differences)
        )
        similarities = _jaccard(sizes + centre_sizes[centre_indices], n_differing)
        diff_columns = {
            "size": sizes,
            "is_close": similarities >= close_threshold,
            "difference": list(map(bytes, differences)),
        }
        members = {
            name: chunk[name] for name in ("node", "centre", "copies")
        } | diff_columns
        yield pa.record_batch(members).filter(similarities >= MIN_SIMILARITY)


def _compare_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Find the links in a tile. Two members differ by the XOR of their shingle differences from the centre."""
    tile = tile.sort_by("node")
    blocks, nodes, copies, sizes = (
        tile[name].to_numpy() for name in ("own", "node", "copies", "size")
    )
    row_block = tile["first"][0].as_py()
    column_block = tile["second"][0].as_py()
    rows = np.flatnonzero(blocks == row_block)
    columns = np.flatnonzero(blocks == column_block)
    differences = tile["difference"].combine_chunks()
    n_differing = _pairwise_differences(
        differences.take(rows), differences.take(columns)
    )

    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for start in range(0, len(rows), ROWS_PER_STRIP):
        strip = rows[start : start + ROWS_PER_STRIP]
        is_linked = (
            _jaccard(
                sizes[strip, None] + sizes[columns],
                n_differing[start : start + len(strip)],
            )
            >= threshold
        )
        if row_block == column_block:
            is_linked &= strip[:, None] < columns
        n_links[strip] += is_linked @ copies[columns]
        n_links[columns] += copies[strip] @ is_linked
        left, right = np.nonzero(is_linked & (roots[strip, None] != roots[columns]))
        roots = find_component_roots(
            len(tile), roots[np.stack([strip[left], columns[right]])]
        )[roots]
    return pa.table({"node": nodes, "lowest": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _pairwise_differences(*sides: pa.Array) -> np.ndarray:
    """Compute pairwise symmetric difference sizes between two sides. Only shared shingles get matrix columns."""
    packed = [flatten_to_bytes(side) for side in sides]
    shingles = [data.view(np.uint64) for data, _ in packed]
    sizes = [np.diff(offsets) // 8 for _, offsets in packed]
    shared = np.intersect1d(*shingles)
    coordinates = [
        (ragged_indices(counts)[0], find_sorted_indices(shared, values))
        for values, counts in zip(shingles, sizes)
    ]
    n_differing = np.add.outer(*sizes, dtype=np.int32)
    for start in range(
        0, len(shared), width := max(1, MATRIX_CELLS // max(n_differing.shape))
    ):
        indicators = [
            np.zeros((len(counts), min(width, len(shared) - start)), np.float32)
            for counts in sizes
        ]
        for matrix, (rows, columns) in zip(indicators, coordinates):
            in_chunk = (columns >= start) & (columns < start + width)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        n_differing -= (2 * indicators[0] @ indicators[1].T).astype(np.int32)
    return n_differing


def _jaccard(size_sums: np.ndarray, n_differing: np.ndarray) -> np.ndarray:
    return (size_sums - n_differing) / (size_sums + n_differing)

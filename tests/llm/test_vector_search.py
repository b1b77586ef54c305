"""Compare vector search with brute force: HNSW by recall, branch and bound by exact match."""

import math

import numpy as np
import pytest

from pointlab.llm import queries, vector_blocks
from pointlab.llm.hnsw import Graph
from pointlab.llm.nearest_neighbours import build_index, search_index
from pointlab.llm.queries_sql import EXACT_NEIGHBOURS
from pointlab.llm.top_k import find_pairs_above_threshold, top_inner_products
from pointlab.sources.tables import table_path
from pointlab.workspace import create_small_df
from tests.compare import assert_same_rows, connect
from tests.llm.corpus import with_conflicting_columns

INVALID_VECTOR_ROWS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [1.0, -math.inf]),
    (None, [1.0, 0.0]),
]


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    )


def get_top_five(scores, query_ids):
    """Return each query's top five neighbours as (query_id, rank, vec_id, score). IDs index the score matrix."""
    rows = []
    for query_id in query_ids:
        ranked_ids = sorted(
            set(range(len(scores))) - {query_id},
            key=lambda vec_id: (-scores[query_id, vec_id].item(), vec_id),
        )
        rows += [
            (query_id, rank, vec_id, scores[query_id, vec_id].item())
            for rank, vec_id in enumerate(ranked_ids[:5], 1)
        ]
    return rows


def compute_cosine_similarities(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_hnsw_graph_is_layered_and_links_only_within_a_layer():
    vectors = np.random.default_rng(0).normal(size=(700, 8)).astype(np.float32)
    graph = Graph.build(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), links=6, width=24
    )
    assert [layer.shape for layer in graph.layers()] == [
        (700, 12),
        (117, 6),
        (20, 6),
        (4, 6),
    ]
    for layer in graph.layers():
        for node, links in enumerate(layer):
            links = links[links >= 0].tolist()
            assert (
                links
                and node not in links
                and max(links) < len(layer)
                and len(set(links)) == len(links)
            )
    assert graph.search(graph.vectors, 24)[:, 0].tolist() == list(range(700))


def test_recall_across_shards_with_near_duplicate_vectors(spark, tmp_path):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(4_500, 48)) * rng.uniform(0.1, 10, (4_500, 1))
    matrix[::3] = matrix[0] * (1 + 0.05 * rng.normal(size=(1_500, 48)))
    vectors_df = embeddings(spark, enumerate(matrix.tolist()))
    build_index(vectors_df, shard_rows=1_500).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    assert index.selectExpr("count(*)", "sum(size(ids))").first() == (3, 4_500)

    actual = search_index(index, vectors_df.filter("vec_id % 25 = 0")).collect()
    scores = compute_cosine_similarities(matrix)
    assert (
        len(actual) == 5 * 180
        and recall(actual, get_top_five(scores, range(0, 4_500, 25))) >= 0.95
    )
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id], abs=1e-14)
        for row in actual
    )


def test_cosine_search_handles_ties_duplicates_and_edge_cases(spark):
    duplicates = [(vec_id, [2.0, 0.0]) for vec_id in range(10, 60)]
    edge_cases = [
        (1, [1e-300, 1e-300]),
        (2, [-1e300, 0.0]),
        (3, [0.0, 0.0]),
        (4, []),
        (5, [1.0] * 3),
        (6, [-2.0] * 3),
    ]
    vectors_df = embeddings(
        spark, duplicates + duplicates[:2] + edge_cases + INVALID_VECTOR_ROWS
    )
    actual = search_index(
        build_index(vectors_df, shard_rows=20),
        vectors_df.filter("vec_id NOT BETWEEN 11 AND 59"),
        k=2,
    )
    expected = [
        (1, 1, 10, 0.5**0.5),
        (1, 2, 11, 0.5**0.5),
        (2, 1, 1, -(0.5**0.5)),
        (2, 2, 10, -1.0),
    ]
    assert_same_rows(
        actual,
        [
            *expected,
            (5, 1, 6, -1.0),
            (6, 1, 5, -1.0),
            (10, 1, 11, 1.0),
            (10, 2, 12, 1.0),
        ],
    )


@pytest.mark.parametrize("exact", [np.float64, np.int64, object])
def test_pruning_retains_all_pairs_above_threshold(exact):
    rng = np.random.default_rng(2)
    query_vectors, candidates = (
        (rng.normal(size=(37, n)) * np.linspace(90, 1, 37)[:, None]).astype(int)
        for n in (9, 500)
    )
    scores = query_vectors.T @ candidates
    thresholds = np.sort(scores)[:, -4]
    actual = find_pairs_above_threshold(
        query_vectors.astype(exact), candidates.astype(exact), thresholds.astype(exact)
    )
    assert sorted(zip(*actual)) == [
        (i, j, scores[i, j]) for i, j in np.argwhere(scores > thresholds[:, None])
    ]


def test_exact_search_with_many_ties_shards_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_COMPONENTS", 4_000)
    matrix = np.random.default_rng(3).integers(-3, 3, (1_500, 20)) / 300
    matrix[::3] = matrix[0]
    vectors_df = embeddings(spark, enumerate(matrix.tolist()))
    quantized = np.floor(256 * matrix).astype(int)
    expected = get_top_five(quantized @ quantized.T, range(0, 1_500, 2))
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df.filter("vec_id % 2 = 0")), expected
    )


@pytest.mark.parametrize("size", [1.0, 2.0**20, 2.0**40])
def test_pruning_with_bounds_from_earlier_shards_preserves_ties(spark, configure, size):
    configure("spark.sql.shuffle.partitions", 1)
    matrix = np.random.default_rng(4).integers(1, 4, (300, 3)) * size
    matrix[::100] *= -1
    vectors_df = embeddings(spark, enumerate(matrix.tolist()))
    quantized = (256 * matrix).astype(np.int64).astype(object)
    expected = get_top_five(
        (quantized @ quantized.T).clip(-(2**63), 2**63 - 1).astype(np.int64),
        range(0, 300, 10),
    )
    assert_same_rows(
        top_inner_products(
            vectors_df, vectors_df.filter("vec_id % 10 = 0"), shard_rows=20
        ),
        expected,
    )


def test_search_partition_emits_only_top_k_hits(spark, configure, monkeypatch):
    configure("spark.sql.shuffle.partitions", 1)
    monkeypatch.setattr(vector_blocks, "BLOCK_COMPONENTS", 80)
    matrix = np.random.default_rng(5).normal(size=(100, 4))
    vectors_df = embeddings(spark, enumerate(matrix.tolist()))
    actual = search_index(build_index(vectors_df), vectors_df)
    assert_same_rows(
        actual, get_top_five(compute_cosine_similarities(matrix), range(100))
    )
    assert spark.read.parquet(*actual.inputFiles()).count() == 5 * 100


def test_index_is_scanned_once_per_query_batch_without_shuffle(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(vector_blocks, "BLOCK_QUERIES", 10)
    monkeypatch.setattr(vector_blocks, "BLOCKS_PER_WAVE", 6)
    matrix = np.random.default_rng(6).normal(size=(120, 4))
    vectors_df = embeddings(spark, enumerate(matrix.tolist()))
    index = build_index(vectors_df, shard_rows=12)
    scans = []
    map_in_arrow = type(vectors_df).mapInArrow
    monkeypatch.setattr(
        type(vectors_df),
        "mapInArrow",
        lambda *args: scans.append(args[0]) or map_in_arrow(*args),
    )
    assert_same_rows(
        search_index(index, vectors_df),
        get_top_five(compute_cosine_similarities(matrix), range(120)),
    )
    for scan in scans[1:]:
        scan.explain()
    plans = capsys.readouterr().out
    assert (
        plans.count("FileScan") == 2
        and "neighbours" in plans
        and "Exchange" not in plans
    )


def test_exact_search_handles_edge_case_vectors(spark):
    small_vectors = [
        (0, [1.0, -0.001]),
        (1, [0.0, 0.0]),
        (2, [0.5, 0.5]),
        (2, [0.5, 0.5]),
        (3, []),
        (4, []),
    ]
    large_vectors = [
        (5, [2.0**20 + 2**-8]),
        (6, [2.0**20 + 2**-8]),
        (7, [1e30] * 3),
        (8, [-1e30] * 3),
    ]
    vectors_df = embeddings(spark, small_vectors + large_vectors + INVALID_VECTOR_ROWS)
    actual = top_inner_products(
        vectors_df, vectors_df.filter("vec_id NOT IN (1, 2, 4, 6, 8)")
    )
    expected = [
        (0, 1, 2, 255 * 128),
        (0, 2, 1, 0),
        (3, 1, 4, 0),
        (5, 1, 6, (2**28 + 1) ** 2),
        (7, 1, 8, -(2**63)),
    ]
    assert_same_rows(actual, expected)


def test_exact_and_approximate_neighbour_queries(spark, sample_dir):
    connection = connect(sample_dir)
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{table_path(sample_dir, 'embeddings')}'"
    )
    exact = queries.exact_neighbours(spark, sample_dir)
    approximate = queries.approximate_neighbours(spark, sample_dir)
    key_dtypes = [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint")]
    assert (exact.dtypes, approximate.dtypes) == (
        [*key_dtypes, ("score", "bigint")],
        [*key_dtypes, ("score", "double")],
    )
    assert_same_rows(exact, connection.sql(EXACT_NEIGHBOURS).fetchall())

    matrix = np.vstack(
        connection.sql("SELECT embedding FROM embeddings ORDER BY vec_id").fetchall()
    )
    assert (
        recall(
            approximate.collect(),
            get_top_five(
                compute_cosine_similarities(matrix), range(0, len(matrix), 50)
            ),
        )
        >= 0.95
    )


def test_empty_tables(spark):
    empty_df = embeddings(spark, [])
    non_empty_df = embeddings(spark, [(0, [1.0])])
    assert search_index(build_index(empty_df), non_empty_df).collect() == []
    assert (
        top_inner_products(non_empty_df, empty_df).collect()
        == top_inner_products(empty_df, empty_df).collect()
        == []
    )

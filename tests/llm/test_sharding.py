"""Shards match a sort-based reference k-d tree and stay balanced under skew."""

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, xxhash64

from pointlab.llm import sharding
from pointlab.llm.queries import metadata_shards
from pointlab.llm.sharding import ShardTree
from pointlab.operators.joins import BROADCAST_LIMIT_SETTING
from pointlab.workspace import create_small_df
from tests.compare import assert_same_rows, fetch
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, year INT, quality DOUBLE"
DIMENSIONS = ["year", "lang", "quality"]


def get_row_size_bytes(row):
    return len((row.text or "").encode()) + 1


def reference_shards(rows, n_shards):
    """Map each `doc_id` to its expected shard, assuming distinct texts and non-null metadata."""

    def get_dimension_widths(node_rows):
        columns = ([row[name] for row in node_rows] for name in DIMENSIONS)
        return [
            (
                len(set(values)) - 1
                if isinstance(values[0], str)
                else max(values) - min(values)
            )
            for values in columns
        ]

    def assign_shards(node_rows, first_shard, shard_count):
        if shard_count == 1:
            return {row.doc_id: first_shard for row in node_rows}
        relative_widths = [
            width / root_width
            for width, root_width in zip(
                get_dimension_widths(node_rows), get_dimension_widths(rows)
            )
        ]
        node_rows = sorted(
            node_rows,
            key=lambda row: (
                row[DIMENSIONS[relative_widths.index(max(relative_widths))]],
                row.digest,
            ),
        )
        left_shards = shard_count // 2
        sizes = list(map(get_row_size_bytes, node_rows))
        split = min(
            range(len(node_rows) + 1),
            key=lambda n: abs(
                sum(sizes[:n]) - int(sum(sizes) * (left_shards / shard_count))
            ),
        )
        return assign_shards(
            node_rows[:split], first_shard, left_shards
        ) | assign_shards(
            node_rows[split:], first_shard + left_shards, shard_count - left_shards
        )

    return assign_shards(rows, 0, n_shards)


def assert_balanced_and_contiguous(manifest, n_shards):
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in manifest:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    mean_size = shard_sizes.total() / n_shards
    tolerance = max(
        sharding.WHOLE_GROUP_SHARE * mean_size, *(row.size for row in manifest)
    )
    assert set(shard_sizes) <= set(range(n_shards)) and all(
        abs(shard_sizes[n] - mean_size) <= tolerance for n in range(n_shards)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_manifest_and_shard_files_match_reference_tree(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "LEVELS_PER_COPY", 2)
    rng = random.Random(0)
    rows = [
        (
            n,
            generate_text(rng.randint(5, 60), n),
            rng.choice("aab"),
            rng.randint(1, 9),
            rng.random(),
        )
        for n in range(600)
    ]
    docs = create_small_df(spark, rows, SCHEMA).withColumn("digest", xxhash64("text"))
    rows = docs.collect()
    tree = ShardTree(
        docs, DIMENSIONS, target_bytes=sum(map(get_row_size_bytes, rows)) // 5 + 1
    )
    manifest = sorted(tree.manifest().collect(), key=lambda row: (row.shard, row.slot))
    assert tree.n_shards == 5 and {
        row.doc_id: row.shard for row in manifest
    } == reference_shards(rows, 5)
    assert_balanced_and_contiguous(manifest, 5)

    assert_same_rows(tree.write(str(tmp_path / "shards")).drop("shard"), rows)
    for shard, shard_rows in groupby(manifest, lambda row: row.shard):
        (file,) = tmp_path.glob(f"shards/shard={shard}/*.parquet")
        assert pq.read_table(file)["doc_id"].to_pylist() == [
            row.doc_id for row in shard_rows
        ]


def test_only_oversized_duplicate_groups_are_split_across_shards(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 0)
    docs = spark.range(9_000, numPartitions=5).selectExpr(
        "id AS doc_id",
        "md5(string(if(id % 3 = 0, -1, id div 6))) AS text",
        "string(id % 7) AS source",
    )
    manifest = (
        ShardTree(docs.withColumn("copy_of", col("text")), ["source"], n_shards=4)
        .manifest()
        .collect()
    )
    assert_balanced_and_contiguous(manifest, 4)
    shards_per_text = Counter(
        text for text, _ in {(row.copy_of, row.shard) for row in manifest}
    )
    assert sum(n > 1 for n in shards_per_text.values()) == 1


def test_handles_edge_case_duplicate_and_oversized_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 400_000]
    qualities = [None, float("nan"), float("inf"), -1e308, 1e308, 0.0, -0.0, 1.0, 1.0]
    rows = [
        (n, text, None, None, quality)
        for n, (text, quality) in enumerate(zip(texts, qualities))
    ]
    rows += [rows[3], (None,) * 5, (None, "x", "l" * 10_000, 1, None)]
    docs = with_conflicting_columns(create_small_df(spark, rows, SCHEMA))
    manifest = ShardTree(docs, DIMENSIONS, n_shards=3).manifest()
    actual = manifest.collect()
    assert_balanced_and_contiguous(actual, 3)
    assert_same_rows(
        [(row.doc_id, row.size) for row in actual],
        [(row.doc_id, get_row_size_bytes(row)) for row in docs.collect()],
    )
    assert {row.digest for row in actual} == {"mine"} and sorted(
        manifest.columns
    ) == sorted(docs.drop("text").columns)


def test_accepts_empty_input_but_requires_a_dimension(spark):
    assert (
        ShardTree(create_small_df(spark, [], SCHEMA), DIMENSIONS, n_shards=2)
        .manifest()
        .collect()
        == []
    )
    with pytest.raises(ValueError, match="needs a dimension"):
        ShardTree(create_small_df(spark, [], SCHEMA), [])


def test_query_assigns_every_document_without_python_udfs(spark, sample_dir, capsys):
    result = metadata_shards(spark, sample_dir)
    actual = result.collect()
    assert_balanced_and_contiguous(actual, 8)
    texts = fetch(sample_dir, "SELECT doc_id, encode(text) FROM documents")
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in actual], expected)
    result.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_routes_new_documents_by_shard_bounds(spark):
    rows = [(n, f"text {n:03d}", None, 1_900 + n, None) for n in range(100)]
    tree = ShardTree(create_small_df(spark, rows, SCHEMA), ["year", "lang"], n_shards=4)
    expected = [
        (n, 25, 25 * 9, (1_900 + 25 * n, None), (1_924 + 25 * n, None))
        for n in range(4)
    ]
    assert sorted(tree.catalog().collect()) == expected

    new_rows = [
        (-1, None, None, None, None),
        (-2, "", "xx", 1_960, 0.5),
        *[(-3, generate_text(20_000), "en", 3_000, None)] * 2,
    ]
    routed = tree.route(
        with_conflicting_columns(create_small_df(spark, rows + new_rows, SCHEMA))
    )
    expected = [*((n, n // 25) for n in range(100)), (-1, 0), (-2, 2), (-3, 3), (-3, 3)]
    assert_same_rows(routed.select("doc_id", "shard"), expected)
    assert tree.route(create_small_df(spark, [], SCHEMA)).isEmpty()

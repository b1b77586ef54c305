"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pointlab.llm import crowds, jaccard_join, queries
from pointlab.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from pointlab.llm.lsh_forest import DEPTH, Forest, jaccard
from pointlab.operators.joins import BROADCAST_LIMIT_SETTING
from pointlab.workspace import create_small_df
from tests.compare import assert_same_rows, fetch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_similar_pairs(texts):
    shingle_sets = {
        doc_id: shingle_set
        for doc_id, text in texts.items()
        if (shingle_set := shingles(text))
    }
    pairs = (
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 0.8 <= len(shingle_sets[a]) / len(shingle_sets[b]) <= 1.25
    )
    overlaps = ((a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in pairs)
    return [
        (a, b, score)
        for a, b, n in overlaps
        if (score := n / (len(shingle_sets[a]) + len(shingle_sets[b]) - n)) >= 0.8
    ]


def brute_force_duplicate_clusters(texts):
    clusters = {doc_id: {doc_id} for doc_id in texts}
    degrees = dict.fromkeys(texts, 0)
    for a, b, _ in brute_force_similar_pairs(texts):
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
        if clusters[a] is not clusters[b]:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(members), len(members), degrees[doc_id])
        for doc_id, members in clusters.items()
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    base_text = generate_text(160, 1)
    shared_prefix = generate_text(120, 2)
    long_text = generate_text(150_000, 3)
    return [
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(base_text, rng.randint(0, 3), rng) for _ in range(110)),
        *(
            f"{shared_prefix} {generate_text(rng.randint(10, 40), seed)}"
            for seed in range(10, 70)
        ),
        *(make_numbered_words(start, start + 100) for start in range(0, 200, 10)),
        # The first two share 40 of 50 shingles, so they match exactly at the threshold. The third is below it.
        *(make_numbered_words(1_000, end) for end in (1_054, 1_044, 1_035)),
        *(
            long_text,
            apply_random_edits(long_text, 900, rng),
            long_text[:50_000],
            "ONE",
            base_text.replace(" ", "\n"),
        ),
    ]


def test_minhash_collision_rate_matches_jaccard_similarity():
    forest = Forest()
    paired_texts = [
        make_numbered_words(500 * n + shift, 500 * n + shift + 94)
        for n in range(600)
        for shift in (0, 10)
    ]
    signatures = forest.signatures(forest.shingles(pa.array(paired_texts)))
    collisions = (signatures[::2] == signatures[1::2]).reshape(600, forest.trees, DEPTH)
    assert collisions.mean() == pytest.approx(0.8, abs=0.005)
    assert collisions[:, :, :6].all(axis=2).mean() == pytest.approx(0.8**6, abs=0.012)
    assert collisions[:, :, :6].all(axis=2).any(axis=1).all()


def test_prefixes_shorten_only_until_target_recall_is_met():
    assert Forest().shortest_prefixes(np.array([1, 6, 5_000])).tolist() == [8, 7, 6]
    assert [
        Forest(target_recall=recall).shortest_prefixes(5_000)
        for recall in (0.99, 0.999, 0.99999)
    ] == [8, 7, 5]
    with pytest.raises(ValueError, match="enough trees"):
        Forest(trees=2)


@pytest.mark.parametrize(("shift", "depth"), [(1, 8), (10, 6), (100, 6)])
def test_prefix_length_adapts_to_estimated_corpus_recall(spark, shift, depth):
    # The shifts produce pairs that are nearly identical, exactly at the threshold, and unrelated.
    texts = [
        make_numbered_words(500 * n + start, 500 * n + start + 94)
        for n in range(300)
        for start in (0, shift)
    ]
    join = jaccard_join._SimilarityJoin(
        documents(spark, texts), Forest(), "doc_id", "text"
    )
    assert join.forest.shortest_prefixes(5_000) == depth
    assert join.counted_links().count() == (len(texts) if shift <= 10 else 0)


@pytest.mark.parametrize(("block_texts", "broadcast_limit"), [(768, 2**25), (16, 0)])
def test_clusters_and_degrees_match_brute_force(
    spark, configure, monkeypatch, texts, block_texts, broadcast_limit
):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", block_texts)
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    assert_same_rows(
        similarity_classes(documents(spark, texts)),
        brute_force_duplicate_clusters(dict(enumerate(texts))),
    )


@pytest.fixture
def compared(spark, monkeypatch):
    """Return accumulators counting pairs compared by full text and by their differences from a cluster centre."""
    text_comparisons = spark.sparkContext.accumulator(0)
    diff_comparisons = spark.sparkContext.accumulator(0)
    pairwise_differences = crowds._pairwise_differences

    def jaccard_spy(shingle_sets, pairs):
        text_comparisons.add(pairs.shape[1])
        return jaccard(shingle_sets, pairs)

    def pairwise_differences_spy(rows, columns):
        diff_comparisons.add(len(rows) * len(columns))
        return pairwise_differences(rows, columns)

    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(jaccard_join, "jaccard", jaccard_spy)
    monkeypatch.setattr(crowds, "_pairwise_differences", pairwise_differences_spy)
    return text_comparisons, diff_comparisons


def test_tight_cluster_skips_pairwise_comparisons(spark, compared):
    rng = random.Random(1)
    base_text = make_numbered_words(0, 300)
    close_variants = [apply_random_edits(base_text, 1, rng) for _ in range(200)]
    distant_variants = [
        apply_random_edits(base_text, n_edits, rng) for n_edits in (5, 6, 7)
    ]
    texts = [base_text, *close_variants, *close_variants[:20], *distant_variants, None]
    assert_same_rows(
        similarity_classes(documents(spark, texts)),
        brute_force_duplicate_clusters(dict(enumerate(texts))),
    )
    assert (
        0
        < sum(counter.value for counter in compared)
        <= len(distant_variants) * len(texts)
    )


def test_loose_cluster_compares_pairs_once_using_only_differences(
    spark, monkeypatch, compared
):
    for name, size in {
        "BLOCK_MEMBERS": 60,
        "ROWS_PER_STRIP": 25,
        "MATRIX_CELLS": 5_000,
    }.items():
        monkeypatch.setattr(crowds, name, size)
    rng = random.Random(2)
    base_text = make_numbered_words(0, 200)
    texts = [apply_random_edits(base_text, 3, rng) for _ in range(400)]
    texts += texts[:30]
    assert_same_rows(
        similarity_classes(documents(spark, texts)),
        brute_force_duplicate_clusters(dict(enumerate(texts))),
    )
    assert compared[0].value == 0 and compared[1].value < 0.6 * 400**2


def test_finds_matches_across_cliques_and_at_clique_boundaries(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 4)
    # Trim up to 12 of 100 shingles from each end. Two texts missing 10 at opposite ends match exactly at the threshold.
    trimmed_texts = [
        make_numbered_words(start, end)
        for start in (0, 9, 10, 11, 12)
        for end in (104, 95, 94, 93, 92)
    ]
    clique_texts = [
        f"{make_numbered_words(start, start + 104)} end{number}"
        for start in (0, 9, 20)
        for number in range(25)
    ]
    texts = trimmed_texts + clique_texts
    assert_same_rows(
        similarity_classes(documents(spark, texts)),
        brute_force_duplicate_clusters(dict(enumerate(texts))),
    )


def test_similar_pairs_are_unique_with_exact_similarity(spark, texts):
    distinct_texts = {texts.index(text): text for text in texts}
    assert_same_rows(
        similar_pairs(documents(spark, texts)),
        brute_force_similar_pairs(distinct_texts),
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = make_numbered_words(0, 100)
    expected_rows = [
        (3, text),
        (7, "repeated row"),
        (None, "no id"),
        (3, "same id"),
        (8, None),
        (9, ""),
    ]
    duplicate_rows = [
        (None, text),
        (4, text + " more"),
        (5, text),
        *expected_rows[:3] * 40,
    ]
    docs_df = with_conflicting_columns(
        create_small_df(
            spark, duplicate_rows + expected_rows, "doc_id BIGINT, text STRING"
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "digest"),
        [(*row, "mine") for row in expected_rows],
    )


def test_deduplication_matches_clustering_when_subtrees_span_many_blocks(
    spark, monkeypatch, texts
):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 2)
    # Use a single tree so that most pairs have only one chance to share a block.
    forest = Forest(trees=1, target_recall=0.5)
    expected_df = (
        similarity_classes(documents(spark, texts), forest)
        .select("class_id")
        .distinct()
    )
    assert_same_rows(
        drop_near_duplicates(documents(spark, texts), forest).select("doc_id"),
        expected_df,
    )


def test_query_matches_brute_force(spark, sample_dir):
    texts = dict(fetch(sample_dir, "SELECT doc_id, text FROM documents"))
    assert_same_rows(
        queries.jaccard_classes(spark, sample_dir),
        brute_force_duplicate_clusters(texts),
    )


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(documents(spark, [])).collect() == []

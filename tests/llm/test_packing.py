"""Test that length buckets minimise padding and batches contain each token exactly once within the token budget."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from pointlab.llm.bpe import PACKED_ID, SHORT_ID
from pointlab.llm.packing import (
    batch_matrices,
    optimal_bucket_lengths,
    pack,
    pack_documents,
)
from pointlab.llm.queries import BATCH_RANK_FILE, length_bucket_batches
from pointlab.workspace import create_small_df
from tests.compare import assert_same_rows, fetch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_batch_encoding,
    documents,
    generate_text,
    with_conflicting_columns,
)


def make_token_counts_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id BIGINT, n_tokens BIGINT")
    )


def count_padded_tokens(histogram, boundaries):
    return sum(
        n * min(boundary for boundary in boundaries if boundary >= length)
        for length, n in histogram.items()
    )


@pytest.mark.parametrize("seed", range(30))
def test_bucket_boundaries_minimise_padding(seed):
    rng = random.Random(seed)
    histogram = {
        rng.randint(1, 40): rng.choice([1, 2, 50, 1_000])
        for _ in range(rng.randint(1, 13))
    }
    n_buckets, (*shorter_lengths, max_length) = rng.randint(1, 6), sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    boundaries = optimal_bucket_lengths(histogram, n_buckets)
    assert len(boundaries) <= n_buckets
    assert count_padded_tokens(histogram, boundaries) == min(
        count_padded_tokens(histogram, [*candidate, max_length])
        for candidate in candidates
    )


def test_tie_resolves_to_lower_boundary():
    assert optimal_bucket_lengths({1: 1, 2: 1, 3: 1}, 2) == [1, 3]


def test_pack_assigns_each_token_once_and_fills_batches(spark):
    rng = random.Random(1)
    rows = (
        [(doc_id, rng.randint(1, 150)) for doc_id in range(600)]
        + [(7, 9)] * 300
        + [(None, 5), (600, 100_000)]
    )
    docs_df = make_token_counts_df(spark, [*rows, (601, None), (602, 0)])
    settings = {"max_length": 64, "n_buckets": 4, "batch_tokens": 256}
    packed = pack(docs_df, **settings).collect()

    expected = [
        (doc_id, start // 64, start, min(64, n - start))
        for doc_id, n in rows
        for start in range(0, n, 64)
    ]
    assert_same_rows([row[:4] for row in packed], expected)
    boundaries = optimal_bucket_lengths(Counter(row.n_tokens for row in packed), 4)
    assert all(
        row.padded_length
        == boundaries[row.bucket]
        == min(n for n in boundaries if n >= row.n_tokens)
        for row in packed
    )

    batches = defaultdict(list)
    for row in packed:
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    last_batch_by_length = {length: batch_id for batch_id, length in sorted(batches)}
    for (batch_id, length), slots in batches.items():
        assert len(slots) == 256 // length or (
            len(slots) < 256 // length and batch_id == last_batch_by_length[length]
        )
    assert_same_rows(pack(docs_df.repartition(5), **settings), packed)


def test_token_counts_include_end_of_text_token(spark):
    packed_df = pack_documents(
        documents(spark, [None, "", "Hello world"]), BATCH_RANK_FILE, n_buckets=1
    )
    assert_same_rows(
        packed_df.select("doc_id", "n_tokens", "padded_length"),
        [(0, 1, 3), (1, 1, 3), (2, 3, 3)],
    )


@pytest.mark.parametrize("id_type", [SHORT_ID, PACKED_ID])
def test_batch_matrices_are_padded_and_contain_all_tokens(spark, id_type):
    texts = [*EDGE_CASE_TEXTS, generate_text(3_000)]
    settings = {
        "id_type": id_type,
        "max_length": 32,
        "n_buckets": 2,
        "batch_tokens": 100,
    }
    sequences_df = pack_documents(documents(spark, texts), BATCH_RANK_FILE, **settings)
    unpadded_sequences = []
    for batch in batch_matrices(sequences_df, pad_id=258, id_type=id_type).collect():
        matrix = np.frombuffer(batch.token_ids, id_type).reshape(
            -1, batch.padded_length
        )
        assert matrix.size <= 100 and all(
            (row[n:] == 258).all() for row, n in zip(matrix, batch.lengths, strict=True)
        )
        unpadded_sequences += [
            row[:n].tolist() for row, n in zip(matrix, batch.lengths)
        ]
    encoded = [
        [
            *get_batch_encoding().encode_ordinary(text or ""),
            get_batch_encoding().eot_token,
        ]
        for text in texts
    ]
    assert sorted(unpadded_sequences) == sorted(
        ids[start : start + 32] for ids in encoded for start in range(0, len(ids), 32)
    )


def test_query_matches_per_document_encoding_and_chunking(spark, sample_dir):
    expected = []
    for doc_id, text in fetch(sample_dir, "SELECT doc_id, text FROM documents"):
        ids = np.array(
            [
                *get_batch_encoding().encode_ordinary(text),
                get_batch_encoding().eot_token,
            ],
            SHORT_ID,
        )
        expected += [
            (doc_id, start, ids[start : start + 4_096].tobytes())
            for start in range(0, len(ids), 4_096)
        ]
    packed = length_bucket_batches(spark, sample_dir).collect()
    assert sorted(
        (row.doc_id, row.token_start, row.token_ids) for row in packed
    ) == sorted(expected)
    histogram = Counter(len(ids) // SHORT_ID.itemsize for *_, ids in expected)
    assert sum(row.padded_length for row in packed) == count_padded_tokens(
        histogram, optimal_bucket_lengths(histogram, 16)
    )
    assert len({(row.batch_id, row.slot) for row in packed}) == len(packed)
    assert all((row.slot + 1) * row.padded_length <= 65_536 for row in packed)


def test_handles_empty_input_and_rejects_budget_below_max_length(spark):
    assert pack(make_token_counts_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_length"):
        pack(make_token_counts_df(spark, []), max_length=100, batch_tokens=99)

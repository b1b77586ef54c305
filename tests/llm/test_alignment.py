"""Test token alignment and its bitmap index against full-text tokenization by both libraries and reference counts."""

import hashlib
import os
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pointlab.llm.alignment import Aligner, align_tokens
from pointlab.llm.bitmaps import MEMBER_BITS, Bitmaps
from pointlab.llm.pair_index import SCORES, PairIndex
from pointlab.llm.queries import PIECE_FILE, TOKENIZER_FILE, tokenizer_alignment
from pointlab.llm.tasks import read_tokenizer_file
from pointlab.operators.joins import BROADCAST_LIMIT_SETTING
from pointlab.workspace import create_small_df
from tests.compare import assert_same_rows, fetch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    documents,
    collect_by_doc_id,
    generate_text,
)

WHITESPACE_TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from([*"    \n\r\xa0 　 \x85\x1c«—あab.;{'s", "<s>", "<0x41>"]),
    max_size=25,
).map("".join)
MEMBER_COUNTS_STRATEGY = strategies.dictionaries(
    strategies.tuples(
        strategies.integers(0, 5),
        strategies.integers(0, 40) | strategies.integers(0, 2**15 - 1),
    ),
    strategies.integers(1, 9) | strategies.integers(1, 2**31 - 1),
)


@cache
def load_reference_tokenizers():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)
    )


@cache
def aligner():
    return Aligner(read_tokenizer_file(TOKENIZER_FILE), read_tokenizer_file(PIECE_FILE))


def reference_groups(text):
    """Return the token IDs from tokenizers A and B for each alignment group."""
    tokenizer, processor = load_reference_tokenizers()
    if not text:
        return []
    a_encoding = tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = processor.encode(text)
    pieces = [
        (processor.is_byte(token_id), processor.id_to_piece(token_id))
        for token_id in b_ids
    ]
    b_bytes = [
        bytes([int(piece[1:-1], 16)]) if is_byte else piece.replace("▁", " ").encode()
        for is_byte, piece in pieces
    ]
    if b"".join(b_bytes) != f" {text}".encode():
        return []
    a_ends, b_ends = (
        {end: n for n, end in enumerate(accumulate(map(len, tokens)), 1)}
        for tokens in (a_encoding.tokens, b_bytes)
    )
    a_ids = a_encoding.ids
    boundaries = [
        (0, 0),
        *((a_ends[end], b_ends[end]) for end in a_ends if end in b_ends),
    ]
    return [
        (a_ids[i:next_i], b_ids[j:next_j])
        for (i, j), (next_i, next_j) in pairwise(boundaries)
    ]


def reference_alignment(text):
    """Return the expected values of the columns that `align_tokens` adds."""
    groups = reference_groups(text)
    serialized_groups = ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )
    links = sorted(
        (*pair, n) for pair, n in Counter((a[-1], b[-1]) for a, b in groups).items()
    )
    return (
        sum(len(a) for a, _ in groups),
        sum(len(b) for _, b in groups),
        len(groups),
        serialized_groups,
        links,
    )


def reference_index(texts):
    """Return the expected `pair_counts` rows, and each text's alignment followed by its scores."""
    alignments = [reference_alignment(text) for text in texts]
    n_links = Counter()
    n_docs = Counter()
    max_links = Counter()
    for a, b, n in (link for *_, links in alignments for link in links):
        n_links[a, b] += n
        n_docs[a, b] += 1
        max_links[b] = max(max_links[b], n_links[a, b])
    weights = {
        pair: np.array([1, n == max_links[pair[1]], n, n_docs[pair]])
        for pair, n in n_links.items()
    }
    scores = [
        sum((n * weights[a, b] for a, b, n in links), np.zeros(4, int)).tolist()
        for *_, links in alignments
    ]
    pairs = [
        (a, b, n_docs[a, b], n, n == max_links[b]) for (a, b), n in n_links.items()
    ]
    return pairs, [
        (*alignment[:-1], *doc_scores)
        for alignment, doc_scores in zip(alignments, scores)
    ]


def decode_bitmap_counts(bitmaps):
    counts = Counter()
    for bitmap_id, member, weight in np.array(bitmaps.postings()).T.tolist():
        counts[bitmap_id, member] += weight
    return counts


@settings(max_examples=500, deadline=None)
@given(
    strategies.lists(
        EDGE_CASE_TEXT_STRATEGY | WHITESPACE_TEXT_STRATEGY, min_size=1, max_size=5
    )
)
def test_per_word_alignment_matches_full_text_alignment(texts):
    *columns, links = (
        column.to_pylist() for column in aligner().align(pa.array(texts))
    )
    links = [[tuple(link.values()) for link in doc_links] for doc_links in links]
    assert list(zip(*columns, links)) == [reference_alignment(text) for text in texts]


@given(MEMBER_COUNTS_STRATEGY)
def test_merging_bitmap_fragments_preserves_members_and_counts(counts):
    bitmap_ids, members, values = (
        np.array([(*key, n) for key, n in counts.items()], np.int64).reshape(-1, 3).T
    )
    fragments = Bitmaps.of(3 * bitmap_ids + members % 3, members, values, 18).to_arrow()
    merged = Bitmaps.from_arrow(fragments).united(np.arange(18) // 3)
    assert (
        decode_bitmap_counts(merged) == counts
        and merged.to_arrow() == Bitmaps.of(bitmap_ids, members, values, 6).to_arrow()
    )
    assert merged.n_members().tolist() == [
        (bitmap_ids == bitmap_id).sum() for bitmap_id in range(6)
    ]
    assert merged.totals().tolist() == [
        values[bitmap_ids == bitmap_id].sum() for bitmap_id in range(6)
    ]


def test_full_bitmap_uses_two_bits_per_member():
    members = np.arange(1 << MEMBER_BITS)
    assert (
        len(Bitmaps.of(0 * members, members, 0 * members + 1, 1).to_arrow()[0].as_py())
        == len(members) // 4
    )


@pytest.mark.parametrize("broadcast_limit", [0, 2**25])
def test_index_handles_edge_case_duplicate_and_long_documents(
    spark, configure, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    # Use tiny Arrow batches to split every bitmap into several fragments.
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    texts = [
        *EDGE_CASE_TEXTS,
        "has a ▁ mark",
        " ",
        "字" * 30_000,
        generate_text(60_000),
        *(generate_text(30, n) for n in range(20)),
    ]
    docs = documents(spark, texts)
    index = PairIndex.build(
        align_tokens(docs.union(docs.filter("doc_id = 3")), TOKENIZER_FILE, PIECE_FILE)
    )
    pairs, rows = reference_index([*texts, texts[3]])
    assert rows[0] == rows[1] == rows[len(EDGE_CASE_TEXTS)] == (0, 0, 0, "", 0, 0, 0, 0)
    scored_df = index.scored_documents()
    expected = [(doc_id, *row) for doc_id, row in zip([*range(len(texts)), 3], rows)]
    assert_same_rows(
        scored_df.select("doc_id", "n_a", "n_b", "n_groups", "groups", *SCORES),
        expected,
    )
    assert_same_rows(index.pair_counts(), pairs)
    assert (
        index.postings.groupBy("block", "a_id", "b_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    assert (
        set(collect_by_doc_id(scored_df, "number")) == {"mine"}
        and scored_df.columns.count("n_links") == 1
    )


def test_saved_index_finds_documents_by_token_pairs(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "the the the",
        "the the the",
        generate_text(20_000),
        *(generate_text(30, n) for n in range(20)),
    ]
    links = [
        {(a_id, b_id): n for a_id, b_id, n in reference_alignment(text)[-1]}
        for text in texts
    ]
    query_pairs = sorted(set().union(*links))[::3]
    PairIndex.build(
        align_tokens(documents(spark, texts), TOKENIZER_FILE, PIECE_FILE)
    ).save(str(tmp_path / "index"))
    index = PairIndex.load(spark, str(tmp_path / "index"))

    pairs_df = create_small_df(
        spark, [*query_pairs, query_pairs[0], (None, 1), (-1, -1)], "a_id INT, b_id INT"
    )
    matches = (
        [doc_links[pair] for pair in query_pairs if pair in doc_links]
        for doc_links in links
    )
    expected = [
        (doc_id, len(counts), sum(counts))
        for doc_id, counts in enumerate(matches)
        if counts
    ]
    assert_same_rows(
        index.documents_linking(pairs_df).select("doc_id", "n_pairs", "n_matches"),
        expected,
    )
    assert index.documents_linking(pairs_df.limit(0)).isEmpty()


def test_tied_pairs_both_count_as_best(spark):
    # Tokenizer B ends both numbers with the same digit token, while tokenizer A has one token per number.
    index = PairIndex.build(
        align_tokens(documents(spark, ["10", "20"]), TOKENIZER_FILE, PIECE_FILE)
    )
    assert collect_by_doc_id(index.scored_documents(), "n_best") == [1, 1]
    assert index.pair_counts().select("b_id").distinct().count() == 1


def test_pair_in_every_document_is_split_across_blocks(spark):
    docs = spark.range(80_000, numPartitions=1).withColumn("text", lit("the the the"))
    index = PairIndex.build(align_tokens(docs, TOKENIZER_FILE, PIECE_FILE))
    assert index.postings.count() == 3
    assert_same_rows(
        index.scored_documents().groupBy(*SCORES).count(),
        [(3, 3, 720_000, 240_000, 80_000)],
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_index_handles_corpus_without_tokens(spark, texts):
    index = PairIndex.build(
        align_tokens(documents(spark, texts), PIECE_FILE, TOKENIZER_FILE)
    )
    assert (
        collect_by_doc_id(index.scored_documents(), "n_links") == [0] * len(texts)
        and index.pair_counts().isEmpty()
    )


def test_alignment_query_matches_reference(spark, sample_dir):
    ids, texts = zip(*fetch(sample_dir, "SELECT doc_id, text FROM documents"))
    expected = [
        (
            doc_id,
            n_a,
            n_b,
            n_groups,
            *scores,
            groups and hashlib.sha256(groups.encode()).hexdigest(),
            doc_count_sum,
        )
        for doc_id, (n_a, n_b, n_groups, groups, *scores, doc_count_sum) in zip(
            ids, reference_index(texts)[1]
        )
    ]
    assert_same_rows(tokenizer_alignment(spark, sample_dir), expected)

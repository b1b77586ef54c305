"""Token IDs and counts match those the tokenizer libraries produce for whole texts."""

import base64
import hashlib
import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from pointlab.llm import queries, token_counts
from pointlab.llm.bpe import (
    PACKED_ID,
    SHORT_ID,
    SPLIT_PATTERN,
    decode,
    encode,
    encode_by_words,
    segments,
)
from pointlab.llm.pretokens import LengthTable, PreTokenizer
from pointlab.llm.queries import RANK_FILE, TOKENIZER_FILE
from pointlab.llm.tasks import read_tokenizer_file
from pointlab.llm.token_counts import count_tokens, build_length_table
from pointlab.workspace import create_small_df
from tests.compare import assert_same_rows, fetch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    documents,
    collect_by_doc_id,
    generate_text,
)

LONG_TEXTS = [generate_text(200_000), "字数，" * 30_000, "ab" * 70_000 + "'s"]
thorough_settings = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def encoding():
    lines = map(bytes.split, read_tokenizer_file(RANK_FILE).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def splitter():
    return PreTokenizer(read_tokenizer_file(TOKENIZER_FILE))


def reference_token_count(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@thorough_settings
@given(EDGE_CASE_TEXT_STRATEGY)
def test_splitting_at_safe_boundaries_preserves_token_ids(encoding, text):
    ids = [
        token_id
        for segment in segments(text, 1)
        for token_id in encoding.encode_ordinary(segment)
    ]
    assert ids == encoding.encode_ordinary(text)


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, encoding):
    texts = EDGE_CASE_TEXTS + LONG_TEXTS
    rows = sorted(
        decode(encode(documents(spark, texts), RANK_FILE), RANK_FILE).collect()
    )
    assert [row.token_ids for row in rows] == [
        encoding.encode_ordinary(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    assert {row.Score for row in rows} == {"mine"}


@pytest.mark.parametrize("id_type", [SHORT_ID, PACKED_ID])
def test_encode_by_words_matches_whole_text_encoding(spark, encoding, id_type):
    rng = random.Random(0)
    fragments = [*"     \n\r\t\xa0\u2003\u3000\x85\x1c\x7f«—あab1.'s", "'ll", " the"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    texts = [*EDGE_CASE_TEXTS, " ", "the", *random_texts, *LONG_TEXTS]
    actual = collect_by_doc_id(
        encode_by_words(documents(spark, texts), RANK_FILE, id_type=id_type),
        "token_ids",
    )
    assert actual == [
        np.array(encoding.encode_ordinary(text or ""), id_type).tobytes()
        for text in texts
    ]


def test_trailing_spaces_do_not_merge_across_documents(spark, tmp_path):
    # Synthetic vocabulary: every single byte, plus one token for two spaces.
    tokens = [*(bytes([byte]) for byte in range(256)), b"  "]
    (tmp_path / "ranks").write_bytes(
        b"\n".join(
            b"%b %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    docs = create_small_df(
        spark, enumerate(["a  ", "b ", " ", "c"]), "doc_id BIGINT, text STRING"
    ).coalesce(1)
    actual = collect_by_doc_id(
        encode_by_words(docs, str(tmp_path / "ranks")), "token_ids"
    )
    assert [np.frombuffer(ids, PACKED_ID).tolist() for ids in actual] == [
        [97, 256],
        [98, 32],
        [32],
        [99],
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_encode_by_words_handles_empty_and_null_input(spark, texts):
    assert collect_by_doc_id(
        encode_by_words(documents(spark, texts), RANK_FILE), "token_ids"
    ) == [b""] * len(texts)


def test_round_trip_preserves_long_whitespace_and_replaces_invalid_utf8(spark):
    # The second text is deliberately corrupt: its middle byte is invalid UTF-8.
    texts = spark.sql(
        "SELECT explode(array(repeat(' ', 2000000) || 'x', string(X'61FF62'))) AS text"
    )
    rows = (
        decode(encode(texts, RANK_FILE, packed=True), RANK_FILE)
        .select("decoded")
        .collect()
    )
    assert [row.decoded for row in rows] == [b" " * 2_000_000 + b"x", "a�b".encode()]


def test_decode_returns_raw_bytes_or_null(spark, encoding):
    partial_utf8_id = encoding.encode_single_token(b"\xf0")
    sequences = [[partial_utf8_id], [], None, [1, None], [-1], [10**6]]
    encoded_df = create_small_df(
        spark, enumerate(sequences), "doc_id BIGINT, token_ids ARRAY<INT>"
    ).coalesce(1)
    assert collect_by_doc_id(decode(encoded_df, RANK_FILE), "decoded") == [
        b"\xf0",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_round_trip_query(spark, sample_dir, encoding):
    def compute_count_and_digests(text):
        ids = encoding.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text in fetch(sample_dir, "SELECT doc_id, text FROM documents")
    ]
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)


@thorough_settings
@given(strategies.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_pretokens_match_reference_tokenizer(tokenizer, splitter, texts):
    pretokens, offsets, special_counts = splitter.split(pa.array(texts))
    reference_split = tokenizer.pre_tokenizer.pre_tokenize_str
    for text, start, end, n_special in zip(texts, offsets, offsets[1:], special_counts):
        parts = text.split("<|endoftext|>")
        expected = [
            part[a:b].encode() for part in parts for _, (a, b) in reference_split(part)
        ]
        assert (pretokens[start:end].to_pylist(), n_special) == (
            expected,
            len(parts) - 1,
        )


def test_length_table_returns_only_exact_matches():
    known = [
        b"a",
        b"a\0",
        b"fifteen bytes!!",
        *(f" {number}".encode() for number in range(5_000)),
    ]
    lengths = np.arange(len(known)) % 15 + 1
    table = LengthTable.of(pa.array(known), lengths)
    unknown = [b"a\0\0", b"fifteen bytes!!!", b"fifteen bytes!?", b" 5000"]
    assert table.look_up(pa.array(known + unknown)).tolist() == [*lengths, 0, 0, 0, 0]


@pytest.mark.parametrize("entries", [0, 50])
def test_token_counts_are_exact_regardless_of_length_table_size(
    spark, tokenizer, monkeypatch, entries
):
    monkeypatch.setattr(token_counts, "CACHE_ENTRIES", 10)
    docs = documents(spark, texts := EDGE_CASE_TEXTS + LONG_TEXTS)
    length_table = build_length_table(docs, TOKENIZER_FILE, entries=entries)
    assert np.count_nonzero(length_table.lengths) == entries
    assert bool(length_table.look_up(pa.array([b" ka"]))[0]) == bool(entries)
    counts_df = count_tokens(docs, TOKENIZER_FILE, frequent=length_table)
    assert collect_by_doc_id(counts_df, "n_tokens") == [
        reference_token_count(tokenizer, text) for text in texts
    ]


def test_count_tokens_evaluates_udf_once_without_shuffle(spark, capsys):
    count_tokens(documents(spark, EDGE_CASE_TEXTS), TOKENIZER_FILE).filter(
        "n_tokens > 1"
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_token_counts_query(spark, sample_dir, tokenizer):
    rows = fetch(sample_dir, "SELECT doc_id, text FROM documents")
    expected = [
        (
            doc_id,
            len(text.encode()),
            n := reference_token_count(tokenizer, text),
            n > 1_024,
        )
        for doc_id, text in rows
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)


def test_rejects_unsupported_pretokenizer():
    with pytest.raises(ValueError, match="plain byte-level"):
        PreTokenizer(read_tokenizer_file("word_bpe_49k.json"))


def test_empty_tables(spark):
    assert decode(encode(documents(spark, []), RANK_FILE), RANK_FILE).collect() == []
    assert count_tokens(documents(spark, []), TOKENIZER_FILE).collect() == []

"""Test periodic run detection against a brute-force reference implementation."""

import hashlib
import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from pointlab.llm import ntt, periodic_runs
from pointlab.llm.periodic_runs import collapse_runs, cut_runs, find_runs
from pointlab.llm.queries import read_corpus, digest_periodic_runs
from tests.compare import assert_same_rows, fetch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
)

# Sequences over a small alphabet, with overlapping and nested repetitions.
NESTED_SEQUENCES = strategies.recursive(
    strategies.lists(strategies.integers(0, 2), max_size=4),
    lambda inner: strategies.builds(
        lambda a, n, b: (a * n + b)[:400], inner, strategies.integers(1, 12), inner
    ),
    max_leaves=8,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(words, min_repeats=4, min_words=6):
    """Find (start, length, period) runs by checking every period at every word position."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = symbols[period:] == symbols[:-period]
        start = 0
        if matches.sum() < (min_repeats - 1) * period:
            continue
        for is_match, group in groupby(matches.tolist()):
            size = len(list(group))
            if is_match and size + period >= max(min_words, min_repeats * period):
                periods.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapsed_text(words, runs):
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return " ".join(
        word for index, word in enumerate(words) if index not in dropped_indices
    )


def reference_digests(words):
    """Return the expected `digest_periodic_runs` row without the document ID."""
    runs = reference_runs(words)
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    texts = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ), reference_collapsed_text(words, runs)
    longest_run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2])
        if longest_run
        else (None,) * 4
    )
    return (
        len(runs),
        *longest_run_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def detect_runs(sequences, min_repeats=4, min_words=6):
    symbols = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.int64
    )
    runs = find_runs(
        symbols,
        np.array([len(sequence) for sequence in sequences], np.int64),
        min_repeats,
        min_words,
    )
    return [
        (start, end - start, period) for start, end, period in np.array(runs).T.tolist()
    ]


@pytest.mark.parametrize(("prime", "root"), ntt.PRIMES)
@pytest.mark.parametrize("length", [1, 2, 16, 2_048])
def test_ntt_computes_exact_sums_of_squared_differences(prime, root, length):
    words = np.random.default_rng(length).integers(0, 2**30, (3 * length, 2))
    blocks, windows = words[:length], words[length:]
    sums = ntt.squared_differences(blocks, windows, prime, root)
    for shift in {0, 1, length // 2, length}:
        expected = ((blocks - windows[shift : shift + length]).astype(object) ** 2).sum(
            axis=0
        ) % prime
        assert sums[shift].tolist() == expected.tolist()


@pytest.mark.parametrize(("prime", "root"), ntt.PRIMES)
def test_primes_support_max_ntt_size_without_int64_overflow(prime, root):
    assert (
        pow(root, (prime - 1) // 2, prime) == prime - 1
        and (prime - 1) % ntt.MAX_SIZE == 0
    )
    assert (2**31 + ntt.MAX_SIZE.bit_length() * prime) * (prime // 2) < 2**63


def test_sum_divisible_by_one_prime_is_not_a_match():
    prime = ntt.PRIMES[0][0]
    assert ntt.occurrences(
        np.array([[0]]), np.array([[prime], [0]])
    ).ravel().tolist() == [False, True]


@settings(max_examples=400, deadline=None)
@given(
    strategies.lists(NESTED_SEQUENCES, max_size=4),
    strategies.integers(3, 6),
    strategies.integers(1, 30),
)
def test_runs_match_brute_force(sequences, min_repeats, min_words):
    offsets = np.cumsum([0, *map(len, sequences)]).tolist()
    expected = [
        (offset + start, length, period)
        for offset, sequence in zip(offsets, sequences)
        for start, length, period in reference_runs(sequence, min_repeats, min_words)
    ]
    assert detect_runs(sequences, min_repeats, min_words) == expected


@pytest.mark.parametrize("seed", range(40))
def test_detects_long_period_with_nested_repetitions(seed):
    rng = random.Random(seed)
    pattern = rng.choice([[0], [0, 1], [0, 0, 1]]) * rng.randint(6, 70) + rng.choice(
        [[2], [1], [0, 2]]
    )
    sequence = (
        [0] * rng.randint(0, 90)
        + (pattern * 6)[rng.randrange(len(pattern)) :][: 4 * len(pattern)]
        + [0] * seed
    )
    assert detect_runs([sequence]) == reference_runs(sequence)


def test_comparisons_scale_linearly_for_single_repeated_word(monkeypatch):
    match_counts = []
    count_matching = periodic_runs._count_matching
    comparisons_per_word = []
    monkeypatch.setattr(
        periodic_runs,
        "_count_matching",
        lambda *args: match_counts.append(count_matching(*args)) or match_counts[-1],
    )
    for n_words in 3_000, 300_000:
        match_counts.clear()
        assert detect_runs([[7] * n_words]) == [(0, n_words, 1)]
        comparisons_per_word.append(
            sum(counts.sum() for counts in match_counts) / n_words
        )
    assert comparisons_per_word[1] < 1.01 * comparisons_per_word[0]


def test_collapses_repeated_words_and_phrases(spark):
    text = "so\tno no no no no no\n go on go on go on go on go home Go go go go go"
    row = collapse_runs(documents(spark, [text])).first()
    assert (row.n_words, [tuple(run) for run in row.runs]) == (
        22,
        [(1, 6, 1), (7, 9, 2)],
    )
    assert row.collapsed == "so no go on home Go go go go go"


def test_edge_cases_and_long_text_match_reference(spark):
    long_text = f"{generate_text(3_000, 1)} {' '.join([generate_text(5_003, 2)] * 4)} {generate_text(500, 3)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "字\xa0 " * 6,
        "a a a",
        "a a a",
        "x " * 6 + "y " * 6,
        long_text,
    ]
    result_df = collapse_runs(documents(spark, texts))
    expected_runs = [reference_runs(split_words(text)) for text in texts]
    assert [
        list(map(tuple, doc_runs)) for doc_runs in collect_by_doc_id(result_df, "runs")
    ] == expected_runs and expected_runs[-1]
    assert collect_by_doc_id(result_df, "collapsed") == [
        reference_collapsed_text(split_words(text), doc_runs)
        for text, doc_runs in zip(texts, expected_runs)
    ]
    assert (
        set(collect_by_doc_id(result_df, "block")) == {"mine"}
        and result_df.columns.count("runs") == 1
    )
    expected = [
        (doc_id, *reference_digests(split_words(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(digest_periodic_runs(documents(spark, texts)), expected)


def test_handles_empty_input_and_rejects_min_repeats_below_three(spark):
    assert digest_periodic_runs(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="three times"):
        collapse_runs(documents(spark, []), min_repeats=2)


def test_sample_corpus_digests_match_reference_without_shuffle(
    spark, sample_dir, capsys
):
    rows = fetch(sample_dir, "SELECT doc_id, text FROM documents")
    expected = [
        (doc_id, *reference_digests(split_words(text))) for doc_id, text in rows
    ]
    assert_same_rows(digest_periodic_runs(read_corpus(spark, sample_dir)), expected)
    digest_periodic_runs(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_cut_runs_preserves_whitespace_and_matches_collapsed_words(spark):
    # Synthetic repetitions: at the end of a text, across lines, and nested.
    expected_by_text = {
        "  Title\n\n" + "ha " * 9: "  Title\n\nha ",
        "Start:\n" + "\tsame 字\r\n" * 5 + "\nEnd": "Start:\n\tsame 字\r\n\nEnd",
        ("x " * 6 + "y\n") * 4: "x y\n",
        "a b " * 100_000 + "c": "a b c",
    }
    texts = [
        *expected_by_text,
        *expected_by_text,
        *EDGE_CASE_TEXTS,
        generate_text(5_000),
    ]
    rows = sorted(
        cut_runs(collapse_runs(documents(spark, texts))).collect(),
        key=lambda row: row.doc_id,
    )
    assert [row.shortened for row in rows[: 2 * len(expected_by_text)]] == 2 * list(
        expected_by_text.values()
    )
    for row in rows:
        assert " ".join(split_words(row.shortened)) == row.collapsed
        assert row.n_cut == row.n_words - len(split_words(row.shortened))
        assert row.runs or row.shortened == (row.text or "")
    assert (
        cut_runs(documents(spark, [None, ""])).select("shortened", "n_cut").collect()
        == [("", 0)] * 2
    )
    assert cut_runs(documents(spark, [])).isEmpty()

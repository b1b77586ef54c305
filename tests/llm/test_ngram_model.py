"""Test Elias-Fano sequences against NumPy arrays and the sharded n-gram model against a dict-based reference."""

import math
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from pointlab.llm import ngram_scoring, queries
from pointlab.llm.array_files import compressed, decompress_arrays
from pointlab.llm.elias_fano import EliasFano
from pointlab.llm.ngram_model import NgramModel, train_model
from pointlab.llm.ngram_scoring import score_texts
from pointlab.llm.ngram_trie import PROBABILITIES, quantise
from pointlab.llm.queries_sql import UNIGRAM_SCORES
from pointlab.workspace import create_small_df
from tests.compare import assert_same_rows, connect
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


class ReferenceNgramModel:
    """Reference model using interpolated absolute discounting, with the same weight quantisation as the tries."""

    def __init__(self, texts, order):
        self.order, self.grams = order, Counter()
        for text in texts:
            self.grams.update(
                ngram for ngrams in self.grams_by_token(text) for ngram in ngrams
            )
        self.totals, self.n_children = Counter(), Counter(
            ngram[:-1] for ngram in self.grams
        )
        for ngram, count in self.grams.items():
            self.totals[ngram[:-1]] += count

    def grams_by_token(self, text):
        tokens = (
            "start",
            *re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()),
            "end",
        )
        ends = range(2, len(tokens) + 1)
        return [
            [tokens[end - n : end] for n in range(1, min(self.order, end) + 1)]
            for end in ends
        ]

    def score(self, text):
        n_known, base_score, score = 0, 0.0, 0.0
        for unigram, *higher_order_ngrams in (
            token_ngrams := self.grams_by_token(text)
        ):
            n_known += unigram in self.grams
            probability = (self.grams[unigram] + 0.5) / (
                self.totals[()] + 0.5 * (self.n_children[()] + 1)
            )
            base_score += math.log10(probability)
            for ngram in higher_order_ngrams:
                if context_count := self.totals[ngram[:-1]]:
                    discounted_prob = (
                        quantize_probability((self.grams[ngram] - 0.75) / context_count)
                        if ngram in self.grams
                        else 0
                    )
                    probability = (
                        discounted_prob
                        + quantize_probability(
                            0.75 * self.n_children[ngram[:-1]] / context_count
                        )
                        * probability
                    )
            score += math.log10(min(probability, 1))
        return len(token_ngrams), n_known, base_score, score


def quantize_probability(probability):
    return 10 ** -((round(64 * math.sqrt(-math.log10(probability))) / 64) ** 2)


@pytest.mark.parametrize(
    ("length", "largest_gap"), [(1, 1), (1, 2**60), (500, 2), (3_000, 50), (200, 2**50)]
)
def test_elias_fano_access_and_successor(length, largest_gap):
    rng = np.random.default_rng(length)
    values = np.cumsum(
        rng.integers(0, largest_gap, length) * (rng.random(length) < 0.7)
    )
    encoded = EliasFano.encode(values)
    sequence = EliasFano(encoded)
    assert np.array_equal(sequence.take(np.arange(len(sequence))), values)
    targets = np.concatenate(
        [values, values + 1, np.maximum(values - 1, 0), [0, 2**62]]
    )
    indices, is_equal = sequence.successor(targets, 0, length)
    assert np.array_equal(indices, np.searchsorted(values, targets))
    assert np.array_equal(is_equal, np.isin(targets, values))
    starts, ends = np.sort(rng.integers(0, length + 1, (2, len(targets))), axis=0)
    indices, is_equal = sequence.successor(targets, starts, ends)
    assert np.array_equal(indices, np.searchsorted(values, targets).clip(starts, ends))
    assert is_equal.tolist() == [
        target in values[start:end] for target, start, end in zip(targets, starts, ends)
    ]
    assert (
        64 * len(encoded)
        <= length * (2.1 + math.log2(max(values[-1] / length, 1))) + 512
    )


def test_probability_quantisation_error_is_bounded():
    probabilities = 10 ** -np.linspace(0, 12, 5_000)
    assert (
        np.abs(np.log10(PROBABILITIES[quantise(probabilities)] / probabilities)).max()
        < 0.06
    )


def test_array_compression_round_trip():
    arrays = [
        np.array([], int),
        np.zeros(3, np.uint8),
        np.arange(70_000)[::7],
        np.array([2**63 - 1, 0]),
    ]
    assert [array.tolist() for array in decompress_arrays(compressed(*arrays))] == [
        array.tolist() for array in arrays
    ]


@pytest.mark.parametrize(
    ("order", "shard_tokens", "ranked_words"),
    [(2, 10**6, 10**6), (3, 600, 40), (4, 1_500, 0)],
)
def test_scores_are_independent_of_sharding_hot_contexts_and_word_ranks(
    spark, monkeypatch, order, shard_tokens, ranked_words
):
    monkeypatch.setattr(ngram_scoring, "BLOCK_BYTES", 9_000)
    rng = random.Random(0)

    def generate_skewed_text(seed):
        return " ".join(
            rng.choice([word, word, f"of the same {word}"])
            for word in generate_text(40, seed).split()
        )

    train_texts = [
        *EDGE_CASE_TEXTS,
        *map(generate_skewed_text, range(100)),
        "of " * 300,
    ]
    eval_texts = [
        *train_texts[:30],
        *map(generate_skewed_text, range(90, 110)),
        "OF THE unseen of the",
        generate_text(20_000),
    ]
    model = train_model(
        documents(spark, train_texts),
        order=order,
        shard_tokens=shard_tokens,
        ranked_words=ranked_words,
    )
    reference_model = ReferenceNgramModel(train_texts, order)
    assert (model.n_tokens, model.n_types) == (
        reference_model.totals[()],
        reference_model.n_children[()],
    )
    scores_df = score_texts(documents(spark, eval_texts), NgramModel.load(model.folder))
    assert_same_rows(
        scores_df,
        [
            (doc_id, *reference_model.score(text))
            for doc_id, text in enumerate(eval_texts)
        ],
    )


def test_hot_context_is_balanced_across_shards(spark):
    texts = [
        " ".join(f"id = {row}-{number}" for number in range(50)) for row in range(80)
    ]
    model = train_model(documents(spark, texts), shard_tokens=1_500)
    shard_sizes = [
        path.stat().st_size
        for path in Path(model.folder.removeprefix("file:")).glob("trie-*")
    ]
    assert len(shard_sizes) == 9 and max(shard_sizes) < 1.3 * min(shard_sizes)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    untrained_model = train_model(documents(spark, []))
    docs_df = create_small_df(
        spark, [(None, "a b"), (1, None), (1, None)], "doc_id BIGINT, text STRING"
    )
    assert_same_rows(
        score_texts(docs_df, untrained_model),
        [(None, 3, 0, 0.0, 0.0), (1, 1, 0, 0.0, 0.0), (1, 1, 0, 0.0, 0.0)],
    )
    assert score_texts(documents(spark, []), untrained_model).collect() == []


def test_unigram_baseline_matches_sql_and_model_outperforms_it_on_held_out_texts(
    spark, sample_dir
):
    rows = queries.ngram_scores(spark, sample_dir).collect()
    connection = connect(sample_dir)
    doc_ids = [
        doc_id
        for (doc_id,) in connection.sql(
            "SELECT DISTINCT doc_id FROM documents"
        ).fetchall()
    ]
    connection.register(
        "folds",
        pa.table(
            {
                "doc_id": doc_ids,
                "held_out": [zlib.crc32(b"%d" % n) % 5 == 1 for n in doc_ids],
            }
        ),
    )
    assert_same_rows(
        [row[:-2] for row in rows], connection.sql(UNIGRAM_SCORES).fetchall()
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
    assert all(row.score_per_token == row.score / row.n_tokens for row in rows)


def test_training_saves_to_given_path_removes_temp_files_and_rejects_overwrite(
    spark, tmp_path, own_shared_folder
):
    docs_df = documents(spark, ["a b c", "a b"])
    path = str(tmp_path / "model")
    train_model(docs_df, path)
    assert not any(file.is_file() for file in own_shared_folder.rglob("*"))
    assert_same_rows(
        score_texts(docs_df, NgramModel.load(path)).select("doc_id", "n_known"),
        [(0, 4), (1, 3)],
    )
    with pytest.raises(FileExistsError):
        train_model(docs_df, path)

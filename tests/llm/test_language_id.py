"""Tests for language identification: supervised training, full-text inference and edge cases."""

import zlib

import numpy as np
import pytest

from pointlab.llm import queries
from pointlab.llm.byte_cnn import (
    EMBEDDING,
    FILTERS_PER_WIDTH,
    PADDING,
    STRIDE,
    WIDTHS,
    WINDOW,
    Network,
    train,
)
from pointlab.llm.language_id import (
    identify_language,
    keep_identified,
    train_identifier,
)
from pointlab.workspace import create_small_df
from tests.builders import write_parquet
from tests.llm.corpus import (
    documents,
    collect_by_doc_id,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = {"aa": "ka lo mi ren tu", "bb": "sch ung ei ber zu", "cc": "ça é oux que è"}
LABELLED_TEXT_SCHEMA = "text STRING, lang STRING"


def text_in(language, n_words=60, seed=99):
    return generate_text(n_words, seed, SYLLABLES[language])


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (text_in(language, 80, seed), language)
        for language in SYLLABLES
        for seed in range(12)
    ]
    invalid_rows = [(None, "aa"), ("", "bb"), ("12345 !", "dd"), (text_in("aa"), None)]
    return with_conflicting_columns(
        create_small_df(spark, rows + invalid_rows + rows[:1] * 5, LABELLED_TEXT_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_identifier(labelled, steps=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(97, 123, (4, WINDOW), np.uint8)
    labels = np.array([0, 1, 2, 1])
    network = Network(
        *(
            weights.astype(np.float64)
            for weights in train(windows, labels, steps=1, seed=0)
        )
    )

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(4), labels]).mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        for index in np.argsort(-np.abs(gradient), axis=None)[:5]:
            baseline_loss = compute_loss()
            weights.flat[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient.flat[index], rel=1e-3
            )


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = queries.language_id(spark, sample_dir)
    assert (
        predictions_df.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,lang_pred:string,score:double>"
    )
    rows = predictions_df.join(
        queries.read_corpus(spark, sample_dir).drop("text"), "doc_id"
    ).collect()
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def reference_prediction(model, text):
    """Run a naive forward pass on each window and average the probabilities, weighted by letter count."""
    network = model.network
    text_bytes = text.encode().lower()
    weighted_probs = 0
    for start in range(0, len(text_bytes), STRIDE):
        embeddings = network.embedding.T[
            list(text_bytes[start : start + WINDOW].ljust(WINDOW, bytes([PADDING])))
        ]
        max_pooled = [
            max(
                weights[: width * EMBEDDING]
                @ embeddings[offset : offset + width].ravel()
                for offset in range(STRIDE)
            )
            for weights, width in zip(
                network.filters, np.repeat(WIDTHS, FILTERS_PER_WIDTH)
            )
        ]
        exp_logits = np.exp(
            np.maximum(max_pooled + network.filter_bias, 0).astype(float)
            @ network.output
            + network.output_bias
        )
        weighted_probs += (
            exp_logits
            / exp_logits.sum()
            * sum(
                chr(byte).isalpha() or byte >= 0x80
                for byte in text_bytes[start : start + STRIDE]
            )
        )
    return model.languages[weighted_probs.argmax()], pytest.approx(
        weighted_probs.max() / weighted_probs.sum(), rel=1e-4
    )


def test_query_matches_reference_forward_pass_and_ignores_held_out_labels(
    spark, tmp_path
):
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(-6, 24)
    }
    languages = {doc_id: list(SYLLABLES)[doc_id % 3] for doc_id in is_held_out}
    texts = {
        n: f"{text_in(language, 50, n)} 12 {text_in('aa', n % 7 * 4, n)}"
        for n, language in languages.items()
    }
    rows = [
        (n, text, "misleading" if is_held_out[n] else languages[n])
        for n, text in texts.items()
    ]
    write_parquet(
        tmp_path / "documents.parquet", f"doc_id BIGINT, {LABELLED_TEXT_SCHEMA}", rows
    )
    model = train_identifier(
        create_small_df(
            spark,
            [row[1:] for row in rows if not is_held_out[row[0]]],
            LABELLED_TEXT_SCHEMA,
        )
    )
    expected = [
        (n, is_held_out[n], *reference_prediction(model, text))
        for n, text in texts.items()
    ]
    assert (
        sorted(map(tuple, queries.language_id(spark, str(tmp_path)).collect()))
        == expected
    )


def test_handles_edge_cases_and_classifies_full_text(spark, model):
    mixed_language_text = text_in("aa", 2_000) + " " + text_in("bb", 250_000)
    texts = [
        None,
        "",
        "12 + 30 = 42 🙂",
        text_in("cc"),
        text_in("cc"),
        text_in("aa").upper(),
        mixed_language_text,
    ]
    predictions_df = identify_language(documents(spark, texts), model)
    assert model.languages == ("aa", "bb", "cc")
    assert collect_by_doc_id(predictions_df, "lang_pred") == [
        "und",
        "und",
        "und",
        "cc",
        "cc",
        "aa",
        "bb",
    ]
    assert collect_by_doc_id(predictions_df, "score")[:3] == [0, 0, 0]


def test_tie_resolves_to_first_language(spark, model):
    network = model.network
    uniform_model = model._replace(
        network=network._replace(
            output=0 * network.output, output_bias=0 * network.output_bias
        )
    )
    (row,) = identify_language(documents(spark, ["word"]), uniform_model).collect()
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(1 / 3))


def test_filter_drops_low_confidence_rows_and_keeps_others_unchanged(spark, model):
    bilingual_text = " ".join(
        text_in(language, 900)[:3_000] for language in ("aa", "bb")
    )
    trilingual_text = " ".join(
        text_in(language, 900).encode()[:3_000].decode(errors="ignore")
        for language in SYLLABLES
    )
    docs_df = documents(
        spark, [text_in("aa"), bilingual_text, trilingual_text, None, "404"]
    )
    assert (
        sorted(keep_identified(docs_df, model).collect())
        == docs_df.filter("doc_id < 2").collect()
    )


def test_single_noisy_label_does_not_outweigh_majority_language(spark):
    rows = [(text_in("aa", 200, seed), "aa" if seed else "stray") for seed in range(60)]
    model = train_identifier(
        create_small_df(spark, rows, LABELLED_TEXT_SCHEMA).coalesce(2),
        max_windows=300,
        steps=150,
    )
    (row,) = identify_language(documents(spark, [text_in("aa", 200)]), model).collect()
    assert (
        model.languages == ("aa", "stray") and row.lang_pred == "aa" and row.score > 0.8
    )


def test_training_sample_is_independent_of_partitioning(labelled):
    first_model, second_model = (
        train_identifier(labelled.repartition(n), max_windows=40, steps=3)
        for n in (1, 3)
    )
    assert all(
        np.array_equal(*weights)
        for weights in zip(first_model.network, second_model.network)
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_language(documents(spark, []), model).collect() == []
    untrained_model = train_identifier(create_small_df(spark, [], LABELLED_TEXT_SCHEMA))
    assert collect_by_doc_id(
        identify_language(documents(spark, ["words"]), untrained_model), "lang_pred"
    ) == ["und"]
    assert collect_by_doc_id(
        keep_identified(documents(spark, ["words", "404", None]), untrained_model),
        "text",
    ) == ["words"]

"""Test that each pipeline stage affects only the rows it targets. All credentials are fake."""

from collections import defaultdict

import numpy as np
import pytest

from corpus_pipeline import ARROW_BATCHES, STAGES, run
from pointlab.llm.bpe import SHORT_ID
from pointlab.workspace import create_small_df, materialize_parquet
from tests.builders import write_parquet
from tests.llm.corpus import (
    get_batch_encoding,
    make_private_key_cases,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def make_document(doc_id, text, lang="aa"):
    return doc_id, text, lang, None, text and len(text) or None


def decoded(sequences):
    """Decode token sequences into a mapping of document ID to text."""
    tokens_by_doc = defaultdict(list)
    for sequence in sorted(sequences, key=lambda row: row.piece):
        tokens_by_doc[sequence.doc_id] += np.frombuffer(
            sequence.token_ids, SHORT_ID
        ).tolist()
    return {
        doc_id: get_batch_encoding().decode(token_ids)
        for doc_id, token_ids in tokens_by_doc.items()
    }


@pytest.fixture(scope="module")
def clean():
    other_language_rows = [
        make_document(n, generate_text(150, n, "sch ung ei ber zu"), "bb")
        for n in range(10, 20)
    ]
    edge_case_rows = [
        make_document(20, generate_text(60_000, 20)),
        make_document(21, generate_text(90, 21), None),
        make_document(None, generate_text(90, 22)),
    ]
    return [
        *(make_document(n, generate_text(150, n)) for n in range(10)),
        *other_language_rows,
        *edge_case_rows,
    ]


def test_each_stage_produces_expected_rows(spark, clean):
    no_language_rows = [
        make_document(30, None),
        make_document(31, ""),
        make_document(32, "404 - 500 = ?"),
    ]
    duplicate_rows = [
        clean[0],
        make_document(40, clean[1][1]),
        make_document(41, clean[2][1] + " kalo"),
    ]
    secret_row = make_document(50, f"{generate_text(90, 50)} password=madeupmadeup")
    docs_df = with_conflicting_columns(
        create_small_df(
            spark,
            [*clean, *no_language_rows, *duplicate_rows, secret_row],
            DOCUMENTS_SCHEMA,
        )
    )

    stage_outputs = []
    for name, stage in STAGES:
        result_df = materialize_parquet(stage(spark, docs_df, "unused"), name)
        assert name == "packing" or result_df.dtypes == docs_df.dtypes
        stage_outputs.append(
            sorted((tuple(row)[:5] for row in result_df.collect()), key=repr)
        )
        docs_df = result_df

    identified, deduplicated, redacted, packed = stage_outputs
    assert identified == sorted([*clean, *duplicate_rows, secret_row], key=repr)
    assert deduplicated == sorted([*clean, secret_row], key=repr)
    assert redacted == sorted(
        [*clean, make_document(50, f"{generate_text(90, 50)} [REDACTED]")], key=repr
    )
    assert {row[0] for row in packed} == {row[0] for row in redacted}


@pytest.mark.parametrize("name", ["jaccard_join", "secret_scan", "packing"])
def test_downstream_stage_in_isolation_preserves_null_and_empty_texts(spark, name):
    rows = [
        make_document(0, None),
        make_document(1, ""),
        make_document(2, ""),
        (3, None, None, None, None),
        make_document(4, generate_text(40)),
    ]
    result = dict(STAGES)[name](
        spark, create_small_df(spark, rows, DOCUMENTS_SCHEMA), "unused"
    ).collect()
    if name == "packing":
        assert decoded(result) == {
            row[0]: f"{row[1] or ''}<|endoftext|>" for row in rows
        }
    else:
        assert sorted(result) == rows


def test_pipeline_outputs_filtered_redacted_texts_and_removes_intermediate_files(
    spark, clean, tmp_path, own_shared_folder
):
    key_cases = {
        n: (f"{generate_text(900, n)} ", *key_case)
        for n, key_case in enumerate(make_private_key_cases().values(), 50)
    }
    secret_rows = [
        make_document(n, prefix + text) for n, (prefix, text, _) in key_cases.items()
    ]
    dropped_rows = [make_document(30, None), make_document(40, clean[1][1])]
    write_parquet(
        tmp_path / "documents.parquet",
        DOCUMENTS_SCHEMA,
        [*clean, *dropped_rows, *secret_rows],
    )

    sequences = run(
        spark, str(tmp_path), output_path=str(tmp_path / "batches")
    ).collect()
    expected_texts = {row[0]: row[1] for row in clean} | {
        n: prefix + redacted for n, (prefix, _, redacted) in key_cases.items()
    }
    assert decoded(sequences) == {
        doc_id: f"{text}<|endoftext|>" for doc_id, text in expected_texts.items()
    }
    assert list((own_shared_folder / "pointlab").iterdir()) == []


def test_empty_corpus_returns_no_rows_and_restores_session_config(
    spark, configure, tmp_path
):
    configure(ARROW_BATCHES[0], "9m")
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    assert run(spark, str(tmp_path)).collect() == []
    assert spark.conf.get(ARROW_BATCHES[0]) == "9m"

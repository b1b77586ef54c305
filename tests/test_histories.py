"""Tests for loading and repairing JSON histories. All inputs are synthetic, including the malformed ones."""

import json
import random
import re

from pointlab.plans.histories import load_history_files, repair_history_files
from pointlab.queries.histories import (
    cluster_history_latest,
    cluster_history_load,
    cluster_history_repair,
)
from pointlab.sources import histories
from pointlab.sources.histories import BOUNDS, LISTS, load_histories
from tests.awkward_tables import history
from tests.builders import write_files, write_tables
from tests.compare import assert_same_rows, fetch

JSON_TOKEN = re.compile(r'"[^"]*"|[-0-9.]+|\S')
MUTATION_TOKENS = [
    *[
        "",
        "{",
        "}",
        "[",
        "]",
        ",",
        ":",
        "{}",
        "[]",
        "[1, 2]",
        "null",
        "true",
        "NaN",
        "/**/",
        "\f",
    ],
    *[
        "0",
        "-0",
        "1",
        "01",
        "+1",
        "1.",
        "1.0",
        "1e2",
        '""',
        '"0"',
        '"1"',
        '"01"',
        '"7"',
        '"label"',
        '"min_lat"',
    ],
]


def parse_cluster_rows_strictly(text):
    """Parse a history into cluster rows with Python's JSON parser, returning an empty list if it is invalid."""
    try:
        members = json.loads(text, object_pairs_hook=tuple, parse_constant=int)
        bounds = [dict(members)[name] for name in BOUNDS]
        iterations = [(key, dict(value)) for key, value in members if key not in BOUNDS]
        assert all(type(bound) is int for bound in bounds)
        assert len({int(key) for key, _ in iterations if key.isdigit()}) == len(
            iterations
        )
        rows = []
        for key, arrays in iterations:
            for name, data_type in LISTS.items():
                assert type(arrays[name]) is list and len(arrays[name]) == len(
                    set(arrays["label"])
                )
                assert {type(value) for value in arrays[name]} <= (
                    {int, float} if data_type == "DOUBLE" else {int}
                )
            for label, count, *geometry in zip(*(arrays[name] for name in LISTS)):
                rows.append((int(key), label, count, *map(float, geometry), *bounds))
        return rows
    except (AssertionError, KeyError, TypeError, ValueError):
        return []


def test_fuzzed_histories_load_only_if_valid(spark, tmp_path):
    rng = random.Random(11)
    valid_json = json.dumps(history({0: {0: (1.5, 2), 1: (3, 4)}, 1: {0: (5, 6)}}))
    mutated_texts = []
    for _ in range(8000):
        tokens = [*JSON_TOKEN.findall(valid_json), ""]
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randrange(len(tokens))
            tokens[start : start + rng.choice([0, 1, 1, 1, 3, 5])] = [
                rng.choice(MUTATION_TOKENS)
            ]
        mutated_texts.append(" ".join(tokens))
    expected = [
        (run_id, *row)
        for run_id, text in enumerate(mutated_texts)
        for row in parse_cluster_rows_strictly(text)
    ]
    assert len(expected) > 300
    assert_same_rows(
        cluster_history_load(
            spark, write_tables(tmp_path, cluster_histories=enumerate(mutated_texts))
        ),
        expected,
    )


def test_invalid_history_files_are_quarantined_and_can_be_repaired(spark, tmp_path):
    first_run = history({0: {0: (1, 2)}})
    second_run = history({0: {0: (1, 2)}, 1: {0: (3, 4)}}, max_lat=60)
    files = {
        "sound.json": [json.dumps(first_run, indent=2)],
        "appended.json": [
            json.dumps(first_run) + json.dumps(second_run),
            '{"0": {"label": [',
        ],
        "unbounded.json": [json.dumps({**first_run, "min_lat": '"}{'})],
    }
    source = write_files(tmp_path / "in", files)
    loaded_df = load_history_files(spark, source, str(tmp_path / "rejects"))
    assert_same_rows(
        loaded_df.drop("run_id"), [(0, 0, 3, 1.0, 2.0, 1.5, 2.0, -125, -67, 23, 50)]
    )
    rejects_df = spark.read.parquet(str(tmp_path / "rejects")).select(
        "file_name", "fault"
    )
    assert_same_rows(
        rejects_df,
        [("appended.json", "not_one_object"), ("unbounded.json", "bad_bounds")],
    )

    repaired_df = repair_history_files(spark, source, str(tmp_path / "out"))
    assert_same_rows(
        repaired_df.select(
            "file_name",
            "document_no",
            "n_iterations",
            "min_lat",
            "max_lat",
            "is_latest",
        ),
        [
            ("sound.json", 1, 1, 23, 50, True),
            ("appended.json", 1, 1, 23, 50, False),
            ("appended.json", 2, 2, 23, 60, True),
            ("unbounded.json", 1, 1, None, 50, True),
        ],
    )
    documents_path = str(tmp_path / "out/documents.parquet")
    lineage_df = spark.read.parquet(documents_path).select(
        "run_id", "file_name", "document_no"
    )
    reloaded_df = load_histories(spark, documents_path).join(lineage_df, "run_id")
    assert_same_rows(
        reloaded_df.select(
            "file_name", "document_no", "iteration", "label", "longitude", "max_lat"
        ),
        [
            ("sound.json", 1, 0, 0, 1.0, 50),
            ("appended.json", 1, 0, 0, 1.0, 50),
            ("appended.json", 2, 0, 0, 1.0, 60),
            ("appended.json", 2, 1, 0, 3.0, 60),
        ],
    )
    remainders_df = spark.read.parquet(str(tmp_path / "out/remainders.parquet")).drop(
        "run_id"
    )
    assert_same_rows(remainders_df, [("appended.json", '{"0": {"label": [\n')])


def test_valid_histories_skip_python_parsing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(histories, "_pieces", None)
    tables_dir = write_tables(
        tmp_path, cluster_histories=[(7, json.dumps(history({0: {0: (1, 2)}})))]
    )
    assert cluster_history_repair(spark, tables_dir).collect() == [
        (7, 1, 1, -125, -67, 23, 50, True)
    ]
    assert cluster_history_latest(spark, tables_dir).select(
        "run_id", "longitude"
    ).collect() == [(7, 1.0)]


def parse_leading_objects(text):
    """Yield the JSON objects at the start of the text by parsing each brace-balanced prefix."""
    start = depth = 0
    for end, character in enumerate(text, start=1):
        depth += {"{": 1, "}": -1}.get(character, 0)
        if character == "}" and depth == 0:
            try:
                yield json.loads(text[start:end])
            except ValueError:
                return
            start = end


def test_repair_matches_brute_force_parser(spark, data_dir):
    expected = []
    for run_id, text in fetch(
        data_dir, "SELECT run_id, coalesce(history_json, '') FROM cluster_histories"
    ):
        documents = list(parse_leading_objects(text))
        for document_no, document in enumerate(documents, start=1):
            bounds = [
                document[name] if isinstance(document.get(name), int) else None
                for name in BOUNDS
            ]
            expected.append(
                (
                    run_id,
                    document_no,
                    sum(map(str.isdigit, document)),
                    *bounds,
                    document_no == len(documents),
                )
            )
    assert_same_rows(cluster_history_repair(spark, data_dir), expected)


def test_loads_latest_run_per_file(spark, data_dir):
    expected = [
        (run_id, *row)
        for run_id, text in fetch(
            data_dir, "SELECT run_id, coalesce(history_json, '') FROM cluster_histories"
        )
        for latest_document in list(parse_leading_objects(text))[-1:]
        for row in parse_cluster_rows_strictly(json.dumps(latest_document))
    ]
    assert_same_rows(cluster_history_latest(spark, data_dir), expected)

"""A small dataset covering many edge cases. All data is synthetic, including the malformed text."""

import json
import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

from tests.builders import make_log_line, write_tables

NUMBER_FORMATS = [
    *[
        "+33.5",
        "3.35e1",
        "335E-1",
        "33.",
        ".5",
        "  33.5 ",
        "033.50",
        "95",
        "0",
        "-0.0",
        "0e5",
        "1e-999",
    ],
    *[
        "",
        " ",
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "33.5d",
        "0x21",
        "1_0",
        "33.5\t",
        "3 3",
        ".",
        "e5",
        "٣٣",
        "1\x85",
    ],
]
TYPICAL_MODELS = ["Acme X1", "Borealis Note 3", "Solo"]
MODELS = [
    *TYPICAL_MODELS,
    " Acme X1",
    "Acme ",
    "acme  X1",
    "Zölv Ü2",
    "",
    "  ",
    "\t",
    "\xa0",
    '"A B',
]
EDGE_CASE_POSITIONS = [
    *[
        (None, 10.0),
        (10.0, None),
        (nan, 10.0),
        (10.0, nan),
        (inf, 1.0),
        (1.0, -inf),
        (-999.0, -999.0),
        (90.001, 5.0),
    ],
    *[
        (0.0, 0.0),
        (-0.0, 12.0),
        (12.0, -0.0),
        (23.0, -125.0),
        (50.0, -67.0),
        (40.0, -100.0),
        (-40.0, 80.0),
    ],
    *[
        (90.0, 0.0),
        (90.0, 120.0),
        (89.995, -60.0),
        (89.99, 100.0),
        (-90.0, 45.0),
        (-89.5, -135.0),
    ],
    *[
        (-17.0, 180.0),
        (-17.0, -180.0),
        (-17.001, 179.995),
        (-17.002, -179.995),
        (-17.0, -179.978),
        (-17.3, 179.7),
    ],
]
TOWNS = [(35.4, -82.4), (44.2, -116.3), (46.0, -93.0), (29.5, -103.6), (33.0, -72.0)]


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    return write_tables(
        folder,
        device_status=_make_reports(rng),
        device_log_lines=_make_line_rows(rng, _make_device_logs(rng)),
        point_csv_lines=_make_line_rows(rng, _make_csv_files(rng)),
        point_tsv_lines=_make_line_rows(rng, _make_tsv_files(rng)),
        link_lines=_make_line_rows(rng, _make_link_files(rng)),
        geo_points=_points(rng),
        geo_links=_make_links(rng),
        cluster_histories=list(enumerate(_make_histories(), start=2**40)),
        viewports=[
            (viewport_id, *viewport)
            for viewport_id, viewport in enumerate(_make_viewports())
        ],
        documents=list(
            enumerate(
                [
                    None,
                    "",
                    "\n",
                    "a",
                    "a\n",
                    "a\r\n\r\nb\r",
                    "\n\r",
                    "The the the,\x0b\fé é\xa0x",
                ]
            )
        ),
    )


def history(
    centres: dict[object, dict[int, tuple[float, float]]], **overrides: object
) -> dict:
    """Build a cluster history from centres keyed by iteration and label."""
    iterations = {
        str(key): {
            "label": list(clusters),
            "count": [2 + len(str(key)) + label for label in clusters],
            "longitude": [longitude for longitude, _ in clusters.values()],
            "latitude": [latitude for _, latitude in clusters.values()],
            "width": [1.5] * len(clusters),
            "height": [2] * len(clusters),
        }
        for key, clusters in centres.items()
    }
    return {
        "max_lat": 50,
        **iterations,
        "min_long": -125,
        "max_long": -67,
        "min_lat": 23,
        **overrides,
    }


def _place(rng: random.Random, stddev: float = 0.4) -> tuple[float, float]:
    latitude, longitude = rng.choice(TOWNS)
    return round(rng.gauss(latitude, stddev), 6), round(rng.gauss(longitude, stddev), 6)


def _make_sparse_ids(rng: random.Random, count: int) -> list[int]:
    return sorted(rng.sample(range(-(2**61), 2**61), count))


def _make_line_rows(rng: random.Random, files: dict[str, list[str]]) -> list[tuple]:
    """Return one row per line in random order, with sparse, partly negative IDs interleaved across files."""
    rows = [
        (*pair, name)
        for name, lines in files.items()
        for pair in zip(_make_sparse_ids(rng, len(lines)), lines)
    ]
    return [
        (line_id, name, text) for line_id, text, name in rng.sample(rows, len(rows))
    ]


def _make_device_logs(rng: random.Random) -> dict[str, list[str]]:
    edge_cases = [make_log_line(model) for model in MODELS] + [
        make_log_line(latitude=text) for text in NUMBER_FORMATS
    ]
    edge_cases += [
        make_log_line(longitude=0),
        make_log_line() + ",extra",
        make_log_line()[:-9],
    ]
    edge_cases += ["," * 13, ",M,,,,,,,,,,,1,2", "\\,a\\ b" + ",1" * 12]
    edge_cases += [
        make_log_line(delimiter="|"),
        make_log_line("A,B C|D", delimiter=";"),
        make_log_line("A|B C"),
        make_log_line('"A, B"'),
    ]
    valid_lines = [
        make_log_line(rng.choice(TYPICAL_MODELS), *_place(rng)) for _ in range(400)
    ]
    return {
        "usual.log": valid_lines + valid_lines[:20],
        "odd ü=%2F+.log": edge_cases,
        "banner.log": ["", "# restart"],
    }


def _make_csv_files(rng: random.Random) -> dict[str, list[str]]:
    def make_lines(count: int) -> list[str]:
        return ["{},{},x".format(*_place(rng)) for _ in range(count)]

    edge_cases = ["latitude,longitude", "", " \t", "33\t-80", "33,", ",", "33,-181"]
    edge_cases += [f"{text},-80" for text in NUMBER_FORMATS]
    return {
        "long": make_lines(700),
        "odd": edge_cases + make_lines(90),
        "copies": ["35.0,-82.0"] * 300,
        "one": make_lines(1),
    }


def _make_tsv_files(rng: random.Random) -> dict[str, list[str]]:
    stations = [_place(rng, 3.0) for _ in range(25)]
    return {
        "plain": [
            "Latitude\tLongitude",
            *("{}\t{}".format(*rng.choice(stations)) for _ in range(200)),
        ],
        "swapped": [
            "Id\tLongitude\tLatitude\tLatitude",
            *(f'"7\t{x}\t{y}\t1' for y, x in stations),
            "7\t-80",
            "",
        ],
        "spellings": [
            "Longitude\tLatitude",
            *(f"-80\t{text}" for text in NUMBER_FORMATS),
            "Longitude\tLatitude",
        ],
        "lower case": ["latitude\tlongitude", "1\t2"],
        "late header": ["", "Latitude\tLongitude", "1\t2"],
        "header only": ["Latitude\tLongitude"],
    }


def _make_link_files(rng: random.Random) -> dict[str, list[str]]:
    valid_lines = [
        "{} {} <http://pages.example/{}>".format(*_place(rng, 20.0), i)
        for i in range(300)
    ]
    edge_cases = [
        "",
        'La,t "Lon" Link',
        "1 2 <a,b>",
        '3 4 <"é">',
        "5  <c>",
        "6",
        "7 8 <d e>",
        " ",
        "9 1 a\\b",
    ]
    return {
        "headerless": valid_lines + [f"{text} 7 <x>" for text in NUMBER_FORMATS],
        "dir/ü %20+.txt": edge_cases,
        "types": ["a b c d e a", f"1 {2**63 - 1} {2**63} NaN  1.0", "+2 -5 1 1", "3"],
        "header only": ["Latitude Longitude"],
        "blank": ["", ""],
    }


def _points(rng: random.Random) -> list[tuple]:
    datasets = {
        "wide": [_place(rng) for _ in range(900)] + EDGE_CASE_POSITIONS,
        "Wide": [_place(rng, 0.06) for _ in range(500)],
        "one place": [(35.25, -82.125)] * 600,
        "": [_place(rng) for _ in range(8)],
        "seven": [_place(rng) for _ in range(7)],
        "invalid": EDGE_CASE_POSITIONS[:8],
    }
    rows = [
        (name, f"upload-{rng.choice('aab')}", *position)
        for name, positions in datasets.items()
        for position in positions
    ]
    return [
        (point_id, *row)
        for point_id, row in zip(
            _make_sparse_ids(rng, len(rows)), rng.sample(rows, len(rows))
        )
    ]


def _make_links(rng: random.Random) -> list[tuple]:
    positions = (
        [_place(rng, 0.03) for _ in range(600)]
        + [_place(rng, 1.0) for _ in range(150)]
        + EDGE_CASE_POSITIONS
    )
    positions += [(35.25, -82.125)] * 300 + [(40.0, -100.25), (40.0, -99.75)]
    names = [
        None,
        "",
        "<a>",
        "<A>",
        "<￿>",
        "<\U0001f5fa>",
        *(f"<page {i}>" for i in range(200)),
    ]
    ids = _make_sparse_ids(rng, len(positions))
    return [
        (link_id, *position, rng.choice(names))
        for link_id, position in zip(ids, rng.sample(positions, len(positions)))
    ]


def _make_reports(rng: random.Random) -> list[tuple]:
    """Generate three days of reports, aligned to ten-minute boundaries so that every threshold is hit exactly."""
    epsilon = timedelta(microseconds=1)
    delays = [timedelta(hours=hours) for hours in (0, 0, 0, 0, 0, 2, -2, 24, -24, 96)]
    delays += [
        timedelta(hours=2) + epsilon,
        timedelta(hours=24) + epsilon,
        -timedelta(hours=24) - epsilon,
        epsilon,
    ]
    devices = ["0000", "0000", "0000", "a", "A", "a ", "", "rare", None]
    rows = []
    for report_id in _make_sparse_ids(rng, 1500):
        received_at = datetime(2024, 3, 9) + timedelta(
            minutes=10 * rng.randrange(3 * 144)
        )
        reported_at = rng.choices(
            [received_at - rng.choice(delays), datetime(2000, 1, 1), None], [20, 2, 1]
        )[0]
        position = rng.choices(
            [_place(rng, 0.1), (35.25, -82.125), rng.choice(EDGE_CASE_POSITIONS)],
            [6, 3, 1],
        )[0]
        rows.append(
            (
                report_id,
                received_at,
                reported_at,
                rng.choice([None, *MODELS]),
                rng.choice(devices),
                *position,
            )
        )
    resent_rows = [
        (row[0] + 1, row[1] + timedelta(hours=rng.choice([0, 3, 24])), *row[2:])
        for row in rows[:150]
    ]
    return rows + resent_rows + rows[:100] + [rows[200]] * 500


def _make_histories() -> list[str | None]:
    moving_centres = {
        i: {1: (-80 + 8 / (i + 1), 30.0), 0: (-100.0, 40.0)}
        for i in (12, 0, 1, 2, 9, 11)
    }
    relabelled = {
        0: {0: (0, 0), 1: (5.0, 5.0)},
        1: {0: (0.0, 0.0)},
        2: {0: (0.1, 0.0)},
        3: {0: (0.1, 0), 2: (1, 1)},
    }
    valid_doc = history({0: {0: (1.0, 2.0), 1: (3.0, 4.0)}})
    text = json.dumps(valid_doc)
    malformed_docs = [
        {**valid_doc, "0": {**valid_doc["0"], **override}}
        for override in (
            *[
                {"label": [0, 0]},
                {"label": [0, 1.0]},
                {"count": [2]},
                {"count": [2, "2"]},
                {"width": [1, None]},
            ],
            *[
                {"height": None},
                {"latitude": [1, "NaN"]},
                {"longitude": [1, True]},
                {"width": 3},
                {"note": "extra"},
            ],
        )
    ]
    documents = [
        history(moving_centres),
        history(relabelled),
        history({11: {0: (1, 2)}}),
        history({}),
        history({0: {}}),
    ]
    documents += [history({"01": {0: (1, 2)}, 1: {0: (1, 2)}})]
    documents += [history({key: {0: (1, 2)}}) for key in (-1, "007")]
    documents += [
        {**valid_doc, key: value}
        for key, value in [("min_lat", 2.0), ("min_lat", "2"), ("max_lat", None)]
    ]
    documents += [
        {**valid_doc, key: value}
        for key, value in [
            ("name", "x"),
            ("1", None),
            ("1", json.dumps(valid_doc["0"])),
        ]
    ]
    return [
        *(json.dumps(document) for document in documents + malformed_docs),
        *[
            f" \n{json.dumps(valid_doc, indent=2)}\r\n",
            text + text,
            f"{text}\n{text[:40]}",
            text[:-1],
            f"{text},{text}",
        ],
        *[
            f"{text}]",
            f"{text} x",
            f"[{text}]",
            text.replace('"', "'"),
            "null",
            "7",
            " ",
            "",
            None,
        ],
    ]


def _make_viewports() -> list[tuple]:
    return [
        (None, None, None, None, 500, 500),
        (None, -90.0, 30.0, None, 40, 30),
        (-110.0, -80.0, 20.0, 50.0, 7, 900),
        (-110.0, -80.0, 20.0, 50.0, 7, 900),
        (7.0, 7.0, 0.0, 95.0, 5, 5),
        (2.0, 2.0, 1.0, 1.0, 1, 1),
        (-1e300, 1e300, -1e300, 1e300, 3, 3),
        (-80.0, -110.0, 20.0, 50.0, 5, 5),
        (500.0, None, None, None, 5, 5),
        (-inf, 0.0, 0.0, 50.0, 5, 5),
        (-110.0, nan, 0.0, 50.0, 5, 5),
        (None, None, None, None, 0, 5),
        (None, None, None, None, 5, -1),
    ]

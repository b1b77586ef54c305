"""Check queries against hand-computed results on small tables. All test data is synthetic."""

import json
from datetime import date, datetime

import pytest

from pointlab.queries import devices, distances, files, histories, maps, scoring
from tests.awkward_tables import history
from tests.builders import make_log_line, make_moments, write_tables
from tests.compare import assert_same_rows

# Length of one degree along a meridian.
KM, MILES = 111.19492664455873, 69.0933027640561
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
# Every model has two equal-variance clusters at longitude 10, with their boundary at latitude 3.75.
MODELS = [
    (name, *make_moments(label, 10, latitude, 1, 1))
    for name in ("coarse", "fine", "world")
    for label, latitude in enumerate([1.5, 6])
]


def make_report(
    report_id,
    device_id,
    day,
    hour,
    latitude,
    longitude=10.0,
    model="Acme X1",
    has_clock=True,
):
    timestamp = datetime(day.year, day.month, day.day, hour)
    return (
        report_id,
        timestamp,
        timestamp if has_clock else None,
        model,
        device_id,
        latitude,
        longitude,
    )


def lines(**lines_by_file):
    rows = [
        (file_name, line)
        for file_name, file_lines in lines_by_file.items()
        for line in file_lines
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def make_meridian_points(**latitudes_by_set):
    rows = [
        (set_name, latitude)
        for set_name, latitudes in latitudes_by_set.items()
        for latitude in latitudes
    ]
    return [
        (point_id, set_name, "file", latitude, 10.0)
        for point_id, (set_name, latitude) in enumerate(rows)
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables, using MODELS as the default cluster models."""
    return lambda query, **tables: query(
        spark, write_tables(tmp_path, **{"cluster_models": MODELS, **tables})
    )


REPORTS = [
    make_report(1, "a", MONDAY, 22, 1),
    *[make_report(2, "a", MONDAY, 23, 2)] * 2,
    # A three-degree hop with zero elapsed time, then a one-degree hop across midnight.
    make_report(3, "a", MONDAY, 23, 5),
    make_report(4, "a", TUESDAY, 0, 6),
    make_report(5, "a", TUESDAY, 1, 6),
    make_report(6, "a", TUESDAY, 2, 0, 0),
    make_report(7, None, MONDAY, 12, 3),
    make_report(8, "b", MONDAY, 12, 1, model="Solo", has_clock=False),
    make_report(9, "b", MONDAY, 12, 3, model=" "),
]
EXPECTED_FROM_REPORTS = {
    devices.haversine_hops: [
        (2, "a", 1, KM, MILES),
        (3, "a", 2, 3 * KM, 3 * MILES),
        (4, "a", 3, KM, MILES),
        (5, "a", 4, 0.0, 0.0),
    ],
    devices.device_daily_travel: [
        ("a", MONDAY, 3, 1, KM),
        ("a", TUESDAY, 2, 0, 0.0),
        ("b", MONDAY, 1, 0, 0.0),
    ],
    devices.device_home_range: [
        ("a", 5, 10.0, 4.0, (22 / 5) ** 0.5 * KM, 3 * KM),
        ("b", 1, 10.0, 3.0, 0.0, 0.0),
    ],
    devices.device_model_summary: [("Acme", "X1", 6, 1), ("Solo", None, 1, 1)],
    scoring.device_cluster_transitions: [(0, 1, 1, 1)],
    scoring.cluster_manufacturer_mix: [
        (0, "Acme", 3, 0.75),
        (0, "Solo", 1, 0.25),
        (1, "Acme", 3, 1.0),
    ],
    scoring.cluster_daily_drift: [
        (MONDAY, 0, 5, 10.0, 2.0, KM / 2),
        (MONDAY, 1, 1, 10.0, 5.0, KM),
        (TUESDAY, 1, 2, 10.0, 6.0, 0.0),
    ],
    maps.density_daily_change: [
        (TUESDAY, 80, 8, 0, 1, -1),
        (TUESDAY, 80, 16, 0, 1, -1),
        (TUESDAY, 80, 24, 0, 2, -2),
        (TUESDAY, 80, 40, 0, 1, -1),
        (TUESDAY, 80, 48, 2, 0, 2),
    ],
}

RUNS = {
    # A centroid shift of exactly 0.1, then a smaller one.
    1: history({0: {0: (0, 0)}, 1: {0: (0.1, 0)}, 2: {0: (0.1, 0.0625)}}),
    # No centroid moves, but one label is dropped.
    2: history({0: {0: (1, 1), 1: (5, 5)}, 1: {0: (1, 1)}}),
    # Iteration 10 follows 9 but sorts before it as a string. Iterations 2 and 9 are not consecutive.
    3: history({10: {0: (10, 0)}, 11: {0: (12, 0)}, 2: {0: (9, 0)}, 9: {0: (9, 0)}}),
}
EXPECTED_FROM_RUNS = {
    histories.history_snapshot: [
        (1, 0, 2, 2, 3, 0.1, 0.0625, 1.5, 2.0),
        (2, 0, 1, 1, 3, 1.0, 1.0, 1.5, 2.0),
        (3, 0, 10, 11, 4, 10.0, 0.0, 1.5, 2.0),
    ],
    histories.centroid_shift: [
        (1, 1, 0, 0.1, 0.0, 0),
        (1, 2, 0, 0.0, 0.0625, 0),
        (2, 1, 0, 0.0, 0.0, 0),
        (3, 10, 0, 1.0, 0.0, 1),
        (3, 11, 0, 2.0, 0.0, 0),
    ],
    histories.convergence_check: [
        (1, 2, 2, True),
        (2, 1, None, False),
        (3, 11, None, False),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_FROM_REPORTS)
def test_device_reports(run, query):
    assert_same_rows(run(query, device_status=REPORTS), EXPECTED_FROM_REPORTS[query])


@pytest.mark.parametrize("query", EXPECTED_FROM_RUNS)
def test_histories(run, query):
    history_rows = [
        (run_id, json.dumps(run_history)) for run_id, run_history in RUNS.items()
    ]
    assert_same_rows(
        run(query, cluster_histories=history_rows), EXPECTED_FROM_RUNS[query]
    )


def test_line_is_split_on_first_delimiter_found(run):
    valid_lines = [
        make_log_line(),
        make_log_line("Solo", delimiter="|"),
        make_log_line("A,B C|D", delimiter=";"),
    ]
    invalid_lines = [
        make_log_line(delimiter="\t"),
        make_log_line(latitude=0, delimiter="|"),
    ]
    assert_same_rows(
        run(
            devices.device_etl_mixed_delimiters,
            device_log_lines=lines(log=valid_lines + invalid_lines),
        ),
        [
            (0, ",", "2024-02-05T08:30:00", "Acme", "X1", 34.5, -118.25),
            (1, "|", "2024-02-05T08:30:00", "Solo", None, 34.5, -118.25),
            (2, ";", "2024-02-05T08:30:00", "A,B", "C|D", 34.5, -118.25),
        ],
    )


def test_tied_adjacent_cells_are_both_hotspots(run):
    fixes = [
        ("a", 1.0),
        ("b", 1.0),
        ("a", 1.125),
        ("a", 1.125),
        ("a", 1.25),
        ("a", 2.5),
    ]
    reports = [
        make_report(i, device_id, MONDAY, 0, 1, longitude)
        for i, (device_id, longitude) in enumerate(fixes)
    ]
    hotspots_df = run(maps.density_hotspots, device_status=reports + reports[-1:] * 3)
    assert_same_rows(hotspots_df, [(1, 8, 8, 2, 2), (2, 9, 8, 2, 1), (3, 20, 8, 1, 1)])


def test_overlay_counts_each_source_in_any_occupied_cell(run):
    layers = {
        "device_status": [
            make_report(1, "a", MONDAY, 0, 1),
            make_report(2, "a", MONDAY, 0, 0),
        ],
        "geo_points": make_meridian_points(only=[1.0, 1.2, 0.0, 91.0]),
        "geo_links": [(1, -0.1, -0.1, None)],
    }
    assert_same_rows(
        run(maps.density_overlay, **layers),
        [(40, 4, 1, 2, 0), (40, 0, 0, 1, 0), (-1, -1, 0, 0, 1)],
    )


def test_unbounded_reversed_and_degenerate_viewports(run):
    viewports = [
        (1, None, None, None, None, 2, 2),
        (2, 10, 0, 0, 10, 2, 2),
        (3, 5, None, 0, 4, 1, 1),
        (4, 0, 0, -1, 1, 2, 2),
    ]
    links = lines(links=["0 0 <a>", "0 0 <b>", "10 10 <c>", "4 6 <d>", "n/a 3 <e>"])
    assert_same_rows(
        run(maps.link_viewport_density, link_lines=links, viewports=viewports),
        [
            (1, 0, 0, 2, 19),
            (1, 1, 0, 1, 13),
            (1, 1, 1, 1, 13),
            (3, 0, 0, 1, 19),
            (4, 0, 1, 2, 19),
        ],
    )


def test_bounds_truncate_toward_zero(run):
    points = [
        (1, "s", "f", 23.5, -124.7),
        (2, "s", "f", 49.2, -68.3),
        (3, "s", "f", 999, 0),
        (4, "t", "f", None, 1),
    ]
    assert_same_rows(
        run(maps.point_set_bounds, geo_points=points),
        [
            ("s", 3, 2, -124.7, -68.3, 23.5, 49.2, -125, -67, 22, 50),
            ("t", 1, 0, *[None] * 8),
        ],
    )


def test_schema_inference_picks_narrowest_type_from_valid_lines(run):
    link_lines = lines(f=["", "a b c d", "1 1 x", "-2 2.5 3", "+3", "x x x x x"])
    columns = [
        (1, "a", "bigint", 0),
        (2, "b", "double", 1),
        (3, "c", "string", 1),
        (4, "d", "string", 3),
    ]
    assert_same_rows(
        run(files.space_file_schema_inference, link_lines=link_lines),
        [("f", *col) for col in columns],
    )


def test_legend_has_one_row_per_used_level(run):
    # The two densest of the 40 cells in `s` both rank in the top 5%.
    points = make_meridian_points(s=[*range(40), 0, 1, 1, 1], t=[5.0, 5.0])
    assert_same_rows(
        run(maps.density_level_legend, geo_points=points),
        [("s", 18, 1, 1, 38, 38), ("s", 19, 2, 4, 2, 6), ("t", 19, 2, 2, 1, 2)],
    )


def test_counts_links_and_pages_within_each_radius(run):
    # These links are 0, 28, 28, 222 and 278 km from the first centre, and at least 500 km from the second.
    links = [
        (1, 1.5, 10, "<a>"),
        (2, 1.25, 10, "<a>"),
        (3, 1.25, 10, None),
        (4, -0.5, 10, "<b>"),
        (5, -1, 10, "<c>"),
    ]
    expected_counts = [
        (0, 10, 1, 1),
        (0, 50, 3, 1),
        (0, 250, 4, 2),
        (1, 10, 0, 0),
        (1, 50, 0, 0),
        (1, 250, 0, 0),
    ]
    result_df = run(
        distances.links_near_centres, geo_links=links, cluster_models=MODELS[:2]
    )
    assert_same_rows(result_df, [("coarse", *row) for row in expected_counts])


def test_cluster_radii_are_observed_member_distances(run):
    radii_df = run(
        scoring.cluster_radius_km,
        geo_points=make_meridian_points(only=[1.5, 2.0, 3.0, 3.5, 6.0]),
    )
    assert_same_rows(
        radii_df, [(0, 4, KM, KM / 2, 2 * KM, 2 * KM), (1, 1, 0.0, 0.0, 0.0, 0.0)]
    )


def test_territory_map_breaks_ties_by_lowest_label(run):
    territories_df = run(
        scoring.cluster_territory_map,
        geo_points=make_meridian_points(only=[3.75, 3.8, 6.0]),
    )
    assert_same_rows(territories_df, [(40, 15, 2, 0, 1, 2), (40, 24, 1, 1, 1, 1)])


def test_summaries_by_set(run):
    assert_same_rows(
        run(
            scoring.cluster_summary_by_set,
            geo_points=make_meridian_points(s=[1.0, 3.0], t=[6.0]),
        ),
        [
            ("s", 0, 2, 20.0, 4.0, 200.0, 10.0, 10.0, 2.0, 1.0, 5**0.5 / 10, 0.0, 1.0),
            ("t", 1, 1, 10.0, 6.0, 100.0, 36.0, 10.0, 6.0, 1.0, 0.6, 0.0, 0.0),
        ],
    )


def test_representative_links_use_nearest_position_per_page(run):
    links = [
        (1, 2.5, 10, "<b>"),
        (2, 2.5, 10, "<a>"),
        (3, 3.5, 10, "<a>"),
        (4, 1.5, 10, None),
        (5, 6, 10, "<a>"),
    ]
    assert_same_rows(
        run(scoring.cluster_representative_links, geo_links=links),
        [(0, 1, "<a>", KM), (0, 2, "<b>", KM), (1, 1, "<a>", 0.0)],
    )


def test_each_distance_metric_can_assign_a_different_cluster(run):
    cluster_params = [(-179, 0, 1, 1), (170, 0, 1, 1), (100, 0, 10_000, 1)]
    world_model = [
        ("world", *make_moments(label, *params))
        for label, params in enumerate(cluster_params)
    ]
    links = [(1, 0, 179, "<a>"), (2, 0, 179, None), (3, 0, 170, "<b>")]
    agreement_df = run(
        scoring.cluster_metric_agreement, geo_links=links, cluster_models=world_model
    )
    assert_same_rows(agreement_df, [(1, 2, 0, 2), (1, 1, 1, 1)])

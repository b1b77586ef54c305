"""Tests for pan and zoom requests over a directory of cleaned device locations. All records are synthetic."""

import pytest

from pointlab.cli import main
from pointlab.plans.maps import map_viewports
from pointlab.sources.tables import SCHEMAS
from tests.builders import write_files, write_parquet
from tests.compare import assert_same_rows


@pytest.fixture
def locations(tmp_path):
    part_files = {
        "part-0": ["day,Acme,X1,10,-20", "day,Acme,,10,-20"],
        "part-1": [",Acme,X2,110,20", "day,Acme,X1,35,0"],
    }
    return write_files(tmp_path / "locations", part_files)


def test_viewports_include_points_from_all_files(spark, tmp_path, locations):
    requests = [
        (1, None, 0.0, None, 35.0, 2, 2),
        (2, 20.0, 20.0, None, None, 3, 4),
        (3, 5.0, -5.0, None, None, 2, 2),
    ]
    write_parquet(tmp_path / "requests.parquet", SCHEMAS["viewports"], requests)
    grids_df = map_viewports(
        spark, locations, str(tmp_path / "requests.parquet"), source="locations"
    )
    assert_same_rows(grids_df, [(1, 0, 0, 2, 19), (1, 1, 1, 1, 9), (2, 0, 3, 1, 19)])


def test_defaults_to_full_extent_without_requests(spark, tmp_path, locations):
    main(
        [
            "map-viewports",
            locations,
            "--source",
            "locations",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    expected = [(0, 0, 0, 2, 19), (0, 350, 175, 1, 13), (0, 699, 699, 1, 13)]
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected)

"""Tests for file readers and writers. All input lines are synthetic, including the malformed ones."""

import csv
import gzip

import pytest
from pyspark.sql.functions import col

from pointlab.functions.grid import Extent
from pointlab.functions.numeric import to_number
from pointlab.plans.device_etl import (
    clean_device_logs,
    load_device_logs,
    quarantine_device_logs,
)
from pointlab.plans.maps import map_device_logs, map_link_files, map_viewports
from pointlab.plans.point_files import (
    convert_space_files,
    load_point_catalog,
    load_space_files,
    validate_point_files,
)
from pointlab.plans.text import (
    count_lines_in_files,
    count_words_in_files,
    preview_text_files,
    split_documents,
)
from pointlab.sources.delimited import read_csv, write_csv
from pointlab.sources.device_logs import read_status
from pointlab.sources.files import output_folder
from pointlab.sources.lines import read_lines
from pointlab.sources.tables import SCHEMAS
from pointlab.workspace import create_small_df
from tests.builders import make_log_line, write_files, write_parquet
from tests.compare import assert_same_rows


def read_output_lines(folder):
    return [
        line
        for path in sorted(folder.rglob("part-*"))
        for line in path.read_text("utf-8").splitlines()
    ]


def test_to_number_parses_only_finite_decimals(spark):
    valid_cases = {"1": 1.0, " +1.5  ": 1.5, "-.5": -0.5, "2.": 2.0, "1E-2": 0.01}
    invalid_texts = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "\t1",
        "1\n",
        "1 2",
        "1.2.3",
        "9" * 9999 + "x",
    ]
    invalid_cases = dict.fromkeys(invalid_texts)
    texts_df = create_small_df(
        spark, [(text,) for text in valid_cases | invalid_cases], "text STRING"
    )
    assert (
        dict(texts_df.select("text", to_number(col("text"))).collect())
        == valid_cases | invalid_cases
    )


@pytest.mark.parametrize("block_bytes", [300, 2**27])
def test_line_ids_follow_file_order_regardless_of_partition_size(
    spark, configure, tmp_path, block_bytes
):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    files = {
        "a/same.txt": [f"line {n}" for n in range(400)],
        "b/same.txt": ["", "é"],
        "c +%41 ü.txt": ["last"],
    }
    expected = [(name, line) for name, lines in files.items() for line in lines]
    assert_same_rows(
        read_lines(spark, write_files(tmp_path, files)),
        [(n, *row) for n, row in enumerate(expected)],
    )


def test_input_accepts_paths_uris_globs_and_compressed_files(spark, tmp_path):
    write_files(
        tmp_path, {"one.txt": ["to be or", "not to\tbe"], "two.txt": ["", "Be"]}
    )
    (tmp_path / "three.gz").write_bytes(gzip.compress(b"a\r\nb\rc"))
    word_counts_df = count_words_in_files(spark, (tmp_path / "one.txt").as_uri())
    assert dict(word_counts_df.collect()) == {"to": 2, "be": 2, "or": 1, "not": 1}
    assert dict(count_lines_in_files(spark, f"{tmp_path}/t*").collect()) == {
        "two.txt": 2,
        "three.gz": 3,
    }
    assert_same_rows(
        preview_text_files(spark, f"{tmp_path}/one.txt", count=1),
        [("one.txt", 1, "to be or")],
    )


def test_empty_file_has_zero_line_count(spark, tmp_path):
    source = write_files(
        tmp_path, {"sub dir/empty +%41 ü.txt": [], "full +%41 ü.txt": ["", "x"]}
    )
    assert_same_rows(
        count_lines_in_files(spark, source),
        [("sub dir/empty +%41 ü.txt", 0), ("full +%41 ü.txt", 2)],
    )


def test_split_documents_writes_lines_with_line_numbers(spark, tmp_path):
    documents_df = create_small_df(
        spark, [(1, "a\r\n\rb\n"), (2, None)], "doc_id BIGINT, text STRING"
    )
    assert_same_rows(
        split_documents(documents_df, str(tmp_path / "lines")), [(1, 3), (2, 0)]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "lines")),
        [(1, 1, "a"), (1, 2, ""), (1, 3, "b")],
    )


def test_location_files_are_headerless_unquoted_and_untrimmed(spark, tmp_path):
    valid_lines = [
        make_log_line(model)
        for model in ("Borealis Note 3", "Solo", " Acme X1", '"Quoted  X ')
    ]
    invalid_lines = [
        make_log_line("\t"),
        make_log_line(latitude=0),
        make_log_line(longitude="bad"),
        make_log_line(delimiter="|"),
        "",
    ]
    logs_dir = write_files(tmp_path / "logs", {"a.log": valid_lines + invalid_lines})
    locations_df = clean_device_logs(spark, logs_dir, str(tmp_path / "out"))

    device_names = ["Borealis,Note 3", "Solo,", ",Acme X1", '"Quoted, X ']
    assert read_output_lines(tmp_path / "out") == [
        f"2024-02-05T08:30:00,{name},34.5,-118.25" for name in device_names
    ]
    expected = [
        ("Borealis", "Note 3"),
        ("Solo", None),
        (None, "Acme X1"),
        ('"Quoted', " X "),
    ]
    assert_same_rows(locations_df.select("manufacturer", "model"), expected)

    assert quarantine_device_logs(
        spark, logs_dir, str(tmp_path / "quarantine")
    ).count() == len(invalid_lines)
    assert len(list(tmp_path.glob("quarantine/reason=*"))) == 4
    assert_same_rows(
        load_device_logs(spark, logs_dir, str(tmp_path / "typed")).drop("line_id"),
        read_status(spark, logs_dir),
    )


def test_replacing_output_requires_overwrite_and_keeps_backup(spark, tmp_path):
    old_source, new_source = (
        write_files(tmp_path / name, {"a.log": [make_log_line(name)]})
        for name in ("Old", "New")
    )
    output_dir = str(tmp_path / "out")
    clean_device_logs(spark, old_source, output_dir)
    with pytest.raises(FileExistsError):
        clean_device_logs(spark, new_source, output_dir)
    with pytest.raises(InterruptedError), output_folder(
        spark, output_dir, overwrite=True
    ):
        raise InterruptedError
    assert ",Old," in read_output_lines(tmp_path / "out")[0]

    assert (
        clean_device_logs(spark, new_source, output_dir, overwrite=True)
        .first()
        .manufacturer
        == "New"
    )
    (backup_dir,) = tmp_path.glob("out.replaced-*")
    assert ",Old," in read_output_lines(backup_dir)[0]


def test_unparsable_point_lines_are_quarantined(spark, tmp_path):
    source = write_files(tmp_path / "in", {"p.csv": ["1,2", "95,2", "1,x", "1", " "]})
    validated_df = validate_point_files(
        spark, source, str(tmp_path / "rejects")
    ).orderBy("line_id")
    assert [row.status for row in validated_df.collect()] == [
        "ok",
        "off_globe",
        "bad_number",
        "too_few_fields",
        "blank",
    ]
    rejects_df = spark.read.parquet(str(tmp_path / "rejects")).select(
        "line_text", "status"
    )
    assert_same_rows(
        rejects_df, [("1,x", "bad_number"), ("1", "too_few_fields"), (" ", "blank")]
    )


def test_catalog_normalises_coordinate_order_across_formats(spark, tmp_path):
    lines_by_format = {
        "csv": ["1,2,x"],
        "tsv": ["Longitude\tLatitude", "2\t1"],
        "link": ["1 2 <a> 9"],
    }
    sources = [
        write_files(tmp_path / name, {"f": lines})
        for name, lines in lines_by_format.items()
    ]
    catalog_df = load_point_catalog(spark, *sources, str(tmp_path / "out")).drop(
        "line_id", "file_name"
    )
    assert_same_rows(
        catalog_df,
        [("csv", 1.0, 2.0, None), ("tsv", 1.0, 2.0, None), ("link", 1.0, 2.0, "<a>")],
    )
    assert len(list(tmp_path.glob("out/source=*"))) == 3


def test_space_delimited_files_convert_to_standard_csv(spark, tmp_path):
    files = {"a.txt": ["", "x y z", '1 2 <"é",b>', "3", "1 2 3 4"], "b.txt": ["only"]}
    convert_space_files(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    parsed_rows = list(
        csv.reader(read_output_lines(tmp_path / "out/csv/file_name=a.txt"))
    )
    assert parsed_rows == [["x", "y", "z"], ["1", "2", '<"é",b>'], ["3", "", ""]]
    assert read_output_lines(tmp_path / "out/csv/file_name=b.txt") == ["only"]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/rejected")), [(4, "a.txt", "1 2 3 4")]
    )


def test_large_file_is_split_into_ordered_parts_with_headers(spark, tmp_path):
    data_lines = [str(number) for number in range(1000)]
    source = write_files(
        tmp_path / "in", {"long": ["header", *data_lines], "short": data_lines[:100]}
    )
    convert_space_files(spark, source, str(tmp_path / "out"), lines_per_part=100)
    assert (
        read_output_lines(tmp_path / "out/csv/file_name=short/part=0")
        == data_lines[:100]
    )
    part_dirs = sorted(
        tmp_path.glob("out/csv/*=long/part=*"),
        key=lambda path: int(path.name.removeprefix("part=")),
    )
    parts = [read_output_lines(part_dir) for part_dir in part_dirs]
    assert len(parts) > 3 and {part[0] for part in parts} == {"header"}
    assert [line for part in parts for line in part[1:]] == data_lines


def test_csv_round_trip_with_inferred_schema(spark, tmp_path):
    rows = [(2**40, 1.5, ' a "b", c'), (7, None, "é\\")]
    write_csv(
        create_small_df(spark, rows, "id BIGINT, value DOUBLE, note STRING"),
        str(tmp_path / "out"),
        " ",
    )
    actual_df = read_csv(spark, str(tmp_path / "out"), " ")
    assert actual_df.dtypes == [
        ("id", "bigint"),
        ("value", "double"),
        ("note", "string"),
    ]
    assert_same_rows(actual_df, rows)


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    source = write_files(
        tmp_path,
        {"a": ["Latitude Longitude", "1 2"], "b": ["Longitude Latitude", "2 1"]},
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, source, " ").collect()


def test_load_space_files_infers_schema_per_file_and_preserves_all_lines(
    spark, tmp_path
):
    files = {
        "extra": ["Latitude Longitude Elevation", "40.5 -100.5 12", "41 n/a"],
        "missing": ["Latitude", "", "7", "8 9"],
        "reordered": ["Longitude Latitude", "-100.5 40.5"],
    }
    cells_df = load_space_files(spark, write_files(tmp_path, files))
    assert_same_rows(
        cells_df.filter("line_kind != 'header'").drop(
            "file_name", "column_no", "inferred_type"
        ),
        [
            (1, "data", "Latitude", None, 40.5, None),
            (1, "data", "Longitude", None, None, "-100.5"),
            (1, "data", "Elevation", 12, None, None),
            (2, "data", "Latitude", None, 41.0, None),
            (2, "data", "Longitude", None, None, "n/a"),
            (2, "data", "Elevation", None, None, None),
            (4, "empty", None, None, None, None),
            (5, "data", "Latitude", 7, None, None),
            (6, "too_long", None, None, None, "8 9"),
            (8, "data", "Longitude", None, -100.5, None),
            (8, "data", "Latitude", None, 40.5, None),
        ],
    )
    assert {row.line_id for row in cells_df.collect()} == set(range(9))


def test_maps_from_input_files_use_requested_window(spark, tmp_path):
    positions = [(1, 1), (1, 1), (4, 3), (50, 50)]
    window = Extent(min_lon=0.0, max_lon=4.0, min_lat=0.0, max_lat=4.0)
    links_dir = write_files(
        tmp_path / "links", {"a": [f"{y} {x} <page>" for x, y in positions]}
    )
    logs_dir = write_files(
        tmp_path / "logs",
        {"a": [make_log_line(latitude=y, longitude=x) for x, y in positions]},
    )
    locations_dir = str(tmp_path / "locations")
    expected = [(0, 0, 2, 19), (1, 1, 1, 9)]
    assert_same_rows(
        map_link_files(spark, links_dir, size=2, window=window).drop("radius"), expected
    )
    assert_same_rows(
        map_device_logs(spark, logs_dir, locations_dir, size=2, window=window), expected
    )

    write_parquet(
        tmp_path / "views",
        SCHEMAS["viewports"],
        [(1, *window, 2, 2), (2, 40, None, 40, None, 1, 1)],
    )
    grids_df = map_viewports(
        spark, locations_dir, str(tmp_path / "views"), source="locations"
    )
    assert_same_rows(grids_df, [*((1, *cell) for cell in expected), (2, 0, 0, 1, 19)])

"""Mixed space-delimited files are converted to one typed table per header. All test data is synthetic."""

import csv

import pytest

from pointlab.plans.typed_tables import (
    LINE_ID,
    convert_to_typed_tables,
    read_all_typed_rows,
    read_typed_table,
)
from tests.builders import write_files
from tests.compare import assert_same_rows

SPECIAL_CHARS_HEADER = 'line_id a.b `c`,"d" Höhe'
FILES = {
    "a/headed.txt": [
        "",
        "Latitude Longitude Link",
        '1 2 <é,"q">',
        "3 4 <too> <long>",
        "5",
    ],
    "b/headless.txt": ["6.5 7 <b>", "6.5 7 <b>", " 8 NaN"],
    "c/no header.txt": ["x X"],
    "d/odd names.txt": [SPECIAL_CHARS_HEADER, "+1 9223372036854775808  null", "-2 1e2"],
    "e/header only.txt": ["latitude longitude link"],
}


@pytest.fixture(scope="module")
def converted(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("typed")
    catalog_df = convert_to_typed_tables(
        spark, write_files(base_dir / "in", FILES), str(base_dir / "out")
    )
    return base_dir / "out", {entry.header: entry for entry in catalog_df.collect()}


def test_files_with_same_header_share_table_and_schema(converted):
    assert {header: entry[2:] for header, entry in converted[1].items()} == {
        "Latitude Longitude Link": ("string string string", 6),
        SPECIAL_CHARS_HEADER: ("bigint double string string", 2),
        "latitude longitude link": ("string string string", 0),
    }


def test_table_preserves_column_names_with_special_characters(spark, converted):
    output_dir, catalog = converted
    table_df = read_typed_table(
        spark, str(output_dir), catalog[SPECIAL_CHARS_HEADER]
    ).drop(LINE_ID)
    assert table_df.dtypes == list(
        zip(SPECIAL_CHARS_HEADER.split(), ["bigint", "double", "string", "string"])
    )
    assert_same_rows(table_df, [(1, 2.0**63, None, "null"), (-2, 100.0, None, None)])
    all_rows = read_all_typed_rows(spark, str(output_dir)).collect()
    assert len(all_rows) == 8 and max(all_rows)[3:] == ([-2], [100.0], [None, None])


def test_every_csv_file_has_header_and_no_index(converted):
    output_dir, catalog = converted
    rows = {header: [] for header in catalog}
    for header, entry in catalog.items():
        for path in (output_dir / "csv" / entry.table_name).glob("*.csv"):
            column_names, *records = csv.reader(path.read_text("utf-8").splitlines())
            assert column_names == header.split()
            rows[header] += records
    assert {header: len(records) for header, records in rows.items()} == {
        h: e.n_rows for h, e in catalog.items()
    }
    assert sorted(rows["Latitude Longitude Link"])[:3] == [
        ["", "8", "NaN"],
        ["1", "2", '<é,"q">'],
        ["5", "", ""],
    ]


def test_rejects_lines_with_extra_fields_and_does_not_overwrite_by_default(
    spark, converted
):
    output_dir = converted[0]
    rejected = spark.read.parquet(str(output_dir / "rejected")).collect()
    assert rejected == [(3, "a/headed.txt", "3 4 <too> <long>")]
    with pytest.raises(FileExistsError):
        convert_to_typed_tables(spark, str(output_dir.parent / "in"), str(output_dir))

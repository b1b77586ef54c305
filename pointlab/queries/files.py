"""Queries for profiling, previewing, validating and converting raw files."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from pointlab.operators import text
from pointlab.plans import point_files
from pointlab.plans.text import count_words_in_files, split_documents
from pointlab.plans.typed_tables import convert_to_typed_tables, read_all_typed_rows
from pointlab.sources.delimited import read_csv, write_csv, write_delimited
from pointlab.sources.lines import scan_lines
from pointlab.sources.points import (
    LINK_SCHEMA,
    filter_point_lines,
    parse_csv_points,
    read_csv_points,
    read_links,
)
from pointlab.sources.tables import (
    LINE_TABLES,
    read_documents,
    read_table,
    table_path,
    read_valid_points,
)
from pointlab.workspace import new_scratch_path


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents."""
    return count_words_in_files(spark, table_path(data_dir, "documents"), column="text")


def text_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each document, and write the lines to a scratch directory."""
    return split_documents(
        read_documents(spark, data_dir), new_scratch_path(spark, "document-lines")
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each raw source table."""
    return _for_each_source(
        spark, data_dir, lambda lines: lines.agg(count("*").alias("n_rows"))
    )


def file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five lines of each raw input file."""
    return _for_each_source(spark, data_dir, text.preview_files)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five geotagged links."""
    return text.preview_rows(read_table(spark, data_dir, "geo_links"), "link_id")


def parse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse coordinates from the point CSV files, dropping unparsable lines."""
    parsed_lines = parse_csv_points(read_table(spark, data_dir, "point_csv_lines"))
    return filter_point_lines(parsed_lines).select("line_id", "latitude", "longitude")


def point_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each line of the point CSV files for clustering and report the reason for any failure."""
    input_path = table_path(data_dir, "point_csv_lines")
    return point_files.validate_point_files(
        spark, input_path, new_scratch_path(spark, "unparsable-lines")
    )


def point_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the points from all three file formats into one table."""
    input_paths = [
        table_path(data_dir, name)
        for name in ("point_csv_lines", "point_tsv_lines", "link_lines")
    ]
    return point_files.load_point_catalog(
        spark, *input_paths, new_scratch_path(spark, "point-catalog")
    )


def space_to_csv_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the lines of the space-delimited link files to CSV."""
    return point_files.convert_space_files(
        spark, table_path(data_dir, "link_lines"), new_scratch_path(spark, "converted")
    )


def space_file_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, inferred type and missing value count of each column in each link file."""
    return point_files.infer_space_file_schemas(
        spark, table_path(data_dir, "link_lines")
    )


def scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of the link files into typed values, using each file's own header."""
    return point_files.load_space_files(spark, table_path(data_dir, "link_lines"))


def space_files_to_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the link files to one typed table per header and read the rows back. Also export each table as CSV."""
    path = new_scratch_path(spark, "typed-tables")
    convert_to_typed_tables(spark, table_path(data_dir, "link_lines"), path)
    return read_all_typed_rows(spark, path)


def sink_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid points in the input format of the clustering jobs, and read the files back."""
    path = new_scratch_path(spark, "point-export")
    write_delimited(
        read_valid_points(spark, data_dir).select("latitude", "longitude", "point_id"),
        path,
    )
    return read_csv_points(spark, path)


def sink_csv_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the parsed link files as typed CSV with a header, and read the files back."""
    path = new_scratch_path(spark, "link-export")
    write_csv(read_links(spark, table_path(data_dir, "link_lines")), path)
    return read_csv(spark, path, schema=LINK_SCHEMA.toDDL())


def _for_each_source(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    results = {
        name: transform(scan_lines(spark, table_path(data_dir, name), ordered=True))
        for name in LINE_TABLES
    }
    return reduce(
        DataFrame.union,
        [df.select(lit(name).alias("source"), "*") for name, df in results.items()],
    )

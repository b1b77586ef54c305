"""Jobs that validate, load and convert point files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from pointlab.functions.geo import has_position
from pointlab.operators.space_files import (
    infer_column_types,
    split_by_header,
    to_csv_lines,
    typed_cells,
)
from pointlab.sources.files import output_folder, write_table
from pointlab.sources.lines import (
    LINES_PER_PART,
    scan_lines_with_ids,
    read_lines,
    write_files_with_headers,
)
from pointlab.sources.points import (
    line_status,
    parse_csv_points,
    parse_links,
    parse_tsv_points,
)
from pointlab.workspace import new_scratch_path


def validate_point_files(
    spark: SparkSession, input_path: str, rejects_path: str, *, overwrite: bool = False
) -> DataFrame:
    """Assign a validation status to each line of CSV point files, and quarantine unparsable lines."""
    validated = parse_csv_points(read_lines(spark, input_path)).withColumn(
        "status", line_status()
    )
    rejected = validated.filter(~has_position()).select(
        "line_id", "file_name", "line_text", "status"
    )
    write_table(rejected, rejects_path, partition_by=["status"], overwrite=overwrite)
    coordinate_columns = [
        when(has_position(), col(name)).alias(name)
        for name in ("latitude", "longitude")
    ]
    return validated.select("line_id", "file_name", "status", *coordinate_columns)


def load_point_catalog(
    spark: SparkSession,
    csv_path: str,
    tsv_path: str,
    link_path: str,
    output_path: str,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Load CSV, TSV and space-separated point files into one Parquet table, partitioned by source."""
    null_link = lit(None).cast("string")
    points_by_source = {
        "csv": parse_csv_points(read_lines(spark, csv_path)).withColumn(
            "link", null_link
        ),
        "tsv": parse_tsv_points(read_lines(spark, tsv_path)).withColumn(
            "link", null_link
        ),
        "link": parse_links(read_lines(spark, link_path)),
    }
    source_dfs = [
        points.select(
            lit(source).alias("source"),
            "line_id",
            "file_name",
            "latitude",
            "longitude",
            "link",
        )
        for source, points in points_by_source.items()
    ]
    catalog = reduce(DataFrame.union, source_dfs).filter(has_position())
    return write_table(
        catalog, output_path, partition_by=["source"], overwrite=overwrite
    )


def convert_space_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    lines_per_part: int = LINES_PER_PART,
    overwrite: bool = False,
) -> DataFrame:
    """Convert space-separated files to CSV under `csv/`, writing lines with too many fields to `rejected/`.

    The input is scanned twice: once for headers and once for conversion. Only files longer than
    `lines_per_part` are split into parts.
    """
    lines = to_csv_lines(split_by_header(read_lines(spark, input_path)))
    lines = lines.withColumn("is_long", col("n_lines") > lines_per_part)
    lines = write_table(
        lines, new_scratch_path(spark, "csv-lines"), partition_by=["fits", "is_long"]
    )
    converted = lines.filter("fits")
    with output_folder(spark, output_path, overwrite=overwrite) as output_dir:
        write_files_with_headers(
            converted.filter("NOT is_long"), f"{output_dir}/csv", lines_per_part=None
        )
        if not converted.filter("is_long").isEmpty():
            write_files_with_headers(
                converted.filter("is_long"),
                f"{output_dir}/csv",
                lines_per_part=lines_per_part,
            )
        lines.filter("NOT fits").select(
            "line_id", "file_name", "line_text"
        ).write.parquet(f"{output_dir}/rejected")
    return converted.selectExpr(
        "line_id", "file_name", "is_header", "line_text AS csv_line"
    )


def load_space_files(spark: SparkSession, input_path: str) -> DataFrame:
    """Load space-separated files as typed values, using each file's own header and inferred schema."""
    return typed_cells(read_lines(spark, input_path))


def infer_space_file_schemas(spark: SparkSession, input_path: str) -> DataFrame:
    """Infer the column types of each space-separated file, treating its first line as the header."""
    return infer_column_types(split_by_header(scan_lines_with_ids(spark, input_path)))

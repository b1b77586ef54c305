"""Read and write text files as DataFrames of `line_id`, `file_name` and `line_text`.

All raw text jobs start from this schema, so they accept both text files and Parquet tables of
lines. Sorting by `line_id` restores the line order within a file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    url_decode,
    when,
)

from pointlab.functions.planning import pushdown_barrier
from pointlab.operators.joins import lookup_join
from pointlab.operators.ordering import with_row_index, with_slices
from pointlab.sources.files import get_input_folder_depth
from pointlab.sources.tables import LINE_SCHEMA, is_table
from pointlab.workspace import checkpointed, create_small_df

LINES_PER_PART = 1_000_000


def scan_lines(spark: SparkSession, path: str, *, ordered: bool = False) -> DataFrame:
    """Read `file_name` and `line_text` from a UTF-8 file, directory or glob, or from a `*.parquet` table.

    If `ordered` is set, add `line_order`, a sort key for the lines of each file. It is not a stable
    ID, since its values may change between passes over the input.
    """
    if is_table(path):
        lines_df = read_lines(spark, path)
        sort_key = col("line_id")
    else:
        text_df = spark.read.text(path, recursiveFileLookup=True)
        lines_df = text_df.select(
            source_file_name(spark, path).alias("file_name"),
            col("value").alias("line_text"),
            col("_metadata.file_block_start").alias("block"),
        )
        sort_key = struct("block", monotonically_increasing_id().alias("scan_id"))
    return lines_df.select(
        "file_name", "line_text", *([sort_key.alias("line_order")] if ordered else [])
    )


def scan_lines_with_ids(spark: SparkSession, path: str) -> DataFrame:
    """Like `scan_lines`, but add a `line_id` that orders each file and is stable across passes over this DataFrame.

    For text files, the ID combines the byte offset of the line's input split with its position in the scan.
    It needs no extra pass or copy, but it is a struct and is not comparable across jobs.
    """
    lines_df = scan_lines(spark, path, ordered=True).selectExpr(
        "line_order AS line_id", "file_name", "line_text"
    )
    return lines_df if is_table(path) else _with_fixed_splits(lines_df)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like `scan_lines`, but add a numeric `line_id` that is stable across jobs. Text input is counted, not copied."""
    if is_table(path):
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    return _number_lines(scan_lines_with_ids(spark, path))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the `file_name` of every `read_lines` input file, including empty ones, without reading any text."""
    if is_table(path):
        return read_lines(spark, path).select("file_name").distinct()
    # Use the file listing Spark builds to plan the scan, because the scan itself would skip empty files.
    files_df = create_small_df(
        spark,
        zip(spark.read.text(path, recursiveFileLookup=True).inputFiles()),
        "uri STRING",
    )
    return files_df.select(source_file_name(spark, path, "uri").alias("file_name"))


def source_file_name(
    spark: SparkSession, path: str, uri_col: str = "_metadata.file_path"
) -> Column:
    """Return each row's source file name, relative to the input's base directory."""
    prefix_pattern = (
        f"^[^/]*(?://[^/]*)?(?:/[^/]+){{{get_input_folder_depth(spark, path)}}}/"
    )
    encoded_name = regexp_replace(uri_col, prefix_pattern, "")
    return url_decode(replace(encoded_name, lit("+"), lit("%2B")))


def get_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's first line as `header_id` and `header`, and its line count as `n_lines`."""
    return lines_df.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"),
        min_by("line_text", "line_id").alias("header"),
        count("*").alias("n_lines"),
    )


def with_header(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Join lines to `headers_df` on `file_name` and flag header lines with `is_header`."""
    joined_df = lookup_join(lines_df, headers_df, ["file_name"])
    return joined_df.withColumn("is_header", col("line_id") == col("header_id")).drop(
        "header_id"
    )


def write_files_with_headers(
    lines_df: DataFrame, path: str, *, lines_per_part: int | None = LINES_PER_PART
) -> None:
    """Append lines that have `header` and `is_header` columns to `<path>/file_name=<name>/part=<n>/`.

    Large files are split into parts of about `lines_per_part` lines or more, which are written in
    parallel. Parts are numbered in line order, and each starts with the file's header. For files
    known to be small, pass None to skip the two passes that compute the part boundaries.
    """
    if lines_per_part is None:
        sliced_df = lines_df.select(
            "*", pushdown_barrier({"slice": lit(0), "starts_slice": lit(False)})
        )
    else:
        sliced_df = with_slices(
            lines_df, ["file_name"], ["line_id"], min_rows=lines_per_part
        )
    repeated_header = when(col("starts_slice") & ~col("is_header"), col("header"))
    parts_df = sliced_df.select(
        "file_name",
        col("slice").alias("part"),
        "line_id",
        concat_ws("\n", repeated_header, "line_text").alias("value"),
    )
    sorted_df = parts_df.repartition("file_name", "part").sortWithinPartitions(
        "file_name", "part", "line_id"
    )
    sorted_df.drop("line_id").write.mode("append").partitionBy(
        "file_name", "part"
    ).text(path)


def _with_fixed_splits(scan_df: DataFrame) -> DataFrame:
    """Pin a scan's input splits across passes. Spark would otherwise resize them as the executor count changes.

    Rows stay in the JVM, and a retried task rereads the same splits.
    """
    spark = scan_df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan_df._jdf.rdd(), scan_df._jdf.schema()),
        spark,
    )


def _number_lines(lines_df: DataFrame) -> DataFrame:
    """Number lines from 0 by file name and position, regardless of input splits. Checkpoints one row per split."""
    scanned_df = lines_df.select("line_id.*", "file_name", "line_text")
    splits_df = scanned_df.groupBy("file_name", "block").agg(
        F.min("scan_id").alias("first_id"), count("*").alias("n_lines")
    )
    splits_df = checkpointed(splits_df.withColumn("input", lit(0)))
    indexed_splits_df = with_row_index(
        splits_df, ["input"], ["file_name", "block"], "lines_before", weight="n_lines"
    )
    offsets_df = indexed_splits_df.selectExpr(
        "file_name", "block", "lines_before - first_id AS shift"
    )
    return lookup_join(scanned_df, offsets_df, ["file_name", "block"]).select(
        (col("scan_id") + col("shift")).alias("line_id"), "file_name", "line_text"
    )

"""Jobs that process plain text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pointlab.operators.text import (
    PREVIEW_ROWS,
    count_lines,
    count_words,
    document_lines,
    preview_files,
)
from pointlab.sources.files import repartition_small_scan, write_table
from pointlab.sources.lines import list_files, scan_lines
from pointlab.sources.tables import is_table


def count_words_in_files(
    spark: SparkSession, input_path: str, *, column: str = "line_text"
) -> DataFrame:
    """Count the words in UTF-8 text files at a `file:` URI or a path on the default file system.

    If the input is a Parquet table, count the words in `column`.
    """
    if is_table(input_path):
        return count_words(
            repartition_small_scan(
                spark.read.parquet(input_path).select(column), column
            ),
            column,
        )
    return count_words(scan_lines(spark, input_path), "line_text")


def count_lines_in_files(spark: SparkSession, input_path: str) -> DataFrame:
    """Count the lines in each text file, returning 0 for empty files."""
    lines = scan_lines(spark, input_path).select("file_name", lit(1).alias("n_lines"))
    all_files = list_files(spark, input_path).withColumn("n_lines", lit(0))
    return (
        lines.union(all_files)
        .groupBy("file_name")
        .agg(F.sum("n_lines").alias("n_lines"))
    )


def preview_text_files(
    spark: SparkSession, input_path: str, *, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `count` lines of each text file."""
    return preview_files(scan_lines(spark, input_path, ordered=True), count)


def split_documents(
    documents: DataFrame, lines_path: str, *, overwrite: bool = False
) -> DataFrame:
    """Split documents into lines, write them with their positions, and return the line count per document."""
    write_table(document_lines(documents), lines_path, overwrite=overwrite)
    return count_lines(documents)

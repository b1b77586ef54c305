"""Word counts, line counts and previews for text data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, split

from pointlab.functions.text import normalise_line_endings
from pointlab.operators.ordering import top_n_per_group

PREVIEW_ROWS = 5
WORD_SEPARATOR = r"[ \t\n\x0B\f\r]"


def count_words(texts: DataFrame, column: str) -> DataFrame:
    """Count the `occurrences` of each `word`, splitting on ASCII whitespace and preserving case and punctuation."""
    tokens = texts.select(explode(split(column, WORD_SEPARATOR)).alias("word"))
    return (
        tokens.filter(col("word") != "")
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )


def document_lines(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per line, with `doc_id`, a 1-based `line_no` and `line_text`."""
    lines = _split_at_line_endings(documents).selectExpr(
        "doc_id", "posexplode(slice(pieces, 1, size(pieces) - 1))"
    )
    return lines.selectExpr("doc_id", "pos + 1 AS line_no", "col AS line_text")


def count_lines(documents: DataFrame) -> DataFrame:
    """Return `n_lines` for each document, or 0 for null or empty text."""
    return _split_at_line_endings(documents).selectExpr(
        "doc_id", "size(pieces) - 1L AS n_lines"
    )


def preview_files(lines: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `count` lines of each file by `line_order`, with a 1-based `line_no`."""
    first_lines = top_n_per_group(
        lines, ["file_name"], ["line_order"], count, "line_no"
    )
    return first_lines.select("file_name", "line_no", "line_text")


def preview_rows(
    df: DataFrame, order_column: str, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `count` rows by `order_column` without a full sort."""
    return df.orderBy(order_column).limit(count)


def _split_at_line_endings(documents: DataFrame) -> DataFrame:
    """Split each document into a `pieces` array: its lines, plus an empty element after the last line ending."""
    return documents.select(
        "doc_id", split(normalise_line_endings(col("text")), "\n").alias("pieces")
    )

"""String expressions for delimited fields and lines."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, split, when


def has_text(text: Column) -> Column:
    """Check for any character above U+0020. Unlike `trim`, this treats tabs as blank."""
    return text.rlike(r"[^\x00-\x20]")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def split_fields(line: Column, delimiter: str | Column) -> Column:
    """Split on a single punctuation or whitespace character, even inside quotes."""
    return split(line, concat(lit("\\"), lit(delimiter)))


def quote_csv_field(field: Column) -> Column:
    """Quote a field only if it contains a comma or a double quote, doubling any embedded quotes."""
    quote = lit('"')
    quoted = concat(quote, replace(field, quote, lit('""')), quote)
    return when(field.contains(",") | field.contains('"'), quoted).otherwise(field)


def normalise_line_endings(text: Column) -> Column:
    """Terminate every line, including the last, with a single line feed. Null becomes an empty string."""
    terminated = when(text.endswith("\n") | text.endswith("\r"), text).when(
        text != "", concat(text, lit("\n"))
    )
    newline = lit("\n")
    return replace(
        replace(terminated.otherwise(""), lit("\r\n"), newline), lit("\r"), newline
    )

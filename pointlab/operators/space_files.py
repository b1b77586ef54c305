"""Type inference, casting and CSV conversion for space-separated files with per-file headers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    forall,
    get,
    lit,
    lower,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pointlab.functions.numeric import to_integer, to_number
from pointlab.functions.planning import pushdown_barrier
from pointlab.functions.text import empty_to_null, quote_csv_field, split_fields
from pointlab.operators.joins import lookup_join
from pointlab.sources.lines import get_file_headers, with_header

# Ordered from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")


def split_by_header(lines: DataFrame) -> DataFrame:
    """Drop empty lines and split the rest, adding `header`, `is_header`, `names`, `fields` and `fits`.

    `fits` is true if the line has no more fields than the first line of its file.
    """
    non_empty = lines.filter(col("line_text") != "")
    return _with_fields(with_header(non_empty, get_file_headers(non_empty)))


def split_by_likely_header(lines: DataFrame, default_header: str) -> DataFrame:
    """Split like `split_by_header`, but use `default_header` and treat the first line as data if it is not a header.

    A first line is a header if its fields are non-empty, non-numeric and unique (case-insensitive).
    """
    non_empty = lines.filter(col("line_text") != "")
    names = split_fields(lower("header"), " ")
    has_valid_names = forall(
        names, lambda name: (name != "") & to_number(name).isNull()
    )
    is_header = has_valid_names & (size(array_distinct(names)) == size(names))
    headers = get_file_headers(non_empty).select(
        "file_name",
        when(is_header, col("header_id")).alias("header_id"),
        when(is_header, col("header")).otherwise(default_header).alias("header"),
    )
    return _with_fields(with_header(non_empty, headers).fillna({"is_header": False}))


def to_csv_lines(parsed: DataFrame) -> DataFrame:
    """Convert `header` to CSV, and `line_text` too where `fits` is true. Pad short lines with empty fields."""

    def format_csv(array_column: str) -> Column:
        return array_join(transform(array_column, quote_csv_field), ",")

    padding = expr("repeat(',', size(names) - size(fields))")
    line_text = when(col("fits"), concat(format_csv("fields"), padding)).otherwise(
        col("line_text")
    )
    return parsed.withColumns(
        {"line_text": line_text, "header": format_csv("names")}
    ).drop("names", "fields")


def infer_column_types(parsed: DataFrame) -> DataFrame:
    """Return the name, narrowest compatible type and `n_missing` for each column of each file."""
    return (
        _explode_cells(parsed.filter("fits"))
        .groupBy("file_name", "column_no", "column_name")
        .agg(
            _narrowest_type_agg().alias("inferred_type"),
            expr("count_if(value IS NULL AND NOT is_header) AS n_missing"),
        )
    )


def infer_table_types(lines: DataFrame, table_keys: Sequence[str]) -> DataFrame:
    """Return space-separated `column_types` and `n_rows` per table. A table's lines must conform to one `header`."""
    columns = _explode_cells(_with_fields(lines)).groupBy(*table_keys, "column_no")
    columns = columns.agg(
        _narrowest_type_agg().alias("kind"), count_if(~col("is_header")).alias("n_rows")
    )
    ordered_types = sort_array(collect_list(struct("column_no", "kind")))["kind"]
    return columns.groupBy(*table_keys).agg(
        array_join(ordered_types, " ").alias("column_types"),
        F.max("n_rows").alias("n_rows"),
    )


def typed_field(field: Column, data_type: str) -> Column:
    """Cast a field to one of the `INFERRED_TYPES`. Empty or missing fields become null."""
    return {"bigint": to_integer, "double": to_number, "string": empty_to_null}[
        data_type
    ](field)


def typed_cells(lines: DataFrame) -> DataFrame:
    """Parse every line of every file, casting each value to the type inferred for its file and column.

    Files may differ in column names, order and count, so the output has one row per line and column.
    The value, if present, is in `bigint_value`, `double_value` or `string_value`. `line_kind` is `header`,
    `data`, `empty` or `too_long` (more fields than the header). The last two produce a single row with
    no column, and a `too_long` line keeps its full text in `string_value`.
    """
    parsed = split_by_header(lines)
    types = infer_column_types(parsed).select("file_name", "column_no", "inferred_type")
    value = col("value")
    data_type = col("inferred_type")
    cells = lookup_join(
        _explode_cells(parsed), types, ["file_name", "column_no"], "left"
    ).select(
        "file_name",
        "line_id",
        when(col("is_header"), "header")
        .when(col("fits"), "data")
        .otherwise("too_long")
        .alias("line_kind"),
        "column_no",
        "column_name",
        "inferred_type",
        when(data_type == "bigint", to_integer(value)).alias("bigint_value"),
        when(data_type == "double", to_number(value)).alias("double_value"),
        when(data_type == "string", value)
        .when(~col("fits"), col("line_text"))
        .alias("string_value"),
    )
    empty = lines.filter(col("line_text") == "").select(
        "file_name", "line_id", lit("empty").alias("line_kind")
    )
    return cells.unionByName(empty, allowMissingColumns=True)


def _with_fields(lines: DataFrame) -> DataFrame:
    split_columns = {
        "names": split_fields(col("header"), " "),
        "fields": split_fields(col("line_text"), " "),
    }
    return lines.select("*", pushdown_barrier(split_columns)).withColumn(
        "fits", size("fields") <= size("names")
    )


def _narrowest_type_agg() -> Column:
    """Build an aggregate that infers the narrowest type for `value`. All-null columns default to string."""
    value = col("value")
    type_index = (
        when(to_integer(value).isNotNull(), 0)
        .when(to_number(value).isNotNull(), 1)
        .when(value.isNotNull(), 2)
    )
    return get(
        lit(list(INFERRED_TYPES)),
        coalesce(F.max(type_index), lit(len(INFERRED_TYPES) - 1)),
    )


def _explode_cells(parsed: DataFrame) -> DataFrame:
    """Explode each line into `column_no`, `column_name` and `value` rows. These are null where `fits` is false."""
    exploded = parsed.select(
        "*",
        posexplode_outer(when(col("fits"), col("names"))).alias("index", "column_name"),
    )
    value = when(~col("is_header"), empty_to_null(get("fields", "index")))
    return exploded.withColumns({"column_no": col("index") + 1, "value": value}).drop(
        "names", "fields", "index"
    )

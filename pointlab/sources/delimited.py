"""Readers and writers for unquoted delimited text with positional fields and for standard CSV with a header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, get, lit, size
from pyspark.sql.types import DoubleType, StringType, StructType

from pointlab.functions.numeric import to_number
from pointlab.functions.planning import pushdown_barrier
from pointlab.functions.text import empty_to_null, split_fields
from pointlab.sources.files import output_folder
from pointlab.sources.lines import scan_lines

_FIELD_PARSERS = {StringType(): empty_to_null, DoubleType(): to_number}


def parse_fields(
    lines: DataFrame,
    schema: StructType,
    delimiter: str | Column,
    *,
    keep: list[str] | None = None
) -> DataFrame:
    """Parse `line_text` into typed columns, matched to `schema` by position, and add `n_fields`.

    No rows are dropped. Missing fields, empty fields and invalid numbers become null, and extra
    fields are ignored. `keep` lists the fields to extract and defaults to all of them.
    """
    fields = col("_fields")
    columns = {
        field.name: _FIELD_PARSERS[field.dataType](get(fields, index))
        for index, field in enumerate(schema)
        if keep is None or field.name in keep
    }
    split_lines = lines.withColumn("_fields", split_fields(col("line_text"), delimiter))
    return split_lines.select(
        *lines.columns, pushdown_barrier({"n_fields": size(fields), **columns})
    )


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, delimiter: str = ","
) -> DataFrame:
    """Read headerless, unquoted files with the given `schema`, one row per line."""
    return parse_fields(scan_lines(spark, path), schema, delimiter).select(schema.names)


def write_delimited(
    df: DataFrame, path: str, delimiter: str = ",", *, overwrite: bool = False
) -> None:
    """Write headerless files without quoting or trimming. Null becomes an empty field."""
    fields = [coalesce(df[name].cast("string"), lit("")) for name in df.columns]
    with output_folder(df.sparkSession, path, overwrite=overwrite) as output_path:
        df.select(concat_ws(delimiter, *fields)).write.text(output_path)


def read_csv(
    spark: SparkSession, path: str, delimiter: str = ",", *, schema: str | None = None
) -> DataFrame:
    """Read UTF-8 CSV files with a common header. Without `schema`, an extra pass infers the column types.

    Mismatched column names raise an error; use `operators.space_files.typed_cells` for files with different headers.
    """
    return spark.read.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        sep=delimiter,
        header=True,
        enforceSchema=False,
        escape='"',
        recursiveFileLookup=True,
    )


def write_csv(
    df: DataFrame,
    path: str,
    delimiter: str = ",",
    *,
    header: bool = True,
    overwrite: bool = False
) -> None:
    """Write UTF-8 CSV files with standard quoting. If `header` is true, each part file gets a header row."""
    with output_folder(df.sparkSession, path, overwrite=overwrite) as output_path:
        df.write.csv(
            output_path,
            sep=delimiter,
            header=header,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

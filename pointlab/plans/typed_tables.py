"""Convert space-delimited files with mixed schemas into one typed table per header.

The output directory contains `tables/<name>` (Parquet) and `csv/<name>` (CSV) for each header, a
`catalog` mapping each header to its table name and column types, and the `rejected` lines.
"""

from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, concat, get, lit, md5, split, when
from pyspark.sql.types import DataType, StructField, StructType

from pointlab.operators.space_files import (
    INFERRED_TYPES,
    infer_table_types,
    split_by_likely_header,
    typed_field,
)
from pointlab.sources.delimited import write_csv
from pointlab.sources.files import output_folder, write_table
from pointlab.sources.lines import read_lines
from pointlab.workspace import new_scratch_path, create_small_df, temporary_tables

LINK_HEADER = "Latitude Longitude Link"
# Parquet column holding each row's source line ID. The space prevents collisions with header column names.
LINE_ID = "line id"
CATALOG_SCHEMA = "table_name STRING, header STRING, column_types STRING, n_rows BIGINT"
# Maximum number of concurrent table writes. Each table has its own schema, so it needs a separate write.
CONCURRENT_TABLES = 8


def convert_to_typed_tables(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    default_header: str = LINK_HEADER,
    overwrite: bool = False,
) -> DataFrame:
    """Convert space-delimited files to one typed table per header, export each as CSV, and return the catalog.

    Files with identical headers share a table, and headerless files use `default_header`. Each column
    is inferred as the narrowest type that fits its values across all of the table's files. Lines with
    more fields than their header are written to `rejected` with their file name. The input is scanned
    twice, regardless of the number of tables.
    """
    parsed_lines = split_by_likely_header(read_lines(spark, input_path), default_header)
    table_name = when(col("fits"), concat(lit("t"), md5("header"))).alias("table_name")
    lines = parsed_lines.select(
        "line_id", "file_name", "line_text", "header", "is_header", table_name
    )
    with output_folder(
        spark, output_path, overwrite=overwrite
    ) as target_dir, temporary_tables(spark, "typed-tables"):
        lines = write_table(
            lines, new_scratch_path(spark, "lines"), partition_by=["table_name"]
        )
        rejected_lines = lines.filter("table_name IS NULL").select(
            "line_id", "file_name", "line_text"
        )
        rejected_lines.write.parquet(f"{target_dir}/rejected")
        table_schemas = infer_table_types(
            lines.filter("table_name IS NOT NULL"), ["table_name", "header"]
        )
        catalog = write_table(table_schemas, f"{target_dir}/catalog")
        with ThreadPoolExecutor(CONCURRENT_TABLES) as pool:
            list(
                pool.map(
                    partial(_deliver, lines, target_dir), catalog.toLocalIterator()
                )
            )
    return read_catalog(spark, output_path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the table catalog from an output directory. Both `header` and `column_types` are space-delimited."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(f"{path}/catalog")


def read_typed_table(spark: SparkSession, path: str, entry: Row) -> DataFrame:
    """Read the table for a catalog entry, with `LINE_ID` followed by the header columns."""
    columns = zip(
        [LINE_ID, *entry.header.split(" ")],
        ["bigint", *entry.column_types.split(" ")],
        strict=True,
    )
    schema = StructType(
        [StructField(name, DataType.fromDDL(dtype)) for name, dtype in columns]
    )
    return spark.read.schema(schema).parquet(f"{path}/tables/{entry.table_name}")


def read_all_typed_rows(spark: SparkSession, path: str) -> DataFrame:
    """Union all tables into a common schema with one array of values per data type, in column order."""

    def read_with_common_schema(entry: Row) -> DataFrame:
        dtypes = {
            f"column_{index}": dtype
            for index, dtype in enumerate(entry.column_types.split(" "))
        }
        arrays_by_type = {
            dtype: array(*(name for name in dtypes if dtypes[name] == dtype))
            for dtype in INFERRED_TYPES
        }
        return (
            read_typed_table(spark, path, entry)
            .toDF("line_id", *dtypes)
            .select(
                "line_id",
                lit(entry.header),
                lit(entry.column_types),
                *(
                    values.cast(f"array<{dtype}>")
                    for dtype, values in arrays_by_type.items()
                ),
            )
        )

    array_columns_ddl = ", ".join(
        f"{dtype}_values ARRAY<{dtype}>" for dtype in INFERRED_TYPES
    )
    empty_df = create_small_df(
        spark,
        [],
        f"line_id BIGINT, header STRING, column_types STRING, {array_columns_ddl}",
    )
    return reduce(
        DataFrame.union,
        map(read_with_common_schema, read_catalog(spark, path).toLocalIterator()),
        empty_df,
    )


def _deliver(lines: DataFrame, folder: str, entry: Row) -> None:
    data_lines = lines.filter(
        (col("table_name") == entry.table_name) & ~col("is_header")
    )
    typed_columns = [
        typed_field(get("fields", index), dtype)
        for index, dtype in enumerate(entry.column_types.split(" "))
    ]
    typed_df = data_lines.withColumn("fields", split("line_text", " ")).select(
        "line_id", *typed_columns
    )
    typed_df.toDF(LINE_ID, *entry.header.split(" ")).write.parquet(
        f"{folder}/tables/{entry.table_name}"
    )
    write_csv(
        read_typed_table(lines.sparkSession, folder, entry).drop(LINE_ID),
        f"{folder}/csv/{entry.table_name}",
    )

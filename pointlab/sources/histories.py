"""Read, validate, write and repair the JSON histories of clustering runs.

A history is a JSON object with four integer map bounds and one key ("0", "1", ...) per iteration.
Each iteration is an object of six parallel arrays with one element per cluster.
"""

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    forall,
    format_string,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from pointlab.functions.planning import pushdown_barrier
from pointlab.sources.files import repartition_small_scan, output_folder
from pointlab.sources.lines import source_file_name
from pointlab.sources.tables import SCHEMAS, is_table

# Keys of the history format: the map bounds, and the per-iteration arrays with their element types.
BOUNDS = ("min_long", "max_long", "min_lat", "max_lat")
LISTS = {
    "label": "INT",
    "count": "BIGINT",
    "longitude": "DOUBLE",
    "latitude": "DOUBLE",
    "width": "DOUBLE",
    "height": "DOUBLE",
}

PIECE_SCHEMA = (
    "document_no INT, n_iterations INT, min_long INT, max_long INT, min_lat INT, max_lat INT,"
    " is_latest BOOLEAN, history_json STRING"
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_SPACE = re.compile(r"[ \t\n\r]*")


def read_histories(spark: SparkSession, path: str) -> DataFrame:
    """Read `run_id` and `history_json` from a Parquet table, or from JSON files with one row per file.

    JSON input also includes `file_name`. The `run_id` is a hash of that name, unless the file was
    written by `write_history_files`.
    """
    if is_table(path):
        return repartition_small_scan(
            spark.read.schema(SCHEMAS["cluster_histories"]).parquet(path), "run_id"
        )
    return add_run_ids(
        spark.read.text(path, wholetext=True, recursiveFileLookup=True), path
    )


def add_run_ids(text_df: DataFrame, path: str) -> DataFrame:
    """Derive `run_id`, `file_name` and `history_json` from a batch or streaming whole-file read of `path`."""
    file_name = source_file_name(text_df.sparkSession, path)
    run_id = coalesce(
        regexp_extract(file_name, r"\Arun_id=(-?[0-9]+)/part-", 1).try_cast("bigint"),
        xxhash64(file_name),
    )
    return text_df.select(
        run_id.alias("run_id"),
        file_name.alias("file_name"),
        col("value").alias("history_json"),
    )


def validate_histories(histories_df: DataFrame) -> DataFrame:
    """Add the parsed `bounds` and `iterations`, and a `fault` error code that is null for valid histories."""
    text = col("history_json")
    iteration_entries = F.filter(
        map_entries("_members"), lambda entry: ~entry.key.isin(*BOUNDS)
    )
    parsed_columns = {
        "_is_one_object": col("_members").isNotNull(),
        "bounds": from_json(
            text, ", ".join(f"{name} INT" for name in BOUNDS), _STRICT_JSON
        ),
        "iterations": transform(iteration_entries, _parse_iteration),
    }
    parsed_df = with_json_members(histories_df).select(
        *histories_df.columns, pushdown_barrier(parsed_columns)
    )
    iteration_numbers = col("iterations.iteration")
    # Once parsed into a map value, an iteration encoded as a JSON string is indistinguishable from an object.
    has_quoted_iteration = text.rlike(r'"[0-9]++"\s*+:\s*+"\s*+\{')
    error_code = (
        when(~col("_is_one_object"), "not_one_object")
        .when(
            expr(" OR ".join(f"bounds.{name} IS NULL" for name in BOUNDS)), "bad_bounds"
        )
        .when(
            F.size(array_distinct(array_compact(iteration_numbers)))
            < F.size(iteration_numbers),
            "bad_iteration_key",
        )
        .when(
            ~forall("iterations.lists", _are_valid_parallel_arrays)
            | has_quoted_iteration,
            "bad_lists",
        )
    )
    return parsed_df.select(
        *histories_df.columns,
        "bounds",
        "iterations",
        pushdown_barrier({"fault": error_code}),
    )


def history_rows(checked: DataFrame) -> DataFrame:
    """Flatten the valid histories from `validate_histories` into one row per iteration and cluster."""
    iterations_df = checked.where("fault IS NULL").select(
        "run_id", "bounds", inline("iterations")
    )
    clusters = inline(arrays_zip(*(col("lists")[name].alias(name) for name in LISTS)))
    return iterations_df.select(
        "run_id", "iteration", clusters, "bounds.*"
    ).withColumnRenamed("count", "n")


def history_content_hash() -> Column:
    """Hash a valid history from `validate_histories`, ignoring whitespace and the order of keys and labels."""

    def normalize_iteration(entry: Column) -> Column:
        return struct(
            entry.iteration,
            sort_array(arrays_zip(*(entry.lists[name] for name in LISTS))),
        )

    return xxhash64("bounds", sort_array(transform("iterations", normalize_iteration)))


def load_histories(spark: SparkSession, path: str) -> DataFrame:
    """Load the cluster rows of all valid histories at `path`."""
    return history_rows(validate_histories(read_histories(spark, path)))


def load_latest_runs(spark: SparkSession, path: str) -> DataFrame:
    """Like `load_histories`, but use the last complete run when a file contains several."""
    fragments = _split_malformed_json(col("_members").isNull())
    latest_json = coalesce(
        get(F.filter(fragments, lambda fragment: fragment.is_latest), 0).history_json,
        "history_json",
    )
    histories_df = with_json_members(read_histories(spark, path)).select(
        "run_id", pushdown_barrier({"history_json": latest_json})
    )
    return history_rows(validate_histories(histories_df))


def render_histories(rows: DataFrame) -> DataFrame:
    """Serialize rows to `run_id` and `history_json`, with iterations and labels sorted. Inverse of `history_rows`."""
    clusters = sort_array(collect_list(struct(*LISTS)))
    arrays_json = to_json(struct(*(clusters[name].alias(name) for name in LISTS)))
    # Both aggregations reuse one shuffle on run_id. Each run is one document, so it must fit in a task anyway.
    by_iteration = (
        rows.repartition("run_id")
        .withColumnRenamed("n", "count")
        .groupBy("run_id", *BOUNDS, "iteration")
    )
    members_df = by_iteration.agg(
        format_string('"%s":%s', "iteration", arrays_json).alias("member")
    )
    sorted_members = sort_array(collect_list(struct("iteration", "member")))["member"]
    bounds = [format_string(f'"{name}":%s', name) for name in BOUNDS]
    document = format_string("{%s}", concat_ws(",", *bounds, sorted_members))
    return (
        members_df.groupBy("run_id", *BOUNDS)
        .agg(document.alias("history_json"))
        .drop(*BOUNDS)
    )


def write_history(rows: DataFrame, path: str, *, overwrite: bool = False) -> None:
    """Write one run's cluster rows to a directory as a single JSON file. Never appends to existing output."""
    document_df = (
        render_histories(rows.withColumn("run_id", lit(0)))
        .coalesce(1)
        .select("history_json")
    )
    with output_folder(rows.sparkSession, path, overwrite=overwrite) as target:
        document_df.write.text(target)


def write_history_files(
    histories_df: DataFrame, path: str, *, overwrite: bool = False
) -> None:
    """Write each `history_json` to its own file, partitioned by `run_id`, which must be unique."""
    with output_folder(histories_df.sparkSession, path, overwrite=overwrite) as target:
        histories_df.select("run_id", "history_json").write.partitionBy("run_id").text(
            target
        )


def split_histories(histories_df: DataFrame) -> DataFrame:
    """Split concatenated JSON objects into one `PIECE_SCHEMA` row per object.

    Any trailing content after the last complete object is returned as a row with a null `document_no`.
    """
    whole_document = struct(
        lit(1), F.size("iterations"), "bounds.*", lit(True), "history_json"
    )
    fragments = coalesce(
        _split_malformed_json(col("fault").isNotNull()),
        F.array(whole_document.cast(f"STRUCT<{PIECE_SCHEMA}>")),
    )
    return validate_histories(histories_df).select(
        *histories_df.drop("history_json").columns, inline(fragments)
    )


def with_json_members(df: DataFrame, column: str = "history_json") -> DataFrame:
    """Add `_members`, a map of the top-level keys and values, or null unless `column` is exactly one JSON object."""
    text, objects = col(column), col("_objects")
    # Spark stops parsing after the first JSON value. Wrap the text in an array and append a sentinel
    # object that the text cannot contain, to detect input that is not exactly one value.
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(lit("["), text, lit(',{"end":'), sentinel, lit("}]"))
    parsed_df = df.withColumn(
        "_objects", from_json(wrapped_json, "ARRAY<MAP<STRING, STRING>>", _STRICT_JSON)
    )
    is_one_object = (F.size(objects) == 2) & (get(objects, 1)["end"] == sentinel)
    return parsed_df.select(
        *df.columns, when(is_one_object, get(objects, 0)).alias("_members")
    )


def _split_malformed_json(is_malformed: Column) -> Column:
    """Split malformed JSON into fragments. Other rows return null, and their text never leaves the JVM.

    Uses a Python UDF because Spark's JSON functions cannot report where an object ends.
    """
    return_type = ArrayType(StructType.fromDDL(PIECE_SCHEMA))
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def split(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if text is None else list(_pieces(text))
                for text in texts.to_pylist()
            ],
            arrow_type,
        )

    return split(when(is_malformed, coalesce("history_json", lit(""))))


def _parse_iteration(entry: Column) -> Column:
    iteration_number = when(entry.key.rlike(r"\A[0-9]++\z"), entry.key.try_cast("int"))
    schema = ", ".join(
        f"{name} ARRAY<{element_type}>" for name, element_type in LISTS.items()
    )
    return struct(
        iteration_number.alias("iteration"),
        from_json(entry.value, schema, _STRICT_JSON).alias("lists"),
    )


def _are_valid_parallel_arrays(lists: Column) -> Column:
    """Check that all six arrays are present, contain no nulls and have one element per distinct label."""
    n_labels = array_size(array_distinct(lists["label"]))
    sizes = [
        array_size(array)
        for name in LISTS
        for array in (lists[name], array_compact(lists[name]))
    ]
    return coalesce(forall(F.array(*sizes), lambda size: size == n_labels), lit(False))


def _pieces(text: str) -> Iterator[dict]:
    decoder = json.JSONDecoder(parse_constant=_reject_json_constant)
    fragments = []
    start = _JSON_SPACE.match(text).end()
    while text.startswith("{", start):
        try:
            document, end = decoder.raw_decode(text, start)
        except (ValueError, RecursionError):
            break
        bounds = {
            name: document[name] for name in BOUNDS if _is_int32(document.get(name))
        }
        n_iterations = sum(key.isascii() and key.isdigit() for key in document)
        fragments.append(
            {"n_iterations": n_iterations, **bounds, "history_json": text[start:end]}
        )
        start = _JSON_SPACE.match(text, end).end()
    for document_no, fragment in enumerate(fragments, start=1):
        yield {
            "document_no": document_no,
            "is_latest": document_no == len(fragments),
            **fragment,
        }
    if start < len(text):
        yield {"history_json": text[start:]}


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _is_int32(value: object) -> bool:
    return type(value) is int and -(2**31) <= value < 2**31

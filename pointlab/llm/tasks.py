"""Helpers for passing texts to Python tasks in bounded chunks and caching expensive objects on workers."""

import os
import uuid
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.types import StructType

from pointlab.functions.planning import quoted_column
from pointlab.llm.arrays import weighted_ranges

CHUNK_BYTES = 1 << 20
MAX_TOKENIZER_BYTES = 64 << 20
# When enabled, Spark removes a query's shuffle files as soon as the query finishes.
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class WorkerSingleton:
    """An object that each Python worker builds once from broadcast data and reuses across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *data: object) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self):
        """Return this worker's instance, building it on first use. A replacement worker builds its own."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["data"])
        return cache["built"]


def read_tokenizer_file(path: str) -> bytes:
    """Read a vocabulary file on the driver. Relative paths are resolved against `TOKENIZER_DIR`, if set."""
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{file} is too large to broadcast as a vocabulary.")
    return file.read_bytes()


def sanitize_text(column: str) -> Column:
    """Normalize a text column for operators, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a struct named `row`, so operators can add columns without name collisions."""
    return struct(*map(quoted_column, df.columns)).alias("row")


def unpack_row_with_results(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Expand the struct created by `pack_row` and append `results`, replacing columns with the same names."""
    renames = {temp_column_name(): name for name in results}
    result_columns = (
        results[name].alias(temp_name) for temp_name, name in renames.items()
    )
    return (
        df.select("row.*", *result_columns).drop(*results).withColumnsRenamed(renames)
    )


def with_computed_columns(
    df: DataFrame, source: Column, schema: str, compute: Callable[[pa.Array], list]
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to chunks of `source`, without a shuffle.

    Only `source` is sent to Python. Input columns with the same name as a result are replaced.
    """
    result_type = StructType.fromDDL(schema)

    @arrow_udf(result_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            pa.record_batch({"source": values}) for values in batches
        ):
            yield pa.StructArray.from_arrays(
                compute(chunk["source"]), result_type.names
            )

    # Filters on a generator's output are not pushed below it, so they cannot cause the UDF to run twice.
    temp_name = temp_column_name()
    computed = df.withColumn(temp_name, compute_udf(source)).drop(*result_type.names)
    return computed.select("*", inline(array(temp_name))).drop(temp_name)


def iter_chunks(
    batches: Iterator[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks using the `chunk_ranges` of its first column."""
    for batch in batches:
        for start, end in chunk_ranges(batch[0], limit):
            yield batch[start:end]
        # Workers are reused across stages, and Arrow would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()


def chunk_ranges(
    values: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Split texts or lists into consecutive ranges of about `limit` bytes or items. A larger value gets its own range."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return weighted_ranges(lengths.fill_null(0).to_numpy() + 8, limit)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their n + 1 boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from `data` and its boundary offsets. The inverse of `flatten_to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

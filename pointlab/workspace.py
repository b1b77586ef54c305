"""Helpers for storing intermediate results and moving small datasets between the driver and Spark."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from urllib.parse import urlparse
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_IN_SHARED_FOLDER: WeakSet[DataFrame] = WeakSet()
_RUN_FOLDER: ContextVar[str | None] = ContextVar("run_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="pointlab-")
    folder = folder.rstrip("/")
    if checkpoint_dir is None or urlparse(folder).path not in checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared folder."""
    parent = _RUN_FOLDER.get() or f"{get_shared_folder(spark)}/pointlab"
    return f"{parent}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_tables(spark: SparkSession, purpose: str) -> Iterator[None]:
    """Scope scratch paths and `materialize_parquet` tables to a temporary folder that is deleted on exit.

    Output that must outlive the block has to be written to a path obtained outside it.
    """
    folder = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        new_scratch_path(spark, purpose)
    )
    token = _RUN_FOLDER.set(folder.toString())
    try:
        yield
    finally:
        _RUN_FOLDER.reset(token)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def checkpointed(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder to survive executor loss, unless it is already stored there."""
    if frame not in _IN_SHARED_FOLDER:
        get_shared_folder(frame.sparkSession)
        frame = frame.checkpoint()
        _IN_SHARED_FOLDER.add(frame)
    return frame


def materialize_parquet(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet, which is smaller than a checkpoint and supports column pruning."""
    path = new_scratch_path(frame.sparkSession, purpose)
    frame.write.parquet(path)
    table = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _IN_SHARED_FOLDER.add(table)
    return table


def materialize_with_metrics(
    frame: DataFrame, store: Callable[[DataFrame], DataFrame], *aggregates: Column
) -> tuple[DataFrame, tuple]:
    """Materialize a DataFrame using `store` and return it with global aggregates observed in the same pass.

    The metrics are observed in the write stage, where retried tasks are counted only once.
    """
    observation = Observation()
    stored_df = store(
        frame.observe(
            observation, *(agg.alias(f"total_{i}") for i, agg in enumerate(aggregates))
        )
    )
    return stored_df, tuple(observation.get.values())


def checkpoint_with_metrics(
    frame: DataFrame, *aggregates: Column
) -> tuple[DataFrame, tuple]:
    """Checkpoint a DataFrame and compute global aggregates, in a separate pass only if it is already stored."""
    if frame in _IN_SHARED_FOLDER:
        return frame, tuple(frame.agg(*aggregates).first())
    return materialize_with_metrics(frame, checkpointed, *aggregates)


def materialize_parquet_with_metrics(
    frame: DataFrame, purpose: str, *aggregates: Column
) -> tuple[DataFrame, tuple]:
    """Materialize a DataFrame as Parquet and compute global aggregates in the same pass."""
    return materialize_with_metrics(
        frame, partial(materialize_parquet, purpose=purpose), *aggregates
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the block. Lost partitions are recomputed from its lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Override a Spark SQL setting for queries planned inside the block."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a model. Uses Arrow to avoid Python worker tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_at_most(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise an error rather than truncate if there are more than `limit`."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}.")
    return rows

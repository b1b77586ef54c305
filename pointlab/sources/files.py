"""File and directory utilities for any file system Spark supports. None of them delete data."""

import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from pointlab.functions.planning import quoted_column

log = logging.getLogger(__name__)

WILDCARD = re.compile(r"[*?\[\]{}\\]")
ROW_GROUP_BYTES = 128 * 2**20


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, for readers that do not use Spark's default file system."""
    return _locate(spark, path)[1].toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_partitions(spark: SparkSession, folder: str, column: str) -> dict[str, str]:
    """Map each partition value to its `<column>=<value>` directory, in lexicographic order."""
    prefix = f"{column}="
    names = [name for name in list_names(spark, folder) if name.startswith(prefix)]
    return {name.removeprefix(prefix): f"{folder}/{name}" for name in names}


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, hadoop_path = _locate(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file. Raise `FileExistsError` if `path` already exists."""
    file_system, hadoop_path = _locate(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists.")
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target path must not exist."""
    file_system, target_path = _locate(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        _locate(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}.")


def get_input_folder_depth(spark: SparkSession, path: str) -> int:
    """Return the depth, from the root, of the base directory of an input file, directory or glob."""
    file_system, hadoop_path = _locate(spark, path)
    while WILDCARD.search(hadoop_path.toString()) or file_system.isFile(hadoop_path):
        hadoop_path = hadoop_path.getParent()
    return hadoop_path.depth()


def repartition_small_scan(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition a small Parquet scan across all cores before expensive per-row work.

    Each row group is read by a single task, so an input with far fewer row groups than cores
    would leave most cores idle. Larger inputs are not shuffled.
    """
    spark = scan_df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    paths = scan_df.inputFiles()
    if len(paths) >= n_cores:
        return scan_df
    resolved_paths = (_locate(spark, unquote(path)) for path in paths)
    n_bytes = sum(
        file_system.getFileStatus(hadoop_path).getLen()
        for file_system, hadoop_path in resolved_paths
    )
    return (
        scan_df.repartition(n_cores, key)
        if n_bytes < n_cores * ROW_GROUP_BYTES / 4
        else scan_df
    )


@contextmanager
def output_folder(
    spark: SparkSession, path: str, *, overwrite: bool = False
) -> Iterator[str]:
    """Yield the directory to write to: `path` itself, or a staging directory that replaces it on success.

    An existing directory raises `FileExistsError` unless `overwrite` is set. When overwriting, it stays
    in place until the new output is complete and is then kept as a backup at `<path>.replaced-<id>`.
    """
    path = path.rstrip("/")
    if not exists(spark, path):
        yield path
        return
    if not overwrite:
        raise FileExistsError(
            f"{path} already exists; ask for overwrite to replace it."
        )
    suffix = uuid.uuid4().hex[:12]
    staging_path = f"{path}.pending-{suffix}"
    backup_path = f"{path}.replaced-{suffix}"
    yield staging_path
    move(spark, path, backup_path)
    move(spark, staging_path, path)
    log.info("The earlier content of %s is kept at %s", path, backup_path)


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    overwrite: bool = False,
) -> DataFrame:
    """Write `df` as Parquet and return a DataFrame that reads the written data back."""
    spark = df.sparkSession
    with output_folder(spark, path, overwrite=overwrite) as target:
        df.write.partitionBy(*partition_by).parquet(target)
    return (
        spark.read.schema(df.schema)
        .parquet(path)
        .select(*map(quoted_column, df.columns))
    )


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and qualified `Path`. PySpark has no file system API of its own."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)

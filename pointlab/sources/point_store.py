"""Spatially clustered point storage, so that a map window query reads little more than the nearby points.

Each source's points are written to Parquet files in Hilbert curve order, so every file, row group and page
covers a compact area. An index of file extents is used for file pruning, and Parquet statistics
skip data within each file. A file contained in a single cell is counted from the index alone.

The store has three Parquet tables: `points`, the `files` index, and `sources` (count and extent per source).
Each load adds a segment of files, which becomes visible only once it is committed to the index. An interrupted
load therefore has no effect, and queries can run during a load. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    replace,
    substring_index,
    url_decode,
    xxhash64,
)

from pointlab.functions.curves import with_curve_index
from pointlab.functions.grid import Extent, extent_aggregates, hull_aggregates
from pointlab.functions.planning import any_of
from pointlab.sources.files import create_file, exists, output_folder
from pointlab.sources.stored import AppendTable
from pointlab.workspace import (
    collect_at_most,
    create_small_df,
    temporary_tables,
    materialize_parquet,
    materialize_parquet_with_metrics,
)

POINTS_PER_FILE = 8_000_000
POINTS_PER_PAGE = 2_048
PAGES_PER_ROW_GROUP = 64
MAX_SOURCES = 1_000
# Queries that overlap more files than this scan the whole folder; Spark still skips row groups.
MAX_LISTED_FILES = 10_000

POINT_SCHEMA = "source STRING, longitude DOUBLE, latitude DOUBLE"
SOURCE_SCHEMA = "source STRING, n_points BIGINT, min_lon DOUBLE, max_lon DOUBLE, min_lat DOUBLE, max_lat DOUBLE"
FILE_SCHEMA = f"file STRING, {SOURCE_SCHEMA}"
ABSORBED = "absorbed.json"

_COLUMNS = ["source", "longitude", "latitude"]
_POINT_BYTES = 16


class PointLoad(NamedTuple):
    """Metadata for one load of points: its caller-supplied `name`, content `fingerprint` and `segment` ID."""

    name: str
    fingerprint: str
    segment: str


class PointStore:
    """A snapshot of a point store as of its last committed load. Opening it takes one directory listing."""

    def __init__(self, spark: SparkSession, path: str):
        index = _index_table(spark, path)
        self._spark = spark
        self._path = path
        self.deliveries = _list_loads(index)
        if not self.deliveries:
            raise ValueError(f"There is no point store at {path}.")
        self.files = index.read()
        self.sources = spark.read.schema(SOURCE_SCHEMA).parquet(
            f"{path}/sources/{self.deliveries[-1].segment}"
        )

    @classmethod
    def started(cls, spark: SparkSession, path: str) -> "PointStore":
        """Open the store at `path`, initialising an empty one if no load has been committed there."""
        if _index_table(spark, path).loads:
            return cls(spark, path)
        return cls.extend(create_small_df(spark, [], POINT_SCHEMA), path, "start")

    @classmethod
    def build(
        cls,
        points: DataFrame,
        path: str,
        *,
        overwrite: bool = False,
        **size_options: int,
    ) -> "PointStore":
        """Create a store, passing `size_options` to `extend`. Fail if one exists, unless `overwrite` is set."""
        with output_folder(points.sparkSession, path, overwrite=overwrite) as target:
            cls.extend(points, target, "initial", **size_options)
        return cls(points.sparkSession, path)

    @classmethod
    def extend(
        cls,
        points: DataFrame,
        path: str,
        load_name: str,
        *,
        points_per_file: int = POINTS_PER_FILE,
        points_per_page: int = POINTS_PER_PAGE,
    ) -> "PointStore":
        """Append a load of finite positions with their `source`, evaluating and shuffling the input once.

        Duplicates and out-of-range positions are kept, without rounding. A heavily skewed position is
        spread over as many files as needed. Existing points are not read or rewritten. If `load_name`
        is already committed, the load is skipped when its points match and rejected when they differ.
        """
        spark = points.sparkSession
        hash_sum = F.sum(xxhash64(*_COLUMNS).cast("decimal(28)"))
        index = _index_table(spark, path)
        with temporary_tables(spark, "point-store"):
            staged_df, (n_points, digest) = materialize_parquet_with_metrics(
                points.select(_COLUMNS), "points", count("*"), hash_sum
            )
            load = PointLoad(
                load_name, f"{n_points}x{digest or 0}", uuid.uuid4().hex[:12]
            )
            fingerprints = _get_load_fingerprints(spark, path, _list_loads(index))
            if load_name not in fingerprints:
                n_files = max(1, -(-n_points // points_per_file))
                files = _write_segment(
                    staged_df, f"{path}/points", load.segment, n_files, points_per_page
                )
                by_source = index.read().unionByName(files).groupBy("source")
                source_stats_df = by_source.agg(
                    F.sum("n_points").alias("n_points"), *hull_aggregates()
                )
                source_stats_df.write.parquet(f"{path}/sources/{load.segment}")
                index.append("_".join(load), files)
            elif fingerprints[load_name] != load.fingerprint:
                raise ValueError(
                    f"{path} already holds other points as the delivery {load_name!r}."
                )
        return cls(spark, path)

    @cached_property
    def extents(self) -> dict[str, Extent]:
        """The stored extent of each non-empty source."""
        return {
            row.source: Extent(*row[2:])
            for row in collect_at_most(self.sources, MAX_SOURCES, "sources")
        }

    def compacted(
        self, path: str, *, overwrite: bool = False, **size_options: int
    ) -> "PointStore":
        """Write a single-segment copy of the store. Load fingerprints are retained, so replays stay idempotent."""
        fingerprints = _get_load_fingerprints(self._spark, self._path, self.deliveries)
        with output_folder(self._spark, path, overwrite=overwrite) as target:
            create_file(
                self._spark, f"{target}/{ABSORBED}", json.dumps(fingerprints).encode()
            )
            self.extend(
                self.all_points(),
                target,
                f"compaction-{len(fingerprints)}",
                **size_options,
            )
        return type(self)(self._spark, path)

    def all_points(self) -> DataFrame:
        """Return the points from all committed loads."""
        return self._read([f"segment={load.segment}" for load in self.deliveries])

    def within(self, windows: Mapping[str, Sequence[Extent]]) -> DataFrame:
        """Return each point inside any of its source's windows once, edges included. Intended for a few windows."""
        return self._inside(windows, self._touched(windows).take(MAX_LISTED_FILES + 1))

    def weighted_within(
        self, windows: Mapping[str, Sequence[Extent]], use_index_count: Column
    ) -> DataFrame:
        """Like `within`, but add an `n_points` weight giving the number of points each row represents.

        An overlapping file whose index row satisfies `use_index_count` is not opened. All of its points
        are represented by its south-west corner, even if that lies outside the windows.
        """
        overlapping_df = self._touched(windows)
        files = overlapping_df.filter(~use_index_count).take(MAX_LISTED_FILES + 1)
        points = self._inside(windows, files).withColumn(
            "n_points", lit(1).cast("bigint")
        )
        if len(files) > MAX_LISTED_FILES:
            return points
        counts_df = overlapping_df.filter(use_index_count).withColumnsRenamed(
            {"min_lon": "longitude", "min_lat": "latitude"}
        )
        return points.union(counts_df.select(points.columns))

    def _touched(self, windows: Mapping[str, Sequence[Extent]]) -> DataFrame:
        predicates = [
            (col("source") == source) & any_of([*map(_overlaps, extents)])
            for source, extents in windows.items()
        ]
        return self.files.filter(any_of(predicates))

    def _inside(
        self, windows: Mapping[str, Sequence[Extent]], files: Sequence[Row]
    ) -> DataFrame:
        use_file_list = len(files) <= MAX_LISTED_FILES
        source_dfs = [create_small_df(self._spark, [], POINT_SCHEMA)]
        for source, extents in windows.items():
            source_files = [row.file for row in files if row.source == source]
            if source_files or not use_file_list:
                points = (
                    self._read(source_files) if use_file_list else self.all_points()
                )
                is_inside = any_of([window.holds_position() for window in extents])
                source_dfs.append(
                    points.filter(col("source") == source).filter(is_inside)
                )
        return reduce(DataFrame.unionByName, source_dfs)

    def _read(self, names: Sequence[str]) -> DataFrame:
        return _scan_point_files(self._spark, f"{self._path}/points", names).select(
            _COLUMNS
        )


def _index_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, f"{path}/files", FILE_SCHEMA)


def _list_loads(index: AppendTable) -> list[PointLoad]:
    return [PointLoad(*load_id.rsplit("_", 2)) for load_id in index.loads]


def _get_load_fingerprints(
    spark: SparkSession, path: str, deliveries: Sequence[PointLoad]
) -> dict[str, str]:
    """Return fingerprints by load name, including those of loads merged by compaction."""
    manifest_path = f"{path}/{ABSORBED}"
    compacted = (
        json.loads(spark.read.text(manifest_path).first().value)
        if exists(spark, manifest_path)
        else {}
    )
    return compacted | {load.name: load.fingerprint for load in deliveries}


def _scan_point_files(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> DataFrame:
    reader = spark.read.schema(f"{POINT_SCHEMA}, segment STRING").option(
        "basePath", folder
    )
    return reader.parquet(*(f"{folder}/{name}" for name in names))


def _write_segment(
    staged_df: DataFrame, folder: str, segment: str, n_files: int, points_per_page: int
) -> DataFrame:
    """Write Parquet-backed points in Hilbert curve order and return the index rows for the new files."""
    options = {
        "parquet.page.row.count.limit": points_per_page,
        "parquet.block.size": points_per_page * PAGES_PER_ROW_GROUP * _POINT_BYTES,
        # Parquet's dictionary filter treats -0.0 as less than 0.0, which would drop points on a window's edge.
        "parquet.enable.dictionary": False,
        "compression": "zstd",
    }
    salted_df = staged_df.withColumn(
        "salt", F.hash("_metadata.file_name", "_metadata.row_index")
    )
    partitioned_df = with_curve_index(salted_df, "place").repartitionByRange(
        n_files, "source", "place", "salt"
    )
    sorted_df = partitioned_df.sortWithinPartitions("source", "place").select(_COLUMNS)
    sorted_df.write.options(**options).partitionBy("source").parquet(
        f"{folder}/segment={segment}"
    )

    rel_path = url_decode(
        replace(substring_index("_metadata.file_path", "/", -3), lit("+"), lit("%2B"))
    )
    by_file = _scan_point_files(
        staged_df.sparkSession, folder, [f"segment={segment}"]
    ).groupBy(rel_path.alias("file"), "source")
    return materialize_parquet(
        by_file.agg(count("*").alias("n_points"), *extent_aggregates()), "files"
    )


def _overlaps(window: Extent) -> Column:
    """Test whether a file's extent intersects the window. Adding 0.0 blocks pushdown, so Spark handles signed zeros."""
    file_extent = Extent(*(bound + 0.0 for bound in Extent.of_row()))
    overlaps_lon = (file_extent.min_lon <= window.max_lon) & (
        file_extent.max_lon >= window.min_lon
    )
    return (
        overlaps_lon
        & (file_extent.min_lat <= window.max_lat)
        & (file_extent.max_lat >= window.min_lat)
    )

"""Versioned Parquet tables with atomic, idempotent loads.

Each load is written to a new `version=...` folder and committed by creating a marker of that name in
the table's log folder. An interrupted write therefore leaves the table unchanged, an already committed
load is skipped, and opening the table takes one directory listing. Concurrent writers are not supported.
Cleanup of versions superseded by compaction is left to the owner's retention policy.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from pointlab.sources import files
from pointlab.workspace import create_small_df

LOG = "_loads"
MAX_LIVE_VERSIONS = 16

Combiner = Callable[[DataFrame], DataFrame]


class _Version(NamedTuple):
    """A committed version folder, covering load numbers `first` through `number`."""

    number: int
    first: int
    attempt: str
    load_id: str

    @classmethod
    def named(cls, name: str) -> "_Version":
        number, first, attempt, load_id = name.split("-", 3)
        return cls(int(number), int(first), attempt, unquote(load_id))

    @property
    def name(self) -> str:
        return f"{self.number:09d}-{self.first}-{self.attempt}-{quote(self.load_id, safe='')}"


class _VersionedTable:
    """Base class that tracks the committed versions under a path."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.columns = StructType.fromDDL(schema).names
        versions = map(_Version.named, files.list_names(spark, f"{self.path}/{LOG}"))
        self._versions = {version.load_id: version for version in versions}

    @property
    def loads(self) -> list[str]:
        """The IDs of the committed loads, oldest first."""
        return list(self._versions)

    def _folder(self, version: _Version) -> str:
        return f"{self.path}/version={version.name}"

    def _write(
        self, load_id: str, rows: DataFrame, superseded: Sequence[_Version] = ()
    ) -> None:
        number = len(self._versions)
        version = _Version(
            number,
            min([number, *(v.first for v in superseded)]),
            uuid.uuid4().hex[:8],
            load_id,
        )
        rows.select(self.columns).write.parquet(
            self._folder(version), partitionBy=self.partition_by
        )
        files.create_file(self.spark, f"{self.path}/{LOG}/{version.name}")
        self._versions[load_id] = version

    def _read(self, versions: Sequence[_Version]) -> DataFrame:
        if not versions:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, versions)).select(self.columns)


class AppendTable(_VersionedTable):
    """An append-only table, read as the union of its loads."""

    def append(self, load_id: str, rows: DataFrame) -> bool:
        """Append `rows` unless `load_id` is already committed. Return whether the load was written."""
        if load_id in self._versions:
            return False
        self._write(load_id, rows)
        return True

    def read(self, load_ids: Sequence[str] | None = None) -> DataFrame:
        """Read the given loads, or all committed loads by default."""
        return self._read(
            [
                self._versions[load_id]
                for load_id in (self.loads if load_ids is None else load_ids)
            ]
        )


class UpsertTable(_VersionedTable):
    """A keyed merge-on-read table. Each load writes only the keys that it changes.

    `combine` reduces rows to one per key, and must give the same result when it is applied in stages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Combiner,
        *,
        partition_by: str | None = None,
    ):
        super().__init__(spark, path, schema, partition_by=partition_by)
        self._combine = combine

    def read(self) -> DataFrame:
        """Read the table as of the last committed load."""
        live_versions = self._live_versions()
        return (
            self._combine(self._read(live_versions))
            if len(live_versions) > 1
            else self._read(live_versions)
        )

    def merge(self, load_id: str, updates_df: DataFrame) -> None:
        """Upsert `updates_df` unless `load_id` is already committed."""
        if load_id not in self._versions:
            versions_to_compact = self._due_for_compaction()
            rows = (
                updates_df.unionByName(self._read(versions_to_compact))
                if versions_to_compact
                else updates_df
            )
            self._write(load_id, self._combine(rows), versions_to_compact)

    def _live_versions(self) -> list[_Version]:
        """Return the versions not superseded by compaction, newest first."""
        live = []
        for version in reversed(self._versions.values()):
            if not live or version.number < live[-1].first:
                live.append(version)
        return live

    def _due_for_compaction(self) -> list[_Version]:
        """Select the versions to compact once `MAX_LIVE_VERSIONS` is reached.

        Take versions newest first, stopping before one that is over twice their combined size.
        A large version is thus rewritten only after a comparable volume of changes.
        """
        live = self._live_versions()
        if len(live) < MAX_LIVE_VERSIONS:
            return []
        sizes = [
            files.total_bytes(self.spark, self._folder(version)) for version in live
        ]
        return next(
            (live[:n] for n in range(1, len(live)) if sizes[n] > 2 * sum(sizes[:n])),
            live,
        )


def make_combiner(
    keys: Sequence[str], **aggregates: Callable[[str], Column]
) -> Combiner:
    """Build an `UpsertTable` combiner that groups by `keys` and aggregates each named column."""
    agg_exprs = [aggregate(name).alias(name) for name, aggregate in aggregates.items()]
    return lambda rows: rows.groupBy(*keys).agg(*agg_exprs)

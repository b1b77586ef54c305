"""A JSON Lines archive of clustering histories, split into files by target size.

There are two layouts. In `runs`, each line wraps a complete history as `{"run_id":7,"history":{...}}`.
In `rows`, each line is a flat object for one cluster at one iteration, which any JSON reader can load
as a table.

Each load appends a segment. Its lines are stored under `lines/<segment>`, sorted by run ID, with per-run
checksums in `runs/<segment>`. `index/` records each file's run ID range, so a lookup can skip unrelated
files. A segment is committed only once it is indexed, so an interrupted load has no visible effect.
Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    format_string,
    octet_length,
    raise_error,
    regexp_extract,
    struct,
    substring_index,
    to_json,
    when,
)

from pointlab.functions.planning import pushdown_barrier, json_literal
from pointlab.operators.joins import lookup_join
from pointlab.sources.files import exists, output_folder
from pointlab.sources.histories import (
    BOUNDS,
    LISTS,
    validate_histories,
    history_rows,
    render_histories,
    with_json_members,
)
from pointlab.sources.stored import AppendTable
from pointlab.workspace import (
    temporary_tables,
    materialize_parquet,
    materialize_parquet_with_metrics,
)

TARGET_FILE_BYTES = 128 * 2**20
# Fall back to a full scan when the requested runs have more candidate files than this.
MAX_LISTED_FILES = 10_000
INDEX_SCHEMA = "file_name STRING, first_run BIGINT, last_run BIGINT, n_lines BIGINT, checksum BIGINT"
RUN_SCHEMA = "run_id BIGINT, n_lines BIGINT, checksum BIGINT"

_ROW_TYPES = {
    "iteration": "INT",
    **{
        "n" if name == "count" else name: data_type for name, data_type in LISTS.items()
    },
    **dict.fromkeys(BOUNDS, "INT"),
}
ROW_SCHEMA = ", ".join(
    f"{name} {data_type}"
    for name, data_type in ({"run_id": "BIGINT"} | _ROW_TYPES).items()
)


class ArchiveLayout(NamedTuple):
    """Functions to serialize cluster rows to lines with an `order` sort key, validate lines and deserialize valid ones."""

    render: Callable[[DataFrame], DataFrame]
    check: Callable[[DataFrame], DataFrame]
    rows: Callable[[DataFrame], DataFrame]


class HistoryArchive:
    """A snapshot of an archive as of its last committed load. Opening it requires one directory listing."""

    def __init__(self, spark: SparkSession, path: str):
        index = _index_table(spark, path)
        if not index.loads:
            raise ValueError(f"There is no archive of histories at {path}.")
        self._spark, self._path = spark, path
        self.segments = index.loads
        self.index = index.read()
        self.layout_name = self.segments[0].partition("-")[0]
        self.layout = LAYOUTS[self.layout_name]

    @classmethod
    def if_started(cls, spark: SparkSession, path: str) -> "HistoryArchive | None":
        """Open the archive at `path`, or return None if it has no committed loads."""
        return cls(spark, path) if _index_table(spark, path).loads else None

    @classmethod
    def write(
        cls,
        rows: DataFrame,
        path: str,
        *,
        overwrite: bool = False,
        **settings: str | int,
    ) -> "HistoryArchive":
        """Create an archive, passing `settings` to `extend`. Fail if `path` exists, unless `overwrite` is set."""
        with output_folder(rows.sparkSession, path, overwrite=overwrite) as target:
            cls.extend(rows, target, **settings)
        return cls(rows.sparkSession, path)

    @classmethod
    def extend(
        cls,
        rows: DataFrame,
        path: str,
        *,
        layout: str = "runs",
        file_bytes: int = TARGET_FILE_BYTES,
        compression: str = "none",
    ) -> "HistoryArchive":
        """Append cluster rows from `history_rows`, serialized once, in files of about `file_bytes` uncompressed.

        Already archived runs are skipped, so loads are idempotent and may overlap. If a run is archived
        with different rows, the entire load is rejected. Existing lines are never read or rewritten.
        `layout` applies only to a new archive; an existing archive keeps its layout.
        """
        spark = rows.sparkSession
        index = _index_table(spark, path)
        archive = cls(spark, path) if index.loads else None
        layout = archive.layout_name if archive else layout
        with temporary_tables(spark, "history-archive"):
            lines, size_agg = LAYOUTS[layout].render(rows), F.sum(
                octet_length("line_text") + 1
            )
            lines, (n_bytes,) = materialize_parquet_with_metrics(
                archive._of_new_runs(lines) if archive else lines, "lines", size_agg
            )
            if archive and not n_bytes:
                return archive
            segment = f"{layout}-{uuid.uuid4().hex[:12]}"
            sorted_df = lines.repartitionByRange(
                -(-(n_bytes or 1) // file_bytes), "order"
            ).sortWithinPartitions("order")
            sorted_df.select("line_text").write.text(
                f"{path}/lines/{segment}", compression=compression
            )
            lines.groupBy("run_id").agg(*_checksum_aggregates()).write.parquet(
                f"{path}/runs/{segment}"
            )
        index.append(
            segment,
            _compute_file_stats(
                _scan_archive_lines(spark, [f"{path}/lines/{segment}"])
            ),
        )
        return cls(spark, path)

    def checked_lines(self, run_ids: Sequence[int] | None = None) -> DataFrame:
        """Return parsed lines with `file_name`, `line_text` and `fault` from the files that may contain `run_ids`."""
        paths = self._folders("lines")
        if run_ids is not None:
            requested_ids = json_literal(list(run_ids), "ARRAY<BIGINT>")
            candidates_df = self.index.filter(
                F.exists(
                    requested_ids,
                    lambda run_id: run_id.between(col("first_run"), col("last_run")),
                )
            )
            if (
                len(candidate_files := candidates_df.take(MAX_LISTED_FILES + 1))
                <= MAX_LISTED_FILES
            ):
                paths = [
                    f"{self._path}/lines/{file.file_name}" for file in candidate_files
                ]
        return self.layout.check(_scan_archive_lines(self._spark, paths))

    def read(self, run_ids: Sequence[int] | None = None) -> DataFrame:
        """Read cluster rows, optionally filtered to `run_ids`. A corrupt line raises an error naming its file."""
        validated_df = self.checked_lines(run_ids)
        corruption_error = raise_error(
            format_string("A line of %s is damaged: %s.", "file_name", "fault")
        )
        rows = self.layout.rows(
            validated_df.withColumn(
                "fault", when(col("fault").isNotNull(), corruption_error.cast("string"))
            )
        )
        return (
            rows if run_ids is None else rows.filter(col("run_id").isin(list(run_ids)))
        )

    def changed_files(self) -> DataFrame:
        """Return files removed, added or modified since indexing, with their indexed and current line counts."""
        current_stats_df = _compute_file_stats(
            _scan_archive_lines(self._spark, self._folders("lines"))
        )
        joined_df = self.index.alias("indexed").join(
            current_stats_df.alias("found"), "file_name", "full"
        )
        changed_df = joined_df.filter(
            "NOT (indexed.checksum <=> found.checksum AND indexed.n_lines <=> found.n_lines)"
        )
        return changed_df.selectExpr(
            "file_name", "indexed.n_lines AS n_indexed", "found.n_lines AS n_found"
        )

    def conflicting_runs(self, rows: DataFrame) -> DataFrame:
        """Return the `run_id` of each run in `rows` that is already archived with different content."""
        return (
            self._compared(self.layout.render(rows), "inner")
            .filter("differs")
            .select("run_id")
        )

    def salvage(
        self, path: str, *, overwrite: bool = False, **settings: str | int
    ) -> DataFrame:
        """Copy intact runs to a new archive and return a report of the unrecoverable ones.

        Runs are never partially copied, so `extend` can restore a lost run later. Missing or
        unreadable files affect only the runs they contained. The report, which is also written to
        `<path>/lost`, gives the archived and current line counts of each lost run.
        """
        existing_dirs = [
            folder for folder in self._folders("lines") if exists(self._spark, folder)
        ]
        # Ignoring corrupt files is safe because the per-run checksums detect any skipped lines.
        readable_df = _scan_archive_lines(
            self._spark, existing_dirs, ignoreCorruptFiles=True
        ).withColumn("run_id", _extract_run_id())
        with output_folder(
            self._spark, path, overwrite=overwrite
        ) as target, temporary_tables(self._spark, "salvage"):
            lines = materialize_parquet(readable_df, "readable-lines")
            runs_df = materialize_parquet(self._compared(lines, "right"), "runs")
            intact_lines_df = lookup_join(
                lines,
                runs_df.filter("NOT differs").select("run_id"),
                ["run_id"],
                "semi",
            )
            rows = self.layout.rows(self.layout.check(intact_lines_df.drop("run_id")))
            self.extend(rows, target, layout=self.layout_name, **settings)
            lost_runs_df = runs_df.filter("differs").drop("differs")
            lost_runs_df.write.parquet(f"{target}/lost")
        return self._spark.read.schema(lost_runs_df.schema).parquet(f"{path}/lost")

    def _folders(self, subdir: str) -> list[str]:
        return [f"{self._path}/{subdir}/{segment}" for segment in self.segments]

    def _compared(self, lines: DataFrame, how: str) -> DataFrame:
        """Compare per-run line counts and checksums against the archive, flagging mismatches in `differs`."""
        archived_df = self._spark.read.schema(RUN_SCHEMA).parquet(
            *self._folders("runs")
        )
        joined_df = (
            lines.groupBy("run_id")
            .agg(*_checksum_aggregates())
            .alias("given")
            .join(archived_df.alias("held"), "run_id", how)
        )
        return joined_df.selectExpr(
            "run_id",
            "held.n_lines AS n_archived",
            "coalesce(given.n_lines, 0) AS n_found",
            "NOT (given.n_lines <=> held.n_lines AND given.checksum <=> held.checksum) AS differs",
        )

    def _of_new_runs(self, lines: DataFrame) -> DataFrame:
        lines = materialize_parquet(lines, "delivered-lines")
        existing_runs_df = self._compared(lines, "inner").select("run_id", "differs")
        existing_runs_df, (conflicting_run_id,) = materialize_parquet_with_metrics(
            existing_runs_df, "known-runs", F.min(when(col("differs"), col("run_id")))
        )
        if conflicting_run_id is not None:
            raise ValueError(
                f"{self._path} already holds another history as run {conflicting_run_id}."
            )
        return lookup_join(lines, existing_runs_df, ["run_id"], "anti")


def _index_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, f"{path}/index", INDEX_SCHEMA)


def _scan_archive_lines(
    spark: SparkSession, paths: list[str], **options: bool
) -> DataFrame:
    file_name = substring_index("_metadata.file_path", "/", -2).alias("file_name")
    return (
        spark.read.options(**options)
        .text(paths)
        .select(file_name, col("value").alias("line_text"))
    )


def _checksum_aggregates() -> list[Column]:
    return [count("*").alias("n_lines"), F.sum(crc32("line_text")).alias("checksum")]


def _extract_run_id() -> Column:
    """Extract the run ID without parsing JSON, since both layouts write it at the start of each line."""
    return regexp_extract("line_text", r'\A\{"run_id":(-?[0-9]++)', 1).try_cast(
        "bigint"
    )


def _compute_file_stats(lines: DataFrame) -> DataFrame:
    run_id_range = F.min(_extract_run_id()).alias("first_run"), F.max(
        _extract_run_id()
    ).alias("last_run")
    return lines.groupBy("file_name").agg(*run_id_range, *_checksum_aggregates())


def _render_runs(rows: DataFrame) -> DataFrame:
    line = format_string('{"run_id":%s,"history":%s}', "run_id", "history_json")
    return render_histories(rows).select(
        "run_id", col("run_id").alias("order"), line.alias("line_text")
    )


def _render_rows(rows: DataFrame) -> DataFrame:
    line = to_json(struct("run_id", *_ROW_TYPES))
    return rows.select(
        "run_id",
        struct("run_id", "iteration", "label").alias("order"),
        line.alias("line_text"),
    )


def _validate_run_lines(lines: DataFrame) -> DataFrame:
    parsed_df = _parse_json_fields(lines, {"history": "STRING"})
    validated_df = validate_histories(
        parsed_df.withColumnsRenamed({"history": "history_json", "fault": "line_fault"})
    )
    return validated_df.withColumn("fault", coalesce("line_fault", "fault")).drop(
        "line_fault", "history_json"
    )


def _validate_row_lines(lines: DataFrame) -> DataFrame:
    return _parse_json_fields(lines, _ROW_TYPES)


def _select_valid_rows(checked: DataFrame) -> DataFrame:
    return checked.filter("fault IS NULL").select("run_id", *_ROW_TYPES)


def _parse_json_fields(lines: DataFrame, field_types: dict[str, str]) -> DataFrame:
    """Parse `run_id` and the given typed fields from each JSON line, setting `fault` if any is missing or invalid."""
    fields = {
        name: col("_members")[name].try_cast(data_type)
        for name, data_type in ({"run_id": "BIGINT"} | field_types).items()
    }
    parsed_df = with_json_members(lines, "line_text").select(
        *lines.columns,
        pushdown_barrier({"is_one_object": col("_members").isNotNull(), **fields}),
    )
    field_errors = [when(col(name).isNull(), f"bad_{name}") for name in fields]
    error_code = coalesce(when(~col("is_one_object"), "not_one_object"), *field_errors)
    return parsed_df.withColumn("fault", error_code).drop("is_one_object")


LAYOUTS = {
    "runs": ArchiveLayout(_render_runs, _validate_run_lines, history_rows),
    "rows": ArchiveLayout(_render_rows, _validate_row_lines, _select_valid_rows),
}

"""Running counts of words, positions per map cell, and fixes per cluster and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from pointlab.clustering.assignment import assign
from pointlab.clustering.model import Model, get_centres
from pointlab.functions.geo import is_valid_fix
from pointlab.functions.grid import CELL, MAINLAND, Extent, canvas_cell
from pointlab.functions.times import clock_hour
from pointlab.operators.density import DEVICE_MAP_SIZE
from pointlab.operators.text import count_words
from pointlab.sources.stored import AppendTable, UpsertTable, make_combiner
from pointlab.streaming.feeds import StreamJob
from pointlab.streaming.reports import is_timely
from pointlab.workspace import cached


class WordCountJob(StreamJob):
    """Upsert word counts from a stream's `column` into a table. No state is held in memory between batches."""

    SCHEMA = "word STRING, occurrences BIGINT"

    def __init__(self, spark: SparkSession, path: str, *, column: str = "line_text"):
        super().__init__(spark, path)
        self.column = column
        self.table = UpsertTable(
            spark,
            f"{self.path}/counts",
            self.SCHEMA,
            make_combiner(["word"], occurrences=F.sum),
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "counts": stream_df.select(self.column).writeStream.foreachBatch(
                self._store
            )
        }

    def result(self) -> DataFrame:
        return self.table.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(f"batch-{batch_id}", count_words(batch_df, self.column))


class DensityGridJob(StreamJob):
    """Maintain the point count and latest arrival time per cell of a fixed map window. Late data is never dropped."""

    SCHEMA = "cell_x INT, cell_y INT, n_points BIGINT, last_received_at TIMESTAMP_NTZ"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        window: Extent = MAINLAND,
        size: int = DEVICE_MAP_SIZE,
    ):
        super().__init__(spark, path)
        self.window = window
        self.size = size
        combine = make_combiner(CELL, n_points=F.sum, last_received_at=F.max)
        self.table = UpsertTable(spark, f"{self.path}/grid", self.SCHEMA, combine)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        cells_df = stream_df.filter(self.window.holds_position()).select(
            *canvas_cell(self.window, self.size, self.size),
            expr("1L AS n_points"),
            expr("received_at AS last_received_at"),
        )
        return {"grid": cells_df.writeStream.foreachBatch(self._store)}

    def result(self) -> DataFrame:
        return self.table.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(f"batch-{batch_id}", batch_df)


class HourlyClusterCountJob(StreamJob):
    """Count fixes per cluster and hour of report time. Fixes more than `hours` late or early are quarantined."""

    SCHEMA = "hour_start TIMESTAMP_NTZ, label INT, n_fixes BIGINT"
    UNTIMELY_SCHEMA = "report_id BIGINT, received_at TIMESTAMP_NTZ, reported_at TIMESTAMP_NTZ, latitude DOUBLE, longitude DOUBLE"

    def __init__(self, spark: SparkSession, path: str, model: Model, *, hours: int = 2):
        super().__init__(spark, path)
        self.centres = get_centres(model)
        self.hours = hours
        combine = make_combiner(["hour_start", "label"], n_fixes=F.sum)
        self.table = UpsertTable(spark, f"{self.path}/counts", self.SCHEMA, combine)
        self.untimely = AppendTable(
            spark, f"{self.path}/untimely", self.UNTIMELY_SCHEMA
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        fixes = stream_df.filter(is_valid_fix()).select(
            *self.untimely.columns, is_timely(self.hours).alias("is_timely")
        )
        return {"counts": fixes.writeStream.foreachBatch(self._store)}

    def result(self) -> DataFrame:
        return self.table.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            labelled_df = assign(batch_df.filter("is_timely"), self.centres)
            counts_df = labelled_df.select(
                clock_hour("reported_at").alias("hour_start"),
                "label",
                expr("1L AS n_fixes"),
            )
            self.untimely.append(f"batch-{batch_id}", batch_df.filter("NOT is_timely"))
            self.table.merge(f"batch-{batch_id}", counts_df)

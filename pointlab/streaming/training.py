"""Streaming training of a cluster model on the live device feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from pointlab.clustering.assignment import assign
from pointlab.clustering.model import (
    MOMENTS_SCHEMA,
    Model,
    update_model,
    get_centres,
    collect_model,
)
from pointlab.clustering.moments import cluster_moments, mean_position
from pointlab.functions.geo import POSITION, is_valid_fix
from pointlab.functions.times import calendar_day
from pointlab.sources.stored import AppendTable
from pointlab.streaming.feeds import StreamJob
from pointlab.workspace import cached, create_small_df


class DailyTrainingJob(StreamJob):
    """Train on each arrival day's fixes as one mini-batch, assigning clusters with the previous day's model.

    A day may span many micro-batches. Each updates and saves the day's moments, but assigns
    against the same earlier model, so the result does not depend on micro-batch boundaries.
    """

    def __init__(self, spark: SparkSession, path: str, start: Model):
        super().__init__(spark, path)
        self.initial = start
        self.table = AppendTable(
            spark, f"{self.path}/models", f"arrival_day DATE, {MOMENTS_SCHEMA}"
        )

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        fixes = feed.filter(is_valid_fix()).select(
            calendar_day("received_at").alias("arrival_day"), *POSITION
        )
        return {"models": fixes.writeStream.foreachBatch(self._train)}

    def result(self) -> DataFrame:
        """Return the size and centre of every cluster after each day."""
        models = self.table.read(list(self._latest_saves().values()))
        return models.select("arrival_day", "label", "n", *mean_position())

    def _latest_saves(self) -> dict[date, str]:
        """Return the load ID of each day's latest moments, in date order."""
        return {
            date.fromisoformat(load_id.partition("_")[0]): load_id
            for load_id in self.table.loads
        }

    def _resume(self) -> tuple[date, Model, Model]:
        """Return the last training day, the model from before that day, and the current model."""
        latest_loads = self._latest_saves()
        recent_models = [
            collect_model(self.table.read([load_id]))
            for load_id in list(latest_loads.values())[-2:]
        ]
        models = [self.initial, self.initial, *recent_models]
        return max(latest_loads, default=date.min), models[-2], models[-1]

    def _train(self, batch_df: DataFrame, batch_id: int) -> None:
        current_day, previous_model, current_model = self._resume()
        with cached(batch_df):
            for (day,) in sorted(batch_df.select("arrival_day").distinct().collect()):
                load_id = f"{day.isoformat()}_batch-{batch_id}"
                if load_id in self.table.loads:
                    continue
                if day < current_day:
                    raise ValueError(
                        f"Fixes of {day} arrived after {current_day}; the feed must be in arrival order."
                    )
                if day > current_day:
                    previous_model, current_day = current_model, day
                labelled_df = assign(
                    batch_df.filter(col("arrival_day") == day),
                    get_centres(previous_model),
                )
                current_model = update_model(
                    current_model, collect_model(cluster_moments(labelled_df))
                )
                model_df = create_small_df(
                    self.spark,
                    [(day, *cluster) for cluster in current_model],
                    self.table.schema,
                )
                self.table.append(load_id, model_df.coalesce(1))

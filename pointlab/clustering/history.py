"""Queries over saved clustering runs, whose rows contain `run_id`, `iteration`, `label`, `n` and a centre.

Each run comes from a single JSON document, so a per-run window partition is bounded by one input row's size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, when

from pointlab.clustering.model import CONVERGENCE_THRESHOLD_DEGREES

_RUN = "run_id"


def snapshot(history: DataFrame, iteration: int) -> DataFrame:
    """Return each run's latest clusters at or before `iteration`, with the run's `last_iteration`."""
    window = Window.partitionBy(_RUN)
    iter_col = col("iteration")
    annotated_df = history.withColumns(
        {
            "last_iteration": F.max(iter_col).over(window),
            "_shown": F.max(when(iter_col <= iteration, iter_col)).over(window),
        }
    )
    return annotated_df.filter("iteration = _shown").select(
        _RUN,
        "label",
        "iteration",
        "last_iteration",
        "n",
        "longitude",
        "latitude",
        "width",
        "height",
    )


def centroid_shifts(history: DataFrame) -> DataFrame:
    """Return each cluster's centroid shift and change in point count since the immediately preceding iteration."""
    shifts = _with_shift(history).filter("shift_lon IS NOT NULL")
    return shifts.select(
        _RUN, "iteration", "label", "shift_lon", "shift_lat", "n_added"
    )


def convergence(
    history: DataFrame, threshold: float = CONVERGENCE_THRESHOLD_DEGREES
) -> DataFrame:
    """Find each run's first iteration with an unchanged set of labels and all centroid shifts below `threshold`."""
    is_stable = (col("shift_lon") < threshold) & (col("shift_lat") < threshold)
    iteration_stats = (
        _with_shift(history.repartition(_RUN))
        .groupBy(_RUN, "iteration")
        .agg(count("*").alias("n_clusters"), count_if(is_stable).alias("n_stayed"))
        .withColumn(
            "n_before",
            lag("n_clusters").over(Window.partitionBy(_RUN).orderBy("iteration")),
        )
    )
    run_stats = iteration_stats.groupBy(_RUN).agg(
        expr("max(iteration) AS last_iteration"),
        expr(
            "min(iteration) FILTER (WHERE n_stayed = n_clusters AND n_before = n_clusters) AS first_settled"
        ),
    )
    return run_stats.withColumn("converged", col("first_settled").isNotNull())


def _with_shift(history: DataFrame) -> DataFrame:
    """Add each cluster's deltas from the previous iteration, or nulls if its label was absent from that iteration."""
    window = Window.partitionBy(_RUN, "label").orderBy("iteration")
    deltas = {
        name: col(name) - lag(name).over(window)
        for name in ("iteration", "longitude", "latitude", "n")
    }
    shifts = {
        "shift_lon": F.abs(deltas["longitude"]),
        "shift_lat": F.abs(deltas["latitude"]),
        "n_added": deltas["n"],
    }
    is_consecutive = deltas["iteration"] == 1
    return history.withColumns(
        {name: when(is_consecutive, shift) for name, shift in shifts.items()}
    )

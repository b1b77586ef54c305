"""Fit a separate mini-batch model per point set, scaling to many small sets and a few very large ones.

Small sets are fitted in parallel, each within one task, so more sets do not add Spark jobs. Sets that
are too large for a single task are fitted together, with one Spark aggregation per step.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, count_if, lit, pmod, xxhash64

from pointlab.clustering.minibatch import RESULT_SCHEMA, Fit, FitSettings, run_fits
from pointlab.clustering.model import Cluster, Model, get_centres
from pointlab.functions.geo import POSITION, Position, is_valid_position
from pointlab.functions.metrics import Metric, great_circle_squared, mahalanobis_squared
from pointlab.operators.joins import lookup_join
from pointlab.operators.sampling import lot, seeded_sample
from pointlab.sources.files import write_table
from pointlab.workspace import (
    checkpointed,
    new_scratch_path,
    get_shuffle_partitions,
    create_small_df,
)

log = logging.getLogger(__name__)

SET_RESULT_SCHEMA = f"point_set STRING, {RESULT_SCHEMA}"
MAX_POINTS_PER_TASK = 1_000_000
LARGE_SETS_AT_ONCE = 2_000

_ARRAY_METRICS = {
    "mahalanobis": mahalanobis_squared,
    "great_circle": partial(great_circle_squared, maths=np),
}


class SetFits(NamedTuple):
    """The clusters of every fitted set, plus the `point_set` and `n_points` of sets too small to fit."""

    clusters: DataFrame
    too_small: DataFrame


def fit_each_set(
    rows: DataFrame,
    settings: FitSettings = FitSettings(),
    *,
    max_points_per_task: int = MAX_POINTS_PER_TASK,
) -> SetFits:
    """Fit a model to the valid positions of each `point_set`, with independent initialisation and stopping."""
    spark = rows.sparkSession
    points = rows.where(is_valid_position()).select(
        "point_set", "file_name", "point_id", *POSITION
    )
    sizes_df = checkpointed(
        rows.groupBy("point_set").agg(count_if(is_valid_position()).alias("n_points"))
    )
    is_too_small = col("n_points") < settings.sample_size
    is_large = ~is_too_small & (col("n_points") > max_points_per_task)
    n_too_small, n_large = sizes_df.agg(
        count_if(is_too_small), count_if(is_large)
    ).first()
    if n_too_small:
        log.warning(
            "%d point sets have fewer than %d points and get no model",
            n_too_small,
            settings.sample_size,
        )
    if not n_large:
        return SetFits(_fit_small_sets(points, settings), sizes_df.where(is_too_small))

    # The second and final input scan partitions by wave (a group of large sets), so each wave reads only its own sets.
    n_waves = math.ceil(n_large / LARGE_SETS_AT_ONCE)
    scratch_dir = new_scratch_path(spark, "set-fits")
    large_sets_df = sizes_df.where(is_large).withColumn(
        "wave", pmod(xxhash64("point_set"), lit(n_waves))
    )
    points = lookup_join(points, large_sets_df.drop("n_points"), ["point_set"], "left")
    points = write_table(points, f"{scratch_dir}/points", partition_by=["wave"])
    _fit_small_sets(points.where("wave IS NULL"), settings).write.parquet(
        f"{scratch_dir}/clusters"
    )
    for in_wave in (col("wave") == wave for wave in range(n_waves)):
        clusters_df = _fit_large_sets(
            points.where(in_wave), large_sets_df.where(in_wave).collect(), settings
        )
        clusters_df.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/clusters")
    return SetFits(
        spark.read.schema(SET_RESULT_SCHEMA).parquet(f"{scratch_dir}/clusters"),
        sizes_df.where(is_too_small),
    )


def _fit_large_sets(
    points: DataFrame, point_sets: Sequence[Row], settings: FitSettings
) -> DataFrame:
    spark = points.sparkSession
    lookup = [(row.point_set, set_no) for set_no, row in enumerate(point_sets)]
    indexed_df = points.join(
        broadcast(create_small_df(spark, lookup, "point_set STRING, set_no INT")),
        "point_set",
    )
    samples = defaultdict(list)
    sample_df = seeded_sample(
        indexed_df, settings.sample_size, seed=settings.seed, groups=["set_no"]
    )
    for set_no, _, *coords in sorted(
        sample_df.select("set_no", "draw", *POSITION).collect()
    ):
        samples[set_no].append(Position(*coords))
    fits = [
        Fit.start(settings, row.n_points, samples[set_no], set_no)
        for set_no, row in enumerate(point_sets)
    ]
    run_fits(indexed_df, fits)
    rows = [
        (point_sets[fit.set_no].point_set, *row)
        for fit in fits
        for row in fit.result_rows()
    ]
    return create_small_df(spark, rows, SET_RESULT_SCHEMA)


def _fit_small_sets(points: DataFrame, settings: FitSettings) -> DataFrame:
    """Shuffle once by `point_set`, then initialise, batch and fit each set within a single task."""
    metric = _ARRAY_METRICS[settings.metric]

    def fit_one_set(rows: pd.DataFrame) -> pd.DataFrame:
        if len(rows) < settings.sample_size:
            return pd.DataFrame()
        rows = rows.sort_values("point_id")
        sample = rows.sort_values("lot", kind="stable")[POSITION].to_numpy()[
            : settings.sample_size
        ]
        fit = Fit.start(settings, len(rows), [Position(*coords) for coords in sample])
        row_offsets = rows.groupby("file_name", dropna=False).cumcount()
        batch_ids = (row_offsets // settings.stride).where(
            row_offsets % settings.stride < settings.take, -1
        )
        positions = rows[POSITION].to_numpy()
        indices_by_batch = rows.groupby(batch_ids).indices
        while fit.running:
            fit.advance(
                _batch_moments(
                    positions[indices_by_batch.get(fit.n_steps, [])], fit.model, metric
                )
            )
        return pd.DataFrame(
            [(rows["point_set"].iloc[0], *row) for row in fit.result_rows()]
        )

    repartitioned_df = points.repartition(
        get_shuffle_partitions(points.sparkSession), "point_set"
    )
    by_set = repartitioned_df.select("*", lot("point_id", settings.seed)).groupBy(
        "point_set"
    )
    return by_set.applyInPandas(fit_one_set, SET_RESULT_SCHEMA)


def _batch_moments(
    positions: np.ndarray, model: Model, metric: Metric
) -> list[Cluster]:
    """Assign (longitude, latitude) rows to their nearest clusters and return the batch's moments per cluster."""
    nearest = np.argmin(
        [metric(Position(*positions.T), centre) for centre in get_centres(model)],
        axis=0,
    )
    groups = {
        model[index].label: positions[nearest == index] for index in np.unique(nearest)
    }
    return [
        Cluster(label, len(pts), *pts.sum(axis=0), *(pts * pts).sum(axis=0))
        for label, pts in groups.items()
    ]

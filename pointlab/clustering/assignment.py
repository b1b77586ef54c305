"""Exact nearest-cluster assignment that runs in the JVM without a shuffle."""

from collections.abc import Sequence
from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    expr,
    map_from_arrays,
    posexplode,
    sort_array,
    transform,
)

from pointlab.clustering.contenders import (
    with_candidate_centres,
    with_great_circle_candidates,
)
from pointlab.clustering.model import CENTRES_TYPE, Centre
from pointlab.functions import metrics
from pointlab.functions.geo import position
from pointlab.functions.metrics import Metric, mahalanobis
from pointlab.functions.planning import pushdown_barrier, json_literal

# Scoring is unrolled for up to this many clusters, so that Spark compiles it to straight-line code.
MAX_UNROLLED = 16

# Candidate pruning functions for larger models, for the metrics that have score bounds.
_CANDIDATE_PRUNERS = {
    metrics.planar_squared: partial(with_candidate_centres, scaled=False),
    metrics.mahalanobis_squared: partial(with_candidate_centres, scaled=True),
    metrics.mahalanobis: partial(with_candidate_centres, scaled=True),
    metrics.great_circle_squared: with_great_circle_candidates,
    metrics.great_circle: with_great_circle_candidates,
}


def assign(
    points: DataFrame, centres: Sequence[Centre], metric: Metric = mahalanobis
) -> DataFrame:
    """Add the `label` and `score` of the lowest-scoring cluster, breaking ties by lowest label."""
    centres = sorted(centres)
    if len(centres) > MAX_UNROLLED and metric in _CANDIDATE_PRUNERS:
        return assign_among(_CANDIDATE_PRUNERS[metric](points, centres), metric)
    return assign_among(
        points.withColumn("centres", _centres_literal(centres)), metric, len(centres)
    )


def assign_among(
    points: DataFrame, metric: Metric, max_centres: int | None = None
) -> DataFrame:
    """Assign clusters like `assign`, using each row's `centres` array, which must be sorted by label."""
    passthrough_cols = [
        name for name in points.columns if name not in ("centres", "label", "score")
    ]
    scored_df = points.withColumn("_scores", _scores(metric, max_centres)).selectExpr(
        "*", "array_min(_scores) AS _best"
    )
    label = expr("get(centres, int(array_position(_scores, _best)) - 1).label")
    return scored_df.select(
        *passthrough_cols, pushdown_barrier({"label": label, "score": col("_best")})
    )


def rank_clusters(
    points: DataFrame, centres: Sequence[Centre], metric: Metric = mahalanobis
) -> DataFrame:
    """Return one row per point and cluster with `label`, `score` and `choice` (the cluster's 1-based rank)."""
    scored_df = points.withColumn("centres", _centres_literal(centres)).withColumn(
        "_scores", _scores(metric, len(centres))
    )
    ranking = sort_array(
        arrays_zip(col("_scores").alias("score"), col("centres.label").alias("label"))
    )
    ranked_df = scored_df.select(
        *points.columns, posexplode(ranking).alias("_place", "_ranked")
    )
    return ranked_df.select(
        *points.columns, "_ranked.label", "_ranked.score", expr("_place + 1 AS choice")
    )


def by_label(values: dict[int, float]) -> Column:
    """Return a column that looks up each row's `label` in `values`."""
    map_keys = json_literal(list(values), "ARRAY<INT>")
    map_values = json_literal(list(values.values()), "ARRAY<DOUBLE>")
    return map_from_arrays(map_keys, map_values)[col("label")]


@lru_cache(maxsize=64)
def _scores(metric: Metric, max_centres: int | None) -> Column:
    """Build an expression scoring a point against each of its `centres`. Cached for reuse across iterations."""
    point = position()
    if max_centres is None or max_centres > MAX_UNROLLED:
        return transform("centres", lambda centre: metric(point, centre))
    centres = [
        Centre(*(expr(f"get(centres, {i}).{name}") for name in Centre._fields))
        for i in range(max_centres)
    ]
    return array(*(metric(point, centre) for centre in centres))


def _centres_literal(centres: Sequence[Centre]) -> Column:
    return json_literal([centre._asdict() for centre in centres], CENTRES_TYPE)

"""Mini-batch k-means with variance-scaled distance and permanent assignments.

Each cluster is initialised from two sampled points. Every step reads the next batch from each
input file, assigns its points to the current clusters, and permanently adds them to the moments
(mini-batches as in Sculley, "Web-Scale K-Means Clustering", WWW 2010).

Input columns are `file_name`, `point_id` (order within the file), `longitude` and `latitude`. A step
is one Spark aggregation, shared by all fits that run together; only moments are collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, inline, lit

from pointlab.clustering.assignment import assign_among
from pointlab.clustering.model import (
    CENTRES_TYPE,
    MOMENTS_SCHEMA,
    CONVERGENCE_THRESHOLD_DEGREES,
    Cluster,
    Model,
    update_model,
    get_centres,
    has_converged,
)
from pointlab.clustering.moments import cluster_moments
from pointlab.functions.geo import POSITION, Position
from pointlab.functions.metrics import Metric, great_circle_squared, mahalanobis_squared
from pointlab.functions.planning import json_literal
from pointlab.operators.sampling import (
    DEFAULT_SEED,
    DEFAULT_STRIDE,
    DEFAULT_TAKE,
    seeded_sample,
    stride_batches,
)
from pointlab.workspace import cached, create_small_df

METRICS = {"mahalanobis": mahalanobis_squared, "great_circle": great_circle_squared}
SEED_MOMENTS = ("wide", "exact")
RESULT_SCHEMA = "label INT, n BIGINT, longitude DOUBLE, latitude DOUBLE, n_steps INT, converged BOOLEAN"

# Most fits stop early, so cache batches for this many steps first, then grow the range geometrically.
# By default that is under 1,000 points per file, a limit that Spark applies before the shuffle.
INITIAL_CACHED_STEPS = 20
CACHED_STEPS_GROWTH = 8
ASSIGNMENTS_PER_TASK = 200_000


class TooFewPointsError(ValueError):
    """Raised when the input has fewer than two points per cluster."""


@dataclass(frozen=True)
class FitSettings:
    """Hyperparameters for a mini-batch fit.

    `seed_moments="wide"` initialises each sum of squares to the square of the sampled pair's sum, which
    gives the cluster a very large initial variance. `"exact"` uses the true moments of the pair, whose
    variance can be so small that no point is ever assigned to the cluster.
    """

    k: int = 4
    seed: int = DEFAULT_SEED
    take: int = DEFAULT_TAKE
    stride: int = DEFAULT_STRIDE
    threshold: float = CONVERGENCE_THRESHOLD_DEGREES
    metric: str = "mahalanobis"
    seed_moments: str = "wide"
    max_steps: int | None = None

    def __post_init__(self) -> None:
        if self.k < 1 or not 1 <= self.take <= self.stride:
            raise ValueError("A fit needs k >= 1 and 1 <= take <= stride.")
        if self.metric not in METRICS:
            raise ValueError(
                f"metric must be one of {sorted(METRICS)}, not {self.metric!r}."
            )
        if self.seed_moments not in SEED_MOMENTS:
            raise ValueError(
                f"seed_moments must be one of {SEED_MOMENTS}, not {self.seed_moments!r}."
            )

    @property
    def sample_size(self) -> int:
        """The number of points needed to initialise the clusters."""
        return 2 * self.k


@dataclass
class Fit:
    """The state of a running or finished fit. `states[i]` is the model after `first_iteration` + i steps.

    If the points have a `set_no` column, the fit uses only the rows matching its own `set_no`.
    """

    settings: FitSettings
    n_points: int
    states: list[Model]
    set_no: int = 0
    out_of_points: bool = False
    first_iteration: int = 0

    @classmethod
    def start(
        cls,
        settings: FitSettings,
        n_points: int,
        sample: Sequence[Position],
        set_no: int = 0,
    ) -> "Fit":
        """Create a fit with cluster j initialised from sampled points 2j and 2j + 1."""
        if len(sample) < settings.sample_size:
            raise TooFewPointsError(
                f"{settings.k} clusters need {settings.sample_size} points; found {len(sample)}."
            )
        model = tuple(
            _init_cluster_from_pair(j, sample[2 * j], sample[2 * j + 1], settings)
            for j in range(settings.k)
        )
        return cls(settings, n_points, [model], set_no)

    @property
    def model(self) -> Model:
        """The current model."""
        return self.states[-1]

    @property
    def n_steps(self) -> int:
        """The number of completed steps, which is also the index of the next batch."""
        return self.first_iteration + len(self.states) - 1

    @property
    def converged(self) -> bool:
        """Whether every centre moved less than the threshold in the last step."""
        if self.n_steps == 0:
            return False
        return has_converged(
            get_centres(self.states[-2]),
            get_centres(self.model),
            self.settings.threshold,
        )

    @property
    def running(self) -> bool:
        """Whether another step should run. A batch's start offset must be below half the number of points."""
        offset_in_range = self.settings.stride * self.n_steps < self.n_points // 2
        reached_max_steps = (
            self.settings.max_steps is not None
            and self.n_steps >= self.settings.max_steps
        )
        return offset_in_range and not (
            reached_max_steps or self.out_of_points or self.converged
        )

    def advance(self, batch_moments: Sequence[Cluster]) -> None:
        """Update the model with the moments of the next batch, or stop the fit if the batch is empty."""
        if batch_moments:
            self.states.append(update_model(self.model, batch_moments))
        else:
            self.out_of_points = True

    def result_rows(self) -> list[tuple]:
        """Return the clusters as rows matching `RESULT_SCHEMA`."""
        return [
            (
                cluster.label,
                cluster.n,
                centre.longitude,
                centre.latitude,
                self.n_steps,
                self.converged,
            )
            for cluster, centre in zip(self.model, get_centres(self.model), strict=True)
        ]

    def result(self, spark: SparkSession) -> DataFrame:
        """Return the clusters as a DataFrame with `RESULT_SCHEMA`."""
        return create_small_df(spark, self.result_rows(), RESULT_SCHEMA)

    def history(self, spark: SparkSession, iterations: Iterable[int]) -> DataFrame:
        """Return the cluster moments at the given iterations, with an `iteration` column."""
        states = dict(enumerate(self.states, self.first_iteration))
        rows = [
            (iteration, *cluster)
            for iteration in iterations
            for cluster in states[iteration]
        ]
        return create_small_df(spark, rows, f"iteration INT, {MOMENTS_SCHEMA}")


def fit(points: DataFrame, settings: FitSettings = FitSettings()) -> Fit:
    """Fit one model to all points."""
    model_fit = Fit.start(
        settings, points.count(), draw_samples(points, [settings])[settings.seed]
    )
    run_fits(points, [model_fit])
    return model_fit


def fit_variants(points: DataFrame, variants: Sequence[FitSettings]) -> list[Fit]:
    """Fit models that differ in `k` or `seed` together, skipping variants with too few points."""
    n_points = points.count()
    samples = draw_samples(points, variants)
    fits = [
        Fit.start(v, n_points, samples[v.seed])
        for v in variants
        if v.sample_size <= n_points
    ]
    run_fits(points, fits)
    return fits


def draw_samples(
    points: DataFrame, variants: Sequence[FitSettings]
) -> dict[int, list[Position]]:
    """Sample enough points per seed to initialise every variant, preserving draw order."""
    sample_size = max(v.sample_size for v in variants)
    samples = {v.seed: [] for v in variants}
    sample_dfs = [
        seeded_sample(points, sample_size, seed=seed).withColumn("seed", lit(seed))
        for seed in samples
    ]
    for row in sorted(
        reduce(DataFrame.union, sample_dfs).select("seed", "draw", *POSITION).collect()
    ):
        samples[row.seed].append(Position(row.longitude, row.latitude))
    return samples


def run_fits(
    points: DataFrame,
    fits: Sequence[Fit],
    *,
    after_step: Callable[[Fit], None] = lambda _: None,
) -> None:
    """Run fits that share a batch schedule and a metric until all have stopped."""
    active = [f for f in fits if f.running]
    if (
        len(
            {
                (f.n_steps, f.settings.take, f.settings.stride, f.settings.metric)
                for f in active
            }
        )
        > 1
    ):
        raise ValueError(
            "Fits that run together must be at the same step and share schedule and metric."
        )
    while active:
        first_step = active[0].n_steps
        steps = range(
            first_step, max(INITIAL_CACHED_STEPS, CACHED_STEPS_GROWTH * first_step)
        )
        with _cached_batches(
            points, active[0].settings, steps, max(f.n_points for f in fits)
        ) as (batches_df, sizes):
            while active and (step := active[0].n_steps) in steps:
                _run_step(
                    batches_df.filter(f"batch = {step}"), sizes.get(step, 0), active
                )
                for model_fit in active:
                    after_step(model_fit)
                active = [f for f in active if f.running]


def assign_to_fits(points: DataFrame, fits: Sequence[Fit], metric: Metric) -> DataFrame:
    """Return one row per point and fit in the same set, with `fit_no` (the fit's index), `label` and `score`.

    The models are passed as a single array literal, so every step reuses the same compiled code.
    """
    models_by_set = [[] for _ in range(max(f.set_no for f in fits) + 1)]
    for fit_no, model_fit in enumerate(fits):
        centres = [centre._asdict() for centre in get_centres(model_fit.model)]
        models_by_set[model_fit.set_no].append({"fit_no": fit_no, "centres": centres})
    models_col = json_literal(
        models_by_set, f"ARRAY<ARRAY<STRUCT<fit_no INT, centres {CENTRES_TYPE}>>>"
    )
    exploded_df = _with_set_no(points).select("*", inline(get(models_col, "set_no")))
    return assign_among(exploded_df, metric, max(f.settings.k for f in fits))


def _init_cluster_from_pair(
    label: int, first: Position, second: Position, settings: FitSettings
) -> Cluster:
    sums = [a + b for a, b in zip(first, second, strict=True)]
    if settings.seed_moments == "wide":
        sums_of_squares = [total * total for total in sums]
    else:
        sums_of_squares = [a * a + b * b for a, b in zip(first, second, strict=True)]
    return Cluster(label, 2, *sums, *sums_of_squares)


def _with_set_no(points: DataFrame) -> DataFrame:
    return points if "set_no" in points.columns else points.withColumn("set_no", lit(0))


@contextmanager
def _cached_batches(
    points: DataFrame, settings: FitSettings, steps: range, longest_file: int
) -> Iterator[tuple[DataFrame, dict[int, int]]]:
    """Yield the cached batches for `steps` and their sizes. Sorting lets each step skip other batches' blocks."""
    n_batches = min(steps.stop, settings.max_steps or steps.stop)
    df = _with_set_no(points).select("set_no", "file_name", "point_id", *POSITION)
    file_keys = ["set_no", "file_name"]
    batched_df = stride_batches(
        df,
        take=settings.take,
        stride=settings.stride,
        files=file_keys,
        n_batches=n_batches,
        longest_file=longest_file,
    )
    pending_df = batched_df.filter(f"batch >= {steps.start}").select(
        "batch", "set_no", *POSITION
    )
    with cached(pending_df.sortWithinPartitions("batch")) as cached_df:
        yield cached_df, dict(cached_df.groupBy("batch").count().collect())


def _run_step(batch_df: DataFrame, n_rows: int, fits: Sequence[Fit]) -> None:
    """Advance every fit by one batch, coalescing partitions to match the number of assignments."""
    moments_by_fit = defaultdict(list)
    if n_rows:
        fits_per_set = len(fits) / len({f.set_no for f in fits})
        coalesced_df = batch_df.coalesce(
            math.ceil(n_rows * fits_per_set / ASSIGNMENTS_PER_TASK)
        )
        labelled_df = assign_to_fits(
            coalesced_df, fits, METRICS[fits[0].settings.metric]
        )
        for fit_no, *moments in cluster_moments(
            labelled_df, ["fit_no", "label"]
        ).collect():
            moments_by_fit[fit_no].append(Cluster(*moments))
    for fit_no, model_fit in enumerate(fits):
        model_fit.advance(moments_by_fit[fit_no])

"""Clusters represented by their moments: a count, plus a sum and a sum of squares per axis.

Moments are additive, so a cluster can be updated incrementally without storing its points (Bradley,
Fayyad and Reina, "Scaling Clustering Algorithms to Large Databases", KDD 1998).
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pointlab.workspace import collect_at_most

MOMENTS_SCHEMA = "label INT, n BIGINT, sum_lon DOUBLE, sum_lat DOUBLE, sumsq_lon DOUBLE, sumsq_lat DOUBLE"
CENTRES_TYPE = "ARRAY<STRUCT<label INT, longitude DOUBLE, latitude DOUBLE, var_lon DOUBLE, var_lat DOUBLE>>"

# Keeps scores finite for a cluster whose points coincide.
VARIANCE_FLOOR = 1e-12
# A fit has converged once every centre moves less than this many degrees on both axes.
CONVERGENCE_THRESHOLD_DEGREES = 0.1
# A point is an outlier for a cluster if it lies more than this many standard deviations away.
OUTLIER_SCORE = 3.0
# The model is sent to every task, so its size is checked on load.
MAX_CLUSTERS = 100_000


class ConvergenceError(ValueError):
    """Raised when a model does not converge within the maximum number of passes."""


class Centre(NamedTuple):
    """A cluster's centroid and per-axis variance, used to compute point-to-cluster distances."""

    label: int
    longitude: float
    latitude: float
    var_lon: float = 1.0
    var_lat: float = 1.0


class Cluster(NamedTuple):
    """The moments of one cluster, in the order of `MOMENTS_SCHEMA`."""

    label: int
    n: int
    sum_lon: float
    sum_lat: float
    sumsq_lon: float
    sumsq_lat: float

    @property
    def centre(self) -> Centre:
        """The mean and the population variance of each axis."""
        longitude = self.sum_lon / self.n
        latitude = self.sum_lat / self.n
        return Centre(
            self.label,
            longitude,
            latitude,
            max(self.sumsq_lon / self.n - longitude * longitude, VARIANCE_FLOOR),
            max(self.sumsq_lat / self.n - latitude * latitude, VARIANCE_FLOOR),
        )

    def plus(self, other: "Cluster") -> "Cluster":
        """Return a copy of this cluster with the moments of `other` added."""
        return Cluster(self.label, *(a + b for a, b in zip(self[1:], other[1:])))


Model = tuple[Cluster, ...]


def get_centres(model: Model) -> list[Centre]:
    """Return the centres of all clusters."""
    return [cluster.centre for cluster in model]


def update_model(model: Model, batch_moments: Iterable[Cluster]) -> Model:
    """Add a batch's moments to the clusters with matching labels, leaving the others unchanged."""
    deltas = {delta.label: delta for delta in batch_moments}
    return tuple(
        cluster.plus(deltas[cluster.label]) if cluster.label in deltas else cluster
        for cluster in model
    )


def has_converged(
    previous: Sequence[Centre], current: Sequence[Centre], threshold: float
) -> bool:
    """Return whether every centre, matched by label, moved strictly less than `threshold` on both axes."""
    return all(
        abs(new.longitude - old.longitude) < threshold
        and abs(new.latitude - old.latitude) < threshold
        for old, new in zip(sorted(previous), sorted(current), strict=True)
    )


def collect_model(moments_df: DataFrame) -> Model:
    """Collect a DataFrame with one row per cluster into a model sorted by label."""
    rows = collect_at_most(
        moments_df.select(*Cluster._fields), MAX_CLUSTERS, "clusters in one model"
    )
    return tuple(sorted(Cluster(*row) for row in rows))


def load_model(models_df: DataFrame, name: str) -> Model:
    """Load a model by name from a model table."""
    model = collect_model(models_df.filter(col("model_name") == name))
    if not model:
        raise ValueError(f"There is no cluster model named {name!r}.")
    return model

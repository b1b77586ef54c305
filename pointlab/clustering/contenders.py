"""Grid-based pruning of nearest-cluster candidates for large models.

The model is indexed with a grid. In each cell, a cluster is pruned if the lower bound on its score
exceeds another cluster's upper bound. Pruning is exact and depends only on the model.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from pointlab.clustering.model import CENTRES_TYPE, Centre

MAX_GRID_SIDE = 256
# The grid is coarsened until it holds at most this many candidates in total, which bounds the broadcast size.
MAX_CANDIDATES = 500_000


def with_candidate_centres(
    points: DataFrame, centres: Sequence[Centre], *, scaled: bool
) -> DataFrame:
    """Add `centres`, the nearest-centre candidates by planar distance (variance-scaled if `scaled`).

    Points outside the grid get all centres.
    """
    model = Centre(*map(np.array, zip(*centres)))
    return _join_grids(
        points,
        model,
        partial(_planar_bounds, model, scaled),
        lambda side: [_build_grid(model, side)],
    )


def with_great_circle_candidates(
    points: DataFrame, centres: Sequence[Centre]
) -> DataFrame:
    """Add `centres`, the nearest-centre candidates by great-circle score.

    A coarser grid covers the rest of the globe, so only points with out-of-range coordinates get all centres.
    """
    model = Centre(*map(np.array, zip(*centres)))

    def build_grids(side: int) -> list[_Grid]:
        # Pad the global grid so that it includes the poles and both sides of the antimeridian.
        return [
            _build_grid(model, side),
            _Grid(_Axis(-181.0, 181.0, side), _Axis(-91.0, 91.0, side)),
        ]

    return _join_grids(points, model, partial(_great_circle_bounds, model), build_grids)


class _Axis:
    """One axis of a grid, with the `low` and `high` edge of each cell as a column vector."""

    def __init__(self, start: float, end: float, side: int):
        self.start = start
        self.step = (end - start) / side
        self.side = side
        # Cells overlap slightly so that rounding errors cannot put a point outside its assigned cell.
        self.low = start + self.step * (np.arange(side)[:, None] - 1e-6)
        self.high = self.low + self.step * (1 + 2e-6)

    @classmethod
    def around(cls, means: np.ndarray, side: int) -> "_Axis":
        """Build an axis spanning most of the centres, so that outliers do not reduce its resolution."""
        minimum, q1, q3, maximum = np.quantile(means, [0, 0.25, 0.75, 1]).tolist()
        iqr = max(q3 - q1, 1e-3)
        return cls(
            max(q1 - iqr, minimum - iqr / 4), min(q3 + iqr, maximum + iqr / 4), side
        )

    def gaps(self, means: np.ndarray) -> np.ndarray:
        """Return the minimum and maximum distance from each cell to each mean."""
        min_distances = np.abs(np.clip(means, self.low, self.high) - means)
        return np.stack(
            [min_distances, np.maximum(means - self.low, self.high - means)]
        )

    def cell_sql(self, coordinate: str) -> str:
        """Return a SQL expression for a coordinate column's cell index, which is null outside the grid."""
        index_sql = f"floor(({coordinate} - ({self.start!r}D)) / {self.step!r}D)"
        return f"if({index_sql} >= 0 AND {index_sql} < {self.side}, {index_sql}, NULL)"


class _Grid(NamedTuple):
    across: _Axis
    up: _Axis


# Yields one array per grid column, with the lower and upper score bounds for each cell and cluster.
_Bounds = Callable[[_Grid], Iterator[np.ndarray]]


def _build_grid(model: Centre, side: int) -> _Grid:
    return _Grid(
        _Axis.around(model.longitude, side), _Axis.around(model.latitude, side)
    )


def _join_grids(
    points: DataFrame,
    model: Centre,
    bounds_fn: _Bounds,
    grids_fn: Callable[[int], list[_Grid]],
) -> DataFrame:
    """Broadcast join each point to its cell's candidate centres, using the first grid that contains it."""
    n_centres = len(model.label)
    side = min(3 * math.isqrt(n_centres), MAX_GRID_SIDE)
    while True:
        grids = grids_fn(side)
        counts, indices = _select_candidates(
            bounds for grid in grids for bounds in bounds_fn(grid)
        )
        if len(indices) <= MAX_CANDIDATES or side == 1:
            break
        side //= 2

    fallback_cell_id = len(counts)
    counts, indices = np.append(counts, n_centres), np.append(
        indices, np.arange(n_centres)
    )
    structs = pa.StructArray.from_arrays(
        [pa.array(values[indices]) for values in model], Centre._fields
    )
    candidate_lists = pa.ListArray.from_arrays(
        np.append(0, counts.cumsum()).astype(np.int32), structs
    )
    table = pa.table(
        {"_cell": np.arange(fallback_cell_id + 1), "centres": candidate_lists}
    )
    lookup_df = points.sparkSession.createDataFrame(
        table, f"_cell BIGINT, centres {CENTRES_TYPE}"
    )
    cell_exprs = [
        f"({grid_index * side} + {lon_axis.cell_sql('longitude')}) * {side} + {lat_axis.cell_sql('latitude')}"
        for grid_index, (lon_axis, lat_axis) in enumerate(grids)
    ]
    cell_id = expr(f"coalesce({', '.join(cell_exprs)}, {fallback_cell_id})")
    return (
        points.withColumn("_cell", cell_id)
        .join(broadcast(lookup_df), "_cell", "left")
        .drop("_cell")
    )


def _select_candidates(
    column_bounds: Iterator[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate count per cell and the candidates' cluster indices, flattened in cell order."""
    counts, indices = [], []
    for lower_bounds, upper_bounds in column_bounds:
        is_candidate = lower_bounds <= upper_bounds.min(axis=1, keepdims=True) * (
            1 + 1e-6
        )
        counts.append(is_candidate.sum(axis=1))
        indices.append(is_candidate.nonzero()[1])
    return np.concatenate(counts), np.concatenate(indices)


def _planar_bounds(model: Centre, scaled: bool, grid: _Grid) -> Iterator[np.ndarray]:
    lon_bounds = grid.across.gaps(model.longitude) ** 2 / (
        model.var_lon if scaled else 1
    )
    lat_bounds = grid.up.gaps(model.latitude) ** 2 / (model.var_lat if scaled else 1)
    return (lon_bounds[:, [column]] + lat_bounds for column in range(grid.across.side))


def _great_circle_bounds(model: Centre, grid: _Grid) -> Iterator[np.ndarray]:
    """Yield score bounds on a unit sphere. East-west distance increases with cos(lat) and |sin(delta_lon / 2)|."""
    half_angle_sines = _sine_range(
        (grid.across.low - model.longitude) / 2,
        (grid.across.high - model.longitude) / 2,
    )
    lat_cosines = _sine_range(grid.up.low + 90, grid.up.high + 90)
    lat_bounds = (np.radians(grid.up.gaps(model.latitude)) / model.var_lat) ** 2
    for column in range(grid.across.side):
        yield (
            2 * np.arcsin(lat_cosines * half_angle_sines[:, [column]]) / model.var_lon
        ) ** 2 + lat_bounds


def _sine_range(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the minimum and maximum absolute sine over an arbitrary interval [low, high], in degrees."""
    endpoint_sines = np.abs(np.sin(np.radians([low, high])))
    has_zero, has_peak = (
        (high - angle) // 180 > (low - angle) // 180 for angle in (0, 90)
    )
    return np.stack(
        [
            np.where(has_zero, 0, endpoint_sines.min(axis=0)),
            np.where(has_peak, 1, endpoint_sines.max(axis=0)),
        ]
    )

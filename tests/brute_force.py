"""Naive reference implementations of the iterative algorithms, processing one point at a time."""

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import count

from pointlab.queries.common_sql import VALID_POINTS
from tests.compare import fetch

Position = tuple[float, float]
# Per label: n, sum_lon, sum_lat, sumsq_lon, sumsq_lat.
ModelState = list[list[float]]


def km(start: Position, end: Position) -> float:
    """Return the great-circle distance in km between (longitude, latitude) pairs, using their unit vectors."""
    return (
        2
        * 6371
        * math.asin(min(1.0, math.dist(unit_vector(start), unit_vector(end)) / 2))
    )


def unit_vector(place: Position) -> tuple[float, float, float]:
    lon, lat = map(math.radians, place)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def mean(cluster: Sequence[float]) -> Position:
    return cluster[1] / cluster[0], cluster[2] / cluster[0]


def variances(cluster: Sequence[float]) -> list[float]:
    return [
        max(sumsq / cluster[0] - avg * avg, 1e-12)
        for sumsq, avg in zip(cluster[3:], mean(cluster))
    ]


def scaled_score(place: Position, cluster: Sequence[float]) -> float:
    axes = zip(place, mean(cluster), variances(cluster))
    return sum((value - avg) ** 2 / variance for value, avg, variance in axes)


def great_circle_score(place: Position, cluster: Sequence[float]) -> float:
    axis_distances = km(place, (mean(cluster)[0], place[1])), km(
        place, (place[0], mean(cluster)[1])
    )
    return sum(
        (distance / variance) ** 2
        for distance, variance in zip(axis_distances, variances(cluster))
    )


def update_state(
    state: ModelState, batch: Iterable[Position], score: Callable = scaled_score
) -> ModelState:
    new_state = [list(cluster) for cluster in state]
    for x, y in batch:
        scores = [score((x, y), cluster) for cluster in state]
        label = scores.index(min(scores))
        new_state[label] = [
            total + term
            for total, term in zip(new_state[label], (1, x, y, x * x, y * y))
        ]
    return new_state


def minibatch_fit(
    rows: Sequence[tuple],
    k: int = 4,
    seed: int = 42,
    score: Callable = scaled_score,
    **schedule: float,
) -> tuple[list[ModelState], bool]:
    """Fit rows of (file, order, key, longitude, latitude) and return all model states and a convergence flag."""
    take, stride, threshold = (
        {"take": 10, "stride": 50, "threshold": 0.1} | schedule
    ).values()
    shuffled = [
        row[3:]
        for row in sorted(
            rows, key=lambda row: hashlib.md5(f"{seed}:{row[2]}".encode()).hexdigest()
        )
    ]
    sums = [
        (a[0] + b[0], a[1] + b[1])
        for a, b in zip(shuffled[0 : 2 * k : 2], shuffled[1 : 2 * k : 2])
    ]
    states = [[[2, x, y, x * x, y * y] for x, y in sums]]
    positions_by_file = defaultdict(list)
    for row in sorted(rows):
        positions_by_file[row[0]].append(row[3:])
    for offset in range(0, len(rows) // 2, stride):
        batch = [
            position
            for positions in positions_by_file.values()
            for position in positions[offset : offset + take]
        ]
        if not batch:
            break
        states.append(update_state(states[-1], batch, score))
        if _largest_shift(map(mean, states[-2]), map(mean, states[-1])) < threshold:
            return states, True
    return states, False


def summarize_fit(rows: Sequence[tuple], **options: object) -> list[tuple]:
    states, converged = minibatch_fit(rows, **options)
    return [
        (label, cluster[0], *mean(cluster), len(states) - 1, converged)
        for label, cluster in enumerate(states[-1])
    ]


def cost(places: Iterable[Position], centres: Sequence[Position]) -> float:
    return sum(
        min(math.dist(place, centre) ** 2 for centre in centres) for place in places
    )


def lloyd_kmeans(
    places: Sequence[Position], centres: list[Position], *, on_sphere: bool
) -> list[tuple]:
    distance_fn = km if on_sphere else math.dist
    for n_passes in count(1):
        clusters = [[] for _ in centres]
        for place in places:
            distances = [distance_fn(place, centre) for centre in centres]
            clusters[distances.index(min(distances))].append(place)
        mean_fn = _spherical_mean if on_sphere else _planar_mean
        old_centres, centres = centres, [
            mean_fn(points) if points else centre
            for points, centre in zip(clusters, centres)
        ]
        shift = (
            math.degrees(max(map(km, old_centres, centres)) / 6371)
            if on_sphere
            else _largest_shift(old_centres, centres)
        )
        if shift < 0.1 or n_passes == 20:
            return [
                (label, *centres[label], len(points), n_passes, shift < 0.1)
                for label, points in enumerate(clusters)
            ]


def fetch_training_rows(
    data_dir: str,
    source: str = VALID_POINTS,
    order_col: str = "point_id",
    key_col: str = "point_id",
) -> list[tuple]:
    return fetch(
        data_dir,
        f"SELECT file_name, {order_col}, {key_col}, longitude, latitude FROM {source}",
    )


def fetch_positions(data_dir: str, source: str = VALID_POINTS) -> list[Position]:
    return fetch(data_dir, f"SELECT longitude, latitude FROM {source}")


def fetch_model_state(data_dir: str, model_name: str) -> ModelState:
    columns = "n, sum_lon, sum_lat, sumsq_lon, sumsq_lat"
    return fetch(
        data_dir,
        f"SELECT {columns} FROM cluster_models WHERE model_name = '{model_name}' ORDER BY label",
    )


def _largest_shift(
    old_centres: Iterable[Position], new_centres: Iterable[Position]
) -> float:
    return max(
        abs(a - b)
        for old, new in zip(old_centres, new_centres)
        for a, b in zip(old, new)
    )


def _planar_mean(places: Sequence[Position]) -> Position:
    return tuple(sum(axis) / len(places) for axis in zip(*places))


def _spherical_mean(places: Sequence[Position]) -> Position:
    x, y, z = map(sum, zip(*map(unit_vector, places)))
    return math.degrees(math.atan2(y, x)), math.degrees(math.atan2(z, math.hypot(x, y)))

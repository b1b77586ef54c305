"""Building blocks for distance joins, in kilometres along the Earth-centred axes `x`, `y` and `z`.

Euclidean distance gives the same ordering as great-circle distance, and grid cubes in this space
have a uniform size, so the poles and the antimeridian need no special handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64

AXES = ("x", "y", "z")

# Bounds are padded by one millimetre, well above any rounding error in a distance.
TOLERANCE_KM = 1e-6


def cube(side_km: float, prefix: str = "") -> list[Column]:
    """Return the three grid indexes of the cube containing the point `<prefix>x`, `<prefix>y`, `<prefix>z`."""
    return [
        expr(f"floor({prefix}{axis} / {side_km!r}D) AS cube_{axis}") for axis in AXES
    ]


def cube_key(side_km: float, prefix: str = "") -> Column:
    """Hash the cube indexes into one join key. Collisions only add candidate pairs for the distance filter."""
    return xxhash64(*cube(side_km, prefix))


def explode_nearby_cubes(
    points: DataFrame,
    side_km: float,
    radius_km: float,
    key_column: str,
    prefix: str = "",
) -> DataFrame:
    """Explode each row into one row per cube within `radius_km` on all axes, with its `cube_key` in `key_column`."""
    exploded = points
    for axis in AXES:
        first, last = (
            f"floor(({prefix}{axis} {sign} {radius_km + TOLERANCE_KM!r}D) / {side_km!r}D)"
            for sign in "-+"
        )
        exploded = exploded.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS _{axis}"
        )
    return exploded.select(
        *points.columns, xxhash64(*(f"_{axis}" for axis in AXES)).alias(key_column)
    )


def box_aggregates(id_column: str) -> list[Column]:
    """Return aggregates for a group's bounding box (`low_*` to `high_*`) and its lowest-id point (`anchor_*`)."""
    templates = {
        "low": "min({})",
        "high": "max({})",
        "anchor": f"min_by({{}}, {id_column})",
    }
    return [
        expr(f"{template.format(axis)} AS {name}_{axis}")
        for name, template in templates.items()
        for axis in AXES
    ]


def distance(left_prefix: str, right_prefix: str) -> Column:
    """Return the Euclidean distance between two points, each identified by its column prefix."""
    return _length([f"{left_prefix}{axis} - {right_prefix}{axis}" for axis in AXES])


def min_box_distance(low: str, high: str, other_low: str, other_high: str) -> Column:
    """Return the minimum distance between two bounding boxes, given the column prefixes of their corners."""
    return _length(
        [
            f"greatest({low}{a} - {other_high}{a}, {other_low}{a} - {high}{a}, 0D)"
            for a in AXES
        ]
    )


def _length(components: list[str]) -> Column:
    return expr(
        f"sqrt({' + '.join(f'({component}) * ({component})' for component in components)})"
    )

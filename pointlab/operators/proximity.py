"""Exact great-circle joins between points, centres and geotagged links."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, least, lit, min_by

from pointlab.functions.geo import (
    MILES_PER_KM,
    POSITION,
    cartesian,
    chord_km,
    haversine,
    position,
)
from pointlab.operators.joins import lookup_join
from pointlab.operators.nearest import nearest_sites
from pointlab.operators.spatial import (
    TOLERANCE_KM,
    cube_key,
    distance,
    explode_nearby_cubes,
)
from pointlab.workspace import checkpointed

TIE_TOLERANCE_KM = 1e-9
# Root cube size as a multiple of the search radius, large enough that most points probe only one cube.
ROOT_SIZE_FACTOR = 8


def distance_from_group_mean(points: DataFrame, group_column: str) -> DataFrame:
    """Add the group's `mean_longitude` and `mean_latitude`, plus `distance_km` and `distance_miles` to that mean."""
    means = points.groupBy(group_column).agg(
        *(avg(axis).alias(f"mean_{axis}") for axis in POSITION)
    )
    distances = lookup_join(points, means, [group_column]).withColumn(
        "distance_km", haversine(position(), position("mean_"))
    )
    return distances.withColumn("distance_miles", col("distance_km") * MILES_PER_KM)


def find_nearest_link(
    points: DataFrame, links: DataFrame, *, max_km: float = 100.0
) -> DataFrame:
    """Return the nearest link's `link_id`, `link` and `distance_km` per `point_id`, or nulls beyond `max_km`.

    Links within `TIE_TOLERANCE_KM` of the minimum distance are tied, and the lowest `link_id` breaks the tie.
    """
    search_radius = chord_km(max_km)
    root_km = ROOT_SIZE_FACTOR * max_km
    # Deduplicate links at the same position or pole into one site, since only the lowest id can be selected.
    normalised_longitude = expr("if(abs(latitude) = 90, 0, longitude) AS longitude")
    sites = links.groupBy(normalised_longitude, "latitude").agg(
        F.min("link_id").alias("site_id")
    )
    sites = sites.withColumns(cartesian(position())).withColumn(
        "root", cube_key(root_km)
    )
    sites = checkpointed(
        sites.withColumnsRenamed(
            {"longitude": "site_longitude", "latitude": "site_latitude"}
        )
    )
    queries = points.select(POSITION).distinct().withColumns(cartesian(position()))
    candidates = nearest_sites(
        explode_nearby_cubes(queries, root_km, search_radius, "root"),
        sites,
        root_km,
        search_radius,
    )

    distances = candidates.select(
        *POSITION, "site_id", haversine(position(), position("site_")).alias("km")
    )
    with_min_distance = distances.withColumn(
        "least", F.min("km").over(Window.partitionBy(POSITION))
    )
    tied = with_min_distance.filter(
        col("km") <= least(col("least") + TIE_TOLERANCE_KM, lit(max_km))
    )
    nearest = tied.groupBy(POSITION).agg(
        F.min("site_id").alias("link_id"), min_by("km", "site_id").alias("distance_km")
    )
    nearest = checkpointed(nearest)
    link_lookup = lookup_join(
        links.select("link_id", "link"),
        nearest.select("link_id").distinct(),
        ["link_id"],
        "semi",
    )
    nearest_links = lookup_join(nearest, link_lookup, ["link_id"])
    points_with_links = lookup_join(
        points.select("point_id", *POSITION), nearest_links, POSITION, "left"
    )
    return points_with_links.select("point_id", "link_id", "link", "distance_km")


def count_links_within_radii(
    centres: DataFrame, links: DataFrame, radii_km: Sequence[int]
) -> DataFrame:
    """Count links (`n_links`) and distinct pages (`n_pages`) within each `radius_km` of each centre, inclusive.

    The non-position columns of `centres` form a centre's key and are included in the output.
    """
    keys = [name for name in centres.columns if name not in POSITION]
    search_radius = chord_km(max(radii_km))
    side_km = max(search_radius / 2, TOLERANCE_KM)
    queries = centres.withColumnsRenamed(
        {"longitude": "centre_longitude", "latitude": "centre_latitude"}
    )
    queries = queries.withColumns(
        {
            f"centre_{axis}": value
            for axis, value in cartesian(position("centre_")).items()
        }
    )
    pages = links.select("link", "longitude", "latitude").withColumns(
        cartesian(position())
    )
    candidates = lookup_join(
        pages.withColumn("cube", cube_key(side_km)),
        explode_nearby_cubes(queries, side_km, search_radius, "cube", prefix="centre_"),
        ["cube"],
    )
    nearby_links = candidates.filter(
        distance("", "centre_") <= search_radius + TOLERANCE_KM
    )
    nearby_links = nearby_links.select(
        *keys, "link", haversine(position(), position("centre_")).alias("km")
    )

    page_counts = nearby_links.groupBy(*keys, "link").agg(
        *(expr(f"count_if(km <= {r}) AS n_{r}") for r in radii_km)
    )
    totals = page_counts.groupBy(*keys).agg(
        *(expr(f"sum(n_{r}) AS links_{r}") for r in radii_km),
        *(
            expr(f"count_if(n_{r} > 0 AND link IS NOT NULL) AS pages_{r}")
            for r in radii_km
        ),
    )
    stack_args = ", ".join(
        f"{r}, coalesce(links_{r}, 0), coalesce(pages_{r}, 0)" for r in radii_km
    )
    centre_totals = centres.select(keys).join(totals, keys, "left")
    return centre_totals.selectExpr(
        *keys, f"stack({len(radii_km)}, {stack_args}) AS (radius_km, n_links, n_pages)"
    )

"""Jobs that ingest raw files into a point store once, and serve viewport queries from the store alone."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    inline,
    least,
    lit,
    raise_error,
    struct,
    transform,
    trunc,
)

from pointlab.functions.geo import POSITION, Position, haversine, position
from pointlab.functions.grid import Extent, bounding_boxes
from pointlab.functions.planning import json_literal
from pointlab.functions.times import calendar_day
from pointlab.operators.density import DEVICE_MAP_SIZE
from pointlab.operators.devices import deduplicate_reports
from pointlab.operators.viewports import (
    resolve_views,
    covering_windows,
    densities_in_views,
    can_collapse_to_point,
)
from pointlab.plans.device_etl import read_device_locations
from pointlab.plans.maps import read_viewports
from pointlab.plans.store_searches import find_points_near_places
from pointlab.sources.files import list_partitions
from pointlab.sources.point_store import POINT_SCHEMA, POINTS_PER_FILE, PointStore
from pointlab.sources.points import read_csv_points, read_links, read_tsv_points
from pointlab.workspace import new_scratch_path, create_small_df, temporary_tables

# Up to this many centres are inlined in the query plan as a literal. Larger sets use a join.
MAX_CENTRES = 128

_CENTRES = "ARRAY<STRUCT<label INT, longitude DOUBLE, latitude DOUBLE>>"
_READERS = {
    "csv": read_csv_points,
    "tsv": read_tsv_points,
    "link": read_links,
    "device": read_device_locations,
}


def build_point_store(
    spark: SparkSession,
    store_path: str,
    *,
    csv: str = "",
    tsv: str = "",
    link: str = "",
    device: str = "",
    points_per_file: int = POINTS_PER_FILE,
    overwrite: bool = False,
) -> DataFrame:
    """Build a point store from raw location files and return each source's size and extent.

    `csv`, `tsv`, `link` and `device` are paths to CSV point files, TSV point files, link files
    and device logs. Each input provided is stored as a source of the same name.
    """
    points = _read_raw_points(spark, csv=csv, tsv=tsv, link=link, device=device)
    return PointStore.build(
        points, store_path, points_per_file=points_per_file, overwrite=overwrite
    ).sources


def extend_point_store(
    spark: SparkSession,
    store_path: str,
    delivery: str,
    *,
    csv: str = "",
    tsv: str = "",
    link: str = "",
    device: str = "",
    points_per_file: int = POINTS_PER_FILE,
) -> DataFrame:
    """Append new raw files to a point store as a batch named `delivery`, and return each source's size and extent.

    Takes the same inputs as `build_point_store`. Rerunning with the same name is a no-op if the
    points are unchanged, and fails otherwise.
    """
    points = _read_raw_points(spark, csv=csv, tsv=tsv, link=link, device=device)
    return PointStore.extend(
        points, store_path, delivery, points_per_file=points_per_file
    ).sources


def store_weekly_fixes(
    fixes: DataFrame,
    store_path: str,
    *,
    source: str = "feed",
    today: date | None = None,
) -> PointStore:
    """Append the device feed to a point store in one pass, with one batch per arrival week (starting Monday).

    Reports are deduplicated. Weeks already in the store are skipped, or raise an error if their data has
    changed. For a live feed, pass `today` to defer the current, incomplete week to a later run.
    """
    missing_date_error = raise_error(
        "Some reports have no received_at, and so belong to no week."
    )
    spark = fixes.sparkSession
    week_start = coalesce(
        trunc(calendar_day("received_at"), "week"), missing_date_error
    )
    fixes_to_load = (
        fixes.filter(week_start < trunc(lit(today), "week")) if today else fixes
    )
    points = deduplicate_reports(
        fixes_to_load, *POSITION, week_start.alias("week")
    ).withColumn("source", lit(source))
    with temporary_tables(spark, "weekly-fixes"):
        staging_path = new_scratch_path(spark, "weeks")
        points.drop("report_id").write.partitionBy("week").parquet(staging_path)
        # Create a readable store even when there are no weeks to load.
        for week, partition_path in (
            list_partitions(spark, staging_path, "week") or {"none": staging_path}
        ).items():
            store = PointStore.extend(
                spark.read.schema(POINT_SCHEMA).parquet(partition_path),
                store_path,
                f"{source}-{week}",
            )
    return store


def compact_point_store(
    spark: SparkSession,
    store_path: str,
    output_path: str,
    *,
    points_per_file: int = POINTS_PER_FILE,
    overwrite: bool = False,
) -> DataFrame:
    """Recluster a store's batches along one space-filling curve, so bounding box queries open fewer files."""
    store = PointStore(spark, store_path).compacted(
        output_path, points_per_file=points_per_file, overwrite=overwrite
    )
    return store.sources


def map_stored_viewports(
    spark: SparkSession,
    store_path: str,
    viewports_path: str | None = None,
    *,
    window: Extent | None = None,
    size: int = DEVICE_MAP_SIZE,
) -> DataFrame:
    """Compute an equalised density grid per source and viewport from a point store.

    Viewports are read from a Parquet table, as in `map_viewports`. Without a table, a single
    viewport with ID 0 covers `window` (the full extent by default) at `size` x `size` cells.
    """
    return query_viewport_densities(
        PointStore(spark, store_path),
        read_viewports(spark, viewports_path, window, size),
    )


def query_viewport_densities(store: PointStore, viewports: DataFrame) -> DataFrame:
    """Compute the same grids as `viewport_densities` for each `source`, reading only points near the viewports."""
    views = resolve_views(viewports, store.extents)
    points = store.weighted_within(
        covering_windows(views), can_collapse_to_point(views)
    )
    return densities_in_views(points, views, ["source"], weight="n_points")


def count_stored_viewports(
    spark: SparkSession,
    store_path: str,
    viewports_path: str | None = None,
    *,
    window: Extent | None = None,
) -> DataFrame:
    """Count points per source and viewport, opening only the files that cross a viewport boundary.

    Viewports are specified as in `map_stored_viewports`. Invalid or empty viewports produce no rows.
    """
    viewports = read_viewports(spark, viewports_path, window, 1)
    single_cell_viewports = viewports.withColumns(
        {dim: least(dim, lit(1)) for dim in ("width", "height")}
    )
    return query_viewport_densities(
        PointStore(spark, store_path), single_cell_viewports
    ).select("source", "viewport_id", "n_points")


def find_points_near_centres(
    store: PointStore, centres: Mapping[int, Position], radius_km: float
) -> DataFrame:
    """Return stored points within a great-circle radius of the centres, once per matching `label`, with `distance_km`.

    Only the bounding boxes of the search circles are read. A circle may contain a pole or cross the antimeridian.
    Points with invalid coordinates never match. For a table of places, use `store_searches`.
    """
    if not radius_km >= 0:
        raise ValueError("A search needs a radius of 0 or more.")
    if not all(
        abs(centre.latitude) <= 90 and abs(centre.longitude) <= 180
        for centre in centres.values()
    ):
        raise ValueError("Every centre must lie on the globe.")
    if len(centres) > MAX_CENTRES:
        rows = [
            (label, centre.longitude, centre.latitude)
            for label, centre in centres.items()
        ]
        places = create_small_df(
            store.files.sparkSession,
            rows,
            "label INT, longitude DOUBLE, latitude DOUBLE",
        )
        return find_points_near_places(store, places, radius_km).select(
            "source", *POSITION, "place.label", "distance_km"
        )

    def compute_distance(centre: Column) -> Column:
        return struct(
            centre.label.alias("label"),
            haversine(position(), centre).alias("distance_km"),
        )

    bboxes = [
        bbox
        for centre in centres.values()
        for bbox in bounding_boxes(centre, radius_km)
    ]
    centre_records = [
        {"label": label, "longitude": centre.longitude, "latitude": centre.latitude}
        for label, centre in centres.items()
    ]
    distances = transform(json_literal(centre_records, _CENTRES), compute_distance)
    matches = F.filter(distances, lambda x: x.distance_km <= radius_km)
    return store.within(dict.fromkeys(store.extents, bboxes)).select(
        "*", inline(matches)
    )


def search_point_store(
    spark: SparkSession,
    store_path: str,
    latitude: float | str,
    longitude: float | str,
    *,
    radius_km: float = 10.0,
) -> DataFrame:
    """Return the stored points within a radius of a location, with their distance from it."""
    centre = Position(longitude=float(longitude), latitude=float(latitude))
    return find_points_near_centres(
        PointStore(spark, store_path), {0: centre}, radius_km
    ).drop("label")


def extract_stored_window(
    spark: SparkSession, store_path: str, *, window: Extent | None = None
) -> DataFrame:
    """Read the points from every source in a point store, optionally filtered to a bounding box."""
    store = PointStore(spark, store_path)
    return store.within(
        {source: [window or extent] for source, extent in store.extents.items()}
    )


def _read_raw_points(spark: SparkSession, **paths: str) -> DataFrame:
    points_by_source = {
        source: _READERS[source](spark, path) for source, path in paths.items() if path
    }
    if not points_by_source:
        raise ValueError(
            f"A point store needs at least one of the inputs {', '.join(paths)}."
        )
    source_dfs = (
        points.select(lit(source).alias("source"), *POSITION)
        for source, points in points_by_source.items()
    )
    return reduce(DataFrame.union, source_dfs)

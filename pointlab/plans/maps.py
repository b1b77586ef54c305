"""Jobs that build density maps from raw files. Each map covers `window`, defaulting to the full extent."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, octet_length

from pointlab.functions.geo import POSITION, has_position
from pointlab.functions.grid import Extent
from pointlab.operators.bounds import store_and_measure_extent
from pointlab.operators.density import (
    DEFAULT_SIZE,
    DEVICE_MAP_SIZE,
    WORLD,
    density_grid,
    density_map,
    equalize,
    tile_pyramid,
)
from pointlab.operators.images import render_tiles
from pointlab.operators.viewports import viewport_densities
from pointlab.plans.device_etl import read_device_locations, save_locations
from pointlab.sources.device_logs import read_locations
from pointlab.sources.files import create_file, write_table
from pointlab.sources.lines import scan_lines_with_ids
from pointlab.sources.points import (
    parse_tsv_points,
    read_csv_points,
    read_links,
    read_tsv_points,
    detect_tsv_layouts,
)
from pointlab.sources.tables import SCHEMAS
from pointlab.workspace import checkpointed, checkpoint_with_metrics, create_small_df

log = logging.getLogger(__name__)

SOURCE_READERS = {
    "links": read_links,
    "locations": read_locations,
    "points": read_csv_points,
    "tab_points": read_tsv_points,
}


def map_point_files(
    spark: SparkSession,
    input_path: str,
    rejects_path: str,
    *,
    size: int = DEFAULT_SIZE,
    window: Extent | None = None,
    crowding: float = 0.32,
    max_radius: int = 25,
    overwrite: bool = False,
) -> DataFrame:
    """Build a density map from TSV point files, and record files whose header lacks a coordinate column."""
    lines = scan_lines_with_ids(spark, input_path)
    layouts, (n_unusable,) = checkpoint_with_metrics(
        detect_tsv_layouts(lines), count_if(~col("is_usable"))
    )
    write_table(
        layouts.filter("NOT is_usable").select("file_name", "header"),
        rejects_path,
        overwrite=overwrite,
    )
    if n_unusable:
        log.warning(
            "%d files name no Latitude or no Longitude; they are listed in %s",
            n_unusable,
            rejects_path,
        )
    points, window = _resolve_window(
        parse_tsv_points(lines, layouts).filter(has_position()), window
    )
    return density_map(
        points, size, size, window=window, crowding=crowding, max_radius=max_radius
    )


def map_link_files(
    spark: SparkSession,
    input_path: str,
    *,
    size: int = DEFAULT_SIZE,
    window: Extent | None = None,
    crowding: float = 0.001,
    max_radius: int = 10,
) -> DataFrame:
    """Build a density map from space-separated files of geotagged links."""
    links, window = _resolve_window(read_links(spark, input_path), window)
    return density_map(
        links, size, size, window=window, crowding=crowding, max_radius=max_radius
    )


def map_device_logs(
    spark: SparkSession,
    input_path: str,
    locations_path: str,
    *,
    size: int = DEVICE_MAP_SIZE,
    window: Extent | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Clean raw device logs, write them as location files and build a density map from those files."""
    write_fn = partial(save_locations, output_path=locations_path, overwrite=overwrite)
    locations, extent = store_and_measure_extent(
        read_device_locations(spark, input_path), write_fn
    )
    return equalize(
        density_grid(locations, size, size, window=window or extent or WORLD)
    )


def map_viewports(
    spark: SparkSession,
    input_path: str,
    viewports_path: str | None = None,
    *,
    source: str = "links",
) -> DataFrame:
    """Compute an equalised density grid for each viewport in a Parquet table.

    A viewport has a `viewport_id`, a `width` and `height`, and the bounds `min_lon`, `max_lon`,
    `min_lat` and `max_lat`. `source` selects the input format from `SOURCE_READERS`. Without a
    table, a single viewport with ID 0 covers the full extent at 700x700.
    """
    points, extent = _resolve_window(SOURCE_READERS[source](spark, input_path))
    return viewport_densities(points, read_viewports(spark, viewports_path), extent)


def read_viewports(
    spark: SparkSession,
    path: str | None,
    window: Extent | None = None,
    size: int = DEVICE_MAP_SIZE,
) -> DataFrame:
    """Read viewports from Parquet. If `path` is None, return one viewport (ID 0) for `window` or the full extent."""
    if path is None:
        return create_small_df(
            spark,
            [(0, *(window or [None] * len(Extent._fields)), size, size)],
            SCHEMAS["viewports"],
        )
    return spark.read.schema(SCHEMAS["viewports"]).parquet(path)


def draw_map(
    spark: SparkSession, cells_path: str, image_path: str, *, size: int = DEFAULT_SIZE
) -> DataFrame:
    """Render a saved density map of `size` x `size` cells as a single PNG file."""
    tiles = checkpointed(render_tiles(spark.read.parquet(cells_path), tile_size=size))
    first_tiles = tiles.take(2)
    if [(tile.tile_x, tile.tile_y) for tile in first_tiles] != [(0, 0)]:
        raise ValueError(
            f"The map in {cells_path} does not fill one image of size {size}: it is empty or larger."
        )
    create_file(spark, image_path, first_tiles[0].png)
    return tiles.select(
        lit(image_path).alias("image"), octet_length("png").alias("n_bytes")
    )


def extract_window(
    points: DataFrame, window: Extent, output_path: str, *, overwrite: bool = False
) -> DataFrame:
    """Write the points inside a bounding box, as input for regional jobs."""
    return write_table(
        points.filter(window.holds_position()), output_path, overwrite=overwrite
    )


def publish_tiles(
    points: DataFrame, output_path: str, *, max_zoom: int = 6, overwrite: bool = False
) -> DataFrame:
    """Write a tile pyramid partitioned by zoom, sorted so that single-tile lookups can skip most data."""
    tiles = tile_pyramid(points, max_zoom=max_zoom).sortWithinPartitions(
        "zoom", "tile_x", "tile_y"
    )
    return write_table(tiles, output_path, partition_by=["zoom"], overwrite=overwrite)


def _resolve_window(
    points: DataFrame, window: Extent | None = None
) -> tuple[DataFrame, Extent]:
    """Return the points and map bounds. If `window` is None, compute the extent while checkpointing the points."""
    if window is None:
        points, window = store_and_measure_extent(points.select(POSITION), checkpointed)
    return points, window or WORLD

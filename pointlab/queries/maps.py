"""Queries for coordinate extents, density grids and density maps."""

from pyspark.sql import DataFrame, SparkSession

from pointlab.clustering.moments import mean_position
from pointlab.functions.grid import CELL, MAINLAND, degree_cell
from pointlab.operators import approximate, bounds, density, devices, regions
from pointlab.operators.density import DEFAULT_SIZE, DEVICE_MAP_SIZE
from pointlab.operators.images import render_tiles
from pointlab.operators.sampling import downsample_points
from pointlab.operators.spreading import spread_cells
from pointlab.plans import maps, pan_zoom, store_searches
from pointlab.plans.daily_loads import update_daily_density
from pointlab.plans.device_etl import clean_device_logs
from pointlab.queries.devices import fixes_by_manufacturer
from pointlab.queries.scoring import load_stored_centres
from pointlab.sources.point_store import PointStore
from pointlab.sources.points import read_tsv_points
from pointlab.sources.tables import (
    read_device_fixes,
    read_table,
    table_path,
    read_valid_links,
    read_valid_points,
)
from pointlab.workspace import checkpointed, new_scratch_path


def point_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a density map of the TSV station files, spreading cells to keep isolated stations visible."""
    return maps.map_point_files(
        spark,
        table_path(data_dir, "point_tsv_lines"),
        new_scratch_path(spark, "unusable-files"),
    )


def link_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a world density map from the link files."""
    return maps.map_link_files(spark, table_path(data_dir, "link_lines"))


def link_viewport_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equalised link density grid for each viewport."""
    return maps.map_viewports(
        spark, table_path(data_dir, "link_lines"), table_path(data_dir, "viewports")
    )


def device_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw device logs and build a density map from the resulting location files."""
    return maps.map_device_logs(
        spark,
        table_path(data_dir, "device_log_lines"),
        new_scratch_path(spark, "locations"),
    )


def device_viewport_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equalised density grid of cleaned device locations for each viewport."""
    locations_path = new_scratch_path(spark, "locations")
    clean_device_logs(spark, table_path(data_dir, "device_log_lines"), locations_path)
    return maps.map_viewports(
        spark, locations_path, table_path(data_dir, "viewports"), source="locations"
    )


def point_store_pan_zoom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query a point store for an equalised density grid per raw source and viewport."""
    return pan_zoom.map_stored_viewports(
        spark, _build_point_store(spark, data_dir), table_path(data_dir, "viewports")
    )


def point_store_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the mainland points of all raw sources from a point store."""
    return pan_zoom.extract_stored_window(
        spark, _build_point_store(spark, data_dir), window=MAINLAND
    )


def point_store_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points in a point store by raw source and viewport."""
    return pan_zoom.count_stored_viewports(
        spark, _build_point_store(spark, data_dir), table_path(data_dir, "viewports")
    )


def point_store_near_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query a point store for points from any raw source within 500 km of each `world` centre."""
    centres = {
        centre.label: centre for centre in load_stored_centres(spark, data_dir, "world")
    }
    return pan_zoom.find_points_near_centres(
        PointStore(spark, _build_point_store(spark, data_dir)), centres, 500
    )


def point_store_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point counts and distance statistics per raw source within 50 km of each stored cluster centre."""
    return store_searches.catchments(
        PointStore(spark, _build_point_store(spark, data_dir)),
        _read_cluster_centres(spark, data_dir),
        50,
    )


def point_store_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest stored positions within 250 km of each cluster centre by expanding-radius search."""
    return store_searches.find_nearest_positions(
        PointStore(spark, _build_point_store(spark, data_dir)),
        _read_cluster_centres(spark, data_dir),
    )


def point_store_weekly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load device fixes into a point store in weekly batches, then query the density grid of each viewport."""
    store = pan_zoom.store_weekly_fixes(
        read_device_fixes(spark, data_dir), new_scratch_path(spark, "point-store")
    )
    return pan_zoom.query_viewport_densities(
        store, read_table(spark, data_dir, "viewports")
    ).drop("source")


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid points per cell on a default-size grid covering their extent."""
    return density.density_grid(read_valid_points(spark, data_dir))


def equalize_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a colour level to each cell of the default point grid by histogram equalisation."""
    return density.equalize(density_grid(spark, data_dir))


def spread_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the stations into a grid over their extent and dilate the cells into discs with the default limits."""
    stations = read_tsv_points(spark, table_path(data_dir, "point_tsv_lines"))
    return spread_cells(
        density.equalize(density.density_grid(stations)), DEFAULT_SIZE, DEFAULT_SIZE
    )


def density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a density map of the parsed links with default settings."""
    return density.density_map(read_valid_links(spark, data_dir))


def viewport_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equalised density grid of device positions within the mainland bounding box."""
    fixes = read_device_fixes(spark, data_dir)
    return density.equalize(
        density.density_grid(fixes, DEVICE_MAP_SIZE, DEVICE_MAP_SIZE, window=MAINLAND)
    )


def filter_viewport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter points to the mainland bounding box."""
    return read_table(spark, data_dir, "geo_points").filter(MAINLAND.holds_position())


def viewport_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the mainland links and write them as input for regional jobs."""
    return maps.extract_window(
        read_table(spark, data_dir, "geo_links"),
        MAINLAND,
        new_scratch_path(spark, "extract"),
    )


def coordinate_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact extent of all valid points."""
    return bounds.coordinate_extent(read_valid_points(spark, data_dir))


def padded_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute whole-degree plot bounds around all valid points."""
    return bounds.compute_map_bounds(read_valid_points(spark, data_dir))


def point_set_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, extent and plot bounds of each point set."""
    return bounds.profile_groups(read_table(spark, data_dir, "geo_points"), "point_set")


def density_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish link counts at seven zoom levels as a tile pyramid for a map viewer."""
    tiles = maps.publish_tiles(
        read_valid_links(spark, data_dir), new_scratch_path(spark, "tiles")
    )
    return tiles.withColumnRenamed("n_points", "n_links")


def density_tile_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each tile of the link pyramid as a PNG image, with colours equalised per zoom level."""
    return render_tiles(
        density.equalize(
            density.tile_pyramid(read_valid_links(spark, data_dir)), ["zoom"]
        ),
        ["zoom"],
    )


def density_by_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equalised density map per manufacturer on a shared grid."""
    fixes = fixes_by_manufacturer(spark, data_dir)
    cells = density.density_grid(
        fixes, DEVICE_MAP_SIZE, DEVICE_MAP_SIZE, layers=["manufacturer"]
    )
    return density.equalize(cells, ["manufacturer"])


def density_level_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the colour level legend for each point set's density map."""
    cells = density.density_grid_per_group(
        read_valid_points(spark, data_dir), "point_set"
    )
    return density.level_legend(cells, ["point_set"])


def density_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 100 local maxima of device density."""
    binned_fixes = read_device_fixes(spark, data_dir).select(
        "report_id", "device_id", *degree_cell(8)
    )
    return regions.find_top_peaks(
        checkpointed(devices.count_fixes_and_devices(binned_fixes, CELL)), "n_fixes"
    )


def density_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of daily device density grids, incrementally merging late-arriving reports."""
    return update_daily_density(
        read_device_fixes(spark, data_dir), new_scratch_path(spark, "daily-density")
    )


def density_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day change in device density per cell."""
    return regions.daily_change(
        devices.daily_density(read_device_fixes(spark, data_dir)),
        "report_day",
        "n_fixes",
    )


def density_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count device fixes, points and links on a shared grid."""
    readers = {
        "n_fixes": read_device_fixes,
        "n_points": read_valid_points,
        "n_links": read_valid_links,
    }
    return regions.overlay_layers(
        {name: read(spark, data_dir) for name, read in readers.items()}
    )


def dense_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find built-up areas as connected components of cells with high point density."""
    return regions.find_dense_regions(read_valid_points(spark, data_dir))


def map_point_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample points for a scatter plot, with weights that preserve the original density."""
    return downsample_points(read_valid_points(spark, data_dir))


def approx_devices_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct devices per cell."""
    return approximate.estimate_devices_per_cell(read_device_fixes(spark, data_dir))


def approx_robust_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an outlier-resistant bounding box for each point set."""
    return approximate.robust_extent(read_valid_points(spark, data_dir), "point_set")


def approx_frequent_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact coordinates that devices report unusually often, such as fallback positions."""
    return approximate.find_frequent_positions(read_device_fixes(spark, data_dir))


def approx_density_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a coarse device density map from a 10% sample."""
    return approximate.estimate_density(read_device_fixes(spark, data_dir))


def _read_cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cluster_models").select(
        "model_name", "label", *mean_position()
    )


def _build_point_store(spark: SparkSession, data_dir: str) -> str:
    """Build a point store from all four raw sources and return its path."""
    tables = {
        "csv": "point_csv_lines",
        "tsv": "point_tsv_lines",
        "link": "link_lines",
        "device": "device_log_lines",
    }
    path = new_scratch_path(spark, "point-store")
    pan_zoom.build_point_store(
        spark,
        path,
        **{source: table_path(data_dir, name) for source, name in tables.items()}
    )
    return path

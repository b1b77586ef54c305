"""Tests that rendered PNG tiles decode to exactly their source grid cells."""

import struct
import zlib

import numpy as np
import pytest

from pointlab.plans.maps import draw_map
from pointlab.queries import maps, maps_sql
from tests.builders import write_parquet
from tests.compare import assert_same_rows, fetch


def get_visible_pixels(png):
    """Return (x, y, level) for each non-transparent pixel, with y measured from the bottom."""
    assert png.startswith(b"\x89PNG\r\n\x1a\n")
    chunks, start = {}, 8
    while start < len(png):
        end = start + 8 + int.from_bytes(png[start : start + 4])
        assert int.from_bytes(png[end : end + 4]) == zlib.crc32(png[start + 4 : end])
        chunks[png[start + 4 : start + 8]] = png[start + 8 : end]
        start = end + 4
    width, height = struct.unpack_from(">II", chunks[b"IHDR"])
    pixels = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, width + 1
    )[::-1, 1:]
    return [(int(x), int(y), int(pixels[y, x]) - 1) for y, x in zip(*pixels.nonzero())]


def test_tile_images_match_equalised_pyramid(spark, data_dir):
    actual = [
        (tile.zoom, 500 * tile.tile_x + x, 500 * tile.tile_y + y, level)
        for tile in maps.density_tile_images(spark, data_dir).collect()
        for x, y, level in get_visible_pixels(bytes(tile.png))
    ]
    level_sql = "(20 * count(*) OVER (PARTITION BY zoom ORDER BY n_links) - 1) // count(*) OVER (PARTITION BY zoom)"
    expected = fetch(
        data_dir,
        f"SELECT zoom, cell_x, cell_y, {level_sql} FROM ({maps_sql.DENSITY_TILE_PYRAMID})",
    )
    assert_same_rows(actual, expected)


def test_draw_map_renders_all_cells_or_raises(spark, tmp_path):
    cells = [(0, 0, 0), (2, 1, 19)]
    table_path = str(tmp_path / "map.parquet")
    image_path = tmp_path / "map.png"
    write_parquet(table_path, "cell_x INT, cell_y INT, level INT", cells)
    with pytest.raises(ValueError, match="does not fill one image"):
        draw_map(spark, table_path, str(image_path), size=2)
    draw_map(spark, table_path, str(image_path), size=3)
    assert get_visible_pixels(image_path.read_bytes()) == cells
    with pytest.raises(FileExistsError):
        draw_map(spark, table_path, str(image_path), size=3)

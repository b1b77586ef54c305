"""Render equalized density grids as PNG tiles."""

import struct
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from pointlab.operators.density import DEFAULT_LEVELS, DEFAULT_SIZE

# Level colours are linearly interpolated between these two RGB values.
SPARSE_COLOUR = (107, 174, 214)
DENSE_COLOUR = (8, 29, 88)

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def render_tiles(
    cells: DataFrame,
    maps: Sequence[str] = (),
    *,
    tile_size: int = DEFAULT_SIZE,
    levels: int = DEFAULT_LEVELS,
) -> DataFrame:
    """Render one `png` per map and non-empty tile, with one pixel per cell. North is up; empty cells are transparent.

    A task renders one tile at a time, so its memory usage does not depend on the size of the map.
    """
    if not 1 <= levels <= 255:
        raise ValueError("An image has room for 1 to 255 levels.")
    palette = np.linspace(SPARSE_COLOUR, DENSE_COLOUR, levels).round().astype(np.uint8)

    @pandas_udf("binary")
    def render_tile(x: pd.Series, y: pd.Series, level: pd.Series) -> bytes:
        pixels = np.zeros((tile_size, tile_size), np.uint8)
        pixels[y.to_numpy() % tile_size, x.to_numpy() % tile_size] = (
            level.to_numpy() + 1
        )
        return _encode_png(pixels[::-1], palette)

    tile_cols = [
        expr(f"int(floor(cell_{axis} / {tile_size})) AS tile_{axis}") for axis in "xy"
    ]
    return cells.groupBy(*maps, *tile_cols).agg(
        render_tile("cell_x", "cell_y", "level").alias("png")
    )


def _encode_png(pixels: np.ndarray, palette: np.ndarray) -> bytes:
    """Encode an 8-bit indexed PNG in which index 0 is transparent and index i has the colour `palette[i - 1]`."""
    height, width = pixels.shape
    unfiltered_scanlines = np.pad(pixels, ((0, 0), (1, 0)))
    chunks = [
        b"IHDR" + struct.pack(">IIBBBBB", width, height, 8, 3, 0, 0, 0),
        b"PLTE" + bytes(3) + palette.tobytes(),
        b"tRNS" + bytes(1),
        b"IDAT" + zlib.compress(unfiltered_scanlines.tobytes()),
        b"IEND",
    ]
    encoded_chunks = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return _PNG_SIGNATURE + b"".join(encoded_chunks)

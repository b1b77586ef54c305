"""Hilbert curve indexing: a global ordering of positions in which each index range covers a compact area."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, floor, get, greatest, least, lit, shiftright

from pointlab.functions.planning import json_literal

# Bits per axis. At this resolution, a cell is about two metres wide.
CURVE_BITS = 24
BITS_PER_STEP = 4


def with_curve_index(
    points: DataFrame, output_col: str, bits: int = CURVE_BITS
) -> DataFrame:
    """Add each point's Hilbert index. Out-of-range coordinates are clamped to the valid range.

    The index is computed from the coarsest level to the finest, `BITS_PER_STEP` levels per lookup.
    """
    transitions = json_literal(_moves(), "ARRAY<INT>")
    mask = 2**BITS_PER_STEP - 1
    cell_cols = {
        "_column": _cell_index("longitude", 180, bits),
        "_row": _cell_index("latitude", 90, bits),
    }
    # `_walk` packs the partial index in its high bits and the curve orientation in its low two bits.
    indexed = points.withColumns({**cell_cols, "_walk": lit(0).cast("bigint")})
    for shift in reversed(range(0, bits, BITS_PER_STEP)):
        x_bits, y_bits = (
            f"(shiftright({axis}, {shift}) & {mask})" for axis in cell_cols
        )
        transition = get(
            transitions,
            expr(f"int(((_walk & 3) * {mask + 1} + {x_bits}) * {mask + 1} + {y_bits})"),
        )
        indexed = indexed.withColumn(
            "_walk", expr(f"shiftleft(_walk & -4, {2 * BITS_PER_STEP})") + transition
        )
    return indexed.withColumn(output_col, shiftright("_walk", 2)).drop(
        *cell_cols, "_walk"
    )


def _cell_index(axis: str, max_degrees: int, bits: int) -> Column:
    fraction = (
        least(greatest(axis, lit(-max_degrees)), lit(max_degrees)) + max_degrees
    ) / (2 * max_degrees)
    return least(floor(fraction * 2**bits), lit(2**bits - 1))


@cache
def _moves() -> list[int]:
    """Build the transition table that maps (orientation, subcell) to the subcell's index and orientation."""

    def encode_transition(orientation: int, column: int, row: int) -> int:
        index, (swapped, mirrored) = 0, divmod(orientation, 2)
        for bit in reversed(range(BITS_PER_STEP)):
            x_bit, y_bit = (
                value >> bit & 1 ^ mirrored
                for value in ((row, column) if swapped else (column, row))
            )
            index = 4 * index + (3 * x_bit ^ y_bit)
            if not y_bit:
                swapped, mirrored = 1 - swapped, mirrored ^ x_bit
        return 4 * index + 2 * swapped + mirrored

    coords = range(2**BITS_PER_STEP)
    return [
        encode_transition(orientation, column, row)
        for orientation in range(4)
        for column in coords
        for row in coords
    ]

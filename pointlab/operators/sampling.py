"""Deterministic sampling and batching, independent of row order and input partitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    least,
    lit,
    md5,
    unhex,
    xxhash64,
)

from pointlab.functions.grid import CELL, degree_cell
from pointlab.operators.ordering import (
    top_n_per_group,
    top_n_per_group_adaptive,
    with_row_index,
)

# Default seed and mini-batch schedule (10 of every 50 points per file).
DEFAULT_SEED = 42
DEFAULT_TAKE = 10
DEFAULT_STRIDE = 50


def lot(key_column: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a row's sampling sort key: the MD5 of `<seed>:<key value>`, which any engine can reproduce."""
    return unhex(md5(concat(lit(f"{seed}:"), col(key_column).cast("string")))).alias(
        "lot"
    )


def seeded_sample(
    points: DataFrame,
    size: int,
    *,
    seed: int = DEFAULT_SEED,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Sample exactly `size` points per group (or all, if fewer) without replacement, with a 0-based `draw` index.

    Points are selected in order of the seeded hash (`lot`) of their `point_id`.
    """
    sampled = top_n_per_group(
        points.select("*", lot("point_id", seed)),
        groups,
        ["lot", "point_id"],
        size,
        "draw",
    )
    return sampled.withColumn("draw", col("draw") - 1).drop("lot")


def stride_batches(
    points: DataFrame,
    *,
    take: int = DEFAULT_TAKE,
    stride: int = DEFAULT_STRIDE,
    files: Sequence[str] = ("file_name",),
    n_batches: int | None = None,
    longest_file: float = math.inf,
) -> DataFrame:
    """Assign points to mini-batches: batch t contains `take` points from each file, starting at offset `stride * t`.

    Points are ordered by `point_id`. Limiting the output to the first `n_batches` is cheaper because only
    the leading rows of each file are indexed. An upper bound on file length (`longest_file`) cuts the cost further.
    """
    if n_batches is None:
        indexed = with_row_index(points, files, ["point_id"], "file_position")
    else:
        row_limit = stride * (n_batches - 1) + take
        first_rows = top_n_per_group_adaptive(
            points,
            files,
            ["point_id"],
            row_limit,
            "file_position",
            longest=longest_file,
        )
        indexed = first_rows.withColumn("file_position", expr("file_position - 1L"))
    batched = indexed.withColumn("batch", expr(f"file_position div {stride}"))
    return batched.filter(f"file_position < batch * {stride} + {take}")


def downsample_points(
    points: DataFrame,
    *,
    cells_per_degree: int = 4,
    per_cell: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Uniformly sample up to `per_cell` points per cell, with weights that sum to the cell's original count."""
    binned = points.select(
        *degree_cell(cells_per_degree), "point_id", "latitude", "longitude"
    )
    sampled = top_n_per_group(
        binned, CELL, [xxhash64(lit(seed), "point_id"), "point_id"], per_cell, "slot"
    )
    weight = count("*") / least(count("*"), lit(per_cell))
    weights = binned.groupBy(*CELL).agg(weight.alias("weight"))
    return sampled.join(weights, [*CELL]).select(
        *CELL, "slot", "point_id", "latitude", "longitude", "weight"
    )

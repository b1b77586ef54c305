"""Sketch- and sample-based aggregations for queries that would otherwise shuffle most of the table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from pointlab.functions.grid import CELL, degree_cell
from pointlab.operators.sampling import DEFAULT_SEED

# 2 ** 14 registers give a standard error of 0.8%, and low cardinalities are nearly exact.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000


def estimate_devices_per_cell(
    fixes: DataFrame, *, cells_per_degree: int = 4
) -> DataFrame:
    """Return each cell's exact `n_fixes` and a HyperLogLog estimate of its distinct devices, `n_devices`."""
    # Hash the device ids first, because the sketch ignores empty strings.
    device_hash = when(col("device_id").isNotNull(), xxhash64("device_id"))
    cells = fixes.groupBy(*degree_cell(cells_per_degree)).agg(
        count("*").alias("n_fixes"),
        hll_sketch_agg(device_hash, SKETCH_BITS).alias("sketch"),
    )
    # The self-union forces an estimate from the registers alone, making it independent of row order.
    return cells.select(
        *CELL,
        "n_fixes",
        hll_sketch_estimate(hll_union("sketch", "sketch")).alias("n_devices"),
    )


def robust_extent(points: DataFrame, group: str, *, tail: float = 0.01) -> DataFrame:
    """Return a bounding box per group, trimming roughly the fraction `tail` of its points from each side."""
    quantiles = [
        percentile_approx(axis, [tail, 1 - tail], QUANTILE_ACCURACY).alias(axis)
        for axis in ("longitude", "latitude")
    ]
    group_quantiles = points.groupBy(group).agg(
        count("*").alias("n_points"), *quantiles
    )
    bound_exprs = [
        "longitude[0] AS west",
        "longitude[1] AS east",
        "latitude[0] AS south",
        "latitude[1] AS north",
    ]
    return group_quantiles.selectExpr(group, "n_points", *bound_exprs)


def find_frequent_positions(fixes: DataFrame, *, min_share: float = 0.001) -> DataFrame:
    """Return the exact positions that account for at least `min_share` of the rows, with their `n_fixes`.

    The first pass keeps a fixed number of counters per task (Karp, Shenker and Papadimitriou, 2003) and
    finds every frequent position plus some false positives. The second pass counts only those candidates.
    """
    positions = fixes.select("latitude", "longitude")
    # The sketch returns at most 2 / min_share candidates, which bounds the broadcast size.
    sketch = positions.select(struct("*").alias("place")).freqItems(
        ["place"], min_share / 2
    )
    candidates = sketch.select(
        inline("place_freqItems"), lit(True).alias("is_candidate")
    )
    flagged = positions.join(broadcast(candidates), positions.columns, "left")
    counts = flagged.groupBy(
        when(col("is_candidate"), struct(*positions.columns)).alias("place")
    ).count()
    frequent = counts.selectExpr(
        "*", f"count >= {min_share!r}D * sum(count) OVER () AS is_frequent"
    )
    return frequent.filter("is_frequent AND place IS NOT NULL").selectExpr(
        "place.*", "count AS n_fixes"
    )


def estimate_density(
    points: DataFrame,
    *,
    one_in: int = 10,
    cells_per_degree: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the point count per cell (`n_estimated`) by scaling up a Bernoulli sample of the rows."""
    sample = points.select("longitude", "latitude").sample(
        fraction=1 / one_in, seed=seed
    )
    return sample.groupBy(*degree_cell(cells_per_degree)).agg(
        (count("*") * one_in).alias("n_estimated")
    )

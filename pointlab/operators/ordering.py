"""Skew-tolerant window operations on ordered groups: row numbering, lag and top N.

A plain window sends a whole group to one task. Here, boundary rows sampled by hash range-partition
large groups into slices, and windows run per slice. The boundaries come from the data, so they suit
any distribution of sort keys. They affect only how the work is partitioned, never the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    lag,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pointlab.functions.planning import pushdown_barrier
from pointlab.operators.joins import lookup_join
from pointlab.workspace import checkpoint_with_metrics, get_shuffle_partitions

CUTS_PER_TASK = 8
MAX_CUTS = 100_000
# `monotonically_increasing_id` starts each partition's ids at a multiple of this number.
IDS_PER_TASK = 2**33
# Groups with at most this many rows fit comfortably in one task.
SHORT_GROUP_ROWS = 1_000_000


def with_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *, min_rows: int = 2
) -> DataFrame:
    """Range-partition each group by `order`, adding a zero-based `slice`, `starts_slice` and `is_sliced`.

    `starts_slice` flags the boundary rows, and `is_sliced` flags all rows of a group that was split.
    On average a slice has at least `min_rows` rows. Sampling the boundaries, at most `MAX_CUTS`,
    takes one pass over `keys` and `order`.
    """
    boundary_limit = min(
        CUTS_PER_TASK * get_shuffle_partitions(rows.sparkSession), MAX_CUTS
    )
    sort_key = struct(*order)
    sample = _sample_single_pass(rows.select(*keys, *order), boundary_limit, min_rows)
    boundaries = sample.groupBy(*keys).agg(
        sort_array(collect_list(sort_key)).alias("_cuts")
    )
    boundaries, (max_group_boundaries,) = checkpoint_with_metrics(
        boundaries, F.max(F.size("_cuts"))
    )

    # Binary search for the number of group boundaries at or before the row, one bit per step.
    indexed = rows.join(broadcast(boundaries), list(keys), "left").withColumn(
        "_found", lit(0)
    )
    slice_idx = col("_found")
    for bit in reversed(range((max_group_boundaries or 0).bit_length())):
        reached_boundary = get("_cuts", slice_idx + (2**bit - 1)) <= sort_key
        indexed = indexed.withColumn(
            "_found", slice_idx + when(reached_boundary, 2**bit).otherwise(0)
        )
    slice_cols = {
        "slice": slice_idx,
        "starts_slice": get("_cuts", slice_idx - 1).eqNullSafe(sort_key),
        "is_sliced": col("_cuts").isNotNull(),
    }
    return indexed.select(*rows.columns, pushdown_barrier(slice_cols))


def with_row_index(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    *,
    weight: str | None = None,
) -> DataFrame:
    """Number each group's rows from 0 in ascending `order`, as the BIGINT column `name`.

    With a `weight` column, the index is the cumulative weight of the preceding rows.
    """
    sliced = with_slices(rows, keys, order)
    window = _slice_window(keys, order)
    offsets = _slice_offsets(sliced.filter("is_sliced"), keys, weight).select(
        *keys, "slice", "rows_before"
    )
    if weight is None:
        local_idx = row_number().over(window) - 1
    else:
        local_idx = F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(weight)
    numbered = sliced.withColumn(name, local_idx)
    # Only groups that were split have offsets, so the broadcast has at most two rows per boundary.
    with_offsets = numbered.join(broadcast(offsets), [*keys, "slice"], "left")
    return with_offsets.select(
        *rows.columns, (col(name) + coalesce("rows_before", lit(0))).alias(name)
    )


def with_previous_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate rows and add `previous`, a struct of the preceding row in the group (null for the first row).

    Rows that are equal in `keys` and `order` must be equal in all columns.
    """
    return with_previous_row_in_slices(with_slices(rows, keys, order), keys, order)


def with_previous_row_in_slices(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like `with_previous_row`, but for `with_slices` output. Expensive columns added after slicing are computed once."""
    rows = sliced.drop("slice", "starts_slice", "is_sliced")
    sliced = sliced.drop("is_sliced").distinct()
    # Copy each boundary row into both adjacent slices: it reads its lag in the first and supplies it in the second.
    target_slices = sequence(
        col("slice") - col("starts_slice").cast("int"), col("slice")
    )
    replicated = sliced.select(
        *rows.columns, posexplode(target_slices).alias("_side", "slice")
    )
    payload = struct(*(name for name in rows.columns if name not in keys))
    lagged = replicated.withColumn(
        "previous", lag(payload).over(_slice_window(keys, order))
    )
    return lagged.filter(col("_side") == 0).drop("_side", "slice")


def rows_at_percentiles(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return each group's row at the exact one-based rank ceil(percent * size / 100), with its `percent`.

    All slices are counted, but only those that contain a target rank are sorted.
    """
    sliced = with_slices(rows, keys, order)
    offsets = _slice_offsets(sliced, keys).withColumn(
        "size", F.sum("n_rows").over(Window.partitionBy(*keys))
    )
    targets = (
        offsets.withColumn("percent", explode(lit(list(percents))))
        .withColumn("_wanted", expr("(percent * size + 99) div 100 - rows_before"))
        .filter(col("_wanted").between(1, col("n_rows")))
        .select(*keys, "slice", "percent", "_wanted")
    )
    rank = row_number().over(_slice_window([*keys, "percent"], order))
    ranked = lookup_join(sliced, targets, [*keys, "slice"]).withColumn("_place", rank)
    return ranked.filter(col("_place") == col("_wanted")).select(
        *rows.columns, "percent"
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    name: str,
) -> DataFrame:
    """Return each group's first `count` rows in `order`, with their one-based rank in the column `name`.

    A partial top N is computed first per bucket of a few input partitions, so only those candidates
    reach the task that ranks the group. Without keys, the whole table is one group.
    """
    if keys:
        bucket = spark_partition_id() % get_shuffle_partitions(rows.sparkSession)
        bucket_rank = row_number().over(
            Window.partitionBy(*keys, "_heat").orderBy(*order)
        )
        candidates = (
            rows.withColumn("_heat", bucket)
            .withColumn(name, bucket_rank)
            .filter(col(name) <= count)
        )
    else:
        candidates = rows.orderBy(*order).limit(count)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return candidates.select(*rows.columns, rank.alias(name)).filter(col(name) <= count)


def top_n_per_group_adaptive(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count: int,
    name: str,
    *,
    longest: float = math.inf,
) -> DataFrame:
    """Like `top_n_per_group`, but use the two-stage ranking only for large groups.

    Use this when `count` is a large fraction of most groups, where two stages would just add a shuffle.
    Large groups are detected first, unless the known maximum group size, `longest`, rules them out.
    """

    def select_top_n(df: DataFrame) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn(name, rank).filter(col(name) <= count)

    if longest <= SHORT_GROUP_ROWS:
        return select_top_n(rows)
    large_groups = (
        rows.groupBy(*keys)
        .count()
        .filter(col("count") > max(count, SHORT_GROUP_ROWS))
        .select(*keys)
    )
    large_groups, (n_large_groups,) = checkpoint_with_metrics(
        large_groups, F.count("*")
    )
    if not n_large_groups:
        return select_top_n(rows)
    small_group_rows, large_group_rows = (
        lookup_join(rows, large_groups, keys, how).select(rows.columns)
        for how in ("anti", "semi")
    )
    return select_top_n(small_group_rows).union(
        top_n_per_group(large_group_rows, keys, order, count, name)
    )


def _sample_single_pass(rows: DataFrame, size: int, min_rows: int) -> DataFrame:
    """Sample about `size` distinct rows, at a rate of at most 1 / `min_rows`, without counting the rows first.

    A row's hash determines its priority (`lot`) and one of `size` buckets (`urn`); each bucket keeps the
    row with the smallest `lot`. Minima merge in any order, so this is an ordinary aggregation. The `lot`
    threshold shrinks as the scan advances, which filters out all but a few rows per task beforehand.
    """
    row_hash = xxhash64(*rows.columns)
    sampling_cols = {
        "lot": row_hash / 2.0**64 + 0.5,
        "urn": pmod(row_hash, lit(size)),
        "seen": monotonically_increasing_id() % IDS_PER_TASK + 1,
        "quota": greatest(
            2 * size / (spark_partition_id() + 1), lit(2 * CUTS_PER_TASK)
        ),
    }
    scored = rows.select(
        struct(*rows.columns).alias("row"),
        *(value.alias(name) for name, value in sampling_cols.items()),
    )
    candidates = scored.filter(f"lot * {max(min_rows, 2)} < 1 AND lot * seen < quota")
    return (
        candidates.groupBy("urn").agg(min_by("row", "lot").alias("row")).select("row.*")
    )


def _slice_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "slice").orderBy(*order)


def _slice_offsets(
    sliced: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return each slice's size (`n_rows`) and its offset within the group (`rows_before`)."""
    sizes = sliced.groupBy(*keys, "slice").agg(F.sum(weight or lit(1)).alias("n_rows"))
    running_total = F.sum("n_rows").over(Window.partitionBy(*keys).orderBy("slice"))
    return sizes.withColumn("rows_before", running_total - col("n_rows"))

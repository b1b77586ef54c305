"""Single-pass clustering that does not require the number of clusters in advance.

The pass aggregates points into moments per grid cell. All later steps operate on those moments,
following the discard, compression and retained sets of Bradley, Fayyad and Reina (BFR, KDD 1998).
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pointlab.clustering.assignment import assign, by_label
from pointlab.clustering.model import MAX_CLUSTERS, OUTLIER_SCORE, Cluster
from pointlab.clustering.moments import (
    MOMENTS,
    mean_position,
    merge_moments,
    moment_aggregates,
    standard_deviations,
)
from pointlab.functions.grid import CELL, degree_cell
from pointlab.operators.regions import REGION_COLUMNS, with_region
from pointlab.workspace import checkpointed, collect_at_most


def discover_clusters(
    points: DataFrame,
    *,
    cells_per_degree: int = 8,
    core_share: float = 0.001,
    link_share: float = 0.0001,
    max_score: float = OUTLIER_SCORE,
) -> DataFrame:
    """Return each group's `kind`, moments, centre and standard deviations. `n` sums to the input row count.

    - `core`: adjacent cells that each hold at least `core_share` of all points, plus any other cell whose
      mean is within `max_score` standard deviations of them, and the distribution's tail just beyond that.
    - `grown`: remaining adjacent cells that hold at least `link_share` each and `core_share` in total.
    - `outlier`: smaller groups, and each sparser cell as its own group.

    Density thresholds are fractions of the total, so more points from the same distribution give the same
    groups, and sparse background noise never merges into a cluster. A group is identified by `region_x`
    and `region_y`, the first of its seed cells.
    """
    cells = checkpointed(
        points.groupBy(*degree_cell(cells_per_degree)).agg(*moment_aggregates())
    )
    share = col("n") / (cells.agg(F.sum("n")).first()[0] or 1)
    cores = checkpointed(
        merge_moments(with_region(cells.filter(share >= core_share)), REGION_COLUMNS)
    )
    merge_into_cores = _make_core_merger(cores)

    sparse_cells = checkpointed(
        merge_into_cores(
            cells.filter(share < core_share).withColumnsRenamed(
                dict(zip(CELL, REGION_COLUMNS))
            ),
            max_score,
        )
    )
    can_link = ~col("is_core") & (share >= link_share)
    linkable_cells = (
        sparse_cells.filter(can_link)
        .drop("is_core")
        .withColumnsRenamed(dict(zip(REGION_COLUMNS, CELL)))
    )
    # A large core's tail is dense enough to form a group, but lies within one more standard deviation.
    linked_groups = merge_into_cores(
        merge_moments(with_region(linkable_cells), REGION_COLUMNS), max_score + 1
    )

    combined_df = (
        cores.withColumn("is_core", lit(True))
        .unionByName(sparse_cells.filter(~can_link))
        .unionByName(linked_groups)
    )
    kind = (
        when(col("is_core"), "core")
        .when(share >= core_share, "grown")
        .otherwise("outlier")
    )
    groups = merge_moments(combined_df, [*REGION_COLUMNS, "is_core"])
    return groups.select(
        *REGION_COLUMNS,
        kind.alias("kind"),
        *MOMENTS,
        *mean_position(),
        *standard_deviations(),
    )


def _make_core_merger(cores: DataFrame) -> Callable[[DataFrame, float], DataFrame]:
    """Return a function that reassigns groups whose mean is within `max_score` of a core, and sets `is_core`."""
    rows = sorted(
        collect_at_most(
            cores.select(*REGION_COLUMNS, *MOMENTS), MAX_CLUSTERS, "core clusters"
        )
    )
    centres = [
        Cluster(label, *(row[name] for name in MOMENTS)).centre
        for label, row in enumerate(rows)
    ]

    def merge_into_cores(groups: DataFrame, max_score: float) -> DataFrame:
        if not centres:
            return groups.withColumn("is_core", lit(False))
        is_near_core = col("score") <= max_score
        core_region = {
            name: by_label({label: row[name] for label, row in enumerate(rows)})
            for name in REGION_COLUMNS
        }
        region_cols = [
            when(is_near_core, core_region[name].cast("int"))
            .otherwise(col(name))
            .alias(name)
            for name in REGION_COLUMNS
        ]
        scored_df = assign(groups.select("*", *mean_position()), centres)
        return scored_df.select(*region_cols, *MOMENTS, is_near_core.alias("is_core"))

    return merge_into_cores

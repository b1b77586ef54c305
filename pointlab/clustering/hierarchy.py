"""Hierarchical spatial partitioning using a binary tree of longitude and latitude splits.

The tree is grown like a regression tree. Each Spark pass builds a histogram per leaf over that leaf's
extent, and the splits that most reduce the sum of squared distances are applied first (as in
Wu, "Efficient Statistical Computations for Optimal Color Quantization", Graphics Gems II, 1991).
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from pointlab.functions.grid import CELL, Extent, canvas_cell, extent_aggregates
from pointlab.functions.planning import json_literal
from pointlab.operators.bounds import measure_extent
from pointlab.workspace import cached

HISTOGRAM_SIDE = 64
LEAF_GROWTH_PER_PASS = 4
MAX_LEAVES = 256

# Maps each coordinate to the histogram columns holding the cell index and the cell's minimum value.
_AXES = {"longitude": ("cell_x", "min_lon"), "latitude": ("cell_y", "min_lat")}


class Split(NamedTuple):
    """A split that sends points whose `coordinate` is below `limit` to child '0' and the rest to child '1'."""

    gain: float
    coordinate: str
    limit: float


Tree = dict[str, Split]


def train_hierarchy(points: DataFrame, n_leaves: int = 16) -> Tree:
    """Return each internal node's split, keyed by branch. Leaves are never empty, so there may be fewer than requested."""
    if not 1 <= n_leaves <= MAX_LEAVES:
        raise ValueError(f"n_leaves must be between 1 and {MAX_LEAVES}.")
    tree: Tree = {}
    with cached(points.select("longitude", "latitude")) as positions:
        root_extent = measure_extent(positions)
        extents = {} if root_extent is None else {"": root_extent}
        while 0 < len(extents) < n_leaves:
            leaves = _compute_histograms(positions, tree, extents)
            _grow_tree(tree, leaves, min(n_leaves, LEAF_GROWTH_PER_PASS * len(leaves)))
            if len(leaves) == len(extents):
                break
            extents = {branch: leaf.extent for branch, leaf in leaves.items()}
    return tree


def branch_path(tree: Tree) -> Column:
    """Return a point's root-to-leaf path as a bit string. The first n characters identify its region at depth n."""

    def build_sql(branch: str) -> str:
        if branch not in tree:
            return f"'{branch}'"
        split = tree[branch]
        return f"if({split.coordinate} < {split.limit!r}D, {build_sql(branch + '0')}, {build_sql(branch + '1')})"

    return expr(build_sql("")).alias("branch")


@dataclass
class _Leaf:
    """The non-empty histogram cells of one leaf, each with its count and exact extent."""

    cells: pd.DataFrame

    @property
    def extent(self) -> Extent:
        cells = self.cells
        return Extent(
            cells.min_lon.min(),
            cells.max_lon.max(),
            cells.min_lat.min(),
            cells.max_lat.max(),
        )

    @cached_property
    def best_cut(self) -> Split | None:
        """The highest-gain split, if any. Uses counts and min/max values, which are deterministic, unlike float sums."""
        cells = self.cells.assign(
            east=self.cells.n * (self.cells.min_lon + self.cells.max_lon) / 2,
            north=self.cells.n * (self.cells.min_lat + self.cells.max_lat) / 2,
        )
        splits = []
        for coordinate, (index_col, min_col) in _AXES.items():
            bins = cells.groupby(index_col)
            prefix_sums = (
                bins[["n", "east", "north"]].sum().to_numpy(dtype=float).cumsum(axis=0)
            )
            left = prefix_sums[:-1]
            right = prefix_sums[-1] - prefix_sums[:-1]
            if len(left):
                mean_diff = left[:, 1:] / left[:, :1] - right[:, 1:] / right[:, :1]
                gains = (
                    left[:, 0]
                    * right[:, 0]
                    / prefix_sums[-1, 0]
                    * (mean_diff * mean_diff).sum(axis=1)
                )
                best_idx = int(np.argmax(gains))
                splits.append(
                    Split(
                        float(gains[best_idx]),
                        coordinate,
                        float(bins[min_col].min().iloc[best_idx + 1]),
                    )
                )
        return max(splits, default=None)

    def halves(self) -> tuple["_Leaf", "_Leaf"]:
        is_left = self.cells[_AXES[self.best_cut.coordinate][1]] < self.best_cut.limit
        return _Leaf(self.cells[is_left]), _Leaf(self.cells[~is_left])


def _compute_histograms(
    points: DataFrame, tree: Tree, extents: dict[str, Extent]
) -> dict[str, _Leaf]:
    """Compute all leaf histograms in one pass, collecting at most `HISTOGRAM_SIDE` squared rows per leaf."""
    extent_ddl = ", ".join(f"{field} DOUBLE" for field in Extent._fields)
    extents_by_branch = {branch: extent._asdict() for branch, extent in extents.items()}
    leaf_extent = json_literal(extents_by_branch, f"MAP<STRING, STRUCT<{extent_ddl}>>")[
        col("branch")
    ]
    with_extent_df = (
        points.select("*", branch_path(tree))
        .withColumn("extent", leaf_extent)
        .select("*", "extent.*")
    )
    binned_df = with_extent_df.select(
        "branch",
        *canvas_cell(Extent.of_row(), HISTOGRAM_SIDE, HISTOGRAM_SIDE),
        *points.columns,
    )
    cells = binned_df.groupBy("branch", *CELL).agg(
        count("*").alias("n"), *extent_aggregates()
    )
    cells_pdf = cells.toArrow().to_pandas().sort_values(["branch", *CELL])
    return {
        branch: _Leaf(leaf_cells) for branch, leaf_cells in cells_pdf.groupby("branch")
    }


def _grow_tree(tree: Tree, leaves: dict[str, _Leaf], n_leaves: int) -> None:
    """Greedily apply the highest-gain split until there are `n_leaves` leaves or no leaf can be split."""
    while len(leaves) < n_leaves:
        candidates = [
            (leaf.best_cut, branch) for branch, leaf in leaves.items() if leaf.best_cut
        ]
        if not candidates:
            return
        split, branch = max(candidates)
        tree[branch] = split
        leaves[branch + "0"], leaves[branch + "1"] = leaves.pop(branch).halves()

"""Connected components of a graph whose edges are partitioned into tiles, such as map tiles."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from pointlab.operators.joins import lookup_join
from pointlab.workspace import checkpointed

SEAMS_PER_TASK = 1_000_000

_PIECES = "node BIGINT, piece BIGINT"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the BIGINT `src`-`dst` edges with the minimum node id in its `component`.

    The caller assigns every edge a `tile`, such that each tile's edges fit in one task.
    Local components are computed per tile in parallel, which collapses long chains in one step. The
    remaining cross-tile edges are contracted in a logarithmic number of passes until few are left.
    An isolated node needs a self-loop.
    """
    by_tile = edges.select("tile", "src", "dst").groupBy("tile")
    local_components = (
        by_tile.applyInArrow(_find_tile_components, _PIECES)
        .repartition("node")
        .distinct()
    )
    # A node has one row for each tile that it appears in, and its edges only reach adjacent tiles.
    local_components = checkpointed(
        local_components.withColumn(
            "lowest", F.min("piece").over(Window.partitionBy("node"))
        )
    )
    labels = local_components.filter("piece = lowest").select("node", "piece")
    cross_tile_edges = local_components.filter("piece > lowest").selectExpr(
        "piece AS src", "lowest AS dst"
    )
    if cross_tile_edges.isEmpty():
        return labels.withColumnRenamed("piece", "component")
    joined = lookup_join(
        labels, _merge_tile_components(cross_tile_edges.distinct()), ["piece"], "left"
    )
    return joined.select("node", coalesce("component", "piece").alias("component"))


def find_component_roots(n_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Return the minimum connected node for each node 0 to `n_nodes` - 1, given 2 x n edge `endpoints`.

    Runs union-find within one task: each root is linked to a smaller adjacent root and paths are
    compressed, until no edge connects two different trees.
    """
    roots = np.arange(n_nodes)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return roots


def _find_tile_components(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [edges["src"].to_numpy(), edges["dst"].to_numpy()], return_inverse=True
    )
    return pa.table(
        {
            "node": nodes,
            "piece": nodes[find_component_roots(len(nodes), endpoints.reshape(2, -1))],
        }
    )


def _merge_tile_components(edges: DataFrame) -> DataFrame:
    """Map each `piece` to the minimum id in its `component` by repeatedly contracting nodes into leaders."""
    assignments = None
    for iteration in count():
        fits_in_one_task = edges.count() <= SEAMS_PER_TASK
        if fits_in_one_task:
            leaders = (
                edges.groupBy()
                .applyInArrow(_find_tile_components, _PIECES)
                .toDF("node", "to")
            )
        else:
            leaders = _pick_random_leaders(edges, seed=iteration)
        leaders = checkpointed(leaders)
        if assignments is None:
            assignments = leaders.toDF("piece", "leader")
        else:
            assignments = checkpointed(
                _replace_with_leaders(assignments, "leader", leaders)
            )
        if fits_in_one_task:
            component_ids = assignments.groupBy("leader").agg(
                F.min("piece").alias("component")
            )
            return lookup_join(assignments, component_ids, ["leader"]).drop("leader")
        edges = checkpointed(
            _replace_with_leaders(
                _replace_with_leaders(edges, "src", leaders), "dst", leaders
            )
            .filter("src != dst")
            .distinct()
        )


def _pick_random_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a leader (`to`): whichever of itself and its neighbours has the smallest seeded hash.

    This shrinks any graph by a constant fraction (Bögeholz, Brand and Todor, ICDE 2020).
    """
    candidates = edges.selectExpr(
        "stack(4, src, src, src, dst, dst, src, dst, dst) AS (node, choice)"
    )
    return candidates.groupBy("node").agg(
        min_by("choice", xxhash64("choice", lit(seed))).alias("to")
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their leaders. Fully contracted components have none and are unchanged."""
    joined = df.join(leaders.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, coalesce("to", column)).drop("to")

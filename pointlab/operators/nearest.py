"""Exact nearest-neighbour search between two large tables of points.

Uses branch and bound (Fukunaga and Narendra, 1975): the distance to any visited site is an upper
bound for a query, and bounding boxes entirely beyond that bound are pruned. Spark traverses the upper
tree levels as joins, subdividing dense cubes until each is small enough to search in one task.
"""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from pointlab.operators.joins import lookup_join
from pointlab.operators.spatial import (
    AXES,
    TOLERANCE_KM,
    box_aggregates,
    min_box_distance,
    cube,
    distance,
)
from pointlab.workspace import checkpointed

# Maximum number of sites, and approximate number of queries, in one task-local search.
SITES_PER_SEARCH = 32_768
QUERIES_PER_SEARCH = 32_768
# A cube that exceeds the site limit is split into this many parts along each axis.
SPLIT = 4

_QUERIES_PER_CHUNK = 2_048


def nearest_sites(
    queries: DataFrame, sites: DataFrame, root_km: float, reach_km: float
) -> DataFrame:
    """Pair each query with its nearest site within `reach_km`, plus a few other close candidates.

    Sites must have a unique `site_id`, distinct coordinates, and a `root` that groups those within about
    `root_km` of each other. Queries must have coordinates, with one row for each `root` to search.
    The result contains the remaining columns of both sides and their `distance`.
    """
    routed_queries, n_levels = _route_to_leaf_nodes(queries, sites, root_km, reach_km)
    node_sites = sites.withColumn(
        "node",
        explode(array(*(_node_key(level, root_km) for level in range(n_levels)))),
    )

    # Salt nodes that receive many queries, and replicate their sites once per salt (`share`).
    salt_counts = routed_queries.groupBy("node").agg(
        ceil(F.count("*") / QUERIES_PER_SEARCH).alias("n_shares")
    )
    routed_queries = lookup_join(routed_queries, salt_counts, ["node"]).withColumn(
        "share", pmod(xxhash64(*AXES), "n_shares")
    )
    node_sites = lookup_join(node_sites, salt_counts, ["node"]).withColumn(
        "share", expr("explode(sequence(0L, n_shares - 1))")
    )

    query_schema, site_schema = (
        df.drop("root", *AXES).schema for df in (queries, sites)
    )

    def search_leaf(leaf_queries: pa.Table, leaf_sites: pa.Table) -> pa.Table:
        query_idx, site_idx, distances = _find_nearest_pairs(
            _to_coordinate_matrix(leaf_queries),
            leaf_queries["bound"].to_numpy(),
            _to_coordinate_matrix(leaf_sites),
        )
        columns = {
            name: leaf_queries[name].take(query_idx) for name in query_schema.names
        }
        return pa.table(
            columns
            | {name: leaf_sites[name].take(site_idx) for name in site_schema.names}
            | {"distance": distances}
        )

    # Both sides may share lineage. `toDF` assigns new attribute ids to avoid ambiguous column references.
    left, right = (
        df.toDF(*df.columns).groupBy("node", "share")
        for df in (routed_queries, node_sites)
    )
    schema = (
        StructType([*query_schema, *site_schema]).add("distance", "double").toNullable()
    )
    return left.cogroup(right).applyInArrow(search_leaf, schema)


def _node_key(level: int, root_km: float) -> Column:
    """Return the key of the cube that contains a site at depth `level` below its root."""
    return (
        xxhash64("root", lit(level), *cube(root_km / SPLIT**level))
        if level
        else col("root")
    )


def _route_to_leaf_nodes(
    queries: DataFrame, sites: DataFrame, root_km: float, reach_km: float
) -> tuple[DataFrame, int]:
    """Return one row per query and candidate leaf `node`, with its distance `bound`, and the number of levels used."""
    query_cols = [name for name in queries.columns if name != "root"]
    within_bound = col("gap") <= col("bound") + TOLERANCE_KM
    frontier = queries.withColumnRenamed("root", "node").withColumn(
        "bound", lit(reach_km)
    )
    routed = []
    for level in count():
        by_child_node = sites.groupBy(
            _node_key(max(level - 1, 0), root_km).alias("node"),
            _node_key(level, root_km).alias("part"),
        )
        is_leaf = (F.count("*") <= SITES_PER_SEARCH) | lit(
            root_km / SPLIT**level < TOLERANCE_KM
        )
        visited = lookup_join(
            frontier,
            by_child_node.agg(is_leaf.alias("is_small"), *box_aggregates("site_id")),
            ["node"],
        )
        visited = visited.select(
            *query_cols,
            col("part").alias("node"),
            least("bound", distance("", "anchor_")).alias("bound"),
            min_box_distance("", "", "low_", "high_").alias("gap"),
            "is_small",
        ).filter(within_bound)
        if level > 0:
            visited = visited.withColumn(
                "bound", F.min("bound").over(Window.partitionBy(query_cols))
            ).filter(within_bound)
        candidates = checkpointed(visited.drop("gap"))
        routed.append(candidates.filter("is_small").drop("is_small"))
        frontier = candidates.filter("NOT is_small").drop("is_small")
        if frontier.isEmpty():
            return reduce(DataFrame.union, routed), level + 1


def _to_coordinate_matrix(table: pa.Table) -> np.ndarray:
    return np.stack([table[axis].to_numpy() for axis in AXES])


def _find_nearest_pairs(
    queries: np.ndarray, bounds: np.ndarray, sites: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, site indices and distances of the nearest pairs. Each matrix column is one point."""
    n_sites = sites.shape[1]
    depth = max((n_sites - 1).bit_length(), 1)
    # Pad to a power of two by repeating sites, so the k-d tree is complete: node b has children 2b and 2b + 1.
    padded = sites[:, np.arange(2**depth) % n_sites]
    order = _kd_order(padded, depth)
    ordered_sites = padded.take(order, axis=1)
    sites_by_level = [
        ordered_sites.reshape(len(AXES), 2**level, -1) for level in range(1, depth + 1)
    ]
    levels = [
        (
            coords.min(axis=2),
            coords.max(axis=2),
            coords[:, :, coords.shape[2] // 2].copy(),
        )
        for coords in sites_by_level
    ]
    bounds = bounds.copy()
    matches = []
    for query_idx in np.array_split(
        np.arange(len(bounds)), len(bounds) // _QUERIES_PER_CHUNK + 1
    ):
        node_idx = np.zeros_like(query_idx)
        for box_min, box_max, anchor in levels:
            query_idx = np.tile(query_idx, 2)
            node_idx = np.concatenate([2 * node_idx, 2 * node_idx + 1])
            query_coords = queries.take(query_idx, axis=1)
            np.minimum.at(
                bounds,
                query_idx,
                _lengths(query_coords - anchor.take(node_idx, axis=1)),
            )
            box_distance = _lengths(
                query_coords
                - query_coords.clip(
                    box_min.take(node_idx, axis=1), box_max.take(node_idx, axis=1)
                )
            )
            within_bound = box_distance <= bounds[query_idx] + TOLERANCE_KM
            query_idx = query_idx[within_bound]
            node_idx = node_idx[within_bound]
            box_distance = box_distance[within_bound]
        is_original = order[node_idx] < n_sites
        matches.append(
            (
                query_idx[is_original],
                order[node_idx][is_original],
                box_distance[is_original],
            )
        )
    return tuple(np.concatenate(column) for column in zip(*matches))


def _kd_order(sites: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices of the 2 ** depth sites in k-d tree order, splitting each node at the median of its widest axis."""
    order = np.arange(2**depth)
    for level in range(depth - 1):
        segments = order.reshape(2**level, -1)
        split_axes = np.ptp(sites.take(segments, axis=1), axis=2).argmax(axis=0)
        partition_idx = np.argpartition(
            sites[split_axes[:, None], segments], segments.shape[1] // 2, axis=1
        )
        order = np.take_along_axis(segments, partition_idx, axis=1).ravel()
    return order


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->j", vectors, vectors))

"""Density-based clustering (DBSCAN) on the globe, without enumerating all neighbour pairs.

Space is divided into cubes small enough that all rows in a cube are neighbours (Gan and Tao, "DBSCAN
Revisited", SIGMOD 2015). A dense cube (at least `min_rows` rows) contains only core points and forms
one *unit*, regardless of its row count. In other cubes, each distinct position (*site*) is a unit. Each
unit has a bounded number of neighbouring units, so the unit graph is linear in the input size.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr

from pointlab.functions.geo import POSITION, cartesian, chord_km, position
from pointlab.operators.components import connected_components
from pointlab.operators.joins import lookup_join
from pointlab.operators.nearest import nearest_sites
from pointlab.operators.spatial import (
    AXES,
    box_aggregates,
    min_box_distance,
    cube,
    cube_key,
    distance,
    explode_nearby_cubes,
)
from pointlab.workspace import checkpointed

# Connected components are first computed within tiles that are this many radii wide.
TILE_RADII = 128
# Units with up to this many sites use brute-force comparison. Larger units use nearest-neighbour search.
MAX_SITES_COMPARED = 64

_PAIR = ["tile", "unit", "other"]
_CUBE = [f"cube_{axis}" for axis in AXES]


def density_clusters(
    rows: DataFrame, id_column: str, *, radius_km: float = 2.0, min_rows: int = 4
) -> DataFrame:
    """Run DBSCAN and return each row's id with its `kind` and `cluster_id`.

    A row is `core` if at least `min_rows` rows, including itself, lie within `radius_km`. Neighbouring core
    rows form a cluster, identified by its lowest core id. A non-core row with a core neighbour is `border`
    and takes the lowest cluster id of its core neighbours. All other rows are `noise`, with a null `cluster_id`.
    """
    reach = chord_km(radius_km)
    rows = rows.select(id_column, *POSITION)
    sites = checkpointed(_build_sites(rows, id_column, reach, min_rows))
    units = sites.groupBy("unit").agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_sites"),
        *box_aggregates("site_id"),
    )
    candidate_pairs = checkpointed(
        _find_candidate_unit_pairs(checkpointed(units), reach)
    )
    edges = checkpointed(_find_adjacent_units(candidate_pairs, sites, reach, min_rows))
    clustered_sites = lookup_join(
        sites.select("unit", *POSITION), _cluster_units(edges, min_rows), ["unit"]
    )
    labelled_df = lookup_join(rows, clustered_sites.drop("unit"), POSITION, "left")
    return labelled_df.select(id_column, "kind", "cluster_id").fillna({"kind": "noise"})


def _cluster_units(edges: DataFrame, min_rows: int) -> DataFrame:
    """Return `kind` and `cluster_id` for each unit adjacent to a core unit. Every unit is adjacent to itself."""
    neighbour_counts = edges.groupBy("unit").agg(F.sum("n_rows").alias("n_rows"))
    core_units = neighbour_counts.filter(col("n_rows") >= min_rows).select("unit")
    edges_to_core = checkpointed(
        edges.join(core_units.withColumnRenamed("unit", "other"), "other", "semi")
    )
    core_edges = edges_to_core.filter("unit <= other").join(core_units, "unit", "semi")
    components = connected_components(
        core_edges.selectExpr("tile", "unit AS src", "other AS dst")
    )
    labelled_edges = edges_to_core.join(
        components.withColumnRenamed("node", "other"), "other"
    )
    return labelled_edges.groupBy("unit").agg(
        expr("if(bool_or(unit = other), 'core', 'border') AS kind"),
        expr("min(component) AS cluster_id"),
    )


def _build_sites(
    rows: DataFrame, id_column: str, reach: float, min_rows: int
) -> DataFrame:
    """Return the distinct positions with their `n_rows` and `unit`. A unit is identified by its lowest row id."""
    sites = rows.groupBy(POSITION).agg(
        F.min(id_column).alias("site_id"), count("*").alias("n_rows")
    )
    cube_side_km = (
        0.999 * reach / math.sqrt(3)
    )  # Keeps the cube's diagonal within `reach`.
    sites = checkpointed(
        sites.withColumns(cartesian(position())).select("*", *cube(cube_side_km))
    )
    cubes = sites.groupBy(_CUBE).agg(
        F.min("site_id").alias("unit"), F.sum("n_rows").alias("n_in_cube")
    )
    joined_df = lookup_join(
        sites,
        cubes.filter(col("n_in_cube") >= min_rows).drop("n_in_cube"),
        _CUBE,
        "left",
    )
    return joined_df.withColumn("unit", coalesce("unit", "site_id")).drop(*_CUBE)


def _find_candidate_unit_pairs(units: DataFrame, reach: float) -> DataFrame:
    """Return ordered (`unit`, `other`) pairs whose bounding boxes are within `reach`, including self-pairs."""
    # The anchors of adjacent units differ by at most `reach` plus two cube sides on any axis.
    max_anchor_offset = reach * (1 + 2 / math.sqrt(3))
    block_km = 3 * max_anchor_offset
    other_units = units.withColumnsRenamed(
        {name: f"other_{name}" for name in units.columns}
    )
    pairs = explode_nearby_cubes(
        units, block_km, max_anchor_offset, "block", prefix="anchor_"
    ).join(
        other_units.withColumn("block", cube_key(block_km, prefix="other_anchor_")),
        "block",
    )
    return pairs.filter(
        min_box_distance("low_", "high_", "other_low_", "other_high_") <= reach
    ).select(
        cube_key(TILE_RADII * reach, prefix="anchor_").alias("tile"),
        "unit",
        col("other_unit").alias("other"),
        "n_rows",
        "other_n_rows",
        "n_sites",
        "other_n_sites",
        (distance("anchor_", "other_anchor_") <= reach).alias("anchors_in_reach"),
    )


def _find_adjacent_units(
    candidate_pairs: DataFrame, sites: DataFrame, reach: float, min_rows: int
) -> DataFrame:
    """Return the verified edges needed for clustering, with the number of neighbouring rows of `unit` as `n_rows`.

    A dense unit is always core, so its count need not be exact. Two dense units only need an adjacency
    check, which is skipped if both are already linked to the same third unit.
    """
    is_dense = col("n_rows") >= min_rows
    other_is_dense = col("other_n_rows") >= min_rows
    are_linked = is_dense & other_is_dense & col("anchors_in_reach")
    is_known_edge = (
        expr("unit = other OR (n_sites = 1 AND other_n_sites = 1)") | are_linked
    )
    edges = candidate_pairs.filter(is_known_edge).select(
        *_PAIR, col("other_n_rows").alias("n_rows")
    )

    is_smaller = ~is_dense | (
        array("n_sites", "unit") < array("other_n_sites", "other")
    )
    unverified_pairs = candidate_pairs.filter(
        ~is_known_edge & other_is_dense & is_smaller
    ).select(*_PAIR, "n_sites")
    pairs_to_verify = checkpointed(
        _drop_indirectly_linked_pairs(
            unverified_pairs, candidate_pairs.filter(are_linked)
        )
    )
    has_few_sites = col("n_sites") <= MAX_SITES_COMPARED
    for condition, verify_fn in (
        (has_few_sites, _compare_sites),
        (~has_few_sites, _search_sites),
    ):
        pairs = pairs_to_verify.filter(condition).select(_PAIR)
        if not pairs.isEmpty():
            bidirectional_sql = "stack(2, unit, other, n_rows, other, unit, 0L) AS (unit, other, n_rows)"
            edges = edges.unionByName(
                verify_fn(pairs, sites, reach).selectExpr("tile", bidirectional_sql)
            )
    return edges


def _compare_sites(pairs: DataFrame, sites: DataFrame, reach: float) -> DataFrame:
    """Find edges by brute force, comparing each site of a small `unit` with every site of the dense `other`."""
    unit_sites = lookup_join(sites.select("unit", *AXES), pairs, ["unit"])
    other_sites = sites.selectExpr(
        "unit AS other", "n_rows", *(f"{axis} AS member_{axis}" for axis in AXES)
    )
    matches = lookup_join(other_sites, unit_sites, ["other"]).filter(
        distance("", "member_") <= reach
    )
    return matches.groupBy(_PAIR).agg(F.sum("n_rows").alias("n_rows"))


def _drop_indirectly_linked_pairs(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Drop pairs already linked through a third unit. This removes all pairs in the interior of a dense region."""
    first_hops = pairs.join(links.selectExpr("unit", "other AS via"), "unit")
    two_hop_pairs = first_hops.join(
        links.selectExpr("unit AS via", "other"), ["via", "other"], "semi"
    )
    return pairs.join(two_hop_pairs.select("unit", "other"), ["unit", "other"], "anti")


def _search_sites(pairs: DataFrame, sites: DataFrame, reach: float) -> DataFrame:
    """Find edges between large units by searching `other` for the nearest neighbour of each site in `unit`."""
    queries = lookup_join(sites.select("unit", *AXES), pairs, ["unit"]).withColumn(
        "root", col("other")
    )
    targets = sites.selectExpr("unit AS root", "site_id", *AXES)
    targets = lookup_join(
        targets, pairs.selectExpr("other AS root").distinct(), ["root"], "semi"
    )
    neighbours = nearest_sites(queries, checkpointed(targets), reach, reach)
    return (
        neighbours.filter(col("distance") <= reach)
        .groupBy(_PAIR)
        .agg(count("*").alias("n_rows"))
    )

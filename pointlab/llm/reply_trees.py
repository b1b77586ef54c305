"""Select the top-scoring root-to-leaf paths of reply trees using pointer-doubling self-joins.

Only ids and scores are joined. A tree of depth d needs about log2(d) joins to score every path, and
as many again to expand the selected ones. Shallow trees drop out of the later joins.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    nanvl,
    shiftright,
    struct,
    when,
)

from pointlab.operators.joins import lookup_join
from pointlab.operators.ordering import top_n_per_group, with_previous_row
from pointlab.workspace import materialize_parquet


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert linear conversations to reply trees in which each `turn` replies to the previous one.

    Turn numbers need not be consecutive, and null turns sort last.
    """
    messages = turns.select(
        "conv_id",
        col("turn").isNull().alias("is_last"),
        col("turn").alias("message_id"),
    )
    return with_previous_row(messages, ["conv_id"], ["is_last", "message_id"]).select(
        "conv_id",
        "message_id",
        col("previous.message_id").alias("parent_id"),
        lit(0.0).alias("score"),
    )


def select_top_branches(messages: DataFrame, keep: int = 1) -> DataFrame:
    """Return the messages on each tree's top `keep` paths, given `conv_id`, `message_id`, `parent_id` and `score`.

    Each output row has the `conv_id`, the path's 1-based rank `branch`, its `branch_score`, and a
    `message_id` with its `position` (0 at the root). A path's score is the sum of its message scores,
    treating null and NaN as 0. Ties are broken by longer path, then by smaller leaf id.

    A message with a null or missing parent is a root. Messages that cannot reach a root because of a
    cycle are excluded. Rows with the same id are deduplicated into one message, using the minimum
    parent id and maximum score. Null conversation and message ids are treated as regular ids.
    """
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    nodes = messages.groupBy(
        null_safe_key("conv_id").alias("tree"),
        null_safe_key("message_id").alias("node"),
    ).agg(
        F.min("parent_id").alias("parent_id"),
        lit(1).alias("depth"),
        F.max(score).alias("total"),
    )
    parent = when(col("parent_id").isNotNull(), null_safe_key("parent_id"))
    # In `jump_tables[i]`, each node aggregates up to 2^i messages, and `up` points to the next ancestor, if any.
    jump_tables = [
        materialize_parquet(
            nodes.withColumn("up", parent).drop("parent_id"), "reply-paths"
        )
    ]
    prev_n_unresolved = None
    while (n_unresolved := jump_tables[-1].filter("up IS NOT NULL").count()) not in (
        0,
        prev_n_unresolved,
    ):
        prev_n_unresolved = n_unresolved
        jump_tables.append(
            materialize_parquet(
                _double_ancestor_pointers(jump_tables[-1]), "reply-paths"
            )
        )

    top_leaves = top_n_per_group(
        _find_leaves(jump_tables),
        ["tree"],
        [desc("total"), desc("depth"), "node"],
        keep,
        "branch",
    )
    top_leaves = top_leaves.selectExpr(
        "tree", "branch", "total AS branch_score", "node", "depth - 1 AS position"
    )
    top_leaves = materialize_parquet(top_leaves, "reply-leaves")

    # Add each leaf at the level of the largest jump that fits within its path.
    path_nodes = top_leaves.limit(0)
    for level, jump_table in reversed(list(enumerate(jump_tables[:-1]))):
        level_leaves = top_leaves.filter(shiftright("position", level) == 1)
        path_nodes = _with_ancestors(
            path_nodes.union(level_leaves), jump_table, 2**level
        )
    path_nodes = path_nodes.union(top_leaves.filter("position = 0"))
    return path_nodes.selectExpr(
        "tree.id AS conv_id",
        "branch",
        "branch_score",
        "position",
        "node.id AS message_id",
    )


def null_safe_key(column: str) -> Column:
    """Wrap an id in a struct to make a null-safe join key."""
    return struct(col(column).alias("id"))


def _double_ancestor_pointers(jump_table: DataFrame) -> DataFrame:
    """Extend each unresolved node's path segment with that of its `up` ancestor.

    Previously resolved nodes are kept only if referenced in this step, as no others can be referenced later.
    """
    unresolved = jump_table.filter("up IS NOT NULL").select(
        "tree", col("up").alias("node"), struct("*").alias("below")
    )
    extended = expr(
        "(below.node, below.depth + nvl(depth, 0) AS depth, below.total + nvl(total, 0) AS total, up)"
    )
    resolved_ancestor = expr(
        "if(depth IS NOT NULL AND up IS NULL, (node, depth, total, up), NULL)"
    )
    joined = lookup_join(unresolved, jump_table, ["tree", "node"], "left")
    return joined.select(
        "tree", inline(array_compact(array(extended, resolved_ancestor)))
    ).distinct()


def _find_leaves(jump_tables: list[DataFrame]) -> DataFrame:
    """Return the `depth` and `total` of nodes that resolved to a root in any iteration and have no replies."""
    resolved = reduce(DataFrame.union, jump_tables).filter("up IS NULL")
    parents = (
        jump_tables[0]
        .filter("up IS NOT NULL")
        .selectExpr("tree", "up AS node", "true AS is_answered")
    )
    nodes = resolved.unionByName(parents, allowMissingColumns=True).groupBy(
        "tree", "node"
    )
    merged = nodes.agg(
        *(F.max(name).alias(name) for name in ("depth", "total", "is_answered"))
    )
    return merged.filter("is_answered IS NULL")


def _with_ancestors(
    path_nodes: DataFrame, jump_table: DataFrame, distance: int
) -> DataFrame:
    """Add the ancestor `distance` levels above each node already on a path."""
    current = struct("node", "position")
    ancestor = struct(
        col("up").alias("node"), (col("position") - distance).alias("position")
    )
    joined = lookup_join(path_nodes, jump_table, ["tree", "node"], "left")
    return joined.select(
        "tree", "branch", "branch_score", inline(array(current, ancestor))
    ).filter("position >= 0")

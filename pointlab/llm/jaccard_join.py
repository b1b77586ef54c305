"""Similarity self-join of a corpus on the Jaccard similarity of word n-grams.

Exact duplicates are collapsed first. Pairs that share a full path in an LSH forest are used to
estimate the prefix length needed for the target recall. Subtrees with multiple texts at that length
are split into bounded-size tiles and searched for candidates using signatures only. Text is joined
back only for a tile's candidates, which are then verified exactly. Tasks emit individual pairs only
when requested, and pairs within a crowd (a large cluster of near-duplicates) are counted once across
all trees.

Text is tokenised on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
forms a single shingle. Null texts and texts with no words never match.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    signum,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from pointlab.llm.arrays import run_start_mask, weighted_ranges
from pointlab.llm.crowds import choose_centres, crowd_links, crowd_members
from pointlab.llm.lsh_forest import DEPTH, MANY_SHINGLES, Forest, jaccard
from pointlab.llm.tasks import (
    CHUNK_BYTES,
    array_from_offsets,
    temp_column_name,
    sanitize_text,
    with_computed_columns,
)
from pointlab.operators.components import connected_components, find_component_roots
from pointlab.operators.joins import lookup_join
from pointlab.workspace import checkpointed, get_shuffle_partitions, materialize_parquet

# A tile is a pair of blocks from one subtree. These limits bound the average block size.
BLOCK_TEXTS = 768
BLOCK_SHINGLES = 400_000
IS_CROWDED = "n_blocks > 1"
# Number of trees sampled up front to estimate the similarity distribution of matching pairs.
PILOT_TREES = 4

Links = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


def similarity_classes(
    docs: DataFrame,
    forest: Forest = Forest(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return each document's id, `class_id`, `class_size` and `n_links`.

    `n_links` counts the other rows with similarity at or above the threshold, including duplicate
    texts and duplicate rows. A class is a connected component of the similarity graph, identified by
    its minimum id. `class_id` is null only if every id in the class is null. Texts are never
    truncated. Other columns are ignored, and empty input produces empty output.
    """
    join = _SimilarityJoin(docs, forest, id_column, text)
    classes = join.classes(join.counted_links())
    classified = lookup_join(
        join.sketches.select("id", "digest"), classes, ["digest"], "left"
    )
    return classified.select(
        col("id").alias(id_column),
        coalesce("class_id", "id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def similar_pairs(
    docs: DataFrame,
    forest: Forest = Forest(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `id_a`, `id_b` and `jaccard` once for each matching pair of distinct texts.

    Each text is identified by its minimum id. A cluster of n near-duplicates produces up to
    n * (n - 1) / 2 pairs; `similarity_classes` counts them without emitting them.
    """

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaves, links, similarities in _verify_candidates(forest, batches):
            yield pa.record_batch(
                [*map(leaves["id"].take, links), similarities], ["a", "b", "jaccard"]
            )

    join = _SimilarityJoin(docs, forest, id_column, text)
    tiles = join.candidates(join.all_tiles())
    id_type = dict(tiles.dtypes)["id"]
    matched_pairs = tiles.mapInArrow(
        emit_pairs, f"a {id_type}, b {id_type}, jaccard DOUBLE"
    )
    ids = array_sort(array("a", "b"))
    return matched_pairs.select(ids[0].alias("id_a"), ids[1].alias("id_b"), "jaccard")


def drop_near_duplicates(
    docs: DataFrame,
    forest: Forest = Forest(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one unmodified row with the minimum id in each of the `similarity_classes`.

    Texts already known to be in the same class are not compared, so the cost stays linear in cluster
    size even for very large clusters of near-duplicates.
    """
    row_column = temp_column_name()
    join = _SimilarityJoin(docs, forest, id_column, text)
    keyed = docs.select(
        struct("*").alias(row_column),
        col(id_column).alias("id"),
        _digest(sanitize_text(text)),
    )
    classes = join.classes(join.spanning_links()).select(
        "digest", "class_id", "leads_class"
    )
    classified = lookup_join(keyed, classes, ["digest"], "left")
    representatives = classified.filter(
        "leads_class AND id <=> class_id"
    ).dropDuplicates(["digest"])
    return (
        classified.filter("leads_class IS NULL")
        .union(representatives)
        .select(f"{row_column}.*")
    )


class _SimilarityJoin:
    """Stages of the similarity join and their shared intermediate tables.

    `sketches` has one row per document, `texts` assigns a `node` id to each distinct text with at
    least one word, and `leaves` lists the members of subtrees with multiple texts. Each subtree is
    hash-partitioned into blocks, and a tile pairs a leaf's `own` block with an `other` block (possibly
    the same one). Leaves with the same `group_id` are not compared; each node starts in its own group.
    """

    def __init__(
        self, docs: DataFrame, forest: Forest, id_column: str, text: str
    ) -> None:
        docs = docs.select(
            col(id_column).alias("id"), sanitize_text(text).alias("text")
        )
        self.docs = docs.select("*", _digest(col("text")))
        sketched = with_computed_columns(
            self.docs,
            col("text"),
            "size BIGINT, signature BINARY",
            partial(_compute_sketches, forest),
        )
        self.sketches = materialize_parquet(sketched.drop("text"), "sketches")
        texts = self.sketches.filter("size > 0").groupBy("digest", "size", "signature")
        texts = texts.agg(F.min("id").alias("id"), count("*").alias("copies"))
        self.texts = materialize_parquet(
            texts.withColumn("node", monotonically_increasing_id()), "distinct-texts"
        )

        self.forest = forest.adapted_to(self.agreements(forest))
        leaves = self.leaves_at(
            forest.trees, int(self.forest.shortest_prefixes(MANY_SHINGLES))
        )
        size_aggs = count("*").alias("n_texts"), ceil(_estimate_block_count()).alias(
            "n_blocks"
        )
        self.subtrees = checkpointed(
            leaves.groupBy("subtree").agg(*size_aggs).filter("n_texts > 1")
        )
        leaves = materialize_parquet(
            lookup_join(leaves, self.subtrees, ["subtree"]), "leaves"
        )
        self.leaves = leaves.withColumn("group_id", col("node"))

    def leaves_at(self, n_trees: int, depth: int) -> DataFrame:
        """Assign each text a `subtree` in each of the first `n_trees` trees by hashing its `depth`-label prefix."""
        leaves = self.texts.withColumn(
            "tree", explode(sequence(lit(0), lit(n_trees - 1)))
        )
        return leaves.select(
            "node", "size", "tree", xxhash64("tree", _path(depth)).alias("subtree")
        )

    def agreements(self, forest: Forest) -> dict[int, int]:
        """Return a histogram of matching label counts for pairs that share a full path.

        One pair is sampled per subtree so that large clusters do not skew the result.
        """
        subtrees = self.leaves_at(min(forest.trees, PILOT_TREES), DEPTH).groupBy(
            "subtree"
        )
        pairs = subtrees.agg(F.min("node").alias("a"), F.max("node").alias("b")).filter(
            "a < b"
        )
        for side in "ab":
            pairs = pairs.join(
                self.texts.selectExpr(
                    f"node AS {side}", f"signature AS of_{side}"
                ).hint("merge"),
                side,
            )
        labels_match = "place -> substring(of_a, place, 1) = substring(of_b, place, 1)"
        return dict(
            pairs.groupBy(
                expr(f"size(filter(sequence(1, length(of_a)), {labels_match}))")
            )
            .count()
            .collect()
        )

    def all_tiles(self) -> DataFrame:
        """Build a tile for every pair of blocks within each subtree, including self-pairs."""
        return self.leaves.withColumn("own", _block_id("n_blocks")).withColumn(
            "other", _explode_block_ids(col("n_blocks"))
        )

    def counted_links(self) -> DataFrame:
        """Return `links` with each link counted once. Links within a crowd are counted separately from the trees."""
        if not self.has_crowds():
            return self.links(_assign_single_blocks(self.leaves))
        centres = choose_centres(self.leaves.filter(IS_CROWDED))
        centres = materialize_parquet(
            centres.join(self.texts.select("node", "digest", "copies"), "node"),
            "centres",
        )
        members = crowd_members(self.with_text(centres), self.forest)
        groups = members.selectExpr("node", "centre AS group_id")
        single_block_tiles = _assign_single_blocks(
            _filter_multi_group_subtrees(
                _with_group_ids(self.leaves.filter(f"NOT {IS_CROWDED}"), groups)
            )
        )
        cross_group_links = self.links(
            single_block_tiles.unionByName(self.crowded_tiles(groups))
        )
        return cross_group_links.unionByName(crowd_links(members, self.forest))

    def spanning_links(self) -> DataFrame:
        """Return a subset of `links` sufficient to connect every class.

        The first pass searches within each block. Each tree partitions its blocks differently, so this
        already connects large clusters. The second pass compares only the texts outside a subtree's
        largest group against the other blocks.
        """
        intra_block_links = self.links(_assign_single_blocks(self.leaves))
        if not self.has_crowds():
            return intra_block_links
        groups = _components(intra_block_links).withColumnRenamed(
            "component", "group_id"
        )
        return intra_block_links.union(self.links(self.crowded_tiles(groups)))

    def has_crowds(self) -> bool:
        """Return whether any subtree spans multiple blocks."""
        return not self.subtrees.filter(IS_CROWDED).isEmpty()

    def crowded_tiles(self, groups: DataFrame) -> DataFrame:
        """Build tiles covering each pair in a multi-block subtree once, except pairs within its largest group."""
        multi_block_leaves = materialize_parquet(
            _with_group_ids(self.leaves.filter(IS_CROWDED), groups), "crowded-leaves"
        )
        group_sizes = multi_block_leaves.groupBy("subtree", "group_id").agg(
            _estimate_block_count().alias("filled")
        )
        subtree_stats = group_sizes.groupBy("subtree").agg(
            max_by("group_id", "filled").alias("main"),
            ceil(F.sum("filled") - F.max("filled")).alias("n_outside"),
        )
        is_main = col("group_id") == col("main")
        n_outside = col("n_outside")
        return (
            lookup_join(
                multi_block_leaves, subtree_stats.filter("n_outside > 0"), ["subtree"]
            )
            .withColumn(
                "own",
                when(is_main, n_outside + _block_id("n_blocks")).otherwise(
                    _block_id("n_outside")
                ),
            )
            .withColumn(
                "other",
                _explode_block_ids(
                    when(is_main, n_outside).otherwise(n_outside + col("n_blocks"))
                ),
            )
            .drop("main", "n_outside")
        )

    def candidates(self, tiles: DataFrame) -> DataFrame:
        """Return the leaves that have a candidate in their tile, joined to their text and sorted in trie order."""
        own_block = col("own")
        other_block = col("other")
        tiles = (
            tiles.drop("size")
            .join(self.texts, "node")
            .select(
                xxhash64(
                    "subtree",
                    least(own_block, other_block),
                    greatest(own_block, other_block),
                ).alias("tile"),
                signum(own_block - other_block).cast("int").alias("side"),
                "tree",
                "group_id",
                *self.texts.columns,
            )
        )
        leaves = _sort_in_trie_order(tiles).mapInArrow(
            partial(_filter_leaves_with_candidates, self.forest), tiles.schema
        )
        return _sort_in_trie_order(
            self.with_text(materialize_parquet(leaves, "candidates"))
        )

    def with_text(self, rows: DataFrame) -> DataFrame:
        """Join `text` onto `rows` by `digest`, semi-joining first so that only the required texts are shuffled."""
        matched_docs = lookup_join(
            self.docs.drop("id"),
            rows.select("digest").distinct(),
            ["digest"],
            "left_semi",
        )
        return rows.join(
            matched_docs.dropDuplicates(["digest"]).hint("merge"), "digest"
        )

    def links(self, tiles: DataFrame) -> DataFrame:
        """Run `_count_links` on the tiles' candidates and add the partition id as `task`."""
        schema = "node BIGINT, lowest BIGINT, n_links BIGINT"
        link_counts = self.candidates(tiles).mapInArrow(
            partial(_count_links, self.forest), schema
        )
        return materialize_parquet(
            link_counts.withColumn("task", spark_partition_id()), "links"
        )

    def classes(self, links: DataFrame) -> DataFrame:
        """Return the class and link count of each `digest`, excluding single-row classes.

        `leads_class` marks the representative of each class.
        """
        link_totals = (
            links.groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
            .join(_components(links), "node")
        )
        members = self.texts.join(link_totals, "node", "left").filter(
            "copies > 1 OR n_links > 0"
        )
        members = members.selectExpr(
            "digest",
            "id",
            "copies",
            "nvl(component, node) AS component",
            "nvl(n_links, 0) + copies - 1 AS n_links",
        )
        members = materialize_parquet(members, "class-members")
        classes = members.groupBy("component").agg(
            F.min(struct(col("id").isNull().alias("lacks_id"), "id", "digest")).alias(
                "leader"
            ),
            F.sum("copies").alias("class_size"),
        )
        return lookup_join(members, classes, ["component"]).selectExpr(
            "digest",
            "leader.id AS class_id",
            "class_size",
            "n_links",
            "digest = leader.digest AS leads_class",
        )


def _estimate_block_count() -> Column:
    return greatest(
        count("*") / BLOCK_TEXTS,
        F.sum(least("size", lit(BLOCK_SHINGLES))) / BLOCK_SHINGLES,
    )


def _block_id(n_blocks: str) -> Column:
    return pmod(xxhash64("node", "tree"), n_blocks)


def _explode_block_ids(n_blocks: Column) -> Column:
    return explode(sequence(lit(0), n_blocks - 1))


def _assign_single_blocks(leaves: DataFrame) -> DataFrame:
    return leaves.withColumns(
        {"own": _block_id("n_blocks"), "other": _block_id("n_blocks")}
    )


def _with_group_ids(leaves: DataFrame, groups: DataFrame) -> DataFrame:
    return (
        leaves.drop("group_id")
        .join(groups, "node", "left")
        .withColumn("group_id", coalesce("group_id", "node"))
    )


def _filter_multi_group_subtrees(leaves: DataFrame) -> DataFrame:
    """Keep the subtrees that contain more than one group. Expects subtrees that fit in a single block."""
    subtree_window = Window.partitionBy("subtree")
    has_multiple_groups = F.min("group_id").over(subtree_window) < F.max(
        "group_id"
    ).over(subtree_window)
    return (
        leaves.withColumn("is_mixed", has_multiple_groups)
        .filter("is_mixed")
        .drop("is_mixed")
    )


def _components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.selectExpr("task AS tile", "node AS src", "lowest AS dst")
    )


def _digest(text: Column) -> Column:
    return substring(unhex(sha2(text, 256)), 1, 16).alias("digest")


def _path(depth: int) -> Column:
    return substring("signature", col("tree") * DEPTH + 1, depth)


def _sort_in_trie_order(leaves: DataFrame) -> DataFrame:
    # Tile cost is superlinear in byte size, so set the partition count to stop AQE coalescing small partitions.
    repartitioned = leaves.repartition(
        get_shuffle_partitions(leaves.sparkSession), "tile"
    )
    return repartitioned.sortWithinPartitions("tile", _path(DEPTH))


def _compute_sketches(forest: Forest, texts: pa.Array) -> list[pa.Array]:
    shingle_sets = forest.shingles(texts)
    labels = forest.signatures(shingle_sets)
    signatures = array_from_offsets(
        labels.ravel(), np.arange(len(shingle_sets) + 1) * labels.shape[1]
    )
    return [pa.array(map(len, shingle_sets), pa.int64()), signatures.cast(pa.binary())]


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], payload_column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted leaves by the byte size of `payload_column`, without splitting a tile across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch]) if pending else batch
        tile_starts = np.flatnonzero(run_start_mask(batch["tile"].to_numpy()))
        tile_bytes = np.add.reduceat(
            pc.binary_length(batch[payload_column]).to_numpy(),
            tile_starts,
            dtype=np.int64,
        )
        for start, end in weighted_ranges(tile_bytes[:-1], CHUNK_BYTES):
            yield batch[tile_starts[start] : tile_starts[end]]
        pending = [batch.take(np.arange(tile_starts[-1], len(batch)))]
    yield from pending


def _filter_leaves_with_candidates(
    forest: Forest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for leaves in _rebatch_by_tile(batches, "signature"):
        has_candidate = np.zeros(len(leaves), bool)
        for pairs in forest.candidates(leaves):
            has_candidate[pairs] = True
        yield leaves.filter(has_candidate)


def _verify_candidates(
    forest: Forest, batches: Iterator[pa.RecordBatch]
) -> Iterator[Links]:
    """Yield the leaves, 2 x n matching row indices and exact Jaccard similarities for each batch of tiles."""
    for leaves in _rebatch_by_tile(batches, "text"):
        shingle_sets = forest.shingles(leaves["text"])
        pairs = np.hstack(
            [pair_batch.astype(np.int32) for pair_batch in forest.candidates(leaves)]
        )
        pairs = pairs[:, np.argsort(pairs[0], kind="stable")]
        offsets = np.append(
            np.flatnonzero(run_start_mask(leaves["tile"].to_numpy())), len(leaves)
        )
        by_tile = zip(
            offsets.tolist(),
            offsets[1:],
            np.split(pairs, np.searchsorted(pairs[0], offsets[1:-1]), axis=1),
        )
        similarities = np.concatenate(
            [
                jaccard(shingle_sets[start:end], tile_pairs - start)
                for start, end, tile_pairs in by_tile
            ]
        )
        is_match = similarities >= forest.threshold
        yield leaves, pairs[:, is_match], similarities[is_match]


def _count_links(
    forest: Forest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each batch, yield every linked node with its matching row count and the lowest node in its component."""
    for leaves, links, _ in _verify_candidates(forest, batches):
        nodes, leaf_to_node = np.unique(leaves["node"].to_numpy(), return_inverse=True)
        copies, edges = leaves["copies"].to_numpy(), leaf_to_node[links]
        n_links = sum(
            np.bincount(src_nodes, copies[dst_leaves], len(nodes))
            for src_nodes, dst_leaves in zip(edges, links[::-1])
        )
        columns = {
            "node": nodes,
            "lowest": nodes[find_component_roots(len(nodes), edges)],
            "n_links": n_links.astype(np.int64),
        }
        yield pa.record_batch(columns).filter(n_links > 0)

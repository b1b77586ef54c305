"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, TPAMI 2020).

Nodes are numbered from the highest level down, so every layer holds a prefix of them, node 0 is the
entry point, and all links fit in one flat array. Queries are searched in batches, so each step is
vectorized into a few array operations.
"""

from typing import NamedTuple

import numpy as np

from pointlab.llm.arrays import run_start_mask, lengths_to_offsets, ragged_indices

NO_NODE = -1
NO_KEY = np.iinfo(np.int64).max
BATCH_SIZE = 256
# Beam width for descending through the upper layers. A width of 1 gets stuck in tight clusters.
DESCENT_WIDTH = 4
EXPANSION_BATCH_SIZE = 4
# Vectors are gathered in chunks of this many components, so they stay in the CPU cache until multiplied.
CACHED_COMPONENTS = 1 << 16


class Graph(NamedTuple):
    """An HNSW index: distinct float32 unit `vectors`, the node count per layer, and all layers' `neighbours`."""

    vectors: np.ndarray
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, width: int) -> "Graph":
        """Build a graph from pre-shuffled vectors, linking each to `links` neighbours from a beam of `width`."""
        sizes = [len(vectors)]
        while sizes[-1] > links:
            sizes.append(-(-sizes[-1] // links))
        graph = cls(
            vectors,
            np.array(sizes, np.int32),
            np.full(links * (sizes[0] + sum(sizes)), NO_NODE, np.int32),
        )
        for start in range(1, len(vectors), BATCH_SIZE):
            new_nodes = np.arange(start, min(start + BATCH_SIZE, len(vectors)))
            beam = np.zeros((len(new_nodes), 1), np.int64)
            for layer in reversed(graph.layers()):
                n_to_insert = np.count_nonzero(new_nodes < len(layer))
                beam = graph._search_layer(
                    layer,
                    vectors[new_nodes],
                    beam,
                    width if n_to_insert else DESCENT_WIDTH,
                )
                if n_to_insert:
                    graph._link(
                        layer, new_nodes[:n_to_insert], beam[:n_to_insert], links
                    )
        return graph

    def layers(self) -> list[np.ndarray]:
        """Return a view of each layer's adjacency lists, bottom layer first. Its rows are twice as long."""
        relative_sizes = np.concatenate(
            [2 * self.layer_sizes[:1], self.layer_sizes[1:]]
        )
        parts = np.split(
            self.neighbours,
            lengths_to_offsets(relative_sizes)[1:-1]
            * (len(self.neighbours) // relative_sizes.sum()),
        )
        return [part.reshape(size, -1) for part, size in zip(parts, self.layer_sizes)]

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Return `width` approximate nearest neighbours per unit query, nearest first and padded with `NO_NODE`."""
        bottom, *upper = self.layers()
        beam = np.zeros((len(queries), 1), np.int64)
        for layer in reversed(upper):
            beam = self._search_layer(layer, queries, beam, DESCENT_WIDTH)
        return self._search_layer(bottom, queries, beam, width)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Beam search a layer, expanding the nearest unexpanded nodes until none remain. No node is scored twice."""
        # Each query has a row of flags, with an extra leading slot that marks `NO_NODE` as visited.
        stride = len(layer) + 1
        row_offsets = np.arange(1, len(queries) * stride, stride, np.int32)[:, None]
        is_unvisited = np.ones(len(queries) * stride, bool)
        is_unvisited[row_offsets + entry_points] = is_unvisited[
            row_offsets + NO_NODE
        ] = False
        entry_points = np.pad(
            entry_points,
            ((0, 0), (0, max(0, width - entry_points.shape[1]))),
            constant_values=NO_NODE,
        )
        beam = np.sort(_keys(self._similarities(queries, entry_points), entry_points))[
            :, :width
        ].copy()
        flat_beam = beam.ravel()
        while len(unexpanded := np.flatnonzero(flat_beam & 1 == 0)):
            query_ids = unexpanded // width
            should_expand = (
                query_ids
                != np.append(np.full(EXPANSION_BATCH_SIZE, -1), query_ids)[
                    : len(query_ids)
                ]
            )
            frontier = (
                layer.take(_keys_to_nodes(flat_beam[unexpanded[should_expand]]), axis=0)
                + row_offsets[query_ids[should_expand]]
            ).ravel()
            flat_beam[unexpanded[should_expand]] |= 1
            frontier = np.sort(frontier.compress(is_unvisited.take(frontier)))
            frontier = frontier.compress(run_start_mask(frontier))
            is_unvisited[frontier] = False
            query_ids = frontier // stride
            self._offer(beam, queries, query_ids, frontier - query_ids * stride - 1)
        return _keys_to_nodes(beam)

    def _offer(
        self,
        beam: np.ndarray,
        queries: np.ndarray,
        query_ids: np.ndarray,
        nodes: np.ndarray,
    ) -> None:
        """Merge each node into its query's beam if nearer than the farthest entry. `query_ids` must be ascending."""
        similarities = np.empty(len(nodes), np.float32)
        for start in range(
            0, len(nodes), chunk_size := max(1, CACHED_COMPONENTS // queries.shape[1])
        ):
            chunk = slice(start, start + chunk_size)
            pairs = self.vectors.take(nodes[chunk], axis=0), queries.take(
                query_ids[chunk], axis=0
            )
            np.vecdot(*pairs, out=similarities[chunk])
        keys = _keys(similarities, nodes)
        accepted = np.flatnonzero(keys < beam[:, -1].take(query_ids))
        rows, counts = np.unique(query_ids[accepted], return_counts=True)
        new_keys = np.full((len(rows), counts.max(initial=0)), NO_KEY)
        new_keys[np.arange(new_keys.shape[1]) < counts[:, None]] = keys[accepted]
        beam[rows] = np.sort(np.hstack([beam[rows], new_keys]))[:, : beam.shape[1]]

    def _link(
        self,
        layer: np.ndarray,
        new_nodes: np.ndarray,
        candidates: np.ndarray,
        links: int,
    ) -> None:
        """Link new nodes bidirectionally to neighbours selected from `candidates` and earlier nodes in the batch."""
        vectors = self.vectors[new_nodes]
        batch_keys = _keys(
            vectors @ vectors.T,
            np.where(new_nodes < new_nodes[:, None], new_nodes, NO_NODE),
        )
        nearest = np.sort(
            np.hstack(
                [batch_keys, _keys(self._similarities(vectors, candidates), candidates)]
            )
        )[:, : candidates.shape[1]]
        layer[new_nodes, :links] = selected = self._diverse(
            new_nodes, _keys_to_nodes(nearest), links
        )

        sources = np.broadcast_to(new_nodes[:, None], selected.shape)[selected >= 0]
        targets = selected[selected >= 0]
        sources = sources[np.argsort(targets, kind="stable")]
        targets, n_sources = np.unique(targets, return_counts=True)
        incoming = np.full((len(targets), n_sources.max()), NO_NODE, np.int32)
        incoming[ragged_indices(n_sources)] = sources
        merged = np.sort(np.hstack([layer[targets], incoming]))[:, ::-1]
        max_degree = layer.shape[1]
        lengths = -(-(merged >= 0).sum(axis=1) // 4) * 4
        layer[targets] = merged[:, :max_degree]
        for length in np.unique(lengths[lengths > max_degree]):
            rows_to_prune = np.flatnonzero(lengths == length)
            for batch in np.array_split(
                rows_to_prune, -(-len(rows_to_prune) // BATCH_SIZE)
            ):
                layer[targets[batch]] = self._diverse(
                    targets[batch], merged[batch, :length], max_degree
                )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select candidates nearer to the node than to any already selected, then backfill with the nearest."""
        similarities = np.where(
            candidates >= 0,
            self._similarities(self.vectors[nodes], candidates),
            -np.inf,
        )
        order = np.argsort(-similarities, axis=1)
        candidates, similarities = (
            np.take_along_axis(array, order, 1) for array in (candidates, similarities)
        )
        vectors = self.vectors.take(candidates, axis=0)
        occludes = (
            vectors @ vectors.transpose(0, 2, 1).copy() > similarities[:, None, :]
        )
        is_pruned = candidates < 0
        for i in range(candidates.shape[1] - 1):
            is_pruned[:, i + 1 :] |= occludes[:, i, i + 1 :] & ~is_pruned[:, i, None]
        return np.take_along_axis(
            candidates, np.argsort(is_pruned, axis=1, kind="stable")[:, :count], 1
        )

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]


def _keys(similarities: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack a positive distance's bits, the node id and an expanded flag into beam keys that sort nearest first."""
    distances = (2 - similarities).view(np.int32).astype(np.int64)
    return np.where(nodes >= 0, distances << 32 | nodes << 1, NO_KEY)


def _keys_to_nodes(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.int32) >> 1

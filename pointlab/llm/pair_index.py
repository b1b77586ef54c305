"""Inverted index from linked token pairs to the documents that contain them, with link counts.

Documents are numbered and grouped into blocks of `2^MEMBER_BITS` numbers. The index stores one compressed
bitmap per pair and block, so a pair that occurs in every document is spread across the cluster.
Individual links are never shuffled: counts are computed from the bitmaps, which are then used to map
those counts back to the documents.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from pointlab.llm.arrays import run_start_mask
from pointlab.llm.bitmaps import MEMBER_BITS, Bitmaps
from pointlab.llm.tasks import pack_row, iter_chunks, unpack_row_with_results
from pointlab.operators.joins import lookup_join
from pointlab.sources.files import output_folder
from pointlab.workspace import materialize_parquet

SCORES = ("n_links", "n_best", "count_sum", "doc_count_sum")

_KEY = ("block", "b_id", "a_id")
_FRAGMENT_SCHEMA = "bitmap BINARY, block BIGINT, b_id INT, a_id INT"


class PairIndex(NamedTuple):
    """Token pair index made up of two tables, which `save` writes as Parquet.

    `documents` holds each indexed `row`, keyed by `number`. `postings` holds one `bitmap` per `a_id`,
    `b_id` and `block`, along with its `n_docs` and `n_links` counts.
    """

    documents: DataFrame
    postings: DataFrame

    @classmethod
    def build(cls, aligned: DataFrame) -> "PairIndex":
        """Build an index from the output of `align_tokens`. The input is materialized, so drop unused columns first.

        Each row is treated as a separate document regardless of its id, so duplicate rows are all counted.
        """
        numbered = aligned.select(
            pack_row(aligned), monotonically_increasing_id().alias("number")
        )
        documents = materialize_parquet(numbered, "aligned-documents")
        fragments = documents.select("row.links", "number").mapInArrow(
            _build_bitmap_fragments, _FRAGMENT_SCHEMA
        )
        sorted_fragments = fragments.repartition("block").sortWithinPartitions(*_KEY)
        postings = sorted_fragments.mapInArrow(
            _merge_bitmap_fragments,
            f"{_FRAGMENT_SCHEMA}, n_docs BIGINT, n_links BIGINT",
        )
        return cls(documents, materialize_parquet(postings, "pair-postings"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PairIndex":
        """Load an index written by `save`."""
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in cls._fields))

    def save(self, path: str, *, overwrite: bool = False) -> "PairIndex":
        """Write the index so that later sessions can use it without the texts or tokenizers."""
        spark = self.documents.sparkSession
        with output_folder(spark, path, overwrite=overwrite) as output_dir:
            for name, table in self._asdict().items():
                table.write.parquet(f"{output_dir}/{name}")
        return self.load(spark, path)

    def documents_linking(self, pairs: DataFrame) -> DataFrame:
        """Return the indexed rows that link any (`a_id`, `b_id`) in `pairs`, decoding only those pairs' bitmaps.

        Each row is returned once, with `n_pairs` (distinct matching pairs) and `n_matches` (matching
        links), which replace existing columns of the same name. Input pairs are deduplicated, and
        pairs that are unknown or contain a null match nothing.
        """
        matched_postings = lookup_join(
            self.postings,
            pairs.select("a_id", "b_id").distinct(),
            ["a_id", "b_id"],
            "semi",
        )
        partial_counts = matched_postings.select("bitmap", "block").mapInArrow(
            _members, "number BIGINT, n_pairs BIGINT, n_matches BIGINT"
        )
        sum_exprs = {
            name: F.sum(name).alias(name) for name in partial_counts.columns[1:]
        }
        matched_docs = self.documents.join(
            partial_counts.groupBy("number").agg(*sum_exprs.values()).hint("merge"),
            "number",
        )
        return unpack_row_with_results(
            matched_docs, {name: col(name) for name in sum_exprs}
        )

    def pair_counts(self) -> DataFrame:
        """Return `n_docs` and `n_links` per linked pair. `is_best` flags the most linked pairs for each `b_id`.

        When two tokens end at the same offset, one is a suffix of the other. The number of pairs is
        therefore bounded by the total bytes in the two vocabularies, regardless of corpus size.
        """
        sum_exprs = [F.sum(name).alias(name) for name in ("n_docs", "n_links")]
        max_links = F.max("n_links").over(Window.partitionBy("b_id"))
        return (
            self.postings.groupBy("a_id", "b_id")
            .agg(*sum_exprs)
            .withColumn("is_best", col("n_links") == max_links)
        )

    def scored_documents(self) -> DataFrame:
        """Return the indexed rows with the `SCORES` columns, replacing existing columns of the same name.

        `n_links` counts a document's links, and `n_best` those whose pair `is_best`, including ties. For
        each link, the pair's corpus-wide link count is added to `count_sum` and its document count to
        `doc_count_sum`. Documents without links score zero. Empty input returns an empty result.
        """
        weighted = lookup_join(
            self.postings.select("bitmap", *_KEY), self.pair_counts(), ["a_id", "b_id"]
        )
        weights = [lit(1), col("is_best"), col("n_links"), col("n_docs")]
        link_weights = weighted.select(
            "bitmap",
            "block",
            *(w.cast("bigint").alias(n) for n, w in zip(SCORES, weights)),
        )
        partial_scores = link_weights.mapInArrow(
            _accumulate_doc_scores,
            ", ".join(f"{name} BIGINT" for name in ("number", *SCORES)),
        )
        scores = partial_scores.groupBy("number").agg(
            *(F.sum(name).alias(name) for name in SCORES)
        )
        scored = self.documents.join(scores.hint("merge"), "number", "left")
        return unpack_row_with_results(
            scored, {name: coalesce(name, lit(0)) for name in SCORES}
        )


def _build_bitmap_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build one partial bitmap per token pair for each chunk of documents."""
    for block, documents in _chunk_by_block(
        batches, lambda chunk: chunk["number"].to_numpy() >> MEMBER_BITS
    ):
        a_ids, b_ids, counts = (
            field.to_numpy() for field in documents["links"].flatten().flatten()
        )
        pairs = pa.array(b_ids.astype(np.int64) << 32 | a_ids).dictionary_encode()
        members = np.repeat(
            documents["number"].to_numpy() % (1 << MEMBER_BITS),
            documents["links"].value_lengths(),
        )
        bitmaps = Bitmaps.of(
            pairs.indices.to_numpy().astype(np.int64),
            members,
            counts,
            len(pairs.dictionary),
        )
        id_columns = [
            ids.astype(np.int32)
            for ids in np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
        ]
        yield pa.record_batch(
            [bitmaps.to_arrow(), np.full(bitmaps.size, block), *id_columns],
            ["bitmap", *_KEY],
        )


def _merge_bitmap_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge sorted fragments and add counts. Each chunk's last bitmap is buffered because its key may span chunks."""
    pending = []
    for chunk in iter_chunks(batches):
        chunk = pa.concat_batches(
            [
                *(row.select(chunk.schema.names).cast(chunk.schema) for row in pending),
                chunk,
            ]
        )
        is_group_start = np.any(
            [run_start_mask(chunk[name].to_numpy()) for name in _KEY], axis=0
        )
        bitmaps = Bitmaps.from_arrow(chunk["bitmap"]).united(
            np.cumsum(is_group_start) - 1
        )
        columns = [
            bitmaps.to_arrow(),
            *chunk.select(_KEY).filter(is_group_start),
            bitmaps.n_members(),
            bitmaps.totals(),
        ]
        merged = pa.record_batch(columns, ["bitmap", *_KEY, "n_docs", "n_links"])
        yield merged[:-1]
        pending = [merged[-1:]]
    yield from pending


def _accumulate_doc_scores(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum link weights per document, pre-aggregating over consecutive chunks of the same block."""
    for block, chunks in groupby(
        _chunk_by_block(batches, lambda chunk: chunk["block"].to_numpy()), itemgetter(0)
    ):
        sums = np.zeros((len(SCORES), 1 << MEMBER_BITS), np.int64)
        for _, postings in chunks:
            pair_indices, members, n_links = Bitmaps.from_arrow(
                postings["bitmap"]
            ).postings()
            for name, totals in zip(SCORES, sums):
                np.add.at(
                    totals, members, postings[name].to_numpy()[pair_indices] * n_links
                )
        linked_members = np.flatnonzero(sums[0])
        yield pa.record_batch(
            [
                block << MEMBER_BITS | linked_members,
                *(column[linked_members] for column in sums),
            ],
            ["number", *SCORES],
        )


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk, count the bitmaps that contain each document and sum the document's link counts."""
    for block, postings in _chunk_by_block(
        batches, lambda chunk: chunk["block"].to_numpy()
    ):
        pair_indices, members, n_links = Bitmaps.from_arrow(
            postings["bitmap"]
        ).postings()
        pair_members = np.unique(pair_indices << MEMBER_BITS | members) % (
            1 << MEMBER_BITS
        )
        linked_members, n_pairs = np.unique(pair_members, return_counts=True)
        n_matches = np.bincount(members, n_links).astype(np.int64)[linked_members]
        yield pa.record_batch(
            {
                "number": block << MEMBER_BITS | linked_members,
                "n_pairs": n_pairs,
                "n_matches": n_matches,
            }
        )


def _chunk_by_block(
    batches: Iterator[pa.RecordBatch],
    get_blocks: Callable[[pa.RecordBatch], np.ndarray],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches into bounded-size chunks whose rows all belong to the same block."""
    for chunk in iter_chunks(batches):
        blocks = get_blocks(chunk)
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(blocks)), len(chunk)]
        ):
            yield int(blocks[start]), chunk[start:end]

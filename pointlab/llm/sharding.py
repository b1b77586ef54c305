"""Partition a corpus into size-balanced shards of similar documents, using a k-d tree over their metadata.

Each node covers a range of shards. It is split along its widest dimension at the byte-weighted
median, until each leaf is one shard. All nodes in a level are split together, on a narrow table
without the text column. Only DataFrame functions are used, and no rows are collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from pointlab.functions.numeric import is_finite
from pointlab.llm.tasks import pack_row, unpack_row_with_results
from pointlab.operators.joins import lookup_join
from pointlab.operators.ordering import with_row_index, with_slices
from pointlab.sources.files import write_table
from pointlab.workspace import (
    checkpointed,
    materialize_parquet,
    materialize_parquet_with_metrics,
)

# Non-numeric metadata is sorted by a prefix of this many characters, which keeps the split keys small.
LABEL_CHARS = 64
# A group of duplicate texts is never split if its total size is at most this fraction of a shard.
WHOLE_GROUP_SHARE = 0.02
# Rematerialize the narrow table after this many levels to limit the joins that each pass recomputes.
LEVELS_PER_COPY = 4

_SLOT_ORDER = ("place", "digest", "member")


class ShardTree:
    """A k-d tree that assigns each document in a corpus to a shard. Building it reads the texts once.

    The shard count is `n_shards` if given, or else the smallest that keeps the mean size within `target_bytes`.
    A document's size is the UTF-8 byte length of its text plus one, so a null or empty text has size 1.

    The width of each of the `dimensions` is its range if numeric, or else its distinct count, relative
    to that of the whole corpus. If several are equally wide, the first is split.
    Null and non-finite values sort first. A hash of the text breaks ties, so skewed values, such as
    a dominant source or language, are split like any other.

    Duplicate texts use the metadata of one representative row, so they stay colocated. A duplicate
    group is split only if a median falls inside it and its size exceeds both the largest document and
    `WHOLE_GROUP_SHARE` of a shard. No shard deviates from the mean size by more than the greater of
    those two, unless rows share both id and text: such rows are all kept, in one shard. Shards may be
    empty if documents are few or very large. Other columns do not affect the assignment, and empty
    input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        dimensions: Sequence[str],
        *,
        target_bytes: int = 1 << 30,
        n_shards: int | None = None,
        id_column: str = "doc_id",
        text: str = "text",
    ) -> None:
        if (
            not dimensions
            or target_bytes < 1
            or (n_shards is not None and n_shards < 1)
        ):
            raise ValueError(
                "Sharding needs a dimension, a positive target and at least one shard."
            )
        self._docs = docs
        self._dimensions = list(dimensions)
        self._space = _DimensionSpace(docs, dimensions)
        self._described = (
            (coalesce(octet_length(text), lit(0)).cast("bigint") + 1).alias("size"),
            xxhash64(text).alias("digest"),
            xxhash64(id_column).alias("member"),
            self._space.place.alias("place"),
        )
        points = docs.select(
            pack_row(docs.drop(text)),
            *self._described,
            monotonically_increasing_id().alias("number"),
        )
        metrics = F.sum("size"), F.max("size"), *self._space.widths()
        points, (total_bytes, max_doc_bytes, *self._full_widths) = (
            materialize_parquet_with_metrics(points, "shard-points", *metrics)
        )
        self.n_shards = n_shards or max(1, -(-(total_bytes or 0) // target_bytes))

        self._copies = _find_duplicate_groups(
            points,
            max(
                max_doc_bytes or 0,
                WHOLE_GROUP_SHARE * (total_bytes or 0) / self.n_shards,
            ),
        )
        self._levels: list[DataFrame] = []
        points = self._at_root(points)
        for depth in range((self.n_shards - 1).bit_length()):
            if depth % LEVELS_PER_COPY == 0:
                points = materialize_parquet(points, "shard-points")
            self._levels.append(checkpointed(self._cuts(points.filter("span > 1"))))
            points = self._descended(points, self._levels[-1])
        self._points = points

    def manifest(self) -> DataFrame:
        """Return every row without its text, adding or replacing the `size`, `shard` and `slot` columns.

        `slot` is the zero-based row index within a shard, ordered by the dimensions.
        """
        points = materialize_parquet(self._points, "shard-points")
        indexed = with_row_index(points, ["shard"], [*_SLOT_ORDER, "number"], "slot")
        return unpack_row_with_results(
            indexed, {name: col(name) for name in ("size", "shard", "slot")}
        )

    def catalog(self) -> DataFrame:
        """Return `n_rows`, `size` and each dimension's `least` and `greatest` value for every non-empty shard.

        Readers can use these min/max statistics to prune shards, for example by language or year range.
        """
        bounds = (
            struct(
                *(aggregate(col("row")[name]).alias(name) for name in self._dimensions)
            ).alias(bound_name)
            for bound_name, aggregate in (("least", F.min), ("greatest", F.max))
        )
        return self._points.groupBy("shard").agg(
            count("*").alias("n_rows"), F.sum("size").alias("size"), *bounds
        )

    def route(self, docs: DataFrame) -> DataFrame:
        """Assign a `shard` to each new row using the existing splits. The tree and its shards are unchanged."""
        return unpack_row_with_results(self._at_leaves(docs), {"shard": col("shard")})

    def write(self, path: str, *, overwrite: bool = False) -> DataFrame:
        """Write the full rows as one Parquet file per `<path>/shard=<n>`, in slot order, with a single shuffle."""
        points = self._at_leaves(self._docs)
        ordered = points.repartitionById(self.n_shards, "shard").sortWithinPartitions(
            "shard", *_SLOT_ORDER
        )
        sharded_docs = unpack_row_with_results(ordered, {"shard": col("shard")})
        return write_table(
            sharded_docs, path, partition_by=["shard"], overwrite=overwrite
        )

    def _at_leaves(self, docs: DataFrame) -> DataFrame:
        points = self._at_root(docs.select(pack_row(docs), *self._described))
        for splits in self._levels:
            points = self._descended(points, splits)
        return points

    def _at_root(self, points: DataFrame) -> DataFrame:
        """Assign all points to the root node. A node is identified by its first `shard` and covers `span` shards."""
        return (
            lookup_join(points, self._copies, ["digest"], "left")
            .withColumns(
                {
                    "place": coalesce("common_place", "place"),
                    "shard": lit(0),
                    "span": lit(self.n_shards),
                }
            )
            .drop("common_place")
        )

    def _cuts(self, points: DataFrame) -> DataFrame:
        """Compute each node's split: its `axis`, the weighted median key as `cut`, and whether that key `goes_left`.

        Each node is divided into slices of bounded size, and the bytes in each are summed. Only the
        slice containing the median is sorted.
        """
        widths = array(
            *(
                width / (full_width or 1)
                for width, full_width in zip(self._space.widths(), self._full_widths)
            )
        )
        nodes = points.groupBy("shard").agg(
            (array_position(widths, array_max(widths)) - 1).alias("axis"),
            expr("bigint(sum(size) * (max(span) div 2 / max(span))) AS wanted"),
        )
        keyed = lookup_join(points, nodes, ["shard"]).select(
            *nodes.columns, "size", self._space.key().alias("cut")
        )
        sliced = with_slices(keyed, ["shard"], ["cut"])
        median_slices = _find_weighted_median(sliced, "slice").select(
            "shard", "slice", "wanted"
        )
        median_keys = _find_weighted_median(
            lookup_join(sliced.drop("wanted"), median_slices, ["shard", "slice"]), "cut"
        )
        return median_keys.select(
            "shard", "axis", "cut", expr("2 * wanted > size AS goes_left")
        )

    def _descended(self, points: DataFrame, splits: DataFrame) -> DataFrame:
        key = self._space.key()
        left_span = expr("int(span div 2)")
        goes_right = when(col("goes_left"), key > col("cut")).otherwise(
            key >= col("cut")
        )
        child_columns = {
            "shard": col("shard") + when(goes_right, left_span).otherwise(0),
            "span": when(goes_right, col("span") - left_span).otherwise(left_span),
        }
        return (
            lookup_join(points, splits, ["shard"], "left")
            .withColumns(child_columns)
            .select(points.columns)
        )


class _DimensionSpace:
    """The sharding dimensions of a corpus. A row's `place` holds a numeric or string coordinate for each."""

    def __init__(self, docs: DataFrame, dimensions: Sequence[str]) -> None:
        self._is_numeric = [
            isinstance(field.dataType, NumericType)
            for field in docs.select(*dimensions).schema
        ]
        values = [
            (
                _finite_or_null(col(name).cast("double"))
                if is_numeric
                else col(name).cast("string").substr(1, LABEL_CHARS)
            )
            for name, is_numeric in zip(dimensions, self._is_numeric)
        ]
        self.place = struct(
            *(value.alias(f"axis_{axis}") for axis, value in enumerate(values))
        )
        self._axes = [col(f"place.axis_{axis}") for axis in range(len(values))]

    def widths(self) -> list[Column]:
        """Return an aggregate expression for each dimension's width, which is 0 if all its values are equal."""
        spreads = (
            (
                F.max(value) / 2 - F.min(value) / 2
                if is_numeric
                else approx_count_distinct(value, 0.1) - 1
            )
            for value, is_numeric in zip(self._axes, self._is_numeric)
        )
        return [greatest(spread, lit(0)) for spread in spreads]

    def key(self) -> Column:
        """Return the sort key for a node's points along its `axis`. The key has the same type for all axes."""
        numeric_key = lit(None).cast("double")
        label_key = lit(None).cast("string")
        for axis, (value, is_numeric) in enumerate(zip(self._axes, self._is_numeric)):
            axis_value = when(col("axis") == axis, value)
            numeric_key, label_key = (
                (axis_value.otherwise(numeric_key), label_key)
                if is_numeric
                else (numeric_key, axis_value.otherwise(label_key))
            )
        tiebreaker = when(col("may_part"), col("member"))
        return struct(
            numeric_key.alias("number"),
            label_key.alias("label"),
            "digest",
            tiebreaker.alias("member"),
        )


def _find_duplicate_groups(
    points: DataFrame, split_threshold_bytes: float
) -> DataFrame:
    """Return representative coordinates for each duplicated text, and whether its rows may be split across shards."""
    groups = points.groupBy("digest").agg(
        count("*").alias("n_rows"),
        F.min(struct("member", "place"))["place"].alias("common_place"),
        (F.sum("size") > split_threshold_bytes).alias("may_part"),
    )
    return checkpointed(groups.filter("n_rows > 1").drop("n_rows"))


def _find_weighted_median(points: DataFrame, group_column: str) -> DataFrame:
    """Return the group containing byte offset `wanted` in each node, with its `size` and the offset within it."""
    groups = points.groupBy("shard", "axis", "wanted", group_column).agg(
        F.sum("size").alias("size")
    )
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("shard").orderBy(group_column)
    ) - col("size")
    return groups.withColumn("wanted", col("wanted") - preceding_bytes).filter(
        "0 <= wanted AND wanted < size"
    )


def _finite_or_null(number: Column) -> Column:
    return when(is_finite(number), number)

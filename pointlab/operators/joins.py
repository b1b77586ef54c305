"""Join a large table to a lookup table when the join keys may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from pointlab.workspace import (
    checkpointed,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)

BROADCAST_LIMIT_SETTING = "spark.pointlab.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
# Skewed keys are detected from a sample. Sampling affects only the partitioning, never the join result.
SAMPLED_SHARE = 0.02


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a `lookup` with few rows per key and no array or map columns (inner, left, semi or anti).

    The lookup is checkpointed and its size estimated in the same pass. A small lookup is broadcast, so
    `rows` is not shuffled. Otherwise both sides are shuffled, with skewed keys salted across tasks.
    Detecting skew takes an extra pass over `rows`, so checkpoint it first if it is expensive to compute.
    """
    lookup, (n_bytes,) = checkpoint_with_metrics(
        lookup, F.sum(_value_size(struct(*lookup.columns), lookup.schema))
    )
    if (n_bytes or 0) <= int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    ):
        return rows.join(broadcast(lookup), list(keys), how)
    return _salted_join(rows, lookup, list(keys), how)


def _value_size(value: Column, kind: DataType) -> Column:
    slot_bytes = lit(8).cast("bigint")
    if isinstance(kind, StructType):
        return sum(
            (_value_size(value[field.name], field.dataType) for field in kind),
            slot_bytes,
        )
    if isinstance(kind, StringType | BinaryType):
        return slot_bytes + coalesce(octet_length(value), lit(0))
    return slot_bytes


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with one salt for each partition that a key would fill, replicating its lookup rows once per salt."""
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    sample = rows.select(keys).sample(fraction=SAMPLED_SHARE, seed=0)
    key_counts = checkpointed(sample.groupBy(keys).agg(count("*").alias("_size")))
    n_sampled = key_counts.agg(F.sum("_size")).first()[0] or 1
    partitions_per_key = ceil(col("_size") * n_partitions / n_sampled).cast("int")
    # Fewer than `n_partitions` keys can each fill more than one partition, which bounds the broadcast size.
    skewed_keys = broadcast(
        key_counts.select(*keys, partitions_per_key.alias("_salts")).filter(
            "_salts > 1"
        )
    )
    n_salts = coalesce("_salts", lit(1))
    # Unlike a random salt, the partition id is stable across task retries.
    salt = spark_partition_id() % n_salts
    salted_rows = rows.join(skewed_keys, keys, "left").select(
        *rows.columns, salt.alias("_salt")
    )
    replicated_lookup = lookup.join(skewed_keys, keys, "left").select(
        *lookup.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    )
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")

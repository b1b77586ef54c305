"""Skew-aware operators match standard window functions and joins, and spread hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from pointlab.operators.joins import BROADCAST_LIMIT_SETTING, lookup_join
from pointlab.operators.ordering import (
    top_n_per_group,
    rows_at_percentiles,
    with_row_index,
    with_previous_row,
    with_slices,
)
from pointlab.queries import (
    devices,
    devices_sql,
    distances,
    distances_sql,
    files,
    files_sql,
    maps,
    maps_sql,
)
from tests.compare import assert_matches_sql, assert_same_rows

N_ROWS = 6000
ORDER = ["time", "id"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: half the rows share a hot key, and most of those also share a time."""
    return spark.range(N_ROWS, numPartitions=7).selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 97)) AS key",
        "if(id % 2 = 0 AND id % 20 != 0, 5, id % 11) AS time",
        "xxhash64(id) AS id",
    )


@pytest.fixture
def in_order(spark):
    return Window.partitionBy("key").orderBy(*ORDER)


def test_hot_key_is_split_into_small_slices(rows):
    sizes_df = with_slices(rows, ["key"], ORDER).groupBy("key", "slice").count()
    assert sizes_df.agg(F.max("count")).first()[0] < N_ROWS / 8


@pytest.mark.parametrize("partitions", [1, 8, 500])
def test_row_index_and_previous_row_match_window_functions(
    rows, in_order, configure, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)
    assert_same_rows(
        with_row_index(rows, ["key"], ORDER, "place"),
        rows.select("*", row_number().over(in_order) - 1),
    )
    duplicated_df = rows.union(rows)
    assert_same_rows(
        with_previous_row(duplicated_df, ["key"], ORDER),
        rows.select("*", lag(struct(*ORDER)).over(in_order)),
    )


@pytest.mark.parametrize("count", [1, 40, 2000])
def test_top_n_per_group(rows, in_order, count):
    expected_df = rows.withColumn("place", row_number().over(in_order)).filter(
        col("place") <= count
    )
    assert_same_rows(top_n_per_group(rows, ["key"], ORDER, count, "place"), expected_df)


def test_rows_at_percentiles(rows, in_order):
    ranked_df = rows.withColumns(
        {
            "place": row_number().over(in_order),
            "n": expr("count(*) OVER (PARTITION BY key)"),
        }
    )
    expected_df = ranked_df.withColumn("percent", explode(lit([1, 50, 100]))).filter(
        "place = ceil(percent * n / 100)"
    )
    assert_same_rows(
        rows_at_percentiles(rows, ["key"], ORDER, [1, 50, 100]),
        expected_df.drop("place", "n"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_above_broadcast_limit_matches_standard_join(
    spark, rows, configure, how
):
    lookup_df = spark.sql(
        "VALUES ('hot', 1), ('hot', 2), ('3', 3), ('absent', 4), (NULL, 5) AS lookup(key, fact)"
    )
    configure(BROADCAST_LIMIT_SETTING, 0)
    assert_same_rows(
        lookup_join(rows, lookup_df, ["key"], how), rows.join(lookup_df, "key", how)
    )


def test_shuffled_lookup_join_spreads_hot_key_across_partitions(rows, configure):
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined_df = lookup_join(rows, rows.groupBy("key").count(), ["key"])
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < N_ROWS / 3
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (devices.device_home_range, devices_sql.DEVICE_HOME_RANGE),
        (files.space_to_csv_conversion, files_sql.SPACE_TO_CSV_CONVERSION),
        (maps.link_viewport_density, maps_sql.LINK_VIEWPORT_DENSITY),
        (distances.nearest_link, distances_sql.NEAREST_LINK),
        (distances.links_near_centres, distances_sql.LINKS_NEAR_CENTRES),
        (distances.link_density_clusters, distances_sql.LINK_DENSITY_CLUSTERS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_queries_match_sql_with_lookup_broadcast_disabled(
    spark, awkward_dir, configure, query, sql
):
    configure(BROADCAST_LIMIT_SETTING, 0)
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)

"""GeoJSON (RFC 7946) output for use in map viewers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    format_string,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
)

from pointlab.sources.files import output_folder
from pointlab.workspace import create_small_df


def write_features(
    shapes_df: DataFrame,
    path: str,
    geometry_col: str,
    property_cols: Sequence[str],
    *,
    overwrite: bool = False
) -> None:
    """Write one FeatureCollection to a directory, with one line per row, sorted by `property_cols`.

    `geometry_col` must contain GeoJSON strings. A single task writes the whole file, so this is
    intended for summaries, such as one shape per cluster.
    """
    spark = shapes_df.sparkSession
    properties = struct(*property_cols)
    feature = format_string(
        '{"type":"Feature","properties":%s,"geometry":%s}',
        to_json(properties),
        geometry_col,
    )
    features_df = shapes_df.select(
        lit(1).alias("part"), feature.alias("line"), properties.alias("facts")
    )
    envelope_df = create_small_df(
        spark,
        [(0, '{"type":"FeatureCollection","features":['), (2, "]}")],
        "part INT, line STRING",
    )
    lines_df = (
        features_df.unionByName(envelope_df, allowMissingColumns=True)
        .repartition(1)
        .sortWithinPartitions("part", "facts")
    )
    numbered_df = lines_df.withColumn("line_no", monotonically_increasing_id())
    with output_folder(spark, path, overwrite=overwrite) as target:
        numbered_df.selectExpr(
            "if(part = 1 AND line_no > 1, ',', '') || line"
        ).write.text(target)

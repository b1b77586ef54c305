"""Aggregations over device position reports: counts, hop distances, daily travel and home ranges.

Feeds deliver some reports twice as exact duplicates; every operator here counts them once. Many
handsets share one factory id, so no operator assumes that a device's reports fit in one task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    max_by,
    struct,
    when,
)

from pointlab.functions.geo import MILES_PER_KM, haversine, position
from pointlab.functions.grid import CELL, degree_cell
from pointlab.functions.times import SECONDS_PER_HOUR, calendar_day, seconds_between
from pointlab.operators.ordering import (
    with_previous_row,
    with_previous_row_in_slices,
    with_slices,
)
from pointlab.operators.proximity import distance_from_group_mean
from pointlab.workspace import checkpointed

TRACK_ORDER = ("reported_at", "report_id")
LAST_LOCATION_COLUMNS = ("report_id", "reported_at", "model", "latitude", "longitude")

# A range of less than a metre is rounding noise.
MIN_REPORTED_KM = 0.001


def filter_trackable(fixes: DataFrame) -> DataFrame:
    """Keep fixes that have both a device id and a timestamp."""
    return fixes.filter("device_id IS NOT NULL AND reported_at IS NOT NULL")


def deduplicate_reports(fixes: DataFrame, *columns: Column | str) -> DataFrame:
    """Drop exact duplicates, leaving one row per `report_id`. Only the selected columns are shuffled."""
    return fixes.select("report_id", *columns).distinct()


def count_fixes_and_devices(fixes: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return each group's `n_fixes` and exact distinct device count, `n_devices`."""
    per_device = (
        deduplicate_reports(fixes, "device_id", *groups)
        .groupBy(*groups, "device_id")
        .count()
    )
    return per_device.groupBy(*groups).agg(
        F.sum("count").alias("n_fixes"), count("device_id").alias("n_devices")
    )


def daily_density(
    fixes: DataFrame, *, cells_per_degree: int = 8, also_by: Sequence[str] = ()
) -> DataFrame:
    """Count `n_fixes` per `report_day` and cell, using the event time reported by the device."""
    timestamped = fixes.filter("reported_at IS NOT NULL")
    binned = deduplicate_reports(
        timestamped,
        *also_by,
        calendar_day("reported_at").alias("report_day"),
        *degree_cell(cells_per_degree),
    )
    return binned.groupBy(*also_by, "report_day", *CELL).agg(
        count("*").alias("n_fixes")
    )


def last_locations(fixes: DataFrame, *, also_by: Sequence[str] = ()) -> DataFrame:
    """Return each device's latest fix. Can be reapplied to its own output to merge incremental loads."""
    latest = max_by(struct(*LAST_LOCATION_COLUMNS), struct(*TRACK_ORDER)).alias(
        "latest"
    )
    return (
        filter_trackable(fixes)
        .groupBy(*also_by, "device_id")
        .agg(latest)
        .select(*also_by, "device_id", "latest.*")
    )


def compute_hop_distances(fixes: DataFrame) -> DataFrame:
    """Compute the great-circle distance between each device's consecutive fixes, in kilometres and miles."""
    track = filter_trackable(fixes).select(
        "device_id", *TRACK_ORDER, "longitude", "latitude"
    )
    hops = with_previous_row(track, ["device_id"], TRACK_ORDER).filter(
        "previous IS NOT NULL"
    )
    distances = hops.select(
        "report_id",
        "device_id",
        col("previous.report_id").alias("previous_report_id"),
        haversine(position("previous."), position()).alias("distance_km"),
    )
    return distances.withColumn("distance_miles", col("distance_km") * MILES_PER_KM)


def daily_travel(
    fixes: DataFrame, *, min_jump_km: float = 1.0, max_km_per_hour: float = 1000.0
) -> DataFrame:
    """Return `n_fixes`, `n_jumps` (implausibly fast hops) and `distance_km` (excluding jumps) per device and day."""
    day = calendar_day("reported_at").alias("report_day")
    track = filter_trackable(fixes).select(
        "device_id", day, *TRACK_ORDER, "longitude", "latitude"
    )
    hops = with_previous_row(
        track, ["device_id", "report_day"], TRACK_ORDER
    ).withColumns(
        {
            "km": haversine(position("previous."), position()),
            "hours": seconds_between("previous.reported_at", "reported_at").cast(
                "double"
            )
            / SECONDS_PER_HOUR,
        }
    )
    km = col("km")
    is_jump = (km > min_jump_km) & (km > col("hours") * max_km_per_hour)
    return hops.groupBy("device_id", "report_day").agg(
        count("*").alias("n_fixes"),
        count_if(is_jump).alias("n_jumps"),
        F.sum(when(~is_jump, km).otherwise(0.0)).alias("distance_km"),
    )


def home_ranges(fixes: DataFrame) -> DataFrame:
    """Return each device's mean position, with the root-mean-square and maximum distance from it."""
    track = checkpointed(
        deduplicate_reports(
            filter_trackable(fixes), "device_id", "longitude", "latitude"
        )
    )
    range_aggs = {
        "range_km": expr("sqrt(avg(distance_km * distance_km))"),
        "max_km": F.max("distance_km"),
    }
    return (
        distance_from_group_mean(track, "device_id")
        .groupBy("device_id")
        .agg(
            count("*").alias("n_fixes"),
            any_value("mean_longitude").alias("longitude"),
            any_value("mean_latitude").alias("latitude"),
            *(
                when(km >= MIN_REPORTED_KM, km).otherwise(0.0).alias(name)
                for name, km in range_aggs.items()
            ),
        )
    )


def cluster_transitions(
    fixes: DataFrame, add_label: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Count `label` changes between consecutive fixes, and the distinct devices involved, per label pair.

    Tracks are sliced before they are labelled, so that each fix is labelled only once.
    """
    track = filter_trackable(fixes).select(
        "device_id", *TRACK_ORDER, "longitude", "latitude"
    )
    sliced = with_slices(track, ["device_id"], TRACK_ORDER)
    labelled = (
        add_label(sliced).select(*sliced.columns, "label").drop("longitude", "latitude")
    )
    transitions = with_previous_row_in_slices(
        labelled, ["device_id"], TRACK_ORDER
    ).filter("previous.label != label")
    by_label_pair = transitions.groupBy(
        col("previous.label").alias("from_label"), col("label").alias("to_label")
    )
    return by_label_pair.agg(
        count("*").alias("n_moves"), count_distinct("device_id").alias("n_devices")
    )

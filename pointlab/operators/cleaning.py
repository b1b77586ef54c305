"""Cleaning rules that convert device status records to locations. All support batch and streaming input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, split, when

from pointlab.functions.geo import has_position, has_nonzero_coordinates
from pointlab.functions.text import empty_to_null, has_text
from pointlab.sources.device_logs import (
    LOCATION_SCHEMA,
    LOCATION_SOURCE_FIELDS,
    STATUS_SCHEMA,
)


def drop_blank_models(status: DataFrame) -> DataFrame:
    """Drop records whose model is null or blank. The remaining values are not trimmed."""
    return status.filter(has_text(col("model")))


def drop_missing_coordinates(status: DataFrame) -> DataFrame:
    """Drop records in which either coordinate is missing or zero. There is no range check."""
    return status.filter(has_nonzero_coordinates())


def project_location_fields(status: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select the `carry` columns, date, model and position. The device id is excluded from the location files."""
    return status.select(*carry, *LOCATION_SOURCE_FIELDS)


def split_model(status: DataFrame) -> DataFrame:
    """Split the untrimmed `model` at its first space into `manufacturer` and `model`.

    Without a space the model is null, and a leading space gives an empty manufacturer.
    """
    parts = split("model", " ", 2)
    return status.withColumns({"manufacturer": get(parts, 0), "model": get(parts, 1)})


def clean_locations(status: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Apply all cleaning rules and return the `carry` columns, then the location columns, of each valid record."""
    locations = split_model(
        project_location_fields(
            drop_missing_coordinates(drop_blank_models(status)), carry
        )
    )
    normalized = locations.withColumns(
        {name: empty_to_null(col(name)) for name in ("manufacturer", "model")}
    )
    return normalized.select(*carry, *LOCATION_SCHEMA.names)


def rejection_reason() -> Column:
    """Return the first reason that `clean_locations` would reject a parsed line, or null if it is valid."""
    return (
        when(col("n_fields") < len(STATUS_SCHEMA), "too_few_fields")
        .when(col("model").isNull() | ~has_text(col("model")), "blank_model")
        .when(~has_position(), "bad_coordinate")
        .when(~has_nonzero_coordinates(), "zero_coordinate")
    )

"""Helpers that keep query plans small and fast."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, inline, lit, struct


def pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Project expensive columns so that downstream filters and joins do not recompute them.

    Spark pushes a filter below a plain projection by inlining the column's whole expression once
    per reference. Filters on the output of a single-row generator are not pushed down.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def json_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal that is sent to the JVM in a single call and constant-folded during planning."""
    return from_json(lit(json.dumps(value)), data_type)


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to keep the expression shallow."""
    if mid := len(conditions) // 2:
        return any_of(conditions[:mid]) | any_of(conditions[mid:])
    return conditions[0] if conditions else lit(False)


def quoted_column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")

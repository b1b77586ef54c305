"""Numeric parsing and validation for string and double columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Possessive quantifiers keep matching linear on very long malformed fields.
DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above every other number."""
    return F.abs(value) < float("inf")


def to_number(text: Column) -> Column:
    """Parse a finite decimal string as a double, or return null. A plain cast would also accept `NaN` and `1d`."""
    value = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & is_finite(value), value)


def to_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer. Return null on invalid input or overflow."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))

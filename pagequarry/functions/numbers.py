"""Numeric validation and strict parsing that reject nulls, NaNs, infinities and malformed strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# A plain cast would also accept strings such as 'nan', '1d' and '0x1p3'.
_DECIMAL = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_INTEGER = r"\A *[+-]?[0-9]+ *\z"


def is_finite(value: Column) -> Column:
    """Check that the value is not null, NaN or infinite. Never returns null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return value.isNotNull() & (F.abs(value) < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregations ignore them."""
    return when(is_finite(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse a string as a finite double, allowing an exponent and surrounding spaces. Returns null if invalid."""
    return when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a string as an integer, allowing surrounding spaces. Returns null if invalid."""
    return when(text.rlike(_INTEGER), text.try_cast("int"))

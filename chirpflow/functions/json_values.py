"""Conversions of JSON leaf values, evaluated inside the JVM.

Tweet ids exceed 2^53, so integers are read as text and cast straight to a 64-bit
integer; they never pass through a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer literal or a string of digits, optionally negative.
INTEGER_TEXT = r"^-?[0-9]+\z"


def integer_from_text(text: Column) -> Column:
    """BIGINT of a JSON leaf read as text: an integer number or a digit string.

    Fractions, exponents, booleans, objects and values beyond 64 bits give null.
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


# VARIANT types that hold a JSON integer literal.
INTEGER_VARIANT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def integer_from_variant(value: Column) -> Column:
    """As :func:`integer_from_text`, for a VARIANT leaf.

    Only integer literals and digit strings qualify: a number written with a fraction
    or an exponent (even ``5.0``) does not, whatever its value.
    """
    kind = F.schema_of_variant(value)
    return (F.when(kind.isin(INTEGER_VARIANT_TYPES), F.try_variant_get(value, "$", "bigint"))
            .when(kind == F.lit("STRING"),
                  integer_from_text(F.try_variant_get(value, "$", "string"))))


def is_variant_string(value: Column) -> Column:
    """True when a VARIANT holds a JSON string (not a number, object or null)."""
    return F.schema_of_variant(value) == F.lit("STRING")


def is_variant_object(value: Column) -> Column:
    """True when a VARIANT holds a JSON object."""
    return F.schema_of_variant(value).startswith("OBJECT")


def ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp, exact to the millisecond."""
    return F.timestamp_millis(ms)

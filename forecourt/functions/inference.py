"""Infer column types from cell values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.numbers import (
    DECIMAL_PATTERN,
    BOOLEAN_PATTERN,
    INTEGER_PATTERN,
    is_finite,
)

# Each type's bitmask includes the bits of the types that widen to it. Any other combination falls back to string.
_TYPE_BITS = {
    "empty": 0,
    "long": 1,
    "double": 3,
    "boolean": 4,
    "timestamp": 8,
    "string": 16,
    "bigint": 33,
}
# A double represents every integer up to this value exactly.
_MAX_EXACT_DOUBLE_INT = 1 << 53


def infer_text_type(text: Column) -> Column:
    """Infer a type name from a string's format. Date strings are inferred as ``string``."""
    return (
        F.when(text.rlike(INTEGER_PATTERN), "long")
        .when(text.rlike(DECIMAL_PATTERN), "double")
        .when(text.rlike(BOOLEAN_PATTERN), "boolean")
        .otherwise("string")
    )


def lossless_type(type_name: Column, text: Column) -> Column:
    """Return ``type_name``, or a fallback type if casting would change the value.

    Integers too large to widen safely to double become ``bigint``. Numbers that overflow their type become ``string``.
    """
    long_value = text.try_cast("long")
    integer_type = F.when(
        long_value.between(-_MAX_EXACT_DOUBLE_INT, _MAX_EXACT_DOUBLE_INT), "long"
    ).when(long_value.isNotNull(), "bigint")
    return (
        F.when(type_name == "long", integer_type.otherwise("string"))
        .when((type_name == "double") & ~is_finite(text.try_cast("double")), "string")
        .otherwise(type_name)
    )


def common_type(type_name: Column) -> Column:
    """Aggregate type names to their least common type. Returns ``empty`` if no other type is present."""
    combined_mask = F.bit_or(
        F.coalesce(
            *(F.when(type_name == name, mask) for name, mask in _TYPE_BITS.items()),
            F.lit(0)
        )
    )
    return F.coalesce(
        *(F.when(combined_mask == mask, name) for name, mask in _TYPE_BITS.items()),
        F.lit("string")
    )

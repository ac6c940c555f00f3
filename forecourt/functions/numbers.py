"""Parse numbers and booleans from strings.

Spark's casts also accept surrounding whitespace and values like ``NaN``, ``1d`` and ``yes``, so the format is
validated first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"


def is_finite(value: Column) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def decimal_number(text: Column) -> Column:
    """Parse a string as a finite double. Invalid input yields null."""
    parsed = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(parsed), parsed)


def whole_number(text: Column, data_type: str = "int") -> Column:
    """Parse a string as an integer. Invalid input yields null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def flag(text: Column) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive) as a boolean. Any other input yields null."""
    return F.when(text.rlike(BOOLEAN_PATTERN), text.try_cast("boolean"))

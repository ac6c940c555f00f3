"""String normalization and matching."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_CHARS = r" \t\r\n\xA0"


def tidy(text: Column | str) -> Column:
    """Collapse runs of spaces, tabs, line breaks and non-breaking spaces to one space and trim. Null if empty."""
    return F.nullif(
        F.trim(F.regexp_replace(text, f"[{_WHITESPACE_CHARS}]+", " ")), F.lit("")
    )


def blank_to_null(text: Column) -> Column:
    """Convert blank strings to null. Produces the same nulls as :func:`tidy` but is much cheaper."""
    return F.when(text.rlike(f"[^{_WHITESPACE_CHARS}]"), text)


def fold(text: Column | str) -> Column:
    """Lowercase a string and normalize its whitespace for comparison."""
    return F.lower(tidy(text))


def ends_with_any(text: Column, suffixes: Iterable[str]) -> Column:
    """Check whether the string ends with any of the suffixes (literal, case-sensitive match)."""
    return reduce(
        operator.or_, (text.endswith(suffix) for suffix in suffixes), F.lit(False)
    )


def contains_any(text: Column, tokens: Iterable[str]) -> Column:
    """Check whether the string contains any of the tokens (literal, case-sensitive match)."""
    return reduce(
        operator.or_, (text.contains(token) for token in tokens), F.lit(False)
    )

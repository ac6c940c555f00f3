"""Build request URLs and classify links."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.text import contains_any, ends_with_any

# File extensions of the price tables.
TABLE_SUFFIXES = (".csv", ".xlsx")


def file_kind(url: Column) -> Column:
    """Return ``csv`` or ``xlsx`` based on the URL's exact suffix, or null if neither matches."""
    return F.when(url.endswith(".csv"), "csv").when(url.endswith(".xlsx"), "xlsx")


def is_table_link(url: Column, tokens: Iterable[str] | None = None) -> Column:
    """Check whether the URL points to a CSV or XLSX file and, if ``tokens`` is given, contains one of them."""
    is_table = ends_with_any(url, TABLE_SUFFIXES)
    return is_table if tokens is None else is_table & contains_any(url, tokens)


def encode_parameter(text: Column | str) -> Column:
    """Percent-encode everything except letters, digits and ``_.-~``. Spaces become ``+``."""
    # Spark uses HTML form encoding, which differs from RFC 3986 for "*" and "~".
    encoded = F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def encode_segment(text: Column | str) -> Column:
    """Percent-encode a path segment. Same as :func:`encode_parameter`, except that spaces become ``%20``."""
    return F.replace(encode_parameter(text), F.lit("+"), F.lit("%20"))


def url_with_segment(base_url: str, segment: Column | str) -> Column:
    return F.concat(F.lit(base_url), encode_segment(segment))


def url_with_parameters(base_url: str, parameters: Mapping[str, Column]) -> Column:
    """Append query parameters to ``base_url`` in order. Returns null if any value is null."""
    parts = [F.lit(base_url)]
    separator = "&" if "?" in base_url else "?"
    for name, value in parameters.items():
        parts += [F.lit(f"{separator}{name}="), encode_parameter(value)]
        separator = "&"
    return F.concat(*parts)


def asset_path(key: Column | str, folder: str, suffix: str = ".jpg") -> Column:
    """Build the storage path of the image for ``key``. The path is a table key, so it needs no escaping."""
    return F.concat(F.lit(folder.rstrip("/") + "/"), key, F.lit(suffix))


def escape_file_name(text: Column) -> Column:
    """Percent-encode path separators and ``%`` in a file name to prevent path traversal."""
    for character in "%/\\":
        text = F.replace(text, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return text

"""Extract links from fetched portal pages."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.markup import anchor_hrefs
from forecourt.functions.urls import is_table_link
from forecourt.sources.tables import filter_successful

# Literal URL substrings that identify the periods to load.
NARROW_PERIOD_TOKENS = ("m24.", "mar25.")
WIDE_PERIOD_TOKENS = ("24.", "25.")


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return ``(page_id, url, link_pos, href)`` for each link on a successfully fetched page.

    ``link_pos`` is the link's zero-based position in document order.
    """
    return filter_successful(pages).select(
        "page_id", "url", F.posexplode(anchor_hrefs("html")).alias("link_pos", "href")
    )


def extract_download_links(
    pages: DataFrame, tokens: Iterable[str] | None = None
) -> DataFrame:
    """Return links to CSV and XLSX files, optionally filtered to URLs that contain one of ``tokens``."""
    return extract_page_links(pages).filter(is_table_link(F.col("href"), tokens))

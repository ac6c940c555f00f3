"""Schema and loaders for the archive of published price files linked from portal pages."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import decimal_number, flag, whole_number
from forecourt.functions.times import parse_file_time
from forecourt.functions.urls import is_table_link
from forecourt.operators.bulk import join_without_payload_shuffle
from forecourt.operators.frames import preview
from forecourt.operators.skew import repeat_rows
from forecourt.operators.wide import OTHER_CELLS_COLUMN, WideTable
from forecourt.session import run_concurrently
from forecourt.sources import sheets
from forecourt.sources.pages import extract_download_links
from forecourt.sources.sheets import Field
from forecourt.sources.tables import read_table
from forecourt.sources.workbooks import BOOLEAN, TEXT, WHOLE
from forecourt.workspace import materialize, write_parquet

log = logging.getLogger(__name__)

# Maps source file headers to target column names and types.
PRICE_FIELDS = (
    Field("ServiceStationName", "station_name", workbook_kinds=TEXT + WHOLE),
    Field("Address", "address", workbook_kinds=TEXT + WHOLE),
    Field("Suburb", "suburb", workbook_kinds=TEXT + WHOLE),
    Field("Postcode", "postcode", workbook_kinds=TEXT + WHOLE),
    Field("Brand", "brand", workbook_kinds=TEXT + WHOLE),
    Field("FuelCode", "fuel_code", workbook_kinds=TEXT + WHOLE),
    Field("PriceUpdatedDate", "updated_at", parse_file_time),
    Field("Price", "price", decimal_number),
)
EXTRA_FIELDS = (
    Field("FuelType", "fuel_type", workbook_kinds=TEXT + WHOLE),
    Field("Verified", "verified", flag, workbook_kinds=BOOLEAN),
    Field("Pumps", "pumps", whole_number),
    Field("Notes", "notes", workbook_kinds=TEXT + WHOLE),
)
PRICE_HEADERS = [field.header for field in PRICE_FIELDS]
PRICE_COLUMNS = [field.name for field in PRICE_FIELDS]


def parse_price_rows(files: DataFrame, keep: Sequence[str] = ("url",)) -> DataFrame:
    """Parse the data rows of downloaded files into typed price columns. Strings are not trimmed or case-folded."""
    return sheets.filter_data_rows(sheets.read_fields(files, PRICE_FIELDS)).select(
        *keep, *PRICE_COLUMNS
    )


def read_archive_rows(
    spark: SparkSession, data_dir: str, keep: Sequence[str]
) -> DataFrame:
    """Read prices from all readable files, linked or not. ``keep`` accepts ``url``, ``fetched_at`` and ``row_no``."""
    return parse_price_rows(read_table(spark, data_dir, "price_files"), keep)


def typed_price_columns() -> list[Column]:
    """Return expressions that parse string columns with the source headers into typed price columns."""
    return [field.typed(F.col(field.header)) for field in PRICE_FIELDS]


def build_link_manifest(pages: DataFrame, tokens: Iterable[str] | None) -> DataFrame:
    """Return ``(url, listings, first_link)`` for each distinct download URL matching ``tokens``."""
    links = extract_download_links(pages, tokens).groupBy(F.col("href").alias("url"))
    return links.agg(
        F.count("*").alias("listings"),
        F.min(F.struct("page_id", "link_pos")).alias("first_link"),
    )


def filter_linked_downloads(
    files: DataFrame, manifest: DataFrame, tokens: Iterable[str] | None
) -> DataFrame:
    """Return ``(url, status, content, listings)`` for each download in the manifest, without shuffling content."""
    candidates = files.filter(is_table_link(F.col("url"), tokens)).select(
        "url", "status", "content"
    )
    return join_without_payload_shuffle(
        candidates, manifest.select("url", "listings"), "url"
    )


def repeat_rows_per_link(
    decoded: DataFrame, max_listings: int | None = None
) -> DataFrame:
    """Repeat each data row once per link to its file."""
    return repeat_rows(
        sheets.filter_data_rows(decoded), "listings", ["url", "row_no"], max_listings
    )


def build_linked_rows(cells: DataFrame, max_listings: int | None = None) -> DataFrame:
    """Return the standard string columns and ``other_cells`` for each link and data row of :class:`LinkedFiles`.

    A workbook cell of the wrong type, such as a boolean brand, is null in its column and preserved in the map.
    """
    return repeat_rows_per_link(cells, max_listings).select(
        *PRICE_HEADERS, OTHER_CELLS_COLUMN
    )


def restore_invalid_cells(prices: WideTable) -> WideTable:
    """Restore workbook cells of the wrong type to their columns, for exports that preserve every raw value."""
    restored_columns = {
        header: F.coalesce(header, F.try_element_at(OTHER_CELLS_COLUMN, F.lit(header)))
        for header in PRICE_HEADERS
    }
    return WideTable(prices.rows.withColumns(restored_columns), prices.header)


@dataclass(frozen=True)
class LinkedFiles:
    """The files referenced by a set of download links, each decoded and persisted once regardless of link count.

    ``cells`` has a string column for each standard header, which allows column pruning downstream, and an
    ``other_cells`` map for the remaining cells, whose headers are unknown until all files have been read.
    """

    manifest: DataFrame
    cells: DataFrame
    link_count: int
    most_listings: int

    @classmethod
    def load(
        cls,
        pages: DataFrame,
        files: DataFrame,
        tokens: Iterable[str] | None,
        path: str | None = None,
    ) -> "LinkedFiles":
        """Select the links in ``pages`` matching ``tokens``, log the count, and decode their files to ``path``."""
        manifest = materialize(build_link_manifest(pages, tokens), "manifest")

        def count_links() -> tuple[int, int]:
            link_count, max_listings = (
                manifest.agg(F.sum("listings"), F.max("listings")).fillna(0).first()
            )
            log.info("%d download links found", link_count)
            return link_count, max_listings

        def decode_files() -> DataFrame:
            string_fields = [
                field._replace(name=field.header, parse=None) for field in PRICE_FIELDS
            ]
            cells = sheets.read_fields(
                filter_linked_downloads(files, manifest, tokens), string_fields
            ).select(
                *(
                    "url",
                    "listings",
                    "row_no",
                    "outcome",
                    "problem",
                    *PRICE_HEADERS,
                    OTHER_CELLS_COLUMN,
                ),
                F.expr("if(row_no = 0, names, NULL) AS names"),
            )
            return write_parquet(cells, path) if path else materialize(cells, "cells")

        counts, cells = run_concurrently(pages.sparkSession, count_links, decode_files)
        return cls(manifest, cells, *counts)

    def prices(self) -> DataFrame:
        """Return ``url`` and the typed price columns for each link and data row."""
        return repeat_rows_per_link(self.cells, self.most_listings).select(
            "url", *typed_price_columns()
        )

    def table(self) -> WideTable:
        """Union the files by column name, ordering columns by their first appearance in link order.

        Falls back to the standard headers if there are no files.
        """
        files = (
            sheets.filter_file_rows(self.cells)
            .select("url", "names")
            .join(self.manifest, "url")
        )
        header = sheets.get_union_header(files, "first_link") or PRICE_HEADERS
        return WideTable(build_linked_rows(self.cells, self.most_listings), header)

    def first_rows(self, count: int) -> DataFrame:
        """Return the first ``count`` data rows in link order, as strings."""
        candidates = self.cells.filter(F.col("row_no").between(1, count)).join(
            self.manifest, "url"
        )
        return preview(candidates, ["first_link", "row_no"], count).select(
            *PRICE_HEADERS
        )

    def failures(self) -> DataFrame:
        """Return ``(url, listings, problem)`` for each linked URL that failed to load."""
        outcomes = self.manifest.join(
            sheets.filter_file_rows(self.cells).select("url", "outcome", "problem"),
            "url",
            "left",
        )
        failed = outcomes.filter("outcome IS DISTINCT FROM 'loaded'")
        return failed.selectExpr(
            "url", "listings", "coalesce(problem, 'never downloaded') AS problem"
        )

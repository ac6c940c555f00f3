"""Consolidate the published CSV and XLSX files into one price table."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.inference import common_type
from forecourt.functions.urls import TABLE_SUFFIXES
from forecourt.operators.bulk import join_without_payload_shuffle
from forecourt.operators.frames import preview, union_by_name
from forecourt.operators.ranking import top_k
from forecourt.operators.skew import skew_aware_join
from forecourt.operators.wide import expand_map_to_columns
from forecourt.session import run_concurrently
from forecourt.sources import sheets
from forecourt.sources.archive import (
    EXTRA_FIELDS,
    PRICE_COLUMNS,
    PRICE_FIELDS,
    PRICE_HEADERS,
    LinkedFiles,
    build_link_manifest,
    filter_linked_downloads,
    build_linked_rows,
    repeat_rows_per_link,
    parse_price_rows,
    read_archive_rows,
    typed_price_columns,
)
from forecourt.sources.feed import read_feed
from forecourt.sources.landing import land_files, read_folder
from forecourt.sources.pages import (
    NARROW_PERIOD_TOKENS,
    WIDE_PERIOD_TOKENS,
    extract_download_links,
)
from forecourt.sources.stations import parse_displayed_prices
from forecourt.sources.tables import read_table, filter_successful
from forecourt.sources.tsv import write_wide_tsv
from forecourt.workspace import resolve_output_folder, materialize, write_parquet

log = logging.getLogger(__name__)


def load_linked_files(
    spark: SparkSession,
    data_dir: str,
    tokens: Iterable[str] | None,
    path: str | None = None,
) -> LinkedFiles:
    pages = read_table(spark, data_dir, "index_pages")
    files = read_table(spark, data_dir, "price_files")
    return LinkedFiles.load(pages, files, tokens, path)


def price_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokens: Iterable[str] = NARROW_PERIOD_TOKENS,
) -> DataFrame:
    """Build one typed, long-format price table from the files linked on the portal pages.

    A file linked twice is loaded twice. All cells are written to ``all_columns``, with non-standard columns in the
    ``other_cells`` map. Links that could not be loaded are written to ``unloaded_links`` with the reason.
    """
    folder = resolve_output_folder(spark, output_dir, "price-history")
    linked_files = load_linked_files(spark, data_dir, tokens)
    run_concurrently(
        spark,
        lambda: write_parquet(
            build_linked_rows(linked_files.cells, linked_files.most_listings),
            f"{folder}/all_columns",
        ),
        lambda: write_parquet(linked_files.failures(), f"{folder}/unloaded_links"),
    )
    return linked_files.prices()


def scan_manifest(
    spark: SparkSession, data_dir: str, tokens: Iterable[str] | None = None
) -> DataFrame:
    """Load every column of the linked files, inferring for each a type that fits all of its values."""
    manifest = materialize(
        build_link_manifest(read_table(spark, data_dir, "index_pages"), tokens),
        "manifest",
    )
    decoded = _stage_sheets(
        filter_linked_downloads(
            read_table(spark, data_dir, "price_files"), manifest, tokens
        )
    )
    header = sheets.get_union_header(
        sheets.filter_file_rows(decoded).join(manifest, "url"), "first_link"
    )
    return expand_map_to_columns(
        repeat_rows_per_link(decoded),
        _resolve_column_types(decoded, header),
        reserved=PRICE_HEADERS,
    )


def unite_supplied_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the manually maintained sheets in ``supplied_files`` losslessly, including duplicate and unnamed columns.

    Each column gets a type that fits all of its values. Files that yield no table are listed in ``unreadable_files``.
    """
    decoded = _stage_sheets(
        read_table(spark, data_dir, "supplied_files").drop("fetched_at")
    )
    folder = resolve_output_folder(spark, output_dir, "supplied-files")
    write_parquet(sheets.get_failed_files(decoded), f"{folder}/unreadable_files")
    column_types = _resolve_column_types(
        decoded, sheets.get_union_header(sheets.filter_file_rows(decoded))
    )
    return expand_map_to_columns(
        sheets.filter_data_rows(decoded),
        column_types,
        ["url", "row_no"],
        reserved=PRICE_HEADERS,
    )


def _stage_sheets(files: DataFrame) -> DataFrame:
    return materialize(sheets.read_fields(files, []).drop("header", "places"), "sheets")


def _resolve_column_types(decoded: DataFrame, header: list[str]) -> dict[str, str]:
    return dict.fromkeys(
        header or PRICE_HEADERS, "string"
    ) | sheets.infer_lossless_types(decoded)


def consolidate_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokens: Iterable[str] = WIDE_PERIOD_TOKENS,
) -> DataFrame:
    """Export all linked 2024 and 2025 files to the tab-separated ``final.csv`` and return the prices read back from it.

    The export keeps every column under its published header and overwrites any previous one. Its first rows are logged.
    """
    folder = resolve_output_folder(spark, output_dir, "consolidated")
    linked_files = load_linked_files(spark, data_dir, tokens)
    export, preview_rows = run_concurrently(
        spark,
        lambda: write_wide_tsv(linked_files.table(), f"{folder}/final.csv"),
        linked_files.first_rows(5).collect,
    )
    log.info(
        "The first rows of the linked files:\n%s", "\n".join(map(str, preview_rows))
    )
    return export.rows.select(*typed_price_columns())


def preview_prices(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    tokens: Iterable[str] = WIDE_PERIOD_TOKENS,
) -> DataFrame:
    """Return the first rows of the consolidated price table, ordered by page, link position and row number.

    The first few linked files nearly always contain enough rows. All linked files are decoded only as a fallback.
    """
    link_order = ["page_id", "link_pos"]
    row_order = [*link_order, "row_no"]
    links = extract_download_links(
        read_table(spark, data_dir, "index_pages"), tokens
    ).selectExpr(*link_order, "href AS url")

    def read_first_rows(selected_links: DataFrame) -> DataFrame:
        selected_links = materialize(selected_links, "links")
        files = join_without_payload_shuffle(
            read_table(spark, data_dir, "price_files"),
            selected_links.select("url").distinct(),
            "url",
        )
        candidates = (
            parse_price_rows(files, keep=["url", "row_no"])
            .filter(F.col("row_no") <= count)
            .join(selected_links, "url")
        )
        return preview(candidates.select(*row_order, *PRICE_COLUMNS), row_order, count)

    rows = materialize(
        read_first_rows(preview(links, link_order, 4 * count)), "preview"
    )
    if rows.count() == count:
        return preview(rows, row_order, count)
    # Each link to a non-empty file adds at least one row, so the first `count` links per URL are enough.
    return read_first_rows(top_k(links, ["url"], link_order, count, "listing"))


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type per file and across all files to expose schema drift."""
    decoded = sheets.decode_files(
        read_table(spark, data_dir, "price_files").drop("fetched_at")
    )
    file_columns = materialize(sheets.infer_column_types(decoded), "file-columns")
    return skew_aware_join(
        file_columns, _merge_column_types(file_columns), "column_name"
    )


def _merge_column_types(file_columns: DataFrame) -> DataFrame:
    return file_columns.groupBy("column_name").agg(
        common_type(F.col("file_type")).alias("union_type")
    )


def scan_folder(
    spark: SparkSession,
    folder: str,
    unreadable_path: str,
    suffixes: Sequence[str] = TABLE_SUFFIXES,
) -> DataFrame:
    """Read a folder of price files into one typed table with ``url``, ``row_no`` and the known extra columns.

    Columns are resolved by header name in each file. Files that yield no table are listed at ``unreadable_path``.
    """
    fields = PRICE_FIELDS + EXTRA_FIELDS
    decoded = sheets.read_fields(read_folder(spark, folder, suffixes), fields)
    rows = materialize(
        decoded.select(
            "url", "row_no", "outcome", "problem", *(field.name for field in fields)
        )
    )
    write_parquet(sheets.get_failed_files(rows), unreadable_path)
    return sheets.filter_data_rows(rows).drop("outcome", "problem")


def scan_csv_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the downloaded CSV files to a landing folder and read them into one typed table. Headers may differ."""
    return _land_and_scan(spark, data_dir, output_dir, ".csv").drop("row_no")


def scan_workbook_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the downloaded workbooks to a landing folder and read the first sheet of each into one typed table."""
    return _land_and_scan(spark, data_dir, output_dir, ".xlsx")


def _land_and_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None, suffix: str
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir, "landing")
    downloads = filter_successful(read_table(spark, data_dir, "price_files"))
    land_files(downloads.filter(F.col("url").endswith(suffix)), f"{folder}/landed")
    return scan_folder(
        spark, f"{folder}/landed", f"{folder}/unreadable_files", [suffix]
    )


def all_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the prices from the feed, archive files and station service. Columns that a source lacks are null."""
    sources = {
        "feed": read_feed(spark, data_dir).replace(float("nan"), None, ["price"]),
        "archive": read_archive_rows(spark, data_dir, keep=["url", "fetched_at"]),
        "display": parse_displayed_prices(
            read_table(spark, data_dir, "station_responses")
        ).drop("price_pos"),
    }
    return union_by_name(
        [df.select(F.lit(name).alias("source"), "*") for name, df in sources.items()]
    ).select(
        "source",
        *PRICE_COLUMNS,
        "report_id",
        "received_at",
        "url",
        "fetched_at",
        "response_id",
        "station_code",
    )

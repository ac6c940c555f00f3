"""Extract and analyze the links on the portal pages."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.markup import anchor_hrefs
from forecourt.functions.urls import file_kind, is_table_link
from forecourt.operators.graph import multi_source_bfs
from forecourt.operators.skew import skew_aware_join
from forecourt.sources.pages import (
    NARROW_PERIOD_TOKENS,
    WIDE_PERIOD_TOKENS,
    extract_download_links,
    extract_page_links,
)
from forecourt.sources.tables import read_table, is_successful_fetch, filter_successful
from forecourt.workspace import materialize

START_PAGE_SUFFIX = "/catalog"


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every link on the fetched pages, with its file type and the period filters it matches."""
    href = F.col("href")
    return extract_page_links(read_table(spark, data_dir, "index_pages")).select(
        "page_id",
        "link_pos",
        "href",
        file_kind(href).alias("file_kind"),
        is_table_link(href, NARROW_PERIOD_TOKENS).alias("narrow_match"),
        is_table_link(href, WIDE_PERIOD_TOKENS).alias("wide_match"),
    )


def filter_links(
    spark: SparkSession, data_dir: str, tokens: Iterable[str] = NARROW_PERIOD_TOKENS
) -> DataFrame:
    """List the download links that match the period ``tokens``, including duplicates."""
    return extract_download_links(
        read_table(spark, data_dir, "index_pages"), tokens
    ).select("page_id", "link_pos", "href")


def count_links(
    spark: SparkSession, data_dir: str, tokens: Iterable[str] = NARROW_PERIOD_TOKENS
) -> DataFrame:
    """Count each page's links, download links and dead links (download links with no successful download)."""
    pages = read_table(spark, data_dir, "index_pages")
    page_hrefs = pages.select(
        "page_id",
        "url",
        anchor_hrefs(F.when(is_successful_fetch(), F.col("html"))).alias("hrefs"),
    )
    download_links = page_hrefs.select(
        "page_id",
        "url",
        F.coalesce(F.array_size("hrefs"), F.lit(0)).cast("long").alias("link_count"),
        F.filter("hrefs", lambda href: is_table_link(href, tokens)).alias("href"),
    ).withColumn("href", F.explode_outer("href"))
    downloaded_urls = filter_successful(
        read_table(spark, data_dir, "price_files")
    ).selectExpr("url AS href", "true AS alive")
    return (
        skew_aware_join(download_links, downloaded_urls, "href")
        .groupBy("page_id", "url", "link_count")
        .agg(
            F.count("href").alias("download_count"),
            (F.count("href") - F.count("alive")).alias("dead_count"),
        )
    )


def crawl_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of hops from the nearest portal start page to each page, or null if it is unreachable.

    A link is followed only if it exactly matches the URL of a successfully fetched page.
    """
    page_responses = read_table(spark, data_dir, "index_pages")
    pages = filter_successful(page_responses).selectExpr("url AS node").distinct()
    links = (
        extract_page_links(page_responses)
        .selectExpr("url AS node", "href AS target")
        .filter("node != target")
        .distinct()
    )
    edges = materialize(
        skew_aware_join(links, pages.toDF("target"), "target", "left_semi"), "links"
    )
    depths = multi_source_bfs(
        pages.filter(F.col("node").endswith(START_PAGE_SUFFIX)), edges
    )
    return pages.join(depths, "node", "left").toDF("url", "hops", "start_url")

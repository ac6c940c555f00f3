"""Extract the main text of web pages by removing each site's template.

The first pass hashes every element's subtree and counts the hashes per host. The second removes subtrees that recur
on many of a host's pages. Counting shuffles only hashes, and a host's template holds just a few pages' worth of them.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.page_tree import RECURRING, SITE_WIDE, PageTree, extract_article_text
from forecourt.llm.tasks import Columns, map_chunks, working_tables
from forecourt.operators.skew import skew_aware_join
from forecourt.workspace import materialize

_SITE_WIDE_MIN_PAGES = 5
_SITE_WIDE_MIN_FRACTION = 0.8


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL without user info or port, or null if it has no host."""
    return F.lower(
        F.get(
            F.regexp_extract_all(
                url, F.lit(r"^\s*(?:\w+:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)")
            ),
            0,
        )
    )


def find_site_templates(
    pages: DataFrame, min_pages: int = 3, min_fraction: float = 0.2
) -> DataFrame:
    """Find subtrees that occur on at least ``min_pages`` and ``min_fraction`` of a host's ``pages (url, html)``.

    Pages with the same text and structure are deduplicated. Pages without a host or without text are skipped.

    Returns:
        ``host`` and ``template``, a map from subtree hash to ``SITE_WIDE`` or ``RECURRING``. Its size is bounded by
        the host's average number of subtrees per page divided by ``min_fraction``.
    """
    with working_tables(pages.sparkSession) as scope:
        pages_with_host = pages.select(
            extract_host("url").alias("host"), _valid_utf8_html()
        )
        page_hashes = map_chunks(
            pages_with_host, _extract_subtrees, "host string, subtrees array<bigint>"
        )
        page_hashes = materialize(
            page_hashes.filter("host IS NOT NULL AND size(subtrees) > 0").distinct(),
            "subtrees",
        )
        host_counts = materialize(
            page_hashes.groupBy("host").agg(F.count("*").alias("host_pages")), "hosts"
        )
        subtree_counts = (
            page_hashes.select("host", F.explode("subtrees").alias("subtree"))
            .groupBy("host", "subtree")
            .count()
        )
        subtree_counts = skew_aware_join(
            materialize(
                subtree_counts.filter(F.col("count") >= min_pages), "recurring"
            ),
            host_counts,
            "host",
        )
        page_fraction = F.col("count") / F.col("host_pages")
        is_site_wide = (F.col("count") >= _SITE_WIDE_MIN_PAGES) & (
            page_fraction >= _SITE_WIDE_MIN_FRACTION
        )
        entry = F.struct(
            "subtree", F.when(is_site_wide, SITE_WIDE).otherwise(RECURRING)
        )
        template = F.map_from_entries(F.collect_list(entry)).alias("template")
        return scope.keep(
            subtree_counts.filter(page_fraction >= min_fraction)
            .groupBy("host")
            .agg(template),
            "templates",
        )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract the article text from ``pages (page_id, url, html)``, removing the template, boilerplate and markup.

    Character references are decoded, whitespace is collapsed, and blocks are joined with single spaces in page order.
    Null HTML or a page without an article produces an empty string. A page without a host is cleaned based on its
    markup alone. Duplicate rows are preserved, and other columns are ignored.

    Args:
        templates: output of :func:`find_site_templates`. Computed from ``pages`` by default.

    Returns:
        ``page_id``, ``url``, ``text`` and ``template_chars``, the number of template characters removed.
    """
    templates = find_site_templates(pages) if templates is None else templates
    pages_with_host = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        _valid_utf8_html(),
        extract_host("url").alias("host"),
    )
    schema = "page_id bigint, url string, text string, template_chars bigint"
    return map_chunks(
        skew_aware_join(pages_with_host, templates, "host"), _extract_articles, schema
    )


def _valid_utf8_html() -> Column:
    return F.make_valid_utf8("html").alias("html")


def _extract_subtrees(piece: pa.RecordBatch) -> Columns:
    subtrees = [
        sorted(PageTree(html).subtree_hashes()) for html in piece["html"].to_pylist()
    ]
    return {"host": piece["host"], "subtrees": subtrees}


def _extract_articles(piece: pa.RecordBatch) -> Columns:
    hosts = piece["host"].to_pylist()
    row_by_host = {host: row for row, host in enumerate(hosts)}
    templates = {
        host: dict(piece["template"][row].as_py() or ())
        for host, row in row_by_host.items()
    }
    extracted = [
        extract_article_text(PageTree(html), templates[host])
        for host, html in zip(hosts, piece["html"].to_pylist())
    ]
    texts, template_chars = zip(*extracted)
    return {
        "page_id": piece["page_id"],
        "url": piece["url"],
        "text": texts,
        "template_chars": template_chars,
    }

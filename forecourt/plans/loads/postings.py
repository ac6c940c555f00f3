"""The postings table: one price per station, fuel and timestamp, partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.times import month_start
from forecourt.session import run_concurrently
from forecourt.sources.archive import read_archive_rows
from forecourt.sources.feed import POSTING_KEY, read_feed, filter_valid_reports
from forecourt.sources.store import TableStore
from forecourt.workspace import resolve_output_folder, materialize


def init_postings(store: TableStore, reports: DataFrame) -> None:
    """Create ``postings`` from the feed if it does not exist, taking each price from the highest ``report_id``."""
    if store.has("postings"):
        return
    latest_prices = (
        filter_valid_reports(reports)
        .groupBy(*POSTING_KEY)
        .agg(F.max_by("price", "report_id").alias("price"))
    )
    postings = latest_prices.selectExpr(
        "*", "price AS feed_price", "CAST(NULL AS timestamp_ntz) AS fetched_at"
    )
    with store.commit() as commit:
        commit.replace_partitions("postings", postings, month_start("updated_at"))


def merge_postings(store: TableStore, archive_rows: DataFrame) -> None:
    """Upsert archive rows with their file's ``fetched_at``, rewriting only the affected month partitions.

    The latest download takes precedence, with ties broken by highest price. Its ``fetched_at`` is stored, so merges
    are idempotent and order-independent. ``archive_rows`` is scanned twice and should be materialized.
    """
    updates = filter_valid_reports(archive_rows).select(
        *POSTING_KEY, "price", "fetched_at"
    )
    affected_months = [
        row[0] for row in updates.select(month_start("updated_at")).distinct().collect()
    ]
    candidates = store.read("postings", partitions=affected_months).unionByName(
        updates, allowMissingColumns=True
    )
    merged = candidates.groupBy(*POSTING_KEY).agg(
        F.max(F.struct("fetched_at", "price")).alias("winner"),
        F.max("feed_price").alias("feed_price"),
    )
    with store.commit() as commit:
        postings = merged.select(
            *POSTING_KEY, "winner.price", "feed_price", "winner.fetched_at"
        )
        commit.replace_partitions("postings", postings, month_start("updated_at"))


def merge_archive_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert prices from the archive files, including corrections, into the table built from the feed.

    ``action`` is ``inserted``, ``updated`` or ``confirmed`` for postings in the archive, and ``kept`` otherwise.
    """
    store = TableStore(spark, resolve_output_folder(spark, output_dir, "postings"))
    decoded_rows = read_archive_rows(spark, data_dir, keep=["fetched_at"])
    archive_rows, _ = run_concurrently(
        spark,
        lambda: materialize(
            decoded_rows.select(*POSTING_KEY, "price", "fetched_at"), "archive-rows"
        ),
        lambda: init_postings(store, read_feed(spark, data_dir)),
    )
    merge_postings(store, archive_rows)
    action = (
        F.when(F.col("feed_price").isNull(), "inserted")
        .when(F.col("fetched_at").isNull(), "kept")
        .when(F.col("price") == F.col("feed_price"), "confirmed")
        .otherwise("updated")
    )
    return store.read("postings").select(
        *POSTING_KEY, "price", "feed_price", action.alias("action")
    )

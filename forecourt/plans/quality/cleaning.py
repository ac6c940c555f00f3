"""Normalise, deduplicate and impute price data."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import blank_to_null, tidy
from forecourt.functions.times import hours_interval
from forecourt.operators.frames import filter_not_null
from forecourt.operators.quantiles import exact_quantiles
from forecourt.operators.ranking import latest_per_key
from forecourt.operators.skew import skew_aware_join
from forecourt.operators.timeline import Timeline
from forecourt.session import run_concurrently
from forecourt.sources.archive import PRICE_COLUMNS, read_archive_rows
from forecourt.sources.feed import (
    POSTING_KEY,
    SERIES_KEY,
    deduplicate_reports,
    has_plausible_price,
    has_required_keys,
    read_feed,
    rejection_reason,
    filter_valid_reports,
)
from forecourt.workspace import resolve_output_folder, materialize, write_parquet

log = logging.getLogger(__name__)

RECENT_PRICE_HOURS = 168

_STATION_COLUMNS = ["station_name", "address", "suburb", "postcode", "brand"]


class CleanedFeed(NamedTuple):
    """The persisted clean table, with kept, rejected and duplicate counts that sum to the input row count."""

    table: DataFrame
    kept: int
    rejected: int
    duplicates: int


def clean_feed(reports: DataFrame, folder: str) -> CleanedFeed:
    """Write normalised, deduplicated valid reports to ``clean``, and rejected reports unchanged to ``quarantine``.

    Deduplication keeps the highest ``report_id`` per station, address, fuel and timestamp, after normalisation.
    """
    normalised_columns = {name: tidy(name) for name in [*_STATION_COLUMNS, "fuel_code"]}
    normalised_columns.update(
        {name: F.upper(normalised_columns[name]) for name in ("suburb", "fuel_code")}
    )
    # Validation only needs blank keys set to null, so full string normalisation runs once, on valid rows only.
    key_columns = {name: blank_to_null(F.col(name)) for name in SERIES_KEY}
    candidates = reports.withColumn("original", F.struct("*")).withColumns(key_columns)
    valid = (
        filter_valid_reports(candidates)
        .withColumns(normalised_columns)
        .select("report_id", *PRICE_COLUMNS)
    )
    deduplicated = latest_per_key(valid, [*POSTING_KEY, "address"], ["report_id"])
    rejected = candidates.select(
        "original.*", rejection_reason().alias("reason")
    ).filter("reason IS NOT NULL")
    clean_df, rejected_count, total_count = run_concurrently(
        reports.sparkSession,
        lambda: write_parquet(deduplicated, f"{folder}/clean"),
        lambda: write_parquet(rejected, f"{folder}/quarantine").count(),
        reports.count,
    )
    clean_count = clean_df.count()
    return CleanedFeed(
        clean_df,
        clean_count,
        rejected_count,
        total_count - clean_count - rejected_count,
    )


def clean_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalise, validate and deduplicate the price feed, quarantining invalid rows with a rejection reason."""
    cleaned = clean_feed(
        read_feed(spark, data_dir),
        resolve_output_folder(spark, output_dir, "clean-prices"),
    )
    log.info(
        "%d reports kept, %d rejected, %d duplicates",
        cleaned.kept,
        cleaned.rejected,
        cleaned.duplicates,
    )
    return cleaned.table


def _with_daily_median(
    df: DataFrame, prices: DataFrame, key_source: DataFrame
) -> DataFrame:
    """Add a ``median`` column to ``df`` with the median price in ``prices`` for the same fuel and date."""
    keys = ["fuel_code", "day"]
    df, prices, key_source = (
        frame.withColumn("day", F.to_date("updated_at"))
        for frame in (df, prices, key_source)
    )
    medians = materialize(
        exact_quantiles(prices, keys, "price", {"median": 0.5}), "medians"
    )
    return skew_aware_join(df, medians, keys, key_source=key_source)


def clean_archive_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all archive files into one clean table with one row per posting, keeping its highest plausible price.

    Postings without a plausible price get the median for their fuel and date and are flagged as ``imputed``. Rows
    missing a station, fuel or timestamp are written to ``quarantine`` with their source file URL.
    """
    folder = resolve_output_folder(spark, output_dir, "clean-archive")
    archive_df = materialize(
        read_archive_rows(spark, data_dir, keep=["url", "row_no"]), "archive-rows"
    )
    postings = (
        archive_df.filter(has_required_keys())
        .groupBy(*POSTING_KEY)
        .agg(
            F.max(F.when(has_plausible_price(), F.col("price"))).alias("price"),
            F.count("*").alias("source_rows"),
        )
    )

    def write_clean_table() -> DataFrame:
        imputed = _with_daily_median(
            postings, filter_not_null(postings, "price"), key_source=archive_df
        ).selectExpr(
            *POSTING_KEY,
            "coalesce(price, median) AS price",
            "price IS NULL AND median IS NOT NULL AS imputed",
            "source_rows",
        )
        return write_parquet(imputed, f"{folder}/clean")

    rejected = archive_df.filter(~has_required_keys()).withColumn(
        "reason", rejection_reason()
    )
    return run_concurrently(
        spark,
        write_clean_table,
        lambda: write_parquet(rejected, f"{folder}/quarantine"),
    )[0]


def impute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or implausible prices from the station's last price in the past week, or else the daily median.

    ``origin`` is ``reported``, ``previous``, ``median`` or ``none``. Imputed prices are never used to impute others.
    """
    feed = read_feed(spark, data_dir).filter(has_required_keys())
    reports = feed.select(
        "report_id", *POSTING_KEY, "price", (~has_plausible_price()).alias("is_gap")
    )
    # Sort invalid prices last on timestamp ties, so they can be filled from a valid price posted in the same second.
    timeline = Timeline(reports, SERIES_KEY, ["updated_at", "is_gap", "report_id"])
    valid_posting = F.when(~F.col("is_gap"), F.struct("updated_at", "price"))
    reports = timeline.previous(
        timeline.arrange(reports).withColumn("posted", valid_posting),
        "posted",
        "earlier",
    )
    reports = _with_daily_median(
        reports,
        deduplicate_reports(
            filter_valid_reports(feed), "fuel_code", "updated_at", "price"
        ),
        key_source=feed,
    )

    is_recent = F.col("updated_at") - F.col("earlier.updated_at") <= hours_interval(
        RECENT_PRICE_HOURS
    )
    price_sources = {
        "reported": F.col("posted.price"),
        "previous": F.when(is_recent, F.col("earlier.price")),
        "median": F.col("median"),
    }
    origin = F.coalesce(
        *(F.when(price.isNotNull(), name) for name, price in price_sources.items()),
        F.lit("none"),
    )
    return reports.select(
        "report_id",
        *POSTING_KEY,
        F.coalesce(*price_sources.values()).alias("price"),
        origin.alias("origin"),
    )


def fill_down_station_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the five station columns in archive files that only populate them on a station's first row."""
    archive_df = materialize(
        read_archive_rows(spark, data_dir, keep=["url", "row_no"]), "archive-rows"
    )
    station = F.when(
        F.coalesce(*_STATION_COLUMNS).isNotNull(), F.struct(*_STATION_COLUMNS)
    )
    has_posting = F.expr(
        "fuel_code IS NOT NULL OR updated_at IS NOT NULL OR price IS NOT NULL"
    )
    return (
        Timeline(archive_df, ["url"], ["row_no"])
        .previous(archive_df.withColumn("station", station), "station", "above")
        .withColumn(
            "repaired", F.isnull("station") & has_posting & F.isnotnull("above")
        )
        .withColumns(
            {
                name: F.expr(f"if(repaired, above.{name}, {name})")
                for name in _STATION_COLUMNS
            }
        )
        .select(*archive_df.columns, "repaired")
    )

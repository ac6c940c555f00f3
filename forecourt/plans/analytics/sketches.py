"""Approximate aggregations using mergeable sketches, whose size does not grow with the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.times import month_start
from forecourt.operators.frames import filter_not_null
from forecourt.sources.feed import has_required_keys, read_feed, filter_valid_reports

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The rank error of a quantile is at most the group's size divided by this value.
QUANTILE_ACCURACY = 1_000

ACTIVE_WINDOW_DAYS = 28
# HyperLogLog with 2^14 registers has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Midpoint between the 2% share that must be detected and the 1% share that must not be reported.
HEAVY_HITTER_SHARE = 0.015
# With this many counters, the count error is less than 0.1% of the month's rows.
MAX_TRACKED_STATIONS = 4_000


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile of each fuel's valid prices per month."""
    group_cols = ["fuel_code", "month_start"]
    reports = filter_valid_reports(read_feed(spark, data_dir)).withColumn(
        "month_start", month_start("updated_at")
    )
    monthly_stats = reports.groupBy(*group_cols).agg(
        F.count("*").alias("report_count"),
        F.percentile_approx("price", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "found"
        ),
    )
    return monthly_stats.select(
        *group_cols,
        "report_count",
        *(F.get("found", index).alias(name) for index, name in enumerate(QUANTILES)),
    )


def approx_active_stations(
    spark: SparkSession, data_dir: str, window_days: int = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Estimate the distinct stations reporting each fuel over a rolling window ending on each date."""
    reports = read_feed(spark, data_dir).filter(has_required_keys())
    # Hash the names first, because the sketch ignores empty strings.
    daily_sketches = reports.groupBy(
        "fuel_code", F.to_date("updated_at").alias("day")
    ).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(F.xxhash64("station_name"), DISTINCT_SKETCH_BITS).alias(
            "stations"
        ),
    )
    exploded = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    rolling_counts = exploded.groupBy(
        "fuel_code", F.date_add("day", "age").alias("price_date")
    ).agg(
        F.expr("max(if(age = 0, rows, NULL)) AS row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("active_stations"),
    )
    return filter_not_null(rolling_counts, "row_count")


def heavy_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: stations that account for about 2% or more of the rows received in a month."""
    reports = filter_not_null(read_feed(spark, data_dir), "station_name")
    monthly_top_k = reports.groupBy(
        month_start("received_at").alias("month_start")
    ).agg(
        F.count("*").alias("month_rows"),
        F.expr(
            f"approx_top_k(station_name, {int(2 / HEAVY_HITTER_SHARE)}, {MAX_TRACKED_STATIONS}) AS busiest"
        ),
    )
    candidates = monthly_top_k.select(
        "month_start",
        F.inline("busiest").alias("station_name", "estimated_rows"),
        "month_rows",
    )
    return candidates.filter(
        F.col("estimated_rows") >= HEAVY_HITTER_SHARE * F.col("month_rows")
    )

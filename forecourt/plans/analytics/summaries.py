"""Price aggregates by day, month, brand and location. All queries use valid reports only."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.times import hours_interval, month_start, week_start
from forecourt.operators.frames import filter_not_null
from forecourt.operators.quantiles import exact_quantiles
from forecourt.operators.ranking import latest_per_key, top_k
from forecourt.operators.skew import apply_per_key
from forecourt.operators.timeline import as_of_join
from forecourt.sources.feed import (
    POSTING_KEY,
    REPORT_ORDER,
    SERIES_KEY,
    read_feed,
    filter_valid_reports,
)

TREND_DAYS = 7
BASE_PRICE_HOURS = 168


def daily_fuel_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fuel's daily price statistics and seven-day rolling mean. Duplicate rows are included."""
    group_cols = ["fuel_code", "price_date"]
    reports = filter_valid_reports(read_feed(spark, data_dir)).withColumn(
        "price_date", F.to_date("updated_at")
    )
    # This window runs over daily aggregates, not individual reports.
    rolling_window = (
        Window.partitionBy("fuel_code")
        .orderBy(F.unix_date("price_date"))
        .rangeBetween(1 - TREND_DAYS, 0)
    )
    daily_stats = reports.groupBy(*group_cols).agg(
        F.count("*").alias("report_count"),
        F.count_distinct("station_name").alias("station_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("price").alias("price_sum"),
    )
    return daily_stats.join(
        exact_quantiles(reports, group_cols, "price", {"median_price": 0.5}), group_cols
    ).select(
        *group_cols,
        "report_count",
        "station_count",
        "min_price",
        "max_price",
        F.expr("price_sum / report_count AS mean_price"),
        "median_price",
        (
            F.sum("price_sum").over(rolling_window)
            / F.sum("report_count").over(rolling_window)
        ).alias("mean_7d"),
    )


def monthly_price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each fuel by month and brand, with all subtotals. ``grain`` separates subtotals from null brands."""
    group_cols = ["fuel_code", "grain", "month_start", "brand"]

    def aggregate_by_station(reports: DataFrame) -> DataFrame:
        # Pre-aggregate by station, so the four grouping sets multiply the aggregated rows rather than the whole feed.
        return (
            reports.groupBy(*SERIES_KEY, "month_start", "brand")
            .agg(F.count("*").alias("reports"), F.sum("price").alias("price_sum"))
            .withColumn(
                "grain", F.explode(F.lit(["month_brand", "month", "brand", "total"]))
            )
            .withColumn(
                "month_start",
                F.expr("if(grain IN ('month_brand', 'month'), month_start, NULL)"),
            )
            .withColumn(
                "brand", F.expr("if(grain IN ('month_brand', 'brand'), brand, NULL)")
            )
            .groupBy(*group_cols, "station_name")
            .agg(
                F.sum("reports").alias("reports"), F.sum("price_sum").alias("price_sum")
            )
        )

    feed = filter_valid_reports(read_feed(spark, data_dir)).withColumn(
        "month_start", month_start("updated_at")
    )
    station_totals = apply_per_key(
        feed.select(*SERIES_KEY, "month_start", "brand", "price"),
        SERIES_KEY,
        aggregate_by_station,
    )
    return station_totals.groupBy(*group_cols).agg(
        F.sum("reports").alias("report_count"),
        F.count("*").alias("station_count"),
        (F.sum("price_sum") / F.sum("reports")).alias("mean_price"),
    )


def brand_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's price index, where 100 is the mean of the other brands in the same postcode and week.

    Brands are weighted equally within a market, and markets equally within the index, regardless of report count.
    """
    market_key = ["postcode", "fuel_code", "week"]

    def compute_price_ratios(reports: DataFrame) -> DataFrame:
        market_window = Window.partitionBy(*market_key)
        return (
            reports.groupBy(*market_key, "brand")
            .agg(F.avg("price").alias("price"))
            .withColumn("rivals", F.count("*").over(market_window) - 1)
            .withColumn(
                "rival_sum", F.sum("price").over(market_window) - F.col("price")
            )
            .filter("rivals > 0")
            .selectExpr("brand", "fuel_code", "price / (rival_sum / rivals) AS ratio")
        )

    feed = filter_not_null(
        filter_valid_reports(read_feed(spark, data_dir)), "brand", "postcode"
    )
    reports = feed.withColumn("week", week_start("updated_at")).select(
        *market_key, "brand", "price"
    )
    return (
        apply_per_key(reports, market_key, compute_price_ratios)
        .groupBy("brand", "fuel_code")
        .agg(
            F.count("*").alias("market_count"),
            (100 * F.avg("ratio")).alias("price_index"),
        )
    )


def cheapest_stations(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the cheapest stations per postcode, fuel and month by closing price, breaking ties by station name."""
    group_cols = ["postcode", "fuel_code", "month_start"]

    def rank_stations(reports: DataFrame) -> DataFrame:
        closing_prices = latest_per_key(
            reports, [*group_cols, "station_name"], REPORT_ORDER
        )
        cheapest = top_k(
            closing_prices, group_cols, ["price", "station_name"], count, "price_rank"
        )
        return cheapest.selectExpr(
            *group_cols, "price_rank", "station_name", "price AS closing_price"
        )

    feed = filter_not_null(filter_valid_reports(read_feed(spark, data_dir)), "postcode")
    reports = feed.withColumn("month_start", month_start("updated_at"))
    return apply_per_key(
        reports.select(*group_cols, "station_name", *REPORT_ORDER, "price"),
        group_cols,
        rank_stations,
    )


def fuel_premiums(
    spark: SparkSession, data_dir: str, base_fuel: str = "U91"
) -> DataFrame:
    """Compute each brand's premium in cents for a fuel over ``base_fuel`` (regular petrol) at the same station.

    Each report is as-of joined to the latest base price, which must be at most a week old. This controls for
    location and the price cycle. Stations are weighted equally, regardless of report count.
    """
    feed = filter_valid_reports(read_feed(spark, data_dir))
    is_base = F.col("fuel_code") == base_fuel
    joined = as_of_join(
        filter_not_null(feed, "brand")
        .filter(~is_base)
        .select("report_id", *POSTING_KEY, "brand", "price"),
        feed.filter(is_base).select("station_name", *REPORT_ORDER, "price"),
        ["station_name"],
        time="updated_at",
        row_id=["report_id"],
        version_time="updated_at",
        version_order=["report_id"],
    )
    return (
        joined.filter(
            F.col("updated_at") - F.col("version.updated_at")
            <= hours_interval(BASE_PRICE_HOURS)
        )
        .groupBy("brand", *SERIES_KEY)
        .agg(F.avg(F.col("price") - F.col("version.price")).alias("premium"))
        .groupBy("brand", "fuel_code")
        .agg(
            F.count("*").alias("station_count"), F.avg("premium").alias("premium_cents")
        )
    )

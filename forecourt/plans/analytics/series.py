"""Time series analytics on fuel prices. All queries use valid reports only."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.times import (
    hours_interval,
    month_start,
    seconds_between,
    week_start,
)
from forecourt.operators.frames import filter_not_null
from forecourt.operators.quantiles import exact_quantiles
from forecourt.operators.ranking import latest_per_key
from forecourt.operators.skew import apply_per_key
from forecourt.operators.timeline import Timeline
from forecourt.sources.feed import (
    POSTING_KEY,
    REPORT_ORDER,
    SERIES_KEY,
    read_feed,
    filter_valid_reports,
)

MAIN_FUEL_CODES = ("U91", "E10", "P95", "P98", "DL")
PRICE_TTL_HOURS = 720
BOARD_WEEKS = 4
PEAK_WINDOW_DAYS = 14


def with_previous_price(
    reports: DataFrame, *columns: str, timeline: Timeline | None = None
) -> DataFrame:
    """Deduplicate valid ``reports`` and return their keys, price, ``columns`` and the series' ``previous_price``."""
    timeline = timeline or Timeline(reports, SERIES_KEY, REPORT_ORDER)
    ordered = timeline.arrange(
        reports.select("report_id", *POSTING_KEY, "price", *columns)
    )
    return timeline.previous(ordered, "price", "previous_price")


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each series into intervals of constant price, with the size of each price change."""
    reports = filter_valid_reports(read_feed(spark, data_dir))
    timeline = Timeline(reports, SERIES_KEY, REPORT_ORDER)
    history = timeline.following(
        with_previous_price(reports, timeline=timeline), "updated_at", "next_at"
    )
    is_changed = F.expr("price IS DISTINCT FROM previous_price")
    price_change = F.when(is_changed, F.col("price") - F.col("previous_price"))
    history = timeline.running_count(history, is_changed, "spell_no")
    history = history.withColumns(
        {"is_last": F.isnull("next_at"), "reports": F.lit(1), "change": price_change}
    )
    intervals = timeline.totals(
        history,
        ["spell_no"],
        price=F.min,
        updated_at=F.min,
        next_at=F.max,
        is_last=F.max,
        reports=F.sum,
        change=F.max,
    )
    return intervals.selectExpr(
        *SERIES_KEY,
        "spell_no",
        "price",
        "updated_at AS valid_from",
        "if(is_last, NULL, next_at) AS valid_to",
        "reports AS report_count",
        "change AS change_cents",
    )


def time_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' monthly time-weighted mean. A price is valid until the next one, for at most 30 days."""
    reports = filter_valid_reports(read_feed(spark, data_dir)).select(
        "report_id", *POSTING_KEY, "price"
    )
    timeline = Timeline(reports, SERIES_KEY, ["updated_at"])
    postings = timeline.following(
        timeline.arrange(reports, prefer=["report_id"]), "updated_at", "next_at"
    )

    first_month = month_start("updated_at")
    max_month_offset = F.months_between(month_start("until"), first_month).cast("int")
    start = F.greatest("updated_at", F.col("month_start").cast("timestamp_ntz"))
    end = F.least("until", F.add_months("month_start", 1).cast("timestamp_ntz"))
    return (
        postings.withColumn(
            "until",
            F.least("next_at", F.col("updated_at") + hours_interval(PRICE_TTL_HOURS)),
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), max_month_offset)))
        .withColumn("month_start", F.add_months(first_month, "step"))
        .withColumn("seconds", seconds_between(start, end).cast("double"))
        .groupBy(*SERIES_KEY, "month_start")
        .agg(
            F.expr("sum(seconds) / 3600 AS covered_hours"),
            F.expr("try_divide(sum(seconds * price), sum(seconds)) AS mean_price"),
        )
        .filter("covered_hours > 0")
    )


def weekly_price_board(
    spark: SparkSession, data_dir: str, fuels: Sequence[str] = MAIN_FUEL_CODES
) -> DataFrame:
    """Snapshot each station's prices on Mondays at midnight, forward-filling a price for up to four weeks."""

    def build_snapshots(reports: DataFrame) -> DataFrame:
        # Only the latest report before a snapshot can appear in that snapshot or a later one.
        weekly_latest = latest_per_key(
            reports, [*SERIES_KEY, "first_board"], REPORT_ORDER
        )
        snapshot_dates = F.array(
            *(F.date_add("first_board", 7 * week) for week in range(BOARD_WEEKS))
        )
        recency = {
            fuel: F.when(F.col("fuel_code") == fuel, F.col("first_board"))
            for fuel in fuels
        }
        return (
            weekly_latest.withColumn("board_date", F.explode(snapshot_dates))
            .groupBy("station_name", "board_date")
            .agg(
                *(
                    F.max_by("price", recency[fuel]).alias(fuel.lower())
                    for fuel in fuels
                )
            )
        )

    feed = filter_valid_reports(read_feed(spark, data_dir)).filter(
        F.col("fuel_code").isin(*fuels)
    )
    first_snapshot = F.date_add(
        week_start(F.expr("updated_at - INTERVAL '0.000001' SECOND")), 7
    ).alias("first_board")
    return apply_per_key(
        feed.select(*SERIES_KEY, first_snapshot, *REPORT_ORDER, "price"),
        ["station_name"],
        build_snapshots,
    )


def weekday_hour_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports, price increases and price decreases of each fuel by weekday (Monday is 1) and hour."""
    weekday_no = (F.weekday(F.to_date("updated_at")) + 1).alias("weekday_no")
    history = with_previous_price(filter_valid_reports(read_feed(spark, data_dir)))
    return history.groupBy(
        "fuel_code", weekday_no, F.hour("updated_at").alias("hour_no")
    ).agg(
        F.count("*").alias("report_count"),
        F.expr("count_if(price > previous_price) AS rise_count"),
        F.expr("count_if(price < previous_price) AS cut_count"),
        F.avg("price").alias("mean_price"),
    )


def price_cycle_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peaks of each postcode's price cycle and the days between them.

    A peak is a daily median price greater than every median in the preceding two weeks and greater than or equal to
    every median in the following two weeks. Both windows must contain at least one value.
    """
    group_cols = ["postcode", "fuel_code"]
    date_window = Window.partitionBy(*group_cols).orderBy(F.unix_date("peak_date"))

    def find_peaks(reports: DataFrame, large_groups: bool = False) -> DataFrame:
        # Cast to decimal so a median halfway between two hundredths rounds up regardless of floating-point error.
        rounded_median = F.round(F.col("median").cast("decimal(18,9)"), 2).cast(
            "double"
        )
        return (
            exact_quantiles(
                reports.distinct(),
                [*group_cols, "peak_date"],
                "price",
                {"median": 0.5},
                large_groups=large_groups,
            )
            .withColumn("peak_price", rounded_median)
            .withColumn(
                "before",
                F.max("peak_price").over(
                    date_window.rangeBetween(-PEAK_WINDOW_DAYS, -1)
                ),
            )
            .withColumn(
                "after",
                F.max("peak_price").over(date_window.rangeBetween(1, PEAK_WINDOW_DAYS)),
            )
            .filter("peak_price > before AND peak_price >= after")
            .withColumn(
                "cycle_days",
                F.datediff("peak_date", F.lag("peak_date").over(date_window)),
            )
            .select(*group_cols, "peak_date", "peak_price", "cycle_days")
        )

    feed = filter_not_null(filter_valid_reports(read_feed(spark, data_dir)), "postcode")
    report_date = F.to_date("updated_at").alias("peak_date")
    prices = feed.select("report_id", *group_cols, report_date, "price")
    return apply_per_key(
        prices,
        group_cols,
        find_peaks,
        partial(find_peaks, large_groups=True),
        split_by=["report_id"],
    )

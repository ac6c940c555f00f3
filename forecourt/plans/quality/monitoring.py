"""Monitor source health: service reliability and feed latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.times import month_start, seconds_between
from forecourt.operators.frames import filter_not_null, union_all
from forecourt.operators.quantiles import exact_quantiles
from forecourt.sources.feed import MAX_LATENESS_HOURS, deduplicate_reports, read_feed
from forecourt.sources.tables import read_table, is_successful_fetch

# Maps each fetch log table to the column that identifies a request.
REQUEST_KEYS = {
    "index_pages": "url",
    "price_files": "url",
    "station_responses": "area",
    "geocode_responses": "address",
    "logo_searches": "brand",
    "logo_images": "url",
}


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log's failed fetches by cause, and the requests that did not succeed on any attempt.

    Frequent throttling suggests lowering the rate limit; frequent refusals (other 4xx responses) suggest checking
    credentials or links. Response bodies are not read.
    """
    fetches = union_all(
        read_table(spark, data_dir, table).select(
            F.lit(table).alias("log"), F.col(key).alias("request"), "status"
        )
        for table, key in REQUEST_KEYS.items()
    )
    status = F.col("status")
    outcomes = {
        "succeeded": is_successful_fetch(),
        "unanswered": status.isNull(),
        "throttled": status == 429,
        "refused": status.between(400, 499) & (status != 429),
        "server_errors": status >= 500,
    }
    requests = fetches.groupBy("log", "request").agg(
        *(F.count_if(condition).alias(name) for name, condition in outcomes.items())
    )
    return requests.groupBy("log").agg(
        F.count("*").alias("request_count"),
        F.count_if(F.col("succeeded") == 0).alias("never_succeeded"),
        *(F.sum(name).alias(name) for name in outcomes),
    )


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure report latency by arrival month, and count the reports that the streaming jobs would exclude.

    ``early_count`` counts reports received before their price took effect, and ``late_count`` counts those that
    exceeded the allowed lateness.
    """
    delay = seconds_between(F.col("updated_at"), F.col("received_at")).cast("double")
    timestamped = filter_not_null(read_feed(spark, data_dir), "updated_at")
    reports = deduplicate_reports(
        timestamped,
        month_start("received_at").alias("month_start"),
        delay.alias("delay"),
    )
    counts = reports.groupBy("month_start").agg(
        F.count("*").alias("report_count"),
        F.count_if(F.col("delay") < 0).alias("early_count"),
        F.count_if(F.col("delay") > MAX_LATENESS_HOURS * 3600).alias("late_count"),
    )
    quantiles = exact_quantiles(
        reports, ["month_start"], "delay", {"median_seconds": 0.5, "p99_seconds": 0.99}
    )
    return counts.join(quantiles, "month_start")

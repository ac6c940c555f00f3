"""Late-data handling: allowed lateness, watermarking and quarantine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.times import ntz_to_utc_timestamp, hours_interval
from forecourt.sources.feed import MAX_LATENESS_HOURS
from forecourt.streaming.sinks import append_to_table


def is_on_time() -> Column:
    """Return whether ``received_at`` is no earlier than ``updated_at`` and at most a day later. Never null."""
    delay = F.col("received_at") - F.col("updated_at")
    return F.col("updated_at").isNotNull() & delay.between(
        hours_interval(0), hours_interval(MAX_LATENESS_HOURS)
    )


def with_watermark(on_time_reports: DataFrame) -> DataFrame:
    """Add an ``event_time`` column derived from ``updated_at`` and set a watermark on it.

    Lateness is determined per row, before the watermark is applied. A future-dated report therefore cannot advance
    the watermark, and the watermark drops nothing as long as the feed is ordered by ``received_at``. This makes
    results independent of micro-batch boundaries.
    """
    event_time_df = on_time_reports.withColumn(
        "event_time", ntz_to_utc_timestamp(F.col("updated_at"))
    )
    # Spark drops rows that are exactly at the watermark, so add one second to the delay threshold.
    return event_time_df.withWatermark(
        "event_time", f"{MAX_LATENESS_HOURS * 3600 + 1} seconds"
    )


def start_quarantine_sink(
    reports: DataFrame, reason: Column, folder: str, every: str | None
) -> StreamingQuery:
    """Quarantine reports that have a non-null ``reason`` or are not on time in the ``set_aside`` table."""
    reason = F.coalesce(reason, F.when(~is_on_time(), "not on time"))
    return append_to_table(
        reports.withColumn("reason", reason).filter("reason IS NOT NULL"),
        folder,
        "set_aside",
        every,
    )

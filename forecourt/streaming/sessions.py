"""Sessionization of price reports: each repricing session is a burst of reports from one station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.times import utc_timestamp_to_ntz
from forecourt.operators.frames import filter_not_null
from forecourt.streaming.backlog import process_feed_backlog
from forecourt.streaming.lateness import (
    is_on_time,
    start_quarantine_sink,
    with_watermark,
)
from forecourt.streaming.sinks import BatchTable, for_each_batch, query_settings
from forecourt.workspace import Location, resolve_output_folder

SESSION_GAP = "30 minutes"

# Merge sessions within each partition before the shuffle, so a high-volume station shuffles only a few rows.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def _closed_sessions_table(folder: str) -> BatchTable:
    return BatchTable(
        f"{folder}/sessions",
        "station_name string, first_at timestamp_ntz, last_at timestamp_ntz, row_count bigint",
    )


def _summarise_sessions(windows_df: DataFrame) -> DataFrame:
    return windows_df.select(
        "station_name",
        utc_timestamp_to_ntz(F.col("session_window.start")).alias("first_at"),
        (
            utc_timestamp_to_ntz(F.col("session_window.end"))
            - F.expr(f"INTERVAL {SESSION_GAP}")
        ).alias("last_at"),
        F.col("count").alias("row_count"),
    )


def start_sessions(
    reports: DataFrame, folder: str, every: str | None = None
) -> list[StreamingQuery]:
    """Start the session and quarantine queries. A session is appended to ``sessions`` once the watermark closes it."""
    valid_df = with_watermark(
        filter_not_null(reports, "station_name").filter(is_on_time())
    )
    windows_df = valid_df.groupBy(
        "station_name", F.session_window("event_time", SESSION_GAP)
    ).count()
    with query_settings(reports.sparkSession, _MERGE_BEFORE_SHUFFLE):
        sessions_query = for_each_batch(
            _summarise_sessions(windows_df),
            folder,
            "sessions",
            every,
            _closed_sessions_table(folder).write,
        )
    return [
        sessions_query,
        start_quarantine_sink(
            reports,
            F.when(F.col("station_name").isNull(), "no station_name"),
            folder,
            every,
        ),
    ]


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return closed sessions from the table and open sessions from the state store, as of the last committed batch.

    A station that reports continuously has only an open session.
    """
    checkpoint_dir = f"{folder}/_checkpoints/sessions"
    last_batch_id = max(
        (
            int(name)
            for name in Location(spark, f"{checkpoint_dir}/commits").children()
            if name.isdigit()
        ),
        default=-1,
    )
    closed_df = _closed_sessions_table(folder).read(spark, up_to=last_batch_id)
    if last_batch_id < 0:
        return closed_df
    state_df = (
        spark.read.format("statestore")
        .option("batchId", last_batch_id)
        .load(checkpoint_dir)
    )
    return closed_df.union(_summarise_sessions(state_df.select("value.*")))


def stream_update_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each station's on-time reports into sessions, split by inactivity gaps of more than 30 minutes."""
    folder = resolve_output_folder(spark, output_dir, "stream-sessions")
    process_feed_backlog(spark, data_dir, folder, start_sessions)
    return read_sessions(spark, folder)

"""Alerts on sharp price changes, evaluated in event-time order rather than arrival order.

A report's predecessor is only known once no earlier report can still arrive on time. Until then the report is
*unsettled* and its alert is provisional; afterwards it is *settled* (final). Unsettled reports and the last settled
report of each series are stored in tables rather than per-key streaming state, so that a skewed series can be split
across tasks.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.times import timestamp_ntz_literal
from forecourt.operators.ranking import latest_per_key
from forecourt.operators.skew import skew_aware_join
from forecourt.plans.analytics.series import with_previous_price
from forecourt.session import run_concurrently
from forecourt.sources.feed import (
    MAX_LATENESS_HOURS,
    POSTING_KEY,
    REPORT_ORDER,
    SERIES_KEY,
    rejection_reason,
    filter_valid_reports,
)
from forecourt.sources.store import TableStore
from forecourt.streaming.backlog import process_feed_backlog
from forecourt.streaming.lateness import is_on_time, start_quarantine_sink
from forecourt.streaming.sinks import BatchTable, upsert_latest, for_each_batch
from forecourt.workspace import ScratchScope, resolve_output_folder, materialize

# Alert on changes above 15 cents. Prices move in steps of 0.1 cents, so the extra 0.05 absorbs floating-point error.
JUMP_THRESHOLD_CENTS = 15.05

_REPORT_SCHEMA = "report_id bigint, station_name string, fuel_code string, updated_at timestamp_ntz, price double"
_ALERT_SCHEMA = f"{_REPORT_SCHEMA}, previous_price double, direction string, settled boolean, found_in bigint"


def _alerts_table(folder: str) -> BatchTable:
    return BatchTable(f"{folder}/alerts", _ALERT_SCHEMA)


def _find_jumps(unsettled_df: DataFrame, settled_df: DataFrame) -> DataFrame:
    history_df = skew_aware_join(
        settled_df, unsettled_df.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_semi"
    )
    # Seed each series with its last settled report. That row has no previous price here, so it cannot alert again.
    lagged_df = with_previous_price(
        unsettled_df.union(latest_per_key(history_df, SERIES_KEY, REPORT_ORDER))
    )
    price_change = F.col("price") - F.col("previous_price")
    direction = F.when(price_change > 0, "up").otherwise("down").alias("direction")
    return lagged_df.filter(F.abs(price_change) > JUMP_THRESHOLD_CENTS).select(
        *unsettled_df.columns, "previous_price", direction
    )


def _apply_batch(folder: str, batch: DataFrame, batch_id: int) -> None:
    """Write the batch's alerts and update the state. State is committed last, so a failed batch is rerun in full."""
    state = TableStore(batch.sparkSession, f"{folder}/state")
    if batch_id <= state.notes.get("batch_id", -1):
        return
    if "settled_before" in state.notes:
        # Overdue reports can only occur if the stream is not ordered by received_at.
        is_overdue = F.col("updated_at") < timestamp_ntz_literal(
            state.notes["settled_before"]
        )
        BatchTable(f"{folder}/out_of_order", _REPORT_SCHEMA).write(
            batch.filter(is_overdue), batch_id
        )
        batch = batch.filter(~is_overdue)
    with ScratchScope():
        _settle(
            state,
            materialize(
                batch.union(state.read("waiting", _REPORT_SCHEMA)), "unsettled"
            ),
            folder,
            batch_id,
        )


def _settle(
    state: TableStore, unsettled_df: DataFrame, folder: str, batch_id: int
) -> None:
    max_event_time = unsettled_df.agg(F.max("updated_at")).first()[0]
    if max_event_time is None:
        return
    watermark = str(max_event_time - timedelta(hours=MAX_LATENESS_HOURS))
    is_settled = F.col("updated_at") < timestamp_ntz_literal(watermark)

    alerts = _find_jumps(unsettled_df, state.read("last_settled", _REPORT_SCHEMA))
    alerts = alerts.withColumns(
        {"settled": is_settled, "found_in": F.lit(batch_id).cast("long")}
    )
    with state.commit() as commit:
        commit.notes.update(batch_id=batch_id, settled_before=watermark)
        run_concurrently(
            state.spark,
            lambda: _alerts_table(folder).write(alerts, batch_id),
            lambda: commit.replace(
                "waiting", unsettled_df.filter(~is_settled).distinct()
            ),
            lambda: upsert_latest(
                commit,
                "last_settled",
                unsettled_df.filter(is_settled),
                SERIES_KEY,
                REPORT_ORDER,
            ),
        )


def start_price_jumps(
    reports: DataFrame, folder: str, every: str | None = None
) -> list[StreamingQuery]:
    """Append alerts to ``alerts``. Each is emitted as provisional in every batch until it is emitted once as settled."""
    valid_reports = (
        filter_valid_reports(reports)
        .filter(is_on_time())
        .select("report_id", *POSTING_KEY, "price")
    )
    return [
        for_each_batch(
            valid_reports, folder, "alerts", every, partial(_apply_batch, folder)
        ),
        start_quarantine_sink(reports, rejection_reason(), folder, every),
    ]


def read_price_jumps(
    spark: SparkSession, folder: str, provisional: bool = True
) -> DataFrame:
    """Return the settled alerts and, if ``provisional`` is true, the last batch's alerts that could still change."""
    last_batch_id = TableStore(spark, f"{folder}/state").notes.get("batch_id", -1)
    alert_filter = F.col("settled") | (
        F.lit(provisional) & (F.col("found_in") == last_batch_id)
    )
    return (
        _alerts_table(folder)
        .read(spark, up_to=last_batch_id)
        .filter(alert_filter)
        .drop("settled", "found_in")
    )


def stream_price_jumps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert when a price moves by more than 15 cents, even if reports arrive out of order."""
    folder = resolve_output_folder(spark, output_dir, "stream-jumps")
    process_feed_backlog(spark, data_dir, folder, start_price_jumps, stateful=False)
    return read_price_jumps(spark, folder)

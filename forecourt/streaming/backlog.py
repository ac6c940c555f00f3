"""Replay a backlog of reports through a stream in arrival order, in batches of bounded size.

Watermarking requires arrival order, which the feed's files do not guarantee. The data that has landed since the last
run (a *delivery*) is therefore range-partitioned by ``received_at`` into batches, which are released to the stream one
at a time. This bounds the stream's state to one batch plus the preceding day.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.times import hours_interval, timestamp_ntz_literal
from forecourt.operators.skew import get_shuffle_partitions, get_rows_per_task
from forecourt.session import session_settings
from forecourt.sources.feed import MAX_LATENESS_HOURS
from forecourt.sources.store import TableStore
from forecourt.sources.tables import SCHEMAS, escape_glob, stream_table
from forecourt.streaming.lateness import is_on_time
from forecourt.streaming.sinks import (
    BatchTable,
    await_queries,
    for_each_batch,
    query_settings,
)
from forecourt.workspace import Location

BATCH_ROWS_CONFIG_KEY = "spark.forecourt.rowsPerBatch"
DEFAULT_BATCH_ROWS = 10_000_000

# Up to this many batches, each task writes its input directly to them. Beyond that, the delivery is shuffled first
# to avoid producing many small files.
_MAX_DIRECT_BATCHES = 64
# Target number of rows per task when the delivery is shuffled.
_ROWS_PER_TASK = 1_000_000
# With concurrent writers, a task only has to sort its rows by batch once it writes to this many batches.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_SAMPLED_ROWS_PER_BATCH = 400


def process_feed_backlog(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    start: Callable[[DataFrame, str], Sequence[StreamingQuery]],
    stateful: bool = True,
) -> None:
    """Run the queries returned by ``start(reports, folder)`` until they have processed the whole feed.

    An on-time report that lands after a previous run has advanced more than a day past it can no longer be
    processed, and is written to the ``overdue`` table instead.

    Args:
        stateful: whether the queries use Spark's state stores. Every batch runs one task per state partition, so
            the partition count is derived from the batch size rather than from the session's shuffle partitions,
            which are sized for the whole feed.
    """

    def run_queries() -> None:
        with query_settings(
            spark,
            (
                {"spark.sql.shuffle.partitions": str(_get_state_partition_count(spark))}
                if stateful
                else {}
            ),
        ):
            queries = start(reports, folder)
        await_queries(queries)

    deliveries = stream_table(spark, data_dir, "price_reports", all_at_once=True)
    await_queries(
        [
            for_each_batch(
                deliveries,
                folder,
                "backlog",
                None,
                partial(_split_delivery_into_batches, folder),
            )
        ]
    )
    Location(spark, f"{folder}/_backlog/released").make_folder()
    released_glob = f"{escape_glob(folder)}/_backlog/released/*"
    reports = (
        spark.readStream.schema(SCHEMAS["price_reports"])
        .option("recursiveFileLookup", True)
        .parquet(released_glob)
    )
    pending_batches = list(_iter_pending_batches(spark, folder))
    # An interrupted run may have left a released batch unfinished. Process it first so it is not merged with the next.
    if Location(spark, f"{folder}/_backlog/released").children() or not pending_batches:
        run_queries()
    for batch_dir, batch_name in pending_batches:
        batch_dir.move_to(f"{folder}/_backlog/released/{batch_name}")
        run_queries()


def _get_batch_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BATCH_ROWS_CONFIG_KEY, str(DEFAULT_BATCH_ROWS)))


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the larger of the partitions per batch and the core count, capped at the session's shuffle partitions."""
    partitions_per_batch = math.ceil(_get_batch_rows(spark) / get_rows_per_task(spark))
    return min(
        max(partitions_per_batch, spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )


def overdue_reports_table(folder: str) -> BatchTable:
    return BatchTable(f"{folder}/overdue", SCHEMAS["price_reports"])


def _split_delivery_into_batches(
    folder: str, reports: DataFrame, delivery: int
) -> None:
    spark = reports.sparkSession
    backlog = TableStore(spark, f"{folder}/_backlog")
    if delivery <= backlog.notes.get("delivery", -1):
        return
    max_event_time = F.max(F.when(is_on_time(), F.col("updated_at")))
    if previous_max := backlog.notes.get("newest"):
        is_overdue = is_on_time() & (
            F.col("updated_at")
            < timestamp_ntz_literal(previous_max) - hours_interval(MAX_LATENESS_HOURS)
        )
        overdue_reports_table(folder).write(reports.filter(is_overdue), delivery)
        reports = reports.filter(~is_overdue)
        max_event_time = F.greatest(max_event_time, timestamp_ntz_literal(previous_max))
    row_count, max_event_time = reports.agg(
        F.count("*"), max_event_time.cast("string")
    ).first()

    batch_rows = _get_batch_rows(spark)
    num_batches = math.ceil(row_count / batch_rows)
    batch_index = F.lit(0)
    if num_batches > _MAX_DIRECT_BATCHES:
        tasks_per_batch = min(
            math.ceil(batch_rows / _ROWS_PER_TASK), get_shuffle_partitions(spark)
        )
        reports = reports.repartitionByRange(
            num_batches * tasks_per_batch, "received_at", "report_id"
        )
        batch_index = F.floor(F.spark_partition_id() / tasks_per_batch)
    elif num_batches > 1:
        batch_index = _batch_by_arrival(reports, row_count, num_batches)
    with session_settings(
        spark, _CONCURRENT_WRITER_SETTINGS
    ), backlog.commit() as commit:
        commit.notes.update(delivery=delivery, newest=max_event_time)
        commit.replace_in_parts("sorted", reports, batch_index)


def _batch_by_arrival(reports: DataFrame, row_count: int, num_batches: int) -> Column:
    """Return a batch index that increases with arrival order and splits the reports roughly evenly.

    Sampling affects only the batch boundaries, not the ordering.
    """
    arrival_keys = reports.select("received_at", "report_id").dropna()
    sampled_keys = sorted(
        arrival_keys.sample(
            fraction=min(1.0, num_batches * _SAMPLED_ROWS_PER_BATCH / row_count), seed=0
        ).collect()
    )
    batch_index = F.lit(0)
    for i in range(1, num_batches if sampled_keys else 0):
        boundary = sampled_keys[i * len(sampled_keys) // num_batches]
        received_at = F.col("received_at")
        boundary_time = timestamp_ntz_literal(str(boundary.received_at))
        is_at_or_after = (received_at > boundary_time) | (
            (received_at == boundary_time) & (F.col("report_id") >= boundary.report_id)
        )
        batch_index = F.when(is_at_or_after, i).otherwise(batch_index)
    return batch_index


def _iter_pending_batches(
    spark: SparkSession, folder: str
) -> Iterator[tuple[Location, str]]:
    """Return the location and unique name of each unreleased batch, oldest first."""
    backlog = TableStore(spark, f"{folder}/_backlog")
    pending_batches = []
    for version in range(backlog.version, 0, -1):
        partitions = backlog.at_version(version).parts("sorted")
        for batch_index in sorted(partitions, key=int, reverse=True):
            batch_dir = Location(spark, f"{backlog.folder}/{partitions[batch_index]}")
            if not batch_dir.exists():
                return reversed(pending_batches)
            pending_batches.append((batch_dir, f"{version}-{batch_index}"))
    return reversed(pending_batches)

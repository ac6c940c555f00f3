"""Streaming sinks and query lifecycle helpers."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forecourt.operators.frames import empty_table
from forecourt.operators.ranking import latest_per_key
from forecourt.session import session_settings
from forecourt.sources.store import Transaction, TableStore
from forecourt.workspace import Location, write_parquet

MERGE_AT_PARTS = 16

_QUERY_START_LOCK = threading.RLock()


def _build_stream_writer(
    rows: DataFrame, folder: str, name: str, every: str | None
) -> DataStreamWriter:
    writer = rows.writeStream.option(
        "checkpointLocation", f"{folder}/_checkpoints/{name}"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def append_to_table(
    rows: DataFrame,
    folder: str,
    name: str,
    every: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to the Parquet table ``name``. The file sink's metadata log guarantees exactly-once output."""
    return (
        _build_stream_writer(rows, folder, name, every)
        .partitionBy(*partition_by)
        .format("parquet")
        .start(f"{folder}/{name}")
    )


def for_each_batch(
    rows: DataFrame,
    folder: str,
    name: str,
    every: str | None,
    batch_handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` on each micro-batch. A batch may be replayed after a restart."""
    return (
        _build_stream_writer(rows, folder, name, every)
        .outputMode(mode)
        .foreachBatch(batch_handler)
        .start()
    )


@contextmanager
def query_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings. Queries started inside the block keep their own copy of them."""
    with _QUERY_START_LOCK, session_settings(spark, settings):
        yield


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for self-terminating queries to finish. If one fails, stop them all."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by micro-batch ID. A replayed batch overwrites its own partition."""

    folder: str
    schema: str

    def write(self, rows: DataFrame, batch_id: int) -> None:
        write_parquet(rows, f"{self.folder}/batch={batch_id}")

    def read(self, spark: SparkSession, up_to: int | None = None) -> DataFrame:
        """Read all batches, or only those up to and including batch ``up_to``."""
        if not Location(spark, self.folder).exists():
            return empty_table(spark, self.schema)
        df = spark.read.schema(f"{self.schema}, batch bigint").parquet(self.folder)
        return (df if up_to is None else df.filter(df.batch <= up_to)).drop("batch")


def upsert_latest(
    txn: Transaction,
    table: str,
    updates_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> None:
    """Upsert into a merge-on-read table, whose readers select the latest row per key according to ``order_by``.

    A micro-batch is small relative to the table, so its rows are simply appended. Once the table has
    ``MERGE_AT_PARTS`` parts, it is compacted to remove superseded rows.
    """
    if len(txn.parts(table)) < MERGE_AT_PARTS:
        txn.append(table, latest_per_key(updates_df, keys, order_by))
    else:
        txn.replace(
            table,
            latest_per_key(updates_df.unionByName(txn.read(table)), keys, order_by),
        )


@dataclass(frozen=True)
class KeyedTable:
    """A stored table of the latest row per key according to ``order``. Upserts are idempotent and order-independent."""

    folder: str
    schema: str
    keys: Sequence[str]
    order: Sequence[str]

    def upsert(self, updates_df: DataFrame) -> None:
        with TableStore(updates_df.sparkSession, self.folder).commit() as txn:
            upsert_latest(txn, "rows", updates_df, self.keys, self.order)

    def read(self, spark: SparkSession) -> DataFrame:
        store = TableStore(spark, self.folder)
        df = store.read("rows", self.schema)
        return (
            latest_per_key(df, self.keys, self.order)
            if len(store.parts("rows")) > 1
            else df
        )

"""Helpers for running vectorized NumPy and Arrow code in Spark tasks with bounded memory and disk usage."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.operators.skew import estimate_input_bytes, apply_per_key
from forecourt.session import session_settings
from forecourt.workspace import ScratchScope, materialize

# Vectorized code needs about 40x its input text size in memory, and is fastest when that fits in the CPU cache.
CHUNK_BYTES = 1 << 20
# Target input size for a task that accumulates into a fixed-size array, so the array is small relative to the input.
_COUNT_TASK_BYTES = 1 << 30
_CELLS_PER_SLICE = 1 << 14

_RUNTIME_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES),
    # Each step materializes its output, so its shuffle files are never needed again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

Columns = Mapping[str, Iterable]


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[ScratchScope]:
    """Open a scratch scope that deletes shuffle files after each step and staged tables on exit."""
    with session_settings(spark, _RUNTIME_CONFIG), ScratchScope() as scope:
        yield scope


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into non-empty chunks of about ``CHUNK_BYTES``. A single row is never split."""
    for batch in batches:
        if batch.nbytes > 1.5 * CHUNK_BYTES and batch.num_rows > 1:
            midpoint = batch.num_rows // 2
            yield from iter_chunks([batch.slice(0, midpoint), batch.slice(midpoint)])
        elif batch.num_rows:
            yield batch


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_chunks(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to every chunk of ``rows``. It must return the columns of ``schema``, keyed by name."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def build_list_array(values: Iterable, lengths: Iterable[int]) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def tally(
    rows: DataFrame,
    add: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple,
    dtype: type,
) -> np.ndarray:
    """Aggregate ``rows`` into an array of fixed ``shape``, where ``add(array, chunk)`` accumulates a chunk in place.

    Per-task arrays are summed slice by slice on the executors, so the driver collects at most one array's worth.
    """
    size = int(np.prod(shape))
    schema = "start bigint, cells binary"

    def serialize_slice(start: int, cells: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"start": [start], "cells": [cells.tobytes()]})

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(size, dtype)
        for chunk in iter_chunks(batches):
            add(cells.reshape(shape), chunk)
        for start in range(0, size, _CELLS_PER_SLICE):
            if cells[start : start + _CELLS_PER_SLICE].any():
                yield serialize_slice(start, cells[start : start + _CELLS_PER_SLICE])

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                sums[row["start"]] = sums.get(row["start"], 0) + np.frombuffer(
                    row["cells"], dtype
                )
        yield from map(serialize_slice, sums, sums.values())

    partition_count = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        estimate_input_bytes(rows) // _COUNT_TASK_BYTES,
    )
    partial_sums = rows.coalesce(min(partition_count, 2**31 - 1)).mapInArrow(
        aggregate_partition, schema
    )
    total = np.zeros(size, dtype)
    for start, cells in (
        partial_sums.repartition("start").mapInArrow(sum_slices, schema).collect()
    ):
        total[start : start + _CELLS_PER_SLICE] = np.frombuffer(cells, dtype)
    return total.reshape(shape)


def with_key_aggregates(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add per-``key`` aggregates to each row of a materialized table, shuffling the table only once."""

    def aggregate_with_window(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: agg.over(Window.partitionBy(key))
                for name, agg in aggregates.items()
            }
        )

    def aggregate_with_broadcast_join(df: DataFrame) -> DataFrame:
        # Safe to broadcast: one row per hot key, and there are at most MAX_HOT_KEYS.
        per_hot_key = df.groupBy(key).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        return df.drop(*aggregates).join(F.broadcast(per_hot_key), key)

    return apply_per_key(
        rows, [key], aggregate_with_window, aggregate_with_broadcast_join
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` is in ``excluded_docs``, using a null-safe anti join.

    The ids are materialized first so that Spark knows their size and shuffles the texts only if it cannot broadcast
    the ids.
    """
    ids = materialize(
        excluded_docs.select(F.col("doc_id").alias("unwanted_id")).distinct(),
        "unwanted",
    )
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["unwanted_id"]), "left_anti")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``, cast to the types that the vectorized code expects."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))

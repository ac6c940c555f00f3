"""Streaming deduplication of price reports."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.streaming.lateness import is_on_time, with_watermark


def deduplicate_stream(
    reports: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate on-time reports by ``keys`` and ``updated_at``, keeping ``value_columns`` and adding a watermark.

    Spark shuffles every row of a stream before dropping duplicates, so a heavily duplicated key would overload one
    task. To limit that skew, each task first deduplicates within its own Arrow batches. State is retained for a day.
    """
    dedup_keys = [*keys, "updated_at"]

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(dedup_keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(dedup_keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    on_time_df = reports.filter(is_on_time()).select(*dedup_keys, *value_columns)
    locally_deduplicated_df = on_time_df.mapInArrow(
        deduplicate_within_batches, on_time_df.schema
    )
    return with_watermark(locally_deduplicated_df).dropDuplicates([*keys, "event_time"])

"""Skew-aware window operations over each key's ordered rows.

A plain window sends all rows of a key to one task. Here hot keys are range-partitioned into slices of similar size.
Each slice is windowed independently, and values that cross slice boundaries are joined in from a table with one row
per slice. These tables are computed from a materialized copy of only the hot rows, so the other rows are read and
shuffled once regardless of the number of steps. Without hot keys, the plan is a plain window.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from forecourt.operators.frames import filter_not_null
from forecourt.operators.ranking import latest_per_key
from forecourt.operators.skew import (
    get_hot_key_threshold,
    profile_keys,
    repartition_by_keys,
    get_shuffle_partitions,
)
from forecourt.workspace import materialize

_FORWARD_FILL_COLUMN = "_carried"
_UNSLICED_ID = -1


class Timeline:
    """Window operations partitioned by ``keys`` and ordered by ``order_by``.

    The key and order columns together must uniquely identify a row; :meth:`arrange` ensures this. Values do not
    propagate across slices of a null key. A helper column may remain in the output so that several steps can share
    one shuffle; select the required columns after the last step.

    Args:
        profile_df: rows to scan for hot keys. Any table with a similar distribution of key and order values works, so
            pass the cheapest one to scan. It only affects slice boundaries and the partition count.
    """

    def __init__(
        self, profile_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ):
        self.keys = list(keys)
        self.order = list(order_by)
        self._partition = self.keys
        self._slice_name = f"_slice_{uuid.uuid4().hex[:8]}"
        self._is_hot = self._slice = None
        self._row_count, hot_keys = profile_keys(profile_df, keys)
        if hot_keys:
            self._partition = [*self.keys, self._slice_name]
            self._is_hot = hot_keys.match(keys)
            self._slice = _range_slice_id(
                profile_df.filter(self._is_hot).select(*order_by), hot_keys.total_rows
            )

    def arrange(self, df: DataFrame, prefer: Sequence[str] = ()) -> DataFrame:
        """Repartition once for all later steps and deduplicate on the key and order columns.

        Keeps the row with the greatest ``prefer`` values. Without ``prefer``, duplicates must be identical rows.
        """

        def deduplicate(source_df: DataFrame, partition_cols: list[str]) -> DataFrame:
            return (
                latest_per_key(source_df, [*partition_cols, *self.order], prefer)
                if prefer
                else source_df.distinct()
            )

        if self._slice is not None:
            # Rows with equal order values cannot be split across slices, so deduplicate hot keys first.
            hot_df = deduplicate(df.filter(self._is_hot), self.keys).withColumn(
                self._slice_name, self._slice
            )
            non_hot_df = df.filter(~self._is_hot).withColumn(
                self._slice_name, F.lit(_UNSLICED_ID)
            )
            df = materialize(hot_df, "hot-rows").union(non_hot_df)
        return deduplicate(
            repartition_by_keys(df, self._partition, self._row_count), self._partition
        )

    def previous(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the last non-null ``value_col`` among the key's preceding rows."""
        return self._last_passed(df, value_col, output_col, F.asc, F.max_by)

    def upcoming(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the first non-null ``value_col`` among the key's following rows."""
        return self._last_passed(df, value_col, output_col, F.desc, F.min_by)

    def _last_passed(
        self,
        df: DataFrame,
        value_col: str,
        output_col: str,
        direction: Callable,
        last_by: Callable,
    ) -> DataFrame:
        df = self._sliced(df)
        windowed_df = df.withColumn(
            output_col,
            F.last(value_col, ignorenulls=True).over(
                _preceding_rows_window(self._within_slice(direction))
            ),
        )
        if self._slice is None:
            return windowed_df
        last_in_slice = last_by(
            value_col, F.when(F.col(value_col).isNotNull(), F.struct(*self.order))
        )
        boundary_value = F.last(last_in_slice, ignorenulls=True).over(
            _preceding_rows_window(self._across_slices(direction))
        )
        return (
            self._carry(windowed_df, df, boundary_value)
            .withColumn(output_col, F.coalesce(output_col, _FORWARD_FILL_COLUMN))
            .drop(_FORWARD_FILL_COLUMN)
        )

    def following(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add ``value_col`` from the key's next row, like ``lead``. The column must not contain nulls."""
        df = self._sliced(df)
        windowed_df = df.withColumn(
            output_col, F.lead(value_col).over(self._within_slice())
        )
        if self._slice is None:
            return windowed_df
        boundary_value = F.lead(F.min_by(value_col, F.struct(*self.order))).over(
            self._across_slices()
        )
        return (
            self._carry(windowed_df, df, boundary_value)
            .withColumn(output_col, F.coalesce(output_col, _FORWARD_FILL_COLUMN))
            .drop(_FORWARD_FILL_COLUMN)
        )

    def running_count(
        self, df: DataFrame, condition: Column, output_col: str
    ) -> DataFrame:
        """Add a per-key running count of rows that satisfy ``condition``, including the current row."""
        df = self._sliced(df)
        cumulative_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        windowed_df = df.withColumn(
            output_col, F.count_if(condition).over(cumulative_window)
        )
        if self._slice is None:
            return windowed_df
        slice_offset = F.sum(F.count_if(condition)).over(
            _preceding_rows_window(self._across_slices())
        )
        total = F.col(output_col) + F.coalesce(_FORWARD_FILL_COLUMN, F.lit(0))
        return (
            self._carry(windowed_df, df, slice_offset)
            .withColumn(output_col, total)
            .drop(_FORWARD_FILL_COLUMN)
        )

    def totals(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        **agg_funcs: Callable[[str], Column],
    ) -> DataFrame:
        """Group by the keys and ``group_cols``, aggregating each named column with ``min``, ``max`` or ``sum``."""
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        if self._slice is not None:
            partial_agg_df = (
                self._sliced(df).groupBy(*self._partition, *group_cols).agg(*agg_exprs)
            )
            df = repartition_by_keys(
                partial_agg_df, [*self.keys, *group_cols], self._row_count
            )
        return df.groupBy(*self.keys, *group_cols).agg(*agg_exprs)

    def _sliced(self, df: DataFrame) -> DataFrame:
        if self._slice is None or self._slice_name in df.columns:
            return df
        return df.withColumn(
            self._slice_name, F.when(self._is_hot, self._slice).otherwise(_UNSLICED_ID)
        )

    def _within_slice(self, direction: Callable = F.asc) -> WindowSpec:
        return Window.partitionBy(*self._partition).orderBy(*map(direction, self.order))

    def _across_slices(self, direction: Callable = F.asc) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(direction(self._slice_name))

    def _carry(
        self, windowed_df: DataFrame, df: DataFrame, boundary_value: Column
    ) -> DataFrame:
        hot_df = df.filter(F.col(self._slice_name) != _UNSLICED_ID)
        slices_df = materialize(
            hot_df.groupBy(*self._partition).agg(
                boundary_value.alias(_FORWARD_FILL_COLUMN)
            ),
            "slices",
        )
        return windowed_df.join(slices_df, self._partition, "left")


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _range_slice_id(sort_keys_df: DataFrame, row_count: int) -> Column:
    """Return an ascending slice id that range-partitions ``sort_keys_df`` by its columns into similar-sized slices."""
    spark = sort_keys_df.sparkSession
    target_slices = min(
        4 * row_count // get_hot_key_threshold(spark), 8 * get_shuffle_partitions(spark)
    )
    # Sampling the boundaries keeps slices balanced even when rows are unevenly distributed over time.
    sort_key = F.struct(*sort_keys_df.columns)
    sample_df = sort_keys_df.sample(
        fraction=min(1.0, target_slices / row_count), seed=0
    )
    boundaries_json, boundary_count = sample_df.agg(
        F.to_json(F.collect_list(sort_key)), F.count("*")
    ).first()
    boundaries = F.sort_array(
        F.from_json(F.lit(boundaries_json), ArrayType(sort_keys_df.schema))
    )

    # Binary search for the number of boundaries at or before the row's sort key.
    def binary_search_step(index: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(boundaries, index + stride) <= sort_key, index + stride
        ).otherwise(index)

    strides = [
        2**power for power in range(max(boundary_count.bit_length(), 1) - 1, -1, -1)
    ]
    return F.aggregate(F.lit(strides), F.lit(0), binary_search_step)


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    row_id: Sequence[str],
    version_time: str,
    version_order: Sequence[str],
) -> DataFrame:
    """Add a ``version`` struct with the key's latest version at or before each row's time, or null if there is none.

    The two tables are unioned and versions are forward-filled in time order. This costs one sort and avoids
    comparing each row with every version of its key. A null key or time never matches.

    Args:
        row_id: the columns that uniquely identify a row. Duplicate rows are returned once.
        version_order: tie-breaker columns for versions with the same key and time; the greatest is kept.
    """
    payload_cols = [name for name in versions_df.columns if name not in keys]
    version_structs_df = filter_not_null(versions_df, *keys, version_time).select(
        *keys, F.col(version_time).alias(time), F.struct(*payload_cols).alias("_offer")
    )
    # Versions have a null row id. Nulls sort first, so a version precedes rows with the same time.
    combined_df = df.unionByName(version_structs_df, allowMissingColumns=True)
    timeline = Timeline(combined_df, keys, [time, *row_id])
    deduplicated_df = timeline.arrange(
        combined_df, prefer=[f"_offer.{name}" for name in version_order]
    )
    return (
        timeline.previous(deduplicated_df, "_offer", "version")
        .filter("_offer IS NULL")
        .select(*df.columns, "version")
    )

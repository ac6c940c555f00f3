"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.workspace import materialize

# Each log-scale bucket is about 0.4% wide, so even the full range of doubles needs only a few hundred thousand.
_BUCKETS_PER_LOG_UNIT = 256


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *,
    large_groups: bool = True,
) -> DataFrame:
    """Return one row per group with a column for each named quantile, interpolated linearly between ranks.

    Rows are counted per distinct value before any shuffle, and ranks are derived from the cumulative counts. With
    ``large_groups``, the counts are first aggregated into narrow value buckets, and only buckets that contain a
    target rank are sorted, so no task processes an entire group even if all its values are distinct. Disable it
    when there are many small groups. Keys must not be null and values must be finite.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_count"))
    if large_groups:
        value = F.col(value_col)
        bucket = F.floor(
            F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT
        )
        counts = materialize(counts, "value-counts").withColumn("_band", bucket)
        buckets = _with_rank_offsets(
            counts.groupBy(*keys, "_band").agg(F.sum("_count").alias("_count")),
            keys,
            "_band",
        )
        target_rank_flags = F.array(
            *(
                _contains_rank(round_fn(_quantile_position(q)))
                for q in quantiles.values()
                for round_fn in (F.floor, F.ceil)
            )
        )
        ranked = counts.join(
            buckets.filter(F.array_contains(target_rank_flags, True)).drop("_count"),
            [*keys, "_band"],
        )
        ranked = ranked.withColumn(
            "_first",
            F.col("_first") + _preceding_row_count([*keys, "_band"], value_col),
        )
    else:
        ranked = _with_rank_offsets(counts, keys, value_col)
    return ranked.groupBy(*keys).agg(
        *(_interpolate(value_col, q).alias(name) for name, q in quantiles.items())
    )


def _with_rank_offsets(
    counts: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    total = F.sum("_count").over(Window.partitionBy(*keys))
    return counts.withColumns(
        {"_first": _preceding_row_count(keys, order_by), "_total": total}
    )


def _preceding_row_count(keys: Sequence[str], order_by: str) -> Column:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_count").over(running_window) - F.col("_count")


def _quantile_position(quantile: float) -> Column:
    return (F.col("_total") - 1) * float(quantile)


def _contains_rank(rank: Column) -> Column:
    return (rank - F.col("_first")).between(0, F.col("_count") - 1)


def _interpolate(value_col: str, quantile: float) -> Column:
    position = _quantile_position(quantile)
    lower = F.max(F.when(_contains_rank(F.floor(position)), F.col(value_col)))
    upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col(value_col)))
    return lower + (upper - lower) * F.max(position - F.floor(position))

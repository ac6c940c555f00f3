"""Select the top row or rows per group. Rows are reduced map-side first, so no group is shuffled in full."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the maximum ``order_by`` values for each key."""
    return _select_row_per_key(df, keys, order_by, F.max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the minimum ``order_by`` values for each key."""
    return _select_row_per_key(df, keys, order_by, F.min_by)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_fn
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    aggregated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*value_cols), F.struct(*order_by)).alias("_picked")
    )
    return aggregated.select(
        *(name if name in keys else f"_picked.{name}" for name in df.columns)
    )


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order_by``, with a 1-based row number in ``rank_col``.

    Spark rewrites the row number filter as a per-group limit on both sides of the shuffle, for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= k)

"""Hot key detection, and aggregations and joins that handle data skew."""

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampNTZType, TimestampType

from forecourt.operators.frames import column, select_columns

HOT_ROWS_CONFIG_KEY = "spark.forecourt.hotKeyRows"
HOT_SHARE_CONFIG_KEY = "spark.forecourt.hotKeyShare"
DEFAULT_HOT_ROWS = 20_000
TASK_ROWS_CONFIG_KEY = "spark.forecourt.rowsPerTask"
DEFAULT_TASK_ROWS = 250_000

# Only the most frequent keys are split. Any remaining key holds less than 1/10,000 of the table.
MAX_HOT_KEYS = 10_000
# The sample is sized to contain about this many rows of the smallest possible hot key.
_SAMPLED_ROWS_PER_HOT_KEY = 50
# Rows with a higher repeat count than this are expanded across multiple tasks.
_REPEATS_PER_CHUNK = 256
_ID_TYPES = (IntegralType, TimestampNTZType, TimestampType)

DataFrameTransform = Callable[[DataFrame], DataFrame]


class HotKeys(NamedTuple):
    """The hot keys of a table. Row counts are estimates used for partitioning and never affect results."""

    hashes: list[int]
    total_rows: int
    largest_rows: int

    def match(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true for rows whose ``keys`` columns match a hot key."""
        quoted_keys = ", ".join("`" + key.replace("`", "``") + "`" for key in keys)
        return F.expr(
            f"xxhash64({quoted_keys}) IN ({', '.join(f'{key_hash}L' for key_hash in self.hashes)})"
        )


class KeyProfile(NamedTuple):
    """A table's estimated row count (0 if negligible) and its hot keys, if any."""

    row_count: int
    hot: HotKeys | None


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never split across tasks."""
    return int(spark.conf.get(HOT_ROWS_CONFIG_KEY, str(DEFAULT_HOT_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to aggregate or sort."""
    return int(spark.conf.get(TASK_ROWS_CONFIG_KEY, str(DEFAULT_TASK_ROWS)))


def _required_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count needed for ``row_count`` rows, or None if Spark's default is enough."""
    num_partitions = math.ceil(row_count / get_rows_per_task(spark))
    return (
        num_partitions
        if num_partitions
        > min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
        else None
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``row_count`` to keep partition size bounded.

    Spark sizes partitions by compressed bytes, so one partition can contain millions of narrow rows. Every aggregate
    and sort in the task then holds its own copy of them.
    """
    num_partitions = _required_partitions(df.sparkSession, row_count)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], lookup_df: DataFrame | None = None
) -> HotKeys | None:
    """Return the keys that are hot by their share of rows, or None if there are none. See :func:`profile_keys`."""
    return profile_keys(df, keys, lookup_df, bounded=False).hot


def profile_keys(
    df: DataFrame,
    keys: Sequence[str],
    lookup_df: DataFrame | None = None,
    bounded: bool = True,
) -> KeyProfile:
    """Estimate key frequencies in one pass over the key columns.

    A key is hot if it would fill a shuffle partition by itself and is large enough to be worth splitting. If
    ``bounded`` is set, exceeding the target rows per task also counts as filling a partition.

    If ``lookup_df`` is given, keys are measured by join fan-out: their row count times their matches in ``lookup_df``.
    """
    spark = df.sparkSession
    hot_threshold = get_hot_key_threshold(spark)
    hot_share = float(
        spark.conf.get(HOT_SHARE_CONFIG_KEY, None)
        or 1 / max(get_shuffle_partitions(spark), 8)
    )

    def sample_key_hashes(
        source_df: DataFrame, fraction: float, weight_col: str
    ) -> DataFrame:
        hashes_df = (
            select_columns(source_df, keys)
            .sample(fraction=fraction, seed=0)
            .select(F.xxhash64("*").alias("key_hash"))
        )
        return hashes_df.withColumn(weight_col, F.lit(1 / fraction))

    if lookup_df is None:
        weights_df = sample_key_hashes(
            df, min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_threshold), "rows"
        )
    else:
        # Scan all rows: a rare key that sampling would miss can still have a large join fan-out.
        combined_df = sample_key_hashes(df, 1.0, "own").unionByName(
            sample_key_hashes(lookup_df, 1.0, "matches"), allowMissingColumns=True
        )
        weights_df = combined_df.groupBy("key_hash").agg(
            F.expr("sum(own) * coalesce(sum(matches), 1) AS rows")
        )
    key_counts = dict(
        weights_df.rollup("key_hash")
        .agg(F.sum("rows").cast("long").alias("rows"))
        .filter(F.col("rows") > hot_threshold)
        .orderBy(F.desc("rows"))
        .limit(MAX_HOT_KEYS + 1)
        .collect()
    )
    total_rows = key_counts.pop(None, 0)
    max_rows_per_key = min(
        hot_share * total_rows, get_rows_per_task(spark) if bounded else math.inf
    )
    hot_counts = {
        key_hash: count
        for key_hash, count in key_counts.items()
        if count > max_rows_per_key
    }
    return KeyProfile(
        total_rows,
        (
            HotKeys(
                list(hot_counts), sum(hot_counts.values()), max(hot_counts.values())
            )
            if hot_counts
            else None
        ),
    )


def apply_per_key(
    df: DataFrame,
    keys: Sequence[str],
    compute: DataFrameTransform,
    compute_hot: DataFrameTransform | None = None,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Apply a chain of aggregates and windows, each grouped by ``keys`` or a superset, with a single shuffle.

    By default, Spark shuffles before every step of such a chain. Here non-hot keys are repartitioned once and all
    steps reuse that partitioning. Hot keys would not fit in one task, so their rows are still shuffled at each step,
    or passed to ``compute_hot``, an optional equivalent of ``compute`` suited to large groups.

    Args:
        split_by: additional grouping columns of the first step, such as an id it deduplicates on. Such a step keeps
            nearly all of its rows, so hot-key rows are also repartitioned by these columns to bound partition size.
    """
    row_count, hot_keys = profile_keys(df, keys)
    if hot_keys is None:
        return compute(repartition_by_keys(df, keys, row_count))
    is_hot = hot_keys.match(keys)
    non_hot_df = repartition_by_keys(
        df.filter(~is_hot), keys, row_count - hot_keys.total_rows
    )
    hot_df = df.filter(is_hot)
    if split_by:
        hot_df = repartition_by_keys(hot_df, [*keys, *split_by], hot_keys.total_rows)
    return compute(non_hot_df).unionByName((compute_hot or compute)(hot_df))


def skew_aware_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    key_source: DataFrame | None = None,
    multiplies: bool = False,
    bounded: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``fact_df`` to ``lookup_df`` on join keys of the same name and type.

    If the lookup is within the session's broadcast threshold, Spark broadcasts it and the fact table is not shuffled.
    Otherwise, the fact rows of each hot key are salted across many tasks, and only that key's lookup rows are
    replicated to each of them.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        match_nulls: compare join keys with null-safe equality.
        key_source: a table with the same keys as ``fact_df`` that is cheaper to scan for hot keys.
        multiplies: the lookup may contain duplicate keys, so detect hot keys by join fan-out, not fact rows alone.
        bounded: if the fact table is shuffled, size its partitions as :func:`repartition_by_keys` does. Avoid this
            with ``match_nulls`` or if it is already partitioned by the keys, where it would cost a second shuffle.

    Returns:
        The columns of ``fact_df``, followed by the non-key columns of ``lookup_df``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    profile_df = fact_df if key_source is None else key_source
    row_count, hot_keys = 0, None
    if not fits_broadcast(lookup_df):
        row_count, hot_keys = profile_keys(
            profile_df, keys, lookup_df if multiplies else None, bounded
        )
    return salted_join(
        fact_df,
        lookup_df,
        keys,
        hot_keys,
        how,
        match_nulls=match_nulls,
        row_count=row_count if bounded else 0,
    )


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None,
    how: str = "inner",
    *,
    match_nulls: bool = False,
    row_count: int = 0,
) -> DataFrame:
    """Join like :func:`skew_aware_join` with precomputed hot keys, e.g. when a loop reuses the same fact table.

    If the fact table's ``row_count`` is given, it is used to bound partition size.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copied lookup rows")
    if hot_keys:
        fact_df, lookup_df = _salt(fact_df, lookup_df, keys, hot_keys)
        keys = [*keys, "_salt"]
    if num_partitions := _required_partitions(fact_df.sparkSession, row_count):
        # Repartition both sides, or a lookup already partitioned by the keys would impose its own partition count.
        fact_df, lookup_df = (
            df.repartition(num_partitions, *map(column, keys))
            for df in (fact_df, lookup_df)
        )
    key_aliases = {key: f"_lookup_key_{i}" for i, key in enumerate(keys)}
    join_conditions = [
        (
            column(key).eqNullSafe(F.col(alias))
            if match_nulls
            else column(key) == F.col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    joined_df = fact_df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        reduce(operator.and_, join_conditions),
        how,
    )
    return joined_df.drop("_salt", *key_aliases.values())


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the optimizer's size estimate for ``df`` is within the broadcast threshold. Triggers no job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _salt(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    if select_columns(fact_df, keys).dtypes != select_columns(lookup_df, keys).dtypes:
        raise TypeError(
            f"The keys {list(keys)} must have the same types on both sides, or their hashes would differ"
        )
    spark = fact_df.sparkSession
    num_salts = min(
        4 * math.ceil(hot_keys.largest_rows / get_hot_key_threshold(spark)),
        4 * get_shuffle_partitions(spark),
    )
    is_hot = hot_keys.match(keys)
    # Unlike a random salt, this one is stable across task retries. An id or timestamp column, if present, spreads
    # the rows within an input partition, and the partition id spreads exact duplicates.
    id_cols = [
        field.name
        for field in fact_df.drop(*keys).schema
        if isinstance(field.dataType, _ID_TYPES)
    ]
    salt = F.pmod(F.hash(F.spark_partition_id(), *map(column, id_cols[:1])), num_salts)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return fact_df.withColumn(
        "_salt", F.when(is_hot, salt).otherwise(0)
    ), lookup_df.withColumn("_salt", exploded_salts)


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition an input that is too small for the scan to split, ahead of expensive per-row work.

    A large input already has a partition for every core and is not shuffled.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if df.isStreaming or estimate_input_bytes(df) >= num_cores * max_partition_bytes:
        return df
    return df.repartition(num_cores, key)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of the source tables of ``df``."""
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    )


def repeat_rows(
    df: DataFrame, count_col: str, row_key: Sequence[str], max_count: int | None = None
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, which must be at least 1.

    Rows with a high count are first split into chunks and repartitioned, so that no single task writes every copy.
    That step is skipped if ``max_count``, a known upper bound on ``count_col``, fits in one chunk.
    """

    def explode_copies(source_df: DataFrame, count: Column) -> DataFrame:
        return source_df.withColumn(
            "_copy", F.explode(F.sequence(F.lit(1), count))
        ).select(*map(column, df.columns))

    repeat_count = F.col(count_col)
    if max_count is not None and max_count <= _REPEATS_PER_CHUNK:
        return explode_copies(df, repeat_count)
    chunk_starts = F.explode(
        F.sequence(F.lit(0), repeat_count - 1, F.lit(_REPEATS_PER_CHUNK))
    )
    chunks_df = df.filter(repeat_count > _REPEATS_PER_CHUNK).withColumn(
        "_start", chunk_starts
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *row_key, "_start"
    )
    exploded_chunks_df = explode_copies(
        repartitioned_df,
        F.least(repeat_count - F.col("_start"), F.lit(_REPEATS_PER_CHUNK)),
    )
    return explode_copies(
        df.filter(repeat_count <= _REPEATS_PER_CHUNK), repeat_count
    ).union(exploded_chunks_df)

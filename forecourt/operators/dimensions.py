"""Surrogate keys for dimension tables."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.skew import get_shuffle_partitions


def build_new_dimension_rows(
    incoming: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Return the distinct ``incoming`` rows not yet in ``dimension``, each with a new surrogate ``key``.

    Comparisons are null-safe. Keys come from sequences rather than hashes, so they cannot collide. Members are
    hashed into ``n`` buckets that are numbered independently: bucket ``i`` assigns ``i``, ``i + n``, ``i + 2n`` and
    so on, offset by the maximum existing key. Assignment is deterministic across task retries.
    """
    num_buckets = 4 * get_shuffle_partitions(incoming.sparkSession)
    member = F.struct(*incoming.columns).alias("member")
    max_key = dimension.select(F.coalesce(F.max(key), F.lit(0))).scalar()
    row_index = (
        F.row_number().over(Window.partitionBy("lane").orderBy("member")).cast("long")
        - 1
    )
    return (
        incoming.distinct()
        .select(member)
        .join(dimension.select(member), "member", "left_anti")
        .withColumn("lane", F.pmod(F.xxhash64("member"), num_buckets) + 1)
        .withColumn("turn", row_index)
        .select(
            (max_key + F.col("turn") * num_buckets + F.col("lane")).alias(key),
            "member.*",
        )
    )


def collision_free_hash(dimension: DataFrame, columns: Sequence[str]) -> Column:
    """Return a null-safe hash of ``columns`` that is verified to have no collisions within ``dimension``.

    If every row is a dimension member, the hash is an exact join key that avoids shuffling the string columns.
    """
    members = dimension.select(*columns).distinct()
    for seed in itertools.count():
        hashed = F.xxhash64(F.lit(seed), *map(F.isnull, columns), *columns)
        if members.groupBy(hashed).count().filter("count > 1").isEmpty():
            return hashed

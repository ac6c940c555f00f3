"""Enrich, update and backfill columns from lookup tables. Every join here tolerates hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.frames import column, filter_not_null, is_missing
from forecourt.operators.skew import fits_broadcast, skew_aware_join


def enrich_left(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    lookup_key: str,
    *,
    match_nulls: bool = False,
    suffixes: tuple[str, str] = ("_x", "_y"),
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``lookup`` to ``df`` on an exact key match.

    Duplicate lookup keys fan out rows, and unmatched rows are kept once, with nulls. The lookup's key column is
    dropped. Other column names present on both sides (compared case-insensitively) get ``suffixes``.
    """
    lookup_cols = [name for name in lookup.columns if name != lookup_key]
    conflicts = {name.lower() for name in df.columns} & {
        name.lower() for name in lookup_cols
    }
    left_renames = {
        name: name + suffixes[0] for name in df.columns if name.lower() in conflicts
    }
    right_renames = {
        name: name + suffixes[1] for name in lookup_cols if name.lower() in conflicts
    }
    key = left_renames.get(key, key)
    lookup = lookup.select(
        column(lookup_key).alias(key),
        *(column(name).alias(right_renames.get(name, name)) for name in lookup_cols),
    )
    return skew_aware_join(
        df.withColumnsRenamed(left_renames),
        lookup,
        key,
        match_nulls=match_nulls,
        key_source=key_source,
        multiplies=True,
    )


def update_by_key(
    df: DataFrame,
    updates: DataFrame,
    key: str,
    *,
    marker: str | None = None,
    key_source: DataFrame | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Overwrite columns of ``df`` with the values from ``updates``, including nulls, wherever ``key`` matches.

    ``updates`` must have one row per key. Null keys never match. ``marker`` names an optional boolean column that
    flags the updated rows. ``key_source`` and ``bounded`` are passed to :func:`skew_aware_join`.
    """
    aliases = {
        name: f"_patch_{position}"
        for position, name in enumerate(updates.columns)
        if name != key
    }
    flagged_updates = updates.withColumnsRenamed(aliases).withColumn(
        "_matched", F.lit(True)
    )
    matched = F.col("_matched").isNotNull()
    columns = [
        (
            F.when(matched, F.col(aliases[name])).otherwise(column(name)).alias(name)
            if name in aliases
            else column(name)
        )
        for name in df.columns
    ]
    joined = skew_aware_join(
        df, flagged_updates, key, key_source=key_source, bounded=bounded
    )
    return joined.select(*columns, *([matched.alias(marker)] if marker else []))


def fill_missing_from_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    value_cols: Sequence[str],
    *,
    marker: str | None = None,
    key_source: DataFrame | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Backfill rows missing the first of ``value_cols`` from ``lookup``, which must have one row per key.

    The columns are replaced together, and only from a lookup row where all are non-null, so a row never mixes two
    sources. Unless the lookup can be broadcast, complete rows bypass the join to avoid shuffling them.
    """
    is_incomplete = is_missing(df, value_cols[0])
    updates = filter_not_null(lookup, *value_cols).select(
        column(key), *map(column, value_cols)
    )
    if fits_broadcast(updates):
        keyed_df = df.withColumn("_asked", F.when(is_incomplete, column(key)))
        return update_by_key(
            keyed_df, updates.withColumnRenamed(key, "_asked"), "_asked", marker=marker
        ).drop("_asked")
    filled = update_by_key(
        df.filter(is_incomplete),
        updates,
        key,
        marker=marker,
        key_source=key_source,
        bounded=bounded,
    )
    complete = df.filter(~is_incomplete)
    return (complete.withColumn(marker, F.lit(False)) if marker else complete).union(
        filled
    )

"""Joins that avoid shuffling large payloads, for tables whose rows hold entire files."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.skew import fits_broadcast
from forecourt.workspace import materialize

# Maximum number of entries in the broadcast table that resolves rows map-side. Each takes a few dozen bytes.
MAX_SLOTS = 1 << 22
_BITS_PER_KEY = 3


def join_without_payload_shuffle(
    df: DataFrame, lookup: DataFrame, key: str, max_slots: int = MAX_SLOTS
) -> DataFrame:
    """Inner-join ``df``, which has large rows, to a ``lookup`` with a unique ``key`` and at most a few numeric columns.

    Only the key column of ``df`` is joined. The results are broadcast in at most ``max_slots`` entries, so that
    rows are resolved map-side. Rows that the broadcast table cannot resolve fall back to a regular join.
    """
    if fits_broadcast(lookup) or fits_broadcast(
        lookup := materialize(lookup, "lookup")
    ):
        return df.join(lookup, key)
    columns = [key, *df.drop(key).columns]
    value_cols = lookup.drop(key).columns
    matches = df.select(key).join(
        lookup.select(key, F.struct(F.lit(True), *value_cols).alias("_match")),
        key,
        "left",
    )
    if lookup.count() <= max_slots:
        resolved, unresolved = _match_by_hash(df, matches, key)
    else:
        resolved, unresolved = _match_by_majority_outcome(
            df, materialize(matches, "matches"), key, max_slots
        )
    resolved = resolved.select(*columns, *(f"_match.{name}" for name in value_cols))
    return (
        resolved
        if unresolved is None
        else resolved.union(unresolved.select(columns).join(lookup, key))
    )


def _match_by_hash(
    df: DataFrame, matches: DataFrame, key: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return rows whose ``_match`` is resolved by key hash, and rows with conflicting hash collisions, if any."""
    slot = F.xxhash64(key)
    slots = matches.groupBy(slot.alias("_slot")).agg(
        F.expr("count(_match) = count(*) AND min(_match) = max(_match) AS _agreed"),
        F.min("_match").alias("_match"),
    )
    slots = materialize(slots.filter("_match IS NOT NULL"), "slots")
    hashed_df = df.withColumn("_slot", slot)
    collisions = slots.filter("NOT _agreed")
    unresolved = (
        None
        if collisions.isEmpty()
        else hashed_df.join(F.broadcast(collisions), "_slot", "left_semi")
    )
    return hashed_df.join(F.broadcast(slots.filter("_agreed")), "_slot"), unresolved


def _match_by_majority_outcome(
    df: DataFrame, matches: DataFrame, key: str, num_slots: int
) -> tuple[DataFrame, DataFrame]:
    """Return rows with a resolved ``_match``, and unresolved rows, when there are too many keys for one entry each.

    Most rows share the same join result, such as being listed once. Only the other rows' keys are added to a Bloom
    filter with one 64-bit word per slot, so any row that is not in the filter has the majority result.
    """
    counts = matches.groupBy("_match").count()
    majority = materialize(
        counts.agg(F.max_by("_match", "count").alias("usual")), "usual-match"
    ).scalar()
    slot = F.pmod(F.xxhash64(key), F.lit(num_slots))
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.pmod(F.hash(F.lit(seed), key), F.lit(64)) for seed in range(_BITS_PER_KEY)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    minority_df = matches.filter(~F.col("_match").eqNullSafe(majority))
    bloom_filter = materialize(
        minority_df.groupBy(slot.alias("_slot")).agg(F.bit_or(mask).alias("_word")),
        "unusual-keys",
    )
    joined = df.withColumn("_slot", slot).join(
        F.broadcast(bloom_filter), "_slot", "left"
    )
    in_filter = F.col("_word").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(~in_filter).withColumn("_match", majority).filter(
        "_match IS NOT NULL"
    ), joined.filter(in_filter)

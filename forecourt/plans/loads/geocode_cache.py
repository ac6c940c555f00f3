"""A persistent geocoding cache, so that later runs only look up unresolved addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.times import timestamp_ntz_literal
from forecourt.sources.geocodes import parse_geocode_responses
from forecourt.sources.store import TableStore
from forecourt.sources.tables import read_table
from forecourt.workspace import resolve_output_folder


def merge_lookups(store: TableStore, lookups: DataFrame) -> None:
    """Upsert logged lookups into ``geocodes`` by address.

    Every stored column is aggregated with ``max``, so merges are idempotent and order-independent, and a later
    miss or failure never overwrites coordinates.
    """
    entries = parse_geocode_responses(lookups).selectExpr(
        "address",
        "if(latitude IS NULL OR longitude IS NULL, NULL, struct(fetched_at, lookup_id, latitude, longitude)) AS found",
        "hits IS NOT NULL AS answered",
        "fetched_at AS last_tried_at",
    )
    by_address = (
        store.read("geocodes", entries.schema).union(entries).groupBy("address")
    )
    with store.commit() as commit:
        commit.replace(
            "geocodes",
            by_address.agg(*(F.max(name).alias(name) for name in entries.columns[1:])),
        )


def read_cache(store: TableStore) -> DataFrame:
    """Return one row per address. ``outcome`` is ``found``, ``not_found``, or ``retry`` if no response was valid."""
    outcome = (
        F.when(F.col("found").isNotNull(), "found")
        .when(F.col("answered"), "not_found")
        .otherwise("retry")
    )
    return store.read("geocodes").select(
        "address",
        outcome.alias("outcome"),
        "found.latitude",
        "found.longitude",
        "found.lookup_id",
        "last_tried_at",
    )


def read_cached_coordinates(store: TableStore) -> DataFrame:
    """Return ``(address, latitude, longitude)`` for each resolved address. These need no further lookups."""
    cache = store.read(
        "geocodes", "address string, found struct<latitude: double, longitude: double>"
    )
    return cache.filter("found IS NOT NULL").select(
        "address", "found.latitude", "found.longitude"
    )


def refresh_geocode_cache(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backlog_before: str = "2024-10-01",
) -> DataFrame:
    """Backfill the geocode cache from historical lookups, merge in the newer ones, and return the cache."""
    store = TableStore(spark, resolve_output_folder(spark, output_dir, "geocode-cache"))
    lookups = read_table(spark, data_dir, "geocode_responses")
    in_backlog = F.col("fetched_at") < timestamp_ntz_literal(backlog_before)
    for batch_filter in (in_backlog, ~in_backlog):
        merge_lookups(store, lookups.filter(batch_filter))
    return read_cache(store)

"""A star schema of price facts with station, brand and fuel dimensions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.times import timestamp_ntz_literal
from forecourt.operators.dimensions import collision_free_hash, build_new_dimension_rows
from forecourt.operators.frames import filter_not_null, union_all
from forecourt.operators.skew import fits_broadcast, apply_per_key, skew_aware_join
from forecourt.session import run_concurrently
from forecourt.sources.feed import read_feed, rejection_reason, filter_valid_reports
from forecourt.sources.store import Transaction, Snapshot, TableStore
from forecourt.workspace import resolve_output_folder, materialize

# Natural key columns per dimension. The first is required; the rest are nullable. The surrogate key is "<dimension>_key".
DIMENSIONS = {
    "station": ["station_name", "address"],
    "brand": ["brand"],
    "fuel": ["fuel_code"],
}

_SURROGATE_KEYS = [f"{dimension}_key" for dimension in DIMENSIONS]
_DIMENSION_ATTRIBUTES = [
    column for columns in DIMENSIONS.values() for column in columns
]
_MEASURES = ["updated_at", "price"]


def load_facts(store: TableStore, reports: DataFrame) -> None:
    """Append new valid reports to ``facts``, and new invalid ones to ``quarantine`` with a rejection reason.

    New dimension rows get new surrogate keys and existing keys never change. Keys are validated before the commit.
    """
    # Ids increase over time, so filtering on the batch's minimum id lets Spark skip most stored files.
    min_report_id = (
        reports.agg(F.min("report_id")).first()[0] if store.has("facts") else None
    )

    def exclude_loaded(table: str, df: DataFrame) -> DataFrame:
        if min_report_id is None:
            return df
        # Join on ids alone first. Usually few are already loaded, so the full rows can be filtered without a shuffle.
        stored_ids = (
            store.read(table)
            .filter(F.col("report_id") >= min_report_id)
            .select("report_id")
        )
        loaded_ids = materialize(
            skew_aware_join(
                df.select("report_id"), stored_ids, "report_id", "left_semi"
            ).distinct(),
            "known-ids",
        )
        new_rows = skew_aware_join(
            df, loaded_ids, "report_id", "left_anti", bounded=True
        )
        return (
            new_rows
            if fits_broadcast(loaded_ids)
            else materialize(new_rows, "new-rows")
        )

    rejected = (
        reports.withColumn("reason", rejection_reason())
        .filter("reason IS NOT NULL")
        .distinct()
    )
    new_reports = exclude_loaded(
        "facts",
        filter_valid_reports(reports).select(
            "report_id", *_DIMENSION_ATTRIBUTES, *_MEASURES
        ),
    )
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            lambda: commit.append("quarantine", exclude_loaded("quarantine", rejected)),
            *(
                partial(_append_dimension_members, commit, dimension, new_reports)
                for dimension in DIMENSIONS
            ),
        )
        validate_keys(
            commit, commit.append("facts", _build_fact_rows(commit, new_reports))
        )


def _build_fact_rows(tables: Snapshot, reports: DataFrame) -> DataFrame:
    """Deduplicate reports and look up surrogate keys. Deduplication and the station join share one numeric-only shuffle."""
    station_hash = collision_free_hash(
        tables.read("station"), DIMENSIONS["station"]
    ).alias("station")
    station_keys = tables.read("station").select(station_hash, "station_key")
    keyed = reports
    for dimension in ("brand", "fuel"):
        keyed = skew_aware_join(
            keyed,
            tables.read(dimension),
            DIMENSIONS[dimension],
            match_nulls=True,
            key_source=reports,
        )
    facts = apply_per_key(
        keyed.select("report_id", station_hash, "brand_key", "fuel_key", *_MEASURES),
        ["station"],
        lambda regular_rows: regular_rows.distinct().join(
            station_keys, "station", "left"
        ),
        lambda hot_rows: skew_aware_join(
            hot_rows.distinct(),
            station_keys,
            "station",
            key_source=hot_rows,
            bounded=True,
        ),
        split_by=["report_id"],
    )
    return facts.select("report_id", *_SURROGATE_KEYS, *_MEASURES)


def _append_dimension_members(
    commit: Transaction, dimension: str, reports: DataFrame
) -> None:
    columns = DIMENSIONS[dimension]
    key = f"{dimension}_key"
    existing = commit.read(
        dimension,
        ", ".join([f"{key} bigint", *(f"{column} string" for column in columns)]),
    )
    commit.append(
        dimension,
        build_new_dimension_rows(
            filter_not_null(reports, columns[0]).select(*columns), existing, key
        ),
    )


def validate_keys(tables: Snapshot, facts: DataFrame) -> None:
    """Raise on duplicate primary keys or unresolved foreign keys in ``facts``. Only ``brand_key`` may be null."""

    def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
        return (
            df.groupBy(key)
            .count()
            .filter("count > 1")
            .select(F.lit(f"repeated {key}").alias("fault"))
        )

    violations = [find_duplicate_keys(facts, "report_id")]
    for dimension, key in zip(DIMENSIONS, _SURROGATE_KEYS):
        foreign_keys = (
            (filter_not_null(facts, key) if dimension == "brand" else facts)
            .select(key)
            .distinct()
        )
        unresolved = foreign_keys.join(tables.read(dimension), key, "left").filter(
            F.col(DIMENSIONS[dimension][0]).isNull()
        )
        violations += [
            find_duplicate_keys(tables.read(dimension), key),
            unresolved.select(F.lit(f"unresolved {key}").alias("fault")),
        ]
    violation_counts = dict(union_all(violations).groupBy("fault").count().collect())
    if violation_counts:
        raise ValueError(f"The warehouse would be inconsistent: {violation_counts}")


def read_denormalized_facts(store: TableStore) -> DataFrame:
    """Return the facts joined to their dimensions."""
    facts = denormalized = store.read("facts")
    for dimension, key in zip(DIMENSIONS, _SURROGATE_KEYS):
        denormalized = skew_aware_join(
            denormalized, store.read(dimension), key, key_source=facts
        )
    return denormalized.select(
        "report_id", *_SURROGATE_KEYS, *_DIMENSION_ATTRIBUTES, *_MEASURES
    )


def load_price_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backlog_before: str = "2024-10-01",
) -> DataFrame:
    """Backfill the warehouse from historical reports, load the newer ones, and return the denormalized facts."""
    store = TableStore(spark, resolve_output_folder(spark, output_dir, "warehouse"))
    in_backlog = F.col("received_at") < timestamp_ntz_literal(backlog_before)
    for batch_filter in (in_backlog, ~in_backlog):
        load_facts(store, read_feed(spark, data_dir).filter(batch_filter))
    return read_denormalized_facts(store)

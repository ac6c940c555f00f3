"""A stored table of enriched prices, updated incrementally when stations change.

``enriched`` is append-only. When the stations with a given name change, the reports for that name are appended
again under a new *generation*, and ``refreshed`` records that generation as the current one for the name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import nan_to_null
from forecourt.operators.enrich import enrich_left
from forecourt.operators.frames import filter_not_null
from forecourt.operators.ranking import latest_per_key
from forecourt.operators.skew import apply_per_key, skew_aware_join
from forecourt.session import run_concurrently
from forecourt.sources.feed import read_feed
from forecourt.sources.stations import (
    COORDINATE_COLUMNS,
    RECORD_ORDER,
    read_register,
    parse_station_records,
)
from forecourt.sources.store import Snapshot, TableStore
from forecourt.sources.tables import read_table
from forecourt.workspace import resolve_output_folder, materialize

_STATION_DETAIL_COLUMNS = [*COORDINATE_COLUMNS, "is_adblue_available"]
_STATION_COLUMNS = ["code", "name", *_STATION_DETAIL_COLUMNS]
_REFRESHED_SCHEMA = "station_name string, live_generation int"


def build_enriched(store: TableStore, reports: DataFrame, stations: DataFrame) -> None:
    """Create ``enriched`` by left-joining reports to stations on name. Does nothing if the table exists."""
    if not store.has("enriched"):
        with store.commit() as commit:
            stations = commit.replace("stations", stations.select(*_STATION_COLUMNS))
            reports = reports.withColumn("price", nan_to_null("price"))
            commit.append("enriched", _enrich(reports, stations, generation=0))


def read_enriched(store: Snapshot) -> DataFrame:
    """Return the current enriched rows: the report columns, ``station_code`` and the station details."""
    rows = skew_aware_join(
        store.read("enriched"),
        store.read("refreshed", _REFRESHED_SCHEMA),
        "station_name",
    )
    return rows.filter("generation = coalesce(live_generation, 0)").drop(
        "generation", "live_generation"
    )


def refresh_stations(store: TableStore, responses: DataFrame) -> DataFrame:
    """Upsert the latest record for each station code and re-enrich the affected reports.

    All writes happen in one commit. Returns the ``changes`` table: each row that was ``inserted``, ``updated`` or
    ``deleted``, with its new station details, or its old ones if it was deleted.
    """
    records = filter_not_null(parse_station_records(responses), "code").select(
        *_STATION_COLUMNS, *RECORD_ORDER
    )
    with store.commit() as commit:
        candidates = store.read("stations").unionByName(
            records, allowMissingColumns=True
        )
        stations = commit.replace(
            "stations", latest_per_key(candidates, ["code"], RECORD_ORDER)
        )
        old_and_new = (
            store.read("stations")
            .select(*_STATION_COLUMNS)
            .union(stations.select(*_STATION_COLUMNS))
        )
        changed_stations = (
            filter_not_null(old_and_new, "name")
            .groupBy(*_STATION_COLUMNS)
            .count()
            .filter("count = 1")
        )
        changed_names = materialize(
            changed_stations.selectExpr("name AS station_name").distinct(),
            "changed-names",
        )

        before = materialize(
            skew_aware_join(
                read_enriched(store), changed_names, "station_name", "left_semi"
            ),
            "affected-rows",
        )
        after = commit.append(
            "enriched",
            _enrich(
                before.drop("station_code", *_STATION_DETAIL_COLUMNS),
                stations,
                store.version,
            ),
        )
        generations = store.read("refreshed", _REFRESHED_SCHEMA).union(
            changed_names.select("*", F.lit(store.version))
        )
        run_concurrently(
            store.spark,
            lambda: commit.replace(
                "refreshed",
                latest_per_key(generations, ["station_name"], ["live_generation"]),
            ),
            lambda: commit.replace("changes", _net_changes(before, after)),
        )
    return store.read("changes")


def compact(store: TableStore) -> None:
    """Rewrite the table without superseded generations."""
    with store.commit() as commit:
        commit.replace(
            "enriched", read_enriched(store).withColumn("generation", F.lit(0))
        )
        commit.replace("refreshed", store.read("refreshed", _REFRESHED_SCHEMA).limit(0))


def _enrich(reports: DataFrame, stations: DataFrame, generation: int) -> DataFrame:
    station_details = stations.selectExpr(
        "name", "code AS station_code", *_STATION_DETAIL_COLUMNS
    )

    def deduplicate_and_enrich(df: DataFrame) -> DataFrame:
        return enrich_left(
            df.distinct(), station_details, "station_name", "name", key_source=df
        )

    enriched = apply_per_key(
        reports, ["station_name"], deduplicate_and_enrich, split_by=["report_id"]
    )
    return enriched.withColumn("generation", F.lit(generation))


def _net_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    key_columns = ["report_id", "station_code", "station_name"]
    old, new = (
        df.select(*key_columns, F.struct(*_STATION_DETAIL_COLUMNS).alias(name))
        for name, df in (("old", before), ("new", after))
    )

    def pair_old_and_new(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            F.max("old").alias("old"), F.max("new").alias("new")
        )

    return (
        apply_per_key(
            old.unionByName(new, allowMissingColumns=True),
            ["station_name"],
            pair_old_and_new,
            split_by=["report_id"],
        )
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "report_id",
            "station_code",
            "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS action",
            "station_name",
            *(
                f"coalesce(new, old).{name} AS {name}"
                for name in _STATION_DETAIL_COLUMNS
            ),
        )
    )


def refresh_enriched_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich the feed from the register, apply the station API responses, and return the changed rows."""
    store = TableStore(
        spark, resolve_output_folder(spark, output_dir, "enriched-prices")
    )
    build_enriched(store, read_feed(spark, data_dir), read_register(spark, data_dir))
    return refresh_stations(store, read_table(spark, data_dir, "station_responses"))

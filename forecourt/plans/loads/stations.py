"""The stored station register and its SCD Type 2 history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.times import timestamp_ntz_literal
from forecourt.operators.frames import filter_not_null
from forecourt.operators.ranking import latest_per_key
from forecourt.operators.skew import skew_aware_join
from forecourt.operators.timeline import Timeline
from forecourt.session import run_concurrently
from forecourt.sources.stations import (
    RECORD_ORDER,
    STATION_ATTRIBUTES,
    read_register,
    parse_station_records,
)
from forecourt.sources.store import TableStore
from forecourt.sources.tables import read_table
from forecourt.workspace import resolve_output_folder

_RECORD_COLUMNS = ["code", *STATION_ATTRIBUTES, *RECORD_ORDER]


def init_register(store: TableStore, stations: DataFrame) -> None:
    """Create the ``register`` table from ``stations`` if it does not exist."""
    if not store.has("register"):
        with store.commit() as commit:
            commit.replace("register", stations)


def apply_responses(store: TableStore, responses: DataFrame) -> None:
    """Upsert station records into ``register``. Records without a code go to ``quarantine``.

    The latest record for a code overwrites all its attributes, even with nulls. Each row tracks its source
    record, so applying responses is idempotent and order-independent.
    """
    records = parse_station_records(responses).select(*_RECORD_COLUMNS)
    candidates = store.read("register").unionByName(
        filter_not_null(records, "code"), allowMissingColumns=True
    )
    quarantined = (
        store.read("quarantine", records.schema)
        .union(records.filter("code IS NULL"))
        .distinct()
    )
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            lambda: commit.replace(
                "register", latest_per_key(candidates, ["code"], RECORD_ORDER)
            ),
            lambda: commit.replace("quarantine", quarantined),
        )


def upsert_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the station API responses into the stored register. Stations are never deleted.

    ``action`` compares each station with the initial register: ``inserted``, ``updated``, ``unchanged`` or ``unseen``.
    """
    store = TableStore(spark, resolve_output_folder(spark, output_dir, "register"))
    initial_register = read_register(spark, data_dir)
    init_register(store, initial_register)
    apply_responses(store, read_table(spark, data_dir, "station_responses"))
    attributes = F.struct(*STATION_ATTRIBUTES)
    action = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("response_id").isNull(), "unseen")
        .when(F.col("before") == attributes, "unchanged")
        .otherwise("updated")
    )
    joined = store.read("register").join(
        initial_register.select("code", attributes.alias("before")), "code", "left"
    )
    return joined.select("code", *STATION_ATTRIBUTES, action.alias("action"))


def update_station_history(store: TableStore, responses: DataFrame) -> None:
    """Merge responses into ``history``, an SCD Type 2 table with one row per version of a station's attributes.

    Every record is also appended to ``sightings``, from which the versions of the affected stations are rebuilt.
    Late-arriving responses therefore fall in the correct validity period, and already loaded ones are skipped.
    """
    if store.has("sightings"):
        responses = responses.join(
            store.read("sightings").select("response_id").distinct(),
            "response_id",
            "left_anti",
        )
    with store.commit() as commit:
        new_records = commit.append(
            "sightings",
            filter_not_null(parse_station_records(responses), "code").select(
                *_RECORD_COLUMNS
            ),
        )
        affected_codes = new_records.select("code").distinct()
        rebuilt_versions = _build_scd2_versions(
            skew_aware_join(
                commit.read("sightings"), affected_codes, "code", "left_semi"
            ),
            commit.read("sightings"),
        )
        unaffected_versions = skew_aware_join(
            commit.read("history", rebuilt_versions.schema),
            affected_codes,
            "code",
            "left_anti",
        )
        commit.replace("history", unaffected_versions.union(rebuilt_versions))


def _build_scd2_versions(records: DataFrame, key_source: DataFrame) -> DataFrame:
    timeline = Timeline(key_source, ["code"], ["fetched_at"])
    states = timeline.arrange(records, prefer=RECORD_ORDER).withColumn(
        "state", F.struct(*STATION_ATTRIBUTES)
    )
    changes = timeline.previous(states, "state", "earlier").filter(
        "state IS DISTINCT FROM earlier"
    )
    versions = timeline.running_count(changes, F.lit(True), "version_no")
    return timeline.following(versions, "fetched_at", "valid_to").selectExpr(
        "code",
        "CAST(version_no AS int)",
        *STATION_ATTRIBUTES,
        "fetched_at AS valid_from",
        "valid_to"
    )


def station_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backlog_before: str = "2024-10-01",
) -> DataFrame:
    """Backfill the versioned station history from historical responses, merge in the newer ones, and return it."""
    store = TableStore(
        spark, resolve_output_folder(spark, output_dir, "station-history")
    )
    responses = read_table(spark, data_dir, "station_responses")
    in_backlog = F.col("fetched_at") < timestamp_ntz_literal(backlog_before)
    for batch_filter in (in_backlog, ~in_backlog):
        update_station_history(store, responses.filter(batch_filter))
    return store.read("history")

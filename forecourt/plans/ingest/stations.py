"""Parse the station service's JSON responses into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.documents import text_field
from forecourt.session import run_concurrently
from forecourt.sources.records import (
    flatten_as_text,
    flatten_json,
    explode_json_records,
    extract_leaf_fields,
)
from forecourt.sources.stations import (
    SERVICE_FIELDS,
    STATION_ATTRIBUTES,
    get_latest_responses,
    parse_displayed_prices,
    find_invalid_responses,
    parse_station_records,
)
from forecourt.sources.tables import read_table, filter_successful
from forecourt.sources.tsv import write_wide_tsv
from forecourt.workspace import resolve_output_folder, materialize, write_parquet

_RECORD_KEY = ["area", "record_pos"]
_OPENS = "trading.hours.open"
_AMENITIES = "amenities"


def raw_station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every successful response into one row per station, keeping the full record as a JSON string."""
    records = explode_json_records(
        filter_successful(read_table(spark, data_dir, "station_responses")),
        "$.stations",
    )
    return records.select(
        "response_id",
        "record_pos",
        "area",
        "fetched_at",
        F.to_json("record").alias("record"),
    )


def flat_stations(
    spark: SparkSession, data_dir: str, separator: str = "."
) -> DataFrame:
    """Flatten each area's latest station records into one column per field found in any record, at any depth."""
    records = explode_json_records(
        get_latest_responses(read_table(spark, data_dir, "station_responses")),
        "$.stations",
    )
    return flatten_json(
        records, _RECORD_KEY, [*SERVICE_FIELDS.values(), _OPENS, _AMENITIES], separator
    )


def station_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a typed table of current stations from each area's latest successful response, keeping duplicates.

    All fields are exported to ``station_fields.csv``. Failed or malformed responses are listed in ``faulty_responses``.
    """
    folder = resolve_output_folder(spark, output_dir, "station-details")
    responses = read_table(spark, data_dir, "station_responses")
    records = materialize(
        parse_station_records(get_latest_responses(responses)), "records"
    )
    run_concurrently(
        spark,
        lambda: write_wide_tsv(
            flatten_as_text(records, _RECORD_KEY), f"{folder}/station_fields.csv"
        ),
        lambda: write_parquet(
            find_invalid_responses(responses), f"{folder}/faulty_responses"
        ),
    )
    return records.select(
        *_RECORD_KEY,
        "code",
        *STATION_ATTRIBUTES,
        text_field("record", f"$.{_OPENS}").alias("opens"),
        F.array_join(
            F.try_variant_get("record", f"$.{_AMENITIES}", "array<string>"), "|"
        ).alias("amenities"),
    )


def live_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the displayed prices from every successful response, each with its station name."""
    return parse_displayed_prices(read_table(spark, data_dir, "station_responses"))


def station_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the station service's fields, at any depth, with JSON type, record count and first and last seen times."""
    records = explode_json_records(
        filter_successful(read_table(spark, data_dir, "station_responses")),
        "$.stations",
    )
    aggregations = {
        "record_count": F.count("*"),
        "first_seen": F.min("fetched_at"),
        "last_seen": F.max("fetched_at"),
    }
    return (
        extract_leaf_fields(records, aggregations)
        .filter("json_type != 'object'")
        .groupBy(F.array_join("keys", ".").alias("field_path"), "json_type")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )

"""Publish the station directory: one JSON document per current station, for use in apps and maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.documents import json_array, json_parse_error
from forecourt.operators.enrich import fill_missing_from_lookup
from forecourt.operators.frames import filter_not_null
from forecourt.operators.ranking import latest_per_key
from forecourt.operators.skew import skew_aware_join
from forecourt.plans.enrich.logos import get_first_logo_hits
from forecourt.session import run_concurrently
from forecourt.sources.geocodes import read_address_coordinates
from forecourt.sources.stations import (
    COORDINATE_COLUMNS,
    RECORD_ORDER,
    STATION_ATTRIBUTES,
    get_latest_responses,
    parse_displayed_prices,
    parse_station_records,
)
from forecourt.sources.tables import read_table
from forecourt.workspace import (
    resolve_output_folder,
    build_output_writer,
    materialize,
    write_parquet,
)


def build_station_documents(
    latest_responses: DataFrame, address_coords: DataFrame, logo_searches: DataFrame
) -> DataFrame:
    """Build one row per station code in ``latest_responses``, using the station's latest record.

    A station without a latitude falls back to the coordinates of its address. ``fuels`` holds the last displayed
    price of each fuel in the same response.
    """
    records = filter_not_null(parse_station_records(latest_responses), "code").select(
        "code", *STATION_ATTRIBUTES, *RECORD_ORDER
    )
    stations = materialize(latest_per_key(records, ["code"], RECORD_ORDER), "stations")
    logos = get_first_logo_hits(logo_searches).selectExpr("brand", "icon AS logo_url")
    enriched = skew_aware_join(
        fill_missing_from_lookup(
            stations, address_coords, "address", COORDINATE_COLUMNS
        ),
        logos,
        "brand",
        key_source=stations,
    )

    join_keys = ["response_id", "code"]
    prices = filter_not_null(
        parse_displayed_prices(latest_responses).withColumnRenamed(
            "station_code", "code"
        ),
        "code",
        "fuel_code",
    )
    last_prices = latest_per_key(
        prices.drop("station_name", "fetched_at"),
        [*join_keys, "fuel_code"],
        ["price_pos"],
    )
    fuel_list = F.sort_array(
        F.collect_list(F.struct("fuel_code", "price", "updated_at"))
    )
    documents = enriched.join(
        last_prices.groupBy(*join_keys).agg(fuel_list.alias("fuels")), join_keys, "left"
    )
    return documents.select(
        "code",
        *STATION_ATTRIBUTES,
        "logo_url",
        F.coalesce("fuels", F.array()).alias("fuels"),
    )


def publish_station_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each current station with its coordinates, logo and fuels, and read it back as one row per fuel.

    The documents are written as JSON Lines to ``directory``, overwriting any previous output. Areas that are omitted
    because they have no valid response are written to ``unusable_areas``.
    """
    folder = resolve_output_folder(spark, output_dir, "station-directory")
    responses = read_table(spark, data_dir, "station_responses")
    latest_responses = materialize(get_latest_responses(responses), "current-responses")
    documents = build_station_documents(
        latest_responses,
        read_address_coordinates(spark, data_dir),
        read_table(spark, data_dir, "logo_searches"),
    )
    path = f"{folder}/directory"
    run_concurrently(
        spark,
        lambda: build_output_writer(documents, path).json(path, ignoreNullFields=False),
        lambda: write_parquet(
            _find_unusable_areas(responses, latest_responses),
            f"{folder}/unusable_areas",
        ),
    )
    return (
        spark.read.schema(documents.schema)
        .json(path)
        .select("*", F.inline_outer("fuels"))
        .drop("fuels")
    )


def _find_unusable_areas(
    responses: DataFrame, latest_responses: DataFrame
) -> DataFrame:
    failure_reason = F.when(
        json_array("body", "$.stations").isNull(),
        F.coalesce(json_parse_error("body"), F.lit("no stations")),
    )
    fetched_areas = latest_responses.select("area", failure_reason.alias("problem"))
    missing_areas = (
        responses.select("area")
        .distinct()
        .join(latest_responses.select("area"), "area", "left_anti")
    )
    return fetched_areas.filter("problem IS NOT NULL").union(
        missing_areas.withColumn("problem", F.lit("never answered"))
    )

"""Enrich price reports with station coordinates, falling back to the geocoded address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.documents import first_hit, has_hits, hit_count, text_field
from forecourt.functions.numbers import nan_to_null
from forecourt.operators.enrich import enrich_left, fill_missing_from_lookup
from forecourt.operators.frames import (
    filter_missing,
    filter_not_null,
    keys_with_missing_value,
    select_columns,
)
from forecourt.operators.skew import skew_aware_join
from forecourt.sources.feed import read_feed
from forecourt.sources.geocodes import parse_geocode_responses, read_address_coordinates
from forecourt.sources.services import Endpoints
from forecourt.sources.stations import COORDINATE_COLUMNS, read_register
from forecourt.sources.tables import read_table, filter_successful


def with_station_location(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Left join station coordinates and AdBlue availability to the reports on exact station name."""
    station_details = select_columns(
        stations, ["name", *COORDINATE_COLUMNS, "is_adblue_available"]
    )
    return enrich_left(
        reports.withColumn("price", nan_to_null("price")),
        station_details,
        "station_name",
        "name",
    )


def enrich_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add station coordinates and AdBlue availability to every price report.

    The join fans out when several stations share a name. An unmatched report is kept as a single row.
    """
    return with_station_location(
        read_feed(spark, data_dir).drop("received_at"), read_register(spark, data_dir)
    )


def unlocated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports that have no latitude after the join to the station register."""
    return filter_missing(enrich_prices(spark, data_dir), "latitude")


def unlocated_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct addresses of reports that have no latitude after the join to the station register."""
    return keys_with_missing_value(
        enrich_prices(spark, data_dir), "address", "latitude"
    )


def backfill_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add station coordinates to every report, falling back to the geocoded address if the latitude is missing.

    ``origin`` is ``station``, ``geocoder`` or ``none``. Latitude and longitude always come from the same source.
    """
    reports = read_feed(spark, data_dir).select("report_id", "station_name", "address")
    stations = read_register(spark, data_dir).selectExpr(
        "name", "code AS station_code", *COORDINATE_COLUMNS
    )
    joined = enrich_left(reports, stations, "station_name", "name")
    address_coords = read_address_coordinates(spark, data_dir)
    filled = fill_missing_from_lookup(
        joined,
        address_coords,
        "address",
        COORDINATE_COLUMNS,
        marker="geocoded",
        key_source=reports,
    )
    origin = (
        F.when(F.col("geocoded"), "geocoder")
        .when(F.col("latitude").isNotNull(), "station")
        .otherwise("none")
    )
    return filled.select(
        "report_id",
        "station_code",
        "address",
        *COORDINATE_COLUMNS,
        origin.alias("origin"),
    )


def filter_needs_geocoding(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the reports with an address for which a join on station name would yield at least one null latitude."""
    by_name = stations.groupBy(F.col("name").alias("station_name"))
    located_names = by_name.agg(
        F.expr("every(latitude IS NOT NULL) AS located")
    ).filter("located")
    return skew_aware_join(
        filter_not_null(reports, "address"), located_names, "station_name", "left_anti"
    )


def geocode_requests(
    spark: SparkSession, data_dir: str, endpoints: Endpoints = Endpoints()
) -> DataFrame:
    """Build one request per address that needs geocoding, flagging those that already have a successful response."""
    pending_reports = filter_needs_geocoding(
        read_feed(spark, data_dir), read_register(spark, data_dir)
    )
    addresses = pending_reports.groupBy("address").agg(
        F.count_distinct("report_id").alias("report_count")
    )
    successful = filter_successful(
        read_table(spark, data_dir, "geocode_responses")
    ).selectExpr("address", "true AS answered")
    return addresses.join(successful.distinct(), "address", "left").select(
        "address",
        "report_count",
        endpoints.geocode_request(F.col("address")).alias("request_url"),
        F.col("answered").isNotNull().alias("answered"),
    )


def geocode_first_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each geocoder response into its hit count and first hit."""
    return parse_geocode_responses(
        read_table(spark, data_dir, "geocode_responses")
    ).select(
        "lookup_id",
        "address",
        hit_count("hits").alias("hit_count"),
        has_hits("hits").alias("has_hits"),
        *COORDINATE_COLUMNS,
        text_field(first_hit("hits"), "$.type").alias("hit_type"),
    )

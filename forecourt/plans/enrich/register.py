"""Enrich price reports with station attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import nan_to_null
from forecourt.operators.enrich import enrich_left, update_by_key
from forecourt.operators.frames import filter_not_null
from forecourt.operators.ranking import earliest_per_key
from forecourt.operators.skew import skew_aware_join
from forecourt.operators.timeline import as_of_join
from forecourt.plans.enrich.logos import get_first_logo_hits
from forecourt.sources.feed import read_feed
from forecourt.sources.stations import (
    COORDINATE_COLUMNS,
    RECORD_ORDER,
    read_register,
    parse_station_records,
)
from forecourt.sources.tables import read_table
from forecourt.workspace import materialize


def update_reports_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each report's brand and address with the values from the register, including nulls.

    If several stations match a report's station name, the one with the lowest code is used.
    """
    stations = read_register(spark, data_dir).selectExpr(
        "name AS station_name", "code", "brand", "address"
    )
    updates = earliest_per_key(
        filter_not_null(stations, "station_name"), ["station_name"], ["code"]
    ).drop("code")
    reports = read_feed(spark, data_dir).select(
        "report_id", "station_name", "brand", "address"
    )
    return update_by_key(reports, updates, "station_name", marker="patched")


def branded_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join prices to station details and brand logo URLs. The station's brand takes precedence over the report's."""
    reports = read_feed(spark, data_dir).withColumn("price", nan_to_null("price"))
    detail_columns = ["station_code", *COORDINATE_COLUMNS, "is_adblue_available"]
    stations = read_register(spark, data_dir).withColumnsRenamed(
        {"code": "station_code", "brand": "station_brand"}
    )
    enriched = enrich_left(
        reports,
        stations.select("name", "station_brand", *detail_columns),
        "station_name",
        "name",
    ).select(
        "report_id",
        "fuel_code",
        "updated_at",
        "price",
        *detail_columns,
        F.coalesce("station_brand", "brand").alias("brand"),
    )
    logos = get_first_logo_hits(
        read_table(spark, data_dir, "logo_searches")
    ).selectExpr("brand", "icon AS logo_url")
    return skew_aware_join(enriched, logos, "brand", key_source=reports)


def prices_as_of_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each report, by station name, to the latest station record as of the time its price took effect."""
    records = parse_station_records(read_table(spark, data_dir, "station_responses"))
    detail_columns = ["brand", *COORDINATE_COLUMNS, "is_adblue_available"]
    records = materialize(
        records.selectExpr(
            "name AS station_name", *RECORD_ORDER, "code", *detail_columns
        ),
        "records",
    )
    reports = read_feed(spark, data_dir).select(
        "report_id", "station_name", "updated_at"
    )
    joined = as_of_join(
        reports,
        records,
        ["station_name"],
        time="updated_at",
        row_id=["report_id"],
        version_time="fetched_at",
        version_order=RECORD_ORDER,
    )
    version_fields = ["fetched_at AS known_at", "code AS station_code", *detail_columns]
    return joined.selectExpr(
        *reports.columns, *(f"version.{field}" for field in version_fields)
    )

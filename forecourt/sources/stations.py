"""Read station data from the stored register and from station API responses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.documents import (
    number_field,
    parse_json_path,
    json_parse_error,
    text_field,
)
from forecourt.functions.geo import Region
from forecourt.functions.numbers import flag, nan_to_null
from forecourt.functions.times import parse_service_time
from forecourt.operators.frames import column, flatten_structs
from forecourt.operators.ranking import latest_per_key
from forecourt.sources.records import explode_json_records
from forecourt.sources.tables import fetch_failure_reason, read_table, filter_successful

# Bounding box for station locations. Coordinates outside it are invalid.
REGION = Region(south=-45, north=-10, west=110, east=155)

COORDINATE_COLUMNS = ["latitude", "longitude"]
STATION_ATTRIBUTES = [
    "name",
    "brand",
    "address",
    *COORDINATE_COLUMNS,
    "is_adblue_available",
]

# Maps the standard station columns to their flattened field names in the API response.
SERVICE_FIELDS = {
    "code": "code",
    "name": "name",
    "brand": "brand",
    "address": "address",
    "latitude": "location.latitude",
    "longitude": "location.longitude",
    "is_adblue_available": "isAdBlueAvailable",
}

# Sort key that orders a station's records from oldest to newest.
RECORD_ORDER = ["fetched_at", "response_id", "record_pos"]


def read_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``code`` and the station attributes from the register, converting NaN coordinates to null."""
    flattened_df = flatten_structs(read_table(spark, data_dir, "stations"))
    stations_df = flattened_df.withColumns(
        {name: nan_to_null(column(f"location.{name}")) for name in COORDINATE_COLUMNS}
    )
    return stations_df.select("code", *STATION_ATTRIBUTES)


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest successful response per area, with no fallback to an older one if its body is unusable."""
    return latest_per_key(
        filter_successful(responses), ["area"], ["fetched_at", "response_id"]
    )


def parse_station_records(responses: DataFrame) -> DataFrame:
    """Return one row per station record in each successful response.

    Each row has the response columns, ``record_pos``, the raw ``record``, ``code`` and the station attributes.
    """
    json_paths = {name: f"$.{field}" for name, field in SERVICE_FIELDS.items()}
    parsed_cols = {
        name: (number_field if name in COORDINATE_COLUMNS else text_field)(
            "record", path
        )
        for name, path in json_paths.items()
    }
    parsed_cols["is_adblue_available"] = flag(parsed_cols["is_adblue_available"])
    return explode_json_records(filter_successful(responses), "$.stations").withColumns(
        parsed_cols
    )


def parse_displayed_prices(responses: DataFrame) -> DataFrame:
    """Return one row per displayed price in each successful response, with the station name from that response.

    Each body is parsed once. Its stations and prices are exploded into rows, then matched on station code using a
    window whose partitions are never larger than a single response.
    """
    arrays = parse_json_path(
        "body", data_type="struct<stations: array<variant>, prices: array<variant>>"
    )
    parsed_df = filter_successful(responses).select(
        "response_id", "fetched_at", F.inline(F.array(arrays))
    )
    exploded_df = parsed_df.selectExpr(
        "response_id",
        "fetched_at",
        "array_size(prices) AS price_count",
        "posexplode(concat(prices, coalesce(stations, array()))) AS (price_pos, element)",
    )
    is_price = F.col("price_pos") < F.col("price_count")
    fields_df = exploded_df.select(
        "response_id",
        "price_pos",
        "fetched_at",
        F.when(is_price, text_field("element", "$.stationcode"))
        .otherwise(text_field("element", "$.code"))
        .alias("station_code"),
        text_field("element", "$.name").alias("station_name"),
        text_field("element", "$.fueltype").alias("fuel_code"),
        number_field("element", "$.price").alias("price"),
        parse_service_time(text_field("element", "$.lastupdated")).alias("updated_at"),
        is_price.alias("is_price"),
    )
    first_station_name = F.expr(
        "min_by(station_name, if(is_price OR station_code IS NULL, NULL, price_pos))"
    )
    enriched_df = fields_df.withColumn(
        "station_name",
        first_station_name.over(Window.partitionBy("response_id", "station_code")),
    )
    return enriched_df.filter("is_price").drop("is_price")


def find_invalid_responses(responses: DataFrame) -> DataFrame:
    """Return ``(response_id, area, fetched_at, problem)`` for each response that failed or cannot be parsed."""
    failure_reason = F.coalesce(fetch_failure_reason(), json_parse_error("body"))
    return responses.select(
        "response_id", "area", "fetched_at", failure_reason.alias("problem")
    ).filter("problem IS NOT NULL")

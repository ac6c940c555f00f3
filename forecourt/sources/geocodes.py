"""Parse logged geocoder responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.documents import first_hit, json_array, number_field
from forecourt.operators.ranking import latest_per_key
from forecourt.sources.tables import read_table, is_successful_fetch, filter_successful


def parse_geocode_responses(lookups: DataFrame) -> DataFrame:
    """Add a ``hits`` column and the coordinates of the first hit.

    ``hits`` is null unless the lookup succeeded and returned a JSON array. Hits keep the provider's order, and there
    is no fallback to a later hit when the first is missing a coordinate.
    """
    hit = first_hit("hits")
    parsed_df = lookups.withColumn(
        "hits", json_array(F.when(is_successful_fetch(), F.col("body")))
    )
    return parsed_df.withColumns(
        {
            "latitude": number_field(hit, "$.lat"),
            "longitude": number_field(hit, "$.lon"),
        }
    )


def get_address_coordinates(lookups: DataFrame) -> DataFrame:
    """Return ``(address, latitude, longitude)`` from each address's latest successful lookup. Coordinates may be null."""
    coords_df = parse_geocode_responses(filter_successful(lookups)).select(
        "address", "latitude", "longitude", "fetched_at", "lookup_id"
    )
    return latest_per_key(coords_df, ["address"], ["fetched_at", "lookup_id"]).drop(
        "fetched_at", "lookup_id"
    )


def read_address_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_address_coordinates(read_table(spark, data_dir, "geocode_responses"))

"""Geospatial analysis of prices and stations. Points outside the region are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.times import month_start
from forecourt.operators.enrich import fill_missing_from_lookup
from forecourt.operators.frames import filter_not_null
from forecourt.operators.ranking import earliest_per_key, latest_per_key
from forecourt.operators.skew import apply_per_key, skew_aware_join
from forecourt.operators.spatial import (
    find_best_within_radius,
    single_linkage_clusters,
    find_nearest_within_radius,
)
from forecourt.sources.feed import (
    REPORT_ORDER,
    SERIES_KEY,
    read_feed,
    filter_valid_reports,
)
from forecourt.sources.geocodes import read_address_coordinates
from forecourt.sources.stations import COORDINATE_COLUMNS, REGION, read_register
from forecourt.workspace import materialize

COMPETITOR_RADIUS_KM = 5.0
ADBLUE_RADIUS_KM = 50.0
MARKET_LINK_DISTANCE_KM = 1.0
CELLS_PER_DEGREE = 4


def _read_geolocated_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    stations_df = read_register(spark, data_dir).filter(REGION.contains())
    return stations_df.withColumnsRenamed({"code": "id", "name": "station_name"})


def cheapest_nearby(
    spark: SparkSession, data_dir: str, radius_km: float = COMPETITOR_RADIUS_KM
) -> DataFrame:
    """For each station and fuel, count the competitors within the radius and find the cheapest by current price."""
    reports_df = filter_valid_reports(read_feed(spark, data_dir)).select(
        *SERIES_KEY, *REPORT_ORDER, "price"
    )
    latest_prices_df = latest_per_key(reports_df, SERIES_KEY, REPORT_ORDER).drop(
        *REPORT_ORDER
    )
    station_prices_df = skew_aware_join(
        _read_geolocated_stations(spark, data_dir),
        latest_prices_df,
        "station_name",
        "inner",
    )
    station_prices_df = materialize(
        station_prices_df.select("id", "fuel_code", "price", *COORDINATE_COLUMNS),
        "offers",
    )
    competitors_df = find_best_within_radius(
        station_prices_df, radius_km, "price", by=["fuel_code"]
    )
    return station_prices_df.join(
        competitors_df, ["id", "fuel_code"], "left"
    ).selectExpr(
        "id AS code",
        "fuel_code",
        "price",
        "coalesce(neighbours, 0) AS rival_count",
        "best_id AS rival_code",
        "best_rank AS rival_price",
        "distance_km",
    )


def nearest_adblue_station(
    spark: SparkSession, data_dir: str, radius_km: float = ADBLUE_RADIUS_KM
) -> DataFrame:
    """For each station not known to sell AdBlue, find the nearest one within the radius that does."""
    stations_df = _read_geolocated_stations(spark, data_dir)
    non_adblue_df = stations_df.filter("is_adblue_available IS NOT TRUE").select(
        "id", *COORDINATE_COLUMNS
    )
    nearest_df = find_nearest_within_radius(
        non_adblue_df,
        stations_df.filter("is_adblue_available").select("id", *COORDINATE_COLUMNS),
        radius_km,
    )
    return non_adblue_df.join(nearest_df, "id", "left").selectExpr(
        "id AS code", "nearest_id AS adblue_code", "distance_km"
    )


def local_markets(
    spark: SparkSession,
    data_dir: str,
    link_distance_km: float = MARKET_LINK_DISTANCE_KM,
) -> DataFrame:
    """Group stations into markets by single-linkage clustering. Each market is labelled by its lowest station code."""
    stations_df = _read_geolocated_stations(spark, data_dir).select(
        "id", "brand", *COORDINATE_COLUMNS
    )
    clustered_df = materialize(
        single_linkage_clusters(stations_df, link_distance_km).selectExpr(
            "id AS code", "brand", "cluster"
        ),
        "markets",
    )
    markets_df = clustered_df.groupBy("cluster").agg(
        F.min("code").alias("market_code"),
        F.count("*").alias("station_count"),
        F.count_distinct("brand").alias("brand_count"),
    )
    return skew_aware_join(clustered_df, markets_df, "cluster").drop("brand", "cluster")


def price_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average price per quarter-degree grid cell, fuel and month.

    Each report takes the coordinates of the geolocated station with the same name and the lowest code, falling back
    to its geocoded address.
    """
    group_cols = [*SERIES_KEY, "address", "month_start"]

    def aggregate_reports(reports_df: DataFrame) -> DataFrame:
        return (
            reports_df.distinct()
            .groupBy(*group_cols)
            .agg(F.count("*").alias("reports"), F.sum("price").alias("price_sum"))
        )

    feed_df = filter_valid_reports(read_feed(spark, data_dir)).withColumn(
        "month_start", month_start("updated_at")
    )
    prices_df = feed_df.select("report_id", *group_cols, "price")
    totals_df = materialize(
        apply_per_key(
            prices_df, ["station_name"], aggregate_reports, split_by=["report_id"]
        ),
        "totals",
    )
    stations_df = earliest_per_key(
        _read_geolocated_stations(spark, data_dir), ["station_name"], ["id"]
    ).select("station_name", *COORDINATE_COLUMNS)
    geocodes_df = read_address_coordinates(spark, data_dir).filter(REGION.contains())
    geolocated_df = skew_aware_join(
        totals_df, stations_df, "station_name", bounded=True
    )
    geolocated_df = fill_missing_from_lookup(
        geolocated_df,
        geocodes_df,
        "address",
        COORDINATE_COLUMNS,
        marker="geocoded",
        key_source=totals_df,
        bounded=True,
    )

    cell_row, cell_col = (
        F.floor(F.col(name) * CELLS_PER_DEGREE).cast("int")
        for name in COORDINATE_COLUMNS
    )
    return (
        filter_not_null(geolocated_df, "latitude")
        .groupBy(
            cell_row.alias("cell_row"),
            cell_col.alias("cell_col"),
            "fuel_code",
            "month_start",
        )
        .agg(
            F.expr("sum(reports) AS report_count"),
            F.expr("sum(if(geocoded, reports, 0)) AS geocoded_count"),
            F.expr("sum(price_sum) / sum(reports) AS mean_price"),
        )
    )

"""Validate source tables against data quality rules and reconcile them with each other."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.geo import great_circle_km
from forecourt.functions.numbers import nan_to_null
from forecourt.operators.frames import filter_not_null, union_all
from forecourt.operators.skew import apply_per_key, skew_aware_join
from forecourt.operators.timeline import as_of_join
from forecourt.session import run_concurrently
from forecourt.sources.feed import (
    MAX_PRICE,
    MIN_PRICE,
    POSTING_KEY,
    SERIES_KEY,
    has_required_keys,
    read_feed,
    filter_valid_reports,
)
from forecourt.sources.geocodes import read_address_coordinates
from forecourt.sources.stations import (
    COORDINATE_COLUMNS,
    REGION,
    parse_displayed_prices,
    read_register,
)
from forecourt.sources.tables import validate_schema, read_table
from forecourt.workspace import resolve_output_folder, materialize, write_parquet

DISTANCE_THRESHOLD_KM = 1.0
# Half the minimum price increment of 0.1 cents.
PRICE_TOLERANCE = 0.05


def get_report_rules() -> dict[str, Column]:
    """Return the failure condition for each report rule. A condition that evaluates to null is not a violation."""
    price = nan_to_null("price")
    return {
        "report_incomplete": ~has_required_keys()
        | F.isnull("address")
        | price.isNull(),
        "price_range": ~price.between(MIN_PRICE, MAX_PRICE),
        "postcode_form": ~F.col("postcode").rlike(r"\A[0-9]{4}\z"),
        "future_time": F.expr("updated_at > received_at"),
        "unknown_station": F.expr("station_name IS NOT NULL AND namesakes IS NULL"),
    }


def get_station_rules() -> dict[str, Column]:
    """Return the failure condition for each station rule."""
    missing_location = F.expr("latitude IS NULL OR longitude IS NULL")
    return {
        "station_incomplete": F.expr(
            "name IS NULL OR brand IS NULL OR address IS NULL"
        ),
        "name_shared": F.expr("namesakes > 1"),
        "location_missing": missing_location,
        "location_range": ~missing_location & ~REGION.contains(),
    }


def validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the price and station schemas, then count the rows that fail each of ten data quality rules.

    Failing rows are written to ``failed_reports`` and ``failed_stations``. Each row has a map from rule name to
    the number of copies of that row that fail the rule.
    """
    for table in ("price_reports", "stations"):
        validate_schema(spark, data_dir, table)
    folder = resolve_output_folder(spark, output_dir, "validation")
    feed = read_feed(spark, data_dir)
    register = read_register(spark, data_dir)
    name_counts = register.groupBy("name").agg(F.count("*").alias("namesakes"))

    def validate_reports() -> DataFrame:
        reports = _with_duplicate_and_match_counts(
            feed, name_counts.withColumnRenamed("name", "station_name")
        )
        violation_counts = {
            rule: F.when(condition, F.col("copies"))
            for rule, condition in get_report_rules().items()
        }
        violation_counts["report_repeated"] = F.col("copies") - 1
        return _write_and_count_violations(
            feed, reports, violation_counts, f"{folder}/failed_reports"
        )

    def validate_stations() -> DataFrame:
        violation_counts = {
            rule: condition.cast("long")
            for rule, condition in get_station_rules().items()
        }
        return _write_and_count_violations(
            register,
            skew_aware_join(register, name_counts, "name"),
            violation_counts,
            f"{folder}/failed_stations",
        )

    return union_all(run_concurrently(spark, validate_reports, validate_stations))


def _with_duplicate_and_match_counts(
    feed: DataFrame, name_counts: DataFrame
) -> DataFrame:
    """Return distinct reports with their ``copies`` count and matching station count, shuffling the feed once."""

    def count_duplicates(reports: DataFrame) -> DataFrame:
        return reports.groupBy(*feed.columns).agg(F.count("*").alias("copies"))

    return apply_per_key(
        feed,
        ["station_name"],
        lambda reports: count_duplicates(reports).join(
            name_counts, "station_name", "left"
        ),
        lambda reports: skew_aware_join(
            count_duplicates(reports), name_counts, "station_name", key_source=reports
        ),
        split_by=["report_id"],
    )


def _write_and_count_violations(
    source_df: DataFrame,
    checked_df: DataFrame,
    violation_counts: Mapping[str, Column],
    path: str,
) -> DataFrame:
    """Write the rows of ``checked_df`` that violate any rule, then sum the violations per rule from that output."""
    rule_names = F.lit(list(violation_counts))
    failed_rules = F.map_filter(
        F.map_from_arrays(rule_names, F.array(*violation_counts.values())),
        lambda _, count: count > 0,
    )
    invalid_df = checked_df.filter(F.greatest(*violation_counts.values()) > 0).select(
        *source_df.columns, failed_rules.alias("failed_rules")
    )
    totals = F.array(
        *(
            F.coalesce(F.sum(F.col("failed_rules")[rule]), F.lit(0))
            for rule in violation_counts
        )
    )
    return (
        write_parquet(invalid_df, path)
        .agg(F.map_from_arrays(rule_names, totals).alias("totals"))
        .select(F.explode("totals").alias("rule_name", "rows_failed"))
        .withColumn("rows_checked", source_df.select(F.count("*")).scalar())
        .selectExpr(
            "rule_name", "rows_checked", "rows_failed", "rows_failed = 0 AS passed"
        )
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched keys and fan-out for the join on station name, without running the join."""
    reports = read_feed(spark, data_dir).selectExpr(
        "station_name", "1 AS reports", "0 AS stations", "0 AS located"
    )
    stations = read_register(spark, data_dir).selectExpr(
        "name", "0", "1", "int(latitude IS NOT NULL)"
    )
    key_counts = (
        filter_not_null(reports.union(stations), "station_name")
        .groupBy("station_name")
        .agg(
            F.sum("reports").alias("report_rows"),
            F.sum("stations").alias("station_count"),
            F.sum("located").alias("located_count"),
        )
    )
    verdict = (
        F.when(F.col("report_rows") == 0, "silent")
        .when(F.col("station_count") == 0, "unregistered")
        .when(F.col("station_count") > 1, "ambiguous")
        .otherwise("matched")
    )
    return key_counts.withColumns(
        {
            "joined_rows": F.expr("report_rows * greatest(station_count, 1)"),
            "verdict": verdict,
        }
    )


def coordinate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station coordinates that are missing, swapped, outside the region or far from the geocoded address."""
    geocodes = read_address_coordinates(spark, data_dir).toDF(
        "address", "found_latitude", "found_longitude"
    )
    stations = skew_aware_join(read_register(spark, data_dir), geocodes, "address")
    distance = great_circle_km(
        *map(F.col, [*COORDINATE_COLUMNS, "found_latitude", "found_longitude"])
    )
    verdict = (
        F.when(F.expr("latitude IS NULL OR longitude IS NULL"), "missing")
        .when(REGION.contains("longitude", "latitude"), "swapped")
        .when(~REGION.contains(), "outside")
        .when(F.col("distance_km").isNull(), "unchecked")
        .when(F.col("distance_km") > DISTANCE_THRESHOLD_KM, "far")
        .otherwise("ok")
    )
    with_distance = stations.withColumn(
        "distance_km", F.when(REGION.contains(), distance)
    )
    return with_distance.select("code", verdict.alias("verdict"), "distance_km")


def live_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each price displayed by the station service with the feed's latest valid price as of the fetch time."""
    id_columns = ["response_id", "price_pos"]
    displayed_prices = parse_displayed_prices(
        read_table(spark, data_dir, "station_responses")
    )
    joined = as_of_join(
        materialize(
            displayed_prices.selectExpr(
                *id_columns, *SERIES_KEY, "price AS shown_price", "fetched_at"
            ),
            "shown",
        ),
        filter_valid_reports(read_feed(spark, data_dir)).select(
            "report_id", *POSTING_KEY, "price"
        ),
        SERIES_KEY,
        time="fetched_at",
        row_id=id_columns,
        version_time="updated_at",
        version_order=["report_id"],
    ).withColumn("feed_price", F.col("version.price"))
    difference = F.abs(F.col("shown_price") - F.col("feed_price"))
    verdict = (
        F.when(difference.isNull(), "unknown")
        .when(difference < PRICE_TOLERANCE, "agrees")
        .otherwise("differs")
    )
    return joined.select(
        *id_columns, *SERIES_KEY, "shown_price", "feed_price", verdict.alias("verdict")
    )

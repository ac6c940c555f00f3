"""Streaming enrichment, deduplication and aggregation of the live price feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.times import utc_timestamp_to_ntz
from forecourt.operators.enrich import fill_missing_from_lookup
from forecourt.plans.enrich.coordinates import with_station_location
from forecourt.sources.feed import (
    POSTING_KEY,
    REPORT_ORDER,
    SERIES_KEY,
    rejection_reason,
    filter_valid_reports,
)
from forecourt.sources.geocodes import read_address_coordinates
from forecourt.sources.stations import COORDINATE_COLUMNS, read_register
from forecourt.sources.tables import stream_table
from forecourt.streaming.backlog import process_feed_backlog
from forecourt.streaming.copies import deduplicate_stream
from forecourt.streaming.lateness import start_quarantine_sink
from forecourt.streaming.sinks import (
    BatchTable,
    KeyedTable,
    append_to_table,
    await_queries,
    for_each_batch,
)
from forecourt.workspace import resolve_output_folder, materialize


def _enriched_table(folder: str) -> BatchTable:
    schema = (
        "report_id bigint, station_name string, address string, fuel_code string, updated_at timestamp_ntz, "
        "price double, latitude double, longitude double, is_adblue_available boolean"
    )
    return BatchTable(f"{folder}/enriched", schema)


def start_enrichment(
    reports: DataFrame,
    stations: DataFrame,
    geocodes: DataFrame,
    folder: str,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append each report with its station's details to ``enriched``, filling missing coordinates from ``geocodes``.

    The join runs in ``foreachBatch`` because skewed station keys can only be detected and spread in a batch join.
    """
    geocodes = materialize(geocodes, "address-points")

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        enriched_df = fill_missing_from_lookup(
            with_station_location(batch, stations),
            geocodes,
            "address",
            COORDINATE_COLUMNS,
            key_source=batch,
        )
        _enriched_table(folder).write(enriched_df, batch_id)

    projected_df = reports.select(
        "report_id", "station_name", "address", "fuel_code", "updated_at", "price"
    )
    return [for_each_batch(projected_df, folder, "enriched", every, enrich_batch)]


def read_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return _enriched_table(folder).read(spark)


def stream_enrich_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add station details and geocoded coordinates to incoming price reports. Duplicate and late rows are kept."""
    folder = resolve_output_folder(spark, output_dir, "stream-enrich")
    reports = stream_table(spark, data_dir, "price_reports")
    await_queries(
        start_enrichment(
            reports,
            read_register(spark, data_dir),
            read_address_coordinates(spark, data_dir),
            folder,
        )
    )
    return read_enriched(spark, folder)


def start_deduplication(
    reports: DataFrame, folder: str, every: str | None = None
) -> list[StreamingQuery]:
    """Append the first valid, on-time report for each posting key and price to ``postings``."""
    postings = deduplicate_stream(
        filter_valid_reports(reports), [*SERIES_KEY, "price"], ["report_id"]
    ).select(*POSTING_KEY, "price", "report_id")
    postings_query = append_to_table(postings, folder, "postings", every)
    return [
        postings_query,
        start_quarantine_sink(reports, rejection_reason(), folder, every),
    ]


def read_postings(spark: SparkSession, folder: str) -> DataFrame:
    schema = "station_name string, fuel_code string, updated_at timestamp_ntz, price double, report_id bigint"
    return spark.read.schema(schema).parquet(f"{folder}/postings")


def stream_dedup_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each posting once, dropping redelivered and resent duplicates. A different price counts as a new row."""
    folder = resolve_output_folder(spark, output_dir, "stream-dedup")
    process_feed_backlog(spark, data_dir, folder, start_deduplication)
    return read_postings(spark, folder)


def _hourly_table(folder: str) -> KeyedTable:
    schema = (
        "fuel_code string, window_start timestamp_ntz, report_count bigint, "
        "min_price double, max_price double, mean_price double"
    )
    # A window's report_count only increases, so the row with the highest count is the latest version.
    return KeyedTable(
        f"{folder}/hourly", schema, ["fuel_code", "window_start"], ["report_count"]
    )


def start_hourly_prices(
    reports: DataFrame, folder: str, every: str | None = None
) -> list[StreamingQuery]:
    """Upsert aggregates into ``hourly``. Each window is emitted immediately and updated within the allowed lateness."""
    hourly_stats = (
        deduplicate_stream(
            filter_valid_reports(reports), ["report_id"], ["fuel_code", "price"]
        )
        .groupBy("fuel_code", F.window("event_time", "1 hour"))
        .agg(
            F.count("*").alias("report_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.avg("price").alias("mean_price"),
        )
        .withColumn("window", utc_timestamp_to_ntz(F.col("window.start")))
        .withColumnRenamed("window", "window_start")
    )
    table = _hourly_table(folder)
    upsert_query = for_each_batch(
        hourly_stats,
        folder,
        "hourly",
        every,
        lambda batch, _: table.upsert(batch),
        mode="update",
    )
    return [
        upsert_query,
        start_quarantine_sink(reports, rejection_reason(), folder, every),
    ]


def read_hourly_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _hourly_table(folder).read(spark)


def stream_hourly_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish hourly price statistics per fuel from the live feed, allowing reports to be up to a day late."""
    folder = resolve_output_folder(spark, output_dir, "stream-hourly")
    process_feed_backlog(spark, data_dir, folder, start_hourly_prices)
    return read_hourly_prices(spark, folder)


def _current_table(folder: str) -> KeyedTable:
    schema = "station_name string, fuel_code string, report_id bigint, updated_at timestamp_ntz, price double"
    return KeyedTable(f"{folder}/current", schema, SERIES_KEY, REPORT_ORDER)


def start_current_prices(
    reports: DataFrame, folder: str, every: str | None = None
) -> list[StreamingQuery]:
    """Upsert valid reports into ``current``. There is no lateness limit, and older reports never overwrite newer ones."""
    table = _current_table(folder)
    valid_reports = filter_valid_reports(reports).select(
        *SERIES_KEY, "report_id", "updated_at", "price"
    )
    return [
        for_each_batch(
            valid_reports,
            folder,
            "current",
            every,
            lambda batch, _: table.upsert(batch),
        )
    ]


def read_current_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _current_table(folder).read(spark)


def stream_current_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the current price per station and fuel from the live feed."""
    folder = resolve_output_folder(spark, output_dir, "stream-current")
    await_queries(
        start_current_prices(stream_table(spark, data_dir, "price_reports"), folder)
    )
    return read_current_prices(spark, folder)

"""Schemas and readers for the input tables, each stored as ``<table>.parquet`` in the data folder."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.documents import allow_duplicate_json_keys
from forecourt.workspace import Location

BATCH_FILES_CONFIG_KEY = "spark.forecourt.filesPerBatch"
DEFAULT_BATCH_FILES = 10_000

SCHEMAS = {
    "price_reports": (
        "report_id bigint, station_name string, address string, suburb string, postcode string, brand string, "
        "fuel_code string, updated_at timestamp_ntz, price double, received_at timestamp_ntz"
    ),
    "index_pages": "page_id bigint, url string, fetched_at timestamp_ntz, status int, html string",
    "price_files": "url string, fetched_at timestamp_ntz, status int, content binary",
    "stations": (
        "code string, name string, brand string, address string, "
        "location struct<latitude: double, longitude: double>, is_adblue_available boolean"
    ),
    "station_responses": "response_id bigint, area string, fetched_at timestamp_ntz, status int, body string",
    "geocode_responses": "lookup_id bigint, address string, fetched_at timestamp_ntz, status int, body string",
    "logo_searches": "brand string, status int, body string",
    "logo_images": "url string, status int, content_type string, content binary",
    "stored_logos": "img_path string, saved_at timestamp_ntz, content binary",
    "supplied_files": "url string, fetched_at timestamp_ntz, status int, content binary",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    allow_duplicate_json_keys(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, all_at_once: bool = False
) -> DataFrame:
    """Read the table as a file stream, oldest file first, picking up new files as they arrive.

    Each micro-batch is limited to ``spark.forecourt.filesPerBatch`` files unless ``all_at_once`` is set.
    """
    if not Location(spark, table_path(data_dir, name)).exists():
        raise FileNotFoundError(table_path(data_dir, name))
    reader = spark.readStream.schema(SCHEMAS[name])
    if not all_at_once:
        reader = reader.option(
            "maxFilesPerTrigger",
            spark.conf.get(BATCH_FILES_CONFIG_KEY, str(DEFAULT_BATCH_FILES)),
        )
    # The file source requires a directory or a glob. Use a glob so that single-file tables also work.
    return reader.parquet(f"{escape_glob(data_dir)}/{name}[.]parquet")


def escape_glob(folder: str) -> str:
    """Escape glob metacharacters so that the folder path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(folder).rstrip("/"))


def validate_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ``ValueError`` if a declared column is missing from the stored table or has the wrong type."""
    actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
    mismatches = [
        f"{column} should be {data_type} but is {actual_types.get(column, 'absent')}"
        for column, data_type in read_table(spark, data_dir, name).dtypes
        if actual_types.get(column) != data_type
    ]
    if mismatches:
        raise ValueError(f"Table {name}: " + "; ".join(mismatches))


def is_successful_fetch() -> Column:
    """Return whether a logged fetch has an HTTP status below 400. The result is never null."""
    return F.expr("status IS NOT NULL AND status < 400")


def fetch_failure_reason() -> Column:
    """Return the reason a logged fetch failed, or null if it succeeded."""
    return F.expr(
        "CASE WHEN status IS NULL THEN 'no answer' WHEN status >= 400 THEN 'HTTP status ' || status END"
    )


def filter_successful(fetches: DataFrame) -> DataFrame:
    """Keep only successful fetches. Failed ones may contain error pages, which must not be parsed as data."""
    return fetches.filter(is_successful_fetch())

"""Streaming ingestion of archive files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forecourt.sources import sheets
from forecourt.sources.archive import PRICE_COLUMNS, PRICE_FIELDS
from forecourt.sources.tables import stream_table
from forecourt.streaming.sinks import append_to_table, await_queries
from forecourt.workspace import resolve_output_folder

_SCHEMA = (
    "url string, problem string, station_name string, address string, suburb string, postcode string, brand string, "
    "fuel_code string, updated_at timestamp_ntz, price double, outcome string"
)


def start_file_ingest(
    files: DataFrame, folder: str, every: str | None = None
) -> list[StreamingQuery]:
    """Append each file's price rows to the ``archive`` table, or one error row if the file could not be loaded.

    The table is partitioned by ``outcome``, so prices and quarantined files are decoded once and committed together.
    """
    decoded_df = sheets.read_fields(files.drop("fetched_at"), PRICE_FIELDS)
    filtered_df = decoded_df.filter("row_no > 0 OR outcome IN ('failed', 'unreadable')")
    output_df = filtered_df.select("url", "outcome", "problem", *PRICE_COLUMNS)
    return [
        append_to_table(output_df, folder, "archive", every, partition_by=["outcome"])
    ]


def _read_archive(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(f"{folder}/archive")


def read_ingested_prices(spark: SparkSession, folder: str) -> DataFrame:
    return (
        _read_archive(spark, folder)
        .filter("outcome = 'loaded'")
        .select("url", *PRICE_COLUMNS)
    )


def read_quarantined_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        _read_archive(spark, folder)
        .filter("outcome != 'loaded'")
        .select("url", "outcome", "problem")
    )


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the downloaded files as a stream and return the resulting price table."""
    folder = resolve_output_folder(spark, output_dir, "stream-files")
    await_queries(
        start_file_ingest(stream_table(spark, data_dir, "price_files"), folder)
    )
    return read_ingested_prices(spark, folder)

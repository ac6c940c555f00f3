"""Export the price feed."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.feed import read_feed
from forecourt.sources.tsv import write_tsv
from forecourt.workspace import resolve_output_folder


def tsv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full feed as TSV, overwriting any previous export, and return the data read back from it.

    The round trip is lossless, except that null, empty strings and NaN become indistinguishable.
    """
    return write_tsv(
        read_feed(spark, data_dir),
        f"{resolve_output_folder(spark, output_dir, 'feed')}/price_reports.tsv",
    )

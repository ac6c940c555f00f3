"""Reader and shared validation rules for the live price feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.sources.tables import read_table

# Cents per litre. Out-of-range prices are placeholders, data entry errors or amounts in dollars.
MIN_PRICE, MAX_PRICE = 50, 400

# Allowed lateness: the maximum delay between a price taking effect and its report arriving.
MAX_LATENESS_HOURS = 24

# Reports for the same station and fuel form a time series, in which later reports supersede earlier ones.
SERIES_KEY = ["station_name", "fuel_code"]
REPORT_ORDER = ["updated_at", "report_id"]
POSTING_KEY = [*SERIES_KEY, "updated_at"]


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_reports")


def has_required_keys() -> Column:
    """Check that the station, fuel and timestamp are all non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in POSTING_KEY))


def has_plausible_price() -> Column:
    """Check that the price is within the valid range. Evaluates to false for null and NaN."""
    return F.expr(
        f"price IS NOT NULL AND price >= {MIN_PRICE} AND price <= {MAX_PRICE}"
    )


def rejection_reason() -> Column:
    """Return the reason a report is invalid, or null if it is valid."""
    null_checks = [
        F.when(F.col(name).isNull(), f"no {name}") for name in [*POSTING_KEY, "price"]
    ]
    return F.coalesce(*null_checks, F.when(~has_plausible_price(), "implausible price"))


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that have all required keys and a plausible price."""
    return reports.filter(has_required_keys() & has_plausible_price())


def deduplicate_reports(reports: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``report_id`` and ``columns``, dropping redeliveries, which are exact duplicate rows."""
    return reports.select("report_id", *columns).distinct()

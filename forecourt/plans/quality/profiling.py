"""Profile the price feed and detect anomalies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from forecourt.functions.numbers import is_finite, nan_to_null
from forecourt.functions.times import month_start, seconds_between
from forecourt.operators.frames import column, filter_not_null, is_missing
from forecourt.operators.quantiles import exact_quantiles
from forecourt.operators.ranking import top_k
from forecourt.operators.skew import apply_per_key, skew_aware_join
from forecourt.sources.feed import (
    POSTING_KEY,
    deduplicate_reports,
    has_required_keys,
    read_feed,
)
from forecourt.workspace import materialize

IQR_MULTIPLIER = 1.5
# Prices within floating-point error of a Tukey fence are not outliers.
IQR_FENCE_TOLERANCE = 0.001
INACTIVITY_DAYS = 30
SAMPLE_SIZE = 20


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with exact missing and distinct counts, top frequency and maximum string length.

    The table is scanned once. Values are pre-aggregated before the shuffle, so frequent values do not cause skew.
    """
    aliases = [f"value_{index}" for index in range(len(df.columns))]
    values = df.select(
        *(F.when(~is_missing(df, name), column(name)) for name in df.columns)
    ).toDF(*aliases)
    string_columns = [
        alias
        for alias, field in zip(aliases, df.schema)
        if isinstance(field.dataType, StringType)
    ]
    column_name = F.coalesce(
        *(
            F.when(F.grouping(alias) == 0, name)
            for alias, name in zip(aliases, df.columns)
        )
    )
    frequencies = (
        values.groupingSets([[alias] for alias in aliases], *aliases)
        .agg(column_name.alias("column_name"), F.count("*").alias("rows"))
        .select(
            "column_name",
            "rows",
            F.expr(" OR ".join(f"{alias} IS NOT NULL" for alias in aliases)).alias(
                "present"
            ),
            F.length(F.coalesce(*string_columns, F.lit(None).cast("string"))).alias(
                "length"
            ),
        )
    )
    # Add a zero-count row per column so that an empty table still produces a profile.
    zero_counts = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)), F.lit(0), F.lit(False), F.lit(None)
    )
    return (
        frequencies.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(if(present, 0, rows)) AS missing_count"),
            F.expr("count_if(present) AS distinct_count"),
            F.expr("max(if(present, rows, 0)) AS top_count"),
            F.expr("max(length) AS max_length"),
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the price feed: missing values, distinct values and skew."""
    return profile_columns(read_feed(spark, data_dir))


def repeated_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate postings and distinguish harmless duplicates from price conflicts.

    ``repeat_kind`` is ``conflict`` if the prices differ, ``resent`` if the prices match but the report IDs differ,
    and ``redelivered`` otherwise.
    """

    def aggregate_postings(reports: DataFrame) -> DataFrame:
        # Each report has one price, so the distinct report counts per price can safely be summed.
        price_counts = reports.groupBy(*POSTING_KEY, "price").agg(
            F.count("*").alias("rows"), F.count_distinct("report_id").alias("reports")
        )
        return price_counts.groupBy(*POSTING_KEY).agg(
            F.sum("rows").alias("row_count"),
            F.sum("reports").alias("report_count"),
            F.count("price").alias("price_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )

    def aggregate_duplicate_postings(reports: DataFrame) -> DataFrame:
        # Nearly all postings are unique. For non-hot keys, a single window sort filters them out before aggregation.
        with_group_size = reports.withColumn(
            "size", F.count("*").over(Window.partitionBy(*POSTING_KEY))
        )
        return aggregate_postings(with_group_size.filter("size > 1"))

    feed = (
        read_feed(spark, data_dir)
        .filter(has_required_keys())
        .withColumn("price", nan_to_null("price"))
    )
    postings = apply_per_key(
        feed,
        POSTING_KEY,
        aggregate_duplicate_postings,
        compute_hot=aggregate_postings,
        split_by=["report_id"],
    )
    repeat_kind = F.expr(
        "CASE WHEN price_count > 1 THEN 'conflict' WHEN report_count > 1 THEN 'resent' ELSE 'redelivered' END"
    )
    return postings.filter("row_count > 1").withColumn("repeat_kind", repeat_kind)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices outside Tukey's fences for their fuel and month, using exact quartiles of all finite prices."""
    group_keys = ["fuel_code", "month_start"]
    reports = filter_not_null(
        read_feed(spark, data_dir), "fuel_code", "updated_at"
    ).filter(is_finite(F.col("price")))
    reports = reports.select(
        "report_id",
        "fuel_code",
        month_start("updated_at").alias("month_start"),
        "price",
    )
    quartiles = materialize(
        exact_quantiles(
            reports.distinct(), group_keys, "price", {"q1": 0.25, "q3": 0.75}
        ),
        "quartiles",
    )
    price = F.col("price")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = IQR_MULTIPLIER * (q3 - q1)
    side = F.when(q1 - margin - price > IQR_FENCE_TOLERANCE, "low").when(
        price - (q3 + margin) > IQR_FENCE_TOLERANCE, "high"
    )
    return (
        skew_aware_join(reports, quartiles, group_keys, "inner")
        .withColumn("side", side)
        .filter("side IS NOT NULL")
        .distinct()
    )


def reporting_gaps(
    spark: SparkSession, data_dir: str, days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Find gaps longer than ``days`` in each station's reports, including gaps still open at the end of the feed."""
    feed = read_feed(spark, data_dir)
    end_of_feed = feed.select(F.max("updated_at")).scalar()
    # A gap longer than ``days`` cannot fit in a bucket that wide, so only each bucket's first and last report matter.
    time_bucket = F.floor(F.unix_date(F.to_date("updated_at")) / days).alias("block")
    gap_seconds = seconds_between(F.col("gap_start"), F.col("gap_end"))
    return (
        filter_not_null(feed, "station_name", "updated_at")
        .groupBy("station_name", time_bucket)
        .agg(
            F.min("updated_at").alias("first_at"),
            F.max("updated_at").alias("gap_start"),
        )
        .withColumn(
            "next_at",
            F.lead("first_at").over(
                Window.partitionBy("station_name").orderBy("block")
            ),
        )
        .withColumn("gap_end", F.coalesce("next_at", end_of_feed))
        .filter(gap_seconds > days * 86_400)
        .withColumns(
            {
                "gap_hours": F.floor(gap_seconds.cast("long") / 3600),
                "ongoing": F.isnull("next_at"),
            }
        )
        .select("station_name", "gap_start", "gap_end", "gap_hours", "ongoing")
    )


def review_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Draw a deterministic sample stratified by brand and fuel, weighting each report by how many it represents."""
    strata_keys = ["brand", "fuel_code"]
    reports = deduplicate_reports(
        filter_not_null(read_feed(spark, data_dir), *strata_keys),
        *strata_keys,
        "station_name",
    )
    sampled = top_k(
        reports,
        strata_keys,
        [F.sha2(F.col("report_id").cast("string"), 256)],
        size,
        "draw",
    )
    weights = reports.groupBy(*strata_keys).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(size))).alias("weight")
    )
    return sampled.join(weights, strata_keys).select(
        "report_id", *strata_keys, "station_name", "weight"
    )

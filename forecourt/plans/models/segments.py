"""Cluster stations by pricing behaviour."""

from collections.abc import Mapping
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.times import month_start
from forecourt.operators.skew import apply_per_key, skew_aware_join
from forecourt.session import run_concurrently
from forecourt.sources.feed import (
    SERIES_KEY,
    deduplicate_reports,
    read_feed,
    filter_valid_reports,
)
from forecourt.workspace import resolve_output_folder, materialize, write_parquet

NUM_CLUSTERS = 5
# Outlier stations can make a single k-means run converge to a poor local optimum, so keep the best of several runs.
NUM_RESTARTS = 4


def build_pricing_features(reports: DataFrame) -> DataFrame:
    """Compute each station's report count, fuel count and mean ratio of price to the fuel's monthly average."""
    market_keys = ["fuel_code", "month"]
    station_month_keys = ["station_name", *market_keys]

    def aggregate_by_month(df: DataFrame) -> DataFrame:
        deduplicated = deduplicate_reports(df, *station_month_keys, "price")
        return deduplicated.groupBy(*station_month_keys).agg(
            F.count("*").alias("reports"), F.sum("price").alias("price_sum")
        )

    def aggregate_by_series(df: DataFrame) -> DataFrame:
        return df.groupBy(*SERIES_KEY).agg(
            F.expr("sum(reports) AS reports"),
            F.expr("sum(price_sum / level) AS ratios"),
        )

    with_month = reports.withColumn("month", month_start("updated_at"))
    monthly_totals = materialize(
        apply_per_key(
            with_month, station_month_keys, aggregate_by_month, split_by=["report_id"]
        ),
        "cells",
    )
    market_averages = materialize(
        monthly_totals.groupBy(*market_keys).agg(
            F.expr("sum(price_sum) / sum(reports) AS level")
        ),
        "levels",
    )
    return (
        apply_per_key(
            skew_aware_join(monthly_totals, market_averages, market_keys, bounded=True),
            SERIES_KEY,
            aggregate_by_series,
        )
        .groupBy("station_name")
        .agg(
            F.sum("reports").alias("report_count"),
            F.count("fuel_code").alias("fuel_count"),
            F.expr("sum(ratios) / sum(reports) AS price_ratio"),
        )
    )


def standardise(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add each feature scaled to zero mean and unit variance. Features constant up to rounding error become 0."""
    stats = df.agg(
        *(F.array(F.avg(value), F.stddev_pop(value)) for value in features.values())
    ).first()
    scaled = {
        name: (value - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
        for (name, value), (mean, stddev) in zip(features.items(), stats)
    }
    return df.withColumns(scaled)


def station_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment stations by price level, reporting frequency and fuel count, using k-means on standardised features.

    Each segment's size and centroid are written to ``segments``.
    """
    station_stats = materialize(
        build_pricing_features(filter_valid_reports(read_feed(spark, data_dir))),
        "habits",
    )
    features = {
        "activity": F.log("report_count"),
        "range": F.col("fuel_count"),
        "level": F.col("price_ratio"),
    }
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        standardise(station_stats, features)
    )
    if station_stats.isEmpty():
        segmented = vectors.withColumn("segment", F.lit(0))
    else:
        estimators = [
            KMeans(k=NUM_CLUSTERS, seed=seed, tol=0.02, predictionCol="segment")
            for seed in range(NUM_RESTARTS)
        ]
        models = run_concurrently(
            spark, *(partial(estimator.fit, vectors) for estimator in estimators)
        )
        segmented = min(models, key=lambda model: model.summary.trainingCost).transform(
            vectors
        )
    centroids = segmented.groupBy("segment").agg(
        F.count("*").alias("station_count"),
        *(F.avg(name).alias(name) for name in [*station_stats.columns[1:], *features]),
    )
    write_parquet(
        centroids, f"{resolve_output_folder(spark, output_dir, 'segments')}/segments"
    )
    return segmented.select(*station_stats.columns, "segment")

"""One-step-ahead forecasts of the daily price for each postcode and fuel."""

import logging

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.operators.frames import filter_not_null
from forecourt.operators.skew import apply_per_key
from forecourt.sources.feed import deduplicate_reports, read_feed, filter_valid_reports
from forecourt.workspace import resolve_output_folder, materialize, write_parquet

log = logging.getLogger(__name__)

# Moving average window sizes, in observations, for the recent level, the price cycle and the long-term level.
SMOOTHING_SPANS = (3, 10, 60)

_SERIES_KEY = ["postcode", "fuel_code"]
_BASE_COLUMNS = [*_SERIES_KEY, "price_date", "actual_price", "last_price"]
_FEATURES = {"gap": "gap"} | {
    f"{prefix}_{span}": f"(mean_{span} - last_price) * {factor}"
    for span in SMOOTHING_SPANS
    for prefix, factor in [
        ("pull", "1"),
        ("pull_by_gap", "gap"),
        ("pull_by_noise", "noise"),
    ]
}


def lagged_features(reports: DataFrame) -> DataFrame:
    """Return one row per series and date, except each series' first, with features computed from earlier dates only.

    The ``pull`` features measure mean reversion: a moving average minus the last value. Interaction terms let them
    carry more weight after a long gap, and when the last value is based on few reports.
    """
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy("price_date")
    lag_columns = {
        "last_price": F.lag("actual_price").over(series_window),
        "gap": F.log(F.datediff("price_date", F.lag("price_date").over(series_window))),
        "noise": 1 / F.lag("reports").over(series_window),
        **{
            f"mean_{span}": F.avg("actual_price").over(
                series_window.rowsBetween(-span, -1)
            )
            for span in SMOOTHING_SPANS
        },
    }
    return (
        deduplicate_reports(
            reports, *_SERIES_KEY, F.to_date("updated_at").alias("price_date"), "price"
        )
        .groupBy(*_SERIES_KEY, "price_date")
        .agg(F.avg("price").alias("actual_price"), F.count("*").alias("reports"))
        .withColumns(lag_columns)
        .filter("last_price IS NOT NULL")
        .selectExpr(
            *_BASE_COLUMNS,
            *(f"{formula} AS {name}" for name, formula in _FEATURES.items()),
        )
    )


def price_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: str = "2025-01-01",
) -> DataFrame:
    """Forecast each postcode's mean daily price per fuel, one step ahead, for all dates from ``cut_off``.

    A single ridge regression for all series, trained on earlier dates, predicts the change from the last value. Its
    root mean squared error is written to ``evaluation`` alongside that of a naive last-value baseline.
    """
    folder = resolve_output_folder(spark, output_dir, "price-forecast")
    reports = filter_not_null(
        filter_valid_reports(read_feed(spark, data_dir)), "postcode"
    )
    features = materialize(
        apply_per_key(reports, _SERIES_KEY, lagged_features, split_by=["report_id"]),
        "features",
    )
    examples = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(features)
    is_training = F.col("price_date") < F.lit(cut_off).cast("date")
    training = examples.filter(is_training).withColumn(
        "label", F.col("actual_price") - F.col("last_price")
    )
    if training.filter("label != 0").isEmpty():
        predictions = examples.filter(~is_training).withColumn("prediction", F.lit(0.0))
    else:
        predictions = (
            LinearRegression(regParam=0.01, solver="normal")
            .fit(training)
            .transform(examples.filter(~is_training))
        )
    forecasts = predictions.selectExpr(
        *_BASE_COLUMNS, "last_price + prediction AS forecast_price"
    )
    metrics = forecasts.selectExpr(
        "sqrt(avg(pow(forecast_price - actual_price, 2))) AS model_rmse",
        "sqrt(avg(pow(last_price - actual_price, 2))) AS baseline_rmse",
    )
    log.info(
        "Forecast error: %s",
        write_parquet(metrics, f"{folder}/evaluation").first().asDict(),
    )
    return forecasts

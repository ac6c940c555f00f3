"""Price prediction and anomaly detection for reported prices."""

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import is_finite
from forecourt.operators.skew import apply_per_key, skew_aware_join
from forecourt.operators.timeline import Timeline
from forecourt.plans.analytics.networks import PRICE_HIKE_THRESHOLD_CENTS
from forecourt.plans.models.effects import PriceEffects
from forecourt.sources.feed import (
    POSTING_KEY,
    SERIES_KEY,
    deduplicate_reports,
    has_plausible_price,
    has_required_keys,
    read_feed,
    filter_valid_reports,
)
from forecourt.sources.stations import read_register
from forecourt.workspace import resolve_output_folder, materialize, write_parquet

log = logging.getLogger(__name__)

HOLDOUT_DAYS = (10, 20, 30)

# A report is classified as a typo when its residual is at least this multiple of its station's error scale.
TYPO_SCORE_THRESHOLD = 12.0
# A station's error scale is the mean of its capped residuals (the "surprise" column), smoothed with a prior.
_SURPRISE_CAP_CENTS = 10.0
_PRIOR_CENTS = 2.0
_PRIOR_REPORTS = 10
# Lower bound on the error scale, so that very stable stations do not get inflated scores.
_MIN_ERROR_SCALE_CENTS = 1.5
# A price is in the wrong unit if moving its decimal point brings it within this factor of the estimate.
_UNIT_TOLERANCE = 1.175

_FEATURES = [*POSTING_KEY, "brand", "postcode"]


def price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a price model on station, brand, postcode, fuel and time, and score the held-out reports.

    Reports from the 10th, 20th and 30th of each month are held out. The model is saved as ``model`` and reloaded
    for scoring. Its mean absolute error is written to ``evaluation`` alongside that of a per-fuel mean baseline.
    """
    folder = resolve_output_folder(spark, output_dir, "price-model")
    feed = filter_valid_reports(read_feed(spark, data_dir))
    reports = deduplicate_reports(feed, *_FEATURES, "price")
    is_holdout = F.dayofmonth(F.to_date("updated_at")).isin(*HOLDOUT_DAYS)
    PriceEffects.fit(feed.filter(~is_holdout), f"{folder}/model")

    scored = PriceEffects.load(spark, f"{folder}/model").predict(
        reports.filter(is_holdout), key_source=feed
    )
    scored = scored.select(
        "report_id", "fuel_code", "price", "baseline_price", "predicted_price"
    ).dropna()
    predictions = write_parquet(scored, f"{folder}/predictions")
    metrics = predictions.selectExpr(
        "avg(abs(predicted_price - price)) AS model_mae",
        "avg(abs(baseline_price - price)) AS baseline_mae",
    )
    log.info(
        "Held-out error: %s",
        write_parquet(metrics, f"{folder}/evaluation").first().asDict(),
    )
    return predictions


def price_anomaly_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute an anomaly score for every priced report, distinguishing typos from real price hikes.

    The residual is the distance to the closest of three reference prices: the model's estimate (which reflects nearby
    stations and the registered brand), the previous posting and the next posting. A real hike persists or is matched
    nearby, whereas a typo is far from all three, however often it is resent. The score is the residual divided by the
    station's error scale, and is null for a fuel with no valid prices. ``verdict`` is ``normal``, ``hike``, ``slip``
    (a typo), ``wrong_unit`` (off by a power of ten) or ``placeholder`` (any other implausible price).
    """
    folder = resolve_output_folder(spark, output_dir, "anomaly-model")
    priced_reports = read_feed(spark, data_dir).filter(
        has_required_keys() & is_finite(F.col("price"))
    )
    feed = materialize(
        _with_registered_brand(priced_reports, read_register(spark, data_dir)),
        "reports",
    )
    PriceEffects.fit(filter_valid_reports(feed), f"{folder}/model")
    residuals = materialize(
        _compute_residuals(feed, PriceEffects.load(spark, f"{folder}/model")),
        "surprises",
    )

    capped_residual = F.least("surprise", F.lit(_SURPRISE_CAP_CENTS))
    smoothed_mean = (F.sum(capped_residual) + _PRIOR_CENTS * _PRIOR_REPORTS) / (
        F.count("*") + _PRIOR_REPORTS
    )
    error_scales = residuals.groupBy("station_name").agg(
        F.greatest(smoothed_mean, F.lit(_MIN_ERROR_SCALE_CENTS)).alias("usual_surprise")
    )
    return (
        skew_aware_join(
            residuals,
            write_parquet(error_scales, f"{folder}/station_habits"),
            "station_name",
            bounded=True,
        )
        .withColumn("score", F.col("surprise") / F.col("usual_surprise"))
        .select(
            "report_id",
            *POSTING_KEY,
            "price",
            "expected_price",
            "score",
            _classify_anomaly().alias("verdict"),
        )
    )


def _with_registered_brand(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Deduplicate reports, overriding the reported brand where the register has a single brand for the station name."""
    registered_brands = stations.groupBy(F.col("name").alias("station_name")).agg(
        F.expr("if(min(brand) = max(brand), min(brand), NULL) AS registered_brand")
    )

    def resolve_brand_and_deduplicate(joined: DataFrame) -> DataFrame:
        return deduplicate_reports(
            joined.withColumn("brand", F.coalesce("registered_brand", "brand")),
            *_FEATURES,
            "price",
        )

    return apply_per_key(
        reports,
        ["station_name"],
        lambda regular_rows: resolve_brand_and_deduplicate(
            regular_rows.join(registered_brands, "station_name", "left")
        ),
        lambda hot_rows: resolve_brand_and_deduplicate(
            skew_aware_join(hot_rows, registered_brands, "station_name", bounded=True)
        ),
    )


def _with_adjacent_prices(feed: DataFrame) -> DataFrame:
    """Add the prices of the previous two valid postings and the next one, or nulls if the report's posting is invalid.

    A posting takes its price from its *closing* report: the last valid one, which sorts last within the posting.
    """
    reports = feed.withColumn("is_usable", has_plausible_price())
    timeline = Timeline(
        reports,
        SERIES_KEY,
        ["updated_at", "is_usable", "report_id", "price", "brand", "postcode"],
    )
    rows = timeline.following(timeline.arrange(reports), "updated_at", "next_at")
    is_closing_report = F.expr("is_usable AND next_at IS DISTINCT FROM updated_at")
    rows = timeline.previous(
        rows.withColumn("posted", F.when(is_closing_report, F.col("price"))),
        "posted",
        "previous_price",
    )
    rows = rows.withColumn(
        "replaced", F.when(is_closing_report, F.col("previous_price"))
    )
    rows = timeline.upcoming(
        timeline.previous(rows, "replaced", "price_before_that"), "posted", "next_price"
    )
    rows = rows.withColumn(
        "closing", F.when(is_closing_report, F.struct("updated_at", "next_price"))
    )
    closing_report = F.coalesce("closing", "next_closing")
    adjacent_prices = {
        "previous_price": F.col("previous_price"),
        "price_before_that": F.col("price_before_that"),
        "next_price": closing_report["next_price"],
    }
    has_valid_posting = closing_report["updated_at"] == F.col("updated_at")
    return timeline.upcoming(rows, "closing", "next_closing").select(
        *feed.columns,
        *(
            F.when(has_valid_posting, price).alias(name)
            for name, price in adjacent_prices.items()
        ),
    )


def _compute_residuals(feed: DataFrame, model: PriceEffects) -> DataFrame:
    """Return each report with ``expected_price``, ``surprise`` (its residual) and ``rise`` over the previous postings."""
    price = F.col("price")
    residual = F.least(
        *(
            F.abs(price - F.col(name))
            for name in ("predicted_price", "previous_price", "next_price")
        )
    )
    # Measure from the higher of the two previous prices, so that correcting a too-low typo is not classified as a hike.
    price_increase = price - F.greatest("previous_price", "price_before_that")
    return (
        model.predict(_with_adjacent_prices(feed), key_source=feed)
        .withColumns({"surprise": residual, "rise": price_increase})
        .selectExpr(
            "report_id",
            *POSTING_KEY,
            "price",
            "predicted_price AS expected_price",
            "surprise",
            "rise",
        )
    )


def _classify_anomaly() -> Column:
    log_ratio = F.log10(F.try_divide("price", "expected_price"))
    is_wrong_unit = (F.rint(log_ratio) != 0) & (
        F.abs(log_ratio - F.rint(log_ratio)) < math.log10(_UNIT_TOLERANCE)
    )
    return (
        F.when(is_wrong_unit, "wrong_unit")
        .when(~has_plausible_price(), "placeholder")
        .when(F.col("score") >= TYPO_SCORE_THRESHOLD, "slip")
        .when(F.col("rise") > PRICE_HIKE_THRESHOLD_CENTS, "hike")
        .otherwise("normal")
    )

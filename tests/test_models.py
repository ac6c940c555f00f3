"""Tests for model accuracy on held-out data and for data leakage."""

import math
import random
from collections import Counter
from datetime import date, datetime
from statistics import fmean

import numpy as np
import pytest

from forecourt import jobs
from tests import plain
from tests.support import (
    assert_same_rows,
    at,
    read_rows,
    make_report,
    collect_rows,
    make_station,
    write_data,
)


def is_held_out(row: dict) -> bool:
    return row["updated_at"].day in (10, 20, 30)


def test_price_model_beats_per_fuel_mean_baseline(spark, data_dir, tmp_path):
    reports = plain.read_valid_reports(data_dir)
    train_by_fuel = plain.group_by(
        (row for row in reports if not is_held_out(row)), lambda row: row["fuel_code"]
    )
    mean_prices = {
        fuel: fmean(row["price"] for row in rows)
        for fuel, rows in train_by_fuel.items()
    }
    predictions = collect_rows(jobs.price_model(spark, data_dir, tmp_path))
    held_out = [
        row for row in reports if is_held_out(row) and row["fuel_code"] in mean_prices
    ]
    assert_same_rows(
        [row[:4] for row in predictions],
        [
            (r["report_id"], r["fuel_code"], r["price"], mean_prices[r["fuel_code"]])
            for r in held_out
        ],
    )
    model_mae, baseline_mae = (
        fmean(abs(row[index] - row[2]) for row in predictions) for index in (4, 3)
    )
    assert model_mae <= 0.6 * baseline_mae
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/evaluation"), [(model_mae, baseline_mae)]
    )


def test_held_out_prices_do_not_leak_into_predictions(spark, small_dir, tmp_path):
    unseen_report = make_report(
        -1,
        station_name="Never seen",
        brand=None,
        postcode=None,
        updated_at=datetime(2030, 1, 10),
    )
    reports = [*plain.read_valid_reports(small_dir), unseen_report]
    perturbed_reports = [
        {**row, "price": 399.0} if is_held_out(row) else row for row in reports
    ]
    original_predictions, perturbed_predictions = (
        collect_rows(
            jobs.price_model(
                spark, write_data(tmp_path / name, price_reports=rows)
            ).drop("price")
        )
        for name, rows in (("first", reports), ("second", perturbed_reports))
    )
    assert_same_rows(original_predictions, perturbed_predictions)
    assert min(original_predictions)[0] == -1 and all(
        math.isfinite(row[-1]) for row in original_predictions
    )


def test_price_forecast_beats_last_value_baseline(spark, data_dir):
    reports = (
        row for row in plain.read_valid_reports(data_dir) if row["postcode"] is not None
    )
    daily_reports = plain.group_by(
        reports,
        lambda row: (row["postcode"], row["fuel_code"], row["updated_at"].date()),
    )
    daily_means = [
        (*key, fmean(row["price"] for row in daily_reports[key]))
        for key in sorted(daily_reports)
    ]
    expected = [
        (*current, previous[3])
        for previous, current in zip(daily_means, daily_means[1:])
        if previous[:2] == current[:2] and current[2] >= date(2025, 1, 1)
    ]
    forecasts = collect_rows(jobs.price_forecast(spark, data_dir))
    assert_same_rows([row[:5] for row in forecasts], expected)
    model_rmse, baseline_rmse = (
        math.sqrt(fmean((row[index] - row[3]) ** 2 for row in forecasts))
        for index in (5, 4)
    )
    assert model_rmse <= 0.92 * baseline_rmse


def test_price_forecast_has_no_lookahead_leakage(spark, small_dir, tmp_path):
    reports = plain.read_valid_reports(small_dir)
    cutoff_date = reports[-300]["updated_at"].date()
    perturbed_reports = [
        {**row, "price": 399.0} if row["updated_at"].date() >= cutoff_date else row
        for row in reports
    ]

    def forecast_through_cutoff(name: str, rows: list[dict]) -> list[tuple]:
        forecasts_df = jobs.price_forecast(
            spark, write_data(tmp_path / name, price_reports=rows)
        )
        return collect_rows(
            forecasts_df.filter(forecasts_df.price_date <= cutoff_date).drop(
                "actual_price"
            )
        )

    original_forecasts = forecast_through_cutoff("first", reports)
    assert any(row[2] == cutoff_date for row in original_forecasts)
    assert_same_rows(
        forecast_through_cutoff("second", perturbed_reports), original_forecasts
    )


def test_price_forecast_falls_back_to_last_value_without_training_data(spark, tmp_path):
    reports = [
        make_report(n, updated_at=datetime(2025, 2, n), price=100.0 + n) for n in (1, 2)
    ]
    assert (
        jobs.price_forecast(spark, write_data(tmp_path, price_reports=reports))
        .first()
        .forecast_price
        == 101
    )


def test_adblue_classifier_meets_auc_threshold_on_labelled_stations(
    spark, data_dir, tmp_path
):
    scored = collect_rows(jobs.adblue_classifier(spark, data_dir, tmp_path))
    assert_same_rows(
        [row[:2] for row in scored],
        [
            (row["code"], row["is_adblue_available"])
            for row in read_rows(data_dir, "stations")
        ],
    )
    assert all(0 <= row[2] <= 1 for row in scored)
    auc = fmean(
        (pos[2] > neg[2]) + (pos[2] == neg[2]) / 2
        for pos in scored
        if pos[1]
        for neg in scored
        if neg[1] is False
    )
    assert auc >= 0.75
    assert spark.read.parquet(f"{tmp_path}/evaluation").first()[0] == pytest.approx(
        auc, abs=0.01
    )


def test_station_label_does_not_leak_into_its_own_score(spark, small_dir, tmp_path):
    stations = read_rows(small_dir, "stations")
    probabilities = []
    for label in (True, False):
        input_dir = write_data(
            tmp_path / str(label),
            stations=[
                *stations,
                make_station("X", "X", 0, 0, is_adblue_available=label),
            ],
        )
        probabilities.append(
            jobs.adblue_classifier(spark, input_dir)
            .filter("code = 'X'")
            .first()
            .probability
        )
    assert probabilities[0] == pytest.approx(probabilities[1])
    single_station_dir = write_data(
        tmp_path / "alone",
        stations=[make_station("X", "X", 0, 0, is_adblue_available=True)],
    )
    assert collect_rows(jobs.adblue_classifier(spark, single_station_dir)) == [
        ("X", True, 0.5)
    ]


def test_station_segments(spark, data_dir, tmp_path):
    reports = plain.read_valid_reports(data_dir)

    def get_market_key(row: dict) -> tuple:
        return row["fuel_code"], row["updated_at"].strftime("%Y-%m")

    market_means = {
        key: fmean(row["price"] for row in rows)
        for key, rows in plain.group_by(reports, get_market_key).items()
    }
    expected = [
        (
            name,
            len(rows),
            len({row["fuel_code"] for row in rows}),
            fmean(row["price"] / market_means[get_market_key(row)] for row in rows),
        )
        for name, rows in plain.group_by(
            reports, lambda row: row["station_name"]
        ).items()
    ]
    actual = collect_rows(jobs.station_segments(spark, data_dir, tmp_path))
    assert_same_rows([row[:4] for row in actual], expected)
    features, segments = np.array(
        [(math.log(row[1]), *row[2:4]) for row in actual]
    ), np.array([row[4] for row in actual])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    inertia = sum(
        ((features[segments == n] - features[segments == n].mean(axis=0)) ** 2).sum()
        for n in range(5)
    )
    assert inertia <= 0.45 * (features**2).sum()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/segments").select("segment", "station_count"),
        Counter(segments.tolist()).items(),
    )


def test_stations_with_identical_features_share_a_segment(spark, tmp_path):
    input_dir = write_data(
        tmp_path, price_reports=[make_report(n, station_name=f"S{n}") for n in range(3)]
    )
    assert {
        row.segment for row in jobs.station_segments(spark, input_dir).collect()
    } == {0}


def test_anomaly_model_distinguishes_entry_errors_from_price_hikes(
    spark, tmp_path, as_if_large
):
    # Inject synthetic data entry errors ("slip") into a price cycle in which all stations raise prices by 29 cents.
    rng = random.Random(3)
    reports = []
    expected_verdicts = {}
    for station_index in range(20):
        for day in range(90):
            price = 200 + station_index / 2 - day % 30 + rng.gauss(0, 0.5)
            verdict = "hike" if day % 30 == 0 and day else "normal"
            if day == 5 + station_index:
                verdict, price = [
                    ("slip", price + 60),
                    ("slip", price - 45),
                    ("wrong_unit", price / 100),
                    ("placeholder", 999.9),
                ][station_index % 4]
            expected_verdicts[len(reports)] = verdict
            reports.append(
                make_report(
                    len(reports),
                    station_name=f"S{station_index}",
                    updated_at=at(days=day),
                    price=price,
                )
            )
    scored = jobs.price_anomaly_model(
        spark, write_data(tmp_path, price_reports=reports + reports[:50])
    ).collect()
    assert len(scored) == len(expected_verdicts)
    assert {row.report_id: row.verdict for row in scored} == expected_verdicts
    assert min(row.score for row in scored if row.verdict == "slip") > 3 * max(
        row.score for row in scored if row.verdict == "hike"
    )


def test_anomaly_model_flags_resent_entry_errors_and_scores_every_priced_report(
    spark, tmp_path
):
    # The data entry error is synthetic. It is sent twice, and neither copy should make the other look normal.
    reports = [
        make_report(
            100 * station_index + day,
            station_name=f"S{station_index}",
            updated_at=at(days=day),
        )
        for station_index in range(10)
        for day in range(40)
    ]
    entry_errors = [
        make_report(report_id, station_name="S3", updated_at=at(days=9.5), price=281.0)
        for report_id in (5_000, 5_001)
    ]
    input_dir = write_data(
        tmp_path,
        price_reports=[
            *reports,
            *entry_errors,
            make_report(6_000, fuel_code="E85", price=999.9),
        ],
    )
    scored = jobs.price_anomaly_model(spark, input_dir).collect()
    assert len(scored) == 403
    anomalies = {
        row.report_id: row.verdict for row in scored if row.verdict != "normal"
    }
    assert anomalies == {5_000: "slip", 5_001: "slip", 6_000: "placeholder"}

"""Tests for analytics jobs with no reference SQL: price leader ranking and sketch-based approximations."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from itertools import pairwise, permutations

import pytest

from forecourt import jobs
from tests import plain
from tests.support import (
    assert_same_rows,
    at,
    read_rows,
    make_report,
    collect_rows,
    write_data,
)


def expected_leader_ranks(data_dir: str) -> list[tuple]:
    series = plain.group_by(
        plain.read_valid_reports(data_dir),
        lambda row: (row["station_name"], row["fuel_code"]),
    ).values()
    hikes = [
        curr
        for rows in series
        for prev, curr in pairwise(rows)
        if curr["price"] - prev["price"] > 10.05
    ]
    hike_counts = Counter(hike["station_name"] for hike in hikes)
    edge_weights = {name: Counter() for name in hike_counts}
    for (_, suburb), group in plain.group_by(
        hikes, lambda hike: (hike["fuel_code"], hike["suburb"])
    ).items():
        for a, b in permutations(group, 2):
            follower = a["station_name"]
            leader = b["station_name"]
            delay = a["updated_at"] - b["updated_at"]
            if (
                suburb is not None
                and follower != leader
                and timedelta(0) < delay <= timedelta(hours=48)
            ):
                edge_weights[follower][leader] += 1
    scores = dict.fromkeys(hike_counts, 1 / len(hike_counts))
    for _ in range(20):
        next_scores = dict.fromkeys(hike_counts, 0.15 / len(hike_counts))
        for name, score in scores.items():
            weights = edge_weights[name] or Counter(hike_counts.keys())
            unit_contribution = 0.85 * score / weights.total()
            for leader, weight in weights.items():
                next_scores[leader] += unit_contribution * weight
        scores = next_scores
    return [(name, hike_counts[name], scores[name]) for name in hike_counts]


def test_price_leader_rank_matches_reference(spark, data_dir):
    assert_same_rows(
        jobs.price_leader_rank(spark, data_dir), expected_leader_ranks(data_dir)
    )


def test_price_leader_rank_handles_skewed_suburb(spark, tmp_path):
    reports = []
    for n in range(300):
        station_fields = {
            "station_name": f"S{n % 250}",
            "suburb": ["City", "City", "City", f"Town {n % 7}", None][n % 5],
        }
        hour = n * 7 % 97 + 1
        reports += [
            make_report(2 * n, updated_at=at(hours=hour - 0.5), **station_fields),
            make_report(
                2 * n + 1, updated_at=at(hours=hour), price=200.0, **station_fields
            ),
        ]
    input_dir = write_data(tmp_path, price_reports=reports)
    ranks = collect_rows(jobs.price_leader_rank(spark, input_dir))
    assert sum(row[2] for row in ranks) == pytest.approx(1)
    assert_same_rows(ranks, expected_leader_ranks(input_dir))


@pytest.fixture(scope="module")
def many_stations_dir(spark, tmp_path_factory) -> str:
    """Write a dataset with far more distinct stations and prices than a sketch can represent exactly."""
    names = (
        ["heavy"] * 1250
        + ["borderline"] * 900
        + ["light"] * 580
        + [""]
        + [f"S{n}" for n in range(57_269)]
    )
    reports = [
        make_report(
            n,
            station_name=name,
            updated_at=at(days=n % 30),
            price=50 + n * 7919 % 35_000 / 100,
        )
        for n, name in enumerate(names)
    ]
    return write_data(tmp_path_factory.mktemp("many"), price_reports=reports)


@pytest.fixture(params=["data_dir", "many_stations_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_price_quantiles_are_within_rank_error_bound(spark, folder):
    valid_reports = (
        row
        for row in plain.read_reports_with_keys(folder)
        if row["price"] and 50 <= row["price"] <= 400
    )
    groups = plain.group_by(
        valid_reports,
        lambda row: (row["fuel_code"], row["updated_at"].date().replace(day=1)),
    )
    actual = collect_rows(jobs.approx_price_quantiles(spark, folder))
    assert_same_rows(
        [row[:3] for row in actual], [(*key, len(rows)) for key, rows in groups.items()]
    )
    for fuel, month, n, *estimates in actual:
        prices = sorted(row["price"] for row in groups[fuel, month])
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            assert estimate in prices
            assert bisect_left(prices, estimate) <= (quantile + 0.01) * n + 1
            assert bisect_right(prices, estimate) >= (quantile - 0.01) * n - 1


def test_approx_active_stations_are_within_five_percent(spark, folder):
    daily_reports = plain.group_by(
        plain.read_reports_with_keys(folder),
        lambda row: (row["fuel_code"], row["updated_at"].date()),
    )
    actual = collect_rows(jobs.approx_active_stations(spark, folder))
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, len(rows)) for key, rows in daily_reports.items()],
    )
    for fuel, day, _, estimate in actual:
        exact_count = len(
            {
                row["station_name"]
                for days_ago in range(28)
                for row in daily_reports.get((fuel, day - timedelta(days_ago)), [])
            }
        )
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_heavy_reporters_finds_heavy_hitters_within_error_bound(spark, folder):
    named_reports = (
        row
        for row in read_rows(folder, "price_reports")
        if row["station_name"] is not None
    )
    actual_by_month = plain.group_by(
        collect_rows(jobs.heavy_reporters(spark, folder)), lambda row: row[0]
    )
    for month, rows in plain.group_by(
        named_reports, lambda row: row["received_at"].date().replace(day=1)
    ).items():
        counts = Counter(row["station_name"] for row in rows)
        assert {
            name for name, count in counts.items() if count >= 0.02 * len(rows)
        } <= {row[1] for row in actual_by_month[month]}
        for _, name, estimate, month_row_count in actual_by_month[month]:
            assert month_row_count == len(rows)
            assert counts[name] >= 0.01 * len(rows)
            assert abs(estimate - counts[name]) <= 0.005 * len(rows)

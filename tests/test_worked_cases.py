"""Unit tests with hand-calculated expected results for each job, covering ties and boundary conditions."""

import json
import math
from datetime import date, datetime

import pytest

from forecourt import jobs
from tests.support import (
    START,
    assert_same_rows,
    at,
    make_report,
    make_station,
    write_data,
)

MARCH_FIRST = date(2024, 3, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on price reports and any other input tables. Report IDs default to 1..n."""

    def run_job(job, *reports: dict, **tables):
        rows = [
            make_report(**{"report_id": report_id, **values})
            for report_id, values in enumerate(reports, start=1)
        ]
        return job(spark, write_data(tmp_path, price_reports=rows, **tables))

    return run_job


def priced(price: float | None, time: datetime = START, **values) -> dict:
    return {"price": price, "updated_at": time, **values}


def test_impute_prices(run):
    result = run(
        jobs.impute_prices,
        priced(None),
        priced(50.0),
        priced(400.0),
        priced(400.1, at(hours=168)),
        priced(float("nan"), at(hours=168, seconds=1)),
        priced(0.0, station_name="Other"),
        priced(400.0, report_id=3),
        priced(None, station_name=None),
    )
    assert_same_rows(
        result.select("report_id", "price", "origin"),
        [(1, 400, "previous"), (2, 50, "reported"), (3, 400, "reported")]
        + [(4, 400, "previous"), (5, None, "none"), (6, 225, "median")],
    )


def test_price_spells(run):
    noon, next_day = at(hours=12), at(days=1)
    reports = [
        priced(180.0),
        priced(999.9, at(hours=1)),
        priced(180.0, at(hours=2)),
        priced(190.0, noon),
    ]
    reports += [
        priced(180.0, noon),
        priced(180.0, next_day),
        priced(180.0, next_day, report_id=6),
    ]
    assert_same_rows(
        run(jobs.price_spells, *reports).drop("station_name", "fuel_code"),
        [
            (1, 180, START, noon, 2, None),
            (2, 190, noon, noon, 1, 10),
            (3, 180, noon, None, 2, -10),
        ],
    )


def test_time_weighted_prices(run):
    reports = [
        priced(300.0, at(days=29)),
        priced(100.0, at(days=29)),
        priced(200.0, at(days=29.5)),
    ]
    month_boundary_report = priced(150.0, datetime(2024, 6, 1))
    assert_same_rows(
        run(jobs.time_weighted_prices, *reports, month_boundary_report).drop(
            "station_name", "fuel_code"
        ),
        [
            (MARCH_FIRST, 48, 175),
            (date(2024, 4, 1), 720 - 36, 200),
            (date(2024, 6, 1), 720, 150),
        ],
    )


def test_weekly_price_board(run):
    monday = at(days=3)
    reports = [
        priced(170.0, monday),
        priced(180.0, monday),
        priced(200.0, at(days=3, seconds=1), fuel_code="DL"),
    ]
    assert_same_rows(
        run(jobs.weekly_price_board, *reports, priced(90.0, fuel_code="LPG")).select(
            "board_date", "u91", "e10", "dl"
        ),
        [(date(2024, 3, 4), 180, None, None), (date(2024, 4, 1), None, None, 200)]
        + [(date(2024, 3, day), 180, None, 200) for day in (11, 18, 25)],
    )


def test_price_cycle_peaks(run):
    # Not peaks: day 0 has no earlier data, day 17 only ties with day 16, and day 74 has no data in the next 14 days.
    prices = [
        (0, 300.0),
        (2, 150.0),
        (16, 200.0),
        (16, 200.25),
        (17, 200.13),
        (31, 150.0),
        (45, 160.0),
        (59, 160.0),
    ]
    prices += [(73, 150.0), (74, 190.0), (89, 100.0)]
    peaks_df = run(
        jobs.price_cycle_peaks, *(priced(price, at(days=day)) for day, price in prices)
    )
    assert_same_rows(
        peaks_df.drop("postcode", "fuel_code"),
        [(at(days=16).date(), 200.13, None), (at(days=45).date(), 160.0, 29)],
    )


def test_reporting_gaps(run):
    second_ts = at(hours=720)
    third_ts = at(hours=1440, seconds=1)
    end_ts = at(hours=2200)
    reports = [
        priced(None),
        priced(1.0, second_ts, fuel_code=None),
        priced(180.0, third_ts),
    ]
    reports.append(priced(180.0, end_ts, station_name=None))
    assert_same_rows(
        run(jobs.reporting_gaps, *reports),
        [
            ("Alpha", second_ts, third_ts, 720, False),
            ("Alpha", third_ts, end_ts, 759, True),
        ],
    )


def test_price_outliers(run):
    # With 11 prices, Q1 and Q3 lie midway between the third and fourth from each end, giving IQR bounds of 70 and 150.
    prices = [
        -1.0,
        69.9995,
        98.0,
        102.0,
        110.0,
        110.0,
        110.0,
        118.0,
        122.0,
        150.0,
        150.002,
    ]
    reports = [
        *map(priced, prices),
        priced(-1.0, report_id=1),
        priced(float("nan")),
        priced(999.0, at(days=31)),
    ]
    assert_same_rows(
        run(jobs.price_outliers, *reports),
        [
            (1, "U91", MARCH_FIRST, -1, 100, 120, "low"),
            (11, "U91", MARCH_FIRST, 150.002, 100, 120, "high"),
        ],
    )


def test_brand_price_index(run):
    sunday = at(days=3, seconds=-1)
    monday = at(days=3)
    first_week = [
        priced(90.0, brand="A"),
        priced(90.0, brand="A", report_id=1),
        priced(120.0, sunday, brand="A"),
    ]
    first_week += [
        priced(200.0, brand="B"),
        priced(300.0, brand="C"),
        priced(50.0, brand=None),
    ]
    second_week = [
        priced(100.0, monday, brand="A"),
        priced(100.0, monday, brand="B"),
        priced(70.0, postcode="alone"),
    ]
    assert_same_rows(
        run(jobs.brand_price_index, *first_week, *second_week).drop("fuel_code"),
        [("A", 2, 70.0), ("B", 2, 100.0), ("C", 1, 200.0)],
    )


def test_coordinate_audit(run):
    points = {
        "corner": (-45.0, 110.0),
        "near": (-44.992, 110.0),
        "far": (-44.99, 110.0),
        "outside": (-45.001, 110.0),
    }
    points |= {"swapped": (155.0, -10.0), "half": (-30.0, float("nan"))}
    stations = [
        make_station(code, code, *point, address="known")
        for code, point in points.items()
    ]
    responses = [
        (1, "known", START, 200, '[{"lat": 0, "lon": 0}]'),
        (2, "known", START, 200, '[{"lat": "-45", "lon": 110}]'),
        (3, "known", at(days=1), 500, "[]"),
        (4, "vague", START, 200, '[{"lat": -30}, {"lat": -30, "lon": 150}]'),
    ]
    result = run(
        jobs.coordinate_audit,
        stations=[
            *stations,
            make_station("vague", None, -30.0, 150.0, address="vague"),
        ],
        geocode_responses=responses,
    )
    assert_same_rows(
        result,
        [
            ("corner", "ok", 0.0),
            ("near", "ok", 6371 * math.radians(0.008)),
            ("far", "far", 6371 * math.radians(0.01)),
        ]
        + [
            ("outside", "outside", None),
            ("swapped", "swapped", None),
            ("half", "missing", None),
        ]
        + [("vague", "unchecked", None)],
    )


def test_live_price_check(run):
    live_prices = [("U91", "180.04"), ("U91", 180.06), ("U91", "call"), ("DL", 180)]
    price_records = [
        {"stationcode": "1", "fueltype": fuel, "price": price}
        for fuel, price in live_prices
    ]
    body = json.dumps(
        {"stations": [{"code": "1", "name": "Alpha"}], "prices": price_records}
    )
    reports = [
        priced(170.0),
        priced(180.0),
        priced(999.9),
        priced(190.0, at(seconds=1), fuel_code="DL"),
    ]
    result = run(
        jobs.live_price_check, *reports, station_responses=[(1, "a", START, 200, body)]
    )
    assert_same_rows(
        result.select("price_pos", "feed_price", "verdict"),
        [
            (0, 180, "agrees"),
            (1, 180, "differs"),
            (2, 180, "unknown"),
            (3, None, "unknown"),
        ],
    )


def test_brand_dimension(run):
    brands = ["Stored", "stored", "Empty", "New", "Blank", None]
    result = run(
        jobs.brand_dimension,
        stations=[
            make_station(str(brand), None, None, None, brand=brand) for brand in brands
        ],
        stored_logos=[
            ("./src/Stored.jpg", START, b"image"),
            ("./src/Empty.jpg", START, b""),
        ],
        logo_searches=[
            (brand, 200, json.dumps([{"icon": brand}])) for brand in ("New", "Blank")
        ],
        logo_images=[("New", 200, None, b"image"), ("Blank", 200, None, b"")],
    )
    missing_logo_rows = [(brand, None) for brand in ("stored", "Empty", "Blank")]
    assert_same_rows(
        result,
        [("Stored", "./src/Stored.jpg"), ("New", "./src/New.jpg"), *missing_logo_rows],
    )


def test_fetch_health(run):
    attempts = [("a", 429), ("a", 399), ("b", 400), ("b", 499), ("c", 500), ("c", None)]
    responses = [
        (response_id, address, START, status)
        for response_id, (address, status) in enumerate(attempts)
    ]
    assert_same_rows(
        run(jobs.fetch_health, geocode_responses=responses),
        [("geocode_responses", 3, 2, 1, 1, 1, 2, 1)],
    )


def test_feed_delays(run):
    delays = [-1, 0, 100, 86_400, 86_500]
    reports = [priced(None, at(seconds=-delay), received_at=START) for delay in delays]
    result = run(
        jobs.feed_delays, *reports, {**reports[0], "report_id": 1}, priced(180.0, None)
    )
    assert_same_rows(result, [(MARCH_FIRST, 5, 1, 1, 100.0, 86_496.0)])


def test_fuel_premiums(run):
    diesel = {"fuel_code": "DL"}
    other_station = {"station_name": "Other"}
    reports = [
        priced(300.0, at(seconds=-1), **diesel),
        priced(190.0, **diesel),
        priced(170.0),
        priced(180.0),
    ]
    reports += [
        priced(200.0, at(hours=168), **diesel),
        priced(300.0, at(hours=168, seconds=1), **diesel),
    ]
    reports += [
        priced(100.0, **other_station),
        priced(105.0, **other_station, **diesel),
    ]
    assert_same_rows(run(jobs.fuel_premiums, *reports), [("Acme", "DL", 2, 10.0)])


def test_station_directory(spark, tmp_path):
    def make_response(
        response_id: int, area: str, stations: list[dict], *prices: tuple
    ) -> tuple:
        price_records = [
            dict(zip(("stationcode", "fueltype", "price", "lastupdated"), price))
            for price in prices
        ]
        return (
            response_id,
            area,
            START,
            200,
            json.dumps({"stations": stations, "prices": price_records}),
        )

    station_a = {
        "code": "A",
        "name": 'Q"\n',
        "brand": "Acme",
        "address": "known",
        "location": {"longitude": 1},
    }
    station_b = {
        "code": "B",
        "address": "known",
        "location": {"latitude": "-20"},
        "isAdBlueAvailable": False,
    }
    prices = [
        ("A", "DL", 1),
        ("A", "DL", "2.5", "01/03/2024 00:00:00"),
        ("A", "U91", "call", "soon"),
        ("A", None, 3),
    ]
    data_dir = write_data(
        tmp_path / "data",
        station_responses=[
            make_response(1, "north", [{"code": "closed"}]),
            make_response(
                2,
                "north",
                [{"code": "A", "name": "older"}, station_b, {"name": "no code"}],
                ("A", "LPG", 9),
            ),
            make_response(
                3,
                "south",
                [{"code": "A", "name": "first"}, station_a],
                *prices,
                ("B", "DL", 4),
            ),
            (4, "east", START, 500, "{}"),
            (5, "west", START, 200, '{"stations": [{"cut'),
        ],
        geocode_responses=[(1, "known", START, 200, '[{"lat": -30, "lon": 150}]')],
        logo_searches=[("Acme", 200, '[{"icon": "logo"}]')],
    )
    expected_station_a = ("A", 'Q"\n', "Acme", "known", -30, 150, None, "logo")
    for _ in range(2):
        assert_same_rows(
            jobs.publish_station_directory(spark, data_dir, tmp_path),
            [
                (*expected_station_a, "DL", 2.5, START),
                (*expected_station_a, "U91", None, None),
            ]
            + [("B", None, None, "known", -20, None, False, *[None] * 4)],
        )
    unusable_areas_df = spark.read.parquet(f"{tmp_path}/unusable_areas")
    assert_same_rows(
        unusable_areas_df, [("east", "never answered"), ("west", "malformed body")]
    )

"""Edge-case test dataset. All records added here are synthetic."""

import random
from datetime import datetime, timedelta

from forecourt.sources.tables import SCHEMAS
from tests.support import read_rows, make_report, make_station

_NON_NULL_COLUMNS = {
    "report_id",
    "received_at",
    "page_id",
    "url",
    "fetched_at",
    "code",
    "response_id",
    "area",
    "lookup_id",
}
_NON_NULL_COLUMNS_BY_TABLE = {
    "geocode_responses": {"address"},
    "logo_searches": {"brand"},
    "stored_logos": {"img_path", "saved_at", "content"},
}


def build_edge_case_tables(data_dir: str) -> dict[str, list[dict]]:
    """Return the tables in ``data_dir`` with random nulls in nullable columns, skewed keys and boundary values."""
    rng = random.Random(7)
    tables = {name: read_rows(data_dir, name) for name in SCHEMAS}
    for name, rows in tables.items():
        required_columns = _NON_NULL_COLUMNS | _NON_NULL_COLUMNS_BY_TABLE.get(
            name, set()
        )
        for row in rows:
            # Seeding by the row's key keeps redelivered rows identical.
            row_rng = random.Random(str(next(iter(row.values()))))
            row.update(
                {
                    column: None
                    for column in row
                    if column not in required_columns and row_rng.random() < 0.03
                }
            )

    monday = datetime(2024, 9, 30)
    boundary_times = [
        monday,
        monday + timedelta(microseconds=1),
        monday + timedelta(minutes=30, microseconds=1),
        monday + timedelta(minutes=60, microseconds=2),
        datetime(2024, 10, 6, 2, 30),
        datetime(2024, 4, 7, 2, 30),
        datetime(2024, 11, 1),
        datetime(2024, 12, 1),
        datetime(2024, 12, 31, 0, 0, 0, 1),
        datetime(2025, 1, 31, 12),
    ]
    extra_reports = [
        {
            "station_name": "Edge",
            "updated_at": time,
            "price": rng.choice([50.0, 400.0, 180.05]),
        }
        for time in boundary_times
    ]
    extra_reports += [
        {"station_name": "Edge", "updated_at": datetime(2024, 11, 8), "price": 0.0},
        {
            "station_name": "Edge",
            "updated_at": datetime(2024, 11, 8, 0, 0, 1),
            "price": float("nan"),
        },
        {
            "station_name": "Edge",
            "updated_at": monday,
            "received_at": monday + timedelta(hours=24),
            "fuel_code": "DL",
        },
        {
            "station_name": "Edge",
            "updated_at": monday,
            "received_at": monday + timedelta(hours=24, microseconds=1),
        },
        {
            "station_name": "",
            "address": "",
            "brand": "",
            "postcode": "",
            "fuel_code": "",
        },
        {"station_name": " \t ", "postcode": "2000\n", "price": float("inf")},
        {
            "station_name": "1 Main St, Town 2000",
            "address": "a*b~c 100% é+😀",
            "brand": "a*b~c/d é",
        },
    ]
    # Hot key: one series gets a burst of reports within a minute, and one of them is redelivered hundreds of times.
    burst_start = datetime(2024, 6, 3, 9)
    extra_reports += [
        {
            "station_name": "Flood",
            "updated_at": burst_start + timedelta(seconds=rng.randrange(5)),
            "price": rng.choice([170.9, 170.9, 195.9]),
        }
        for _ in range(1200)
    ]
    tables["price_reports"] += [
        make_report(1_000_000 + i, **overrides)
        for i, overrides in enumerate(extra_reports)
    ]
    tables["price_reports"] += [tables["price_reports"][-1]] * 800

    tables["stations"] += [
        make_station(f"F{i}", "Flood", -30.0, 140.0, is_adblue_available=i == 1)
        for i in range(3)
    ]
    tables["stations"] += [
        make_station("G1", "Edge", -45.0, 110.0, brand=""),
        make_station("G2", "", float("nan"), 140.0, address=""),
    ]
    return tables

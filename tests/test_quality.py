"""Tests for cleaning and matching behavior that has no equivalent SQL to compare against."""

from statistics import median

from pyspark.sql import functions as F

from forecourt import jobs
from forecourt.plans.quality.cleaning import clean_feed
from forecourt.sources.feed import read_feed
from tests import plain
from tests.support import (
    START,
    assert_same_rows,
    read_rows,
    make_report,
    collect_rows,
    make_station,
    write_data,
)


def test_clean_feed_reconciles_row_counts_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    feed_df = read_feed(spark, awkward_dir)
    first_result = clean_feed(feed_df, f"{tmp_path}/first")
    assert min(first_result[1:]) > 0 and sum(first_result[1:]) == feed_df.count()
    quarantine_df = spark.read.parquet(f"{tmp_path}/first/quarantine")
    assert quarantine_df.drop("reason").exceptAll(feed_df).isEmpty()
    assert (
        quarantine_df.filter("station_name = ' \t '").first().reason
        == "no station_name"
    )
    second_result = clean_feed(first_result.table, f"{tmp_path}/second")
    assert (second_result.rejected, second_result.duplicates) == (0, 0)
    assert_same_rows(second_result.table, collect_rows(first_result.table))


def test_clean_archive_table(spark, data_dir, tmp_path):
    rows = [
        (url, row[0], *row[5:])
        for url, _, cells in plain.read_file_rows(data_dir)
        for row in [plain.parse_price_row(cells)]
    ]
    postings = plain.group_by(
        (row for row in rows if None not in row[1:4]), lambda row: row[1:4]
    )
    observed_prices = {
        key: max((r[4] for r in group if r[4] and 50 <= r[4] <= 400), default=None)
        for key, group in postings.items()
    }
    keys_by_fuel_day = plain.group_by(
        (key for key in observed_prices if observed_prices[key]),
        lambda key: (key[1], key[2].date()),
    )
    expected = []
    for key, price in observed_prices.items():
        same_day_prices = [
            observed_prices[other_key]
            for other_key in keys_by_fuel_day[key[1], key[2].date()]
        ]
        imputed = price is None and bool(same_day_prices)
        expected.append(
            (
                *key,
                median(same_day_prices) if imputed else price,
                imputed,
                len(postings[key]),
            )
        )
    assert_same_rows(jobs.clean_archive_table(spark, data_dir, tmp_path), expected)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("url"),
        [row[:1] for row in rows if None in row[1:4]],
    )


def test_fill_down_station_cells(spark, data_dir):
    expected, last_station_by_url = [], {}
    for url, row_no, cells in plain.read_file_rows(data_dir):
        row = plain.parse_price_row(cells)
        if row[:5] != (None,) * 5:
            last_station_by_url[url] = row[:5]
        repaired = (
            row[:5] == (None,) * 5
            and row[5:] != (None,) * 3
            and url in last_station_by_url
        )
        expected.append(
            (
                url,
                row_no,
                *(last_station_by_url[url] if repaired else row[:5]),
                *row[5:],
                repaired,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.fill_down_station_cells(spark, data_dir), expected)


def test_fill_down_propagates_nulls_and_does_not_cross_files(spark, tmp_path):
    header = b"ServiceStationName,Brand,Price\n"
    files = [
        ("a.csv", START, 200, header + b"A,Acme,1\n,Other,2\n,,\n,,3"),
        ("b.csv", START, 200, header + b",,4"),
    ]
    filled_df = jobs.fill_down_station_cells(
        spark, write_data(tmp_path, price_files=files)
    )
    assert_same_rows(
        filled_df.select("station_name", "brand", "price", "repaired"),
        [
            ("A", "Acme", 1, False),
            (None, "Other", 2, False),
            (None, None, None, False),
            (None, "Other", 3, True),
            (None, None, 4, False),
        ],
    )


def expected_suggestions(data_dir: str) -> list[tuple]:
    stations = [
        row for row in read_rows(data_dir, "stations") if row["name"] is not None
    ]
    known_names = {row["name"] for row in stations}
    pairs = {
        (row["station_name"], row["postcode"])
        for row in read_rows(data_dir, "price_reports")
    }
    expected = []
    for name, postcode in (
        pair for pair in pairs if None not in pair and pair[0] not in known_names
    ):
        postcode_stations = (
            row for row in stations if (row["address"] or "").endswith(f" {postcode}")
        )
        candidates = [
            (
                plain.edit_distance(name.lower(), row["name"].lower()),
                row["code"],
                row["name"],
            )
            for row in postcode_stations
        ]
        edits, code, match = min(
            (candidate for candidate in candidates if candidate[0] <= 2),
            default=(None,) * 3,
        )
        expected.append((name, postcode, code, match, edits))
    return expected


def test_match_misspelled_names(spark, data_dir):
    assert_same_rows(
        jobs.match_misspelled_names(spark, data_dir), expected_suggestions(data_dir)
    )


def test_match_misspelled_names_handles_skewed_and_malformed_postcodes(
    spark, tmp_path, as_if_large
):
    stations = [
        make_station(f"S{n:04d}", f"Stop {n * 37}", 0, 0, address="Town 2000")
        for n in range(400)
    ]
    stations += [
        make_station(f"T{n}", "Éa", 0, 0, address=address)
        for n, address in enumerate(["3000", "x AB 1", "x ", None, "x  3000 "])
    ]
    # These misspellings are synthetic test data.
    misspellings = [
        ("stop 370", "2000"),
        ("Stpo 14763", "2000"),
        ("Shop", "2000"),
        ("Stop 37 ", "2001"),
    ]
    misspellings += [
        ("éA", postcode) for postcode in ("3000", "AB 1", "1", "", " 3000 ", "B 1")
    ]
    reports = [
        make_report(n, station_name=name, postcode=postcode)
        for n, (name, postcode) in enumerate(misspellings)
    ]
    input_dir = write_data(tmp_path, stations=stations, price_reports=reports)
    assert_same_rows(
        jobs.match_misspelled_names(spark, input_dir), expected_suggestions(input_dir)
    )


def test_validation_report_writes_invalid_rows_with_failed_rules(spark, tmp_path):
    reports = [
        make_report(1),
        make_report(2, price=9.0, postcode="20"),
        make_report(3),
        make_report(3),
    ]
    input_dir = write_data(
        tmp_path / "data",
        price_reports=reports,
        stations=[make_station("S", "Alpha", -30, 150, brand="b", address="a")],
    )
    jobs.validation_report(spark, input_dir, tmp_path / "out")
    failures_df = spark.read.parquet(f"{tmp_path}/out/failed_reports").select(
        "report_id", "price", F.explode("failed_rules")
    )
    assert_same_rows(
        failures_df,
        [
            (2, 9.0, "price_range", 1),
            (2, 9.0, "postcode_form", 1),
            (3, 180.0, "report_repeated", 1),
        ],
    )
    assert spark.read.parquet(f"{tmp_path}/out/failed_stations").isEmpty()


def test_logo_review_list_contains_only_flagged_brands(spark, data_dir, tmp_path):
    findings = collect_rows(jobs.logo_review(spark, data_dir, tmp_path))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/review_list"),
        [row for row in findings if row[3] != "ok"],
    )

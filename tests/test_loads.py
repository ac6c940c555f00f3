"""Tests for loads into persistent tables: correctness, failure recovery and idempotency."""

import json
from collections import Counter
from datetime import datetime

import pytest

from forecourt import jobs
from forecourt.plans.enrich.logos import LogoStore
from forecourt.plans.loads import (
    archive_ledger,
    enriched,
    geocode_cache,
    monthly_summary,
    stations,
    warehouse,
)
from forecourt.sources.store import Transaction, TableStore
from forecourt.sources.tables import SCHEMAS, read_table
from tests import plain
from tests.support import (
    START,
    assert_same_rows,
    at,
    make_df,
    read_rows,
    make_report,
    collect_rows,
    make_station,
    write_data,
)

REPORT_COLUMNS = [
    "report_id",
    "station_name",
    "address",
    "brand",
    "fuel_code",
    "updated_at",
    "price",
]


def stop(*_):
    raise InterruptedError


def test_incremental_file_ingest(spark, data_dir, tmp_path):
    expected = []
    for file in read_rows(data_dir, "price_files"):
        if file["url"] in plain.tables(data_dir):
            run_number = 1 if file["fetched_at"] < datetime(2024, 10, 1) else 2
            expected.append(
                (
                    file["url"],
                    "loaded",
                    run_number,
                    len(plain.tables(data_dir)[file["url"]][1]),
                )
            )
        else:
            outcome = (
                "skipped"
                if not plain.is_download(file["url"])
                else "unreadable" if plain.succeeded(file) else "failed"
            )
            expected.append((file["url"], outcome, None, 0))
    assert_same_rows(jobs.incremental_file_ingest(spark, data_dir, tmp_path), expected)
    quarantine_df = (
        TableStore(spark, tmp_path)
        .read("quarantine")
        .filter("problem IS NOT NULL")
        .select("url", "outcome")
    )
    assert_same_rows(
        quarantine_df,
        [row[:2] for row in expected if row[1] in ("failed", "unreadable")],
    )


def test_ingest_avoids_duplicates_after_ledger_write_failure_and_retries_failed_files(
    spark, tmp_path, monkeypatch
):
    initial_df = make_df(
        spark,
        SCHEMAS["price_files"],
        [("a.csv", START, 200, b"Price\n1"), ("b.csv", START, 503, None)],
    )
    original_append = Transaction.append
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            Transaction,
            "append",
            lambda self, table, rows: (stop if table == "ledger" else original_append)(
                self, table, rows
            ),
        )
        archive_ledger.ingest_new_files(TableStore(spark, tmp_path), initial_df)
    store = TableStore(spark, tmp_path)
    archive_ledger.ingest_new_files(store, initial_df)
    refetched_df = make_df(
        spark,
        SCHEMAS["price_files"],
        [(url, at(days=1), 200, b"Price\n2\n3") for url in ("a.csv", "b.csv")],
    )
    archive_ledger.ingest_new_files(store, refetched_df)
    assert_same_rows(
        archive_ledger.build_ledger_report(store),
        [("a.csv", "loaded", 1, 1), ("b.csv", "loaded", 2, 2)],
    )


def test_merge_archive_prices_is_idempotent_and_recovers_from_interruption(
    spark, data_dir, tmp_path, monkeypatch
):
    feed = {
        (r["station_name"], r["fuel_code"], r["updated_at"]): r["price"]
        for r in plain.read_valid_reports(data_dir)
    }
    fetched_at = {
        file["url"]: file["fetched_at"] for file in read_rows(data_dir, "price_files")
    }
    archive = {}
    for url, _, cells in plain.read_file_rows(data_dir):
        name, *_, fuel, time, price = plain.parse_price_row(cells)
        if None not in (name, fuel, time, price) and 50 <= price <= 400:
            archive[name, fuel, time] = max(
                (fetched_at[url], price),
                archive.get((name, fuel, time), (datetime.min, 0)),
            )
    expected = [
        (*key, price, price, "kept")
        for key, price in feed.items()
        if key not in archive
    ]
    for key, (_, price) in archive.items():
        expected.append(
            (
                *key,
                price,
                feed.get(key),
                (
                    "inserted"
                    if key not in feed
                    else "confirmed" if feed[key] == price else "updated"
                ),
            )
        )
    assert_same_rows(jobs.merge_archive_prices(spark, data_dir, tmp_path), expected)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Transaction, "_list", stop)
        jobs.merge_archive_prices(spark, data_dir, tmp_path)
    assert TableStore(spark, tmp_path).read("postings").count() == len(expected)
    assert_same_rows(jobs.merge_archive_prices(spark, data_dir, tmp_path), expected)


def test_station_loads_handle_out_of_order_and_duplicate_responses(
    spark, data_dir, tmp_path
):
    responses_df = read_table(spark, data_dir, "station_responses")
    store = TableStore(spark, tmp_path)
    stations.init_register(store, stations.read_register(spark, data_dir))
    for batch_df in (
        responses_df.filter("response_id % 2 = 0"),
        responses_df.filter("response_id % 2 = 1"),
        responses_df.filter("response_id < 40"),
    ):
        stations.apply_responses(store, batch_df)
        stations.update_station_history(store, batch_df)
    full_load_df = jobs.upsert_stations(spark, data_dir).drop("action")
    assert_same_rows(
        store.read("register").select(full_load_df.columns), collect_rows(full_load_df)
    )
    assert_same_rows(
        store.read("history"), collect_rows(jobs.station_history(spark, data_dir))
    )
    assert (
        store.read("quarantine").count()
        == stations.parse_station_records(responses_df).filter("code IS NULL").count()
    )


def test_later_empty_lookup_does_not_overwrite_cached_coordinates(spark, tmp_path):
    lookups = [
        (1, "a", at(days=1), 200, '[{"lat": 1, "lon": "2"}]'),
        (2, "a", at(days=0), 200, '[{"lat": 3, "lon": 4}]'),
        (3, "a", at(days=2), 200, "[]"),
        (4, "b", at(days=0), 200, '[{"lat": 1}]'),
        (5, "c", at(days=0), 200, '{"error": 1}'),
        (6, "c", at(days=1), 500, "[]"),
    ]
    store = TableStore(spark, tmp_path)
    for batch in (lookups[:1], lookups[1:], lookups):
        geocode_cache.merge_lookups(
            store, make_df(spark, SCHEMAS["geocode_responses"], batch)
        )
    assert_same_rows(
        geocode_cache.read_cache(store),
        [
            ("a", "found", 1, 2, 1, at(days=2)),
            ("b", "not_found", None, None, None, at()),
            ("c", "retry", None, None, None, at(days=1)),
        ],
    )


def test_summary_load_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path
):
    reports = [
        make_report(1),
        make_report(2, updated_at=at(days=31)),
        make_report(3, updated_at=at(days=32), received_at=at(days=70), price=200.0),
    ]
    feed_df = make_df(spark, SCHEMAS["price_reports"], reports * 2)
    store = TableStore(spark, tmp_path)
    monthly_summary.load_reports(store, feed_df, received_before="2024-05-01")
    initial_parts = store.parts("summary")
    monthly_summary.load_reports(store, feed_df)
    updated_parts = store.parts("summary")
    assert {
        month for month in updated_parts if updated_parts[month] != initial_parts[month]
    } == {"2024-04-01"}
    monthly_summary.load_reports(store, feed_df, received_before="2024-05-01")
    monthly_summary.load_reports(store, feed_df)
    assert store.parts("summary") == updated_parts
    assert_same_rows(
        monthly_summary.read_summary(store).select(
            "report_count", "mean_price", "late_count"
        ),
        [(1, 180, 0), (2, 190, 1)],
    )


def test_summary_counts_late_arriving_reports_once(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    feed = [make_report(1), make_report(2, updated_at=at(days=5))]
    monthly_summary.load_reports(store, make_df(spark, SCHEMAS["price_reports"], feed))
    for late_report in (
        make_report(3, updated_at=at(days=5)),
        make_report(4),
        make_report(1),
    ):
        feed.append(late_report)
        monthly_summary.load_reports(
            store, make_df(spark, SCHEMAS["price_reports"], feed)
        )
    assert_same_rows(
        monthly_summary.read_summary(store).select("report_count", "late_count"),
        [(4, 2)],
    )


def test_incremental_refresh_matches_full_rebuild(
    spark, awkward_dir, as_if_large, tmp_path
):
    def join_reports(register: list[tuple]) -> dict[tuple, tuple]:
        stations_by_name = plain.group_by(
            (row for row in register if row[0] is not None), lambda row: row[0]
        )
        return {
            (row["report_id"], code): (row["station_name"], *attributes)
            for row in read_rows(awkward_dir, "price_reports")
            for _, code, *attributes in stations_by_name.get(
                row["station_name"], [(None,) * 5]
            )
        }

    columns = ["name", "code", "latitude", "longitude", "is_adblue_available"]
    before = join_reports(
        collect_rows(stations.read_register(spark, awkward_dir).select(columns))
    )
    after = join_reports(
        collect_rows(jobs.upsert_stations(spark, awkward_dir).select(columns))
    )
    changes = [(*key, "deleted", *before[key]) for key in before.keys() - after.keys()]
    changes += [
        (*key, "updated" if key in before else "inserted", *row)
        for key, row in after.items() - before.items()
    ]
    assert changes
    assert_same_rows(
        jobs.refresh_enriched_prices(spark, awkward_dir, tmp_path), changes
    )
    assert jobs.refresh_enriched_prices(spark, awkward_dir, tmp_path).isEmpty()
    stored_df = enriched.read_enriched(TableStore(spark, tmp_path))
    actual_df = stored_df.select(
        "report_id", "station_code", "station_name", *columns[2:]
    )
    assert_same_rows(actual_df, [(*key, *row) for key, row in after.items()])


def test_refresh_writes_only_affected_reports_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    records = [
        {"code": "1", "name": "New"},
        {"code": "2", "name": "Moved", "location": {"latitude": -31}},
    ]
    input_dir = write_data(
        tmp_path / "data",
        price_reports=[
            make_report(n, station_name=name)
            for n, name in enumerate(["Old", "New", "Moved", "Same"])
        ],
        stations=[
            make_station("1", "Old", -30.0, None),
            make_station("2", "Moved", -30.0, None),
            make_station("3", "Same", 1.0, 2.0),
        ],
        station_responses=[(1, "a", START, 200, json.dumps({"stations": records}))],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(enriched, "_net_changes", stop)
        jobs.refresh_enriched_prices(spark, input_dir, tmp_path)
    assert_same_rows(
        enriched.read_enriched(TableStore(spark, tmp_path)).select("latitude"),
        [(-30,), (None,), (-30,), (1,)],
    )
    assert_same_rows(
        jobs.refresh_enriched_prices(spark, input_dir, tmp_path).select(
            "report_id", "station_code", "action", "latitude"
        ),
        [
            (0, "1", "deleted", -30),
            (0, None, "inserted", None),
            (1, None, "deleted", None),
            (1, "1", "inserted", None),
        ]
        + [(2, "2", "updated", -31)],
    )
    store = TableStore(spark, tmp_path)
    assert store.read("enriched").count() == 4 + 3
    enriched.compact(store)
    assert store.read("enriched").count() == enriched.read_enriched(store).count() == 4


def test_load_price_warehouse(spark, awkward_dir, as_if_large, tmp_path):
    feed_df = read_table(spark, awkward_dir, "price_reports")
    warehouse.load_facts(TableStore(spark, tmp_path), feed_df.filter("report_id < 500"))
    initial_facts = set(
        collect_rows(warehouse.read_denormalized_facts(TableStore(spark, tmp_path)))
    )

    facts_df = jobs.load_price_warehouse(spark, awkward_dir, tmp_path)
    valid_reports = plain.read_valid_reports(awkward_dir)
    assert_same_rows(
        facts_df.select(REPORT_COLUMNS),
        [[row[name] for name in REPORT_COLUMNS] for row in valid_reports],
    )
    assert initial_facts <= set(collect_rows(facts_df))
    for dimension, natural_key_columns in warehouse.DIMENSIONS.items():
        key_mapping = set(
            collect_rows(facts_df.select(f"{dimension}_key", *natural_key_columns))
        )
        assert (
            len(key_mapping)
            == len({row[0] for row in key_mapping})
            == len({row[1:] for row in key_mapping})
        )
        assert all((row[0] is None) == (row[1] is None) for row in key_mapping)
    assert TableStore(spark, tmp_path).read(
        "quarantine"
    ).count() == feed_df.distinct().count() - len(valid_reports)


def test_validate_keys_detects_duplicate_and_unresolved_keys(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    warehouse.load_facts(
        store, make_df(spark, SCHEMAS["price_reports"], [make_report(1)])
    )
    invalid_df = store.read("facts").selectExpr(
        "report_id",
        "station_key + 1 AS station_key",
        "brand_key",
        "bigint(NULL) AS fuel_key",
    )
    with pytest.raises(ValueError) as exc_info:
        warehouse.validate_keys(store, invalid_df.union(invalid_df))
    assert all(
        message in str(exc_info.value)
        for message in (
            "repeated report_id",
            "unresolved station_key",
            "unresolved fuel_key",
        )
    )


def test_brand_logo_store_is_idempotent(spark, data_dir, tmp_path):
    first_run = collect_rows(jobs.brand_logo_store(spark, data_dir, tmp_path))
    stored_logos = collect_rows(LogoStore(spark, f"{tmp_path}/logo_store").read())
    assert (
        len(stored_logos)
        == len(read_rows(data_dir, "stored_logos"))
        + Counter(row[2] for row in first_run)["downloaded"]
    )
    second_run_df = jobs.brand_logo_store(spark, data_dir, tmp_path)
    assert_same_rows(
        second_run_df,
        [
            (*row[:2], row[2].replace("downloaded", "cached"), row[3])
            for row in first_run
        ],
    )
    assert_same_rows(LogoStore(spark, f"{tmp_path}/logo_store").read(), stored_logos)

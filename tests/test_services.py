"""Tests for HTTP fetching with stubbed network calls. All hosts, keys and tokens are fake."""

import email.utils
import hashlib
import itertools
import json
import time
from collections import Counter

import pytest

from forecourt import jobs
from forecourt.equivalents import get_equivalent_sql
from forecourt.plans.enrich.export import ExportOptions
from forecourt.plans.ingest.harvest import Harvester
from forecourt.sources.services import Endpoints, Services, build_live_services
from forecourt.sources.store import TableStore
from forecourt.sources.tables import SCHEMAS
from forecourt.sources.transports import (
    HttpTransport,
    HttpResponse,
    fetch_missing,
    parse_retry_after,
)
from tests import plain
from tests.support import (
    START,
    assert_same_rows,
    make_df,
    read_rows,
    collect_rows,
    run_sql,
    write_data,
)


def make_requests_df(spark, urls):
    return make_df(spark, "url string", [(url,) for url in urls])


def test_failed_requests_return_error_rows_after_retries(spark):
    attempts = {}

    def send(url, headers, timeout):
        attempts[url] = attempts.get(url, 0) + 1
        if url == "silent":
            raise TimeoutError(f"attempt {attempts[url]} timed out after {timeout}")
        status = {
            "flaky": 200 if attempts[url] == 3 else 503,
            "gone": 404,
            "busy": 429,
        }[url]
        return HttpResponse(status, str(attempts[url]).encode())

    transport = HttpTransport(
        1000,
        connections=2,
        timeout_seconds=7,
        retries=2,
        backoff_seconds=0.001,
        send=send,
    )
    assert_same_rows(
        transport(make_requests_df(spark, ["flaky", "gone", "busy", "silent"])).drop(
            "fetched_at"
        ),
        [
            ("flaky", 200, b"3", None),
            ("gone", 404, b"1", "HTTP status 404"),
            ("busy", 429, b"3", "HTTP status 429"),
            ("silent", None, None, "no answer: attempt 3 timed out after 7"),
        ],
    )


def test_non_http_urls_are_rejected(spark):
    responses_df = HttpTransport(1000)(
        make_requests_df(spark, [f"file://{__file__}", "/relative.csv"])
    )
    assert_same_rows(
        responses_df.select("content", "error_text"),
        [(None, "only http and https links are followed")] * 2,
    )


def test_rate_limit_applies_across_all_tasks(spark):
    transport = HttpTransport(
        40, connections=4, send=lambda *_: HttpResponse(200, str(time.time()).encode())
    )
    request_times = sorted(
        float(row.content)
        for row in transport(make_requests_df(spark, map(str, range(60)))).collect()
    )
    for (i, start_time), (j, end_time) in itertools.combinations(
        enumerate(request_times), 2
    ):
        assert j - i <= 40 * (end_time - start_time) + 2 * transport.connections


def test_restart_fetches_only_failed_and_new_urls(spark, tmp_path):
    first_transport = HttpTransport(
        1000,
        retries=0,
        send=lambda url, *_: HttpResponse(500 if url == "b" else 200, b"first"),
    )
    second_transport = HttpTransport(1000, send=lambda *_: HttpResponse(200, b"second"))
    fetch_missing(
        make_requests_df(spark, "abz"), first_transport, TableStore(spark, tmp_path)
    )
    responses_df = fetch_missing(
        make_requests_df(spark, "abc"), second_transport, TableStore(spark, tmp_path)
    )
    assert_same_rows(
        responses_df.select("url", "content"),
        [("a", b"first"), ("b", b"second"), ("c", b"second")],
    )


def test_interrupted_fetch_loses_only_current_batch(spark, tmp_path):
    requests_df = make_requests_df(spark, map(str, range(30)))
    call_counter = itertools.count()

    def fail_on_third_call(batch_df):
        if next(call_counter) == 2:
            raise InterruptedError
        return HttpTransport(1000, send=lambda *_: HttpResponse(200, b"first"))(
            batch_df
        )

    with pytest.raises(InterruptedError):
        fetch_missing(
            requests_df, fail_on_third_call, TableStore(spark, tmp_path), instalments=3
        )
    second_transport = HttpTransport(1000, send=lambda *_: HttpResponse(200, b"second"))
    response_counts = dict(
        collect_rows(
            fetch_missing(requests_df, second_transport, TableStore(spark, tmp_path))
            .groupBy("content")
            .count()
        )
    )
    assert (
        response_counts[b"first"]
        > response_counts[b"second"]
        == 30 - response_counts[b"first"]
    )


def test_end_to_end_fetch_builds_combined_dataset(spark, tmp_path):
    stations = {
        "stations": [
            {
                "name": "Known",
                "brand": "A/B",
                "location": {"latitude": -30, "longitude": 150},
            }
        ]
    }
    # The credentials and token are fake test values.
    stub_responses = {
        "https://portal.example/": (
            {},
            '<a href="https://files.example/m24.csv"><a href="https://files.example/m23.csv">',
        ),
        "https://files.example/m24.csv": (
            {},
            "ServiceStationName,Address,Price\nKnown,1 A St,180\nNew,2 B St,190",
        ),
        "https://auth.example/token?grant_type=client_credentials": (
            {"authorization": "Basic made-up"},
            '{"access_token": "t0"}',
        ),
        "https://api.example/prices": (
            {"authorization": "Bearer t0", "apikey": "made-up-key"},
            json.dumps(stations),
        ),
        "https://geo.example/s?q=2+B+St&format=json": (
            {},
            '[{"lat": "-31", "lon": "151"}]',
        ),
        "https://logos.example/A%2FB": (
            {"Authorization": "Bearer made-up-logo-key"},
            '[{"icon": "https://img.example/1"}]',
        ),
        "https://img.example/1": ({}, "image"),
    }

    def send(url, headers, timeout):
        required_headers, body = stub_responses[url]
        is_authorized = (
            required_headers.items() <= headers.items()
            if required_headers
            else not headers
        )
        return (
            HttpResponse(200, body.encode())
            if is_authorized
            else HttpResponse(401, b"")
        )

    high_rate_limit = {"limits": {"requests_per_second": 1000}}
    settings = {
        "portal": high_rate_limit,
        "stations": {
            "url": "https://api.example/prices",
            "token_url": "https://auth.example/token",
            "authorization": "Basic made-up",
            "api_key": "made-up-key",
            **high_rate_limit,
        },
        "geocoder": {"url": "https://geo.example/s", **high_rate_limit},
        "logos": {
            "url": "https://logos.example/",
            "api_key": "made-up-logo-key",
            **high_rate_limit,
        },
    }
    harvester = Harvester(
        spark, build_live_services(settings, send), f"{tmp_path}/data"
    )
    outcomes_df = harvester.run(
        make_requests_df(spark, ["https://portal.example/"]),
        make_requests_df(spark, [""]),
    )
    assert_same_rows(
        outcomes_df.select("url", "succeeded"),
        [(url, True) for url in stub_responses if "auth" not in url],
    )

    combined_df = jobs.full_run(
        spark,
        f"{tmp_path}/data",
        f"{tmp_path}/out",
        ExportOptions(combine=True, logo_files=True),
    )
    assert (tmp_path / "out" / "src" / "A%2FB.jpg").read_bytes() == b"image"
    assert_same_rows(
        combined_df.select("station_name", "price", "latitude", "longitude"),
        [("Known", 180, -30, 150), ("New", 190, -31, 151)],
    )
    assert_same_rows(
        TableStore(spark, f"{tmp_path}/out/logo_store").read("logos").drop("saved_at"),
        [("./src/A/B.jpg", b"image")],
    )


def test_replay_requests_missing_data_and_flags_responses_as_replayed(
    spark, data_dir, tmp_path, as_if_large
):
    def build_expected_outcomes(
        service: str,
        table: str,
        key_column: str,
        content_column: str,
        request_keys: set,
    ) -> list[tuple]:
        attempts_by_key = plain.group_by(
            read_rows(data_dir, table), lambda row: row[key_column]
        )
        rows = []
        for request_key in request_keys - {None}:
            attempts = attempts_by_key.get(request_key, [{"status": None}])
            best_attempt = max(
                attempts,
                key=lambda row: (
                    plain.succeeded(row),
                    row.get("fetched_at"),
                    *row.values(),
                ),
            )
            body = best_attempt.get(content_column) or b""
            succeeded = plain.succeeded(best_attempt)
            digest = hashlib.sha256(
                body if isinstance(body, bytes) else body.encode()
            ).hexdigest()
            rows.append(
                (
                    service,
                    request_key,
                    best_attempt["status"],
                    succeeded,
                    digest if succeeded else None,
                    True,
                )
            )
        return rows

    def read_distinct_values(table: str, column: str) -> set:
        return {row[column] for row in read_rows(data_dir, table)}

    stored_logo_paths = read_distinct_values("stored_logos", "img_path")
    brands = {
        brand
        for brand in read_distinct_values("stations", "brand")
        if f"./src/{brand}.jpg" not in stored_logo_paths
    }
    searches = [
        row
        for row in read_rows(data_dir, "logo_searches")
        if row["brand"] in brands and plain.succeeded(row)
    ]
    search_results = [plain.parse_json_or_default(row["body"], []) for row in searches]
    icon_urls = {
        hits[0].get("icon")
        for hits in search_results
        if hits and isinstance(hits, list)
    }
    links = {
        href
        for *_, href in plain.links(data_dir)
        if plain.is_download(href, plain.NARROW)
    }
    addresses = {
        address
        for (address,) in run_sql(
            data_dir, get_equivalent_sql(jobs.unlocated_addresses)
        )[1]
    }
    assert_same_rows(
        jobs.fetch_live_services(spark, data_dir, tmp_path),
        build_expected_outcomes(
            "page",
            "index_pages",
            "url",
            "html",
            read_distinct_values("index_pages", "url"),
        )
        + build_expected_outcomes("file", "price_files", "url", "content", links)
        + build_expected_outcomes(
            "stations",
            "station_responses",
            "area",
            "body",
            read_distinct_values("station_responses", "area"),
        )
        + build_expected_outcomes(
            "geocode", "geocode_responses", "address", "body", addresses
        )
        + build_expected_outcomes(
            "logo_search", "logo_searches", "brand", "body", brands
        )
        + build_expected_outcomes(
            "logo_image", "logo_images", "url", "content", icon_urls
        ),
    )
    source_files = {
        file["url"]: file["content"]
        for file in read_rows(data_dir, "price_files")
        if plain.succeeded(file)
    }
    fetched_files = {
        file["url"]: file["content"]
        for file in read_rows(tmp_path, "price_files")
        if plain.succeeded(file)
    }
    assert fetched_files and fetched_files.items() <= source_files.items()
    bodies = [
        plain.read_latest_responses(path, "station_responses", "area", "response_id")
        for path in (data_dir, tmp_path)
    ]
    assert bodies[0] == bodies[1]


def test_subsequent_runs_skip_stored_logos_and_geocoded_addresses(spark, tmp_path):
    stations = [
        {"name": brand, "brand": brand} for brand in ("Stored", "New", "Unknown")
    ]
    stub_responses = {
        "page": '<a href="m24.csv"><a href="gone-m24.csv">',
        "m24.csv": "ServiceStationName,Address\nNew,found\nNew,found\nOther,nowhere",
        "stations?area=all": json.dumps({"stations": stations}),
        "geo?q=found&format=json": '[{"lat": -31, "lon": 151}]',
        "geo?q=nowhere&format=json": "[]",
        "logos/New": '[{"icon": "icon"}]',
        "icon": "image",
    }
    request_log_path = tmp_path / "sent.txt"

    def send(url, headers, timeout):
        with request_log_path.open("a") as log:
            log.write(url + "\n")
        return (
            HttpResponse(200, stub_responses[url].encode())
            if url in stub_responses
            else HttpResponse(404, b"")
        )

    input_dir = write_data(
        tmp_path / "data",
        index_pages=[(1, "page")],
        station_responses=[(1, "all")],
        stored_logos=[("./src/Stored.jpg", START, b"old")],
    )
    transports = dict.fromkeys(SCHEMAS, HttpTransport(1000, connections=1, send=send))
    services = Services(Endpoints("stations", "geo", "logos/"), transports)
    assert_same_rows(
        jobs.fetch_and_export(spark, input_dir, tmp_path / "out", services),
        [(1, 2, 0, 2, 3, 0), (2, 2, 2, 1, 3, 2), (3, 2, 1, 1, 3, 2)],
    )
    requested_every_run = dict.fromkeys(
        ["page", "m24.csv", "gone-m24.csv", "stations?area=all", "logos/Unknown"], 3
    )
    requested_once = dict.fromkeys(["logos/New", "icon", "geo?q=found&format=json"], 1)
    assert Counter(request_log_path.read_text().split()) == {
        **requested_every_run,
        **requested_once,
        "geo?q=nowhere&format=json": 2,
    }
    failed_df = spark.read.parquet(f"{tmp_path}/out/failed_inputs/requests").select(
        "request_key", "replayed"
    )
    assert_same_rows(failed_df, [("gone-m24.csv", False), ("Unknown", False)])


def test_retry_respects_retry_after_header(monkeypatch):
    sleep_durations = []
    responses = iter(
        [HttpResponse(429, b"", parse_retry_after("3600")), HttpResponse(200, b"")]
    )
    monkeypatch.setattr(time, "sleep", sleep_durations.append)
    assert (
        HttpTransport(send=lambda *_: next(responses))._fetch(
            "url", itertools.repeat(None)
        )[0]
        == 200
    )
    assert max(sleep_durations) == 3600
    assert parse_retry_after(
        email.utils.formatdate(time.time() + 900, usegmt=True)
    ) == pytest.approx(900, abs=5)
    assert parse_retry_after("soon") == 0


def test_fetch_rejects_same_input_and_output_dir(spark, tmp_path):
    with pytest.raises(ValueError, match="another folder"):
        jobs.fetch_live_services(spark, tmp_path, f"{tmp_path}/")

"""Tests that compare the ingestion jobs with pure-Python reference implementations."""

import hashlib
import json
import re
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from forecourt import jobs
from forecourt.functions.documents import json_parse_error
from tests import plain
from tests.support import (
    START,
    assert_same_rows,
    at,
    read_rows,
    make_report,
    collect_rows,
    write_data,
)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def make_page_row(page_id: int, url: str, *hrefs: str, status: int = 200) -> tuple:
    return (
        page_id,
        url,
        START,
        status,
        "".join(f'<a href="{href}">x</a>' for href in hrefs),
    )


def test_extract_links(spark, folder):
    expected = [
        (*link, link[2].rpartition(".")[2] if plain.is_download(link[2]) else None)
        + (
            plain.is_download(link[2], plain.NARROW),
            plain.is_download(link[2], plain.WIDE),
        )
        for link in plain.links(folder)
    ]
    assert_same_rows(jobs.extract_links(spark, folder), expected)
    assert_same_rows(
        jobs.filter_links(spark, folder), [row[:3] for row in expected if row[4]]
    )


def test_count_links(spark, folder):
    downloaded_urls = {
        file["url"]
        for file in read_rows(folder, "price_files")
        if plain.succeeded(file)
    }
    expected = []
    for capture in read_rows(folder, "index_pages"):
        hrefs = plain.extract_hrefs(capture["html"]) if plain.succeeded(capture) else []
        downloads = [href for href in hrefs if plain.is_download(href, plain.NARROW)]
        expected.append(
            (
                capture["page_id"],
                capture["url"],
                len(hrefs),
                len(downloads),
                sum(h not in downloaded_urls for h in downloads),
            )
        )
    assert_same_rows(jobs.count_links(spark, folder), expected)


def test_crawl_depths(spark, folder):
    captures = plain.group_by(
        filter(plain.succeeded, read_rows(folder, "index_pages")),
        lambda capture: capture["url"],
    )
    edges = [
        (url, href)
        for url in captures
        for c in captures[url]
        for href in plain.extract_hrefs(c["html"])
        if href in captures
    ]
    shortest_paths = {url: (0, url) for url in captures if url.endswith("/catalog")}
    for _ in captures:
        for source, target in (edge for edge in edges if edge[0] in shortest_paths):
            candidate = shortest_paths[source][0] + 1, shortest_paths[source][1]
            shortest_paths[target] = min(
                candidate, shortest_paths.get(target, candidate)
            )
    assert_same_rows(
        jobs.crawl_depths(spark, folder),
        [(url, *shortest_paths.get(url, (None, None))) for url in captures],
    )


def test_crawl_depths_breaks_ties_and_ignores_failed_captures(spark, tmp_path):
    pages = [
        make_page_row(1, "b/catalog", "shared", "broken"),
        make_page_row(2, "a/catalog", "shared", "shared"),
        make_page_row(3, "shared", "a/catalog"),
        make_page_row(4, "shared", "deep"),
        make_page_row(5, "deep", "shared"),
        make_page_row(6, "broken", "orphan", status=500),
        make_page_row(7, "orphan", "deep"),
    ]
    assert_same_rows(
        jobs.crawl_depths(spark, write_data(tmp_path, index_pages=pages)),
        [
            ("a/catalog", 0, "a/catalog"),
            ("b/catalog", 0, "b/catalog"),
            ("shared", 1, "a/catalog"),
            ("deep", 2, "a/catalog"),
            ("orphan", None, None),
        ],
    )


def test_price_history_and_side_outputs(spark, folder, tmp_path):
    linked_rows = plain.read_linked_rows(folder, plain.NARROW)
    assert_same_rows(
        jobs.price_history(spark, folder, tmp_path),
        [(row[3], *plain.parse_price_row(row[4])) for row in linked_rows],
    )
    download_urls = {
        href
        for _, _, href in plain.links(folder)
        if plain.is_download(href, plain.NARROW)
    }
    unloaded_links = spark.read.parquet(f"{tmp_path}/unloaded_links").collect()
    assert {row.url for row in unloaded_links} == download_urls - set(
        plain.tables(folder)
    )
    assert all(row.problem for row in unloaded_links)
    stored_rows = [
        row.asDict() for row in spark.read.parquet(f"{tmp_path}/all_columns").collect()
    ]
    non_null_columns = [
        sorted(
            [*row.pop("other_cells"), *(name for name in row if row[name] is not None)]
        )
        for row in stored_rows
    ]
    assert_same_rows(non_null_columns, [sorted(row[4]) for row in linked_rows])


def test_duplicate_links_load_once_per_occurrence(spark, tmp_path):
    pages = [make_page_row(1, "p", *["a-m24.csv"] * 1000, "b-m24.csv")]
    files = [
        ("a-m24.csv", START, 200, b"Price\n1\n2"),
        ("b-m24.csv", START, 200, b"Price\n3"),
    ]
    prices_df = jobs.price_history(
        spark, write_data(tmp_path, index_pages=pages, price_files=files)
    ).select("price")
    assert Counter(collect_rows(prices_df)) == {(1.0,): 1000, (2.0,): 1000, (3.0,): 1}


def test_consolidate_export_overwrites_previous_export(
    spark, folder, small_dir, tmp_path
):
    jobs.consolidate_export(spark, small_dir, tmp_path)
    expected = [
        plain.parse_price_row(row[4])
        for row in plain.read_linked_rows(folder, plain.WIDE)
    ]
    assert_same_rows(jobs.consolidate_export(spark, folder, tmp_path), expected)


def test_preview_prices(spark, folder):
    expected = [
        (*row[:3], *plain.parse_price_row(row[4]))
        for row in plain.read_linked_rows(folder, plain.WIDE)[:5]
    ]
    assert collect_rows(jobs.preview_prices(spark, folder)) == expected


def test_preview_skips_any_number_of_dead_links(spark, tmp_path):
    pages = [
        make_page_row(
            1, "p", *(f"dead{n}-24.csv" for n in range(200)), "a24.csv", "a24.csv"
        )
    ]
    folder = write_data(
        tmp_path,
        index_pages=pages,
        price_files=[("a24.csv", START, 200, b"Price\n1\n2")],
    )
    actual = collect_rows(
        jobs.preview_prices(spark, folder).select("link_pos", "row_no", "price")
    )
    assert actual == [(200, 1, 1.0), (200, 2, 2.0), (201, 1, 1.0), (201, 2, 2.0)]


def test_scan_manifest_infers_one_type_per_column(spark, tmp_path):
    files = [
        ("a.csv", START, 200, b"n,x,mixed,ok,blank\n1,1,1,TRUE,\n"),
        ("b.csv", START, 200, b"x,mixed,N,a.b\n2.5,two,3,NA\n"),
        ("c.pdf", START, 200, b"z\n1"),
    ]
    folder = write_data(
        tmp_path,
        index_pages=[make_page_row(1, "p", "a.csv", "b.csv", "c.pdf", "b.csv")],
        price_files=files,
    )
    df = jobs.scan_manifest(spark, folder)
    assert df.columns == ["n", "x", "mixed", "ok", "blank", "N_2", "a.b"]
    assert list(dict(df.dtypes).values()) == [
        "bigint",
        "double",
        "string",
        "boolean",
        "string",
        "bigint",
        "string",
    ]
    assert_same_rows(
        df,
        [(1, 1.0, "1", True, None, None, None)]
        + [(None, 2.5, "two", None, None, 3, None)] * 2,
    )


def test_scan_manifest_widens_column_type_to_avoid_lossy_casts(spark, tmp_path):
    cells = [
        "12345678901234567890",
        "123456789012345678",
        "123456789012345678",
        "1e999",
    ]
    files = [("a.csv", START, 200, f"a,b,c,d\n{','.join(cells)}\n1,1,0.5,1".encode())]
    folder = write_data(
        tmp_path, index_pages=[make_page_row(1, "p", "a.csv")], price_files=files
    )
    assert_same_rows(
        jobs.scan_manifest(spark, folder),
        [(cells[0], int(cells[1]), *cells[2:]), ("1", 1, "0.5", "1")],
    )


def test_union_of_supplied_files_preserves_all_cells(spark, folder, tmp_path):
    def normalize_cell(cell) -> str:
        return str(
            Decimal(str(cell)).normalize()
            if plain.parse_number(str(cell)) is not None
            else cell
        ).lower()

    sheets = plain.tables(folder, "supplied_files")
    union_df = jobs.unite_supplied_files(spark, folder, tmp_path)
    names = list(
        dict.fromkeys(name for url in sorted(sheets) for name in sheets[url][0])
    )
    assert all(map(str.startswith, union_df.columns[2:], names))
    expected = [
        (url, n, *map(row.get, names))
        for url in sheets
        for n, row in enumerate(sheets[url][1], start=1)
    ]
    assert_same_rows(
        [map(normalize_cell, row) for row in collect_rows(union_df)],
        [map(normalize_cell, row) for row in expected],
    )
    unreadable_df = spark.read.parquet(f"{tmp_path}/unreadable_files")
    assert unreadable_df.count() + len(sheets) == len(
        read_rows(folder, "supplied_files")
    )


@pytest.mark.parametrize(
    ("job", "suffix"),
    [(jobs.scan_csv_folder, ".csv"), (jobs.scan_workbook_folder, ".xlsx")],
)
def test_scan_landing_folder(spark, folder, tmp_path, job, suffix):
    def parse_extra_fields(row: dict) -> tuple:
        verified = {"true": True, "false": False}.get(str(row.get("Verified")).lower())
        return (
            row.get("FuelType"),
            verified,
            int(row["Pumps"]) if "Pumps" in row else None,
            row.get("Notes"),
        )

    expected = [
        (
            url,
            *([row_no] if suffix == ".xlsx" else []),
            *plain.parse_price_row(row),
            *parse_extra_fields(row),
        )
        for url, row_no, row in plain.read_file_rows(folder)
        if url.endswith(suffix)
    ]
    output_dir = tmp_path / "with space"
    assert_same_rows(job(spark, folder, output_dir), expected)
    downloads = [
        file
        for file in read_rows(folder, "price_files")
        if plain.succeeded(file) and file["url"].endswith(suffix)
    ]
    landed_contents = sorted(
        path.read_bytes() for path in Path(output_dir, "landed").glob(f"*{suffix}")
    )
    assert landed_contents == sorted(file["content"] or b"" for file in downloads)
    unreadable_urls = {
        row.url
        for row in spark.read.parquet(f"{output_dir}/unreadable_files").collect()
    }
    assert unreadable_urls == {file["url"] for file in downloads} - set(
        plain.tables(folder)
    )


def test_infer_file_schemas(spark, folder):
    def infer_cell_type(value, url: str) -> str:
        if url.endswith(".xlsx"):
            return {
                int: "long",
                float: "double",
                bool: "boolean",
                datetime: "timestamp",
                str: "string",
            }[type(value)]
        patterns = {
            "long": r"[+-]?\d+",
            "double": r"[+-]?\d*\.\d+",
            "boolean": "(?i)true|false",
            "string": "(?s).*",
        }
        return next(
            name for name, pattern in patterns.items() if re.fullmatch(pattern, value)
        )

    def find_common_type(types) -> str:
        types = set(types) - {"empty"}
        return (
            "double"
            if types == {"long", "double"}
            else "string" if len(types) > 1 else next(iter(types), "empty")
        )

    columns = []
    for url, (header, rows) in plain.tables(folder).items():
        for position, name in enumerate(header):
            types = [infer_cell_type(row[name], url) for row in rows if name in row]
            columns.append((url, position, name, len(types), find_common_type(types)))
    columns_by_name = plain.group_by(columns, lambda column: column[2])
    expected = [
        (*column, find_common_type(other[4] for other in columns_by_name[column[2]]))
        for column in columns
    ]
    assert_same_rows(jobs.infer_file_schemas(spark, folder), expected)


def test_all_price_sources_keeps_every_row(spark, small_dir):
    counts = dict(
        jobs.all_price_sources(spark, small_dir).groupBy("source").count().collect()
    )
    assert counts == {
        "feed": len(read_rows(small_dir, "price_reports")),
        "archive": len(plain.read_file_rows(small_dir)),
        "display": jobs.live_prices(spark, small_dir).count(),
    }


def test_all_price_sources_aligns_columns_by_name(spark, tmp_path):
    payload = {
        "stations": [{"code": "7", "name": "C"}],
        "prices": [{"stationcode": "7", "fueltype": "DL", "price": 3}],
    }
    folder = write_data(
        tmp_path,
        price_reports=[make_report(5, station_name="A", price=float("nan"))],
        price_files=[("f.csv", at(days=1), 200, b"Price,ServiceStationName\n2,B")],
        station_responses=[(9, "area", at(days=2), 200, json.dumps(payload))],
    )
    columns = [
        "source",
        "station_name",
        "fuel_code",
        "price",
        "report_id",
        "url",
        "fetched_at",
        "response_id",
    ]
    assert_same_rows(
        jobs.all_price_sources(spark, folder).select(columns),
        [
            ("feed", "A", "U91", None, 5, None, None, None),
            ("archive", "B", None, 2.0, None, "f.csv", at(days=1), None),
            ("display", "C", "DL", 3.0, None, None, at(days=2), 9),
        ],
    )


def read_station_records(folder: str) -> list[tuple[dict, int, dict]]:
    responses = filter(plain.succeeded, read_rows(folder, "station_responses"))
    return [
        (r, *indexed_record)
        for r in responses
        for indexed_record in enumerate(
            plain.parse_json_or_default(r["body"], {}).get("stations", [])
        )
    ]


def test_raw_station_records(spark, folder):
    actual = {
        row[:2]: json.loads(row[4])
        for row in collect_rows(jobs.raw_station_records(spark, folder))
    }
    assert actual == {
        (response["response_id"], position): record
        for response, position, record in read_station_records(folder)
    }


def test_flat_stations(spark, folder):
    flat_df = jobs.flat_stations(spark, folder).drop("area", "record_pos")
    records = plain.read_current_stations(folder)
    assert set(flat_df.columns) >= {
        name
        for record in records
        for name, value in record.items()
        if value is not None
    }

    def cast_value(value, data_type: str):
        if isinstance(value, list):
            return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        return float(value) if data_type == "double" and value is not None else value

    assert_same_rows(
        flat_df,
        [
            [cast_value(record.get(name), dtype) for name, dtype in flat_df.dtypes]
            for record in records
        ],
    )


def test_flattening_preserves_field_types(spark, tmp_path):
    records = [
        {
            "pumps": 4,
            "size": {"m2": 1},
            "open": True,
            "id": "7",
            "mixed": 1,
            "zip": 800,
            "huge": 10**20,
        },
        {
            "pumps": "6",
            "size": {"m2": 2.5},
            "open": False,
            "id": "8",
            "mixed": "north",
            "zip": "0800",
        },
    ]
    folder = write_data(
        tmp_path,
        station_responses=[(1, "a", START, 200, json.dumps({"stations": records}))],
    )
    flat_df = jobs.flat_stations(spark, folder).select(
        "pumps", "`size.m2`", "open", "id", "mixed", "zip", "huge"
    )
    assert [data_type for _, data_type in flat_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        *["string"] * 4,
    ]
    assert_same_rows(
        flat_df,
        [
            (4, 1.0, True, "7", "1", "800", str(10**20)),
            (6, 2.5, False, "8", "north", "0800", None),
        ],
    )


def expected_field_profile(folder: str) -> list[tuple]:
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        type(None): "null",
    }
    occurrences = [
        (path, json_types[type(value)], response["fetched_at"])
        for response, _, record in read_station_records(folder)
        if isinstance(record, dict)
        for path, value in plain.flatten_record(record).items()
    ]
    return [
        (*key, len(rows), min(rows)[2], max(rows)[2])
        for key, rows in plain.group_by(occurrences, lambda row: row[:2]).items()
    ]


def test_station_field_profile(spark, folder):
    assert_same_rows(
        jobs.station_field_census(spark, folder), expected_field_profile(folder)
    )


def test_handles_malformed_station_records(spark, tmp_path):
    # The malformed records and the truncated body are synthetic.
    records = [
        {
            "code": 7,
            "name": " A\t",
            "location": {"latitude": "north", "longitude": "151.5"},
            "amenities": [],
        },
        "not an object",
        None,
        {
            "code": "B",
            "Code": "other",
            "location": "unknown",
            "isAdBlueAvailable": 1,
            "amenities": "air",
            "trading": {},
        },
        {
            "a>`b": {"c.d": {"e": {"f": {"g": {"": [{"h": 1}]}}}}},
            "trading": {"hours": {"open": "06:00"}},
        },
    ]
    responses = [
        (1, "north", START, 200, json.dumps({"stations": records})),
        (2, "south", START, 200, json.dumps({"stations": [{"code": "old"}]})),
        (3, "south", START, 200, '{"stations": [{"code": "cut'),
        (4, "north", START, 500, "{}"),
    ]
    folder = write_data(tmp_path / "data", station_responses=responses)
    assert_same_rows(
        jobs.station_field_census(spark, folder), expected_field_profile(folder)
    )
    details_df = jobs.station_details(spark, folder, tmp_path / "out")
    assert_same_rows(
        details_df.select(
            "record_pos",
            "code",
            "name",
            "latitude",
            "longitude",
            "is_adblue_available",
            "opens",
            "amenities",
        ),
        [
            (0, "7", " A\t", None, 151.5, None, None, ""),
            (1, *[None] * 7),
            (2, *[None] * 7),
            (3, "B", *[None] * 6),
            (4, *[None] * 5, "06:00", None),
        ],
    )
    exported_rows = sorted(
        plain.read_export_rows(tmp_path / "out" / "station_fields.csv"),
        key=lambda row: row["record_pos"],
    )
    assert [row["location"] for row in exported_rows] == ["", "", "", "unknown", ""]
    assert (exported_rows[3]["code"], exported_rows[3]["Code"]) == ("B", "other")
    assert exported_rows[4]["a>`b.c.d.e.f.g."] == '[{"h":1}]'
    invalid_df = spark.read.parquet(f"{tmp_path}/out/faulty_responses").select(
        "response_id", "problem"
    )
    assert_same_rows(invalid_df, [(3, "malformed body"), (4, "HTTP status 500")])


def test_duplicate_json_keys_use_last_value_in_new_session(spark, tmp_path):
    body = '{"stations": [{"code": "A", "x": 1, "x": 2}, {"code": "old", "code": "B"}], "prices": [{"price": 1}]}'
    geocode_bodies = [
        '[{"lat": 1, "lon": 2}, {"lat": 3, "lat": 4}]',
        '[{"lat": 1, "lon": 2}],"z":1',
        '[{"lat": 1}]] and more',
    ]
    folder = write_data(
        tmp_path,
        station_responses=[(1, "a", START, 200, body)],
        geocode_responses=[
            (lookup_id, "x", START, 200, text)
            for lookup_id, text in enumerate(geocode_bodies)
        ],
    )
    assert_same_rows(
        jobs.station_details(spark.newSession(), folder).select("code"),
        [("A",), ("B",)],
    )
    assert jobs.live_prices(spark.newSession(), folder).count() == 1
    hits_df = jobs.geocode_first_hits(spark.newSession(), folder).select(
        "lookup_id", "hit_count", "latitude"
    )
    assert_same_rows(hits_df, [(0, 2, 1.0), (1, 0, None), (2, 0, None)])


def test_handles_record_with_thousands_of_fields(spark, tmp_path):
    records = [
        {"code": "A"},
        {"code": "B", "area": "own", "more": {f"f{i}": i for i in range(5_100)}},
    ]
    folder = write_data(
        tmp_path / "data",
        station_responses=[(1, "a", START, 200, json.dumps({"stations": records}))],
    )
    assert_same_rows(
        jobs.station_details(spark, folder, tmp_path / "out").select("code"),
        [("A",), ("B",)],
    )
    exported_rows = plain.read_export_rows(tmp_path / "out" / "station_fields.csv")
    actual = [(row["area"], row["area.1"], row["more.f5099"]) for row in exported_rows]
    assert_same_rows(actual, [("a", "", ""), ("a", "own", "5099")])


def test_json_parse_error_reports_oversized_body(spark):
    body = F.expr(
        """concat('[', repeat(concat('"', repeat('x', 1000000), '",'), int(id)), '0]')"""
    )
    error_df = (
        spark.range(135, 136)
        .select(body.alias("body"))
        .select(json_parse_error("body"))
    )
    assert_same_rows(error_df, [("body too large to parse",)])


def test_live_prices_use_name_of_first_matching_station_in_same_response(
    spark, tmp_path
):
    stations = [
        {"code": "1", "name": None},
        {"code": "1", "name": "second"},
        {"name": "codeless"},
        {"code": "2", "name": "B"},
    ]
    prices = [
        {"stationcode": "1", "price": "180.5", "lastupdated": "07/03/2024 15:04:05"},
        {"price": "call", "lastupdated": "31/02/2024 15:04:05", "name": "own"},
        {"stationcode": "2", "price": 1},
    ]
    bodies = [
        {"stations": stations, "prices": prices},
        {"stations": "none", "prices": prices[2:]},
    ]
    folder = write_data(
        tmp_path,
        station_responses=[
            (n, "a", START, 200, json.dumps(body)) for n, body in enumerate(bodies)
        ],
    )
    assert_same_rows(
        jobs.live_prices(spark, folder).select(
            "response_id", "price_pos", "station_name", "price", "updated_at"
        ),
        [
            (0, 0, None, 180.5, datetime(2024, 3, 7, 15, 4, 5)),
            (0, 1, None, None, None),
            (0, 2, "B", 1.0, None),
            (1, 0, None, 1.0, None),
        ],
    )


def test_fetch_urls(spark, folder):
    files_by_url = {file["url"]: file for file in read_rows(folder, "price_files")}
    expected = []
    for url in {href for _, _, href in plain.links(folder) if plain.is_download(href)}:
        response = files_by_url.get(url, {"status": None, "content": None})
        content = response["content"] or b""
        succeeded = plain.succeeded(response)
        expected.append(
            (
                url,
                response["status"],
                succeeded,
                *(
                    (len(content), hashlib.sha256(content).hexdigest())
                    if succeeded
                    else (None, None)
                ),
                succeeded,
            )
        )
    result_df = jobs.fetch_urls(spark, folder)
    assert_same_rows(
        result_df.withColumn("error_text", result_df.error_text.isNull()), expected
    )

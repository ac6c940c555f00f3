"""End-to-end tests for the export job."""

import json
from collections import Counter
from pathlib import Path

import pytest

from forecourt import jobs
from forecourt.plans.enrich import export
from forecourt.plans.enrich.export import ExportJob, ExportOptions
from tests import plain
from tests.support import START, assert_same_rows, write_data
from tests.test_files import make_text_row, make_workbook

COMBINE_OPTIONS = ExportOptions(combine=True)


def list_part_files(folder: Path, dataset: str) -> set[str]:
    return {path.name for path in (folder / dataset).glob("part-*")}


def test_export_sources(spark, data_dir, tmp_path):
    stations = plain.read_current_stations(data_dir)
    brands = {record.get("brand") for record in stations} - {None}
    datasets = {
        "fuel_price.csv": [
            row[4] for row in plain.read_linked_rows(data_dir, plain.NARROW)
        ],
        "station_detail.csv": stations,
        "brand.csv": [
            {"brand": brand, "img_path": f"./src/{brand}.jpg"} for brand in brands
        ],
    }
    expected = [
        (dataset, name, len(rows), count)
        for dataset, rows in datasets.items()
        for name, count in Counter(
            name for row in rows for name in row if row[name] not in (None, "")
        ).items()
    ]
    assert_same_rows(jobs.export_sources(spark, data_dir, tmp_path), expected)
    assert not (tmp_path / "all.csv").exists()
    for input_name in ("links", "station_responses", "logos"):
        assert spark.read.parquet(f"{tmp_path}/failed_inputs/{input_name}").count() > 0


@pytest.mark.parametrize(
    ("job", "mode"),
    [
        (jobs.full_run, {}),
        (jobs.full_run_as_written, {"compatibility": True}),
        (jobs.full_run_without_geocoding, {"geocode": False}),
    ],
)
def test_combined_dataset(spark, data_dir, job, mode):
    assert_same_rows(job(spark, data_dir), plain.build_combined_rows(data_dir, **mode))


def test_combined_dataset_with_skewed_keys(spark, awkward_dir, as_if_large):
    assert_same_rows(
        jobs.full_run(spark, awkward_dir), plain.build_combined_rows(awkward_dir)
    )
    assert_same_rows(
        jobs.full_run_as_written(spark, awkward_dir),
        plain.build_combined_rows(awkward_dir, compatibility=True),
    )


# (name, address, expected coordinates in default mode, expected coordinates in compatibility mode)
CASES = [
    ("A", "1 Main St", [(-33, 151)], [(152, -35)]),
    ("X", "1 Main St", [(-35, 152)], [(152, -35)]),
    ("B", "2 Main St", [(-34, 150)], [(None, None)]),
    ("Y", "2 Main St", [(None, None)], [(None, None)]),
    ("E", "3 Main St", [(-30, None)], [(-30, None)]),
    ("Z", None, [(None, None)], [(None, None)]),
    ("D", "4 Main St", [(-31, 148), (-32, 149)], [(-31, 148), (-32, 149)]),
    ("a", "5 Main St", [(None, None)], [(None, -36)]),
    (None, "6 Main St", [(None, None)], [(-29, 147)]),
]


@pytest.fixture
def cases_dir(spark, tmp_path) -> str:
    points = [
        ("A", -33, 151),
        ("B", -34, 150),
        ("D", -31, 148),
        ("D", -32, 149),
        ("E", -30, None),
        (None, -29, 147),
    ]
    stations = [
        {"name": name, "brand": "Acme", "location": {"latitude": lat, "longitude": lon}}
        for name, lat, lon in points
    ]
    lines = [
        "ServiceStationName,Address,isAdBlueAvailable",
        *(f"{case[0] or ''},{case[1] or ''},own" for case in CASES),
    ]
    return write_data(
        tmp_path / "data",
        index_pages=[(1, "portal", START, 200, '<a href="m24.csv">')],
        price_files=[("m24.csv", START, 200, "\n".join(lines).encode())],
        station_responses=[(1, "all", START, 200, json.dumps({"stations": stations}))],
        geocode_responses=[
            (1, "1 Main St", START, 200, '[{"lat": "-35", "lon": 152}]'),
            (2, "5 Main St", START, 200, '[{"lat": -36}]'),
        ],
    )


@pytest.mark.parametrize(
    ("job", "outcome"), [(jobs.full_run, 2), (jobs.full_run_as_written, 3)]
)
def test_join_and_geocoding_cases(spark, cases_dir, job, outcome):
    expected = [(*case[:2], *point) for case in CASES for point in case[outcome]]
    assert_same_rows(
        job(spark, cases_dir).select(
            "station_name", "address", "latitude", "longitude"
        ),
        expected,
    )


def test_dataset_names_and_headers(spark, cases_dir, tmp_path):
    options = ExportOptions(
        combine=True, prices_name="p.tsv", stations_name="s.tsv", brands_name="b.tsv"
    )
    datasets = ExportJob(spark, cases_dir, tmp_path / "out", options).run()
    assert list(datasets) == ["p.tsv", "s.tsv", "b.tsv", "all.csv"]
    assert_same_rows(
        datasets["b.tsv"].rows.select("brand", "img_path"), [("Acme", "./src/Acme.jpg")]
    )
    header = (
        min((tmp_path / "out" / "all.csv").glob("part-*")).read_text().splitlines()[0]
    )
    price_columns = ["ServiceStationName", "Address", "isAdBlueAvailable_x"]
    assert header.split("\t") == [
        *price_columns,
        "location.latitude",
        "location.longitude",
        "isAdBlueAvailable",
    ]


def test_resumed_run_matches_uninterrupted_run(spark, data_dir):
    combined = plain.build_combined_rows(data_dir)
    stations = plain.read_current_stations(data_dir)
    assert_same_rows(
        jobs.full_run_resume(spark, data_dir),
        [
            (
                "fuel_price.csv",
                len(plain.read_linked_rows(data_dir, plain.NARROW)),
                None,
            ),
            ("station_detail.csv", len(stations), None),
            (
                "brand.csv",
                len({record.get("brand") for record in stations} - {None}),
                None,
            ),
            ("all.csv", len(combined), sum(row[8] is not None for row in combined)),
        ],
    )


def test_resume_skips_complete_datasets_and_rewrites_partial_or_stale_datasets(
    spark, cases_dir, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    ExportJob(spark, cases_dir, output_dir, COMBINE_OPTIONS).run()
    stale_combined_parts = list_part_files(output_dir, "all.csv")
    original_write = export.write_wide_tsv

    def interrupt_stations_write(table, path):
        if path.endswith("station_detail.csv"):
            original_write(table._replace(rows=table.rows.limit(1)), path)
        if path.endswith(("station_detail.csv", "all.csv")):
            raise InterruptedError
        return original_write(table, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(export, "write_wide_tsv", interrupt_stations_write)
        ExportJob(spark, cases_dir, output_dir, COMBINE_OPTIONS).run()
    complete_price_parts = list_part_files(output_dir, "fuel_price.csv")

    datasets = ExportJob(
        spark, cases_dir, output_dir, COMBINE_OPTIONS, resume=True
    ).run()
    assert list_part_files(output_dir, "fuel_price.csv") == complete_price_parts
    assert list_part_files(output_dir, "all.csv").isdisjoint(stale_combined_parts)
    assert [table.rows.count() for table in datasets.values()] == [9, 6, 1, 10]


def write_linked_files(folder: Path, **files: bytes) -> str:
    downloads = [
        (f"{name}-m24.{name.partition('_')[0]}", START, 200, content)
        for name, content in files.items()
    ]
    page = "".join(f'<a href="{url}">' for url, *_ in downloads)
    return write_data(
        folder, index_pages=[(1, "portal", START, 200, page)], price_files=downloads
    )


@pytest.mark.parametrize(
    "job", [jobs.price_history, jobs.consolidate_export, jobs.full_run]
)
def test_handles_file_with_thousands_of_columns(spark, tmp_path, job):
    wide_csv = (
        ",".join(["Price", *(f"h{i // 2}" for i in range(5_100))])
        + "\n2"
        + ",x" * 5_100
    )
    folder = write_linked_files(
        tmp_path, csv_good=b"Price\n1", csv_wide=wide_csv.encode()
    )
    assert_same_rows(job(spark, folder).select("price"), [(1.0,), (2.0,)])


def test_exports_all_cells_under_source_headers_and_casts_only_valid_values(
    spark, tmp_path
):
    mistyped_workbook = make_workbook(
        make_text_row("Postcode", "Brand")
        + '<row><c><v>2.5</v></c><c t="b"><v>1</v></c></row>'
    )
    folder = write_linked_files(
        tmp_path / "in", csv=b"price,Note,,Note,NOTE\n1,a,b,c,d", xlsx=mistyped_workbook
    )
    output_dir = tmp_path / "out"
    for job in (jobs.consolidate_export, jobs.full_run):
        assert_same_rows(
            job(spark, folder, output_dir).select("postcode", "brand", "price"),
            [(None, None, None)] * 2,
        )
    rows = plain.read_export_rows(output_dir / "fuel_price.csv")
    assert list(rows[0]) == [
        "price",
        "Note",
        "Unnamed: 2",
        "Note.1",
        "NOTE",
        "Postcode",
        "Brand",
    ]
    assert_same_rows(
        map(dict.values, rows), [(*"1abcd", "", ""), (*[""] * 5, "2.5", "True")]
    )

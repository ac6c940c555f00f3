"""Pure-Python reference implementation of the ingestion rules, kept simple and used to verify the Spark jobs."""

import csv
import io
import itertools
import json
import math
import zipfile
from collections import defaultdict
from datetime import datetime, timedelta
from functools import cache
from html.parser import HTMLParser
from pathlib import Path
from xml.dom import minidom

from pandas._libs.parsers import STR_NA_VALUES

from tests.support import read_rows

NARROW, WIDE = ("m24.", "mar25."), ("24.", "25.")
TEXT_HEADERS = [
    "ServiceStationName",
    "Address",
    "Suburb",
    "Postcode",
    "Brand",
    "FuelCode",
]


def succeeded(fetch: dict) -> bool:
    return fetch["status"] is not None and fetch["status"] < 400


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def extract_hrefs(page_html: str | None) -> list[str]:
    hrefs = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag == "a" and "href" in dict(attrs):
                hrefs.append(dict(attrs)["href"] or "")

    AnchorParser().feed(page_html or "")
    return hrefs


def links(data_dir: str) -> list[tuple[int, int, str]]:
    pages = filter(succeeded, read_rows(data_dir, "index_pages"))
    return sorted(
        (page["page_id"], *link)
        for page in pages
        for link in enumerate(extract_hrefs(page["html"]))
    )


def is_download(href: str, tokens=("",)) -> bool:
    return href.endswith((".csv", ".xlsx")) and any(token in href for token in tokens)


def _parse_workbook(content: bytes) -> list[list]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    targets = {
        relationship.getAttribute("Id"): relationship.getAttribute("Target")
        for relationship in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    sheet_path = (
        "xl/"
        + targets[find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")]
    )
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    date_format_ids = {"22"} | {
        fmt.getAttribute("numFmtId")
        for fmt in find_elements("xl/styles.xml", "numFmt")
        if "yy" in fmt.getAttribute("formatCode")
    }
    is_date_style = [
        style.getAttribute("numFmtId") in date_format_ids
        for style in find_elements("xl/styles.xml", "xf")
    ]
    epoch = (
        datetime(1904, 1, 1)
        if b'date1904="1"' in archive.read("xl/workbook.xml")
        else datetime(1899, 12, 30)
    )

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type:
            return (
                get_text(cell, "t")
                if cell_type == "inlineStr"
                else (
                    shared_strings[int(raw_value)]
                    if cell_type == "s"
                    else raw_value == "1"
                )
            )
        if is_date_style[int(cell.getAttribute("s") or 0)]:
            return epoch + timedelta(seconds=round(float(raw_value) * 86400))
        return (
            int(float(raw_value)) if float(raw_value).is_integer() else float(raw_value)
        )

    rows = [
        {
            ord(cell.getAttribute("r")[0]) - ord("A"): parse_cell(cell)
            for cell in row.childNodes
        }
        for row in find_elements(sheet_path, "row")
    ]
    return [
        [row.get(position) for position in range(max(row) + 1)] for row in rows if row
    ]


def column_names(header: list) -> list[str]:
    raw_names = [
        str(cell or f"Unnamed: {position}") for position, cell in enumerate(header)
    ]
    unique_names = []
    for name in raw_names:
        candidates = (
            f"{name}.{suffix}"
            for suffix in itertools.count(1)
            if f"{name}.{suffix}" not in raw_names + unique_names
        )
        unique_names.append(next(candidates) if name in unique_names else name)
    return unique_names


def _parse_csv(content: bytes) -> list[list[str]]:
    rows = [
        row
        for row in csv.reader(
            io.StringIO(content.decode("utf-8-sig") + "\nend", newline="")
        )
        if row
    ]
    return rows[:-1] if rows[-1] == ["end"] else []


@cache
def tables(
    data_dir: str, log: str = "price_files"
) -> dict[str, tuple[list, list[dict]]]:
    """Return the column names and data rows of each readable file, keyed by URL. Rows are dicts without NA values."""
    tables_by_url = {}
    for file in filter(succeeded, read_rows(data_dir, log)):
        content, rows = file["content"] or b"", []
        if file["url"].endswith(".csv"):
            rows = _parse_csv(content)
        elif file["url"].endswith(".xlsx") and zipfile.is_zipfile(io.BytesIO(content)):
            rows = _parse_workbook(content)
        if rows:
            columns = column_names(rows[0])
            records = [
                {
                    k: v
                    for k, v in zip(columns, row)
                    if v is not None and v not in STR_NA_VALUES
                }
                for row in rows[1:]
            ]
            tables_by_url[file["url"]] = columns, records
    return tables_by_url


def read_export_rows(export_dir: Path) -> list[dict[str, str]]:
    """Read the rows of a TSV export, parsing each part file with its own header."""
    parts = (
        io.StringIO(part.read_bytes().decode(), newline="")
        for part in sorted(export_dir.glob("part-*"))
    )
    return [row for part in parts for row in csv.DictReader(part, delimiter="\t")]


def parse_number(value) -> float | None:
    try:
        return float(value) if math.isfinite(float(value)) else None
    except (TypeError, ValueError):
        return None


def _parse_timestamp(value) -> datetime | None:
    for fmt in ("%Y-%m-%d %H:%M:%S", "%d/%m/%Y %I:%M:%S %p"):
        try:
            return datetime.strptime(str(value), fmt)
        except ValueError:
            continue
    return None


def parse_price_row(row: dict) -> tuple:
    text_values = [
        str(row[header]) if header in row else None for header in TEXT_HEADERS
    ]
    return (
        *text_values,
        _parse_timestamp(row.get("PriceUpdatedDate")),
        parse_number(row.get("Price")),
    )


def read_file_rows(data_dir: str) -> list[tuple[str, int, dict]]:
    return [
        (url, *numbered_row)
        for url, (_, rows) in tables(data_dir).items()
        for numbered_row in enumerate(rows, start=1)
    ]


def read_linked_rows(data_dir: str, tokens) -> list[tuple[int, int, int, str, dict]]:
    """Return ``(page_id, link_pos, row_no, url, cells)`` for each row of the matching linked files, in source order."""
    return [
        (page_id, link_pos, row_no, href, row)
        for page_id, link_pos, href in links(data_dir)
        if is_download(href, tokens) and href in tables(data_dir)
        for row_no, row in enumerate(tables(data_dir)[href][1], start=1)
    ]


def parse_json_or_default(body: str | None, default):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return default


def read_latest_responses(data_dir: str, table: str, key_col: str, id_col: str) -> dict:
    fetches = sorted(
        filter(succeeded, read_rows(data_dir, table)),
        key=lambda fetch: (fetch["fetched_at"], fetch[id_col]),
    )
    return {fetch[key_col]: fetch["body"] for fetch in fetches}


def flatten_record(record: dict, prefix: str = "") -> dict:
    fields = {}
    for key, value in record.items():
        fields.update(
            flatten_record(value, f"{prefix}{key}.")
            if isinstance(value, dict)
            else {prefix + key: value}
        )
    return fields


def read_current_stations(data_dir: str) -> list[dict]:
    bodies = read_latest_responses(
        data_dir, "station_responses", "area", "response_id"
    ).values()
    return [
        flatten_record(record)
        for body in bodies
        for record in parse_json_or_default(body, {}).get("stations", [])
    ]


def build_combined_rows(
    data_dir: str, geocode: bool = True, compatibility: bool = False
) -> list[list]:
    stations_by_name = group_by(
        read_current_stations(data_dir), lambda record: record.get("name")
    )
    if not compatibility:
        stations_by_name.pop(None, None)
    rows = [
        [
            *price_row,
            parse_number(station.get("location.latitude")),
            parse_number(station.get("location.longitude")),
            station.get("isAdBlueAvailable"),
        ]
        for price_row in (
            parse_price_row(linked_row[-1])
            for linked_row in read_linked_rows(data_dir, NARROW)
        )
        for station in stations_by_name.get(price_row[0], [{}])
    ]
    geocode_responses = read_latest_responses(
        data_dir, "geocode_responses", "address", "lookup_id"
    )
    addresses_to_geocode = (
        {row[1] for row in rows if row[8] is None} - {None} if geocode else set()
    )
    for row in (row for row in rows if row[1] in addresses_to_geocode):
        first_match = (
            parse_json_or_default(geocode_responses.get(row[1]), []) or [{}]
        )[0]
        coordinates = [
            parse_number(first_match.get("lat")),
            parse_number(first_match.get("lon")),
        ]
        if compatibility:
            row[8:10] = reversed(coordinates)
        elif row[8] is None and None not in coordinates:
            row[8:10] = coordinates
    return rows


def read_reports_with_keys(data_dir: str) -> list[dict]:
    reports = read_rows(data_dir, "price_reports")
    return [
        row
        for row in reports
        if None not in (row["station_name"], row["fuel_code"], row["updated_at"])
    ]


def read_valid_reports(data_dir: str) -> list[dict]:
    """Return valid reports, deduplicated by ``report_id`` and sorted by ``updated_at`` and ``report_id``."""
    reports = {
        row["report_id"]: row
        for row in read_reports_with_keys(data_dir)
        if 50 <= (row["price"] or 0) <= 400
    }
    return sorted(
        reports.values(), key=lambda row: (row["updated_at"], row["report_id"])
    )


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b, start=1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (char_a != char_b),
                )
            )
    return costs[-1]


def distance_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    sin_half_dlat, sin_half_dlon = (
        math.sin(math.radians(end - start) / 2) for start, end in zip(a, b)
    )
    haversine = (
        sin_half_dlat**2
        + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * sin_half_dlon**2
    )
    return 2 * 6371 * math.asin(math.sqrt(haversine))


def components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())

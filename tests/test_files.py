"""Tests for file formats and table storage. The corrupt files used here are synthetic."""

import csv
import io
import zipfile
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.functions.headers import deduplicate_header_names
from forecourt.operators.wide import WideTable, map_values_in_order
from forecourt.plans.ingest.archive import scan_folder
from forecourt.sources import sheets, tsv
from forecourt.sources.archive import EXTRA_FIELDS, PRICE_FIELDS
from forecourt.sources.landing import land_files, read_folder
from forecourt.sources.store import TableStore
from forecourt.sources.tables import validate_schema
from forecourt.sources.tsv import read_tsv, write_tsv
from forecourt.workspace import create_scratch_folder, get_shared_root, materialize
from tests import plain
from tests.support import assert_same_rows, make_df, collect_rows

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)
special_char_text = st.text(st.sampled_from('a ,"\t\r\n\\#é😀'), max_size=6)


def decode(spark, files: dict[str, bytes | None], fields=()):
    downloads_df = make_df(
        spark,
        "url string, status int, content binary",
        [(url, 200, c) for url, c in files.items()],
    )
    return sheets.read_fields(downloads_df, fields)


def make_workbook(rows: str, shared_strings: str = "", settings: str = "") -> bytes:
    """Build an XLSX workbook whose first sheet is not sheet1.xml. Styles 1 and 2 are date formats."""
    namespace = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships = (
        '<Link Id="0" Type="x/worksheet" Target="worksheets/sheet1.xml"/>'
        '<Link Id="1" Type="x/worksheet" Target="/xl/worksheets/data.xml"/>'
        '<Link Id="2" Type="x/styles" Target="styles.xml"/>'
        '<Link Id="3" Type="x/sharedStrings" Target="strings.xml"/>'
    )
    styles = (
        '<numFmts><numFmt numFmtId="164" formatCode="[$-C09]d\\ mmm"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>'
        '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
    )
    sheet_order = '<sheets><sheet r:id="1"/><sheet r:id="0"/></sheets>'
    parts = {
        "workbook.xml": f'<workbook {namespace} xmlns:r="r">{settings}{sheet_order}</workbook>',
        "_rels/workbook.xml.rels": f"<Links>{relationships}</Links>",
        "worksheets/sheet1.xml": f"<worksheet {namespace}><sheetData><row><c><v>0</v></c></row></sheetData></worksheet>",
        "worksheets/data.xml": f"<worksheet {namespace}><sheetData>{rows}</sheetData></worksheet>",
        "styles.xml": f"<styleSheet {namespace}>{styles}</styleSheet>",
        "strings.xml": f"<sst {namespace}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def make_text_row(*values: str) -> str:
    return (
        "<row>"
        + "".join(f'<c t="inlineStr"><is><t>{value}</t></is></c>' for value in values)
        + "</row>"
    )


@few_examples
@given(
    st.lists(st.lists(special_char_text, min_size=2, max_size=4), min_size=40),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_cells_round_trip(spark, rows, quoting):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, quoting=quoting).writerows([["a", "b"], *rows])
    decoded_df = sheets.filter_data_rows(
        decode(spark, {"f.csv": buffer.getvalue().encode()})
    ).orderBy("row_no")
    assert [row.cells for row in decoded_df.collect()] == rows


def test_csv_columns_are_mapped_by_header(spark):
    content = '\N{BOM}\nPrice,Brand,Price,Postcode\r\n1.5," A ",9,0200,beyond\n\n \t\n,,,\n"NA"\ncall,5" pipe,9,"a"b"'
    typed_df = sheets.filter_data_rows(
        decode(spark, {"f.csv": content.encode()}, PRICE_FIELDS)
    )
    assert_same_rows(
        typed_df.select("row_no", "price", "brand", "postcode", "address"),
        [
            (1, 1.5, " A ", "0200", None),
            (2, None, None, None, None),
            (3, None, None, None, None),
            (4, None, '5" pipe', 'ab"', None),
        ],
    )


def test_large_csv_cell_is_not_truncated(spark):
    cell = 'x,"\n' * 200_000
    content = 'Notes\n"' + cell.replace('"', '""') + '"\nlast'
    decoded_df = sheets.filter_data_rows(
        decode(spark, {"f.csv": content.encode()}, [sheets.Field("Notes", "notes")])
    )
    assert_same_rows(decoded_df.select("notes"), [(cell,), ("last",)])


def test_parses_workbook_cell_types(spark):
    rows = make_text_row(
        "Postcode", "PriceUpdatedDate", "Price", "Verified", "Notes"
    ) + (
        '<row><c><v>2000.0</v></c><c s="1"><v>45358.62783564</v></c><c s="3"><f>1+1</f><v>1.5E2</v></c>'
        '<c t="b"><v>1</v></c><c t="s"><v>0</v></c></row>'
        '<row r="3"/>'
        '<row><c r="B9" s="2"><v>45358</v></c><c r="E9" t="str"><v> cached </v></c><c r="AB9"><v>1</v></c></row>'
        '<row><c><v>2.5</v></c><c><v>45358</v></c><c t="e"><v>#DIV/0!</v></c>'
        '<c t="str"><v>True</v></c><c t="s"><v>1</v></c></row>'
        '<row><c/><c s="1"><v>1e12</v></c></row>'
    )
    shared_strings = "<si><r><t>rich </t></r><r><t>text</t></r><rPh><t>guide</t></rPh></si><si><t>N/A</t></si>"
    date1904_workbook = make_workbook(
        make_text_row("PriceUpdatedDate") + '<row><c s="1"><v>0.5</v></c></row>',
        settings='<workbookPr date1904="true"/>',
    )
    files = {"a.xlsx": make_workbook(rows, shared_strings), "b.xlsx": date1904_workbook}
    typed_df = sheets.filter_data_rows(
        decode(spark, files, PRICE_FIELDS + EXTRA_FIELDS)
    )
    assert_same_rows(
        typed_df.select(
            "url", "row_no", "postcode", "updated_at", "price", "verified", "notes"
        ),
        [
            (
                "a.xlsx",
                1,
                "2000",
                datetime(2024, 3, 7, 15, 4, 5),
                150.0,
                True,
                "rich text",
            ),
            ("a.xlsx", 2, None, datetime(2024, 3, 7), None, None, " cached "),
            ("a.xlsx", 3, None, None, None, None, None),
            ("a.xlsx", 4, None, None, None, None, None),
            ("b.xlsx", 1, None, datetime(1904, 1, 1, 12), None, None, None),
        ],
    )


def test_unmapped_cells_are_preserved_by_header(spark):
    invalid_postcode_workbook = make_workbook(
        make_text_row("Postcode", "Price")
        + "<row><c><v>2.5</v></c><c><v>3</v></c></row>"
    )
    files = {
        "a.csv": b"Price,Note,,Note,Price,Pumps\n1,a,b,c,2,NA,beyond",
        "b.xlsx": invalid_postcode_workbook,
    }
    rows = (
        sheets.filter_data_rows(decode(spark, files, PRICE_FIELDS))
        .orderBy("price")
        .select("other_cells")
        .collect()
    )
    assert rows == [
        ({"Note": "a", "Unnamed: 2": "b", "Note.1": "c", "Price.1": "2"},),
        ({"Postcode": "2.5"},),
    ]


@few_examples
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "A", "a.1", "a.2", "a.1.1", "", None, "Unnamed: 0"])
        ),
        min_size=60,
    )
)
def test_header_names_are_deduplicated(spark, headers):
    names_df = make_df(spark, "header array<string>", zip(headers)).select(
        "header", deduplicate_header_names("header")
    )
    assert all(
        names == plain.column_names(header) for header, names in collect_rows(names_df)
    )


def test_each_file_loads_all_rows_or_none(spark):
    rows_xml = make_text_row("Price") + "<row><c><v>1</v></c></row>" * 25_000
    # The corruption in these files is synthetic.
    files = {
        "long.xlsx": make_workbook(rows_xml),
        "damaged-at-end.xlsx": make_workbook(
            rows_xml + '<row><c t="s"><v>7</v></c></row>'
        ),
        "cut.xlsx": make_workbook(rows_xml)[:300],
        "blank.xlsx": make_workbook(""),
        "null.xlsx": None,
        "header.csv": b"Price\n",
        "cut.csv": b'Price,Notes\n1,a\n2,"never clo',
        "latin.csv": b"Brand\nCaf\xe9",
        "blank.csv": b"\r\n\n",
        "null.csv": None,
        "upper.CSV": b"Price\n1",
    }
    outcomes_df = (
        decode(spark, files)
        .groupBy("url", "outcome")
        .agg(F.count_if(F.col("row_no") > 0), F.count("problem"))
    )
    expected = {url: ("unreadable", 0, 1) for url in files}
    expected.update(
        {
            "long.xlsx": ("loaded", 25_000, 0),
            "header.csv": ("loaded", 0, 0),
            "upper.CSV": ("skipped", 0, 1),
        }
    )
    assert_same_rows(
        outcomes_df, [(url, *outcome) for url, outcome in expected.items()]
    )


def test_scan_folder_reads_manually_added_files(spark, tmp_path):
    (tmp_path / "in" / "deeper").mkdir(parents=True)
    (tmp_path / "in" / "a.csv").write_text("Price,Pumps\n1,4")
    (tmp_path / "in" / "deeper" / "b.xlsx").write_bytes(
        make_workbook(make_text_row("Pumps", "Price") + make_text_row("5", "2"))
    )
    (tmp_path / "in" / "notes.txt").write_text("Price\n3")
    assert_same_rows(
        scan_folder(spark, f"{tmp_path}/in", f"{tmp_path}/bad").select(
            "price", "pumps"
        ),
        [(1.0, 4), (2.0, 5)],
    )


def test_landed_files_preserve_source_urls(spark, tmp_path):
    files = {
        "_a b+é%2F/../*.csv": b"1",
        "https://a.example/" + "long" * 2_000 + ".csv": b"2",
        "empty.csv": None,
    }
    land_files(
        make_df(spark, "url string, content binary", files.items()), str(tmp_path)
    )
    assert_same_rows(
        read_folder(spark, str(tmp_path)).select("url", "content"), files.items()
    )


@few_examples
@given(
    st.lists(
        st.tuples(special_char_text, special_char_text, st.floats(), st.datetimes()),
        min_size=40,
    )
)
def test_tsv_round_trips(spark, tmp_path_factory, rows):
    rows = [*rows, ("NA", "null", 1e-300, None), (None, None, None, None)]
    path = tmp_path_factory.mktemp("tsv") / "new" / "out"
    reloaded_df = write_tsv(
        make_df(spark, "`a.b` string, ` c\t` string, x double, t timestamp_ntz", rows),
        str(path),
    )
    assert_same_rows(
        reloaded_df,
        [(a or None, b or None, x if x == x else None, t) for a, b, x, t in rows],
    )
    assert read_tsv(spark, str(path)).columns == ["a.b", " c\t", "x", "t"]
    parts = [
        list(
            csv.reader(
                io.StringIO(part.read_bytes().decode(), newline=""), delimiter="\t"
            )
        )
        for part in path.glob("part-*")
    ]
    assert_same_rows(
        [row[:2] for part in parts for row in part[1:]],
        [(a or "", b or "") for a, b, _, _ in rows],
    )


@few_examples
@given(
    st.lists(
        st.tuples(
            special_char_text,
            st.dictionaries(st.sampled_from(["a", "A", '"\n']), special_char_text),
        ),
        min_size=40,
    )
)
def test_wide_tsv_round_trips_with_header_in_every_part_file(
    spark, tmp_path_factory, rows
):
    path = tmp_path_factory.mktemp("wide") / "out"
    header = ["a", "x.y", '"\n', "A"]
    table = WideTable(
        materialize(
            make_df(spark, "`x.y` string, other_cells map<string,string>", rows)
        ),
        header,
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tsv, "ROWS_PER_FILE", 3)
        reloaded_rows = tsv.write_wide_tsv(table, str(path)).rows.collect()

    def flatten_rows(wide_rows: list[tuple]) -> list[list[str]]:
        return [
            [{**other_cells, "x.y": value}.get(name) or "" for name in header]
            for value, other_cells in wide_rows
        ]

    assert_same_rows(flatten_rows(reloaded_rows), flatten_rows(rows))
    assert_same_rows(
        [[row[name] for name in header] for row in plain.read_export_rows(path)],
        flatten_rows(rows),
    )


def test_tsv_preserves_null_single_column_rows_and_nested_values(spark, tmp_path):
    df = make_df(spark, "tags array<string>", [(["a", "b"],), ([],), (None,)])
    assert_same_rows(
        write_tsv(df, f"{tmp_path}/out"), [('["a","b"]',), ("[]",), (None,)]
    )


def test_tsv_does_not_overwrite_non_export_paths(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_tsv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    with TableStore(spark, tmp_path).commit() as commit:
        commit.append("a", spark.range(2))
    with pytest.raises(InterruptedError), TableStore(
        spark, tmp_path
    ).commit() as commit:
        commit.replace("a", spark.range(5))
        commit.append("b", spark.range(5))
        raise InterruptedError
    store = TableStore(spark, tmp_path)
    assert store.read("a").count() == 2
    assert not store.has("b")
    assert len(store.superseded_folders()) == 1


def test_store_opens_at_latest_commit(spark, tmp_path):
    for commit_count in range(1, 20):
        with TableStore(spark, tmp_path).commit() as commit:
            commit.notes["commits"] = commit.notes.get("commits", 0) + 1
        assert TableStore(spark, tmp_path).notes == {"commits": commit_count}


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    with first_writer.commit() as commit:
        commit.notes["winner"] = "first"
    with pytest.raises(FileExistsError), second_writer.commit() as commit:
        commit.notes["winner"] = "second"
    assert TableStore(spark, tmp_path).notes == {"winner": "first"}


def test_scratch_folder_is_created_under_shared_root(spark):
    folder = create_scratch_folder(spark, "x")
    assert folder.startswith(
        spark.conf.get("spark.checkpoint.dir", None) or get_shared_root(spark)
    )
    assert Path(folder.removeprefix("file:")).is_dir()


def test_validate_schema_reports_every_mismatch(spark, tmp_path):
    make_df(spark, "brand int, status int", []).write.parquet(
        f"{tmp_path}/logo_searches.parquet"
    )
    with pytest.raises(
        ValueError,
        match="brand should be string but is int; body should be string but is absent",
    ):
        validate_schema(spark, tmp_path, "logo_searches")


@pytest.mark.parametrize(("width", "zipped"), [(0, False), (3, False), (40, True)])
def test_map_values_in_order_uses_map_zip_with_only_for_many_columns(
    spark, width, zipped
):
    names = [f"c{i}" for i in range(width)]
    maps = [{"c2": "x", "unlisted": "y", "c0": "z"}, {}]
    df = make_df(
        spark, "cells map<string,string>", [(list(cells.items()),) for cells in maps]
    )
    ordered_values = map_values_in_order("cells", names)
    assert collect_rows(df.select(ordered_values)) == [
        ([cells.get(name) for name in names],) for cells in maps
    ]
    assert ("map_zip_with" in str(ordered_values)) == zipped

"""Parse the first sheet of XLSX workbooks stored in a binary column.

Spark cannot read zip archives, so this step runs in Python workers. It only extracts each cell's text and type code;
column mapping, null handling and casting are left to Spark.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import lru_cache
from string import digits
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

TEXT = "t"
WHOLE = "w"
FRACTION = "f"
BOOLEAN = "b"
DATE = "d"

# IDs of the built-in date and time number formats in the XLSX standard.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    OSError,
    EOFError,
    RuntimeError,
)
_BATCH_ROWS = 10_000

_CELLS_TYPE = pa.list_(pa.string())
_CHUNK_SCHEMA = pa.schema(
    {
        "problem": pa.string(),
        "header": _CELLS_TYPE,
        "first_row_no": pa.int32(),
        "records": pa.list_(pa.struct({"cells": _CELLS_TYPE, "kinds": pa.string()})),
    }
)


def split_workbooks(files: DataFrame) -> DataFrame:
    """Parse the binary ``content`` column into a ``header`` and chunks of ``records``, or a ``problem`` on failure."""
    return files.mapInArrow(
        _decode_batches,
        StructType([*files.drop("content").schema, *from_arrow_schema(_CHUNK_SCHEMA)]),
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough = batch.drop_columns("content")
        column_names = [*passthrough.schema.names, *_CHUNK_SCHEMA.names]
        for row_index, content in enumerate(batch.column("content")):
            # Decode the whole workbook before yielding, so that a corrupt file never produces partial output.
            try:
                chunks = list(_iter_sheet_chunks(content.as_py() or b""))
            except _CORRUPT_WORKBOOK_ERRORS as error:
                chunks = [
                    _build_chunk(f"not a readable workbook: {error}", None, 0, None)
                ]
            for arrays in chunks:
                yield pa.record_batch(
                    [*passthrough.slice(row_index, 1).columns, *arrays],
                    names=column_names,
                )


def _iter_sheet_chunks(content: bytes) -> Iterator[list[pa.Array]]:
    rows = _Workbook(content).rows()
    header, _ = next(rows, (None, None))
    if header is None:
        raise ValueError("no header")
    first_row_no, buffered_rows = 0, [(None, None)]
    for row in rows:
        if len(buffered_rows) == _BATCH_ROWS:
            yield _build_chunk(None, header, first_row_no, buffered_rows)
            first_row_no = first_row_no + _BATCH_ROWS
            buffered_rows = []
        buffered_rows.append(row)
    yield _build_chunk(None, header, first_row_no, buffered_rows)


def _build_chunk(*values) -> list[pa.Array]:
    return [
        pa.array([value], data_type)
        for value, data_type in zip(values, _CHUNK_SCHEMA.types)
    ]


class _Workbook:
    """Minimal XLSX reader that holds the first sheet's path, the shared strings, the date styles and the epoch."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook = self._part("xl/workbook.xml")
        self._namespace = workbook.tag.removesuffix("workbook")
        (
            self._cell_tag,
            self._value_tag,
            self._inline_tag,
            self._run_tag,
            self._text_tag,
        ) = (self._namespace + name for name in ("c", "v", "is", "r", "t"))
        paths_by_id, paths_by_type = {}, {}
        for relationship in self._part("xl/_rels/workbook.xml.rels"):
            target = posixpath.normpath(
                posixpath.join("/xl", relationship.attrib["Target"])
            ).lstrip("/")
            paths_by_id[relationship.attrib["Id"]] = paths_by_type[
                relationship.attrib["Type"].rpartition("/")[2]
            ] = target
        first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        self._sheet = [
            paths_by_id[value]
            for name, value in first_sheet.items()
            if name.endswith("}id")
        ][0]
        uses_1904_epoch = any(
            item.get("date1904") in ("1", "true")
            for item in workbook.iterfind("{*}workbookPr")
        )
        self._epoch = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        self._strings = [
            self._text(item)
            for item in self._elements(paths_by_type.get("sharedStrings"), "si")
        ]
        self._date_styles = (
            _date_styles(self._part(paths_by_type["styles"]))
            if "styles" in paths_by_type
            else set()
        )

    def rows(self) -> Iterator[tuple[list[str | None], str]]:
        """Yield the cell values and type codes of each row that has cells. Omitted cells are None."""
        for row in self._elements(self._sheet, "row"):
            cells, type_codes = [], ""
            for cell in row.findall(self._cell_tag):
                num_omitted = _column_index(cell.get("r", "").rstrip(digits)) - len(
                    cells
                )
                if num_omitted > 0:
                    cells += [None] * num_omitted
                    type_codes += TEXT * num_omitted
                text, type_code = self._value(cell)
                cells.append(text)
                type_codes += type_code
            if cells:
                yield cells, type_codes

    def _part(self, name: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(name))

    def _elements(self, part: str | None, name: str) -> Iterator[ElementTree.Element]:
        if part is None:
            return
        tag = self._namespace + name
        for _, element in ElementTree.iterparse(self._archive.open(part)):
            if element.tag == tag:
                yield element
                element.clear()

    def _text(self, item: ElementTree.Element) -> str:
        """Return the plain text or concatenated rich-text runs, excluding phonetic guides."""
        text = item.findtext(self._text_tag, "")
        for run in item.findall(self._run_tag):
            text += run.findtext(self._text_tag, "")
        return text

    def _value(self, cell: ElementTree.Element) -> tuple[str | None, str]:
        cell_type = cell.get("t", "n")
        value = cell.findtext(self._value_tag)
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell.findall(self._inline_tag))), TEXT
        if not value or cell_type == "e":
            return None, TEXT
        if cell_type == "s":
            return self._strings[int(value)], TEXT
        if cell_type == "str":
            return value, TEXT
        if cell_type == "b":
            return str(value in ("1", "true")), BOOLEAN
        if cell_type == "d":
            return self._date(
                (datetime.fromisoformat(value).replace(tzinfo=None) - self._epoch)
                / timedelta(days=1)
            )
        number = float(value)
        if cell.get("s", "0") in self._date_styles:
            # The 1900 date system includes a non-existent 29 February 1900, so earlier dates are off by one.
            return self._date(
                number + 1 if self._epoch.year < 1900 and 0 < number < 60 else number
            )
        return (
            (str(int(number)), WHOLE)
            if number.is_integer()
            else (repr(number), FRACTION)
        )

    def _date(self, days: float) -> tuple[str | None, str]:
        try:
            return str(self._epoch + timedelta(seconds=round(days * 86_400))), DATE
        except OverflowError:
            return None, TEXT


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indices of the cell styles that format a number as a date."""
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        symbols = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date_format[int(custom_format.attrib["numFmtId"])] = bool(
            re.search("[dmyhs]", symbols, re.IGNORECASE)
        )
    cell_styles = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        str(index)
        for index, style in enumerate(cell_styles)
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


@lru_cache(maxsize=1024)
def _column_index(letters: str) -> int:
    """Convert column letters to a zero-based index: 0 for ``A``, 26 for ``AA``.

    Returns -1 for a cell with no reference, which implicitly follows the previous cell.
    """
    if len(letters) > 3:
        raise ValueError(f"there is no column {letters}")
    index = 0
    for letter in letters:
        index = index * 26 + ord(letter) % 32
    return index - 1

"""Read CSV files and workbooks with different headers into a single table.

Files are decoded into a common *sheets* format that needs no predefined schema:

========  ==============================================================================================
row_no    0 for the file's metadata row; data rows start at 1
header    the file's header cells; null if the file could not be read
names     the deduplicated column name for each header cell
places    the 1-based position of each declared field in the file; 0 if it is missing
cells     the row's cell values as strings
kinds     for workbooks, a one-letter storage type code per cell; null for CSV
outcome   ``loaded``, ``unreadable``, ``failed`` (download error) or ``skipped`` (unsupported file type)
problem   the reason the file was not loaded
========  ==============================================================================================

Columns are then selected by exact header name, which unions any number of layouts in one stage without a shuffle.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.headers import deduplicate_header_names
from forecourt.functions.inference import common_type, lossless_type, infer_text_type
from forecourt.functions.urls import file_kind
from forecourt.functions.values import collection_literal
from forecourt.operators.skew import ensure_parallelism
from forecourt.operators.wide import OTHER_CELLS_COLUMN
from forecourt.sources import workbooks
from forecourt.sources.csv_files import parse_csv_cells, split_csv
from forecourt.sources.tables import fetch_failure_reason, is_successful_fetch

# Cell values treated as null. These match the default NA values in pandas.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_CELL_TYPES = {
    workbooks.TEXT: "string",
    workbooks.WHOLE: "long",
    workbooks.FRACTION: "double",
    workbooks.BOOLEAN: "boolean",
    workbooks.DATE: "timestamp",
}


class Field(NamedTuple):
    """A column in a declared schema.

    Values are strings unless ``parse`` is set. Workbook cells whose type is not in ``workbook_kinds`` become null.
    """

    header: str
    name: str
    parse: Callable[[Column], Column] | None = None
    workbook_kinds: str = "".join(_CELL_TYPES)

    def typed(self, text: Column) -> Column:
        return (self.parse(text) if self.parse else text).alias(self.name)


def decode_files(files: DataFrame, fields: Sequence[Field] = ()) -> DataFrame:
    """Decode downloads ``(url, status, content, ...)`` into the sheets format, passing other columns through.

    Every file produces a metadata row (row 0), even if it fails to load. Streaming DataFrames are supported.
    """
    file_type = file_kind(F.col("url"))
    is_workbook = file_type.eqNullSafe("xlsx") & is_successful_fetch()
    non_workbook_df = files.where(~is_workbook).withColumn(
        "content",
        F.when((file_type == "csv") & is_successful_fetch(), F.col("content")),
    )
    csv_df = split_csv(ensure_parallelism(non_workbook_df, "url")).withColumn(
        "first_row_no", F.lit(0)
    )
    workbook_df = workbooks.split_workbooks(
        ensure_parallelism(files.where(is_workbook), "url")
    )
    record = F.col("record")
    sheets = _explode_records(
        csv_df,
        fields,
        parse_csv_cells(F.when(F.col("row_no") > 0, record)),
        F.lit(None),
    )
    sheets = sheets.unionByName(
        _explode_records(workbook_df, fields, record.cells, record.kinds)
    )
    outcome = (
        F.when(F.col("problem").isNull(), "loaded")
        .when(file_type.isNull(), "skipped")
        .when(is_successful_fetch(), "unreadable")
        .otherwise("failed")
    )
    failure_reason = F.when(file_type.isNull(), "neither CSV nor XLSX").otherwise(
        F.coalesce(fetch_failure_reason(), "problem")
    )
    return sheets.withColumns({"outcome": outcome, "problem": failure_reason}).drop(
        "status"
    )


def _explode_records(
    files: DataFrame, fields: Sequence[Field], cells: Column, type_codes: Column
) -> DataFrame:
    """Resolve column names and positions once per file, then explode its records into rows."""
    declared_headers = collection_literal(
        [field.header for field in fields], "array<string>"
    )
    resolved_df = files.withColumn(
        "names", deduplicate_header_names("header")
    ).withColumn(
        "places",
        F.transform(
            declared_headers,
            lambda header: F.array_position("header", header).cast("int"),
        ),
    )
    exploded_df = resolved_df.select(
        "*", F.posexplode_outer("records").alias("offset", "record")
    )
    return (
        exploded_df.withColumn("row_no", F.expr("first_row_no + coalesce(offset, 0)"))
        .withColumns({"cells": cells, "kinds": type_codes.cast("string")})
        .drop("records", "record", "first_row_no", "offset")
    )


def filter_file_rows(sheets: DataFrame) -> DataFrame:
    return sheets.where("row_no = 0")


def filter_data_rows(sheets: DataFrame) -> DataFrame:
    return sheets.where("row_no > 0")


def get_failed_files(sheets: DataFrame) -> DataFrame:
    """Return ``(url, outcome, problem)`` for each file that was not loaded."""
    return (
        filter_file_rows(sheets)
        .where("outcome != 'loaded'")
        .select("url", "outcome", "problem")
    )


def read_fields(files: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Decode downloads into the sheets format, adding a column per declared field and an ``other_cells`` map.

    For duplicate headers, the first occurrence is used. Missing columns, missing cells and values of the wrong type
    or format become null. The map holds every non-null cell not assigned to a field, keyed by column name. Column
    pruning ensures that only the columns the caller selects are computed.
    """

    def resolve_index(position: Column, allowed_types: Column) -> Column:
        is_allowed = F.isnull("kinds") | allowed_types.contains(
            F.substr("kinds", position, F.lit(1))
        )
        return F.when(is_allowed, position - 1).otherwise(-1)

    def get_unmapped_entry(_: Column, index: Column) -> Column:
        name = F.get("names", index)
        text = _cell_or_null(index)
        return F.when(
            ~F.array_contains("taken", index) & name.isNotNull() & text.isNotNull(),
            F.struct(name, text),
        )

    # Select cells with higher-order functions. One expression per column would generate a method too large for
    # the JVM to compile.
    field_types = collection_literal(
        [field.workbook_kinds for field in fields], "array<string>"
    )
    indexed_df = decode_files(files, fields).withColumn(
        "taken", F.zip_with("places", field_types, resolve_index)
    )
    return (
        indexed_df.withColumn("texts", F.transform("taken", _cell_or_null))
        .select(
            "*", *(field.typed(F.get("texts", i)) for i, field in enumerate(fields))
        )
        .withColumn(
            OTHER_CELLS_COLUMN,
            F.map_from_entries(
                F.array_compact(F.transform("cells", get_unmapped_entry))
            ),
        )
        .drop("taken", "texts")
    )


def _cell_or_null(index: Column) -> Column:
    text = F.get("cells", index)
    return F.when(~text.isin(*MISSING_MARKERS), text)


def get_union_header(files: DataFrame, order_col: str = "url") -> list[str]:
    """Return the distinct column names from the ``names`` arrays of all files, in order of first appearance."""
    names_df = files.select(order_col, F.posexplode("names").alias("position", "name"))
    first_occurrences = (
        names_df.groupBy("name")
        .agg(F.min(F.struct(order_col, "position")).alias("first"))
        .collect()
    )
    return [row.name for row in sorted(first_occurrences, key=lambda row: row["first"])]


def infer_column_types(sheets: DataFrame) -> DataFrame:
    """Return ``(url, column_pos, column_name, filled_count, file_type)`` for each named column of each readable file."""
    return (
        _explode_typed_cells(sheets, "header")
        .where("column_name != ''")
        .groupBy("url", "column_pos", "column_name")
        .agg(
            F.count("cell_type").alias("filled_count"),
            common_type(F.col("cell_type")).alias("file_type"),
        )
    )


def infer_lossless_types(sheets: DataFrame) -> dict[str, str]:
    """Map each column name to the narrowest type that losslessly represents its values across all files."""
    cells_df = _explode_typed_cells(sheets, "names").where("text IS NOT NULL")
    inferred_types = (
        cells_df.groupBy("column_name")
        .agg(common_type(lossless_type(F.col("cell_type"), F.col("text"))))
        .collect()
    )
    return {
        name: "timestamp_ntz" if type_name == "timestamp" else type_name
        for name, type_name in inferred_types
    }


def _explode_typed_cells(sheets: DataFrame, names_col: str) -> DataFrame:
    text = F.col("text")
    type_code = F.expr("substr(kinds, column_pos + 1, 1)")
    stored_type = F.try_element_at(
        collection_literal(_CELL_TYPES, "map<string,string>"), type_code
    )
    return (
        sheets.select(
            "url",
            "cells",
            "kinds",
            F.posexplode_outer(names_col).alias("column_pos", "column_name"),
        )
        .withColumn("text", _cell_or_null(F.col("column_pos")))
        .withColumn(
            "cell_type",
            F.when(text.isNotNull(), F.coalesce(stored_type, infer_text_type(text))),
        )
    )

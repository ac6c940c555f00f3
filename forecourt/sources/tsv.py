"""Read and write TSV exports that round-trip losslessly.

An export is a directory of part files, each with a header. Nulls, empty strings and NaN are all written as empty cells.
"""

import csv
import io
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from forecourt.functions.values import collection_literal
from forecourt.operators.frames import column
from forecourt.operators.wide import OTHER_CELLS_COLUMN, WideTable, map_values_in_order
from forecourt.workspace import build_output_writer

# Quoted line breaks make a file non-splittable, so keep each file small enough for a single task.
ROWS_PER_FILE = 1_000_000
_CELLS_PER_FILE = 100_000_000
# The low bits of monotonically_increasing_id, which hold the row index within a partition.
_PARTITION_ROW_MASK = (1 << 33) - 1

_DIALECT = {
    "sep": "\t",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_tsv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the export at ``path`` and return it as read back. Nested values are serialised as JSON."""
    export_df = rows.select(
        *(_to_export_value(field).alias(field.name) for field in rows.schema)
    )
    string_df = export_df.select(
        *(column(name).cast("string") for name in export_df.columns)
    )
    options = _DIALECT
    if len(string_df.columns) == 1:
        # Quote empty cells in a single-column export; otherwise they become blank lines, which readers skip.
        string_df = string_df.select(
            F.coalesce(column(string_df.columns[0]), F.lit(""))
        ).toDF(*string_df.columns)
        options = {**_DIALECT, "emptyValue": '""'}
    build_output_writer(string_df, path).options(
        maxRecordsPerFile=ROWS_PER_FILE, **options
    ).csv(path)
    return read_tsv(rows.sparkSession, path, export_df.schema)


def read_tsv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read an export using ``schema`` if given, otherwise as string columns named by its header."""
    reader = spark.read.options(multiLine=True, **_DIALECT)
    if schema is None:
        return reader.csv(path)
    string_df = reader.schema(
        StructType([StructField(field.name, StringType()) for field in schema])
    ).csv(path)
    return string_df.select(
        *(column(field.name).cast(field.dataType) for field in schema)
    )


def write_wide_tsv(table: WideTable, path: str) -> WideTable:
    """Like :func:`write_tsv`, for a stored table of any width. Builds each line by concatenating its cells."""
    fields = table.rows.drop(OTHER_CELLS_COLUMN).schema
    known_aliases = {field.name: f"c{index}" for index, field in enumerate(fields)}
    string_df = table.rows.select(
        *(
            _to_export_value(field).cast("string").alias(known_aliases[field.name])
            for field in fields
        ),
        map_values_in_order(
            OTHER_CELLS_COLUMN,
            [name for name in table.header if name not in known_aliases],
        ).alias("others"),
    )
    cell_exprs, offset = [], 0
    for is_known, group in groupby(table.header, known_aliases.__contains__):
        names = list(group)
        if is_known:
            cell_exprs += [_quote_cell_sql(known_aliases[name]) for name in names]
        else:
            cell_exprs.append(
                f"transform(slice(others, {offset + 1}, {len(names)}), cell -> {_quote_cell_sql('cell')})"
            )
            offset += len(names)
    lines_df = string_df.selectExpr(
        f"concat_ws('\\t', {', '.join(cell_exprs)}) AS line"
    )

    header = F.lit(_format_header_line(table.header))
    rows_per_file = min(ROWS_PER_FILE, _CELLS_PER_FILE // len(table.header) + 1)
    is_first_in_file = (
        F.monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK) % rows_per_file
        == 0
    )
    # Readers skip blank lines, so quote a row that consists of a single empty cell.
    output_df = lines_df.select(
        F.concat_ws(
            "\n",
            F.when(is_first_in_file, header),
            F.expr("""if(line = '', '""', line)"""),
        )
    )
    # Spark writes a file for the first partition even if it is empty, so prepend a header-only partition.
    spark = table.rows.sparkSession
    output_df = spark.range(1, numPartitions=1).select(header).union(output_df)
    build_output_writer(output_df, path).option(
        "maxRecordsPerFile", rows_per_file
    ).text(path)
    return read_wide_tsv(
        spark, path, table.header, table.rows.drop(OTHER_CELLS_COLUMN).schema
    )


def read_wide_tsv(
    spark: SparkSession, path: str, header: list[str], known: StructType
) -> WideTable:
    """Read an export with the given ``header``, casting the ``known`` columns and leaving the rest as strings."""
    aliases = {name: f"c{index}" for index, name in enumerate(header)}
    reader = spark.read.options(multiLine=True, maxColumns=len(header) + 1, **_DIALECT)
    string_df = reader.schema(
        ", ".join(f"{name} string" for name in aliases.values())
    ).csv(path)
    other_names = [name for name in header if name not in known.names]
    other_values = F.expr(
        f"array({', '.join(aliases[name] for name in other_names)})"
    ).cast("array<string>")
    other_cells = F.map_from_arrays(
        collection_literal(other_names, "array<string>"), other_values
    )
    rows = string_df.select(
        *(
            F.expr(aliases.get(field.name, "NULL"))
            .cast(field.dataType)
            .alias(field.name)
            for field in known
        ),
        F.map_filter(other_cells, lambda _, value: value != "").alias(
            OTHER_CELLS_COLUMN
        ),
    )
    return WideTable(rows, header)


def _quote_cell_sql(cell_expr: str) -> str:
    """Return a SQL expression that quotes and escapes a cell where needed and maps null to an empty string."""
    needs_quoting = " OR ".join(
        f"contains({cell_expr}, {character!r})" for character in '"\t\r\n'
    )
    return f"""if({needs_quoting}, '"' || replace({cell_expr}, '"', '""') || '"', coalesce({cell_expr}, ''))"""


def _format_header_line(names: list[str]) -> str:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, delimiter="\t").writerow(names)
    return buffer.getvalue().removesuffix("\r\n")


def _to_export_value(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, (StructType, ArrayType, MapType, VariantType)):
        return F.to_json(value)
    if isinstance(field.dataType, BinaryType):
        return F.hex(value)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return F.when(~F.isnan(value), value)
    return value

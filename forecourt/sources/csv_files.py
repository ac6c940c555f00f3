"""Parse CSV files stored in a binary column.

Spark's CSV source binds columns by position across files, has no row numbers and cannot read bytes from a table.
This module parses with column expressions instead, one file per input row, entirely within the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A quote is only special at the start of a cell. An unclosed quote extends to the end of the file.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?![ \t]*+(?:[\r\n]|\z)){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_CELL_PATTERN},)*+"(?:[^"]++|"")*+\z'
_QUOTED_PART_PATTERN = r'\A"((?:[^"]++|"")*+)"'


def split_csv(files: DataFrame) -> DataFrame:
    """Replace the binary ``content`` column with ``header`` and all ``records``, or a ``problem`` if parsing fails."""
    passthrough_columns = [name for name in files.columns if name != "content"]
    text = F.expr(
        "CAST(if(startswith(content, X'EFBBBF'), substr(content, 4), content) AS string)"
    )
    with_records = files.select(
        *passthrough_columns,
        F.is_valid_utf8(text).alias("is_text"),
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0).alias("records"),
    )
    parse_error = (
        F.when(~F.col("is_text"), "not UTF-8 text")
        .when(F.get("records", 0).isNull(), "no header")
        .when(
            F.element_at("records", -1).rlike(_UNCLOSED_QUOTE_PATTERN),
            "ends inside a quoted cell",
        )
    )
    validated = with_records.withColumn("problem", parse_error).withColumn(
        "records", F.expr("if(problem IS NULL, records, NULL)")
    )
    return validated.select(
        *passthrough_columns,
        "problem",
        parse_csv_cells(F.get("records", 0)).alias("header"),
        "records",
    )


def parse_csv_cells(record: Column) -> Column:
    raw_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CELL_PATTERN}),"), 1
    )
    return F.transform(
        raw_cells,
        lambda cell: F.when(cell.startswith('"'), _unquote(cell)).otherwise(cell),
    )


def _unquote(cell: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes, leaving any text after the closing quote unchanged."""
    unescaped = F.replace(
        F.regexp_extract(cell, _QUOTED_PART_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    fallback = F.concat(unescaped, F.regexp_replace(cell, _QUOTED_PART_PATTERN, ""))
    # Fast path: nearly every quoted cell ends at its second quote and needs no regex.
    is_simple = F.octet_length(F.substring_index(cell, '"', 2)) + 1 == F.octet_length(
        cell
    )
    return F.when(is_simple, F.replace(cell, F.lit('"'), F.lit(""))).otherwise(fallback)

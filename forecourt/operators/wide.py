"""Wide tables with a dynamic schema determined by their sources.

Spark planning slows down with thousands of columns, and column names that differ only in case conflict. These tables
therefore use top-level columns only for the names a job knows, and store all other values in a single map column.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.values import collection_literal
from forecourt.operators.frames import column, deduplicate_column_names

OTHER_CELLS_COLUMN = "other_cells"
# Up to this many columns, individual key lookups are much faster than zipping maps.
_NARROW_COLUMN_LIMIT = 16


class WideTable(NamedTuple):
    """A table whose ``rows`` hold the known columns and the ``other_cells`` map.

    ``header`` lists all columns in order. A known column missing from every source is null and not in the header.
    """

    rows: DataFrame
    header: list[str]

    @classmethod
    def of(cls, df: DataFrame) -> "WideTable":
        """Wrap a DataFrame, treating all of its columns as known."""
        return cls(
            df.withColumn(
                OTHER_CELLS_COLUMN, F.create_map().cast("map<string,string>")
            ),
            df.columns,
        )

    def making_way_for(self, new_cols: Sequence[str], suffix: str) -> "WideTable":
        """Append ``suffix`` to keys in ``other_cells`` that would collide with the known columns ``new_cols``."""
        renames = {}
        for name in set(new_cols).intersection(self.header):
            renames[name] = name + suffix
            while renames[name] in self.header:
                renames[name] += suffix
        rename_map = collection_literal(renames, "map<string,string>")
        renamed_cells = F.transform_keys(
            OTHER_CELLS_COLUMN,
            lambda name, _: F.coalesce(F.try_element_at(rename_map, name), name),
        )
        df = (
            self.rows.withColumn(OTHER_CELLS_COLUMN, renamed_cells)
            if renames
            else self.rows
        )
        return WideTable(df, [renames.get(name, name) for name in self.header])

    def filled_names(self) -> Column:
        """Return an array of the names of each row's populated columns."""
        non_null_names = [
            F.when(column(name).isNotNull(), name)
            for name in self.rows.drop(OTHER_CELLS_COLUMN).columns
        ]
        return F.concat(
            F.array_compact(F.array(*non_null_names)), F.map_keys(OTHER_CELLS_COLUMN)
        )


def map_values_in_order(map_col: Column | str, keys: Sequence[str]) -> Column:
    """Return the values of ``map_col`` in the order of ``keys``, which must be distinct. Missing keys give null."""
    if len(keys) <= _NARROW_COLUMN_LIMIT:
        return F.array(*(F.try_element_at(map_col, F.lit(key)) for key in keys)).cast(
            "array<string>"
        )
    key_positions = collection_literal(
        {key: i for i, key in enumerate(keys)}, "map<string,int>"
    )
    # Each key lookup scans the whole map, whereas map_zip_with matches keys by hashing.
    zipped = F.map_zip_with(
        key_positions,
        map_col,
        lambda _, position, value: F.struct(position.alias("at"), value.alias("text")),
    )
    return F.sort_array(
        F.filter(F.map_values(zipped), lambda entry: entry.at.isNotNull())
    ).text


def expand_map_to_columns(
    df: DataFrame,
    column_types: dict[str, str],
    keep_cols: Sequence[str] = (),
    reserved: Sequence[str] = (),
) -> DataFrame:
    """Select ``keep_cols``, followed by one typed column from the ``other_cells`` map per entry in ``column_types``.

    Names that differ only in case are numbered, except for those in ``reserved``.
    """
    aligned_df = df.select(
        *keep_cols,
        map_values_in_order(OTHER_CELLS_COLUMN, list(column_types)).alias(
            OTHER_CELLS_COLUMN
        ),
    )
    cast_exprs = [
        f"try_cast({OTHER_CELLS_COLUMN}[{i}] AS {data_type})"
        for i, data_type in enumerate(column_types.values())
    ]
    return aligned_df.selectExpr(*keep_cols, *cast_exprs).toDF(
        *deduplicate_column_names([*keep_cols, *column_types], reserved)
    )

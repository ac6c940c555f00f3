"""DataFrame helpers for column selection, struct flattening, unions and missing values."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructType,
)


def column(name: str) -> Column:
    """Reference a column by its literal name, quoted so that dots are not parsed as field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that it can prune unions and joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.select(*map(column, names))


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Recursively flatten structs into one ``parent.child`` column per leaf field. Arrays are left unchanged."""

    def iter_leaves(col: Column, name: str, data_type: DataType) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from iter_leaves(
                    col.getField(field.name),
                    name + separator + field.name,
                    field.dataType,
                )
        else:
            yield col.alias(name)

    return df.select(
        *(
            leaf
            for f in df.schema
            for leaf in iter_leaves(column(f.name), f.name, f.dataType)
        )
    )


def is_missing(df: DataFrame, name: str) -> Column:
    """Return a predicate that is true for nulls, and for NaN in a floating-point column."""
    col = column(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def filter_missing(df: DataFrame, name: str) -> DataFrame:
    return df.filter(is_missing(df, name))


def filter_not_null(df: DataFrame, *names: str) -> DataFrame:
    """Drop rows with a null in any named column. Unlike ``dropna``, the predicate is pushed down to Parquet scans."""
    return df.filter(
        reduce(lambda a, b: a & b, (column(name).isNotNull() for name in names))
    )


def distinct_keys(df: DataFrame, key: str, keep_null: bool = False) -> DataFrame:
    """Return the distinct values of the ``key`` column, compared exactly."""
    filtered = df if keep_null else filter_not_null(df, key)
    return filtered.select(column(key)).distinct()


def keys_with_missing_value(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the distinct keys that need a lookup because ``value_col`` is missing."""
    return distinct_keys(filter_missing(df, value_col), key)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with different schemas by column name.

    Columns are ordered by first appearance, and missing columns are filled with nulls. When a column's types
    conflict, numeric types are widened and anything else is cast to string.
    """
    if not tables:
        raise ValueError("There are no tables to unite")
    types_by_column: dict[str, set[DataType]] = {}
    for table in tables:
        for field in table.schema:
            types_by_column.setdefault(field.name.lower(), set()).add(field.dataType)
    aligned = [
        table.select(
            *(
                column(name)
                .cast(_common_type(types_by_column[name.lower()]))
                .alias(name)
                for name in table.columns
            )
        )
        for table in tables
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aligned)


def _common_type(types: set[DataType]) -> DataType:
    non_null_types = types - {NullType()}
    if len(non_null_types) == 1:
        return next(iter(non_null_types))
    if non_null_types and all(
        isinstance(data_type, IntegralType) for data_type in non_null_types
    ):
        return LongType()
    if non_null_types and all(
        isinstance(data_type, NumericType) for data_type in non_null_types
    ):
        return DoubleType()
    return StringType()


def preview(df: DataFrame, order_by: Sequence[str], count: int = 5) -> DataFrame:
    """Return the first ``count`` rows by ``order_by``. Spark keeps only that many per task, avoiding a full sort."""
    return df.orderBy(*map(column, order_by)).limit(count)


def deduplicate_column_names(
    names: Sequence[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Add numeric suffixes to names that collide under Spark's case-insensitive resolution: ``Price``, ``price_2``.

    The first occurrence of a name in ``reserved`` is left unchanged, regardless of its position.
    """
    pending_reserved = set(reserved).intersection(names)
    used_names = {name.lower() for name in pending_reserved}
    result = []
    for name in names:
        candidate, suffix = name, 1
        if name in pending_reserved:
            pending_reserved.remove(name)
        else:
            while candidate.lower() in used_names:
                suffix += 1
                candidate = f"{name}_{suffix}"
        used_names.add(candidate.lower())
        result.append(candidate)
    return result

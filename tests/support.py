"""Helpers for building test data and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.operators.skew import HOT_ROWS_CONFIG_KEY, HOT_SHARE_CONFIG_KEY
from forecourt.sources.tables import SCHEMAS

START = datetime(2024, 3, 1)

# Exercise the large-data code paths on small tables by disabling auto-broadcast and lowering the hot key thresholds.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_ROWS_CONFIG_KEY: "40",
    HOT_SHARE_CONFIG_KEY: "0",
}


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def make_report(report_id: int, **overrides) -> dict:
    """Build a valid price report received one minute after ``updated_at``. ``overrides`` replace the defaults."""
    row = {
        "report_id": report_id,
        "station_name": "Alpha",
        "address": "1 Main St, Town 2000",
        "suburb": "Town",
        "postcode": "2000",
        "brand": "Acme",
        "fuel_code": "U91",
        "updated_at": START,
        "price": 180.0,
        **overrides,
    }
    return {"received_at": (row["updated_at"] or START) + timedelta(minutes=1), **row}


def make_station(
    code: str,
    name: str | None,
    latitude: float | None,
    longitude: float | None,
    **extra_fields,
) -> dict:
    return {
        "code": code,
        "name": name,
        "location": {"latitude": latitude, "longitude": longitude},
        **extra_fields,
    }


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_data(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write the given rows to ``data_dir`` as one Parquet file per table. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            # Materialize a table: with a view, DuckDB would rely on Parquet statistics, which ignore NaN.
            connection.sql(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that two multisets of rows are equal, comparing floats with a small tolerance."""
    actual = Counter(
        collect_rows(actual) if isinstance(actual, DataFrame) else map(tuple, actual)
    )
    expected = Counter(map(tuple, expected))
    unexpected, missing = (
        sorted(rows.elements(), key=_sort_key)
        for rows in (actual - expected, expected - actual)
    )
    assert len(unexpected) == len(
        missing
    ), f"unexpected: {unexpected[:3]}; lacking: {missing[:3]}"
    for found, wanted in zip(unexpected, missing):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"found {found}, expected {wanted}"


def _sort_key(row: tuple) -> tuple:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [
        f"{value:.6f}" for value in row if isinstance(value, float)
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted

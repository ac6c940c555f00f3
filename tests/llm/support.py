"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.equivalents import get_equivalent_sql
from forecourt.llm.tables import SCHEMAS
from tests.support import make_arrow_table, assert_same_rows, make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "size score words count host key weight digest shard position record document copies kept a.b".split()


def random_words(seed: int, length: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(length)
    ]


def text(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    result = list(words)
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        result[position] = f"edit{seed}x{position}"
    return result


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("own") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` rows, adding columns that clash with internal ones."""
    return with_conflicting_columns(
        make_df(spark, SCHEMAS["documents"], rows).coalesce(2)
    )


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def assert_matches_reference_sql(
    spark: SparkSession, job: Callable, folder: str
) -> None:
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        expected = connection.sql(get_equivalent_sql(job))
        result_df = job(spark, folder)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())

"""Versioned Parquet tables with atomic commits, for state that jobs persist between runs.

Plain Parquet cannot atomically replace part of a table or update two tables together, so an interrupted write can
leave them inconsistent. The store therefore treats files as immutable. A commit writes new folders, followed by a
small manifest listing each table's current folders. Readers see the previous snapshot until that manifest exists.
"""

import copy
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.operators.frames import empty_table
from forecourt.workspace import Location

_PARTITION_COLUMN = "part"


class Snapshot:
    """A point-in-time view of the tables in a store."""

    def __init__(self, spark: SparkSession, folder: str, state: dict):
        self.spark = spark
        self.folder = folder
        self._state = state

    @property
    def version(self) -> int:
        """The number of commits as of this snapshot."""
        return self._state["version"]

    @property
    def notes(self) -> dict:
        """Metadata committed along with the tables, such as the last batch applied."""
        return self._state["notes"]

    def has(self, table: str) -> bool:
        return table in self._state["tables"]

    def parts(self, table: str) -> dict[str, str]:
        """Return a table's folders relative to the store root, keyed by partition value, or by path if unpartitioned."""
        return self._state["tables"][table]["parts"] if self.has(table) else {}

    def read(
        self,
        table: str,
        schema: StructType | str | None = None,
        partitions: Iterable | None = None,
    ) -> DataFrame:
        """Read a table, or only the given ``partitions``. If ``schema`` is given, a missing table reads as empty."""
        partition_paths = self.parts(table)
        if partitions is not None:
            partition_paths = {
                key: partition_paths[key]
                for key in map(str, partitions)
                if key in partition_paths
            }
        if self.has(table) or schema is None:
            schema = StructType.fromJson(self._state["tables"][table]["schema"])
        if not partition_paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{path}" for path in partition_paths.values())
        )


class Transaction(Snapshot):
    """A set of uncommitted changes. Reads within the transaction see its own writes."""

    def __init__(self, base: Snapshot):
        super().__init__(base.spark, base.folder, copy.deepcopy(base._state))

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return the new rows, read back from storage."""
        path = self._new_path(table)
        df.write.parquet(f"{self.folder}/{path}")
        self._list(table, df, {**self.parts(table), path: path})
        return self.read(table, partitions=[path])

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return it, read back from storage."""
        path = self._new_path(table)
        df.write.parquet(f"{self.folder}/{path}")
        self._list(table, df, {path: path})
        return self.read(table)

    def replace_partitions(
        self, table: str, df: DataFrame, partition_expr: Column
    ) -> None:
        """Overwrite only the partitions present in ``df``. ``partition_expr`` must be a date or a number."""
        partitioned_df = df.withColumn(_PARTITION_COLUMN, partition_expr).hint(
            "rebalance", _PARTITION_COLUMN
        )
        self._list(
            table,
            df,
            {**self.parts(table), **self._write_partitions(table, partitioned_df)},
        )

    def replace_in_parts(
        self, table: str, df: DataFrame, partition_expr: Column
    ) -> None:
        """Overwrite the whole table with ``df``, which should already be clustered by ``partition_expr``."""
        self._list(
            table,
            df,
            self._write_partitions(
                table, df.withColumn(_PARTITION_COLUMN, partition_expr)
            ),
        )

    def _write_partitions(
        self, table: str, partitioned_df: DataFrame
    ) -> dict[str, str]:
        path = self._new_path(table)
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self.folder}/{path}"
        )
        names = Location(self.spark, f"{self.folder}/{path}").children()
        return {
            name.partition("=")[2]: f"{path}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _new_path(self, table: str) -> str:
        return f"{table}/{uuid.uuid4().hex}"

    def _list(self, table: str, df: DataFrame, partition_paths: dict[str, str]) -> None:
        self._state["tables"][table] = {
            "schema": df.schema.jsonValue(),
            "parts": partition_paths,
        }


class TableStore(Snapshot):
    """The latest committed snapshot of the tables in a folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, str(folder), {"version": 0, "tables": {}, "notes": {}})
        if version := self._latest_version():
            self._state = json.loads(self._listing(version).read_text())

    def at_version(self, version: int) -> Snapshot:
        """Return the snapshot as of the given version."""
        return Snapshot(
            self.spark, self.folder, json.loads(self._listing(version).read_text())
        )

    @contextmanager
    def commit(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically when the block exits, or is discarded if the block raises."""
        transaction = Transaction(self)
        yield transaction
        state = {**transaction._state, "version": self.version + 1}
        self._listing(state["version"]).create_text(json.dumps(state))
        self._state = state

    def superseded_folders(self) -> list[str]:
        """Return folders the latest snapshot does not reference. They are safe to delete once no job is reading them."""
        unreferenced = []
        for table in self._state["tables"]:
            referenced = {path.split("/")[1] for path in self.parts(table).values()}
            names = Location(self.spark, f"{self.folder}/{table}").children()
            unreferenced += [
                f"{self.folder}/{table}/{name}"
                for name in names
                if name not in referenced
            ]
        return unreferenced

    def _listing(self, version: int) -> Location:
        return Location(self.spark, f"{self.folder}/_commits/{version:010d}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so this needs few existence checks even after millions of streaming commits.
        """
        upper_bound = 1
        while self._listing(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._listing(version).exists(),
        )

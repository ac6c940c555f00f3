"""Shared storage for intermediate job results.

Everything is stored under ``spark.checkpoint.dir``, which every executor can access, so intermediate results
survive the loss of an executor.
"""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_scope: ContextVar["ScratchScope | None"] = ContextVar("scratch_scope", default=None)


class Location:
    """A file or folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self) -> Callable[[], None]:
        """Create a folder that is deleted by the returned callback or at exit. The path must not already exist."""
        if self.exists():
            raise FileExistsError(self.qualified)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

        def cleanup() -> None:
            self._fs.delete(self._path, True)
            self._fs.cancelDeleteOnExit(self._path)

        return cleanup

    def move_to(self, path: str) -> None:
        """Move the file or folder within the same file system. The target path must not already exist."""
        target = self._make_path(path)
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise FileExistsError(path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. The path must not already exist."""
        temp_path = self._make_path(
            self._path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.qualified)


class ScratchScope:
    """A context manager that deletes the scratch folders created inside it on exit.

    DataFrames that depend on them cannot be read afterwards, so write them out within the block or pass them to `keep`.
    """

    def __enter__(self) -> "ScratchScope":
        self.releases: list[Callable[[], None]] = []
        self._outer = _scope.get()
        _scope.set(self)
        return self

    def __exit__(self, *_) -> None:
        _scope.set(self._outer)
        for cleanup in self.releases:
            cleanup()

    def keep(self, rows: DataFrame, label: str = "result") -> DataFrame:
        """Materialize ``rows`` as a scratch table that outlives this scope."""
        return write_parquet(
            rows, f"{_create_folder(rows.sparkSession, label, self._outer)}/rows"
        )


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder. In local mode only, fall back to a temporary folder that is deleted at exit."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = f"{tempfile.gettempdir()}/forecourt-{uuid.uuid4().hex}"
        Location(spark, root).make_temporary_folder()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage, deleted when the active :class:`ScratchScope` or application exits."""
    return _create_folder(spark, label, _scope.get())


def _create_folder(spark: SparkSession, label: str, scope: ScratchScope | None) -> str:
    folder = f"{get_shared_root(spark)}/forecourt-{label}-{uuid.uuid4().hex}"
    cleanup = Location(spark, folder).make_temporary_folder()
    if scope:
        scope.releases.append(cleanup)
    return folder


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, label: str
) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch folder."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else create_scratch_folder(spark, label)
    )


def build_output_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites any previous output at ``path``.

    Rejects a path containing anything but Spark part files and markers, so a typo cannot delete unrelated data.
    """
    names = Location(rows.sparkSession, path).children()
    unexpected_names = [
        name
        for name in names
        if not name.removeprefix(".").startswith(("part-", "_SUCCESS", "_temporary"))
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} is not an earlier output: it holds {unexpected_names[0]}"
        )
    return rows.write.mode("overwrite" if names else "append")


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` as Parquet and return a DataFrame that reads it back."""
    build_output_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str = "stage") -> DataFrame:
    """Compute ``rows`` once and store the result as Parquet in a scratch folder.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics, which Spark uses to
    decide whether to broadcast it in a join.
    """
    return write_parquet(
        rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` with a reliable checkpoint in the shared folder."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()

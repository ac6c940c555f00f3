"""Read and write the landing zone, which stores raw downloads as plain files that other tools can also access."""

import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import ends_with_any
from forecourt.functions.urls import (
    TABLE_SUFFIXES,
    escape_file_name,
    encode_segment,
    file_kind,
)
from forecourt.workspace import Location

_MANIFEST = "_manifest"
_MANIFEST_SCHEMA = "file_name string, url string, is_empty boolean"
# File names with this prefix are percent-encoded URLs. Most file systems limit names to 255 bytes.
_URL_MARKER = "@"
_MAX_FILE_NAME_LENGTH = 250


def land_files(files: DataFrame, folder: str, file_name: Column | None = None) -> None:
    """Write each row's ``content`` to its own file in a shared folder. The writes run on the executors.

    ``file_name`` defaults to the percent-encoded ``url``, or to a hash of the URL if that would be too long.
    A manifest in the folder maps file names back to URLs. Landing the same URL again overwrites its file.
    """
    spark = files.sparkSession
    run = f"{_MANIFEST}/run-{uuid.uuid4().hex}"
    cleanup = Location(spark, f"{folder}/{run}").make_temporary_folder()
    if file_name is None:
        encoded_name = F.concat(F.lit(_URL_MARKER), encode_segment("url"))
        hashed_name = F.concat_ws(".", F.sha2("url", 256), file_kind(F.col("url")))
        file_name = F.when(
            F.length(encoded_name) <= _MAX_FILE_NAME_LENGTH, encoded_name
        ).otherwise(hashed_name)
    else:
        file_name = escape_file_name(file_name)
    is_empty = F.expr("(length(content) > 0) IS NOT TRUE AS is_empty")
    named_df = files.select(file_name.alias("file_name"), "url", is_empty, "content")
    manifest_df = named_df.mapInArrow(
        partial(_write_files, Location(spark, folder).qualified, run), _MANIFEST_SCHEMA
    )
    manifest_df.write.mode("append").parquet(f"{folder}/{_MANIFEST}/entries")
    cleanup()


def _write_files(
    folder: str, run: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        file_system = pyarrow.fs.LocalFileSystem()
        root = path
    else:
        file_system, root = pyarrow.fs.FileSystem.from_uri(
            f"s3:{path}" if scheme == "s3a" else folder
        )
    if file_system.get_file_info(f"{root}/{run}").type == pyarrow.fs.FileType.NotFound:
        raise FileNotFoundError(
            f"{folder} is not shared with this executor, so files landed there would be lost"
        )
    for batch in batches:
        for name, content in zip(batch.column("file_name"), batch.column("content")):
            # Write to a hidden temp file, which Spark ignores, so a failed task never exposes a partial file.
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(content.as_py() or b"")
            file_system.move(temp_path, f"{root}/{name.as_py()}")
        yield batch.drop_columns("content")


def read_folder(
    spark: SparkSession, folder: str, suffixes: Sequence[str] = TABLE_SUFFIXES
) -> DataFrame:
    """Read the files in a folder as downloads ``(url, status, content)``. The maximum file size is 2 GB.

    ``url`` is the source URL for files written by :func:`land_files`, and the file path for any others.
    """

    def read_files(prefix_glob: str) -> DataFrame:
        pattern = prefix_glob + "*{" + ",".join(suffixes) + "}"
        files = (
            spark.read.format("binaryFile")
            .options(pathGlobFilter=pattern, recursiveFileLookup=True)
            .load(folder)
        )
        return files.withColumn("file_name", F.substring_index("path", "/", -1))

    def to_downloads(files: DataFrame, url_expr: str) -> DataFrame:
        return files.selectExpr(
            f"coalesce({url_expr}, path) AS url", "200 AS status", "content"
        )

    if not Location(spark, f"{folder}/{_MANIFEST}/entries").exists():
        return to_downloads(read_files(""), "NULL")
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{folder}/{_MANIFEST}/entries"
    )
    manifest_df = manifest_df.filter(ends_with_any(F.col("file_name"), suffixes))
    url_lookup_df = (
        manifest_df.filter(~F.col("file_name").startswith(_URL_MARKER))
        .select("file_name", "url")
        .distinct()
    )
    unprefixed_files = read_files(f"[^{_URL_MARKER}]")
    if url_lookup_df.isEmpty():
        unprefixed_df = to_downloads(unprefixed_files, "NULL")
    else:
        unprefixed_df = to_downloads(
            unprefixed_files.join(url_lookup_df, "file_name", "left"), "url"
        )
    # Spark skips empty files, so recover them from the manifest.
    empty_files = (
        manifest_df.filter("is_empty")
        .distinct()
        .join(read_files("").select("file_name"), "file_name", "left_anti")
    )
    prefixed_df = to_downloads(
        read_files(_URL_MARKER), "try_url_decode(substr(file_name, 2))"
    )
    return prefixed_df.union(unprefixed_df).union(
        empty_files.selectExpr("url", "200", "binary(NULL)")
    )

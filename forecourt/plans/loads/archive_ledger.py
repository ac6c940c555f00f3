"""Incrementally load archive files, ingesting each file exactly once across runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.times import timestamp_ntz_literal
from forecourt.operators.bulk import join_without_payload_shuffle
from forecourt.operators.ranking import latest_per_key
from forecourt.session import run_concurrently
from forecourt.sources import sheets
from forecourt.sources.archive import PRICE_COLUMNS, PRICE_FIELDS
from forecourt.sources.store import TableStore
from forecourt.sources.tables import read_table
from forecourt.workspace import resolve_output_folder, materialize


def ingest_new_files(store: TableStore, files: DataFrame) -> None:
    """Append the rows of unprocessed files to ``prices``, and one entry per file to ``ledger``.

    Failed and unreadable files go to ``quarantine`` and are retried only when a newer download arrives. All three
    tables are updated in one atomic commit, so a failure between writes cannot create duplicates.
    """
    if store.has("ledger"):
        unprocessed = materialize(
            _find_unprocessed_files(files, store.read("ledger")), "new-files"
        )
        min_fetched_at = unprocessed.agg(F.min("fetched_at")).first()[0]
        if min_fetched_at is None:
            return
        # The timestamp predicate is pushed down to the scan, so the contents of older downloads are not read.
        files = files.filter(
            F.col("fetched_at") >= timestamp_ntz_literal(str(min_fetched_at))
        )
        files = join_without_payload_shuffle(
            files, unprocessed.select("url").distinct(), "url"
        )
    run_number = store.notes.get("runs", 0) + 1
    metadata_columns = ["url", "fetched_at", "row_no", "outcome", "problem"]
    rows = materialize(
        sheets.read_fields(files, PRICE_FIELDS).select(
            *metadata_columns, *PRICE_COLUMNS
        ),
        "sheets",
    )
    ledger_entries = sheets.filter_file_rows(rows).select(
        "url", "fetched_at", "outcome", F.lit(run_number).alias("run")
    )
    with store.commit() as commit:
        commit.notes["runs"] = run_number
        run_concurrently(
            store.spark,
            lambda: commit.append(
                "prices", sheets.filter_data_rows(rows).select("url", *PRICE_COLUMNS)
            ),
            lambda: commit.append(
                "quarantine",
                sheets.get_failed_files(rows).filter("outcome != 'skipped'"),
            ),
            lambda: commit.append("ledger", ledger_entries),
        )


def _find_unprocessed_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return ``(url, fetched_at)`` for downloads whose URL was never loaded and that are newer than any prior attempt."""
    processed = ledger.selectExpr(
        "url AS handled_url", "outcome", "fetched_at AS handled_fetch"
    )
    is_processed = F.expr(
        "url = handled_url AND (outcome = 'loaded' OR fetched_at <= handled_fetch)"
    )
    return files.select("url", "fetched_at").join(processed, is_processed, "left_anti")


def build_ledger_report(store: TableStore) -> DataFrame:
    """Return each file's latest outcome, the run that loaded it, and its row count in the price table."""
    row_counts = store.read("prices").groupBy("url").count()
    return (
        latest_per_key(store.read("ledger"), ["url"], ["run"])
        .join(row_counts, "url", "left")
        .selectExpr(
            "url",
            "outcome",
            "if(outcome = 'loaded', run, NULL) AS loaded_in_run",
            "coalesce(count, 0) AS row_count",
        )
    )


def incremental_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backlog_before: str = "2024-10-01",
) -> DataFrame:
    """Load the archive backlog, then newer files, then any that arrived meanwhile, and return the ledger report."""
    store = TableStore(spark, resolve_output_folder(spark, output_dir, "file-ingest"))
    for batch_filter in (
        F.col("fetched_at") < timestamp_ntz_literal(backlog_before),
        F.lit(True),
        F.lit(True),
    ):
        ingest_new_files(
            store, read_table(spark, data_dir, "price_files").filter(batch_filter)
        )
    return build_ledger_report(store)

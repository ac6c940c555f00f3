"""An incrementally maintained summary per month and fuel that handles late-arriving reports."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.times import month_start, timestamp_ntz_literal
from forecourt.sources.feed import deduplicate_reports, read_feed, filter_valid_reports
from forecourt.sources.store import TableStore
from forecourt.workspace import resolve_output_folder, materialize

_SUMMARY_KEY = ["month_start", "fuel_code"]
_LEDGER_SCHEMA = "report_id bigint, received_on date"


def load_reports(
    store: TableStore, reports: DataFrame, received_before: str | None = None
) -> None:
    """Merge valid reports that are not yet counted into ``summary``, up to ``received_before`` if given.

    Each report is counted exactly once, even if reports received after it are already loaded. The counted report
    ids are committed together with the summary, and only the affected month partitions are rewritten. A report is
    late if its price took effect before the watermark left by earlier loads.
    """
    reports = filter_valid_reports(reports).withColumn(
        "received_on", F.to_date("received_at")
    )
    if received_before:
        reports = reports.filter(
            F.col("received_at") < timestamp_ntz_literal(received_before)
        )
    stored_checksums = store.notes.get("days", {})
    changed_checksums = {
        day: checksum
        for day, checksum in _compute_daily_checksums(reports).items()
        if stored_checksums.get(day) != checksum
    }
    if store.has("summary") and not changed_checksums:
        return
    on_changed_day = F.expr(
        f"received_on IN ({', '.join(f'DATE{day!r}' for day in changed_checksums) or 'NULL'})"
    )
    counted_ids = store.read("counted", _LEDGER_SCHEMA).filter(on_changed_day)
    candidates = deduplicate_reports(
        reports.filter(on_changed_day),
        "fuel_code",
        "updated_at",
        "price",
        "received_at",
    )
    new_reports = materialize(
        candidates.join(counted_ids, "report_id", "left_anti"), "new-reports"
    )

    watermark = store.notes.get("covered_until")
    is_late = (
        F.col("updated_at") < timestamp_ntz_literal(watermark)
        if watermark
        else F.lit(False)
    )
    new_aggregates = materialize(
        _compute_partial_aggregates(new_reports, is_late), "summary"
    )
    last_received_by_month = dict(
        new_aggregates.groupBy("month_start").agg(F.max("last_received_at")).collect()
    )
    watermark_candidates = [
        watermark,
        received_before,
        *(
            str(ts + timedelta(microseconds=1))
            for ts in last_received_by_month.values()
        ),
    ]
    stored_aggregates = store.read(
        "summary", new_aggregates.schema, partitions=last_received_by_month.keys()
    )
    with store.commit() as commit:
        commit.replace_partitions(
            "summary",
            _merge_aggregates(stored_aggregates.union(new_aggregates)),
            F.col("month_start"),
        )
        commit.append(
            "counted",
            new_reports.select(
                "report_id", F.to_date("received_at").alias("received_on")
            ),
        )
        commit.notes.update(
            days=stored_checksums | changed_checksums,
            covered_until=max(filter(None, watermark_candidates), default=None),
        )


def _compute_daily_checksums(reports: DataFrame) -> dict[str, str]:
    """Return a checksum of the report ids received on each day, so that unchanged days can be skipped."""
    checksum = F.concat_ws(
        " ", F.count("*"), F.sum(F.xxhash64("report_id").cast("decimal(38)"))
    )
    return dict(
        reports.groupBy(F.col("received_on").cast("string")).agg(checksum).collect()
    )


def _compute_partial_aggregates(reports: DataFrame, is_late: Column) -> DataFrame:
    """Compute aggregates that can be merged across loads, treating each report as a single-row aggregate."""
    flagged_reports = reports.withColumns(
        {"month_start": month_start("updated_at"), "is_late": is_late}
    )
    per_report_aggregates = flagged_reports.selectExpr(
        *_SUMMARY_KEY,
        "1 AS report_count",
        "price AS price_sum",
        "int(is_late) AS late_count",
        "price AS min_price",
        "price AS max_price",
        "received_at AS last_received_at",
    )
    return _merge_aggregates(per_report_aggregates)


def _merge_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    return partial_aggregates.groupBy(*_SUMMARY_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in ("report_count", "price_sum", "late_count")
        ),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.max("last_received_at").alias("last_received_at"),
    )


def read_summary(store: TableStore) -> DataFrame:
    return store.read("summary").selectExpr(
        *_SUMMARY_KEY,
        "report_count",
        "min_price",
        "max_price",
        "price_sum / report_count AS mean_price",
        "late_count",
    )


def refresh_monthly_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backlog_before: str = "2025-01-01",
) -> DataFrame:
    """Backfill the summary by month and fuel, merge in newer reports including late arrivals, and return it."""
    store = TableStore(
        spark, resolve_output_folder(spark, output_dir, "monthly-summary")
    )
    load_reports(store, read_feed(spark, data_dir), received_before=backlog_before)
    load_reports(store, read_feed(spark, data_dir))
    return read_summary(store)

"""Tests for streaming jobs with incremental input, restarts and micro-batch replay."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forecourt import jobs
from forecourt.equivalents import get_equivalent_sql
from forecourt.session import session_settings
from forecourt.sources.store import Transaction, TableStore
from forecourt.sources.tables import BATCH_FILES_CONFIG_KEY, SCHEMAS, stream_table
from forecourt.streaming import backlog, files, jumps, prices, sinks
from tests import plain
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    make_df,
    read_rows,
    make_report,
    collect_rows,
    run_sql,
    write_data,
)


class StreamingFileSource:
    """A test data directory that appends one Parquet file per batch to a single table."""

    def __init__(self, root: Path, table: str, static_tables_dir: str):
        self.data_dir = root / "data"
        self.output_dir = root / "out"
        self.table = table
        (self.data_dir / f"{table}.parquet").mkdir(parents=True)
        for name in SCHEMAS.keys() - {table}:
            (self.data_dir / f"{name}.parquet").write_bytes(
                Path(static_tables_dir, f"{name}.parquet").read_bytes()
            )
        self.deliveries = 0

    def deliver(self, rows: list[dict]) -> None:
        self.deliveries += 1
        pq.write_table(
            make_arrow_table(SCHEMAS[self.table], rows),
            self.data_dir / f"{self.table}.parquet" / f"{self.deliveries}.parquet",
        )

    def forget_last_commits(self) -> None:
        """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
        for commits_dir in self.output_dir.glob("_checkpoints/*/commits"):
            latest_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)
            )
            latest_commit.unlink()
            latest_commit.with_name(f".{latest_commit.name}.crc").unlink(
                missing_ok=True
            )

    def run(self, spark, job, batches: list[list[dict]]):
        for batch_index, rows in enumerate(batches):
            if batch_index == 2:
                self.forget_last_commits()
            self.deliver(rows)
            result_df = job(spark, str(self.data_dir), str(self.output_dir))
        return result_df


def make_batches_in_arrival_order(data_dir: str) -> list[list[dict]]:
    """Split the reports into three batches, with the first boundary falling between duplicates of one report."""
    reports = sorted(
        read_rows(data_dir, "price_reports"),
        key=lambda row: (row["received_at"], row["report_id"]),
    )
    split_index = [row["report_id"] for row in reports].index(
        max(row["report_id"] for row in reports)
    ) + 100
    return [reports[:split_index], reports[split_index:-900], reports[-900:]]


def is_on_time(row: dict) -> bool:
    return row["updated_at"] is not None and timedelta(0) <= row["received_at"] - row[
        "updated_at"
    ] <= timedelta(hours=24)


def test_deduplicates_postings_and_quarantines_invalid_or_late_reports(
    spark, awkward_dir, tmp_path
):
    source = StreamingFileSource(tmp_path, "price_reports", awkward_dir)
    deduplicated_rows = collect_rows(
        source.run(
            spark, jobs.stream_dedup_reports, make_batches_in_arrival_order(awkward_dir)
        )
    )
    valid_rows = {
        tuple(
            row[name]
            for name in (
                "station_name",
                "fuel_code",
                "updated_at",
                "price",
                "report_id",
            )
        )
        for row in plain.read_valid_reports(awkward_dir)
        if is_on_time(row)
    }
    assert_same_rows(
        [row[:4] for row in deduplicated_rows], {row[:4] for row in valid_rows}
    )
    assert set(deduplicated_rows) <= valid_rows
    valid_ids = {row[4] for row in valid_rows}
    quarantine_df = (
        spark.read.parquet(f"{source.output_dir}/set_aside")
        .filter("reason IS NOT NULL")
        .select("report_id")
    )
    assert_same_rows(
        quarantine_df,
        [
            (row["report_id"],)
            for row in read_rows(awkward_dir, "price_reports")
            if row["report_id"] not in valid_ids
        ],
    )


def make_backlog_by_station(
    root: Path, empty_dir: str
) -> tuple[StreamingFileSource, list[dict]]:
    """Write a 30-day backlog for four stations, with one file per station."""
    source, reports = StreamingFileSource(root, "price_reports", empty_dir), []
    for name in "ABCD":
        event_times = [at(hours=6 * step) for step in range(120)]
        station_reports = [
            make_report(
                len(reports) + step,
                station_name=name,
                updated_at=event_time,
                price=160.0 + step % 2 * 20,
            )
            for step, event_time in enumerate(event_times)
        ]
        source.deliver(station_reports)
        reports += station_reports
    return source, reports


@pytest.mark.parametrize(
    "job",
    [jobs.stream_hourly_prices, jobs.stream_price_jumps, jobs.stream_update_sessions],
)
def test_result_is_independent_of_file_order_and_batch_size(
    spark, empty_dir, tmp_path, job
):
    source, reports = make_backlog_by_station(tmp_path, empty_dir)
    with session_settings(
        spark, {BATCH_FILES_CONFIG_KEY: "1", backlog.BATCH_ROWS_CONFIG_KEY: "200"}
    ):
        result_df = job(spark, str(source.data_dir), str(source.output_dir))
    assert_same_rows(
        result_df,
        run_sql(
            write_data(tmp_path / "whole", price_reports=reports),
            get_equivalent_sql(job),
        )[1],
    )


def test_state_is_bounded_by_one_batch_plus_one_day_regardless_of_backlog_size(
    spark, empty_dir, tmp_path
):
    (source, reports), started_queries = (
        make_backlog_by_station(tmp_path, empty_dir),
        [],
    )

    def start_queries(stream_df, output_dir):
        started_queries.append(prices.start_deduplication(stream_df, output_dir))
        return started_queries[-1]

    with session_settings(
        spark, {BATCH_FILES_CONFIG_KEY: "1", backlog.BATCH_ROWS_CONFIG_KEY: "80"}
    ):
        backlog.process_feed_backlog(
            spark, str(source.data_dir), str(source.output_dir), start_queries
        )
    assert prices.read_postings(spark, str(source.output_dir)).count() == len(reports)
    state_row_counts = [
        query.lastProgress.stateOperators[0].numRowsTotal
        for query, _ in started_queries
    ]
    assert len(state_row_counts) == 6 and max(state_row_counts) <= 5 * 4


def test_report_behind_watermark_is_recorded_as_overdue(spark, empty_dir, tmp_path):
    source = StreamingFileSource(tmp_path, "price_reports", empty_dir)
    late_reports = [
        make_report(2, updated_at=at(days=1)),
        make_report(3, updated_at=at(hours=23)),
    ]
    batches = [[make_report(1, updated_at=at(days=2))], late_reports]
    assert_same_rows(
        source.run(spark, jobs.stream_dedup_reports, batches).select("report_id"),
        [(1,), (2,)],
    )
    assert_same_rows(
        backlog.overdue_reports_table(str(source.output_dir))
        .read(spark)
        .select("report_id"),
        [(3,)],
    )


def test_files_are_decoded_exactly_once(spark, data_dir, tmp_path):
    downloads = read_rows(data_dir, "price_files")
    source = StreamingFileSource(tmp_path, "price_files", data_dir)
    ingested_df = source.run(
        spark,
        jobs.stream_file_ingest,
        [downloads[2::3], downloads[::3], downloads[1::3]],
    )
    assert_same_rows(
        ingested_df,
        [
            (url, *plain.parse_price_row(cells))
            for url, _, cells in plain.read_file_rows(data_dir)
        ],
    )
    expected_quarantined = [
        (file["url"],)
        for file in downloads
        if plain.is_download(file["url"]) and file["url"] not in plain.tables(data_dir)
    ]
    assert_same_rows(
        files.read_quarantined_files(spark, str(source.output_dir)).select("url"),
        expected_quarantined,
    )


def test_late_report_retracts_provisional_alert(spark, empty_dir, tmp_path):
    source = StreamingFileSource(tmp_path, "price_reports", empty_dir)

    def run_and_collect_alerts(*reports: dict) -> list[tuple]:
        return sorted(
            collect_rows(
                source.run(spark, jobs.stream_price_jumps, [list(reports)]).select(
                    "report_id", "direction"
                )
            )
        )

    assert run_and_collect_alerts(
        make_report(1, price=180.0), make_report(2, updated_at=at(hours=2), price=200.0)
    ) == [(2, "up")]
    assert (
        run_and_collect_alerts(
            make_report(
                3, updated_at=at(hours=1), received_at=at(hours=25), price=190.0
            )
        )
        == []
    )
    later_reports = [
        make_report(4, updated_at=at(days=300), price=150.0),
        make_report(5, updated_at=at(days=302)),
    ]
    assert run_and_collect_alerts(*later_reports) == [(4, "down"), (5, "up")]
    assert run_and_collect_alerts(
        make_report(6, updated_at=at(days=100), price=300.0)
    ) == [(4, "down"), (5, "up")]
    finalized_df = jumps.read_price_jumps(
        spark, str(source.output_dir), provisional=False
    )
    assert collect_rows(finalized_df.select("report_id")) == [(4,)]
    assert collect_rows(
        spark.read.parquet(f"{source.output_dir}/overdue").select("report_id")
    ) == [(6,)]


def test_late_report_merges_two_sessions(spark, empty_dir, tmp_path):
    batches = [
        [
            make_report(1),
            make_report(2, updated_at=at(minutes=60)),
            make_report(3, updated_at=at(hours=24.5), received_at=at(hours=24.5)),
        ],
        [make_report(4, updated_at=at(minutes=30), received_at=at(hours=24.5))],
    ]
    sessions_df = StreamingFileSource(tmp_path, "price_reports", empty_dir).run(
        spark, jobs.stream_update_sessions, batches
    )
    assert_same_rows(
        sessions_df,
        [
            ("Alpha", at(), at(minutes=60), 3),
            ("Alpha", at(hours=24.5), at(hours=24.5), 1),
        ],
    )


def test_report_exactly_one_day_late_is_included(spark, empty_dir, tmp_path):
    batches = [
        [make_report(1, updated_at=at(hours=24), received_at=at(hours=24))],
        [make_report(2, received_at=at(hours=24))],
    ]
    assert (
        StreamingFileSource(tmp_path, "price_reports", empty_dir)
        .run(spark, jobs.stream_hourly_prices, batches)
        .count()
        == 2
    )


def test_running_stream_picks_up_new_files(spark, empty_dir, tmp_path):
    source = StreamingFileSource(tmp_path, "price_reports", empty_dir)
    source.deliver([make_report(1)])
    source.deliver(
        [
            make_report(2, updated_at=at(hours=1), price=190.0),
            make_report(3, updated_at=at(days=-9)),
        ]
    )
    with session_settings(spark, {BATCH_FILES_CONFIG_KEY: "1"}):
        reports_df = stream_table(spark, source.data_dir, "price_reports")
    (query,) = prices.start_current_prices(
        reports_df, str(source.output_dir), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert [progress.numInputRows for progress in query.recentProgress][:1] == [1]
    finally:
        query.stop()
    assert collect_rows(prices.read_current_prices(spark, str(source.output_dir))) == [
        ("Alpha", "U91", 2, at(hours=1), 190.0)
    ]


def test_keyed_table_compacts_parts_on_upsert(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_AT_PARTS", 2)
    table = sinks.KeyedTable(
        str(tmp_path), "key int, version int", ["key"], ["version"]
    )
    for rows in ([(1, 5), (2, 1)], [(1, 3)], [(2, 2), (3, 1)]):
        table.upsert(make_df(spark, table.schema, rows))
    assert len(TableStore(spark, tmp_path).parts("rows")) == 1
    assert_same_rows(table.read(spark), [(1, 5), (2, 2), (3, 1)])


def test_data_dir_may_contain_glob_characters(spark, tmp_path):
    assert (
        jobs.stream_current_prices(
            spark, write_data(tmp_path / "a b[1]", price_reports=[make_report(1)])
        ).count()
        == 1
    )


def test_missing_source_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.stream_current_prices(spark, tmp_path)


@pytest.mark.parametrize(("most_direct", "shuffled"), [(6, False), (5, True)])
def test_backlog_is_shuffled_only_above_max_direct_batches(
    spark, empty_dir, tmp_path, monkeypatch, most_direct, shuffled
):
    (source, reports), plans, original_replace = (
        make_backlog_by_station(tmp_path, empty_dir),
        [],
        Transaction.replace_in_parts,
    )

    def capture_plan(transaction, table, df, partition):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_replace(transaction, table, df, partition)

    monkeypatch.setattr(Transaction, "replace_in_parts", capture_plan)
    monkeypatch.setattr(backlog, "_MAX_DIRECT_BATCHES", most_direct)
    with session_settings(spark, {backlog.BATCH_ROWS_CONFIG_KEY: "80"}):
        backlog.process_feed_backlog(
            spark, str(source.data_dir), str(source.output_dir), lambda *_: []
        )
    assert ["Exchange" in plan for plan in plans] == [shuffled]
    batches = [
        pq.read_table(path).to_pylist()
        for path in sorted(source.output_dir.glob("_backlog/released/*"))
    ]
    arrival_keys = [
        sorted((row["received_at"], row["report_id"]) for row in rows)
        for rows in [*batches, reports]
    ]
    assert len(batches) == 6 and sum(arrival_keys[:-1], []) == arrival_keys[-1]


def test_state_partition_count_depends_on_batch_size_not_session_config(
    spark, tmp_path
):
    input_dir = write_data(tmp_path / "data", price_reports=[make_report(1)])
    output_dir = str(tmp_path / "out")
    queries = []

    def start_queries(stream_df, output_dir):
        queries.extend(prices.start_hourly_prices(stream_df, output_dir))
        return queries

    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "600", backlog.BATCH_ROWS_CONFIG_KEY: "1000"},
    ):
        backlog.process_feed_backlog(spark, input_dir, output_dir, start_queries)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "600"
    partition_counts = {
        state.numShufflePartitions for state in queries[0].lastProgress.stateOperators
    }
    assert partition_counts == {spark.sparkContext.defaultParallelism}
    assert collect_rows(prices.read_hourly_prices(spark, output_dir)) == [
        ("U91", at(), 1, 180.0, 180.0, 180.0)
    ]

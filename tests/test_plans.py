"""Tests for the query plan properties that determine how jobs scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from forecourt import jobs
from forecourt.operators.bulk import join_without_payload_shuffle
from forecourt.operators.enrich import enrich_left
from forecourt.operators.fuzzy import edit_distance_join
from forecourt.operators.skew import (
    HOT_ROWS_CONFIG_KEY,
    TASK_ROWS_CONFIG_KEY,
    apply_per_key,
    profile_keys,
)
from forecourt.session import session_settings
from forecourt.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    at,
    read_rows,
    make_report,
    collect_rows,
    make_station,
    write_data,
)

# With these settings, key counts are exact and the 6,000 reports in even_feed span 12 tasks.
SMALL_TASK_CONF = {TASK_ROWS_CONFIG_KEY: "500", HOT_ROWS_CONFIG_KEY: "50"}


@pytest.fixture(scope="module")
def even_feed(spark, tmp_path_factory) -> str:
    reports = [
        make_report(
            200 * step + site,
            station_name=f"Station {site}",
            address=f"{site} Main St",
            postcode=str(2000 + site),
            updated_at=at(days=12 * step),
            price=160.0 + (site + step // 2) % 7,
        )
        for step in range(30)
        for site in range(200)
    ]
    return write_data(tmp_path_factory.mktemp("even"), price_reports=reports)


@pytest.fixture
def plan_of(spark, data_dir):
    return lambda job: get_formatted_plan(job(spark, data_dir))


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every DataFrame written, including intermediate tables."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_formatted_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


def get_formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def extract_operator_names(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (jobs.extract_links, 0),
        (jobs.geocode_first_hits, 0),
        (jobs.enrich_prices, 0),
        (jobs.live_prices, 1),
        (jobs.join_coverage, 1),
        (jobs.repeated_postings, 1),
        (jobs.prices_as_of_station, 1),
        (jobs.price_spells, 1),
        (jobs.time_weighted_prices, 1),
        (jobs.weekly_price_board, 1),
        (jobs.price_cycle_peaks, 1),
        (jobs.cheapest_stations, 1),
        (jobs.heavy_reporters, 1),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    plan_of, job, shuffles
):
    plan = plan_of(job)
    assert extract_operator_names(plan).count("Exchange") == shuffles
    assert not re.search(
        "Python|MapInArrow|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(jobs.approx_price_quantiles)
    assert "GreaterThanOrEqual(price,50.0)" in plan
    assert (
        "ReadSchema: struct<station_name:string,fuel_code:string,updated_at:timestamp_ntz,price:double>"
        in plan
    )


def test_count_links_does_not_read_file_contents(plan_of):
    assert "content:binary" not in plan_of(jobs.count_links)


@pytest.mark.parametrize(
    "job",
    [jobs.backfill_coordinates, jobs.branded_prices, jobs.update_reports_by_station],
)
def test_lookup_above_broadcast_threshold_uses_salted_join(plan_of, as_if_large, job):
    plan = plan_of(job)
    assert "_salt" in plan
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    "job",
    [
        jobs.price_history,
        jobs.scan_manifest,
        jobs.scan_csv_folder,
        jobs.fetch_urls,
        jobs.incremental_file_ingest,
    ],
)
def test_file_contents_are_never_shuffled(
    spark, plan_of, as_if_large, written_plans, job
):
    # Use small input splits so the archive is treated as large enough to keep all cores busy.
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        plans = "\n".join([plan_of(job), *written_plans])
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plans)
    assert shuffle_inputs and "content#" in plans
    assert not [columns for columns in shuffle_inputs if "content#" in columns]


def test_full_run_joins_prices_to_stations_once(plan_of, written_plans):
    plan_of(jobs.full_run)
    assert (
        sum(
            bool(re.search(r"Left keys \[1\]: \[ServiceStationName", plan))
            for plan in written_plans
        )
        == 1
    )


@pytest.mark.parametrize("job", [jobs.backfill_coordinates, jobs.daily_fuel_prices])
def test_result_plan_scans_feed_once(plan_of, job):
    assert plan_of(job).count("price_reports.parquet") == 1


@pytest.mark.parametrize(
    "job", [jobs.price_spells, jobs.prices_as_of_station, jobs.time_weighted_prices]
)
def test_hot_keys_add_no_feed_scan_and_at_most_one_shuffle(
    spark, plan_of, as_if_large, job
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        plan = plan_of(job)
    assert "_slice" in plan and plan.count("price_reports.parquet") == 1
    assert extract_operator_names(plan).count("Exchange") <= 2


def test_join_key_with_few_rows_but_high_fanout_is_salted(spark, as_if_large):
    left_df = spark.range(5).selectExpr("id", "'x' AS key")
    lookup_df = spark.range(50).selectExpr("'x' AS name")
    joined_df = enrich_left(left_df, lookup_df, "key", "name")
    assert "_salt" in get_formatted_plan(joined_df) and joined_df.count() == 250


@pytest.mark.parametrize("max_slots", [64, 10_000])
def test_join_without_payload_shuffle_matches_inner_join(spark, as_if_large, max_slots):
    df = spark.range(150).selectExpr("id * 2 AS payload", "nullif(id % 140, 7) AS key")
    lookup_df = (
        spark.range(5, 200)
        .filter("id % 9 > 0")
        .selectExpr("id AS key", "if(id % 25 = 0, id, 1) AS times")
    )
    assert_same_rows(
        join_without_payload_shuffle(df, lookup_df, "key", max_slots),
        collect_rows(df.join(lookup_df, "key")),
    )


@pytest.mark.parametrize("row_count", [0, 300])
def test_join_without_payload_shuffle_handles_few_or_no_matches(
    spark, as_if_large, row_count
):
    df = spark.range(row_count).toDF("key")
    lookup_df = spark.range(280, 400).toDF("key")
    assert_same_rows(
        join_without_payload_shuffle(df, lookup_df, "key", max_slots=4),
        [(key,) for key in range(280, row_count)],
    )


def test_most_rows_avoid_shuffle_when_key_count_far_exceeds_max_slots(
    spark, as_if_large
):
    df = spark.range(10_000, numPartitions=1).selectExpr("'file-' || id AS key")
    lookup_df = (
        spark.range(10_000)
        .filter("id % 20 > 0")
        .selectExpr("'file-' || id AS key", "if(id % 20 = 1, 2, 1) AS n")
    )
    joined_rows = collect_rows(
        join_without_payload_shuffle(df, lookup_df, "key", max_slots=200).selectExpr(
            "n", "spark_partition_id()"
        )
    )
    assert (len(joined_rows), sum(n for n, _ in joined_rows)) == (9_500, 10_000)
    assert 8_700 < sum(partition == 0 for _, partition in joined_rows) <= 9_000


@pytest.mark.parametrize("row_count", [6_000, 24_000])
def test_apply_per_key_bounds_partition_size_as_table_grows(spark, row_count):
    df = spark.range(row_count).selectExpr("id DIV 3 AS key")
    with session_settings(spark, SMALL_TASK_CONF):
        partition_ids_df = apply_per_key(
            df,
            ["key"],
            lambda subset_df: subset_df.selectExpr("spark_partition_id() AS task"),
        )
        partition_sizes = [
            size for _, size in collect_rows(partition_ids_df.groupBy("task").count())
        ]
    assert sum(partition_sizes) == row_count and max(partition_sizes) < 750


def test_key_exceeding_task_row_limit_is_hot_despite_small_row_share(spark):
    with session_settings(spark, SMALL_TASK_CONF):
        assert (
            profile_keys(
                spark.range(20_000).selectExpr("greatest(id, 599) AS key"), ["key"]
            ).hot.total_rows
            == 600
        )


@pytest.mark.parametrize(
    "job",
    [
        jobs.price_cycle_peaks,
        jobs.price_anomaly_model,
        jobs.station_identities,
        jobs.price_forecast,
        jobs.monthly_price_cube,
        jobs.station_segments,
        jobs.price_spells,
        jobs.price_map_grid,
    ],
)
def test_shuffle_partition_count_is_derived_from_report_count(
    spark, even_feed, written_plans, job
):
    with session_settings(spark, SMALL_TASK_CONF):
        plans = "\n".join([get_formatted_plan(job(spark, even_feed)), *written_plans])
    shuffles = re.findall(
        r"\) Exchange\nInput .*\b(?:report_id|price)#.*\nArguments: (.*)", plans
    )
    assert shuffles and all(
        ", 12), REPARTITION_BY_NUM" in shuffle for shuffle in shuffles
    )


def test_warehouse_load_shuffles_each_fact_once_without_text_columns(
    spark, even_feed, written_plans
):
    assert jobs.load_price_warehouse(spark, even_feed).count() == 6_000
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*price#.*", "\n".join(written_plans)
    )
    fact_shuffles = [columns for columns in shuffle_inputs if "reason#" not in columns]
    assert len(fact_shuffles) == 2 and not re.search(
        "station_name#|address#", "".join(fact_shuffles)
    )


def test_edit_distance_join_does_not_broadcast_remainders_of_oversized_blocks(spark):
    targets_df = spark.range(10, 60).selectExpr(
        "'2000' AS block", "repeat(string(id), 5) AS text"
    )
    probes_df = spark.range(1).selectExpr("'2000' AS block", "'424242424x' AS text")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        matches_df = edit_distance_join(probes_df, targets_df, max_edits=1, capacity=8)
        assert [tuple(row) for row in matches_df.collect()] == [
            ("2000", "424242424x", "4242424242", 1)
        ]
        join_operators = re.findall(
            r"\) (\w+Join).*\nLeft keys .*_remainder", get_formatted_plan(matches_df)
        )
    assert set(join_operators) == {"SortMergeJoin"}


def test_price_spells_spanning_slices_are_merged_in_bounded_partitions(spark, tmp_path):
    reports = [
        make_report(n, updated_at=at(minutes=n), price=160.0 + n // 3_000)
        for n in range(6_000)
    ]
    with session_settings(spark, SMALL_TASK_CONF):
        spells_df = jobs.price_spells(
            spark, write_data(tmp_path, price_reports=reports)
        )
        plan = get_formatted_plan(spells_df)
    assert (
        extract_operator_names(plan).count("Exchange")
        == plan.count(", 12), REPARTITION_BY_NUM")
        == 2
    )
    price_changed_at = at(minutes=3_000)
    assert_same_rows(
        spells_df.drop("station_name", "fuel_code"),
        [
            (1, 160.0, at(), price_changed_at, 3_000, None),
            (2, 161.0, price_changed_at, None, 3_000, 1.0),
        ],
    )


def test_enriched_table_file_count_is_derived_from_row_count(
    spark, even_feed, tmp_path
):
    with session_settings(spark, SMALL_TASK_CONF):
        jobs.refresh_enriched_prices(spark, even_feed, tmp_path)
    file_counts_df = (
        TableStore(spark, tmp_path)
        .read("enriched")
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
    )
    rows_per_file = [size for _, size in collect_rows(file_counts_df)]
    assert (
        sum(rows_per_file) == 6_000
        and len(rows_per_file) == 12
        and max(rows_per_file) < 1_000
    )


@pytest.fixture(scope="module")
def flooded_feed(even_feed, tmp_path_factory) -> str:
    """Build a skewed feed: even_feed plus an equal number of rows from one station that sends every report twice."""
    hot_station_reports = [
        make_report(
            6_000 + n,
            postcode="9000",
            updated_at=at(days=310 + n % 3),
            price=170.0 + n % 3,
        )
        for n in range(3_000)
    ]
    reports = [
        *read_rows(even_feed, "price_reports"),
        *hot_station_reports,
        *hot_station_reports,
    ]
    stations = [make_station("1", "Alpha", -30.1, 150.1)]
    return write_data(
        tmp_path_factory.mktemp("flooded"), price_reports=reports, stations=stations
    )


def get_shuffle_partition_counts(plans: list[str], column: str) -> set[int | None]:
    """Return the partition counts of shuffles that include ``column``. None means Spark chooses the count."""
    shuffles = re.findall(
        rf"\) Exchange\nInput .*\b{column}#.*\nArguments: (.*)", "\n".join(plans)
    )
    matches = [
        re.search(r", (\d+)\), REPARTITION_BY_NUM", shuffle) for shuffle in shuffles
    ]
    return {match and int(match[1]) for match in matches}


def test_hot_station_is_counted_in_bounded_partitions(
    spark, flooded_feed, written_plans
):
    with session_settings(spark, SMALL_TASK_CONF):
        identities_df = jobs.station_identities(spark, flooded_feed)
    assert_same_rows(
        identities_df.filter("station_name = 'Alpha'").select(
            "pair_count", "report_count"
        ),
        [(1, 3_000)],
    )
    assert get_shuffle_partition_counts(written_plans, "report_id") == {12}


@pytest.mark.parametrize(
    "job", [jobs.price_cycle_peaks, jobs.repeated_postings, jobs.validation_report]
)
def test_hot_station_duplicates_are_detected_in_bounded_partitions(
    spark, flooded_feed, written_plans, job
):
    with session_settings(spark, SMALL_TASK_CONF):
        assert get_shuffle_partition_counts(
            [get_formatted_plan(job(spark, flooded_feed)), *written_plans], "report_id"
        ) == {12}


def test_hot_postcode_is_averaged_in_bounded_partitions(
    spark, flooded_feed, written_plans
):
    with session_settings(spark, SMALL_TASK_CONF):
        forecasts_df = jobs.price_forecast(spark, flooded_feed).filter(
            "postcode = '9000'"
        )
    assert_same_rows(
        forecasts_df.select("last_price", "actual_price"),
        [(170.0, 171.0), (171.0, 172.0)],
    )
    assert get_shuffle_partition_counts(written_plans, "report_id") == {12}


def test_station_months_are_aggregated_in_bounded_partitions(
    spark, flooded_feed, written_plans
):
    with session_settings(
        spark, {**SMALL_TASK_CONF, "spark.sql.shuffle.partitions": "2"}
    ):
        hot_station_df = jobs.station_segments(spark, flooded_feed).filter(
            "station_name = 'Alpha'"
        )
    assert_same_rows(hot_station_df.select("report_count", "fuel_count"), [(3_000, 1)])
    # Twelve months for each of 200 stations, plus one month for the hot station, need five partitions.
    assert get_shuffle_partition_counts(written_plans, "level") == {5}
    assert get_shuffle_partition_counts(written_plans, "report_id") == {12}


def test_map_grid_totals_are_materialized_and_shuffled_in_bounded_partitions(
    spark, flooded_feed, written_plans
):
    settings = {
        **SMALL_TASK_CONF,
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        grid_df = jobs.price_map_grid(spark, flooded_feed)
        plan = get_formatted_plan(grid_df)
        assert_same_rows(
            grid_df.drop("month_start"), [(-121, 600, "U91", 3_000, 0, 171.0)]
        )
    assert "price_reports.parquet" not in plan
    assert get_shuffle_partition_counts([plan], "price_sum") == {5}
    assert get_shuffle_partition_counts(written_plans, "report_id") == {12}

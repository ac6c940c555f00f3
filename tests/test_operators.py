"""Tests comparing the generic operators with brute-force results on inputs skewed by key or location."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.operators import frames, spatial
from forecourt.operators.dimensions import build_new_dimension_rows
from forecourt.operators.enrich import (
    enrich_left,
    fill_missing_from_lookup,
    update_by_key,
)
from forecourt.operators.following import FollowGraph
from forecourt.operators.fuzzy import edit_distance_join
from forecourt.operators.graph import connected_components, multi_source_bfs
from forecourt.operators.quantiles import exact_quantiles
from forecourt.operators.ranking import top_k
from forecourt.operators.skew import find_hot_keys, apply_per_key, skew_aware_join
from forecourt.operators.timeline import Timeline, as_of_join
from forecourt.session import session_settings
from tests import plain
from tests.support import assert_same_rows, make_df, collect_rows


@pytest.fixture
def draw() -> random.Random:
    return random.Random(1)


def largest_task_share(df) -> float:
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = Counter(
            row[-1]
            for row in collect_rows(df.withColumn("task", F.spark_partition_id()))
        )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_flatten_structs(spark):
    nested_df = make_df(
        spark,
        "a struct<b: struct<`c.d`: int>, e: array<int>>, f int",
        [({"b": {"c.d": 1}, "e": [2]}, 3), (None, 4)],
    )
    flat_df = frames.flatten_structs(nested_df)
    assert flat_df.columns == ["a.b.c.d", "a.e", "f"]
    assert collect_rows(frames.select_columns(flat_df, ["a.e", "a.b.c.d"])) == [
        ([2], 1),
        (None, None),
    ]


def test_union_by_name_reconciles_columns_and_types(spark):
    first_df = make_df(spark, "n int, x int, mixed double", [(1, 1, 1.5)])
    second_df = make_df(
        spark,
        "extra boolean, mixed string, x double, n bigint",
        [(True, "n/a", 2.5, 2)],
    )
    union_df = frames.union_by_name([first_df, second_df])
    assert union_df.dtypes == [
        ("n", "bigint"),
        ("x", "double"),
        ("mixed", "string"),
        ("extra", "boolean"),
    ]
    assert_same_rows(union_df, [(1, 1.0, "1.5", None), (2, 2.5, "n/a", True)])
    with pytest.raises(ValueError):
        frames.union_by_name([])


def test_null_and_nan_are_treated_as_missing(spark):
    df = make_df(
        spark,
        "key string, `a.b` double",
        [("x", None), ("x", None), ("y", float("nan")), ("z", 1.0), (None, None)],
    )
    assert_same_rows(frames.keys_with_missing_value(df, "key", "a.b"), [("x",), ("y",)])
    assert frames.distinct_keys(df, "key", keep_null=True).count() == 4


def test_deduplicate_column_names():
    assert frames.deduplicate_column_names(
        ["price", "Price", "price_2", "x"], ["Price"]
    ) == ["price_2", "Price", "price_2_2", "x"]


def test_enrich_left_fans_out_matches_suffixes_collisions_and_drops_lookup_key(spark):
    df = make_df(
        spark,
        "station string, Brand string, name string",
        [("a", "own", "n"), ("b", "own", "n"), (None, "own", "n")],
    )
    lookup_df = make_df(
        spark,
        "name string, brand string",
        [("a", "one"), ("a", "two"), ("B", "other"), (None, "nameless")],
    )
    joined_df = enrich_left(df, lookup_df, "station", "name")
    assert joined_df.columns == ["station", "Brand_x", "name", "brand_y"]
    assert_same_rows(
        joined_df.select("station", "brand_y"),
        [("a", "one"), ("a", "two"), ("b", None), (None, None)],
    )
    assert (None, "own", "n", "nameless") in collect_rows(
        enrich_left(df, lookup_df, "station", "name", match_nulls=True)
    )


def test_update_overwrites_matches_and_fill_only_changes_incomplete_rows(spark):
    schema = "key string, y double, x double"
    df = make_df(
        spark, schema, [("a", 1, None), ("a", None, 2), ("b", None, 3), (None, None, 4)]
    )
    lookup_df = make_df(spark, schema, [("a", 8, 9), ("b", 7, None), (None, 6, 6)])
    assert_same_rows(
        update_by_key(df, lookup_df, "key"),
        [("a", 8, 9), ("a", 8, 9), ("b", 7, None), (None, None, 4)],
    )
    filled_df = fill_missing_from_lookup(df, lookup_df, "key", ["y", "x"])
    assert_same_rows(
        filled_df, [("a", 1, None), ("a", 8, 9), ("b", None, 3), (None, None, 4)]
    )
    assert_same_rows(
        fill_missing_from_lookup(filled_df, lookup_df, "key", ["y", "x"]),
        collect_rows(filled_df),
    )


def test_hot_key_must_exceed_both_row_threshold_and_partition_share(spark):
    def make_skewed_df(row_count: int):
        return spark.range(row_count).selectExpr(
            "CASE WHEN id % 30 < 10 THEN -1 WHEN id % 30 < 13 THEN -2 ELSE id END AS k"
        )

    assert find_hot_keys(make_skewed_df(3_000), ["k"]) is None
    df = make_skewed_df(3_000_000)
    hot_keys = find_hot_keys(df, ["k"])
    assert_same_rows(df.filter(hot_keys.match(["k"])).distinct(), [(-1,)])
    assert hot_keys.largest_rows == pytest.approx(1_000_000, rel=0.1)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_large, draw, how):
    facts_df = make_df(
        spark,
        "key int, n int",
        [(draw.choice([0, 0, 1, None, n]), n) for n in range(1000)],
    ).repartition(8, "n")
    lookup_df = make_df(
        spark,
        "key int, label string",
        [(0, "a"), (0, "b"), (None, "c"), *((n, "d") for n in range(2, 500))],
    )
    assert_same_rows(
        skew_aware_join(facts_df, lookup_df, "key", how),
        collect_rows(facts_df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_duplicate_hot_key_rows_are_spread_across_partitions(
    spark, as_if_large, hot_key
):
    facts_df = spark.range(0, 6400, numPartitions=32).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(6400).selectExpr("id AS key", "id AS label")
    assert largest_task_share(facts_df.join(lookup_df, "key", "left")) > 0.5
    assert largest_task_share(skew_aware_join(facts_df, lookup_df, "key")) < 0.25


def test_hot_key_from_single_input_partition_is_spread_across_partitions(
    spark, as_if_large
):
    facts_df = spark.range(0, 6400, numPartitions=1).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    assert (
        largest_task_share(
            skew_aware_join(
                facts_df,
                spark.range(6400).selectExpr("id AS key", "id AS label"),
                "key",
            )
        )
        < 0.25
    )


def test_salted_join_rejects_mismatched_key_types(spark, as_if_large):
    with pytest.raises(TypeError):
        skew_aware_join(
            spark.range(100).selectExpr("0 AS key"), spark.range(1).toDF("key"), "key"
        )


def test_apply_per_key_matches_direct_transform_on_skewed_keys(spark, as_if_large):
    df = spark.range(1000).selectExpr(
        "if(id % 3 = 0, NULL, id % 100) AS key", "id % 7 AS value"
    )

    def count_distinct_values(subset_df):
        return subset_df.distinct().groupBy("key").count()

    assert_same_rows(
        apply_per_key(df, ["key"], count_distinct_values),
        collect_rows(count_distinct_values(df)),
    )


def test_timeline_lag_lead_and_running_count_across_slices(spark, as_if_large, draw):
    events = [
        (
            draw.choice(["hot", "hot", "warm", f"cold{n % 40}"]),
            draw.choice([5, 5, n]),
            n,
            draw.choice([None] * 30 + [n]),
        )
        for n in range(2000)
    ]
    df = make_df(spark, "key string, time int, id int, value int", events)
    timeline = Timeline(df, ["key"], ["time", "id"])
    result_df = timeline.following(
        timeline.previous(df, "value", "before"), "id", "after"
    )
    result_df = timeline.running_count(result_df, F.col("value").isNotNull(), "seen")
    expected = []
    for series in plain.group_by(sorted(events), lambda event: event[0]).values():
        non_null_values = []
        for event, next_event in itertools.zip_longest(
            series, series[1:], fillvalue=[None] * 4
        ):
            previous_value = non_null_values[-1] if non_null_values else None
            non_null_values += [event[3]] * (event[3] is not None)
            expected.append(
                (event[2], previous_value, next_event[2], len(non_null_values))
            )
    assert_same_rows(result_df.select("id", "before", "after", "seen"), expected)
    assert largest_task_share(result_df) < 0.3


def test_as_of_join(spark, as_if_large, draw):
    keys = ["hot", "hot", "cold", "unknown", None]
    events = [
        (draw.choice(keys), draw.choice([None, 50, draw.randrange(100)]), n)
        for n in range(900)
    ]
    times = [None, *range(10, 100, 10)]
    versions = [
        (key, time, draw.choice([None, time]))
        for key in ("hot", "cold", None)
        for time in times
    ]

    def get_version_as_of(key, time) -> tuple:
        candidates = (
            v[1:]
            for v in versions
            if None not in (key, time, v[1]) and v[0] == key and v[1] <= time
        )
        return max(candidates, default=(None, None))

    events_df = make_df(spark, "key string, time int, id int", events * 2)
    preferred_df = make_df(
        spark, "key string, since int, value int", versions
    ).withColumn("rank", F.lit(1))
    versions_df = preferred_df.union(
        preferred_df.selectExpr("key", "since", "-1 AS value", "0 AS rank")
    )
    joined_df = as_of_join(
        events_df,
        versions_df,
        ["key"],
        time="time",
        row_id=["id"],
        version_time="since",
        version_order=["rank"],
    )
    expected = [(*row, *get_version_as_of(*row[:2])) for row in events]
    assert_same_rows(
        joined_df.select("key", "time", "id", "version.since", "version.value"),
        expected,
    )


@pytest.mark.parametrize("large_groups", [True, False])
def test_exact_quantiles_match_numpy(spark, draw, large_groups):
    groups = {
        "distinct": [draw.gauss(180, 9) for _ in range(3001)],
        "repeats": [float(draw.randrange(3)) for _ in range(500)],
        "wild": [-1e300, -5.0, -0.0, 0.0, 1e-300, 7.0, 1e300, 1e300],
        "pair": [1.0, 400.0],
        "single": [3.0],
    }
    df = make_df(
        spark,
        "key string, value double",
        [(key, value) for key in groups for value in groups[key]],
    )
    quantiles = {"least": 0, "q1": 0.25, "median": 0.5, "p90": 0.9, "most": 1}
    expected = [
        (key, *map(float, np.quantile(values, list(quantiles.values()))))
        for key, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["key"], "value", quantiles, large_groups=large_groups),
        expected,
    )


def test_top_k_applies_partial_group_limit_before_shuffle(spark, capsys):
    top_df = top_k(
        spark.range(0, 100, numPartitions=4).selectExpr("id % 2 AS key", "id"),
        ["key"],
        [F.desc("id")],
        2,
        "rank",
    )
    assert_same_rows(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    top_df.explain()
    assert "2, Partial" in capsys.readouterr().out


def test_connected_components_on_chain_star_and_sparse_random_graphs(
    spark, as_if_large, draw
):
    edges = [(n, n + 1) for n in range(600)] + [(1000, 1000 + n) for n in range(400)]
    edges += [
        (2000 + draw.randrange(200), 2200 + draw.randrange(200)) for _ in range(150)
    ] * 2
    labelled = collect_rows(connected_components(make_df(spark, "a int, b int", edges)))
    actual = {
        frozenset(node for node, _ in group)
        for group in plain.group_by(labelled, lambda row: row[1]).values()
    }
    nodes = {node for edge in edges for node in edge}
    assert len(labelled) == len(nodes)
    assert actual == plain.components(nodes, edges)


def test_multi_source_bfs_finds_shortest_paths_on_long_chain(spark, draw):
    chain = [(n, n + 1) for n in range(500)]
    edges = (
        chain
        + [(b, a) for a, b in chain]
        + [(n, 0) for n in range(500)]
        + [(1000, 500), (7, 600), (999, 998)]
    )
    edges += [(600 + draw.randrange(20), 600 + draw.randrange(20)) for _ in range(60)]
    visited = frontier = {0: (0, 0), 1000: (0, 1000)}
    while frontier:
        candidates = [
            (b, (frontier[a][0] + 1, frontier[a][1]))
            for a, b in edges
            if a in frontier and b not in visited
        ]
        frontier = dict(sorted(candidates, reverse=True))
        visited = visited | frontier
    sources_df = make_df(spark, "node int", [(0,), (1000,)])
    actual_df = multi_source_bfs(
        sources_df, make_df(spark, "node int, target int", edges), plain_hops=2
    )
    assert_same_rows(actual_df, [(node, *label) for node, label in visited.items()])


@pytest.fixture
def places(draw) -> dict[int, tuple[float, float]]:
    """Return points by ID: a sparse area, a dense cluster, duplicates, and points near the antimeridian and a pole."""
    points = [
        (draw.uniform(-30.2, -29.8), draw.uniform(149.8, 150.2)) for _ in range(250)
    ]
    points += [(draw.gauss(-30, 0.004), draw.gauss(150, 0.004)) for _ in range(150)]
    points += [(-30.04, 150.0)] * 60
    points += [
        (draw.uniform(0, 0.05), draw.choice([-1, 1]) * draw.uniform(179.98, 180))
        for _ in range(20)
    ]
    points += [(draw.uniform(89.98, 90), draw.uniform(-180, 180)) for _ in range(20)]
    draw.shuffle(points)
    return dict(enumerate(points))


def make_points_df(spark, points):
    return make_df(
        spark,
        "id int, latitude double, longitude double",
        [(key, *point) for key, point in points.items()],
    )


def test_find_best_within_radius(spark, places):
    expected = []
    for point_id, point in places.items():
        candidates = (
            (other_id % 7, other_id, plain.distance_km(point, places[other_id]))
            for other_id in places
            if other_id % 2 == point_id % 2
        )
        if neighbours := [
            candidate
            for candidate in candidates
            if candidate[1] != point_id and candidate[2] <= 5
        ]:
            cost, best_id, distance = min(neighbours)
            expected.append(
                (point_id % 2, point_id, len(neighbours), best_id, cost, distance)
            )
    points_df = make_points_df(spark, places).selectExpr(
        "*", "id % 2 AS kind", "id % 7 AS cost"
    )
    assert_same_rows(
        spatial.find_best_within_radius(points_df, 5, "cost", by=["kind"], capacity=3),
        expected,
    )


def test_find_nearest_within_radius(spark, places):
    targets = {key: point for key, point in places.items() if key % 3 == 0}
    nearest = {
        point_id: min(
            (plain.distance_km(point, targets[target_id]), target_id)
            for target_id in targets
        )
        for point_id, point in places.items()
    }
    expected = [
        (point_id, target_id, distance)
        for point_id, (distance, target_id) in nearest.items()
        if distance <= 4
    ]
    assert_same_rows(
        spatial.find_nearest_within_radius(
            make_points_df(spark, places), make_points_df(spark, targets), 4, capacity=3
        ),
        expected,
    )


def test_single_linkage_clusters(spark, places):
    edges = [
        (a, b)
        for a, b in itertools.combinations(places, 2)
        if plain.distance_km(places[a], places[b]) <= 2
    ]
    clustered = collect_rows(
        spatial.single_linkage_clusters(
            make_points_df(spark, places), 2, capacity=3
        ).selectExpr("id", "string(cluster)")
    )
    actual = {
        frozenset(key for key, _ in group)
        for group in plain.group_by(clustered, lambda row: row[1]).values()
    }
    assert len(clustered) == len(places)
    assert actual == plain.components(places, edges)


@pytest.mark.parametrize("capacity", [0, 20, 1000])
def test_edit_distance_join_matches_brute_force(spark, draw, capacity):
    def generate_texts() -> set[tuple[int, str]]:
        return {
            (
                draw.choice([0] * 9 + [1]),
                "".join(draw.choices("ab😀", k=draw.randrange(9))),
            )
            for _ in range(150)
        }

    probes = generate_texts()
    targets = generate_texts()
    pairs = [
        (*probe, target_text, plain.edit_distance(probe[1], target_text))
        for probe in probes
        for block, target_text in targets
        if block == probe[0]
    ]
    actual_df = edit_distance_join(
        *(make_df(spark, "block int, text string", rows) for rows in (probes, targets)),
        2,
        capacity,
    )
    assert_same_rows(actual_df, [pair for pair in pairs if pair[3] <= 2])


@pytest.mark.parametrize("capacity", [0, 10, 1000])
def test_follow_graph_matches_explicit_edge_list(spark, draw, capacity):
    events = [
        (
            draw.randrange(12),
            draw.choice("aaab"),
            draw.choice([draw.randrange(-60, 60), draw.randrange(9)]),
        )
        for _ in range(300)
    ]
    edges = [
        (a[0], b[0])
        for a in events
        for b in events
        if a[0] != b[0] and a[1] == b[1] and 0 < a[2] - b[2] <= 10
    ]
    graph = FollowGraph(
        make_df(spark, "node int, group string, at bigint", events), 10, capacity
    )
    assert_same_rows(
        graph.out_weights(), Counter(follower for follower, _ in edges).items()
    )
    shares = {node: draw.random() for node in range(12)}
    received_df = (
        graph.deliver(make_df(spark, "node int, share double", shares.items()))
        .groupBy("node")
        .sum("amount")
    )
    assert_same_rows(
        received_df,
        [(node, sum(shares[a] for a, b in edges if b == node)) for node in shares],
    )


def test_new_dimension_rows_get_unique_unused_surrogate_keys(spark):
    dimension_df = make_df(
        spark, "key bigint, name string, address string", [(40, "a", None)]
    )
    incoming_df = make_df(
        spark,
        "name string, address string",
        [("a", None), ("a", ""), (None, "a")] * 2 + [(str(n), "x") for n in range(200)],
    )
    new_rows = collect_rows(build_new_dimension_rows(incoming_df, dimension_df, "key"))
    assert (
        len({row[0] for row in new_rows})
        == len({row[1:] for row in new_rows})
        == len(new_rows)
        == 202
    )
    assert min(row[0] for row in new_rows) > 40

"""A temporal leader-follower graph that avoids enumerating every event pair in dense groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.frames import union_all
from forecourt.operators.skew import find_hot_keys, salted_join, skew_aware_join
from forecourt.workspace import materialize

MAX_BLOCK_SIZE = 64

_BLOCK_KEYS = ["group", "block"]


class FollowGraph:
    """A directed graph with weighted edges from followers to leaders.

    The weight of the edge from A to another node B is the number of same-group event pairs in which A occurs up to
    ``span`` after B.

    Time is bucketed into blocks of length ``span``, so an event can only follow events in its own or the previous
    block. Edges are enumerated for blocks with up to ``capacity`` events. In denser blocks they stay implicit:
    propagating values along them is a sum over a time range, which running totals compute in linear time.

    Args:
        events: ``(node, group, at)``, where ``at`` is an integer in the same unit as ``span``.
    """

    def __init__(self, events: DataFrame, span: int, capacity: int = MAX_BLOCK_SIZE):
        distinct_events = events.groupBy("node", "group", "at").agg(
            F.count("*").alias("times")
        )
        leaders = materialize(_with_time_block(distinct_events, span), "events")
        followers = leaders.withColumn(
            "block", F.explode(F.array(F.col("block"), F.col("block") - 1))
        )
        dense_blocks = (
            leaders.groupBy(*_BLOCK_KEYS)
            .count()
            .filter(F.col("count") > capacity)
            .select(*_BLOCK_KEYS)
        )

        pairs = _join_event_pairs(
            followers,
            skew_aware_join(leaders, dense_blocks, _BLOCK_KEYS, "left_anti"),
            span,
        )
        if dense_blocks.isEmpty():
            self._parts = [_ExplicitEdges(pairs)]
        else:
            implicit = _ImplicitEdges(
                _within(followers, dense_blocks), _within(leaders, dense_blocks), span
            )
            self._parts = [
                implicit,
                _ExplicitEdges(pairs.union(implicit.corrections())),
            ]

    def out_weights(self) -> DataFrame:
        """Return ``(node, out_weight)``, the total weight of each node's outgoing edges."""
        weights = union_all(part.out_weights() for part in self._parts)
        return weights.groupBy("node").agg(F.sum("weight").alias("out_weight"))

    def deliver(self, shares: DataFrame) -> DataFrame:
        """Propagate ``(node, share)`` along all edges, scaled by edge weight.

        Returns ``(node, amount)`` rows that sum to each node's incoming total.
        """
        return union_all(part.deliver(shares) for part in self._parts)


class _ExplicitEdges:
    """A materialized edge list, aggregated from ``(node, leader, weight)`` rows."""

    def __init__(self, pairs: DataFrame):
        self._edges = materialize(
            pairs.groupBy("node", "leader").agg(F.sum("weight").alias("weight")),
            "edges",
        )
        self._hubs = find_hot_keys(self._edges, ["node"])

    def out_weights(self) -> DataFrame:
        return self._edges.select("node", "weight")

    def deliver(self, shares: DataFrame) -> DataFrame:
        messages = salted_join(self._edges, shares, ["node"], self._hubs)
        return messages.selectExpr("leader AS node", "weight * share AS amount")


class _ImplicitEdges:
    """Edges represented implicitly by the follower and leader event tables."""

    def __init__(self, followers: DataFrame, leaders: DataFrame, span: int):
        self._followers = followers
        self._leaders = leaders
        self._span = span
        self._busy_nodes = find_hot_keys(followers, ["node"])

    def corrections(self) -> DataFrame:
        """Return negative-weight self-loops that cancel a node's own events, which the range sums also count."""
        self_loops = self._sum_after(
            self._leaders,
            self._followers.withColumnRenamed("times", "amount"),
            ["group", "node"],
        )
        return self_loops.filter("amount > 0").selectExpr(
            "node", "node AS leader", "-amount AS weight"
        )

    def out_weights(self) -> DataFrame:
        # Negate timestamps so that the forward range sum covers the leaders preceding each follower.
        followers, leaders = (
            df.withColumn("at", -F.col("at")) for df in (self._followers, self._leaders)
        )
        weights = self._sum_after(
            followers, leaders.withColumnRenamed("times", "amount"), ["group"]
        )
        return weights.withColumnRenamed("amount", "weight")

    def deliver(self, shares: DataFrame) -> DataFrame:
        messages = salted_join(self._followers, shares, ["node"], self._busy_nodes)
        return self._sum_after(
            self._leaders,
            messages.selectExpr("group", "at", "times * share AS amount"),
            ["group"],
        )

    def _sum_after(
        self, receivers: DataFrame, senders: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return ``(node, amount)`` per receiver: ``times`` multiplied by the same-key sum over ``(at, at + span]``."""
        # Sweep line: an amount enters the window one span before its timestamp and leaves at its timestamp.
        deltas = senders.selectExpr(
            *keys,
            f"stack(2, at - {self._span}, amount, amount * 0, at, amount * 0, amount) AS (at, enters, leaves)",
        )
        timeline = (
            deltas.unionByName(receivers.select(*keys, "at"), allowMissingColumns=True)
            .groupBy(*keys, "at")
            .agg(F.sum("enters").alias("enters"), F.sum("leaves").alias("leaves"))
            .fillna(0, ["enters", "leaves"])
        )
        # The range sum at the start of a block equals the total that leaves the window during that block.
        block_window = Window.partitionBy(*keys, "block")
        running_window = block_window.orderBy("at").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        range_sum = F.sum("leaves").over(block_window) + F.sum(
            F.col("enters") - F.col("leaves")
        ).over(running_window)
        sums_df = _with_time_block(timeline, self._span).select(
            *keys, "at", range_sum.alias("in_reach")
        )
        return skew_aware_join(receivers, sums_df, [*keys, "at"], "inner").selectExpr(
            "node", "times * in_reach AS amount"
        )


def _with_time_block(df: DataFrame, span: int) -> DataFrame:
    return df.withColumn("block", F.expr(f"(at - pmod(at, {span})) DIV {span}"))


def _within(events: DataFrame, blocks: DataFrame) -> DataFrame:
    return materialize(
        skew_aware_join(events, blocks, _BLOCK_KEYS, "left_semi")
        .drop("block")
        .distinct(),
        "crowded-events",
    )


def _join_event_pairs(followers: DataFrame, leaders: DataFrame, span: int) -> DataFrame:
    leader_events = leaders.selectExpr(
        *_BLOCK_KEYS, "node AS leader", "at AS led_at", "times AS led_times"
    )
    return (
        skew_aware_join(followers, leader_events, _BLOCK_KEYS, "inner")
        .filter(f"node != leader AND at - led_at BETWEEN 1 AND {span}")
        .selectExpr("node", "leader", "times * led_times AS weight")
    )

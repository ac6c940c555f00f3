"""Graph algorithms built from iterative joins and aggregations. Each iteration is persisted to shared storage."""

import itertools
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.frames import union_all
from forecourt.operators.ranking import top_k
from forecourt.operators.skew import find_hot_keys, salted_join, skew_aware_join
from forecourt.workspace import checkpoint, materialize

MAX_BFS_HOPS = 24
_MAX_DOUBLINGS = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another by the undirected edges ``(a, b)``.

    The component ID is an arbitrary member node. Each iteration merges every node into the node with the smallest
    hash among itself and its neighbours, then rebuilds the graph from the merged nodes. The graph shrinks by a
    constant factor each time, so even a long chain takes a logarithmic number of iterations (randomised
    contraction; Boegeholz, Brand and Todor, 2020).
    """
    contractions = []
    edges = materialize(_normalize_edges(edges), "edges")
    while not edges.isEmpty():
        leaders = materialize(_leaders(edges, seed=len(contractions)), "leaders")
        contractions.append(leaders)
        relabeled = skew_aware_join(edges, leaders.toDF("a", "leader_a"), "a")
        relabeled = skew_aware_join(
            relabeled, leaders.toDF("b", "leader_b"), "b", key_source=edges
        )
        edges = materialize(
            _normalize_edges(relabeled.selectExpr("leader_a AS a", "leader_b AS b")),
            "edges",
        )
    if not contractions:
        return edges.toDF("node", "component")
    components = contractions.pop()
    for leaders in reversed(contractions):
        joined = skew_aware_join(leaders, components.toDF("leader", "_final"), "leader")
        components = joined.select("node", F.coalesce("_final", "leader"))
    return components.toDF("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("draw"),
            F.col(node_col).alias("node"),
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(priority("a"), priority("b")).alias("best"),
    )
    return endpoints.groupBy("node").agg(F.min("best").getField("node").alias("leader"))


def multi_source_bfs(
    origins: DataFrame, edges: DataFrame, plain_hops: int = MAX_BFS_HOPS
) -> DataFrame:
    """Run a breadth-first search from all ``origins (node)`` over materialized, directed ``edges (node, target)``.

    Returns ``(node, hops, origin)`` for each reachable node, breaking ties by the smallest origin. The search
    advances one hop per iteration. After ``plain_hops`` iterations it also follows shortcuts that double in length
    each time (path doubling), so it traverses a chain in a logarithmic number of iterations. A shortcut may not be
    a shortest path, so a node's distance can still decrease later; the search ends when no distance improves.
    """
    reached = origins.selectExpr(
        "node", "0 AS hops", "node AS origin", "true AS improved"
    )
    single_hops = _PathTable(edges, 1)
    shortcuts = _iter_shortcut_paths(edges)
    for iteration in itertools.count():
        candidates = [
            reached.withColumn("improved", F.lit(False)),
            single_hops.arrivals(reached.filter("improved")),
        ]
        if iteration >= plain_hops:
            candidates.append(next(shortcuts).arrivals(reached))
        best = (
            union_all(candidates)
            .groupBy("node")
            .agg(F.expr("min(struct(hops, origin, improved)) AS best"))
        )
        reached = checkpoint(best.select("node", "best.*"))
        if reached.filter("improved").isEmpty():
            return reached.drop("improved")


class _PathTable:
    """A materialized ``(node, target)`` table of equal-length paths."""

    def __init__(self, paths: DataFrame, length: int):
        self._paths = paths
        self._length = length
        self._hubs = find_hot_keys(paths, ["node"])

    def arrivals(self, reached: DataFrame) -> DataFrame:
        return salted_join(self._paths, reached, ["node"], self._hubs).selectExpr(
            "target AS node",
            f"hops + {self._length} AS hops",
            "origin",
            "true AS improved",
        )


def _iter_shortcut_paths(edges: DataFrame) -> Iterator[_PathTable]:
    """Yield tables of paths of length 2, 4, 8 and so on, extending only two paths per target to bound their size."""
    while True:
        paths = edges
        for exponent in range(1, _MAX_DOUBLINGS + 1):
            sampled = top_k(
                paths, ["target"], [F.xxhash64("node", "target"), "node"], 2, "_rank"
            ).select("node", "target")
            extended = skew_aware_join(
                sampled.toDF("via", "target"),
                sampled.toDF("node", "via"),
                "via",
                "inner",
            )
            paths = materialize(
                extended.filter("node != target").select("node", "target").distinct(),
                "shortcuts",
            )
            yield _PathTable(paths, 2**exponent)


def page_rank(
    nodes: DataFrame,
    propagate: Callable[[DataFrame], DataFrame],
    iterations: int,
    damping: float = 0.85,
) -> DataFrame:
    """Compute weighted PageRank and return ``(node, score)``, with scores that sum to 1.

    Args:
        nodes: a materialized ``(node, out_weight)`` table. The score of a dangling node (weight 0) is
            redistributed evenly across all nodes.
        propagate: takes ``(node, share)``, each node's contribution per unit of edge weight, and returns
            ``(node, amount)`` rows that sum to each node's incoming total. No explicit edge list is required.
    """
    num_nodes = max(nodes.count(), 1)
    scores = nodes.withColumn("score", F.lit(1 / num_nodes))
    for _ in range(iterations):
        shares = scores.filter("out_weight > 0").selectExpr(
            "node", "score / out_weight AS share"
        )
        dangling_mass = scores.selectExpr("sum(if(out_weight = 0, score, 0))").scalar()
        score = (
            damping * F.col("received")
            + (1 - damping + damping * dangling_mass) / num_nodes
        )
        scores = checkpoint(
            nodes.unionByName(propagate(shares), allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.expr("max(out_weight) AS out_weight"),
                F.expr("coalesce(sum(amount), 0) AS received"),
            )
            .select("node", "out_weight", score.alias("score"))
        )
    return scores.select("node", "score")

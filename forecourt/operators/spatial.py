"""Exact geospatial searches that remain efficient in dense areas.

Points are DataFrames of ``(id, latitude, longitude)``, indexed by a hierarchical grid of cubic cells. Each query point
is first joined to summaries of the surrounding cells: point count, bounding box and best member. Most cells are pruned
or resolved from the summary alone. Of the rest, dense cells are subdivided, and only sparse cells are compared point
by point. This avoids an all-pairs comparison in a dense city.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.geo import EARTH_RADIUS_KM, cartesian_km, great_circle_km
from forecourt.operators.frames import union_all
from forecourt.operators.graph import connected_components
from forecourt.operators.skew import skew_aware_join
from forecourt.workspace import materialize

CELL_CAPACITY = 32

_AXES = "xyz"
# Each level divides the cell side by four. At the deepest level, a 50 km search has 6 mm cells.
_LEVELS = 12
# Bounds are padded by 0.1 mm so that floating-point error never includes or excludes a point.
_TOLERANCE_KM = 1e-7


def find_best_within_radius(
    points_df: DataFrame,
    radius_km: float,
    rank_col: str,
    by: Sequence[str] = (),
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Count each point's neighbours within the radius and ``by`` group, and find the one with the lowest ``rank_col``.

    Returns ``(*by, id, neighbours, best_id, best_rank, distance_km)`` for points with at least one neighbour. Ties
    are broken by lowest id.
    """
    grid = _HierarchicalGrid(radius_km, by, capacity)
    located_df = grid.locate(points_df)
    is_not_self = F.col("best.id") != F.col("id")

    def classify_cells(cells_df: DataFrame) -> DataFrame:
        # A cell entirely within the radius is resolved from its summary, unless its best member is the query point.
        neighbour_count = F.col("members") - F.col("is_own_cell").cast("int")
        return cells_df.withColumns(
            {
                "open": ~((F.col("far") <= grid.reach) & is_not_self),
                "members": neighbour_count,
            }
        )

    targets_df = located_df.withColumn(
        "best", F.struct(rank_col, "id", "latitude", "longitude")
    )
    matches_df = grid.search(located_df, targets_df, classify_cells).filter(is_not_self)
    totals_df = matches_df.groupBy(*by, "id").agg(
        F.sum("members").alias("neighbours"),
        F.min(F.struct(f"best.{rank_col}", "best.id", "distance_km")).alias("best"),
    )
    return totals_df.selectExpr(
        *by,
        "id",
        "neighbours",
        "best.id AS best_id",
        f"best.{rank_col} AS best_rank",
        "best.distance_km",
    )


def find_nearest_within_radius(
    points_df: DataFrame,
    targets_df: DataFrame,
    radius_km: float,
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Return ``(id, nearest_id, distance_km)`` for points with a target in range. Ties are broken by lowest id."""
    grid = _HierarchicalGrid(radius_km, (), capacity)

    def classify_cells(cells_df: DataFrame) -> DataFrame:
        # A chord is never longer than its arc, so cells whose bounding box is farther than a known target are pruned.
        min_known_distance = F.min("distance_km").over(Window.partitionBy("id"))
        return (
            cells_df.withColumn("_limit", min_known_distance)
            .filter("near <= _limit")
            .withColumn("open", F.col("divisible"))
        )

    located_targets_df = grid.locate(targets_df).withColumn(
        "best", F.struct("id", "latitude", "longitude")
    )
    matches_df = grid.search(grid.locate(points_df), located_targets_df, classify_cells)
    nearest_df = matches_df.groupBy("id").agg(
        F.min(F.struct("distance_km", "best.id")).alias("closest")
    )
    return nearest_df.selectExpr(
        "id", "closest.id AS nearest_id", "closest.distance_km"
    )


def single_linkage_clusters(
    points_df: DataFrame, radius_km: float, capacity: int = CELL_CAPACITY
) -> DataFrame:
    """Add a ``cluster`` label shared by points that are transitively connected by distances within the radius.

    A level-1 cell is narrower than the radius, so its points form an initial cluster (``patch``) without comparison.
    One pair within the radius is enough to merge two such clusters, so the search stops at the first match.
    """
    grid = _HierarchicalGrid(radius_km, (), capacity)
    located_df = grid.locate(points_df).withColumn("patch", grid.cell(1))

    def classify_cells(cells_df: DataFrame) -> DataFrame:
        is_within_radius = F.col("distance_km") <= radius_km
        is_linked = F.max(is_within_radius).over(Window.partitionBy("id", "best.patch"))
        return (
            cells_df.filter("id.patch < best.patch")
            .withColumn("open", ~is_linked)
            .filter(F.col("open") | is_within_radius)
        )

    query_points_df = located_df.withColumn("id", F.struct("patch", "id"))
    targets_df = located_df.withColumn(
        "best", F.struct("patch", "latitude", "longitude")
    )
    edges_df = grid.search(query_points_df, targets_df, classify_cells).selectExpr(
        "id.patch AS a", "best.patch AS b"
    )
    joined_df = skew_aware_join(
        located_df, connected_components(edges_df).toDF("patch", "cluster"), "patch"
    )
    return joined_df.select(
        *points_df.columns, F.coalesce("cluster", "patch").alias("cluster")
    )


class _HierarchicalGrid:
    """A multi-level spatial grid for one search radius. A level-0 cell is as wide as the search sphere."""

    def __init__(self, radius_km: float, by: Sequence[str], capacity: int):
        if not 0 < radius_km < math.pi * EARTH_RADIUS_KM:
            raise ValueError(
                "The radius must be positive and less than half the way around the Earth"
            )
        self.radius_km = radius_km
        self.by = list(by)
        self.capacity = capacity
        self.reach = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
        self._side = 2 * (self.reach + _TOLERANCE_KM)

    def locate(self, points_df: DataFrame) -> DataFrame:
        return points_df.withColumns(cartesian_km("latitude", "longitude"))

    def cell(self, level: int) -> Column:
        # Multiplying by a power of two is exact, so cells of different levels nest exactly.
        index_exprs = (
            f"floor({axis} / {self._side!r}D * {4**level}) AS {axis}" for axis in _AXES
        )
        return F.expr(f"struct({', '.join(index_exprs)})")

    def search(
        self,
        points_df: DataFrame,
        targets_df: DataFrame,
        classify_cells: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return ``(*by, id, members, best, distance_km)`` for each cell or individual target matching a query point.

        Args:
            targets_df: output of :meth:`locate` with a ``best`` struct that includes the coordinates. Each cell is
                represented by its minimum ``best``.
            classify_cells: takes the output of :meth:`_meet`, prunes cells that cannot match and sets ``open`` where
                the cell summary is not sufficient.
        """
        point_cols = [*self.by, "id", "latitude", "longitude", *_AXES]
        result_cols = [*self.by, "id", "members", "best", "distance_km"]
        probes_df = self._first_probes(points_df.select(*point_cols))
        candidates_df, result_dfs = targets_df, []
        for level in range(1, _LEVELS + 1):
            should_split = F.expr(
                f"open AND divisible AND members > {self.capacity} AND {level < _LEVELS}"
            ).alias("split")
            classified_df = classify_cells(self._meet(probes_df, candidates_df, level))
            cells_df = materialize(
                classified_df.select(
                    *point_cols,
                    "cell",
                    "members",
                    "best",
                    "distance_km",
                    "open",
                    should_split,
                ),
                "cells",
            )
            leaf_cells_df = cells_df.filter("open AND NOT split").select(
                *point_cols, "cell"
            )
            result_dfs += [
                cells_df.filter("NOT open").select(*result_cols),
                self._compare(leaf_cells_df, targets_df, level).select(*result_cols),
            ]

            probes_df = cells_df.filter("split").select(
                *point_cols, F.col("cell").alias("parent")
            )
            if probes_df.isEmpty():
                break
            dense_cells_df = probes_df.select(*self.by, "parent").distinct()
            indexed_targets_df = targets_df.withColumn("parent", self.cell(level))
            candidates_df = skew_aware_join(
                indexed_targets_df, dense_cells_df, dense_cells_df.columns, "left_semi"
            )
        return union_all(result_dfs).filter(F.col("distance_km") <= self.radius_km)

    def _first_probes(self, points_df: DataFrame) -> DataFrame:
        """Pair each point with the eight level-0 cells that its search sphere can intersect."""
        index_exprs = (
            f"floor({axis} / {self._side!r}D - 0.5D) + getbit(corner, {bit}) AS {axis}"
            for bit, axis in enumerate(_AXES)
        )
        corners_df = points_df.selectExpr("*", "explode(sequence(0, 7)) AS corner")
        return corners_df.withColumn(
            "parent", F.expr(f"struct({', '.join(index_exprs)})")
        ).drop("corner")

    def _meet(
        self, probes_df: DataFrame, targets_df: DataFrame, level: int
    ) -> DataFrame:
        """Join each point to the summaries of the child cells of its ``parent`` that may contain a target in range.

        A summary has the target count (``members``), the ``best`` target and the ``distance_km`` to it, the minimum
        and maximum Euclidean distance to the bounding box (``near``, ``far``), whether the targets have more than
        one location (``divisible``), and whether the cell contains the query point (``is_own_cell``).
        """
        bbox_aggs = [
            F.expr(f"{agg_name}({axis}) AS {agg_name}_{axis}")
            for axis in _AXES
            for agg_name in ("min", "max")
        ]
        is_divisible = F.expr(
            "min(latitude) < max(latitude) OR min(longitude) < max(longitude)"
        ).alias("divisible")
        grouped_by_cell = targets_df.groupBy(
            *self.by,
            self.cell(level - 1).alias("parent"),
            self.cell(level).alias("cell"),
        )
        summaries_df = grouped_by_cell.agg(
            F.count("*").alias("members"),
            F.min("best").alias("best"),
            is_divisible,
            *bbox_aggs,
        )
        return (
            skew_aware_join(probes_df, summaries_df, [*self.by, "parent"], "inner")
            .withColumns(_bounding_box_distances())
            .filter(F.col("near") <= self.reach)
            .withColumns(
                {
                    "distance_km": _distance_to_best(),
                    "is_own_cell": F.col("cell") == self.cell(level),
                }
            )
        )

    def _compare(
        self, leaf_cells_df: DataFrame, targets_df: DataFrame, level: int
    ) -> DataFrame:
        """Join each point to every target in its candidate ``cell`` and compute the distance."""
        indexed_targets_df = targets_df.select(
            *self.by, self.cell(level).alias("cell"), "best", F.lit(1).alias("members")
        )
        return skew_aware_join(
            leaf_cells_df, indexed_targets_df, [*self.by, "cell"], "inner"
        ).withColumn("distance_km", _distance_to_best())


def _distance_to_best() -> Column:
    return great_circle_km(
        *map(F.col, ["latitude", "longitude", "best.latitude", "best.longitude"])
    )


def _bounding_box_distances() -> dict[str, Column]:
    """Return the minimum and maximum Euclidean distance from a point to a cell's bounding box."""
    min_squared_sql = " + ".join(
        f"pow(greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0), 2)"
        for axis in _AXES
    )
    max_squared_sql = " + ".join(
        f"pow(greatest({axis} - min_{axis}, max_{axis} - {axis}), 2)" for axis in _AXES
    )
    return {
        "near": F.sqrt(F.expr(min_squared_sql)) - _TOLERANCE_KM,
        "far": F.sqrt(F.expr(max_squared_sql)) + _TOLERANCE_KM,
    }

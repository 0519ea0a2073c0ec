"""Decision tree regression of points on salary, grown breadth-first for all groups at once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from slatewright.models.levels import WindowedGroups

MAX_DEPTH = 4

# Splits are tied if their strengths differ by less than this fraction of the node's sum of absolute points.
# This bounds the floating-point error between two splits that are equal in decimal arithmetic.
_ROUNDING_TOLERANCE = 4e-15

# Square root of the reduction in squared error from splitting a node just below a price level.
_SPLIT_STRENGTH_SQL = """
    abs(left_points / left_n - (node_points - left_points) / (node_n - left_n))
    * sqrt(left_n / node_n * (node_n - left_n))"""


def with_tree_predictions(
    levels: DataFrame, groups: WindowedGroups, depth: int = MAX_DEPTH
) -> DataFrame:
    """Add ``decision_tree``: the mean points of the leaf that contains each price level.

    Every midpoint between adjacent salaries is a candidate threshold, without binning. The split that most reduces
    squared error is chosen, with ties broken by the lowest threshold. A salary equal to the threshold goes left.
    """
    node_groups = groups.split_by("node")
    tree = levels.selectExpr("*", "0L AS node")
    for _ in range(depth):
        tree = node_groups.with_cheaper(
            tree,
            left_n=("sum", "n"),
            left_points=("sum", "points"),
            neighbour=("max", "if(n > 0, salary, NULL)"),
        )
        tree = node_groups.with_totals(
            tree,
            node_n="sum(n)",
            node_points="sum(points)",
            magnitude="sum(abs(points))",
        )
        tree = tree.selectExpr(
            "*", f"if(n > 0 AND left_n > 0, {_SPLIT_STRENGTH_SQL}, NULL) AS strength"
        )
        tree = node_groups.with_totals(
            tree, winning=f"max(strength - magnitude * {_ROUNDING_TOLERANCE})"
        )
        tree = node_groups.with_totals(
            tree,
            midpoint="min(if(strength >= winning, neighbour / 2 + salary / 2, NULL))",
        )
        tree = tree.selectExpr(
            *levels.columns, "2 * node + if(salary > midpoint, 1, 0) AS node"
        )
    leaves = node_groups.with_totals(tree, node_n="sum(n)", node_points="sum(points)")
    return leaves.selectExpr(
        *levels.columns, "try_divide(node_points, node_n) AS decision_tree"
    )

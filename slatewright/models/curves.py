"""Linear and quadratic least-squares regression of points on salary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.models.levels import WindowedGroups


def fit_lines(
    df: DataFrame, keys: Sequence[str], label: str = "avg_points"
) -> DataFrame:
    """Fit each group's ``slope`` and ``intercept`` in one aggregation. The slope is 0 if all salaries are equal."""
    slope = F.when(
        F.min("salary") < F.max("salary"), F.regr_slope(label, "salary")
    ).otherwise(0.0)
    return df.groupBy(*keys).agg(
        slope.alias("slope"),
        (F.avg(label) - slope * F.avg("salary")).alias("intercept"),
    )


def with_curves(levels: DataFrame, groups: WindowedGroups) -> DataFrame:
    """Add the ``linear`` and ``polynomial`` (quadratic) predictions for each price level.

    Both are projections onto orthogonal polynomials of the centred salary, ``z`` and ``q``, which avoids solving an
    ill-conditioned system. A term is omitted if the group has too few distinct salaries to estimate it.
    """
    centred = groups.with_totals(
        levels,
        rows="sum(n)",
        salaries="count_if(n > 0)",
        sum_salary="sum(n * salary)",
        sum_points="sum(points)",
        scale="max(abs(salary))",
    ).selectExpr(
        "*",
        "try_divide(sum_points, rows) AS mean",
        "if(salaries > 1, (salary - sum_salary / rows) / scale, 0) AS z",
    )
    linear_fit = groups.with_totals(
        centred,
        zz="sum(n * z * z)",
        zzz="sum(n * z * z * z)",
        zy="sum(z * (points - n * mean))",
    ).selectExpr(
        "*",
        "mean + coalesce(try_divide(zy, zz) * z, 0) AS linear",
        "if(salaries > 2, z * z - try_divide(zzz, zz) * z - zz / rows, 0) AS q",
    )
    return groups.with_totals(
        linear_fit, qq="sum(n * q * q)", qy="sum(q * (points - n * linear))"
    ).selectExpr(
        *levels.columns,
        "linear",
        "linear + coalesce(try_divide(qy, qq) * q, 0) AS polynomial",
    )

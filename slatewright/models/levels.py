"""Price levels, the training data for the salary models, and two strategies for aggregating groups of them.

Salary is the only feature, so rows with the same salary are pre-aggregated into one level (``salary``, row count
``n``, total ``points``). This uses map-side partial aggregation, and the result scales with a slate's distinct
salaries rather than its row count. A level with ``n`` = 0 gets a prediction but does not contribute to training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.operators.skew import (
    join_lookup,
    magnitude_bucket_sql,
    with_running_aggregates,
)
from slatewright.session import materialize


def aggregate_price_levels(players: DataFrame, keys: Sequence[str]) -> DataFrame:
    return players.groupBy(*keys, "salary").agg(
        F.count("*").alias("n"), F.sum("avg_points").alias("points")
    )


@dataclass(frozen=True)
class WindowedGroups:
    """Aggregates groups of levels that each fit in one task, using window functions that share a single shuffle."""

    keys: tuple[str, ...]

    def split_by(self, column: str) -> WindowedGroups:
        return replace(self, keys=(*self.keys, column))

    def with_totals(self, levels: DataFrame, **aggregates: str) -> DataFrame:
        """Add SQL aggregates computed over each level's entire group."""
        # Ordering by salary makes the summation order deterministic and shares a Window operator with ``with_cheaper``.
        frame = (
            "ORDER BY salary ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        window = f"OVER (PARTITION BY {', '.join(self.keys)} {frame})"
        return levels.selectExpr(
            "*",
            *(
                f"{aggregate} {window} AS {name}"
                for name, aggregate in aggregates.items()
            ),
        )

    def with_cheaper(
        self, levels: DataFrame, **aggregates: tuple[str, str]
    ) -> DataFrame:
        """Add aggregates over the group's lower-salary levels, specified as for ``with_running_aggregates``."""
        return with_running_aggregates(levels, self.keys, "salary", aggregates)


class DistributedGroups(WindowedGroups):
    """Handles groups with too many levels for one task by aggregating in parallel and joining back at each step."""

    def with_totals(self, levels: DataFrame, **aggregates: str) -> DataFrame:
        levels = materialize(levels)
        totals = levels.groupBy(*self.keys).agg(
            *(F.expr(aggregate).alias(name) for name, aggregate in aggregates.items())
        )
        return join_lookup(levels, totals, self.keys)

    def with_cheaper(
        self, levels: DataFrame, **aggregates: tuple[str, str]
    ) -> DataFrame:
        return with_running_aggregates(
            materialize(levels),
            self.keys,
            "salary",
            aggregates,
            magnitude_bucket_sql("salary"),
        )

"""A random forest of points on salary.

With one feature and no depth limit, a tree predicts the mean of its sample at the nearest sampled salary. A tree is
therefore just two sums per salary.

A tree's sample is an ordinary bootstrap: as many uniform draws as the group has rows. To let any task make its part of
them, the rows are sorted and cut into *strips*. Binomial splits say how many draws fall into a strip, and the strip's
own generator places them. The draws depend on the seed and the group's rows, and not on how the work is divided.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.operators.skew import (
    join_lookup,
    magnitude_bucket_sql,
    apply_per_group,
    with_running_aggregates,
)
from slatewright.session import materialize

_CHUNK_ROWS = 4_096


@dataclass(frozen=True)
class Forest:
    """``trees`` bootstrapped trees. A group of over ``block_rows`` is shared among many tasks, with the same result."""

    trees: int = 100
    seed: int = 42
    block_rows: int = 40_000

    def fit(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """One forest per group, as its prediction ``random_forest`` at each of the group's salaries."""
        rows = rows.select(*keys, "salary", "avg_points")
        # With its true size known, this list is joined without shuffling the rows.
        large = materialize(
            rows.groupBy(*keys).count().filter(F.col("count") > self.block_rows)
        )
        if large.isEmpty():
            return self._fit_whole(rows, keys)
        whole = self._fit_whole(join_lookup(rows, large, keys, "left_anti"), keys)
        return whole.unionByName(
            self.fit_in_blocks(join_lookup(rows, large, keys, "left_semi"), keys)
        )

    def fit_in_blocks(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Like ``fit``, for groups of any size: a task holds only a strip, or sorts only a band of salaries."""
        resample = partial(_bootstrap_chunk, self.trees, self.seed)

        def draw(salary, avg_points, copies, strip, n_rows):
            order = np.lexsort((avg_points, salary))
            order = order.repeat(copies[order])
            salaries, drawn, points = resample(
                salary[order], avg_points[order], strip[0], n_rows[0]
            )
            tree = np.arange(len(drawn)).repeat(len(salaries))
            return {
                "tree": tree,
                "salary": np.tile(salaries, len(drawn)),
                "n": drawn.ravel(),
                "points": points.ravel(),
            }

        band = magnitude_bucket_sql("salary")
        cells = materialize(
            rows.groupBy(*keys, "salary", "avg_points").agg(F.count("*").alias("n"))
        )
        extremes = [
            F.min("avg_points").alias("lowest"),
            F.max("avg_points").alias("highest"),
        ]
        groups = cells.groupBy(*keys).agg(F.sum("n").alias("n_rows"), *extremes)
        strips = (
            with_running_aggregates(
                cells, keys, "salary, avg_points", {"first": ("sum", "n")}, band
            )
            .fillna({"first": 0})
            .selectExpr(
                "*",
                f"explode(sequence(first DIV {_CHUNK_ROWS}, (first + n - 1) DIV {_CHUNK_ROWS})) AS strip",
            )
            .selectExpr("*", f"strip * {_CHUNK_ROWS} AS start")
            .selectExpr(
                "*",
                f"least(first + n, start + {_CHUNK_ROWS}) - greatest(first, start) AS copies",
            )
        )
        samples = apply_per_group(
            join_lookup(strips, groups, keys),
            [*keys, "strip"],
            ["salary", "avg_points", "copies", "strip", "n_rows"],
            draw,
            "tree bigint, salary double, n bigint, points double",
        )

        tree = [*keys, "tree"]
        drawn = "if(mean IS NULL, NULL, struct(salary, mean))"
        mean = F.try_divide(F.sum("points"), F.sum("n")).alias("mean")
        leaves = materialize(samples.groupBy(*tree, "salary").agg(mean))
        leaves = with_running_aggregates(
            leaves, tree, "salary", {"below": ("max", drawn)}, band
        )
        leaves = with_running_aggregates(
            leaves, tree, "salary DESC", {"above": ("min", drawn)}, f"-{band}"
        )
        nearest = "if(above IS NULL OR salary <= below.salary / 2 + above.salary / 2, below.mean, above.mean)"
        means = leaves.groupBy(*keys, "salary").agg(
            F.expr(f"avg(coalesce(mean, {nearest}))").alias("mean")
        )
        in_range = F.least(F.greatest("mean", "lowest"), "highest")
        return join_lookup(means, groups, keys).select(
            *keys, "salary", in_range.alias("random_forest")
        )

    def _fit_whole(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        resample = partial(_bootstrap_chunk, self.trees, self.seed)

        def fit(salary, avg_points):
            strips = np.split(
                np.lexsort((avg_points, salary)),
                range(_CHUNK_ROWS, len(salary), _CHUNK_ROWS),
            )
            samples = [
                resample(salary[own], avg_points[own], strip, len(salary))
                for strip, own in enumerate(strips)
            ]
            salaries, drawn, points = _sum_by_salary(
                *(np.hstack(parts) for parts in zip(*samples))
            )
            predictions = _predict_trees(salaries, drawn, points).mean(axis=0)
            return {
                "salary": salaries,
                "random_forest": predictions.clip(avg_points.min(), avg_points.max()),
            }

        return apply_per_group(
            rows,
            keys,
            ["salary", "avg_points"],
            fit,
            "salary double, random_forest double",
        )


def _bootstrap_chunk(
    trees: int,
    seed: int,
    salary: np.ndarray,
    points: np.ndarray,
    strip: int,
    n_rows: int,
):
    """A strip's distinct salaries, and per tree and salary the number and summed points of the rows drawn."""
    low = 0
    high = -(-n_rows // _CHUNK_ROWS)
    draws = np.full(trees, n_rows)
    while high - low > 1:
        middle = (low + high) // 2
        share = (middle - low) / (min(high, n_rows / _CHUNK_ROWS) - low)
        lower = np.random.default_rng([seed, low, high]).binomial(draws, share)
        low, high, draws = (
            (low, middle, lower) if strip < middle else (middle, high, draws - lower)
        )
    size = len(salary)
    picks = np.random.default_rng([seed, low, high]).integers(size, size=draws.sum())
    picks += size * np.arange(trees).repeat(draws)
    drawn = np.bincount(picks, minlength=trees * size).reshape(trees, size)
    return _sum_by_salary(salary, drawn, drawn * points)


def _sum_by_salary(salary: np.ndarray, drawn: np.ndarray, points: np.ndarray):
    salaries, starts = np.unique(salary, return_index=True)
    return (
        salaries,
        np.add.reduceat(drawn, starts, axis=1),
        np.add.reduceat(points, starts, axis=1),
    )


def _predict_trees(salaries, drawn, points):
    """Per tree and salary, the sample's mean at the nearest salary that was drawn, the lower of two as near."""
    places = np.arange(len(salaries))
    last = len(salaries) - 1
    below = np.maximum.accumulate(np.where(drawn > 0, places, -1), axis=1)
    above = np.minimum.accumulate(
        np.where(drawn > 0, places, last + 1)[:, ::-1], axis=1
    )[:, ::-1]
    below, above = np.where(below < 0, above, below), np.where(
        above > last, below, above
    )
    leaf = np.where(salaries <= salaries[below] / 2 + salaries[above] / 2, below, above)
    return np.take_along_axis(points / np.maximum(drawn, 1), leaf, axis=1)

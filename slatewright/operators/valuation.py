"""Player valuation metrics relative to position, salary and the overall player pool."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewright.functions.numbers import finite_or_null, safe_divide
from slatewright.models.salary import with_linear_fit
from slatewright.operators.cleaning import is_available, with_match_key
from slatewright.operators.skew import join_lookup, top_n_per_key
from slatewright.rules import CLASSIC, RosterRules

PERCENTILES = (10, 25, 50, 75, 90, 99)


def replacement_levels(usable_df: DataFrame) -> DataFrame:
    """Compute ``replacement_level`` per slate and position as the unweighted mean points, including zero scorers."""
    return usable_df.groupBy("slate_id", "position").agg(
        F.avg("avg_points").alias("replacement_level")
    )


def position_summary(usable_df: DataFrame) -> DataFrame:
    """Return the player count, replacement level and rank by player count for each slate and position."""
    summary = (
        usable_df.filter(F.col("position").isNotNull())
        .groupBy("slate_id", "position")
        .agg(
            F.count("*").alias("n_players"),
            F.avg("avg_points").alias("replacement_level"),
        )
    )
    rank_window = Window.partitionBy("slate_id").orderBy(
        F.desc("n_players"), "position"
    )
    return summary.withColumn("count_rank", F.row_number().over(rank_window))


def with_vorp(usable_df: DataFrame) -> DataFrame:
    """Add ``replacement_level`` and ``vorp`` (value over replacement player); both are null if position is null."""
    joined_df = join_lookup(
        usable_df, replacement_levels(usable_df), ["slate_id", "position"], "left"
    )
    return joined_df.withColumn(
        "vorp", F.col("avg_points") - F.col("replacement_level")
    )


def with_value_ratios(usable_df: DataFrame) -> DataFrame:
    """Add ``points_per_1000`` (points per 1,000 of salary) and ``salary_per_point``, null where undefined."""
    salary = F.col("salary")
    points = F.col("avg_points")
    return usable_df.withColumns(
        {
            "points_per_1000": finite_or_null(1000 * F.try_divide(points, salary)),
            "salary_per_point": safe_divide(salary, points),
        }
    )


def top_undervalued_players(
    usable_df: DataFrame, n: int = 5, rules: RosterRules = CLASSIC
) -> DataFrame:
    """Return the top ``n`` players per slate and roster position by residual from the slate's points-on-salary fit."""
    residuals = (
        with_linear_fit(usable_df)
        .filter(F.col("position").isin(rules.positions))
        .withColumn("surplus", F.col("avg_points") - F.col("linear"))
    )
    return top_n_per_key(
        residuals,
        ["slate_id", "position"],
        [F.round("surplus", 6).desc(), "row_ord"],
        n,
        "value_rank",
    )


def position_quantiles(
    usable_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate salary and points percentiles per position across all slates, with a rank error of at most 0.05%."""

    def approx_percentiles(column: str) -> Column:
        return F.percentile_approx(
            column, [percentile / 100 for percentile in percentiles], 2_000
        ).alias(column)

    quantiles = (
        usable_df.filter(F.col("position").isNotNull())
        .groupBy("position")
        .agg(
            F.count("*").alias("n_players"),
            approx_percentiles("salary"),
            approx_percentiles("avg_points"),
        )
        .withColumn("percentile", F.lit(list(percentiles)))
    )
    exploded_df = quantiles.select(
        "position",
        "n_players",
        F.inline(F.arrays_zip("percentile", "salary", "avg_points")),
    )
    return exploded_df.select(
        "position", "percentile", "n_players", "salary", "avg_points"
    )


def approx_distinct_count(*cols: Column | str) -> Column:
    """Return a HyperLogLog aggregate that estimates the distinct count of ``cols``, with a standard error under 1%."""
    sketch = F.hll_sketch_agg(F.xxhash64(*cols), 14)
    return F.least(F.hll_sketch_estimate(sketch), F.count("*"))


def count_distinct_players(players: DataFrame) -> DataFrame:
    """Count available rows and estimate distinct players (by name and team) for each position."""
    available_df = players.filter(
        is_available() & F.col("position").isNotNull()
    ).select("position", "name", "team")
    return (
        with_match_key(available_df)
        .filter(F.col("normalized_name") != "")
        .groupBy("position")
        .agg(
            F.count("*").alias("n_rows"),
            approx_distinct_count("normalized_name", "team").alias("n_players"),
        )
    )

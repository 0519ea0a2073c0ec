"""Clean raw slate player lists for scoring and lineup selection.

A row is *available* unless its game is in progress, and *usable* if it also has numeric salary and points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewright.functions.names import normalize_name
from slatewright.functions.numbers import exact_sum, is_number, to_number, remove_commas
from slatewright.operators.skew import (
    join_lookup,
    split_hot_keys,
    top_n_per_key,
    with_rank,
)
from slatewright.rules import CLASSIC, RosterRules, lookup_by_slot
from slatewright.sources.tables import require_columns

REQUIRED_COLUMNS = [
    "slate_id",
    "row_ord",
    "name",
    "salary_raw",
    "avg_points_raw",
    "game_info",
]
# The source site writes this marker to game_info once a game has started.
IN_PROGRESS_MARKER = "In Progress"


def is_available() -> Column:
    return F.col("game_info").isNull() | ~F.col("game_info").contains(
        IN_PROGRESS_MARKER
    )


def has_salary() -> Column:
    return is_number(remove_commas(F.col("salary_raw")))


def has_points() -> Column:
    """Check that points are numeric. Commas are not stripped because '12,5' could mean 12.5 or 125."""
    return is_number(F.col("avg_points_raw"))


def is_usable() -> Column:
    return is_available() & has_salary() & has_points()


def usable_players(players: DataFrame) -> DataFrame:
    """Return usable rows, replacing the raw string columns with numeric ``salary`` and ``avg_points``."""
    require_columns(players, REQUIRED_COLUMNS, "The player list")
    numeric_cols = {
        "salary": remove_commas(F.col("salary_raw")).try_cast("double"),
        "avg_points": F.col("avg_points_raw").try_cast("double"),
    }
    return (
        players.filter(is_usable())
        .withColumns(numeric_cols)
        .drop("salary_raw", "avg_points_raw")
    )


def available_players(players: DataFrame) -> DataFrame:
    """Return available rows with ``salary`` and ``avg_points`` parsed as numbers; invalid values become null."""
    require_columns(players, REQUIRED_COLUMNS, "The player list")
    salary = remove_commas(F.col("salary_raw"))
    points = F.col("avg_points_raw")
    numeric_cols = {"salary": to_number(salary), "avg_points": to_number(points)}
    return (
        players.filter(is_available())
        .withColumns(numeric_cols)
        .drop("salary_raw", "avg_points_raw")
    )


def with_match_key(players: DataFrame) -> DataFrame:
    """Add ``normalized_name``, the join key for name matching."""
    return players.withColumn("normalized_name", normalize_name(F.col("name")))


def with_name_counts(players: DataFrame) -> DataFrame:
    """Add ``normalized_name`` and ``n_namesakes``, the number of slate rows with that name (0 if it is null)."""
    keys = ["slate_id", "normalized_name"]
    regular_df, hot_df = map(with_match_key, split_hot_keys(players, "slate_id"))
    counts = hot_df.groupBy(keys).agg(F.count("*").alias("n_namesakes"))
    return regular_df.withColumn(
        "n_namesakes", F.count("normalized_name").over(Window.partitionBy(keys))
    ).unionByName(join_lookup(hot_df, counts, keys, "left").fillna({"n_namesakes": 0}))


def summarize_readiness(players: DataFrame, rules: RosterRules = CLASSIC) -> DataFrame:
    """Report each slate's row counts per cleaning step and whether it supports a model fit and a valid lineup."""
    min_costs = compute_min_roster_costs(usable_players(players), rules)
    counts = players.groupBy("slate_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_available()).alias("n_available"),
        F.count_if(is_available() & ~has_salary().eqNullSafe(True)).alias(
            "n_bad_salary"
        ),
        F.count_if(is_available() & ~has_points().eqNullSafe(True)).alias(
            "n_bad_points"
        ),
        F.count_if(is_usable()).alias("n_usable"),
    )
    counts = counts.withColumn("can_fit", F.col("n_usable") > 0)
    return counts.join(min_costs, "slate_id", "left").fillna({"can_field": False})


def compute_min_roster_costs(
    usable_df: DataFrame, rules: RosterRules = CLASSIC
) -> DataFrame:
    """Compute each slate's minimum lineup cost and whether it is within the salary cap.

    Each position's minimum is filled with its cheapest players, and FLEX with the cheapest eligible players left.
    Slates that cannot fill every roster slot are omitted.
    """
    cheapest_players = top_n_per_key(
        with_slot(usable_df, rules),
        ["slate_id", "slot"],
        ["salary"],
        max(slot.most for slot in rules.slots),
        "place",
    )
    is_required = F.col("place") <= lookup_by_slot([slot.least for slot in rules.slots])
    candidate_salaries = (
        cheapest_players.filter(
            F.col("place") <= lookup_by_slot([slot.most for slot in rules.slots])
        )
        .groupBy("slate_id")
        .agg(
            F.sort_array(F.collect_list(F.when(is_required, F.col("salary")))).alias(
                "required"
            ),
            F.sort_array(F.collect_list(F.when(~is_required, F.col("salary")))).alias(
                "optional"
            ),
        )
    )
    roster_salaries = F.concat("required", F.slice("optional", 1, rules.flex_places))
    return candidate_salaries.filter(
        F.array_size(roster_salaries) == rules.size
    ).select(
        "slate_id",
        exact_sum(roster_salaries).alias("cheapest_roster"),
        rules.within_cap(roster_salaries).alias("can_field"),
    )


def with_slot(players: DataFrame, rules: RosterRules = CLASSIC) -> DataFrame:
    """Filter to roster-eligible positions and add the position code as ``slot``."""
    position = F.col("position")
    return players.filter(position.isin(rules.positions)).withColumn(
        "slot", rules.slot_code(position)
    )


def eligible_slots(usable_df: DataFrame, rules: RosterRules = CLASSIC) -> DataFrame:
    """Return one row per player and eligible roster slot, ranked by points within each slate and slot."""
    position = F.col("position")
    slots = F.when(
        position.isin(rules.flex_positions), F.array(position, F.lit("FLEX"))
    ).otherwise(F.array(position))
    candidates = usable_df.filter(position.isin(rules.positions)).select(
        "slate_id",
        "row_ord",
        F.explode(slots).alias("slot"),
        "position",
        "salary",
        "avg_points",
    )
    return with_rank(candidates, ["slate_id", "slot"], "avg_points", "slot_rank")

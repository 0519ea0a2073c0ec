"""Evaluate lineup selection strategies by comparing objectives and backtesting forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slatewright.lineups.goal import Goal, sum_member_field
from slatewright.lineups.selection import prepare_candidates, best_lineups, search_pools
from slatewright.lineups.shortlist import (
    Pools,
    keep_top_per_salary,
    get_slot_depths,
    drop_dominated,
)
from slatewright.models.salary import EXACT_MODELS, fit_slates
from slatewright.operators.history import with_recent_form
from slatewright.operators.skew import join_lookup, top_n_per_key
from slatewright.operators.valuation import replacement_levels
from slatewright.rules import CLASSIC, RosterRules
from slatewright.session import materialize


def best_by_objective(players: DataFrame, rules: RosterRules = CLASSIC) -> DataFrame:
    """Return each slate's best lineup under 'standard', 'vorp' and the three exact models.

    Compare ``total_avg_points`` with ``best_avg_points`` to see how many average points an objective gives up.
    """
    players = materialize(
        players.select("slate_id", "row_ord", "position", "salary", "avg_points")
    )
    keys = ["slate_id", "objective"]
    depths = get_slot_depths(rules, 1)
    candidates = prepare_candidates(
        players, keep=["slate_id", "position", "avg_points"], rules=rules
    )
    # Safe to prune first: for a given position and salary, no objective prefers a player with fewer average points.
    scored = keep_top_per_salary(candidates, ["slate_id"], depths)
    scored = join_lookup(
        scored, fit_slates(players, EXACT_MODELS), ["slate_id", "salary"]
    )
    scored = join_lookup(
        scored, replacement_levels(players), ["slate_id", "position"]
    ).withColumns(
        {
            "standard": F.col("avg_points"),
            "vorp": F.col("avg_points") - F.col("replacement_level"),
        }
    )
    pools = scored.unpivot(
        ["slate_id", "member_id", "slot", "salary", "avg_points"],
        ["standard", "vorp", *EXACT_MODELS],
        "objective",
        "score",
    )
    standard_points = F.when(F.col("objective") == "standard", F.col("total_points"))
    goal = Goal(rules.shapes(), rules.salary_cap, 1)
    return search_pools(
        Pools.of(drop_dominated(pools, keys, depths), keys), goal
    ).withColumns(
        {
            "total_avg_points": sum_member_field("avg_points"),
            "best_avg_points": F.max(standard_points).over(
                Window.partitionBy("slate_id")
            ),
        }
    )


def backtest(
    results: DataFrame, games: DataFrame, rules: RosterRules = CLASSIC
) -> DataFrame:
    """Backtest lineup selection on each league's past weeks, using the current results.

    ``expected_points`` and ``actual_points`` are the forecast and actual totals of the lineup with the best recent
    form; ``hindsight_points`` is the highest actual total of any lineup. Null form and points are treated as 0.
    """
    week_keys = ["league_id", "season", "week"]
    priced_results = with_recent_form(results).filter(F.col("salary").isNotNull())
    league_results = join_lookup(
        priced_results, games.select("game_id", "league_id"), ["game_id"]
    )
    players = materialize(
        top_n_per_key(league_results, [*week_keys, "player_id"], ["game_id"], 1)
        .select(*week_keys, "player_id", "position", "salary", "form_points", "points")
        .fillna({"form_points": 0.0, "points": 0.0})
    )
    scenarios = players.withColumn(
        "in_hindsight", F.explode(F.lit([False, True]))
    ).withColumn(
        "value",
        F.when(F.col("in_hindsight"), F.col("points")).otherwise(F.col("form_points")),
    )
    keys = [*week_keys, "in_hindsight"]
    lineups = best_lineups(
        prepare_candidates(scenarios, "value", [*keys, "points"], "player_id", rules),
        keys,
        rules,
        count=1,
    )
    outcomes = lineups.groupBy(week_keys).agg(
        F.min_by("total_points", "in_hindsight").alias("expected_points"),
        F.min_by("member_rows", "in_hindsight").alias("member_ids"),
        F.min_by(sum_member_field("points"), "in_hindsight").alias("actual_points"),
        F.max(sum_member_field("points")).alias("hindsight_points"),
    )
    return (
        players.groupBy(week_keys)
        .agg(F.count("*").alias("n_players"))
        .join(outcomes, week_keys)
    )

"""Member lookup, validation, ranking and player exposure for user-saved lineups."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewright.functions.display import lineup_texts
from slatewright.functions.numbers import exact_sum
from slatewright.lineups.selection import prepare_candidates, best_lineups
from slatewright.operators.skew import join_lookup, with_rank
from slatewright.operators.valuation import approx_distinct_count
from slatewright.rules import CLASSIC, RosterRules
from slatewright.session import materialize

ROW_KEY = ["slate_id", "row_ord"]
CHECKS = {"size": "size_ok", "cap": "cap_ok", "positions": "positions_ok"}


def _distinct_member_rows() -> Column:
    return F.array_distinct(F.array_compact("member_rows"))


def members(saved_lineups: DataFrame, usable_players: DataFrame) -> DataFrame:
    """Return one row per lineup and distinct usable member, with ``member_no`` assigned in ``row_ord`` order."""
    exploded = saved_lineups.select(
        "lineup_id", "slate_id", F.explode(_distinct_member_rows()).alias("row_ord")
    )
    lineup_window = Window.partitionBy("lineup_id").orderBy("row_ord")
    return join_lookup(exploded, usable_players, ROW_KEY).withColumn(
        "member_no", F.row_number().over(lineup_window)
    )


def validate(
    saved_lineups: DataFrame, usable_players: DataFrame, rules: RosterRules = CLASSIC
) -> DataFrame:
    """Return each lineup with its totals and the flags ``size_ok``, ``cap_ok``, ``positions_ok`` and ``legal``."""
    position = F.col("position")
    n_members = F.count("*")
    slot_checks = [
        F.count_if(position == slot.position).between(slot.least, slot.most)
        for slot in rules.slots
    ]
    roster_check = (n_members == rules.size) & (
        F.count_if(position.isin(rules.positions)) == n_members
    )
    totals = (
        members(saved_lineups, usable_players)
        .groupBy("lineup_id")
        .agg(
            n_members.cast("int").alias("n_members"),
            exact_sum(F.collect_list("salary")).alias("total_salary"),
            rules.within_cap(F.collect_list("salary")).alias("cap_ok"),
            F.sum("avg_points").alias("total_points"),
            reduce(and_, slot_checks, roster_check).alias("positions_ok"),
        )
    )
    n_listed = F.coalesce(F.array_size("member_rows"), F.lit(0))
    return (
        saved_lineups.join(totals, "lineup_id", "left")
        .fillna(
            {
                "n_members": 0,
                "total_salary": 0.0,
                "total_points": 0.0,
                "positions_ok": False,
            }
        )
        .withColumns(
            {
                "n_listed": n_listed,
                "size_ok": (n_listed == rules.size)
                & (F.col("n_members") == rules.size),
                "cap_ok": F.coalesce("cap_ok", F.lit(rules.salary_cap >= 0)),
            }
        )
        .withColumn("legal", reduce(and_, map(F.col, CHECKS.values())))
    )


def failed_checks() -> Column:
    """Return an array of the names of the checks that a validated lineup fails."""
    return F.array_compact(
        F.array(*(F.when(~F.col(flag), check) for check, flag in CHECKS.items()))
    )


def as_text(saved_lineups: DataFrame, usable_players: DataFrame) -> DataFrame:
    """Format the players, points and salary as display text for each lineup with at least one usable member."""
    records = F.sort_array(
        F.collect_list(F.struct("row_ord", "name", "position", "salary", "avg_points"))
    )
    lineups = (
        members(saved_lineups, usable_players)
        .groupBy("lineup_id")
        .agg(records.alias("members"))
    )
    return lineups.select(
        "lineup_id", *lineup_texts(F.col("members"), points="avg_points")
    )


def standings(
    saved_lineups: DataFrame, usable_players: DataFrame, rules: RosterRules = CLASSIC
) -> DataFrame:
    """Rank legal lineups by points within each slate and compute their ``shortfall`` from the optimal lineup."""
    usable_players = materialize(
        usable_players.select(*ROW_KEY, "position", "salary", "avg_points")
    )
    legal = validate(saved_lineups, usable_players, rules).filter("legal")
    legal = materialize(
        legal.select(
            "lineup_id", "slate_id", F.round("total_points", 6).alias("total_points")
        )
    )
    slate_players = join_lookup(
        usable_players, legal.select("slate_id").distinct(), ["slate_id"], "left_semi"
    )
    optimal = best_lineups(
        prepare_candidates(slate_players, rules=rules), rules=rules, count=1
    )
    slate_stats = legal.groupBy("slate_id").agg(F.count("*").alias("n_ranked"))
    slate_stats = slate_stats.join(
        optimal.select("slate_id", F.col("total_points").alias("best_points")),
        "slate_id",
    )
    ranked = with_rank(legal, ["slate_id"], "total_points", "slate_rank")
    return join_lookup(ranked, slate_stats, ["slate_id"]).select(
        *legal.columns,
        "slate_rank",
        "n_ranked",
        "best_points",
        F.greatest(
            F.round(F.col("best_points") - F.col("total_points"), 6), F.lit(0.0)
        ).alias("shortfall"),
    )


def compute_exposure(
    saved_lineups: DataFrame, usable_players: DataFrame, rules: RosterRules = CLASSIC
) -> DataFrame:
    """Return the count and fraction of a slate's legal lineups containing each player who appears in one."""
    legal = materialize(
        validate(saved_lineups, usable_players, rules)
        .filter("legal")
        .select("slate_id", "member_rows")
    )
    exploded = legal.select("slate_id", F.explode("member_rows").alias("row_ord"))
    counts = exploded.groupBy(ROW_KEY).agg(F.count("*").alias("n_lineups"))
    counts_with_totals = join_lookup(
        counts, legal.groupBy("slate_id").count(), ["slate_id"]
    )
    return counts_with_totals.join(usable_players, ROW_KEY).select(
        *ROW_KEY,
        "name",
        "position",
        "salary",
        "n_lineups",
        (F.col("n_lineups") / F.col("count")).alias("exposure"),
    )


def estimate_distinct_lineups(saved_lineups: DataFrame) -> DataFrame:
    """Return the number of non-empty lineups and the approximate number of distinct member sets per slate."""
    return (
        saved_lineups.select(
            "slate_id", F.sort_array(_distinct_member_rows()).alias("named")
        )
        .filter(F.array_size("named") > 0)
        .groupBy("slate_id")
        .agg(
            F.count("*").alias("n_saved"),
            approx_distinct_count("named").alias("n_distinct"),
        )
    )

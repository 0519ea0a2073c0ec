"""Select the best lineups for many pools at once, under the roster rules and optional extra constraints.

The selection functions take ``candidates`` from ``prepare_candidates`` and the grouping ``keys`` that identify a
pool. They return one row per lineup: the keys, a 1-based ``lineup_rank``, ``members`` (the candidates, ordered by
``member_id``), ``member_rows`` (their ids), ``total_points`` (their summed score) and ``total_salary``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slatewright.functions.numbers import exact_sum
from slatewright.lineups.goal import (
    Goal,
    build_pool,
    select_lineups,
    sum_member_field,
    decrement_slot,
)
from slatewright.lineups.large import (
    search_large_pools,
    search_large_pools_sequentially,
)
from slatewright.lineups.shortlist import (
    Pools,
    keep_top_labels_per_salary,
    keep_top_per_salary,
    get_slot_depths,
    drop_dominated,
    build_shortlist,
)
from slatewright.lineups.turns import DiverseLineupStep
from slatewright.operators.cleaning import with_slot
from slatewright.operators.skew import join_lookup
from slatewright.rules import CLASSIC, RosterRules

LINEUPS_PER_POOL = 3
SLATE_KEY = ("slate_id",)
_SEARCH_COLUMNS = ["candidates.slot", "candidates.salary", "candidates.score"]


def prepare_candidates(
    players: DataFrame,
    score_col: str = "avg_points",
    keep: Sequence[str] = SLATE_KEY,
    member_id_col: str = "row_ord",
    rules: RosterRules = CLASSIC,
) -> DataFrame:
    """Return the eligible players, projected to the columns needed for selection plus those in ``keep``."""
    return with_slot(players, rules).select(
        *keep,
        F.col(member_id_col).alias("member_id"),
        "slot",
        F.col("salary").cast("double"),
        F.col(score_col).alias("score"),
    )


def best_lineups(
    candidates: DataFrame,
    keys: Sequence[str] = SLATE_KEY,
    rules: RosterRules = CLASSIC,
    count: int = LINEUPS_PER_POOL,
) -> DataFrame:
    """Return up to ``count`` legal lineups per pool with the highest total score."""
    pools = Pools.of(
        build_shortlist(candidates, keys, get_slot_depths(rules, count)), keys
    )
    return search_pools(pools, Goal(rules.shapes(), rules.salary_cap, count))


def search_pools(pools: Pools, goal: Goal) -> DataFrame:
    """Find the best lineups per shortlisted pool, using one task per regular pool and distributing large pools."""
    lineups = goal.lineups(pools.whole)
    if pools.parts is None:
        return lineups
    return lineups.unionByName(search_large_pools(pools.parts, goal))


def team_limited_lineups(
    candidates: DataFrame,
    keys: Sequence[str] = SLATE_KEY,
    rules: RosterRules = CLASSIC,
    count: int = LINEUPS_PER_POOL,
    per_team: int = 3,
) -> DataFrame:
    """Return the best lineups with at most ``per_team`` members from any ``team``; a null team has no limit."""
    if per_team < 1:
        raise ValueError(f"The limit per team must be at least 1, not {per_team}")
    depths = get_slot_depths(rules, count)
    max_full_teams = (rules.size - 1) // per_team
    top_per_salary = keep_top_labels_per_salary(
        candidates.withColumn("label", F.col("team")), keys, depths, max_full_teams
    )
    dominance_key = F.coalesce("label", F.col("member_id").cast("string"))
    shortlisted = drop_dominated(
        top_per_salary,
        keys,
        [depth + max_full_teams for depth in depths],
        dominance_key,
    )
    goal = Goal(
        rules.shapes(), rules.salary_cap, count, quota_field="label", quota=per_team
    )
    return search_pools(Pools.of(shortlisted, keys), goal)


def stacked_lineups(
    candidates: DataFrame,
    keys: Sequence[str] = SLATE_KEY,
    rules: RosterRules = CLASSIC,
    passer: str = "QB",
    receivers: Sequence[str] = ("WR", "TE"),
) -> DataFrame:
    """Return the best lineup that pairs its passer with one of ``receivers`` from the same ``team`` (``stack_team``).

    Each passer-receiver pair enters the search as a single candidate with its own slot code. Only players not
    dominated by a teammate at the same position need pairing, and pairs are shortlisted like any other candidate.
    """
    passer_slot = rules.positions.index(passer)
    receiver_slots = [rules.positions.index(p) for p in receivers]
    if rules.slots[passer_slot][1:] != (1, 1):
        raise ValueError(f"A stack needs rules with exactly one {passer}")
    pair_offset = len(rules.slots)
    cap = rules.salary_cap
    team_keys = [*keys, "team"]
    depths = 2 * get_slot_depths(rules, 1)
    shapes = [
        (
            pair_offset + receiver,
            *decrement_slot(decrement_slot(shape, passer_slot), receiver),
        )
        for shape in rules.shapes()
        for receiver in receiver_slots
        if receiver in shape
    ]

    candidates = candidates.select(*team_keys, "member_id", "slot", "salary", "score")
    stackable = candidates.filter(
        F.col("team").isNotNull() & F.col("slot").isin(passer_slot, *receiver_slots)
    )
    non_dominated = build_shortlist(stackable, team_keys, [1] * pair_offset)
    passers = non_dominated.filter(F.col("slot") == passer_slot).select(
        *team_keys, F.struct("member_id", "salary", "score").alias("passer")
    )
    pairs = join_lookup(
        non_dominated.filter(F.col("slot") != passer_slot), passers, team_keys
    ).select(
        *keys,
        "member_id",
        (F.col("slot") + pair_offset).alias("slot"),
        exact_sum(F.array("salary", "passer.salary")).alias("salary"),
        (F.col("score") + F.col("passer.score")).alias("score"),
        F.struct("team", "passer.member_id").alias("stack"),
        F.col("member_id").alias("label"),
    )
    pairs = keep_top_labels_per_salary(pairs, keys, depths, spare=0).drop(
        "label", "label_rank"
    )
    singles = keep_top_per_salary(
        candidates.filter(F.col("slot") != passer_slot).drop("team"), keys, depths
    )
    shortlisted = drop_dominated(
        pairs.unionByName(singles, allowMissingColumns=True), keys, depths
    )
    stack = F.array_compact("members.stack")[0]
    return search_pools(
        Pools.of(shortlisted, keys),
        Goal(shapes, cap, 1, quota_field="member_id", quota=1),
    ).select(
        *keys,
        stack["team"].alias("stack_team"),
        F.sort_array(F.array_append("member_rows", stack["member_id"])).alias(
            "member_rows"
        ),
        "total_points",
        "total_salary",
    )


def diverse_lineups(
    candidates: DataFrame,
    keys: Sequence[str] = SLATE_KEY,
    rules: RosterRules = CLASSIC,
    count: int = LINEUPS_PER_POOL,
    overlap: int = 6,
) -> DataFrame:
    """Select lineups greedily, each the best that shares at most ``overlap`` members with every earlier one.

    Each choice constrains the later ones, so ties are broken deterministically: by score rounded to six
    decimal places, then lower salary, then lower ids.
    """
    if count < 1 or not 0 <= overlap < rules.size:
        raise ValueError(
            f"Need at least one lineup and an overlap from 0 to {rules.size - 1}"
        )
    # A dominating candidate is a valid substitute only if it is in neither this lineup nor an earlier one.
    depths = [slot.most * count for slot in rules.slots]
    rounded = candidates.withColumns(
        {"points": F.col("score"), "score": F.round("score", 6)}
    )
    pools = Pools.of(build_shortlist(rounded, keys, depths), keys)
    goal = DiverseLineupStep(rules.shapes(), rules.salary_cap, overlap)
    lineups = goal.lineups(pools.whole, count)
    if pools.parts is not None:
        lineups = lineups.unionByName(
            search_large_pools_sequentially(pools.parts, goal, count)
        )
    return lineups.withColumn("total_points", sum_member_field("points"))


def cap_frontier(
    candidates: DataFrame,
    caps: Sequence[int],
    keys: Sequence[str] = SLATE_KEY,
    rules: RosterRules = CLASSIC,
) -> DataFrame:
    """Return the best lineup under each feasible ``salary_cap``, with ``points_gained`` over the next lower cap."""
    shapes, caps = rules.shapes(), sorted(set(caps))

    def find_best_per_cap(slot, salary, score):
        pool = build_pool(slot, salary, score, shapes, caps[-1])
        return [next(iter(pool.best(cap, 1)), []) for cap in caps]

    pools = Pools.of(build_shortlist(candidates, keys, get_slot_depths(rules, 1)), keys)
    lineups = select_lineups(pools.whole, find_best_per_cap, _SEARCH_COLUMNS)
    for rank, cap in enumerate([] if pools.parts is None else caps, 1):
        large_pool_lineups = search_large_pools(pools.parts, Goal(shapes, cap, 1))
        lineups = lineups.unionByName(
            large_pool_lineups.withColumn("lineup_rank", F.lit(rank))
        )
    gain = F.col("total_points") - F.lag("total_points").over(
        Window.partitionBy(*keys).orderBy("lineup_rank")
    )
    return lineups.filter(F.array_size("members") > 0).withColumns(
        {
            "salary_cap": F.element_at(F.lit(caps), F.col("lineup_rank")),
            "points_gained": F.abs(F.round(gain, 6)),
        }
    )

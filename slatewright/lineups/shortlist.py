"""Prune a pool of any size to the candidates that can appear in its top lineups.

A lineup holds at most m players of a position. If a candidate is dominated by m + k - 1 others at that position
(they cost no more and score no less), then any lineup with the candidate leaves k of them available as
replacements, so the top k lineups never need the candidate. That threshold is the slot's *depth*.

Both pruning steps rely only on this dominance rule, so they never change the top totals. The first runs before
the shuffle and keeps a fixed number of rows per salary, regardless of pool size. The second
compares across salaries.

Candidates have ``member_id``, ``slot``, ``salary`` and ``score``. They may also have a ``label``, such as a team or
name. Candidates that share a label can all be excluded at once, so they count as a single competitor.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewright.operators.skew import (
    PRECEDING_ROWS_FRAME,
    repartition_by_keys,
    top_n_per_key,
)
from slatewright.rules import RosterRules, lookup_by_slot
from slatewright.session import materialize

# Pools whose shortlist exceeds this size are searched across multiple tasks instead of one.
TASK_CANDIDATES = 2_500
_MAX_SALT_BUCKETS = 64


def get_slot_depths(rules: RosterRules, count: int) -> list[int]:
    """Return the depth each slot needs to preserve the top ``count`` lineups."""
    if count < 1:
        raise ValueError(f"The number of lineups must be at least 1, not {count}")
    return [slot.most + count - 1 for slot in rules.slots]


def keep_top_per_salary(
    candidates: DataFrame, keys: Sequence[str], depths: Sequence[int]
) -> DataFrame:
    """Keep the top-scoring candidates per pool, slot and salary, up to the slot's depth."""
    ranked = top_n_per_key(
        candidates,
        [*keys, "slot", "salary"],
        [F.desc("score"), "member_id"],
        max(depths),
        "_depth",
    )
    return ranked.filter(F.col("_depth") <= lookup_by_slot(depths)).drop("_depth")


def keep_top_labels_per_salary(
    candidates: DataFrame, keys: Sequence[str], depths: Sequence[int], spare: int
) -> DataFrame:
    """Like ``keep_top_per_salary``, but allow for up to ``spare`` excluded labels. Null labels are never excluded.

    Adds ``label_rank``, the rank of the candidate's label among the labels at the same salary.
    """
    salary_window = Window.partitionBy(*keys, "slot", "salary")
    depth = lookup_by_slot(depths)
    label_window = Window.partitionBy(*keys, "label", "slot", "salary").orderBy(
        F.desc("score"), "member_id"
    )
    preceding_window = salary_window.orderBy(F.desc("score"), "member_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        keep_top_per_salary(candidates, [*keys, "label"], depths)
        .withColumn("_lead", F.max("score").over(label_window))
        .withColumn(
            "label_rank",
            F.dense_rank().over(salary_window.orderBy(F.desc("_lead"), "label")),
        )
        .filter(
            (F.col("label_rank") <= max(depths) + spare)
            & (F.col("label_rank") <= depth + spare)
        )
        .withColumn(
            "_sure_rivals", F.count_if(F.col("label").isNull()).over(preceding_window)
        )
        .filter(F.col("_sure_rivals") < depth)
        .drop("_lead", "_sure_rivals")
    )


def drop_dominated(
    candidates: DataFrame,
    keys: Sequence[str],
    depths: Sequence[int],
    competitor_key: Column | None = None,
) -> DataFrame:
    """Drop candidates dominated by at least the slot's depth of competitors at the same or a lower salary.

    ``competitor_key`` identifies distinct competitors and defaults to ``member_id``; null keys are not counted.
    Competitors are hashed into buckets, and a running maximum per bucket shows whether it holds a dominating one.
    Hash collisions can undercount, which keeps an extra candidate, but never overcount.
    """
    competitor_key = F.col("member_id") if competitor_key is None else competitor_key
    n_buckets = min(2 * max(depths) - 1, _MAX_SALT_BUCKETS)
    over_clause = f"OVER (PARTITION BY {', '.join(keys)}, slot ORDER BY salary, score DESC, member_id {PRECEDING_ROWS_FRAME})"
    count_sql = " + ".join(
        f"if(max(if(_lane = {bucket}, score, NULL)) {over_clause} >= score, 1, 0)"
        for bucket in range(n_buckets)
    )
    return (
        repartition_by_keys(candidates, keys)
        .withColumn(
            "_lane",
            F.when(
                competitor_key.isNotNull(),
                F.pmod(F.xxhash64(competitor_key), F.lit(n_buckets)),
            ),
        )
        .withColumn("_rivals", F.expr(count_sql))
        .filter(F.col("_rivals") < lookup_by_slot(depths))
        .drop("_lane", "_rivals")
    )


def build_shortlist(
    candidates: DataFrame, keys: Sequence[str], depths: Sequence[int]
) -> DataFrame:
    """Apply both pruning steps to unlabeled candidates."""
    return drop_dominated(keep_top_per_salary(candidates, keys, depths), keys, depths)


def collect_pools(shortlist: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row per pool, collecting its shortlist into the sorted array ``candidates``."""
    sort_columns = ["slot", "salary", "member_id"]
    other_columns = [
        name for name in shortlist.columns if name not in (*keys, *sort_columns)
    ]
    return shortlist.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*sort_columns, *other_columns))).alias(
            "candidates"
        )
    )


@dataclass(frozen=True)
class Pools:
    """Collected shortlists. ``whole`` has one row per regular pool; ``parts`` has one per member of a large pool."""

    whole: DataFrame
    parts: DataFrame | None

    @classmethod
    def of(cls, shortlist: DataFrame, keys: Sequence[str]) -> Pools:
        is_large = F.count("*").over(Window.partitionBy(*keys)) > TASK_CANDIDATES
        with_part_key = shortlist.withColumn(
            "_part", F.when(is_large, F.col("member_id"))
        )
        collected = materialize(collect_pools(with_part_key, [*keys, "_part"]))
        whole, parts = (
            collected.filter(f"_part IS {null_check}").drop("_part")
            for null_check in ("NULL", "NOT NULL")
        )
        return cls(whole, None if parts.isEmpty() else parts)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Pools:
        """Apply a transformation that handles each candidate independently, such as replicating or rescoring pools."""
        return Pools(func(self.whole), None if self.parts is None else func(self.parts))

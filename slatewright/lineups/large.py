"""Distributed exact search for pools whose shortlists are too large for a single task.

This happens when scores rise with salaries and salaries are not round, so no candidate dominates another.

1. Compute an upper bound (``hope``) on the total of any lineup containing each candidate. It comes from a knapsack over
   a salary grid for the remaining slots, with one task per shape and slot, using only the top few of each grid cell.
2. Search the candidates with the highest bounds. Their lineups set a pruning threshold (``bar``), which is usually
   already the optimum.
3. Prune candidates whose bound does not exceed the threshold. Partition the remaining search by shape and by the
   candidates for one slot, then merge the best lineups from all partitions.

The constants below shift work between these steps; none of them affects the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.functions.numbers import finite_or_null
from slatewright.lineups.goal import Goal, select_lineups, decrement_slot
from slatewright.lineups.search import Shape
from slatewright.lineups.shortlist import collect_pools
from slatewright.lineups.turns import DiverseLineupStep
from slatewright.operators.skew import (
    MAX_BUCKETS,
    join_lookup,
    apply_per_group,
    repartition_by_keys,
    top_n_per_key,
)
from slatewright.session import materialize

GRID_CELLS = 1 << 16
SEEDS_PER_SLOT = 40
CANDIDATES_PER_PIECE = 100


def search_large_pools(chunks_df: DataFrame, goal: Goal) -> DataFrame:
    """Return the same lineups as ``goal.lineups`` for pools whose ``candidates`` are split across multiple rows."""
    bounded_df = _explode_bounded_candidates(chunks_df, goal)
    seed_lineups_df = materialize(goal.lineups(_gather_seed_candidates(bounded_df)))

    total = F.col("total_points")
    threshold = total + 1e-10 + F.abs(total) * max(1e-12, goal.gap / (1 + goal.gap))
    thresholds_df = seed_lineups_df.filter(F.col("lineup_rank") == goal.count).select(
        "pool", threshold.alias("bar")
    )
    lineups_df = (
        _search_partitioned(_contenders(bounded_df, thresholds_df), goal, goal.fields)
        .unionByName(seed_lineups_df)
        .drop("lineup_rank")
    )
    deduped_df = lineups_df.dropDuplicates(["pool", "members"])
    top_df = top_n_per_key(
        deduped_df, ["pool"], [total.desc(), "members"], goal.count, "lineup_rank"
    )
    return top_df.select("pool.*", *seed_lineups_df.drop("pool").columns)


def search_large_pools_sequentially(
    chunks_df: DataFrame, goal: DiverseLineupStep, count: int
) -> DataFrame:
    """Variant of ``search_large_pools`` for lineups that depend on previously selected ones.

    Upper bounds stay valid across iterations; pruning thresholds are recomputed in each one.
    """
    bounded_df = _explode_bounded_candidates(chunks_df, goal)
    input_cols = [*goal.fields, "pool.earlier"]
    state_df = bounded_df.selectExpr(
        "pool", "slice(array(member_id), 1, 0) AS earlier"
    ).distinct()
    lineup_dfs = []
    for rank in range(1, count + 1):
        current_df = join_lookup(bounded_df, state_df, ["pool"])
        current_df = current_df.withColumn("pool", F.struct("pool", "earlier")).drop(
            "earlier"
        )
        # Set the threshold just below the seed lineup's total so that tied lineups are also found.
        threshold = (
            F.col("total_points")
            - 5e-7
            - 1e-12 * F.array_max(F.transform("members.score", lambda x: F.abs(x)))
        )
        thresholds_df = materialize(
            select_lineups(
                _gather_seed_candidates(current_df), goal.search, input_cols
            ).select("pool", threshold.alias("bar"))
        )
        partition_best = _search_partitioned(
            _contenders(current_df, thresholds_df), goal, input_cols
        ).groupBy("pool")
        partition_best = partition_best.agg(
            F.flatten(F.collect_list("members")).alias("candidates")
        )
        lineup_dfs.append(
            materialize(
                select_lineups(partition_best, goal.decide, goal.fields).withColumn(
                    "lineup_rank", F.lit(rank)
                )
            )
        )
        state_df = lineup_dfs[-1].select(
            "pool.pool", F.concat("pool.earlier", "member_rows").alias("earlier")
        )
    return reduce(DataFrame.union, lineup_dfs).select(
        "pool.pool.*", *lineup_dfs[0].drop("pool").columns
    )


def _explode_bounded_candidates(
    chunks_df: DataFrame, goal: Goal | DiverseLineupStep
) -> DataFrame:
    """Return one row per candidate, with its upper bound in ``hope`` and its pool keys in the ``pool`` struct."""
    pool_key = F.struct(
        *(name for name in chunks_df.columns if name != "candidates")
    ).alias("pool")
    return materialize(
        _with_upper_bound(
            materialize(chunks_df.select(pool_key, F.inline("candidates"))), goal
        )
    )


def _gather_seed_candidates(bounded_df: DataFrame) -> DataFrame:
    order_by = [F.desc(F.round("hope", 9)), F.xxhash64("member_id"), "salary"]
    seeds_df = top_n_per_key(
        bounded_df, ["pool", "slot"], order_by, SEEDS_PER_SLOT
    ).drop("hope")
    return collect_pools(repartition_by_keys(seeds_df, ["pool"]), ["pool"])


def _contenders(bounded_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    return (
        join_lookup(bounded_df, thresholds_df, ["pool"], "left")
        .fillna({"bar": -np.inf})
        .filter("hope > bar")
        .drop("hope")
    )


def _with_upper_bound(
    candidates_df: DataFrame, goal: Goal | DiverseLineupStep
) -> DataFrame:
    """Add the upper bound column ``hope`` and drop candidates that exceed the cap even in their cheapest lineup.

    Each score is reduced by its salary times the pool's points-per-salary ``rate``, and that amount is added back for
    the lineup as a whole. This keeps the bound tight even though salaries are rounded to the grid.
    """
    lineup_size = len(goal.shapes[0])
    salary = F.col("salary")
    score = F.col("score")
    max_credit = -F.least(F.min(salary), F.lit(0))
    min_unit = F.greatest(
        abs(goal.cap) / GRID_CELLS + max_credit / GRID_CELLS * lineup_size, F.lit(1e-9)
    )
    slot_stats_df = candidates_df.groupBy("pool", "slot").agg(
        min_unit.alias("unit"), F.regr_slope(score, salary).alias("rate")
    )
    grids_df = slot_stats_df.groupBy("pool").agg(
        F.pow(2.0, F.ceil(F.log2(F.max("unit")))).alias("unit"),
        F.greatest(F.median(finite_or_null(F.col("rate"))), F.lit(0.0)).alias("rate"),
    )
    # The last term of the net score compensates for floating-point error in the first two.
    net = (
        score
        - F.col("rate") * salary
        + 1e-14 * (F.abs(score) + F.col("rate") * F.abs(salary))
    )
    binned_df = join_lookup(candidates_df, grids_df, ["pool"]).withColumns(
        {"cell": F.floor(salary / F.col("unit")), "net": net}
    )

    cell_keys = ["pool", "slot", "cell"]
    max_repeats = max(shape.count(code) for shape in goal.shapes for code in shape)
    offsets_df = binned_df.groupBy("pool").agg(
        F.max(F.pmod(salary, "unit")).alias("offset")
    )
    top_per_cell_df = join_lookup(
        top_n_per_key(binned_df, cell_keys, [F.desc("net")], max_repeats),
        offsets_df,
        ["pool"],
    )
    tasks = sorted(
        {(code, decrement_slot(shape, code)) for shape in goal.shapes for code in shape}
    )

    def compute_bounds(task, slot, cell, net, unit, rate, offset):
        grid_kwargs = {
            "cap": goal.cap / unit[0],
            "rate": rate[0] * unit[0],
            "offset": offset[0] / unit[0],
        }
        return _bound_remaining_slots(*tasks[task[0]], slot, cell, net, **grid_kwargs)

    bounds_df = apply_per_group(
        top_per_cell_df.withColumn("task", F.explode(F.lit(list(range(len(tasks)))))),
        ["pool", "task"],
        ["task", "slot", "cell", "net", "unit", "rate", "offset"],
        compute_bounds,
        "slot int, cell bigint, others double",
    )
    bounded_df = join_lookup(
        binned_df,
        bounds_df.groupBy(cell_keys).agg(F.max("others").alias("others")),
        cell_keys,
    )
    return bounded_df.select(
        *candidates_df.columns, (F.col("net") + F.col("others")).alias("hope")
    )


def _bound_remaining_slots(
    target_slot: int,
    others: Shape,
    slot,
    cell,
    net,
    cap: float,
    rate: float,
    offset: float,
) -> dict:
    """For each cell of ``target_slot``, bound the net score of the ``others`` slots plus ``rate`` times total salary.

    ``cap`` and ``rate`` are in grid cell units, and no salary is more than ``offset`` above the start of its cell.
    """
    all_slots = (target_slot, *others)
    min_cell = {
        code: int(cell[slot == code].min(initial=4 * GRID_CELLS)) for code in all_slots
    }
    base_cost = sum(min_cell[code] for code in all_slots)
    budget = int(np.floor(cap + 1e-9)) - base_cost
    members = {
        code: np.flatnonzero((slot == code) & (cell <= min_cell[code] + budget))
        for code in all_slots
    }

    # best[t] is the maximum score that can still be added after spending t cells above the base cost.
    best = rate * np.minimum(
        base_cost + np.arange(budget + 1) + len(all_slots) * offset, cap
    )
    for code in set(others):
        best_by_picks = [best, *np.full((others.count(code), len(best)), -np.inf)]
        for cost, gain in zip(
            (cell[members[code]] - min_cell[code]).tolist(), net[members[code]].tolist()
        ):
            for n_picks in range(len(best_by_picks) - 1, 0, -1):
                affordable = best_by_picks[n_picks][: len(best) - cost]
                np.maximum(
                    affordable, best_by_picks[n_picks - 1][cost:] + gain, out=affordable
                )
        best = best_by_picks[-1]
    cells = np.unique(cell[members[target_slot]])
    return {
        "slot": np.full(len(cells), target_slot, np.int32),
        "cell": cells,
        "others": best[cells - min_cell[target_slot]],
    }


def _search_partitioned(
    candidates_df: DataFrame, goal: Goal | DiverseLineupStep, input_cols: Sequence[str]
) -> DataFrame:
    """Search each shape in partitions, hash-partitioning one non-repeated slot's candidates and replicating the rest."""
    split_slots = [
        next((code for code in shape if shape.count(code) == 1), -1)
        for shape in goal.shapes
    ]
    n_partitions = F.least(
        F.ceil(F.count("*") / CANDIDATES_PER_PIECE), F.lit(MAX_BUCKETS)
    )
    partition_counts_df = candidates_df.groupBy("pool").agg(n_partitions.alias("n"))
    split_slot = F.lit(split_slots)[F.col("shape")]
    partition_ids = F.when(
        F.col("slot") == split_slot, F.array(F.pmod(F.xxhash64("member_id"), "n"))
    )
    partition_ids = partition_ids.otherwise(
        F.sequence(F.lit(0), F.when(split_slot < 0, 0).otherwise(F.col("n") - 1))
    )
    shape_indices = F.explode(F.lit(list(range(len(goal.shapes)))))
    replicated_df = join_lookup(
        candidates_df, partition_counts_df, ["pool"]
    ).withColumn("shape", shape_indices)
    partition_keys = ["pool", "bar", "shape", "piece"]
    pools_df = collect_pools(
        repartition_by_keys(
            replicated_df.withColumn("piece", F.explode(partition_ids)).drop("n"),
            partition_keys,
        ),
        partition_keys,
    )

    def search_partition(shape_idx: int, threshold: float, *fields):
        return replace(goal, shapes=[goal.shapes[shape_idx]]).search(
            *fields, bar=threshold
        )

    return select_lineups(
        pools_df, search_partition, ["shape", "bar", *input_cols]
    ).drop("bar", "shape", "piece")

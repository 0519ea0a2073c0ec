"""Tests for the memory usage of the lineup search on hard pools. All pools are synthetic."""

import tracemalloc

import numpy as np
import pytest

from slatewright.lineups import search
from slatewright.lineups.goal import build_pool
from slatewright.rules import CLASSIC
from tests.support import rosters
from tests.support.samples import random_pool
from tests.test_search import make_large_pool, solve, lineup_totals


def make_worst_case_pool() -> search.Pool:
    """Build a pool with cent-precision salaries and scores nearly linear in salary, so no player is dominated."""
    rng = np.random.default_rng(1)
    slot = np.sort(rng.choice(5, 340, p=[0.06, 0.12, 0.18, 0.26, 0.38]))
    salary = rng.integers(250_000, 950_000, 340) / 100
    salary = salary[np.lexsort((salary, slot))]
    return build_pool(
        slot, salary, salary * 0.003 + 1e-9 * salary**2, CLASSIC.shapes(), rosters.CAP
    )


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_ten_times_finer_grid_less_than_doubles_peak_memory():
    pool = make_worst_case_pool()
    budgets = {
        shape: np.array([budget]) for shape, budget in pool.budgets(rosters.CAP).items()
    }

    def measure_grid_peak(n_cells: int) -> int:
        return measure_peak_bytes(
            lambda: search._UpperBound(
                pool, 0.0, pool.span / n_cells, pool.no_quotas
            ).of_shapes(budgets)
        )

    assert measure_grid_peak(25_000) < 2 * measure_grid_peak(2_500)


@pytest.mark.parametrize("kept_cells", [1, 3_000])
def test_totals_match_brute_force_with_few_cached_rows(kept_cells, monkeypatch):
    for name, value in {
        "MAX_KEPT_CELLS": kept_cells,
        "MAX_CHUNK_CELLS": 700,
        "FIRST_EFFORT": 25_000,
    }.items():
        monkeypatch.setattr(search, name, value)
    for seed in range(25):
        pool = random_pool(seed)
        legal = list(rosters.all_lineups(pool))
        team_limited = filter(rosters.within_team_limit, legal)
        assert lineup_totals(solve(pool, 5)) == pytest.approx(
            sorted(lineup_totals(legal), reverse=True)[:5], abs=1e-8
        ), seed
        assert lineup_totals(solve(pool, 3, 3)) == pytest.approx(
            sorted(lineup_totals(team_limited), reverse=True)[:3], abs=1e-8
        ), seed


@pytest.mark.parametrize("bend", [-3e-8, 1e-8])
def test_finds_optimum_for_nearly_linear_score_with_few_cached_rows(bend, monkeypatch):
    monkeypatch.setattr(search, "MAX_KEPT_CELLS", 10_000)
    pool = make_large_pool(
        lambda rng: rng.integers(2_500, 9_500),
        lambda salary, _: salary * 0.003 + bend * salary**2,
    )[::4]
    assert lineup_totals(solve(pool)) == pytest.approx(
        rosters.best_totals(pool), abs=1e-9
    )


def test_wide_search_peak_memory_is_under_ten_floats_per_branch():
    pool = make_worst_case_pool()
    solver = search._BranchAndBound(
        pool,
        rosters.CAP,
        search.MAX_BRANCH_CELLS // len(pool.score),
        pool.no_quotas,
        0.0,
        -np.inf,
    )
    for bound in pool.bounds:
        bound.of_shapes(solver.budgets)
    assert (
        measure_peak_bytes(lambda: solver.run(pool.bounds, effort=3_000_000))
        < 10 * 8 * search.MAX_BRANCH_CELLS
    )
    assert len(solver.found) == solver.count

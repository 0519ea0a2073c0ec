"""Tests for the single-pool lineup search, against brute force and on hard cases for branch and bound."""

import random
import tracemalloc

import numpy as np
import pytest

from slatewright.lineups import search
from slatewright.lineups.goal import build_pool
from slatewright.lineups.search import Quotas
from slatewright.rules import CLASSIC
from tests.support import rosters
from tests.support.samples import random_pool


def solve(
    players: list[dict], count: int = 3, per_team: int | None = None, gap: float = 0.0
) -> list[list[dict]]:
    players = [player for player in players if player["position"] in CLASSIC.positions]
    slot = np.array([CLASSIC.positions.index(player["position"]) for player in players])
    salary, score = (
        np.array([player[field] for player in players], float)
        for field in ("salary", "score")
    )
    teams = sorted({player["team"] for player in players} - {None})
    team_membership = np.array(
        [[player["team"] == team for team in teams] for player in players], float
    )
    pool = build_pool(slot, salary, score, CLASSIC.shapes(), rosters.CAP)
    solutions = pool.best(
        rosters.CAP, count, Quotas(team_membership, per_team) if per_team else None, gap
    )
    assert len({frozenset(lineup) for lineup in solutions}) == len(solutions)
    lineups = [[players[index] for index in set(lineup)] for lineup in solutions]
    assert all(map(rosters.is_legal, lineups))
    return lineups


def lineup_totals(lineups) -> list[float]:
    return [rosters.total(lineup, "score") for lineup in lineups]


@pytest.mark.parametrize("impatient", [False, True])
def test_small_pools_match_brute_force_regardless_of_bound_refinement(
    impatient, monkeypatch
):
    if impatient:
        for name, value in {
            "FIRST_GRID_CELLS": 10,
            "FIRST_EFFORT": 25_000,
            "MAX_TABLE_CELLS": 20_000,
        }.items():
            monkeypatch.setattr(search, name, value)
    for seed in range(80):
        pool = random_pool(seed)
        legal = list(rosters.all_lineups(pool))
        team_limited = filter(rosters.within_team_limit, legal)
        assert lineup_totals(solve(pool, 5)) == pytest.approx(
            sorted(lineup_totals(legal), reverse=True)[:5], abs=1e-8
        ), seed
        assert lineup_totals(solve(pool, 3, 3)) == pytest.approx(
            sorted(lineup_totals(team_limited), reverse=True)[:3], abs=1e-8
        ), seed


def test_result_is_within_optimality_gap():
    for seed in range(30):
        pool = random_pool(seed, sizes=(8, 16, 20, 10, 6))
        assert lineup_totals(solve(pool, 1, gap=0.01)) == pytest.approx(
            lineup_totals(solve(pool, 1)), rel=0.01
        )


def make_large_pool(salary_fn, score_fn, team_fn=lambda index: None) -> list[dict]:
    rng = np.random.default_rng(1)
    positions = ["QB"] * 40 + ["RB"] * 90 + ["WR"] * 130 + ["TE"] * 60 + ["DST"] * 20
    salaries = [salary_fn(rng) for _ in positions]
    return [
        {
            "position": position,
            "salary": salary,
            "score": score_fn(salary, rng),
            "team": team_fn(index),
        }
        for index, (position, salary) in enumerate(zip(positions, salaries))
    ]


def test_linear_score_with_fractional_salaries_reaches_cap_exactly():
    pool = make_large_pool(
        lambda rng: rng.integers(250_000, 950_000) / 100,
        lambda salary, _: salary * 0.003 - 4,
    )
    assert [rosters.total(lineup, "salary") for lineup in solve(pool)] == pytest.approx(
        [50_000] * 3, abs=1e-6
    )


def test_linear_score_search_terminates_when_cap_cannot_be_reached_exactly():
    pool = make_large_pool(
        lambda rng: rng.integers(25, 95) * 100 + 37, lambda salary, _: salary * 0.003
    )
    pool[0] |= {"salary": 5037.5, "score": 5037.5 * 0.003}
    assert [rosters.total(lineup, "salary") for lineup in solve(pool)] == [49_933.5] * 3


@pytest.mark.parametrize("bend", [-3e-8, 1e-8])
def test_finds_optimum_for_nearly_linear_score_with_irregular_salaries(bend):
    pool = make_large_pool(
        lambda rng: rng.integers(2_500, 9_500),
        lambda salary, _: salary * 0.003 + bend * salary**2,
    )[::4]
    assert lineup_totals(solve(pool)) == pytest.approx(
        rosters.best_totals(pool), abs=1e-9
    )


@pytest.mark.parametrize(
    ("teamless", "n_lineups"), [({0, 50, 339}, 3), ({0, 1, 339}, 0)]
)
def test_team_limit_with_two_teams_requires_three_teamless_players(teamless, n_lineups):
    pool = make_large_pool(
        lambda rng: rng.integers(25, 95) * 100,
        lambda salary, rng: salary / 400 + rng.normal(0, 3),
        lambda index: None if index in teamless else "AB"[index % 2],
    )
    lineups = solve(pool, per_team=3)
    assert len(lineups) == n_lineups and all(map(rosters.within_team_limit, lineups))


@pytest.mark.parametrize(
    "extreme", [{"salary": 1e308}, {"salary": -1e9}, {"score": 1e15}, {"score": -1e300}]
)
def test_handles_extreme_salary_or_score(extreme):
    for seed in range(8):
        pool = random_pool(seed)
        next(player for player in pool if player["position"] == "WR").update(extreme)
        assert lineup_totals(solve(pool)) == pytest.approx(
            sorted(lineup_totals(rosters.all_lineups(pool)), reverse=True)[:3]
        )


@pytest.mark.parametrize("size", [6e7, 1e16, 1e308])
def test_handles_offsetting_extreme_salaries(size):
    for seed in range(12):
        pool, rng = random_pool(seed), random.Random(seed)
        for player in rng.sample(pool, rng.choice([2, 5, 12])):
            player["salary"] = rng.choice([size, -size])
        assert lineup_totals(solve(pool)) == pytest.approx(
            sorted(lineup_totals(rosters.all_lineups(pool)), reverse=True)[:3]
        ), seed


def test_large_pool_with_offsetting_salaries_remains_tractable():
    pool = make_large_pool(
        lambda rng: rng.integers(25, 95) * 100,
        lambda salary, rng: salary / 400 + rng.normal(0, 3),
    )
    pool[0] |= {"salary": 6e12, "score": 40.0}
    pool[-1] |= {"salary": -6e12, "score": -60.0}
    assert lineup_totals(solve(pool)) == pytest.approx(rosters.best_totals(pool))


def test_fine_salary_grid_peak_memory_is_under_three_floats_per_cell():
    players = make_large_pool(
        lambda rng: rng.integers(2_500, 9_500), lambda salary, _: salary * 0.003
    )
    slot = np.array([CLASSIC.positions.index(player["position"]) for player in players])
    salary, score = (
        np.array([player[field] for player in players], float)
        for field in ("salary", "score")
    )
    pool = build_pool(slot, salary, score, CLASSIC.shapes(), rosters.CAP)
    tracemalloc.start()
    try:
        bound = search._UpperBound(pool, 0.0, 2 * pool.price_step, pool.no_quotas)
        bound.of_shapes(
            {
                shape: np.array([budget])
                for shape, budget in pool.budgets(rosters.CAP).items()
            }
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * 8 * bound.size


@pytest.mark.parametrize("per_team", [None, 3])
def test_lineups_are_independent_of_chunk_size(per_team, monkeypatch):
    pools = [random_pool(seed) for seed in range(20)]
    expected = [solve(pool, per_team=per_team) for pool in pools]
    monkeypatch.setattr(search, "MAX_CHUNK_CELLS", 1)
    assert [solve(pool, per_team=per_team) for pool in pools] == expected

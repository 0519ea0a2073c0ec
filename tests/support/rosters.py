"""Reference lineup solvers and assertions, implemented independently of the library's search."""

from __future__ import annotations

import heapq
import itertools
from collections import Counter
from collections.abc import Iterator
from fractions import Fraction
from functools import cache

import numpy as np
import pytest

CAP = 50_000
POSITION_LIMITS = {
    "WR": (3, 4),
    "RB": (2, 3),
    "TE": (1, 2),
    "QB": (1, 1),
    "DST": (1, 1),
}
POSITION_MIXES = [
    {"QB": 1, "DST": 1, "RB": 3, "WR": 3, "TE": 1},
    {"QB": 1, "DST": 1, "RB": 2, "WR": 4, "TE": 1},
    {"QB": 1, "DST": 1, "RB": 2, "WR": 3, "TE": 2},
]


def total(lineup, field: str) -> float:
    return sum(player[field] for player in lineup)


def within_cap(lineup, cap: float = CAP) -> bool:
    """Return whether the total salary is at most the cap, using exact decimal values near the boundary."""
    salaries = [player["salary"] for player in lineup]
    if abs(sum(salaries) - cap) > 1e-12 * sum(map(abs, salaries)):
        return sum(salaries) < cap
    return sum(Fraction(str(salary)) for salary in salaries) <= cap


def is_legal(lineup, cap: float = CAP) -> bool:
    return dict(
        Counter(player["position"] for player in lineup)
    ) in POSITION_MIXES and within_cap(lineup, cap)


def within_team_limit(lineup, limit: int = 3) -> bool:
    return (
        max(
            Counter(
                player["team"] for player in lineup if player["team"] is not None
            ).values(),
            default=0,
        )
        <= limit
    )


def is_stacked(lineup) -> bool:
    team = next(player["team"] for player in lineup if player["position"] == "QB")
    return team is not None and any(
        p["team"] == team and p["position"] in ("WR", "TE") for p in lineup
    )


def all_lineups(
    pool: list[dict], cap: float = CAP, mixes=POSITION_MIXES
) -> Iterator[list[dict]]:
    """Yield every legal lineup by brute force. Only suitable for small pools."""
    for mix in mixes:
        choices = [
            itertools.combinations([p for p in pool if p["position"] == name], n)
            for name, n in mix.items()
        ]
        for parts in itertools.product(*choices):
            lineup = sorted(
                itertools.chain(*parts), key=lambda player: player["row_ord"]
            )
            if within_cap(lineup, cap):
                yield lineup


def best_totals(
    pool: list[dict], count: int = 3, cap: float = CAP, score: str = "score"
) -> list[float]:
    """Return the top ``count`` lineup totals for a pool of any size."""
    return sorted(
        (
            points
            for salary, points in pareto_frontier(pool, count, score)
            if salary <= cap
        ),
        reverse=True,
    )[:count]


def best_total_within_team_limit(
    pool: list[dict], at_least: float, limit: int = 3
) -> float:
    """Return the highest total within the team limit, or ``at_least`` if no lineup exceeds it.

    Uses branch and bound: if the best lineup has too many players from one team, branch by excluding each in turn.
    """
    pending, seen = [frozenset()], set()
    while pending:
        excluded = pending.pop()
        remaining = [player for player in pool if player["row_ord"] not in excluded]
        if (
            excluded in seen
            or (best_total := max(best_totals(remaining, 1), default=-np.inf))
            <= at_least + 1e-6
        ):
            continue
        seen.add(excluded)
        with_team = [
            p
            for p in _find_lineup_with_total(best_total, remaining)
            if p["team"] is not None
        ]
        team, n_members = max(
            Counter(p["team"] for p in with_team).items(),
            key=lambda item: item[1],
            default=(None, 0),
        )
        if n_members <= limit:
            at_least = best_total
        else:
            pending += [
                excluded | {p["row_ord"]} for p in with_team if p["team"] == team
            ][: limit + 1]
    return at_least


def _find_lineup_with_total(best_total: float, pool: list[dict]) -> list[dict]:
    """Find a lineup that scores ``best_total`` by removing progressively smaller chunks of unneeded players."""
    chunk_size = len(pool)
    while chunk_size := chunk_size // 2:
        for start in reversed(range(0, len(pool), chunk_size)):
            if (
                max(
                    best_totals(
                        reduced := pool[:start] + pool[start + chunk_size :], 1
                    ),
                    default=-np.inf,
                )
                >= best_total - 1e-9
            ):
                pool = reduced
    return pool


def pareto_frontier(
    pool: list[dict], count: int, score: str = "score"
) -> list[list[float]]:
    """Return the (salary, total) of each legal lineup that is dominated by fewer than ``count`` others.

    Players are added one at a time to lists of partial lineups, which are pruned by the same dominance rule.
    """
    positions = [
        _prune_dominated_players(
            [(p["salary"], p[score]) for p in pool if p["position"] == position],
            max_slots + count,
        )
        for position, (_, max_slots) in POSITION_LIMITS.items()
    ]
    return _pareto_frontier(tuple(positions), count)


@cache
def _pareto_frontier(positions: tuple, count: int) -> list[list[float]]:
    by_flex = {0: np.zeros((1, 2))}
    for players, (min_slots, max_slots) in zip(positions, POSITION_LIMITS.values()):
        next_by_flex = {0: [np.zeros((0, 2))], 1: [np.zeros((0, 2))]}
        for flex, partials in by_flex.items():
            by_count = [partials] + [np.zeros((0, 2))] * min(
                max_slots, min_slots + 1 - flex
            )
            for player, n in itertools.product(
                players, range(len(by_count) - 1, 0, -1)
            ):
                by_count[n] = _prune_partial_lineups(
                    np.concatenate([by_count[n], by_count[n - 1] + player]), count
                )
            for n in range(min_slots, len(by_count)):
                next_by_flex[flex + n - min_slots].append(by_count[n])
        by_flex = {
            flex: _prune_partial_lineups(np.concatenate(parts), count)
            for flex, parts in next_by_flex.items()
        }
    return [[round(salary, 6), points] for salary, points in by_flex[1].tolist()]


def _prune_dominated_players(players: list[tuple], top_k: int) -> tuple:
    candidates, top_scores = [], []
    for salary, points in sorted(players, key=lambda player: (player[0], -player[1])):
        if len(top_scores) < top_k or points > top_scores[0]:
            candidates.append((salary, points))
            (heapq.heappush if len(top_scores) < top_k else heapq.heapreplace)(
                top_scores, points
            )
    return tuple(candidates)


def _prune_partial_lineups(partials: np.ndarray, count: int) -> np.ndarray:
    partials = partials[
        (partials[:, 0].round(6) - 1j * partials[:, 1]).argsort(kind="stable")
    ]
    threshold = np.full(len(partials), np.inf)
    for _ in range(count):
        threshold = np.concatenate(
            [[-np.inf], np.maximum.accumulate(np.minimum(partials[:, 1], threshold))]
        )[:-1]
    return partials[partials[:, 1] > threshold]


def check_lineups(
    lineups: list[dict], pool: list[dict], score: str = "score", cap: float = CAP
) -> list[list[dict]]:
    """Assert that result rows are ranked, distinct, legal and correctly totalled; return their players by rank."""
    players_by_row = {player["row_ord"]: player for player in pool}
    lineups = sorted(lineups, key=lambda row: row.get("lineup_rank", 1))
    assert [row.get("lineup_rank", 1) for row in lineups] == list(
        range(1, len(lineups) + 1)
    )
    assert len({tuple(row["member_rows"]) for row in lineups}) == len(lineups)
    lineup_players = [
        [players_by_row[member] for member in row["member_rows"]] for row in lineups
    ]
    for row, players in zip(lineups, lineup_players):
        assert row["member_rows"] == sorted(set(row["member_rows"]))
        assert is_legal(players, cap)
        for column, field in [
            ("total_points", score),
            ("total_salary", "salary"),
            ("total_avg_points", "avg_points"),
        ]:
            assert column not in row or row[column] == pytest.approx(
                total(players, field), abs=1e-6
            )
    return lineup_players


def assert_best_lineups(
    lineups: list[dict], pool: list[dict], count: int = 3, score: str = "score"
) -> None:
    """Assert that result rows are the pool's ``count`` best lineups."""
    totals = [total(players, score) for players in check_lineups(lineups, pool, score)]
    assert totals == pytest.approx(best_totals(pool, count, score=score), abs=1e-6)

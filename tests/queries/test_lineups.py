"""Full-table tests that lineups are valid, have correct totals and score as well as a reference solver's."""

import re
from collections import Counter
from functools import cache
from statistics import fmean

import pytest

from tests.support import fits, rosters
from tests.support.compare import assert_same_rows, group_rows


@pytest.fixture(scope="module")
def requests(stated) -> dict[int, dict]:
    """Return requests by ID, each with the ``row_ord`` values of its excluded players under ``removed``."""
    pools_by_request = group_rows(stated("exclude_players"), "request_id")
    players_by_slate = group_rows(stated("clean_players"), "slate_id")

    def get_removed_rows(request: dict) -> frozenset:
        pool_row_ords = {
            row["row_ord"] for row in pools_by_request[request["request_id"]]
        }
        return (
            frozenset(row["row_ord"] for row in players_by_slate[request["slate_id"]])
            - pool_row_ords
        )

    return {
        row["request_id"]: row | {"removed": get_removed_rows(row)}
        for row in stated("resolve_requests")
    }


@pytest.fixture(scope="module")
def scored(slates, result):
    """Return a function of ``(slate_id, objective, removed)`` that builds the pool with each player's ``score``."""

    @cache
    def get_forest_predictions() -> dict:
        return group_rows(result("fit_random_forest"), "slate_id")

    @cache
    def get_predictions(slate_id: int, model: str) -> dict[float, float]:
        if model == "random_forest":
            return {
                row["salary"]: row["predicted_points"]
                for row in get_forest_predictions()[slate_id]
            }
        return fits.predictions(model, slates[slate_id])

    def score_pool(
        slate_id: int, objective: str = "standard", removed: frozenset = frozenset()
    ) -> list[dict]:
        rows = [
            row for row in slates.get(slate_id, []) if row["row_ord"] not in removed
        ]
        if objective not in ("standard", "vorp"):
            return [
                row | {"score": get_predictions(slate_id, objective)[row["salary"]]}
                for row in rows
            ]
        means = {
            position: fmean(row["avg_points"] for row in group)
            for position, group in group_rows(rows, "position").items()
        }
        return [
            row
            | {
                "score": row["avg_points"]
                - (objective == "vorp") * means[row["position"]]
            }
            for row in rows
        ]

    return score_pool


@pytest.fixture(scope="module")
def optimum(scored):
    """Return a function that takes the same arguments as ``scored`` and computes the top three lineup totals."""
    get_best_totals = cache(lambda *pool_args: rosters.best_totals(scored(*pool_args)))
    return lambda slate_id, objective="standard", removed=frozenset(): get_best_totals(
        slate_id, objective, removed
    )


def checked_lineup_totals(lineups: list[dict], pool: list[dict]) -> list[float]:
    return [
        rosters.total(players, "score")
        for players in rosters.check_lineups(lineups, pool)
    ]


def test_top_lineups(result, slates, scored, optimum):
    actual = group_rows(result("top_lineups"), "slate_id")
    assert actual and actual.keys() <= slates.keys()
    for slate_id in slates:
        assert checked_lineup_totals(
            actual[slate_id], scored(slate_id)
        ) == pytest.approx(optimum(slate_id), abs=1e-6)


@pytest.mark.parametrize(
    ("name", "objectives"),
    [
        ("standard_request_lineups", {"standard"}),
        ("vorp_request_lineups", {"vorp"}),
        ("regression_request_lineups", set(fits.MODELS)),
        ("optimal_lineups", {"standard", "vorp", "random_forest", *fits.MODELS}),
    ],
)
def test_request_lineups_are_optimal(
    name, objectives, result, requests, scored, optimum
):
    actual = group_rows(result(name), "request_id")
    matching_requests = {
        request_id: request
        for request_id, request in requests.items()
        if request["objective"] in objectives
    }
    assert actual and actual.keys() <= matching_requests.keys()
    for request_id, request in matching_requests.items():
        pool_args = request["slate_id"], request["objective"], request["removed"]
        assert checked_lineup_totals(
            actual[request_id], scored(*pool_args)
        ) == pytest.approx(optimum(*pool_args), abs=1e-6)
        assert all(
            (row["slate_id"], row.get("objective", pool_args[1])) == pool_args[:2]
            for row in actual[request_id]
        )


def test_score_request_pools(result, requests, scored):
    actual = group_rows(result("score_request_pools"), "request_id")
    for request_id, request in requests.items():
        pool = scored(request["slate_id"], request["objective"], request["removed"])
        unscored = {
            row["row_ord"]
            for row in pool
            if row["position"] is None and request["objective"] == "vorp"
        }
        expected = {
            row["row_ord"]: None if row["row_ord"] in unscored else row["score"]
            for row in pool
        }
        scores = {row["row_ord"]: row["objective_points"] for row in actual[request_id]}
        assert scores == pytest.approx(expected, abs=1e-9)


def test_format_request_lineups(result):
    formatted = {
        (row["request_id"], row["lineup_rank"]): row
        for row in result("format_request_lineups")
    }
    totals = {
        (row["request_id"], row["lineup_rank"]): row["total_points"]
        for row in result("optimal_lineups")
    }
    assert {
        key: float(row["points_text"]) for key, row in formatted.items()
    } == pytest.approx(totals, abs=0.00501)
    for row in formatted.values():
        assert (
            dict(
                Counter(
                    re.findall(r" \((QB|RB|WR|TE|DST)\)(?:, |$)", row["members_text"])
                )
            )
            in rosters.POSITION_MIXES
        )
        assert float(row["salary_text"].removeprefix("$")) <= rosters.CAP


def test_near_optimal_lineups(result, requests, scored, optimum):
    actual = group_rows(result("near_optimal_lineups"), "request_id")
    for request_id, request in requests.items():
        pool_args = request["slate_id"], "standard", request["removed"]
        totals = checked_lineup_totals(actual[request_id], scored(*pool_args))
        expected = optimum(*pool_args)[:1]
        assert totals == pytest.approx(expected, rel=0.01, abs=1e-6)


def test_lineup_outcomes(result, stated, requests, slates, optimum):
    available_slate_ids = {row["slate_id"] for row in stated("available_names")}
    expected = []
    for request_id, request in requests.items():
        slate_id = request["slate_id"]
        removed = request["removed"]
        n_lineups = len(optimum(slate_id, "standard", removed))
        status = (
            "no_data"
            if slate_id not in available_slate_ids
            else "ok" if n_lineups else "infeasible"
        )
        counts = {
            "n_pool": len(slates.get(slate_id, [])) - len(removed),
            "n_removed": len(removed),
        }
        outcome = {"n_lineups": n_lineups, "status": status}
        expected.append(
            {"request_id": request_id, "slate_id": slate_id} | counts | outcome
        )
    assert_same_rows(result("lineup_outcomes"), expected)


def test_exclusion_cost(result, requests, optimum):
    expected = []
    for request_id, request in requests.items():
        slate_id, removed = request["slate_id"], request["removed"]
        full_best, pool_best = (
            next(iter(optimum(slate_id, "standard", excluded)), None)
            for excluded in (frozenset(), removed)
        )
        points = {
            "full_points": full_best,
            "pool_points": pool_best,
            "points_lost": None if pool_best is None else full_best - pool_best,
        }
        if removed:
            expected.append(
                {
                    "request_id": request_id,
                    "slate_id": slate_id,
                    "n_removed": len(removed),
                }
                | points
            )
    assert_same_rows(result("exclusion_cost"), expected, 1e-6)


def test_compare_objectives(result, slates, scored, optimum):
    actual = group_rows(result("compare_objectives"), "slate_id", "objective")
    for slate_id in slates:
        for objective in ("standard", "vorp", *fits.MODELS):
            lineups = actual[slate_id, objective]
            rosters.assert_best_lineups(lineups, scored(slate_id, objective), count=1)
            assert [row["best_avg_points"] for row in lineups] == pytest.approx(
                optimum(slate_id)[:1]
            )


def test_salary_cap_frontier(result, slates, scored):
    actual = group_rows(result("salary_cap_frontier"), "slate_id", "salary_cap")
    for slate_id in slates:
        pool, previous_best = scored(slate_id), None
        frontier = rosters.pareto_frontier(pool, 1)
        for cap in range(40_000, 50_001, 1_000):
            best = max(
                (points for salary, points in frontier if salary <= cap), default=None
            )
            rosters.check_lineups(actual[slate_id, cap], pool, cap=cap)
            points_gained = None if previous_best is None else best - previous_best
            expected = (
                [] if best is None else [pytest.approx([best, points_gained], abs=1e-6)]
            )
            assert [
                [row["total_points"], row["points_gained"]]
                for row in actual[slate_id, cap]
            ] == expected
            previous_best = best


@pytest.mark.parametrize(
    ("name", "is_allowed"),
    [
        ("team_limited_lineups", rosters.within_team_limit),
        ("stacked_lineups", rosters.is_stacked),
    ],
)
def test_constraints_are_enforced_and_only_reduce_score_when_binding(
    name, is_allowed, result, slates, scored
):
    actual = group_rows(result(name), "slate_id")
    baseline = group_rows(result("top_lineups"), "slate_id")
    for slate_id in slates:
        pool = scored(slate_id)
        lineups, unconstrained = (
            rosters.check_lineups(rows[slate_id], pool) for rows in (actual, baseline)
        )
        assert all(map(is_allowed, lineups))
        for lineup, baseline_lineup in zip(lineups, unconstrained):
            assert (
                rosters.total(lineup, "score")
                <= rosters.total(baseline_lineup, "score") + 1e-6
            )
        for best_feasible in list(filter(is_allowed, unconstrained))[:1]:
            assert rosters.total(lineups[0], "score") == pytest.approx(
                rosters.total(best_feasible, "score")
            )


def test_diverse_lineups(result, slates, scored, optimum):
    actual = group_rows(result("diverse_lineups"), "slate_id")
    for slate_id in slates:
        totals = checked_lineup_totals(actual[slate_id], scored(slate_id))
        assert totals[:1] == pytest.approx(optimum(slate_id)[:1])
        assert totals == pytest.approx(sorted(totals, reverse=True))
        member_sets = [set(row["member_rows"]) for row in actual[slate_id]]
        assert all(
            len(members & other) <= 6
            for i, members in enumerate(member_sets)
            for other in member_sets[:i]
        )


def test_projected_lineups(result, slates):
    projected = {
        (row["slate_id"], row["row_ord"]): row["projected_points"]
        for row in result("project_slate_points")
    }
    actual = group_rows(result("projected_lineups"), "slate_id")
    expected_counts = Counter(row["slate_id"] for row in result("team_limited_lineups"))
    assert {slate_id: len(rows) for slate_id, rows in actual.items()} == expected_counts
    for slate_id, lineups in actual.items():
        pool = [
            row | {"score": projected[slate_id, row["row_ord"]]}
            for row in slates[slate_id]
        ]
        assert all(map(rosters.within_team_limit, rosters.check_lineups(lineups, pool)))
        best = max(row["total_points"] for row in lineups)
        assert rosters.best_total_within_team_limit(pool, at_least=best) == best
        for row in lineups:
            assert row["n_usable"] == len(pool)
            assert row["member_points"] == pytest.approx(
                [projected[slate_id, row_ord] for row_ord in row["member_rows"]]
            )


def test_rank_saved_lineups(result, stated, optimum):
    expected = []
    for slate_id, valid_lineups in group_rows(
        [row for row in stated("validate_lineups") if row["legal"]], "slate_id"
    ).items():
        totals = sorted(
            (round(row["total_points"], 6) for row in valid_lineups), reverse=True
        )
        best = optimum(slate_id)[0]
        for row in valid_lineups:
            points = round(row["total_points"], 6)
            rank_fields = {
                "slate_rank": totals.index(points) + 1,
                "n_ranked": len(valid_lineups),
                "shortfall": best - points,
            }
            lineup_fields = {
                "lineup_id": row["lineup_id"],
                "slate_id": slate_id,
                "total_points": points,
                "best_points": best,
            }
            expected.append(lineup_fields | rank_fields)
    assert_same_rows(result("rank_saved_lineups"), expected, 1e-6)


def test_backtest_lineups(result, stated):
    league_by_game = {game["game_id"]: game["league_id"] for game in stated("games")}
    form_points = {
        (row["player_id"], row["game_id"]): row["form_points"]
        for row in stated("recent_form")
    }
    weekly_results = [
        row
        | {
            "league_id": league_by_game[row["game_id"]],
            "form": form_points[row["player_id"], row["game_id"]] or 0.0,
        }
        for row in sorted(
            stated("upsert_weekly_results"), key=lambda row: -row["game_id"]
        )
        if row["salary"] is not None and row["game_id"] in league_by_game
    ]
    actual = group_rows(result("backtest_lineups"), "league_id", "season", "week")
    for week_key, rows in group_rows(
        weekly_results, "league_id", "season", "week"
    ).items():
        players = {
            row["player_id"]: row | {"points": row["points"] or 0.0} for row in rows
        }
        expected, hindsight = (
            rosters.best_totals(list(players.values()), 1, score=s)
            for s in ("form", "points")
        )
        assert [row["expected_points"] for row in actual[week_key]] == pytest.approx(
            expected
        )
        assert [row["hindsight_points"] for row in actual[week_key]] == pytest.approx(
            hindsight
        )
        for row in actual[week_key]:
            lineup = [players[player_id] for player_id in row["member_ids"]]
            assert rosters.is_legal(lineup) and row["n_players"] == len(players)
            assert row["expected_points"] == pytest.approx(
                rosters.total(lineup, "form")
            )
            assert row["actual_points"] == pytest.approx(
                rosters.total(lineup, "points")
            )

"""Test candidate pruning and lineup search against brute-force enumeration of many small edge-case pools."""

import itertools
import random
from statistics import fmean
from unittest.mock import ANY

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from slatewright.lineups import large, selection, shortlist
from slatewright.lineups.requests import RequestPools
from slatewright.lineups.saved import validate
from slatewright.lineups.shortlist import (
    keep_top_labels_per_salary,
    keep_top_per_salary,
    get_slot_depths,
)
from slatewright.operators.cleaning import summarize_readiness, usable_players
from slatewright.operators.exclusions import (
    compute_replacement_levels,
    resolve,
    scored_pools,
)
from slatewright.rules import CLASSIC, RosterRules, Slot
from tests.support import rosters
from tests.support.compare import group_rows, collect_rows
from tests.support.samples import (
    make_df,
    make_single_lineup_slate,
    random_pool,
    request,
    make_slate,
)

# Each pool has one position with far more players than the shortlist depth, so that pruning is exercised.
POOL_SIZES = [
    (2, 4, 5, 2, 2),
    (1, 2, 15, 1, 1),
    (1, 17, 3, 1, 1),
    (1, 2, 4, 24, 1),
    (30, 3, 4, 1, 1),
    (1, 3, 4, 1, 30),
]
POOLS = {
    seed: random_pool(seed, POOL_SIZES[seed % len(POOL_SIZES)]) for seed in range(150)
}


@pytest.fixture(scope="module")
def legal() -> dict[int, list]:
    """Return each pool's legal lineups, sorted by score descending, then by salary and row ordinals ascending."""

    def sort_key(lineup):
        points, salary = (
            sum(round(player[field] * 1e6) for player in lineup)
            for field in ("score", "salary")
        )
        return -points, salary, [player["row_ord"] for player in lineup]

    return {
        seed: sorted(rosters.all_lineups(pool), key=sort_key)
        for seed, pool in POOLS.items()
    }


@pytest.fixture(scope="module")
def players(spark):
    return make_df(
        spark, "slate_players", [row for pool in POOLS.values() for row in pool]
    )


@pytest.fixture(scope="module")
def candidates(players):
    return selection.prepare_candidates(
        usable_players(players), keep=["slate_id", "team"]
    )


def assert_best_lineups(
    lineups_df, legal, count: int, is_allowed=lambda lineup: True
) -> None:
    actual = group_rows(collect_rows(lineups_df), "slate_id")
    for seed, pool in POOLS.items():
        selected = rosters.check_lineups(actual[seed], pool)
        expected = [
            rosters.total(lineup, "score") for lineup in filter(is_allowed, legal[seed])
        ][:count]
        assert [rosters.total(lineup, "score") for lineup in selected] == pytest.approx(
            expected, abs=1e-7
        ), seed
        assert all(map(is_allowed, selected))


@pytest.mark.parametrize("count", [1, 3, 10])
def test_best_lineups(count, candidates, legal):
    assert_best_lineups(selection.best_lineups(candidates, count=count), legal, count)


@pytest.mark.parametrize("per_team", [2, 3, 5])
def test_team_limits(per_team, candidates, legal):
    lineups_df = selection.team_limited_lineups(candidates, per_team=per_team)
    assert_best_lineups(
        lineups_df, legal, 3, lambda lineup: rosters.within_team_limit(lineup, per_team)
    )


def test_stacks(candidates, legal):
    assert_best_lineups(
        selection.stacked_lineups(candidates), legal, 1, rosters.is_stacked
    )


@pytest.mark.parametrize(("count", "overlap"), [(3, 6), (5, 8)])
def test_diverse_lineups_settle_every_tie(count, overlap, candidates, legal):
    actual = collect_rows(
        selection.diverse_lineups(candidates, count=count, overlap=overlap)
    )
    actual = group_rows(sorted(actual, key=lambda row: row["lineup_rank"]), "slate_id")
    for seed in POOLS:
        expected = []
        for lineup in legal[seed]:
            rows = [player["row_ord"] for player in lineup]
            if len(expected) < count and all(
                len(set(rows) & set(previous)) <= overlap for previous in expected
            ):
                expected.append(rows)
        assert [row["member_rows"] for row in actual[seed]] == expected, seed


def test_cap_frontier(candidates, legal):
    caps = [30_000, 45_000, 50_000]
    actual = group_rows(
        collect_rows(selection.cap_frontier(candidates, caps)), "slate_id", "salary_cap"
    )
    for seed in POOLS:
        for cap in caps:
            best = [
                rosters.total(lineup, "score")
                for lineup in legal[seed]
                if rosters.total(lineup, "salary") <= cap
            ][:1]
            assert [row["total_points"] for row in actual[seed, cap]] == pytest.approx(
                best, abs=1e-7
            )


def test_custom_roster_rules(players):
    rules = RosterRules(
        21_000, 4, (Slot("QB", 1, 2), Slot("K", 0, 1), Slot("WR", 1, 2))
    )
    position_counts = [
        {"QB": 2, "K": 0, "WR": 2},
        {"QB": 2, "K": 1, "WR": 1},
        {"QB": 1, "K": 1, "WR": 2},
    ]
    lineups_df = selection.best_lineups(
        selection.prepare_candidates(usable_players(players), rules=rules), rules=rules
    )
    actual = group_rows(collect_rows(lineups_df), "slate_id")
    for seed, pool in POOLS.items():
        expected = sorted(
            rosters.total(lineup, "score")
            for lineup in rosters.all_lineups(pool, 21_000, position_counts)
        )[-3:]
        assert sorted(row["total_points"] for row in actual[seed]) == pytest.approx(
            expected, abs=1e-7
        )


def test_rejects_infeasible_roster_rules():
    with pytest.raises(ValueError, match="No lineup of 12 members"):
        RosterRules(size=12)


def test_requests_that_share_a_slate_get_their_own_optimum(spark, players, legal):
    rng, cases = random.Random(0), {}
    for seed in list(POOLS)[:60]:
        names = sorted({player["name"] for player in POOLS[seed]})
        for _ in range(30 if seed < 3 else 3):
            cases[len(cases)] = (
                seed,
                rng.sample(names, rng.randrange(5)),
                rng.choice(["standard", "vorp"]),
            )
    requests = [
        request(key, seed, ", ".join(names).upper(), method)
        for key, (seed, names, method) in cases.items()
    ]
    pools = RequestPools.build(
        resolve(make_df(spark, "lineup_requests", requests * 2)), players
    )
    actual = group_rows(collect_rows(pools.lineups()), "request_id")

    for key, (seed, names, method) in cases.items():
        pool = [player for player in POOLS[seed] if player["name"] not in names]
        means = {
            name: fmean(p["score"] for p in group)
            for name, group in group_rows(pool, "position").items()
        }
        pool = [
            player
            | {
                "score": player["score"]
                - (method == "vorp") * means[player["position"]]
            }
            for player in pool
        ]
        expected = sorted(
            (rosters.total(lineup, "score") for lineup in rosters.all_lineups(pool)),
            reverse=True,
        )[:3]
        selected = rosters.check_lineups(actual[key], pool)
        assert [rosters.total(lineup, "score") for lineup in selected] == pytest.approx(
            expected, abs=1e-7
        ), key


def test_sample_slate_returns_expected_lineups(spark):
    requests = [
        request(1),
        request(2, method="vorp"),
        request(3, exclude="JOSE NUNEZ, gusra st hale", method="vorp"),
        request(4, method="regression"),
        request(5, method="regression", model="spline"),
        request(6, exclude="Abe Archer,José Núñez"),
        request(7, exclude=",".join(player["name"] for player in make_slate())),
    ]
    players = make_df(spark, "slate_players", make_slate())
    pools = RequestPools.build(
        resolve(make_df(spark, "lineup_requests", requests)), players
    )
    actual = group_rows(
        collect_rows(pools.lineups().orderBy("lineup_rank")), "request_id"
    )
    assert {
        key: [round(row["total_points"], 4) for row in rows]
        for key, rows in actual.items()
    } == {
        1: [131.8, 131.2, 130.4],
        2: [6.25, 5.75, 5.75],
        3: [9.4, 7.7, 7.2],
        4: [140.7842] * 3,
        5: [131.8, 131.2, 130.4],
    }
    assert actual[1][0]["member_rows"] == [1, 3, 4, 5, 8, 9, 10, 13, 14]


def test_shortlist_scales_with_distinct_salaries_not_pool_size(spark):
    pool_df = spark.range(100_000).selectExpr(
        "1 AS slate_id",
        "id AS member_id",
        "int(id % 5) AS slot",
        "double(id % 7) AS salary",
        "rand(1) AS score",
    )
    depths = get_slot_depths(CLASSIC, 3)
    labelled_df = keep_top_labels_per_salary(
        pool_df.withColumn("label", F.col("member_id") % 101),
        ["slate_id"],
        depths,
        spare=2,
    )
    assert keep_top_per_salary(pool_df, ["slate_id"], depths).count() == 7 * sum(depths)
    assert labelled_df.count() == 7 * sum(depth * (depth + 2) for depth in depths)


def test_search_readiness_and_validation_apply_same_exact_salary_cap(spark):
    cases = [
        (["60000000", "-60000000", *["5000"] * 7], 35_000),
        (["5555.5555555"] * 9, 49_999.9999995),
        (["10000.0000004", *["5000.0000004"] * 8], None),
        (["5555.2", *["5555.6"] * 8], 50_000),
        (["1e300", "-1e300", *["7000"] * 7], 49_000),
        (["1e300", "-1e300", *["7200"] * 7], None),
        (["1e308", "1e308", "-1e308", "-1e308", *["10000"] * 5], 50_000),
        (["1e-15", *["6250"] * 8], None),
        (["-1e200", *["9000"] * 8], -1e200),
    ]
    rows = [
        row
        for key, (salaries, _) in enumerate(cases)
        for row in make_single_lineup_slate(key, salaries)
    ]
    players = make_df(spark, "slate_players", rows)
    saved = [
        {"lineup_id": key, "slate_id": key, "member_rows": list(range(9))}
        for key in range(len(cases))
    ]
    usable_df = usable_players(players)
    expected = {key: total for key, (_, total) in enumerate(cases) if total}
    for totals_df in (
        selection.best_lineups(selection.prepare_candidates(usable_df)).select(
            "slate_id", "total_salary"
        ),
        summarize_readiness(players)
        .filter("can_field")
        .select("slate_id", "cheapest_roster"),
        validate(make_df(spark, "saved_lineups", saved), usable_df)
        .filter("legal")
        .select("slate_id", "total_salary"),
    ):
        assert dict(totals_df.collect()) == expected


def test_returns_best_lineups_for_all_and_only_feasible_slates(spark):
    rng, pools = random.Random(1), {}
    boundary_salaries = [
        50_000 / 9,
        5555.5555555,
        5555.5555556,
        5555.555555555555,
        5555.56,
        5555.6,
    ]
    for seed in range(300):
        salary_options = boundary_salaries * 4 + rng.choice(
            [[], [6e7, -6e7], [1e300, -1e300], [5555.55]]
        )
        salaries = (rng.choice(salary_options) for _ in itertools.count())
        pool = random_pool(seed, (1, 3, 4, 2, 2))
        pools[seed] = [
            player | {"salary": salary, "salary_raw": repr(salary)}
            for player, salary in zip(pool, salaries)
        ]
    players = make_df(
        spark, "slate_players", [row for pool in pools.values() for row in pool]
    )
    actual = group_rows(
        collect_rows(
            selection.best_lineups(
                selection.prepare_candidates(usable_players(players))
            )
        ),
        "slate_id",
    )
    assert actual.keys() == {
        row.slate_id
        for row in summarize_readiness(players).filter("can_field").collect()
    }
    assert 30 < len(actual) < 270
    for seed, pool in pools.items():
        expected = sorted(
            (rosters.total(lineup, "score") for lineup in rosters.all_lineups(pool)),
            reverse=True,
        )[:3]
        selected = rosters.check_lineups(
            [row | {"total_salary": ANY} for row in actual[seed]], pool
        )
        assert [rosters.total(lineup, "score") for lineup in selected] == pytest.approx(
            expected, abs=1e-7
        ), seed


def test_excluded_outlier_does_not_affect_replacement_level(spark):
    outlier = make_single_lineup_slate(1, ["1"] * 9)[4] | {
        "row_ord": 9,
        "name": "Big",
        "avg_points_raw": "1e18",
    }
    players = make_df(
        spark, "slate_players", [*make_single_lineup_slate(1, ["5000"] * 9), outlier]
    )
    requests_df = resolve(
        make_df(spark, "lineup_requests", [request(1, exclude="big", method="vorp")])
    )
    levels = compute_replacement_levels(requests_df, usable_players(players)).collect()
    assert [row.replacement_level for row in levels] == pytest.approx(
        [10.3] * 5, abs=1e-14
    )
    assert [
        row.total_points
        for row in RequestPools.build(requests_df, players).lineups().collect()
    ] == pytest.approx([0])
    scored = scored_pools(requests_df, usable_players(players)).collect()
    assert [row.objective_points for row in scored] == pytest.approx([0] * 9)


class TestAcrossTasks:
    """Rerun the tests with most pools on the large-pool code path, using a coarse grid, few seeds and small chunks."""

    @pytest.fixture(autouse=True)
    def small_tasks(self, monkeypatch):
        monkeypatch.setattr(shortlist, "TASK_CANDIDATES", 13)
        for name, value in {
            "GRID_CELLS": 256,
            "SEEDS_PER_SLOT": 3,
            "CANDIDATES_PER_PIECE": 8,
        }.items():
            monkeypatch.setattr(large, name, value)

    def test_best(self, candidates, legal):
        test_best_lineups(3, candidates, legal)

    def test_team_limits(self, candidates, legal):
        test_team_limits(3, candidates, legal)

    def test_stacks(self, candidates, legal):
        test_stacks(candidates, legal)

    def test_diverse(self, candidates, legal):
        test_diverse_lineups_settle_every_tie(3, 6, candidates, legal)

    def test_cap_frontier(self, candidates, legal):
        test_cap_frontier(candidates, legal)

    def test_requests(self, spark, players, legal):
        test_requests_that_share_a_slate_get_their_own_optimum(spark, players, legal)


def test_finds_optimum_for_large_slate_with_convex_scores(spark):
    rng = np.random.default_rng(0)
    slot = rng.choice(5, 20_000, p=[0.12, 0.08, 0.17, 0.25, 0.38])
    salary = rng.integers(2_000, 11_001, 20_000)
    score = 0.003 * salary + 1e-8 * salary**2
    pool = {
        "slate_id": 0 * slot,
        "member_id": range(20_000),
        "slot": slot.astype("int32"),
        "salary": 1.0 * salary,
    }
    actual = selection.best_lineups(
        spark.createDataFrame(pa.table(pool | {"score": score}))
    ).collect()

    # Reference knapsack DP: the best score for each integer salary total, with and without the FLEX slot filled.
    best_by_flex = [np.full(50_001, -np.inf) for _ in range(2)]
    best_by_flex[0][0] = 0
    for slot_index, (_, min_count, max_count) in enumerate(CLASSIC.slots):
        dp = [np.array(best_by_flex), *np.full((max_count, 2, 50_001), -np.inf)]
        for (cost, points), n in itertools.product(
            zip(salary[slot == slot_index], score[slot == slot_index]),
            range(max_count, 0, -1),
        ):
            np.maximum(
                dp[n][:, cost:], dp[n - 1][:, :-cost] + points, out=dp[n][:, cost:]
            )
        best_by_flex = [
            dp[min_count][0],
            np.maximum(
                dp[min_count][1], dp[max_count][0 if max_count > min_count else 1]
            ),
        ]
    assert len({tuple(row.member_rows) for row in actual}) == 3
    assert max(row.total_points for row in actual) == pytest.approx(
        best_by_flex[1].max(), abs=1e-9
    )

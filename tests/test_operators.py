"""Tests for operators on small edge-case inputs. All names are synthetic."""

import random

import pytest

from slatewright.lineups.saved import failed_checks, validate
from slatewright.operators import history
from slatewright.operators.cleaning import (
    summarize_readiness,
    usable_players,
    with_name_counts,
)
from slatewright.operators.exclusions import resolve, suggest_names, unmatched
from slatewright.operators.missing import (
    FillConstant,
    DropRow,
    FillGroupMean,
    handle_missing_values,
)
from slatewright.rules import RosterRules
from tests.support.plans import executed_plan
from tests.support.samples import (
    timestamp_at,
    make_df,
    request,
    make_slate,
    make_weekly_result,
)


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    previous[j] + (source_char != target_char),
                    previous[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_readiness_counts_each_cleaning_step_and_respects_salary_cap(spark):
    players_df = make_df(spark, "slate_players", make_slate())
    assert tuple(summarize_readiness(players_df).first()) == (
        1,
        19,
        18,
        1,
        1,
        16,
        True,
        40_300.0,
        True,
    )
    assert (
        not summarize_readiness(players_df, RosterRules(salary_cap=40_299))
        .first()
        .can_field
    )
    assert (
        summarize_readiness(players_df.filter("position != 'TE'"))
        .first()
        .cheapest_roster
        is None
    )
    with pytest.raises(
        ValueError, match="lacks required columns: name, avg_points_raw"
    ):
        summarize_readiness(players_df.drop("name", "avg_points_raw"))


def test_counts_duplicate_names_in_small_and_large_slates(spark):
    name_expr = "array('Zoë', 'ZOE 2', NULL)[id % 3] AS name"
    players_df = spark.range(12_006).selectExpr(
        "if(id < 6, 1, 2) AS slate_id", "id AS row_ord", name_expr
    )
    counts_df = (
        with_name_counts(players_df)
        .groupBy("slate_id", "normalized_name", "n_namesakes")
        .count()
    )
    expected = {
        (1, "zoe", 4, 4),
        (1, None, 0, 2),
        (2, "zoe", 8_000, 8_000),
        (2, None, 0, 4_000),
    }
    assert set(map(tuple, counts_df.collect())) == expected


def test_exclusions_match_only_available_players(spark):
    requests = [
        request(1, exclude="Live Larson,bad salary,Archer, Abe,ERS,88,88"),
        request(2, 9, exclude="Nobody"),
    ]
    unmatched_df = unmatched(
        resolve(make_df(spark, "lineup_requests", requests)),
        make_df(spark, "slate_players", make_slate()),
    )
    actual = sorted(
        (row.ordinal, row.normalized_name) for row in unmatched_df.collect()
    )
    assert actual == [(0, "live larson"), (2, "archer"), (3, "abe"), (5, ""), (6, "")]


def test_suggests_nearest_name_within_edit_distance_two(spark):
    rng = random.Random(0)

    def add_typos(name: str) -> str:
        for _ in range(rng.randint(1, 3)):
            index = rng.randint(0, len(name))
            name = (
                name[:index]
                + rng.choice(["", "a", "b", "z"])
                + name[index + rng.randint(0, 1) :]
            )
        return name

    names_by_slate = {
        key: ["".join(rng.choices("abc", k=rng.randint(1, 14))) for _ in range(4)]
        for key in range(100)
    }
    players = [
        {"slate_id": key, "name": name}
        for key, names in names_by_slate.items()
        for name in names
    ]
    requests = [
        request(key, key, ",".join(map(add_typos, names * 5)))
        for key, names in names_by_slate.items()
    ]
    result_df = suggest_names(
        resolve(make_df(spark, "lineup_requests", requests)),
        make_df(spark, "slate_players", players),
    )
    rows = result_df.collect()
    assert len(rows) > 1_000
    for row in rows:
        nearest = min(
            (edit_distance(row.normalized_name, name), name)
            for name in names_by_slate[row.request_id]
        )
        assert (row.distance, row.suggestion) == (
            nearest if nearest[0] <= 2 else (None, None)
        ), row


def test_suggest_names_does_not_broadcast_fuzzy_join_keys(spark, tmp_path):
    make_df(spark, "slate_players", make_slate()).write.parquet(
        str(tmp_path / "players")
    )
    requests_df = resolve(
        make_df(spark, "lineup_requests", [request(1, exclude="Abe Arcer")])
    )
    result_df = suggest_names(
        requests_df, spark.read.parquet(str(tmp_path / "players"))
    )
    joins = [
        line
        for line in executed_plan(result_df).splitlines()
        if "Join" in line and "quarters" in line
    ]
    assert joins and not any("Broadcast" in line for line in joins)
    assert [(row.suggestion, row.distance) for row in result_df.collect()] == [
        ("abe archer", 1)
    ]


def test_saved_lineup_validation_reports_failed_checks(spark):
    valid_lineup = [1, 3, 4, 5, 8, 9, 10, 13, 14]
    cases = [
        (valid_lineup[::-1], []),
        ([*valid_lineup, None], ["size"]),
        ([0, *valid_lineup[1:]], ["cap"]),
        ([*valid_lineup[:-1], 16], ["positions"]),
        ([2, *valid_lineup[1:]], ["size", "positions"]),
        (None, ["size", "positions"]),
    ]
    saved = [
        {"lineup_id": lineup_id, "slate_id": 1, "member_rows": rows}
        for lineup_id, (rows, _) in enumerate(cases)
    ]
    result_df = validate(
        make_df(spark, "saved_lineups", saved),
        usable_players(make_df(spark, "slate_players", make_slate())),
    )
    assert [
        row[0]
        for row in result_df.orderBy("lineup_id").select(failed_checks()).collect()
    ] == [c[1] for c in cases]


def test_recent_form_skips_unscored_games_and_superseded_records(spark):
    scores = [10.0, 20.0, 99.0, 30.0, float("inf"), 60.0, 0.0]
    rows = [
        make_weekly_result(1, game, points) for game, points in enumerate(scores)
    ] + [make_weekly_result(1, 2, None, load=1)]
    form_df = history.with_recent_form(
        history.get_latest_results(make_df(spark, "weekly_results", rows * 2))
    )
    assert [
        (row.n_games, row.form_points, row.form_change)
        for row in form_df.orderBy("game_id").collect()
    ] == [
        (0, None, None),
        (1, 10, None),
        *[(2, 15, 10)] * 2,
        *[(3, 20, 10)] * 2,
        (3, 110 / 3, 30),
    ]


def test_roster_join_uses_team_as_of_game_week(spark):
    results_df = make_df(
        spark,
        "weekly_results",
        [make_weekly_result(1, week, 1.0) for week in (1, 2, 4, 5)],
    )
    roster_rows = [
        {"player_id": 1, "season": 2019, "from_week": week, "team": team}
        for week, team in [(2, "A"), (5, "B")]
    ]
    joined_df = history.with_roster_spell(
        results_df, make_df(spark, "rosters", roster_rows * 2)
    ).orderBy("week")
    assert [row.roster_team for row in joined_df.collect()] == [None, "A", "A", "B"]


def test_weather_join_takes_all_fields_from_latest_report_as_of_kickoff(spark):
    results_df = make_df(
        spark,
        "weekly_results",
        [make_weekly_result(1, game, 1.0) for game in (1, 2, 3)],
    )
    games_df = make_df(
        spark, "games", [{"game_id": 1, "kickoff_at": timestamp_at(5)}, {"game_id": 2}]
    )
    readings = [(4, 50, 9), (5, 55, None), (6, 60, 3)]
    reports = [
        {
            "game_id": game,
            "observed_at": timestamp_at(hour),
            "temperature_f": temperature,
            "wind_mph": wind,
        }
        for game in (1, 2, 3)
        for hour, temperature, wind in readings
    ]
    rows = (
        history.with_weather(
            results_df, games_df, make_df(spark, "weather_reports", reports)
        )
        .orderBy("game_id")
        .collect()
    )
    weather = [(row.has_reading, row.temperature_f, row.wind_mph) for row in rows]
    assert weather == [(True, 55, None), (False, None, None), (False, None, None)]


def test_missing_value_strategies_apply_in_order(spark):
    rows = [(1, None, 2), (2, "x", None), (None, "x", 100), (4, "y", None)]
    df = spark.createDataFrame(rows, "a int, b string, c int")
    result_df = handle_missing_values(
        df,
        {
            "a": DropRow(),
            "b": FillConstant("x"),
            "c": FillGroupMean(("b",), otherwise=-1.0),
        },
    )
    actual = sorted(map(tuple, result_df.collect()))
    assert actual == [
        (1, "x", 2.0, True, False),
        (2, "x", 2.0, False, True),
        (4, "y", -1.0, False, True),
    ]

"""Test queries on small inputs against hand-computed results. All names and figures are synthetic."""

import pytest

from slatewright.queries import catalog
from tests.support.samples import (
    timestamp_at,
    request,
    make_slate,
    make_weekly_result,
    write_tables,
)


def make_player(
    row_ord: int, position: str | None, salary: int, points: float | str, **overrides
) -> dict:
    raw_fields = {"salary_raw": str(salary), "avg_points_raw": str(points)}
    return (
        {
            "slate_id": 1,
            "row_ord": row_ord,
            "position": position,
            "name": "ABCDEFG"[row_ord],
        }
        | raw_fields
        | overrides
    )


def make_roster_spell(
    player_id: int, name: str, season: int = 2021, **overrides
) -> dict:
    return {
        "player_id": player_id,
        "season": season,
        "from_week": 1,
        "team": "X",
        "player_name": name,
    } | overrides


def make_play(play_no: int, play_type: str, yards: int | None, **overrides) -> dict:
    return {
        "game_id": 1,
        "play_no": play_no,
        "season": 2020,
        "play_type": play_type,
        "yards": yards,
    } | overrides


# The regression line for the five usable rows is points = salary / 500.
PLAYERS = [
    make_player(0, "QB", 6_000, 12),
    make_player(1, "WR", 4_000, 11),
    make_player(2, "WR", 4_000, 5),
    make_player(3, "TE", 5_000, 11),
    make_player(4, None, 5_000, 9),
    make_player(5, "WR", 4_000, 99, game_info="In Progress"),
    make_player(6, "WR", 4_000, "none"),
]
REQUESTS = [
    request(1, 1, "b, B, a"),
    request(2, 1, "b,nobody"),
    request(3),
    request(3),
    request(4, slate_id=9),
]
PLAYS = 2 * [
    make_play(1, "run", 7, rusher_id=1, yards_to_goal=21),
    make_play(
        2, "pass", 14, receiver_id=1, complete=True, yards_to_goal=14, touchdown=True
    ),
    make_play(3, "pass", 30, receiver_id=2, complete=False),
    make_play(4, "run", None, rusher_id=1, yards_to_goal=20),
    make_play(5, "no_play", 5, rusher_id=1),
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables and return the selected columns as sorted tuples."""

    def run_query(query_name: str, columns: str, **tables) -> list[tuple]:
        result_df = catalog()[query_name](
            spark, write_tables(tmp_path, **{"slate_players": PLAYERS} | tables)
        )
        return sorted(
            map(tuple, result_df.selectExpr(*columns.split("; ")).collect()), key=str
        )

    return run_query


def test_value_over_replacement(run):
    actual = run("player_vorp", "row_ord; replacement_level; vorp")
    assert actual == [(0, 12, 0), (1, 8, 3), (2, 8, -3), (3, 11, 0), (4, None, None)]


def test_slot_eligibility_with_tied_ranks(run):
    actual = run("slot_eligibility", "slot; row_ord; slot_rank")
    assert actual[:3] == [("FLEX", 1, 1), ("FLEX", 2, 3), ("FLEX", 3, 1)]
    assert actual[3:] == [("QB", 0, 1), ("TE", 3, 1), ("WR", 1, 1), ("WR", 2, 2)]


def test_slate_replacement_levels(run):
    actual = run("slate_position_levels", "position; n_players; replacement_level")
    assert actual == [("QB", 1, 12), ("TE", 1, 11), ("WR", 2, 8)]


def test_replacement_levels_after_exclusions(run):
    columns = "request_id; count_rank; position; n_players; replacement_level"
    assert run("request_position_levels", columns, lineup_requests=REQUESTS) == [
        *[(1, 1, "TE", 1, 11), (1, 2, "WR", 1, 5)],
        *[(2, 1, "QB", 1, 12), (2, 2, "TE", 1, 11), (2, 3, "WR", 1, 5)],
        *[(3, 1, "WR", 2, 8), (3, 2, "QB", 1, 12), (3, 3, "TE", 1, 11)],
    ]


def test_undervalued_players(run):
    actual = run(
        "undervalued_players", "position; value_rank; row_ord; round(surplus, 9)"
    )
    assert actual == [
        ("QB", 1, 0, 0),
        ("TE", 1, 3, 1),
        ("WR", 1, 1, 3),
        ("WR", 2, 2, -3),
    ]


def test_most_excluded_players(run):
    columns = "name_rank; normalized_name; n_requests; request_share"
    assert run("most_excluded_players", columns, lineup_requests=REQUESTS) == [
        (1, "b", 2, 2 / 3),
        (2, "a", 1, 1 / 3),
    ]


def test_exposure_counts_only_legal_lineups(run):
    shared_rows = [3, 4, 5, 8, 9, 10, 13]
    extra_rows = [[1, 14], [1, 15], [14, 1], [1, 14], [0, 14], [1]]
    saved_lineups = [
        {"lineup_id": key, "slate_id": 1, "member_rows": shared_rows + rows}
        for key, rows in enumerate(extra_rows)
    ]
    actual = run(
        "player_exposure",
        "row_ord; exposure",
        slate_players=make_slate(),
        saved_lineups=saved_lineups,
    )
    assert dict(actual) == dict.fromkeys([1, *shared_rows], 1.0) | {14: 0.75, 15: 0.25}


def test_links_only_unique_name_matches_in_latest_season(run):
    actual = run(
        "link_slate_players",
        "row_ord; n_candidates; player_id; n_games; form_points",
        slate_players=[row | {"team": "X"} for row in PLAYERS[:4]],
        rosters=[
            make_roster_spell(1, "Á."),
            make_roster_spell(2, "b"),
            make_roster_spell(3, "B"),
            make_roster_spell(4, "C", 2020),
            make_roster_spell(5, "D", team="Y"),
        ],
        weekly_results=[
            make_weekly_result(1, game, points)
            for game, points in enumerate([50.0, 1.0, 2.0, None, 6.0])
        ],
    )
    assert actual == [
        (0, 1, 1, 3, 3),
        (1, 2, None, 0, None),
        (2, 0, None, 0, None),
        (3, 0, None, 0, None),
    ]


def test_play_usage_features(run):
    usage_columns = (
        "player_id; carries; targets; receptions; red_zone_looks; game_share"
    )
    actual = run(
        "play_usage_features",
        f"{usage_columns}; rushing_yards; receiving_yards; touchdowns",
        plays=PLAYS,
    )
    assert actual == [(1, 2, 1, 1, 2, 0.75, 7, 14, 1), (2, 0, 1, 0, 0, 0.25, 0, 0, 0)]


def test_reconciles_box_scores_with_plays(run):
    box_score = {
        "player_id": 1,
        "game_id": 1,
        "carries": 2,
        "targets": 1,
        "rushing_yards": 9,
        "receiving_yards": 14,
    }
    columns = "player_id; statistic; box_value; play_value; reason"
    assert run(
        "reconcile_stats_with_plays",
        columns,
        plays=PLAYS,
        player_stats=[box_score, box_score, box_score | {"game_id": 2}],
    ) == [
        (1, "receptions", None, 1, "null_value"),
        (1, "rushing_yards", 9, 7, "differs"),
        (2, "targets", None, 1, "no_box_score"),
    ]


@pytest.mark.parametrize(
    ("name", "table", "key"),
    [
        ("plays", "plays", "play_no"),
        ("stats", "player_stats", "player_id"),
        ("rosters", "rosters", "player_id"),
    ],
)
def test_load_season_filters_and_deduplicates(run, name, table, key):
    rows = [
        {key: key_value, "season": season}
        for key_value, season in [(1, 2020), (1, 2020), (2, 2019), (3, 2020)]
    ]
    assert run(f"load_season_{name}", f"{key}; season", **{table: rows}) == [
        (1, 2020),
        (3, 2020),
    ]


def test_slate_features_match_late_game_by_local_date(run):
    # 02:00 UTC on 9 September is still 8 September in New York.
    game = {
        "league_id": 1,
        "season": 2021,
        "week": 2,
        "kickoff_at": timestamp_at(-4),
        "home_team": "X",
        "away_team": "Y",
    }
    prior_season_fields = {"season": 2020, "position": "QB", "opponent": "Y"}
    matchup_fields = {"team": "X", "game_info": "Y@X 09/08/2021 10:00PM ET"}
    actual = run(
        "build_slate_features",
        "*",
        slate_players=[
            PLAYERS[0] | matchup_fields,
            PLAYERS[1] | matchup_fields | {"team": "Y"},
            PLAYERS[2] | {"game_info": "Y@X 09/09/2021"},
        ],
        games=[
            game | {"game_id": 8},
            game | {"game_id": 9},
            game | {"game_id": 1, "kickoff_at": None},
        ],
        rosters=[
            make_roster_spell(1, "A", years_exp=4),
            make_roster_spell(1, "A", from_week=3, years_exp=5),
        ],
        weekly_results=[
            make_weekly_result(1, 1, 9.0, **prior_season_fields),
            make_weekly_result(1, 2, 15.0, **prior_season_fields),
            make_weekly_result(1, 8, 99.0, season=2021, week=1),
            make_weekly_result(1, 7, 99.0, season=2021, week=3),
        ],
        player_stats=[{"player_id": 1, "game_id": 2, "carries": 2, "receptions": 1}],
        weather_reports=[
            {
                "game_id": 8,
                "observed_at": timestamp_at(hour),
                "temperature_f": 70 + hour,
                "wind_mph": 3,
            }
            for hour in (-5, -3)
        ],
    )
    assert actual == [
        (1, 0, 1, 8, "Y", 0, 6_000, 12, 6, 2, 3, 1, 4, 65, 3),
        (1, 1, None, 8, "X", -1, 4_000, 0, 0, 0, 0, 0, 0, 65, 3),
        (1, 2, None, None, None, -1, 4_000, 0, 0, 0, 0, 0, 0, 60, 0),
    ]

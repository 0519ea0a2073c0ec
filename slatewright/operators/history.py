"""Enrich weekly results with recent form, box scores, roster history and weather.

Corrections arrive as new loads. A player's *current result* for a game is the most recently loaded version,
and a *scored game* is a current result with non-null points. Unless noted, functions here expect current results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slatewright.functions.numbers import array_mean, finite_or_null
from slatewright.functions.times import utc_date
from slatewright.operators.cleaning import with_match_key
from slatewright.operators.skew import join_lookup, top_n_per_key, with_previous_values

RESULT_KEY = ["player_id", "game_id"]
GAME_ORDER = ["season", "week", "game_id"]
FORM_GAMES = 3

BOX_SCORE_COLUMNS = [
    "passing_yards",
    "carries",
    "rushing_yards",
    "receptions",
    "receiving_yards",
]
_WEATHER_COLUMNS = ["temperature_f", "wind_mph", "sky"]


def get_latest_results(raw_results: DataFrame) -> DataFrame:
    """Deduplicate results across loads, keeping the entire latest row. NaN and infinite points become null."""
    return top_n_per_key(raw_results, RESULT_KEY, [F.desc("loaded_at")], 1).withColumn(
        "points", finite_or_null(F.col("points"))
    )


def with_recent_form(results: DataFrame, games: int = FORM_GAMES) -> DataFrame:
    """Add rolling metrics over the player's previous ``games`` scored games, across seasons and teams.

    ``n_games`` is the game count, ``form_points`` the mean points, ``form_change`` the latest score minus the
    one before it, and ``last_game_id`` the ID of the latest of those games.
    """
    return _with_form_metrics(
        _with_previous_scored_games(results, max(games, 2)), games
    )


def compute_upcoming_form(
    upcoming_games: DataFrame, results: DataFrame, games: int = FORM_GAMES
) -> DataFrame:
    """Return the season, week and pre-game form metrics for each player and game in ``upcoming_games``."""
    upcoming_df = (
        upcoming_games.select("player_id", *GAME_ORDER)
        .dropna()
        .distinct()
        .withColumn("is_coming", F.lit(True))
    )
    history_df = results.select("player_id", *GAME_ORDER, "points")
    lookback_df = _with_previous_scored_games(
        history_df.unionByName(upcoming_df, allowMissingColumns=True), max(games, 2) + 1
    )
    # Ignore any existing result for the same game, since a new result would supersede it.
    other_games = F.filter("previous", lambda game: game["game_id"] != F.col("game_id"))
    return _with_form_metrics(
        lookback_df.filter("is_coming").select(
            "player_id", *GAME_ORDER, other_games.alias("previous")
        ),
        games,
    )


def _with_previous_scored_games(results: DataFrame, n: int) -> DataFrame:
    scored_game = F.when(F.col("points").isNotNull(), F.struct("points", "game_id"))
    return with_previous_values(
        results, "player_id", GAME_ORDER, scored_game, n, cut_on="game_id"
    )


def _with_form_metrics(lookback_df: DataFrame, games: int) -> DataFrame:
    points = F.col("previous.points")
    recent_points = F.slice(points, 1, games)
    form_cols = {
        "n_games": F.array_size(recent_points),
        "form_points": array_mean(recent_points),
        "form_change": F.get(points, 0) - F.get(points, 1),
        "last_game_id": F.get("previous.game_id", 0),
    }
    return lookback_df.withColumns(form_cols).drop("previous")


def compute_latest_form(results: DataFrame, games: int = FORM_GAMES) -> DataFrame:
    """Compute current ``n_games``, ``form_points``, ``last_game_id`` and ``last_points`` per player with a scored game."""
    scored_games = results.filter(F.col("points").isNotNull())
    games_by_recency = F.sort_array(
        F.collect_list(F.struct("place", "game_id", "points"))
    )
    return (
        top_n_per_key(
            scored_games,
            ["player_id"],
            [F.desc(name) for name in GAME_ORDER],
            games,
            "place",
        )
        .groupBy("player_id")
        .agg(games_by_recency.alias("latest"))
        .select(
            "player_id",
            F.array_size("latest").alias("n_games"),
            array_mean(F.col("latest.points")).alias("form_points"),
            F.get("latest.game_id", 0).alias("last_game_id"),
            F.get("latest.points", 0).alias("last_points"),
        )
    )


def with_league(results: DataFrame, games: DataFrame) -> DataFrame:
    """Add ``league_id``, which is null for games missing from the schedule."""
    return join_lookup(
        results, games.select("game_id", "league_id"), ["game_id"], "left"
    )


def with_box_score(results: DataFrame, stats: DataFrame) -> DataFrame:
    """Add ``has_stats`` and the player's main box score statistics."""
    box_scores = stats.select(
        *RESULT_KEY, F.lit(True).alias("has_stats"), *BOX_SCORE_COLUMNS
    ).dropDuplicates(RESULT_KEY)
    return results.join(box_scores, RESULT_KEY, "left").fillna({"has_stats": False})


def with_roster_spell(results: DataFrame, rosters: DataFrame) -> DataFrame:
    """Add ``has_roster``, ``player_name``, ``roster_team`` and ``years_exp`` from the roster record effective that week.

    Records are converted to non-overlapping week ranges, so at most one matches per player, season and week.
    """
    keys = ["player_id", "season"]
    roster_periods = (
        rosters.select(
            *keys,
            "from_week",
            "player_name",
            F.col("team").alias("roster_team"),
            "years_exp",
        )
        .distinct()
        .withColumn(
            "next_from_week",
            F.lead("from_week").over(Window.partitionBy(keys).orderBy("from_week")),
        )
    )
    is_effective = F.expr(
        "from_week <= week AND (next_from_week IS NULL OR week < next_from_week)"
    )
    joined_df = join_lookup(results, roster_periods, keys, "left", also=is_effective)
    return joined_df.withColumn("has_roster", F.col("from_week").isNotNull()).drop(
        "from_week", "next_from_week"
    )


def with_latest_weather_report(games: DataFrame, reports: DataFrame) -> DataFrame:
    """Add each game's latest weather report as of kickoff and ``has_reading``, which is null if there is none."""
    kickoffs = games.select("game_id", "kickoff_at")
    pregame_reports = join_lookup(
        reports, kickoffs, ["game_id"], also=F.col("observed_at") <= F.col("kickoff_at")
    )
    latest_reports = top_n_per_key(
        pregame_reports, ["game_id"], [F.desc("observed_at")], 1
    )
    return games.join(
        latest_reports.select(
            "game_id", F.lit(True).alias("has_reading"), *_WEATHER_COLUMNS
        ),
        "game_id",
        "left",
    )


def with_weather(results: DataFrame, games: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``roof``, ``has_reading`` and the game's latest weather report as of kickoff."""
    game_weather = with_latest_weather_report(games, reports).select(
        "game_id", "roof", "has_reading", *_WEATHER_COLUMNS
    )
    return join_lookup(results, game_weather, ["game_id"], "left").fillna(
        {"has_reading": False}
    )


def with_player_id(
    usable_df: DataFrame, rosters: DataFrame, player_attributes: DataFrame | None = None
) -> DataFrame:
    """Add ``player_id``, matched by name and team in the latest season, and any ``player_attributes`` columns.

    ``n_candidates`` is the number of matching players. Ambiguous matches get a null ``player_id``.
    """
    keys = ["team", "normalized_name"]
    latest_rosters = rosters.filter(
        F.col("season") == rosters.agg(F.max("season")).scalar()
    )
    id_lookup = (
        with_match_key(
            latest_rosters.select(
                "player_id", "team", F.col("player_name").alias("name")
            )
        )
        .filter(F.col("normalized_name") != "")
        .groupBy(keys)
        .agg(
            F.count_distinct("player_id").cast("int").alias("n_candidates"),
            F.min("player_id").alias("player_id"),
        )
        .withColumn("player_id", F.when(F.col("n_candidates") == 1, F.col("player_id")))
    )
    if player_attributes is not None:
        id_lookup = join_lookup(id_lookup, player_attributes, ["player_id"], "left")
    joined_df = join_lookup(with_match_key(usable_df), id_lookup, keys, "left")
    return joined_df.fillna({"n_candidates": 0}).drop("normalized_name")


def with_player_history(
    usable_df: DataFrame, rosters: DataFrame, results: DataFrame
) -> DataFrame:
    """Apply ``with_player_id`` and add ``n_games`` and ``form_points`` from ``compute_latest_form``."""
    latest_form = compute_latest_form(results).select(
        "player_id", "n_games", "form_points"
    )
    return with_player_id(usable_df, rosters, latest_form).fillna({"n_games": 0})


def with_upcoming_game(usable_df: DataFrame, games: DataFrame) -> DataFrame:
    """Add ``game_id``, ``season``, ``week`` and ``opponent`` for the game referenced by ``game_info``.

    ``game_info`` starts with a label such as 'AWAY@HOME 10/03/2021', dated in New York time. If several games
    match, the one with the lowest ID is used.
    """
    game_date = F.date_format(
        utc_date(F.from_utc_timestamp("kickoff_at", "America/New_York")), "MM/dd/yyyy"
    )
    labels = games.groupBy(
        F.concat("away_team", F.lit("@"), "home_team", F.lit(" "), game_date).alias(
            "label"
        )
    )
    labels = labels.agg(
        F.min(F.struct("game_id", "season", "week", "home_team", "away_team")).alias(
            "game"
        )
    )
    # Every label ends in a date, so only prefixes of game_info that end in a date need to be looked up.
    game_info_df = (
        usable_df.select("game_info")
        .distinct()
        .withColumn("parts", F.split("game_info", r"(?<= \d\d/\d\d/\d{4})"))
    )
    prefixes = F.transform(
        "parts", lambda _, index: F.array_join(F.slice("parts", 1, index + 1), "")
    )
    matches = join_lookup(
        game_info_df.select("game_info", F.explode(prefixes).alias("label")),
        labels,
        ["label"],
    )
    joined_df = join_lookup(
        usable_df,
        matches.groupBy("game_info").agg(F.min("game").alias("game")),
        ["game_info"],
        "left",
    )
    home = F.col("game.home_team")
    away = F.col("game.away_team")
    opponent = F.when(F.col("team") == home, away).when(F.col("team") == away, home)
    return joined_df.select(
        *usable_df.columns,
        "game.game_id",
        "game.season",
        "game.week",
        opponent.alias("opponent"),
    )

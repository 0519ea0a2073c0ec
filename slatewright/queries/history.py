"""Queries on historical games: results, features, plays and the models trained on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slatewright.models import points
from slatewright.operators import defense, history, plays
from slatewright.operators.history import RESULT_KEY
from slatewright.operators.missing import handle_missing_values
from slatewright.plans import history as jobs
from slatewright.queries.players import clean_players
from slatewright.session import scratch_dir
from slatewright.sources.tables import read_seasons, read_table


def _read_current_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.get_latest_results(read_table(spark, data_dir, "weekly_results"))


def upsert_weekly_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all loads into the history table over two runs and return the current results."""
    return jobs.upsert_results(spark, data_dir, scratch_dir(spark, "history"), runs=2)


def export_results_csv(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] = (2019,)
) -> DataFrame:
    """Export the current results for ``seasons`` to CSV and read them back."""
    return jobs.export_results(spark, data_dir, scratch_dir(spark, "export"), seasons)


def archive_history_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and archive the history, returning counts of rows read and stored per table and season."""
    return jobs.archive_history(spark, data_dir, scratch_dir(spark, "archive"))


def load_season_plays(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] = (2020,)
) -> DataFrame:
    """Load deduplicated plays for ``seasons``, omitting the game clock and down columns."""
    situation_cols = [
        "season",
        "week",
        "offense",
        "defense",
        "play_type",
        "yards_to_goal",
    ]
    outcome_cols = [
        "passer_id",
        "rusher_id",
        "receiver_id",
        "complete",
        "yards",
        "touchdown",
        "note",
    ]
    return read_seasons(
        spark,
        data_dir,
        "plays",
        seasons,
        [*plays.PLAY_KEY, *situation_cols, *outcome_cols],
    )


def load_season_stats(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] = (2020,)
) -> DataFrame:
    """Load deduplicated box scores for ``seasons``."""
    return read_seasons(spark, data_dir, "player_stats", seasons)


def load_season_rosters(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] = (2020,)
) -> DataFrame:
    """Load deduplicated roster stints for ``seasons``."""
    return read_seasons(spark, data_dir, "rosters", seasons)


def merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current result to its league, its box score and the roster stint active that week."""
    merged = (
        _read_current_results(spark, data_dir)
        .transform(history.with_box_score, read_table(spark, data_dir, "player_stats"))
        .transform(history.with_league, read_table(spark, data_dir, "games"))
        .transform(history.with_roster_spell, read_table(spark, data_dir, "rosters"))
    )
    result_cols = [*RESULT_KEY, "season", "week", "league_id", "salary", "points"]
    return merged.select(
        *result_cols,
        "has_stats",
        *history.BOX_SCORE_COLUMNS,
        "has_roster",
        "player_name",
        "roster_team",
        "years_exp",
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current results that have points, with missing positions and salaries imputed and flagged."""
    return handle_missing_values(
        _read_current_results(spark, data_dir).select(
            *RESULT_KEY, "season", "position", "salary", "points"
        )
    )


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean and trend of points over a player's last three scored games before each game."""
    form = history.with_recent_form(_read_current_results(spark, data_dir))
    return form.select(
        *RESULT_KEY, "season", "week", "n_games", "form_points", "form_change"
    )


def opponent_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank defenses by points allowed within each league, season and position."""
    return defense.defense_ranks(
        _read_current_results(spark, data_dir), read_table(spark, data_dir, "games")
    )


def adjusted_defense_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each defense's points allowed per season, adjusted for the players it faced."""
    return defense.adjusted_ratings(_read_current_results(spark, data_dir))


def attach_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current result to its game's roof type and the latest weather report as of kickoff."""
    results = (
        read_table(spark, data_dir, "weekly_results").select(RESULT_KEY).distinct()
    )
    games = read_table(spark, data_dir, "games")
    reports = read_table(spark, data_dir, "weather_reports")
    return history.with_weather(results, games, reports)


def encode_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each current result's position as a label index and a one-hot vector."""
    return jobs.encode_result_positions(spark, data_dir, scratch_dir(spark, "encoding"))


def link_slate_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each usable slate row to a player by name and team, and add that player's latest form."""
    rosters = read_table(spark, data_dir, "rosters")
    linked = history.with_player_history(
        clean_players(spark, data_dir), rosters, _read_current_results(spark, data_dir)
    )
    return linked.select(
        "slate_id", "row_ord", "n_candidates", "player_id", "n_games", "form_points"
    )


def play_usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's carries, targets, resulting production and usage share per game."""
    return plays.with_game_share(
        plays.aggregate_workloads(read_table(spark, data_dir, "plays"))
    )


def reconcile_stats_with_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discrepancies between box scores and play-by-play records."""
    return plays.reconcile_box_scores(
        read_table(spark, data_dir, "player_stats"),
        read_table(spark, data_dir, "plays"),
    )


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the ten pre-game features and points label for each result with a salary and points."""
    return jobs.write_training_table(spark, data_dir, scratch_dir(spark, "training"))


def build_slate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the player, upcoming game, opponent and ten features for each usable slate row."""
    return jobs.write_slate_features(
        spark, data_dir, scratch_dir(spark, "slate-features")
    )


def forest_points_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest season's points with a random forest trained on earlier seasons."""
    return points.predict_latest_season(
        jobs.read_training_table(spark, data_dir), points.random_forest
    )


def boosted_points_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest season's points with gradient-boosted trees trained on earlier seasons."""
    return points.predict_latest_season(
        jobs.read_training_table(spark, data_dir), points.boosted_trees
    )


def neural_points_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest season's points with a small neural network trained on earlier seasons."""
    return points.predict_latest_season(
        jobs.read_training_table(spark, data_dir), points.neural_network
    )


def cross_validate_points_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-fold cross-validation errors, split by player, for two baselines, random forest and boosted trees."""
    return jobs.compare_points_models(
        spark, data_dir, scratch_dir(spark, "model-comparison")
    )


def project_slate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project points for each usable slate row from its salary, position and form."""
    rosters = read_table(spark, data_dir, "rosters")
    projected = points.with_projection(
        clean_players(spark, data_dir), rosters, _read_current_results(spark, data_dir)
    )
    return projected.select(
        "slate_id",
        "row_ord",
        "position",
        "salary",
        "player_id",
        "form_points",
        "projected_points",
    )

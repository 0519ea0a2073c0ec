"""Queries on per-slate lineups: optimization under various constraints and analysis of user-saved lineups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slatewright.lineups import saved, selection, studies
from slatewright.operators.history import get_latest_results
from slatewright.plans.lineups import (
    check_saved_lineups,
    lineups_from_links,
    project_and_select,
)
from slatewright.queries.players import clean_players
from slatewright.session import scratch_dir
from slatewright.sources.tables import read_table

FRONTIER_CAPS = range(40_000, 50_001, 1_000)

_LINEUP_COLUMNS = ["member_rows", "total_points", "total_salary"]


def _load_candidates(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return selection.prepare_candidates(
        clean_players(spark, data_dir), keep=["slate_id", *keep]
    )


def _load_lineups_and_players(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "saved_lineups").drop("saved_at"), clean_players(
        spark, data_dir
    )


def top_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three lineups per slate by average points."""
    return selection.best_lineups(_load_candidates(spark, data_dir)).select(
        "slate_id", "lineup_rank", *_LINEUP_COLUMNS
    )


def team_limited_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three lineups per slate with at most three players from any one team."""
    lineups = selection.team_limited_lineups(_load_candidates(spark, data_dir, "team"))
    return lineups.select("slate_id", "lineup_rank", *_LINEUP_COLUMNS)


def stacked_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best lineup per slate that stacks the quarterback with a receiver from the same team."""
    return selection.stacked_lineups(_load_candidates(spark, data_dir, "team"))


def diverse_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select three lineups per slate, each the best that shares at most six players with each earlier lineup."""
    return selection.diverse_lineups(_load_candidates(spark, data_dir)).select(
        "slate_id", "lineup_rank", *_LINEUP_COLUMNS
    )


def salary_cap_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slate's best lineup at salary caps from 40,000 to 50,000, with the marginal points per 1,000."""
    frontier = selection.cap_frontier(_load_candidates(spark, data_dir), FRONTIER_CAPS)
    return frontier.select("slate_id", "salary_cap", *_LINEUP_COLUMNS, "points_gained")


def compare_objectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each slate's best lineup under five objectives against the maximum achievable average points."""
    comparison = studies.best_by_objective(clean_players(spark, data_dir))
    return comparison.select(
        "slate_id", "objective", *_LINEUP_COLUMNS, "total_avg_points", "best_avg_points"
    )


def backtest_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest lineups selected by recent form against the hindsight-optimal lineup for each past week."""
    results = get_latest_results(read_table(spark, data_dir, "weekly_results"))
    return studies.backtest(results, read_table(spark, data_dir, "games"))


def contest_link_to_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the top three lineups for each linked slate directly from its latest raw download."""
    return lineups_from_links(spark, data_dir, scratch_dir(spark, "linked-lineups"))


def projected_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three team-limited lineups per slate by points projected from past games."""
    return project_and_select(spark, data_dir, scratch_dir(spark, "projected-lineups"))


def lineup_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player records for each saved lineup, in list order."""
    return saved.members(*_load_lineups_and_players(spark, data_dir)).select(
        "lineup_id",
        "row_ord",
        "member_no",
        "slate_id",
        "name",
        "position",
        "team",
        "salary",
        "avg_points",
    )


def validate_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved lineup's totals and validate it against the roster size, salary cap and position limits."""
    return check_saved_lineups(spark, data_dir, scratch_dir(spark, "lineup-checks"))


def format_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each saved lineup as display text."""
    return saved.as_text(*_load_lineups_and_players(spark, data_dir))


def rank_saved_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank valid saved lineups within each slate and compute their gap to the optimal lineup."""
    return saved.standings(*_load_lineups_and_players(spark, data_dir))


def player_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of a slate's valid saved lineups that include each player."""
    return saved.compute_exposure(*_load_lineups_and_players(spark, data_dir))


def approx_distinct_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct saved lineups per slate."""
    return saved.estimate_distinct_lineups(read_table(spark, data_dir, "saved_lineups"))

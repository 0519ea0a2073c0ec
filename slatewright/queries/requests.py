"""Queries on lineup requests: their settings, exclusions, player pools and responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewright.functions.display import lineup_texts
from slatewright.lineups.documents import with_records
from slatewright.lineups.requests import RequestPools
from slatewright.models.salary import EXACT_MODELS
from slatewright.operators import exclusions
from slatewright.operators.skew import ensure_min_partitions
from slatewright.plans.requests import answer_requests, refresh_and_answer
from slatewright.queries.players import clean_players
from slatewright.session import scratch_dir
from slatewright.sources.tables import read_table

_LINEUP_COLUMNS = ["member_rows", "total_points", "total_salary"]


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return exclusions.resolve(read_table(spark, data_dir, "lineup_requests"))


def _build_request_pools(
    spark: SparkSession, data_dir: str, *objectives: str
) -> RequestPools:
    requests = _load_requests(spark, data_dir)
    filtered_requests = (
        requests.filter(F.col("objective").isin(*objectives))
        if objectives
        else requests
    )
    return RequestPools.build(
        filtered_requests,
        ensure_min_partitions(read_table(spark, data_dir, "slate_players")),
    )


def parse_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each request's excluded names into rows with their normalized join keys."""
    return exclusions.explode_exclusions(_load_requests(spark, data_dir)).drop(
        "slate_id"
    )


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with defaults applied, its effective objective and whether that is a fallback."""
    n_exclusions = F.array_size("typed_names").cast("bigint")
    return (
        _load_requests(spark, data_dir)
        .withColumn("n_exclusions", n_exclusions)
        .drop("typed_names")
    )


def exclude_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each request's player pool: the usable players in its slate minus its exclusions."""
    pools = exclusions.build_request_pools(
        _load_requests(spark, data_dir), clean_players(spark, data_dir).drop("team")
    )
    return pools.select(
        "request_id", "row_ord", "slate_id", "name", "position", "salary", "avg_points"
    )


def score_request_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each player in a request's pool under that request's objective, to help explain its lineups."""
    pools = exclusions.scored_pools(
        _load_requests(spark, data_dir), clean_players(spark, data_dir).drop("team")
    )
    return pools.select(
        "request_id",
        "row_ord",
        "slate_id",
        "objective",
        "position",
        "salary",
        "avg_points",
        "objective_points",
    )


def unmatched_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the excluded names that match no available player in the request's slate."""
    return exclusions.unmatched(
        _load_requests(spark, data_dir), read_table(spark, data_dir, "slate_players")
    )


def suggest_exclusion_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a player name within an edit distance of two for each unmatched exclusion."""
    return exclusions.suggest_names(
        _load_requests(spark, data_dir), read_table(spark, data_dir, "slate_players")
    )


def most_excluded_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently excluded players per slate."""
    return exclusions.top_excluded_names(
        _load_requests(spark, data_dir), read_table(spark, data_dir, "slate_players")
    )


def request_position_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the player count and replacement level per position in each request's pool."""
    return exclusions.compute_replacement_levels(
        _load_requests(spark, data_dir), clean_players(spark, data_dir)
    )


def standard_request_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three lineups by average points for requests that specify or fall back to that objective."""
    return (
        _build_request_pools(spark, data_dir, "standard")
        .lineups()
        .select("request_id", "lineup_rank", "slate_id", *_LINEUP_COLUMNS)
    )


def vorp_request_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three lineups by value over replacement, computed after exclusions, for ``vorp`` requests."""
    lineups = _build_request_pools(spark, data_dir, "vorp").lineups()
    return lineups.select(
        "request_id", "lineup_rank", "slate_id", *_LINEUP_COLUMNS, "total_avg_points"
    )


def regression_request_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three lineups by predicted points for requests using a linear, quadratic or decision tree model."""
    lineups = _build_request_pools(spark, data_dir, *EXACT_MODELS).lineups()
    return lineups.select(
        "request_id", "lineup_rank", "slate_id", "objective", *_LINEUP_COLUMNS
    )


def near_optimal_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid lineup per request, guaranteed to be within a 1% optimality gap on average points."""
    lineups = (
        _build_request_pools(spark, data_dir)
        .by_average_points()
        .lineups(count=1, gap=0.01)
    )
    return lineups.select("request_id", "slate_id", *_LINEUP_COLUMNS)


def lineup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's lineup count and a status that distinguishes an infeasible pool from missing data."""
    outcomes = _build_request_pools(spark, data_dir).outcomes()
    return outcomes.select(
        "request_id", "slate_id", "n_pool", "n_removed", "n_lineups", "status"
    )


def exclusion_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average points each request loses because of its exclusions."""
    return _build_request_pools(spark, data_dir).exclusion_costs()


def format_request_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each request's top three lineups as display text: players, objective total and salary."""
    pools = _build_request_pools(spark, data_dir)
    lineups = with_records(pools.lineups(), pools.players, ["request_id"]).filter(
        "error IS NULL"
    )
    return lineups.select(
        "request_id",
        "lineup_rank",
        *lineup_texts(F.col("lineup"), points="objective_points"),
    )


def optimal_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's top three lineups under its objective and exclusions, read back from its response."""
    responses = answer_requests(spark, data_dir, scratch_dir(spark, "answers"))
    return responses.filter("lineup_rank > 0").drop("file_id", "status", "n_pool")


def refresh_and_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each linked slate from its latest download, then return each request's outcome and lineups."""
    responses = refresh_and_answer(
        spark, data_dir, scratch_dir(spark, "refreshed-answers")
    )
    return responses.drop("total_avg_points", "solver_status")

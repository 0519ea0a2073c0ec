"""Queries that run the streaming jobs by replaying entire stored tables in multiple micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slatewright.session import scratch_dir
from slatewright.sources.tables import read_table
from slatewright.streaming.history import DefenseTotals, PlayerForm
from slatewright.streaming.lineups import (
    LineupChecks,
    LineupRequests,
    RefreshedRequests,
)
from slatewright.streaming.slates import ContestLinks, SlateRefresh


def stream_slate_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all downloads and return each slate's current file, row counts and linear fit."""
    return SlateRefresh(spark, scratch_dir(spark, "slate-refresh")).replay(data_dir)


def stream_contest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each resolved link to its matching download within one day and report the latency."""
    return ContestLinks(spark, scratch_dir(spark, "contest-links")).replay(data_dir)


def stream_lineup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each request once on arrival and return its outcome and best lineup."""
    players = read_table(spark, data_dir, "slate_players")
    return LineupRequests(spark, scratch_dir(spark, "lineup-requests"), players).replay(
        data_dir
    )


def stream_refreshed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's outcome and best lineup, using the player list as of the request time."""
    players = read_table(spark, data_dir, "slate_players")
    return RefreshedRequests(
        spark, scratch_dir(spark, "refreshed-requests"), players
    ).replay(data_dir)


def stream_lineup_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count saved, valid and over-cap lineups per slate and hour."""
    players = read_table(spark, data_dir, "slate_players")
    return LineupChecks(spark, scratch_dir(spark, "lineup-checks"), players).replay(
        data_dir
    )


def stream_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all results and corrections and return each player's latest scored game and recent form."""
    return PlayerForm(spark, scratch_dir(spark, "player-form")).replay(data_dir)


def stream_defense_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rushing and passing yards and touchdowns allowed per defense and season."""
    return DefenseTotals(spark, scratch_dir(spark, "defense-totals")).replay(data_dir)

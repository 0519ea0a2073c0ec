"""Schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "slate_players": (
        "slate_id bigint, row_ord bigint, position string, name string, source_id bigint, salary_raw string, "
        "game_info string, team string, avg_points_raw string"
    ),
    "player_files": (
        "file_id bigint, slate_id bigint, fetched_at timestamp, landed_at timestamp, http_status int, body string"
    ),
    "contest_pages": "page_id bigint, submitted_at timestamp, contest_url string, http_status int, html string",
    "contest_listings": "listing_id bigint, fetched_at timestamp, payload string",
    "lineup_requests": (
        "request_id bigint, slate_id bigint, requested_at timestamp, exclude_players string, "
        "optimization_method string, model_type string"
    ),
    "saved_lineups": "lineup_id bigint, slate_id bigint, saved_at timestamp, member_rows array<bigint>",
    "games": (
        "game_id bigint, league_id bigint, season int, week int, kickoff_at timestamp, home_team string, "
        "away_team string, roof string"
    ),
    "weather_reports": "game_id bigint, observed_at timestamp, temperature_f int, wind_mph int, sky string",
    "rosters": (
        "player_id bigint, season int, from_week int, team string, position string, player_name string, "
        "years_exp int, weight_lb int"
    ),
    "weekly_results": (
        "player_id bigint, game_id bigint, season int, week int, team string, opponent string, position string, "
        "salary int, points double, loaded_at timestamp"
    ),
    "player_stats": (
        "player_id bigint, game_id bigint, season int, week int, pass_attempts int, passing_yards int, "
        "passing_tds int, carries int, rushing_yards int, rushing_tds int, targets int, receptions int, "
        "receiving_yards int, receiving_tds int, turnovers int"
    ),
    "plays": (
        "game_id bigint, play_no bigint, season int, week int, played_at timestamp, offense string, defense string, "
        "qtr int, down int, yards_to_go int, yards_to_goal int, play_type string, passer_id bigint, "
        "rusher_id bigint, receiver_id bigint, complete boolean, yards int, touchdown boolean, note string"
    ),
}


def column_names(table: str) -> list[str]:
    return [field.split()[0] for field in SCHEMAS[table].split(", ")]


def require_columns(df: DataFrame, required: Iterable[str], source_name: str) -> None:
    """Raise a ValueError listing any required columns that are missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(f"{source_name} lacks required columns: {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, a file or a directory, with its declared schema.

    A missing column would silently be read as null, so the columns are first validated against one Parquet footer.
    """
    path = f"{data_dir}/{table}.parquet"
    require_columns(spark.read.parquet(path), column_names(table), path)
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_seasons(
    spark: SparkSession,
    data_dir: str,
    table: str,
    seasons: Iterable[int],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read the distinct rows of a history table for the given ``seasons``. ``columns`` must include the table's key."""
    df = read_table(spark, data_dir, table)
    return (
        df.filter(df["season"].isin(list(seasons)))
        .select(*(columns or df.columns))
        .distinct()
    )

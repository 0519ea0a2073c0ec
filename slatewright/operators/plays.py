"""Aggregate play-by-play records per player and reconcile them with box scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.operators.skew import join_lookup

PLAY_KEY = ["game_id", "play_no"]
COMPARED_STATISTICS = [
    "carries",
    "targets",
    "receptions",
    "rushing_yards",
    "receiving_yards",
]


def aggregate_workloads(plays: DataFrame) -> DataFrame:
    """Aggregate carries, targets, receptions, yards, red zone looks and touchdowns per game and rusher or receiver."""
    is_carry = F.col("play_type") == "run"
    is_target = F.col("play_type") == "pass"
    opportunities = (
        plays.filter(F.col("play_type").isin("run", "pass"))
        .select(
            *PLAY_KEY,
            F.when(is_carry, F.col("rusher_id"))
            .otherwise(F.col("receiver_id"))
            .alias("player_id"),
            is_carry.alias("carried"),
            (is_target & F.col("complete")).alias("caught"),
            F.coalesce("yards", F.lit(0)).alias("yards"),
            (F.col("yards_to_goal") <= 20).alias("red_zone"),
            "touchdown",
        )
        .filter(F.col("player_id").isNotNull())
        .distinct()
    )
    return opportunities.groupBy("game_id", "player_id").agg(
        F.count_if("carried").alias("carries"),
        F.count_if(~F.col("carried")).alias("targets"),
        F.count_if("caught").alias("receptions"),
        F.sum(F.when(F.col("carried"), F.col("yards")).otherwise(0)).alias(
            "rushing_yards"
        ),
        F.sum(F.when(F.col("caught"), F.col("yards")).otherwise(0)).alias(
            "receiving_yards"
        ),
        F.count_if("red_zone").alias("red_zone_looks"),
        F.count_if("touchdown").alias("touchdowns"),
    )


def with_game_share(workloads: DataFrame) -> DataFrame:
    """Add ``game_share``, the player's carries and targets as a fraction of the game total for both teams."""
    opportunities = F.col("carries") + F.col("targets")
    game_totals = workloads.groupBy("game_id").agg(
        F.sum(opportunities).alias("game_looks")
    )
    joined_df = join_lookup(workloads, game_totals, ["game_id"])
    return joined_df.withColumn("game_share", opportunities / F.col("game_looks")).drop(
        "game_looks"
    )


def reconcile_box_scores(stats: DataFrame, plays: DataFrame) -> DataFrame:
    """Return one row per game, player and statistic where the box score differs from the play-by-play total.

    Only games with play-by-play data are compared. A missing box score value is treated as 0.
    """
    keys = ["game_id", "player_id"]
    stat_values = F.array(*(F.col(name).cast("bigint") for name in COMPARED_STATISTICS))
    stats_with_plays = join_lookup(
        stats, plays.select("game_id").distinct(), ["game_id"], "left_semi"
    )
    box_scores = stats_with_plays.dropDuplicates(keys).select(
        *keys, stat_values.alias("box")
    )
    play_totals = aggregate_workloads(plays).select(*keys, stat_values.alias("counted"))
    box_value = F.get("box", "place")
    play_value = F.coalesce(F.get("counted", "place"), F.lit(0))
    reason = (
        F.when(F.col("box").isNull(), "no_box_score")
        .when(box_value.isNull(), "null_value")
        .otherwise("differs")
    )
    return (
        box_scores.join(play_totals, keys, "full")
        .select(
            "*", F.posexplode(F.lit(COMPARED_STATISTICS)).alias("place", "statistic")
        )
        .filter(F.coalesce(box_value, F.lit(0)) != play_value)
        .withColumns(
            {"box_value": box_value, "play_value": play_value, "reason": reason}
        )
        .drop("box", "counted", "place")
    )

"""Streaming jobs for weekly results and plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewright.operators.history import get_latest_results, compute_latest_form
from slatewright.operators.plays import PLAY_KEY
from slatewright.sources.stored import StoredTable
from slatewright.streaming.job import StreamingJob


class PlayerForm(StreamingJob):
    """Incrementally maintain each player's recent form.

    A correction can remove a game from the latest three and bring back any older one, so all result versions are
    kept in an append-only table, from which the players affected by each batch are recomputed.
    """

    tables = ("weekly_results",)

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._ledger = StoredTable(
            spark,
            f"{output_dir}/result_versions",
            "player_id bigint, game_id bigint, season int, week int, points double, loaded_at timestamp",
            bucket_by="player_id",
        )
        self._form = StoredTable(
            spark,
            f"{output_dir}/player_form",
            "player_id bigint, n_scored bigint, last_game_id bigint, last_points double, form_points double",
            key=("player_id",),
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return streams[0].select(self._ledger.fields.names)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._ledger.append(batch_df, batch_id)
        results_df = get_latest_results(
            self._ledger.read(among=batch_df.select("player_id"))
        )
        counts_df = results_df.groupBy("player_id").agg(
            F.count("points").alias("n_scored")
        )
        self._form.append(
            counts_df.join(compute_latest_form(results_df), "player_id", "left"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._form.read()


class DefenseTotals(StreamingJob):
    """Maintain running totals of plays, games, yards and touchdowns allowed by season, defense and play type."""

    tables = ("plays",)
    output_mode = "update"
    _KEY = ("season", "defense", "play_type")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._totals = StoredTable(
            spark,
            f"{output_dir}/defense_totals",
            "season int, defense string, play_type string, n_plays bigint, n_games bigint, "
            "yards_allowed bigint, touchdowns_allowed bigint, yards_per_play double",
            key=self._KEY,
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        eligible_df = streams[0].filter(
            F.col("defense").isNotNull() & F.col("play_type").isin("pass", "run")
        )
        plays_df = eligible_df.select(
            *self._KEY, *PLAY_KEY, "yards", "touchdown"
        ).dropDuplicates(PLAY_KEY)
        # Streaming does not support distinct counts, so add one row with a null play_no per game and count those.
        games_df = eligible_df.select(*self._KEY, "game_id").dropDuplicates()
        return (
            plays_df.unionByName(games_df, allowMissingColumns=True)
            .groupBy(*self._KEY)
            .agg(
                F.count("play_no").alias("n_plays"),
                F.count_if(F.col("play_no").isNull()).alias("n_games"),
                F.sum(F.coalesce("yards", F.lit(0))).alias("yards_allowed"),
                F.count_if("touchdown").alias("touchdowns_allowed"),
            )
            .withColumn("yards_per_play", F.col("yards_allowed") / F.col("n_plays"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._totals.read()

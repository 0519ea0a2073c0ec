"""Change detection between consecutive downloads of a slate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.functions.numbers import to_number, remove_commas
from slatewright.operators.cleaning import is_available
from slatewright.operators.skew import join_lookup, with_previous_values
from slatewright.session import materialize
from slatewright.sources.downloads import deduplicate_files, parse_files, player_records


def diff_downloads(files: DataFrame) -> DataFrame:
    """Return the players that each download 'added', 'removed' or 'changed' in salary or availability.

    Players are matched on ``source_id``; duplicates within a file are resolved by keeping the first row.
    Each download is compared with the slate's most recent earlier download that has a player with a ``source_id``.
    """
    players = materialize(
        player_records(parse_files(deduplicate_files(files)))
        .filter(F.col("source_id").isNotNull())
        .groupBy("file_id", "source_id")
        .agg(
            F.min_by(to_number(remove_commas(F.col("salary_raw"))), "row_ord").alias(
                "salary"
            ),
            F.min_by(is_available(), "row_ord").alias("available"),
        )
    )
    downloads = files.select("file_id", "slate_id", "fetched_at").distinct()
    non_empty_downloads = materialize(
        downloads.join(players.select("file_id").distinct(), "file_id")
    )
    download_pairs = (
        with_previous_values(
            non_empty_downloads,
            "slate_id",
            ["fetched_at", "file_id"],
            F.col("file_id"),
            1,
            cut_on="fetched_at",
        )
        .select("file_id", "slate_id", F.get("previous", 0).alias("previous_file_id"))
        .filter(F.col("previous_file_id").isNotNull())
    )

    def build_snapshot(file_column: str, prefix: str) -> DataFrame:
        renamed = players.toDF(
            file_column, "source_id", f"{prefix}_salary", f"{prefix}_available"
        )
        return join_lookup(renamed, download_pairs, [file_column])

    join_keys = ["file_id", "source_id", "slate_id", "previous_file_id"]
    is_unchanged = F.col("old_salary").eqNullSafe(F.col("new_salary")) & (
        F.col("old_available") == F.col("new_available")
    )
    change_type = (
        F.when(F.col("old_available").isNull(), "added")
        .when(F.col("new_available").isNull(), "removed")
        .when(~is_unchanged, "changed")
    )
    return (
        build_snapshot("previous_file_id", "old")
        .join(build_snapshot("file_id", "new"), join_keys, "full")
        .select(
            *join_keys,
            change_type.alias("change"),
            "old_salary",
            "new_salary",
            "old_available",
            "new_available",
        )
        .filter(F.col("change").isNotNull())
    )

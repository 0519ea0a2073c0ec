"""Versioned storage for each slate's current player list and, optionally, its fitted series."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewright.models.curves import fit_lines
from slatewright.models.salary import fit_slates
from slatewright.models.series import SERIES_SCHEMA, series_documents
from slatewright.operators.cleaning import is_available, is_usable, usable_players
from slatewright.operators.skew import join_lookup
from slatewright.session import materialize, run_concurrently
from slatewright.sources.downloads import (
    FIT_HEADERS,
    missing_headers,
    player_records,
    is_successful_fetch,
    whole_records,
)
from slatewright.sources.stored import StoredTable
from slatewright.sources.tables import SCHEMAS

_LIST_SCHEMA = f"edition string, file_id bigint, {SCHEMAS['slate_players']}, other_fields string, is_complete boolean"
_SERIES_SCHEMA = f"edition string, {SERIES_SCHEMA}"
_INDEX_SCHEMA = (
    "slate_id bigint, edition string, file_id bigint, fetched_at timestamp, status string, "
    "n_available bigint, n_usable bigint, slope double, intercept double"
)


class SlateStore:
    """A store of player lists with atomic per-slate replacement.

    Each update appends its lists and series under a new version ID (``edition``), then commits that version to
    ``index``. Reads are filtered by the index, so an interrupted update is never visible, and an update writes
    only the slates it replaces. An existing store keeps the ``list_format`` it was first written in.
    """

    def __init__(self, spark: SparkSession, path: str, list_format: str = "parquet"):
        self.spark = spark
        self.index = StoredTable(
            spark,
            f"{path}/slates",
            _INDEX_SCHEMA,
            key=("slate_id",),
            bucket_by="slate_id",
        )
        self.rejected = rejected_files(spark, path)
        tables_by_format = {
            file_format: StoredTable(
                spark,
                f"{path}/{subdir}",
                _LIST_SCHEMA,
                file_format,
                current=self._indexed,
            )
            for file_format, subdir in {
                "parquet": "player_lists",
                "csv": "player_lists_csv",
            }.items()
        }
        self._lists = next(
            (table for table in tables_by_format.values() if table.exists()),
            tables_by_format[list_format],
        )
        self._series = StoredTable(
            spark,
            f"{path}/series",
            _SERIES_SCHEMA,
            "json",
            partition_by="model_type",
            current=self._indexed,
        )

    def players(self) -> DataFrame:
        """Return each slate's current player rows with their source ``file_id``."""
        return self._lists.read().drop("edition")

    def with_file_id(self, rows: DataFrame) -> DataFrame:
        """Add the ``file_id`` of the current player list for each row's slate; null if the list is seeded or missing."""
        current_files = self.index.read(among=rows.select("slate_id")).select(
            "slate_id", "file_id"
        )
        return join_lookup(rows, current_files, ["slate_id"], "left")

    def series(self) -> DataFrame:
        """Return the series documents for slates whose current player list has been fitted."""
        return self._series.read().drop("edition")

    def seed(self, slate_players: DataFrame) -> None:
        """Initialize an empty store from existing player lists. Any download supersedes a seeded list."""
        if self.index.exists():
            return
        seed_rows = slate_players.withColumn("edition", F.lit(_new_edition_id()))
        self._lists.append(seed_rows.to(self._lists.fields))
        self._point_to(seed_rows.select("slate_id", "edition").distinct())

    def apply(self, parsed_files: DataFrame, fit: bool = False) -> None:
        """Upsert each slate's latest file from materialized ``parse_files`` output, unless the stored list is newer.

        An unreadable file leaves its slate with no rows. Unreadable and failed downloads are logged in ``rejected``.
        With ``fit``, also write the four model series for each replaced slate and store its linear fit in the index.
        """
        edition = F.lit(_new_edition_id())
        # Materialize once; otherwise every write and every model would reshuffle the records of all files.
        changed_files = materialize(
            parsed_files.join(self._newer_files(parsed_files), "file_id", "left_semi")
        )
        counts = player_records(changed_files).groupBy("file_id")
        counts = counts.agg(
            F.count_if(is_available()).alias("n_available"),
            F.count_if(is_usable()).alias("n_usable"),
        )
        index_entries = changed_files.join(counts, "file_id", "left").fillna(
            {"n_available": 0, "n_usable": 0}
        )
        write_tasks = [
            lambda: self._lists.append(
                whole_records(changed_files).withColumn("edition", edition)
            ),
            lambda: self.rejected.append(
                parsed_files.filter(F.col("status") != "readable")
            ),
        ]
        if fit:
            training_rows = usable_players(
                player_records(
                    changed_files.filter(
                        F.array_size(missing_headers(FIT_HEADERS)) == 0
                    )
                )
            )
            training_rows = materialize(
                training_rows.select(
                    "slate_id", "row_ord", "name", "salary", "avg_points"
                )
            )
            index_entries = index_entries.join(
                fit_lines(training_rows, ["slate_id"]), "slate_id", "left"
            )
            write_tasks.append(lambda: self._add_series(training_rows, edition))
        run_concurrently(self.spark, *write_tasks)
        self._point_to(index_entries.withColumn("edition", edition))

    def _newer_files(self, files: DataFrame) -> DataFrame:
        """Return the ID of each slate's latest successfully fetched file, if it is newer than the stored one."""
        version_cols = ["slate_id", "fetched_at", "file_id"]
        stored = self.index.read(among=files.select("slate_id")).select(
            *version_cols, F.lit(True).alias("held")
        )
        incoming = files.filter(
            is_successful_fetch() & F.col("slate_id").isNotNull()
        ).select(*version_cols, F.lit(False).alias("held"))
        latest = (
            incoming.unionByName(stored)
            .groupBy("slate_id")
            .agg(F.max(F.struct(*version_cols, "held")).alias("newest"))
        )
        return latest.filter("NOT newest.held").select("newest.file_id")

    def _add_series(self, usable: DataFrame, edition: Column) -> None:
        self._series.append(
            series_documents(usable, fit_slates(usable)).withColumn("edition", edition)
        )

    def _point_to(self, index_entries: DataFrame) -> None:
        self.index.append(index_entries.to(self.index.fields))

    def _indexed(self, rows: DataFrame) -> DataFrame:
        join_keys = ["slate_id", "edition"]
        return join_lookup(
            rows, self.index.read().select(join_keys), join_keys, "left_semi"
        )


def rejected_files(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of failed or unreadable downloads, keyed by ``file_id``, with the reason in ``status``."""
    schema = "file_id bigint, slate_id bigint, status string"
    return StoredTable(spark, f"{path}/rejected_files", schema, key=("file_id",))


def _new_edition_id() -> str:
    return uuid.uuid4().hex[:12]

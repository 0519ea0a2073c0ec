"""Versioned output tables with atomic commits.

Overwriting a directory in place loses the old data if the job fails mid-write. Each write therefore goes to a
new version directory and becomes visible only once an empty marker of the same name exists in ``_commits``::

    history/v00000001-all/        full snapshot
    history/v00000002-more/       appended or upserted rows
    history/_commits/v00000001-all
    history/_commits/v00000002-more

This module never deletes data. ``outputs.describe_outputs`` reports which directories are still in use and which
are safe to delete. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slatewright.operators.skew import join_lookup, top_n_per_key
from slatewright.sources.buckets import bucket_paths, with_bucket
from slatewright.sources.folders import create_marker, list_names, size_in_bytes

logger = logging.getLogger(__name__)

# Every COMPACT_EVERY appends, compact the table into one snapshot if it has grown by at least this ratio. This
# keeps reads cheap and the compaction cost proportional to the amount of data appended.
COMPACT_EVERY = 32
COMPACTION_GROWTH_RATIO = 0.25

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false"},
    "csv": _CSV_OPTIONS,
}
# CSV stores null as an empty field and an empty string as "". Spark distinguishes them only if nullValue is neither.
_READ_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": _CSV_OPTIONS | {"multiLine": "true", "nullValue": "\uffff\ufffe"},
}


@dataclass(frozen=True)
class StoredTable:
    """A versioned table stored at ``path``.

    If ``key`` is set, appends are upserts on that key. ``current`` is an optional read-time filter for tables
    whose row validity depends on external state. ``bucket_by`` is the lookup column for updates, on which
    the table is hash bucketed.
    """

    spark: SparkSession
    path: str
    schema: str | StructType
    file_format: str = "parquet"
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    bucket_by: str | None = None
    current: Callable[[DataFrame], DataFrame] | None = None

    @cached_property
    def fields(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def exists(self) -> bool:
        return bool(self._commits())

    def has_batch(self, batch_id: int) -> bool:
        return any(commit.endswith(f"-batch{batch_id}") for commit in self._commits())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, "all")

    def replace_partitions(
        self, rows: DataFrame, validate: Callable[[str], None] | None = None
    ) -> None:
        """Overwrite only the partitions present in ``rows``.

        ``validate`` is called with the new version's path before the commit; if it raises, the table is unchanged.
        """
        self._write(rows, "partitions", validate)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows``, skipping the write if the streaming ``batch_id`` is already committed."""
        if batch_id is not None and self.has_batch(batch_id):
            return
        if (folders := self.folders()) and len(folders) % COMPACT_EVERY == 0:
            base_size, *delta_sizes = (
                size_in_bytes(self.spark, folder) for folder in folders
            )
            if sum(delta_sizes) >= COMPACTION_GROWTH_RATIO * base_size:
                self.replace(self.read())
        self._write(rows, "more" if batch_id is None else f"batch{batch_id}")

    def folders(self) -> list[str]:
        """Return the version directories that make up the current table, oldest first."""
        commits = self._commits()
        snapshot_index = max(
            (i for i, commit in enumerate(commits) if commit.endswith("-all")),
            default=0,
        )
        return [f"{self.path}/{commit}" for commit in commits[snapshot_index:]]

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table as of this call, or an empty DataFrame before the first write.

        If given, ``among`` is semi-joined before deduplication, so its columns must be immutable for each key.
        """
        folders = self.folders()
        prune_buckets = folders and self.bucket_by and among is not None
        paths = (
            bucket_paths(folders, among, self.bucket_by) if prune_buckets else folders
        )
        if not paths:
            return self._empty()
        reader = self._reader().option("recursiveFileLookup", True)
        df = (
            self._read_partitions(folders)
            if self.partition_by
            else self._load(reader, paths)
        )
        if among is not None:
            df = join_lookup(df, among.distinct(), among.columns, "left_semi")
        if self.key and len(folders) > 1:
            df = top_n_per_key(df, self.key, [F.desc("_version")], 1)
        return (self.current(df) if self.current else df).drop("_version")

    def _read_partitions(self, folders: list[str]) -> DataFrame:
        dfs, overwritten = [], set()
        for folder in reversed(folders):
            partitions = {
                name
                for name in list_names(self.spark, folder)
                if name.startswith(f"{self.partition_by}=")
            }
            if paths := [
                f"{folder}/{name}" for name in sorted(partitions - overwritten)
            ]:
                dfs.append(self._load(self._reader().option("basePath", folder), paths))
            if folder.endswith("-partitions"):
                overwritten |= partitions
        return reduce(DataFrame.unionByName, dfs) if dfs else self._empty()

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        relative_path = F.substring_index(
            "_metadata.file_path",
            "/",
            -3 if self.partition_by or self.bucket_by else -2,
        )
        return reader.load(paths).select(
            *self.fields.names,
            F.substring_index(relative_path, "-", 1).alias("_version"),
        )

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format(self.file_format).schema(self.fields)
        return reader.options(mode="FAILFAST", **_READ_OPTIONS[self.file_format])

    def _empty(self) -> DataFrame:
        return (
            self.spark.range(0)
            .select([F.lit(None).cast(f.dataType).alias(f.name) for f in self.fields])
            .limit(0)
        )

    def _commits(self) -> list[str]:
        return list_names(self.spark, f"{self.path}/_commits")

    def _write(
        self, rows: DataFrame, kind: str, validate: Callable[[str], None] | None = None
    ) -> None:
        existing_versions = [
            int(name[1:9])
            for name in list_names(self.spark, self.path)
            if name[1:9].isdigit()
        ]
        version_name = f"v{max(existing_versions, default=0) + 1:08d}-{kind}"
        rows = rows.select(self.fields.names)
        partition_col = self.partition_by
        if self.bucket_by:
            rows, partition_col = with_bucket(rows, self.bucket_by)
            rows = rows.hint("rebalance", partition_col)
        writer = rows.write.options(**_WRITE_OPTIONS[self.file_format])
        writer.save(
            f"{self.path}/{version_name}", self.file_format, partitionBy=partition_col
        )
        if validate:
            validate(f"{self.path}/{version_name}")
        create_marker(self.spark, f"{self.path}/_commits/{version_name}")
        logger.info("Committed %s/%s", self.path, version_name)


def overwrite_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return it as read back from storage."""
    table = StoredTable(
        rows.sparkSession, path, rows.schema, file_format, partition_by=partition_by
    )
    table.replace(rows)
    return table.read()

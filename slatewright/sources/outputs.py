"""Locate job output directories for external readers and storage cleanup."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from slatewright.sources.folders import list_names
from slatewright.sources.stored import StoredTable


class Output(NamedTuple):
    """A table's ``current`` version directories, oldest first, and the ``superseded`` ones that are no longer read."""

    current: list[str]
    superseded: list[str]


def describe_outputs(spark: SparkSession, output_dir: str) -> dict[str, Output]:
    """Return the version directories of each table in ``output_dir``, keyed by table name.

    Any Spark reader can load a current directory. A fully overwritten table has exactly one. In an incremental table,
    later directories append rows or replace those with the same key or partition.
    """
    outputs = {}
    for table in list_names(spark, output_dir):
        path = f"{output_dir}/{table}"
        if current := StoredTable(spark, path, schema="").folders():
            versions = [
                f"{path}/{name}"
                for name in list_names(spark, path)
                if name.startswith("v")
            ]
            outputs[table] = Output(
                current, [v for v in versions if v < current[-1] and v not in current]
            )
    return outputs

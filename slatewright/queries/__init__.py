"""Predefined queries, each of which takes ``(spark, data_dir)`` and returns a DataFrame.

Queries run the operators and jobs on the tables in ``data_dir`` with default settings. Any output is written
to a new directory under ``spark.checkpoint.dir``; use ``slatewright.plans`` or ``slatewright.streaming``
directly to configure the output directory and settings.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from slatewright.queries import history, ingest, lineups, players, requests, streams


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions defined in this package's modules), keyed by name."""
    return {
        name: function
        for module in (players, requests, lineups, ingest, history, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

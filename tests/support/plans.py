"""Helpers for inspecting Spark query plans and execution."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its initial and final physical plans as a string."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan of ``df``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", names))
        for names in re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled, so small tables are joined like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def spy_on(monkeypatch, module, function_name: str) -> list[DataFrame]:
    """Patch ``function_name`` in ``module`` and return a list that records the first argument of each call."""
    captured_dfs = []
    original = getattr(module, function_name)

    def wrapper(df, *args):
        captured_dfs.append(df)
        return original(df, *args)

    monkeypatch.setattr(module, function_name, wrapper)
    return captured_dfs

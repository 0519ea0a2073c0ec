"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from contextlib import contextmanager

import pytest

from slatewright.lineups import requests
from slatewright.lineups.goal import Goal
from slatewright.session import build_session, shared_dir
from slatewright.sources import folders, stored


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR on which whole queries run",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "slatewright-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    shared_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that simulates a crash just before a table's commit and asserts that the block fails."""

    @contextmanager
    def simulate_crash(table: str):
        def failing_create_marker(spark, path: str) -> None:
            if f"/{table}/_commits/" in path:
                raise RuntimeError("stopped on purpose")
            folders.create_marker(spark, path)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(stored, "create_marker", failing_create_marker)
            yield

    return simulate_crash


@pytest.fixture
def overspending_search(monkeypatch):
    """Inflate the salary cap in the lineup request search so that lineups for expensive slates fail validation."""
    monkeypatch.setattr(
        requests,
        "Goal",
        lambda shapes, cap, count, gap: Goal(shapes, 10 * cap, count, gap),
    )

"""Fixtures that run the catalog queries on full tables in a small thread pool, each at most once."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import duckdb
import pytest

from slatewright.queries import catalog
from slatewright.queries.sql import STATEMENTS, build_statement
from slatewright.sources.tables import SCHEMAS
from tests.support.compare import group_rows, collect_rows
from tests.support.files import parse_file

QUERIES = catalog()


def _get_query_names(item) -> list[str]:
    """Return the query names that appear in a test's name or parameter values."""
    search_strings = [
        item.originalname,
        *map(str, getattr(getattr(item, "callspec", None), "params", {}).values()),
    ]
    return [name for name in QUERIES if any(name in text for text in search_strings)]


@pytest.fixture(scope="session")
def result(request, spark, data_dir):
    """``result(name)`` returns a query's rows. Queries needed by the selected tests are prefetched."""
    with ThreadPoolExecutor(4) as executor:

        @cache
        def submit_query(name: str):
            return executor.submit(lambda: QUERIES[name](spark, data_dir).toArrow())

        for item in request.session.items:
            for name in _get_query_names(item) if "result" in item.fixturenames else []:
                submit_query(name)
        yield lambda name: collect_rows(submit_query(name).result())
        executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def stated(data_dir):
    """``stated(name)`` returns the rows of an input table or of a reference SQL statement run in DuckDB."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )

    def fetch_rows(name: str) -> list[dict]:
        return collect_rows(
            connection.sql(
                build_statement(name) if name in STATEMENTS else f"FROM {name}"
            ).to_arrow_table()
        )

    return fetch_rows


@pytest.fixture(scope="session")
def slates(stated) -> dict[int, list[dict]]:
    """Return the cleaned player rows grouped by ``slate_id`` and ordered by ``row_ord``."""
    return dict(
        group_rows(
            sorted(stated("clean_players"), key=lambda row: row["row_ord"]), "slate_id"
        )
    )


@pytest.fixture(scope="session")
def downloads(stated) -> list[dict]:
    return [
        parse_file(file)
        for file in {file["file_id"]: file for file in stated("player_files")}.values()
    ]

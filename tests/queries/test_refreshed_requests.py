"""Tests of lineup requests served from downloaded player files, against a pure Python parser and solver."""

import re
import unicodedata
from functools import cache
from statistics import fmean

import pytest

from slatewright.sources.downloads import LINEUP_HEADERS
from tests.support import fits, rosters
from tests.support.compare import group_rows
from tests.support.files import current_by_slate


@cache
def match_key(name: str | None) -> str | None:
    ascii_name = (
        name and unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()
    )
    return ascii_name and " ".join(
        re.sub(r"[^A-Za-z\s]", "", ascii_name).lower().split()
    )


@pytest.fixture(scope="module")
def expected(stated, slates, downloads):
    """Return a function of ``(request_id, file_id)`` that computes a request's outcome, pool and best totals.

    Random forest scores are not reproduced, so for that objective only the number of totals is meaningful.
    """
    files_by_id = {file["file_id"]: file for file in downloads}
    available_by_slate = group_rows(stated("available_names"), "slate_id")
    requests, exclusions = (
        group_rows(stated(name), "request_id")
        for name in ("resolve_requests", "parse_exclusions")
    )

    @cache
    def solve_request(
        request_id: int, file_id: int | None
    ) -> tuple[dict, list[dict], list]:
        slate_id, objective = (
            requests[request_id][0][name] for name in ("slate_id", "objective")
        )
        rows, error_status = slates.get(slate_id, []), (
            None if slate_id in available_by_slate else "no_data"
        )
        if file := files_by_id.get(file_id):
            error_status = (
                None
                if set(LINEUP_HEADERS) <= set(file["header"])
                else "missing_columns"
            )
            error_status = (
                error_status
                if any(record["available"] for record in file["records"])
                else "no_data"
            )
            rows = [
                record
                for record in file["records"]
                if record["usable"] and not error_status
            ]

        excluded_names = {row["normalized_name"] for row in exclusions[request_id]}
        pool = [row for row in rows if match_key(row["name"]) not in excluded_names]
        means = {
            position: fmean(row["avg_points"] for row in group)
            for position, group in group_rows(pool, "position").items()
        }
        pool = [
            row
            | {
                "score": row["avg_points"]
                - (objective == "vorp") * means[row["position"]]
            }
            for row in pool
        ]
        if pool and objective in fits.MODELS:
            predicted = fits.predictions(objective, rows)
            pool = [row | {"score": predicted[row["salary"]]} for row in pool]
        totals = rosters.best_totals(pool)
        outcome = {
            "slate_id": slate_id,
            "file_id": file_id,
            "objective": objective,
            "n_pool": len(pool),
        }
        return (
            outcome | {"status": error_status or ("ok" if totals else "infeasible")},
            pool,
            totals,
        )

    return solve_request


def test_refresh_and_answer_requests(result, stated, downloads, expected):
    linked_slate_ids = {row["slate_id"] for row in stated("extract_slate_ids")}
    current_file_ids = {
        key: file["file_id"]
        for key, file in current_by_slate(downloads).items()
        if key in linked_slate_ids
    }
    actual = group_rows(result("refresh_and_answer_requests"), "request_id")
    requests = stated("resolve_requests")
    assert len(actual) == len(requests)
    for request in requests:
        rows = actual[request["request_id"]]
        outcome, pool, totals = expected(
            request["request_id"], current_file_ids.get(request["slate_id"])
        )
        assert [row | outcome for row in rows] == rows and len(rows) == max(
            len(totals), 1
        )
        if not totals:
            assert (
                rows[0]["lineup_rank"],
                rows[0]["member_rows"],
                rows[0]["total_points"],
            ) == (0, None, None)
        elif outcome["objective"] != "random_forest":
            rosters.assert_best_lineups(rows, pool)

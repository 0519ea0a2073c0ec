"""Full-table tests of the download queries against per-file reference implementations."""

import json
from datetime import datetime, timedelta
from itertools import pairwise

from slatewright.sources.downloads import HEADERS, LINEUP_HEADERS
from tests.support import fits, rosters
from tests.support.compare import assert_same_rows, group_rows
from tests.support.files import age, current_by_slate, get_training_rows


def columns(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def count_flagged(file: dict, flag: str) -> int:
    return sum(record[flag] for record in file["records"])


def test_audit_player_files(result, downloads):
    current_files = current_by_slate(downloads)
    expected = []
    for file in downloads:
        missing_columns = ",".join(
            name for name in LINEUP_HEADERS if name not in file["header"]
        )
        file_stats = {
            "n_records": len(file["records"]),
            "missing_columns": missing_columns,
        }
        row = columns(file, "file_id", "slate_id", "status") | {
            "is_current": current_files.get(file["slate_id"]) is file
        }
        expected.append(
            row
            | (
                file_stats
                if file["status"] == "readable"
                else dict.fromkeys(file_stats)
            )
        )
    assert_same_rows(result("audit_player_files"), expected)


def test_read_player_files(result, downloads):
    records = [record for file in downloads for record in file["records"]]
    expected = [
        columns(record, "file_id", "row_ord", "slate_id", *HEADERS)
        for record in records
    ]
    assert_same_rows(result("read_player_files"), expected)


def test_available_players(result, downloads):
    records = [
        record
        for file in current_by_slate(downloads).values()
        for record in file["records"]
    ]
    expected = [
        columns(record, "slate_id", "row_ord", *HEADERS)
        | {"record_json": sorted(record["written"].items())}
        for record in records
        if record["available"]
    ]
    rows = result("available_players")
    actual = [
        row | {"record_json": sorted(json.loads(row["record_json"]).items())}
        for row in rows
    ]
    assert_same_rows(actual, expected)


def test_replace_slate_snapshots(result, stated, downloads):
    current_files = current_by_slate(downloads)
    unchanged_rows = [
        row | {"file_id": None}
        for row in stated("slate_players")
        if row["slate_id"] not in current_files
    ]
    records = [record for file in current_files.values() for record in file["records"]]
    replacement_rows = [
        columns(record, "slate_id", "row_ord", "file_id", *HEADERS)
        for record in records
    ]
    assert_same_rows(
        result("replace_slate_snapshots"), unchanged_rows + replacement_rows
    )


def test_download_changes(result, downloads):
    def index_players(file: dict) -> dict:
        records = [
            record
            for record in reversed(file["records"])
            if record["source_id"] is not None
        ]
        return {
            record["source_id"]: (record["salary"], record["available"])
            for record in records
        }

    expected = []
    for files in group_rows(
        sorted(filter(index_players, downloads), key=age), "slate_id"
    ).values():
        for previous_file, file in pairwise(files):
            old, new = index_players(previous_file), index_players(file)
            for source_id in {
                key for key in old.keys() | new.keys() if old.get(key) != new.get(key)
            }:
                change_type = (
                    "added"
                    if source_id not in old
                    else "removed" if source_id not in new else "changed"
                )
                expected.append(
                    columns(file, "file_id", "slate_id")
                    | {
                        "source_id": source_id,
                        "previous_file_id": previous_file["file_id"],
                        "change": change_type,
                    }
                    | dict(
                        zip(
                            ["old_salary", "old_available"],
                            old.get(source_id, [None, None]),
                        )
                    )
                    | dict(
                        zip(
                            ["new_salary", "new_available"],
                            new.get(source_id, [None, None]),
                        )
                    )
                )
    assert_same_rows(result("download_changes"), expected)


def test_refresh_contests(result, stated, downloads):
    current_files = current_by_slate(downloads)
    expected = []
    for page in stated("extract_slate_ids"):
        row = columns(page, "page_id", "slate_id", "status") | {
            "file_id": None,
            "n_available": None,
            "n_fitted": 0,
        }
        file = current_files.get(page["slate_id"])
        if file and file["status"] == "readable":
            n_available = count_flagged(file, "available")
            n_fitted = len(get_training_rows(file))
            status = (
                "no_players"
                if not n_available
                else "fitted" if n_fitted else "not_fitted"
            )
            row |= {
                "status": status,
                "file_id": file["file_id"],
                "n_available": n_available,
                "n_fitted": n_fitted,
            }
        elif file:
            row |= {"status": "unreadable", "file_id": file["file_id"]}
        elif page["status"] == "ok":
            row["status"] = "no_file"
        expected.append(row)
    assert_same_rows(result("refresh_contests"), expected)


def test_contest_link_to_lineups(result, stated, downloads):
    linked_slate_ids = {page["slate_id"] for page in stated("extract_slate_ids")}
    current_files = current_by_slate(downloads)
    actual = group_rows(result("contest_link_to_lineups"), "slate_id")
    assert actual and actual.keys() <= current_files.keys() & linked_slate_ids
    for slate_id in current_files.keys() & linked_slate_ids:
        file = current_files[slate_id]
        rosters.assert_best_lineups(
            actual[slate_id], get_training_rows(file), score="avg_points"
        )
        for row in actual[slate_id]:
            members = [file["records"][row_ord] for row_ord in row["member_rows"]]
            assert row["members_text"] == ", ".join(
                f"{m['name'] or 'null'} ({m['position']})" for m in members
            )
            assert row["file_id"] == file["file_id"]


def test_scheduled_slate_refresh(result, downloads):
    def next_run_date(landed_at: datetime):
        run_at = landed_at.replace(hour=6, minute=0, second=0, microsecond=0)
        while run_at < landed_at or run_at.strftime("%w") != "4":
            run_at += timedelta(days=1)
        return run_at.date()

    ingested = [
        file | {"run_date": next_run_date(file["landed_at"])}
        for file in downloads
        if file["status"] != "failed"
    ]
    current_files, expected = {}, []
    for (run_date, slate_id), files in sorted(
        group_rows(ingested, "run_date", "slate_id").items()
    ):
        previous = current_files.get(slate_id)
        latest = current_files[slate_id] = max(
            files + [previous] * bool(previous), key=age
        )
        action = (
            "added" if not previous else "kept" if latest is previous else "replaced"
        )
        run_summary = {
            "run_date": run_date,
            "slate_id": slate_id,
            "n_files": len(files),
            "action": action,
        }
        expected.append(
            run_summary
            | {"file_id": latest["file_id"], "n_records": len(latest["records"])}
        )
    assert_same_rows(result("scheduled_slate_refresh"), expected)


def test_stream_slate_refresh(result, downloads):
    expected = []
    for file in current_by_slate(downloads).values():
        predict = (
            fits.fit_polynomial_curve(get_training_rows(file), 1)
            if get_training_rows(file)
            else None
        )
        expected.append(
            columns(file, "slate_id", "file_id", "status")
            | {
                "n_available": count_flagged(file, "available"),
                "n_usable": count_flagged(file, "usable"),
            }
            | {
                "slope": predict and (predict(1000) - predict(0)) / 1000,
                "intercept": predict and predict(0),
            }
        )
    assert_same_rows(result("stream_slate_refresh"), expected)

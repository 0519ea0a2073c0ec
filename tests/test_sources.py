"""Test reading tables, pages, listings and files, and writing stored tables. All inputs are synthetic."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from slatewright.session import materialize, scratch_scope, run_concurrently
from slatewright.sources import stored
from slatewright.sources.downloads import (
    audit_files,
    parse_files,
    player_records,
    read_csv_folder,
)
from slatewright.sources.listings import draft_groups
from slatewright.sources.pages import resolve_pages
from slatewright.sources.stored import StoredTable, overwrite_table
from slatewright.sources.tables import read_table
from tests.support.compare import collect_rows
from tests.support.samples import SLATE_CSV, download, make_df, make_page, make_slate


def collect_sorted_tuples(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=lambda row: row[0])


def test_read_table_reports_missing_column(spark, tmp_path):
    make_df(spark, "slate_players", make_slate()).drop("salary_raw").write.parquet(
        str(tmp_path / "slate_players.parquet")
    )
    with pytest.raises(ValueError, match="lacks required columns: salary_raw"):
        read_table(spark, str(tmp_path), "slate_players")


def test_resolve_pages_reports_failure_reason(spark):
    def make_script_html(script: str) -> dict:
        return {"html": f'<p>"draftGroupId":1</p><script>{script}</script>'}

    cases = [
        ({"contest_url": "", "http_status": 500}, "no_url", None),
        ({"contest_url": " "}, "ok", 7),
        ({"http_status": None}, "fetch_failed", None),
        ({"html": None}, "no_id", None),
        (
            make_script_html('"draftGroupId": 2, "draftGroupId":"3", "DraftGroupID":4'),
            "no_id",
            None,
        ),
        (make_script_html(f'"draftGroupId":{"0" * 30}5, "draftGroupId":6'), "ok", 5),
        (make_script_html(f'"draftGroupId":{2**63 - 1}'), "ok", 2**63 - 1),
        (make_script_html(f'"draftGroupId":{2**63}, "draftGroupId":6'), "no_id", None),
    ]
    pages_df = make_df(
        spark,
        "contest_pages",
        [make_page(key, 7, **case[0]) for key, case in enumerate(cases)],
    )
    actual = collect_sorted_tuples(
        resolve_pages(pages_df).select("page_id", "status", "slate_id")
    )
    assert actual == [(key, *case[1:]) for key, case in enumerate(cases)]


def test_listings_reject_malformed_json_but_tolerate_invalid_elements(spark):
    valid_json = '{"draftGroups": [{"draftGroupId": 1, "gameCount": 2}]}'
    cases = {
        f"\n {valid_json} ": [(1, 2)],
        '{"draftGroups": [{"draftGroupId": "1", "gameCount": 3}, 5, null, [], {"draftGroupId": -4}]}': [
            (None, 3),
            *[(None, None)] * 3,
            (-4, None),
        ],
        '{"draftGroups": [{"draftGroupId": 1.0, "gameCount": 1e2}, {"DraftGroupId": 1}]}': [
            (None, None)
        ]
        * 2,
        f'{{"draftGroups": [{{"draftGroupId": {2**63}, "gameCount": {2**63 - 1}}}]}}': [
            (None, 2**63 - 1)
        ],
        '{"draftGroups": [{"draftGroupId": 1, "x": 1, "x": 2}, "{\\"draftGroupId\\": 2}"]}': [
            (1, None),
            (None, None),
        ],
    }
    malformed = [
        None,
        "",
        valid_json[:-1],
        f"{valid_json} x",
        f"{valid_json}]",
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
    ]
    malformed.append(valid_json.replace('"', "'"))
    without_groups = [
        '{"draftGroups": []}',
        '{"draftGroups": {"draftGroupId": 1}}',
        '{"DraftGroups": [{}]}',
        "null",
    ]
    cases |= dict.fromkeys(malformed + without_groups, [])
    rows = [
        {"listing_id": key, "payload": payload} for key, payload in enumerate(cases)
    ]
    listings_df = make_df(spark, "contest_listings", rows)
    expected = [
        (key, index, *group)
        for key, groups in enumerate(cases.values())
        for index, group in enumerate(groups)
    ]
    assert collect_sorted_tuples(draft_groups(listings_df)) == expected


def test_audit_reports_first_error_and_flags_current_file(spark):
    files = [
        download(1, 1, hour=1),
        download(2, 1, "<html>", hour=1),
        download(3, 1, hour=2, http_status=503),
        download(4, 2, "\N{BYTE ORDER MARK}\r\n"),
        download(5, 3, 'Game Info\n"open'),
        download(6, 4, "Name\na,b"),
        download(7, 5, "Game Info,Name"),
    ]
    assert collect_sorted_tuples(
        audit_files(make_df(spark, "player_files", files * 2)).drop("slate_id")
    ) == [
        (1, "readable", 19, "", False),
        (2, "no_game_info", None, None, True),
        (3, "failed", None, None, False),
        (4, "empty", None, None, True),
        (5, "malformed", None, None, True),
        (6, "malformed", None, None, True),
        (7, "readable", 0, "AvgPointsPerGame,Position,Salary", True),
    ]


def test_records_are_parsed_using_their_file_header(spark):
    body = f'Name,ID,Name,,Game Info\r\n\r\n"A, ""B""\nC",007,second,x\r\n NaN ,{2**63}'
    parsed_df = parse_files(make_df(spark, "player_files", [download(1, 1, body)]))
    records = collect_rows(player_records(parsed_df, with_record=True))
    assert [
        (row["row_ord"], row["name"], row["source_id"], row["salary_raw"])
        for row in records
    ] == [
        (0, 'A, "B"\nC', 7, None),
        (1, " NaN ", None, None),
    ]
    assert dict(records[0]["record"]) == {
        "Name": 'A, "B"\nC',
        "ID": "007",
        "": "x",
        "Game Info": None,
    }


def test_csv_folder_is_read_as_player_files_table(spark, tmp_path):
    (tmp_path / "slate_id=5").mkdir()
    (tmp_path / "slate_id=5" / "list of Núñez.csv").write_text(
        SLATE_CSV, encoding="utf-8"
    )
    (tmp_path / "6-monday.csv").write_text("Game Info\nx")
    (tmp_path / "7.csv").write_text("")
    (tmp_path / "8.txt").write_text("not a list")
    parsed_df = parse_files(read_csv_folder(spark, str(tmp_path))).select(
        "slate_id", "status", "n_records"
    )
    assert collect_sorted_tuples(parsed_df) == [
        (5, "readable", 19),
        (6, "readable", 1),
        (7, "empty", None),
    ]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv_folder(spark, str(tmp_path / "absent"))


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_round_trip_losslessly(file_format, spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        '"',
        '""',
        'a"b,c',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "\\",
        '\\"',
    ]
    texts += ["#", "null", "Ñ\U0001f3c8"]
    numbers = [None, 0.1 + 0.2, -1e-320, 1e22]
    rows = [(key, text, numbers[key % 4], text) for key, text in enumerate(texts)]
    df = spark.createDataFrame(
        rows, "key int, text string, number double, last string"
    ).coalesce(1)
    assert (
        collect_sorted_tuples(overwrite_table(df, str(tmp_path), file_format)) == rows
    )
    for path in tmp_path.glob("*/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            assert [row["text"] for row in csv.DictReader(file)] == [
                text or "" for text in texts
            ]


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key int, value string"
    ).coalesce(1)


def test_keyed_table_upserts_rows_and_skips_replayed_batches(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(stored, "COMPACT_EVERY", 3)
    table = StoredTable(spark, str(tmp_path), "key int, value string", key=("key",))
    assert collect_sorted_tuples(table.read()) == []
    for batch_id, rows in enumerate(
        [[(1, "a"), (2, "b")], [(2, None)], [(3, "c")], [(1, "d")]]
    ):
        table.append(pairs(*rows), batch_id)
        table.append(pairs((9, "again")), batch_id)
    assert collect_sorted_tuples(table.read()) == [(1, "d"), (2, None), (3, "c")]
    assert len(table.folders()) == 2


def test_failed_write_leaves_table_unchanged(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path), "key int, value string")
    table.replace(pairs((1, "a")))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            pairs((2, "b")).withColumn("value", F.raise_error("stopped").cast("string"))
        )
    assert collect_sorted_tuples(table.read()) == [(1, "a")]
    table.replace(pairs((3, "c")))
    assert collect_sorted_tuples(table.read()) == [(3, "c")]


def test_partitions_are_overwritten_individually_and_only_after_validation(
    spark, tmp_path, pairs
):
    def fail_validation(folder: str) -> None:
        raise ValueError(folder)

    table = StoredTable(
        spark, str(tmp_path), "key int, value string", partition_by="key"
    )
    table.replace_partitions(pairs((1, "a"), (2, "b")))
    table.replace_partitions(pairs((2, "c")))
    with pytest.raises(ValueError):
        table.replace_partitions(pairs((1, "bad")), fail_validation)
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "c")]


def test_scratch_scope_deletes_only_files_created_within_it(spark):
    def write_scratch_file() -> Path:
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))

    unscoped_path = write_scratch_file()
    with scratch_scope(spark):
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)

"""Test that each stream handles late and duplicate rows and recovers after a failure. All inputs are synthetic."""

import pyarrow.parquet as pq
import pytest

from slatewright.streaming.history import DefenseTotals, PlayerForm
from slatewright.streaming.slates import ContestLinks, SlateRefresh
from tests.support.compare import collect_rows
from tests.support.samples import (
    timestamp_at,
    download,
    write_landing_file,
    make_page,
    make_weekly_result,
)


@pytest.fixture
def deliver(tmp_path):
    """Write rows to the landing directory, run a job to completion, and return its result as sorted tuples.

    With ``stop``, the job first fails after writing the batch but before the checkpoint commit, so Spark replays it.
    """

    def run_job(job, stop: bool = False, **tables) -> list[tuple]:
        landing_dir = tmp_path / "landing"
        for table, rows in tables.items():
            write_landing_file(landing_dir, table, rows)
        if stop:

            def write_then_fail(batch_df, batch_id):
                type(job).write_batch(job, batch_df, batch_id)
                raise RuntimeError("stopped on purpose")

            job.write_batch = write_then_fail
            with pytest.raises(Exception, match="stopped on purpose"):
                job.start(str(landing_dir)).awaitTermination()
            del job.write_batch
        job.start(str(landing_dir)).awaitTermination()
        return sorted(tuple(row.values()) for row in collect_rows(job.result()))

    return run_job


def test_only_newer_file_updates_slate_and_series(spark, tmp_path, deliver):
    job = SlateRefresh(spark, str(tmp_path / "out"))
    linear_csv = "Name,Salary,Game Info,AvgPointsPerGame\nA,1000,,1\nB,3000,,5\nC,x,,1"
    expected_fit = ("readable", 3, 2, 0.002, -1.0)
    assert deliver(
        job, player_files=[download(1, 1, linear_csv), download(2, 2, linear_csv)]
    ) == [(1, 1, *expected_fit), (2, 2, *expected_fit)]

    late_files = [
        download(3, 1, hour=-1),
        download(4, 1, hour=1, http_status=500),
        download(5, 2, '"'),
        download(1, 1, linear_csv),
    ]
    assert deliver(job, stop=True, player_files=late_files) == [
        (1, 1, *expected_fit),
        (2, 5, "malformed", 0, 0, None, None),
    ]
    assert [(row.slate_id, row.Name) for row in job.store.series().collect()] == [
        (1, ["A", "B"])
    ] * 4
    assert job.store.players().count() == 3
    assert sorted(row.file_id for row in job.store.rejected.read().collect()) == [4, 5]


def test_late_arriving_download_with_earlier_timestamp_updates_link(
    spark, tmp_path, deliver, stop_before_commit
):
    job = ContestLinks(spark, str(tmp_path / "out"))
    files = [
        download(5, 1, hour=24),
        download(6, 2, hour=24.001),
        download(7, 3),
        download(8, 1, hour=-1),
    ]
    pages = [make_page(1, 1), make_page(2, 2), make_page(9, 1, http_status=404)]
    assert deliver(job, contest_pages=pages, player_files=files) == [
        (1, 1, 5, 86_400),
        (2, 2, None, None),
    ]

    with stop_before_commit("links"):
        deliver(
            job,
            contest_pages=[make_page(3, 3)],
            player_files=[download(file_id, 1, hour=0.5) for file_id in (11, 10)]
            + files,
        )
    assert deliver(job, stop=True) == [
        (1, 1, 10, 1_800),
        (2, 2, None, None),
        (3, 3, 7, 0),
    ]


def test_small_batch_reads_only_affected_buckets(spark, tmp_path, deliver):
    job = PlayerForm(spark, str(tmp_path / "out"))
    deliver(
        job,
        weekly_results=[
            make_weekly_result(player_id, 1, 10.0) for player_id in range(200)
        ],
    )
    bucket_files = list((tmp_path / "out" / "result_versions").rglob("*.parquet"))
    unaffected_files = [
        path
        for path in bucket_files
        if 7 not in pq.read_table(path)["player_id"].to_pylist()
    ]
    assert len(unaffected_files) == len(bucket_files) - 1 == 15
    for path in unaffected_files:
        path.write_text("Damaged on purpose: reading this would fail the batch.")
    assert deliver(job, weekly_results=[make_weekly_result(7, 0, 20.0, load=-1_000)])[
        7
    ] == (7, 2, 1, 10.0, 15.0)


def test_null_correction_falls_back_to_older_game(
    spark, tmp_path, deliver, stop_before_commit
):
    job = PlayerForm(spark, str(tmp_path / "out"))
    first_batch = [
        make_weekly_result(1, game, 10.0 * game) for game in (1, 2, 3, 4)
    ] + [make_weekly_result(2, 1, 1.0)]
    assert deliver(job, weekly_results=first_batch) == [
        (1, 4, 4, 40.0, 30.0),
        (2, 1, 1, 1.0, 1.0),
    ]

    corrections = [
        make_weekly_result(1, 4, None, load=1),
        make_weekly_result(2, 1, float("nan"), load=1),
    ]
    with stop_before_commit("player_form"):
        deliver(
            job,
            weekly_results=[
                *corrections,
                make_weekly_result(1, 3, 99.0, load=-1),
                *first_batch,
            ],
        )
    assert deliver(job, stop=True) == [(1, 3, 3, 30.0, 20.0), (2, 0, None, None, None)]


def test_deduplicates_plays_within_and_across_batches(
    spark, tmp_path, deliver, stop_before_commit
):
    def play(game_id: int, play_no: int, yards: int | None, **overrides) -> dict:
        defaults = {"season": 2020, "defense": "A", "play_type": "run"}
        return (
            {"game_id": game_id, "play_no": play_no, "yards": yards}
            | defaults
            | overrides
        )

    job = DefenseTotals(spark, str(tmp_path / "out"))
    first_batch = [
        play(1, 1, 8, touchdown=True),
        play(1, 2, 50, play_type="punt"),
        play(1, 3, 50, defense=None),
    ]
    assert deliver(job, plays=first_batch * 2) == [(2020, "A", "run", 1, 1, 8, 1, 8.0)]
    with stop_before_commit("defense_totals"):
        deliver(job, plays=[*first_batch, play(1, 4, -2), play(2, 1, None)])
    assert deliver(job, stop=True) == [(2020, "A", "run", 3, 2, 6, 1, 2.0)]

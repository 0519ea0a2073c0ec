"""Command-line interface: ``python -m slatewright <command> --input DIR --output DIR``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from slatewright.plans import history, lineups, requests, slates
from slatewright.queries import catalog
from slatewright.rules import RosterRules
from slatewright.session import build_session, scratch_scope
from slatewright.sources.outputs import Output, describe_outputs
from slatewright.sources.stored import overwrite_table
from slatewright.streaming.history import DefenseTotals, PlayerForm
from slatewright.streaming.lineups import (
    LineupChecks,
    LineupRequests,
    RefreshedRequests,
)
from slatewright.streaming.slates import ContestLinks, SlateRefresh

JOBS = {
    "manifest": slates.write_manifest,
    "ingest-downloads": slates.ingest_downloads,
    "export-players": slates.export_available_players,
    "listed-players": slates.deliver_listed_players,
    "publish-series": slates.publish_series,
    "replace-snapshots": slates.replace_snapshots,
    "refresh-contests": slates.refresh_linked_slates,
    "weekly-refresh": slates.run_weekly_refresh,
    "answer-requests": requests.answer_requests,
    "refresh-and-answer": requests.refresh_and_answer,
    "csv-lineups": lineups.lineups_from_csv_folder,
    "link-lineups": lineups.lineups_from_links,
    "projected-lineups": lineups.project_and_select,
    "check-lineups": lineups.check_saved_lineups,
    "upsert-results": history.upsert_results,
    "export-results": history.export_results,
    "archive": history.archive_history,
    "encode-positions": history.encode_result_positions,
    "training-table": history.write_training_table,
    "slate-features": history.write_slate_features,
    "compare-models": history.compare_points_models,
}
STREAMS = {
    "stream-slates": SlateRefresh,
    "stream-links": ContestLinks,
    "stream-requests": LineupRequests,
    "stream-refreshed-requests": RefreshedRequests,
    "stream-checks": LineupChecks,
    "stream-form": PlayerForm,
    "stream-defenses": DefenseTotals,
}

# Maps job and stream parameter names to CLI options. Defaults are defined in the job and stream signatures.
OPTIONS = {
    "base_url": ("--base-url", {"help": "address of the player lists"}),
    "count": ("--count", {"type": int, "help": "lineups per pool"}),
    "csv_dir": (
        "--csv-dir",
        {
            "metavar": "DIR",
            "help": "folder of CSV lists to use instead of player_files",
        },
    ),
    "csv_folder": (
        "--csv-folder",
        {"action": "store_true", "help": "the input is a folder of CSV files"},
    ),
    "folds": ("--folds", {"type": int, "help": "cross-validation folds"}),
    "per_team": ("--per-team", {"type": int, "help": "most members of one team"}),
    "place": (
        "--place",
        {"type": int, "help": "the draft group's place in a listing, from 0"},
    ),
    "rules": (
        "--salary-cap",
        {
            "type": lambda cap: RosterRules(float(cap)),
            "metavar": "CAP",
            "help": "salary cap",
        },
    ),
    "runs": ("--runs", {"type": int, "help": "runs to cut the loads into"}),
    "seasons": ("--seasons", {"type": int, "nargs": "+", "help": "seasons to write"}),
    "slate_players": (
        "--players",
        {"metavar": "DIR", "help": "slate store, or folder with slate_players.parquet"},
    ),
    "until": (
        "--until",
        {
            "type": datetime.fromisoformat,
            "help": "ISO time to run up to, UTC unless stated",
        },
    ),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="slatewright",
        description="Fantasy football valuation and lineups on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, target: Callable, input_help: str = "folder of <table>.parquet"
    ) -> argparse.ArgumentParser:
        doc = inspect.getdoc(target)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--input", dest="input_dir", required=True, help=input_help
        )
        subparser.add_argument(
            "--output", dest="output_dir", required=True, help="folder to write to"
        )
        subparser.add_argument(
            "--snapshot",
            action="store_true",
            help="also write the main result as one Parquet folder",
        )
        for parameter in inspect.signature(target).parameters.values():
            if parameter.name in OPTIONS:
                flag, option_kwargs = OPTIONS[parameter.name]
                common_kwargs = {
                    "required": parameter.default is parameter.empty,
                    "default": argparse.SUPPRESS,
                }
                subparser.add_argument(
                    flag, dest=parameter.name, **common_kwargs, **option_kwargs
                )
        return subparser

    add_command("query", _write_query).add_argument(
        "name", choices=catalog(), metavar="name", help="one of: %(choices)s"
    )
    for name, job in JOBS.items():
        add_command(name, job)
    for name, stream in STREAMS.items():
        subparser = add_command(name, stream, "folder with a landing folder per table")
        subparser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="most files of a table in one batch"
        )
    return parser


def run(
    spark: SparkSession, command: str, snapshot: bool = False, **kwargs
) -> dict[str, Output]:
    """Run a parsed command and return the locations of its output tables."""
    if "slate_players" in kwargs:
        kwargs["slate_players"] = requests.open_player_lists(
            spark, kwargs["slate_players"]
        )
    with scratch_scope(spark):
        if command in STREAMS:
            start_args = [
                kwargs.pop(name) for name in ("input_dir", "files_per_batch", "every")
            ]
            stream = STREAMS[command](spark, **kwargs)
            stream.start(*start_args).awaitTermination()
            result_df = stream.result()
        else:
            result_df = JOBS.get(command, _write_query)(spark, **kwargs)
        if snapshot:
            overwrite_table(result_df, f"{kwargs['output_dir']}/snapshot")
    return describe_outputs(spark, kwargs["output_dir"])


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("slatewright").setLevel(logging.INFO)
    with build_session(f"slatewright {args.command}") as spark:
        outputs = run(spark, **vars(args))
    print(
        json.dumps(
            {table: output._asdict() for table, output in outputs.items()}, indent=2
        )
    )


def _write_query(
    spark: SparkSession, name: str, input_dir: str, output_dir: str
) -> DataFrame:
    """Write the result of a predefined query as Parquet."""
    return overwrite_table(catalog()[name](spark, input_dir), f"{output_dir}/{name}")

"""Command-line interface for corpus jobs: ``python -m slatewright.llm <command> --input DIR --output DIR``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from slatewright.llm import queries
from slatewright.session import build_session, scratch_scope
from slatewright.sources.outputs import Output, describe_outputs
from slatewright.sources.stored import overwrite_table

Jobs = Mapping[str, Callable[[SparkSession, str], DataFrame]]

JOBS: Jobs = {
    "line-dedup": queries.deduplicated_lines,
    "quality": queries.quality_scores,
    "personal-data": queries.personal_data,
    "token-digests": queries.sentence_piece_digests,
    "secrets": queries.secrets,
    "contamination": queries.benchmark_contamination,
    "url-verdicts": queries.url_verdicts,
    "near-duplicates": queries.near_duplicate_components,
    "toxicity": queries.toxicity_scores,
    "nearest-vectors": queries.nearest_vectors,
}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        description="Prepare a text corpus for training on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--input", dest="input_dir", required=True, help="folder of <table>.parquet"
        )
        subparser.add_argument(
            "--output", dest="output_dir", required=True, help="folder to write to"
        )
    return parser


def run(
    spark: SparkSession,
    command: str,
    input_dir: str,
    output_dir: str,
    jobs: Jobs = JOBS,
) -> dict[str, Output]:
    """Write a job's result as Parquet under its name, clean up intermediate tables and return the output locations."""
    with scratch_scope(spark):
        overwrite_table(jobs[command](spark, input_dir), f"{output_dir}/{command}")
    return describe_outputs(spark, output_dir)


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    args = build_parser(jobs).parse_args(argv)
    with build_session(f"slatewright {args.command}") as spark:
        outputs = run(spark, **vars(args), jobs=jobs)
    print(
        json.dumps(
            {table: output._asdict() for table, output in outputs.items()}, indent=2
        )
    )

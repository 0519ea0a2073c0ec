"""Jobs that serve lineup requests from stored player lists or a freshly refreshed slate store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewright.lineups.documents import (
    ANSWER_SCHEMA,
    answer_documents,
    answered_lineups,
)
from slatewright.lineups.requests import RequestPools
from slatewright.lineups.selection import LINEUPS_PER_POOL
from slatewright.operators.exclusions import resolve
from slatewright.operators.skew import ensure_min_partitions
from slatewright.plans.slate_store import SlateStore
from slatewright.plans.slates import linked_files
from slatewright.rules import CLASSIC, RosterRules
from slatewright.session import materialize, run_concurrently
from slatewright.sources.stored import StoredTable, overwrite_table
from slatewright.sources.tables import read_table


def open_player_lists(spark: SparkSession, path: str) -> DataFrame | SlateStore:
    """Return the slate store at ``path`` if it exists, otherwise the ``slate_players`` table in that directory."""
    store = SlateStore(spark, path)
    return store if store.index.exists() else read_table(spark, path, "slate_players")


def answer_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    count: int = LINEUPS_PER_POOL,
    rules: RosterRules = CLASSIC,
    slate_players: DataFrame | SlateStore | None = None,
) -> DataFrame:
    """Write one JSON document of top lineups per request to ``answers`` and return them via ``answered_lineups``.

    ``slate_players`` defaults to the input table of the same name. Excluded names that match no player are written
    to ``unmatched_exclusions``. A request that cannot be served gets an error record.
    """
    requests = resolve(read_table(spark, input_dir, "lineup_requests"))
    if slate_players is None:
        slate_players = ensure_min_partitions(
            read_table(spark, input_dir, "slate_players")
        )
    elif isinstance(slate_players, SlateStore):
        requests = slate_players.with_file_id(requests)
        slate_players = slate_players.players()
    pools = RequestPools.build(materialize(requests), slate_players, rules)
    answers_table = StoredTable(spark, f"{output_dir}/answers", ANSWER_SCHEMA, "json")
    run_concurrently(
        spark,
        lambda: answers_table.replace(answer_documents(pools, count)),
        lambda: overwrite_table(
            pools.unmatched(), f"{output_dir}/unmatched_exclusions"
        ),
    )
    return answered_lineups(answers_table.read())


def refresh_and_answer(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    count: int = LINEUPS_PER_POOL,
    rules: RosterRules = CLASSIC,
    csv_dir: str | None = None,
) -> DataFrame:
    """Upsert each linked slate's latest player list into the store in ``output_dir``, then serve all requests from it.

    A new store is seeded from ``slate_players``. Player lists are read from ``player_files``, or from the CSV files
    under ``csv_dir``. Links that do not resolve to a slate are written to ``unresolved_links``.
    """
    store = SlateStore(spark, output_dir)

    def process_links() -> DataFrame:
        links, parsed_files = linked_files(spark, input_dir, csv_dir)
        overwrite_table(
            links.filter(F.col("status") != "ok").select("page_id", "status"),
            f"{output_dir}/unresolved_links",
        )
        return parsed_files

    parsed_files, _ = run_concurrently(
        spark,
        process_links,
        lambda: store.seed(read_table(spark, input_dir, "slate_players")),
    )
    store.apply(parsed_files)
    return answer_requests(spark, input_dir, output_dir, count, rules, store)

"""Queries on data ingested from the contest site: pages, lobby listings and player-list downloads."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewright.operators.changes import diff_downloads
from slatewright.plans import slates
from slatewright.session import scratch_dir
from slatewright.sources.downloads import audit_files
from slatewright.sources.listings import draft_groups
from slatewright.sources.pages import resolve_pages
from slatewright.sources.tables import read_table


def extract_slate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each submitted contest link to a slate ID or a failure reason."""
    return resolve_pages(read_table(spark, data_dir, "contest_pages")).drop(
        "submitted_at"
    )


def slate_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked slate's player-list URL and whether its download is pending."""
    return slates.write_manifest(spark, data_dir, scratch_dir(spark, "manifest"))


def listing_draft_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the draft groups from each lobby listing, in listing order."""
    return draft_groups(read_table(spark, data_dir, "contest_listings"))


def listed_group_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw player rows for slates that appear first in any lobby listing."""
    return slates.deliver_listed_players(
        spark, data_dir, scratch_dir(spark, "listed-players")
    )


def audit_player_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each download's validation status and flag each slate's current file."""
    return audit_files(read_table(spark, data_dir, "player_files"))


def read_player_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all readable downloads into a common schema, numbering records in file order."""
    return slates.ingest_downloads(spark, data_dir, scratch_dir(spark, "downloads"))


def download_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players added, removed, repriced, locked or unlocked in each download."""
    return diff_downloads(read_table(spark, data_dir, "player_files"))


def available_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players in each slate's current file whose games have not started, with their exported JSON records."""
    return slates.export_available_players(
        spark, data_dir, scratch_dir(spark, "available-players")
    )


def refresh_contests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the player list and four fitted series for each submitted link, and report the stage each link reached."""
    return slates.refresh_linked_slates(spark, data_dir, scratch_dir(spark, "contests"))


def replace_slate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each slate's snapshot with its latest download and return the stored player lists."""
    return slates.replace_snapshots(spark, data_dir, scratch_dir(spark, "slate-store"))


def scheduled_slate_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly refresh from an empty store until the last download is ingested, and return the run log."""
    last_landed_seconds = (
        read_table(spark, data_dir, "player_files")
        .agg(F.max(F.unix_seconds("landed_at")))
        .first()[0]
    )
    end_time = datetime.fromtimestamp(
        last_landed_seconds or 0, timezone.utc
    ) + timedelta(weeks=1)
    return slates.run_weekly_refresh(
        spark, data_dir, scratch_dir(spark, "weekly-refresh"), end_time
    )

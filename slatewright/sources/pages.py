"""Resolve submitted contest links to slate ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.functions.markup import extract_script_bodies
from slatewright.sources.downloads import is_successful_fetch

# The site's code for the classic salary-cap contest.
CONTEST_TYPE_ID = 21
PLAYER_LIST_URL = "https://play.lobby.example/players.csv"

# The text immediately preceding a slate id in a page's scripts.
_SLATE_ID_PREFIX = 'draftGroupId":'


def resolve_pages(pages_df: DataFrame) -> DataFrame:
    """Return each page's ``status`` and, if it is 'ok', the first slate id found in the page's scripts.

    The other statuses are 'no_url', 'fetch_failed' and 'no_id'.
    """
    error_status = F.when(F.coalesce("contest_url", F.lit("")) == "", "no_url").when(
        ~is_successful_fetch(), "fetch_failed"
    )
    scripts = F.array_join(extract_script_bodies(F.col("html")), "\n")
    raw_id = F.regexp_extract(scripts, rf"{_SLATE_ID_PREFIX}(\d+)", 1)
    slate_id = F.when(
        error_status.isNull() & F.col("html").contains(_SLATE_ID_PREFIX),
        raw_id.try_cast("bigint"),
    )
    has_slate_id = F.col("slate_id").isNotNull()
    # Use a generator so the regex runs once per page instead of being re-evaluated in each downstream filter.
    return pages_df.select("*", F.explode(F.array(slate_id)).alias("slate_id")).select(
        "page_id",
        "submitted_at",
        F.coalesce(error_status, F.when(has_slate_id, "ok"), F.lit("no_id")).alias(
            "status"
        ),
        F.when(has_slate_id, CONTEST_TYPE_ID).alias("contest_type_id"),
        "slate_id",
    )


def download_manifest(
    links_df: DataFrame, files_df: DataFrame, base_url: str = PLAYER_LIST_URL
) -> DataFrame:
    """Return the player list URL of each slate from ``resolve_pages``, and whether its download is pending.

    A slate is ``pending`` until a download succeeds at or after the last time its link was submitted.
    """
    requested_df = (
        links_df.filter(F.col("slate_id").isNotNull())
        .groupBy("slate_id")
        .agg(F.count("*").alias("n_pages"), F.max("submitted_at").alias("submitted_at"))
    )
    fetched_df = (
        files_df.filter(is_successful_fetch())
        .groupBy("slate_id")
        .agg(F.max("fetched_at").alias("fetched_at"))
    )
    url_prefix = F.lit(f"{base_url}?contestTypeId={CONTEST_TYPE_ID}&draftGroupId=")
    return requested_df.join(fetched_df, "slate_id", "left").select(
        "slate_id",
        F.concat(url_prefix, F.col("slate_id").cast("string")).alias("csv_url"),
        "n_pages",
        F.coalesce(F.col("fetched_at") < F.col("submitted_at"), F.lit(True)).alias(
            "pending"
        ),
    )

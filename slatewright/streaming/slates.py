"""Streaming jobs for downloads and contest links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewright.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
)
from slatewright.operators.skew import with_running_aggregates
from slatewright.plans.slate_store import SlateStore
from slatewright.session import materialize
from slatewright.sources.downloads import (
    deduplicate_files,
    parse_files,
    is_successful_fetch,
)
from slatewright.sources.pages import resolve_pages
from slatewright.sources.stored import StoredTable
from slatewright.streaming.job import StreamingJob

# Maximum delay, in microseconds, between a link's submission and a matching download.
MATCH_WINDOW = MICROS_PER_DAY


class SlateRefresh(StreamingJob):
    """Keep each slate's stored player list and four series in sync with its latest download."""

    tables = ("player_files",)

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.store = SlateStore(spark, output_dir)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.apply(
            materialize(parse_files(deduplicate_files(batch_df))), fit=True
        )

    def result(self) -> DataFrame:
        return self.store.index.read().drop("edition", "fetched_at")


class ContestLinks(StreamingJob):
    """Match each resolved link to the first successful download of its slate within 24 hours after submission.

    A late-arriving download may be an earlier match, so later batches can update a link's row.
    """

    tables = ("contest_pages", "player_files")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        id_schema = "page_id bigint, slate_id bigint, file_id bigint"
        self._events = StoredTable(
            spark,
            f"{output_dir}/events",
            f"{id_schema}, micros bigint",
            bucket_by="slate_id",
        )
        self._links = StoredTable(
            spark,
            f"{output_dir}/links",
            f"{id_schema}, wait_seconds bigint",
            key=("page_id",),
            bucket_by="slate_id",
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        pages_df, files_df = streams
        links_df = resolve_pages(pages_df).filter(F.col("slate_id").isNotNull())
        return links_df.select(
            "page_id", "slate_id", F.unix_micros("submitted_at").alias("micros")
        ).unionByName(
            files_df.filter(is_successful_fetch()).select(
                "file_id", "slate_id", F.unix_micros("fetched_at").alias("micros")
            ),
            allowMissingColumns=True,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._events.append(batch_df, batch_id)
        affected_slates_df = batch_df.select("slate_id")
        joined_df = join_links_to_downloads(
            self._events.read(among=affected_slates_df).distinct()
        )
        self._links.append(
            joined_df.subtract(self._links.read(among=affected_slates_df)), batch_id
        )

    def result(self) -> DataFrame:
        return self._links.read()


def join_links_to_downloads(events_df: DataFrame) -> DataFrame:
    """Perform a forward as-of join from links (events with a ``page_id``) to downloads (those with a ``file_id``).

    A running minimum in descending time order finds each link's next download. This avoids a per-slate cross join
    of links and downloads, and lets skewed slates be sorted in hourly buckets.
    """
    download_expr = "if(file_id IS NULL, NULL, struct(micros, file_id))"
    order_by = "micros DESC, page_id NULLS FIRST"
    hour_bucket = f"-(micros DIV {MICROS_PER_HOUR})"
    timeline_df = with_running_aggregates(
        events_df,
        ["slate_id"],
        order_by,
        {"following": ("min", download_expr)},
        band=hour_bucket,
    )
    wait_micros = F.col("following.micros") - F.col("micros")
    return timeline_df.filter(F.col("page_id").isNotNull()).select(
        "page_id",
        "slate_id",
        F.when(wait_micros <= MATCH_WINDOW, F.col("following.file_id")).alias(
            "file_id"
        ),
        F.when(
            wait_micros <= MATCH_WINDOW, F.floor(wait_micros / MICROS_PER_SECOND)
        ).alias("wait_seconds"),
    )

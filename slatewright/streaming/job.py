"""Base class for streaming jobs, with ingestion from landing directories and backfill from input tables."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slatewright.session import default_settings, scratch_dir, scratch_scope
from slatewright.sources.stored import StoredTable
from slatewright.sources.tables import SCHEMAS, read_table

# Without a watermark, state is unbounded. RocksDB keeps it off-heap, and each batch accesses only its own keys.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """Stream Parquet files from ``<landing_dir>/<table>`` and maintain tables in ``output_dir``.

    Jobs do not set a watermark because late data must never be dropped. Spark may reprocess a batch
    after a restart, so ``write_batch`` must be idempotent. The checkpoint is stored in ``output_dir``
    because batch ids are only meaningful together with the tables they were committed to.
    """

    tables: tuple[str, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark, self.output_dir = spark, output_dir

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations, given one input stream per entry in ``tables``."""
        return streams[0]

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of ``prepare`` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self,
        landing_dir: str,
        files_per_batch: int | None = None,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger_interval`` (e.g. '1 minute'), it stops once caught up."""
        streams = [
            self._follow(table, f"{landing_dir}/{table}", files_per_batch)
            for table in self.tables
        ]
        return self._run(
            streams,
            (
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            ),
        )

    def replay(self, input_dir: str, n_batches: int = 3) -> DataFrame:
        """Backfill from the tables in ``input_dir`` in ``n_batches`` micro-batches and return ``result``.

        The inputs are repartitioned into staging files only once, so an interrupted backfill resumes where it left off.
        """
        streams = []
        for table in self.tables:
            df = read_table(self.spark, input_dir, table)
            files_per_batch = math.ceil(max(df.rdd.getNumPartitions(), 1) / n_batches)
            staging_table = StoredTable(
                self.spark, f"{self.output_dir}/backfill/{table}", SCHEMAS[table]
            )
            if not staging_table.exists():
                staging_table.replace(df.repartition(n_batches * files_per_batch))
            streams.append(
                self._follow(table, staging_table.folders()[0], files_per_batch)
            )
        self._run(streams, {"availableNow": True}).awaitTermination()
        return self.result()

    def _follow(
        self, table: str, folder: str, files_per_batch: int | None
    ) -> DataFrame:
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxFileAge", "36500d"
        )
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        ).parquet(folder)

    def _run(self, streams: list[DataFrame], trigger: dict) -> StreamingQuery:
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with default_settings(self.spark, STATE_SETTINGS):
            return writer.foreachBatch(self._take).start(
                checkpointLocation=f"{self.output_dir}/checkpoint"
            )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        # AQE is disabled in the streaming session, and each action on a batch re-executes its stateful operators.
        # To avoid both, materialize the batch once and read it back in the job's session.
        with scratch_scope(self.spark):
            path = scratch_dir(self.spark, "batch")
            batch_df.write.parquet(path)
            self.write_batch(
                self.spark.read.schema(batch_df.schema).parquet(path), batch_id
            )

"""Base classes for live tables: reading a feed directory, checkpointing, and exactly-once batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tillhouse.settings import temporary_conf_defaults
from tillhouse.sources.batches import BatchTable
from tillhouse.sources.exports import normalize_nulls
from tillhouse.sources.schemas import get_source_schema

# Use RocksDB to keep unbounded state on disk instead of on the executor heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTable(ABC):
    """A table updated from a directory of incoming files. Its data and checkpoint are stored under `folder`."""

    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, reader: DataStreamReader, feed_dir: str) -> DataStreamWriter:
        """Build the writer that streams the feed into the table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""

    def start(
        self, feed_dir: str, every: str | None = None, batch_files: int | None = None
    ) -> StreamingQuery:
        """Start the query from its checkpoint, either once over the available files or at the interval `every`.

        With `batch_files`, a backlog is processed in batches of at most that many files, oldest first.
        """
        # Effectively disable the age limit, so that a file copied in with an old timestamp is still picked up.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if batch_files:
            reader = reader.option("maxFilesPerTrigger", batch_files)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(reader, feed_dir).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        # A query copies the session's settings when it starts, so they only need to be set during startup.
        with temporary_conf_defaults(self.spark, self.settings):
            return writer.trigger(**trigger).start()

    def follow(
        self, feed_dir: str, every: str | None = None, batch_files: int | None = None
    ) -> DataFrame:
        """Run the query until it has caught up or, with `every`, until it is stopped; then return the table."""
        self.start(feed_dir, every, batch_files).awaitTermination()
        return self.read()


class MicroBatchTable(LiveTable):
    """A live table that streams Parquet files from one raw source and stores each micro-batch under its batch ID.

    On restart, Spark replays the unfinished batch with the same ID and rows. `store` writes `last_written`
    last, so a batch is complete if that table contains it, and safe to retry otherwise.
    """

    source: str
    output_mode = "append"
    last_written: BatchTable

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, whose state is managed by Spark."""
        return stream_df

    @abstractmethod
    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        """Apply one micro-batch of the transformed stream to the stored tables."""

    def writer(self, reader: DataStreamReader, feed_dir: str) -> DataStreamWriter:
        stream_df = normalize_nulls(
            reader.schema(get_source_schema(self.source)).parquet(feed_dir), self.source
        )
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_once)
        )

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.last_written.holds(batch_id):
            # Spark only updates its state store when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_id, batch_df)


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Emit each key once, in its first batch, with `agg_exprs` over its rows in that batch. Requires update mode.

    Unlike streaming `dropDuplicates`, this pre-aggregates a hot key's duplicates before the shuffle. The state stores
    the start time of each key's first batch. A replayed batch keeps its start time, so it emits the same rows.
    """
    timestamped_df = stream_df.withColumn("batch_start", F.current_timestamp())
    aggregated_df = timestamped_df.groupBy(*keys).agg(
        *agg_exprs, F.min("batch_start").alias("first_seen")
    )
    return aggregated_df.filter(F.col("first_seen") == F.current_timestamp()).drop(
        "first_seen"
    )

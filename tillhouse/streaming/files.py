"""Streaming ingestion of CSV files from the landing directory into the raw sales table."""

from __future__ import annotations

import hashlib
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tillhouse.settings import temporary_conf_defaults
from tillhouse.sources import storage
from tillhouse.sources.batches import BatchTable
from tillhouse.sources.landing import OUTCOME, RECORD_SCHEMA, hidden_files, parse_files
from tillhouse.streaming.live import LiveTable

# Interval at which `follow` polls for files that Spark treats as hidden because of their names.
REVEAL_SECONDS = 10

_HIDDEN_FILE_NOTICES = "hidden-file-notices"
_WILDCARD = re.compile(r"[\\*?\[\]{}]")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class SalesLandingTable(LiveTable):
    """Records from all landed files, partitioned by outcome (accepted or quarantined).

    The stream contains only the paths of new files, which the checkpoint tracks. Each micro-batch reads its files in
    splits, like the batch job, and is stored under its batch ID, so each file is appended exactly once. A file
    that Spark treats as hidden reaches the stream through a pointer file, a tiny file that contains its path.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.records = BatchTable(
            spark, f"{folder}/records", RECORD_SCHEMA, partition_by=[OUTCOME]
        )
        # Tune for many small files. By default Spark starts one listing task per file and one read task per 32 files.
        self.settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                2 * spark.sparkContext.defaultParallelism
            ),
            "spark.sql.files.openCostInBytes": "64k",
        }

    def writer(self, reader: DataStreamReader, feed_dir: str) -> DataStreamWriter:
        file_reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        folders = (feed_dir, self._announce_hidden(feed_dir))
        files_df, pointers_df = (
            file_reader.load(folder).select("_metadata.file_path") for folder in folders
        )
        return files_df.union(pointers_df).writeStream.foreachBatch(self._store)

    def follow(
        self, feed_dir: str, every: str | None = None, batch_files: int | None = None
    ) -> DataFrame:
        # The file source lists each batch's files in this session, not in the query's cloned session.
        with temporary_conf_defaults(self.spark, self.settings):
            query = self.start(feed_dir, every, batch_files)
            while not query.awaitTermination(REVEAL_SECONDS):
                self._announce_hidden(feed_dir)
        return self.read()

    def read(self) -> DataFrame:
        return self.records.read().drop("batch")

    def _announce_hidden(self, feed_dir: str) -> str:
        pointer_dir = f"{self.folder}/{_HIDDEN_FILE_NOTICES}"
        storage.make_folder(self.spark, pointer_dir)
        existing_pointers = set(storage.children(self.spark, pointer_dir))
        for path in hidden_files(self.spark, feed_dir):
            if (
                pointer_name := hashlib.sha256(
                    path.rpartition("/")[2].encode()
                ).hexdigest()
            ) not in existing_pointers:
                storage.write_file_atomically(
                    self.spark, f"{pointer_dir}/{pointer_name}", path.encode()
                )
        return pointer_dir

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.records.holds(batch_id):
            # Spark lists a batch's files repeatedly if any file name contains a glob character.
            paths = {
                _WILDCARD.sub(r"\\\g<0>", unquote(uri)) for (uri,) in batch_df.collect()
            }
            pointers = {
                path for path in paths if path.split("/")[-2] == _HIDDEN_FILE_NOTICES
            }
            targets = (
                self.spark.read.text(list(pointers), wholetext=True).collect()
                if pointers
                else []
            )
            with storage.scratch_scope(self.spark):
                # Use the micro-batch's session, which has the streaming query's settings.
                parsed_df = parse_files(
                    batch_df.sparkSession,
                    sorted(paths - pointers),
                    [path for (path,) in targets],
                )
                self.records.append(batch_id, parsed_df)

"""Parquet tables in shared storage.

A table is committed once its commit marker exists. The marker is written last and contains the schema, so
a partially written table is never read and an empty table still has its columns.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import threading
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.errors import ConfigurationError
from tillhouse.settings import CHECKPOINT_DIR, temporary_conf_defaults

COMMIT_MARKER = "_COMMITTED"
MIN_FILE_ROWS = 2**15

# One open writer per partition lets a task skip the sort, which would spill. Above this limit it falls back to sorting.
PARTITIONED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

_scratch_lock = threading.Lock()
_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("short_lived")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`, on any file system that Spark can read."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so that it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a hidden temporary file and renaming it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.getParent().suffix(f"/.{generate_unique_name()}")
    stream = fs.create(temp_path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def mount_files(
    spark: SparkSession, files_by_alias: Mapping[str, str]
) -> tuple[list[str], dict[str, str]]:
    """Return paths that expose files under their aliases, and the reader options needed to open them.

    The options define a client-side mount table (Hadoop's ViewFs), so nothing is copied, moved or written.
    """
    mount_table = uuid.uuid4().hex
    options = {
        "fs.viewfs.impl.disable.cache": "true",
        "fs.viewfs.enable.inner.cache": "false",
    }
    for alias, path in files_by_alias.items():
        options[f"fs.viewfs.mounttable.{mount_table}.link./{alias}"] = qualify_path(
            spark, path
        )
    return [f"viewfs://{mount_table}/{alias}" for alias in files_by_alias], (
        options if files_by_alias else {}
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_matching_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of the files directly under `folder` that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatus(
        hadoop_path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses if status.isFile())


def get_restricted_folder(folder: str) -> str:
    """Return a published directory's sibling for raw working data with PII. Consumers have no access to it."""
    return f"{folder.rstrip('/')}.restricted"


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        metadata = (
            status.getPath().toString(),
            status.getLen(),
            status.getModificationTime(),
        )
    else:
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
        metadata = files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).collect()
    return hashlib.sha256(repr(metadata).encode()).hexdigest()


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch directory under the cluster's checkpoint directory. It is deleted on exit."""
    with _scratch_lock:
        path = (
            f"{_get_checkpoint_dir(spark)}/tillhouse-{spark.sparkContext.applicationId}"
        )
        fs, hadoop_path = _get_fs_and_path(spark, path)
        if not fs.exists(hadoop_path):
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
    return path


def generate_unique_name() -> str:
    """Generate a unique directory name that sorts by creation time."""
    return f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path in shared scratch space."""
    return f"{get_scratch_root(spark)}/scratch/{label}-{generate_unique_name()}"


def materialise(
    rows: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Write `rows` to scratch space and read them back. This truncates the lineage and survives executor loss.

    Pass `row_count`, if known, to avoid writing a small table as many tiny files.
    """
    if row_count is not None:
        rows = rows.coalesce(1 + row_count // MIN_FILE_ROWS)
    path = new_scratch_path(rows.sparkSession, label)
    _write_parquet(rows.sparkSession, rows.write, path, partition_by)
    _scoped_scratch_paths.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data this thread materialised inside the block. The block must write its own result."""
    paths: list[str] = []
    token = _scoped_scratch_paths.set(paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in paths:
            fs, hadoop_path = _get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write and commit a table, overwriting any previous attempt, and return the stored table."""
    spark = rows.sparkSession
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    _write_parquet(spark, writer, path, partition_by)
    commit(spark, path, rows.schema)
    return spark.read.schema(rows.schema).parquet(path)


def create_pending_table(spark: SparkSession, folder: str) -> str:
    """Create an uncommitted table directory under `folder` to mark a write in progress, and return its path."""
    path = f"{folder}/{generate_unique_name()}"
    make_folder(spark, path)
    return path


def commit(spark: SparkSession, path: str, schema: StructType) -> None:
    """Write the commit marker for the table at `path`."""
    write_file_atomically(spark, f"{path}/{COMMIT_MARKER}", schema.json().encode())


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether a committed table exists at `path`."""
    return exists(spark, f"{path}/{COMMIT_MARKER}")


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the files and directories directly under `folder`."""
    fs, pattern = _get_fs_and_path(spark, f"{folder}/*")
    return sorted(child.getPath().getName() for child in fs.globStatus(pattern) or ())


def is_latest_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the latest table that `create_pending_table` created under `folder` is committed."""
    return any(
        is_committed(spark, f"{folder}/{name}") for name in children(spark, folder)[-1:]
    )


def list_committed_tables(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the committed tables directly under `folder`."""
    fs, pattern = _get_fs_and_path(spark, f"{folder}/*/{COMMIT_MARKER}")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or ()
    )


def read_committed_schema(spark: SparkSession, path: str) -> StructType:
    """Read the schema from the commit marker of the table at `path`."""
    fs, marker_path = _get_fs_and_path(spark, f"{path}/{COMMIT_MARKER}")
    if not fs.exists(marker_path):
        raise FileNotFoundError(f"There is no complete table at {path}")
    stream = fs.open(marker_path)
    try:
        return StructType.fromJson(json.loads(bytes(stream.readAllBytes())))
    finally:
        stream.close()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed table at `path`."""
    return spark.read.schema(read_committed_schema(spark, path)).parquet(path)


def _write_parquet(
    spark: SparkSession, writer: DataFrameWriter, path: str, partition_by: Sequence[str]
) -> None:
    with temporary_conf_defaults(
        spark, PARTITIONED_WRITE_SETTINGS if partition_by else {}
    ):
        # Snappy barely compresses IDs and pseudonyms, which make up most of a table.
        writer.partitionBy(list(partition_by)).parquet(path, compression="zstd")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor of the cluster can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()

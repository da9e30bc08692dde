"""Spark configuration used by the library, and a session builder that applies its defaults."""

from __future__ import annotations

import os
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillhouse.errors import ConfigurationError

CHECKPOINT_DIR = "spark.checkpoint.dir"
LAKE_DIR = "spark.tillhouse.lake.dir"
PUBLISHED_DIR = "spark.tillhouse.published.dir"
SOURCE_FILE = "spark.tillhouse.source.{}"
PSEUDONYM_SECRET = "spark.tillhouse.pseudonym.secret"
PSEUDONYM_SECRET_ENV_VAR = "TILLHOUSE_PSEUDONYM_SECRET"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression slows planning severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Product and customer aggregates compress so well that Spark's 1 MB default would leave most cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Batches and iterations repeat the same plans. These two settings let them and restarted streams reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_conf_lock = threading.Lock()
_conf_ref_counts: Counter[tuple[int, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any `settings` the user has not set, and unset each one when the last thread using it exits the context."""
    session_id = spark._jsparkSession.hashCode()
    acquired_keys = []
    with _conf_lock:
        for key, value in settings.items():
            if _conf_ref_counts[session_id, key] or spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                _conf_ref_counts[session_id, key] += 1
                acquired_keys.append(key)
    try:
        yield
    finally:
        with _conf_lock:
            for key in acquired_keys:
                _conf_ref_counts[session_id, key] -= 1
                if not _conf_ref_counts[session_id, key]:
                    del _conf_ref_counts[session_id, key]
                    spark.conf.unset(key)


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the secret used to pseudonymize customers. There is no default, since a public secret would be insecure."""
    secret = spark.conf.get(PSEUDONYM_SECRET, None) or os.environ.get(
        PSEUDONYM_SECRET_ENV_VAR
    )
    if not secret:
        raise ConfigurationError(
            f"Customer pseudonyms need a secret: set {PSEUDONYM_SECRET} in the session "
            f"or {PSEUDONYM_SECRET_ENV_VAR} in the environment."
        )
    return secret


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

"""Fault injection that crashes a job after a table's files are written but before they are committed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tillhouse.sources import storage


class SimulatedCrash(Exception):
    """Raised to simulate a failure of the machine running the job."""


@contextmanager
def crash_before_commit(path_part: str) -> Iterator[None]:
    """Inject a crash before committing a table whose path contains `path_part`, and assert that the block raises."""
    original_commit = storage.commit

    def commit_or_crash(spark, path, schema):
        if path_part in path:
            raise SimulatedCrash(f"stopped on purpose at {path}")
        original_commit(spark, path, schema)

    with (
        mock.patch.object(storage, "commit", commit_or_crash),
        pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ),
    ):
        yield

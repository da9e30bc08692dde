"""Utilities for running NumPy and Arrow code on bounded-size batches inside Spark tasks."""

from __future__ import annotations

import gc
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial, wraps
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.storage import (
    qualify_path,
    get_scratch_root,
    write_file_atomically,
)

Batches = Iterator[pa.RecordBatch]
GroupFunction = Callable[[pa.RecordBatch], pa.RecordBatch]

# Target slice size for text processing. Texts are never split, so a single long text can make a slice larger.
SLICE_BYTES = 2**21

IDLE_SECONDS = 5

_PACKAGE = Path(__file__).parents[1]
_shipping_lock = threading.Lock()
_shipped_applications: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the Python workers once per application, so executors do not need it installed."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_applications:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source_file in _PACKAGE.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(_PACKAGE.parent))
        path = f"{get_scratch_root(spark)}/{_PACKAGE.name}-for-workers.zip"
        write_file_atomically(spark, path, zip_buffer.getvalue())
        sc.addPyFile(qualify_path(spark, path))
        _shipped_applications.add(sc.applicationId)


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `function` with `mapInArrow`, first ensuring this package is available on the workers."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def apply_to_groups(
    rows: DataFrame, key: str, function: GroupFunction, schema: str
) -> DataFrame:
    """Apply `function` to each group of consecutive rows with the same integer `key`. Group size must be bounded.

    Unlike `applyInArrow`, this sends many small groups to and from Python in one batch.
    """
    return map_batches(rows, partial(_process_partition_groups, key, function), schema)


def cache_with_idle_timeout[Value](
    make: Callable[[str], Value],
) -> Callable[[str], Value]:
    """Cache the latest result of `make` across tasks.

    The result is evicted after `IDLE_SECONDS` without access, to free memory for later stages.
    """
    cached_fn, timers = lru_cache(maxsize=1)(make), []

    def evict() -> None:
        cached_fn.cache_clear()
        gc.collect()

    @wraps(make)
    def wrapper(cache_key: str) -> Value:
        while timers:
            timers.pop().cancel()
        value = cached_fn(cache_key)
        timer = threading.Timer(IDLE_SECONDS, evict)
        timer.daemon = True
        timer.start()
        timers.append(timer)
        return value

    return wrapper


def slice_batches_by_text_size(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split `batches` into non-empty slices with about `SLICE_BYTES` of `text` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_offsets(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES)
        ):
            yield batch.slice(start, end - start)


def group_sorted_batches(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Yield each value of the integer column `key` with an iterator of its slices. Input must be sorted by `key`."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(find_run_offsets(keys)):
                yield int(keys[start]), batch.slice(start, end - start)

    for key_value, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield key_value, map(itemgetter(1), group)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the segment each element belongs to, given the segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and zero-based offsets of a numeric list array."""
    offsets = list_array.offsets.to_numpy().astype(np.int64)
    return list_array.flatten().to_numpy(), offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from `data` and byte `offsets`, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser, a bijective bit mixer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _process_partition_groups(
    key: str, function: GroupFunction, batches: Batches
) -> Batches:
    results, input_bytes = [], 0
    for _, group_batches in group_sorted_batches(batches, key):
        group = pa.concat_batches(list(group_batches))
        results.append(function(group))
        if (input_bytes := input_bytes + group.get_total_buffer_size()) >= SLICE_BYTES:
            yield pa.concat_batches(results)
            results, input_bytes = [], 0
    if results:
        yield pa.concat_batches(results)

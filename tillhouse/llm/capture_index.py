"""Build a single index over many WARC archives, sorted by URL key and capture timestamp.

The index is built with an external merge sort. Readers sort captures into runs of CDXJ lines, stored in blocks.
The blocks' last lines form a regular sample of all lines, used to compute range bounds for balanced shards. Bounds
are whole lines, so a frequently captured URL can span several shards. Each shard then merges its range of every run
using a loser tree. The shuffle delivers blocks in exactly the order the merge consumes them (forecasting, see
Knuth, "The Art of Computer Programming", 5.4.6), so a task holds only one block per run in memory.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.partitioning import compute_range_bounds
from tillhouse.llm.warc import (
    CAPTURE_COLUMNS,
    WarcRecord,
    distribute_archives,
    read_records,
)
from tillhouse.llm.workers import Batches, map_batches
from tillhouse.sources.storage import materialise

RUN_LINES = 100_000
BLOCK_LINES = 64

_LINES_PER_BATCH = 4096
_URL = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(:\d*)?([^?#]*)\??([^#]*)"
)
_DEFAULT_PORTS = (None, ":", ":80", ":443")


def build_index(
    archives: DataFrame, run_lines: int = RUN_LINES, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Return one row per capture in `archives`, with `shard`, `position`, `url_key`, `timestamp` and capture details.

    Rows are sorted by URL key and 14-digit timestamp, both physically and when ordered by `shard` and `position`.
    Ties are all retained and ordered by their serialised details. Empty input produces an empty result.
    """
    sort_task = partial(_sort_runs, run_lines=run_lines, block_lines=block_lines)
    runs = materialise(
        map_batches(
            distribute_archives(archives),
            sort_task,
            "after string, lines array<string>",
        ),
        "capture-runs",
    )
    bounds = compute_range_bounds(
        runs.select(F.element_at("lines", -1).alias("line")), "line"
    )[:-1]

    split_task = partial(
        _split_blocks_by_shard,
        bounds=archives.sparkSession.sparkContext.broadcast(bounds),
    )
    blocks = map_batches(
        runs, split_task, "shard long, after string, lines array<string>"
    )
    shards = blocks.repartitionById(len(bounds) + 1, F.col("shard").cast("int"))
    sorted_blocks = shards.sortWithinPartitions("shard", "after")
    merged = map_batches(
        sorted_blocks, _merge_shards, "shard long, position long, line string"
    )

    fields = F.split("line", " ", 3)
    details = F.from_json(fields[2], CAPTURE_COLUMNS).alias("details")
    parsed = merged.select(
        "shard",
        "position",
        fields[0].alias("url_key"),
        fields[1].alias("timestamp"),
        details,
    )
    return parsed.select("shard", "position", "url_key", "timestamp", "details.*")


def url_key(url: str) -> str:
    """Canonicalise a URL to its sortable SURT form, so that common variants share a key.

    `https://www.Example.org:443/a?y=2&x=1#top` becomes `org,example)/a?x=1&y=2`. Non-URLs use their normalised text.
    """
    normalised = "%20".join(url.lower().split()) or "-"
    if not (url_match := _URL.match(normalised)):
        return normalised
    host, port, path, query = url_match.groups()
    host_labels = host.strip(".").removeprefix("www.").split(".")
    authority = ",".join(reversed(host_labels)) + (
        "" if port in _DEFAULT_PORTS else port
    )
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{authority}){path or '/'}{sorted_query}"


def merge_runs(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Merge sorted runs into one sorted stream using a loser tree, with one comparison per level for each line."""
    if not runs:
        return
    heads = [next(run, None) for run in runs]

    def compare_heads(left: int, right: int) -> tuple[int, int]:
        left_wins = heads[right] is None or (
            heads[left] is not None and heads[left] <= heads[right]
        )
        return (left, right) if left_wins else (right, left)

    # The tree uses a binary heap layout with the runs as leaves. Each internal node stores its comparison's loser.
    losers = [0] * len(runs)
    winners = [0] * len(runs) + list(range(len(runs)))
    for node in range(len(runs) - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = winner + len(runs)
        while node := node // 2:
            winner, losers[node] = compare_heads(winner, losers[node])


def _index_line(record: WarcRecord) -> str:
    capture = record.capture()
    timestamp = re.sub(r"\D", "", record.headers.get("warc-date", ""))[:14].ljust(
        14, "0"
    )
    return f"{url_key(capture['url'] or '')} {timestamp} {json.dumps(capture)}"


def _sort_runs(batches: Batches, run_lines: int, block_lines: int) -> Batches:
    """Sort index lines into runs of blocks, where `after` is the last line of the run's previous block.

    Lines are unique because each includes its record's location.
    """
    for archive in (uri for batch in batches for uri in batch["archive"].to_pylist()):
        for run in batched(map(_index_line, read_records(archive)), run_lines):
            blocks = list(batched(sorted(run), block_lines))
            previous_lines = pa.array(
                [None, *(block[-1] for block in blocks[:-1])], pa.string()
            )
            yield pa.record_batch({"after": previous_lines, "lines": blocks})


def _split_blocks_by_shard(batches: Batches, bounds: Broadcast) -> Batches:
    """Split blocks at shard boundaries. `after` is null for a run's first block in each shard."""
    schema = pa.schema(
        {"shard": pa.int64(), "after": pa.string(), "lines": pa.list_(pa.string())}
    )
    get_shard = partial(bisect_left, bounds.value)
    for batch in batches:
        split_blocks = [
            {
                "shard": shard,
                "after": after if after and get_shard(after) == shard else None,
                "lines": list(lines),
            }
            for after, block in zip(
                batch["after"].to_pylist(), batch["lines"].to_pylist(), strict=True
            )
            for shard, lines in groupby(block, get_shard)
        ]
        yield pa.RecordBatch.from_pylist(split_blocks, schema)


def _merge_shards(batches: Batches) -> Batches:
    blocks = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    for shard, shard_blocks in groupby(blocks, itemgetter("shard")):
        for indexed_lines in batched(
            enumerate(merge_runs(_reconstruct_runs(shard_blocks))), _LINES_PER_BATCH
        ):
            positions, lines = zip(*indexed_lines, strict=True)
            yield pa.record_batch(
                {"shard": [shard] * len(lines), "position": positions, "line": lines}
            )


def _reconstruct_runs(blocks: Iterable[dict]) -> list[Iterator[str]]:
    """Return one iterator per run from a stream of blocks sorted by `after`.

    When the merge exhausts a block, its successor, if any, is next in the stream.
    """
    stream = iter(blocks)
    next_block = next(stream, None)

    def iter_run(lines: list[str]) -> Iterator[str]:
        nonlocal next_block
        yield from lines
        while next_block and next_block["after"] == lines[-1]:
            lines, next_block = next_block["lines"], next(stream, None)
            yield from lines

    runs = []
    while next_block and next_block["after"] is None:
        runs.append(iter_run(next_block["lines"]))
        next_block = next(stream, None)
    return runs

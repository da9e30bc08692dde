"""Tokenise text, caching token ids so that common words are encoded only once."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.errors import ConfigurationError
from tillhouse.llm.expressions import ASCII_SPACE
from tillhouse.llm.workers import (
    to_binary_array,
    flatten_binary_array,
    cache_with_idle_timeout,
)

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

# Per-worker cache limits on chunk count and chunk size. A full cache uses about 100 MB.
MAX_CACHED_CHUNKS = 690_000
MAX_CACHED_CHUNK_BYTES = 40

ID_BYTES = 4
_CHUNKS_PER_BATCH = 20_000
_CHUNKS_PER_CALL = 256

# Position of a chunk boundary relative to a pair of bytes.
_BEFORE, _BETWEEN = 1, 2

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PROBE_TEXT = " It's  a test,\n\n\tof 12 Größen \r\n ... and  more "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_VARIABLE)
    if not folder:
        raise ConfigurationError(
            f"Set {TOKENIZER_DIR_VARIABLE} to the folder that holds {name}."
        )
    return f"{folder}/{name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a `tokenizers` JSON file. The broadcast size is independent of the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class ChunkEncoder:
    """Splits texts into chunks at the tokenizer's own word boundaries and caches each chunk's token ids.

    A chunk starts at the last whitespace before a word, or at punctuation after a letter. `encode_chunks` receives
    the uncached chunks and returns the token ids of each as little-endian 32-bit integers.
    """

    def __init__(
        self, tokenizer: Tokenizer, encode_chunks: Callable[[list[str]], list[bytes]]
    ) -> None:
        self._encode_chunks = encode_chunks
        self._known: dict[bytes, bytes] = {}
        special_tokens = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        whitespace = set(ASCII_SPACE.encode())
        all_bytes = set(range(256))
        # Whitespace before a special token ends a text segment and may be encoded differently there.
        word_starts = (
            all_bytes
            - whitespace
            - set(_UNICODE_SPACE_LEAD_BYTES)
            - {token[0] for token in special_tokens}
        )
        punctuation = set(string.punctuation.encode()).difference(b"'", *special_tokens)
        self._cut_at_pair = np.zeros((256, 256), np.uint8)
        self._cut_at_pair[np.ix_(list(whitespace), list(word_starts))] = _BEFORE
        self._cut_at_pair[
            np.ix_(list(string.ascii_letters.encode()), list(punctuation))
        ] = _BETWEEN
        if (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist()
            != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ConfigurationError(
                "This tokenizer cannot be used, as its tokens reach across the ends of words."
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets. Null texts produce no ids."""
        data, offsets = flatten_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        boundary_types = self._cut_at_pair.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[:-2] = boundary_types == _BEFORE
        is_boundary[offsets - 1] = False
        is_boundary[1:-1] |= boundary_types == _BETWEEN
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        chunks = to_binary_array(data, boundaries).dictionary_encode()
        distinct_ids = self._look_up(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = flatten_binary_array(
            pa.array(distinct_ids, pa.large_binary()).take(chunks.indices)
        )
        return (
            ids.view("<i4"),
            id_offsets[np.searchsorted(boundaries, offsets)] // ID_BYTES,
        )

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        cache = self._known
        results = list(map(cache.get, chunks))
        for miss_indices in batched(
            [index for index, ids in enumerate(results) if ids is None],
            _CHUNKS_PER_BATCH,
        ):
            # Common chunks are cached early, so evict the newest entries first.
            for _ in range(len(cache) + len(miss_indices) - MAX_CACHED_CHUNKS):
                cache.popitem()
            uncached = [chunks[index] for index in miss_indices]
            encoded = self._encode_chunks(
                [chunk.decode(errors="replace") for chunk in uncached]
            )
            for index, chunk, ids in zip(miss_indices, uncached, encoded, strict=True):
                results[index] = ids
                if len(chunk) <= MAX_CACHED_CHUNK_BYTES:
                    cache[chunk] = ids
        return results


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with no truncation or padding, using only its task's core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@cache_with_idle_timeout
def get_library_encoder(definition: str) -> ChunkEncoder:
    """Return an encoder that delegates uncached chunks to the `tokenizers` library."""
    tokenizer = load_tokenizer(definition)

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for batch in batched(chunks, _CHUNKS_PER_CALL)
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]

    return ChunkEncoder(tokenizer, encode_chunks)

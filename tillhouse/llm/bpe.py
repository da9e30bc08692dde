"""Byte-level BPE encoding and decoding, using speculative tokenization with verification.

Replaying merges is slow, but verification is cheap: a token sequence is the encoding of its bytes if and only if
each adjacent pair, encoded in isolation, yields that same pair (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). Greedy longest matching therefore proposes tokens for thousands of words at once, all adjacent
pairs are checked with vectorised numpy operations, and merges are replayed only for words with an invalid pair.

Output matches the `tokenizers` library without added special tokens: a special token that appears literally in
the text is encoded as its ID and restored on decoding. Rows are processed independently with no shuffle, so
duplicate rows and null IDs pass through. Null text is treated as empty, and empty text produces no token IDs.
"""

from __future__ import annotations

import json
import re
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import ConfigurationError
from tillhouse.llm.expressions import select_id_and_text
from tillhouse.llm.tokens import (
    ID_BYTES,
    ChunkEncoder,
    load_tokenizer,
    broadcast_tokenizer,
)
from tillhouse.llm.workers import (
    Batches,
    to_binary_array,
    to_list_array,
    flatten_binary_array,
    flatten_list_array,
    cache_with_idle_timeout,
    map_batches,
    sizes_to_offsets,
    sizes_to_parent_indices,
    slice_batches_by_text_size,
)

# Vocabularies map visible Latin-1 bytes to themselves and all other bytes to code points starting at 256.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_UNICODE_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=256)
)

_NOT_FOUND = np.iinfo(np.int32).max
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def encode(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Return `doc_id` and token `ids` per row. `with_decoded` adds a round-trip `decoded` column for auditing."""
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_batches(
        select_id_and_text(docs),
        partial(_encode_task, definition, with_decoded),
        schema,
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id` and `text` decoded from `ids`, skipping null and unknown IDs. Invalid UTF-8 becomes U+FFFD."""
    definition = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)
    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<long>").alias("ids")
    df = encoded.select(F.col("doc_id").cast("long"), ids)
    return map_batches(
        df, partial(_decode_task, definition), "doc_id long, text string"
    )


class BpeCodec:
    """Batch encoder and decoder for a byte-level BPE vocabulary."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        _validate_byte_level_config(config)
        tokenizer = load_tokenizer(definition)
        vocabulary = config["model"]["vocab"]
        token_bytes = {token: _to_bytes(text) for text, token in vocabulary.items()}
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self.merges = MergeRules(
            token_bytes,
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges],
        )
        # Never propose unreachable tokens, which are not produced by merging their own bytes.
        self.trie = Trie(
            {
                word: token
                for token, word in token_bytes.items()
                if self.merges.replay(word) == [token]
            }
        )

        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_patterns = sorted(map(re.escape, self._specials), key=len, reverse=True)
        self._split_at_specials = re.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split
        self._split_into_words = tokenizer.pre_tokenizer.pre_tokenize_str
        token_bytes |= {
            token: content.encode() for content, token in self._specials.items()
        }
        self._spellings = pa.array(
            [token_bytes.get(token, b"") for token in range(max(token_bytes) + 2)],
            pa.large_binary(),
        )
        self.encode = ChunkEncoder(tokenizer, self._encode_chunks).encode

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each slice of `ids` between consecutive `offsets` into a string."""
        unknown_id = len(self._spellings) - 1
        data, byte_offsets = flatten_binary_array(
            self._spellings.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )
        contents = to_binary_array(data, byte_offsets[offsets]).to_numpy(
            zero_copy_only=False
        )
        return pa.array(
            [content.decode(errors="replace").encode() for content in contents],
            pa.string(),
        )

    def speculate(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Given word bytes and offsets, return candidate tokens, their word indices, and the failed words' indices."""
        byte_to_word = sizes_to_parent_indices(np.diff(offsets))
        starts, tokens = self.trie.greedy_tokens(data, offsets[1:][byte_to_word])
        word_indices = byte_to_word[starts]
        pair_indices = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        is_compatible = self.merges.compatible(
            tokens[pair_indices], tokens[pair_indices + 1]
        )
        return (
            tokens,
            word_indices,
            np.unique(word_indices[pair_indices[~is_compatible]]),
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        content = _to_bytes("".join(words))
        offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        tokens, word_indices, failed_indices = self.speculate(
            np.frombuffer(content, np.uint8), offsets
        )
        id_offsets = (
            sizes_to_offsets(np.bincount(word_indices, minlength=len(words))) * ID_BYTES
        )
        ids = (
            to_binary_array(tokens.astype("<i4"), id_offsets)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        bounds = offsets.tolist()
        for i in failed_indices.tolist():
            ids[i] = np.array(
                self.merges.replay(content[bounds[i] : bounds[i + 1]]), "<i4"
            ).tobytes()
        return ids

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        chunk_parts = [self._parts(chunk) for chunk in chunks]
        words = list(
            {part for parts in chunk_parts for part in parts if isinstance(part, str)}
        )
        ids = dict(zip(words, self._encode_words(words), strict=True))
        ids |= {
            token: token.to_bytes(ID_BYTES, "little")
            for token in self._specials.values()
        }
        return [b"".join(map(ids.__getitem__, parts)) for parts in chunk_parts]

    def _parts(self, chunk: str) -> list[str | int]:
        """Pre-tokenize a chunk into words in the byte-level alphabet, interleaved with special token IDs."""
        parts: list[str | int] = []
        for segment in self._split_at_specials(chunk):
            if segment in self._specials:
                parts.append(self._specials[segment])
            else:
                parts += [word for word, _ in self._split_into_words(segment)]
        return parts


class MergeRules:
    """Ranked BPE merge rules, each given as a (left, right, result) tuple of token IDs."""

    def __init__(
        self, token_bytes: dict[int, bytes], rules: list[tuple[int, int, int]]
    ) -> None:
        self._byte_tokens = {
            word[0]: token for token, word in token_bytes.items() if len(word) == 1
        }
        self._results = [result for _, _, result in rules]
        self._rank_of = {
            (left, right): rank for rank, (left, right, _) in enumerate(rules)
        }
        self._ranks = _IntHashTable(
            {left << 32 | right: rank for (left, right), rank in self._rank_of.items()}
        )

        left, right, result = np.array(rules, np.int64).reshape(-1, 3).T
        self._made_at, self._left_part, self._right_part = np.full(
            (3, max(token_bytes) + 1), -1
        )
        self._made_at[result], self._left_part[result], self._right_part[result] = (
            np.arange(len(rules)),
            left,
            right,
        )
        is_ordered = np.all(
            np.maximum(self._made_at[left], self._made_at[right])
            < self._made_at[result]
        )
        if (
            len(self._byte_tokens) < 256
            or len(set(self._results)) < len(rules)
            or not is_ordered
        ):
            raise ConfigurationError(
                "The vocabulary must hold every byte, and make each token once, from earlier ones."
            )

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose bytes encode without any merge crossing the token boundary.

        The merges that produced the tokens are undone in reverse order, keeping the parts adjacent to the boundary.
        A pair is incompatible if those parts have a merge rule that would apply before the merge just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        rank_limit = np.full(len(left), _NOT_FOUND)
        while len(pair_indices):
            crosses_boundary = self._ranks.get(left << 32 | right) < rank_limit
            is_compatible[pair_indices[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(self._made_at[left], self._made_at[right]) >= 0
            )
            pair_indices = pair_indices[is_active]
            left = left[is_active]
            right = right[is_active]
            # Each rule applies left to right, so on a rank tie the left token's merge precedes the boundary merge.
            undo_left = self._made_at[left] > self._made_at[right]
            rank_limit = np.where(
                undo_left, self._made_at[left], self._made_at[right] + 1
            )
            left = np.where(undo_left, self._right_part[left], left)
            right = np.where(undo_left, right, self._left_part[right])
        return is_compatible

    def replay(self, word: bytes) -> list[int]:
        """Encode a word exactly by applying merges in rank order, leftmost first. A heap speeds up long words."""
        get_rank = self._rank_of.get
        # The trailing None sentinel also acts as the first token's predecessor (index -1).
        tokens = [*map(self._byte_tokens.__getitem__, word), None]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(word)))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(tokens)))
            if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            right_pos = next_pos[pos]
            if get_rank((tokens[pos], tokens[right_pos])) != rank:
                continue
            merged = tokens[pos] = self._results[rank]
            tokens[right_pos] = None
            before, after = prev_pos[pos], next_pos[right_pos]
            next_pos[pos], prev_pos[after] = after, pos
            if (rank := get_rank((tokens[before], merged))) is not None:
                heappush(heap, (rank, before))
            if (rank := get_rank((merged, tokens[after]))) is not None:
                heappush(heap, (rank, pos))
        return [token for token in tokens if token is not None]


class Trie:
    """Prefix tree over token bytes, supporting vectorised matching at many positions."""

    def __init__(self, tokens: dict[bytes, int]) -> None:
        edges: dict[int, int] = {}
        terminal_nodes = []
        for word in tokens:
            node = 0
            for byte in word:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = _IntHashTable(edges)
        self._token_at = np.full(len(edges) + 1, -1)
        self._token_at[terminal_nodes] = list(tokens.values())

    def greedy_tokens(
        self, data: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return start offsets and token IDs of greedy longest matches. `word_ends` holds an end offset per byte."""
        longest_match, match_end, nodes = np.zeros((3, len(data)), np.int64)
        positions, depth = np.arange(len(data)), 0
        while len(positions):
            nodes = self._edges.get(nodes << 8 | data[positions + depth])
            positions = positions[nodes != _NOT_FOUND]
            nodes = nodes[nodes != _NOT_FOUND]
            depth = depth + 1
            is_token = self._token_at[nodes] >= 0
            matched = positions[is_token]
            longest_match[matched], match_end[matched] = (
                self._token_at[nodes[is_token]],
                matched + depth,
            )
            in_bounds = positions + depth < word_ends[positions]
            positions = positions[in_bounds]
            nodes = nodes[in_bounds]

        starts = []
        pos = 0
        next_start = match_end.tolist()
        while pos < len(next_start):
            starts.append(pos)
            pos = next_start[pos]
        start_offsets = np.array(starts, np.int64)
        return start_offsets, longest_match[start_offsets]


class _IntHashTable:
    """Immutable integer hash table with linear probing and vectorised lookups."""

    def __init__(self, entries: dict[int, int]) -> None:
        self._bits = (4 * len(entries) + 1).bit_length()
        self._keys = np.full(2**self._bits + len(entries), -1)
        self._values = np.full(len(self._keys), _NOT_FOUND)
        for key, slot in zip(
            entries, self._home(np.array(list(entries), np.int64)).tolist(), strict=True
        ):
            while self._keys[slot] >= 0:
                slot += 1
            self._keys[slot], self._values[slot] = key, entries[key]

    def get(self, keys: np.ndarray) -> np.ndarray:
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys >= 0) & (slot_keys != keys[pending])]
            slots[pending] += 1
        return self._values[slots]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._bits)
        ).view(np.int64)


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = not config["normalizer"] and not any(
        model.get(option) for option in _UNSUPPORTED_OPTIONS
    )
    has_token_flags = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in config["added_tokens"]
    )
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not is_plain
        or has_token_flags
    ):
        raise ConfigurationError(
            "Only plain byte-level BPE tokenizers without a normaliser can be used here."
        )


def _to_bytes(text: str) -> bytes:
    return text.translate(_UNICODE_TO_BYTE).encode("latin-1")


@cache_with_idle_timeout
def _get_codec(definition: str) -> BpeCodec:
    return BpeCodec(definition)


def _encode_task(
    definition: Broadcast, with_decoded: bool, batches: Batches
) -> Batches:
    for batch in slice_batches_by_text_size(batches):
        codec = _get_codec(definition.value)
        ids, offsets = codec.encode(batch["text"])
        encoded = pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": to_list_array(ids, offsets)}
        )
        yield (
            encoded.append_column("decoded", codec.decode(ids, offsets))
            if with_decoded
            else encoded
        )


def _decode_task(definition: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        texts = _get_codec(definition.value).decode(*flatten_list_array(batch["ids"]))
        yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

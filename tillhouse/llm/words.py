"""Word tokenisation and shingling for batches of texts, using flat arrays."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.workers import sizes_to_offsets, sizes_to_parent_indices, mix64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words for a batch of texts. `codes` holds each word's index into `distinct`, in order."""

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array, lower_case: bool = True) -> EncodedWords:
    """Split texts on ASCII whitespace, optionally lowercasing them (A-Z only). Null texts produce no words."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts) if lower_case else texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    word_counts = (
        pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    )
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), word_counts)


def build_shingle_sets(
    words: EncodedWords, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated 64-bit shingle hashes as a flat array with per-text offsets.

    A text shorter than `shingle_size` words produces one shingle of all its words. A text with no words produces none.
    """
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
    padded_offsets = sizes_to_offsets(words.per_text + shingle_size)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[
        np.arange(len(words.codes))
        + shingle_size * sizes_to_parent_indices(words.per_text)
    ] = word_hashes[words.codes]
    hashes = padded[:-shingle_size].copy()
    for shift in range(1, shingle_size):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[shift : shift - shingle_size]

    shingle_counts = np.maximum(words.per_text - shingle_size + 1, words.per_text > 0)
    offsets = sizes_to_offsets(shingle_counts)
    starts = np.arange(offsets[-1]) + np.repeat(
        padded_offsets[:-1] - offsets[:-1], shingle_counts
    )
    shingles = mix64(hashes[starts]).view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()

    is_duplicate = np.zeros(len(shingles) + 1, bool)
    is_duplicate[1:-1] = shingles[1:] == shingles[:-1]
    is_duplicate[offsets] = False
    return shingles[~is_duplicate[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_duplicate), offsets
    )

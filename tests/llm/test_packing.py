"""Test sequence packing against the `tokenizers` library, packing invariants and sequential best-fit decreasing."""

from __future__ import annotations

import random
import struct
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXTS_STRATEGY,
    make_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tillhouse.errors import SourceError
from tillhouse.llm import jobs
from tillhouse.llm.corpus import PACKING_TOKENIZER
from tillhouse.llm.packing import assemble_sequences, split_documents, pack_pieces
from tillhouse.llm.tokens import get_library_encoder, resolve_tokenizer_path


def reference_pieces(rows, capacity=2048):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), struct.pack(
                f"<{len(piece_tokens)}I", *piece_tokens
            )


def validate_and_count_sequences(packed_df, capacity):
    """Assert that every sequence is contiguous and within capacity, then return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


@pytest.fixture(scope="module")
def encoders():
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    return get_library_encoder(
        Path(path).read_text(encoding="utf-8")
    ), Tokenizer.from_file(path)


@settings(database=None, deadline=None, max_examples=400)
@given(EDGE_CASE_TEXTS_STRATEGY)
def test_chunked_encoding_preserves_token_ids(encoders, texts):
    chunked_encoder, tokenizer = encoders
    ids, offsets = chunked_encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in tokenizer.encode_batch(texts)
    ]


def test_job_matches_reference_pieces_and_packs_efficiently(spark, medium_dir):
    plan_df = jobs.packing_plan(spark, medium_dir)
    pieces = list(
        reference_pieces(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    )
    assert collect_sorted_rows(plan_df.drop("sequence_id", "offset")) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    assert validate_and_count_sequences(plan_df, 2048) <= 1.01 * best_fit_decreasing(
        [piece[3] for piece in pieces], 2048
    )


@pytest.mark.parametrize(
    "lengths",
    [
        [1] * 5000,
        [51] * 300,
        [100],
        random.Random(1).choices(range(1, 101), k=3000),
        [60, 40, 70, 30, 34, 33, 33] * 50,
    ],
    ids=["tiny", "over half", "one full", "uniform", "perfect fits"],
)
def test_sequence_count_is_within_one_percent_of_best_fit_decreasing(spark, lengths):
    packed_df = pack_pieces(
        make_documents_df(spark, enumerate(lengths), "n long, length long"), 100
    )
    assert collect_sorted_rows(packed_df.select("n", "length")) == list(
        enumerate(lengths)
    )
    assert validate_and_count_sequences(packed_df, 100) <= 1.01 * best_fit_decreasing(
        lengths, 100
    )


def test_edge_case_rows_round_trip_through_sequences(shuffling_spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "x <|endoftext|> y\n\n<|startoftext|>",
        "long" * 500,
        generate_text(1, 3000),
    ]
    rows = [(None, "no id"), *enumerate(texts), (99, "twice"), (99, "twice")]
    docs = with_conflicting_columns(make_documents_df(shuffling_spark, rows))
    pieces_df = split_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), capacity=64
    )
    assert collect_sorted_rows(pieces_df) == list(reference_pieces(rows, 64))

    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df).selectExpr("*", "'stale' AS offset"), 64
    )
    sequences = {
        row["sequence_id"]: row["token_ids"]
        for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(packed_df, 64)
    for piece in packed_df.collect():
        assert (
            sequences[piece["sequence_id"]][4 * piece["offset"] :][
                : 4 * piece["length"]
            ]
            == piece["token_ids"]
        )


def test_handles_empty_input(spark):
    assert (
        pack_pieces(
            split_documents(
                make_documents_df(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
            )
        ).count()
        == 0
    )


@pytest.mark.parametrize("length", [None, 0, 101, 2**40])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(SourceError, match="between 1 and 100"):
        pack_pieces(make_documents_df(spark, [(5,), (length,)], "length long"), 100)

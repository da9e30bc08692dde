"""Test speculative BPE against the `tokenizers` library."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer

from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXTS_STRATEGY,
    make_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tillhouse.errors import ConfigurationError
from tillhouse.llm import bpe, jobs
from tillhouse.llm.corpus import BYTE_TOKENIZER, PACKING_TOKENIZER
from tillhouse.llm.tokens import resolve_tokenizer_path
from tillhouse.llm.workers import sizes_to_offsets


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return bpe.BpeCodec(Path(path).read_text(encoding="utf-8"))


def test_job_matches_library_without_shuffle(spark, small_dir, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        contents = (
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(content.encode()).hexdigest() for content in contents),
        )

    result_df = jobs.token_round_trip(spark, small_dir)
    assert collect_sorted_rows(result_df) == sorted(
        build_expected_row(*row)
        for row in read_table_rows(small_dir, "documents", "doc_id", "text")
    )
    assert "Exchange" not in get_physical_plan(result_df)


@settings(database=None, deadline=None, max_examples=400)
@given(EDGE_CASE_TEXTS_STRATEGY)
def test_codec_matches_library_on_arbitrary_texts(codec, library, texts):
    ids, offsets = codec.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in library.encode_batch(texts)
    ]
    assert codec.decode(ids, offsets).to_pylist() == texts


def test_speculation_flags_exactly_the_mistokenized_words(codec):
    rng = random.Random(3)
    words = [f" {word}".encode() for word in generate_text(3, 3000).split()]
    words += [
        bytes(rng.choices(alphabet, k=rng.randrange(1, 40)))
        for alphabet in (b"a", b"ab", b"-=", b"01")
        for _ in range(300)
    ]
    data = np.frombuffer(b"".join(words), np.uint8)
    offsets = sizes_to_offsets(np.array([len(word) for word in words]))
    tokens, word_indices, failed_indices = codec.speculate(data, offsets)
    mismatched_indices = [
        n
        for n, word in enumerate(words)
        if tokens[word_indices == n].tolist() != codec.merges.replay(word)
    ]
    assert failed_indices.tolist() == mismatched_indices and 0 < len(
        mismatched_indices
    ) < len(words)


def test_edge_case_rows_round_trip(spark, path, library):
    long_word = "".join(random.Random(4).choices("abcde", k=100_000))
    rows = [
        (None, "no id"),
        *enumerate(
            [*EDGE_CASE_TEXTS, long_word, " " * 5000, generate_text(1, 2000) * 200]
        ),
        (99, "x"),
        (99, "x"),
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(make_documents_df(spark, rows)), path
    )
    assert collect_sorted_rows(encoded_df) == [
        (doc_id, library.encode(text or "").ids) for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        bpe.decode(with_conflicting_columns(encoded_df), path)
    ) == [(doc_id, text or "") for doc_id, text in rows]
    assert bpe.decode(bpe.encode(make_documents_df(spark, []), path), path).count() == 0


def test_decode_matches_library_on_arbitrary_ids(spark, path, library):
    rng = random.Random(5)
    rows = [
        (n, rng.choices([*range(90, 260), 50_256, 60_000, 15_496], k=12))
        for n in range(200)
    ]
    decoded_df = bpe.decode(
        make_documents_df(
            spark,
            [*rows, (200, None), (201, [None, -1, 64])],
            "doc_id long, ids array<int>",
        ),
        path,
    )
    assert collect_sorted_rows(decoded_df) == [
        *((n, library.decode(ids, skip_special_tokens=False)) for n, ids in rows),
        (200, ""),
        (201, "a"),
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ConfigurationError, match="byte-level"):
        bpe.BpeCodec(
            Path(resolve_tokenizer_path(PACKING_TOKENIZER)).read_text(encoding="utf-8")
        )

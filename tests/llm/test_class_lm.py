"""Test the class-based language model against reference counts, a synthetic grammar and held-out texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.comparing import collect_as_dict, collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    reference_split_words,
)
from tillhouse.llm import class_lm, jobs
from tillhouse.llm.word_classes import BOUNDARY, find_best_class, class_log_likelihood

END = ""
GRAMMAR = [
    ["the", "a", "every"],
    ["cat", "dog", "bird", "fish"],
    ["runs", "sleeps", "sings", "eats", "waits"],
]


def build_reference_scorer(training_texts):
    """Return a unigram scorer and the number of training tokens.

    The scorer maps a text to its token count, in-vocabulary token count and base score.
    """
    counts = Counter(
        token
        for text in training_texts
        for token in [*reference_split_words(text), END]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def score_unigrams(text):
        token_counts = [counts[token] for token in [*reference_split_words(text), END]]
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(
                sum(
                    math.log10((count + 0.1) / smoothed_total) for count in token_counts
                )
            ),
        )

    return score_unigrams, counts.total()


def test_job_matches_reference_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, medium_dir
):
    texts = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    score_unigrams, train_tokens = build_reference_scorer(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    rows = jobs.language_model_scores(spark, medium_dir).collect()
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        assert (row["held_out"], row["train_tokens"]) == (
            row["doc_id"] in held_out_ids,
            train_tokens,
        )
        assert (row["n_tokens"], row["n_known"], row["base_score"]) == score_unigrams(
            texts[row["doc_id"]]
        )
    beats_baseline = [
        row["score"] > row["base_score"] for row in rows if row["held_out"]
    ]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline)


def test_exchange_clustering_recovers_parts_of_speech(spark):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.choice(words) for words in GRAMMAR * 6)) for n in range(200)
    ]
    model = class_lm.train(make_documents_df(spark, rows), class_count=6, passes=4)
    class_sets = [set(model.classes_of(words)) for words in GRAMMAR]
    assert sum(map(len, class_sets)) == len(set.union(*class_sets))
    perplexities = collect_as_dict(
        class_lm.score(
            make_documents_df(spark, [(1, "a fish sings"), (2, "sings fish a")]), model
        ),
        "doc_id",
        "perplexity",
    )
    assert perplexities[1] < 6 and perplexities[2] > 100


def test_scores_match_reference_log_probabilities(shuffling_spark):
    training_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 150) for n in range(30)),
        "w" * 100,
        "w" * 100,
    ]
    rows = [
        (None, "no id"),
        *enumerate([*training_texts, generate_text(77, 400) * 1000, "unseen " * 9]),
        (99, "the"),
        (99, "the"),
    ]
    model = class_lm.train(
        with_conflicting_columns(
            make_documents_df(shuffling_spark, enumerate(training_texts))
        ),
        8,
        1,
        broadcast_words=40,
    )

    counts = Counter(
        word for text in training_texts for word in reference_split_words(text)
    )
    all_words = sorted(
        {word for _, text in rows for word in reference_split_words(text)}
    )
    class_by_word = dict(zip(all_words, model.classes_of(all_words), strict=True)) | {
        END: BOUNDARY
    }
    expected_bigrams = Counter(
        (class_by_word[a], class_by_word[b])
        for text in training_texts
        for a, b in pairwise([END, *reference_split_words(text), END])
    )
    assert {
        bigram: count for bigram, count in np.ndenumerate(model.bigrams) if count
    } == expected_bigrams

    transitions = model.transitions()
    weights = model.class_weights()
    unseen_weights = model.unseen_weights()
    assert transitions.sum(axis=1) == pytest.approx(1)
    emission_totals = (
        np.bincount([class_by_word[word] for word in counts], list(counts.values()), 8)
        + unseen_weights
    )
    assert emission_totals[1:].tolist() == weights[1:].tolist()

    def compute_log_prob(text):
        words = reference_split_words(text)
        transition_log_prob = sum(
            math.log10(transitions[class_by_word[a], class_by_word[b]])
            for a, b in pairwise([END, *words, END])
        )
        return transition_log_prob + sum(
            math.log10(
                (counts[word] or class_lm.UNSEEN_COUNT) / weights[class_by_word[word]]
            )
            for word in words
        )

    score_unigrams, _ = build_reference_scorer(training_texts)
    scored_df = class_lm.score(
        with_conflicting_columns(make_documents_df(shuffling_spark, rows)), model
    ).drop("perplexity")
    assert collect_sorted_rows(scored_df) == [
        (doc_id, *score_unigrams(text), pytest.approx(compute_log_prob(text)))
        for doc_id, text in rows
    ]


def test_gibberish_has_higher_perplexity_than_prose(spark):
    model = class_lm.train(
        make_documents_df(spark, [(n, generate_text(n, 200)) for n in range(40)]),
        passes=1,
    )
    # Synthetic hex strings generated for this test.
    gibberish = " ".join(random.Random(n).randbytes(4).hex() for n in range(200))
    scored_df = class_lm.score(
        make_documents_df(spark, [(1, generate_text(99, 200)), (2, gibberish)]), model
    )
    perplexities = collect_as_dict(scored_df, "doc_id", "perplexity")
    assert perplexities[2] > 3 * perplexities[1]


def test_handles_empty_training_set(spark):
    model = class_lm.train(make_documents_df(spark, []), passes=1)
    scored_rows = collect_sorted_rows(
        class_lm.score(make_documents_df(spark, [(1, "two words"), (2, None)]), model)
    )
    assert [row[:4] for row in scored_rows] == [(1, 3, 0, 0), (2, 1, 0, 0)] and all(
        -math.inf < row[4] < 0 for row in scored_rows
    )
    assert class_lm.score(make_documents_df(spark, []), model).count() == 0


def test_best_class_maximizes_likelihood():
    rng = np.random.default_rng(3)
    counts, classes = rng.poisson(rng.gamma(0.5, 20, (12, 12))), np.array(
        [BOUNDARY, *rng.integers(1, 5, 11)]
    )
    counts = counts + counts.T

    def count_class_bigrams(assignment):
        return np.eye(5)[assignment].T @ counts @ np.eye(5)[assignment]

    for word_id in range(1, 12):
        other_memberships = np.eye(5)[classes] * (np.arange(12) != word_id)[:, None]
        best_class = find_best_class(
            count_class_bigrams(classes),
            classes[word_id],
            counts[word_id] @ other_memberships,
            counts[:, word_id] @ other_memberships,
            counts[word_id, word_id],
        )
        log_likelihoods = {
            candidate: class_log_likelihood(
                count_class_bigrams(
                    np.where(np.arange(12) == word_id, candidate, classes)
                )
            )
            for candidate in range(1, 5)
        }
        assert log_likelihoods[best_class] == pytest.approx(
            max(log_likelihoods.values()), rel=1e-12
        )

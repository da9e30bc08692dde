"""Score texts with a class-based bigram language model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Classes are assigned by exchange clustering. Frequent words are clustered individually; rare and unseen words have
too little context data, so they are clustered in suffix buckets. Transitions are interpolated with the class
frequencies (Witten-Bell). Emissions use each training word's own count, and each class reserves probability mass
for unseen words based on its singleton count (Good-Turing), so no text has zero probability.

Texts are tokenised on ASCII whitespace, with A-Z lowercased and one end-of-text token appended. Null is treated as
empty, and an empty text contains only the end-of-text token. The vocabulary table can be any size. A bounded number
of its most frequent words is broadcast, which also keeps hot keys out of the join used to look up all other words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import select_id_and_text
from tillhouse.llm.partitioning import collect_most_frequent
from tillhouse.llm.word_classes import (
    BOUNDARY,
    TILE_SCHEMA,
    UNITS,
    build_bigram_tiles,
    exchange_clustering,
)
from tillhouse.llm.words import EncodedWords, split_words
from tillhouse.llm.workers import (
    Batches,
    to_list_array,
    flatten_binary_array,
    map_batches,
    sizes_to_offsets,
    sizes_to_parent_indices,
    mix64,
    slice_batches_by_text_size,
)
from tillhouse.sources.storage import materialise

CLASS_COUNT = 64
EXCHANGE_PASSES = 5
BROADCAST_WORDS = 2**18
BROADCAST_WORD_BYTES = 64

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

# Pseudocount for each unseen word, drawn from its class's reserved mass. Lower than the count of any seen word.
UNSEEN_COUNT = 0.5

_SUFFIX_BUCKETS = 2048
_SUFFIX_BYTES = 3
_CLUSTERED_WORDS = UNITS - _SUFFIX_BUCKETS - 1
_COUNT_BUFFER_SIZE = 2**20
_PROVISIONAL_SCHEMA = (
    "doc_id long, words long, known long, base double, score double, rare array<string>"
)


@dataclass(frozen=True)
class ClassModel:
    """A trained model. `vocabulary` holds each training `word` and its `count`; `frequent` its top rows by count."""

    vocabulary: DataFrame
    frequent: Broadcast
    classes: np.ndarray
    bigrams: np.ndarray
    seen_once: np.ndarray
    distinct_tokens: int

    @property
    def train_tokens(self) -> int:
        """The number of training tokens, including end-of-text tokens."""
        return int(self.bigrams.sum())

    def transitions(self) -> np.ndarray:
        """Return the transition matrix P(class | previous class), with one row per previous class."""
        weights = self.class_weights()
        successor_types = np.count_nonzero(self.bigrams, axis=1, keepdims=True) + 1
        return (self.bigrams + successor_types * weights / weights.sum()) / (
            self.bigrams.sum(axis=1, keepdims=True) + successor_types
        )

    def unseen_weights(self) -> np.ndarray:
        """Return each class's total pseudocount for unseen words, or zero if the class has no suffix bucket."""
        return np.where(
            np.isin(np.arange(len(self.bigrams)), self.classes[-_SUFFIX_BUCKETS:]),
            self.seen_once + 1,
            0,
        )

    def class_weights(self) -> np.ndarray:
        """Return each class's normaliser: P(word | class) is the word's count, or `UNSEEN_COUNT`, divided by it."""
        weights = self.bigrams.sum(axis=0) + self.unseen_weights()
        weights[BOUNDARY] += 1
        return weights

    def classes_of(self, words: list[str]) -> list[int]:
        """Return the class of each lowercase word, including out-of-vocabulary words."""
        return self.classes[
            _map_words_to_units(
                pa.array(words, pa.string()), self.frequent.value["word"]
            )[0]
        ].tolist()


def train(
    docs: DataFrame,
    class_count: int = CLASS_COUNT,
    passes: int = EXCHANGE_PASSES,
    broadcast_words: int = BROADCAST_WORDS,
) -> ClassModel:
    """Train a model on the `text` column without deduplicating rows. With empty input, every word is unseen."""
    texts = select_id_and_text(docs).select("text")
    counts = map_batches(texts, _count_task, "word string, count long")
    vocabulary = materialise(
        counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )
    short_words = vocabulary.filter(F.octet_length("word") <= BROADCAST_WORD_BYTES)
    frequent = docs.sparkSession.sparkContext.broadcast(
        collect_most_frequent(short_words, "count", "word", broadcast_words)
    )

    tiles = map_batches(texts, partial(_bigram_task, frequent), TILE_SCHEMA)
    classes, bigrams = exchange_clustering(tiles, class_count, passes)

    singleton_counts = map_batches(
        vocabulary.filter("count = 1"),
        partial(_class_task, frequent, classes),
        "class long, count long",
    )
    seen_once = np.zeros(class_count, np.int64)
    for word_class, count in singleton_counts.groupBy("class").sum("count").collect():
        seen_once[word_class] = count
    return ClassModel(
        vocabulary,
        frequent,
        classes,
        bigrams,
        seen_once,
        vocabulary.count() + int(bigrams.any()),
    )


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return one row of scores per row of `docs`, including rows with duplicate or null ids.

    `n_tokens` counts all tokens and `n_known` those seen in training. `score` is the text's log10 probability and
    `perplexity` its per-token perplexity. `base_score` is the log10 probability under a smoothed unigram baseline.
    """
    weights = np.where(
        np.arange(len(model.bigrams)) == BOUNDARY, 1, model.class_weights()
    )
    # Zero-weight classes contain no words, so 0/0 is safe to ignore.
    with np.errstate(invalid="ignore"):
        steps = np.log10(model.transitions() / weights)
    task = partial(_score_task, model.frequent, model.classes, steps)
    provisional = map_batches(select_id_and_text(docs), task, _PROVISIONAL_SCHEMA)
    provisional = materialise(
        provisional.withColumn("row", F.monotonically_increasing_id()),
        "provisional-scores",
    )

    # Rare words were provisionally scored as unseen. Correct those in the vocabulary using their actual counts.
    rare_words = provisional.select("row", F.explode("rare").alias("word"))
    corrections = (
        rare_words.join(model.vocabulary, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("more_known"),
            F.sum(F.log10(F.col("count") / BASE_SMOOTHING + 1)).alias("more_base"),
            F.sum(F.log10(F.col("count") / UNSEEN_COUNT)).alias("more_score"),
        )
    )
    known_count, base_score, total_score = (
        F.col(name) + F.coalesce(f"more_{name}", F.lit(0))
        for name in ("known", "base", "score")
    )

    token_count = F.col("words") + 1
    end_token_count = int(model.bigrams[:, BOUNDARY].sum())
    unseen_base_score = math.log10(
        BASE_SMOOTHING
        / (model.train_tokens + BASE_SMOOTHING * (model.distinct_tokens + 1))
    )
    return provisional.join(corrections, "row", "left").select(
        "doc_id",
        token_count.alias("n_tokens"),
        (known_count + int(end_token_count > 0)).alias("n_known"),
        (
            base_score
            + math.log10(end_token_count / BASE_SMOOTHING + 1)
            + token_count * unseen_base_score
        ).alias("base_score"),
        total_score.alias("score"),
        F.pow(10, -total_score / token_count).alias("perplexity"),
    )


def _map_words_to_units(
    words: pa.Array, frequent_words: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's clustering unit and its index in `frequent_words` (-1 if absent)."""
    data, offsets = flatten_binary_array(words)
    suffixes = np.zeros(len(words), np.uint64)
    for offset_from_end in range(1, _SUFFIX_BYTES + 1):
        suffixes = (
            suffixes << np.uint64(8)
            | data[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])]
        )
    suffix_units = (mix64(suffixes) % np.uint64(_SUFFIX_BUCKETS)).astype(np.int32) + (
        UNITS - _SUFFIX_BUCKETS
    )
    ranks = pc.index_in(words, frequent_words).fill_null(-1).to_numpy()
    return (
        np.where((ranks >= 0) & (ranks < _CLUSTERED_WORDS), ranks + 1, suffix_units),
        ranks,
    )


def _with_boundaries(values: np.ndarray, words: EncodedWords) -> np.ndarray:
    """Map each word to its value, inserting `BOUNDARY` at the start and after each text."""
    return np.insert(values[words.codes], sizes_to_offsets(words.per_text), BOUNDARY)


def _count_task(batches: Batches) -> Batches:
    def aggregate_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return (
            grouped.rename_columns({"count_sum": "count"})
            .select(["word", "count"])
            .to_batches()
        )

    buffer: list[pa.Table] = []
    for batch in slice_batches_by_text_size(batches):
        words = split_words(batch["text"])
        buffer.append(
            pa.table({"word": words.distinct, "count": np.bincount(words.codes)})
        )
        if sum(map(len, buffer)) >= _COUNT_BUFFER_SIZE:
            yield from aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield from aggregate_counts(buffer)


def _bigram_task(frequent: Broadcast, batches: Batches) -> Batches:
    clustered_words = frequent.value["word"][:_CLUSTERED_WORDS]
    word_batches = (
        split_words(batch["text"]) for batch in slice_batches_by_text_size(batches)
    )
    return build_bigram_tiles(
        _with_boundaries(_map_words_to_units(words.distinct, clustered_words)[0], words)
        for words in word_batches
    )


def _class_task(frequent: Broadcast, classes: np.ndarray, batches: Batches) -> Batches:
    clustered_words = frequent.value["word"][:_CLUSTERED_WORDS]
    for batch in batches:
        class_ids, counts = np.unique(
            classes[_map_words_to_units(batch["word"], clustered_words)[0]],
            return_counts=True,
        )
        yield pa.record_batch({"class": class_ids, "count": counts})


def _score_task(
    frequent: Broadcast, classes: np.ndarray, steps: np.ndarray, batches: Batches
) -> Batches:
    """Compute provisional scores, treating words outside `frequent` as unseen.

    `steps` holds log10(transition probability / target class weight); the log word counts are added separately.
    """
    counts = np.append(frequent.value["count"].to_numpy(), 0)
    for batch in slice_batches_by_text_size(batches):
        words = split_words(batch["text"])
        units, ranks = _map_words_to_units(words.distinct, frequent.value["word"])
        class_ids = _with_boundaries(classes[units], words)
        word_counts = counts[ranks]
        transition_scores = np.add.reduceat(
            steps[class_ids[:-1], class_ids[1:]],
            sizes_to_offsets(words.per_text + 1)[:-1],
        )

        text_indices = sizes_to_parent_indices(words.per_text)
        log_counts = np.log10(np.maximum(word_counts, UNSEEN_COUNT))
        is_rare = (ranks < 0)[words.codes]
        rare_codes = words.codes[is_rare]
        rare_per_text = np.bincount(text_indices[is_rare], minlength=len(batch))
        base_scores = np.bincount(
            text_indices,
            np.log10(word_counts / BASE_SMOOTHING + 1)[words.codes],
            len(batch),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "words": words.per_text,
                "known": words.per_text - rare_per_text,
                "base": base_scores.astype(np.float64),
                "score": transition_scores
                + np.bincount(text_indices, log_counts[words.codes], len(batch)),
                "rare": to_list_array(
                    words.distinct.take(rare_codes), sizes_to_offsets(rare_per_text)
                ),
            }
        )

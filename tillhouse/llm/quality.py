"""A quality classifier trained on trusted positive documents and unlabelled text, with no negative examples.

The unlabelled corpus is a mixture of positive (high-quality) text, in proportion `prior`, and negative text. The
false-positive risk is therefore the risk on the corpus minus `prior` times the risk on the trusted documents. Training
minimises this unbiased estimate while keeping it non-negative (Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator", 2017). The class prior is estimated over the whole corpus from an initial model's scores
(Garg et al., "Mixture Proportion Estimation and PU Learning: A Modern Approach", 2021).
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import ASCII_SPACE, select_id_and_text, null_to_empty
from tillhouse.llm.words import build_shingle_sets, split_words
from tillhouse.llm.workers import (
    to_list_array,
    flatten_binary_array,
    sizes_to_parent_indices,
    ship_library,
    slice_batches_by_text_size,
)
from tillhouse.operators.joins import join_null_safe
from tillhouse.sources.storage import materialise

MIN_QUALITY_SCORE = 0.7

# Maximum number of cells that documents are aggregated into for training, for trusted and unlabelled documents each.
SUMMARY_CELLS = 2**16

CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ASCII_SPACE,
    "\n",
    ".,;:",
    "!?",
    "#$%&*+<=>@[\\]^_`{|}~",
)
FEATURE_COUNT = len(CHARACTER_CLASSES) + 7

_INITIAL_PRIOR = 0.75
_FEATURE_LEVELS = 16
_FEATURE_SCALE = 2**20
_SCORE_BINS = 400
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over text shape features, with the positive class prior it was trained with."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def margin(self, features: Column) -> Column:
        """Return the log odds that a text is high quality."""
        terms = F.zip_with(
            features, F.lit(list(self.weights)), lambda value, weight: value * weight
        )
        return F.aggregate(terms, F.lit(self.bias), lambda acc, term: acc + term)

    def score(self, features: Column) -> Column:
        """Return a quality score from 0 to 1, where higher is better. Blank text has null features and scores 0."""
        return F.coalesce(1 / (1 + F.exp(-self.margin(features))), F.lit(0.0))


def extract_features(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Materialise `doc_id`, `features` and `trusted` for every row, in a single pass over the full texts.

    `trusted` lists the `doc_id` of known high-quality documents; duplicate, null and unknown ids in it are ignored.
    Null or blank text has null features. Documents are not deduplicated, and those with a null id are unlabelled.
    """
    doc_features = select_id_and_text(docs).select(
        "doc_id", _features_column(docs).alias("features")
    )
    labels = (
        trusted.select("doc_id").dropna().distinct().withColumn("trusted", F.lit(True))
    )
    return materialise(
        join_null_safe(doc_features, labels, ["doc_id"], "left").fillna(
            {"trusted": False}
        ),
        "features",
    )


def train(
    doc_features: DataFrame, cells: int = SUMMARY_CELLS, prior: float | None = None
) -> QualityModel:
    """Fit a model to the output of `extract_features`, estimating the class prior if `prior` is not given.

    No sampling is used. A single aggregation groups documents with similar features into a bounded number of
    `cells`, and the risk is minimised over the cells' mean features, weighted by cell size. With no trusted
    documents there is no training signal, so every non-blank text scores 0.75.
    """
    doc_features = doc_features.dropna(subset=["features"])
    means, sizes, is_trusted = _aggregate_feature_cells(doc_features, cells)
    if not is_trusted.any():
        return QualityModel(
            (0.0,) * FEATURE_COUNT,
            math.log(_INITIAL_PRIOR / (1 - _INITIAL_PRIOR)),
            _INITIAL_PRIOR,
        )
    fit = partial(
        _minimise_risk,
        means,
        sizes * is_trusted / sizes[is_trusted].sum(),
        sizes / sizes.sum(),
    )
    return fit(
        _estimate_prior(doc_features, fit(_INITIAL_PRIOR)) if prior is None else prior
    )


def filter_by_score(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose text scores at least `min_score`. No text is shuffled."""
    return docs.filter(model.score(_features_column(docs)) >= min_score)


def compute_shape_features(texts: pa.Array) -> np.ndarray:
    """Compute `FEATURE_COUNT` ratio features for each text, independent of its language and topic."""
    data, offsets = flatten_binary_array(texts)
    sizes = np.diff(offsets)
    byte_counts = np.bincount(
        sizes_to_parent_indices(sizes) * 256 + data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    character_counts = [
        byte_counts[:, list(char_class.encode())].sum(axis=1)
        for char_class in CHARACTER_CLASSES
    ]

    words = split_words(texts, lower_case=False)
    text_indices = sizes_to_parent_indices(words.per_text)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    trimmed_words = pc.ascii_trim(words.distinct, "\"'(),.:;")
    is_upper = pc.utf8_is_upper(trimmed_words).to_numpy(zero_copy_only=False) & (
        lengths > 2
    )
    is_alpha = pc.utf8_is_alpha(trimmed_words).to_numpy(zero_copy_only=False)
    word_counts = [
        np.bincount(text_indices[mask[words.codes]], minlength=len(texts))
        for mask in (
            is_upper,
            ~is_alpha,
            ~is_alpha & (lengths == 1),
            is_alpha & (lengths <= 4),
            lengths > 20,
        )
    ]
    is_consecutive_repeat = (words.codes[1:] == words.codes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    word_counts.append(
        np.bincount(text_indices[1:][is_consecutive_repeat], minlength=len(texts))
    )
    word_counts.append(
        np.maximum(words.per_text - 2 - np.diff(build_shingle_sets(words, 3)[1]), 0)
    )

    # Smooth the denominators with pseudocounts to avoid extreme ratios for very short texts.
    character_ratios = [count / (sizes + 20) for count in character_counts]
    return np.column_stack(
        character_ratios + [count / (words.per_text + 3) for count in word_counts]
    )


def _features_column(docs: DataFrame) -> Column:
    ship_library(docs.sparkSession)
    return F.arrow_udf(_compute_feature_arrays, "array<float>")(null_to_empty("text"))


def _compute_feature_arrays(texts: pa.Array) -> pa.Array:
    batches = slice_batches_by_text_size([pa.record_batch({"text": texts})])
    features = np.concatenate(
        [
            np.empty((0, FEATURE_COUNT)),
            *(compute_shape_features(batch["text"]) for batch in batches),
        ]
    )
    feature_arrays = to_list_array(
        features.astype(np.float32).ravel(), np.arange(len(texts) + 1) * FEATURE_COUNT
    )
    return pc.if_else(
        pc.equal(pc.ascii_trim_whitespace(texts), ""), None, feature_arrays
    )


def _aggregate_feature_cells(
    doc_features: DataFrame, cells: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each cell's mean features, size and trusted flag. Integer sums make this independent of partitioning."""
    quantised = F.transform(
        "features", lambda ratio: F.floor(F.sqrt(ratio) * _FEATURE_LEVELS)
    )
    totals = (
        F.sum(F.floor(F.col("features")[index] * _FEATURE_SCALE))
        for index in range(FEATURE_COUNT)
    )
    grouped = doc_features.groupBy(
        F.pmod(F.xxhash64(quantised), F.lit(cells)).alias("cell"), "trusted"
    )
    summary = grouped.agg(
        F.count("*").alias("size"), F.array(*totals).alias("totals")
    ).toArrow()
    summary = summary.sort_by([("cell", "ascending"), ("trusted", "ascending")])
    sizes = summary["size"].to_numpy()
    means = (
        pc.list_flatten(summary["totals"]).to_numpy().reshape(-1, FEATURE_COUNT)
        / sizes[:, None]
        / _FEATURE_SCALE
    )
    return means, sizes, summary["trusted"].to_numpy()


def _minimise_risk(
    means: np.ndarray, of_trusted: np.ndarray, of_corpus: np.ndarray, prior: float
) -> QualityModel:
    """Minimise the non-negative sigmoid-loss risk with Adam, given each cell's fraction of trusted and of all rows."""
    centre = of_corpus @ means
    scale = np.sqrt(of_corpus @ (means - centre) ** 2) + 0.02
    design_matrix = np.column_stack([(means - centre) / scale, np.ones(len(means))])
    sample_weights = np.stack([of_trusted, of_corpus])
    weights, first_moment, second_moment = np.zeros((3, FEATURE_COUNT + 1))
    for step in range(1, _TRAINING_STEPS + 1):
        scores = 0.5 + 0.5 * np.tanh(design_matrix @ weights / 2)
        positive_score, corpus_score = sample_weights @ scores
        positive_grad, corpus_grad = (
            sample_weights * scores * (1 - scores)
        ) @ design_matrix
        negative_risk = corpus_score - prior * positive_score
        negative_grad = corpus_grad - prior * positive_grad
        # A risk estimate below zero indicates overfitting to the trusted rows, so take a gradient ascent step on it.
        gradient = (
            negative_grad - prior * positive_grad
            if negative_risk >= 0
            else -negative_grad
        )
        gradient[:-1] += _WEIGHT_DECAY * weights[:-1]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        weights -= (
            _LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
    unscaled_weights = weights[:-1] / scale
    return QualityModel(
        tuple(unscaled_weights.tolist()),
        float(weights[-1] - unscaled_weights @ centre),
        prior,
    )


def _estimate_prior(doc_features: DataFrame, model: QualityModel) -> float:
    """Estimate the class prior as the corpus-to-trusted density ratio above a score that no negative text reaches.

    Uses the threshold with the lowest upper confidence bound. Overestimating the prior forces the model to accept
    low-quality text, whereas a slight underestimate is harmless, so the estimate is reduced by its standard error.
    """
    score_bin = F.floor(
        F.atan(model.margin(F.col("features")) / 4) / math.pi * _SCORE_BINS
    )
    histogram = (
        doc_features.groupBy(score_bin)
        .agg(F.count_if("trusted"), F.count("*"))
        .collect()
    )
    trusted_counts, corpus_counts = (
        np.array(sorted(histogram, reverse=True))[:, 1:].cumsum(axis=0).T
    )
    trusted_counts, corpus_counts = (
        trusted_counts[trusted_counts > 0],
        corpus_counts[trusted_counts > 0],
    )
    ratios = (corpus_counts / corpus_counts[-1]) / (trusted_counts / trusted_counts[-1])
    best_index = np.argmin(ratios + 2 * np.sqrt(trusted_counts[-1]) / trusted_counts)
    return float(
        ratios[best_index] / (1 + 1 / math.sqrt(trusted_counts[best_index] + 1))
    )

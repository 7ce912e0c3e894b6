"""A positive-unlabelled (PU) quality classifier that uses trusted documents as positives.

The class prior, the fraction of good documents in the unlabelled set, comes from best-bin
estimation (Garg et al., 2021). Given the prior, the negative-class risk can be expressed in terms
of the two samples. Training minimises the non-negative form of this unbiased risk estimator
(Kiryo et al., 2017).
"""

from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillflow.llm.arrays import chain_equal_keys, group_indices, sum_by_group
from tillflow.llm.corpus import make_text_udf, with_fields
from tillflow.llm.texts import NEWLINE, TextBatch, iter_text_slices
from tillflow.llm.training import Adam, SampleLimits, sample_labelled_texts, sigmoid

_BYTE_CLASSES = (
    ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    ascii_uppercase.encode(),
    digits.encode(),
    b" \t",
    b"\n",
    b".,;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+=@^_`~",
    b"/<>[\\]{|}",
)
_IN_CLASS = np.array(
    [[byte in members for members in _BYTE_CLASSES] for byte in range(256)], int
)
_MIN_SPREAD = 0.02
_L2_PENALTY = 1e-3
_TRAINING_STEPS = 400
_FOLDS = 4


@dataclass(frozen=True)
class QualityModel:
    """A linear model over the deviations of a text's statistics from those of trusted texts."""

    prior: float
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 if it has no words."""
        texts = TextBatch(column)
        features = _build_deviation_features(
            _compute_text_statistics(texts), self.centre, self.spread
        )
        return np.where(
            texts.n_words > 0, sigmoid((features * self.weights).sum(axis=1)), 0.0
        )


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    sample_limits: SampleLimits = SampleLimits(texts=6000, characters=16000),
) -> QualityModel:
    """Fit a model with the ``doc_id`` values in ``trusted`` as positives and all ``docs`` as unlabelled.

    ``prior``, the fraction of good documents, is estimated if omitted. The ``sample_limits`` budget
    is split between the two sets. Without trusted texts, every non-blank text scores 0.5.
    """
    labels = trusted.select("doc_id", lit(True)).union(
        docs.select("doc_id", lit(False))
    )
    texts, is_trusted = sample_labelled_texts(
        docs, labels, sample_limits, balanced=True
    )
    if is_trusted.all() or not is_trusted.any():
        n_stats = _compute_text_statistics(TextBatch(pa.array([""]))).shape[1]
        return QualityModel(
            0.5, np.zeros(n_stats), np.ones(n_stats), np.zeros(2 * n_stats + 1)
        )
    statistics = np.vstack(
        [
            _compute_text_statistics(TextBatch(texts[batch]))
            for batch in iter_text_slices(texts)
        ]
    )
    low, centre, high = np.quantile(statistics[is_trusted], [0.05, 0.5, 0.95], axis=0)
    spread = np.maximum(high - low, _MIN_SPREAD)
    features = _build_deviation_features(statistics, centre, spread)
    positive = features[is_trusted]
    unlabelled = features[~is_trusted]
    prior = estimate_prior(positive, unlabelled) if prior is None else prior
    return QualityModel(
        prior, centre, spread, minimise_risk(positive, unlabelled, prior)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    The score depends only on the full text. Null and blank texts score 0. Rows are scored
    independently, so duplicate rows and null ids need no special handling.
    """
    score_udf = make_text_udf(lambda texts: [model.scores(texts)], "score double")
    scored = with_fields(docs, score_udf("text"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives among the unlabelled feature rows.

    A positive-versus-unlabelled classifier scores held-out rows. At a threshold that few negatives
    reach, the ratio of the unlabelled pass rate to the positive pass rate approximates the prior.
    The threshold with the lowest upper confidence bound is used.
    """
    samples = positive, unlabelled
    folds = [np.arange(len(rows)) % _FOLDS for rows in samples]
    margins = [np.zeros(len(rows)) for rows in samples]
    for fold in range(_FOLDS):
        weights = _fit_logistic_regression(
            *(rows[fold_ids != fold] for rows, fold_ids in zip(samples, folds))
        )
        for rows, fold_ids, margin in zip(samples, folds, margins):
            margin[fold_ids == fold] = rows[fold_ids == fold] @ weights
    thresholds = np.unique(margins[0])
    positive_rate, unlabelled_rate = (
        1 - np.searchsorted(np.sort(margin), thresholds) / len(margin)
        for margin in margins
    )
    error_bound = sum(np.sqrt(np.log(40) / (2 * len(rows))) for rows in samples)
    best = np.argmin((unlabelled_rate + error_bound) / positive_rate)
    return float(np.clip(unlabelled_rate[best] / positive_rate[best], 0.01, 0.99))


def minimise_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return weights that minimise ``prior * positive_risk + max(0, negative_risk)``.

    The negative-class risk is the risk on unlabelled rows minus the contribution of positives.
    A value below zero indicates overfitting, so that step performs gradient ascent on it instead.
    """
    weights = np.zeros(positive.shape[1])
    optimiser = Adam([weights], rate=0.05, steps=_TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        positive_margins = positive @ weights
        unlabelled_margins = unlabelled @ weights
        negative_risk = (
            np.logaddexp(0, unlabelled_margins).mean()
            - prior * np.logaddexp(0, positive_margins).mean()
        )
        gradient = _weighted_mean(
            sigmoid(unlabelled_margins), unlabelled
        ) - prior * _weighted_mean(sigmoid(positive_margins), positive)
        if negative_risk < 0:
            optimiser.step([-gradient])
        else:
            gradient -= prior * _weighted_mean(sigmoid(-positive_margins), positive)
            optimiser.step([gradient + _penalty_gradient(weights)])
    return weights


def _fit_logistic_regression(
    positive: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with balanced class weights."""
    weights = np.zeros(positive.shape[1])
    optimiser = Adam([weights], rate=0.05, steps=_TRAINING_STEPS // 2)
    for _ in range(_TRAINING_STEPS // 2):
        gradient = _weighted_mean(sigmoid(unlabelled @ weights), unlabelled)
        gradient -= _weighted_mean(sigmoid(-(positive @ weights)), positive)
        optimiser.step([gradient + 50 * _penalty_gradient(weights)])
    return weights


def _weighted_mean(row_weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return row_weights @ rows / max(len(rows), 1)


def _penalty_gradient(weights: np.ndarray) -> np.ndarray:
    """Return the gradient of the L2 penalty, which excludes the intercept."""
    return np.append(_L2_PENALTY * weights[:-1], 0)


def _build_deviation_features(
    statistics: np.ndarray, centre: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    """Build separate features for positive and negative deviations, followed by an intercept.

    A deviation in either direction can indicate low quality.
    """
    scaled = np.arcsinh((statistics - centre) / spread)
    return np.column_stack(
        [np.maximum(scaled, 0), np.maximum(-scaled, 0), np.ones(len(scaled))]
    )


def _compute_text_statistics(texts: TextBatch) -> np.ndarray:
    """Compute topic-independent byte-class, word-length and repetition ratios."""
    histogram = np.array(
        [
            np.bincount(texts.data[start:end], minlength=256)
            for start, end in pairwise(texts.bounds)
        ]
    )
    histogram[:, NEWLINE] -= 1
    byte_ratios = histogram @ _IN_CLASS / np.diff(texts.bounds)[:, None]

    lengths = texts.word_ends - texts.word_starts
    hashes = texts.word_hashes
    bigrams = texts.windows(2)
    trigrams = texts.windows(3)
    _, duplicates = chain_equal_keys(trigrams.keyed_by_text())
    word_counts = [
        sum_by_group(lengths == 1, texts.word_bounds, int),
        sum_by_group((lengths > 1) & (lengths <= 4), texts.word_bounds, int),
        sum_by_group(lengths > 24, texts.word_bounds, int),
        sum_by_group(
            hashes[bigrams.first_words] == hashes[bigrams.first_words + 1],
            bigrams.bounds,
            int,
        ),
        np.bincount(group_indices(trigrams.bounds)[duplicates], minlength=len(texts)),
    ]
    word_ratios = np.column_stack(word_counts) / np.maximum(texts.n_words, 1)[:, None]
    return np.hstack([byte_ratios, word_ratios])

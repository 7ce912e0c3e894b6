"""Quality rules: fixed thresholds on length, repetition and a predicted quality probability.

The probability comes from a logistic regression over hashed word and character n-grams. It is
calibrated by Platt scaling on out-of-fold predictions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, struct

from tillflow.llm.arrays import (
    counts_to_bounds,
    coverage_mask,
    chain_equal_keys,
    splitmix64,
    sum_by_group,
)
from tillflow.llm.corpus import Fields, make_text_udf, with_fields
from tillflow.llm.texts import NEWLINE, TextBatch, iter_text_slices
from tillflow.llm.training import SampleLimits, sample_labelled_texts, sigmoid

_REPEAT_WINDOW = 8
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BUCKET_BITS = 18
_CHAR_NGRAM_SIZES = (2, 3)
_FOLDS = 3
_EPOCHS = 4
_LEARNING_RATE = 2.0

_SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Thresholds:
    """Inclusive thresholds that a document must meet to be kept."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


@dataclass(frozen=True)
class NgramModel:
    """A calibrated linear model with one weight per n-gram hash bucket and an intercept."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        """Return the probability that each text is high quality."""
        margins = np.full(len(texts), self.intercept)
        for buckets, bounds in _hash_ngrams(texts):
            margins += sum_by_group(self.weights.take(buckets), bounds) / np.maximum(
                np.diff(bounds), 1
            )
        return sigmoid(margins)


def fit_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(texts=4000, characters=16000),
    seed: int = 0,
) -> NgramModel:
    """Fit a model on a bounded sample of ``labels`` (``doc_id`` and a ``quality`` of 0 or 1).

    Null labels and texts are ignored. Unless both classes are present, the model predicts a
    constant probability. With no labels it predicts 0.5, which passes the default threshold.
    """
    texts, targets = sample_labelled_texts(
        docs, labels.select("doc_id", "quality"), sample_limits, balanced=False
    )
    is_positive = targets == 1
    vectors = [
        vector
        for batch in iter_text_slices(texts)
        for vector in _build_feature_vectors(TextBatch(texts[batch]))
    ]
    folds = np.argsort(np.argsort(is_positive, kind="stable")) % _FOLDS
    rng = np.random.default_rng(seed)
    weights = np.zeros(2**_BUCKET_BITS)
    held_out_margins = np.zeros(len(is_positive))
    for fold in range(_FOLDS if is_positive.any() and not is_positive.all() else 0):
        fold_weights = _fit_logistic_regression(
            vectors, is_positive, np.flatnonzero(folds != fold), rng
        )
        for row in np.flatnonzero(folds == fold):
            buckets, frequencies = vectors[row]
            held_out_margins[row] = (fold_weights[buckets] * frequencies).sum()
        weights += fold_weights / _FOLDS
    slope, intercept = fit_platt_scaling(held_out_margins, is_positive)
    return NgramModel((slope * weights).astype(np.float32), intercept)


def apply_quality_rules(
    docs: DataFrame, model: NgramModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add quality metrics computed over each full text, and the pass/fail flag ``kept``.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once.
    - ``probability``: the predicted probability that the text is high quality.
    - ``base_failed``: too few words or too much repetition, regardless of the model.

    Null and empty texts have zero counts and fail. Rows are evaluated independently, so duplicate
    rows and null ids need no special handling.
    """
    metrics_udf = make_text_udf(
        partial(_measure, model),
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " probability double",
    )
    n_words = col("n_words")
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    model_passed = col("probability") >= thresholds.min_probability
    metrics_df = with_fields(docs, metrics_udf(make_valid_utf8("text")))
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & model_passed}
    )


def filter_low_quality(
    docs: DataFrame, model: NgramModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the rows that pass :func:`apply_quality_rules`, with their columns unchanged."""
    scored = apply_quality_rules(
        docs.select("text", struct("*").alias("row")), model, thresholds
    )
    return scored.filter("kept").select("row.*")


def fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept mapping margins to log-odds (Platt, 1999) by Newton's method."""
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(params: np.ndarray) -> float:
        return (np.logaddexp(0, inputs @ params) - targets * (inputs @ params)).sum()

    params = np.zeros(2)
    for _ in range(50):
        predicted = sigmoid(inputs @ params)
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (predicted - targets))
        params = min(
            (params - step / 2**halvings for halvings in range(8)), key=log_loss
        )
    return float(params[0]), float(params[1])


def _measure(model: NgramModel, column: pa.Array) -> Fields:
    texts = TextBatch(column)
    return (
        texts.n_words,
        texts.count(texts.in_word & _is_utf8_start_byte(texts)),
        texts.count(_IS_SYMBOL.take(texts.data)),
        _count_duplicate_lines(texts),
        _count_repeated_words(texts),
        model.probabilities(texts),
    )


def _is_utf8_start_byte(texts: TextBatch) -> np.ndarray:
    return texts.data & 0xC0 != 0x80


def _count_duplicate_lines(texts: TextBatch) -> np.ndarray:
    bounds = np.append(0, np.flatnonzero(texts.data == NEWLINE) + 1)
    lines = np.flatnonzero(np.diff(np.searchsorted(texts.word_starts, bounds)))
    text_indices = np.searchsorted(texts.bounds, bounds[lines], "right") - 1
    _, duplicates = chain_equal_keys(
        texts.hash_spans(bounds[lines], bounds[lines + 1]) + splitmix64(text_indices)
    )
    return np.bincount(text_indices[duplicates], minlength=len(texts))


def _count_repeated_words(texts: TextBatch) -> np.ndarray:
    windows = texts.windows(_REPEAT_WINDOW)
    starts = windows.first_words[
        np.concatenate(chain_equal_keys(windows.keyed_by_text()))
    ]
    is_repeated = coverage_mask(starts, starts + _REPEAT_WINDOW, len(texts.word_starts))
    return sum_by_group(is_repeated, texts.word_bounds, np.int64)


def _hash_ngrams(texts: TextBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the hash bucket of every occurrence and the per-text bounds."""
    word_hashes = texts.word_hashes
    bigrams = texts.windows(2)
    yield (word_hashes >> 64 - _BUCKET_BITS).view(np.int64), texts.word_bounds
    # Bigrams of two identical words share one bucket, so the feature also covers unseen words.
    is_repeat = word_hashes[bigrams.first_words] == word_hashes[bigrams.first_words + 1]
    yield np.where(
        is_repeat, 0, (bigrams.hashes >> 64 - _BUCKET_BITS).view(np.int64)
    ), bigrams.bounds

    code_points = np.frombuffer(
        texts.data.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    bounds = counts_to_bounds(texts.count(_is_utf8_start_byte(texts)))
    ngram_hashes = np.zeros(len(code_points), np.uint32)
    for size in range(1, max(_CHAR_NGRAM_SIZES) + 1):
        prefix_hashes = np.roll(ngram_hashes, 1)
        prefix_hashes[bounds[:-1]] = 0
        ngram_hashes = (prefix_hashes + code_points) * np.uint32(0x9E3779B1)
        if size in _CHAR_NGRAM_SIZES:
            yield (ngram_hashes >> 32 - _BUCKET_BITS).view(np.int32), bounds


def _build_feature_vectors(texts: TextBatch) -> Iterator[_SparseVector]:
    """Yield each text's distinct buckets and their relative frequencies within each n-gram type."""
    hashed_ngrams = list(_hash_ngrams(texts))
    for row in range(len(texts)):
        row_buckets = [
            buckets[bounds[row] : bounds[row + 1]] for buckets, bounds in hashed_ngrams
        ]
        counts = np.array([len(buckets) for buckets in row_buckets])
        unique_buckets, inverse = np.unique(
            np.concatenate(row_buckets), return_inverse=True
        )
        frequencies = np.bincount(inverse, 1 / np.repeat(counts, counts))
        yield unique_buckets.astype(np.int32), frequencies.astype(np.float32)


def _fit_logistic_regression(
    vectors: list[_SparseVector],
    is_positive: np.ndarray,
    train_rows: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit a logistic regression with AdaGrad. Features sum to a constant, so no intercept is needed."""
    weights = np.zeros(2**_BUCKET_BITS)
    grad_squares = np.full(2**_BUCKET_BITS, 1e-3)
    for _ in range(_EPOCHS):
        for row in rng.permutation(train_rows):
            buckets, frequencies = vectors[row]
            active_weights = weights.take(buckets)
            gradient = (
                sigmoid((active_weights * frequencies).sum()) - is_positive[row]
            ) * frequencies
            active_squares = grad_squares.take(buckets) + gradient**2
            grad_squares.put(buckets, active_squares)
            weights.put(
                buckets,
                active_weights - _LEARNING_RATE * gradient / np.sqrt(active_squares),
            )
    return weights

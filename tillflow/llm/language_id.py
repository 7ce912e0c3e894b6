"""Language identification with a byte-level convolutional network (based on Kim, 2014).

The model embeds a fixed-length window of bytes, applies convolution filters of several widths,
max-pools each filter's output, and predicts the language with a softmax layer. Each text is split
into windows, and their probabilities are averaged.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillflow.llm.arrays import (
    counts_to_bounds,
    group_indices,
    concat_ranges,
    sum_by_group,
)
from tillflow.llm.corpus import Fields, make_text_udf, with_fields
from tillflow.llm.texts import flatten_bytes
from tillflow.llm.training import Adam, SampleLimits, sample_labelled_texts

UNDETERMINED = "und"

_WINDOW_BYTES = 64
_FILTER_WIDTHS = (2, 3, 5)
_MAX_FILTER_WIDTH = max(_FILTER_WIDTHS)
_EMBEDDING_DIM = 8
# This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF
_BATCH_WINDOWS = 48


@dataclass
class LanguageModel:
    """Language labels and network weights. Narrow filters are zero-padded to the maximum width."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each language for each window."""
        # A fixed batch shape keeps floating-point rounding consistent, so a text's score does not
        # depend on the other texts in its batch.
        num_batches = -(-len(windows) // _BATCH_WINDOWS)
        pooled = np.empty(
            (num_batches, _BATCH_WINDOWS, len(self.filter_bias)), np.float32
        )
        for pooled_batch, batch in zip(
            pooled, np.resize(windows, (*pooled.shape[:2], windows.shape[1]))
        ):
            pooled_batch[:] = (self._embed(_extract_patches(batch)) @ self.filters).max(
                axis=0
            )
        pooled = pooled.reshape(-1, len(self.filter_bias))[: len(windows)]
        return self._softmax(np.maximum(pooled + self.filter_bias, 0))

    def parameters(self) -> list[np.ndarray]:
        """Return the trainable parameters."""
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def gradients(self, windows: np.ndarray, class_ids: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each parameter."""
        patch_bytes = _extract_patches(windows)
        rows = np.arange(len(windows))
        patches = self._embed(patch_bytes)
        feature_maps = patches @ self.filters
        max_indices = feature_maps.argmax(axis=0), rows[:, None]
        hidden = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)

        grad_logits = self._softmax(hidden)
        grad_logits[rows, class_ids] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)
        flat_indices = patch_bytes[max_indices].astype(int)[
            ..., None
        ] * _EMBEDDING_DIM + np.arange(_EMBEDDING_DIM)
        grad_patches = grad_pooled[..., None] * self.filters.T
        grad_embedding = np.bincount(
            flat_indices.ravel(), grad_patches.ravel(), self.embedding.size
        )
        grad_filters = np.einsum(
            "wft,wf->tf", patches[max_indices], grad_pooled
        ) * _filter_mask(hidden.shape[1])
        return [
            grad_embedding.reshape(self.embedding.shape),
            grad_filters,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _embed(self, patch_bytes: np.ndarray) -> np.ndarray:
        return self.embedding.take(patch_bytes, axis=0).reshape(
            *patch_bytes.shape[:2], -1
        )

    def _softmax(self, hidden: np.ndarray) -> np.ndarray:
        logits = np.einsum("wf,fl->wl", hidden, self.output) + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame,
    sample_limits: SampleLimits = SampleLimits(texts=8000, characters=1000),
    filters_per_width: int = 16,
    steps: int = 1000,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on a bounded, class-balanced sample.

    Rows missing an id, language or text are ignored. If no rows remain, the model predicts ``und``
    for every text. Increase ``filters_per_width`` and ``steps`` for dozens of languages.
    """
    texts, labels = sample_labelled_texts(
        docs, docs.select("doc_id", "lang"), sample_limits, balanced=True
    )
    data, bounds = _to_lowercase_bytes(texts)
    nonempty_indices = np.flatnonzero(np.diff(bounds))
    languages, class_ids = np.unique(labels[nonempty_indices], return_inverse=True)
    rng = np.random.default_rng(seed)
    model = _init_model(
        languages.tolist(), filters_per_width * len(_FILTER_WIDTHS), rng
    )
    optimiser = Adam(model.parameters(), rate=0.02, steps=steps)
    for _ in range(steps if len(languages) > 1 else 0):
        batch = rng.integers(len(nonempty_indices), size=_BATCH_WINDOWS)
        text_starts = bounds[nonempty_indices[batch]]
        text_ends = bounds[nonempty_indices[batch] + 1]
        # Include short crops so the model handles short texts and the last window of long ones.
        lengths = np.minimum(
            rng.integers(4, _WINDOW_BYTES * 5 // 4, len(batch)), text_ends - text_starts
        )
        starts = rng.integers(text_starts, text_ends - lengths + 1)
        optimiser.step(
            model.gradients(
                _extract_windows(data, starts, starts + lengths), class_ids[batch]
            )
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from the full text alone.

    Texts that are null or contain no letters get ``und`` with score 0. Ties go to the language that
    sorts first. Rows are scored independently, so duplicates and null ids need no special handling.
    """
    predict_udf = make_text_udf(
        partial(_predict, model), "lang_pred string, score double"
    )
    return with_fields(
        docs, predict_udf(when(col("text").rlike(r"\p{L}"), col("text")))
    )


def _predict(model: LanguageModel, texts: pa.Array) -> Fields:
    if not model.languages:
        return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
    data, bounds = _to_lowercase_bytes(texts)
    window_counts = -(-np.diff(bounds) // _WINDOW_BYTES)
    window_bounds = counts_to_bounds(window_counts)
    text_indices = group_indices(window_bounds)
    windows = _extract_windows(
        data,
        bounds[text_indices] + _WINDOW_BYTES * concat_ranges(0, window_counts),
        bounds[text_indices + 1],
    )
    # Weight windows by letter count so numeric tables and separator lines do not contribute.
    is_letter = (windows - np.uint8(ord("a")) < 26) | (
        (windows >= 0x80) & (windows != _PADDING_BYTE)
    )
    scores = sum_by_group(
        model.probabilities(windows) * is_letter.sum(axis=1, keepdims=True),
        window_bounds,
    )
    total_weights = scores.sum(axis=1)
    class_ids = np.where(total_weights > 0, scores.argmax(axis=1), len(model.languages))
    labels = pa.array([*model.languages, UNDETERMINED])
    return labels.take(class_ids), scores.max(axis=1) / np.where(
        total_weights > 0, total_weights, 1
    )


def _to_lowercase_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return flatten_bytes(pc.ascii_lower(texts.fill_null("")))


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a fixed-length byte window for each start offset, padded from its end offset on."""
    offsets = starts[:, None] + np.arange(_WINDOW_BYTES + _MAX_FILTER_WIDTH - 1)
    return np.where(
        offsets < ends[:, None],
        data.take(offsets, mode="clip"),
        np.uint8(_PADDING_BYTE),
    )


def _extract_patches(windows: np.ndarray) -> np.ndarray:
    """Return the convolution's input patches, with shape (positions, windows, filter width)."""
    return sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)


def _filter_mask(num_filters: int) -> np.ndarray:
    widths = np.repeat(_FILTER_WIDTHS, num_filters // len(_FILTER_WIDTHS))
    return (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None] < widths * _EMBEDDING_DIM
    )


def _init_model(
    languages: list[str], num_filters: int, rng: np.random.Generator
) -> LanguageModel:
    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    return LanguageModel(
        languages,
        embedding=init_weights(0.5, 256, _EMBEDDING_DIM),
        filters=init_weights(0.2, _MAX_FILTER_WIDTH * _EMBEDDING_DIM, num_filters)
        * _filter_mask(num_filters),
        filter_bias=np.zeros(num_filters, np.float32),
        output=init_weights(0.1, num_filters, len(languages)),
        output_bias=np.zeros(len(languages), np.float32),
    )

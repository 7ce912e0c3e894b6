"""Shared classifier training utilities: bounded sampling of labelled texts and an optimiser."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    xxhash64,
)

from tillflow.distributed.joins import skew_aware_lookup_join
from tillflow.workspace import materialize

_SAMPLING_HASH_RANGE = 2**52


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of training texts and of characters per text.

    Longer texts are cut to an excerpt whose offset is derived from the text's hash. These limits
    do not apply to scoring.
    """

    texts: int
    characters: int


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, balanced: bool
) -> tuple[pa.Array, np.ndarray]:
    """Sample texts and their labels by id hash, so the result is independent of partitioning.

    ``labels`` has two columns, the id and the label; rows with a null in either are ignored, as are
    null texts. A ``balanced`` sample has roughly the same number of texts per label.
    """
    labels = labels.toDF("doc_id", "label").dropna()
    if balanced:
        labels = skew_aware_lookup_join(
            labels, materialize(labels.groupBy("label").count()), ["label"]
        )
    else:
        labels = labels.withColumn("count", lit(labels.count()))
    hash_fraction = (
        pmod(xxhash64("doc_id", "label"), lit(_SAMPLING_HASH_RANGE))
        / _SAMPLING_HASH_RANGE
    )
    ranked_labels = labels.select(
        "doc_id", "label", (hash_fraction * col("count")).alias("place")
    )
    sampled_labels = (
        ranked_labels.filter(col("place") < limits.texts)
        .orderBy("place")
        .limit(limits.texts)
    )

    max_offset = greatest(length("text") - limits.characters, lit(0))
    start = (pmod(xxhash64("text"), max_offset + 1) + 1).cast("int")
    excerpt = make_valid_utf8(substring("text", start, limits.characters))
    labelled_docs = (
        docs.select("doc_id", "text").dropna().join(broadcast(sampled_labels), "doc_id")
    )
    sample = labelled_docs.select("place", "label", excerpt.alias("text"))
    rows = sample.orderBy(*sample.columns).limit(limits.texts).collect()
    return pa.array([row.text for row in rows], pa.string()), np.array(
        [row.label for row in rows]
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates arrays in place.

    The learning rate decays linearly to zero over ``steps``.
    """

    def __init__(self, parameters: list[np.ndarray], rate: float, steps: int):
        self._state = [
            (parameter, np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        self._rate = rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: list[np.ndarray]) -> None:
        """Apply one gradient update to each parameter."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        learning_rate *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)

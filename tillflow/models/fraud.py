"""Fraud probabilities from a logistic regression trained on reviewed transactions."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    lit,
    zeroifnull,
)

from tillflow.distributed.joins import (
    broadcast_if_small,
    fits_broadcast,
    skew_aware_lookup_join,
)
from tillflow.functions.columns import all_not_null
from tillflow.functions.times import DAY, time_bucket
from tillflow.models.behaviour import (
    VELOCITY_FEATURE,
    ROW_FEATURES,
    CATEGORICAL_FEATURES,
    ProfilingConfig,
    lookup_bucket_values,
    aggregate_by_bucket,
    build_transaction_features,
    build_user_profiles,
    with_row_features,
)
from tillflow.sources.files import Location
from tillflow.workspace import materialize

_PRIOR_EXAMPLES = 20


def get_fraud_labels(reviews: DataFrame) -> DataFrame:
    """Return one row per labelled transaction, with ``is_fraud`` true if any review flags it."""
    labelled_reviews = reviews.filter(all_not_null("is_fraud"))
    return labelled_reviews.groupBy("transaction_id").agg(
        F.max("is_fraud").alias("is_fraud")
    )


def compute_fraud_scores(
    transactions: DataFrame,
    reviews: DataFrame,
    held_out_days: int = 60,
    profiling: ProfilingConfig = ProfilingConfig(),
) -> DataFrame:
    """Score each transaction id with the highest fraud probability among its rows.

    Ids from the last ``held_out_days`` are excluded from training and flagged as ``held_out``.
    """
    [(latest_day,)] = transactions.agg(
        zeroifnull(time_bucket(F.max("timestamp"), DAY))
    ).collect()
    is_held_out = coalesce(
        time_bucket("timestamp", DAY) > latest_day - held_out_days, lit(False)
    )
    features = build_transaction_features(transactions, profiling)
    numeric_features = (*ROW_FEATURES, VELOCITY_FEATURE)
    labels = materialize(get_fraud_labels(reviews))
    examples = _build_training_examples(
        skew_aware_lookup_join(features, labels, ["transaction_id"]), numeric_features
    )
    classifier = Classifier.fit(examples.filter(~is_held_out), numeric_features)
    return (
        features.groupBy("transaction_id")
        .agg(
            F.min("timestamp").alias("timestamp"),
            F.max(classifier.score()).alias("score"),
        )
        .join(labels, "transaction_id", "left")
        .select("transaction_id", "is_fraud", is_held_out.alias("held_out"), "score")
    )


@dataclass(frozen=True)
class Classifier:
    """Logistic regression on numeric features and target-encoded categorical features.

    Each category is encoded as its excess fraud rate. The model is fitted with MLlib and applied
    as a plain column expression.
    """

    signals: Sequence[str]
    trait_risks: dict[str, list[float]]
    weights: Sequence[float]
    intercept: float

    @classmethod
    def fit(cls, examples: DataFrame, numeric_features: Sequence[str]) -> "Classifier":
        """Fit on rows with categorical features, numeric features and a ``label`` of 0 or 1."""
        # One dummy example per class keeps the fit defined when labels are scarce or single-class.
        dummy_examples = examples.sparkSession.range(2, numPartitions=1).toDF("label")
        examples = materialize(
            examples.unionByName(dummy_examples, allowMissingColumns=True).fillna(
                0.0, numeric_features
            )
        )
        [(base_rate,)] = examples.agg(avg("label")).collect()
        excess_rate = F.sum(col("label") - base_rate) / (count("*") + _PRIOR_EXAMPLES)
        target_encodings = aggregate_by_bucket(
            examples, CATEGORICAL_FEATURES, excess_rate
        )
        features = array_to_vector(
            array(*_feature_columns(numeric_features, target_encodings))
        ).alias("features")
        estimator = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4)
        model = estimator.fit(examples.select("label", features))
        return cls(
            numeric_features,
            target_encodings,
            model.coefficients.toArray().tolist(),
            model.intercept,
        )

    def score(self) -> Column:
        """Return the fraud probability as a column expression."""
        terms = zip(_feature_columns(self.signals, self.trait_risks), self.weights)
        return 1 / (
            1
            + exp(-self.intercept - sum(feature * weight for feature, weight in terms))
        )


@dataclass(frozen=True)
class LiveFraudModel:
    """A classifier with a snapshot of the user profiles taken at training time.

    Each row is scored independently, so scores do not depend on micro-batch boundaries.
    """

    classifier: Classifier
    habits: DataFrame
    profiling: ProfilingConfig

    @classmethod
    def train(
        cls,
        transactions: DataFrame,
        reviews: DataFrame,
        profiling: ProfilingConfig = ProfilingConfig(),
    ) -> "LiveFraudModel":
        """Build user profiles from all transactions and fit the classifier on the reviewed ones."""
        profiles = materialize(build_user_profiles(transactions, profiling))
        labelled = skew_aware_lookup_join(
            transactions, materialize(get_fraud_labels(reviews)), ["transaction_id"]
        )
        enriched = skew_aware_lookup_join(
            labelled, profiles, ["user_id"], "left", costly=True
        )
        examples = _build_training_examples(
            with_row_features(enriched, profiling), ROW_FEATURES
        )
        return cls(Classifier.fit(examples, ROW_FEATURES), profiles, profiling)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LiveFraudModel":
        """Load a saved model."""
        payload = json.loads(Location(spark, f"{path}/classifier.json").read_text())
        profiling = ProfilingConfig(*payload.pop("profiling"))
        return cls(
            Classifier(**payload), spark.read.parquet(f"{path}/habits"), profiling
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.habits.write.parquet(f"{path}/habits")
        payload = json.dumps(asdict(self.classifier) | {"profiling": self.profiling})
        Location(self.habits.sparkSession, f"{path}/classifier.json").write_text(
            payload
        )

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add each row's fraud probability as ``score``.

        If the profile table is too large to broadcast, it is first filtered to the input's users.
        """
        if self._habits_are_few:
            enriched = transactions.join(broadcast(self.habits), "user_id", "left")
        else:
            user_ids = broadcast_if_small(
                materialize(transactions.select("user_id").distinct())
            )
            profiles = materialize(self.habits.join(user_ids, "user_id", "left_semi"))
            enriched = skew_aware_lookup_join(
                transactions, profiles, ["user_id"], "left", costly=True
            )
        features = with_row_features(enriched, self.profiling)
        return features.select(
            *transactions.columns, self.classifier.score().alias("score")
        )

    @cached_property
    def _habits_are_few(self) -> bool:
        return fits_broadcast(self.habits)


def _build_training_examples(
    labelled: DataFrame, numeric_features: Sequence[str]
) -> DataFrame:
    """Aggregate to one example per transaction id, so duplicates carry no extra weight."""
    return labelled.groupBy("transaction_id").agg(
        F.max("is_fraud").cast("double").alias("label"),
        F.min("timestamp").alias("timestamp"),
        *(
            F.max(name).alias(name)
            for name in (*CATEGORICAL_FEATURES, *numeric_features)
        ),
    )


def _feature_columns(
    numeric_features: Sequence[str], target_encodings: dict[str, list[float]]
) -> list[Column]:
    return [*map(col, numeric_features), *lookup_bucket_values(target_encodings)]

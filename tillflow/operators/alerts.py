"""Alerts based on fixed thresholds and analyst-defined rules. The filters support streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from tillflow.distributed.joins import broadcast_if_small, skew_aware_lookup_join
from tillflow.functions.columns import all_of, all_not_null
from tillflow.functions.money import exceeds_threshold
from tillflow.schemas import LABEL_FIELDS
from tillflow.workspace import materialize

HIGH_TICKET_THRESHOLD = 1000.0


def filter_high_ticket_transactions(
    transactions: DataFrame, threshold: float = HIGH_TICKET_THRESHOLD
) -> DataFrame:
    """Return transactions whose stored amount is strictly above the threshold."""
    return transactions.filter(exceeds_threshold("amount", threshold))


def high_ticket_count(
    transactions: DataFrame, threshold: float = HIGH_TICKET_THRESHOLD
) -> DataFrame:
    """Count the high-ticket transactions."""
    return filter_high_ticket_transactions(transactions, threshold).agg(
        count("*").alias("occurrences")
    )


def match_rules(transactions: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per transaction and triggered rule, with the ``rule_id`` added.

    Any of a rule's three labels can be a null wildcard, giving at most eight wildcard patterns.
    Each transaction gets one join key per pattern in use, with the wildcard labels set to null.
    This allows an equi-join instead of comparing every transaction with every rule.
    """
    patterns = (
        rules.groupBy(*(isnotnull(field).alias(field) for field in LABEL_FIELDS))
        .agg(F.min("threshold").alias("lowest"))
        .orderBy("lowest")
        .limit(2 ** len(LABEL_FIELDS))
        .collect()
    )
    if not patterns:
        return transactions.filter(lit(False)).withColumn(
            "rule_id", lit(None).cast("long")
        )

    join_keys = array(
        *(
            _rule_join_key([name for name in LABEL_FIELDS if pattern[name]])
            for pattern in patterns
        )
    )
    candidates = filter_high_ticket_transactions(transactions, patterns[0]["lowest"])
    keyed_rules = rules.select(
        struct(*LABEL_FIELDS).alias("_labels"), struct("*").alias("_rule")
    )
    rule = col("_rule")
    event_time = col("timestamp")
    is_triggered = all_of(
        [
            col("amount") > rule["threshold"],
            rule["active_from"].isNull() | (event_time >= rule["active_from"]),
            rule["active_to"].isNull() | (event_time < rule["active_to"]),
        ]
    )
    keyed_candidates = candidates.withColumn("_labels", explode(join_keys))
    matches = keyed_candidates.join(broadcast_if_small(keyed_rules), "_labels")
    return matches.filter(is_triggered).select(*transactions.columns, "_rule.rule_id")


def custom_alerts(transactions: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the alerts raised by the rules."""
    matches = match_rules(transactions, rules)
    return matches.select("rule_id", "transaction_id", "user_id", "amount", "timestamp")


def backtest_alert_rules(
    transactions: DataFrame, rules: DataFrame, fraud_labels: DataFrame
) -> DataFrame:
    """Compute each rule's precision, recall and number of frauds that no other rule detects.

    Transactions are deduplicated by ID. ``fraud_labels`` has one ``is_fraud`` value per reviewed
    ID; labels for IDs missing from ``transactions`` are ignored.
    """
    transactions_with_id = transactions.filter(all_not_null("transaction_id"))
    fraud_labels = materialize(fraud_labels)
    alerts = (
        match_rules(transactions_with_id, rules)
        .select("rule_id", "transaction_id")
        .distinct()
    )
    alerts = materialize(
        skew_aware_lookup_join(
            alerts, fraud_labels, ["transaction_id"], "left", costly=True
        )
    )
    rule_counts = alerts.groupBy("rule_id").agg(
        count("*").alias("flagged"),
        count_if("is_fraud").alias("frauds"),
        count_if(~col("is_fraud")).alias("genuine"),
    )
    exclusive_fraud_counts = (
        alerts.filter("is_fraud")
        .groupBy("transaction_id")
        .agg(F.min("rule_id").alias("rule_id"), count("*").alias("rules"))
        .groupBy("rule_id")
        .agg(count_if(col("rules") == 1).alias("sole_frauds"))
    )
    fraud_ids = fraud_labels.filter("is_fraud").select("transaction_id")
    transaction_ids = transactions_with_id.select("transaction_id")
    matched_fraud_ids = skew_aware_lookup_join(
        transaction_ids, fraud_ids, ["transaction_id"], "left_semi"
    )
    total_frauds = matched_fraud_ids.agg(count_distinct("transaction_id")).scalar()
    metrics = rules.select("rule_id").distinct().join(rule_counts, "rule_id", "left")
    metrics = metrics.join(exclusive_fraud_counts, "rule_id", "left")
    return metrics.fillna(0, metrics.columns[1:]).withColumns(
        {
            "precision": try_divide("frauds", col("frauds") + col("genuine")),
            "recall": try_divide("frauds", total_frauds),
        }
    )


def _rule_join_key(required_fields: Sequence[str]) -> Column:
    """Build a row's join key for one wildcard pattern; null if any required label is null."""
    wildcard = lit(None).cast("string")
    join_key = struct(
        *(
            name if name in required_fields else wildcard.alias(name)
            for name in LABEL_FIELDS
        )
    )
    return (
        when(all_not_null(*required_fields), join_key) if required_fields else join_key
    )

"""Streaming alerts for high-ticket sales, analyst-defined rules and fraud scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillflow.functions.columns import all_not_null
from tillflow.functions.times import hour_start, utc_day
from tillflow.models.fraud import LiveFraudModel
from tillflow.operators.alerts import (
    HIGH_TICKET_THRESHOLD,
    filter_high_ticket_transactions,
    match_rules,
)
from tillflow.operators.codec import decode_transactions
from tillflow.schemas import POSITION_FIELDS, TRANSACTION_FIELDS
from tillflow.sources.stored import AppendTable
from tillflow.streaming.runtime import Output, append_rows, store_batches, upsert_rows

_SCORE_SCHEMA = (
    "topic_partition bigint, topic_offset bigint, transaction_id string, score double"
)


def start_high_ticket_alerts(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = "10 seconds",
    threshold: float = HIGH_TICKET_THRESHOLD,
) -> Output:
    """Append one alert for each message whose amount is above the threshold."""
    decoded_df = decode_transactions(messages).select(
        *POSITION_FIELDS, *TRANSACTION_FIELDS
    )
    return append_rows(
        filter_high_ticket_transactions(decoded_df, threshold),
        path,
        checkpoint,
        trigger,
    )


def start_rule_digest(
    messages: DataFrame,
    rules: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = "30 seconds",
) -> Output:
    """Upsert the alert count and maximum amount per rule and ingestion hour.

    Rules are fixed at startup; restart the query after changing them.
    """
    digest_df = (
        match_rules(decode_transactions(messages), rules)
        .groupBy("rule_id", hour_start("received_at").alias("hour_start"))
        .agg(count("*").alias("alerts"), F.max("amount").alias("max_amount"))
    )
    keys = ["rule_id", "hour_start"]
    return upsert_rows(
        digest_df, keys, path, checkpoint, trigger, day=utc_day("hour_start")
    )


def start_fraud_scoring(
    messages: DataFrame,
    model_path: str,
    path: str,
    checkpoint: str,
    trigger: str = "30 seconds",
) -> Output:
    """Append a saved model's fraud probability for each message that has a transaction ID."""
    spark = messages.sparkSession
    model = LiveFraudModel.load(spark, model_path)
    table = AppendTable(spark, path, _SCORE_SCHEMA)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            model.score(batch_df).select(*POSITION_FIELDS, "transaction_id", "score"),
            batch_id,
        )

    valid_df = (
        decode_transactions(messages)
        .filter(all_not_null("transaction_id"))
        .drop("value")
    )
    return Output(
        store_batches(valid_df, score_batch, path, checkpoint, trigger), table.read
    )

"""Publish a stream of transactions to a topic."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.codec import encode_transactions
from tillflow.sources.topics import Topic
from tillflow.streaming.runtime import start_foreach_batch


def start_publishing(
    transactions: DataFrame, topic: Topic, checkpoint: str, trigger: str = "5 seconds"
) -> StreamingQuery:
    """Publish each transaction at least once. A batch interrupted by a crash is resent."""
    messages = encode_transactions(transactions)
    return start_foreach_batch(
        messages, lambda batch_df, _: topic.publish(batch_df), checkpoint, trigger
    )

"""Clickstream analysis: product co-occurrence, transitions and PageRank."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, zeroifnull

from tillflow.distributed.cooccurrence import top_cooccurring_items
from tillflow.distributed.pagerank import pagerank
from tillflow.distributed.running import greatest, with_preceding_aggregates
from tillflow.functions.columns import all_not_null
from tillflow.functions.times import to_micros, micros_between, utc_day
from tillflow.operators.funnel import SESSION_GAP
from tillflow.workspace import materialize, spill

_TRANSITION_FIELDS = ("event_time", "event_id", "product_id")


def find_products_viewed_together(
    events: DataFrame, k: int = 5, pairs_per_row: int = 32
) -> DataFrame:
    """For each product, return the ``k`` others most often viewed by the same visitor that day.

    ``pairs_per_row`` only affects the execution strategy. Baskets are never truncated.
    """
    basket_key = struct("device_id", "user_id", utc_day("event_time").alias("day"))
    items = materialize(
        _filter_views(events)
        .select(basket_key.alias("basket"), col("product_id").alias("item"))
        .distinct()
    )
    cooccurrences = top_cooccurring_items(items, k, pairs_per_row)
    return cooccurrences.join(items.groupBy("item").count(), "item").select(
        col("item").alias("product_id"),
        "rank",
        col("other").alias("other_product_id"),
        col("shared").alias("baskets"),
        (col("shared") / col("count")).alias("confidence"),
    )


def count_product_transitions(
    events: DataFrame, visitor_column: str, session_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count direct in-session transitions from one product (``node``) to another (``target``).

    ``events`` must already be materialized and deduplicated.
    """
    with_previous = with_preceding_aggregates(
        events,
        [visitor_column],
        _TRANSITION_FIELDS[:2],
        {"last": greatest(struct(*_TRANSITION_FIELDS))},
    )
    source = col("last.product_id")
    target = col("product_id")
    is_same_session = micros_between("last.event_time", "event_time") <= to_micros(
        session_gap
    )
    return (
        with_previous.filter(is_same_session & (source != target))
        .groupBy(source.alias("node"), target.alias("target"))
        .agg(count("*").alias("weight"))
    )


def compute_product_pagerank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute product PageRank over the graph of transitions between consecutive views."""
    views = spill(
        _filter_views(events).select("device_id", *_TRANSITION_FIELDS).distinct()
    )
    transitions = materialize(count_product_transitions(views, "device_id"))
    scores = pagerank(
        views.select(col("product_id").alias("node")).distinct(),
        transitions,
        iterations,
    )
    incoming_counts = transitions.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("moves")
    )
    return scores.join(incoming_counts, "node", "left").select(
        col("node").alias("product_id"), zeroifnull("moves").alias("moves_in"), "score"
    )


def _filter_views(events: DataFrame) -> DataFrame:
    is_view = col("event_type") == "view"
    return events.filter(
        is_view & all_not_null("device_id", "product_id", "event_time")
    )

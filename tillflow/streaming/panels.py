"""Dashboard panels that are updated incrementally, without rereading the archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    hll_sketch_estimate,
    struct,
    when,
    zeroifnull,
)

from tillflow.distributed.ranking import top_k
from tillflow.functions.columns import all_not_null
from tillflow.functions.money import (
    euros,
    euros_or_zero,
    round_money,
    rounded_mean_euros,
    sum_cents,
    to_cents,
)
from tillflow.operators.codec import decode_transactions
from tillflow.operators.dashboard import format_feed, newest_rows
from tillflow.operators.sketches import distinct_sketch
from tillflow.operators.totals import aggregate_sales
from tillflow.schemas import LABEL_FIELDS, POSITION_FIELDS, TRANSACTION_FIELDS
from tillflow.sources.stored import KeyedTable
from tillflow.streaming.runtime import (
    LARGE_STATE_SETTINGS,
    Output,
    replace_rows,
    store_batches,
    upsert_rows,
)


def start_live_breakdowns(
    transactions: DataFrame, path: str, checkpoint: str, trigger: str = "10 seconds"
) -> Output:
    """Upsert the category, city and payment totals into one table, keyed by dimension and label.

    One query feeds all three charts, so the input is read once and the charts stay consistent.
    """
    keys = ["dimension", "label"]
    unpivoted_df = transactions.unpivot(
        ["transaction_id", "amount"], list(LABEL_FIELDS), *keys
    )
    breakdowns = aggregate_sales(
        unpivoted_df.filter(all_not_null("label")), keys, ["cents", "identified"]
    ).select(
        *keys, euros_or_zero().alias("revenue"), col("identified").alias("transactions")
    )
    return upsert_rows(breakdowns, keys, path, checkpoint, trigger)


def start_dashboard_stats(
    transactions: DataFrame, path: str, checkpoint: str, trigger: str = "10 seconds"
) -> Output:
    """Maintain summary statistics. Distinct counts use HLL sketches, so state is one small row."""
    distinct_count_columns = {
        "total_users": "user_id",
        "total_cities": "city",
        "total_categories": "category",
    }
    stats = transactions.withColumn("cents", to_cents()).agg(
        count("*").alias("total_transactions"),
        *(
            hll_sketch_estimate(distinct_sketch(column)).alias(name)
            for name, column in distinct_count_columns.items()
        ),
        euros_or_zero(sum_cents()).alias("revenue_total"),
        rounded_mean_euros(sum_cents(), count("cents")).alias("montant_moy"),
        zeroifnull(F.sum("quantity")).alias("quantite_total"),
    )
    return replace_rows(stats, path, checkpoint, trigger)


def start_ingest_progress(
    messages: DataFrame, path: str, checkpoint: str, trigger: str = "10 seconds"
) -> Output:
    """Store and print the message count and the latest message's category and amount."""
    latest = _latest_by_event_time("category", "amount")
    progress = decode_transactions(messages).agg(
        count("*").alias("transactions"),
        latest["category"].alias("last_category"),
        latest["amount"].alias("last_amount"),
    )
    table = KeyedTable(messages.sparkSession, path, schema=progress.schema)

    def store_and_show(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(batch_df, batch_id)
        table.read().show(truncate=False)

    query = store_batches(
        progress, store_and_show, path, checkpoint, trigger, "complete"
    )
    return Output(query, table.read)


def start_top_transactions(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = "10 seconds",
    k: int = 10,
) -> Output:
    """Maintain the top ``k`` transactions by amount, merging each batch with the previous top ``k``."""
    candidates = (
        decode_transactions(messages)
        .withColumn("amount", round_money())
        .filter(all_not_null("amount"))
        .select(*TRANSACTION_FIELDS, *POSITION_FIELDS)
    )

    def get_top_transactions(df: DataFrame) -> DataFrame:
        return top_k(
            df, k, desc("amount"), asc_nulls_last("transaction_id"), *POSITION_FIELDS
        )

    table = KeyedTable(
        messages.sparkSession, path, schema=get_top_transactions(candidates).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(
            get_top_transactions(
                batch_df.unionByName(table.read(before=batch_id).drop("rank"))
            ),
            batch_id,
        )

    query = store_batches(candidates, process_batch, path, checkpoint, trigger)
    return Output(query, lambda: table.read().drop(*POSITION_FIELDS))


def start_recent_transactions(
    transactions: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = "10 seconds",
    k: int = 20,
) -> Output:
    """Maintain a feed of the latest ``k`` transactions by event time. No other state is kept."""
    candidates = transactions.select(*TRANSACTION_FIELDS)
    table = KeyedTable(
        transactions.sparkSession, path, schema=newest_rows(candidates, k).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = table.read(before=batch_id).drop("rank")
        table.replace(newest_rows(batch_df.unionByName(previous_df), k), batch_id)

    query = store_batches(candidates, process_batch, path, checkpoint, trigger)
    return Output(query, lambda: format_feed(table.read()))


def start_user_spend(
    messages: DataFrame, path: str, checkpoint: str, trigger: str = "30 seconds"
) -> Output:
    """Upsert each user's spend and latest activity into a table keyed by ``user_id``."""
    user_spend = (
        decode_transactions(messages)
        .filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            count("*").alias("transactions"),
            euros(sum_cents(to_cents())).alias("total_depense"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            _latest_by_event_time("city")["city"].alias("last_city"),
        )
    )
    return upsert_rows(
        user_spend, ["user_id"], path, checkpoint, trigger, LARGE_STATE_SETTINGS
    )


def _latest_by_event_time(*fields: str) -> Column:
    """Build an aggregate selecting ``fields`` from the latest message by event time, not arrival."""
    return F.max(
        when(all_not_null("timestamp"), struct("timestamp", *POSITION_FIELDS, *fields))
    )

"""Queries and serializers for the dashboard panels.

Unlike the report, the dashboard excludes null labels, counts only transactions with an ID in its
charts, and returns 0 for sums with no amounts. ``sales`` can be raw transactions or totals
pre-aggregated at a finer grain.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tillflow.distributed.joins import concat_columns
from tillflow.distributed.ranking import with_global_rank, top_k
from tillflow.functions.columns import all_not_null
from tillflow.functions.display import (
    abbreviate_id,
    format_amount,
    format_count,
    format_event_time,
    json_value,
)
from tillflow.functions.money import (
    euros,
    euros_or_zero,
    round_money,
    rounded_mean_euros,
)
from tillflow.functions.times import calendar_periods, utc_day
from tillflow.operators.totals import overall, aggregate_sales
from tillflow.schemas import TRANSACTION_FIELDS

KPI_COLUMNS = (
    "total_transactions",
    "total_users",
    "total_cities",
    "total_categories",
    "revenue_total",
    "montant_moy",
    "quantite_total",
)
_KPI_MEASURES = ("transactions", "cents", "amounts", "items")
_FEED_FIELDS = ("user_id", "city", "category", "amount", "payment_method")


def dashboard_stats(sales: DataFrame, by_user: DataFrame | None = None) -> DataFrame:
    """Compute the seven dashboard KPIs. Users are counted from ``by_user`` if provided."""
    by_label = aggregate_sales(sales, ["city", "category"], _KPI_MEASURES)
    user_count = (sales if by_user is None else by_user).agg(
        count_distinct("user_id").alias("total_users")
    )
    return concat_columns(by_label.agg(*_kpi_aggregates()), user_count).select(
        *KPI_COLUMNS
    )


def compute_kpis_from_totals(
    label_totals: DataFrame, user_counts: DataFrame
) -> DataFrame:
    """Compute the KPIs from label totals and partial ``users`` counts that sum to the total."""

    def count_labels(dimension: str) -> Column:
        return count(when(col("dimension") == dimension, col("label")))

    return label_totals.unionByName(user_counts, allowMissingColumns=True).agg(
        overall("transactions").alias("total_transactions"),
        zeroifnull(F.sum("users")).alias("total_users"),
        count_labels("city").alias("total_cities"),
        count_labels("category").alias("total_categories"),
        euros_or_zero(overall("cents")).alias("revenue_total"),
        rounded_mean_euros(overall("cents"), overall("amounts")).alias("montant_moy"),
        zeroifnull(overall("items")).alias("quantite_total"),
    )


def compute_kpis_by_period(transactions: DataFrame) -> DataFrame:
    """Compute the KPIs for each UTC day, week and month."""
    dated_transactions = transactions.filter(all_not_null("timestamp")).withColumn(
        "day", utc_day()
    )
    period_keys = ["grain", "period_start"]
    kpis = (
        aggregate_sales(dated_transactions, ["day", "city", "category"], _KPI_MEASURES)
        .select("*", inline(calendar_periods()))
        .groupBy(period_keys)
        .agg(*_kpi_aggregates())
    )
    joined = kpis.join(_count_users_by_period(dated_transactions), period_keys, "left")
    return joined.fillna(0, "total_users").select(*period_keys, *KPI_COLUMNS)


def build_category_panel(sales: DataFrame) -> DataFrame:
    """Return revenue and transaction count per category, ranked by descending revenue."""
    return _build_chart_panel(sales, "category", "cents").select(
        "rank", "category", "revenue", "transactions"
    )


def build_city_panel(sales: DataFrame) -> DataFrame:
    """Return each city's revenue and percentage of the total, ranked by descending revenue."""
    return _build_chart_panel(sales, "city", "cents").select(
        "rank", "city", "revenue", "share_pct"
    )


def build_payment_panel(sales: DataFrame) -> DataFrame:
    """Return each payment method's transaction count, share and revenue, ranked by usage."""
    return _build_chart_panel(sales, "payment_method", "identified")


def largest_rows(transactions: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` largest transactions, ranked, with rounded amounts."""
    rounded = transactions.select(*TRANSACTION_FIELDS).withColumn(
        "amount", round_money()
    )
    tiebreakers = (
        asc_nulls_last(field) for field in TRANSACTION_FIELDS if field != "amount"
    )
    return top_k(rounded, k, desc("amount"), *tiebreakers).filter(
        all_not_null("amount")
    )


def newest_rows(transactions: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` latest transactions by event time, ranked, with rounded amounts."""
    dated_transactions = transactions.filter(all_not_null("timestamp")).select(
        *TRANSACTION_FIELDS
    )
    tiebreakers = map(asc_nulls_last, ("transaction_id", *_FEED_FIELDS))
    return top_k(
        dated_transactions.withColumn("amount", round_money()),
        k,
        desc("timestamp"),
        *tiebreakers,
    )


def format_feed(latest_transactions: DataFrame) -> DataFrame:
    """Select and format the feed columns from the output of :func:`newest_rows`."""
    return latest_transactions.select(
        "rank", *_FEED_FIELDS, format_event_time().alias("timestamp")
    )


def build_top_transactions_panel(transactions: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` largest transactions, with abbreviated IDs and formatted timestamps."""
    formatted_columns = {
        "transaction_id": abbreviate_id(),
        "timestamp": format_event_time(),
    }
    return largest_rows(transactions, k).withColumns(formatted_columns)


def recent_transactions(transactions: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` latest transactions by event time, with formatted timestamps.

    The timestamp column is scanned first to find a cutoff. The archive is roughly sorted by time,
    so filtering on that cutoff lets the full-row scan skip nearly all of the data.
    """
    latest_timestamps = (
        transactions.select("timestamp").orderBy(desc("timestamp")).limit(k)
    )
    is_recent = col("timestamp") >= latest_timestamps.agg(F.min("timestamp")).scalar()
    return format_feed(newest_rows(transactions.filter(is_recent), k))


def format_transactions(transactions: DataFrame) -> DataFrame:
    """Abbreviate transaction IDs and format amounts, quantities and timestamps for display."""
    return transactions.withColumns(
        {
            "transaction_id": abbreviate_id(),
            "amount": format_amount(round_money()),
            "quantity": format_count("quantity"),
            "timestamp": format_event_time(),
        }
    )


def serialize_chart_series(
    panel: DataFrame, label_column: str, measures: Sequence[str], chunk_size: int = 1000
) -> DataFrame:
    """Serialize a ranked panel as a JSON object of parallel arrays: the labels and each measure.

    Returns one ``payload`` per chunk, to be concatenated in order of the 0-based ``piece`` index.
    Each chunk has at most ``chunk_size`` values, so large charts are serialized across many tasks.
    """
    row_count = panel.count()
    series = {"labels": label_column} | {name: name for name in measures}
    if not row_count:
        empty_payload = json.dumps(dict.fromkeys(series, ()))
        return (
            panel.sparkSession.range(1)
            .toDF("piece")
            .withColumn("payload", lit(empty_payload))
        )

    rank, fragments = col("rank"), []
    for series_index, (key, column) in enumerate(series.items()):
        position = rank.cast("long") + (series_index * row_count - 1)
        prefix = when(rank > 1, ",").otherwise(
            ("]," if series_index else "{") + f'"{key}":['
        )
        suffix = when(position == len(series) * row_count - 1, "]}").otherwise("")
        text = concat(prefix, json_value(column), suffix)
        fragments.append(struct(position.alias("place"), text.alias("text")))
    chunks = panel.select(explode(array(fragments)).alias("value")).groupBy(
        floor(col("value.place") / chunk_size).alias("piece")
    )
    sorted_fragments = sort_array(collect_list("value"))["text"]
    return chunks.agg(array_join(sorted_fragments, "").alias("payload"))


def serialize_records(panel: DataFrame) -> DataFrame:
    """Serialize a top-k panel as a JSON array of objects, or a single unranked row as an object."""
    if "rank" not in panel.columns:
        return panel.select(_json_payload(struct("*")))
    records = transform("rows", lambda row: row.dropFields("rank"))
    return _collect_in_rank_order(panel).select(_json_payload(records))


def _kpi_aggregates() -> list[Column]:
    return [
        zeroifnull(F.sum("transactions")).alias("total_transactions"),
        count_distinct("city").alias("total_cities"),
        count_distinct("category").alias("total_categories"),
        euros_or_zero(F.sum("cents")).alias("revenue_total"),
        rounded_mean_euros(F.sum("cents"), F.sum("amounts")).alias("montant_moy"),
        zeroifnull(F.sum("items")).alias("quantite_total"),
    ]


def _count_users_by_period(dated_transactions: DataFrame) -> DataFrame:
    """Count distinct users per period, with one shuffle for all three grains.

    Each user is counted on their first active day of a period. Their set of active days is bounded
    by the date range, regardless of how many rows they have.
    """
    return (
        dated_transactions.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(sort_array(collect_set("day")).alias("days"))
        .select("days", posexplode("days").alias("index", "day"))
        .select(
            get("days", col("index") - 1).alias("previous"), inline(calendar_periods())
        )
        .filter(isnull("previous") | (col("previous") < col("period_start")))
        .groupBy("grain", "period_start")
        .agg(count("*").alias("total_users"))
    )


def _build_chart_panel(sales: DataFrame, label_column: str, measure: str) -> DataFrame:
    totals = aggregate_sales(
        sales.filter(all_not_null(label_column)),
        [label_column],
        ["identified", "cents"],
    )
    share_pct = try_divide(
        col(measure).cast("double") * 100, col("grand_total").cast("double")
    )
    return with_global_rank(
        totals.withColumn("cents", zeroifnull("cents")), measure, label_column
    ).select(
        col("rank").cast("int"),
        label_column,
        col("identified").alias("transactions"),
        euros().alias("revenue"),
        share_pct.alias("share_pct"),
    )


def _collect_in_rank_order(panel: DataFrame) -> DataFrame:
    row = struct("rank", *(name for name in panel.columns if name != "rank"))
    return panel.agg(sort_array(collect_list(row)).alias("rows"))


def _json_payload(document: Column) -> Column:
    return json_value(document).alias("payload")

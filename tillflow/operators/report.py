"""Sales report tables.

The report includes every row: a null label forms its own group and counts as a distinct value.
A sum is null when there are no amounts. ``sales`` can be raw transactions or totals pre-aggregated
at a finer grain.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
    try_divide,
    when,
)

from tillflow.distributed.joins import concat_columns
from tillflow.distributed.ranking import with_global_rank, top_k
from tillflow.functions.columns import desc_sort_key, all_not_null
from tillflow.functions.money import euros, mean_euros, rounded_mean_euros, to_cents
from tillflow.functions.times import utc_hour
from tillflow.operators.totals import (
    MEASURES,
    aggregate_by_label,
    overall,
    aggregate_sales,
)
from tillflow.schemas import TRANSACTION_FIELDS

REPORT_FIELDS = tuple(field for field in TRANSACTION_FIELDS if field != "timestamp")
_COUNT_AND_REVENUE = ("transactions", "cents")
_BASKET_MEASURES = ("transactions", "cents", "amounts")


def transaction_count(transactions: DataFrame) -> DataFrame:
    """Count all transaction rows."""
    return transactions.agg(count("*").alias("total_transactions"))


def compute_distinct_counts(
    sales: DataFrame, by_user: DataFrame | None = None
) -> DataFrame:
    """Count distinct users, cities and categories. Users are taken from ``by_user`` if given."""
    users = (sales if by_user is None else by_user).select("user_id").distinct()
    labels = sales.select("city", "category").distinct()
    return concat_columns(
        users.agg(count("*").alias("total_users")),
        labels.agg(
            count_distinct(struct("city")).alias("total_cities"),
            count_distinct(struct("category")).alias("total_categories"),
        ),
    )


def compute_global_stats(sales: DataFrame) -> DataFrame:
    """Compute the total, unrounded mean, min and max amount, and the mean and total quantity."""
    return aggregate_sales(sales).select(*_global_stat_aggregates())


def compute_revenue_by_category(sales: DataFrame) -> DataFrame:
    """Rank categories by descending revenue, with transaction count, mean amount and items sold."""
    totals = aggregate_sales(sales, ["category"], [*_BASKET_MEASURES, "items"])
    return with_global_rank(totals, "cents", "category").select(
        col("rank").cast("int"),
        "category",
        euros().alias("revenue"),
        "transactions",
        rounded_mean_euros().alias("montant_moy"),
        col("items").alias("articles_vendus"),
    )


def compute_revenue_by_city(sales: DataFrame) -> DataFrame:
    """Rank cities by descending revenue, with transaction count and mean amount."""
    return with_global_rank(
        aggregate_sales(sales, ["city"], _BASKET_MEASURES), "cents", "city"
    ).select(
        col("rank").cast("int"),
        "city",
        euros().alias("revenue"),
        "transactions",
        rounded_mean_euros().alias("montant_moy"),
    )


def compute_payment_method_stats(sales: DataFrame) -> DataFrame:
    """Rank payment methods by descending transaction count, with their revenue."""
    totals = aggregate_sales(sales, ["payment_method"], _COUNT_AND_REVENUE)
    return with_global_rank(totals, "transactions", "payment_method").select(
        col("rank").cast("int"),
        "payment_method",
        "transactions",
        euros().alias("revenue"),
    )


def user_spend(sales: DataFrame) -> DataFrame:
    """Compute the transaction count and total spend per user."""
    totals = aggregate_sales(sales, ["user_id"], _COUNT_AND_REVENUE)
    return totals.select("user_id", "transactions", euros().alias("total_depense"))


def top_users(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` users by total spend."""
    return _get_top_by_revenue(sales, "user_id", k).select(
        "rank", "user_id", "transactions", col("revenue").alias("total_depense")
    )


def get_top_categories(sales: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` categories by revenue."""
    return _get_top_by_revenue(sales, "category", k)


def top_category(sales: DataFrame) -> DataFrame:
    """Return the category with the highest revenue."""
    return _get_top_by_revenue(sales, "category", 1).select("category", "revenue")


def top_city(sales: DataFrame) -> DataFrame:
    """Return the city with the highest revenue."""
    return _get_top_by_revenue(sales, "city", 1).select("city", "revenue")


def top_transactions(transactions: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` largest transactions with their stored values. Invalid amounts sort last."""
    with_cents = transactions.select(*REPORT_FIELDS, to_cents().alias("cents"))
    return top_k(
        with_cents, k, desc("cents"), *map(asc_nulls_last, REPORT_FIELDS)
    ).drop("cents")


def compute_city_summary(sales: DataFrame) -> DataFrame:
    """Compute each city's revenue, transaction count, mean basket and top category by revenue."""
    totals = aggregate_sales(sales, ["city", "category"], _BASKET_MEASURES)
    return totals.groupBy("city").agg(
        euros(F.sum("cents")).alias("total_revenue"),
        F.sum("transactions").alias("transaction_count"),
        rounded_mean_euros(F.sum("cents"), F.sum("amounts")).alias("avg_basket"),
        F.min(desc_sort_key("cents", "category"))["category"].alias("top_category"),
    )


def compute_hourly_sales(transactions: DataFrame) -> DataFrame:
    """Aggregate sales by UTC hour of day and flag the hour with the highest revenue."""
    valid_transactions = transactions.filter(all_not_null("timestamp"))
    hourly_totals = aggregate_sales(
        valid_transactions, [utc_hour().alias("hour")], _COUNT_AND_REVENUE
    )
    return top_k(hourly_totals, 24, desc("cents"), "hour").select(
        "hour",
        euros().alias("revenue"),
        "transactions",
        (col("rank") == 1).alias("is_peak"),
    )


def compute_report_summary(
    sales: DataFrame, by_user: DataFrame | None = None
) -> DataFrame:
    """Compute all summary metrics in a single row, even for an empty archive.

    ``sales`` may already be aggregated by label.
    """
    dimension = col("dimension")
    sort_key = desc_sort_key("cents", "label").withField("cents", col("cents"))
    totals = aggregate_by_label(sales).agg(
        *map(overall, MEASURES),
        count_if(dimension == "city").alias("total_cities"),
        count_if(dimension == "category").alias("total_categories"),
        *(
            F.min(when(dimension == name, sort_key)).alias(name)
            for name in ("category", "city")
        ),
    )
    users = (sales if by_user is None else by_user).select("user_id").distinct()
    return concat_columns(totals, users.agg(count("*").alias("total_users"))).select(
        col("transactions").alias("total_transactions"),
        "total_users",
        "total_cities",
        "total_categories",
        *_global_stat_aggregates(),
        col("category.label").alias("top_category"),
        euros("category.cents").alias("top_category_revenue"),
        col("city.label").alias("top_city"),
        euros("city.cents").alias("top_city_revenue"),
    )


def breakdowns(sales: DataFrame) -> DataFrame:
    """Return the category, city and payment method breakdowns as one table.

    Rows are sorted by ``dimension``, then by descending revenue (transaction count for payment
    methods).
    """
    is_payment = col("dimension") == "payment_method"
    sort_measure = when(is_payment, col("transactions")).otherwise(col("cents"))
    return aggregate_by_label(sales).orderBy(
        "dimension", sort_measure.desc(), asc_nulls_last("label")
    )


def compute_section_totals(sales: DataFrame) -> DataFrame:
    """Return the grand total and the three breakdowns as one long-format table.

    ``sales`` may already be aggregated by label.
    """
    sections = aggregate_by_label(sales)
    grand_total = sections.agg(*map(overall, MEASURES)).withColumn(
        "section", lit("total")
    )
    return (
        sections.withColumnRenamed("dimension", "section")
        .unionByName(grand_total, allowMissingColumns=True)
        .select(
            "section",
            "label",
            "transactions",
            euros().alias("revenue"),
            rounded_mean_euros().alias("montant_moy"),
            col("items").alias("articles_vendus"),
        )
    )


def _global_stat_aggregates() -> list[Column]:
    return [
        euros().alias("revenue_total"),
        mean_euros().alias("montant_moy"),
        euros("max_cents").alias("montant_max"),
        euros("min_cents").alias("montant_min"),
        try_divide("items", "quantities").alias("quantite_moy"),
        col("items").alias("quantite_total"),
    ]


def _get_top_by_revenue(sales: DataFrame, key: str, k: int) -> DataFrame:
    totals = aggregate_sales(sales, [key], _COUNT_AND_REVENUE)
    top_totals = top_k(totals, k, desc("cents"), asc_nulls_last(key))
    return top_totals.select("rank", key, euros().alias("revenue"), "transactions")

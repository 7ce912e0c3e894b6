"""Product recommendations based on view and cart events.

Products are clustered by visitor transitions, and an additional global cluster contains the whole
catalog. A product's score is the user's interaction count in a cluster times the product's share of
that cluster's visitors, taking the maximum over its own cluster and the global one. Product order
within a cluster is the same for all users, so the exact top-k can be found among each cluster's
highest-ranked products without scoring every user-product pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    inline,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillflow.distributed.joins import skew_aware_lookup_join
from tillflow.distributed.ranking import top_k_per_group
from tillflow.distributed.running import total, with_preceding_aggregates
from tillflow.functions.columns import all_not_null
from tillflow.functions.times import DAY, time_bucket
from tillflow.operators.browsing import count_product_transitions
from tillflow.session import get_parallelism
from tillflow.workspace import materialize, spill

_RANKS_PER_PAGE = 1024
_CLUSTER_KEYS = ["general", "shelf"]


def split_interactions(
    events: DataFrame, holdout_days: int = 28
) -> tuple[DataFrame, DataFrame]:
    """Split known users' view and cart events by date into training and holdout sets."""
    fields = ("user_id", "product_id", "event_time")
    interactions = spill(
        events.filter(col("event_type").isin("view", "cart") & all_not_null(*fields))
        .select("event_id", *fields)
        .distinct()
    )
    day = time_bucket("event_time", DAY)
    [(latest_day,)] = interactions.agg(zeroifnull(F.max(day))).collect()
    is_train = day <= latest_day - holdout_days
    return interactions.filter(is_train), interactions.filter(~is_train)


def recommend_products(
    interactions: DataFrame, catalog: DataFrame, k: int = 10, iterations: int = 3
) -> DataFrame:
    """Return each user's top ``k`` available products, excluding those they have interacted with.

    ``iterations`` is the number of label propagation rounds; more give fewer, larger clusters.
    """
    clusters = _cluster_products(interactions, iterations)
    interaction_counts = materialize(
        interactions.groupBy("user_id", "product_id").count()
    )
    ranked_products = materialize(
        _rank_available_products(interaction_counts, catalog, clusters)
    )
    scored = skew_aware_lookup_join(
        _generate_candidate_ranks(interaction_counts, clusters, k),
        ranked_products,
        [*_CLUSTER_KEYS, "place"],
    ).select("user_id", "product_id", (col("count") * col("share")).alias("score"))
    unseen_candidates = (
        scored.unionByName(interaction_counts, allowMissingColumns=True)
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"), F.max("count").alias("count"))
        .filter(isnull("count"))
    )
    recommendations = top_k_per_group(
        unseen_candidates, ["user_id"], k, desc("score"), "product_id"
    )
    return recommendations.select("user_id", "rank", "product_id", "score")


def _cluster_products(interactions: DataFrame, iterations: int) -> DataFrame:
    """Cluster products by weighted label propagation over the undirected transition graph."""
    transitions = count_product_transitions(interactions, "user_id")
    bidirectional_edges = array(
        struct(col("node").alias("product_id"), col("target").alias("neighbour")),
        struct(col("target").alias("product_id"), col("node").alias("neighbour")),
    )
    edges = materialize(transitions.select(inline(bidirectional_edges), "weight"))
    clusters = _select_majority_cluster(edges.withColumnRenamed("neighbour", "shelf"))
    for _ in range(iterations - 1):
        clusters = _select_majority_cluster(
            skew_aware_lookup_join(
                edges, clusters.toDF("neighbour", "shelf"), ["neighbour"]
            )
        )
    return clusters


def _select_majority_cluster(votes: DataFrame) -> DataFrame:
    vote_totals = votes.groupBy("product_id", "shelf").agg(
        F.sum("weight").alias("votes")
    )
    majority_cluster = F.max(struct("votes", xxhash64("shelf"), "shelf"))["shelf"]
    return materialize(
        vote_totals.groupBy("product_id").agg(majority_cluster.alias("shelf"))
    )


def _expand_to_global_and_own_cluster(products: DataFrame) -> DataFrame:
    """Emit each row once for the global cluster and once for the product's own cluster, if any."""
    is_global = col("general")
    expanded = products.withColumn("general", explode(lit([True, False])))
    cluster_id = when(is_global, 0).otherwise(col("shelf"))
    return expanded.withColumn("shelf", cluster_id).filter(all_not_null("shelf"))


def _rank_available_products(
    interaction_counts: DataFrame, catalog: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return each available product's 0-based rank (``place``) and visitor share per cluster."""
    visitor_counts = interaction_counts.groupBy("product_id").agg(
        count("*").alias("visitors")
    )
    products = (
        catalog.filter("available")
        .join(visitor_counts, "product_id", "left")
        .join(clusters, "product_id", "left")
        .select("product_id", "shelf", (zeroifnull("visitors") + 1).alias("appeal"))
    )
    cluster_products = materialize(
        _expand_to_global_and_own_cluster(products).withColumn("order", -col("appeal"))
    )
    cluster_totals = materialize(
        cluster_products.groupBy(_CLUSTER_KEYS).agg(
            F.sum("appeal").alias("shelf_appeal")
        )
    )
    ranked = with_preceding_aggregates(
        skew_aware_lookup_join(cluster_products, cluster_totals, _CLUSTER_KEYS),
        _CLUSTER_KEYS,
        ["order", "product_id"],
        {"ahead": total(lit(1))},
    )
    share = col("appeal") / col("shelf_appeal")
    rank = zeroifnull("ahead")
    return ranked.select(
        *_CLUSTER_KEYS, rank.alias("place"), "product_id", share.alias("share")
    )


def _generate_candidate_ranks(
    interaction_counts: DataFrame, clusters: DataFrame, k: int
) -> DataFrame:
    """Generate candidate ranks per user and cluster: ``k`` plus the number of products seen there.

    Ranks are generated in pages so that very active accounts are spread across many tasks.
    """
    user_clusters = materialize(
        _expand_to_global_and_own_cluster(
            skew_aware_lookup_join(interaction_counts, clusters, ["product_id"], "left")
        )
        .groupBy("user_id", *_CLUSTER_KEYS)
        .agg(F.sum("count").alias("count"), (count("*") + k - 1).alias("last"))
    )
    max_rank = col("last")
    page_start = col("page")
    page_starts = sequence(lit(0), max_rank, lit(_RANKS_PER_PAGE))
    ranks = sequence(page_start, least(page_start + _RANKS_PER_PAGE - 1, max_rank))
    paged = user_clusters.withColumn("page", explode(page_starts))
    paged = paged.repartition(
        get_parallelism(interaction_counts.sparkSession),
        "user_id",
        *_CLUSTER_KEYS,
        "page"
    )
    return paged.select(
        "user_id", *_CLUSTER_KEYS, "count", explode(ranks).alias("place")
    )

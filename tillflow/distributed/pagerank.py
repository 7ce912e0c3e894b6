"""Weighted PageRank implemented with joins and aggregations.

Uniformly redistributed score, from teleportation and dangling nodes, is routed through a virtual
pool vertex. Each iteration is then a plain matrix-vector product of links and scores. It needs no
separate global sum, so several iterations run as one Spark plan between checkpoints.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tillflow.distributed.joins import fits_broadcast, skew_aware_lookup_join
from tillflow.session import get_max_task_rows
from tillflow.workspace import cached, materialize

_ITERATIONS_PER_CHECKPOINT = 5
_POOL_VERTEX = -1
_SOURCE_JOIN_KEYS = ["vertex", "shard"]


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each ``node``'s ``score`` after exactly ``iterations`` steps from uniform scores.

    ``edges`` must be materialized and have one row per ``node`` and ``target``, with a ``weight``.
    The links are partitioned once; only scores are shuffled or broadcast in each iteration.
    """
    vertices = materialize(_build_vertices(nodes, edges, damping))
    num_vertices = vertices.count()
    if num_vertices == 0:
        return nodes.withColumn("score", lit(0.0))

    links = _links(vertices, edges, num_vertices, damping)
    if fits_broadcast(vertices.select("vertex", "shards")):
        join_scores = _broadcast_scores
        links_context = nullcontext(
            materialize(links.hint("rebalance", "to").sortWithinPartitions("to"))
        )
    else:
        join_scores = _shuffle_scores
        links_context = cached(
            materialize(links)
            .repartition(*_SOURCE_JOIN_KEYS)
            .sortWithinPartitions(_SOURCE_JOIN_KEYS)
        )
    with links_context as links:
        scores = _sum_contributions(
            links.filter(col("vertex") == _POOL_VERTEX).withColumn("score", lit(1.0))
        )
        for iteration in range(1, iterations + 1):
            scores = _sum_contributions(join_scores(links, scores))
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
    return vertices.join(scores, "vertex").select("node", "score")


def _build_vertices(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Assign vertex IDs. Nodes with high out-degree get several ``shards`` to split their links."""
    outgoing_stats = edges.groupBy("node").agg(
        F.sum("weight").alias("out_weight"), count("*").alias("out_links")
    )
    return nodes.join(outgoing_stats, "node", "left").select(
        "node",
        monotonically_increasing_id().alias("vertex"),
        "out_weight",
        (
            floor(zeroifnull("out_links") / get_max_task_rows(nodes.sparkSession)) + 1
        ).alias("shards"),
        when(isnull("out_weight"), 1.0).otherwise(1 - damping).alias("pooled_share"),
    )


def _links(
    vertices: DataFrame, edges: DataFrame, num_vertices: int, damping: float
) -> DataFrame:
    """Build the transition weights (``share``) for each ``(vertex, to)`` link, including the pool."""
    pool_shards = lit(num_vertices // get_max_task_rows(edges.sparkSession) + 1)
    direct_links = skew_aware_lookup_join(edges, vertices, ["node"]).select(
        "vertex",
        pmod(xxhash64("target"), "shards").alias("shard"),
        col("target").alias("node"),
        (col("weight") * damping / col("out_weight")).alias("share"),
    )
    teleport_links = vertices.select(
        lit(_POOL_VERTEX),
        pmod(xxhash64("node"), pool_shards),
        "node",
        lit(1 / num_vertices),
    )
    targets = vertices.withColumnsRenamed({"vertex": "to", "shards": "to_shards"})
    links_to_nodes = materialize(
        skew_aware_lookup_join(
            direct_links.union(teleport_links), targets, ["node"], costly=True
        )
    )
    links_to_pool = links_to_nodes.groupBy(_SOURCE_JOIN_KEYS).agg(
        lit(_POOL_VERTEX).alias("to"),
        pool_shards.alias("to_shards"),
        F.sum(col("share") * col("pooled_share")).alias("share"),
    )
    return links_to_nodes.select(links_to_pool.columns).union(links_to_pool)


def _broadcast_scores(links: DataFrame, scores: DataFrame) -> DataFrame:
    return links.join(broadcast(scores), "vertex")


def _shuffle_scores(links: DataFrame, scores: DataFrame) -> DataFrame:
    replicated_scores = scores.withColumn(
        "shard", explode(sequence(lit(0), col("shards") - 1))
    )
    return links.join(replicated_scores.hint("merge"), _SOURCE_JOIN_KEYS)


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    sums = contributions.groupBy("to", "to_shards").agg(expr("sum(score * share)"))
    return sums.toDF("vertex", "shards", "score")

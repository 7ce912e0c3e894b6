"""Iterative graph algorithms built from joins and aggregations, checkpointed between iterations.

No step collects a vertex's adjacency list, so high-degree vertices are safe to process.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillflow.distributed.joins import skew_aware_lookup_join
from tillflow.functions.in_task import finish_search
from tillflow.session import get_max_task_rows
from tillflow.workspace import generate_unique_path, materialize, spill

_HOPS_BETWEEN_SPLITS = 12


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` of the undirected edges ``(a, b)`` with its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every
    vertex into its minimum-hash neighbour, until no edges remain. The graph shrinks by a constant
    factor regardless of shape, so a long chain takes O(log n) iterations. The first iteration
    compares vertex IDs instead, which immediately collapses stars centred on their smallest vertex.
    """
    edges, leader_mappings = spill(edges), []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(spill(_choose_leaders(edges, seed=len(leader_mappings))))
        # A checkpoint would keep Spark's size estimate, whose digit count triples every iteration.
        edges = spill(_contract_edges(edges, leader_mappings[-1]))
    labels = leader_mappings.pop().toDF("vertex", "component")
    for mapping in reversed(leader_mappings):
        joined_df = skew_aware_lookup_join(
            mapping, labels.toDF("leader", "component"), ["leader"], "left"
        )
        component = coalesce("component", "leader").alias("component")
        labels = spill(joined_df.select("vertex", component))
    return labels


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(vertex_col: str) -> Column:
        vertex_hash = xxhash64(lit(seed), vertex_col) if seed else lit(0)
        return struct(vertex_hash.alias("hash"), col(vertex_col).alias("leader"))

    endpoints = edges.select(
        least(sort_key("a"), sort_key("b")).alias("lot"),
        explode(array("a", "b")).alias("vertex"),
    )
    return endpoints.groupBy("vertex").agg(F.min("lot")["leader"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    partially_mapped = skew_aware_lookup_join(
        edges, leaders.toDF("a", "first"), ["a"]
    ).select("first", "b")
    mapped_edges = skew_aware_lookup_join(
        partially_mapped, leaders.toDF("b", "second"), ["b"], costly=True
    )
    endpoint_cols = ("first", "second")
    non_loop_edges = mapped_edges.where(col("first") != col("second"))
    return non_loop_edges.select(
        least(*endpoint_cols).alias("a"), greatest(*endpoint_cols).alias("b")
    ).distinct()


def find_nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search, treating members of the same hub as neighbours.

    ``links`` must have distinct ``(member, hub)`` rows. Each reachable ``member`` gets its distance
    in ``hops`` and the smallest ``source`` at that distance. Traversing hubs avoids generating all
    member pairs. The links are written once, and each iteration writes only its frontier.

    A search that runs for many hops is following long chains. The unvisited graph is then split into
    connected components, and each component that fits in one task is searched there in a single step.
    """
    spark = links.sparkSession
    links = spill(links)
    search_path = generate_unique_path(spark, "search")
    initial_frontier = sources.select(
        "member", lit(0).alias("hops"), col("member").alias("source")
    )
    reader = spark.read.schema(initial_frontier.schema).option(
        "recursiveFileLookup", True
    )

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.select(initial_frontier.columns).write.parquet(f"{search_path}/{name}")
        return reader.parquet(f"{search_path}/{name}")

    previous_frontier = frontier = write_and_reload(initial_frontier, "hop-0")
    for hops in count(1):
        frontier_by_hub = skew_aware_lookup_join(links, frontier, ["member"]).groupBy(
            "hub"
        )
        frontier_hubs = materialize(
            frontier_by_hub.agg(F.min("source").alias("source"))
        )
        if hops % _HOPS_BETWEEN_SPLITS == 0:
            unvisited_links = spill(
                skew_aware_lookup_join(
                    links, reader.parquet(search_path), ["member"], "left_anti"
                )
            )
            links, component_results = _search_small_components(
                unvisited_links, frontier_hubs
            )
            write_and_reload(
                component_results.withColumn("hops", col("hops") + hops - 1),
                f"parts-{hops}",
            )
        # A neighbour of the frontier is unvisited unless it is in the current or previous frontier.
        neighbours = skew_aware_lookup_join(links, frontier_hubs, ["hub"]).select(
            "member", lit(hops), "source"
        )
        distances = (
            previous_frontier.union(frontier).union(neighbours).groupBy("member")
        )
        distances = distances.agg(
            F.min("hops").alias("hops"), F.min("source").alias("source")
        )
        previous_frontier = frontier
        frontier = write_and_reload(distances.where(col("hops") == hops), f"hop-{hops}")
        if frontier.isEmpty():
            return reader.parquet(search_path)


def _search_small_components(
    links: DataFrame, frontier_hubs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Search each component that fits in one task, starting from ``frontier_hubs``.

    Return the links of the oversized components and the search results for the rest.
    """
    member_type = dict(links.dtypes)["member"]
    hub_representatives = materialize(
        links.groupBy("hub").agg(F.min("member").alias("first"))
    )
    star_edges = skew_aware_lookup_join(links, hub_representatives, ["hub"]).select(
        "member", "first"
    )
    components = connected_components(star_edges.toDF("a", "b"))
    links = spill(
        skew_aware_lookup_join(links, components.toDF("member", "part"), ["member"])
    )
    large_components = materialize(
        links.groupBy("part")
        .count()
        .where(col("count") > get_max_task_rows(links.sparkSession))
    )
    small_components = skew_aware_lookup_join(
        links, large_components, ["part"], "left_anti"
    )
    small_components = skew_aware_lookup_join(
        small_components, frontier_hubs, ["hub"], "left"
    ).groupBy("part")
    return (
        spill(
            skew_aware_lookup_join(links, large_components, ["part"], "left_semi").drop(
                "part"
            )
        ),
        small_components.applyInPandas(
            finish_search, f"member {member_type}, hops int, source {member_type}"
        ),
    )

"""Tests for the graph queries against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise, permutations

import numpy as np
import pytest

from tests.support import assert_rows_equal, make_df, measured, read_records, settings
from tillflow.distributed import cooccurrence, graph
from tillflow.operators import accounts
from tillflow.plans import site
from tillflow.session import TASK_ROWS_KEY
from tillflow.workspace import materialize


def build_device_graph(directory):
    users_by_device = defaultdict(set)
    devices_by_user = defaultdict(set)
    for event in read_records(directory, "site_events"):
        if event["user_id"] is not None and event["device_id"] is not None:
            users_by_device[event["device_id"]].add(event["user_id"])
            devices_by_user[event["user_id"]].add(event["device_id"])
    adjacency = {
        user: set().union(*map(users_by_device.get, devices))
        for user, devices in devices_by_user.items()
    }
    return adjacency, devices_by_user


def bfs_distances(start, adjacency):
    distances, queue = {start: 0}, [start]
    for user in queue:
        for neighbor in adjacency.get(user, ()):
            if neighbor not in distances:
                distances[neighbor] = distances[user] + 1
                queue.append(neighbor)
    return distances


def test_linked_accounts(scenario):
    spark, directory = scenario
    adjacency, devices_by_user = build_device_graph(directory)
    expected = []
    for user in adjacency:
        component = bfs_distances(user, adjacency)
        devices = set().union(*map(devices_by_user.get, component))
        expected.append((user, min(component), len(component), len(devices)))
    assert_rows_equal(site.linked_accounts(spark, directory), expected)


def test_fraud_proximity(scenario):
    spark, directory = scenario
    adjacency, _ = build_device_graph(directory)
    archive = read_records(directory, "tx_archive")
    reviews = read_records(directory, "fraud_reviews")
    fraud_tx_ids = {row["transaction_id"] for row in reviews if row["is_fraud"]}
    sources = {
        row["user_id"] for row in archive if row["transaction_id"] in fraud_tx_ids
    } - {None}
    source_distances = defaultdict(list)
    for source in sources:
        for user, hops in bfs_distances(source, adjacency).items():
            source_distances[user].append((hops, source))
    expected = [
        (user, *min(candidates)) for user, candidates in source_distances.items()
    ]
    assert max(hops for _, hops, _ in expected) > 0
    assert_rows_equal(site.fraud_proximity(spark, directory), expected)


def test_graph_queries_handle_long_account_chain(spark):
    length = 5000
    user_ids = [
        f"U{number}" for number in random.Random(0).sample(range(length), length)
    ]
    user_devices = [
        (user, device)
        for device, pair in enumerate(pairwise(user_ids))
        for user in pair
    ]
    user_devices += [("X\0a", -1), ("X\0b", -1), ("X\0c", -2), ("X\0d", -2)]
    events_df = spark.createDataFrame(user_devices, "user_id string, device_id bigint")
    components_df = accounts.find_linked_accounts(events_df).drop("user_id").distinct()
    assert_rows_equal(
        components_df, [("U0", length, length - 1), ("X\0a", 2, 1), ("X\0c", 2, 1)]
    )

    archive_df = make_df(
        spark, "tx_archive", [{"transaction_id": "t", "user_id": user_ids[0]}]
    )
    reviews_df = make_df(
        spark, "fraud_reviews", [{"transaction_id": "t", "is_fraud": True}]
    )
    expected = [(user, hops, user_ids[0]) for hops, user in enumerate(user_ids)]
    assert_rows_equal(
        accounts.compute_fraud_proximity(events_df, archive_df, reviews_df), expected
    )


def test_bfs_continues_when_component_exceeds_task_row_limit(spark, monkeypatch):
    monkeypatch.setattr(graph, "_HOPS_BETWEEN_SPLITS", 3)
    chain_lengths = {0: 15, 100: 6}
    expected = [
        (start + hops, hops, start)
        for start in chain_lengths
        for hops in range(chain_lengths[start])
    ]
    edges = [
        (member, member + offset) for member, _, _ in expected for offset in (0, 1)
    ] + [(-5, -5)]
    edges_df = spark.createDataFrame(edges, "member long, hub long").coalesce(1)
    sources_df = spark.createDataFrame(
        [(start,) for start in chain_lengths], "member long"
    )
    with settings(spark, {TASK_ROWS_KEY: "20"}):
        assert_rows_equal(graph.find_nearest_sources(edges_df, sources_df), expected)


def test_product_pagerank(scenario):
    spark, directory = scenario
    fields = ("device_id", "event_time", "event_id", "product_id")
    events = (
        row
        for row in read_records(directory, "site_events")
        if row["event_type"] == "view"
    )
    views = sorted(
        {view for row in events if None not in (view := tuple(map(row.get, fields)))}
    )
    transitions = [
        (prev[3], curr[3])
        for prev, curr in pairwise(views)
        if prev[0] == curr[0]
        and prev[3] != curr[3]
        and curr[1] - prev[1] <= timedelta(minutes=30)
    ]
    products = {view[3] for view in views}
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*transitions))
    scores = dict.fromkeys(products, 1 / len(products))
    for _ in range(20):
        dangling_mass = sum(scores[product] for product in products - out_degree.keys())
        incoming_mass = dict.fromkeys(products, dangling_mass / len(products))
        for source, target in transitions:
            incoming_mass[target] += scores[source] / out_degree[source]
        scores = {
            product: 0.15 / len(products) + 0.85 * mass
            for product, mass in incoming_mass.items()
        }
    expected = [
        (product, in_degree[product], score) for product, score in scores.items()
    ]
    assert_rows_equal(site.product_rank(spark, directory), expected)


@pytest.mark.parametrize("pairs_per_row", [0, 2, 100])
def test_cooccurrence_is_exact_for_any_large_basket_threshold(
    spark, monkeypatch, pairs_per_row
):
    monkeypatch.setattr(cooccurrence, "_SIGNATURE_LENGTH", 6)
    monkeypatch.setattr(cooccurrence, "_BLOCK_HOLDINGS", 100)
    rng = random.Random(pairs_per_row)
    baskets = [
        rng.sample(range(-5, 70), rng.choice([1, 2, 3, 5, 8, 30])) for _ in range(40)
    ]
    baskets += [list(range(20, 120)), list(range(60, 140)), list(range(60, 140))]
    pair_counts = defaultdict(Counter)
    for basket in baskets:
        for item, other in permutations(basket, 2):
            pair_counts[item][other] += 1
    expected = [
        (item, other, counts[other], rank)
        for item, counts in pair_counts.items()
        for rank, other in enumerate(
            sorted(counts, key=lambda o: (-counts[o], o))[:5], 1
        )
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    items_df = materialize(spark.createDataFrame(rows, "basket bigint, item bigint"))
    assert_rows_equal(
        cooccurrence.top_cooccurring_items(items_df, 5, pairs_per_row), expected
    )


def test_shuffle_scales_linearly_for_overlapping_large_baskets(spark):
    shuffle_counts = []
    for size in (300, 600):
        base_mask = np.tile(np.arange(4 * size) < size, (40, 1))
        incidence = np.random.default_rng(size).permuted(base_mask, axis=1)
        pair_counts = incidence.T.astype(float) @ incidence
        np.fill_diagonal(pair_counts, 0)
        expected = [
            (item, other, int(pair_counts[item, other]), rank)
            for item, top_items in enumerate(
                np.argsort(-pair_counts, kind="stable")[:, :5].tolist()
            )
            for rank, other in enumerate(top_items, 1)
            if pair_counts[item, other]
        ]
        items_df = materialize(
            spark.createDataFrame(
                np.argwhere(incidence).tolist(), "basket bigint, item bigint"
            )
        )
        with measured(spark) as metrics:
            assert_rows_equal(cooccurrence.top_cooccurring_items(items_df, 5), expected)
        shuffle_counts.append(metrics.shuffled)
    assert (
        shuffle_counts[1] < 2.2 * shuffle_counts[0]
        and shuffle_counts[1] < 20 * 40 * 600
    )


def test_huge_baskets_are_never_expanded_into_pairs(spark):
    size = 100_000
    items_df = spark.range(2 * size).selectExpr("id % 2 AS basket", "id div 2 AS item")
    counts_df = (
        cooccurrence.top_cooccurring_items(items_df, 2)
        .groupBy("other", "shared")
        .count()
    )
    assert_rows_equal(counts_df, [(0, 2, size - 1), (1, 2, size - 1), (2, 2, 2)])

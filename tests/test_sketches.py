"""Tests that the approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from tests.support import cents, data_dir, read_records
from tillflow.jobs.rollups import BuyerSketches
from tillflow.operators.sketches import estimate_amount_quantiles, find_frequent_buyers
from tillflow.plans import sketches
from tillflow.sources.tables import read_table


@pytest.fixture(params=["large", "odd"])
def folder(request, odd_dir):
    return data_dir("sf0.1") if request.param == "large" else odd_dir


@pytest.fixture(autouse=True)
def small_merges(monkeypatch):
    monkeypatch.setattr("tillflow.operators.sketches._SKETCHES_PER_MERGE", 3)


def is_close_count(estimate, exact_count):
    return abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def check_active_users(result, folder):
    buyers = defaultdict(list)
    for row in read_records(folder, "tx_archive"):
        if None not in (row["user_id"], row["category"], row["timestamp"]):
            buyers[row["category"], row["timestamp"].date()].append(row["user_id"])
    rows = result.collect()
    assert Counter(row[:3] for row in rows) == {
        (*key, len(user_ids)): 1 for key, user_ids in buyers.items()
    }
    for category, day, _, *estimates in rows:
        for window_days, estimate in zip((1, 7, 30), estimates):
            daily_buyers = (
                buyers.get((category, day - timedelta(lag)), ())
                for lag in range(window_days)
            )
            assert estimate >= 1 and is_close_count(
                estimate, len(set().union(*daily_buyers))
            )


def test_active_users(spark, folder):
    check_active_users(sketches.approx_active_users(spark, folder), folder)


def test_sketches_merge_across_overlapping_batches(spark, odd_dir, tmp_path):
    archive = read_table(spark, odd_dir, "tx_archive")
    buyer_sketches = BuyerSketches(spark, str(tmp_path))
    for batch_id in (0, 1, 0, 1):
        buyer_sketches.merge(
            archive.filter(pmod(xxhash64("amount"), lit(2)) == batch_id), batch_id
        )
    check_active_users(buyer_sketches.read(), odd_dir)


def test_amount_quantiles(spark, folder):
    groups = defaultdict(list)
    for row in read_records(folder, "tx_archive"):
        if cents(row["amount"]) is not None:
            groups[row["city"], row["category"]].append(cents(row["amount"]) / 100)
    rows = sketches.approx_amount_quantiles(spark, folder).collect()
    assert Counter(row[:3] for row in rows) == {
        (*key, len(values)): 1 for key, values in groups.items()
    }
    for city, category, count, *quantiles in rows:
        amounts = sorted(groups[city, category])
        rank_tolerance = 0.001 * count + 1
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= probability * count
                <= max_rank + rank_tolerance
            )


def test_quantiles_when_input_exceeds_sketch_capacity(spark):
    df = spark.range(2_000_000).selectExpr(
        "'a' AS city", "'b' AS category", "id / 100 AS amount"
    )
    [(_, _, count, *quantiles)] = estimate_amount_quantiles(df).collect()
    assert count == 2_000_000 and quantiles == pytest.approx(
        [10_000, 18_000, 19_800], abs=20
    )


def check_frequent_buyers(result, counts):
    total, rows = counts.total(), result.collect()
    assert {user for user, n in counts.items() if n * 1000 >= total} <= {
        r[0] for r in rows
    }
    for user, estimate, total_rows in rows:
        assert total_rows == total
        assert counts[user] >= total / 2000 >= abs(estimate - counts[user])


def test_frequent_buyers(spark, folder):
    counts = Counter(row["user_id"] for row in read_records(folder, "tx_archive"))
    del counts[None]
    check_frequent_buyers(sketches.approx_frequent_buyers(spark, folder), counts)


def test_frequent_buyers_when_cardinality_exceeds_sketch_capacity(spark):
    user_id_expr = "CAST(IF(id % 2 = 0, id % 1000, id) AS STRING) AS user_id"
    counts = Counter(str(n if n % 2 else n % 1000) for n in range(1_000_000))
    check_frequent_buyers(
        find_frequent_buyers(spark.range(1_000_000).selectExpr(user_id_expr)), counts
    )
